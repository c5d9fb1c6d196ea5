"""Plant-name lookup: one name per plant code."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def plant_names(plants: DataFrame) -> DataFrame:
    """One row per plant code: the name on its earliest stored row.

    Among rows of that earliest day the smallest name in code-point order wins.
    Names are kept exactly as stored.  Computed over the whole plant table (date
    bounds never apply) in two steps: each plant's earliest day, a hash
    aggregation that combines map-side, then the smallest name among the rows of
    that day only, which the one-row-per-plant day list cuts down to a few rows
    per plant before they are shuffled.
    """
    first_day = plants.groupBy("facility").agg(F.min("period").alias("period"))
    return (plants.select("facility", "period", "facilityName")
            .join(first_day, ["facility", "period"], "left_semi")
            .groupBy("facility").agg(F.min("facilityName").alias("facilityName")))


def with_names(df: DataFrame, plants: DataFrame) -> DataFrame:
    """Attach each row's plant name (null when the plant has no plant row).

    The lookup has one row per plant; adaptive execution broadcasts it when its
    measured size is under the broadcast threshold and shuffles otherwise.
    """
    return df.join(plant_names(plants), "facility", "left")


def names_for_top(top: DataFrame, plants: DataFrame) -> DataFrame:
    """Attach plant names to a top-k result.

    The result is joined to the whole lookup (one row per plant, broadcast by
    adaptive execution when small).  Cutting the plant table to the result's
    plants first would need the top-k twice, and the top-k is the expensive part.
    """
    return top.join(plant_names(plants), "facility", "left")


# The name lookup in SQL: the name on each plant's earliest row, smallest name on ties.
PLANT_NAMES_SQL = """
SELECT facility, facilityName FROM (
  SELECT facility, facilityName,
         row_number() OVER (PARTITION BY facility ORDER BY period, facilityName) AS rn
  FROM plant_outages
) WHERE rn = 1
"""
