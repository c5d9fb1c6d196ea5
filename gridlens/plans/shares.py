"""Shares of outage: units within plants, plants within the nation."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridlens.functions import first_in_order, first_value_nulls_first, rnd, share_pct
from gridlens.operators.names import PLANT_NAMES_SQL, names_for_top, plant_names
from gridlens.plans.units import UNIT_KEY, identified

_S2, _S4 = 100.0, 10000.0


def _mean_of_rounded(sum_col: str, n_col: str, factor: float) -> F.Column:
    # Shares rounded to d decimals are k / 10^d for whole k; summing k keeps the
    # mean exact and independent of partitioning.
    return F.try_divide(F.col(sum_col), F.col(n_col) * F.lit(factor))


def generator_contribution(units: DataFrame, plants: DataFrame, limit: int | None = 10,
                           names_from: DataFrame | None = None) -> DataFrame:
    """Mean daily share (%) of each unit in its plant's reported outage, over days the
    plant was out; units keyed by plant name and unit id, plants sharing a name merge.

    Unit rows pair with plant rows of the same plant-day (repeats multiply) in a
    shuffle join on (facility, period), a key with many values even for a plant
    holding a large share of rows.  Shares are reduced per unit before the name
    lookup, so only one row per unit meets it.  Names come from ``names_from``
    (the whole plant table) when the plant rows given are date-bounded.
    """
    plant_out = (plants.filter(F.col("outage") > 0)
                 .select("facility", "period", F.col("outage").alias("plant_outage")))
    pairs = identified(units).select(*UNIT_KEY, "period", "outage").join(plant_out, ["facility", "period"])
    share = share_pct("outage", "plant_outage", 2)
    per_unit = (pairs.groupBy(*UNIT_KEY)
                .agg(F.sum(F.rint(share * F.lit(_S2))).alias("k"), F.count(share).alias("n")))
    lookup = plant_names(plants if names_from is None else names_from)
    per_name = (per_unit.join(lookup, "facility", "left")
                .filter(F.col("facilityName").isNotNull())
                .groupBy("facilityName", "generator")
                .agg(F.sum("k").alias("k"), F.sum("n").alias("n"))
                .select("facilityName", "generator",
                        _mean_of_rounded("k", "n", _S2).alias("contribution_pct")))
    out = per_name.orderBy(F.col("contribution_pct").desc_nulls_last(), "facilityName", "generator")
    return out.limit(limit) if limit is not None else out


GENERATOR_CONTRIBUTION_SQL = f"""
WITH names AS ({PLANT_NAMES_SQL}),
pairs AS (
  SELECT u.facility, u.generator,
         round_even(u.outage / p.outage * 100.0 * 100.0, 0) / 100.0 AS share
  FROM unit_outages u JOIN plant_outages p ON u.facility = p.facility AND u.period = p.period
  WHERE p.outage > 0 AND u.generator IS NOT NULL
)
SELECT n.facilityName, pairs.generator,
       sum(round_even(share * 100.0, 0)) / (count(share) * 100.0) AS contribution_pct
FROM pairs JOIN names n USING (facility)
GROUP BY ALL
ORDER BY contribution_pct DESC NULLS LAST, n.facilityName, pairs.generator LIMIT 10
"""


def single_generator_outage(units: DataFrame, plants: DataFrame, limit: int | None = 10,
                            above: float = 0.9) -> DataFrame:
    """Units carrying on average more than ``above`` of their plant's summed unit outage,
    over plant-days where that sum is positive.

    The plant-day total is a window sum partitioned by (facility, period), so rows
    are shuffled once by plant-day and never joined back.
    """
    day = Window.partitionBy("facility", "period")
    total = F.coalesce(F.sum("outage").over(day), F.lit(0.0))
    shares = (units.select(*UNIT_KEY, "outage", total.alias("day_total"))
              .filter(F.col("day_total") > 0)
              .filter(F.col("generator").isNotNull())
              .select(*UNIT_KEY, F.try_divide(F.col("outage"), F.col("day_total")).alias("share")))
    means = (shares.groupBy(*UNIT_KEY).agg(F.avg("share").alias("mean_share"))
             .filter(F.col("mean_share") > F.lit(above)))
    order = [F.col("mean_share").desc(), "facility", "generator"]
    top = means.orderBy(*order)
    if limit is not None:
        top = top.limit(limit)
    return (names_for_top(top, plants).orderBy(*order)
            .select("facilityName", "generator",
                    rnd(F.col("mean_share") * F.lit(100.0), 2).alias("share_pct")))


SINGLE_GENERATOR_OUTAGE_SQL = f"""
WITH names AS ({PLANT_NAMES_SQL}),
tot AS (
  SELECT facility, generator, outage,
         coalesce(sum(outage) OVER (PARTITION BY facility, period), 0.0) AS day_total
  FROM unit_outages
), m AS (
  SELECT facility, generator, avg(outage / day_total) AS mean_share
  FROM tot WHERE day_total > 0 AND generator IS NOT NULL GROUP BY ALL
  HAVING avg(outage / day_total) > 0.9
)
SELECT n.facilityName, m.generator, round_even(m.mean_share * 100.0 * 100.0, 0) / 100.0 AS share_pct
FROM m LEFT JOIN names n USING (facility)
ORDER BY m.mean_share DESC, m.facility, m.generator LIMIT 10
"""


def _national_day(national: DataFrame, day) -> DataFrame:
    """The day's national row, first in order of capacity, outage, percentOutage."""
    return (national.filter(F.col("period") == F.lit(day).cast("date"))
            .groupBy("period")
            .agg(first_in_order("capacity", "outage", "percentOutage").alias("r"))
            .select("period", F.col("r.outage").alias("national_outage_mw")))


def contribution_by_date(plants: DataFrame, national: DataFrame, date) -> DataFrame:
    """Every plant row's share of national outage on one date.

    Shares are 0.0 unless national outage is positive; empty when either table
    lacks the day.  The national side is one row (grouped on the single date), so
    broadcasting it is bounded.
    """
    if date is None:
        raise ValueError("contribution_by_date needs a date")
    nat = F.broadcast(_national_day(national, date))
    n = F.col("national_outage_mw")
    day_rows = plants.filter(F.col("period") == F.lit(date).cast("date"))
    return (day_rows.join(nat, "period")
            .select("facilityName", "outage",
                    F.when(n > 0, share_pct("outage", "national_outage_mw", 2))
                    .otherwise(F.lit(0.0)).alias("contribution_pct"),
                    "national_outage_mw")
            .orderBy(F.col("contribution_pct").desc_nulls_last(), "facilityName"))


CONTRIBUTION_BY_DATE_SQL = """
WITH nat AS (
  SELECT period, outage AS national_outage_mw FROM (
    SELECT period, outage, row_number() OVER (PARTITION BY period
           ORDER BY capacity NULLS FIRST, outage NULLS FIRST, percentOutage NULLS FIRST) AS rn
    FROM national_outages WHERE period = DATE '2024-04-10'
  ) WHERE rn = 1
)
SELECT p.facilityName, p.outage,
       CASE WHEN nat.national_outage_mw > 0
            THEN round_even(p.outage / nat.national_outage_mw * 100.0 * 100.0, 0) / 100.0
            ELSE 0.0 END AS contribution_pct,
       nat.national_outage_mw
FROM plant_outages p JOIN nat ON p.period = nat.period
ORDER BY contribution_pct DESC NULLS LAST, p.facilityName
"""


def _plant_national_pairs(plants: DataFrame, national: DataFrame) -> DataFrame:
    nat = (national.filter(F.col("outage") > 0)
           .select("period", F.col("outage").alias("national_outage")))
    # The national side is one row per reported day (a few repeats): its size is
    # bounded by the calendar, and adaptive execution broadcasts it.
    return plants.select("facilityName", "period", "outage").join(nat, "period")


def avg_contribution(plants: DataFrame, national: DataFrame, limit: int | None = 10) -> DataFrame:
    """Each plant name's mean daily share of national outage (rows at 4 dp, mean at 2 dp),
    over days national outage was positive."""
    share = share_pct("outage", "national_outage", 4)
    per_name = (_plant_national_pairs(plants, national).groupBy("facilityName")
                .agg(F.sum(F.rint(share * F.lit(_S4))).alias("k"), F.count(share).alias("n"))
                .select("facilityName",
                        rnd(_mean_of_rounded("k", "n", _S4), 2).alias("avg_contribution_pct")))
    out = per_name.orderBy(F.col("avg_contribution_pct").desc_nulls_last(), "facilityName")
    return out.limit(limit) if limit is not None else out


AVG_CONTRIBUTION_SQL = """
WITH pairs AS (
  SELECT p.facilityName, round_even(p.outage / n.outage * 100.0 * 10000.0, 0) / 10000.0 AS share
  FROM plant_outages p JOIN national_outages n ON p.period = n.period
  WHERE n.outage > 0
)
SELECT facilityName,
       round_even(sum(round_even(share * 10000.0, 0)) / (count(share) * 10000.0) * 100.0, 0) / 100.0 AS avg_contribution_pct
FROM pairs GROUP BY facilityName
ORDER BY avg_contribution_pct DESC NULLS LAST, facilityName LIMIT 10
"""


def spike_contributors(plants: DataFrame, national: DataFrame, threshold: float = 10.0,
                       limit: int | None = 10) -> DataFrame:
    """Mean plant-name share (%) of national outage on days whose national percentage is
    strictly above ``threshold``; rows rounded to 2 dp, mean unrounded."""
    spikes = national.filter((F.col("percentOutage") > F.lit(threshold)) & (F.col("outage") > 0))
    share = share_pct("outage", "national_outage", 2)
    per_name = (_plant_national_pairs(plants, spikes).groupBy("facilityName")
                .agg(F.sum(F.rint(share * F.lit(_S2))).alias("k"), F.count(share).alias("n"))
                .select("facilityName", _mean_of_rounded("k", "n", _S2).alias("contribution_pct")))
    out = per_name.orderBy(F.col("contribution_pct").desc_nulls_last(), "facilityName")
    return out.limit(limit) if limit is not None else out


SPIKE_CONTRIBUTORS_SQL = """
WITH pairs AS (
  SELECT p.facilityName, round_even(p.outage / n.outage * 100.0 * 100.0, 0) / 100.0 AS share
  FROM plant_outages p JOIN national_outages n ON p.period = n.period
  WHERE n.percentOutage > 10.0 AND n.outage > 0
)
SELECT facilityName, sum(round_even(share * 100.0, 0)) / (count(share) * 100.0) AS contribution_pct
FROM pairs GROUP BY facilityName
ORDER BY contribution_pct DESC NULLS LAST, facilityName LIMIT 10
"""


def unit_share_by_date(units: DataFrame, plants: DataFrame, date) -> DataFrame:
    """Each unit row's share of its plant's reported outage on one date.

    The plant outage of the day is the plant row first in order of outage,
    capacity, percentOutage, facilityName; 0.0 unless that outage is positive.
    """
    d = F.lit(date).cast("date")
    plant_day = (plants.filter(F.col("period") == d).groupBy("facility")
                 .agg(first_value_nulls_first("outage").alias("plant_outage_mw")))
    p = F.col("plant_outage_mw")
    return (units.filter(F.col("period") == d).join(plant_day, "facility")
            .select("facility", "generator", "outage", "plant_outage_mw",
                    F.when(p > 0, share_pct("outage", "plant_outage_mw", 2))
                    .otherwise(F.lit(0.0)).alias("share_pct")))


UNIT_SHARE_BY_DATE_SQL = """
WITH p AS (
  SELECT facility, outage AS plant_outage_mw FROM (
    SELECT facility, outage, row_number() OVER (PARTITION BY facility
           ORDER BY outage NULLS FIRST, capacity NULLS FIRST, percentOutage NULLS FIRST, facilityName NULLS FIRST) AS rn
    FROM plant_outages WHERE period = DATE '2024-04-10'
  ) WHERE rn = 1
)
SELECT u.facility, u.generator, u.outage, p.plant_outage_mw,
       CASE WHEN p.plant_outage_mw > 0
            THEN round_even(u.outage / p.plant_outage_mw * 100.0 * 100.0, 0) / 100.0
            ELSE 0.0 END AS share_pct
FROM unit_outages u JOIN p USING (facility)
WHERE u.period = DATE '2024-04-10'
"""
