"""National-level analyses.

The national table holds one row per reported day (with rare repeats), so its
size is bounded by the calendar rather than by the fleet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlens.functions import day_text, first_in_order, mean_exact, month_key, offline, rounded_mean
from gridlens.operators.runs import day_streaks


def national_by_month(national: DataFrame) -> DataFrame:
    """Mean national % per calendar month ('Jan'..'Dec'), pooled over years."""
    return (national.groupBy(F.month("period").alias("m"))
            .agg(rounded_mean("percentOutage", 2).alias("avg_pct_outage"),
                 F.min("period").alias("any_day"))
            .orderBy("m")
            .select(F.date_format("any_day", "MMM").alias("month"), "avg_pct_outage"))


NATIONAL_BY_MONTH_SQL = """
SELECT strftime(min(period), '%b') AS month,
       round_even(sum(round_even(percentOutage * 10000.0, 0)) / (count(percentOutage) * 10000.0) * 100.0, 0) / 100.0 AS avg_pct_outage
FROM national_outages GROUP BY month(period) ORDER BY month(period)
"""


def national_by_year(national: DataFrame) -> DataFrame:
    """Mean national outage (MW) and % per calendar year."""
    return (national.groupBy(F.year("period").cast("long").alias("year"))
            .agg(rounded_mean("outage", 2).alias("avg_outage_mw"),
                 rounded_mean("percentOutage", 2).alias("avg_pct_outage"))
            .orderBy("year"))


NATIONAL_BY_YEAR_SQL = """
SELECT CAST(year(period) AS BIGINT) AS year,
       round_even(sum(round_even(outage * 10000.0, 0)) / (count(outage) * 10000.0) * 100.0, 0) / 100.0 AS avg_outage_mw,
       round_even(sum(round_even(percentOutage * 10000.0, 0)) / (count(percentOutage) * 10000.0) * 100.0, 0) / 100.0 AS avg_pct_outage
FROM national_outages GROUP BY 1 ORDER BY 1
"""


def national_year_month(national: DataFrame) -> DataFrame:
    """Mean national outage (MW, %) per year-month, and distinct days reported."""
    return (national.groupBy(month_key("period").alias("month"))
            .agg(rounded_mean("outage", 2).alias("avg_outage_mw"),
                 rounded_mean("percentOutage", 2).alias("avg_pct_outage"),
                 F.count_distinct("period").alias("days")))


NATIONAL_YEAR_MONTH_SQL = """
SELECT strftime(period, '%Y-%m') AS month,
       round_even(sum(round_even(outage * 10000.0, 0)) / (count(outage) * 10000.0) * 100.0, 0) / 100.0 AS avg_outage_mw,
       round_even(sum(round_even(percentOutage * 10000.0, 0)) / (count(percentOutage) * 10000.0) * 100.0, 0) / 100.0 AS avg_pct_outage,
       count(DISTINCT period) AS days
FROM national_outages GROUP BY 1
"""


def national_yoy_change(national: DataFrame) -> DataFrame:
    """Unrounded yearly mean national % and its change from the previous calendar year."""
    yearly = (national.groupBy(F.year("period").cast("long").alias("year"))
              .agg(mean_exact("percentOutage").alias("avg_pct_outage")))
    prev = yearly.select((F.col("year") + 1).alias("year"), F.col("avg_pct_outage").alias("prev"))
    return (yearly.join(prev, "year", "left")
            .select("year", "avg_pct_outage",
                    (F.col("avg_pct_outage") - F.col("prev")).alias("change_pct_points")))


NATIONAL_YOY_CHANGE_SQL = """
WITH y AS (
  SELECT CAST(year(period) AS BIGINT) AS year,
         sum(round_even(percentOutage * 10000.0, 0)) / (count(percentOutage) * 10000.0) AS avg_pct_outage
  FROM national_outages GROUP BY 1
)
SELECT y.year, y.avg_pct_outage, y.avg_pct_outage - p.avg_pct_outage AS change_pct_points
FROM y LEFT JOIN y p ON p.year = y.year - 1
"""


def one_row_per_day(national: DataFrame) -> DataFrame:
    """National rows reduced to one per day: first in order of capacity, outage, percentOutage."""
    return (national.groupBy("period")
            .agg(first_in_order("capacity", "outage", "percentOutage").alias("r"))
            .select("period", "r.capacity", "r.outage", "r.percentOutage"))


def national_rolling_7d(national: DataFrame, days: int = 7) -> DataFrame:
    """Trailing ``days``-day mean of national outage for every reported day.

    Each day's row is sent to the ``days`` windows it belongs to and the windows are
    aggregated by their end day: equi-joins and grouping only, no ordered window.
    Missing days are absent from a window, not zero.
    """
    daily = one_row_per_day(national).select("period", "outage")
    spread = daily.select(F.explode(F.sequence(F.col("period"), F.date_add("period", days - 1))).alias("end"),
                          "outage")
    windows = (spread.groupBy("end")
               .agg(mean_exact("outage").alias("rolling_7d_mw"),
                    F.count("outage").alias("days_in_window")))
    return (daily.join(windows, daily["period"] == windows["end"])
            .select("period", F.col("outage").alias("outage_mw"), "rolling_7d_mw", "days_in_window"))


NATIONAL_ROLLING_7D_SQL = """
WITH d AS (
  SELECT period, outage FROM (
    SELECT period, outage, row_number() OVER (PARTITION BY period
           ORDER BY capacity NULLS FIRST, outage NULLS FIRST, percentOutage NULLS FIRST) AS rn
    FROM national_outages) WHERE rn = 1
)
SELECT a.period, a.outage AS outage_mw,
       sum(round_even(b.outage * 10000.0, 0)) / (count(b.outage) * 10000.0) AS rolling_7d_mw,
       count(b.outage) AS days_in_window
FROM d a JOIN d b ON b.period BETWEEN a.period - INTERVAL 6 DAY AND a.period
GROUP BY a.period, a.outage
"""


BROADCAST_DAYS = 10_000


def _top_days(national: DataFrame, limit: int | None) -> DataFrame:
    """The ``limit`` national rows with the largest outage (all rows when None).

    Up to ``BROADCAST_DAYS`` rows are broadcast; more are left to adaptive execution.
    """
    order = [F.col("outage").desc(), F.col("period").asc(), F.col("percentOutage").asc_nulls_first()]
    rows = national.filter(F.col("outage").isNotNull())
    if limit is not None:
        rows = rows.orderBy(*order).limit(limit)
    top = rows.select("period", F.col("outage").alias("national_outage_mw"), "percentOutage")
    return F.broadcast(top) if limit is not None and limit <= BROADCAST_DAYS else top


def peak_national_days(national: DataFrame, plants: DataFrame, limit: int | None = 10) -> DataFrame:
    """The ``limit`` worst national rows, each with its offline plants.

    The limit counts national rows, not output rows; a day with no offline plant
    keeps one row with null plant columns.  The top days (at most ``limit`` rows)
    are broadcast to cut the plant table to those days before the join.
    """
    top = _top_days(national, limit)
    down = (plants.filter(offline()).join(top.select("period").distinct(), "period", "left_semi")
            .select("period", "facilityName", F.col("outage").alias("facility_outage_mw")))
    return (top.join(down, "period", "left")
            .orderBy(F.col("national_outage_mw").desc(), "period", F.col("facilityName").asc_nulls_last())
            .select(day_text("period").alias("period"), "national_outage_mw", "percentOutage",
                    "facilityName", "facility_outage_mw"))


PEAK_NATIONAL_DAYS_SQL = """
WITH top AS (
  SELECT period, outage AS national_outage_mw, percentOutage FROM national_outages
  WHERE outage IS NOT NULL
  ORDER BY outage DESC, period, percentOutage NULLS FIRST LIMIT 10
)
SELECT strftime(t.period, '%Y-%m-%d') AS period, t.national_outage_mw, t.percentOutage,
       p.facilityName, p.outage AS facility_outage_mw
FROM top t LEFT JOIN plant_outages p ON p.period = t.period AND p.outage > 0
ORDER BY t.national_outage_mw DESC, t.period, p.facilityName NULLS LAST
"""


def peak_unit_days(national: DataFrame, units: DataFrame, limit: int | None = 10) -> DataFrame:
    """The ``limit`` worst national rows, each with its offline unit rows (repeats included)."""
    top = _top_days(national, limit)
    down = (units.filter(offline()).join(top.select("period").distinct(), "period", "left_semi")
            .select("period", "facility", "generator", F.col("outage").alias("unit_outage_mw")))
    return (top.join(down, "period", "left")
            .select("period", "national_outage_mw", "facility", "generator", "unit_outage_mw"))


PEAK_UNIT_DAYS_SQL = """
WITH top AS (
  SELECT period, outage AS national_outage_mw, percentOutage FROM national_outages
  WHERE outage IS NOT NULL
  ORDER BY outage DESC, period, percentOutage NULLS FIRST LIMIT 10
)
SELECT t.period, t.national_outage_mw, u.facility, u.generator, u.outage AS unit_outage_mw
FROM top t LEFT JOIN unit_outages u ON u.period = t.period AND u.outage > 0
"""


def spike_streaks(national: DataFrame, threshold: float = 10.0) -> DataFrame:
    """Runs of consecutive calendar days whose national % stayed strictly above ``threshold``."""
    days = (national.groupBy("period")
            .agg(F.max(F.col("percentOutage") > F.lit(threshold)).alias("spike"),
                 F.max("percentOutage").alias("peak_pct"))
            .filter(F.col("spike")))
    return day_streaks(days.select("period", "peak_pct"), "peak_pct")


SPIKE_STREAKS_SQL = """
WITH d AS (
  SELECT period, max(percentOutage) AS peak_pct FROM national_outages
  GROUP BY period HAVING bool_or(percentOutage > 10.0)
), g AS (
  SELECT period, peak_pct, period - CAST(row_number() OVER (ORDER BY period) AS INTEGER) AS island FROM d
)
SELECT min(period) AS start_period, max(period) AS end_period, count(*) AS days, max(peak_pct) AS peak_pct
FROM g GROUP BY island
"""
