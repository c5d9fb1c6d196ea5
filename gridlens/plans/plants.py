"""Plant-level analyses over the stored plant-day table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridlens.functions import (day_text, exact_sums, exact_total, month_key, offline, online, rnd, rounded_mean,
                                severity_band, sum_exact)
from gridlens.operators.runs import longest_offline_run



def worst_days(plants: DataFrame) -> DataFrame:
    """Per plant, its worst day: the row with the largest non-null outage, ties to the
    earliest period, then the smallest percentOutage.

    Each plant's largest outage is a hash aggregation; only rows carrying it are
    kept (a semi-join on one row per plant) before the tie-break, so no sort-based
    aggregation ever sees the whole table.
    """
    peak = plants.groupBy("facility").agg(F.max("outage").alias("outage")).filter(F.col("outage").isNotNull())
    rows = plants.select("facility", "period", "outage", "percentOutage").join(peak, ["facility", "outage"], "left_semi")
    return (rows.groupBy("facility")
            .agg(F.max("outage").alias("worst_day_mw"),
                 F.min(F.struct("period", "percentOutage")).alias("worst")))


def plant_summary(plants: DataFrame, limit: int | None = 10) -> DataFrame:
    """Per plant: capacity range, mean outage %, offline and online days, worst day.

    One row per (facility, facilityName) pair, so a renamed plant appears once per
    name with equal per-plant metrics; pairs are ranked by their own total outage
    (not returned), ties by facility then name.

    One hash aggregation by (facility, name) computes decomposable partials (min,
    max, scaled sums, counts); a window over the few resulting rows per plant
    combines them, and partial aggregation absorbs a plant holding many rows.  The
    worst day comes from ``worst_days`` and is joined to the ranked pairs.
    """
    short, long = exact_sums("percentOutage")
    pairs = plants.groupBy("facility", "facilityName").agg(
        F.coalesce(sum_exact("outage"), F.lit(0.0)).alias("total"),
        F.min("capacity").alias("cmin"), F.max("capacity").alias("cmax"),
        short.alias("psum"), long.alias("plong"),
        F.count("percentOutage").alias("pn"),
        F.count_if(offline()).alias("off"), F.count_if(online()).alias("on"),
    )
    w = Window.partitionBy("facility")
    mean_pct = exact_total(F.sum("psum").over(w), F.sum("plong").over(w), F.sum("pn").over(w))
    per_plant = pairs.select(
        "facility", "facilityName", "total",
        F.min("cmin").over(w).alias("min_capacity_mw"),
        F.max("cmax").over(w).alias("max_capacity_mw"),
        rnd(mean_pct, 2).alias("avg_pct_outage"),
        F.sum("off").over(w).alias("offline_days"),
        F.sum("on").over(w).alias("online_days"),
    )
    order = [F.col("total").desc(), "facility", "facilityName"]
    top = per_plant.orderBy(*order)
    if limit is not None:
        top = top.limit(limit)
    out = top.join(worst_days(plants), "facility", "left").orderBy(*order)
    return out.select(
        "facility", "facilityName", "min_capacity_mw", "max_capacity_mw", "avg_pct_outage",
        F.col("offline_days").cast("long").alias("offline_days"),
        F.col("online_days").cast("long").alias("online_days"),
        day_text("worst.period").alias("worst_day"),
        "worst_day_mw",
        rnd("worst.percentOutage", 1).alias("worst_day_pct"),
    )


PLANT_SUMMARY_SQL = """
WITH per_facility AS (
  SELECT facility,
         min(capacity) AS min_capacity_mw, max(capacity) AS max_capacity_mw,
         round_even(sum(round_even(percentOutage * 10000.0, 0)) / (count(percentOutage) * 10000.0) * 100.0, 0) / 100.0 AS avg_pct_outage,
         CAST(count(*) FILTER (WHERE outage > 0) AS BIGINT) AS offline_days,
         CAST(count(*) FILTER (WHERE outage = 0) AS BIGINT) AS online_days
  FROM plant_outages GROUP BY facility
), worst AS (
  SELECT facility, period, outage, percentOutage,
         row_number() OVER (PARTITION BY facility ORDER BY outage DESC, period ASC, percentOutage ASC NULLS FIRST) AS rn
  FROM plant_outages WHERE outage IS NOT NULL
), pairs AS (
  SELECT facility, facilityName, coalesce(sum(round_even(outage * 10000.0, 0)) / 10000.0, 0.0) AS total
  FROM plant_outages GROUP BY facility, facilityName
)
SELECT p.facility, p.facilityName, f.min_capacity_mw, f.max_capacity_mw, f.avg_pct_outage,
       f.offline_days, f.online_days,
       strftime(w.period, '%Y-%m-%d') AS worst_day, w.outage AS worst_day_mw,
       round_even(w.percentOutage * 10.0, 0) / 10.0 AS worst_day_pct
FROM pairs p JOIN per_facility f USING (facility)
LEFT JOIN worst w ON w.facility = p.facility AND w.rn = 1
ORDER BY p.total DESC, p.facility, p.facilityName
LIMIT 10
"""


def monthly_avg(plants: DataFrame) -> DataFrame:
    """Mean daily outage (MW) per plant name and 'YYYY-MM' month; plants sharing a name merge."""
    return (plants.groupBy("facilityName", month_key("period").alias("month"))
            .agg(rounded_mean("outage", 2).alias("avg_outage_mw"))
            .orderBy("facilityName", "month"))


MONTHLY_AVG_SQL = """
SELECT facilityName, strftime(period, '%Y-%m') AS month,
       round_even(sum(round_even(outage * 10000.0, 0)) / (count(outage) * 10000.0) * 100.0, 0) / 100.0 AS avg_outage_mw
FROM plant_outages GROUP BY 1, 2 ORDER BY 1, 2
"""


def plant_yearly_summary(plants: DataFrame) -> DataFrame:
    """Per plant and calendar year: offline/online days, mean %, total and peak outage."""
    return (plants.groupBy("facility", F.year("period").cast("long").alias("year"))
            .agg(F.count_if(offline()).alias("offline_days"),
                 F.count_if(online()).alias("online_days"),
                 rounded_mean("percentOutage", 2).alias("avg_pct_outage"),
                 F.coalesce(sum_exact("outage"), F.lit(0.0)).alias("total_outage_mw"),
                 F.max("outage").alias("peak_outage_mw")))


PLANT_YEARLY_SUMMARY_SQL = """
SELECT facility, CAST(year(period) AS BIGINT) AS year,
       CAST(count(*) FILTER (WHERE outage > 0) AS BIGINT) AS offline_days,
       CAST(count(*) FILTER (WHERE outage = 0) AS BIGINT) AS online_days,
       round_even(sum(round_even(percentOutage * 10000.0, 0)) / (count(percentOutage) * 10000.0) * 100.0, 0) / 100.0 AS avg_pct_outage,
       coalesce(sum(round_even(outage * 10000.0, 0)) / 10000.0, 0.0) AS total_outage_mw,
       max(outage) AS peak_outage_mw
FROM plant_outages GROUP BY 1, 2
"""


def plant_longest_streak(plants: DataFrame) -> DataFrame:
    """Longest run of adjacent offline rows per plant, from plant-day totals; no limit."""
    return longest_offline_run(
        plants, ["facility"], ["period", "facilityName", "capacity", "outage", "percentOutage"],
        name="streak_rows")


def severity_bands(plants: DataFrame) -> DataFrame:
    """Every plant-day with its severity band ('hi', 'mid', 'lo', or null)."""
    return plants.select("facility", "facilityName", "period", "percentOutage",
                         severity_band().alias("band"))


SEVERITY_BAND_SQL = """
SELECT facility, facilityName, period, percentOutage,
       CASE WHEN percentOutage >= 50 THEN 'hi' WHEN percentOutage >= 10 THEN 'mid'
            WHEN percentOutage >= 0 THEN 'lo' END AS band
FROM plant_outages
"""


def severity_band_monthly(plants: DataFrame) -> DataFrame:
    """Plant-days per (month, band); null or negative percentages fall in 'none'."""
    return (plants.groupBy(month_key("period").alias("month"),
                           F.coalesce(severity_band(), F.lit("none")).alias("band"))
            .agg(F.count(F.lit(1)).alias("plant_days")))


SEVERITY_BAND_MONTHLY_SQL = """
SELECT strftime(period, '%Y-%m') AS month,
       CASE WHEN percentOutage >= 50 THEN 'hi' WHEN percentOutage >= 10 THEN 'mid'
            WHEN percentOutage >= 0 THEN 'lo' ELSE 'none' END AS band,
       count(*) AS plant_days
FROM plant_outages GROUP BY 1, 2
"""


def top_plants_per_month(plants: DataFrame, top: int = 3) -> DataFrame:
    """The ``top`` plants by total outage in each month, ties by plant code as text.

    Totals are aggregated first (one row per plant-month), so the ranking window
    runs over the small aggregate, partitioned by month.
    """
    totals = (plants.groupBy(month_key("period").alias("month"), "facility")
              .agg(sum_exact("outage").alias("total_outage_mw")))
    w = Window.partitionBy("month").orderBy(F.col("total_outage_mw").desc_nulls_last(), "facility")
    return (totals.withColumn("rank", F.row_number().over(w))
            .filter(F.col("rank") <= top)
            .select("month", F.col("rank").cast("int"), "facility", "total_outage_mw"))


def plant_outage_anomalies(plants: DataFrame, z_limit: float = 3.0) -> DataFrame:
    """Plant-days whose outage lies more than ``z_limit`` population deviations from
    the plant's own mean.

    Mean and deviation come from one partial aggregation per plant, joined back on
    the plant code; the per-plant statistics have one row per plant.
    """
    stats = (plants.filter(F.col("outage").isNotNull()).groupBy("facility")
             .agg(F.avg("outage").alias("m"), F.stddev_pop("outage").alias("s")))
    return (plants.filter(F.col("outage").isNotNull()).join(stats, "facility")
            .filter((F.col("s") > 0) & (F.abs(F.col("outage") - F.col("m")) > F.lit(z_limit) * F.col("s")))
            .select("facility", "period", "outage", F.col("m").alias("mean_mw"),
                    ((F.col("outage") - F.col("m")) / F.col("s")).alias("z")))


TOP_PLANTS_PER_MONTH_SQL = """
SELECT month, CAST(rank AS INTEGER) AS rank, facility, total_outage_mw FROM (
  SELECT month, facility, total_outage_mw,
         row_number() OVER (PARTITION BY month ORDER BY total_outage_mw DESC NULLS LAST, facility) AS rank
  FROM (SELECT strftime(period, '%Y-%m') AS month, facility,
               sum(round_even(outage * 10000.0, 0)) / 10000.0 AS total_outage_mw
        FROM plant_outages GROUP BY 1, 2)
) WHERE rank <= 3
"""


PLANT_LONGEST_STREAK_SQL = """
WITH t AS (
  SELECT facility, outage,
         sum(CASE WHEN outage > 0 THEN 0 ELSE 1 END) OVER (
           PARTITION BY facility
           ORDER BY period, facilityName NULLS FIRST, capacity NULLS FIRST, outage NULLS FIRST, percentOutage NULLS FIRST
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run_id
  FROM plant_outages
), runs AS (SELECT facility, run_id, count(*) AS n FROM t WHERE outage > 0 GROUP BY ALL)
SELECT facility, max(n) AS streak_rows FROM runs GROUP BY facility
"""


PLANT_OUTAGE_ANOMALIES_SQL = """
WITH s AS (
  SELECT facility, avg(outage) AS m, stddev_pop(outage) AS s
  FROM plant_outages WHERE outage IS NOT NULL GROUP BY facility
)
SELECT p.facility, p.period, p.outage, s.m AS mean_mw, (p.outage - s.m) / s.s AS z
FROM plant_outages p JOIN s USING (facility)
WHERE p.outage IS NOT NULL AND s.s > 0 AND abs(p.outage - s.m) > 3 * s.s
"""
