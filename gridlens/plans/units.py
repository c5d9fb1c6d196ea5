"""Unit-level analyses over the stored unit-day table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridlens.functions import month_key, offline, rounded_mean, sum_exact
from gridlens.operators.names import PLANT_NAMES_SQL, names_for_top, plant_names
from gridlens.operators.runs import longest_offline_run, offline_episodes

UNIT_KEY = ["facility", "generator"]
UNIT_ORDER = ["period", "capacity", "outage", "percentOutage"]


def identified(units: DataFrame) -> DataFrame:
    """Unit rows whose unit id was readable; grouping by unit leaves the others out."""
    return units.filter(F.col("generator").isNotNull())


def _top_units(counts: DataFrame, plants: DataFrame, value: str, limit: int | None) -> DataFrame:
    order = [F.col(value).desc(), "facility", "generator"]
    top = counts.orderBy(*order)
    if limit is not None:
        top = top.limit(limit)
    return (names_for_top(top, plants).orderBy(*order)
            .select("facilityName", "generator", value))


def generator_failures(units: DataFrame, plants: DataFrame, limit: int | None = 10) -> DataFrame:
    """Units with the most offline rows (outage > 0), repeats included."""
    counts = (identified(units).filter(offline())
              .groupBy(*UNIT_KEY).agg(F.count(F.lit(1)).alias("failure_days")))
    return _top_units(counts, plants, "failure_days", limit)


GENERATOR_FAILURES_SQL = f"""
WITH names AS ({PLANT_NAMES_SQL}),
counts AS (
  SELECT facility, generator, count(*) AS failure_days FROM unit_outages
  WHERE generator IS NOT NULL AND outage > 0 GROUP BY ALL
)
SELECT n.facilityName, c.generator, c.failure_days
FROM counts c LEFT JOIN names n USING (facility)
ORDER BY c.failure_days DESC, c.facility, c.generator LIMIT 10
"""


def longest_streak(units: DataFrame, plants: DataFrame, limit: int | None = 10) -> DataFrame:
    """Units with the longest run of adjacent offline rows (see ``longest_offline_run``)."""
    streaks = longest_offline_run(identified(units), UNIT_KEY, UNIT_ORDER, "streak_days")
    return _top_units(streaks, plants, "streak_days", limit)


LONGEST_STREAK_SQL = f"""
WITH names AS ({PLANT_NAMES_SQL}),
tagged AS (
  SELECT facility, generator, outage,
         sum(CASE WHEN outage > 0 THEN 0 ELSE 1 END) OVER (
           PARTITION BY facility, generator
           ORDER BY period, capacity NULLS FIRST, outage NULLS FIRST, percentOutage NULLS FIRST
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run_id
  FROM unit_outages WHERE generator IS NOT NULL
), runs AS (
  SELECT facility, generator, run_id, count(*) AS n FROM tagged WHERE outage > 0 GROUP BY ALL
), best AS (
  SELECT facility, generator, max(n) AS streak_days FROM runs GROUP BY ALL
)
SELECT n.facilityName, b.generator, b.streak_days
FROM best b LEFT JOIN names n USING (facility)
ORDER BY b.streak_days DESC, b.facility, b.generator LIMIT 10
"""


def generator_capacity(units: DataFrame, plants: DataFrame, limit: int | None = 10) -> DataFrame:
    """Units (by plant name and unit id) with the largest capacity, and their offline rows.

    Rows are first reduced per unit (max capacity, offline count), so only one row
    per unit meets the name lookup; plants sharing a name then merge.
    """
    per_unit = (identified(units).groupBy(*UNIT_KEY)
                .agg(F.max("capacity").alias("cmax"), F.count_if(offline()).alias("off")))
    named = (per_unit.join(plant_names(plants), "facility", "left")
             .filter(F.col("facilityName").isNotNull())
             .groupBy("facilityName", "generator")
             .agg(F.coalesce(F.max("cmax"), F.lit(0.0)).alias("max_capacity_mw"),
                  F.sum("off").cast("long").alias("offline_days")))
    out = named.orderBy(F.col("max_capacity_mw").desc(), "facilityName", "generator")
    return out.limit(limit) if limit is not None else out


GENERATOR_CAPACITY_SQL = f"""
WITH names AS ({PLANT_NAMES_SQL})
SELECT n.facilityName, u.generator,
       coalesce(max(u.capacity), 0.0) AS max_capacity_mw,
       CAST(count(*) FILTER (WHERE u.outage > 0) AS BIGINT) AS offline_days
FROM unit_outages u JOIN names n USING (facility)
WHERE u.generator IS NOT NULL
GROUP BY ALL
ORDER BY max_capacity_mw DESC, n.facilityName, u.generator LIMIT 10
"""


def unit_monthly_avg(units: DataFrame) -> DataFrame:
    """Per unit and month: mean outage (2 dp), offline rows and all rows."""
    return (identified(units).groupBy(*UNIT_KEY, month_key("period").alias("month"))
            .agg(rounded_mean("outage", 2).alias("avg_outage_mw"),
                 F.count_if(offline()).alias("offline_rows"),
                 F.count(F.lit(1)).alias("rows")))


UNIT_MONTHLY_AVG_SQL = """
SELECT facility, generator, strftime(period, '%Y-%m') AS month,
       round_even(sum(round_even(outage * 10000.0, 0)) / (count(outage) * 10000.0) * 100.0, 0) / 100.0 AS avg_outage_mw,
       CAST(count(*) FILTER (WHERE outage > 0) AS BIGINT) AS offline_rows,
       count(*) AS rows
FROM unit_outages WHERE generator IS NOT NULL GROUP BY ALL
"""


def unit_availability(units: DataFrame) -> DataFrame:
    """Per unit and year: share of fully online rows and capacity-weighted availability.

    Over rows with a known outage and positive capacity; outage is clipped to
    [0, capacity] for the energy measure.
    """
    clipped = F.least(F.greatest(F.col("outage"), F.lit(0.0)), F.col("capacity"))
    return (identified(units)
            .filter(F.col("outage").isNotNull() & (F.col("capacity") > 0))
            .groupBy(*UNIT_KEY, F.year("period").cast("long").alias("year"))
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_if(F.col("outage") == 0).alias("online"),
                 sum_exact(clipped).alias("lost"), sum_exact("capacity").alias("cap"))
            .select(*UNIT_KEY, "year", "rows",
                    (F.col("online") / F.col("rows")).alias("online_share"),
                    (F.lit(1.0) - F.col("lost") / F.col("cap")).alias("energy_availability")))


UNIT_AVAILABILITY_SQL = """
SELECT facility, generator, CAST(year(period) AS BIGINT) AS year, count(*) AS rows,
       count(*) FILTER (WHERE outage = 0) / count(*) AS online_share,
       1.0 - (sum(round_even(least(greatest(outage, 0.0), capacity) * 10000.0, 0)) / 10000.0)
             / (sum(round_even(capacity * 10000.0, 0)) / 10000.0) AS energy_availability
FROM unit_outages
WHERE generator IS NOT NULL AND outage IS NOT NULL AND capacity > 0
GROUP BY ALL
"""


def outage_episodes(units: DataFrame) -> DataFrame:
    """Every outage episode of every unit, on calendar days, as an event list."""
    ep = offline_episodes(identified(units), UNIT_KEY)
    return ep.select(*UNIT_KEY, "start_period", "end_period", "days", "peak_outage_mw",
                     "mw_days")


def capacity_changes(units: DataFrame) -> DataFrame:
    """Every change of a unit's reported capacity, in period order (uprates and derates)."""
    w = Window.partitionBy(*UNIT_KEY).orderBy("period", "capacity")
    rows = identified(units).filter(F.col("capacity").isNotNull()).select(*UNIT_KEY, "period", "capacity")
    return (rows.withColumn("old_capacity_mw", F.lag("capacity").over(w))
            .filter(F.col("old_capacity_mw") != F.col("capacity"))
            .select(*UNIT_KEY, "period", "old_capacity_mw",
                    F.col("capacity").alias("new_capacity_mw")))


CAPACITY_CHANGES_SQL = """
SELECT facility, generator, period, old_capacity_mw, capacity AS new_capacity_mw FROM (
  SELECT facility, generator, period, capacity,
         lag(capacity) OVER (PARTITION BY facility, generator ORDER BY period, capacity) AS old_capacity_mw
  FROM unit_outages WHERE generator IS NOT NULL AND capacity IS NOT NULL
) WHERE old_capacity_mw <> capacity
"""


def offline_units_per_day(units: DataFrame) -> DataFrame:
    """Per day: units offline, units reporting, and offline MW across the fleet.

    Two partial aggregations: per unit-day (offline flag, peak outage), then per day.
    """
    per_unit_day = (identified(units).groupBy("period", *UNIT_KEY)
                    .agg(F.max(offline()).alias("off"), F.max("outage").alias("peak")))
    return (per_unit_day.groupBy("period")
            .agg(F.count_if("off").alias("offline_units"),
                 F.count(F.lit(1)).alias("reporting_units"),
                 F.coalesce(sum_exact(F.when(F.col("off"), F.col("peak"))), F.lit(0.0)).alias("offline_mw")))


OFFLINE_UNITS_PER_DAY_SQL = """
WITH d AS (
  SELECT period, facility, generator, bool_or(outage > 0) AS off, max(outage) AS peak
  FROM unit_outages WHERE generator IS NOT NULL GROUP BY ALL
)
SELECT period, CAST(count(*) FILTER (WHERE off) AS BIGINT) AS offline_units,
       count(*) AS reporting_units,
       coalesce(sum(round_even(CASE WHEN off THEN peak END * 10000.0, 0)) / 10000.0, 0.0) AS offline_mw
FROM d GROUP BY period
"""


OUTAGE_EPISODES_SQL = """
WITH d AS (
  SELECT facility, generator, period, max(outage) AS peak FROM unit_outages
  WHERE generator IS NOT NULL GROUP BY ALL HAVING bool_or(outage > 0)
), g AS (
  SELECT *, period - CAST(row_number() OVER (PARTITION BY facility, generator ORDER BY period) AS INTEGER) AS island
  FROM d
)
SELECT facility, generator, min(period) AS start_period, max(period) AS end_period, count(*) AS days,
       max(peak) AS peak_outage_mw, sum(round_even(peak * 10000.0, 0)) / 10000.0 AS mw_days
FROM g GROUP BY facility, generator, island
"""
