"""Gaps and islands: runs of offline rows, outage episodes, coverage gaps.

Every window here is partitioned by unit or plant (never global over fact rows),
so work spreads over as many tasks as there are units, and a large site made of
many small units does not concentrate in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridlens.functions import sum_exact


def longest_offline_run(df: DataFrame, keys: list[str], order: list[str],
                        name: str = "streak_days") -> DataFrame:
    """Longest run of adjacent offline rows (outage > 0) per group of ``keys``.

    Rows are ordered by ``order`` (ascending, nulls first).  A row with outage 0,
    null or negative ends a run; a missing date does not, and a repeated row counts
    each time: runs are counted in rows, not calendar days.  Groups never offline
    are absent.

    Each online row starts a new run id (a running count of online rows); the
    offline rows sharing a run id form one run.
    """
    w = (Window.partitionBy(*keys).orderBy(*order)
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    run_id = F.sum(F.when(F.col("outage") > 0, 0).otherwise(1)).over(w)
    tagged = df.select(*keys, "outage", run_id.alias("run_id"))
    return (tagged.filter(F.col("outage") > 0)
            .groupBy(*keys, "run_id").agg(F.count(F.lit(1)).alias("n"))
            .groupBy(*keys).agg(F.max("n").alias(name)))


def offline_episodes(units: DataFrame, keys: list[str]) -> DataFrame:
    """Outage episodes per unit, on calendar days.

    A day is offline when any of its rows has outage > 0.  An episode is a maximal
    run of offline days on consecutive calendar dates: an online day or a missing
    day ends it.  Among offline days, ``period - row_number`` is constant exactly
    within such a run.
    """
    days = (units.groupBy(*keys, "period")
            .agg(F.max("outage").alias("day_peak"), F.max(F.col("outage") > 0).alias("is_off"))
            .filter(F.col("is_off")))
    w = Window.partitionBy(*keys).orderBy("period")
    island = F.date_sub(F.col("period"), F.row_number().over(w).cast("int"))
    return (days.withColumn("island", island)
            .groupBy(*keys, "island")
            .agg(F.min("period").alias("start_period"), F.max("period").alias("end_period"),
                 F.count(F.lit(1)).alias("days"), F.max("day_peak").alias("peak_outage_mw"),
                 sum_exact("day_peak").alias("mw_days"))
            .drop("island"))


def coverage_gaps(units: DataFrame, keys: list[str]) -> DataFrame:
    """Every run of missing calendar days strictly inside a unit's reported span."""
    days = units.select(*keys, "period").distinct()
    w = Window.partitionBy(*keys).orderBy("period")
    nxt = F.lead("period").over(w)
    return (days.withColumn("next_period", nxt)
            .filter(F.date_diff("next_period", "period") > 1)
            .select(*keys,
                    F.date_add("period", 1).alias("gap_start"),
                    F.date_sub("next_period", 1).alias("gap_end"),
                    (F.date_diff("next_period", "period") - 1).cast("long").alias("gap_days")))


def day_streaks(days: DataFrame, value: str) -> DataFrame:
    """Runs of consecutive calendar days in a set of distinct days.

    ``days`` holds one row per day (column ``period``) with a measure ``value``.
    Works on a day-grained set, whose size is bounded by the calendar, not by the
    fleet: a single ordered window over it is cheap at any fleet size.
    """
    w = Window.orderBy("period")
    island = F.date_sub(F.col("period"), F.row_number().over(w).cast("int"))
    return (days.withColumn("island", island)
            .groupBy("island")
            .agg(F.min("period").alias("start_period"), F.max("period").alias("end_period"),
                 F.count(F.lit(1)).alias("days"), F.max(value).alias(value))
            .drop("island"))
