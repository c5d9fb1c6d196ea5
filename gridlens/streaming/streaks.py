"""Live watch of units out of service: current and longest runs of offline rows.

What is kept per unit is one narrow row a month: how its offline runs begin, end and peak in
that month. Months join up to the unit's runs in a single pass, so a late page costs the
months it touches, not the unit's history, and a unit with many rows spreads over its months.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridlens import schemas
from gridlens.functions import month_key, offline
from gridlens.operators.dealing import task_count
from gridlens.plans.units import UNIT_KEY, UNIT_ORDER, identified
from gridlens.sources.tables import read_table
from gridlens.streaming.ingest import STREAM_REFRESH_UNITS_SQL
from gridlens.streaming.ledger import added_rows
from gridlens.streaming.sinks import BATCH, batch_folder_sink, latest_state, run_available, write_pack

MONTH_KEY_COLUMNS = [*UNIT_KEY, "month"]


def _month() -> F.Column:
    return F.coalesce(month_key("period"), F.lit("")).alias("month")  # rows without a period come first


def month_runs(units: DataFrame) -> DataFrame:
    """How each unit's runs of offline rows lie within each month.

    Per unit and month: ``longest`` run, ``first_days`` before the first online row, ``last_days``
    after the last one and the day they began (``last_since``), whether the month has no online
    row (``unbroken``), and its latest period. Rows are ordered as for the longest streak.
    """
    # Running figures over one sort; the last row of a month then holds the month's, and nothing is grouped.
    order = Window.partitionBy(*MONTH_KEY_COLUMNS).orderBy(*UNIT_ORDER)
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = identified(units).select(*UNIT_KEY, _month(), *UNIT_ORDER)
    placed = (rows.repartition(task_count(units), *MONTH_KEY_COLUMNS)
              .withColumns({"place": F.count(F.lit(1)).over(so_far), "next": F.lead(F.lit(1)).over(order)})
              .withColumn("online", F.coalesce(F.max(F.when(offline(), None).otherwise(F.col("place"))).over(so_far), F.lit(0)))
              .withColumn("days", F.col("place") - F.col("online")))
    return (placed.withColumns({
                "longest": F.max("days").over(so_far),
                "first_days": F.max(F.when(F.col("online") == 0, F.col("days")).otherwise(0)).over(so_far),
                "since": F.max(F.when(F.col("days") == 1, F.col("period"))).over(so_far)})  # a run's first row; periods ascend
            .where(F.col("next").isNull())
            .select(*MONTH_KEY_COLUMNS, "longest", "first_days", F.col("days").alias("last_days"),
                    F.when(F.col("days") > 0, F.col("since")).alias("last_since"), (F.col("online") == 0).alias("unbroken"),
                    F.col("period").alias("last_period")))


def unit_runs(months: DataFrame) -> DataFrame:
    """Months of :func:`month_runs` joined up: each unit's longest and current run; units never offline are absent."""
    start = F.struct(F.lit(0).cast("long").alias("longest"), F.lit(0).cast("long").alias("days"),
                     F.lit(None).cast("date").alias("since"))

    def join_up(so_far, month):
        carried = month["unbroken"] & (so_far["days"] > 0)
        return F.struct(
            F.greatest(so_far["longest"], month["longest"], so_far["days"] + month["first_days"]).alias("longest"),
            (month["last_days"] + F.when(carried, so_far["days"]).otherwise(0)).alias("days"),
            F.when(carried, so_far["since"]).otherwise(month["last_since"]).alias("since"))

    fields = [c for c in months.columns if c not in UNIT_KEY]
    return (months.groupBy(*UNIT_KEY)
            .agg(F.array_sort(F.collect_list(F.struct("month", *(c for c in fields if c != "month")))).alias("months"),
                 F.max("last_period").alias("last_period"))  # at most one entry a calendar month
            .withColumn("run", F.aggregate("months", start, join_up)).where("run.longest > 0")
            .select(*UNIT_KEY, F.col("run.longest").alias("longest_days"), F.col("run.days").alias("current_days"),
                    F.col("run.since").alias("current_since"), "last_period"))


def streak_sink(table: str, progress: str):
    """A ``foreachBatch`` function that appends new unit rows and measures the months they touch again."""
    runs = batch_folder_sink(f"{progress}/runs", MONTH_KEY_COLUMNS)

    def write(batch: DataFrame, batch_id: int) -> None:
        touched = added_rows(batch, batch_id, schemas.UNIT, table, progress).select(*UNIT_KEY, _month()).distinct()
        months = [r[0] or None for r in touched.select("month").distinct().collect()]  # bounded by the calendar
        units = read_table(batch.sparkSession, table, schemas.UNIT, months=months).withColumn("month", _month())
        runs(month_runs(units.join(touched, MONTH_KEY_COLUMNS, "left_semi")), batch_id)
    return write


def stream_offline_streaks(spark: SparkSession, pages: DataFrame, table: str, progress: str) -> DataFrame:
    """Take in every page landed since the last call, then return each unit's runs.

    ``table`` is a written unit table that only this stream feeds; ``progress`` keeps the
    stream's progress and the units' months between calls. The first call measures the stored
    history. Late pages may lengthen or split earlier runs; the order in which pages land, a page
    delivered again and a stop inside a step change nothing.
    """
    state = month_runs(read_table(spark, table, schemas.UNIT).limit(0)).schema
    first = read_table(spark, table, schemas.UNIT)
    write_pack(month_runs(first).withColumn(BATCH, F.lit(-1).cast("long")), f"{progress}/runs", -1)
    run_available(pages, streak_sink(table, progress), f"{progress}/checkpoint", "append")
    return unit_runs(latest_state(spark, f"{progress}/runs", state, MONTH_KEY_COLUMNS))


# Equivalent SQL (DuckDB) over views named after the tables: the runs of the unit table that the stream ends with.
STREAM_OFFLINE_STREAKS_SQL = f"""
WITH tagged AS (
  SELECT facility, generator, period, outage > 0 AS off,
         sum(CASE WHEN outage > 0 THEN 0 ELSE 1 END) OVER (
           PARTITION BY facility, generator
           ORDER BY period NULLS FIRST, capacity NULLS FIRST, outage NULLS FIRST, percentOutage NULLS FIRST
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run
  FROM ({STREAM_REFRESH_UNITS_SQL}) WHERE generator IS NOT NULL
), runs AS (
  SELECT facility, generator, run, count(*) FILTER (WHERE off) AS days, min(period) FILTER (WHERE off) AS since,
         max(period) AS last_period
  FROM tagged GROUP BY ALL
)
SELECT facility, generator, max(days) AS longest_days, arg_max(days, run) AS current_days,
       arg_max_null(since, run) AS current_since, max(last_period) AS last_period
FROM runs GROUP BY ALL HAVING max(days) > 0
"""
