"""Streaming ingest by fetch run: a run's records enter the tables once, when its last page has come.

Pages of runs that are still open are carried from one micro-batch to the next. Each micro-batch
stores what it decided (runs completed and their new rows) before it touches a table, so a stop
at any point is made good from there: no run is taken twice and none is lost.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridlens import schemas
from gridlens.functions import month_key
from gridlens.operators.build import typed_columns
from gridlens.operators.dedup import null_safe_match
from gridlens.operators.validate import missing_fields, validate_records
from gridlens.plans.refresh import append_new_rows, typed_records_sql
from gridlens.sources import paths
from gridlens.sources.pages import _records_sql, kept_pages, page_records, spread, usable_pages
from gridlens.sources.tables import append_rows, read_table
from gridlens.streaming.ledger import FED
from gridlens.streaming.sinks import batch_folder_sink, committed_attempts, emitted_rows, run_available

RUN = "run_id long, dataset string, completed_at timestamp, records long, valid_records long, rows_added long"


def completion_times(pages: DataFrame) -> DataFrame:
    """When each fetch run first had all its pages: ``run_id, completed_at``; runs that never had are absent.

    At any time the kept page of an offset is the usable one of the lowest attempt fetched so far.
    Each fetch adds what it changes in the run's counts, and running sums over these changes
    show the first time at which the counts agree. Totals agree when n times the sum of their
    squares equals the square of their sum.
    """
    total, length = F.least("p.total", F.lit(10 ** 12)).cast("decimal(18,0)"), F.col("run_length")
    on_grid = (F.when(length > 0, F.col("request_offset") % length == 0)
               & (F.col("request_offset") >= 0) & (F.col("request_offset") < F.coalesce("p.total", "run_total")))
    counts = {"grid": on_grid.cast("long"), "n": F.col("p.n_records"), "totals": F.col("p.total").isNotNull().cast("long"),
              "sum": total, "squares": (total * total).cast("decimal(38,0)")}
    run = Window.partitionBy("run_id")
    best = F.min(F.struct("attempt", "page_id", "n_records", "total"))
    fetches = (usable_pages(spread(pages))
               .withColumns({"run_length": F.max("request_length").over(run), "run_total": F.max("total").over(run)})
               .groupBy("run_id", "request_offset", "fetched_at", "run_length", "run_total").agg(best.alias("page")))
    offset = Window.partitionBy("run_id", "request_offset").orderBy("fetched_at")
    kept = fetches.withColumns({"now": F.min("page").over(offset.rowsBetween(Window.unboundedPreceding, 0)),
                                "before": F.min("page").over(offset.rowsBetween(Window.unboundedPreceding, -1))})

    def states(page: str, sign: int) -> DataFrame:
        return (kept.where(F.col(page).isNotNull()).withColumn("p", F.col(page))
                .select("run_id", "fetched_at", "run_length",
                        *((F.coalesce(c, F.lit(0)) * sign).alias(name) for name, c in counts.items())))

    changes = (states("now", 1).unionByName(states("before", -1)).groupBy("run_id", "fetched_at", "run_length")
               .agg(*(F.sum(name).alias(name) for name in counts)))
    so_far = run.orderBy("fetched_at").rowsBetween(Window.unboundedPreceding, 0)
    at = changes.select("run_id", "fetched_at", "run_length", *(F.sum(name).over(so_far).alias(name) for name in counts))
    complete = ((F.col("totals") > 0) & (F.col("totals") * F.col("squares") == F.col("sum") * F.col("sum"))
                & (F.col("n") * F.col("totals") == F.col("sum"))
                & (F.col("grid") == F.ceil(F.try_divide("n", "run_length"))))
    return at.where(complete).groupBy("run_id").agg(F.min("fetched_at").alias("completed_at"))


def _stored_once(rows, spark: SparkSession, folder: str, schema) -> DataFrame:
    """The rows that ``rows()`` gave when the folder was first committed."""
    if not committed_attempts(spark, folder):
        rows().write.parquet(f"{folder}/attempt={uuid.uuid4().hex[:12]}")
    return spark.read.schema(schema).parquet(committed_attempts(spark, folder)[0])


def _first_bringers(records: DataFrame, path: str, grain: schemas.Grain) -> DataFrame:
    """Distinct valid records that the table lacks, each with the run that brought it first."""
    typed = validate_records(records.where(F.col("dataset") == grain.dataset), grain).select(
        *typed_columns(grain), F.struct("completed_at", "run_id").alias("run"))
    rows = typed.groupBy(*grain.columns).agg(F.min("run").alias("run")).select(
        *grain.columns, F.col("run.run_id").alias("run_id"))
    months = [r[0] for r in rows.select(month_key("period")).distinct().collect()]  # bounded by the calendar
    stored = read_table(records.sparkSession, path, grain, months=months)
    return rows.join(stored, null_safe_match(rows, stored, grain.columns), "left_anti")


def taken_runs(spark: SparkSession, progress: str) -> DataFrame:
    """The log's entries: one per completed run."""
    return emitted_rows(spark, f"{progress}/log", spark.createDataFrame([], RUN).schema).drop("batch")


def waiting_pages(spark: SparkSession, progress: str, before: float = float("inf")) -> DataFrame:
    """The pages that the last micro-batch (before the given one) had at hand; those of completed runs are done with."""
    for number in sorted((int(n) for n in paths.children(spark, f"{progress}/pages") if int(n) < before), reverse=True):
        done = committed_attempts(spark, f"{progress}/pages/{number}")
        if done:
            return spark.read.schema(schemas.PAGES_SCHEMA).parquet(done[0])
    return spark.createDataFrame([], schemas.PAGES_SCHEMA)


def run_sink(tables: dict[str, str], progress: str):
    """A ``foreachBatch`` function that takes in the fetch runs that a micro-batch completes."""
    log = batch_folder_sink(f"{progress}/log")

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        taken = taken_runs(spark, progress).select("run_id")
        waiting = waiting_pages(spark, progress, batch_id).unionByName(batch.select(schemas.PAGES_SCHEMA.names))
        pages = _stored_once(lambda: waiting.join(taken, "run_id", "left_anti").select(schemas.PAGES_SCHEMA.names)
                             .dropDuplicates(["page_id"]), spark, f"{progress}/pages/{batch_id}", schemas.PAGES_SCHEMA)
        done = _stored_once(lambda: completion_times(pages), spark, f"{progress}/completed/{batch_id}",
                            "run_id long, completed_at timestamp")
        in_time = pages.join(done, "run_id").where("fetched_at <= completed_at").select(pages.columns)
        records = page_records(in_time, kept_pages(in_time)).join(done, "run_id").persist()
        added = []
        for grain in FED:
            folder = f"{progress}/rows/{grain.table}/{batch_id}"
            replayed = committed_attempts(spark, folder)
            rows = _stored_once(lambda g=grain: _first_bringers(records, tables[g.table], g), spark, folder,
                                T.StructType([*grain.schema.fields, T.StructField("run_id", T.LongType())]))
            # Only a stopped attempt may have appended some of them already.
            (append_new_rows if replayed else append_rows)(rows.drop("run_id"), tables[grain.table], grain)
            added.append(rows.groupBy("run_id").agg(F.count(F.lit(1)).alias("rows_added")))
        valid = reduce(lambda a, b: a | b, ((F.col("dataset") == g.dataset) & (F.size(missing_fields(g.fields)) == 0)
                                            for g in FED))
        counted = records.groupBy("run_id").agg(F.count(F.lit(1)).alias("records"), F.count_if(valid).alias("valid_records"))
        named = pages.groupBy("run_id").agg(F.min("dataset").alias("dataset"))
        none = F.lit(0).cast("long")
        log(done.join(named, "run_id").join(counted, "run_id", "left").join(reduce(DataFrame.unionByName, added), "run_id", "left")
            .select("run_id", "dataset", "completed_at", *(F.coalesce(c, none).alias(c) for c in (
                "records", "valid_records", "rows_added"))), batch_id)
        records.unpersist()
    return write


def stream_ingest_runs(spark: SparkSession, pages: DataFrame, tables: dict[str, str], progress: str) -> DataFrame:
    """Take in every fetch run that the pages landed since the last call complete; returns the run log.

    ``tables`` maps table names to written tables; ``progress`` keeps the stream's progress, the
    pages of open runs and the log between calls. Pages should land in the order they were
    fetched; later pages of a completed run and pages delivered again change nothing. The log has a
    row per run seen: when it was complete (null: not yet), its records, those that pass
    validation, and the rows that it was the first to bring.
    """
    run_available(pages, run_sink(tables, progress), f"{progress}/checkpoint", "append")
    taken = taken_runs(spark, progress)
    none = F.lit(0).cast("long")
    still_open = (waiting_pages(spark, progress).join(taken.select("run_id"), "run_id", "left_anti")
                  .groupBy("run_id").agg(F.min("dataset").alias("dataset"))
                  .select("run_id", "dataset", F.lit(None).cast("timestamp").alias("completed_at"),
                          none.alias("records"), none.alias("valid_records"), none.alias("rows_added")))
    return taken.unionByName(still_open)


# Equivalent SQL (DuckDB) over views named after the tables: every run is judged anew at each of its fetch times.
_JUDGED_SQL = """
SELECT * FROM (
  SELECT t.seen, p.*, TRY_CAST(json_extract_string(body, '$.response.total') AS BIGINT) AS total,
         json_array_length(json_extract(body, '$.response.data')) AS n_records
  FROM (SELECT DISTINCT run_id, fetched_at AS seen FROM outage_pages) t JOIN outage_pages p
    ON p.run_id = t.run_id AND p.fetched_at <= t.seen
  WHERE http_status = 200 AND json_valid(body) AND json_type(json_extract(body, '$.response.data')) = 'ARRAY'
  QUALIFY row_number() OVER (PARTITION BY p.run_id, t.seen, request_offset ORDER BY attempt, page_id) = 1)
"""
_RECORDS_SQL = _records_sql("""
SELECT j.*, seen AS completed_at FROM judged j JOIN (
  SELECT run_id, min(seen) AS seen FROM (
    SELECT run_id, seen FROM judged GROUP BY run_id, seen
    HAVING min(total) = max(total) AND sum(n_records) = max(total)
       AND count(*) FILTER (WHERE request_offset % request_length = 0 AND request_offset BETWEEN 0 AND total - 1)
           = ceil(max(total) / max(request_length))) GROUP BY run_id) USING (run_id, seen)""", "run_id, dataset, completed_at")


def _rows_added_sql(grain: schemas.Grain) -> str:
    typed = typed_records_sql(grain.dataset, f"SELECT * FROM records WHERE dataset = '{grain.dataset}'").replace(
        "SELECT ", "SELECT completed_at, run_id, ", 1)
    equal = " AND ".join(f"s.{c} IS NOT DISTINCT FROM r.{c}" for c in grain.columns)
    return f"""
SELECT run.run_id AS run_id, count(*) AS n FROM (
  SELECT {", ".join(grain.columns)}, min({{'completed_at': completed_at, 'run_id': run_id}}) AS run
  FROM ({typed}) r WHERE NOT EXISTS (SELECT 1 FROM {grain.table} s WHERE {equal}) GROUP BY {", ".join(grain.columns)})
GROUP BY 1"""


STREAM_INGEST_RUNS_SQL = f"""
WITH judged AS MATERIALIZED ({_JUDGED_SQL}), records AS MATERIALIZED ({_RECORDS_SQL}),
added AS ({" UNION ALL ".join(map(_rows_added_sql, FED))})
SELECT r.run_id, r.dataset, c.completed_at, coalesce(c.records, 0) AS records,
       coalesce(c.valid_records, 0) AS valid_records, coalesce(added.n, 0) AS rows_added
FROM (SELECT run_id, min(dataset) AS dataset FROM outage_pages GROUP BY run_id) r
LEFT JOIN (SELECT run_id, min(completed_at) AS completed_at, count(*) AS records, count(*) FILTER (WHERE {" OR ".join(
    f"dataset = '{g.dataset}' AND " + " AND ".join(f"{f} IS NOT NULL" for f in g.fields) for g in FED)}) AS valid_records
  FROM records GROUP BY run_id) c USING (run_id)
LEFT JOIN added USING (run_id)
"""
