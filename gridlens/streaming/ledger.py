"""Streaming ingest of all three datasets in steps, with a ledger of what each step added.

One stream reads the landing folder and feeds the three stored tables. A micro-batch first
stores the rows that each table lacks, then appends them, then enters them in the ledger.
If it stops in between, it is replayed from the stored rows: none is lost, added or counted
twice.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens import schemas
from gridlens.operators.build import type_records
from gridlens.plans.refresh import append_new_rows, rows_to_append
from gridlens.sources.tables import append_rows, read_table
from gridlens.streaming.sinks import batch_folder_sink, committed_attempts, emitted_rows, run_available
from gridlens.streaming.source import answered_records, page_stream

FED = (schemas.PLANT, schemas.UNIT, schemas.NATIONAL)
ENTRY = "step string, table_name string, pages long, rows_added long"
CLOSING = "step string, table_name string, rows_after long, closed_at timestamp"


def added_rows(batch: DataFrame, batch_id: int, grain: schemas.Grain, table: str, progress: str) -> DataFrame:
    """Append a micro-batch's new rows to a table; returns them, also when the batch is replayed."""
    spark, folder = batch.sparkSession, f"{progress}/added/{grain.table}/batch={batch_id}"
    replayed = committed_attempts(spark, folder)
    if not replayed:
        typed = type_records(answered_records(batch, grain.dataset), grain).persist()  # bodies are parsed once
        rows_to_append(typed, table, grain).write.parquet(f"{folder}/attempt={uuid.uuid4().hex[:12]}")
        typed.unpersist()
    added = spark.read.schema(grain.schema).parquet(committed_attempts(spark, folder)[0])
    if replayed:
        append_new_rows(added, table, grain)  # those that the stopped attempt had not appended yet
    else:
        append_rows(added, table, grain)
    return added


def ledger_sink(tables: dict[str, str], progress: str, step: str):
    """A ``foreachBatch`` function that feeds the stored tables and enters the batch in the ledger."""
    entries = batch_folder_sink(f"{progress}/entries")

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        pages = {r["dataset"]: r["count"] for r in batch.groupBy("dataset").count().collect()}  # three datasets
        with ThreadPoolExecutor(len(FED)) as pool:  # the tables' many small jobs run side by side
            added = pool.map(lambda g: added_rows(batch, batch_id, g, tables[g.table], progress).count(), FED)
            rows = [(step, g.table, pages.get(g.dataset, 0), n) for g, n in zip(FED, added)]
        entries(spark.createDataFrame(rows, ENTRY), batch_id)
    return write


def ingest_step(spark: SparkSession, landing: str, tables: dict[str, str], progress: str, step: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Take in everything landed since the last step, then stop; returns the ledger so far.

    ``tables`` maps table names to written tables. ``progress`` keeps the stream's progress and
    the ledger between steps; after a stop, run the same step again.
    """
    run_available(page_stream(spark, landing, max_files_per_trigger=max_files_per_trigger),
                  ledger_sink(tables, progress, step), f"{progress}/checkpoint", "append")
    sizes = [read_table(spark, tables[g.table], g).agg(F.count(F.lit(1)).alias("rows_after"))
             .select(F.lit(step).alias("step"), F.lit(g.table).alias("table_name"), "rows_after",
                     F.current_timestamp().alias("closed_at")) for g in FED]
    reduce(DataFrame.unionByName, sizes).coalesce(1).write.mode("append").parquet(f"{progress}/closings")
    return ledger(spark, progress)


def ledger(spark: SparkSession, progress: str) -> DataFrame:
    """One row per finished step and table: pages landed, rows added, and the table's rows after it."""
    entries = emitted_rows(spark, f"{progress}/entries", spark.createDataFrame([], ENTRY).schema)
    sums = entries.groupBy("step", "table_name").agg(F.sum("pages").alias("pages"), F.sum("rows_added").alias("rows_added"))
    ends = spark.read.schema(CLOSING).parquet(f"{progress}/closings").groupBy("step", "table_name").agg(
        F.max_by("rows_after", "closed_at").alias("rows_after"))
    none = F.lit(0).cast("long")
    return ends.join(sums, ["step", "table_name"], "left").select(
        "step", "table_name", F.coalesce("pages", none).alias("pages"), F.coalesce("rows_added", none).alias("rows_added"), "rows_after")
