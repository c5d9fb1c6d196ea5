"""Streaming ingest of landed pages into a stored table, append-only."""

from __future__ import annotations

from pyspark.sql import DataFrame

from gridlens import schemas
from gridlens.operators.build import type_records
from gridlens.plans.refresh import append_new_rows, typed_records_sql
from gridlens.sources.pages import answered_records_sql
from gridlens.streaming.sinks import run_available
from gridlens.streaming.source import answered_records


def ingest_batch_sink(table_path: str, table):
    """A ``foreachBatch`` function appending a micro-batch's new rows to a table.

    Each batch's records are validated and typed, and only distinct rows equal to
    no stored row are appended, so stored rows are never rewritten and a replayed
    batch adds nothing.  The typed batch is kept for the two passes the append
    makes (its period span, then the rows) so page bodies are parsed once; a lost
    executor's share is recomputed from the batch's fixed source offsets.
    """
    grain = schemas.grain(table)

    def write(batch: DataFrame, batch_id: int) -> None:
        typed = type_records(batch, grain).persist()
        try:
            append_new_rows(typed, table_path, grain)
        finally:
            typed.unpersist()
    return write


def stream_into_table(pages: DataFrame, table_path: str, table, checkpoint: str) -> None:
    """Ingest every answered page of the table's dataset, whatever its run or period."""
    stream_records_into_table(answered_records(pages, schemas.grain(table).dataset), table_path, table, checkpoint)


def stream_records_into_table(records: DataFrame, table_path: str, table, checkpoint: str) -> None:
    """Ingest a stream of text records of the table's dataset, from landed pages or straight from the service."""
    run_available(records, ingest_batch_sink(table_path, table), checkpoint, "append")


def stream_refresh_sql(table: str) -> str:
    """Equivalent SQL (DuckDB): stored rows as they are, plus distinct typed records of
    every answered page of the dataset that equal no stored row."""
    grain = schemas.grain(table)
    typed = typed_records_sql(grain.dataset, answered_records_sql(grain.dataset))
    return (f"SELECT * FROM {grain.table} UNION ALL "
            f"(SELECT * FROM ({typed}) EXCEPT SELECT * FROM {grain.table})")


STREAM_REFRESH_UNITS_SQL = stream_refresh_sql("unit_outages")
STREAM_REFRESH_PLANTS_SQL = stream_refresh_sql("plant_outages")
STREAM_REFRESH_NATIONAL_SQL = stream_refresh_sql("national_outages")
