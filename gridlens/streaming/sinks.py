"""Idempotent micro-batch sinks."""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridlens.sources import paths

BATCH = "batch"
ATTEMPT = "attempt"
PACK = "upto"


def committed_attempts(spark: SparkSession, folder: str) -> list[str]:
    """The attempts under a micro-batch's folder that Spark committed."""
    attempts = [f"{folder}/{name}" for name in paths.children(spark, folder)]
    return [attempt for attempt in attempts if paths.exists(spark, f"{attempt}/_SUCCESS")]


def batch_folder_sink(path: str, key: list[str] | None = None, pack_every: int = 100):
    """A ``foreachBatch`` function writing each micro-batch to its own folder.

    Every attempt writes a new folder under ``batch=<id>``; a batch with a committed
    attempt (a replay after a failure) is skipped, and an attempt that never
    committed holds no data files, so each batch lands exactly once.

    Every ``pack_every`` batches all rows so far are written together once more, and readers
    start from there, so they open few folders however long the stream runs. With ``key``
    only the newest row of each key is packed, for sinks read through :func:`latest_state`.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        spark, folder = batch.sparkSession, f"{path}/{BATCH}={batch_id}"
        if not committed_attempts(spark, folder):
            batch.write.mode("errorifexists").parquet(f"{folder}/{ATTEMPT}={uuid.uuid4().hex[:12]}")
        if batch_id % pack_every == pack_every - 1:
            rows = emitted_rows(spark, path, batch.schema)
            write_pack(_newest(rows, key) if key else rows, path, batch_id)
    return write


def write_pack(rows: DataFrame, path: str, batch_id: int) -> None:
    """Store the rows (with their ``batch``) as everything the sink holds up to a micro-batch, once."""
    folder = f"{path}/{PACK}={batch_id}"
    if not committed_attempts(rows.sparkSession, folder):
        rows.hint("rebalance").write.parquet(f"{folder}/{ATTEMPT}={uuid.uuid4().hex[:12]}")


def emitted_rows(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Every row of the sink's committed attempts, with its micro-batch id."""
    full = T.StructType(schema.fields + [T.StructField(BATCH, T.LongType())])
    numbered = [(kind, int(number)) for kind, _, number in (n.partition("=") for n in paths.children(spark, path)) if number]
    packs = sorted((n for kind, n in numbered if kind == PACK), reverse=True)
    pack = next(((n, done[0]) for n in packs if (done := committed_attempts(spark, f"{path}/{PACK}={n}"))), None)
    done = [attempt for kind, n in numbered if kind == BATCH and (pack is None or n > pack[0])
            for attempt in committed_attempts(spark, f"{path}/{BATCH}={n}")[:1]]
    parts = [spark.read.schema(full).parquet(pack[1])] if pack else []
    if done:
        parts.append(spark.read.schema(full.add(ATTEMPT, T.StringType())).option("basePath", path).parquet(*done).drop(ATTEMPT))
    return reduce(DataFrame.unionByName, parts) if parts else spark.createDataFrame([], full)


def _newest(rows: DataFrame, key: list[str]) -> DataFrame:
    rest = [c for c in rows.columns if c not in key and c != BATCH]
    return (rows.groupBy(*key).agg(F.max_by(F.struct(*rest), BATCH).alias("_row"), F.max(BATCH).alias(BATCH))
            .select(*key, "_row.*", BATCH))


def latest_state(spark: SparkSession, path: str, schema: T.StructType, key: list[str]) -> DataFrame:
    """The newest emitted row per key (nulls equal) over all written micro-batches (update-mode output)."""
    return _newest(emitted_rows(spark, path, schema), key).select(*schema.names)


def run_available(stream_df: DataFrame, sink, checkpoint: str, mode: str = "update") -> None:
    """Process everything available now, then stop; progress and state go to ``checkpoint``."""
    q = (stream_df.writeStream.outputMode(mode).foreachBatch(sink)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()
