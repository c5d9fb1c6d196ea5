"""Intermediate tables in the folder all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlens.sources import paths


def stored(frame: DataFrame, name: str) -> DataFrame:
    """Write the rows once as Parquet in a new shared folder and read them back.

    Later steps start from those files: nothing before them runs again, and no
    executor's loss can take them away.
    """
    spark = frame.sparkSession
    path = paths.scratch_path(spark, name)
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


#: Narrow rows (ids, short terms) broadcast at most: some tens of MB.
BROADCAST_ROWS = 500_000


def light(frame: DataFrame, made_of: DataFrame | None = None) -> DataFrame:
    """A stored frame of narrow rows, marked for broadcast if it has at most `BROADCAST_ROWS`.

    Joined with texts, a light frame spares shuffling them; a larger one is joined by a
    shuffle, with the same result. Where rows hold lists, `made_of` has a row per element
    and is counted instead.
    """
    rows = frame if made_of is None else made_of
    return F.broadcast(frame) if rows.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS else frame
