"""Places of rows in a global order, without any task that sees all rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridlens.operators.dealing import task_count
from gridlens.sources import paths

_SLOT = "_slot"
_PART = "_part"
#: Spark numbers the rows of partition p from p * 2**33 on.
_ROW_BITS = 33


def with_total_before(df: DataFrame, order: list[Column], amount: str, total: str) -> DataFrame:
    """Add the sum of ``amount`` over all rows before each row in ``order``, which must tell rows apart.

    Rows are range-partitioned by ``order`` and written once in the shared folder. Each
    partition is summed up on its own and starts from the sums of those before it.
    """
    path = paths.scratch_path(df.sparkSession, "ordered")
    df.repartitionByRange(*order).withColumn(_PART, F.spark_partition_id()).write.parquet(path)
    rows = df.sparkSession.read.schema(T.StructType([*df.schema.fields, T.StructField(_PART, T.IntegerType())])).parquet(path)
    earlier = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    starts = (rows.groupBy(_PART).agg(F.sum(amount).alias("_n"))
              .select(_PART, F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_start")))
    inside = Window.partitionBy(_PART).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (rows.withColumn(total, F.coalesce(F.sum(amount).over(inside), F.lit(0))).join(F.broadcast(starts), _PART)
            .select(*df.columns, (F.col("_start") + F.col(total)).alias(total)))


def with_positions(df: DataFrame, order: list[Column], position: str = "position") -> DataFrame:
    """Add each row's place, from 1, in ``order``.

    Rows are range-partitioned and sorted by ``order``, written once in the shared folder,
    and numbered within their partition; a partition's rows then start after those of all
    partitions before it. Only one count per partition is ever put in a single window.

    ``order`` should tell rows apart: rows that tie in all of it share a partition and get
    their places in no particular order. The rows are counted, and read twice, once to sample the
    ranges, so ``df`` should be cheap to read, such as a stored table.
    """
    spark = df.sparkSession
    path = paths.scratch_path(spark, "ordered")
    (df.repartitionByRange(task_count(df), *order).sortWithinPartitions(*order)
     .withColumn(_SLOT, F.monotonically_increasing_id()).write.parquet(path))
    schema = T.StructType([*df.schema.fields, T.StructField(_SLOT, T.LongType())])
    rows = spark.read.schema(schema).parquet(path).withColumn(_PART, F.shiftright(_SLOT, _ROW_BITS))
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    starts = (rows.groupBy(_PART).agg(F.count(F.lit(1)).alias("_n"))
              .select(_PART, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start")))
    place = F.col("_start") + F.col(_SLOT).bitwiseAND(F.lit((1 << _ROW_BITS) - 1)) + 1
    return rows.join(F.broadcast(starts), _PART).select(*df.columns, place.alias(position))
