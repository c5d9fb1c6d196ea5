"""Results stored for readers: the dashboard's answers and numbered browse pages.

A publication is a folder of numbered versions, each with several tables. Readers take the
newest complete version, so they see all of its tables together or those before it.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridlens.operators.dealing import task_count
from gridlens.operators.positions import with_positions
from gridlens.sources.tables import current_version, new_version, publish_version


def publish(spark: SparkSession, path: str, results: dict[str, Callable[[], DataFrame]]) -> str:
    """Write every result as Parquet in a new version and make it current once all are written.

    Results are computed one after another; if one fails, readers keep the version before.
    """
    version = new_version(spark, path)
    for name, result in results.items():
        result().write.parquet(f"{version}/{name}")
    publish_version(spark, version)
    return version


def published(spark: SparkSession, path: str, name: str) -> DataFrame:
    """A table of the newest complete publication at ``path``."""
    version = current_version(spark, path)
    if version is None:
        raise FileNotFoundError(f"nothing published at {path}")
    return spark.read.parquet(f"{version}/{name}")


#: Columns that tell when an answer row is about.
TIMES = ("month", "year", "period", "worst_day")
LABELS = {"facility": "string", "facilityName": "string", "generator": "long"}


def measures(answers: dict[str, DataFrame]) -> DataFrame:
    """Answers in one long table: a row for each answer row and numeric column.

    Columns are ``query``, the plant and unit columns, ``at`` (month, year or day of the
    answer row as text), ``measure`` and ``value``; null where an answer has no such column.
    """
    parts = []
    for name, df in answers.items():
        numbers = [f.name for f in df.schema if isinstance(f.dataType, T.NumericType) and f.name not in ("generator", "year")]
        at = next((F.col(c).cast("string") for c in TIMES if c in df.columns), F.lit(None).cast("string"))
        labels = [(F.col(c) if c in df.columns else F.lit(None)).cast(kind).alias(c) for c, kind in LABELS.items()]
        pairs = F.array(*(F.struct(F.lit(c).alias("measure"), F.col(c).cast("double").alias("value")) for c in numbers))
        parts.append(df.select(F.lit(name).alias("query"), *labels, at.alias("at"), F.inline(pairs)))
    return reduce(DataFrame.unionByName, parts)


PAGE_ROWS = 100


def publish_browse_pages(df: DataFrame, order: list[str], path: str, page_rows: int = PAGE_ROWS,
                         labels: tuple[str, ...] = ("facility", "generator", "period")) -> DataFrame:
    """Publish all rows of a table as numbered pages with an index; returns the index.

    Rows are put in ``order`` (ascending, nulls first) and get their ``position`` in it and
    their ``page``, both from 1. Files hold ranges of whole pages, so reading one page touches
    one of them. The index has a row per page: its number of rows and the ``labels``
    of its first and last row; an empty table has one page without rows.
    """
    spark = df.sparkSession

    version = new_version(spark, path)
    total, files = df.count(), task_count(df)
    pages_a_file = max(1, -(-total // (page_rows * files)))
    placed = with_positions(df, [F.col(c).asc_nulls_first() for c in order])
    (placed.withColumn("page", F.ceil(F.col("position") / page_rows).cast("long"))
     .repartitionById(files, F.floor((F.col("page") - 1) / pages_a_file).cast("int")).sortWithinPartitions("position")
     .write.parquet(f"{version}/pages"))
    rows = spark.read.parquet(f"{version}/pages")
    label = F.struct("position", *labels)
    ends = rows.filter((F.col("position") % page_rows).isin(0, 1 % page_rows) | (F.col("position") == total))  # of each page
    found = (ends.groupBy("page").agg(F.min(label).alias("first"), F.max(label).alias("last"))
             .withColumn("rows", F.col("last.position") - F.col("first.position") + 1))
    if total == 0:
        found = spark.range(1, 2).select(F.col("id").alias("page"), F.lit(0).cast("long").alias("rows")).join(
            found.drop("rows"), "page", "left")
    (found.select("page", "rows", *(F.col(f"{end}.{c}").alias(f"{end}_{c}") for end in ("first", "last") for c in labels))
     .write.parquet(f"{version}/index"))
    publish_version(spark, version)
    return published(spark, path, "index")


# Equivalent SQL (DuckDB) over view ``unit_outages``.
PUBLISH_BROWSE_PAGES_SQL = """
WITH placed AS (
  SELECT *, row_number() OVER (ORDER BY facility NULLS FIRST, generator NULLS FIRST, period NULLS FIRST, capacity NULLS FIRST,
                               outage NULLS FIRST, percentOutage NULLS FIRST) AS position FROM unit_outages)
SELECT CAST(ceil(position / 100.0) AS BIGINT) AS page, count(*) AS rows, arg_min(facility, position) AS first_facility,
       min_by(struct_pack(x := generator), position).x AS first_generator, arg_min(period, position) AS first_period,
       arg_max(facility, position) AS last_facility, max_by(struct_pack(x := generator), position).x AS last_generator,
       arg_max(period, position) AS last_period
FROM placed GROUP BY 1
"""
