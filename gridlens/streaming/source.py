"""The page stream and the record stream derived from it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens import schemas
from gridlens.sources.pages import _records, spread


def page_stream(spark: SparkSession, landing: str, file_pattern: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed response pages as a stream, with the declared page schema.

    ``landing`` is the folder the extractor lands page files in. ``file_pattern``
    limits the stream to matching files and table folders directly under it.
    """
    reader = spark.readStream.schema(schemas.PAGES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(f"{landing}/{file_pattern}" if file_pattern else landing)


def answered_records(pages: DataFrame, dataset: str | None = None) -> DataFrame:
    """Records of pages answered with status 200 (a page answered twice counts twice),
    each with its page's dataset and fetch time."""
    ok = pages.filter(F.col("http_status") == 200)
    if dataset is not None:
        ok = ok.filter(F.col("dataset") == dataset)
    return _records(spread(ok), ["page_id", "dataset", "fetched_at"])
