"""Monthly summaries kept beside the stored tables and carried forward by each refresh.

A table's summary belongs to one of its versions and becomes visible with it. A refresh
writes the new rows as a version of their own over the one before, and adds what they
contribute to that one's summary, so the history is read by neither.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens import schemas
from gridlens.functions import exact_sums, exact_total, month_key
from gridlens.operators.build import type_records
from gridlens.plans.refresh import chosen_records, current_rows, log_taken_runs, refresh_sql, rows_to_append, untaken_pages
from gridlens.sources import paths
from gridlens.sources.pages import complete_pages
from gridlens.sources.tables import (current_version, last_period, layer_count, publish_version, read_version, replace_months,
                                     write_table)

TABLES = ("plant_outages", "unit_outages", "national_outages")
#: Refreshes that may lie over one another before the table is written anew.
MOST_LAYERS = 60
VALUES = {"outage": "outage", "pct": "percentOutage"}
KEY = ["facilityName", "month"]


def summarize(rows: DataFrame) -> DataFrame:
    """Additive figures per plant name (null where the table has none) and month; sums are kept exact in two parts."""
    name = F.col("facilityName") if "facilityName" in rows.columns else F.lit(None).cast("string")
    sums = []
    for short, column in VALUES.items():
        small, large = exact_sums(column)
        sums += [F.count(column).alias(f"{short}_values"), small.alias(f"{short}_small"), large.alias(f"{short}_large")]
    return (rows.groupBy(name.alias("facilityName"), month_key("period").alias("month"))
            .agg(F.count(F.lit(1)).alias("rows"), F.min("period").alias("first_period"), F.max("period").alias("last_period"), *sums))


def combined(summaries: list[DataFrame]) -> DataFrame:
    """The summary of several disjoint sets of rows, from theirs."""
    both = reduce(DataFrame.unionByName, summaries)
    how = {"first_period": F.min, "last_period": F.max}
    return both.groupBy(*KEY).agg(*(how.get(c, F.sum)(c).alias(c) for c in both.columns if c not in KEY))


def _summary_path(path: str, version: str) -> str:
    return f"{path}/summaries/{version.rsplit('/', 1)[1]}"


def refresh_summarized(spark: SparkSession, pages: DataFrame, dataset, path: str, seed: str | None = None) -> None:
    """Refresh a table as ``plans.refresh.refresh_table`` does, together with its monthly summary.

    Both are published at once, so a failure before that leaves both as they were. Without
    new rows nothing is written. The first refresh, and one over many layers, reads and
    writes the whole table.
    """
    grain = schemas.grain(dataset)
    version = current_version(spark, path)
    known = version is not None and paths.exists(spark, _summary_path(path, version)) and layer_count(spark, version) < MOST_LAYERS
    fresh = untaken_pages(spark, pages, grain, path)
    chosen = complete_pages(fresh).checkpoint()
    stored = None if known else current_rows(spark, path, seed, grain)
    mark = last_period(spark, path, grain) if known else stored.agg(F.max("period")).first()[0]
    typed = type_records(chosen_records(fresh, chosen, mark), grain)
    if known:
        added = rows_to_append(typed.checkpoint(), path, grain).checkpoint()
        if added.isEmpty():
            log_taken_runs(chosen, path)
            return
        new = replace_months(added, path, grain, [], publish=False)
        summary = combined([spark.read.parquet(_summary_path(path, version)), summarize(added)])
    else:
        new = write_table(stored.unionByName(typed.checkpoint()), path, grain, distinct=True, publish=False, cheap=True)
        summary = summarize(read_version(spark, new, grain))
    summary.write.parquet(_summary_path(path, new))
    publish_version(spark, new)
    log_taken_runs(chosen, path)


def monthly_summaries(spark: SparkSession, tables: dict[str, str]) -> DataFrame:
    """The stored summaries of all tables; no table is read."""
    parts = []
    for name in TABLES:
        kept = spark.read.parquet(_summary_path(tables[name], current_version(spark, tables[name])))
        total = {s: F.coalesce(exact_total(F.col(f"{s}_small"), F.col(f"{s}_large")), F.lit(0.0)).alias(f"{s}_sum") for s in VALUES}
        parts.append(kept.select(F.lit(name).alias("table_name"), *KEY, "rows", "first_period", "last_period",
                                 "outage_values", total["outage"], "pct_values", total["pct"]))
    return reduce(DataFrame.unionByName, parts)


def maintain_monthly_summaries(spark: SparkSession, pages: DataFrame, tables: dict[str, str],
                               seeds: dict[str, str] | None = None) -> DataFrame:
    """Refresh the three tables in turn with their summaries; returns the summaries."""
    for name in TABLES:
        refresh_summarized(spark, pages, name, tables[name], (seeds or {}).get(name))
    return monthly_summaries(spark, tables)


# Equivalent SQL (DuckDB): summaries of the refreshed tables, computed from all their rows.
MONTHLY_SUMMARIES_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, {'facilityName' if t == 'plant_outages' else 'CAST(NULL AS VARCHAR)'} AS facilityName, "
    f"strftime(period, '%Y-%m') AS month, count(*) AS rows, min(period) AS first_period, max(period) AS last_period, "
    f"count(outage) AS outage_values, coalesce(sum(CAST(outage AS DECIMAL(38, 10))), 0)::DOUBLE AS outage_sum, "
    f"count(percentOutage) AS pct_values, coalesce(sum(CAST(percentOutage AS DECIMAL(38, 10))), 0)::DOUBLE AS pct_sum "
    f"FROM ({refresh_sql(t)}) GROUP BY ALL" for t in TABLES)
