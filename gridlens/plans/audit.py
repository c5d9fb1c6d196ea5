"""Checking the stored tables against their source."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens import schemas
from gridlens.functions import month_key
from gridlens.operators.build import type_records
from gridlens.plans.refresh import typed_records_sql
from gridlens.sources.pages import paged_extract, paged_records_sql
from gridlens.sources.tables import read_table

AUDITED = ("plant_outages", "unit_outages", "national_outages")


def audit_table(spark: SparkSession, pages: DataFrame, table: str, path: str) -> DataFrame:
    """Per day that complete fetch runs cover: rows of the source, stored rows, and what either side lacks.

    Rows are compared as sets over all columns, nulls equal.  Source and stored rows meet
    in one grouping by all columns, so one shuffle finds both differences; of the stored
    table only the months that the source covers are read.
    """
    grain = schemas.grain(table)
    source = type_records(paged_extract(pages, grain.dataset), grain).distinct().checkpoint()  # bodies are parsed once
    months = [r[0] for r in source.select(month_key("period")).distinct().collect()]  # bounded by the calendar
    stored = read_table(spark, path, grain, months=months)
    sides = source.withColumn("_source", F.lit(1)).unionByName(stored.withColumn("_source", F.lit(0)))
    rows = sides.groupBy(*grain.columns).agg(F.max("_source").alias("_in_source"), F.min("_source").alias("_only_source"))
    in_source, in_store = F.col("_in_source") == 1, F.col("_only_source") == 0
    return (rows.groupBy("period")
            .agg(F.count_if(in_source).alias("source_rows"), F.count_if(in_store).alias("stored_rows"),
                 F.count_if(~in_store).alias("missing_rows"), F.count_if(~in_source).alias("extra_rows"))
            .filter("source_rows > 0").select(F.lit(table).alias("table_name"), "*"))


def audit_stored_history(spark: SparkSession, pages: DataFrame, tables: dict[str, str]) -> DataFrame:
    """:func:`audit_table` of the three stored tables (table names to paths) under one another."""
    return reduce(DataFrame.unionByName, (audit_table(spark, pages, t, tables[t]) for t in AUDITED))


# Equivalent SQL (DuckDB) over views named after the tables.
def _audit_sql(table: str) -> str:
    source = f"SELECT DISTINCT * FROM ({typed_records_sql(table, paged_records_sql(schemas.grain(table).dataset))})"
    return f"""
SELECT '{table}' AS table_name, period, count(*) FILTER (WHERE s) AS source_rows, count(*) FILTER (WHERE t) AS stored_rows,
       count(*) FILTER (WHERE NOT t) AS missing_rows, count(*) FILTER (WHERE NOT s) AS extra_rows
FROM (SELECT * EXCLUDE (side), bool_or(side) AS s, bool_or(NOT side) AS t
      FROM (SELECT *, true AS side FROM ({source}) UNION ALL SELECT *, false FROM {table}) GROUP BY ALL)
GROUP BY period HAVING count(*) FILTER (WHERE s) > 0"""


AUDIT_STORED_HISTORY_SQL = " UNION ALL ".join(map(_audit_sql, AUDITED))
