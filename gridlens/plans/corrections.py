"""Revised values: bringing corrections into the stored tables, and what was reported when."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridlens import schemas
from gridlens.functions import month_key
from gridlens.operators.build import typed_columns
from gridlens.operators.dedup import new_rows
from gridlens.operators.validate import validate_records
from gridlens.plans.refresh import check_periods, typed_records_sql
from gridlens.sources import paths
from gridlens.sources.pages import answered_records_sql, unnest_response
from gridlens.sources.tables import (current_version, is_distinct, publish_version, read_table, replace_months, stacked,
                                     write_table)

MERGE_ORDER = ("facility", "generator", "us")


def latest_records(records: DataFrame, dataset) -> DataFrame:
    """The typed record landed last for each key (ties: the largest ``record_id``), whole, null measures included.

    Records without a usable unit number have no key and are left out.
    """
    grain = schemas.grain(dataset)
    typed = validate_records(records, grain).select(*typed_columns(grain), "landed_at", "record_id")
    newest = Window.partitionBy(*grain.key).orderBy(F.col("landed_at").desc(), F.col("record_id").desc())
    return (typed.dropna(subset=grain.key).withColumn("_place", F.row_number().over(newest))
            .filter("_place = 1").select(*grain.columns))


def merge_table(spark: SparkSession, latest: DataFrame, dataset, path: str, seed: str | None = None) -> str | None:
    """Let each row of ``latest`` replace all stored rows of its key, or join them where there is none.

    Only months in which that changes a row are rewritten; the new version is returned
    unpublished, None if nothing changes.  Stored rows of other keys stay, exact repeats
    once.  ``seed`` is read while ``path`` holds no table of distinct rows yet; the whole
    table is then written.
    """
    grain = schemas.grain(dataset)
    latest = latest.checkpoint()  # read several times below
    keys = latest.select(*grain.key)
    if not is_distinct(spark, path):
        first, last = latest.agg(F.min("period"), F.max("period")).first()
        stored = read_table(spark, path if current_version(spark, path) else seed or path, grain)
        touched = F.coalesce(F.col("period").between(F.lit(first), F.lit(last)), F.lit(False))
        kept = stored.filter(touched).join(keys, grain.key, "left_anti").checkpoint()  # other days meet no landed key
        return write_table(stored.filter(~touched).unionByName(kept).unionByName(latest), path, grain, distinct=True,
                           publish=False, cheap=True)
    landed = [r[0] for r in latest.select(month_key("period")).distinct().collect()]  # bounded by the calendar
    stored = read_table(spark, path, grain, months=landed)
    added = new_rows(latest, stored)
    dropped = new_rows(stored.join(keys, grain.key, "left_semi"), latest)
    changed = [r[0] for r in added.select("period").union(dropped.select("period")).select(month_key("period")).distinct().collect()]
    if not changed:
        return None
    inside = month_key("period").isin(changed)
    rows = read_table(spark, path, grain, months=changed).join(keys, grain.key, "left_anti").unionByName(latest.filter(inside))
    return replace_months(rows, path, grain, changed, publish=False)


def merge_corrections(raw: dict[str, DataFrame], targets: dict[str, str], seeds: dict[str, str] | None = None) -> DataFrame:
    """Bring the record landed last for every key into the three stored tables; returns all their rows.

    ``raw`` maps datasets ('facility', 'generator', 'us') to landed records, ``targets`` and
    ``seeds`` to table paths (see :func:`merge_table`).  All periods are checked before the
    first write and all tables are published together, so a bad record leaves them as they
    were.  A second run over the same records rewrites nothing.
    """
    for dataset in MERGE_ORDER:
        check_periods(raw[dataset], dataset)
    spark = raw[MERGE_ORDER[0]].sparkSession
    written = [merge_table(spark, latest_records(raw[d], d), d, targets[d], (seeds or {}).get(d)) for d in MERGE_ORDER]
    for version in filter(None, written):
        publish_version(spark, version)
    return stacked({schemas.grain(d).table: read_table(spark, targets[d], d) for d in MERGE_ORDER})


def revision_history(landed: DataFrame, pages: DataFrame) -> DataFrame:
    """Every value reported for each unit-day, with the time from which and until which it held.

    Reports are the landed unit records, seen at ``landed_at``, and the records of answered
    unit pages, seen at ``fetched_at``.  Of a key's reports at one instant the largest counts.
    A version starts when the measures differ from the report before.  One shuffle by key
    serves all steps.
    """
    fields = ["seen_at", *schemas.UNIT_FIELDS]
    fetched = unnest_response(pages.filter((F.col("dataset") == "generator") & (F.col("http_status") == 200)))
    times = pages.select("page_id", F.col("fetched_at").alias("seen_at"))
    reports = landed.withColumnRenamed("landed_at", "seen_at").select(fields).unionByName(
        fetched.join(times, "page_id").select(fields))
    typed = validate_records(reports, schemas.UNIT).select(*typed_columns(schemas.UNIT), "seen_at").filter("generator is not null")
    measures = F.struct("capacity", "outage", "percentOutage")
    order = Window.partitionBy(*schemas.UNIT.key).orderBy("seen_at", "capacity", "outage", "percentOutage")
    instants = (typed.withColumn("_next", F.lead("seen_at").over(order))
                .filter("_next is null or _next > seen_at").drop("_next"))
    starts = (instants.withColumn("_before", F.lag(measures).over(order))
              .filter(F.col("_before").isNull() | ~F.col("_before").eqNullSafe(measures)))
    return starts.select(*schemas.UNIT.key, F.row_number().over(order).cast("long").alias("version"), "capacity", "outage",
                         "percentOutage", F.col("seen_at").alias("valid_from"), F.lead("seen_at").over(order).alias("valid_to"))


# Equivalent SQL (DuckDB) over views named after the tables.
def _merge_sql(dataset: str) -> str:
    grain = schemas.grain(dataset)
    raw, key = schemas.RAW_TABLES[grain.dataset], ", ".join(grain.key)
    typed = typed_records_sql(dataset, f"SELECT * FROM {raw}").replace(" FROM (", ", landed_at, record_id FROM (", 1)
    columns = ", ".join(c if c in grain.columns else f"NULL AS {c}"
                        for c in ("facility", "facilityName", "generator", "period", "capacity", "outage", "percentOutage"))
    usable = " AND ".join(f"{k} IS NOT NULL" for k in grain.key)
    latest = (f"SELECT * EXCLUDE (landed_at, record_id) FROM ({typed}) WHERE {usable} "
              f"QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY landed_at DESC, record_id DESC) = 1")
    return (f"SELECT '{grain.table}' AS table_name, {columns} FROM (WITH latest AS ({latest}) SELECT * FROM latest UNION ALL "
            f"SELECT DISTINCT * FROM {grain.table} s WHERE NOT EXISTS (SELECT 1 FROM latest l WHERE "
            + " AND ".join(f"l.{k} = s.{k}" for k in grain.key) + "))")


MERGE_CORRECTIONS_SQL = " UNION ALL ".join(map(_merge_sql, MERGE_ORDER))

_REPORT = "seen_at, period, facility, facilityName, generator, capacity, outage, percentOutage"
_REPORTS_SQL = (f"SELECT {_REPORT.replace('seen_at', 'landed_at AS seen_at')} FROM raw_unit_records UNION ALL "
                f"SELECT {_REPORT.replace('seen_at', 'fetched_at AS seen_at')} FROM ({answered_records_sql('generator')})")

UNIT_REVISION_HISTORY_SQL = f"""
WITH typed AS ({typed_records_sql('generator', _REPORTS_SQL).replace(" FROM (", ", seen_at FROM (", 1)}),
instants AS (
  SELECT * FROM typed WHERE generator IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY facility, generator, period, seen_at ORDER BY capacity DESC NULLS LAST,
                             outage DESC NULLS LAST, percentOutage DESC NULLS LAST) = 1),
marked AS (
  SELECT *, lag(seen_at) OVER w IS NULL OR lag(capacity) OVER w IS DISTINCT FROM capacity OR lag(outage) OVER w IS DISTINCT FROM outage
            OR lag(percentOutage) OVER w IS DISTINCT FROM percentOutage AS starts
  FROM instants WINDOW w AS (PARTITION BY facility, generator, period ORDER BY seen_at))
SELECT facility, generator, period, row_number() OVER w AS version, capacity, outage, percentOutage, seen_at AS valid_from,
       lead(seen_at) OVER w AS valid_to
FROM marked WHERE starts WINDOW w AS (PARTITION BY facility, generator, period ORDER BY seen_at)
"""
