"""Batch jobs that maintain the stored tables: build, refresh, append, replay.

Every job writes a new committed version of its table (see
:mod:`gridlens.sources.tables`), so a failed run leaves the table as it was and a
rerun after a stop adds nothing: merges are whole-row distinct unions.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridlens import schemas
from gridlens.functions import month_key, try_iso_date
from gridlens.operators.build import (BUILD_NATIONAL_TABLE_SQL, BUILD_PLANT_TABLE_SQL,
                                      BUILD_UNIT_TABLE_SQL, type_records)
from gridlens.operators.dealing import TASK_ROWS
from gridlens.operators.dedup import new_rows
from gridlens.operators.validate import (NUMBER_SQL, VALIDATE_UNIT_RECORDS_SQL, WHOLE_SQL,
                                         validate_records)
from gridlens.sources import paths
from gridlens.sources.pages import complete_pages, page_records, paged_records_sql
from gridlens.sources.tables import (append_rows, current_version, is_distinct, publish_version, read_table,
                                     table_extent, write_table)


def _grain(name) -> schemas.Grain:
    return schemas.grain(name) if isinstance(name, str) else name


def check_periods(records: DataFrame, dataset) -> None:
    """Fail before any write when a validated record's period is not an ISO date."""
    grain = _grain(dataset)
    bad = (validate_records(records, grain)
           .filter(try_iso_date("period").isNull()).select("period").limit(1).collect())
    if bad:
        raise ValueError(f"unparseable period in {grain.dataset} records: {bad[0][0]!r}")


def build_table(records: DataFrame, dataset, path: str) -> DataFrame:
    """Validate, type and de-duplicate landed records into a new version of a table."""
    grain = _grain(dataset)
    # An unparseable period fails the write, and an uncommitted version is never
    # visible, so the table stays as it was.
    write_table(type_records(records, grain), path, grain, distinct=True)
    return read_table(records.sparkSession, path, grain)


BUILD_SUMMARY_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("records", T.LongType()),
    T.StructField("first_period", T.DateType()),
    T.StructField("last_period", T.DateType()),
])


def build_all_tables(raw: dict[str, DataFrame], targets: dict[str, str]) -> DataFrame:
    """Type all landed record sets into their stored tables and write them.

    ``raw`` maps dataset ('facility', 'generator', 'us') to landed records and
    ``targets`` maps the same keys to table paths.  Every input is checked before
    the first write, and new versions are published only once all three are written,
    so a bad period or a failed write leaves all stored tables as they were.
    Returns one row per written table: rows written, first and last period.
    """
    order = ["facility", "generator", "us"]
    for ds in order:
        check_periods(raw[ds], ds)
    written = [write_table(type_records(raw[ds], ds), targets[ds], ds, distinct=True, publish=False) for ds in order]
    for ds, version in zip(order, written):
        publish_version(raw[ds].sparkSession, version)
    parts = []
    for ds in order:
        grain = _grain(ds)
        t = read_table(raw[ds].sparkSession, targets[ds], grain)
        parts.append(t.agg(F.count(F.lit(1)).alias("records"), F.min("period").alias("first_period"),
                           F.max("period").alias("last_period"))
                     .select(F.lit(grain.table).alias("table_name"), "records", "first_period",
                             "last_period"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def current_rows(spark: SparkSession, path: str, seed: str | None, grain: schemas.Grain) -> DataFrame:
    """The table at ``path``; the seed table while ``path`` holds no version yet; an
    empty table when there is neither (a first refresh is a full load)."""
    if current_version(spark, path) is not None:
        return read_table(spark, path, grain)
    if seed is not None:
        return read_table(spark, seed, grain)
    if paths.exists(spark, path):
        return read_table(spark, path, grain)
    return spark.createDataFrame([], grain.schema)


def after_mark(records: DataFrame, mark, lookback_days: int = 0) -> DataFrame:
    """Records whose period is after the mark; with no mark, all.

    ``lookback_days`` re-reads that many days at and before the mark.  Records whose
    period is no date have no place after a mark and are left out.
    """
    if mark is None:
        return records
    return records.filter(try_iso_date("period") > F.lit(mark - dt.timedelta(days=lookback_days)))


def chosen_records(pages: DataFrame, chosen: DataFrame, mark, lookback_days: int = 0) -> DataFrame:
    """Records of the chosen pages (see ``complete_pages``) whose period is after the mark (see :func:`after_mark`).

    Most landed pages hold only days that the table has; their records are not parsed.
    """
    if mark is not None:
        chosen = chosen.filter(F.col("last_day") > F.lit(mark - dt.timedelta(days=lookback_days)))
    return after_mark(page_records(pages, chosen), mark, lookback_days)


def newer_records(pages: DataFrame, dataset, mark, lookback_days: int = 0) -> DataFrame:
    """Records of complete fetch runs of one dataset whose period is after the mark (see :func:`after_mark`)."""
    mine = pages.filter(F.col("dataset") == _grain(dataset).dataset)
    return chosen_records(mine, complete_pages(mine), mark, lookback_days)


TAKEN_SCHEMA = "run_id long, lookback_days int"


def _taken_log(path: str) -> str:
    return f"{path}/taken_runs"


def log_taken_runs(chosen: DataFrame, path: str, lookback_days: int = 0) -> None:
    """Remember that the runs of the chosen pages (``run_id``) are in the table; call it once they are."""
    (chosen.select("run_id", F.lit(lookback_days).alias("lookback_days")).distinct().coalesce(1)
     .write.mode("append").parquet(_taken_log(path)))


def untaken_pages(spark: SparkSession, pages: DataFrame, dataset, path: str, lookback_days: int = 0) -> DataFrame:
    """Pages of one dataset without those of fetch runs that earlier refreshes of the table took whole.

    A taken run holds nothing after the table's mark, so leaving it out changes no result;
    a refresh that looks further back than the one that took a run reads it again.
    """
    mine = pages.filter(F.col("dataset") == _grain(dataset).dataset)
    if not paths.exists(spark, _taken_log(path)):
        return mine
    taken = (spark.read.schema(TAKEN_SCHEMA).parquet(_taken_log(path))
             .filter(F.col("lookback_days") >= lookback_days).select("run_id").distinct())
    return mine.join(taken, "run_id", "left_anti").select(pages.columns)


def refresh_table(spark: SparkSession, pages: DataFrame, dataset, path: str,
                  seed: str | None = None, lookback_days: int = 0) -> dict:
    """Incremental refresh of one table from landed pages.

    Reads the mark from the stored table, takes records of complete runs after it,
    validates and types them, and makes the table the distinct union of stored and
    new rows.  ``seed`` is read instead of ``path`` while ``path`` holds no version
    yet.  Returns the marks and row counts before and after.

    When the current version is already distinct, that union is the stored table
    plus the new rows it lacks, so only those are appended (reading just the
    months they touch); otherwise the union is written once as a new, distinct
    version.  An unparseable period fails a first, full load before anything is visible.

    The runs taken are logged beside the table once its rows are written, and later
    refreshes parse none of their bodies.  Runs that are still open stay out of the log,
    so their late pages count when they come.
    """
    grain = _grain(dataset)
    fresh = untaken_pages(spark, pages, grain, path, lookback_days)
    chosen = complete_pages(fresh).checkpoint()  # one narrow row per page
    if is_distinct(spark, path):
        before_n, _, mark_before = table_extent(spark, path, grain)
        typed = type_records(chosen_records(fresh, chosen, mark_before, lookback_days), grain).persist()
        try:
            append_new_rows(typed, path, grain)
        finally:
            typed.unpersist()
    else:
        stored = current_rows(spark, path, seed, grain)
        before = stored.agg(F.count(F.lit(1)).alias("n"), F.max("period").alias("m")).first()
        before_n, mark_before = int(before["n"]), before["m"]
        typed = type_records(chosen_records(fresh, chosen, mark_before, lookback_days), grain).checkpoint()
        new_n = typed.count()
        # Beside many nearly empty tasks the stored ones would count as skewed, and be sampled twice.
        few = typed.coalesce(max(1, -(-new_n // TASK_ROWS)))
        write_table(stored.unionByName(few), path, grain, distinct=True, cheap=True, count=before_n + new_n)
    log_taken_runs(chosen, path, lookback_days)
    after = table_extent(spark, path, grain, keep=True)  # reads the files just written
    return {"table_name": grain.table, "mark_before": mark_before, "mark_after": after.last_period,
            "rows_before": before_n, "rows_after": after.records}


REFRESH_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("mark_before", T.DateType()),
    T.StructField("mark_after", T.DateType()),
    T.StructField("rows_before", T.LongType()),
    T.StructField("rows_after", T.LongType()),
])


def refresh_all(spark: SparkSession, pages: DataFrame, tables: dict[str, str],
                seeds: dict[str, str] | None = None, lookback_days: int = 0) -> DataFrame:
    """Refresh the plant, unit and national tables in turn; one report row per table.

    With ``lookback_days`` = 1 each table's mark day is read again, so records that came
    late for it are caught.

    Each table is written before the next starts.  A failure stops the remaining
    tables and is raised with the tables already done; a rerun re-reads the
    refreshed tables, so it adds nothing to them.
    """
    seeds = seeds or {}
    done = []
    for table in ("plant_outages", "unit_outages", "national_outages"):
        try:
            done.append(refresh_table(spark, pages, table, tables[table], seeds.get(table), lookback_days))
        except Exception as err:
            finished = ", ".join(d["table_name"] for d in done) or "none"
            raise RuntimeError(f"refresh of {table} failed (finished: {finished}): {err}") from err
    return spark.createDataFrame([tuple(d[f.name] for f in REFRESH_SCHEMA.fields) for d in done],
                                 REFRESH_SCHEMA)


def rows_to_append(rows: DataFrame, path: str, table) -> DataFrame:
    """Distinct rows that equal no stored row (all columns, nulls equal).

    The stored side of the comparison is read only in the months that the incoming rows
    fall in, so one late row costs one more month, not all between.
    """
    grain = _grain(table)
    months = [r[0] for r in rows.select(month_key("period")).distinct().collect()]  # bounded by the calendar
    if not months:
        return rows.select(*grain.columns).limit(0)
    return new_rows(rows.select(*grain.columns), read_table(rows.sparkSession, path, grain, months=months))


def append_new_rows(rows: DataFrame, path: str, table) -> DataFrame:
    """Append rows to a stored table without adding any row it already holds; returns the rows appended.

    Stored rows are never rewritten, and replaying the same input adds nothing.
    """
    fresh = rows_to_append(rows, path, table).checkpoint()  # fixes the rows to append before the table changes
    append_rows(fresh, path, table)
    return fresh


def replay_batches(raw_units: DataFrame, path: str, batches_per_commit: int = 200) -> DataFrame:
    """Rebuild the unit table by replaying landed batches in ``batch_id`` order.

    Each batch contributes its validated records whose period is after the mark
    the previous batches left, and the table becomes the distinct union.  The mark
    before a batch is therefore the running maximum of the valid periods of all
    earlier batches (starting from the table's own mark), which one small window
    over per-batch maxima gives: ``batches_per_commit`` batches are one distributed pass,
    not one job each.

    Progress (the last applied batch) is stored beside the table after every such pass, so a
    rerun after a stop resumes there and a repeated run adds nothing.
    """
    ids = sorted(r[0] for r in raw_units.select("batch_id").distinct().collect())  # one per landing run
    for last in sorted({*ids[batches_per_commit - 1 :: batches_per_commit], *ids[-1:]}):
        _replay(raw_units.filter(F.col("batch_id") <= last), path)
    return _replay(raw_units.limit(0), path) if not ids else read_table(raw_units.sparkSession, path, schemas.UNIT)


def _replay(raw_units: DataFrame, path: str) -> DataFrame:
    """Apply all batches after the last one applied, in one pass."""
    grain = schemas.UNIT
    spark = raw_units.sparkSession
    progress_path = f"{path}/replay_progress"
    last_batch, table = None, None
    if current_version(spark, path) is not None:
        table = read_table(spark, path, grain)
        if paths.exists(spark, progress_path):
            last_batch = spark.read.parquet(progress_path).agg(F.max("last_batch")).first()[0]
    pending = raw_units if last_batch is None else raw_units.filter(F.col("batch_id") > F.lit(last_batch))
    valid = validate_records(pending, grain).withColumn("_p", try_iso_date("period"))
    start_mark = None if table is None else table.agg(F.max("period")).first()[0]
    per_batch = valid.groupBy("batch_id").agg(F.max("_p").alias("batch_max"))
    prior = Window.orderBy("batch_id").rowsBetween(Window.unboundedPreceding, -1)
    marks = per_batch.select("batch_id", F.max("batch_max").over(prior).alias("mark"))
    if start_mark is not None:
        marks = marks.select("batch_id", F.greatest(F.col("mark"), F.lit(start_mark)).alias("mark"))
    accepted = (valid.join(marks, "batch_id")
                .filter(F.col("mark").isNull() | (F.col("_p") > F.col("mark"))))
    typed = type_records(accepted.drop("_p", "mark"), grain)
    top = pending.agg(F.max("batch_id")).first()[0]
    if top is None and table is not None:
        return table
    if table is not None and is_distinct(spark, path):
        append_new_rows(typed, path, grain)
    else:
        write_table(typed if table is None else table.unionByName(typed), path, grain, distinct=True)
    if top is not None:
        spark.createDataFrame([(int(top),)], "last_batch long").write.mode("append").parquet(progress_path)
    return read_table(spark, path, grain)


def records_from_mark(pages: DataFrame, landing: DataFrame, dataset="generator") -> DataFrame:
    """Records of complete runs from a raw landing's mark day on; all, if it has no ISO period."""
    mark = landing.agg(F.max(try_iso_date("period"))).first()[0]
    return newer_records(pages, dataset, mark, lookback_days=1)


def extract_candidates(pages: DataFrame, landing: DataFrame, dataset="generator") -> DataFrame:
    """Records the extractor would append to a raw landing table.

    Mark = the latest ISO period already landed (the mark day itself is fetched
    again).  Candidates are records of complete runs from the mark on, with every
    required field present, kept as text; one row per distinct combination that
    equals no landed record on those fields (nulls equal).
    """
    return _unlanded(records_from_mark(pages, landing, dataset), landing, _grain(dataset))


def _unlanded(records: DataFrame, landing: DataFrame, grain: schemas.Grain) -> DataFrame:
    return new_rows(validate_records(records, grain).select(*grain.fields), landing.select(*grain.fields))


def land_records(candidates: DataFrame, landing_path: str, batch_id: int) -> None:
    """Append extracted records to a raw landing folder with new landing columns.

    Record ids are unique and above every landed one (not dense); every record of
    this run shares ``batch_id`` and the landing time.
    """
    spark = candidates.sparkSession
    start = 0
    if paths.exists(spark, landing_path):
        start = spark.read.parquet(landing_path).agg(F.max("record_id")).first()[0] or 0
    (candidates.withColumn("record_id", F.lit(start + 1) + F.monotonically_increasing_id())
     .withColumn("batch_id", F.lit(batch_id).cast("long"))
     .withColumn("landed_at", F.current_timestamp())
     .write.mode("append").parquet(landing_path))


def extend_landings(pages: DataFrame, landings: dict[str, str], report: str | None = None) -> DataFrame:
    """Append what the pages hold beyond each raw landing to it; returns the appended records.

    ``landings`` maps datasets to landing folders, taken in turn.  Records are validated
    before the append, get new landing columns, and come back as ``dataset`` and the text
    fields of all datasets (null where a dataset lacks one).  A second run over the same
    pages appends nothing.  ``report`` names a folder that gets a row per dataset and run:
    ``dataset, batch_id``, the records taken from the mark on (``records``), those dropped by
    validation (``dropped``) and those ``appended``.
    """
    spark = pages.sparkSession
    parts = []
    for dataset, path in landings.items():
        landing = spark.read.schema(_grain(dataset).raw_schema).parquet(path)
        records = records_from_mark(pages, landing, dataset).persist()
        fresh = _unlanded(records, landing, _grain(dataset)).checkpoint()  # fixed before the landing grows
        last = landing.agg(F.max("batch_id")).first()[0] or 0
        land_records(fresh, path, last + 1)
        if report is not None:
            n, valid = records.count(), validate_records(records, dataset).count()
            spark.createDataFrame([(dataset, last + 1, n, n - valid, fresh.count())],
                                  "dataset string, batch_id long, records long, dropped long, appended long").write.mode("append").parquet(report)
        records.unpersist()
        parts.append(fresh.select(F.lit(dataset).alias("dataset"), *(
            F.col(f) if f in fresh.columns else F.lit(None).cast("string").alias(f) for f in schemas.UNIT_FIELDS)))
    return reduce(DataFrame.unionByName, parts)


# Equivalent SQL (DuckDB) for the jobs, over views named after the tables.
def typed_records_sql(dataset: str, records_sql: str) -> str:
    """Validated records of ``records_sql`` typed into stored columns (equivalent SQL)."""
    grain = _grain(dataset)
    cols = []
    for c in grain.columns:
        if c == "generator":
            cols.append(WHOLE_SQL.format(x="generator") + " AS generator")
        elif c == "period":
            cols.append("CAST(period AS DATE) AS period")
        elif c in ("capacity", "outage", "percentOutage"):
            cols.append(NUMBER_SQL.format(x=c) + f" AS {c}")
        else:
            cols.append(c)
    present = " AND ".join(f"{f} IS NOT NULL" for f in grain.fields)
    return f"SELECT {', '.join(cols)} FROM ({records_sql}) WHERE {present}"


def refresh_sql(table: str) -> str:
    """Distinct rows of the stored table plus typed records of complete runs after its mark."""
    grain = _grain(table)
    newer = (f"SELECT * FROM ({paged_records_sql(grain.dataset)}) "
             f"WHERE (SELECT max(period) FROM {grain.table}) IS NULL "
             f"OR TRY_CAST(period AS DATE) > (SELECT max(period) FROM {grain.table})")
    return (f"SELECT DISTINCT * FROM (SELECT * FROM {grain.table} UNION ALL "
            f"{typed_records_sql(grain.dataset, newer)})")


REFRESH_UNIT_OUTAGES_SQL = refresh_sql("unit_outages")
REFRESH_PLANT_OUTAGES_SQL = refresh_sql("plant_outages")
REFRESH_NATIONAL_OUTAGES_SQL = refresh_sql("national_outages")

REFRESH_ALL_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, (SELECT max(period) FROM {t}) AS mark_before, "
    f"(SELECT max(period) FROM ({refresh_sql(t)})) AS mark_after, "
    f"(SELECT count(*) FROM {t}) AS rows_before, (SELECT count(*) FROM ({refresh_sql(t)})) AS rows_after"
    for t in ("plant_outages", "unit_outages", "national_outages"))

BUILD_ALL_TABLES_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS records, min(period) AS first_period, max(period) AS last_period "
    f"FROM ({q})"
    for t, q in (("plant_outages", BUILD_PLANT_TABLE_SQL), ("unit_outages", BUILD_UNIT_TABLE_SQL),
                 ("national_outages", BUILD_NATIONAL_TABLE_SQL)))

APPEND_DEDUP_SQL = (f"SELECT * FROM unit_outages UNION ALL "
                    f"(SELECT * FROM ({BUILD_UNIT_TABLE_SQL}) EXCEPT SELECT * FROM unit_outages)")

WRITE_TABLE_SQL = "SELECT * FROM unit_outages"

BATCH_REPLAY_REFRESH_SQL = f"""
WITH v AS (SELECT *, TRY_CAST(period AS DATE) AS p FROM ({VALIDATE_UNIT_RECORDS_SQL})),
b AS (SELECT batch_id, max(p) AS bm FROM v GROUP BY batch_id),
m AS (SELECT batch_id, max(bm) OVER (ORDER BY batch_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mark FROM b),
acc AS (SELECT v.* FROM v JOIN m USING (batch_id) WHERE m.mark IS NULL OR v.p > m.mark)
SELECT DISTINCT * FROM ({typed_records_sql('generator', 'SELECT * FROM acc')})
"""

EXTRACT_UNIT_LANDING_SQL = f"""
WITH mark AS (SELECT max(TRY_CAST(period AS DATE)) AS m FROM raw_unit_records),
c AS (
  SELECT period, facility, facilityName, generator, capacity, outage, percentOutage
  FROM ({paged_records_sql('generator')})
  WHERE ((SELECT m FROM mark) IS NULL OR TRY_CAST(period AS DATE) >= (SELECT m FROM mark))
    AND period IS NOT NULL AND facility IS NOT NULL AND facilityName IS NOT NULL AND generator IS NOT NULL
    AND capacity IS NOT NULL AND outage IS NOT NULL AND percentOutage IS NOT NULL
)
SELECT * FROM c
EXCEPT
SELECT period, facility, facilityName, generator, capacity, outage, percentOutage FROM raw_unit_records
"""
