"""Stored tables: read, replace, append, high-water mark and coverage status.

Layout written by this module: a table folder holds numbered versions
(``v000001``, ``v000002``, ...), each a Parquet dataset partitioned by the month of
``period`` (``ym=YYYY-MM``).  A version becomes visible only once Spark has
committed it (its ``_SUCCESS`` marker exists), so readers never see a half-written
table, and a failed write leaves the previous version current.  Old versions are
kept; removing them is left to the table's owner.

A version may be a layer over an older one: it holds new data for some months, and the
file ``_LAYER`` says which version the rest comes from and which of its months are
replaced.  Correcting a few months thus rewrites those alone, and readers still see all
of the change or none.

Counts and period ranges can be kept beside the versions, one entry per data file. Data files
never change once written, so an entry stays true for as long as its file is part of the table,
and only files without one need reading.

Any other Parquet path (a single file or a plain folder) is read as it is, so tables
produced elsewhere can be queried and used as the starting point of a refresh.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from functools import reduce
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridlens import schemas
from gridlens.functions import MONTH_KEY, month_key
from gridlens.operators.dealing import task_count
from gridlens.sources import paths

MONTH_COLUMN = "ym"
_SUCCESS = "_SUCCESS"
# Marks a version whose rows are distinct (nulls equal); appends of new distinct
# rows through ``append_new_rows`` keep that true.
_DISTINCT = "_DISTINCT"
_LAYER = "_LAYER"
_STATISTICS = "statistics"
_NO_MONTH = "__HIVE_DEFAULT_PARTITION__"  # rows without a period


def _versions(spark: SparkSession, path: str) -> list[str]:
    names = [n for n in paths.children(spark, path) if n.startswith("v") and n[1:].isdigit()]
    return sorted(names)


def current_version(spark: SparkSession, path: str) -> str | None:
    """Folder of the newest committed version of a table written here, else None."""
    for name in reversed(_versions(spark, path)):
        folder = f"{path}/{name}"
        if paths.exists(spark, f"{folder}/{_SUCCESS}"):
            return folder
    return None


def new_version(spark: SparkSession, path: str) -> str:
    """The folder for the next version; readers ignore it until it is committed or published."""
    numbers = [int(v[1:]) for v in _versions(spark, path)]
    return f"{path}/v{(max(numbers) + 1 if numbers else 1):06d}"


def _layers(spark: SparkSession, version: str) -> dict[str, list[str]]:
    """The month folders that make up a version: its own, and those it keeps of the versions it lies over."""
    layers, replaced = {}, set()
    while version:
        layers[version] = [n for n in paths.children(spark, version)
                           if n.startswith(f"{MONTH_COLUMN}=") and n not in replaced]
        if not paths.exists(spark, f"{version}/{_LAYER}"):
            break
        layer = json.loads(paths.read_text(spark, f"{version}/{_LAYER}"))
        replaced |= {f"{MONTH_COLUMN}={m or _NO_MONTH}" for m in layer["replaced"]}
        version = f"{version.rsplit('/', 1)[0]}/{layer['over']}"
    return {folder: names for folder, names in layers.items() if names}


def layer_count(spark: SparkSession, version: str) -> int:
    """How many versions hold data of this one."""
    return len(_layers(spark, version))


def read_version(spark: SparkSession, version: str, grain: schemas.Grain) -> DataFrame:
    """The rows of one version, published or not."""
    return _read_version(spark, version, T.StructType([*grain.schema.fields, T.StructField(MONTH_COLUMN, T.StringType())])).select(
        *grain.columns)


def _read_version(spark: SparkSession, version: str, schema: T.StructType) -> DataFrame:
    reader = spark.read.schema(schema)
    if not paths.exists(spark, f"{version}/{_LAYER}"):
        return reader.parquet(version)
    return reduce(DataFrame.unionByName, (reader.option("basePath", folder).parquet(*(f"{folder}/{n}" for n in names))
                                          for folder, names in _layers(spark, version).items()))


def _months(start, end):
    lo = None if start is None else F.lit(_as_date(start).strftime("%Y-%m"))
    hi = None if end is None else F.lit(_as_date(end).strftime("%Y-%m"))
    return lo, hi


def _as_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    try:
        return dt.date.fromisoformat(str(value))
    except ValueError as err:
        raise ValueError(f"not an ISO date (YYYY-MM-DD): {value!r}") from err


def read_table(spark: SparkSession, path: str, table: str | schemas.Grain,
               start=None, end=None, months: list[str | None] | None = None) -> DataFrame:
    """Read a stored table with its declared schema, optionally within inclusive dates.

    Date bounds become a filter on ``period`` (pushed into the Parquet scan) and,
    for tables written here, on the month partition, so only the months needed
    are listed and read.  ``months`` keeps the rows of the listed months (``YYYY-MM``;
    None for rows without a period).
    """
    grain = schemas.grain(table) if isinstance(table, str) else table
    version = current_version(spark, path)
    if version is not None:
        schema = T.StructType(grain.schema.fields + [T.StructField(MONTH_COLUMN, T.StringType())])
        df = _read_version(spark, version, schema)
        lo, hi = _months(start, end)
        if lo is not None:
            df = df.filter(F.col(MONTH_COLUMN) >= lo)
        if hi is not None:
            df = df.filter(F.col(MONTH_COLUMN) <= hi)
    else:
        if not paths.exists(spark, path):
            raise FileNotFoundError(f"no table at {path}")
        df = spark.read.schema(grain.schema).parquet(path)
    if months is not None:
        month = month_key("period") if version is None else F.col(MONTH_COLUMN)
        df = df.filter(F.coalesce(month, F.lit("")).isin([m or "" for m in months]))
    df = filter_period(df, start, end)
    return df.select(*grain.columns)


def filter_period(df: DataFrame, start=None, end=None) -> DataFrame:
    """Keep rows with ``start <= period <= end``; both bounds inclusive and optional."""
    if start is not None:
        df = df.filter(F.col("period") >= F.lit(_as_date(start)))
    if end is not None:
        df = df.filter(F.col("period") <= F.lit(_as_date(end)))
    return df


def _distinct_by_range(df: DataFrame, grain: schemas.Grain, count: int | None = None) -> DataFrame:
    # Equal rows fall in one range of days and keys. The sort that the files need brings
    # them together, so a single shuffle serves both, and a month has few files.
    ranges = ["period", *(c for c in grain.key if c != "period")]
    place = [MONTH_COLUMN, *grain.key]
    others = [c for c in grain.columns if c not in grain.key]
    equal = Window.partitionBy(*place, *others).orderBy(others[-1])
    return (df.select(*grain.columns).repartitionByRange(task_count(df, count), *ranges)
            .withColumn(MONTH_COLUMN, month_key("period")).withColumn("_repeats", F.lag(F.lit(True)).over(equal))
            .filter("_repeats IS NULL").drop("_repeats").sortWithinPartitions(*place))


def _laid_out(df: DataFrame, grain: schemas.Grain, distinct: bool = False) -> DataFrame:
    # Rebalance on the month so each month lands in few files; adaptive execution
    # splits an oversized month across tasks (and merges small ones) instead of
    # sending it to one task.  Sorting by key inside each file keeps Parquet
    # min/max statistics tight.  A range partitioning would save the distinct's
    # shuffle but samples by re-running the whole input plan, which costs more
    # unless the rows are cheap to read.
    # Whole-row repeats are rare in a fact table, so the distinct hashes rows
    # straight to their partition and de-duplicates there, instead of building a
    # map-side table that would shrink nothing.
    rows = df.select(*grain.columns)
    if distinct:
        rows = rows.repartition(*grain.columns).distinct()
    return (rows.withColumn(MONTH_COLUMN, month_key("period"))
            .hint("rebalance", MONTH_COLUMN)
            .sortWithinPartitions(MONTH_COLUMN, *grain.key))


def write_table(df: DataFrame, path: str, table: str | schemas.Grain, distinct: bool = False,
                publish: bool = True, cheap: bool = False, count: int | None = None) -> str:
    """Replace the stored table at ``path`` with the rows of ``df``; returns the new version.

    Rows go to a new version folder, laid out by month; the previous version stays
    current until Spark commits the new one; a failed write leaves an uncommitted
    folder that readers ignore.  With ``distinct`` whole-row duplicates are removed
    first (nulls equal).  Without ``publish`` readers keep ignoring the new version
    until :func:`publish_version` is called on it.  ``cheap`` says that ``df`` is read
    at little cost, as stored or checkpointed rows are: a distinct table then reads it
    three times and shuffles once instead of twice.  Giving the number of its rows,
    ``count``, saves one of the three.
    """
    grain = schemas.grain(table) if isinstance(table, str) else table
    spark = df.sparkSession
    folder = new_version(spark, path)
    rows = _distinct_by_range(df, grain, count) if distinct and cheap else _laid_out(df, grain, distinct)
    (rows.write.mode("errorifexists")
     .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", str(publish).lower())
     .partitionBy(MONTH_COLUMN).parquet(folder))
    if distinct:
        paths.touch(spark, f"{folder}/{_DISTINCT}")
    return folder


def replace_months(df: DataFrame, path: str, table: str | schemas.Grain, months: list[str | None],
                   publish: bool = True) -> str:
    """Put the rows of ``df`` in place of all stored rows of the given months (``YYYY-MM``; None: no period).

    Writes a new version that holds only those months and keeps the others of the current
    one, which stays current if the write fails.  ``df`` must hold no row of another month.
    """
    grain = schemas.grain(table) if isinstance(table, str) else table
    spark = df.sparkSession
    current = current_version(spark, path)
    if current is None:
        raise FileNotFoundError(f"no table written at {path}; create it with write_table")
    distinct = is_distinct(spark, path)
    version = write_table(df, path, grain, distinct=distinct, publish=False)
    paths.write_text(spark, f"{version}/{_LAYER}", json.dumps({"over": current.rsplit("/", 1)[1], "replaced": months}))
    if publish:
        publish_version(spark, version)
    return version


def publish_version(spark: SparkSession, version: str) -> None:
    """Make a version written with ``publish=False`` the current one."""
    paths.touch(spark, f"{version}/{_SUCCESS}")


def is_distinct(spark: SparkSession, path: str) -> bool:
    """True when the current version was written without whole-row duplicates."""
    version = current_version(spark, path)
    return version is not None and paths.exists(spark, f"{version}/{_DISTINCT}")


def append_rows(df: DataFrame, path: str, table: str | schemas.Grain) -> None:
    """Add the rows of ``df`` to the current version without touching stored rows.

    New files are committed next to the existing ones; nothing stored is rewritten.
    Readers may see part of them while they are committed, and after a failure there.
    The table must exist (write it first with :func:`write_table`).  A version
    marked distinct stays correct only if the rows are distinct and absent from
    the table, which ``plans.refresh.append_new_rows`` guarantees.
    """
    grain = schemas.grain(table) if isinstance(table, str) else table
    version = current_version(df.sparkSession, path)
    if version is None:
        raise FileNotFoundError(f"no table written at {path}; create it with write_table")
    _laid_out(df, grain).write.mode("append").partitionBy(MONTH_COLUMN).parquet(version)


class Extent(NamedTuple):
    """How many rows a table has, and its first and last day (None without any)."""

    records: int
    first_period: dt.date | None
    last_period: dt.date | None


def _kept_entries(spark: SparkSession, path: str) -> list[str]:
    return sorted(paths.children(spark, f"{path}/{_STATISTICS}"))


def table_extent(spark: SparkSession, path: str, table: str | schemas.Grain, keep: bool = False) -> Extent:
    """The extent of a table, from the entries kept for its files; files without one are read, ``period`` alone.

    With ``keep`` the entries are stored for next time. They pass through the Spark driver,
    which holds the list of a table's files anyway. Tables not written here are read.
    """
    rows = read_table(spark, path, table)
    measures = F.count(F.lit(1)), F.min("period"), F.max("period")
    if current_version(spark, path) is None:
        return Extent(*rows.agg(*measures).first())

    def in_table(file: str) -> str:
        return "/".join(file.split("/")[-3:])  # version, month and name

    files = {in_table(f): unquote(f) for f in rows.inputFiles()}
    kept = _kept_entries(spark, path)
    entries = json.loads(paths.read_text(spark, f"{path}/{_STATISTICS}/{kept[-1]}")) if kept else {}
    entries = {file: entry for file, entry in entries.items() if file in files}
    missing = {file: full for file, full in files.items() if file not in entries}
    if missing:
        found = (spark.read.schema("period date").parquet(*missing.values())
                 .groupBy(F.col("_metadata.file_path").alias("file")).agg(*measures).collect())
        entries |= dict.fromkeys(missing, (0, None, None))  # files without rows
        entries |= {in_table(file): (n, *(day and day.isoformat() for day in ends)) for file, n, *ends in found}
        if keep:
            name = f"{len(kept):08d}-{uuid.uuid4().hex[:12]}.json"
            paths.write_text(spark, f"{path}/{_STATISTICS}/{name}", json.dumps(entries))
    days = [dt.date.fromisoformat(day) for _, *ends in entries.values() for day in ends if day]
    return Extent(sum(n for n, *_ in entries.values()), min(days, default=None), max(days, default=None))


def last_period(spark: SparkSession, path: str, table: str | schemas.Grain):
    """High-water mark of a table: its latest ``period``, or None when it is missing or empty.

    For tables written here the entries kept for their files tell it, or else a scan of the newest month alone.
    """
    grain = schemas.grain(table) if isinstance(table, str) else table
    try:
        df = read_table(spark, path, grain)
    except FileNotFoundError:
        return None
    version = current_version(spark, path)
    if version is not None:
        if _kept_entries(spark, path):
            return table_extent(spark, path, grain).last_period
        months = sorted(n.split("=", 1)[1] for names in _layers(spark, version).values() for n in names
                        if not n.endswith(_NO_MONTH))
        if months:
            last = dt.date.fromisoformat(months[-1] + "-01")
            df = read_table(spark, path, grain, start=last)
    return df.agg(F.max("period")).first()[0]


def mark_frame(spark: SparkSession, tables: dict[str, str]) -> DataFrame:
    """One row per stored table: ``table_name, last_period`` (null for an empty table)."""
    parts = []
    for name, path in tables.items():
        df = read_table(spark, path, name)
        parts.append(df.agg(F.max("period").alias("last_period"))
                     .select(F.lit(name).alias("table_name"), "last_period"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


STATUS_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("table_exists", T.BooleanType()),
        T.StructField("records", T.LongType()),
        T.StructField("first_period", T.StringType()),
        T.StructField("last_period", T.StringType()),
        T.StructField("error", T.StringType()),
    ]
)


def table_status(spark: SparkSession, tables: dict[str, str]) -> DataFrame:
    """Coverage of each stored table: readable or not, row count, first and last day.

    Each table is measured on its own, so one unreadable table yields an error row
    for itself and leaves the others intact.  Only three numbers per table reach
    the Spark driver.
    """
    rows = []
    for name, path in tables.items():
        try:
            records, *ends = table_extent(spark, path, name)
            rows.append((name, True, records, *(day and day.isoformat() for day in ends), None))
        except Exception as err:  # reported per table, by design
            rows.append((name, False, None, None, None, f"{type(err).__name__}: {err}"[:500]))
    return spark.createDataFrame(rows, STATUS_SCHEMA)


ALL_COLUMNS = ["table_name", "facility", "facilityName", "generator", "period", "capacity", "outage", "percentOutage"]


def stacked(frames: dict[str, DataFrame]) -> DataFrame:
    """Rows of several stored tables under one another: ``table_name`` and every table's columns, null where it lacks one."""
    kinds = {f.name: f.dataType for g in (schemas.PLANT, schemas.UNIT) for f in g.schema}
    parts = [df.select(F.lit(name).alias("table_name"), *(
        F.col(c) if c in df.columns else F.lit(None).cast(kinds[c]).alias(c) for c in ALL_COLUMNS[1:]))
        for name, df in frames.items()]
    return reduce(DataFrame.unionByName, parts)


def stored_paths(data_dir: str) -> dict[str, str]:
    """Paths of the three stored tables inside one folder of tables."""
    return {g.table: f"{data_dir}/{g.table}.parquet" for g in (schemas.UNIT, schemas.PLANT, schemas.NATIONAL)}


__all__ = [
    "MONTH_KEY", "read_table", "filter_period", "write_table", "append_rows", "last_period", "table_extent",
    "mark_frame", "table_status", "stored_paths", "current_version", "is_distinct",
]


# Equivalent SQL (DuckDB) over views named after the stored tables.
TABLE_STATUS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, true AS table_exists, count(*) AS records, "
    f"strftime(min(period), '%Y-%m-%d') AS first_period, strftime(max(period), '%Y-%m-%d') AS last_period, "
    f"CAST(NULL AS VARCHAR) AS error FROM {t}"
    for t in ("unit_outages", "plant_outages", "national_outages"))

LAST_PERIOD_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, max(period) AS last_period FROM {t}"
    for t in ("unit_outages", "plant_outages", "national_outages"))
