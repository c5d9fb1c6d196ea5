"""Landed response pages of the paged source: flatten, pick, and check completeness.

A fetch run reads one dataset in pages of ``request_length`` records at
``request_offset``; every page may be tried several times.  Bodies are parsed with
Spark's JSON reader against a declared schema in which every record field is
text. Number tokens are quoted before parsing, so a JSON number keeps its literal text:
``1.50`` stays ``1.50``.  A body that is not one JSON value, stray text after it
included, yields no rows instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridlens.functions import try_iso_date
from gridlens.schemas import RECORD_FIELDS

RECORD_SCHEMA = T.StructType([T.StructField(f, T.StringType()) for f in RECORD_FIELDS])
BODY_SCHEMA = T.StructType([
    T.StructField("response", T.StructType([
        T.StructField("total", T.StringType()),
        T.StructField("data", T.ArrayType(RECORD_SCHEMA)),
    ])),
])
# Only what completeness and marks need: the announced total, the number of records and their days.
META_SCHEMA = T.StructType([
    T.StructField("response", T.StructType([
        T.StructField("total", T.StringType()),
        T.StructField("data", T.ArrayType(T.StructType([T.StructField("period", T.StringType())]))),
    ])),
])


def spread(pages: DataFrame) -> DataFrame:
    """Spread a batch of pages over the cluster's cores before parsing.

    Bodies are few but large, and parsing them is the expensive step. A landed file is often
    a single row group, which one task reads however many splits the file has, so
    pages are dealt out by page id first.  Streams pass through.
    """
    if pages.isStreaming:
        return pages
    return pages.repartition(4 * pages.sparkSession.sparkContext.defaultParallelism, "page_id")


# A number token after anything but numbers: other characters and whole strings.
_NUMBER_TOKEN = r'\G((?:[^"0-9-]++|"(?:[^"\\]|\\.)*+")*+)(-?[0-9][0-9.eE+-]*+)'


def _parsed(schema: T.StructType, as_written: bool = True):
    """The body as ``schema``; null unless it is exactly one value.

    Keeping numbers as written costs a pass over the body, which metadata can do without.
    """
    body = F.regexp_replace("body", _NUMBER_TOKEN, '$1"$2"') if as_written else F.col("body")
    whole = F.from_json(F.concat(F.lit("["), body, F.lit("]")), T.ArrayType(schema))
    return F.when(F.size(whole) == 1, F.get(whole, F.lit(0)))


def _records(pages: DataFrame, keep: list[str]) -> DataFrame:
    parsed = pages.select(*keep, _parsed(BODY_SCHEMA).alias("j"))
    # The outer form keeps Spark from inferring a filter on the array that would
    # parse each body a second time; pages without records are dropped after.
    exploded = (parsed.select(*keep, F.posexplode_outer("j.response.data").alias("record_index", "r"))
                .filter(F.col("record_index").isNotNull()))
    gen = F.when(F.col("dataset") == "generator", F.col("r.generator"))
    fields = [gen.alias(f) if f == "generator" else F.col(f"r.{f}").alias(f) for f in RECORD_FIELDS]
    return exploded.select(*keep, F.col("record_index").cast("int"), *fields)


def unnest_response(pages: DataFrame) -> DataFrame:
    """One text row per element of ``response.data`` of every page, whatever its status.

    ``generator`` is null for datasets that do not carry it; extra fields are dropped.
    """
    return _records(spread(pages), ["page_id", "dataset", "run_id", "request_offset"])


def usable_pages(pages: DataFrame) -> DataFrame:
    """Pages answered with status 200 whose body has ``response.data``, with their announced
    total, record count and latest day, ``last_day`` (bodies are not carried along)."""
    meta = _parsed(META_SCHEMA, as_written=False)
    return (pages.filter(F.col("http_status") == 200)
            .select("page_id", "dataset", "run_id", "request_offset", "request_length", "attempt",
                    "fetched_at", meta.alias("m"))
            # Spark would move a filter on the parsed column below the spreading of pages, and parse each body there too.
            .withColumn("m", F.explode_outer(F.array("m")))
            .filter(F.col("m.response.data").isNotNull())
            .select("page_id", "dataset", "run_id", "request_offset", "request_length", "attempt",
                    "fetched_at",
                    F.col("m.response.total").try_cast("long").alias("total"),
                    F.size("m.response.data").cast("long").alias("n_records"),
                    F.array_max(F.transform(F.array_distinct("m.response.data.period"), try_iso_date)).alias("last_day")))


def kept_pages(pages: DataFrame, *also: str) -> DataFrame:
    """For each (run, offset), the usable page with the lowest attempt (then lowest page id).

    One row of page metadata per (run, offset); the page's own fields travel in
    the aggregate, so bodies are parsed for metadata once.  ``also`` names further
    columns of :func:`usable_pages` to keep.
    """
    best = F.min(F.struct("attempt", "page_id", "dataset", "request_length", "total", "n_records",
                          "fetched_at", *also))
    return (usable_pages(spread(pages)).groupBy("run_id", "request_offset").agg(best.alias("b"))
            .select("run_id", "request_offset", "b.*"))


def _completeness(kept: DataFrame) -> DataFrame:
    """Kept pages with their run's completeness, from a window over each run's pages."""
    run = Window.partitionBy("run_id")
    with_run = kept.select(
        "*", F.max("total").over(run).alias("run_total"), F.min("total").over(run).alias("run_total_min"),
        F.max("request_length").over(run).alias("page_length"), F.sum("n_records").over(run).alias("run_records"))
    length = F.col("page_length")
    on_grid = (F.when(length > 0, F.col("request_offset") % length == 0)
               & (F.col("request_offset") >= 0) & (F.col("request_offset") < F.col("run_total")))
    counted = with_run.withColumn("on_grid", F.count_if(on_grid).over(run))
    complete = ((length > 0) & (F.col("run_total") == F.col("run_total_min"))
                & (F.col("run_records") == F.col("run_total"))
                & (F.col("on_grid") == F.ceil(F.try_divide(F.col("run_total"), length))))
    return counted.withColumn("complete", F.coalesce(complete, F.lit(False)))


def run_status(pages: DataFrame) -> DataFrame:
    """Per fetch run: announced total, page length, kept records, the offsets missing
    from 0, L, 2L, ... below the total, and whether the run is complete (no offset
    missing and kept pages holding exactly the total).

    A run none of whose pages was usable has no known total; its missing offsets are
    the offsets it tried.
    """
    pages = spread(pages)
    tried = (pages.groupBy("run_id")
             .agg(F.first("dataset").alias("dataset"), F.max("request_length").alias("asked_length"),
                  F.array_sort(F.collect_set("request_offset")).alias("tried")))
    kept = _completeness(kept_pages(pages))
    runs = (kept.groupBy("run_id")
            .agg(F.first("run_total").alias("total"), F.first("page_length").alias("page_length"),
                 F.first("run_records").alias("records"), F.first("complete").alias("complete"),
                 F.collect_set("request_offset").alias("offsets")))
    j = tried.join(runs, "run_id", "left")
    length = F.coalesce(F.col("page_length"), F.col("asked_length"))
    expected = F.when((F.col("total") > 0) & (length > 0),
                      F.sequence(F.lit(0).cast("long"),
                                 (F.ceil(F.try_divide(F.col("total"), length)) - 1) * length,
                                 length)).otherwise(F.array().cast("array<bigint>"))
    missing = F.when(F.col("offsets").isNull(), F.col("tried")) \
        .otherwise(F.array_sort(F.array_except(expected, F.col("offsets"))))
    return j.select("run_id", "dataset", "total", length.alias("page_length"),
                    F.coalesce(F.col("records"), F.lit(0)).alias("records"),
                    missing.alias("missing_offsets"),
                    F.coalesce(F.col("complete"), F.lit(False)).alias("complete"))


def incomplete_runs(pages: DataFrame) -> DataFrame:
    """Runs whose kept pages do not add up to the announced total, with missing offsets."""
    return run_status(pages).filter(~F.col("complete"))


def complete_pages(pages: DataFrame) -> DataFrame:
    """The kept pages of complete fetch runs, decided on page metadata alone: ``page_id, run_id`` and the
    latest day among their records, ``last_day`` (null without any)."""
    return _completeness(kept_pages(pages, "last_day")).filter("complete").select("page_id", "run_id", "last_day")


def page_records(pages: DataFrame, chosen: DataFrame) -> DataFrame:
    """Records of the chosen pages (``page_id``); only their bodies are parsed and flattened."""
    bodies = spread(pages).join(chosen.select("page_id"), "page_id", "left_semi")
    return _records(bodies, ["run_id", "dataset", "request_offset"])


def paged_extract(pages: DataFrame, dataset: str | None = None) -> DataFrame:
    """Records of complete fetch runs, each page read once; incomplete runs give nothing."""
    if dataset is not None:
        pages = pages.filter(F.col("dataset") == dataset)
    return page_records(pages, complete_pages(pages))


# Equivalent SQL (DuckDB) over a view ``outage_pages``.  Records of a set of pages:
# one row per element of response.data, fields as text.
def _records_sql(pages_sql: str, keep: str) -> str:
    fields = ",\n       ".join(
        ("CASE WHEN dataset = 'generator' THEN json_extract_string(r, '$.generator') END AS generator"
         if f == "generator" else f"json_extract_string(r, '$.{f}') AS {f}")
        for f in RECORD_FIELDS)
    return f"""
SELECT {keep}, CAST(i AS INTEGER) AS record_index,
       {fields}
FROM (
  SELECT {keep}, unnest(items) AS r, unnest(range(len(items))) AS i
  FROM (SELECT *, json_extract(json_extract(body, '$.response.data'), '$[*]') AS items
        FROM ({pages_sql}) WHERE json_valid(body)
          AND json_type(json_extract(body, '$.response.data')) = 'ARRAY')
)
"""


UNNEST_RESPONSE_SQL = _records_sql("SELECT * FROM outage_pages", "page_id, dataset, run_id, request_offset")

# The page kept for each (run, offset), and the runs that are complete.
KEPT_PAGES_SQL = """
SELECT * FROM (
  SELECT p.*, TRY_CAST(json_extract_string(body, '$.response.total') AS BIGINT) AS total,
         json_array_length(json_extract(body, '$.response.data')) AS n_records,
         row_number() OVER (PARTITION BY run_id, request_offset ORDER BY attempt, page_id) AS rn
  FROM outage_pages p
  WHERE http_status = 200 AND json_valid(body) AND json_type(json_extract(body, '$.response.data')) = 'ARRAY'
) WHERE rn = 1
"""

COMPLETE_PAGES_SQL = f"""
WITH k AS ({KEPT_PAGES_SQL}),
r AS (SELECT run_id, max(total) AS total, min(total) AS tmin, max(request_length) AS len,
             sum(n_records) AS recs FROM k GROUP BY run_id),
ok AS (
  SELECT r.run_id FROM r JOIN k USING (run_id)
  GROUP BY r.run_id, r.total, r.tmin, r.len, r.recs
  HAVING r.total = r.tmin AND r.recs = r.total
     AND count(*) FILTER (WHERE k.request_offset % r.len = 0 AND k.request_offset >= 0
                          AND k.request_offset < r.total) = CAST(ceil(r.total / r.len) AS BIGINT)
)
SELECT k.* FROM k WHERE run_id IN (SELECT run_id FROM ok)
"""

PAGED_EXTRACT_SQL = _records_sql(COMPLETE_PAGES_SQL, "run_id, dataset, request_offset")


def paged_records_sql(dataset: str) -> str:
    """Records of complete runs of one dataset, as text (equivalent SQL)."""
    return f"SELECT * FROM ({PAGED_EXTRACT_SQL}) WHERE dataset = '{dataset}'"


def answered_records_sql(dataset: str | None = None) -> str:
    """Records of every page answered with status 200, with page dataset and fetch time."""
    where = "http_status = 200" + (f" AND dataset = '{dataset}'" if dataset else "")
    return _records_sql(f"SELECT * FROM outage_pages WHERE {where}", "page_id, dataset, fetched_at")

INCOMPLETE_RUNS_SQL = f"""
WITH k AS ({KEPT_PAGES_SQL}),
t AS (SELECT run_id, first(dataset) AS dataset, max(request_length) AS asked_length,
             list_sort(list(DISTINCT request_offset)) AS tried FROM outage_pages GROUP BY run_id),
r AS (SELECT run_id, max(total) AS total, min(total) AS tmin, max(request_length) AS page_length,
             sum(n_records) AS records, list(request_offset) AS offsets FROM k GROUP BY run_id),
e AS (SELECT t.*, r.total, r.tmin, r.page_length, r.records, r.offsets,
             CASE WHEN r.total > 0 THEN range(0, CAST(ceil(r.total / r.page_length) AS BIGINT) * r.page_length, r.page_length)
                  ELSE [] END AS expected
      FROM t LEFT JOIN r USING (run_id))
SELECT run_id, dataset, total, coalesce(page_length, asked_length) AS page_length, coalesce(records, 0) AS records,
       CASE WHEN offsets IS NULL THEN tried
            ELSE list_sort(list_filter(expected, lambda x: NOT list_contains(offsets, x))) END AS missing_offsets,
       false AS complete
FROM e
WHERE offsets IS NULL OR total IS NULL OR total <> tmin OR records <> total
   OR len(list_filter(expected, lambda x: NOT list_contains(offsets, x))) > 0
"""
