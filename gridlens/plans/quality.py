"""Coverage, duplicates, naming and reconciliation checks on the stored tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridlens.functions import exact_sums, exact_total, first_value_nulls_first
from gridlens.operators.dealing import task_count
from gridlens.operators.validate import utc_date
from gridlens.operators.runs import coverage_gaps as _gaps
from gridlens.plans.national import one_row_per_day
from gridlens.plans.units import UNIT_KEY, identified
from gridlens.sources.pages import META_SCHEMA


def unit_coverage(units: DataFrame) -> DataFrame:
    """Per unit: reported span, rows, distinct days and days missing inside the span."""
    per_day = identified(units).groupBy(*UNIT_KEY, "period").agg(F.count(F.lit(1)).alias("n"))
    return (per_day.groupBy(*UNIT_KEY)
            .agg(F.min("period").alias("first_period"), F.max("period").alias("last_period"),
                 F.sum("n").cast("long").alias("rows"), F.count(F.lit(1)).alias("distinct_days"))
            .withColumn("missing_days",
                        (F.date_diff("last_period", "first_period") + 1 - F.col("distinct_days")).cast("long")))


UNIT_COVERAGE_SQL = """
SELECT facility, generator, min(period) AS first_period, max(period) AS last_period,
       count(*) AS rows, count(DISTINCT period) AS distinct_days,
       CAST(date_diff('day', min(period), max(period)) + 1 - count(DISTINCT period) AS BIGINT) AS missing_days
FROM unit_outages WHERE generator IS NOT NULL GROUP BY ALL
"""


def coverage_gaps(units: DataFrame) -> DataFrame:
    """Every run of missing days strictly inside each unit's reported span."""
    return _gaps(identified(units), UNIT_KEY)


COVERAGE_GAPS_SQL = """
WITH d AS (SELECT DISTINCT facility, generator, period FROM unit_outages WHERE generator IS NOT NULL),
n AS (SELECT *, lead(period) OVER (PARTITION BY facility, generator ORDER BY period) AS nxt FROM d)
SELECT facility, generator, period + 1 AS gap_start, nxt - 1 AS gap_end,
       CAST(date_diff('day', period, nxt) - 1 AS BIGINT) AS gap_days
FROM n WHERE date_diff('day', period, nxt) > 1
"""


def duplicate_keys(units: DataFrame) -> DataFrame:
    """Unit-table keys holding more than one row: exact repeats versus revisions.

    Rows of keys held once are left out first, in a sort by key, so only the few others
    are grouped: to distinct rows with their multiplicity, then per key. A null unit id is
    a key value of its own.
    """
    key = ["facility", "generator", "period"]
    # One shuffle by key: the sort and both aggregations share it.
    repeated = (units.repartition(task_count(units), *key).withColumn("_rows", F.count(F.lit(1)).over(Window.partitionBy(*key)))
                .filter("_rows > 1").drop("_rows"))
    distinct_rows = repeated.groupBy(*units.columns).agg(F.count(F.lit(1)).alias("n"))
    return (distinct_rows.groupBy(*key)
            .agg(F.sum("n").cast("long").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"),
                 F.min("outage").alias("min_outage"), F.max("outage").alias("max_outage"))
            .filter(F.col("rows") > 1)
            .select(*key, "rows", "distinct_rows", (F.col("distinct_rows") > 1).alias("conflicting"),
                    "min_outage", "max_outage"))


DUPLICATE_KEYS_SQL = """
WITH r AS (SELECT facility, generator, period, capacity, outage, percentOutage, count(*) AS n
           FROM unit_outages GROUP BY ALL)
SELECT facility, generator, period, CAST(sum(n) AS BIGINT) AS rows, count(*) AS distinct_rows,
       count(*) > 1 AS conflicting, min(outage) AS min_outage, max(outage) AS max_outage
FROM r GROUP BY facility, generator, period HAVING sum(n) > 1
"""

_MEASURES = ("capacity", "outage", "percentOutage")


def data_quality_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Per stored table and column: rows, nulls, negatives, values over their limit,
    and the table's count of repeated rows.

    Each table is first collapsed to its distinct rows with their multiplicity;
    one more aggregation over those then yields every
    column's counts, weighted by multiplicity, and the number of distinct rows.
    """
    parts = []
    for name, df in tables.items():
        cols = df.columns
        # Rows are hashed straight to their partition: whole-row repeats are rare,
        # so a map-side combine would shrink little.
        grouped = df.repartition(*cols).groupBy(*cols).agg(F.count(F.lit(1)).alias("__n"))
        n = F.col("__n")

        def weighted(cond):
            return F.coalesce(F.sum(F.when(cond, n)), F.lit(0)).cast("long")

        aggs = [F.sum(n).cast("long").alias("rows"), F.count(F.lit(1)).alias("distinct_rows")]
        for c in cols:
            aggs.append(weighted(F.col(c).isNull()).alias(f"null__{c}"))
            if c in _MEASURES:
                aggs.append(weighted(F.col(c) < 0).alias(f"neg__{c}"))
        if "percentOutage" in cols:
            aggs.append(weighted(F.col("percentOutage") > 100).alias("over__percentOutage"))
        if "outage" in cols and "capacity" in cols:
            aggs.append(weighted(F.col("outage") > F.col("capacity")).alias("over__outage"))
        stats = grouped.agg(*aggs)
        per_col = F.explode(F.array(*[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"null__{c}").alias("null_count"),
                (F.col(f"neg__{c}") if c in _MEASURES else F.lit(None).cast("long")).alias("negative_count"),
                (F.col(f"over__{c}") if c in ("percentOutage", "outage") else F.lit(None).cast("long"))
                .alias("over_limit_count"),
            ) for c in cols
        ]))
        parts.append(stats.select(F.lit(name).alias("table_name"), "rows", "distinct_rows",
                                  per_col.alias("c"))
                     .select("table_name", "c.column_name", "rows", "c.null_count", "c.negative_count",
                             "c.over_limit_count",
                             (F.col("rows") - F.col("distinct_rows")).alias("repeated_rows")))
    return reduce(DataFrame.unionByName, parts)


def orphan_units(units: DataFrame, plants: DataFrame) -> DataFrame:
    """Units whose plant code never appears in the plant table.

    Unit rows are reduced per unit first; the anti-join then meets one row per unit
    and one row per plant code.
    """
    per_unit = (units.groupBy("facility", "generator")
                .agg(F.count(F.lit(1)).alias("rows"), F.min("period").alias("first_period"),
                     F.max("period").alias("last_period")))
    codes = plants.select("facility").distinct()
    return per_unit.join(codes, "facility", "left_anti")


ORPHAN_UNITS_SQL = """
SELECT facility, generator, count(*) AS rows, min(period) AS first_period, max(period) AS last_period
FROM unit_outages WHERE facility NOT IN (SELECT facility FROM plant_outages)
GROUP BY ALL
"""


def name_history(plants: DataFrame) -> DataFrame:
    """For plants reported under several names, each name with its first and last day."""
    per_name = (plants.groupBy("facility", "facilityName")
                .agg(F.min("period").alias("first_period"), F.max("period").alias("last_period"),
                     F.count(F.lit(1)).alias("rows")))
    multi = (per_name.groupBy("facility").agg(F.count(F.lit(1)).alias("names"))
             .filter(F.col("names") > 1).select("facility"))
    return per_name.join(multi, "facility", "left_semi")


NAME_HISTORY_SQL = """
WITH n AS (SELECT facility, facilityName, min(period) AS first_period, max(period) AS last_period,
                  count(*) AS rows FROM plant_outages GROUP BY ALL)
SELECT * FROM n WHERE facility IN (SELECT facility FROM n GROUP BY facility HAVING count(*) > 1)
"""


def shared_names(plants: DataFrame) -> DataFrame:
    """Plant names used by more than one plant code, with the codes sorted as text."""
    return (plants.select("facilityName", "facility").distinct()
            .groupBy("facilityName")
            .agg(F.count(F.lit(1)).alias("plants"), F.array_sort(F.collect_list("facility")).alias("facilities"))
            .filter(F.col("plants") > 1))


SHARED_NAMES_SQL = """
SELECT facilityName, count(*) AS plants, list_sort(list(facility)) AS facilities
FROM (SELECT DISTINCT facilityName, facility FROM plant_outages)
GROUP BY facilityName HAVING count(*) > 1
"""


def unit_plant_reconciliation(units: DataFrame, plants: DataFrame, tolerance: float = 0.05) -> DataFrame:
    """Plant-days whose reported plant outage differs from the sum of their units' outage.

    Both sides are reduced to one row per plant-day before a full outer join on
    (facility, period).
    """
    # One shuffle by plant-day and one sort in it: a row that equals the one before is a
    # repeat, and a unit's first row counts the unit. Plants are dealt to the same tasks.
    tasks = task_count(units)
    unit = Window.partitionBy("facility", "period", "generator").orderBy("capacity", "outage", "percentOutage")
    measures = F.struct("capacity", "outage", "percentOutage")
    rows = (units.repartition(tasks, "facility", "period").withColumn("_before", F.lag(measures).over(unit))
            .filter(~F.col("_before").eqNullSafe(measures)))
    first = F.when(F.col("_before").isNull(), F.col("generator"))
    unit_side = (rows.groupBy("facility", "period")
                 .agg(exact_total(*exact_sums("outage")).alias("unit_outage_mw"), F.count(first).alias("units")))
    # The plant-day's first row in order of outage, capacity, ... carries the
    # smallest outage, or null when any row's outage is null.
    plant_side = (plants.repartition(tasks, "facility", "period").groupBy("facility", "period")
                  .agg(first_value_nulls_first("outage").alias("plant_outage_mw"))
                  .withColumn("has_plant", F.lit(True)))
    unit_side = unit_side.withColumn("has_units", F.lit(True))
    j = plant_side.join(unit_side, ["facility", "period"], "full")
    p, u = F.col("plant_outage_mw"), F.col("unit_outage_mw")
    keep = (F.col("has_plant").isNull() | F.col("has_units").isNull()
            | (p.isNotNull() & u.isNotNull() & (F.abs(p - u) > F.lit(tolerance)))
            | (p.isNull() != u.isNull()))
    return j.filter(keep).select("facility", "period", "plant_outage_mw", "unit_outage_mw", "units",
                                 (p - u).alias("diff_mw"))


UNIT_PLANT_RECONCILIATION_SQL = """
WITH u AS (
  SELECT facility, period, sum(round_even(outage * 10000.0, 0)) / 10000.0 AS unit_outage_mw,
         count(DISTINCT generator) AS units
  FROM (SELECT DISTINCT * FROM unit_outages) GROUP BY ALL
), p AS (
  SELECT facility, period, outage AS plant_outage_mw FROM (
    SELECT facility, period, outage, row_number() OVER (PARTITION BY facility, period
           ORDER BY outage NULLS FIRST, capacity NULLS FIRST, percentOutage NULLS FIRST, facilityName NULLS FIRST) AS rn
    FROM plant_outages) WHERE rn = 1
)
SELECT coalesce(p.facility, u.facility) AS facility, coalesce(p.period, u.period) AS period,
       p.plant_outage_mw, u.unit_outage_mw, u.units, p.plant_outage_mw - u.unit_outage_mw AS diff_mw
FROM p FULL JOIN u ON p.facility = u.facility AND p.period = u.period
WHERE p.facility IS NULL OR u.facility IS NULL
   OR abs(p.plant_outage_mw - u.unit_outage_mw) > 0.05
   OR (p.plant_outage_mw IS NULL) <> (u.unit_outage_mw IS NULL)
"""


def plant_national_reconciliation(plants: DataFrame, national: DataFrame) -> DataFrame:
    """Per day: national outage against the sum of plant outage, and their ratio."""
    # Distinct rows and per plant-day sums within one shuffle by plant-day; only
    # one small row per plant-day then moves to the per-day totals.
    short, long = exact_sums("outage")
    per_plant_day = (plants.repartition("facility", "period").distinct()
                     .groupBy("facility", "period")
                     .agg(short.alias("s"), long.alias("l")))
    plant_side = (per_plant_day.groupBy("period")
                  .agg(exact_total(F.sum("s"), F.sum("l")).alias("plant_sum_mw"),
                       F.count(F.lit(1)).alias("plants")))
    nat = one_row_per_day(national).select("period", F.col("outage").alias("national_mw"))
    j = nat.join(plant_side, "period", "full")
    return j.select("period", "national_mw", "plant_sum_mw", "plants",
                    F.when(F.col("national_mw") > 0, F.col("plant_sum_mw") / F.col("national_mw")).alias("ratio"))


PLANT_NATIONAL_RECONCILIATION_SQL = """
WITH p AS (
  SELECT period, sum(round_even(outage * 10000.0, 0)) / 10000.0 AS plant_sum_mw,
         count(DISTINCT facility) AS plants
  FROM (SELECT DISTINCT * FROM plant_outages) GROUP BY period
), n AS (
  SELECT period, outage AS national_mw FROM (
    SELECT period, outage, row_number() OVER (PARTITION BY period
           ORDER BY capacity NULLS FIRST, outage NULLS FIRST, percentOutage NULLS FIRST) AS rn
    FROM national_outages) WHERE rn = 1
)
SELECT coalesce(n.period, p.period) AS period, n.national_mw, p.plant_sum_mw, p.plants,
       CASE WHEN n.national_mw > 0 THEN p.plant_sum_mw / n.national_mw END AS ratio
FROM n FULL JOIN p ON n.period = p.period
"""


def _profile_sql(table: str, columns: list[str]) -> str:
    parts = []
    for c in columns:
        neg = f"count(*) FILTER (WHERE {c} < 0)" if c in _MEASURES else "CAST(NULL AS BIGINT)"
        over = ("count(*) FILTER (WHERE percentOutage > 100)" if c == "percentOutage" else
                "count(*) FILTER (WHERE outage > capacity)" if c == "outage" else "CAST(NULL AS BIGINT)")
        parts.append(
            f"SELECT '{table}' AS table_name, '{c}' AS column_name, count(*) AS rows, "
            f"count(*) FILTER (WHERE {c} IS NULL) AS null_count, {neg} AS negative_count, "
            f"{over} AS over_limit_count, "
            f"count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) AS repeated_rows FROM {table}")
    return " UNION ALL ".join(parts)


DATA_QUALITY_PROFILE_SQL = " UNION ALL ".join([
    _profile_sql("unit_outages", ["facility", "generator", "period", "capacity", "outage", "percentOutage"]),
    _profile_sql("plant_outages", ["facility", "facilityName", "period", "capacity", "outage", "percentOutage"]),
    _profile_sql("national_outages", ["period", "capacity", "outage", "percentOutage"]),
])


def fetch_report(pages: DataFrame) -> DataFrame:
    """Health of the paged fetches per dataset and UTC fetch day.

    ``attempts`` counts tries; ``answered`` tries with status 200 and a record list;
    ``throttled`` status 429, ``unavailable`` status 503, ``no_reply`` tries with no
    status; ``pages`` distinct (run, offset) requested; ``duplicate_answers``
    answered tries beyond the first for the same (run, offset) that day.
    """
    meta = F.from_json("body", META_SCHEMA)
    usable = (F.col("http_status") == 200) & meta["response"]["data"].isNotNull()
    tagged = pages.select("dataset", "run_id", "request_offset", "http_status",
                          utc_date("fetched_at").alias("fetch_date"),
                          F.coalesce(usable, F.lit(False)).alias("ok"))
    per_offset = (tagged.groupBy("dataset", "fetch_date", "run_id", "request_offset")
                  .agg(F.count(F.lit(1)).alias("tries"), F.count_if("ok").alias("answers"),
                       F.count_if(F.col("http_status") == 429).alias("s429"),
                       F.count_if(F.col("http_status") == 503).alias("s503"),
                       F.count_if(F.col("http_status").isNull()).alias("none")))
    return (per_offset.groupBy("dataset", "fetch_date")
            .agg(F.count(F.lit(1)).alias("pages"), F.sum("tries").cast("long").alias("attempts"),
                 F.sum("answers").cast("long").alias("answered"),
                 F.sum("s429").cast("long").alias("throttled"),
                 F.sum("s503").cast("long").alias("unavailable"),
                 F.sum("none").cast("long").alias("no_reply"),
                 F.sum(F.greatest(F.col("answers") - 1, F.lit(0))).cast("long").alias("duplicate_answers")))


FETCH_REPORT_SQL = """
WITH t AS (
  SELECT dataset, run_id, request_offset, http_status, CAST(fetched_at AS DATE) AS fetch_date,
         coalesce(http_status = 200 AND json_valid(body)
                  AND json_type(json_extract(body, '$.response.data')) = 'ARRAY', false) AS ok
  FROM outage_pages
), o AS (
  SELECT dataset, fetch_date, run_id, request_offset, count(*) AS tries,
         count(*) FILTER (WHERE ok) AS answers, count(*) FILTER (WHERE http_status = 429) AS s429,
         count(*) FILTER (WHERE http_status = 503) AS s503, count(*) FILTER (WHERE http_status IS NULL) AS none
  FROM t GROUP BY ALL
)
SELECT dataset, fetch_date, count(*) AS pages, CAST(sum(tries) AS BIGINT) AS attempts,
       CAST(sum(answers) AS BIGINT) AS answered, CAST(sum(s429) AS BIGINT) AS throttled,
       CAST(sum(s503) AS BIGINT) AS unavailable, CAST(sum(none) AS BIGINT) AS no_reply,
       CAST(sum(greatest(answers - 1, 0)) AS BIGINT) AS duplicate_answers
FROM o GROUP BY dataset, fetch_date
"""
