"""Presence checks on landed records, and reports on what they reject.

Validation checks presence only: a record passes when every required field of
its dataset is non-null.  Empty strings, blanks, '0' and junk text pass; typing
turns junk into nulls later.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlens import schemas
from gridlens.functions import NUMBER_PATTERN, parse_number, parse_whole, try_iso_date


def _all_present(fields) -> F.Column:
    return reduce(lambda a, b: a & b, [F.col(f).isNotNull() for f in fields])


def validate_records(df: DataFrame, dataset: str | schemas.Grain) -> DataFrame:
    """Keep records carrying every required field of ``dataset``; columns unchanged."""
    grain = schemas.grain(dataset) if isinstance(dataset, str) else dataset
    return df.filter(_all_present(grain.fields))


def missing_fields(fields) -> F.Column:
    """The names of the null fields among ``fields``, in that order."""
    return F.array_compact(F.array(*[F.when(F.col(f).isNull(), F.lit(f)) for f in fields]))


def rejection_report(raw: dict[str, DataFrame]) -> DataFrame:
    """One row per landed record that fails validation, naming its missing fields.

    ``raw`` maps a dataset name ('generator', 'facility', 'us') to its landed records.
    """
    parts = []
    for dataset, df in raw.items():
        grain = schemas.grain(dataset)
        parts.append(
            df.filter(~_all_present(grain.fields))
            .select(F.lit(grain.dataset).alias("dataset"), "record_id", "batch_id",
                    missing_fields(grain.fields).alias("missing"))
        )
    return reduce(DataFrame.unionByName, parts)


def rejection_summary(raw: dict[str, DataFrame]) -> DataFrame:
    """Per dataset and landing batch: records landed, dropped by validation, kept."""
    parts = []
    for dataset, df in raw.items():
        grain = schemas.grain(dataset)
        parts.append(
            df.groupBy("batch_id")
            .agg(F.count(F.lit(1)).alias("total_records"),
                 F.count_if(~_all_present(grain.fields)).alias("dropped_records"))
            .select(F.lit(grain.dataset).alias("dataset"), "batch_id", "total_records",
                    "dropped_records",
                    (F.col("total_records") - F.col("dropped_records")).alias("kept_records"))
        )
    return reduce(DataFrame.unionByName, parts)


_MEASURES = ["capacity", "outage", "percentOutage"]


def raw_junk_values(raw: dict[str, DataFrame]) -> DataFrame:
    """Distinct landed values of measure and unit-id fields that do not parse, with counts.

    Measures are junk when non-null and not a decimal number (or NaN); a unit id is
    junk also when its number is not whole.  Counting is a partial aggregation per
    (field, value), so repeated junk is combined before any shuffle.
    """
    parts = []
    for dataset, df in raw.items():
        grain = schemas.grain(dataset)
        fields = _MEASURES + (["generator"] if "generator" in grain.fields else [])
        long = df.select(F.explode(F.array(*[
            F.struct(F.lit(f).alias("field"), F.col(f).alias("value")) for f in fields
        ])).alias("kv")).select("kv.field", "kv.value")
        # A number too large for a double is a number all the same.
        broken = (F.col("field") == "generator") & parse_number("value").isNotNull() & parse_whole("value").isNull()
        bad = ~F.col("value").rlike(NUMBER_PATTERN) | broken
        parts.append(
            long.filter(F.col("value").isNotNull() & bad)
            .groupBy("field", "value").agg(F.count(F.lit(1)).alias("records"))
            .select(F.lit(grain.dataset).alias("dataset"), "field", "value", "records")
        )
    return reduce(DataFrame.unionByName, parts)


def utc_date(ts) -> F.Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(F.col(ts) if isinstance(ts, str) else ts) / 86400).cast("int"))


def landing_lag_report(raw_units: DataFrame) -> DataFrame:
    """Per landing batch: landing day, records, late records (lag above one day), largest lag.

    A record's lag is its own landing day (UTC) minus its period, in days; periods
    that are not ISO dates are left out of the lag.
    """
    lag = F.date_diff(utc_date("landed_at"), try_iso_date("period"))
    return (raw_units.groupBy("batch_id")
            .agg(utc_date(F.min("landed_at")).alias("landing_date"),
                 F.count(F.lit(1)).alias("records"),
                 F.count_if(lag > 1).alias("late_records"),
                 F.max(lag).cast("int").alias("max_lag_days")))


# Equivalent SQL (DuckDB) for the record checks, over views named after the landed tables.
VALIDATE_UNIT_RECORDS_SQL = """
SELECT * FROM raw_unit_records
WHERE period IS NOT NULL AND facility IS NOT NULL AND facilityName IS NOT NULL AND generator IS NOT NULL
  AND capacity IS NOT NULL AND outage IS NOT NULL AND percentOutage IS NOT NULL
"""

VALIDATE_PLANT_RECORDS_SQL = """
SELECT * FROM raw_plant_records
WHERE period IS NOT NULL AND facility IS NOT NULL AND facilityName IS NOT NULL
  AND capacity IS NOT NULL AND outage IS NOT NULL AND percentOutage IS NOT NULL
"""

VALIDATE_NATIONAL_RECORDS_SQL = """
SELECT * FROM raw_national_records
WHERE period IS NOT NULL AND capacity IS NOT NULL AND outage IS NOT NULL AND percentOutage IS NOT NULL
"""

REJECTION_REPORT_SQL = """
SELECT * FROM (
  SELECT 'generator' AS dataset, record_id, batch_id,
         list_filter([CASE WHEN period IS NULL THEN 'period' END, CASE WHEN facility IS NULL THEN 'facility' END,
                      CASE WHEN facilityName IS NULL THEN 'facilityName' END, CASE WHEN generator IS NULL THEN 'generator' END,
                      CASE WHEN capacity IS NULL THEN 'capacity' END, CASE WHEN outage IS NULL THEN 'outage' END,
                      CASE WHEN percentOutage IS NULL THEN 'percentOutage' END], lambda x: x IS NOT NULL) AS missing
  FROM raw_unit_records
  UNION ALL
  SELECT 'facility', record_id, batch_id,
         list_filter([CASE WHEN period IS NULL THEN 'period' END, CASE WHEN facility IS NULL THEN 'facility' END,
                      CASE WHEN facilityName IS NULL THEN 'facilityName' END,
                      CASE WHEN capacity IS NULL THEN 'capacity' END, CASE WHEN outage IS NULL THEN 'outage' END,
                      CASE WHEN percentOutage IS NULL THEN 'percentOutage' END], lambda x: x IS NOT NULL)
  FROM raw_plant_records
  UNION ALL
  SELECT 'us', record_id, batch_id,
         list_filter([CASE WHEN period IS NULL THEN 'period' END,
                      CASE WHEN capacity IS NULL THEN 'capacity' END, CASE WHEN outage IS NULL THEN 'outage' END,
                      CASE WHEN percentOutage IS NULL THEN 'percentOutage' END], lambda x: x IS NOT NULL)
  FROM raw_national_records
) WHERE len(missing) > 0
"""

REJECTION_SUMMARY_SQL = """
SELECT 'generator' AS dataset, batch_id, count(*) AS total_records,
       CAST(count(*) FILTER (WHERE period IS NULL OR facility IS NULL OR facilityName IS NULL OR generator IS NULL
                             OR capacity IS NULL OR outage IS NULL OR percentOutage IS NULL) AS BIGINT) AS dropped_records,
       CAST(count(*) FILTER (WHERE NOT (period IS NULL OR facility IS NULL OR facilityName IS NULL OR generator IS NULL
                             OR capacity IS NULL OR outage IS NULL OR percentOutage IS NULL)) AS BIGINT) AS kept_records
FROM raw_unit_records GROUP BY batch_id
UNION ALL
SELECT 'facility', batch_id, count(*),
       CAST(count(*) FILTER (WHERE period IS NULL OR facility IS NULL OR facilityName IS NULL
                             OR capacity IS NULL OR outage IS NULL OR percentOutage IS NULL) AS BIGINT),
       CAST(count(*) FILTER (WHERE NOT (period IS NULL OR facility IS NULL OR facilityName IS NULL
                             OR capacity IS NULL OR outage IS NULL OR percentOutage IS NULL)) AS BIGINT)
FROM raw_plant_records GROUP BY batch_id
UNION ALL
SELECT 'us', batch_id, count(*),
       CAST(count(*) FILTER (WHERE period IS NULL OR capacity IS NULL OR outage IS NULL OR percentOutage IS NULL) AS BIGINT),
       CAST(count(*) FILTER (WHERE NOT (period IS NULL OR capacity IS NULL OR outage IS NULL OR percentOutage IS NULL)) AS BIGINT)
FROM raw_national_records GROUP BY batch_id
"""

# A decimal number as text, and the parse of one, in DuckDB.
NUMBER_SQL = ("CASE WHEN regexp_full_match({x}, '\\s*[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?\\s*') "
              "AND isfinite(TRY_CAST(trim({x}) AS DOUBLE)) THEN TRY_CAST(trim({x}) AS DOUBLE) END")
WHOLE_SQL = "CASE WHEN floor(" + NUMBER_SQL + ") = " + NUMBER_SQL + " THEN CAST(" + NUMBER_SQL + " AS BIGINT) END"

RAW_JUNK_VALUES_SQL = """
WITH v AS (
  SELECT 'generator' AS dataset, f.field, f.value
  FROM raw_unit_records, LATERAL (VALUES ('capacity', capacity), ('outage', outage),
                                         ('percentOutage', percentOutage), ('generator', generator)) f(field, value)
  UNION ALL
  SELECT 'facility', f.field, f.value
  FROM raw_plant_records, LATERAL (VALUES ('capacity', capacity), ('outage', outage), ('percentOutage', percentOutage)) f(field, value)
  UNION ALL
  SELECT 'us', f.field, f.value
  FROM raw_national_records, LATERAL (VALUES ('capacity', capacity), ('outage', outage), ('percentOutage', percentOutage)) f(field, value)
)
SELECT dataset, field, value, count(*) AS records FROM v
WHERE value IS NOT NULL AND (NOT regexp_full_match(value, '\\s*[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?\\s*')
  OR field = 'generator' AND (""" + NUMBER_SQL.format(x="value") + """) IS NOT NULL AND (""" + WHOLE_SQL.format(x="value") + """) IS NULL)
GROUP BY ALL
"""

LANDING_LAG_REPORT_SQL = """
SELECT batch_id, CAST(min(landed_at) AS DATE) AS landing_date, count(*) AS records,
       CAST(count(*) FILTER (WHERE date_diff('day', TRY_CAST(period AS DATE), CAST(landed_at AS DATE)) > 1) AS BIGINT) AS late_records,
       CAST(max(date_diff('day', TRY_CAST(period AS DATE), CAST(landed_at AS DATE))) AS INTEGER) AS max_lag_days
FROM raw_unit_records GROUP BY batch_id
"""
