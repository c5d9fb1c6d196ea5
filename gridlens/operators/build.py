"""Typing landed text records into stored rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlens import schemas
from gridlens.functions import iso_date_or_fail, parse_number, parse_whole
from gridlens.operators.validate import (NUMBER_SQL, VALIDATE_NATIONAL_RECORDS_SQL,
                                         VALIDATE_PLANT_RECORDS_SQL, VALIDATE_UNIT_RECORDS_SQL, WHOLE_SQL,
                                         validate_records)


def typed_columns(grain: schemas.Grain) -> list[F.Column]:
    """Text fields to stored columns: ISO period (an unparseable one fails the job),
    measures as the number the text denotes (else null), unit id only when whole."""
    exprs = {
        "facility": F.col("facility"),
        "facilityName": F.col("facilityName"),
        "generator": parse_whole("generator"),
        "period": iso_date_or_fail("period"),
        "capacity": parse_number("capacity"),
        "outage": parse_number("outage"),
        "percentOutage": parse_number("percentOutage"),
    }
    return [exprs[c].alias(c) for c in grain.columns]


def type_records(records: DataFrame, dataset: str | schemas.Grain) -> DataFrame:
    """Validated records typed into stored columns, without removing duplicates."""
    grain = schemas.grain(dataset) if isinstance(dataset, str) else dataset
    return validate_records(records, grain).select(*typed_columns(grain))


def build_rows(records: DataFrame, dataset: str | schemas.Grain) -> DataFrame:
    """Validate, type and de-duplicate landed records of one dataset.

    Whole-row duplicates after typing collapse (nulls equal), so a record landed
    twice gives one row; differing revisions of one key both stay.
    """
    return type_records(records, dataset).distinct()


# Equivalent SQL (DuckDB): landed records validated, typed and de-duplicated.

BUILD_UNIT_TABLE_SQL = (
    "SELECT DISTINCT facility, " + WHOLE_SQL.format(x="generator") + " AS generator, CAST(period AS DATE) AS period, "
    + NUMBER_SQL.format(x="capacity") + " AS capacity, " + NUMBER_SQL.format(x="outage") + " AS outage, "
    + NUMBER_SQL.format(x="percentOutage") + " AS percentOutage FROM (" + VALIDATE_UNIT_RECORDS_SQL + ")")

BUILD_PLANT_TABLE_SQL = (
    "SELECT DISTINCT facility, facilityName, CAST(period AS DATE) AS period, "
    + NUMBER_SQL.format(x="capacity") + " AS capacity, " + NUMBER_SQL.format(x="outage") + " AS outage, "
    + NUMBER_SQL.format(x="percentOutage") + " AS percentOutage FROM (" + VALIDATE_PLANT_RECORDS_SQL + ")")

BUILD_NATIONAL_TABLE_SQL = (
    "SELECT DISTINCT CAST(period AS DATE) AS period, "
    + NUMBER_SQL.format(x="capacity") + " AS capacity, " + NUMBER_SQL.format(x="outage") + " AS outage, "
    + NUMBER_SQL.format(x="percentOutage") + " AS percentOutage FROM (" + VALIDATE_NATIONAL_RECORDS_SQL + ")")
