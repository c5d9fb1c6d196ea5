"""Declared schemas, logical keys and required fields of every table."""

from __future__ import annotations

from pyspark.sql import types as T

# Stored (typed) tables.
UNIT_SCHEMA = T.StructType(
    [
        T.StructField("facility", T.StringType()),
        T.StructField("generator", T.LongType()),
        T.StructField("period", T.DateType()),
        T.StructField("capacity", T.DoubleType()),
        T.StructField("outage", T.DoubleType()),
        T.StructField("percentOutage", T.DoubleType()),
    ]
)
PLANT_SCHEMA = T.StructType(
    [
        T.StructField("facility", T.StringType()),
        T.StructField("facilityName", T.StringType()),
        T.StructField("period", T.DateType()),
        T.StructField("capacity", T.DoubleType()),
        T.StructField("outage", T.DoubleType()),
        T.StructField("percentOutage", T.DoubleType()),
    ]
)
NATIONAL_SCHEMA = T.StructType(
    [
        T.StructField("period", T.DateType()),
        T.StructField("capacity", T.DoubleType()),
        T.StructField("outage", T.DoubleType()),
        T.StructField("percentOutage", T.DoubleType()),
    ]
)

# Landed raw records: landing columns, then every source field as text.
_LANDING = [
    T.StructField("record_id", T.LongType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("landed_at", T.TimestampType()),
]


def _text(names):
    return [T.StructField(n, T.StringType()) for n in names]


# Source datasets and their required fields, in the order errors name them.
UNIT_FIELDS = ["period", "facility", "facilityName", "generator", "capacity", "outage", "percentOutage"]
PLANT_FIELDS = ["period", "facility", "facilityName", "capacity", "outage", "percentOutage"]
NATIONAL_FIELDS = ["period", "capacity", "outage", "percentOutage"]

RAW_UNIT_SCHEMA = T.StructType(_LANDING + _text(UNIT_FIELDS))
RAW_PLANT_SCHEMA = T.StructType(_LANDING + _text(PLANT_FIELDS))
RAW_NATIONAL_SCHEMA = T.StructType(_LANDING + _text(NATIONAL_FIELDS))

# Every field a response record may carry, as text (JSON numbers keep their literal text).
RECORD_FIELDS = ["period", "facility", "facilityName", "generator", "capacity", "outage", "percentOutage"]

PAGES_SCHEMA = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("dataset", T.StringType()),
        T.StructField("run_id", T.LongType()),
        T.StructField("request_offset", T.LongType()),
        T.StructField("request_length", T.LongType()),
        T.StructField("request_start", T.StringType()),
        T.StructField("request_end", T.StringType()),
        T.StructField("attempt", T.IntegerType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)


class Grain:
    """One of the three source datasets and the stored table it feeds."""

    def __init__(self, dataset, table, schema, raw_schema, fields, key):
        self.dataset = dataset
        self.table = table
        self.schema = schema
        self.raw_schema = raw_schema
        self.fields = fields
        self.key = key

    @property
    def columns(self):
        return [f.name for f in self.schema.fields]

    def __repr__(self):
        return f"Grain({self.dataset!r})"


# Dataset names are those of the remote source; table names are those stored.
UNIT = Grain("generator", "unit_outages", UNIT_SCHEMA, RAW_UNIT_SCHEMA, UNIT_FIELDS,
             ["facility", "generator", "period"])
PLANT = Grain("facility", "plant_outages", PLANT_SCHEMA, RAW_PLANT_SCHEMA, PLANT_FIELDS,
              ["facility", "period"])
NATIONAL = Grain("us", "national_outages", NATIONAL_SCHEMA, RAW_NATIONAL_SCHEMA, NATIONAL_FIELDS,
                 ["period"])

GRAINS = {g.dataset: g for g in (UNIT, PLANT, NATIONAL)}
BY_TABLE = {g.table: g for g in (UNIT, PLANT, NATIONAL)}

RAW_TABLES = {"generator": "raw_unit_records", "facility": "raw_plant_records", "us": "raw_national_records"}
PAGES_TABLE = "outage_pages"


def grain(name):
    """Look a grain up by dataset name ('generator') or table name ('unit_outages')."""
    if isinstance(name, Grain):
        return name
    if name in GRAINS:
        return GRAINS[name]
    if name in BY_TABLE:
        return BY_TABLE[name]
    raise ValueError(f"unknown table or dataset: {name!r}")
