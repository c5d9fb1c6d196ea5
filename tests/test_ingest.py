"""Validation, typing and appends, on rows of the test data and on their brute-force restatement."""

import datetime as dt
import math
import re

import pytest
from pyspark.sql import functions as F

from gridlens import jobs, schemas
from gridlens.operators.build import build_rows
from gridlens.operators.validate import missing_fields, validate_records
from gridlens.plans import refresh
from gridlens.sources import tables

DATASETS = ["generator", "facility", "us"]
NUMBER = re.compile(r"\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*")


def number(text):
    value = float(text) if text is not None and NUMBER.fullmatch(text) else None
    return None if value is None or math.isinf(value) else value


def typed(row, grain):
    unit = number(row.generator) if "generator" in grain.columns else None
    values = {"period": dt.date.fromisoformat(row.period), "generator": int(unit) if unit is not None and unit == int(unit) else None,
              **{m: number(row[m]) for m in ("capacity", "outage", "percentOutage")}}
    return tuple(values[c] if c in values else row[c] for c in grain.columns)


@pytest.fixture(scope="module", params=DATASETS)
def landed(request, spark, data_root):
    """A dataset with the records landed for it in a table full of nulls and repeats."""
    records = jobs.raw_records(spark, f"{data_root}/odd", request.param).cache()
    return schemas.grain(request.param), records, records.collect()


def test_records_are_kept_exactly_if_no_required_field_is_null(landed):
    grain, records, rows = landed
    whole = {r.record_id for r in rows if all(r[f] is not None for f in grain.fields)}
    assert 0 < len(whole) < len(rows)
    assert {r.record_id for r in validate_records(records, grain).collect()} == whole
    named = records.select("record_id", missing_fields(grain.fields).alias("m")).collect()
    by_id = {r.record_id: r for r in rows}
    assert all(r.m == [f for f in grain.fields if by_id[r.record_id][f] is None] for r in named)


def test_built_rows_are_the_set_of_typed_records(landed):
    grain, records, rows = landed
    wanted = {typed(r, grain) for r in rows if all(r[f] is not None for f in grain.fields)}
    built = [tuple(r) for r in build_rows(records, grain).collect()]
    assert len(built) == len(wanted) and set(built) == wanted


def test_a_period_that_is_no_date_stops_the_build(landed):
    grain, records, _ = landed
    swapped = records.withColumn("period", F.regexp_replace("period", r"(\d+)-(\d+)-(\d+)", "$3/$2/$1"))
    with pytest.raises(Exception, match="unparseable period"):
        build_rows(swapped, grain).collect()


def test_appends_in_any_portions_give_the_union(spark, landed, scratch):
    grain, records, _ = landed
    path = f"{scratch}/{grain.table}"
    assert tables.last_period(spark, path, grain) is None
    rows = build_rows(records, grain)
    first, rest = rows.filter(F.dayofmonth("period") % 3 == 0), rows.filter(F.dayofmonth("period") % 3 <= 1)
    tables.write_table(first, path, grain)
    stored = first.count()
    for portion, new in ((first, 0), (rest, rest.count() - stored), (rows, rows.count() - rest.count()), (rows.limit(0), 0)):
        assert refresh.append_new_rows(portion, path, grain).count() == new
    got = tables.read_table(spark, path, grain)
    assert sorted(map(repr, got.collect())) == sorted(map(repr, rows.collect()))
    assert tables.last_period(spark, path, grain) == rows.agg(F.max("period")).first()[0]


def test_reads_touch_only_the_months_they_need(spark, scratch, sf0001):
    path = f"{scratch}/nation"
    tables.write_table(jobs.national_table(spark, sf0001), path, "national_outages")

    def files(**kw):
        frame = tables.read_table(spark, path, "national_outages", **kw)
        plan = frame._jdf.queryExecution().executedPlan().toString()
        assert "ym" in plan.split("PartitionFilters: [")[1].split("PushedFilters")[0]
        return {r[0].isoformat()[:7] for r in frame.select("period").distinct().collect()}

    assert files(start="2024-02-10", end="2024-03-02") == {"2024-02", "2024-03"}
    assert files(months=["2021-01", "2023-12"]) == {"2021-01", "2023-12"}
