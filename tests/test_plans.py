"""Scan properties the jobs rely on at scale: pruned columns, pushed filters."""

import re

import pytest

from gridlens import jobs
from gridlens.sources import paths, tables


@pytest.fixture(autouse=True)
def full_plan_text(spark):
    # Plan text lists pushed filters in full only above the default length.
    old = spark.conf.get("spark.sql.maxMetadataStringLength", None)
    spark.conf.set("spark.sql.maxMetadataStringLength", "4000")
    yield
    if old is None:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    else:
        spark.conf.set("spark.sql.maxMetadataStringLength", old)


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _read_schemas(plan):
    return re.findall(r"ReadSchema: struct<([^>]*)>", plan)


def test_monthly_avg_reads_only_three_columns(spark, sf001):
    schemas_ = _read_schemas(_plan(jobs.monthly_avg(spark, sf001)))
    assert schemas_ == ["facilityName:string,period:date,outage:double"]


def test_contribution_by_date_pushes_the_date_into_both_scans(spark, sf001):
    plan = _plan(jobs.contribution_by_date(spark, sf001, date="2024-04-10"))
    assert plan.count("EqualTo(period,2024-04-10)") == 2


def test_browse_pushes_plant_and_dates(spark, sf001):
    plan = _plan(jobs.browse_page(spark, sf001))
    assert "EqualTo(facility,2600123)" in plan
    assert "GreaterThanOrEqual(period,2025-01-01)" in plan and "LessThanOrEqual(period,2025-03-31)" in plan


def test_written_tables_prune_months(spark, sf001):
    target = paths.scratch_path(spark, "plant_outages")
    tables.write_table(jobs.plant_table(spark, sf001), target, "plant_outages")
    df = tables.read_table(spark, target, "plant_outages", start="2024-04-01", end="2024-04-30")
    plan = _plan(df)
    assert "PartitionFilters" in plan and "2024-04" in plan
    assert {r.period.strftime("%Y-%m") for r in df.select("period").distinct().collect()} == {"2024-04"}
