"""Large tables get more tasks, not larger ones, and each step moves its rows once."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from gridlens import jobs, schemas
from gridlens.operators import dealing
from gridlens.plans import corrections, publish, quality, refresh
from gridlens.sources import tables
from gridlens.sources.pages import complete_pages, page_records, paged_extract, spread
from gridlens.streaming.source import answered_records
from gridlens.streaming.streaks import month_runs


@pytest.fixture
def units(spark, tmp_path):
    """Made-up unit rows, every tenth of them stored twice."""
    days = [("1", g, dt.date(2025, 1, 1) + dt.timedelta(d), 10.0, float(d % 3), 1.0) for g in range(20) for d in range(50)]
    path = str(tmp_path / "units")
    spark.createDataFrame(days + days[::10], schemas.UNIT.schema).coalesce(1).write.parquet(path)
    return spark.read.schema(schemas.UNIT.schema).parquet(path)


@pytest.fixture
def small_tasks(monkeypatch):
    monkeypatch.setattr(dealing, "TASK_ROWS", 20)


def test_month_runs_get_tasks_by_rows(units, small_tasks):
    assert month_runs(units).rdd.getNumPartitions() == 55


def test_duplicate_keys_get_tasks_by_rows(units, small_tasks):
    found = quality.duplicate_keys(units)
    assert found.rdd.getNumPartitions() == 55
    assert found.count() == 100


def test_reconciliation_gets_tasks_by_rows(units, small_tasks):
    plants = units.select("facility", F.lit("A").alias("facilityName"), "period", "capacity", F.lit(999.0).alias("outage"), "percentOutage")
    found = quality.unit_plant_reconciliation(units, plants)
    assert found.rdd.getNumPartitions() == 55
    assert {r["units"] for r in found.collect()} == {20}


def test_browse_pages_lie_in_one_file_each(units, small_tasks, tmp_path):
    publish.publish_browse_pages(units, units.columns, str(tmp_path / "pages"), 7)
    stored = publish.published(units.sparkSession, str(tmp_path / "pages"), "pages")
    files = stored.groupBy("page").agg(F.count_distinct("_metadata.file_path").alias("n"))
    assert files.agg(F.max("n"), F.count("n")).first()[:] == (1, 158)
    assert stored.select("_metadata.file_path").distinct().count() > 20


def _shuffles(df):
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange ")


def test_distinct_table_is_shuffled_once(units, tmp_path):
    assert _shuffles(tables._distinct_by_range(units, schemas.UNIT)) == 1
    tables.write_table(units, str(tmp_path / "table"), schemas.UNIT, distinct=True, cheap=True)
    stored = tables.read_table(units.sparkSession, str(tmp_path / "table"), schemas.UNIT)
    assert sorted(stored.collect()) == sorted(units.distinct().collect())


def test_corrections_compare_only_months_with_records(units, tmp_path):
    spark, seed, path = units.sparkSession, str(tmp_path / "units"), str(tmp_path / "merged")
    revised = [("1", 3, dt.date(2025, 2, 1), 10.0, 7.0, 70.0)]
    version = corrections.merge_table(spark, spark.createDataFrame(revised, schemas.UNIT.schema), "generator", path, seed)
    tables.publish_version(spark, version)
    merged = tables.read_table(spark, path, schemas.UNIT)
    expected = [r for r in units.distinct().collect() if (r["generator"], r["period"]) != (3, dt.date(2025, 2, 1))]
    assert sorted(map(tuple, merged.collect())) == sorted([*map(tuple, expected), *revised])


def test_pages_of_one_file_are_parsed_by_all_cores(spark, sf0001):
    pages = jobs.landed_pages(spark, sf0001)
    cores = spark.sparkContext.defaultParallelism
    assert spread(pages).rdd.getNumPartitions() >= 4 * cores
    assert answered_records(pages, "generator").rdd.getNumPartitions() >= 4 * cores


def test_page_metadata_is_parsed_only_after_pages_are_spread(spark, sf0001):
    plan = complete_pages(jobs.landed_pages(spark, sf0001))._jdf.queryExecution().optimizedPlan().toString()
    above, below = plan.split("RepartitionByExpression")
    assert "from_json" in above and "from_json" not in below


def test_refresh_parses_only_pages_with_days_after_the_mark(spark, sf0001, tmp_path, monkeypatch):
    pages, parsed = jobs.landed_pages(spark, sf0001), []
    monkeypatch.setattr(refresh, "page_records", lambda p, chosen: parsed.append(chosen.count()) or page_records(p, chosen))
    report = refresh.refresh_table(spark, pages, "us", str(tmp_path / "nation"), f"{sf0001}/national_outages.parquet")
    assert report["mark_before"] < report["mark_after"]
    assert 0 < parsed[0] < complete_pages(pages.filter("dataset = 'us'")).count() / 2


def test_pages_with_odd_periods_give_all_records_after_the_mark(spark):
    # made-up pages: one run each, with days out of order, missing, or no dates at all
    periods = [["2025-03-02", "2025-01-01"], ["soon", None, "2025-03-05"], ["zzz"], [None], [20250309], ["2025-02-01"], []]
    rows = [(i, "us", i, 0, 5, "a", "b", 1, dt.datetime(2025, 4, 1), 200,
             json.dumps({"response": {"total": len(days), "data": [{"period": d, "outage": 1.50} for d in days]}}))
            for i, days in enumerate(periods)]
    pages = spark.createDataFrame(rows, schemas.PAGES_SCHEMA)
    for mark in (None, dt.date(2025, 2, 1), dt.date(2025, 3, 2), dt.date(2025, 3, 5)):
        for lookback in (0, 1):
            got = refresh.newer_records(pages, "us", mark, lookback)
            assert sorted(map(repr, got.collect())) == sorted(map(repr, refresh.after_mark(paged_extract(pages), mark, lookback).collect()))
    assert {r["period"] for r in refresh.newer_records(pages, "us", dt.date(2025, 3, 1)).collect()} == {"2025-03-02", "2025-03-05"}


def test_lookback_compares_only_from_the_mark_on(spark, sf0001):
    plan = jobs.refresh_with_lookback(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("period#") and plan.count(">= 2026-03-") >= 6
