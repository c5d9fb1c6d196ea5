"""Folder tables as streams, JSON numbers as written, growing landings, exact sums."""

import json
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from gridlens import jobs, schemas
from gridlens.functions import mean_exact, sum_exact
from gridlens.plans import refresh
from gridlens.sources import tables
from gridlens.sources.pages import unnest_response
from gridlens.streaming import monitors
from gridlens.streaming.source import page_stream


def test_stream_reads_a_folder_table_like_a_file(spark, sf0001, scratch):
    pages = jobs.landed_pages(spark, sf0001)
    pages.coalesce(1).write.parquet(f"{scratch}/one/outage_pages.parquet")
    pages.repartition(3).write.parquet(f"{scratch}/many/outage_pages.parquet")
    results = [sorted(map(tuple, monitors.stream_rejection_counts(
                   spark, page_stream(spark, folder, jobs.PAGE_FILES), f"{scratch}/{k}-out", f"{scratch}/{k}-ckpt").collect()))
               for k, folder in enumerate([sf0001, f"{scratch}/one", f"{scratch}/many"])]
    assert results[0] and results[0] == results[1] == results[2]


@pytest.mark.parametrize("literal", ["1.50", "1e3", "-0", "12345678901234567.25", "98765432109876543210"])
def test_json_numbers_keep_their_text(spark, sf0001, literal):
    body = '{"response": {"total": 1, "data": [{"period": "2024-02-29", "facilityName": "Unit 3, \\"B\\" 7.10", "outage": %s}]}}'
    page = jobs.landed_pages(spark, sf0001).limit(1).withColumn("body", F.lit(body % literal))
    row = unnest_response(page).first()
    assert (row.outage, row.facilityName) == (literal, json.loads(body % 0)["response"]["data"][0]["facilityName"])
    assert unnest_response(page.withColumn("body", F.concat("body", F.lit(" x")))).count() == 0


def test_landings_grow_once(spark, sf0001, scratch):
    landings = {}
    for dataset in ("facility", "generator", "us"):
        landings[dataset] = f"{scratch}/{dataset}"
        jobs.raw_records(spark, sf0001, dataset).write.parquet(landings[dataset])
    before = {d: spark.read.parquet(p).agg(F.count("*"), F.max("batch_id")).first() for d, p in landings.items()}
    pages = jobs.landed_pages(spark, sf0001)
    added = {r.dataset: r["count"] for r in refresh.extend_landings(pages, landings).groupBy("dataset").count().collect()}
    assert sum(added.values()) > 0
    for dataset, path in landings.items():
        landed = spark.read.schema(schemas.grain(dataset).raw_schema).parquet(path)
        assert landed.count() == before[dataset][0] + added.get(dataset, 0)
        assert landed.select("record_id").distinct().count() == landed.count()
        assert landed.where(F.col("batch_id") > before[dataset][1]).count() == added.get(dataset, 0)
    assert refresh.extend_landings(pages, landings).count() == 0


def test_sums_keep_all_decimals(spark):
    values = [0.00004, 0.00004, 1e-9, 123456.123456789, 7.25, None, 0.1, -3.000001] * 40
    total = sum(Fraction(repr(v)) for v in values if v is not None)
    for parts in (1, 7):
        got = spark.createDataFrame([(v,) for v in values], "v double").repartition(parts).agg(sum_exact("v"), mean_exact("v")).first()
        assert got[0] == pytest.approx(float(total), rel=1e-15)
        assert got[1] == pytest.approx(float(total / 280), rel=1e-15)
    small = spark.createDataFrame([(0.00004,), (0.00004,)], "v double").agg(mean_exact("v")).first()[0]
    assert small == 0.00004


def test_last_period_skips_rows_without_one(spark, sf0001, scratch):
    units = jobs.unit_table(spark, sf0001)
    with_null = units.unionByName(units.limit(1).withColumn("period", F.lit(None).cast("date")))
    tables.write_table(with_null, f"{scratch}/units", "unit_outages")
    assert tables.last_period(spark, f"{scratch}/units", "unit_outages") == units.agg(F.max("period")).first()[0]
