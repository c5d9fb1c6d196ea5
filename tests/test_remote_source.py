"""The paged source plans one partition per page and returns every record once."""

import json

import pytest
from pyspark.sql import functions as F

from gridlens import jobs, schemas
from gridlens.sources import paths, tables
from gridlens.sources.remote import OutagePagesSource
from gridlens.streaming.ingest import stream_records_into_table


@pytest.fixture(scope="module")
def capture(spark, sf001, tmp_path_factory):
    """Save the records of the landed complete unit runs as a capture to replay."""
    recs = jobs.paged_extract(spark, sf001).filter(F.col("dataset") == "generator") \
        .orderBy("period", "facility", "generator", "run_id", "request_offset", "record_index").collect()
    folder = tmp_path_factory.mktemp("capture")
    fields = ["period", "facility", "facilityName", "generator", "capacity", "outage", "percentOutage"]
    with open(folder / "generator.json", "w", encoding="utf-8") as fh:
        json.dump([{f: r[f] for f in fields} for r in recs], fh)
    return str(folder), recs


def _read(spark, folder, **opts):
    spark.dataSource.register(OutagePagesSource)
    reader = (spark.read.format("outage_pages_api").option("dataset", "generator")
              .option("fetcher", "gridlens.sources.remote:fetch_from_folder").option("folder", folder)
              .option("retry_seconds", "0"))
    for k, v in opts.items():
        reader = reader.option(k, str(v))
    return reader.load()


def test_pages_tile_the_result(spark, capture):
    folder, recs = capture
    df = _read(spark, folder, page_length=997)
    assert df.rdd.getNumPartitions() == -(-len(recs) // 997)
    got = sorted((tuple(r)[2:] for r in df.collect()), key=repr)
    want = sorted(((r.period, r.facility, r.facilityName, r.generator, r.capacity, r.outage, r.percentOutage)
                   for r in recs), key=repr)
    assert got == want


def test_date_bounds_are_sent_to_the_service(spark, capture):
    folder, recs = capture
    df = _read(spark, folder, page_length=500, start="2026-01-01")
    assert df.count() == sum(1 for r in recs if r.period is not None and r.period >= "2026-01-01")
    assert df.agg(F.min("period")).first()[0] >= "2026-01-01"


def test_failing_fetcher_fails_the_read(spark, capture):
    folder, _ = capture
    with pytest.raises(Exception, match="failed after 2 attempts"):
        _read(spark, folder + "/missing", attempts=2).collect()


def test_stream_goes_on_after_the_last_day_taken(spark, tmp_path):
    spark.dataSource.register(OutagePagesSource)
    target = paths.scratch_path(spark, "national_outages")
    tables.write_table(spark.createDataFrame([], schemas.NATIONAL.schema), target, "national_outages")

    def land(days, outage):  # national records made up for the test
        records = [{"period": f"2025-03-{d:02d}", "capacity": "100", "outage": outage, "percentOutage": "1"} for d in days]
        (tmp_path / "us.json").write_text(json.dumps(records), encoding="utf-8")
        stream = spark.readStream.format("outage_pages_api").options(
            dataset="us", fetcher="gridlens.sources.remote:fetch_from_folder", folder=str(tmp_path), page_length="3",
            retry_seconds="0", start="2025-03-02", settle_days="1").load()
        stream_records_into_table(stream, target, "national_outages", str(tmp_path / "checkpoint"))
        rows = tables.read_table(spark, target, "national_outages").collect()
        return sorted((r.period.day, r.outage) for r in rows)

    first = [(d, 5.0) for d in range(2, 10)]
    assert land([], "5") == []
    assert land(range(1, 11), "5") == first  # the newest day is left to settle
    assert land(range(1, 11), "6") == first
    assert land(range(1, 15), "7") == first + [(d, 7.0) for d in range(10, 14)]
