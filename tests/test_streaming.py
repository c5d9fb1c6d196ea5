"""Streaming jobs stopped and restarted over a landing folder that fills in steps."""

import datetime

import duckdb
import pytest
from pyspark.sql import functions as F

from gridlens import schemas
from gridlens.sources import paths, tables
from gridlens.streaming import ingest, monitors, runs, streaks
from gridlens.streaming.sinks import batch_folder_sink, emitted_rows, latest_state
from gridlens.streaming.source import page_stream

from .sqlcheck import assert_same


def _land(spark, sf001, landing, part):
    """Land the pages with page_id in the given third as one more file."""
    pages = spark.read.schema(schemas.PAGES_SCHEMA).parquet(f"{sf001}/outage_pages.parquet")
    pages.filter(F.col("page_id") % 3 == part).coalesce(1).write.mode("append").parquet(landing)


def _con(landing, sf001):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    con.execute(f"CREATE VIEW outage_pages AS SELECT * FROM '{landing}/*.parquet'")
    for t in ("unit_outages", "plant_outages", "national_outages"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{sf001}/{t}.parquet'")
    return con


@pytest.mark.parametrize("name,fn,sql,key", [
    ("spikes", monitors.stream_spike_alerts, monitors.STREAM_SPIKE_ALERTS_SQL, ["period"]),
    ("offline", monitors.stream_offline_counts, monitors.STREAM_OFFLINE_COUNTS_SQL, ["facility"]),
    ("rejections", monitors.stream_rejection_counts, monitors.STREAM_REJECTION_COUNTS_SQL,
     ["dataset", "fetch_date"]),
])
def test_monitor_survives_restart(spark, sf001, scratch, name, fn, sql, key):
    landing, out, ckpt = f"{scratch}/landing", f"{scratch}/{name}", f"{scratch}/{name}-ckpt"
    _land(spark, sf001, landing, 0)
    fn(spark, page_stream(spark, landing), out, ckpt)
    _land(spark, sf001, landing, 1)
    _land(spark, sf001, landing, 2)
    fn(spark, page_stream(spark, landing), out, ckpt)
    final = fn(spark, page_stream(spark, landing), out, ckpt)  # nothing new: no batch runs
    assert_same(final, _con(landing, sf001), sql)
    if name == "spikes":
        schema = monitors.spike_aggregates(page_stream(spark, landing)).schema
        alerts = monitors.alert_log(spark, out, schema)
        assert alerts.count() == alerts.select("period").distinct().count() == final.count()


@pytest.mark.parametrize("table,sql", [("plant_outages", ingest.STREAM_REFRESH_PLANTS_SQL),
                                       ("national_outages", ingest.STREAM_REFRESH_NATIONAL_SQL)])
def test_stream_ingest_restart_adds_no_duplicates(spark, sf001, scratch, table, sql):
    landing, ckpt = f"{scratch}/landing", f"{scratch}/ckpt"
    target = paths.scratch_path(spark, table)
    tables.write_table(tables.read_table(spark, f"{sf001}/{table}.parquet", table), target, table)
    _land(spark, sf001, landing, 0)
    ingest.stream_into_table(page_stream(spark, landing), target, table, ckpt)
    _land(spark, sf001, landing, 1)
    _land(spark, sf001, landing, 2)
    ingest.stream_into_table(page_stream(spark, landing), target, table, ckpt)
    ingest.stream_into_table(page_stream(spark, landing), target, table, f"{scratch}/fresh-ckpt")
    assert_same(tables.read_table(spark, target, table), _con(landing, sf001), sql)


def test_packed_batches_read_like_single_ones(spark, scratch):
    batches = [[("a", 1), (None, 1)], [("b", 2)], [("a", 3)], [(None, 4), ("c", 4)], [("b", 5)]]
    frames = [spark.createDataFrame(rows, "k string, v long") for rows in batches]
    plain, packed, state = (f"{scratch}/{n}" for n in ("plain", "packed", "state"))
    for i, frame in enumerate(frames):
        for sink in (batch_folder_sink(plain), batch_folder_sink(packed, pack_every=2), batch_folder_sink(state, ["k"], pack_every=2)):
            sink(frame, i)
            sink(frame, i)  # delivered again
    log = sorted(map(tuple, emitted_rows(spark, plain, frames[0].schema).collect()), key=repr)
    assert log == sorted(((k, v, i) for i, rows in enumerate(batches) for k, v in rows), key=repr)
    assert log == sorted(map(tuple, emitted_rows(spark, packed, frames[0].schema).collect()), key=repr)
    for path in (plain, packed, state):
        assert {tuple(r) for r in latest_state(spark, path, frames[0].schema, ["k"]).collect()} == {
            ("a", 3), ("b", 5), (None, 4), ("c", 4)}


def test_offline_streaks_follow_late_pages_and_stops(spark, sf001, scratch):
    landing, progress = f"{scratch}/landing", f"{scratch}/progress"
    target = paths.scratch_path(spark, "unit_outages")
    tables.write_table(tables.read_table(spark, f"{sf001}/unit_outages.parquet", "unit_outages"), target, "unit_outages")
    for part in (2, 0, 0, 1):  # pages out of order, a third of them delivered twice
        _land(spark, sf001, landing, part)
        runs = streaks.stream_offline_streaks(spark, page_stream(spark, landing), target, progress)
        assert_same(runs, _con(landing, sf001), streaks.STREAM_OFFLINE_STREAKS_SQL)


def test_runs_join_up_over_months(spark):
    days = ["2025-01-30", "2025-01-31", "2025-02-01", "2025-02-01", "2025-03-05", "2025-03-06", "2025-04-01"]
    outages = {1: [0, 5, 5, 5, 5, 0, 7], 2: [5] * 7, 3: [0] * 7, 4: [1, None, 2, 2, -1, 0, 0]}  # MW, made up for the test
    rows = [("F", unit, datetime.date.fromisoformat(d), 9.0, None if mw is None else float(mw), 1.0)
            for unit, each in outages.items() for d, mw in zip(days, each)]
    found = streaks.unit_runs(streaks.month_runs(spark.createDataFrame(rows, schemas.UNIT.schema)))
    assert {r.generator: (r.longest_days, r.current_days, str(r.current_since)) for r in found.collect()} == {
        1: (4, 1, "2025-04-01"), 2: (7, 7, "2025-01-30"), 4: (2, 0, "None")}


def test_runs_enter_once_when_their_last_page_comes(spark, sf001, scratch):
    landing, progress = f"{scratch}/landing", f"{scratch}/progress"
    names = ("unit_outages", "plant_outages", "national_outages")
    targets = {t: paths.scratch_path(spark, t) for t in names}
    for t in names:
        tables.write_table(tables.read_table(spark, f"{sf001}/{t}.parquet", t), targets[t], t)
    before = {t: tables.read_table(spark, targets[t], t).count() for t in names}
    pages = spark.read.schema(schemas.PAGES_SCHEMA).parquet(f"{sf001}/outage_pages.parquet")
    times = pages.selectExpr("percentile_approx(fetched_at, array(0.3, 0.6, 1.0))").first()[0]
    start = None
    for end in times:  # cuts through open runs; each step delivers the one before again
        step = pages.where(F.col("fetched_at") <= end)
        (step if start is None else step.where(F.col("fetched_at") > start)).coalesce(1).write.mode("append").parquet(landing)
        log = runs.stream_ingest_runs(spark, page_stream(spark, landing), targets, progress)
        assert_same(log, _con(landing, sf001), runs.STREAM_INGEST_RUNS_SQL)
        start = times[times.index(end) - 1] if times.index(end) else None
    added = {r[0]: r[1] for r in log.groupBy("dataset").agg(F.sum("rows_added")).collect()}
    for t in names:
        assert tables.read_table(spark, targets[t], t).count() == before[t] + added[schemas.grain(t).dataset]
