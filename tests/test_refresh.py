"""Batch refresh jobs: reruns add nothing, replay matches a step-by-step replay."""

import re
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from gridlens import jobs
from gridlens.plans import refresh
from gridlens.sources import paths, tables


def test_refresh_rerun_adds_nothing(spark, sf0001):
    pages = jobs.landed_pages(spark, sf0001)
    target = paths.scratch_path(spark, "plant_outages")
    first = refresh.refresh_table(spark, pages, "plant_outages", target,
                                  seed=f"{sf0001}/plant_outages.parquet")
    second = refresh.refresh_table(spark, pages, "plant_outages", target)
    assert first["mark_after"] >= first["mark_before"]
    assert second["mark_before"] == first["mark_after"] == second["mark_after"]
    assert second["rows_before"] == second["rows_after"] == first["rows_after"]


def test_refresh_all_reports_each_table_in_turn(spark, sf0001):
    names = ("plant_outages", "unit_outages", "national_outages")
    targets = {t: paths.scratch_path(spark, t) for t in names}
    seeds = {t: f"{sf0001}/{t}.parquet" for t in names}
    pages = jobs.landed_pages(spark, sf0001)
    once = refresh.refresh_all(spark, pages, targets, seeds).collect()
    twice = refresh.refresh_all(spark, pages, targets, seeds).collect()
    assert [r.table_name for r in once] == list(names)
    assert [r.rows_after for r in once] == [r.rows_after for r in twice]
    assert all(r.rows_before == r.rows_after for r in twice)


_NUM = re.compile(r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$")


def _num(t):
    return float(t) if t is not None and _NUM.match(t) else None


def _whole(t):
    v = _num(t)
    return int(v) if v is not None and v == int(v) else None


def _step_by_step(raw_rows):
    """The replay rule applied literally, one batch at a time."""
    fields = ["period", "facility", "facilityName", "generator", "capacity", "outage", "percentOutage"]
    table, mark = set(), None
    for b in sorted({r["batch_id"] for r in raw_rows}):
        new = [r for r in raw_rows if r["batch_id"] == b and all(r[f] is not None for f in fields)
               and (mark is None or r["period"] > mark)]
        for r in new:
            table.add((r["facility"], _whole(r["generator"]), r["period"], _num(r["capacity"]),
                       _num(r["outage"]), _num(r["percentOutage"])))
        if table:
            mark = max(t[2] for t in table)
    return table


def test_batch_replay_matches_step_by_step(spark, sf0001):
    raw = jobs.raw_records(spark, sf0001, "generator")
    want = _step_by_step([r.asDict() for r in raw.collect()])
    got = refresh.replay_batches(raw, paths.scratch_path(spark, "replay"))
    assert {(r.facility, r.generator, r.period.isoformat(), r.capacity, r.outage, r.percentOutage)
            for r in got.collect()} == want
    assert got.count() == len(want)


def test_batch_replay_resumes_after_a_stop(spark, sf0001):
    raw = jobs.raw_records(spark, sf0001, "generator")
    full = refresh.replay_batches(raw, paths.scratch_path(spark, "replay-full"))
    path = paths.scratch_path(spark, "replay-resumed")
    refresh.replay_batches(raw.filter(F.col("batch_id") <= 100), path)
    resumed = refresh.replay_batches(raw, path)
    again = refresh.replay_batches(raw, path)
    key = sorted(map(tuple, full.collect()), key=repr)
    assert sorted(map(tuple, resumed.collect()), key=repr) == key
    assert sorted(map(tuple, again.collect()), key=repr) == key


def test_build_all_checks_before_writing(spark, sf0001):
    raw = jobs.raw_all(spark, sf0001)
    # A record with a made-up unparseable period.
    bad = raw["us"].limit(1).withColumn("period", F.lit("not a date"))
    broken = dict(raw, us=raw["us"].unionByName(bad))
    targets = {ds: paths.scratch_path(spark, ds) for ds in ("facility", "generator", "us")}
    with pytest.raises(ValueError, match="unparseable period"):
        refresh.build_all_tables(broken, targets)
    assert all(tables.current_version(spark, p) is None for p in targets.values())


def test_failed_write_publishes_no_table(spark, sf0001, scratch):
    raw = jobs.raw_all(spark, sf0001)
    targets = {ds: f"{scratch}/{ds}" for ds in ("facility", "generator", "us")}
    refresh.build_all_tables(raw, targets)
    current = {ds: tables.current_version(spark, targets[ds]) for ds in ("facility", "generator")}
    Path(scratch, "taken").write_text("a file where the last table's folder should go")
    with pytest.raises(Exception):
        refresh.build_all_tables(raw, targets | {"us": f"{scratch}/taken/us"})
    assert {ds: tables.current_version(spark, targets[ds]) for ds in current} == current


def test_extracted_records_are_new_and_replay_adds_nothing(spark, sf0001, scratch):
    pages = jobs.landed_pages(spark, sf0001)
    landing = jobs.raw_records(spark, sf0001, "generator")
    cand = refresh.extract_candidates(pages, landing)
    n = cand.count()
    assert n > 0
    path = f"{scratch}/landing"
    landing.write.parquet(path)
    refresh.land_records(cand, path, batch_id=10**6)
    landed = spark.read.parquet(path)
    assert landed.count() == landing.count() + n
    assert landed.select("record_id").distinct().count() == landed.count()
    assert refresh.extract_candidates(pages, landed).count() == 0


def test_table_status_reports_an_unreadable_table_alone(spark, sf0001, scratch):
    paths_ = tables.stored_paths(sf0001)
    paths_["plant_outages"] = f"{scratch}/missing"
    got = {r.table_name: r for r in tables.table_status(spark, paths_).collect()}
    assert not got["plant_outages"].table_exists and got["plant_outages"].error
    assert got["plant_outages"].records is None
    assert got["unit_outages"].table_exists and got["unit_outages"].records > 0
    assert got["national_outages"].error is None


def test_lookback_rereads_the_mark_day_and_adds_nothing_new(spark, sf0001):
    pages = jobs.landed_pages(spark, sf0001)
    target = paths.scratch_path(spark, "national_outages")
    first = refresh.refresh_table(spark, pages, "national_outages", target,
                                  seed=f"{sf0001}/national_outages.parquet")
    again = refresh.refresh_table(spark, pages, "national_outages", target, lookback_days=1)
    assert again["rows_after"] == first["rows_after"]
    assert again["mark_after"] == first["mark_after"]


def test_refresh_of_a_distinct_table_appends_in_place(spark, sf0001):
    from gridlens.operators.build import type_records

    pages = jobs.landed_pages(spark, sf0001)
    early = pages.filter(F.col("fetched_at") < F.lit("2026-01-15").cast("timestamp"))
    target = paths.scratch_path(spark, "national_outages")
    first = refresh.refresh_table(spark, early, "national_outages", target,
                                  seed=f"{sf0001}/national_outages.parquet")
    before = {tuple(r) for r in tables.read_table(spark, target, "national_outages").collect()}
    newer = type_records(refresh.newer_records(pages, "national_outages", first["mark_after"]), "national_outages")
    want = before | {tuple(r) for r in newer.collect()}
    second = refresh.refresh_table(spark, pages, "national_outages", target)
    got = [tuple(r) for r in tables.read_table(spark, target, "national_outages").collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)
    assert second["rows_after"] > second["rows_before"] == first["rows_after"]
    assert sorted(n for n in paths.children(spark, target) if n.startswith("v")) == ["v000001"]


def test_first_refresh_of_a_missing_table_is_a_full_load(spark, sf0001):
    from gridlens.operators.build import build_rows

    pages = jobs.landed_pages(spark, sf0001)
    target = paths.scratch_path(spark, "plant_outages")
    report = refresh.refresh_table(spark, pages, "plant_outages", target)
    assert report["rows_before"] == 0 and report["mark_before"] is None
    full = build_rows(jobs.paged_extract(spark, sf0001).filter(F.col("dataset") == "facility"), "facility")
    got = tables.read_table(spark, target, "plant_outages")
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, full.collect()), key=repr)
