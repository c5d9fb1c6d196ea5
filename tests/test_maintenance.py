"""Corrections, refreshes from new runs, publications and stepwise ingest."""

import pytest
from pyspark.sql import functions as F

from gridlens import jobs, schemas
from gridlens.plans import corrections, publish, refresh, summaries
from gridlens.sources import paths, tables
from gridlens.streaming import ledger

NAMES = ("plant_outages", "unit_outages", "national_outages")


def contents(frame):
    return sorted(map(repr, frame.collect()))


def versions(spark, path):
    return sorted(n for n in paths.children(spark, path) if n.startswith("v"))


def test_corrections_rewrite_only_the_months_they_change(spark, sf0001, scratch):
    raw = jobs.raw_all(spark, sf0001)
    targets = {d: f"{scratch}/{d}" for d in raw}
    seeds = {d: f"{sf0001}/{schemas.grain(d).table}.parquet" for d in raw}
    once = contents(corrections.merge_corrections(raw, targets, seeds))
    assert contents(corrections.merge_corrections(raw, targets)) == once
    assert all(versions(spark, path) == ["v000001"] for path in targets.values())

    # invented revisions: one stored national day changes, one day is new
    day = tables.read_table(spark, targets["us"], "us").filter("year(period) = 2023").agg(F.min("period")).first()[0].isoformat()
    columns = raw["us"].columns
    revised = raw["us"].limit(1).select(F.lit(10**9).alias("record_id"), "batch_id", F.expr("timestamp'2030-01-01'").alias("landed_at"),
                                        F.explode(F.array(F.lit(day), F.lit("2031-05-05"))).alias("period"), F.lit("1").alias("capacity"),
                                        F.lit("n/a").alias("outage"), F.lit("3").alias("percentOutage")).select(columns)
    changed = raw | {"us": raw["us"].unionByName(revised)}
    after = corrections.merge_corrections(changed, targets).filter("table_name = 'national_outages'")
    got = {r.period.isoformat(): r for r in after.collect()}
    assert (got[day].capacity, got[day].outage) == (1.0, None) == (got["2031-05-05"].capacity, got["2031-05-05"].outage)
    months = [n for n in paths.children(spark, f"{targets['us']}/v000002") if n.startswith("ym=")]
    assert sorted(months) == [f"ym={day[:7]}", "ym=2031-05"]
    assert versions(spark, targets["facility"]) == ["v000001"]
    assert tables.last_period(spark, targets["us"], "us").isoformat() == "2031-05-05"

    bad = changed | {"us": changed["us"].withColumn("period", F.lit("soon"))}
    with pytest.raises(ValueError, match="unparseable period"):
        corrections.merge_corrections(bad, targets)
    assert len(versions(spark, targets["us"])) == 2


def test_a_refresh_reads_no_body_of_a_run_taken_before(spark, sf0001, scratch):
    pages = jobs.landed_pages(spark, sf0001).filter("dataset = 'us'")
    path, seed = f"{scratch}/nation", f"{sf0001}/national_outages.parquet"
    runs = pages.select("run_id").distinct().orderBy("run_id").collect()
    held_back = pages.filter((F.col("run_id") == runs[-2][0]) & (F.col("http_status") == 200))
    assert held_back.count()
    first = refresh.refresh_table(spark, pages.join(held_back, "page_id", "left_anti"), "us", path, seed)

    spoiled = pages.withColumn("body", F.when(F.col("run_id") == runs[-2][0], F.col("body")).otherwise("no longer readable"))
    left = refresh.untaken_pages(spark, spoiled, "us", path)
    assert runs[-2][0] in {r[0] for r in left.select("run_id").distinct().collect()}
    assert left.select("run_id").distinct().count() < len(runs) / 2
    second = refresh.refresh_table(spark, spoiled, "us", path)  # the late run's pages have come
    assert second["rows_before"] == first["rows_after"] <= second["rows_after"]
    assert refresh.untaken_pages(spark, pages, "us", path, lookback_days=1).count() == pages.count()


def test_a_failed_answer_leaves_the_published_ones(spark, scratch):
    path = f"{scratch}/answers"
    publish.publish(spark, path, {"a": lambda: spark.range(3), "b": lambda: spark.range(2)})

    def fail():
        raise RuntimeError("no answer")

    with pytest.raises(RuntimeError):
        publish.publish(spark, path, {"a": lambda: spark.range(9), "b": fail})
    assert publish.published(spark, path, "a").count() == 3
    publish.publish(spark, path, {"a": lambda: spark.range(9), "b": lambda: spark.range(1)})
    assert publish.published(spark, path, "a").count() == 9


def test_measures_hold_every_numeric_column(spark):
    a = spark.createDataFrame([("7", 2, 2024, 1.5, None)], "facility string, generator long, year int, x double, n long")
    b = spark.createDataFrame([("A", "2024-05", 3)], "facilityName string, month string, days int")
    assert sorted(map(tuple, publish.measures({"a": a, "b": b}).collect())) == [
        ("a", "7", None, 2, "2024", "n", None), ("a", "7", None, 2, "2024", "x", 1.5), ("b", None, "A", None, "2024-05", "days", 3.0)]


def test_browse_pages_of_an_empty_table(spark, scratch):
    empty = spark.createDataFrame([], schemas.UNIT_SCHEMA)
    index = publish.publish_browse_pages(empty, schemas.UNIT.columns, f"{scratch}/pages").collect()
    assert [tuple(r) for r in index] == [(1, 0, None, None, None, None, None, None)]


def test_a_step_stopped_between_tables_loses_and_repeats_nothing(spark, sf0001, scratch, monkeypatch):
    pages = jobs.landed_pages(spark, sf0001).filter("fetched_at < '2025-12-01'")
    pages.repartition(2).write.parquet(f"{scratch}/landing")

    def run(name, stop):
        targets = {t: f"{scratch}/{name}-{t}" for t in NAMES}
        for t in NAMES:
            tables.write_table(tables.read_table(spark, f"{sf0001}/{t}.parquet", t), targets[t], t)
        if stop:
            append = ledger.append_rows

            def failing(rows, path, grain):
                if grain is schemas.NATIONAL:
                    raise RuntimeError("stopped")
                append(rows, path, grain)

            with monkeypatch.context() as patched, pytest.raises(Exception):
                patched.setattr(ledger, "append_rows", failing)
                ledger.ingest_step(spark, f"{scratch}/landing", targets, f"{scratch}/{name}", "2025-11")
        found = ledger.ingest_step(spark, f"{scratch}/landing", targets, f"{scratch}/{name}", "2025-11")
        return contents(found), [contents(tables.read_table(spark, targets[t], t)) for t in NAMES]

    assert run("stopped", True) == run("whole", False)


def test_summaries_grow_by_the_new_rows_alone(spark, sf0001, scratch):
    pages = jobs.landed_pages(spark, sf0001)
    early = pages.filter("fetched_at < '2026-03-10'")
    targets = {t: f"{scratch}/{t}" for t in NAMES}
    seeds = {t: f"{sf0001}/{t}.parquet" for t in NAMES}
    summaries.maintain_monthly_summaries(spark, early, targets, seeds)
    later = contents(summaries.maintain_monthly_summaries(spark, pages, targets))
    assert contents(summaries.maintain_monthly_summaries(spark, pages, targets)) == later
    assert versions(spark, targets["national_outages"]) == ["v000001", "v000002"]
    anew = {t: tables.read_table(spark, targets[t], t) for t in NAMES}
    assert sum(r.rows for t in NAMES for r in summaries.summarize(anew[t]).collect()) == sum(df.count() for df in anew.values())
    again = {t: f"{scratch}/again-{t}" for t in NAMES}
    for t in NAMES:
        tables.write_table(anew[t], again[t], t)
    assert contents(summaries.maintain_monthly_summaries(spark, pages, again)) == later


def test_kept_figures_follow_appends_and_replaced_months(spark, sf0001, scratch):
    path = f"{scratch}/plants"
    rows = tables.read_table(spark, f"{sf0001}/plant_outages.parquet", "plant_outages").filter("period is not null")
    undated = rows.limit(2).withColumn("period", F.lit(None).cast("date"))
    last = rows.agg(F.max("period")).first()[0]

    def check(keep=False):
        seen = tables.read_table(spark, path, "plant_outages").agg(F.count(F.lit(1)), F.min("period"), F.max("period")).first()
        assert tables.table_extent(spark, path, "plant_outages", keep) == tuple(seen)
        assert tables.last_period(spark, path, "plant_outages") == seen[2]

    tables.write_table(rows.filter(F.col("period") < last), path, "plant_outages")
    check()
    check(keep=True)
    tables.append_rows(rows.filter(F.col("period") == last).unionByName(undated), path, "plant_outages")
    check()  # the appended files have no entry yet
    check(keep=True)
    tables.replace_months(rows.filter(F.col("period") == last), path, "plant_outages", [last.strftime("%Y-%m")])
    check(keep=True)
    for file in tables.read_table(spark, path, "plant_outages").inputFiles():  # figures alone answer, without the data
        with open(file.removeprefix("file://"), "wb") as data:
            data.write(b"no longer readable")
    status = tables.table_status(spark, {"plant_outages": path}).first()
    assert status.error is None and status.last_period == last.isoformat() and status.records > 0
    tables.write_table(rows.limit(0), path, "plant_outages")
    check(keep=True)
