"""Semantics that need care: rounding, means, nulls, runs, names."""

import datetime as dt

import numpy as np
from pyspark.sql import functions as F

from gridlens import schemas
from gridlens.functions import mean_exact, parse_number, parse_whole, rnd, severity_band
from gridlens.operators.names import plant_names
from gridlens.operators.runs import coverage_gaps, longest_offline_run, offline_episodes


def test_rounding_is_half_to_even_like_numpy(spark):
    df = spark.range(100000).select((F.col("id") / 1000.0).alias("x"))
    got = np.array([r.r for r in df.select(rnd("x", 2).alias("r")).orderBy("x").collect()])
    want = np.round(np.arange(100000) / 1000.0, 2)
    assert np.array_equal(got, want)


def test_mean_exact_does_not_depend_on_partitioning(spark):
    vals = [(i % 7, (i * 37 % 1000) / 100.0) for i in range(5000)]
    df = spark.createDataFrame(vals, "k int, x double")
    a = sorted(df.repartition(1).groupBy("k").agg(mean_exact("x").alias("m")).collect())
    b = sorted(df.repartition(13).groupBy("k").agg(mean_exact("x").alias("m")).collect())
    assert a == b


def test_number_parsing(spark):
    texts = ["1259", "1259.0", " 3.5 ", "NaN", "n/a", "--", "", "Infinity", "-2", ".5", "1e3", "1259.0d"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.v for r in df.select(parse_number("t").alias("v")).collect()]
    assert got == [1259.0, 1259.0, 3.5, None, None, None, None, None, -2.0, 0.5, 1000.0, None]


def test_unit_ids_must_be_whole(spark):
    df = spark.createDataFrame([(t,) for t in ["2", "2.0", "2.5", "x", None]], "t string")
    assert [r.v for r in df.select(parse_whole("t").alias("v")).collect()] == [2, 2, None, None, None]


def test_severity_bands(spark):
    df = spark.createDataFrame([(v,) for v in [150.0, 50.0, 49.99, 10.0, 0.0, -1.0, None]], "p double")
    got = [r.b for r in df.select(severity_band("p").alias("b")).collect()]
    assert got == ["hi", "hi", "mid", "mid", "lo", None, None]


def _units(spark, rows):
    return spark.createDataFrame(
        [("1", 1, dt.date.fromisoformat(d), 100.0, o, None) for d, o in rows], schemas.UNIT_SCHEMA)


def test_runs_count_rows_and_null_or_zero_ends_them(spark):
    u = _units(spark, [("2026-01-01", 5.0), ("2026-01-02", 5.0), ("2026-01-03", None),
                       ("2026-01-04", 5.0), ("2026-01-06", 5.0), ("2026-01-06", 5.0),
                       ("2026-01-07", 0.0), ("2026-01-08", -1.0), ("2026-01-09", 1.0)])
    got = longest_offline_run(u, ["facility", "generator"], ["period", "capacity", "outage", "percentOutage"])
    assert got.first().streak_days == 3  # 01-04, 01-06 twice: a missing day does not end a run


def test_episodes_use_calendar_days(spark):
    u = _units(spark, [("2026-01-01", 5.0), ("2026-01-02", 7.0), ("2026-01-04", 5.0),
                       ("2026-01-05", 0.0), ("2026-01-06", 2.0), ("2026-01-06", 3.0)])
    got = sorted(tuple(r)[2:] for r in offline_episodes(u, ["facility", "generator"]).collect())
    d = dt.date.fromisoformat
    assert got == [(d("2026-01-01"), d("2026-01-02"), 2, 7.0, 12.0),
                   (d("2026-01-04"), d("2026-01-04"), 1, 5.0, 5.0),
                   (d("2026-01-06"), d("2026-01-06"), 1, 3.0, 3.0)]


def test_coverage_gaps(spark):
    u = _units(spark, [("2026-01-01", 0.0), ("2026-01-04", 0.0), ("2026-01-05", 0.0), ("2026-01-07", 0.0)])
    got = sorted((r.gap_start.isoformat(), r.gap_end.isoformat(), r.gap_days)
                 for r in coverage_gaps(u, ["facility", "generator"]).collect())
    assert got == [("2026-01-02", "2026-01-03", 2), ("2026-01-06", "2026-01-06", 1)]


def test_plant_name_is_earliest_then_smallest(spark):
    # Plant names made up for the test.
    rows = [("7", "Zeta", "2026-01-02"), ("7", "Beta", "2026-01-02"), ("7", "Alpha", "2026-01-03"),
            ("8", "", "2026-01-01"), ("8", "Eta", "2026-01-01")]
    df = spark.createDataFrame([(f, n, dt.date.fromisoformat(d), None, None, None) for f, n, d in rows],
                               schemas.PLANT_SCHEMA)
    assert sorted(tuple(r) for r in plant_names(df).collect()) == [("7", "Beta"), ("8", "")]


def test_union_distinct_and_name_attachment(spark):
    from gridlens.operators.dedup import merge_distinct, new_rows
    from gridlens.operators.names import with_names

    a = spark.createDataFrame([("1", None), ("1", None), ("2", 5)], "facility string, v int")
    b = spark.createDataFrame([("1", None), ("3", 1)], "facility string, v int")
    assert sorted(map(tuple, merge_distinct(a, b).collect()), key=repr) == [("1", None), ("2", 5), ("3", 1)]
    assert [tuple(r) for r in new_rows(b, a).collect()] == [("3", 1)]
    plants = spark.createDataFrame([("1", "Alpha", dt.date(2026, 1, 1), None, None, None)], schemas.PLANT_SCHEMA)
    named = sorted(map(tuple, with_names(a.distinct(), plants).collect()), key=repr)
    assert named == [("1", None, "Alpha"), ("2", 5, None)]


def test_every_percentage_column_gets_a_band(spark):
    from gridlens.functions import with_severity_bands

    df = spark.createDataFrame([(55.0, 12.0, 3.0, 7.0)],
                               "percentOutage double, avg_pct_outage double, contribution_pct double, capacity double")
    row = with_severity_bands(df).first()
    assert (row.percentOutage_band, row.avg_pct_outage_band, row.contribution_pct_band) == ("hi", "mid", "lo")
    assert "capacity_band" not in row.asDict()
