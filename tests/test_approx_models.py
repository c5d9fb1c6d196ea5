"""Approximate analyses within their error bounds; models against simple baselines."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from gridlens import jobs
from gridlens.functions import month_key
from gridlens.plans import approx


@pytest.fixture(scope="module")
def units_df(spark, sf001):
    return jobs.unit_table(spark, sf001)


@pytest.fixture(scope="module")
def plants_df(spark, sf001):
    return jobs.plant_table(spark, sf001)


def test_offline_units_monthly_within_bounds(units_df):
    exact = dict(units_df.filter(F.col("generator").isNotNull() & (F.col("outage") > 0))
                 .groupBy(month_key("period").alias("m"))
                 .agg(F.count_distinct("facility", "generator").alias("n")).collect())
    got = dict(approx.offline_units_monthly(units_df).collect())
    assert set(got) == set(exact)
    for m, n in exact.items():
        assert got[m] == n if n < 100 else abs(got[m] - n) <= 0.03 * n


def test_percentiles_are_data_values_with_bounded_rank(plants_df):
    values = {}
    for r in plants_df.filter(F.col("percentOutage").isNotNull()).select("facility", "percentOutage").collect():
        values.setdefault(r.facility, []).append(r.percentOutage)
    for r in approx.outage_percentiles(plants_df).collect():
        vs = sorted(values[r.facility])
        n = len(vs)
        assert r["values"] == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert v in vs
            want = math.ceil(q * n)
            lo, hi = vs.index(v) + 1, n - vs[::-1].index(v)
            assert min(abs(k - want) for k in (lo, hi)) <= 0.01 * n + 1 or lo <= want <= hi


def test_top_plants_within_bounds(units_df):
    exact = {r.facility: r.t for r in units_df.groupBy("facility")
             .agg(F.coalesce(F.sum("outage"), F.lit(0.0)).alias("t")).collect()}
    got = approx.top_plants(units_df).collect()
    tenth = sorted(exact.values(), reverse=True)[9]
    assert [r["rank"] for r in got] == list(range(1, 11))
    for r in got:
        assert abs(r.approx_total_mw - exact[r.facility]) <= 0.01 * abs(exact[r.facility]) + 1e-9
        assert exact[r.facility] >= 0.99 * tenth
    returned = {r.facility for r in got}
    assert all(f in returned for f, t in exact.items() if t > 1.01 * tenth)
