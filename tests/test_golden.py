"""Golden fixture for the thirteen dashboard analyses.

Plant "1" (Alpha) has units 1 and 2 of 100 MW each; plant "2" (Beta) has one unit of
200 MW.  Plant and national rows are the sums of the units; there are no rows for
2026-01-02 on purpose.  Expected rows are worked out by hand.
"""

import datetime as dt

import pytest

from gridlens import schemas
from gridlens.plans import national, plants, shares, units

DAYS = ["2025-12-30", "2025-12-31", "2026-01-01", "2026-01-03", "2026-01-04"]
ALPHA1 = [0, 100, 50, 20, 0]
ALPHA2 = [0, 0, 50, 0, 0]
BETA1 = [0, 0, 200, 0, 40]


def _d(s):
    return dt.date.fromisoformat(s)


@pytest.fixture(scope="module")
def tables(spark):
    unit_rows, plant_rows, nat_rows = [], [], []
    for i, day in enumerate(DAYS):
        d = _d(day)
        unit_rows += [("1", 1, d, 100.0, float(ALPHA1[i]), ALPHA1[i] * 1.0),
                      ("1", 2, d, 100.0, float(ALPHA2[i]), ALPHA2[i] * 1.0),
                      ("2", 1, d, 200.0, float(BETA1[i]), BETA1[i] / 2.0)]
        a = ALPHA1[i] + ALPHA2[i]
        plant_rows += [("1", "Alpha", d, 200.0, float(a), a / 2.0),
                       ("2", "Beta", d, 200.0, float(BETA1[i]), BETA1[i] / 2.0)]
        n = a + BETA1[i]
        nat_rows.append((d, 400.0, float(n), n / 4.0))
    return (spark.createDataFrame(unit_rows, schemas.UNIT_SCHEMA),
            spark.createDataFrame(plant_rows, schemas.PLANT_SCHEMA),
            spark.createDataFrame(nat_rows, schemas.NATIONAL_SCHEMA))


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_plant_summary(tables):
    _, p, _ = tables
    assert rows(plants.plant_summary(p)) == [
        ("2", "Beta", 200.0, 200.0, 24.0, 2, 3, "2026-01-01", 200.0, 100.0),
        ("1", "Alpha", 200.0, 200.0, 22.0, 3, 2, "2025-12-31", 100.0, 50.0),
    ]


def test_monthly_avg(tables):
    _, p, _ = tables
    assert rows(plants.monthly_avg(p)) == [
        ("Alpha", "2025-12", 50.0), ("Alpha", "2026-01", 40.0),
        ("Beta", "2025-12", 0.0), ("Beta", "2026-01", 80.0)]


def test_generator_failures(tables):
    u, p, _ = tables
    assert rows(units.generator_failures(u, p)) == [("Alpha", 1, 3), ("Beta", 1, 2), ("Alpha", 2, 1)]


def test_longest_streak_missing_day_does_not_end_run(tables):
    u, p, _ = tables
    assert rows(units.longest_streak(u, p)) == [("Alpha", 1, 3), ("Alpha", 2, 1), ("Beta", 1, 1)]


def test_generator_contribution_is_mean_of_ratios(tables):
    u, p, _ = tables
    got = rows(shares.generator_contribution(u, p))
    assert [(n, g) for n, g, _ in got] == [("Beta", 1), ("Alpha", 1), ("Alpha", 2)]
    assert got[0][2] == 100.0
    assert got[1][2] == pytest.approx(250 / 3, abs=1e-12)
    assert got[2][2] == pytest.approx(50 / 3, abs=1e-12)


def test_single_generator_outage(tables):
    u, p, _ = tables
    assert rows(shares.single_generator_outage(u, p)) == [("Beta", 1, 100.0)]


def test_generator_capacity(tables):
    u, p, _ = tables
    assert rows(units.generator_capacity(u, p)) == [
        ("Beta", 1, 200.0, 2), ("Alpha", 1, 100.0, 3), ("Alpha", 2, 100.0, 1)]


def test_national_by_month_in_month_order(tables):
    *_, n = tables
    assert rows(national.national_by_month(n)) == [("Jan", 30.0), ("Dec", 12.5)]


def test_national_by_year(tables):
    *_, n = tables
    assert rows(national.national_by_year(n)) == [(2025, 50.0, 12.5), (2026, 120.0, 30.0)]


def test_contribution_by_date(tables):
    _, p, n = tables
    assert rows(shares.contribution_by_date(p, n, "2026-01-01")) == [
        ("Beta", 200.0, 66.67, 300.0), ("Alpha", 100.0, 33.33, 300.0)]
    assert rows(shares.contribution_by_date(p, n, "2025-12-30")) == [
        ("Alpha", 0.0, 0.0, 0.0), ("Beta", 0.0, 0.0, 0.0)]
    assert rows(shares.contribution_by_date(p, n, "2026-01-02")) == []


def test_avg_contribution_skips_zero_national_day(tables):
    _, p, n = tables
    assert rows(shares.avg_contribution(p, n)) == [("Alpha", 58.33), ("Beta", 41.67)]


def test_peak_national_days_limit_counts_days(tables):
    _, p, n = tables
    assert rows(national.peak_national_days(n, p, limit=2)) == [
        ("2026-01-01", 300.0, 75.0, "Alpha", 100.0),
        ("2026-01-01", 300.0, 75.0, "Beta", 200.0),
        ("2025-12-31", 100.0, 25.0, "Alpha", 100.0)]


def test_spike_contributors_threshold_is_strict(tables):
    _, p, n = tables
    got = rows(shares.spike_contributors(p, n))
    assert [r[0] for r in got] == ["Alpha", "Beta"]
    assert got[0][1] == pytest.approx(66.665, abs=1e-12)
    assert got[1][1] == pytest.approx(33.335, abs=1e-12)


def test_results_do_not_depend_on_partitioning(spark, tables):
    u, p, n = tables
    a = rows(plants.plant_summary(p.repartition(1)))
    b = rows(plants.plant_summary(p.repartition(5)))
    assert a == b
    c = rows(shares.generator_contribution(u.repartition(1), p.repartition(3)))
    d = rows(shares.generator_contribution(u.repartition(7), p.repartition(2)))
    assert c == d


def test_parameter_checks(spark, sf0001):
    from gridlens import jobs

    with pytest.raises(ValueError):
        jobs.plant_summary(spark, sf0001, limit=0)
    with pytest.raises(ValueError):
        jobs.spike_contributors(spark, sf0001, threshold=101)
    with pytest.raises(ValueError):
        jobs.contribution_by_date(spark, sf0001, date="10/04/2024")
    with pytest.raises(ValueError):
        jobs.contribution_by_date(spark, sf0001, date=None)
    from pyspark.sql import functions as F

    offline_units = (jobs.unit_table(spark, sf0001).filter(F.col("generator").isNotNull() & (F.col("outage") > 0))
                     .select("facility", "generator").distinct().count())
    assert jobs.generator_failures(spark, sf0001, limit=None).count() == offline_units


def test_unlimited_peak_days_keep_every_national_row(tables):
    _, p, n = tables
    got = rows(national.peak_national_days(n, p, limit=None))
    assert {r[0] for r in got} == set(DAYS)
