"""Small variants of the golden fixture, one per tricky case."""

import datetime as dt

from gridlens import schemas
from gridlens.plans import national, plants, quality, shares, units

D = dt.date.fromisoformat


def U(spark, rows):
    return spark.createDataFrame([(f, g, D(p), c, o, None) for f, g, p, c, o in rows], schemas.UNIT_SCHEMA)


def P(spark, rows):
    return spark.createDataFrame([(f, n, D(p), c, o, pct) for f, n, p, c, o, pct in rows], schemas.PLANT_SCHEMA)


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_null_outage_inside_a_run_ends_it(spark):
    u = U(spark, [("1", 1, "2026-01-01", 100.0, 5.0), ("1", 1, "2026-01-02", 100.0, None),
                  ("1", 1, "2026-01-03", 100.0, 5.0)])
    p = P(spark, [("1", "Alpha", "2026-01-01", 100.0, 5.0, 5.0)])
    assert rows(units.longest_streak(u, p)) == [("Alpha", 1, 1)]


def test_null_unit_id_is_left_out_of_unit_results_but_counts_in_plant_totals(spark):
    u = U(spark, [("1", None, "2026-01-01", 100.0, 50.0), ("1", 1, "2026-01-01", 100.0, 50.0)])
    p = P(spark, [("1", "Alpha", "2026-01-01", 200.0, 100.0, 50.0)])
    assert rows(units.generator_failures(u, p)) == [("Alpha", 1, 1)]
    # The unit carries half of the plant-day's summed unit outage: not above 0.9.
    assert rows(shares.single_generator_outage(u, p)) == []


def test_unit_whose_plant_has_no_plant_row(spark):
    u = U(spark, [("9", 1, "2026-01-01", 100.0, 5.0)])
    p = P(spark, [("1", "Alpha", "2026-01-01", 100.0, 0.0, 0.0)])
    assert rows(units.generator_failures(u, p)) == [(None, 1, 1)]
    assert rows(units.generator_capacity(u, p)) == []
    assert [(r.facility, r.generator, r.rows) for r in quality.orphan_units(u, p).collect()] == [("9", 1, 1)]


def test_renamed_plant_appears_once_per_name_in_the_summary(spark):
    p = P(spark, [("1", "Old", "2026-01-01", 100.0, 10.0, 10.0), ("1", "New", "2026-01-02", 100.0, 30.0, 30.0)])
    got = rows(plants.plant_summary(p))
    assert [(r[0], r[1]) for r in got] == [("1", "New"), ("1", "Old")]
    assert got[0][2:] == got[1][2:] == (100.0, 100.0, 20.0, 2, 0, "2026-01-02", 30.0, 30.0)


def test_plants_sharing_a_name_merge_in_name_keyed_results(spark):
    u = U(spark, [("1", 1, "2026-01-01", 100.0, 5.0), ("2", 1, "2026-01-01", 300.0, 5.0)])
    p = P(spark, [("1", "Same", "2026-01-01", 100.0, 5.0, 5.0), ("2", "Same", "2026-01-01", 300.0, 5.0, 1.67)])
    assert rows(units.generator_capacity(u, p)) == [("Same", 1, 300.0, 2)]
    assert rows(plants.monthly_avg(p)) == [("Same", "2026-01", 5.0)]
    assert [(r.facilityName, r.plants, r.facilities) for r in quality.shared_names(p).collect()] == [
        ("Same", 2, ["1", "2"])]


def test_revised_row_counts_as_a_second_row(spark):
    u = U(spark, [("1", 1, "2026-01-01", 100.0, 5.0), ("1", 1, "2026-01-01", 100.0, 7.0),
                  ("1", 1, "2026-01-01", 100.0, 7.0)])
    got = quality.duplicate_keys(u).first()
    assert (got.rows, got.distinct_rows, got.conflicting, got.min_outage, got.max_outage) == (3, 2, True, 5.0, 7.0)
    p = P(spark, [("1", "Alpha", "2026-01-01", 100.0, 7.0, 7.0)])
    assert rows(units.generator_failures(u, p)) == [("Alpha", 1, 3)]


def test_plant_total_differing_from_its_units(spark):
    u = U(spark, [("1", 1, "2026-01-01", 100.0, 5.0), ("1", 2, "2026-01-01", 100.0, 5.0)])
    p = P(spark, [("1", "Alpha", "2026-01-01", 200.0, 20.0, 10.0)])
    got = quality.unit_plant_reconciliation(u, p).first()
    assert (got.plant_outage_mw, got.unit_outage_mw, got.units, got.diff_mw) == (20.0, 10.0, 2, 10.0)
    # Contribution divides by the plant's reported total, not the units' sum.
    assert [r.contribution_pct for r in shares.generator_contribution(u, p).collect()] == [25.0, 25.0]


def test_mean_share_of_exactly_point_nine_does_not_qualify(spark):
    u = U(spark, [("1", 1, "2026-01-01", 100.0, 9.0), ("1", 2, "2026-01-01", 100.0, 1.0)])
    p = P(spark, [("1", "Alpha", "2026-01-01", 200.0, 10.0, 5.0)])
    assert rows(shares.single_generator_outage(u, p)) == []


def test_empty_tables_give_empty_results_with_their_schema(spark):
    u = spark.createDataFrame([], schemas.UNIT_SCHEMA)
    p = spark.createDataFrame([], schemas.PLANT_SCHEMA)
    n = spark.createDataFrame([], schemas.NATIONAL_SCHEMA)
    results = [plants.plant_summary(p), plants.monthly_avg(p), units.generator_failures(u, p),
               units.longest_streak(u, p), shares.generator_contribution(u, p),
               shares.single_generator_outage(u, p), units.generator_capacity(u, p),
               national.national_by_month(n), national.national_by_year(n),
               shares.contribution_by_date(p, n, "2026-01-01"), shares.avg_contribution(p, n),
               national.peak_national_days(n, p), shares.spike_contributors(p, n)]
    for df in results:
        assert df.count() == 0 and len(df.columns) >= 2
