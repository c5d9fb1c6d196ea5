"""Gaps-and-islands operators against plain loops over the same random rows."""

import datetime as dt
import random

import pytest

from gridlens import schemas
from gridlens.operators.runs import coverage_gaps, day_streaks, longest_offline_run, offline_episodes

KEY = ["facility", "generator"]
ORDER = ["period", "capacity", "outage", "percentOutage"]
DAY0 = dt.date(2026, 1, 1)


@pytest.fixture(scope="module")
def rows():
    """Random unit rows: repeats, revisions, null and negative outage, missing days."""
    rng = random.Random(3)
    out = []
    for unit in range(60):
        day = 0
        for _ in range(rng.randint(1, 40)):
            day += rng.choice([1, 1, 1, 2, 4])
            outage = rng.choice([0.0, 0.0, 5.0, 12.5, None, -1.0, 30.0])
            cap = rng.choice([100.0, None])
            pct = None if outage is None else outage / 2
            row = (str(unit % 7), unit, DAY0 + dt.timedelta(days=day), cap, outage, pct)
            out.append(row)
            if rng.random() < 0.15:
                out.append(row)  # exact repeat
            if rng.random() < 0.1:
                out.append(row[:4] + (rng.choice([0.0, 9.0]), 1.0))  # revision of the same day
    return out


def _sort_key(r):
    # Ascending with nulls first, as the operators order rows.
    return tuple((v is not None, v if v is not None else 0) for v in (r[2], r[3], r[4], r[5]))


def _by_unit(rows):
    units = {}
    for r in rows:
        units.setdefault((r[0], r[1]), []).append(r)
    return units


def test_longest_runs(spark, rows):
    want = {}
    for key, rs in _by_unit(rows).items():
        best = cur = 0
        for r in sorted(rs, key=_sort_key):
            cur = cur + 1 if r[4] is not None and r[4] > 0 else 0
            best = max(best, cur)
        if best:
            want[key] = best
    df = spark.createDataFrame(rows, schemas.UNIT_SCHEMA)
    got = {(r.facility, r.generator): r.streak_days for r in longest_offline_run(df, KEY, ORDER).collect()}
    assert got == want


def test_episodes(spark, rows):
    want = set()
    for key, rs in _by_unit(rows).items():
        days = {}
        for r in rs:
            days.setdefault(r[2], []).append(r[4])
        off = sorted(d for d, v in days.items() if any(x is not None and x > 0 for x in v))
        run = []
        for d in off + [None]:
            if run and (d is None or d != run[-1] + dt.timedelta(days=1)):
                peaks = [max(x for x in days[p] if x is not None) for p in run]
                want.add((*key, run[0], run[-1], len(run), max(peaks), round(sum(peaks), 6)))
                run = []
            if d is not None:
                run.append(d)
    df = spark.createDataFrame(rows, schemas.UNIT_SCHEMA)
    got = {(r.facility, r.generator, r.start_period, r.end_period, r.days, r.peak_outage_mw, round(r.mw_days, 6))
           for r in offline_episodes(df, KEY).collect()}
    assert got == want


def test_gaps(spark, rows):
    want = set()
    for key, rs in _by_unit(rows).items():
        days = sorted({r[2] for r in rs})
        for a, b in zip(days, days[1:]):
            if (b - a).days > 1:
                want.add((*key, a + dt.timedelta(days=1), b - dt.timedelta(days=1), (b - a).days - 1))
    df = spark.createDataFrame(rows, schemas.UNIT_SCHEMA)
    got = {tuple(r) for r in coverage_gaps(df, KEY).collect()}
    assert got == want


def test_day_streaks(spark):
    rng = random.Random(8)
    days = sorted({DAY0 + dt.timedelta(days=rng.randint(0, 200)) for _ in range(120)})
    values = {d: rng.uniform(10, 20) for d in days}
    want, run = set(), []
    for d in days + [None]:
        if run and (d is None or d != run[-1] + dt.timedelta(days=1)):
            want.add((run[0], run[-1], len(run), max(values[x] for x in run)))
            run = []
        if d is not None:
            run.append(d)
    df = spark.createDataFrame([(d, values[d]) for d in days], "period date, peak_pct double")
    assert {tuple(r) for r in day_streaks(df, "peak_pct").collect()} == want
