"""Column helpers against plain-Python versions of the same rules, on many seeded
random inputs (including odd text)."""

import random
import re
from fractions import Fraction


from gridlens.functions import mean_exact, parse_number, parse_whole, rnd

_DECIMAL = re.compile(r"^[ \t\n\r\f\v]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t\n\r\f\v]*$")


def _number(text):
    if text is None or not _DECIMAL.match(text):
        return None
    v = float(text.strip())
    return v if abs(v) != float("inf") else None


def _texts(n, seed=11):
    rng = random.Random(seed)
    pieces = ["1", "0", "12", "3.5", ".5", "5.", "-", "+", "e", "E3", " ", "\t", "x", "NaN", "n/a", "--",
              "Infinity", "1e", "1.2.3", "00", "9999999", "2.0", "d", ","]
    out = [None, ""]
    for _ in range(n):
        out.append("".join(rng.choice(pieces) for _ in range(rng.randint(1, 4))))
    return out


def test_number_parsing_matches_the_rule(spark):
    texts = _texts(3000)
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r.i: r.v for r in df.select("i", parse_number("t").alias("v")).collect()}
    for i, t in enumerate(texts):
        want = _number(t)
        assert got[i] == want, (t, got[i], want)


def test_unit_id_parsing_matches_the_rule(spark):
    texts = _texts(3000, seed=12)
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r.i: r.v for r in df.select("i", parse_whole("t").alias("v")).collect()}
    for i, t in enumerate(texts):
        v = _number(t)
        want = int(v) if v is not None and v == int(v) and abs(v) < 2**63 else None
        assert got[i] == want, (t, got[i], want)


def test_means_of_two_decimal_values_are_exact(spark):
    rng = random.Random(5)
    rows = [(rng.randint(0, 40), None if rng.random() < 0.1 else rng.randint(-50000, 500000) / 100)
            for _ in range(20000)]
    df = spark.createDataFrame(rows, "k int, x double").repartition(7)
    got = {r.k: r.m for r in df.groupBy("k").agg(mean_exact("x").alias("m")).collect()}
    for k in got:
        vals = [Fraction(str(x)) for kk, x in rows if kk == k and x is not None]
        want = float(sum(vals) / len(vals)) if vals else None
        assert got[k] == want


def test_rounding_half_to_even_on_random_values(spark):
    rng = random.Random(9)
    vals = [rng.uniform(-1000, 1000) for _ in range(5000)] + [k / 1000 for k in range(-5000, 5000, 5)]
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    got = [r.r for r in df.select(rnd("x", 2).alias("r")).collect()]
    for v, g in zip(vals, got):
        assert g == round(v * 100) / 100


def test_first_value_with_nulls_first_matches_a_sort(spark):
    from gridlens.functions import first_value_nulls_first

    rng = random.Random(4)
    rows = [(rng.randint(0, 60), rng.choice([None, 0.0, 1.5, -2.0, 7.0, 7.0]), rng.random()) for _ in range(3000)]
    df = spark.createDataFrame(rows, "k int, v double, tie double")
    got = {r.k: r.f for r in df.groupBy("k").agg(first_value_nulls_first("v").alias("f")).collect()}
    for k in got:
        group = sorted((r for r in rows if r[0] == k), key=lambda r: (r[1] is not None, r[1] or 0, r[2]))
        assert got[k] == group[0][1]
