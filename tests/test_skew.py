"""One plant holding over a third of all unit rows.

Adaptive execution is allowed to split skewed partitions at this small size and
broadcasts are off, so every join shuffles.  Shuffles of fact rows are keyed by
plant-day or unit, never by plant alone, so the hot plant spreads over many
partitions; the results must equal the SQL over the same rows.
"""

import duckdb
import pytest
from pyspark.sql import functions as F

from gridlens import jobs, schemas
from gridlens.plans import quality, shares, units

from .sqlcheck import assert_same

HOT = "2600123"


@pytest.fixture(scope="module")
def skewed(spark, sf001, tmp_path_factory):
    """The unit table plus copies of the largest plant's rows as further units."""
    base = jobs.unit_table(spark, sf001)
    hot = base.filter(F.col("facility") == HOT)
    copies = [hot.withColumn("generator", F.col("generator") + F.lit(1000 * k)) for k in range(1, 7)]
    table = base
    for c in copies:
        table = table.unionByName(c)
    folder = str(tmp_path_factory.mktemp("skewed"))
    table.write.parquet(f"{folder}/unit_outages.parquet")
    return folder


@pytest.fixture()
def split_skew(spark):
    conf = {"spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
            "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
            "spark.sql.autoBroadcastJoinThreshold": "-1"}
    old = {k: spark.conf.get(k, None) for k in conf}
    for k, v in conf.items():
        spark.conf.set(k, v)
    yield
    for k, v in old.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


def _con(skewed, sf001):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW unit_outages AS SELECT * FROM '{skewed}/unit_outages.parquet/*.parquet'")
    con.execute(f"CREATE VIEW plant_outages AS SELECT * FROM '{sf001}/plant_outages.parquet'")
    return con


def test_hot_plant_holds_a_third(spark, skewed):
    df = spark.read.schema(schemas.UNIT_SCHEMA).parquet(f"{skewed}/unit_outages.parquet")
    share = df.filter(F.col("facility") == HOT).count() / df.count()
    assert share > 1 / 3


@pytest.mark.parametrize("fn,sql", [
    (units.generator_failures, units.GENERATOR_FAILURES_SQL),
    (units.longest_streak, units.LONGEST_STREAK_SQL),
    (units.generator_capacity, units.GENERATOR_CAPACITY_SQL),
    (shares.generator_contribution, shares.GENERATOR_CONTRIBUTION_SQL),
    (shares.single_generator_outage, shares.SINGLE_GENERATOR_OUTAGE_SQL),
    (quality.unit_plant_reconciliation, quality.UNIT_PLANT_RECONCILIATION_SQL),
])
def test_results_hold_under_skew(spark, sf001, skewed, split_skew, fn, sql):
    u = spark.read.schema(schemas.UNIT_SCHEMA).parquet(f"{skewed}/unit_outages.parquet")
    p = jobs.plant_table(spark, sf001)
    assert_same(fn(u, p), _con(skewed, sf001), sql)


@pytest.mark.parametrize("fn,sql", [
    (quality.duplicate_keys, quality.DUPLICATE_KEYS_SQL),
    (units.offline_units_per_day, units.OFFLINE_UNITS_PER_DAY_SQL),
    (units.outage_episodes, units.OUTAGE_EPISODES_SQL),
])
def test_unit_only_results_hold_under_skew(spark, sf001, skewed, split_skew, fn, sql):
    u = spark.read.schema(schemas.UNIT_SCHEMA).parquet(f"{skewed}/unit_outages.parquet")
    assert_same(fn(u), _con(skewed, sf001), sql)
