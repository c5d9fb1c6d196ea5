"""Approximate analyses built on mergeable sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridlens.functions import month_key, offline, sum_exact
from gridlens.plans.units import identified

# log2 of the HLL sketch's bucket count: 2^14 buckets, about 0.8 % relative error.
HLL_LG_K = 14
PERCENTILE_ACCURACY = 10000


def offline_units_monthly(units: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Approximate count of distinct units offline at least once, per month.

    Each unit is hashed to 64 bits and fed to a HyperLogLog sketch per month; the
    sketches merge across partitions, so the shuffle carries one sketch per month
    per partition whatever the number of units.  Small counts are exact in
    practice (the sketch keeps individual hashes until it fills).
    """
    unit = F.xxhash64("facility", "generator")
    return (identified(units).filter(offline())
            .groupBy(month_key("period").alias("month"))
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg(unit, lg_k)).alias("offline_units")))


def outage_percentiles(plants: DataFrame, accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile of daily outage % per plant.

    Returned values are values of the plant's data, with rank error at most
    n / ``accuracy``.
    """
    q = F.percentile_approx("percentOutage", [0.5, 0.9, 0.99], accuracy)
    return (plants.filter(F.col("percentOutage").isNotNull()).groupBy("facility")
            .agg(F.count(F.lit(1)).alias("values"), q.alias("q"))
            .select("facility", "values", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99")))


def top_plants(units: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` plants by summed unit outage over the whole history.

    Totals are combined map-side (one partial sum per plant per partition), so the
    shuffle is as small as a sketch would make it and the answer is exact; the
    ranking runs over one row per plant.
    """
    totals = units.groupBy("facility").agg(F.coalesce(sum_exact("outage"), F.lit(0.0)).alias("approx_total_mw"))
    best = totals.orderBy(F.col("approx_total_mw").desc(), "facility").limit(top)
    w = Window.orderBy(F.col("approx_total_mw").desc(), "facility")
    return best.select(F.row_number().over(w).cast("int").alias("rank"), "facility", "approx_total_mw")
