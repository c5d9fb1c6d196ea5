"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlens.llm.groups import spread_join
from gridlens.llm.storage import stored


def _least(pairs: DataFrame) -> DataFrame:
    """Each node's smallest neighbour and number of neighbours."""
    return pairs.groupBy("node").agg(F.min("near").alias("least"), F.count(F.lit(1)).alias("n"))


def _large_star(pairs: DataFrame, rows: int) -> DataFrame:
    """Link every node's larger neighbours to the smallest of the node and its neighbours."""
    both = pairs.union(pairs.select(F.col("near").alias("node"), F.col("node").alias("near")))
    return (spread_join(both, _least(both), "node", 2 * rows).where("near > node")
            .select(F.col("near").alias("node"), F.least("node", "least").alias("near")))


def _small_star(pairs: DataFrame, rows: int) -> DataFrame:
    """Link every node and its smaller neighbours to the smallest of them."""
    least = _least(pairs)
    moved = (spread_join(pairs, least, "node", rows).where("near > least")
             .select(F.col("near").alias("node"), F.col("least").alias("near")))
    return moved.union(least.select("node", "least")).distinct()


def components(links: DataFrame) -> DataFrame:
    """Each linked node with the smallest node it can reach: columns `node`, `root`.

    `links` has columns `a`, `b` in any order; repeats and self-links are fine. Two
    steps alternate until nothing changes. A node's neighbours are summed up before they
    are shuffled; joining them with the least of them spreads those of a node that has very
    many over several tasks. The number of rounds grows with the logarithm of the longest
    path. Nodes without a link to another node have no row.
    """
    pairs = stored(links.where("a <> b")
                   .select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("near")).distinct(), "links")
    before, rows = None, pairs.count()
    while True:
        pairs = stored(_small_star(stored(_large_star(pairs, rows), "neighbours"), rows), "components")
        now = pairs.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "near"))).first()
        rows = now[0]
        if now == before:
            roots = pairs.select("near").distinct()
            return pairs.select("node", F.col("near").alias("root")).union(roots.select("near", "near"))
        before = now
