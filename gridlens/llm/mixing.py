"""Mixing sources to target weights by Sainte-Laguë apportionment.

Text is taken in blocks of equally many words. Blocks are given to sources, and within a
source to its shards, one after another to the highest quotient weight / (2 k - 1), where
k counts the claimant's blocks. A shard's documents stand in seeded order, and its quota
takes their words from the start, beginning again after the last one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridlens.llm.shingles import count_words
from gridlens.llm.storage import light, stored

#: Words in a block: how finely targets can be met.
BLOCK_WORDS = 100
#: A source is cut into shards of about this many words.
SHARD_WORDS = 1_000_000


def apportion(claims: DataFrame, group: list[str], order: str, weight: str, seats: str) -> DataFrame:
    """Add `quota`, the blocks that each row of `claims` gets of its group's `seats`.

    Gives the same quotas as awarding `seats` blocks one by one to the highest quotient.
    Only quotients near the last award are compared: rounding each exact share changes the
    total by at most half a block a row, which bounds how far a quota can be from its share.
    Ties go to the lower `order`. Rows with no weight get none.
    """
    whole = Window.partitionBy(*group)
    share = F.when(F.col("_sum") > 0, F.col(seats) * F.col(weight) / F.col("_sum")).otherwise(0.0)
    reach = F.ceil(F.col("_rows") * F.col(weight) / F.col("_sum") / 2) + 2
    known = (claims.withColumn("_sum", F.sum(weight).over(whole)).withColumn("_rows", F.count(F.lit(1)).over(whole))
             .withColumn("_share", F.floor(share))
             .withColumn("_sure", F.when(F.col(weight) > 0, F.greatest(F.col("_share") - reach, F.lit(0))).otherwise(0))
             .withColumn("_left", F.col(seats) - F.sum("_sure").over(whole)))
    award = Window.partitionBy(*group).orderBy((F.col(weight) / (2 * F.col("_k") - 1)).desc(), order, "_k")
    won = (known.where(F.col(weight) > 0)
           .withColumn("_k", F.explode(F.sequence(F.col("_sure") + 1, F.col("_share") + reach + 1)))
           .withColumn("_place", F.row_number().over(award)).where("_place <= _left")
           .groupBy(*group, order).agg(F.count(F.lit(1)).alias("_won")))
    return (known.join(won, [*group, order], "left")
            .withColumn("quota", F.col("_sure") + F.coalesce("_won", F.lit(0)))
            .drop("_sum", "_rows", "_share", "_sure", "_left", "_won"))


def targets(sizes: DataFrame, weights: tuple[float, ...], total_share: float, most: float) -> DataFrame:
    """Words wanted of every source: `place`, `source`, `source_size`, `target`.

    Sources in code-point order, null last, get the `weights` in turn and share
    `total_share` of all words by them. No target exceeds `most` times its source; what is
    above goes to the others by weight until none is above.
    """
    turn = (F.col("place") - 1) % len(weights) + 1
    sources = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
               .withColumn("place", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())))
               .withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))), turn.cast("int")))
               .withColumn("limit", F.col("source_size") * F.lit(float(most))))
    # Sources reach their limit in the order of limit / weight: `level` is the words per unit
    # of weight if exactly the sources before this one are at theirs.
    everything = Window.partitionBy()
    before = Window.orderBy(F.col("limit") / F.col("weight"), "place").rowsBetween(Window.unboundedPreceding, -1)
    level = ((F.sum("source_size").over(everything) * F.lit(float(total_share)) - F.coalesce(F.sum("limit").over(before), F.lit(0.0)))
             / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))))
    levelled = sources.withColumn("level", level).withColumn("full", F.col("limit") <= F.col("level") * F.col("weight"))
    final = F.min(F.when(~F.col("full"), F.struct((F.col("limit") / F.col("weight")).alias("at"), "place", "level"))).over(everything)
    return levelled.withColumn("final", final["level"]).select(
        "place", "source", "source_size",
        F.when(F.col("full") | F.col("final").isNull(), F.col("limit")).otherwise(F.col("final") * F.col("weight")).alias("target"))


def mix(documents: DataFrame, weights: tuple[float, ...] = (5, 2, 1), total_share: float = 1.5, most: int = 2,
        seed: int = 11, text: str = "text") -> DataFrame:
    """How many words of every document (`doc_id`, `source`, `text`) the mix takes.

    Returns `doc_id`, `size` (words; 0 for null and empty texts), `source_size`, `target` (of
    its source) and `taken` (repeats counted, at most `most` times the size). A source's
    taken words differ from its target by less than a block of words. The same rows, in any
    order or partitioning, give the same mix. Repeated rows count each.
    """
    words = F.pandas_udf(lambda texts: texts.map(count_words), "long")
    sized = stored(documents.select("doc_id", "source", words(F.coalesce(text, F.lit("")).cast("binary")).alias("size")),
                   "document-sizes")
    wanted = stored(targets(sized, weights, total_share, most), "source-targets")
    blocks = (wanted.withColumn("seats", F.round(F.col("target") / BLOCK_WORDS).cast("long"))
              .withColumn("seats", F.sum("seats").over(Window.partitionBy())).withColumn("all", F.lit(0)))
    quotas = apportion(blocks, ["all"], "place", "target", "seats").select("place", F.col("quota").alias("source_quota"))

    shards = F.greatest(F.ceil(F.col("source_size") / SHARD_WORDS), F.lit(1))
    placed = (sized.join(light(wanted), sized["source"].eqNullSafe(wanted["source"]))
              .select("doc_id", "size", "place", "source_size", "target",
                      F.pmod(F.xxhash64("doc_id", F.lit(seed)), shards).alias("shard")))
    claims = placed.groupBy("place", "shard").agg(F.sum("size").alias("shard_size")).join(quotas, "place")
    given = apportion(claims, ["place"], "shard", "shard_size", "source_quota").select(
        "place", "shard", "shard_size", F.least(F.col("quota") * BLOCK_WORDS, F.col("shard_size") * most).alias("words"))

    order = Window.partitionBy("place", "shard").orderBy(F.xxhash64("doc_id", F.lit(seed + 1)), "doc_id", "size")
    end = F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))

    def in_round(number: int) -> Column:
        """Words of the document among those taken when the shard is gone through again."""
        left = F.col("words") - number * F.col("shard_size") - (F.col("end") - F.col("size"))
        return F.least(F.greatest(left, F.lit(0)), F.col("size"))

    return (placed.withColumn("end", end).join(given, ["place", "shard"])
            .select("doc_id", "size", "source_size", "target", sum(map(in_round, range(most)), F.lit(0)).cast("long").alias("taken")))
