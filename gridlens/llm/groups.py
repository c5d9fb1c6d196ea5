"""Comparing the members of groups of any size, in tasks of bounded size.

A group is dealt into blocks of about `BLOCK` members and every pair of blocks is one
unit of work, so a group that holds a large part of all rows is spread over many tasks.
Units return links that connect what they found, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK = 512
#: A group whose members weigh more than this on average, in bytes, is dealt into more blocks.
MEMBER_BYTES = 1 << 17
#: Keys of which `spread_join` cuts the rows into pieces: fewer than this many.
HOT_KEYS = 1000
#: Rows of a key that always stay in one piece.
PIECE_ROWS = 1000
#: Columns that name a unit of work: the group and its two blocks.
UNIT = ["group", "low", "high"]


def spread_join(many: DataFrame, one: DataFrame, key: str, rows: int) -> DataFrame:
    """Inner join by `key` in which no task has to take all rows of a frequent one.

    `one` tells in `n` how many rows of `many` hold the key; over its distinct keys these add
    up to `rows` at most. Keys with more than a `HOT_KEYS`th of them are cut into pieces, and
    the rows of `one` go to every piece. `n` is not returned.
    """
    piece = max(rows // HOT_KEYS, PIECE_ROWS)
    pieces = F.ceil(F.col("n") / piece)
    hot = one.where(F.col("n") > piece).select(key, pieces.alias("_pieces")).distinct()
    salt = F.pmod(F.xxhash64(*many.columns), F.coalesce("_pieces", F.lit(1).cast("long")))
    dealt = many.join(F.broadcast(hot), key, "left").withColumn("_piece", salt).drop("_pieces")
    copies = one.withColumn("_piece", F.explode(F.sequence(F.lit(0).cast("long"), F.greatest(pieces, F.lit(1)) - 1)))
    return dealt.join(copies.drop("n"), [key, "_piece"]).drop("_piece")


def sized(members: DataFrame, size: str | None = None) -> DataFrame:
    """Add `n`, the size of each row's `group`; meant for narrow rows, before texts or vectors join them.

    With `size`, a column of bytes, heavy groups count as more members, so that the blocks
    they are dealt into stay within `BLOCK` times `MEMBER_BYTES` or so.
    """
    n = F.count(F.lit(1))
    if size:
        n = F.when(n > 1, F.greatest(n, F.ceil(F.sum(size) / MEMBER_BYTES))).otherwise(n)
    return members.join(members.groupBy("group").agg(n.alias("n")), "group")


def in_units(members: DataFrame, item: str, block: int = BLOCK) -> DataFrame:
    """Rows of `members` (`group`, its size `n`, and others) once per unit they take part in.

    Adds `low`, `high` and `block`; the result is dealt by unit and sorted by it, and wide
    rows are shuffled only for that. Groups of one member are left out.
    """
    return (members.where("n > 1")
            .withColumn("_blocks", F.ceil(F.col("n") / block))
            .withColumn("block", F.pmod(F.xxhash64(item), "_blocks"))
            .withColumn("_other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_blocks") - 1)))
            .withColumn("low", F.least("block", "_other"))
            .withColumn("high", F.greatest("block", "_other"))
            .drop("n", "_blocks", "_other")
            .repartition(*UNIT).sortWithinPartitions(*UNIT))


def units(frames: Iterator[pd.DataFrame], keys: list[str] = UNIT) -> Iterator[pd.DataFrame]:
    """Cut sorted frames into one frame per run of equal keys, also where a run spans frames."""
    rest: list[pd.DataFrame] = []
    for frame in frames:
        if not len(frame):
            continue
        values = frame[keys].to_numpy()
        starts = np.flatnonzero((values[1:] != values[:-1]).any(axis=1)) + 1
        if rest and (rest[-1][keys].to_numpy()[-1] != values[0]).any():
            yield pd.concat(rest, ignore_index=True)
            rest = []
        bounds = [0, *starts, len(frame)]
        for lo, hi in zip(bounds[:-2], bounds[1:-1]):
            yield pd.concat([*rest, frame.iloc[lo:hi]], ignore_index=True) if rest else frame.iloc[lo:hi]
            rest = []
        rest.append(frame.iloc[bounds[-2]:])
    if rest:
        yield pd.concat(rest, ignore_index=True)


def whole_groups(frames: Iterator[pd.DataFrame], key: str) -> Iterator[pd.DataFrame]:
    """Sorted frames cut anew so that no run of equal keys spans two of them."""
    rest: list[pd.DataFrame] = []
    for frame in frames:
        if not len(frame):
            continue
        values = frame[key].to_numpy()
        last = int(np.searchsorted(values, values[-1]))
        if last == 0 and rest and rest[-1][key].iloc[0] == values[0]:
            rest.append(frame)
            continue
        if rest or last:
            yield pd.concat([*rest, frame.iloc[:last]], ignore_index=True)
        rest = [frame.iloc[last:]]
    if rest:
        yield pd.concat(rest, ignore_index=True)


def local_components(linked: np.ndarray) -> np.ndarray:
    """For a symmetric boolean matrix: each row's smallest reachable row number."""
    labels = np.arange(len(linked))
    while True:
        near = np.minimum(labels, np.where(linked, labels, len(labels)).min(axis=1, initial=len(labels)))
        near = near[near]
        if (near == labels).all():
            return labels
        labels = near


def spanning_links(ids: np.ndarray, linked: np.ndarray) -> pd.DataFrame:
    """Links (a, b) that connect exactly the rows that `linked` connects, one row fewer than members at most."""
    labels = local_components(linked)
    moved = labels != np.arange(len(labels))
    return pd.DataFrame({"a": ids[moved], "b": ids[labels[moved]]})
