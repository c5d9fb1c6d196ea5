"""Whole-row set operations with nulls compared as equal."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def null_safe_match(left: DataFrame, right: DataFrame, columns) -> F.Column:
    """Join condition equating every column, nulls equal to nulls.

    Spark plans ``<=>`` conditions as ordinary equi-join keys (hash or sort-merge),
    not as a nested loop.
    """
    return reduce(lambda a, b: a & b, [left[c].eqNullSafe(right[c]) for c in columns])


def new_rows(candidates: DataFrame, existing: DataFrame) -> DataFrame:
    """Distinct rows of ``candidates`` equal to no row of ``existing`` (all columns)."""
    cols = candidates.columns
    cand = candidates.distinct().alias("cand")
    have = existing.select(*cols).alias("have")
    return cand.join(have, null_safe_match(cand, have, cols), "left_anti")


def merge_distinct(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Distinct rows of stored and incoming together; stored repeats collapse too."""
    return stored.unionByName(incoming.select(*stored.columns)).distinct()
