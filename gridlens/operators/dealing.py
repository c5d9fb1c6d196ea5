"""How many tasks share the rows of a large table."""

from __future__ import annotations

from pyspark.sql import DataFrame

#: Rows that a task sorts or groups; a larger table gets more tasks, not larger ones.
TASK_ROWS = 1_000_000
#: Up to so many tasks Spark writes a shuffle without holding rows in memory, so tasks first grow to MOST_ROWS.
UNBUFFERED = 200
MOST_ROWS = 5_000_000


def task_count(df: DataFrame, rows: int | None = None) -> int:
    """Tasks to repartition ``df`` into before its rows are sorted or grouped.

    Counts the rows unless their number is given, so they should be cheap to read.

    The scan of a well compressed table has few tasks with very many rows, and adaptive
    execution merges shuffle partitions by their compressed size.
    """
    rows = df.count() if rows is None else rows
    return max(df.sparkSession.sparkContext.defaultParallelism, min(UNBUFFERED, -(-rows // TASK_ROWS)), -(-rows // MOST_ROWS))
