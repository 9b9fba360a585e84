"""Partition layout helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame

#: Rows of a task, unless they are wide.
ROWS_PER_TASK = 200_000


def ensure_parallel(df: DataFrame, minimum: int | None = None, key: str | None = None, rows: int = ROWS_PER_TASK) -> DataFrame:
    """Spread rows over at least ``minimum`` tasks before CPU-heavy per-row work.

    A table stored as one large row group is read by a single task; parsing
    its rows there would use one core.  Inputs that are already split widely
    (the normal case on a cluster) are returned as they are, with no shuffle.
    With ``key`` the rows are hash-partitioned on it, which avoids the local
    sort Spark adds before a round-robin repartition.  Without ``minimum`` a
    task gets about ``rows`` rows at most, so a larger input gets more tasks, not
    larger ones, however many files it comes in.
    """
    if df.isStreaming:
        return df  # each micro-batch is spread when it is processed
    n = minimum or tasks_for(df, rows)
    if df.rdd.getNumPartitions() >= n:
        return df
    return df.repartition(n, key) if key else df.repartition(n)


def tasks_for(df: DataFrame, rows: int = ROWS_PER_TASK) -> int:
    """How many tasks hold about ``rows`` rows of ``df`` each; no fewer than can run at once.

    Meant for tables read straight from Parquet, whose row count Spark takes from the file footers.
    """
    return max(df.sparkSession.sparkContext.defaultParallelism, -(-df.count() // rows))
