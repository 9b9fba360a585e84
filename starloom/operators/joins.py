"""Joins whose broadcast side has a checked size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension, in rows, that is shipped whole to every task.  Beyond it
# the join stays a shuffle join, which adaptive execution may still turn into
# a broadcast at run time or split where keys are skewed.
BROADCAST_ROW_LIMIT = 2_000_000


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``df`` for broadcast only when it holds at most ``max_rows`` rows.

    Meant for dimension tables read straight from Parquet, whose row count
    Spark takes from the file footers.
    """
    return F.broadcast(df) if df.count() <= max_rows else df


def lookup_parent(child: DataFrame, parent: DataFrame, on, how: str = "inner",
                  max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Attach the parent's columns by key; with ``inner`` unmatched rows drop out."""
    return child.join(bounded_broadcast(parent, max_rows), on, how)
