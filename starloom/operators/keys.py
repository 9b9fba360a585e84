"""Surrogate keys and new-member detection.

Keys are handed out densely in a total order of natural keys.  A global
``row_number()`` would move every row into one task, so rows are instead
range-partitioned on the order, numbered within their partition, and shifted
by the sizes of the partitions before them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.session import checkpointed

_ROW = "_starloom_row"
_LOW_BITS = 33  # monotonically_increasing_id keeps the record index in the low 33 bits


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def number_rows(df: DataFrame, order: Sequence, id_col: str, start: int = 0,
                group: str | None = None, starts: dict | None = None) -> DataFrame:
    """Add ``id_col`` = start+1, start+2, ... following ``order``.

    ``order`` must be a total order of the rows (within a group), so the
    result does not depend on partitioning.  With ``group``, each group is
    numbered on its own from ``starts[group value]`` (default ``start``).

    The range-partitioned, sorted rows are checkpointed once, which freezes
    partition membership between the job that sizes the partitions and the
    one that uses the numbers.  Only one row per (partition, group) reaches
    the driver.
    """
    cols = ([F.col(group)] if group else []) + [_col(c) for c in order]
    source = df.persist()  # read by the range sampling and the checkpoint job; computed once
    staged = checkpointed(source.repartitionByRange(*cols)
                                .sortWithinPartitions(*cols)
                                .withColumn(_ROW, F.monotonically_increasing_id()))
    source.unpersist()
    part = F.shiftright(F.col(_ROW), _LOW_BITS)
    index = F.col(_ROW).bitwiseAND(F.lit((1 << _LOW_BITS) - 1))
    key = F.col(group) if group else F.lit(None).cast("string")
    sizes = (staged.groupBy(part.alias("p"), key.alias("g"))
             .agg(F.min(index).alias("first"), F.count(F.lit(1)).alias("n")).collect())
    if not sizes:
        return staged.withColumn(id_col, F.lit(None).cast("bigint")).drop(_ROW)
    running: dict = {}
    bases = []
    for r in sorted(sizes, key=lambda r: r["p"]):
        g = r["g"]
        begin = running.get(g, (starts or {}).get(g, start))
        bases.append((r["p"], g, begin - r["first"]))
        running[g] = begin + r["n"]
    spark = df.sparkSession
    offsets = spark.createDataFrame(bases, "_p BIGINT, _g STRING, _base BIGINT")
    joined = staged.withColumn("_p", part)
    if group:
        joined = joined.withColumn("_g", key.cast("string")).join(F.broadcast(offsets), ["_p", "_g"])
    else:
        joined = joined.join(F.broadcast(offsets.drop("_g")), "_p")
    return (joined.withColumn(id_col, (F.col("_base") + index + 1).cast("bigint"))
            .drop(_ROW, "_p", "_g", "_base"))


def max_key(df: DataFrame, id_col: str) -> int:
    """Largest existing key, 0 for an empty table."""
    value = df.agg(F.max(id_col).alias("m")).first()["m"]
    return int(value) if value is not None else 0


def new_members(candidates: DataFrame, existing: DataFrame, on) -> DataFrame:
    """Candidates whose natural key the existing table lacks (exact match)."""
    return candidates.join(existing, on, "left_anti")


def assign_keys(new: DataFrame, existing: DataFrame | None, id_col: str, order: Sequence) -> DataFrame:
    """Number new rows after the largest existing key; existing keys never change."""
    start = max_key(existing, id_col) if existing is not None else 0
    return number_rows(new, order, id_col, start)
