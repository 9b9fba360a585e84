"""Contiguous shards of nearly equal size, from running totals of document sizes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.ordering import running_totals


def balanced_shards(docs: DataFrame, shards: int) -> DataFrame:
    """Add ``shard`` (0 to shards-1) and ``slot`` (position in the shard, without gaps, from 0).

    ``docs`` has doc_id and size, a whole number above 0.  In doc_id order,
    each shard is one run of documents, cut where the running total of sizes
    passes an equal part of the whole; a document belongs where its middle
    lies.  So no shard is further from an equal part than one document's size.
    Rows of equal doc_id follow each other by their other columns.  Other columns
    stay, but for a ``shard`` or ``slot`` of their own.  An empty table gives an empty result.  The sizes of the partitions, not of the
    documents, meet on the driver.
    """
    docs = docs.drop("shard", "slot")
    ties = sorted(c for c in docs.columns if c != "doc_id")
    placed = running_totals(docs.withColumn("_one", F.lit(1).cast("long")), ["doc_id", *ties],
                            {"_before": "size", "_row": "_one"})
    whole = placed.agg(F.max(F.col("_before") + F.col("size"))).first()[0] or 1
    middle = F.col("_before") + F.col("size") / 2
    sharded = placed.withColumn("shard", F.least(F.floor(middle * shards / whole), F.lit(shards - 1)).cast("int"))
    first = sharded.groupBy("shard").agg(F.min("_row").alias("_first"))
    return (sharded.join(F.broadcast(first), "shard").withColumn("slot", F.col("_row") - F.col("_first"))
            .select(*docs.columns, "shard", "slot"))
