"""State tables folded from micro-batches.

Each state table is Parquet partitioned by a bucket column.  A micro-batch
is reduced to partial states per key, unioned with the stored states of the
buckets it touches, re-reduced and written as new files of these buckets.  The
reductions used (max-by-id, min, set union) are
idempotent and order-independent, so replaying a batch after a failure, or
receiving rows in any order and batch split, leaves the same state.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.session import checkpointed
from starloom.sources.snapshots import TableStore

# Buckets of state tables keyed by name alone.
NAME_BUCKETS = 64


def name_bucket(col: str) -> Column:
    return F.pmod(F.xxhash64(F.col(col)), F.lit(NAME_BUCKETS)).cast("int")


def read_state(store: TableStore, table: str, schema: str, bucket: str | None = None) -> DataFrame:
    """A state table's rows; none before the first batch."""
    if store.exists(table):
        return store.load(table, schema, bucket)
    return store.spark.createDataFrame([], f"{schema}, {bucket} INT" if bucket else schema)


def read_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Rows that batches have written under ``path``; none if no batch has."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def fold_into(store: TableStore, table: str, schema: str, incoming: DataFrame, bucket: str,
              reduce: Callable[[DataFrame], DataFrame]) -> list:
    """Fold ``incoming`` partial states into a state table; returns the buckets touched.

    ``reduce`` groups rows by key (keeping ``bucket``) and combines them
    into one state row per key, with the same columns.
    """
    touched = [r[0] for r in incoming.select(bucket).distinct().collect()]  # bounded by the bucket count
    if not touched:
        return []
    old = read_state(store, table, schema, bucket).filter(F.col(bucket).isin(touched))
    store.store(table, checkpointed(reduce(old.unionByName(incoming.select(*old.columns)))), bucket, keep=True)
    return touched


def latest_reduce(key: Sequence[str], payload: Sequence[str], order: str = "id", bucket: str = "bucket"):
    """Reducer keeping, per key, the payload of the row with the highest ``order``."""
    def reduce(df: DataFrame) -> DataFrame:
        packed = F.struct(*[F.col(c) for c in (*payload, order)])
        out = df.groupBy(*key, bucket).agg(F.max_by(packed, F.col(order)).alias("_w"))
        return out.select(*key, *[F.col("_w")[c].alias(c) for c in (*payload, order)], bucket)
    return reduce
