"""Running totals over a global order, without bringing all rows into one task."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.session import checkpointed

_PART = "_part"


def running_totals(df: DataFrame, order: Sequence[str | Column], totals: dict[str, str]) -> DataFrame:
    """Add, for each ``new column: value column``, the sum of the values of all earlier rows.

    ``order`` must order the rows totally, or leave only equal rows tied.
    Rows are range-partitioned and sorted, and kept in the checkpoint folder,
    so that every later step sees the same partitions.  Only the totals of
    each partition reach the driver: one row per partition.  The value columns
    hold whole numbers and no nulls.
    """
    staged = checkpointed(df.repartitionByRange(*order).sortWithinPartitions(*order)
                          .withColumn(_PART, F.spark_partition_id()))
    sums = staged.groupBy(_PART).agg(*[F.sum(c).alias(new) for new, c in totals.items()]).collect()
    before, running = {}, dict.fromkeys(totals, 0)
    for row in sorted(sums, key=lambda r: r[_PART]):
        before[row[_PART]] = dict(running)
        running = {new: running[new] + row[new] for new in totals}

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        so_far: dict[str, int] | None = None
        for rows in batches:
            if rows.empty:
                continue
            if so_far is None:
                so_far = dict(before[int(rows[_PART].iloc[0])])
            for new, column in totals.items():
                running_sum = rows[column].cumsum()
                rows[new] = so_far[new] + running_sum - rows[column]
                so_far[new] += int(running_sum.iloc[-1])
            yield rows.drop(columns=_PART)

    schema = T.StructType([f for f in staged.schema if f.name != _PART]
                          + [T.StructField(new, T.LongType()) for new in totals])
    return staged.mapInPandas(add, schema)
