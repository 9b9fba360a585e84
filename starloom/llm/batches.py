"""Size of the batches in which texts reach Python workers."""

from __future__ import annotations

from pyspark.sql import DataFrame

#: Bytes of a batch, beyond which only a single longer row goes.
BATCH_BYTES = 4 << 20


def in_small_batches(df: DataFrame) -> DataFrame:
    """``df``, with its session set to hand rows to Python in batches of bounded size.

    By default a batch is 10,000 rows, however long their texts are, and
    executor and worker each hold several copies of it.
    """
    df.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
    return df
