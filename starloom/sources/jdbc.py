"""Warehouse tables in a relational database over JDBC.

Reads split the table on a numeric key into ``num_partitions`` ranges
read in parallel; writes replace a table's rows with TRUNCATE (keeping its
definition, keys and grants) instead of dropping it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_options(url: str, table: str, partition_column: str | None = None, lower: int | None = None,
                 upper: int | None = None, num_partitions: int | None = None, fetch_size: int = 10_000,
                 properties: dict | None = None) -> dict:
    opts = {"url": url, "dbtable": table, "fetchsize": str(fetch_size)}
    if partition_column:
        if lower is None or upper is None or not num_partitions:
            raise ValueError("partitioned reads need lower, upper and num_partitions")
        opts.update({"partitionColumn": partition_column, "lowerBound": str(lower),
                     "upperBound": str(upper), "numPartitions": str(num_partitions)})
    opts.update(properties or {})
    return opts


def write_options(url: str, table: str, batch_size: int = 10_000, num_partitions: int | None = None,
                  properties: dict | None = None) -> dict:
    opts = {"url": url, "dbtable": table, "truncate": "true", "batchsize": str(batch_size)}
    if num_partitions:
        opts["numPartitions"] = str(num_partitions)
    opts.update(properties or {})
    return opts


def key_bounds(spark: SparkSession, url: str, table: str, key: str, properties: dict | None = None):
    """(min, max) of the split key, read with one small query."""
    opts = {"url": url, "query": f"SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {table}"}
    opts.update(properties or {})
    row = spark.read.format("jdbc").options(**opts).load().first()
    return row["LO"] if "LO" in row else row["lo"], row["HI"] if "HI" in row else row["hi"]


def read_table(spark: SparkSession, url: str, table: str, partition_column: str | None = None,
               num_partitions: int = 8, properties: dict | None = None) -> DataFrame:
    """Read a table; with ``partition_column``, as parallel key ranges."""
    lower = upper = None
    if partition_column:
        lower, upper = key_bounds(spark, url, table, partition_column, properties)
        if lower is None:
            partition_column = None
    opts = read_options(url, table, partition_column, lower, upper, num_partitions if partition_column else None,
                        properties=properties)
    return spark.read.format("jdbc").options(**opts).load()


def write_table(df: DataFrame, url: str, table: str, num_partitions: int | None = None,
                properties: dict | None = None) -> None:
    """Replace the table's rows, truncating instead of dropping it."""
    df.write.format("jdbc").mode("overwrite").options(**write_options(url, table, num_partitions=num_partitions,
                                                                       properties=properties)).save()
