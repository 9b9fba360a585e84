"""Row previews of tables, one table at a time so a failing table does not
stop the others."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PREVIEW_SCHEMA = "table_name STRING, row_json STRING, error STRING"
# Rows shown per table, in no set order.
PREVIEW_ROWS = 500


def preview_tables(spark: SparkSession, loaders: Mapping[str, Callable[[], DataFrame]],
                   n: int = PREVIEW_ROWS) -> DataFrame:
    """Up to ``n`` rows of each table as JSON text; a table that fails gives one error row.

    Each table's ``limit(n)`` runs as its own small job, so at most n rows
    per table reach the driver.
    """
    rows = []
    for name, load in loaders.items():
        try:
            df = load()
            got = df.limit(n).select(F.to_json(F.struct(*[F.col(c) for c in df.columns])).alias("j")).collect()
            rows.extend((name, r["j"], None) for r in got)
        except Exception as err:  # a broken table is reported, the rest still previewed
            rows.append((name, None, f"{type(err).__name__}: {str(err).splitlines()[0] if str(err) else ''}"))
    return spark.createDataFrame(rows, PREVIEW_SCHEMA)


def preview_catalog(spark: SparkSession, databases=("dim", "fact", "stage"), n: int = PREVIEW_ROWS) -> DataFrame:
    """Previews of every table the catalog lists in ``databases`` (names sorted)."""
    loaders = {}
    for db in databases:
        if not spark.catalog.databaseExists(db):
            continue
        for t in sorted(spark.catalog.listTables(db), key=lambda t: t.name):
            name = f"{db}.{t.name}"
            loaders[name] = (lambda name=name: spark.table(name))
    return preview_tables(spark, loaders, n)
