"""CSV export of report rows.

The export is written by many tasks in parallel.  Its single header line is
the first row of the first part file (a one-row frame unioned in front of
the data), so concatenating the parts in name order gives one CSV document.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Writer options: quote fields that need it, doubling inner quotes; write
# NULL and the empty string as empty fields; keep surrounding spaces.
CSV_WRITE_OPTIONS = {
    "header": "false",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "lineSep": "\n",
}

# Reader options that give back each field's text (quoted fields may span lines).
CSV_READ_OPTIONS = {
    "header": "false",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def as_csv_text(df: DataFrame) -> DataFrame:
    """Every column as its CSV text: doubles in shortest round-trip form, NaN as NULL."""
    out = []
    for field in df.schema.fields:
        c = F.col(field.name)
        kind = field.dataType.typeName()
        if kind in ("double", "float"):
            c = F.when(c.isNull() | F.isnan(c), F.lit(None)).otherwise(c.cast("string"))
        else:
            c = c.cast("string")
        out.append(c.alias(field.name))
    return df.select(*out)


def export_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` with one header line, as UTF-8 CSV parts under ``path``."""
    spark = df.sparkSession
    text = as_csv_text(df)
    header = spark.createDataFrame([tuple(text.columns)], text.schema).coalesce(1)
    (header.unionByName(text).write.mode("overwrite")
     .options(**CSV_WRITE_OPTIONS).csv(path))


def read_csv_text(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """The data lines of an export, each field as text (the header line removed).

    The CSV reader yields NULL for an empty field; it is returned as the
    empty text the file holds.
    """
    schema = ", ".join(f"`{c}` STRING" for c in columns)
    rows = spark.read.schema(schema).options(**CSV_READ_OPTIONS).csv(path)
    text = rows.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in columns])
    is_header = F.lit(True)
    for c in columns:
        is_header &= F.col(c) == F.lit(c)
    same = text.filter(is_header).count()  # one header line, and data rows that equal it
    data = text.filter(~is_header)
    return data if same < 2 else data.unionByName(text.filter(is_header).limit(same - 1))
