"""Constraint checks.  Parquet tables hold no keys, so each constraint is a job
that counts its violations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def count_not_null_violations(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """One row per column with the number of NULLs, from a single scan."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    pairs = ", ".join(f"'{c}', `{c}`" for c in cols)
    return counts.selectExpr(f"stack({len(cols)}, {pairs}) as (column_name, null_rows)")


def duplicate_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Key values held by more than one row; keys with a NULL part are exempt."""
    present = df
    for c in key:
        present = present.filter(F.col(c).isNotNull())
    return present.groupBy(*key).agg(F.count(F.lit(1)).alias("rows")).filter("rows > 1")


def count_unique_violations(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Rows whose key occurs more than once (one row, column ``violations``)."""
    return duplicate_keys(df, key).agg(F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("violations"))


def orphans(child: DataFrame, parent: DataFrame, child_col: str, parent_col: str) -> DataFrame:
    """Child rows whose non-NULL key has no parent row."""
    keys = parent.select(F.col(parent_col).alias(child_col)).distinct()
    return child.filter(F.col(child_col).isNotNull()).join(keys, child_col, "left_anti")


def count_fk_violations(child: DataFrame, parent: DataFrame, child_col: str, parent_col: str) -> DataFrame:
    return orphans(child, parent, child_col, parent_col).agg(F.count(F.lit(1)).alias("violations"))


class IntegrityError(RuntimeError):
    """Raised before a load replaces tables that would break a constraint."""


def assert_no_violations(report: DataFrame) -> None:
    """Raise if any check of an integrity report has violations."""
    bad = report.filter("violations > 0").collect()
    if bad:
        detail = "; ".join(f"{r['table_name']}.{r['check_name']}({r['column_list']})={r['violations']}" for r in bad)
        raise IntegrityError(f"constraint violations: {detail}")


def constraint_report(tables: dict, constraints) -> DataFrame:
    """Violation counts of declared constraints, one row per constraint, in order.

    ``constraints`` holds tuples ``(table, check, columns)`` with check
    ``not_null`` or ``unique``, and ``(table, "foreign_key", (column,),
    (parent_table, parent_column))``.
    """
    parts = []
    for pos, spec in enumerate(constraints):
        table, check, cols = spec[0], spec[1], tuple(spec[2])
        df = tables[table]
        if check == "not_null":
            counted = df.agg(F.count_if(F.col(cols[0]).isNull()).alias("violations"))
        elif check == "unique":
            counted = count_unique_violations(df, cols)
        elif check == "foreign_key":
            parent, parent_col = spec[3]
            counted = count_fk_violations(df.select(cols[0]), tables[parent], cols[0], parent_col)
        else:
            raise ValueError(f"unknown check {check}")
        parts.append(counted.select(F.lit(pos).alias("pos"), F.lit(table).alias("table_name"),
                                    F.lit(check).alias("check_name"), F.lit(",".join(cols)).alias("column_list"),
                                    F.col("violations").cast("bigint").alias("violations")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.orderBy("pos").drop("pos")
