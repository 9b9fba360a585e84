"""Row filters and per-key reductions used before loads."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def drop_missing(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Drop rows with a NULL in any of ``cols``.  NaN is a value and stays."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return df.filter(cond)


def distinct_rows(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    return df.select(*cols).distinct()


def dedup_by_id(df: DataFrame, id_col: str = "id") -> DataFrame:
    """One row per id (any of its rows)."""
    return df.dropDuplicates([id_col])


def drop_copies(df: DataFrame) -> DataFrame:
    """One row per id for tables whose rows with equal ids are exact copies.

    Equal to ``dedup_by_id`` there, but planned as a hash aggregate on the
    row itself, with no sort: ``dropDuplicates`` keeps its string columns in
    an aggregation buffer, which Spark can only run sort-based.
    """
    return df.distinct()


def first_per_key(df: DataFrame, key: Sequence[str], attrs: Sequence[str], order_col: str,
                  highest: bool = False) -> DataFrame:
    """For each key, the attributes of the row with the lowest (or highest) ``order_col``.

    An aggregate, so a hot key is reduced inside each task before the shuffle.
    """
    pick = F.max_by if highest else F.min_by
    packed = F.struct(*[F.col(a) for a in attrs])
    out = df.groupBy(*key).agg(pick(packed, F.col(order_col)).alias("_pick"))
    return out.select(*key, *[F.col("_pick")[a].alias(a) for a in attrs])


def facet_filter(df: DataFrame, selection: Mapping[str, Sequence[str] | None],
                 predicates: Mapping[str, Column] | None = None) -> DataFrame:
    """Keep rows whose facet columns are all among the selected values.

    ``None`` selects everything and an empty list selects nothing.
    ``predicates`` may give an equivalent pushdown-friendly test per facet.
    """
    cond = F.lit(True)
    for col, values in selection.items():
        if values is None:
            continue
        if not values:
            return df.filter(F.lit(False))
        test = predicates[col] if predicates and col in predicates else F.col(col).isin(list(values))
        cond = cond & test
    return df.filter(cond)


def conform(df: DataFrame, schema, defaults: Mapping[str, object] | None = None) -> DataFrame:
    """Coerce rows to a target schema.

    Present columns are cast with ``try_cast`` (a value that does not fit
    becomes NULL instead of failing the job); absent columns take their
    default (a literal or a Column) or NULL.  An explicit NULL stays NULL:
    defaults only fill columns the input lacks.
    """
    from pyspark.sql.types import StructType

    target = schema if isinstance(schema, StructType) else StructType.fromDDL(schema)
    have = set(df.columns)
    cols = []
    for field in target.fields:
        if field.name in have:
            cols.append(F.col(field.name).try_cast(field.dataType).alias(field.name))
        else:
            value = (defaults or {}).get(field.name)
            lit = value if isinstance(value, Column) else F.lit(value)
            cols.append(lit.cast(field.dataType).alias(field.name))
    return df.select(*cols)
