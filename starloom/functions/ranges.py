"""Temperature range labels of the dashboard."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Label for a missing (NULL or NaN) temperature, then the labels of the
# ranges below 10, 10 to 20, 20 to 30 and from 30 up, in that order.
UNKNOWN = "Unknown"
TEMP_EDGES = (10.0, 20.0, 30.0)
TEMP_LABELS = ("<10°C", "10–20°C", "20–30°C", "≥30°C")
ALL_TEMP_RANGES = (UNKNOWN,) + TEMP_LABELS


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def is_missing(col) -> Column:
    c = _c(col)
    return c.isNull() | F.isnan(c)


def bucketize(col, edges: Sequence[float] = TEMP_EDGES, labels: Sequence[str] = TEMP_LABELS,
              missing_label: str = UNKNOWN) -> Column:
    """Label each value by the half-open range [edge_i, edge_i+1) it falls in.

    Missing values (NULL or NaN) are tested first, because NaN compares
    greater than every number in Spark.
    """
    if len(labels) != len(edges) + 1:
        raise ValueError("need one more label than edges")
    c = _c(col)
    expr = F.when(is_missing(c), F.lit(missing_label))
    for edge, label in zip(edges, labels[:-1]):
        expr = expr.when(c < F.lit(edge), F.lit(label))
    return expr.otherwise(F.lit(labels[-1]))


def temp_range(col) -> Column:
    return bucketize(col)


def range_predicate(col, selected: Sequence[str], edges: Sequence[float] = TEMP_EDGES,
                    labels: Sequence[str] = TEMP_LABELS, missing_label: str = UNKNOWN) -> Column:
    """The same selection as ``bucketize(col).isin(selected)``, written as comparisons.

    Without the missing label the result is ``(ranges) AND NOT isnan``: the
    range comparisons can be pushed to the Parquet scan and NaN (which
    compares above every number in Spark) is removed after it.
    """
    c = _c(col)
    parts = []
    bounds = [None, *edges, None]
    for i, label in enumerate(labels):
        if label not in selected:
            continue
        lo, hi = bounds[i], bounds[i + 1]
        cond = F.lit(True)
        if lo is not None:
            cond = c >= F.lit(lo)
        if hi is not None:
            cond = (cond & (c < F.lit(hi))) if lo is not None else (c < F.lit(hi))
        parts.append(cond)
    ranges = None
    for p in parts:
        ranges = p if ranges is None else (ranges | p)
    numbers = ranges & ~F.isnan(c) if ranges is not None else None
    if missing_label in selected:
        return is_missing(c) if numbers is None else (numbers | is_missing(c))
    return numbers if numbers is not None else F.lit(False)
