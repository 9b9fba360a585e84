"""NaN-aware, order-independent means."""

from __future__ import annotations

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

# Decimal places kept when values are summed exactly: all digits of a double from about 0.01 up.
MEAN_SCALE = 18
# Size from which values are summed as doubles, and the power of two they are divided by meanwhile.
LARGE, _SHRINK = 1e9, 2.0**64


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def finite_or_null(col) -> Column:
    """NaN becomes NULL, so aggregates skip it like a missing value."""
    return F.nanvl(_c(col), F.lit(None).cast("double"))


def mean_parts(col, scale: int = MEAN_SCALE) -> dict[str, Column]:
    """Aggregates that make up a mean, by name; parts of different rows add up (see ``sum_parts``).

    Values below a billion are summed as DECIMAL(38, scale), so the result does
    not depend on how rows are split across partitions or in which order partial
    sums are merged.  A double ``avg`` does, in its last bits.  Larger ones, which
    no decimal would hold in great numbers, are summed beside them as doubles,
    scaled down so that no sum overflows.  NULL and NaN are left out.
    """
    x = finite_or_null(col)
    large = F.abs(x) >= LARGE
    return {"small": F.sum(F.when(~large, x).cast(f"decimal(38,{scale})")),
            "large": F.sum(F.when(large, x / _SHRINK)), "valued": F.count(x)}


def sum_parts() -> list[Column]:
    """Add up saved parts of means, under the same names."""
    return [F.sum(p).cast(t).alias(p) for p, t in (("small", f"decimal(38,{MEAN_SCALE})"), ("large", "double"), ("valued", "bigint"))]


def mean_of(parts: dict[str, Column]) -> Column:
    """The mean that ``parts`` make up; NULL without values."""
    zero, n = F.lit(0.0), parts["valued"].cast("double")
    return (F.try_divide(F.coalesce(parts["small"].cast("double"), zero), n)
            + F.coalesce(F.try_divide(parts["large"], n) * _SHRINK, zero))


def saved_mean() -> Column:
    """The mean of parts that are columns."""
    return mean_of({p: F.col(p) for p in ("small", "large", "valued")})


def exact_mean(col, scale: int = MEAN_SCALE, over: WindowSpec | None = None) -> Column:
    """Mean ignoring NULL and NaN, of groups or over a window; NULL when nothing remains.

    Infinite values make it infinite, or NaN if both signs occur.
    """
    return mean_of({name: part.over(over) if over else part for name, part in mean_parts(col, scale).items()})


def nan_sql(col: str) -> str:
    """SQL test for NaN that does not trust Parquet min/max statistics.

    Parquet statistics leave NaN out, and an engine that folds ``isnan(col)``
    from them answers false; going through text hides the statistics.
    """
    return f"isnan(CAST(CAST({col} AS VARCHAR) AS DOUBLE))"


def mean_sql(col: str, scale: int = MEAN_SCALE) -> str:
    """The same mean as SQL text, for engines that run the reference queries."""
    x = f"(CASE WHEN {nan_sql(col)} THEN NULL ELSE {col} END)"
    # through text, as a direct cast adds digits that the value's shortest form doesn't have
    return f"(CAST(SUM(CAST(CAST({x} AS VARCHAR) AS DECIMAL(38,{scale}))) AS DOUBLE) / COUNT({x}))"


# log2 of the sketch size K: about 0.8% relative standard error once the
# sketch leaves its exact list mode.
DISTINCT_SKETCH_LG_K = 14


def approx_distinct(col, lg_k: int = DISTINCT_SKETCH_LG_K) -> Column:
    """Estimated number of distinct non-NULL values (DataSketches HLL).

    The sketch keeps exact hash lists while a group is small, so small
    groups are counted exactly, and it switches to HLL registers as it
    grows.  Partial sketches merge across tasks.
    """
    return F.hll_sketch_estimate(F.hll_sketch_agg(_c(col), lg_k)).cast("double")
