"""Text formats: request paths and the dashboard's metric display."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Display text of the mean when the selection has no rows (an en dash), and
# when rows exist but none has a temperature.
NO_ROWS_TEXT = "–"
NO_VALUE_TEXT = "nan"


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def encode_path_segment(col) -> Column:
    """Percent-encode UTF-8 text for a URL path segment.

    Every byte other than A-Z, a-z, 0-9, '-', '_', '.' and '~' becomes %XX.
    ``url_encode`` is form encoding: it writes a space as '+', keeps '*' and
    encodes '~', so those three are corrected afterwards.  A literal '+' is
    already %2B at that point.
    """
    e = F.url_encode(_c(col))
    e = F.replace(e, F.lit("+"), F.lit("%20"))
    e = F.replace(e, F.lit("*"), F.lit("%2A"))
    return F.replace(e, F.lit("%7E"), F.lit("~"))


def format_metric(mean_col, rows_col) -> Column:
    """Two-decimal display of a mean, as the dashboard shows it.

    ``format_number`` rounds the exact binary value half-to-even, like
    Python's ``f"{x:.2f}"``; its grouping commas are removed.
    """
    mean, rows = _c(mean_col), _c(rows_col)
    return (F.when(rows == 0, F.lit(NO_ROWS_TEXT))
            .when(mean.isNull() | F.isnan(mean), F.lit(NO_VALUE_TEXT))
            .otherwise(F.regexp_replace(F.format_number(mean, 2), ",", "")))
