"""Rules that decide which staged observations become facts.

A staged row is *usable* when city, date, temp and conditions are present
(NaN is a value) and the date lies in the calendar.  For a full reload a
usable row is *eligible* when its city has a dimension row, which needs some
row of that city with a country.  Per (date, city) the eligible row with the
highest stage id wins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.dates import in_calendar

STAGE_COLUMNS = ("id", "city", "country", "date", "temp", "conditions", "description", "insert_time")
GRAIN = ("city", "date")


def usable() -> Column:
    """City, date, temp and conditions present (NaN counts) and the date in the calendar."""
    return (F.col("city").isNotNull() & F.col("date").isNotNull() & F.col("temp").isNotNull()
            & F.col("conditions").isNotNull() & in_calendar("date"))


def first_failed_rule(has_city_row: Column) -> Column:
    """Name of the first full-reload rule a row breaks, NULL when it is eligible."""
    return (F.when(F.col("city").isNull(), "null_city")
            .when(F.col("date").isNull(), "null_date")
            .when(F.col("temp").isNull(), "null_temp")
            .when(F.col("conditions").isNull(), "null_conditions")
            .when(~in_calendar("date"), "outside_calendar")
            .when(~has_city_row, "no_city_row"))


def cities_with_country(stage: DataFrame) -> DataFrame:
    """Distinct city names that some row pairs with a non-NULL country."""
    return stage.filter(F.col("city").isNotNull() & F.col("country").isNotNull()).select("city").distinct()


def latest_per_grain(rows: DataFrame, cols=STAGE_COLUMNS) -> DataFrame:
    """The highest-id row of each (city, date), as an aggregate (no window).

    ``max_by`` reduces each task's rows before the shuffle, so a city that
    holds a large share of the stage does not gather in one task.
    """
    packed = F.struct(*[F.col(c) for c in cols if c not in GRAIN])
    out = rows.groupBy(*GRAIN).agg(F.max_by(packed, F.col("id")).alias("_w"))
    return out.select(*[F.col(c) if c in GRAIN else F.col("_w")[c].alias(c) for c in cols])
