"""The dashboard's denormalised report frame and its aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.dates import CALENDAR_DAYS, full_date_of, is_weekend, weekday_sunday0
from starloom.functions.ranges import temp_range
from starloom.functions.stats import exact_mean
from starloom.operators.joins import BROADCAST_ROW_LIMIT, bounded_broadcast
from starloom.session import checkpointed

REPORT_COLUMNS = ("temperature_id", "temp", "full_date", "city_name", "country_name",
                  "condition_name", "temp_range")

# Keys that a filter lists one by one.
FEW_KEYS = 1_000


def report_frame(fact: DataFrame, city: DataFrame, country: DataFrame, condition: DataFrame,
                 calendar_days: int = CALENDAR_DAYS, max_broadcast_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Facts joined to city, the city's country, condition and calendar.

    Inner joins throughout: a fact whose city, country, condition or date has
    no dimension row drops out.  The calendar is a pure function of
    ``date_id``, so it is range-checked and computed instead of joined.
    Dimensions are broadcast behind a row-count check; unused columns are
    pruned by the optimizer, down to the Parquet scan.
    """
    place = (city.select("city_id", "city_name", "country_id")
             .join(bounded_broadcast(country.select("country_id", "country_name"), max_broadcast_rows),
                   "country_id"))
    cond = condition.select("condition_id", "condition_name",
                            F.col("description").alias("condition_description"))
    return (fact.filter(F.col("date_id").between(1, calendar_days))
            .join(bounded_broadcast(place, max_broadcast_rows), "city_id")
            .join(bounded_broadcast(cond, max_broadcast_rows), "condition_id")
            .withColumn("full_date", full_date_of("date_id", days=calendar_days))
            .withColumn("temp_range", temp_range("temp")))


def restrict_to(fact: DataFrame, dimension: DataFrame, key: str, name: str,
                selected: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``fact`` and ``dimension`` for a report on the members whose ``name`` the table ``selected`` holds.

    Such a selection may be of any size.  The report's own join then drops all
    other facts.  So that the scan skips what it can, their keys also reach it as a
    filter: one by one while they are few, else by their range.
    """
    kept = checkpointed(dimension.join(selected.select(name).distinct(), name, "left_semi"))
    span = kept.agg(F.count(F.lit(1)).alias("n"), F.min(key).alias("low"), F.max(key).alias("high")).first()
    if span["n"] <= FEW_KEYS:
        return fact.filter(F.col(key).isin([r[0] for r in kept.select(key).collect()])), kept
    return fact.filter(F.col(key).between(span["low"], span["high"])), kept


def report_view(frame: DataFrame) -> DataFrame:
    return frame.select(*REPORT_COLUMNS)


def full_model(frame: DataFrame) -> DataFrame:
    """Distinct denormalised rows with every calendar attribute (NaN equals NaN)."""
    d = F.col("full_date")
    return frame.select(
        "full_date", F.year(d).alias("year"), F.month(d).alias("month"), F.dayofmonth(d).alias("day"),
        weekday_sunday0(d).alias("weekday"), is_weekend(d).alias("is_weekend"),
        "city_name", "country_name", "condition_name",
        F.col("condition_description").alias("description"), "temp", "insert_time",
    ).distinct()


def avg_by_city(frame: DataFrame) -> DataFrame:
    return frame.groupBy("city_name").agg(exact_mean("temp").alias("avg_temp"))


def avg_by_date(frame: DataFrame) -> DataFrame:
    """Mean per calendar day; grouped on the integer key, dated afterwards."""
    return (frame.groupBy("date_id").agg(exact_mean("temp").alias("avg_temp"))
            .select(full_date_of("date_id").alias("full_date"), "avg_temp"))


def facet_values(frame: DataFrame, cols=("condition_name", "country_name", "city_name", "temp_range")) -> DataFrame:
    """Distinct values of every facet column in one scan (unpivot, then distinct)."""
    pairs = ", ".join(f"'{c}', {c}" for c in cols)
    return frame.selectExpr(f"stack({len(cols)}, {pairs}) as (facet, value)").distinct()


def kpis(filtered: DataFrame) -> DataFrame:
    """Distinct cities, record count (missing temps included) and mean temperature."""
    return filtered.agg(F.count_distinct("city_name").alias("city_count"),
                        F.count(F.lit(1)).alias("record_count"),
                        exact_mean("temp").alias("avg_temp"))
