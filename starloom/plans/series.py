"""Reports that follow temperatures over time: smoothed city curves, the daily
series as it stood at earlier loads, forecasts, summaries saved for later
filtering, and the report of cities that are no longer requested."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.functions.dates import full_date_of, ntz_literal
from starloom.functions.stats import DISTINCT_SKETCH_LG_K, exact_mean, mean_parts, mean_sql, saved_mean, sum_parts
from starloom.functions.text import format_metric
from starloom.operators import report as rep
from starloom.operators.forecast import forecast_days
from starloom.operators.stage import usable
from starloom.plans.dashboard import REPORT_ROWS_SQL, load_report_frame, select_facets
from starloom.session import scratch_path
from starloom.sources.tables import SourceTables

# Days of a city's curve that one task smooths at a time.
SLICE_DAYS = 180


def rolling_means(frame: DataFrame, days: int = 30, slice_days: int = SLICE_DAYS) -> DataFrame:
    """Per city and day with facts: facts and mean temperature of the ``days`` days that end on it.

    A city's days are cut into slices, each with a border of the days before
    it, so a city with very many facts spreads over many tasks.
    """
    first = F.floor(F.col("date_id") / slice_days)
    last = F.floor((F.col("date_id") + days - 1) / slice_days)  # the last slice whose windows reach this day
    rows = frame.select("city_name", "date_id", "temp", F.explode(F.sequence(first, last)).alias("slice"))
    window = Window.partitionBy("city_name", "slice").orderBy("date_id").rangeBetween(1 - days, 0)
    smoothed = (rows.withColumn("facts", F.count(F.lit(1)).over(window)).withColumn("avg_temp", exact_mean("temp", over=window))
                .filter(first == F.col("slice")))
    # facts of one day have equal results
    return (smoothed.groupBy("city_name", "slice", "date_id").agg(F.first("facts").alias("facts"), F.first("avg_temp").alias("avg_temp"))
            .select("city_name", full_date_of("date_id").alias("full_date"), "facts", "avg_temp"))


def rolling_city_means(spark: SparkSession, folder: str) -> DataFrame:
    """Each city's temperature curve, smoothed over the last 30 days."""
    return rolling_means(load_report_frame(spark, folder))


ROLLING_CITY_MEANS_SQL = REPORT_ROWS_SQL + f""",
d AS (SELECT DISTINCT city_name, full_date FROM r)
SELECT d.city_name, d.full_date, CAST(count(*) AS BIGINT) AS facts, {mean_sql("r.temp")} AS avg_temp
FROM d JOIN r ON r.city_name = d.city_name AND r.full_date BETWEEN d.full_date - 29 AND d.full_date GROUP BY 1, 2"""


def means_as_of(stage: DataFrame, times: Sequence[_dt.datetime]) -> DataFrame:
    """The daily mean series that a full reload would have given at each of ``times``.

    Rows are first reduced to each city-day's best row per time at which rows
    became known.  That makes versions, each valid from one time to another.
    Versions of equal validity are added up before they are repeated for the
    times that they cover, so the number of times multiplies sums only, not rows.
    """
    marks = F.array(*[ntz_literal(t) for t in sorted(times)])
    known = F.size(F.filter(marks, lambda t: t < F.col("insert_time"))).alias("known")  # the first time that sees a row
    rows = stage.select("*", known).filter(F.col("known") < len(times))
    cities = (rows.filter(F.col("city").isNotNull() & F.col("country").isNotNull())
              .groupBy("city").agg(F.min("known").alias("listed")))
    best = (rows.filter(usable()).groupBy("city", "date", "known")
            .agg(F.max("id").alias("id"), F.max_by("temp", "id").alias("temp")))
    versions = Window.partitionBy("city", "date").orderBy("known")
    valid = (best.withColumn("best", F.max(F.struct("id", "temp")).over(versions))
             .withColumn("until", F.coalesce(F.lead("known").over(versions), F.lit(len(times))))
             .join(cities, "city").withColumn("since", F.greatest("known", "listed")).filter("since < until"))
    sums = (valid.select("date", "since", "until", F.col("best.temp").alias("temp")).groupBy("date", "since", "until")
            .agg(F.count(F.lit(1)).alias("cities"), *[part.alias(name) for name, part in mean_parts("temp").items()]))
    return (sums.withColumn("at", F.explode(F.sequence(F.col("since"), F.col("until") - 1)))
            .groupBy("at", "date").agg(F.sum("cities").alias("cities"), *sum_parts())
            .select(F.get(marks, F.col("at")).alias("as_of"), F.col("date").alias("full_date"), "cities", saved_mean().alias("avg_temp")))


# The start of each month from February 2023 to January 2026.
MONTH_STARTS = tuple(_dt.datetime(2023 + m // 12, m % 12 + 1, 1) for m in range(1, 37))


def daily_means_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """The daily mean series as it stood at the start of each past month."""
    return means_as_of(SourceTables(spark, folder).observations, MONTH_STARTS)


DAILY_MEANS_AS_OF_SQL = f"""
WITH a AS (SELECT unnest(generate_series(TIMESTAMP '2023-02-01', TIMESTAMP '2026-01-01', INTERVAL 1 MONTH)) AS as_of),
o AS (SELECT a.as_of, o.* FROM observations o JOIN a ON o.insert_time <= a.as_of),
c AS (SELECT DISTINCT as_of, city FROM o WHERE city IS NOT NULL AND country IS NOT NULL),
w AS (SELECT o.* FROM o JOIN c USING (as_of, city)
      WHERE date IS NOT NULL AND temp IS NOT NULL AND conditions IS NOT NULL AND date BETWEEN DATE '2000-01-01' AND DATE '2099-01-01'
      QUALIFY row_number() OVER (PARTITION BY as_of, city, date ORDER BY id DESC) = 1)
SELECT as_of, date AS full_date, CAST(count(*) AS BIGINT) AS cities, {mean_sql("temp")} AS avg_temp FROM w GROUP BY 1, 2"""


def temperature_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Every city's expected temperature for each day of the last quarter of 2025, from facts before it."""
    return forecast_days(load_report_frame(spark, folder), _dt.date(2025, 10, 1), _dt.date(2025, 12, 31))


SUMMARY_FACETS = ("condition_name", "country_name", "temp_range")


def save_summary(frame: DataFrame, path: str) -> DataFrame:
    """Save the dashboard's metrics per condition, country and temperature range, in parts that add up.

    The table has one row per combination of values, however many facts there
    are.  Distinct cities are kept as sketches, which combine without counting a city twice.
    """
    (frame.groupBy(*SUMMARY_FACETS)
     .agg(F.count(F.lit(1)).alias("record_count"), *[part.alias(name) for name, part in mean_parts("temp").items()],
          F.hll_sketch_agg("city_name", DISTINCT_SKETCH_LG_K).alias("cities"))
     .write.parquet(path))
    return frame.sparkSession.read.parquet(path)


def _combined() -> list:
    return [F.coalesce(F.sum("record_count"), F.lit(0)).alias("record_count"), *sum_parts(), F.hll_union_agg("cities").alias("cities")]


def _estimated_cities():
    return F.coalesce(F.hll_sketch_estimate("cities").cast("double"), F.lit(0.0)).alias("est_cities")


def kpis_from_summary(summary: DataFrame, conditions=None, countries=None, ranges=None) -> DataFrame:
    """The dashboard's metrics for a selection, from a saved summary alone; the city count is an estimate."""
    chosen = summary.withColumn("city_name", F.lit(None).cast("string"))
    for column, values in zip(SUMMARY_FACETS, (conditions, countries, ranges)):
        if values is not None:
            chosen = chosen.filter(F.col(column).isin(list(values)))
    return (chosen.agg(*_combined()).select(_estimated_cities(), "record_count", saved_mean().alias("avg_temp"))
            .withColumn("avg_text", format_metric("avg_temp", "record_count")))


def report_summary_store(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """The dashboard's metrics for every value of condition, country and range, and for all values (NULL), from saved summaries."""
    summary = save_summary(load_report_frame(spark, folder), path or scratch_path(spark, "report-summary"))
    return summary.cube(*SUMMARY_FACETS).agg(*_combined()).select(
        *SUMMARY_FACETS, "record_count", saved_mean().alias("avg_temp"), _estimated_cities())


REPORT_SUMMARY_STORE_SQL = REPORT_ROWS_SQL + f"""
SELECT condition_name, country_name, temp_range, CAST(count(*) AS BIGINT) AS record_count, {mean_sql("temp")} AS avg_temp,
       CAST(count(DISTINCT city_name) AS DOUBLE) AS est_cities
FROM r GROUP BY CUBE (condition_name, country_name, temp_range) HAVING count(*) > 0"""


def retired_city_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report rows of the cities that the place list holds but no longer requests."""
    t = SourceTables(spark, folder)
    retired = (t.places.groupBy(F.col("city").alias("city_name")).agg(F.max("active").alias("active"))
               .filter(~F.col("active")))
    fact, cities = rep.restrict_to(t.wh_temperature, t.wh_city, "city_id", "city_name", retired)
    return rep.report_view(rep.report_frame(fact, cities, t.wh_country, t.wh_condition))


RETIRED_CITY_REPORT_SQL = REPORT_ROWS_SQL + """
SELECT temperature_id, temp, full_date, city_name, country_name, condition_name, temp_range FROM r
WHERE city_name IN (SELECT city FROM places GROUP BY city HAVING NOT bool_or(active))"""
