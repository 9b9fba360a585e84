"""Dashboard reports over the warehouse: the report frame, charts, facets,
KPIs, exports and further breakdowns.

Every job reads the fact and the city, country and condition dimensions of
a data folder.  ``*_SQL`` constants state the same results as SQL over
views named like the input tables; the tests run them in DuckDB.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.functions.dates import CALENDAR_DAYS, full_date_of
from starloom.functions.ranges import ALL_TEMP_RANGES, range_predicate
from starloom.functions.stats import approx_distinct, exact_mean, finite_or_null, mean_sql, nan_sql
from starloom.functions.text import format_metric
from starloom.operators import report as rep
from starloom.operators.cleaning import facet_filter
from starloom.operators.joins import bounded_broadcast
from starloom.operators.keys import number_rows
from starloom.session import scratch_path
from starloom.sources.csv_export import export_csv, read_csv_text
from starloom.sources.tables import SourceTables

# Facet selections used by the KPI and CSV jobs.
KPI_CONDITIONS = ("Rain", "Overcast", "Fog")
KPI_RANGES = ("10–20°C", "20–30°C", "Unknown")
EXPORT_CONDITIONS = ("Rain", "Clear", "Fog")
EXPORT_RANGES = ("<10°C", "≥30°C")


def load_report_frame(spark: SparkSession, folder: str) -> DataFrame:
    t = SourceTables(spark, folder)
    return rep.report_frame(t.wh_temperature, t.wh_city, t.wh_country, t.wh_condition)


def select_facets(frame: DataFrame, conditions=None, countries=None, cities=None, ranges=None) -> DataFrame:
    """The dashboard filter: ``None`` keeps every value, a list keeps those values.

    A temperature-range selection is also applied as comparisons on ``temp``
    so that the Parquet reader can skip row groups.
    """
    preds = {"temp_range": range_predicate("temp", ranges)} if ranges is not None else None
    return facet_filter(frame, {"condition_name": conditions, "country_name": countries,
                                "city_name": cities, "temp_range": ranges}, preds)


_NAN = nan_sql("f.temp")

REPORT_ROWS_SQL = f"""
WITH r AS (
  SELECT f.temperature_id, f.date_id, DATE '2000-01-01' + CAST(f.date_id - 1 AS INTEGER) AS full_date,
         ci.city_name, co.country_name, cd.condition_name, cd.description AS condition_description,
         f.temp, f.insert_time,
         CASE WHEN f.temp IS NULL OR {_NAN} THEN 'Unknown'
              WHEN f.temp < 10 THEN '<10°C' WHEN f.temp < 20 THEN '10–20°C'
              WHEN f.temp < 30 THEN '20–30°C' ELSE '≥30°C' END AS temp_range
  FROM wh_temperature f
  JOIN wh_city ci ON f.city_id = ci.city_id
  JOIN wh_country co ON ci.country_id = co.country_id
  JOIN wh_condition cd ON f.condition_id = cd.condition_id
  WHERE f.date_id BETWEEN 1 AND {CALENDAR_DAYS}
)"""

_MEAN = mean_sql("temp")


def report_view_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Each fact with its date, city, country, condition and temperature range label."""
    return rep.report_view(load_report_frame(spark, folder))


REPORT_VIEW_RANGES_SQL = REPORT_ROWS_SQL + """
SELECT temperature_id, temp, full_date, city_name, country_name, condition_name, temp_range FROM r"""


def avg_temp_by_city_ranked(spark: SparkSession, folder: str) -> DataFrame:
    """Mean temperature per city, ranked hottest first (missing means last, then by name)."""
    means = rep.avg_by_city(load_report_frame(spark, folder))
    ranked = number_rows(means, [F.desc_nulls_last("avg_temp"), F.asc("city_name")], "position")
    return ranked.select("city_name", "avg_temp", F.col("position").cast("int")).orderBy("position")


AVG_TEMP_BY_CITY_RANKED_SQL = REPORT_ROWS_SQL + f"""
SELECT city_name, avg_temp,
       CAST(row_number() OVER (ORDER BY avg_temp DESC NULLS LAST, city_name) AS INTEGER) AS position
FROM (SELECT city_name, {_MEAN} AS avg_temp FROM r GROUP BY city_name)"""


def avg_temp_by_date_series(spark: SparkSession, folder: str) -> DataFrame:
    """Mean temperature per calendar day, in date order; days without facts are absent."""
    return rep.avg_by_date(load_report_frame(spark, folder)).orderBy("full_date")


AVG_TEMP_BY_DATE_SERIES_SQL = REPORT_ROWS_SQL + f"""
SELECT full_date, {_MEAN} AS avg_temp FROM r GROUP BY full_date ORDER BY full_date"""


def temp_range_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Facts per temperature range label, all five labels, counted in one pass."""
    frame = load_report_frame(spark, folder)
    counts = frame.agg(*[F.count_if(F.col("temp_range") == F.lit(label)).alias(f"c{i}")
                         for i, label in enumerate(ALL_TEMP_RANGES)])
    pairs = ", ".join(f"'{label}', c{i}" for i, label in enumerate(ALL_TEMP_RANGES))
    return counts.selectExpr(f"stack({len(ALL_TEMP_RANGES)}, {pairs}) as (temp_range, facts)")


TEMP_RANGE_COUNTS_SQL = REPORT_ROWS_SQL + """
SELECT l.temp_range, CAST(count(r.temperature_id) AS BIGINT) AS facts
FROM (VALUES ('Unknown'), ('<10°C'), ('10–20°C'), ('20–30°C'), ('≥30°C')) AS l(temp_range)
LEFT JOIN r ON r.temp_range = l.temp_range
GROUP BY l.temp_range"""


def facet_values(spark: SparkSession, folder: str) -> DataFrame:
    """Selectable values of the four dashboard filters, from unfiltered report rows."""
    return rep.facet_values(load_report_frame(spark, folder))


FACET_VALUES_SQL = REPORT_ROWS_SQL + """
SELECT DISTINCT 'condition_name' AS facet, condition_name AS value FROM r
UNION SELECT DISTINCT 'country_name', country_name FROM r
UNION SELECT DISTINCT 'city_name', city_name FROM r
UNION SELECT DISTINCT 'temp_range', temp_range FROM r"""


def kpi_summary(filtered: DataFrame) -> DataFrame:
    k = rep.kpis(filtered)
    return k.withColumn("avg_text", format_metric("avg_temp", "record_count"))


def filtered_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct cities, records and mean temperature (with display text) for a selection."""
    frame = load_report_frame(spark, folder)
    return kpi_summary(select_facets(frame, conditions=KPI_CONDITIONS, ranges=KPI_RANGES))


FILTERED_KPIS_SQL = REPORT_ROWS_SQL + f"""
SELECT CAST(count(DISTINCT city_name) AS BIGINT) AS city_count, CAST(count(*) AS BIGINT) AS record_count,
       {_MEAN} AS avg_temp,
       CASE WHEN count(*) = 0 THEN '–' WHEN {_MEAN} IS NULL THEN 'nan'
            ELSE printf('%.2f', {_MEAN}) END AS avg_text
FROM r WHERE condition_name IN ('Rain', 'Overcast', 'Fog')
  AND temp_range IN ('10–20°C', '20–30°C', 'Unknown')"""


def monthly_city_means(spark: SparkSession, folder: str) -> DataFrame:
    """Facts and mean temperature per city and calendar month."""
    frame = load_report_frame(spark, folder)
    return (frame.groupBy("city_name", F.year("full_date").alias("year"), F.month("full_date").alias("month"))
            .agg(F.count(F.lit(1)).alias("facts"), exact_mean("temp").alias("avg_temp")))


MONTHLY_CITY_MEANS_SQL = REPORT_ROWS_SQL + f"""
SELECT city_name, CAST(year(full_date) AS INTEGER) AS year, CAST(month(full_date) AS INTEGER) AS month,
       CAST(count(*) AS BIGINT) AS facts, {_MEAN} AS avg_temp
FROM r GROUP BY 1, 2, 3"""


def weekend_weekday_means(spark: SparkSession, folder: str) -> DataFrame:
    """Each city's facts and mean temperature on weekend days versus weekdays."""
    frame = load_report_frame(spark, folder)
    weekend = F.dayofweek("full_date").isin(1, 7)
    return (frame.groupBy("city_name", weekend.alias("is_weekend"))
            .agg(F.count(F.lit(1)).alias("facts"), exact_mean("temp").alias("avg_temp")))


WEEKEND_WEEKDAY_MEANS_SQL = REPORT_ROWS_SQL + f"""
SELECT city_name, dayofweek(full_date) IN (0, 6) AS is_weekend,
       CAST(count(*) AS BIGINT) AS facts, {_MEAN} AS avg_temp
FROM r GROUP BY 1, 2"""


def condition_counts_by_city(spark: SparkSession, folder: str) -> DataFrame:
    """Facts per city and condition, with the share of the city's facts.

    The share's window runs over the aggregated rows, at most one per
    condition for each city, so a hot city costs nothing extra.
    """
    counts = (load_report_frame(spark, folder)
              .groupBy("city_name", "condition_name").agg(F.count(F.lit(1)).alias("facts")))
    total = F.sum("facts").over(Window.partitionBy("city_name"))
    return counts.withColumn("share", F.col("facts") / total)


CONDITION_COUNTS_BY_CITY_SQL = REPORT_ROWS_SQL + """
SELECT city_name, condition_name, facts,
       CAST(facts AS DOUBLE) / sum(facts) OVER (PARTITION BY city_name) AS share
FROM (SELECT city_name, condition_name, CAST(count(*) AS BIGINT) AS facts FROM r GROUP BY 1, 2)"""


def hottest_city_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Per day, the city with the highest temperature (ties: smallest name)."""
    frame = load_report_frame(spark, folder).filter(F.col("temp").isNotNull() & ~F.isnan("temp"))
    best = F.min_by(F.struct("city_name", "temp"), F.struct((-F.col("temp")).alias("t"), F.col("city_name")))
    return (frame.groupBy("date_id").agg(best.alias("b"), F.count(F.lit(1)).alias("cities"))
            .select(full_date_of("date_id").alias("full_date"), F.col("b.city_name").alias("city_name"),
                    F.col("b.temp").alias("temp"), "cities"))


HOTTEST_CITY_BY_DAY_SQL = REPORT_ROWS_SQL + """
SELECT full_date, city_name, temp, cities FROM (
  SELECT full_date, city_name, temp, CAST(count(*) OVER (PARTITION BY full_date) AS BIGINT) AS cities,
         row_number() OVER (PARTITION BY full_date ORDER BY temp DESC, city_name) AS rn
  FROM r WHERE temp_range <> 'Unknown') WHERE rn = 1"""


def country_daily_means(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct cities and mean temperature per country and day."""
    frame = load_report_frame(spark, folder)
    return (frame.groupBy("country_name", "date_id")
            .agg(F.count_distinct("city_name").alias("cities"), exact_mean("temp").alias("avg_temp"))
            .select("country_name", full_date_of("date_id").alias("full_date"), "cities", "avg_temp"))


COUNTRY_DAILY_MEANS_SQL = REPORT_ROWS_SQL + f"""
SELECT country_name, full_date, CAST(count(DISTINCT city_name) AS BIGINT) AS cities, {_MEAN} AS avg_temp
FROM r GROUP BY 1, 2"""


def full_model_export(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct denormalised fact rows with every calendar attribute and the condition's description."""
    return rep.full_model(load_report_frame(spark, folder))


FULL_MODEL_EXPORT_SQL = REPORT_ROWS_SQL + """
SELECT DISTINCT full_date, CAST(year(full_date) AS INTEGER) AS year, CAST(month(full_date) AS INTEGER) AS month,
       CAST(day(full_date) AS INTEGER) AS day, CAST(dayofweek(full_date) AS INTEGER) AS weekday,
       dayofweek(full_date) IN (0, 6) AS is_weekend, city_name, country_name, condition_name,
       condition_description AS description, temp, insert_time
FROM r"""


def filtered_csv_export(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Export a facet selection of report rows as CSV and return the file's data lines."""
    frame = load_report_frame(spark, folder)
    rows = rep.report_view(select_facets(frame, conditions=EXPORT_CONDITIONS, ranges=EXPORT_RANGES))
    target = path or scratch_path(spark, "csv-export")
    export_csv(rows, target)
    return read_csv_text(spark, target, rep.REPORT_COLUMNS)


FILTERED_CSV_EXPORT_SQL = REPORT_ROWS_SQL + """
SELECT CAST(temperature_id AS VARCHAR) AS temperature_id,
       CASE WHEN temp_range = 'Unknown' THEN '' ELSE CAST(temp AS VARCHAR) END AS temp,
       strftime(full_date, '%Y-%m-%d') AS full_date, city_name, country_name, condition_name, temp_range
FROM r WHERE condition_name IN ('Rain', 'Clear', 'Fog') AND temp_range IN ('<10°C', '≥30°C')"""


def approx_city_count_by_date(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct cities per day from mergeable HLL sketches."""
    frame = load_report_frame(spark, folder)
    return (frame.groupBy("date_id").agg(approx_distinct("city_name").alias("est_cities"))
            .select(full_date_of("date_id").alias("full_date"), "est_cities"))


def approx_city_temp_quantiles(spark: SparkSession, folder: str, accuracy: int = 1000) -> DataFrame:
    """Estimated median and 90th percentile of each city's temperatures.

    ``percentile_approx`` returns observed values whose rank is within
    n / ``accuracy`` of the exact rank; its sketches merge across tasks, so
    a hot city is summarised piecewise.
    """
    t = SourceTables(spark, folder)
    temps = (t.wh_temperature.select("city_id", "temp")
             .filter(F.col("temp").isNotNull() & ~F.isnan("temp"))
             .join(bounded_broadcast(t.wh_city.select("city_id", "city_name")), "city_id"))
    q = F.percentile_approx("temp", [0.5, 0.9], accuracy)
    return (temps.groupBy("city_name").agg(F.count(F.lit(1)).alias("facts"), q.alias("q"))
            .select("city_name", "facts", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90")))


def city_temperature_extremes(spark: SparkSession, folder: str) -> DataFrame:
    """Each city's coldest and hottest report day (earliest day on ties) and its fact count.

    Missing temperatures count as facts but never as an extreme; a city
    whose temperatures are all missing has NULL extremes.
    """
    frame = load_report_frame(spark, folder)
    valued = F.when(~F.isnan("temp"), F.col("temp"))
    cold = F.min_by(F.struct(valued.alias("t"), F.col("date_id").alias("d")),
                    F.when(valued.isNotNull(), F.struct(valued, F.col("date_id"))))
    hot = F.min_by(F.struct(valued.alias("t"), F.col("date_id").alias("d")),
                   F.when(valued.isNotNull(), F.struct(-valued, F.col("date_id"))))
    out = frame.groupBy("city_name").agg(F.count(F.lit(1)).alias("facts"), cold.alias("c"), hot.alias("h"))
    return out.select("city_name", F.col("c.t").alias("min_temp"), full_date_of("c.d").alias("min_date"),
                      F.col("h.t").alias("max_temp"), full_date_of("h.d").alias("max_date"), "facts")


CITY_TEMPERATURE_EXTREMES_SQL = REPORT_ROWS_SQL + """,
v AS (SELECT city_name, full_date, CASE WHEN temp_range = 'Unknown' THEN NULL ELSE temp END AS t FROM r),
lo AS (SELECT city_name, t AS min_temp, full_date AS min_date FROM v WHERE t IS NOT NULL
       QUALIFY row_number() OVER (PARTITION BY city_name ORDER BY t, full_date) = 1),
hi AS (SELECT city_name, t AS max_temp, full_date AS max_date FROM v WHERE t IS NOT NULL
       QUALIFY row_number() OVER (PARTITION BY city_name ORDER BY t DESC, full_date) = 1),
n AS (SELECT city_name, CAST(count(*) AS BIGINT) AS facts FROM r GROUP BY city_name)
SELECT n.city_name, lo.min_temp, lo.min_date, hi.max_temp, hi.max_date, n.facts
FROM n LEFT JOIN lo USING (city_name) LEFT JOIN hi USING (city_name)"""


def daily_city_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per report day: active places listed by then, how many of them have a fact, and the share.

    A place counts from the day it was added (``added_at``).  The listed
    count per day is a running sum over distinct days (a window without
    partitions over at most one row per day), and covered cities are found
    with an equi-join on the city name plus a date filter, never a cross join.
    """
    t = SourceTables(spark, folder)
    since = (t.places.filter(F.col("active") & F.col("city").isNotNull())
             .groupBy("city").agg(F.min(F.to_date("added_at")).alias("since")))
    frame = load_report_frame(spark, folder)
    covered = (frame.select("full_date", "city_name").distinct()
               .join(since.withColumnRenamed("city", "city_name"), "city_name")
               .filter(F.col("since") <= F.col("full_date"))
               .groupBy("full_date").agg(F.count(F.lit(1)).alias("covered_cities")))
    days = frame.select(F.col("full_date").alias("day")).distinct().withColumn("added", F.lit(0))
    added = since.groupBy(F.col("since").alias("day")).agg(F.count(F.lit(1)).alias("added"))
    timeline = (days.withColumn("reported", F.lit(True)).unionByName(added.withColumn("reported", F.lit(False)))
                .groupBy("day").agg(F.sum("added").alias("added"), F.max("reported").alias("reported")))
    listed = timeline.withColumn("planned_cities", F.sum("added").over(
        Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    out = (listed.filter("reported").select(F.col("day").alias("full_date"), F.col("planned_cities").cast("bigint"))
           .join(covered, "full_date", "left")
           .select("full_date", F.coalesce("covered_cities", F.lit(0)).cast("bigint").alias("covered_cities"),
                   "planned_cities"))
    return out.withColumn("coverage", F.try_divide(F.col("covered_cities").cast("double"), F.col("planned_cities")))


DAILY_CITY_COVERAGE_SQL = REPORT_ROWS_SQL + """,
p AS (SELECT city, min(CAST(added_at AS DATE)) AS since FROM places WHERE active AND city IS NOT NULL GROUP BY city),
d AS (SELECT DISTINCT full_date FROM r),
c AS (SELECT d.full_date,
             (SELECT count(DISTINCT r.city_name) FROM r JOIN p ON p.city = r.city_name
              WHERE r.full_date = d.full_date AND p.since <= d.full_date) AS covered_cities,
             (SELECT count(*) FROM p WHERE p.since <= d.full_date) AS planned_cities
      FROM d)
SELECT full_date, CAST(covered_cities AS BIGINT) AS covered_cities, CAST(planned_cities AS BIGINT) AS planned_cities,
       CASE WHEN planned_cities = 0 THEN NULL ELSE CAST(covered_cities AS DOUBLE) / planned_cities END AS coverage
FROM c"""


def temperature_departures(spark: SparkSession, folder: str) -> DataFrame:
    """Each temperature against its city's normal: the median of the same calendar month in all years.

    Equal temperatures are counted before they meet, so a city with very many
    readings adds only its distinct values to a median.
    """
    rows = (load_report_frame(spark, folder).filter(finite_or_null("temp").isNotNull())
            .select("temperature_id", "city_name", "full_date", "temp", F.month("full_date").alias("month")))
    normals = (rows.groupBy("city_name", "month", "temp").agg(F.count(F.lit(1)).alias("n"))
               .groupBy("city_name", "month").agg(F.percentile("temp", 0.5, F.col("n")).alias("normal")))
    return (rows.join(bounded_broadcast(normals), ["city_name", "month"])
            .select("temperature_id", "city_name", "full_date", "temp", "normal",
                    (F.col("temp") - F.col("normal")).alias("departure")))


TEMPERATURE_DEPARTURES_SQL = REPORT_ROWS_SQL + f""",
v AS (SELECT * FROM r WHERE temp IS NOT NULL AND NOT {nan_sql("temp")}),
n AS (SELECT city_name, month(full_date) AS month, median(temp) AS normal FROM v GROUP BY ALL)
SELECT v.temperature_id, v.city_name, v.full_date, v.temp, n.normal, v.temp - n.normal AS departure
FROM v JOIN n ON n.city_name = v.city_name AND n.month = month(v.full_date)"""
