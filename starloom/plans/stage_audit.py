"""Audits of the staged observations: namesakes, late and revised rows,
run summaries, rows a load would drop, and members new to the dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.dates import date_id_of
from starloom.functions.stats import approx_distinct, nan_sql
from starloom.operators.cleaning import drop_copies
from starloom.operators.joins import bounded_broadcast
from starloom.operators.partitioning import tasks_for
from starloom.operators.similar_names import nearest_names
from starloom.operators.stage import (STAGE_COLUMNS, cities_with_country, first_failed_rule,
                                      latest_per_grain, usable)
from starloom.session import scratch_path
from starloom.sources.tables import SourceTables

# Days after the observed day within which the daily run refetches it.
REFETCH_WINDOW_DAYS = 4

_CAL = "BETWEEN DATE '2000-01-01' AND DATE '2099-01-01'"
_DEDUP = "(SELECT * FROM observations QUALIFY row_number() OVER (PARTITION BY id ORDER BY id) = 1)"


def namesake_cities(spark: SparkSession, folder: str) -> DataFrame:
    """City names staged under two or more countries, with the country the dimension keeps."""
    s = SourceTables(spark, folder).observations
    both = s.filter(F.col("city").isNotNull() & F.col("country").isNotNull())
    return (both.groupBy("city")
            .agg(F.sort_array(F.collect_set("country")).alias("countries"),
                 F.min_by("country", "id").alias("first_country"),
                 F.count(F.lit(1)).alias("row_count"))
            .filter(F.size("countries") >= 2))


NAMESAKE_CITIES_SQL = """
SELECT city, list_sort(list(DISTINCT country)) AS countries, arg_min(country, id) AS first_country,
       CAST(count(*) AS BIGINT) AS row_count
FROM observations WHERE city IS NOT NULL AND country IS NOT NULL
GROUP BY city HAVING count(DISTINCT country) >= 2"""


def unresolved_rows(stage: DataFrame) -> DataFrame:
    """Stage rows (one per id) that a full reload would not load, with the first reason.

    Only rows that pass all rules on their own columns depend on their city's country and on later
    revisions.  So both are first found per city-day, and then joined to the rows at once: no step gathers
    a city's rows, and more rows mean more tasks.
    """
    tasks = tasks_for(stage)
    sound = first_failed_rule(F.lit(True)).isNull()
    has = cities_with_country(stage).withColumn("_has_city_row", F.lit(True))
    top = stage.filter(sound).groupBy("city", "date").agg(F.max("id").alias("_top")).join(has, "city", "left")
    reason = first_failed_rule(F.coalesce(F.col("_has_city_row"), F.lit(False)))
    r = (stage.repartition(tasks, "city", "date").join(top.repartition(tasks, "city", "date"), ["city", "date"], "left")
         .withColumn("reason", F.coalesce(reason, F.when(F.col("id") < F.col("_top"), F.lit("superseded")))))
    # copies of one id share every rule's outcome, so only the rejected rows need deduplicating
    return drop_copies(r.filter(F.col("reason").isNotNull()).select(*STAGE_COLUMNS, "reason"))


def unresolved_stage_rows(spark: SparkSession, folder: str, quarantine: str | None = None) -> DataFrame:
    """Quarantine the stage rows a full reload would drop, each with its reason."""
    target = quarantine or scratch_path(spark, "stage-quarantine")
    unresolved_rows(SourceTables(spark, folder).observations).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target).select("id", "reason")


UNRESOLVED_STAGE_ROWS_SQL = f"""
WITH s AS {_DEDUP},
cc AS (SELECT DISTINCT city FROM observations WHERE city IS NOT NULL AND country IS NOT NULL),
e AS (SELECT s.id, s.city, s.date,
        CASE WHEN s.city IS NULL THEN 'null_city' WHEN s.date IS NULL THEN 'null_date'
             WHEN s.temp IS NULL THEN 'null_temp' WHEN s.conditions IS NULL THEN 'null_conditions'
             WHEN NOT (s.date {_CAL}) THEN 'outside_calendar'
             WHEN NOT EXISTS (SELECT 1 FROM cc WHERE cc.city = s.city) THEN 'no_city_row' END AS reason
      FROM s)
SELECT id, reason FROM e WHERE reason IS NOT NULL
UNION ALL
SELECT id, 'superseded' FROM (
  SELECT id, max(id) OVER (PARTITION BY city, date) AS top FROM e WHERE reason IS NULL) WHERE id < top"""


def late_stage_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Stage rows loaded more than the refetch window after their observed day."""
    s = SourceTables(spark, folder).observations
    late = F.datediff(F.to_date("insert_time"), F.col("date"))
    return drop_copies(
        s.filter(F.col("date").isNotNull() & (late > REFETCH_WINDOW_DAYS))
        .select("id", "city", "date", "insert_time", late.cast("int").alias("days_late")))


LATE_STAGE_ROWS_SQL = f"""
SELECT DISTINCT id, city, date, insert_time,
       CAST(date_diff('day', date, CAST(insert_time AS DATE)) AS INTEGER) AS days_late
FROM observations
WHERE date IS NOT NULL AND date_diff('day', date, CAST(insert_time AS DATE)) > {REFETCH_WINDOW_DAYS}"""


def revision_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per city: observed days, days refetched under two or more ids, largest temperature revision."""
    s = SourceTables(spark, folder).observations
    rows = s.filter(F.col("city").isNotNull() & F.col("date").isNotNull()
                    & F.col("temp").isNotNull() & ~F.isnan("temp"))
    per_day = rows.groupBy("city", "date").agg(F.count_distinct("id").alias("ids"),
                                               (F.max("temp") - F.min("temp")).alias("revision"))
    return per_day.groupBy("city").agg(F.count(F.lit(1)).alias("days"),
                                       F.count_if(F.col("ids") >= 2).alias("refetched_days"),
                                       F.max("revision").alias("max_revision"))


REVISION_SUMMARY_SQL = f"""
SELECT city, CAST(count(*) AS BIGINT) AS days, CAST(count(*) FILTER (WHERE ids >= 2) AS BIGINT) AS refetched_days,
       max(revision) AS max_revision
FROM (SELECT city, date, count(DISTINCT id) AS ids, max(temp) - min(temp) AS revision
      FROM observations
      WHERE city IS NOT NULL AND date IS NOT NULL AND temp IS NOT NULL AND NOT {nan_sql('temp')}
      GROUP BY city, date)
GROUP BY city"""


def stage_dedup_latest(spark: SparkSession, folder: str) -> DataFrame:
    """The highest-id usable revision of each city-day, all stage columns."""
    s = SourceTables(spark, folder).observations
    present = s.filter(F.col("city").isNotNull() & F.col("date").isNotNull()
                       & F.col("temp").isNotNull() & F.col("conditions").isNotNull())
    return latest_per_grain(present)


STAGE_DEDUP_LATEST_SQL = """
SELECT id, city, country, date, temp, conditions, description, insert_time FROM observations
WHERE city IS NOT NULL AND date IS NOT NULL AND temp IS NOT NULL AND conditions IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY city, date ORDER BY id DESC) = 1"""


def stage_run_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per daily run (one insert_time): ids loaded, cities, date span and rows unusable for facts."""
    s = drop_copies(SourceTables(spark, folder).observations
                    .select("id", "city", "date", "temp", "conditions", "insert_time"))
    return (s.groupBy("insert_time")
            .agg(F.count(F.lit(1)).alias("row_count"), F.count_distinct("city").alias("cities"),
                 F.min("date").alias("first_date"), F.max("date").alias("last_date"),
                 F.count_if(~F.coalesce(usable(), F.lit(False))).alias("unusable")))


STAGE_RUN_SUMMARY_SQL = f"""
SELECT insert_time, CAST(count(*) AS BIGINT) AS row_count, CAST(count(DISTINCT city) AS BIGINT) AS cities,
       min(date) AS first_date, max(date) AS last_date,
       CAST(count(*) FILTER (WHERE city IS NULL OR date IS NULL OR temp IS NULL OR conditions IS NULL
                             OR NOT (date {_CAL})) AS BIGINT) AS unusable
FROM {_DEDUP} GROUP BY insert_time"""


def approx_stage_city_count(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct city names and countries in the stage, from HLL sketches."""
    s = SourceTables(spark, folder).observations
    return s.agg(approx_distinct("city").alias("est_cities"), approx_distinct("country").alias("est_countries"))


def dimension_candidates(stage: DataFrame) -> DataFrame:
    """Stage names per dimension with their row counts, from one scan."""
    pairs = stage.selectExpr("stack(3, 'country', country, 'city', city, 'condition', conditions) as (dimension, name)")
    return pairs.filter(F.col("name").isNotNull()).groupBy("dimension", "name").agg(F.count(F.lit(1)).alias("row_count"))


def new_dimension_members(spark: SparkSession, folder: str) -> DataFrame:
    """Stage countries, cities and conditions the warehouse dimensions lack (exact text)."""
    t = SourceTables(spark, folder)
    known = (t.wh_country.select(F.lit("country").alias("dimension"), F.col("country_name").alias("name"))
             .unionByName(t.wh_city.select(F.lit("city").alias("dimension"), F.col("city_name").alias("name")))
             .unionByName(t.wh_condition.select(F.lit("condition").alias("dimension"),
                                                F.col("condition_name").alias("name"))))
    return dimension_candidates(t.observations).join(known, ["dimension", "name"], "left_anti")


NEW_DIMENSION_MEMBERS_SQL = """
SELECT 'country' AS dimension, country AS name, CAST(count(*) AS BIGINT) AS row_count FROM observations o
WHERE country IS NOT NULL AND NOT EXISTS (SELECT 1 FROM wh_country d WHERE d.country_name = o.country) GROUP BY 2
UNION ALL
SELECT 'city', city, CAST(count(*) AS BIGINT) FROM observations o
WHERE city IS NOT NULL AND NOT EXISTS (SELECT 1 FROM wh_city d WHERE d.city_name = o.city) GROUP BY 2
UNION ALL
SELECT 'condition', conditions, CAST(count(*) AS BIGINT) FROM observations o
WHERE conditions IS NOT NULL AND NOT EXISTS (SELECT 1 FROM wh_condition d WHERE d.condition_name = o.conditions)
GROUP BY 2"""


def resolve_keys(stage: DataFrame, city: DataFrame, condition: DataFrame) -> DataFrame:
    """Usable stage rows with date, city and condition swapped for surrogate keys.

    Unmatched names drop out; no deduplication by day.
    """
    rows = stage.filter(usable())
    return (rows.join(bounded_broadcast(city.select(F.col("city_name").alias("city"), "city_id")), "city")
            .join(bounded_broadcast(condition.select(F.col("condition_name").alias("conditions"),
                                                     "condition_id")), "conditions")
            .select("id", date_id_of("date").alias("date_id"), "city_id", "condition_id", "temp", "insert_time"))


def resolve_fact_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Each usable stage id with its existing warehouse keys."""
    t = SourceTables(spark, folder)
    return drop_copies(resolve_keys(t.observations, t.wh_city, t.wh_condition))


RESOLVE_FACT_KEYS_SQL = f"""
SELECT DISTINCT o.id, CAST(date_diff('day', DATE '2000-01-01', o.date) + 1 AS BIGINT) AS date_id,
       c.city_id, k.condition_id, o.temp, o.insert_time
FROM observations o
JOIN wh_city c ON c.city_name = o.city
JOIN wh_condition k ON k.condition_name = o.conditions
WHERE o.temp IS NOT NULL AND o.date {_CAL}"""


def fact_stage_drift(spark: SparkSession, folder: str) -> DataFrame:
    """City-days where the warehouse fact lags the latest usable stage revision.

    kind 'missing_in_fact': the stage has a usable revision for a city-day
    the fact lacks (by city name); 'changed': both exist but temp (NaN
    equals NaN) or condition name differ.  A fact whose condition is unknown
    has changed: the merge gives it a known one.  City-days count only if the
    merge would load them: their city is in the warehouse, or staged with a
    country.  Both sides are one row per (date, city) before the join.
    """
    from starloom.functions.dates import CALENDAR_DAYS, full_date_of

    t = SourceTables(spark, folder)
    loadable = cities_with_country(t.observations).union(t.wh_city.select("city_name")).distinct()
    latest = (latest_per_grain(t.observations.filter(usable()), ("id", "city", "date", "temp", "conditions"))
              .join(loadable, "city", "left_semi"))
    stage = latest.select(F.col("date").alias("full_date"), F.col("city").alias("city_name"),
                          F.col("temp").alias("stage_temp"), F.col("conditions").alias("stage_condition"))
    fact = (t.wh_temperature.filter(F.col("date_id").between(1, CALENDAR_DAYS))
            .join(bounded_broadcast(t.wh_city.select("city_id", "city_name")), "city_id")
            .join(bounded_broadcast(t.wh_condition.select("condition_id", "condition_name")), "condition_id", "left")
            .select(full_date_of("date_id").alias("full_date"), "city_name", F.col("temp").alias("fact_temp"),
                    F.col("condition_name").alias("fact_condition"), "temperature_id"))
    j = stage.join(fact, ["full_date", "city_name"], "left")
    same_temp = F.col("fact_temp").eqNullSafe(F.col("stage_temp")) | (F.isnan("fact_temp") & F.isnan("stage_temp"))
    kind = (F.when(F.col("temperature_id").isNull(), F.lit("missing_in_fact"))
            .when(~same_temp | ~F.col("fact_condition").eqNullSafe(F.col("stage_condition")), F.lit("changed")))
    return (j.withColumn("kind", kind).filter(F.col("kind").isNotNull())
            .select("full_date", "city_name", "kind", "fact_temp", "stage_temp", "fact_condition", "stage_condition"))


FACT_STAGE_DRIFT_SQL = f"""
WITH latest AS (
  SELECT date AS full_date, city AS city_name, temp AS stage_temp, conditions AS stage_condition
  FROM observations
  WHERE city IS NOT NULL AND date IS NOT NULL AND temp IS NOT NULL AND conditions IS NOT NULL AND date {_CAL}
    AND (city IN (SELECT city_name FROM wh_city)
         OR city IN (SELECT city FROM observations WHERE city IS NOT NULL AND country IS NOT NULL))
  QUALIFY row_number() OVER (PARTITION BY city, date ORDER BY id DESC) = 1),
fact AS (
  SELECT DATE '2000-01-01' + CAST(f.date_id - 1 AS INTEGER) AS full_date, c.city_name, f.temp AS fact_temp,
         k.condition_name AS fact_condition, f.temperature_id
  FROM wh_temperature f JOIN wh_city c ON c.city_id = f.city_id LEFT JOIN wh_condition k ON k.condition_id = f.condition_id
  WHERE f.date_id BETWEEN 1 AND 36161),
j AS (
  SELECT l.full_date, l.city_name, f.fact_temp, l.stage_temp, f.fact_condition, l.stage_condition,
         CASE WHEN f.temperature_id IS NULL THEN 'missing_in_fact'
              WHEN NOT (CAST(f.fact_temp AS VARCHAR) = CAST(l.stage_temp AS VARCHAR))
                   OR f.fact_condition IS DISTINCT FROM l.stage_condition THEN 'changed' END AS kind
  FROM latest l LEFT JOIN fact f ON f.full_date = l.full_date AND f.city_name = l.city_name)
SELECT full_date, city_name, kind, fact_temp, stage_temp, fact_condition, stage_condition FROM j
WHERE kind IS NOT NULL"""


def city_name_proposals(spark: SparkSession, folder: str) -> DataFrame:
    """For each staged city that the warehouse doesn't know, the known city it may be a misspelling of."""
    t = SourceTables(spark, folder)
    known = t.wh_city.select(F.col("city_name").alias("name"))
    unknown = t.observations.select(F.col("city").alias("name")).distinct().join(known, "name", "left_anti")
    return nearest_names(unknown, known).select(F.col("name").alias("city"), F.col("nearest").alias("proposal"), "distance", "equally_near")
