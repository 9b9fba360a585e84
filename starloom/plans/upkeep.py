"""Upkeep of stage and warehouse: withdrawing a bad run, standard spellings,
the history of refetched values, requests for missing days, and tidy storage."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.functions.dates import date_id_of, full_date_of, ntz_literal
from starloom.functions.stats import nan_sql
from starloom.operators.cleaning import drop_copies, drop_missing
from starloom.operators.facts import FACT_COLUMNS
from starloom.operators.joins import bounded_broadcast
from starloom.operators.stage import GRAIN, cities_with_country, usable
from starloom.plans.loads import RUN_LOAD_TIME, full_reload, merge_batch, seeded_warehouse
from starloom.session import checkpointed, scratch_path
from starloom.sources.tables import SourceTables
from starloom.sources.warehouse import Warehouse, fact_month

# The day whose daily run is withdrawn.
BAD_DAY = _dt.date(2025, 6, 15)
# Days that the warehouse should hold for every active city.
FIRST_DAY, LAST_DAY = _dt.date(2023, 1, 1), _dt.date(2025, 12, 31)


def withdrawal_plan(stage: DataFrame, withdrawn: Column) -> DataFrame:
    """For each fact that a withdrawn row supplied: what it was, and the best value that remains.

    A fact comes from the usable row with the highest id of its city and day.
    ``action`` is ``restore`` if a usable row remains, else ``delete``.  Only
    city-days that the withdrawn rows touch are grouped.
    """
    rows = (stage.select("id", *GRAIN, "temp", "conditions", F.coalesce(withdrawn, F.lit(False)).alias("bad"))
            .filter(usable()))
    touched = rows.filter("bad").select(*GRAIN).distinct()
    value = F.struct("id", "temp", "conditions", "bad")
    best = (rows.join(touched, list(GRAIN), "left_semi")
            .join(bounded_broadcast(cities_with_country(stage)), "city", "left_semi")
            .groupBy(*GRAIN).agg(F.max_by(value, "id").alias("old"),
                                 F.max_by(F.when(~F.col("bad"), value), F.when(~F.col("bad"), F.col("id"))).alias("new"))
            .filter("old.bad"))
    return best.select(*GRAIN, F.when(F.col("new").isNull(), "delete").otherwise("restore").alias("action"),
                       F.col("old.temp").alias("old_temp"), F.col("old.conditions").alias("old_conditions"),
                       F.col("new.id").alias("new_id"), F.col("new.temp").alias("new_temp"),
                       F.col("new.conditions").alias("new_conditions"))


def apply_withdrawal(plan: DataFrame, warehouse: Warehouse, load_time) -> None:
    """Restore or delete the plan's facts.  Other facts, all keys and all dimensions stay as they are."""
    names = warehouse.read("city").select(F.col("city_name").alias("city"), "city_id")
    conditions = warehouse.read("conditions").select(F.col("condition_name").alias("new_conditions"),
                                                     F.col("condition_id").alias("_condition"))
    changes = checkpointed(plan.join(bounded_broadcast(names), "city")
                           .join(bounded_broadcast(conditions), "new_conditions", "left")
                           .select(date_id_of("date").alias("date_id"), "city_id", "action", "new_temp", "_condition"))
    # One value for each calendar month that the run touched.
    months = [r[0] for r in changes.select(fact_month().alias("m")).distinct().collect()]
    facts = warehouse.read("temperature", with_partition=True).filter(F.col("month").isin(months)).drop("month")
    restored = F.col("action").isNotNull()
    kept = (facts.join(changes, ["date_id", "city_id"], "left").filter(~F.col("action").eqNullSafe("delete"))
            .withColumn("condition_id", F.when(restored, F.col("_condition")).otherwise(F.col("condition_id")))
            .withColumn("temp", F.when(restored, F.col("new_temp")).otherwise(F.col("temp")))
            .withColumn("insert_time", F.when(restored, ntz_literal(load_time)).otherwise(F.col("insert_time"))))
    if months:
        warehouse.overwrite_fact_months(kept.select(*FACT_COLUMNS), months)


def run_withdrawal(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Undo one day's run in a warehouse loaded from the stage; returns each fact restored or deleted."""
    stage = SourceTables(spark, folder).observations
    wh = Warehouse(spark, root or scratch_path(spark, "withdrawal"))
    full_reload(stage, wh, RUN_LOAD_TIME)
    plan = checkpointed(withdrawal_plan(stage, F.to_date("insert_time") == F.lit(BAD_DAY)))
    apply_withdrawal(plan, wh, RUN_LOAD_TIME)
    return plan


def city_day_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every value that a city-day has had across refetches, and from when until when it was current.

    Of rows loaded at the same time the one with the highest id counts.  All
    steps share one layout by city and day, which holds a few refetches each.
    """
    rows = drop_missing(SourceTables(spark, folder).observations, (*GRAIN, "temp", "conditions"))
    day = Window.partitionBy(*GRAIN)
    following = F.lead("insert_time").over(day.orderBy("insert_time", "id"))
    loads = (rows.select("id", *GRAIN, "temp", "conditions", "insert_time").withColumn("_next", following)
             .filter(F.col("_next").isNull() | (F.col("_next") > F.col("insert_time"))))
    in_order = day.orderBy("insert_time")
    value = F.struct("temp", "conditions")
    changed = (loads.withColumn("_before", F.lag(value).over(in_order))
               .filter(F.col("_before").isNull() | (F.col("_before.temp") != F.col("temp"))
                       | (F.col("_before.conditions") != F.col("conditions"))))
    return changed.select(*GRAIN, F.row_number().over(in_order).alias("version"), "temp", "conditions",
                          F.col("insert_time").alias("valid_from"), F.lead("insert_time").over(in_order).alias("valid_to"))


def other_spellings(stage: DataFrame, column: str) -> DataFrame:
    """(spelling, standard) for each name in ``column`` that isn't in its standard spelling.

    Spellings of one name differ only in case and outer spaces.  The standard
    is the one that most distinct ids carry, on ties the first in code-point order.
    """
    counted = (drop_copies(stage.select("id", column)).filter(F.col(column).isNotNull())
               .groupBy(F.col(column).alias("spelling")).agg(F.count(F.lit(1)).alias("n"))
               .withColumn("name", F.lower(F.trim("spelling"))))
    standard = counted.groupBy("name").agg(F.min(F.struct(-F.col("n"), "spelling"))["spelling"].alias("standard"))
    return counted.join(standard, "name").filter("spelling <> standard").select("spelling", "standard")


def clean_names(stage: DataFrame, columns=("city", "conditions")) -> DataFrame:
    """The stage with standard spellings, and ``respelled``: whether a row was changed."""
    out = stage.withColumn("respelled", F.lit(False))
    for c in columns:
        spellings = checkpointed(other_spellings(stage, c)).withColumnRenamed("spelling", c)
        out = (out.join(bounded_broadcast(spellings), c, "left")
               .withColumn("respelled", F.col("respelled") | F.col("standard").isNotNull())
               .withColumn(c, F.coalesce("standard", c)).drop("standard"))
    return out.select(*stage.columns, "respelled")


def stage_name_cleanup(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Write the stage with standard city and condition names; returns the rows that changed."""
    wh = Warehouse(spark, root or scratch_path(spark, "names"))
    cleaned = clean_names(SourceTables(spark, folder).observations)
    wh.overwrite("stage", cleaned)
    return drop_copies(cleaned.filter("respelled").select("id", "city", "conditions"))


def missing_days(places: DataFrame, cities: DataFrame, facts: DataFrame, first: _dt.date, last: _dt.date) -> DataFrame:
    """Every unbroken run of days from ``first`` to ``last`` for which an active city has no fact.

    A run lies between two neighbouring days that the city has, where the days
    just outside the span count as such.  A city holds at most one row a day
    by then, however many facts it had.
    """
    active = places.filter("active").select("city").distinct()
    known = active.join(cities.select(F.col("city_name").alias("city"), "city_id"), "city")
    low, high = date_id_of(F.lit(first)), date_id_of(F.lit(last))
    held = (facts.filter(F.col("date_id").between(low, high)).select("date_id", "city_id")
            .join(bounded_broadcast(known), "city_id").select("city", "date_id").distinct())
    edges = active.select("city", F.explode(F.array(low - 1, high + 1)).alias("date_id"))
    after = F.lead("date_id").over(Window.partitionBy("city").orderBy("date_id"))
    return (held.unionByName(edges).withColumn("after", after).filter(F.col("after") - F.col("date_id") > 1)
            .select("city", full_date_of(F.col("date_id") + 1).alias("window_start"),
                    full_date_of(F.col("after") - 1).alias("window_end"),
                    (F.col("after") - F.col("date_id") - 1).cast("int").alias("days")))


def missing_day_requests(spark: SparkSession, folder: str) -> DataFrame:
    """The requests that would fill the warehouse's gaps, one for each run of missing days."""
    t = SourceTables(spark, folder)
    return missing_days(t.places, t.wh_city, t.wh_temperature, FIRST_DAY, LAST_DAY)


# Reference SQL ---------------------------------------------------------------

RUN_WITHDRAWAL_SQL = f"""
WITH u AS (
  SELECT DISTINCT id, city, date, temp, conditions, CAST(insert_time AS DATE) = DATE '{BAD_DAY}' AS bad
  FROM observations
  WHERE temp IS NOT NULL AND conditions IS NOT NULL AND date BETWEEN DATE '2000-01-01' AND DATE '2099-01-01'
    AND city IN (SELECT city FROM observations WHERE city IS NOT NULL AND country IS NOT NULL)),
old AS (SELECT * FROM u QUALIFY row_number() OVER (PARTITION BY city, date ORDER BY id DESC) = 1),
rest AS (SELECT * FROM u WHERE NOT bad QUALIFY row_number() OVER (PARTITION BY city, date ORDER BY id DESC) = 1)
SELECT o.city, o.date, CASE WHEN r.id IS NULL THEN 'delete' ELSE 'restore' END AS action, o.temp AS old_temp,
       o.conditions AS old_conditions, r.id AS new_id, r.temp AS new_temp, r.conditions AS new_conditions
FROM old o LEFT JOIN rest r ON r.city = o.city AND r.date = o.date WHERE o.bad"""

CITY_DAY_HISTORY_SQL = f"""
WITH l AS (
  SELECT *, CASE WHEN {nan_sql('temp')} THEN 'NaN' ELSE CAST(temp + 0.0 AS VARCHAR) END || '/' || conditions AS value
  FROM observations WHERE city IS NOT NULL AND date IS NOT NULL AND temp IS NOT NULL AND conditions IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY city, date, insert_time ORDER BY id DESC) = 1),
c AS (SELECT * FROM l
      QUALIFY value IS DISTINCT FROM lag(value) OVER (PARTITION BY city, date ORDER BY insert_time))
SELECT city, date, CAST(row_number() OVER w AS INTEGER) AS version, temp, conditions, insert_time AS valid_from,
       lead(insert_time) OVER w AS valid_to
FROM c WINDOW w AS (PARTITION BY city, date ORDER BY insert_time)"""


def _standard_sql(column: str) -> str:
    return f"""
  SELECT lower(trim({column}, ' ')) AS name, {column} AS standard FROM observations WHERE {column} IS NOT NULL
  GROUP BY {column} QUALIFY row_number() OVER (PARTITION BY lower(trim({column}, ' '))
                                               ORDER BY count(DISTINCT id) DESC, {column}) = 1"""


STAGE_NAME_CLEANUP_SQL = f"""
WITH ci AS ({_standard_sql("city")}),
cd AS ({_standard_sql("conditions")})
SELECT DISTINCT o.id, ci.standard AS city, cd.standard AS conditions
FROM observations o LEFT JOIN ci ON ci.name = lower(trim(o.city, ' '))
LEFT JOIN cd ON cd.name = lower(trim(o.conditions, ' '))
WHERE o.city <> ci.standard OR o.conditions <> cd.standard"""

MISSING_DAY_REQUESTS_SQL = f"""
WITH a AS (SELECT DISTINCT city FROM places WHERE active),
d AS (SELECT CAST(unnest(range(DATE '{FIRST_DAY}', DATE '{LAST_DAY}' + 1, INTERVAL 1 DAY)) AS DATE) AS day),
m AS (SELECT a.city, d.day FROM a CROSS JOIN d
      WHERE NOT EXISTS (SELECT 1 FROM wh_temperature f JOIN wh_city c ON c.city_id = f.city_id
                        WHERE c.city_name = a.city AND f.date_id = date_diff('day', DATE '2000-01-01', d.day) + 1)),
g AS (SELECT city, day, date_diff('day', DATE '2000-01-01', day)
                        - row_number() OVER (PARTITION BY city ORDER BY day) AS run FROM m)
SELECT city, min(day) AS window_start, max(day) AS window_end, CAST(count(*) AS INTEGER) AS days
FROM g GROUP BY city, run"""


def warehouse_upkeep(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Merge the stage into a copy of the warehouse, lay out its facts by day and city, and remove the folders replaced meanwhile.

    Returns what each table then takes on disk, and how many replaced folders it has lost.
    """
    wh = seeded_warehouse(spark, folder, with_fact=True, root=root)
    merge_batch(SourceTables(spark, folder).observations, wh, RUN_LOAD_TIME)
    wh.cluster_fact()
    removed = spark.createDataFrame([(f.split("/")[0],) for f in wh.tidy()], "table_name STRING")
    return (wh.storage().join(removed.groupBy("table_name").agg(F.count(F.lit(1)).alias("removed")), "table_name", "left")
            .select("table_name", "folders", "files", "bytes", F.coalesce("removed", F.lit(0)).alias("removed")))
