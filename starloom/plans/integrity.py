"""Integrity jobs: declared warehouse constraints, orphaned fact keys and
stage rows that break the stage's own rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.dates import CALENDAR_DAYS
from starloom.operators.checks import constraint_report, count_not_null_violations
from starloom.operators.joins import bounded_broadcast
from starloom.sources.tables import SourceTables

# The warehouse's declared constraints, in report order.
WAREHOUSE_CONSTRAINTS = (
    ("wh_country", "not_null", ("country_id",)),
    ("wh_country", "not_null", ("country_name",)),
    ("wh_country", "unique", ("country_id",)),
    ("wh_country", "unique", ("country_name",)),
    ("wh_city", "not_null", ("city_name",)),
    ("wh_city", "unique", ("city_id",)),
    ("wh_city", "unique", ("city_name",)),
    ("wh_city", "foreign_key", ("country_id",), ("wh_country", "country_id")),
    ("wh_condition", "not_null", ("condition_name",)),
    ("wh_condition", "unique", ("condition_name",)),
    ("wh_temperature", "unique", ("temperature_id",)),
    ("wh_temperature", "unique", ("date_id", "city_id")),
    ("wh_temperature", "foreign_key", ("city_id",), ("wh_city", "city_id")),
    ("wh_temperature", "foreign_key", ("condition_id",), ("wh_condition", "condition_id")),
)

# Columns the stage requires before any load uses a row.
STAGE_REQUIRED = ("city", "date")


def warehouse_integrity_check(spark: SparkSession, folder: str) -> DataFrame:
    """Violation counts of every declared warehouse constraint."""
    t = SourceTables(spark, folder)
    tables = {n: getattr(t, n) for n in ("wh_country", "wh_city", "wh_condition", "wh_temperature")}
    return constraint_report(tables, WAREHOUSE_CONSTRAINTS)


def _check_sql(pos: int, spec) -> str:
    table, check, cols = spec[0], spec[1], spec[2]
    head = f"SELECT {pos} AS pos, '{table}' AS table_name, '{check}' AS check_name, '{','.join(cols)}' AS column_list, "
    if check == "not_null":
        return head + f"CAST(count(*) FILTER (WHERE {cols[0]} IS NULL) AS BIGINT) AS violations FROM {table}"
    if check == "unique":
        key = ", ".join(cols)
        nn = " AND ".join(f"{c} IS NOT NULL" for c in cols)
        return head + (f"CAST(coalesce(sum(n), 0) AS BIGINT) AS violations FROM "
                       f"(SELECT count(*) AS n FROM {table} WHERE {nn} GROUP BY {key} HAVING count(*) > 1)")
    parent, pcol = spec[3]
    return head + (f"CAST(count(*) AS BIGINT) AS violations FROM {table} c WHERE c.{cols[0]} IS NOT NULL "
                   f"AND NOT EXISTS (SELECT 1 FROM {parent} p WHERE p.{pcol} = c.{cols[0]})")


WAREHOUSE_INTEGRITY_CHECK_SQL = ("SELECT table_name, check_name, column_list, violations FROM (\n"
                                 + "\nUNION ALL\n".join(_check_sql(i, s) for i, s in enumerate(WAREHOUSE_CONSTRAINTS))
                                 + "\n) ORDER BY pos")


def fact_orphans(spark: SparkSession, folder: str) -> DataFrame:
    """Fact keys without a parent row, one row per fact and offending column.

    One scan of the fact: each dimension's key set joins on as a presence
    flag (broadcast behind a size check), and the failing columns are
    unpivoted.
    """
    t = SourceTables(spark, folder)
    cities = bounded_broadcast(t.wh_city.select("city_id").distinct().withColumn("_city", F.lit(True)))
    conds = bounded_broadcast(t.wh_condition.select("condition_id").distinct().withColumn("_cond", F.lit(True)))
    f = (t.wh_temperature.select("temperature_id", "date_id", "city_id", "condition_id")
         .join(cities, "city_id", "left").join(conds, "condition_id", "left"))
    found = F.array(
        F.when(F.col("city_id").isNotNull() & F.col("_city").isNull(),
               F.struct(F.lit("city_id").alias("column_name"), F.col("city_id").alias("value"))),
        F.when(F.col("condition_id").isNotNull() & F.col("_cond").isNull(),
               F.struct(F.lit("condition_id").alias("column_name"), F.col("condition_id").alias("value"))),
        F.when(F.col("date_id").isNotNull() & ~F.col("date_id").between(1, CALENDAR_DAYS),
               F.struct(F.lit("date_id").alias("column_name"), F.col("date_id").alias("value"))),
    )
    return (f.select("temperature_id", F.explode(F.filter(found, lambda x: x.isNotNull())).alias("o"))
            .select("temperature_id", "o.column_name", "o.value"))


FACT_ORPHANS_SQL = f"""
SELECT temperature_id, 'city_id' AS column_name, city_id AS value FROM wh_temperature f
WHERE city_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM wh_city c WHERE c.city_id = f.city_id)
UNION ALL
SELECT temperature_id, 'condition_id', condition_id FROM wh_temperature f
WHERE condition_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM wh_condition c WHERE c.condition_id = f.condition_id)
UNION ALL
SELECT temperature_id, 'date_id', date_id FROM wh_temperature
WHERE date_id IS NOT NULL AND date_id NOT BETWEEN 1 AND {CALENDAR_DAYS}"""


def stage_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """NULL counts of the stage's required columns, copies included."""
    return count_not_null_violations(SourceTables(spark, folder).observations, STAGE_REQUIRED)


STAGE_NOT_NULL_SQL = """
SELECT 'city' AS column_name, CAST(count(*) FILTER (WHERE city IS NULL) AS BIGINT) AS null_rows FROM observations
UNION ALL
SELECT 'date', CAST(count(*) FILTER (WHERE date IS NULL) AS BIGINT) FROM observations"""


def stage_grain_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """City-days held by two or more distinct stage ids among usable rows.

    Every aggregate here ignores copies of one id, so no deduplication
    shuffle is needed; NaN counts as one temperature value.  A city-day has a
    handful of revisions, whose set each task gathers before the one shuffle.
    """
    s = SourceTables(spark, folder).observations
    usable = s.filter(F.col("city").isNotNull() & F.col("date").isNotNull()
                      & F.col("temp").isNotNull() & F.col("conditions").isNotNull())
    return (usable.groupBy("city", "date")
            .agg(F.collect_set(F.struct("id", (F.col("temp") + 0.0).alias("temp"))).alias("seen"),
                 F.min("id").alias("min_id"), F.max("id").alias("max_id"))
            .filter("min_id < max_id")
            .select("city", "date", F.size(F.array_distinct("seen.id")).cast("bigint").alias("ids"),
                    F.size(F.array_distinct("seen.temp")).cast("bigint").alias("temps"), "min_id", "max_id"))


STAGE_GRAIN_DUPLICATES_SQL = """
SELECT city, date, CAST(count(DISTINCT id) AS BIGINT) AS ids,
       CAST(count(DISTINCT temp + 0.0) AS BIGINT) AS temps, min(id) AS min_id, max(id) AS max_id
FROM observations
WHERE city IS NOT NULL AND date IS NOT NULL AND temp IS NOT NULL AND conditions IS NOT NULL
GROUP BY city, date HAVING count(DISTINCT id) >= 2"""
