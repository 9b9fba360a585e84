"""The daily job: plan and send requests, stage accepted replies, quarantine
the rest, then reload or merge the warehouse; plus reply audits and table
previews."""

from __future__ import annotations

import datetime as _dt
import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.plans.loads import (RUN_LOAD_TIME, WAREHOUSE_FULL_RELOAD_SQL, WAREHOUSE_MERGE_BATCH_SQL,
                                  fact_with_names, full_reload, merge_batch, seeded_warehouse)
from starloom.session import scratch_path
from starloom.sources.fetch import request_plan as plan_requests
from starloom.sources.previews import preview_tables
from starloom.sources.replies import classify_replies, flatten_days, split_responses, stage_batch
from starloom.sources.tables import SourceTables, read_source
from starloom.sources.warehouse import RESET_ORDER, Warehouse

# Run date of the scheduled run these jobs reproduce.
RUN_DATE = _dt.date(2025, 12, 31)
# Days a full reply window holds.
WINDOW_DAYS = 5


def stage_replies(responses: DataFrame, warehouse: Warehouse, load_time) -> bool:
    """Stage one batch of replies; quarantine rejected ones with their reason.

    The batch is numbered and checkpointed before anything is written.  The
    stage is replaced only when the batch has rows; otherwise the old stage
    stays.  Returns whether a batch was staged.
    """
    classified = classify_replies(responses).drop("body").persist()
    accepted = classified.filter(F.col("reason").isNull())
    rejects = classified.filter(F.col("reason").isNotNull())
    batch = stage_batch(flatten_days(accepted), load_time)
    warehouse.quarantine(rejects, load_time)
    classified.unpersist()
    if batch.isEmpty():
        return False
    warehouse.overwrite("stage", batch)
    return True


def run_daily(responses: DataFrame, warehouse: Warehouse, load_time, mode: str = "reload") -> bool:
    """The whole daily job over already fetched replies.

    ``reload`` rebuilds the warehouse from the stage even when nothing new
    was staged; ``merge`` upserts the staged batch into the existing tables.
    A new warehouse gets its tables first.  Failures raise, and leave the tables
    as they were.
    """
    warehouse.create()
    staged = stage_replies(responses, warehouse, load_time)
    if mode == "reload":
        full_reload(warehouse.read("stage"), warehouse, load_time)
    elif mode == "merge":
        if staged:
            merge_batch(warehouse.read("stage"), warehouse, load_time)
    else:
        raise ValueError(f"unknown mode {mode}")
    return staged


def request_plan(spark: SparkSession, folder: str) -> DataFrame:
    """One request per active city for the five-day window ending on the run date."""
    return plan_requests(read_source(spark, folder, "places"), RUN_DATE)


def response_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Replies that cannot be staged, each with the first reason that applies."""
    _, rejects = split_responses(read_source(spark, folder, "weather_responses"))
    return rejects.select("response_id", "city", "status", "reason")


def reply_day_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per city: requests, accepted replies, days delivered and short replies."""
    c = classify_replies(read_source(spark, folder, "weather_responses"))
    ok = F.col("reason").isNull()
    n = F.coalesce(F.size("days"), F.lit(0))
    n = F.when(n < 0, 0).otherwise(n)
    return c.groupBy("city").agg(
        F.count(F.lit(1)).alias("requests"), F.count_if(ok).alias("accepted"),
        F.coalesce(F.sum(F.when(ok, n)), F.lit(0)).cast("bigint").alias("days"),
        F.count_if(ok & (n < WINDOW_DAYS)).alias("short_replies"))


def ingest_weather_responses(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Stage every accepted reply of the batch and quarantine the rest; returns the stage."""
    wh = Warehouse(spark, root or scratch_path(spark, "ingest"))
    wh.create()
    stage_replies(read_source(spark, folder, "weather_responses"), wh, RUN_LOAD_TIME)
    return wh.read("stage")


def daily_etl_run(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Stage the replies, then fully reload the warehouse; returns the fact with names."""
    wh = Warehouse(spark, root or scratch_path(spark, "daily"))
    run_daily(read_source(spark, folder, "weather_responses"), wh, RUN_LOAD_TIME, "reload")
    return fact_with_names(wh)


def daily_merge_run(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Stage the replies, then upsert them into a copy of the existing warehouse; returns the fact."""
    wh = seeded_warehouse(spark, folder, with_fact=True, root=root)
    run_daily(read_source(spark, folder, "weather_responses"), wh, RUN_LOAD_TIME, "merge")
    return wh.read("temperature")


def profile(warehouse: Warehouse, tables=("stage", *RESET_ORDER)) -> DataFrame:
    """Rows, filled values and distinct values of every column of the warehouse's tables."""
    found = []
    for table in tables:
        columns = warehouse.columns(table)
        counts = warehouse.read(table).agg(
            F.count(F.lit(1)).alias("row_count"),
            *[F.struct(F.lit(c).alias("column_name"), F.count(c).alias("filled"),
                       F.count_distinct(c).alias("distinct_values")).alias(c) for c in columns])
        found.append(counts.select(F.lit(table).alias("table_name"), "row_count", F.explode(F.array(*columns)).alias("c"))
                     .select("table_name", "c.column_name", "row_count", "c.filled", "c.distinct_values"))
    return functools.reduce(DataFrame.unionByName, found)


def new_warehouse_first_run(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Create a warehouse, run the first daily merge into it and profile all six tables."""
    wh = Warehouse(spark, root or scratch_path(spark, "first-run"))
    run_daily(read_source(spark, folder, "weather_responses"), wh, RUN_LOAD_TIME, "merge")
    return profile(wh)


def table_previews(spark: SparkSession, folder: str) -> DataFrame:
    """Up to 500 rows of each warehouse table; a failing table yields an error row."""
    t = SourceTables(spark, folder)
    names = ("wh_country", "wh_city", "wh_condition", "wh_temperature")
    return preview_tables(spark, {n: (lambda n=n: getattr(t, n)) for n in names})


# Reference SQL ---------------------------------------------------------------

_VALID_DAY = ("coalesce(json_type(e, '$.datetime') = 'VARCHAR' "
              "AND regexp_full_match(json_extract_string(e, '$.datetime'), '[0-9]{4}-[0-9]{2}-[0-9]{2}') "
              "AND try_strptime(json_extract_string(e, '$.datetime'), '%Y-%m-%d') IS NOT NULL, false)")

CLASSIFIED_REPLIES_SQL = f"""
classified AS (
  SELECT *, CASE WHEN status <> 200 THEN 'http_status'
                 WHEN NOT coalesce(json_valid(body), false) THEN 'invalid_json'
                 WHEN json_type(body) <> 'OBJECT' THEN 'invalid_json'
                 WHEN json_type(body, '$.days') = 'ARRAY'
                      AND coalesce(list_bool_or(list_transform(CAST(json_extract(body, '$.days') AS JSON[]),
                                                                lambda e: NOT {_VALID_DAY})), false)
                 THEN 'missing_date' END AS reason
  FROM weather_responses)"""

RESPONSE_REJECTS_SQL = f"""WITH {CLASSIFIED_REPLIES_SQL}
SELECT response_id, city, status, reason FROM classified WHERE reason IS NOT NULL"""

REPLY_DAY_COUNTS_SQL = f"""WITH {CLASSIFIED_REPLIES_SQL},
n AS (SELECT city, reason IS NULL AS ok,
             CASE WHEN reason IS NULL AND json_type(body, '$.days') = 'ARRAY'
                  THEN json_array_length(body, '$.days') ELSE 0 END AS days
      FROM classified)
SELECT city, CAST(count(*) AS BIGINT) AS requests, CAST(count(*) FILTER (WHERE ok) AS BIGINT) AS accepted,
       CAST(coalesce(sum(days) FILTER (WHERE ok), 0) AS BIGINT) AS days,
       CAST(count(*) FILTER (WHERE ok AND days < {WINDOW_DAYS}) AS BIGINT) AS short_replies
FROM n GROUP BY city"""

_COND = "CASE WHEN json_type(e, '$.conditions') = 'VARCHAR' THEN json_extract_string(e, '$.conditions') END"

STAGED_REPLIES_SQL = f"""
staged_days AS (
  SELECT response_id, city, unnest(CAST(json_extract(body, '$.days') AS JSON[])) AS e,
         unnest(range(CAST(json_array_length(body, '$.days') AS BIGINT))) AS day_index
  FROM classified WHERE reason IS NULL AND json_type(body, '$.days') = 'ARRAY'),
staged AS (
  SELECT row_number() OVER (ORDER BY response_id, day_index) AS id, city, 'Brazil' AS country,
         CAST(json_extract_string(e, '$.datetime') AS DATE) AS date,
         CASE WHEN json_type(e, '$.temp') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(e, '$.temp') AS DOUBLE)
              WHEN json_type(e, '$.temp') = 'VARCHAR' THEN TRY_CAST(json_extract_string(e, '$.temp') AS DOUBLE) END AS temp,
         {_COND} AS conditions,
         CASE WHEN json_exists(e, '$.description') THEN json_extract_string(e, '$.description') ELSE {_COND} END
           AS description,
         TIMESTAMP '2026-01-01 00:00:00' AS insert_time
  FROM staged_days)"""

INGEST_WEATHER_RESPONSES_SQL = f"""WITH {CLASSIFIED_REPLIES_SQL},
{STAGED_REPLIES_SQL}
SELECT * FROM staged"""


def _over_staged(sql: str) -> str:
    """Run a stage-reading query over the stage built from the replies."""
    body = sql.strip()
    assert body.startswith("WITH ")
    return (f"WITH {CLASSIFIED_REPLIES_SQL},\n{STAGED_REPLIES_SQL},\n"
            f"observations AS (SELECT * FROM staged),\n{body[5:]}")


DAILY_ETL_RUN_SQL = _over_staged(WAREHOUSE_FULL_RELOAD_SQL)
DAILY_MERGE_RUN_SQL = _over_staged(WAREHOUSE_MERGE_BATCH_SQL)
