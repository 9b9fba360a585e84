"""Streaming jobs over replies and staged observations.

Each job has a ``start_*`` function that starts the streaming query on a
given source stream and state folder, a ``*_state`` reader of its result,
and a (spark, folder) job that streams a data folder's table to completion
(``availableNow``) and returns the result.
"""

from __future__ import annotations

import datetime as _dt
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starloom.functions.dates import date_id_of, full_date_of, month_key
from starloom.functions.stats import MEAN_SCALE, finite_or_null, mean_parts, saved_mean, sum_parts
from starloom.operators.dimensions import new_conditions, new_countries
from starloom.operators.facts import upsert_fact
from starloom.operators.keys import max_key, number_rows
from starloom.operators.partitioning import ensure_parallel
from starloom.operators.joins import bounded_broadcast
from starloom.operators.stage import usable
from starloom.session import checkpointed, scratch_path
from starloom.sources.replies import classify_replies, flatten_days
from starloom.sources.snapshots import TableStore
from starloom.sources.tables import RESPONSES_SCHEMA, STAGE_SCHEMA
from starloom.sources.warehouse import Warehouse
from starloom.streaming.state import fold_into, latest_reduce, name_bucket, read_batches, read_state

# Files that one micro-batch reads at most.
FILES_PER_BATCH = 100
INGESTED_SCHEMA = ("response_id BIGINT, day_index INT, city STRING, country STRING, date DATE, temp DOUBLE, "
                   "conditions STRING, description STRING, batch BIGINT")
REJECTED_SCHEMA = "response_id BIGINT, city STRING, status INT, reason STRING, batch BIGINT"
LATEST_SCHEMA = "city STRING, date DATE, temp DOUBLE, conditions STRING, id BIGINT"
CITY_STATE_SCHEMA = ("city STRING, first_seen TIMESTAMP_NTZ, country_row BIGINT, country STRING, "
                     "countries ARRAY<STRING>")
DAILY_SUMS_SCHEMA = (f"date_id INT, cities BIGINT, small DECIMAL(38,{MEAN_SCALE}), large DOUBLE, valued BIGINT, "
                     "endless_high BIGINT, endless_low BIGINT")


def stream_table(spark: SparkSession, folder: str, table: str, schema: str,
                 files_per_batch: int | None = None) -> DataFrame:
    """A table's Parquet files in ``folder`` read as a stream with a declared schema.

    ``table.parquet`` and ``table-*.parquet`` are picked up, each a file or a
    folder of part files, so new files landing beside the first are read as
    later batches.
    """
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch or FILES_PER_BATCH)
            .parquet(f"{folder}/{table}*.parquet"))


def _start(stream: DataFrame, root: str, handler, available_now: bool = True) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", f"{root}/_checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def _run(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


# Reply ingest ------------------------------------------------------------------

def start_response_ingest(replies: DataFrame, root: str, available_now: bool = True) -> StreamingQuery:
    """Stage replies as they land; rejected replies go to a quarantine table.

    Each micro-batch writes its own partition (``batch`` = batch id) with
    overwrite, so a batch replayed after a failure replaces its earlier
    attempt instead of adding rows twice.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        classified = classify_replies(batch).drop("body").persist()
        days = flatten_days(classified.filter(F.col("reason").isNull()))
        (days.withColumn("batch", F.lit(batch_id)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(f"{root}/stage"))
        (classified.filter(F.col("reason").isNotNull())
         .select("response_id", "city", "status", "reason", F.lit(batch_id).alias("batch"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch")
         .parquet(f"{root}/rejects"))
        classified.unpersist()
    return _start(replies, root, handle, available_now)


def response_ingest_state(spark: SparkSession, root: str) -> DataFrame:
    return read_batches(spark, f"{root}/stage", INGESTED_SCHEMA).drop("batch")


def streaming_response_ingest(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Stage every reply of a folder's reply table through the streaming ingest."""
    root = root or scratch_path(spark, "stream-ingest")
    _run(start_response_ingest(stream_table(spark, folder, "weather_responses", RESPONSES_SCHEMA), root))
    return response_ingest_state(spark, root)


# Reject counts -------------------------------------------------------------------

def start_reject_counts(replies: DataFrame, root: str, available_now: bool = True) -> StreamingQuery:
    """Running counts of rejected replies per (reason, status), kept in the state store.

    The result is a few rows (reasons x statuses), rewritten whole each batch.
    """
    counts = (classify_replies(replies).filter(F.col("reason").isNotNull())
              .groupBy("reason", "status").agg(F.count(F.lit(1)).alias("replies")))

    def handle(batch: DataFrame, batch_id: int) -> None:
        TableStore(batch.sparkSession, root).store("counts", batch)

    return (counts.writeStream.outputMode("complete").foreachBatch(handle)
            .option("checkpointLocation", f"{root}/_checkpoint")
            .trigger(**({"availableNow": True} if available_now else {"processingTime": "30 seconds"}))
            .start())


def reject_counts_state(spark: SparkSession, root: str) -> DataFrame:
    return read_state(TableStore(spark, root), "counts", "reason STRING, status INT, replies BIGINT")


def streaming_reject_counts(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Counts of rejected replies by reason and status after streaming a folder's replies."""
    root = root or scratch_path(spark, "stream-rejects")
    _run(start_reject_counts(stream_table(spark, folder, "weather_responses", RESPONSES_SCHEMA), root))
    return reject_counts_state(spark, root)


# Observation state of the fact upsert and the dimension growth --------------------

def _fold_latest(store: TableStore, batch: DataFrame) -> list:
    """Highest-id eligible row per (city, date), bucketed by month."""
    rows = batch.filter(usable()).select("city", "date", "temp", "conditions", "id",
                                   month_key("date").alias("bucket"))
    return fold_into(store, "latest", LATEST_SCHEMA, rows, "bucket",
                     latest_reduce(["city", "date"], ["temp", "conditions"]))


def _city_reduce(df: DataFrame) -> DataFrame:
    pick = F.min_by(F.struct("country_row", "country"), F.col("country_row"))
    return (df.groupBy("city", "bucket")
            .agg(F.min("first_seen").alias("first_seen"), pick.alias("_c"),
                 F.array_sort(F.array_distinct(F.flatten(F.collect_list("countries")))).alias("countries"))
            .select("city", "first_seen", F.col("_c.country_row").alias("country_row"),
                    F.col("_c.country").alias("country"), "countries", "bucket"))


def _fold_cities(store: TableStore, batch: DataFrame) -> None:
    """Per city: first load time, country of its lowest-id row with a country, all countries.

    The batch is first reduced to one row per city, with its countries as a
    set, so a city with many rows costs each task one small buffer.
    """
    located = F.when(F.col("country").isNotNull(), F.col("id"))
    rows = (batch.filter(F.col("city").isNotNull()).groupBy("city")
            .agg(F.min("insert_time").alias("first_seen"), F.min(located).alias("country_row"),
                 F.min_by("country", located).alias("country"), F.collect_set("country").alias("countries"))
            .withColumn("bucket", name_bucket("city")))
    fold_into(store, "cities", CITY_STATE_SCHEMA, rows, "bucket", _city_reduce)


def _known_cities(store: TableStore) -> DataFrame:
    return read_state(store, "cities", CITY_STATE_SCHEMA, "bucket").filter(F.col("country").isNotNull())


def _months_of(latest: DataFrame, cities: DataFrame) -> set:
    """Months in which cities that were just given a country have rows; none is read if there are no such cities."""
    if cities.isEmpty():
        return set()
    return {r[0] for r in latest.join(bounded_broadcast(cities), "city", "left_semi").select("bucket").distinct().collect()}


# Dimension growth -----------------------------------------------------------------

def start_dimension_growth(observations: DataFrame, root: str, available_now: bool = True) -> StreamingQuery:
    def handle(batch: DataFrame, batch_id: int) -> None:
        _fold_cities(TableStore(batch.sparkSession, root), ensure_parallel(batch, key="id"))
    return _start(observations, root, handle, available_now)


def dimension_growth_state(spark: SparkSession, root: str) -> DataFrame:
    return _known_cities(TableStore(spark, root)).select("city", "first_seen", "country",
                                             F.size("countries").cast("bigint").alias("countries"))


def streaming_dimension_growth(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """When each city first appeared and which country it is given, after streaming the stage."""
    root = root or scratch_path(spark, "stream-cities")
    _run(start_dimension_growth(stream_table(spark, folder, "observations", STAGE_SCHEMA), root))
    return dimension_growth_state(spark, root)


# Daily means ------------------------------------------------------------------------

#: What the state store keeps of a city: its best row of each day.
_DAYS = np.dtype([("day", "i4"), ("id", "i8"), ("temp", "f8")])

#: Counts kept beside a day's sums, and the value that each counts.
_ENDLESS = {"endless_high": math.inf, "endless_low": -math.inf}


def _revise(key: tuple, batches: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
    """Fold a city's new rows into its state; gives the values to add to the series (sign 1) and to take back (-1).

    A city counts once some row has named its country.  Then all days known by then are added.
    """
    listed, packed = state.get if state.exists else (False, b"")
    days = {int(r["day"]): (int(r["id"]), float(r["temp"])) for r in np.frombuffer(packed, _DAYS)}
    was_listed, changes = listed, []
    for rows in batches:
        listed = listed or bool(rows["located"].any())
        latest = rows[rows["eligible"]].sort_values("id").drop_duplicates("day", keep="last")
        for day, row_id, temp in zip(latest["day"].tolist(), latest["id"].tolist(), latest["temp"].tolist()):
            old = days.get(day)
            if old is None or row_id > old[0]:
                if was_listed:
                    changes += [(day, temp, 1)] if old is None else [(day, old[1], -1), (day, temp, 1)]
                days[day] = row_id, temp
    if listed and not was_listed:
        changes = [(day, temp, 1) for day, (_, temp) in days.items()]
    state.update((listed, np.array([(day, *row) for day, row in days.items()], _DAYS).tobytes()))
    yield pd.DataFrame(changes, columns=["date_id", "temp", "sign"]).astype({"date_id": "int32", "temp": "float64", "sign": "int32"})


def start_daily_means(observations: DataFrame, root: str, available_now: bool = True) -> StreamingQuery:
    """Daily mean series kept current by differences.

    Spark's state store keeps, per city, the best row of each day, at most one for
    each day of the calendar.  A revision takes the old value back from the
    day's sums and adds the new one, so a batch costs what it holds, whatever
    came before.  The sums change once per batch, also if a stopped batch is repeated.
    """
    eligible = F.coalesce(usable(), F.lit(False)).alias("eligible")
    rows = observations.select("city", date_id_of("date").cast("int").alias("day"), "id", "temp", eligible,
                               F.col("country").isNotNull().alias("located"))
    changes = (rows.filter(F.col("city").isNotNull() & (F.col("eligible") | F.col("located"))).groupBy("city")
               .applyInPandasWithState(_revise, "date_id int, temp double, sign int", "listed boolean, days binary", "append", "NoTimeout"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        store = TableStore(batch.sparkSession, root)
        last = store.noted("last batch")
        if last is not None and last >= batch_id:
            return
        signed = mean_parts(F.when(F.abs("temp") < math.inf, F.col("temp") * F.col("sign")))
        signed["valued"] = F.coalesce(F.sum(F.when(finite_or_null("temp").isNotNull(), F.col("sign"))), F.lit(0))
        # counted, because a sum never gets rid of an infinite value
        signed |= {name: F.sum(F.when(F.col("temp") == value, F.col("sign")).otherwise(0)) for name, value in _ENDLESS.items()}
        new = batch.groupBy("date_id").agg(F.sum("sign").alias("cities"), *[part.alias(name) for name, part in signed.items()])
        sums = read_state(store, "daily_sums", DAILY_SUMS_SCHEMA).unionByName(new)
        sums = sums.groupBy("date_id").agg(F.sum("cities").alias("cities"), *sum_parts(),
                                          *[F.sum(name).alias(name) for name in _ENDLESS]).filter("cities <> 0")
        with store.changes():
            store.store("daily_sums", sums.repartition(1))  # one row per day of the calendar at most
            store.note("last batch", batch_id)

    return _start(changes, root, handle, available_now)


def daily_means_state(spark: SparkSession, root: str) -> DataFrame:
    sums = read_state(TableStore(spark, root), "daily_sums", DAILY_SUMS_SCHEMA)
    endless = sum(F.when(F.col(name) > 0, value).otherwise(0.0) for name, value in _ENDLESS.items())  # NaN if both occur
    return sums.select(full_date_of("date_id").alias("date"), "cities", (saved_mean() + endless).alias("avg_temp"))


def streaming_daily_means(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Daily mean temperature series after streaming the stage, latest revisions only."""
    root = root or scratch_path(spark, "stream-means")
    _run(start_daily_means(stream_table(spark, folder, "observations", STAGE_SCHEMA), root))
    return daily_means_state(spark, root)


# Fact upsert --------------------------------------------------------------------------

def start_fact_upsert(observations: DataFrame, root: str, available_now: bool = True) -> StreamingQuery:
    """Upsert the temperature fact continuously.

    Per batch: fold the batch into the latest-row state and the city state;
    append new countries, cities (once they have a country) and conditions
    to the warehouse dimensions; then upsert, month by month, the facts of
    every (date, city) whose inputs changed, from the latest-row state, so
    a revision that arrived early still wins over older ones arriving later.
    State and warehouse change together at the end of the batch, so a batch
    that is stopped half-way is repeated from where it began.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        wh = Warehouse(batch.sparkSession, root)
        batch = ensure_parallel(batch, key="id").persist()
        with wh.changes():
            wh.create()
            _upsert_facts(wh, batch)
        batch.unpersist()
    return _start(observations, root, handle, available_now)


def _upsert_facts(wh: Warehouse, batch: DataFrame) -> None:
    load_time = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None, microsecond=0)
    months = set(_fold_latest(wh, batch))
    _fold_cities(wh, batch)
    wh.append("country", new_countries(batch, wh.read("country")))
    city_dim = wh.read("city")
    fresh = _known_cities(wh).join(city_dim.select(F.col("city_name").alias("city")), "city", "left_anti")
    added = checkpointed(
        number_rows(fresh.select(F.col("city").alias("city_name"), F.col("country").alias("country_name")),
                    ["city_name"], "city_id", max_key(city_dim, "city_id"))
        .join(bounded_broadcast(wh.read("country")), "country_name").select("city_id", "city_name", "country_id"))
    wh.append("city", added)
    fresh_conditions = checkpointed(new_conditions(batch, wh.read("conditions")))
    wh.append("conditions", fresh_conditions)
    latest = read_state(wh, "latest", LATEST_SCHEMA, "bucket")
    months |= _months_of(latest, added.select(F.col("city_name").alias("city")))
    if months:
        cities = bounded_broadcast(wh.read("city").select(F.col("city_name").alias("city"), "city_id"))
        conds = bounded_broadcast(wh.read("conditions").select(F.col("condition_name").alias("conditions"), "condition_id"))
        best = (latest.filter(F.col("bucket").isin(sorted(months))).join(cities, "city").join(conds, "conditions")
                .select(date_id_of("date").alias("date_id"), "city_id", "condition_id", "temp"))
        fact = wh.read("temperature", with_partition=True)
        touched = fact.filter(F.col("month").isin(sorted(months))).drop("month")
        wh.overwrite_fact_months(checkpointed(upsert_fact(
            touched, best, F.lit(str(load_time)).cast("timestamp_ntz"), wh.largest_fact_key())))


def fact_upsert_state(spark: SparkSession, root: str) -> DataFrame:
    wh = Warehouse(spark, root)
    if not wh.exists("temperature"):
        return spark.createDataFrame([], "full_date DATE, city_name STRING, condition_name STRING, temp DOUBLE")
    return (wh.read("temperature")
            .join(wh.read("city").select("city_id", "city_name"), "city_id")
            .join(wh.read("conditions").select("condition_id", "condition_name"), "condition_id")
            .select(full_date_of("date_id").alias("full_date"), "city_name", "condition_name", "temp"))


def streaming_fact_upsert(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """The temperature fact after streaming the stage into an empty warehouse."""
    root = root or scratch_path(spark, "stream-fact")
    _run(start_fact_upsert(stream_table(spark, folder, "observations", STAGE_SCHEMA), root))
    return fact_upsert_state(spark, root)


# Reference SQL of the final results ---------------------------------------------------

def _reply_sql():
    from starloom.plans.daily import CLASSIFIED_REPLIES_SQL, STAGED_REPLIES_SQL
    return CLASSIFIED_REPLIES_SQL, STAGED_REPLIES_SQL


_CLASSIFIED, _STAGED = _reply_sql()

STREAMING_RESPONSE_INGEST_SQL = f"""WITH {_CLASSIFIED},
{_STAGED}
SELECT response_id, CAST(day_index AS INTEGER) AS day_index, city, 'Brazil' AS country,
       CAST(json_extract_string(e, '$.datetime') AS DATE) AS date, temp, conditions, description
FROM (SELECT d.*, s.temp, s.conditions, s.description
      FROM (SELECT *, row_number() OVER (ORDER BY response_id, day_index) AS id FROM staged_days) d
      JOIN staged s ON s.id = d.id)"""

STREAMING_REJECT_COUNTS_SQL = f"""WITH {_CLASSIFIED}
SELECT reason, status, CAST(count(*) AS BIGINT) AS replies FROM classified WHERE reason IS NOT NULL
GROUP BY reason, status"""

_ELIGIBLE_LATEST_SQL = """
cc AS (SELECT DISTINCT city FROM observations WHERE city IS NOT NULL AND country IS NOT NULL),
latest AS (SELECT * FROM observations o
           WHERE city IS NOT NULL AND date IS NOT NULL AND temp IS NOT NULL AND conditions IS NOT NULL
             AND date BETWEEN DATE '2000-01-01' AND DATE '2099-01-01'
             AND EXISTS (SELECT 1 FROM cc WHERE cc.city = o.city)
           QUALIFY row_number() OVER (PARTITION BY city, date ORDER BY id DESC) = 1)"""


def _mean(col: str) -> str:
    from starloom.functions.stats import mean_sql
    return mean_sql(col)


STREAMING_DAILY_MEANS_SQL = f"""WITH {_ELIGIBLE_LATEST_SQL}
SELECT date, CAST(count(*) AS BIGINT) AS cities, {_mean('temp')} AS avg_temp FROM latest GROUP BY date"""

STREAMING_FACT_UPSERT_SQL = f"""WITH {_ELIGIBLE_LATEST_SQL}
SELECT date AS full_date, city AS city_name, conditions AS condition_name, temp FROM latest"""

STREAMING_DIMENSION_GROWTH_SQL = """
SELECT city, min(insert_time) AS first_seen,
       arg_min(country, id) FILTER (WHERE country IS NOT NULL) AS country,
       CAST(count(DISTINCT country) AS BIGINT) AS countries
FROM observations WHERE city IS NOT NULL GROUP BY city
HAVING count(country) > 0"""
