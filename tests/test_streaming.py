"""Streaming jobs give the batch answer for any batch split and arrival
order, and survive a stop and restart without losing or repeating rows."""

import datetime as dt
import math
import tempfile

import pyarrow.parquet as pq

from starloom.session import scratch_path
from starloom.sources.snapshots import TableStore
from starloom.sources.tables import RESPONSES_SCHEMA, STAGE_SCHEMA
from starloom.streaming import jobs
from tests.oracle import assert_same, duck_result


def land(spark, root, table, schema, pieces, descending):
    """Split a table into files named so they are read highest ids first (or last)."""
    df = spark.read.schema(schema).parquet(f"{root}/odd/{table}.parquet")
    key = "id" if table == "observations" else "response_id"
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rows = df.orderBy(key, ascending=not descending).collect()
    size = len(rows) // pieces + 1
    for i in range(pieces):
        part = spark.createDataFrame(rows[i * size:(i + 1) * size], schema)
        pq.write_table(part.toArrow(), f"{folder}/{table}-{i:03d}.parquet")
    return folder


def two_sessions(start, stream_of, state):
    """Run the first files, stop, then resume on the rest from the checkpoint."""
    q = start(stream_of(2), state)
    q.awaitTermination()
    q = start(stream_of(None), state)
    q.awaitTermination()


def test_fact_upsert_out_of_order_with_restart(spark, root):
    folder = land(spark, root, "observations", STAGE_SCHEMA, 4, descending=True)
    state = scratch_path(spark, "stream-fact-test")
    two_sessions(jobs.start_fact_upsert,
                 lambda n: jobs.stream_table(spark, folder, "observations", STAGE_SCHEMA, n), state)
    assert_same(jobs.fact_upsert_state(spark, state),
                duck_result(f"{root}/odd", jobs.STREAMING_FACT_UPSERT_SQL), rel=0.0)


def test_daily_means_and_city_growth_split_batches(spark, root):
    folder = land(spark, root, "observations", STAGE_SCHEMA, 5, descending=True)
    means, cities = scratch_path(spark, "stream-means-test"), scratch_path(spark, "stream-cities-test")
    two_sessions(jobs.start_daily_means, lambda n: jobs.stream_table(spark, folder, "observations", STAGE_SCHEMA, n), means)
    two_sessions(jobs.start_dimension_growth,
                 lambda n: jobs.stream_table(spark, folder, "observations", STAGE_SCHEMA, n), cities)
    assert_same(jobs.daily_means_state(spark, means), duck_result(f"{root}/odd", jobs.STREAMING_DAILY_MEANS_SQL), rel=0.0)
    assert_same(jobs.dimension_growth_state(spark, cities),
                duck_result(f"{root}/odd", jobs.STREAMING_DIMENSION_GROWTH_SQL), rel=0.0)


def test_a_revision_takes_back_any_reading(spark):
    # made up: the first file holds readings that the second corrects
    time, day = dt.datetime(2024, 5, 2), dt.date(2024, 5, 1)
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    readings = [[(1, "A", math.inf), (2, "B", 20.0), (3, "C", -math.inf), (4, "D", math.nan)], [(5, "A", 10.0), (6, "C", 30.0)]]
    state, seen = scratch_path(spark, "stream-endless-test"), []
    for i, rows in enumerate(readings):
        part = spark.createDataFrame([(k, city, "X", day, temp, "Rain", None, time) for k, city, temp in rows], STAGE_SCHEMA)
        pq.write_table(part.toArrow(), f"{folder}/observations-{i:03d}.parquet")
        jobs.start_daily_means(jobs.stream_table(spark, folder, "observations", STAGE_SCHEMA), state).awaitTermination()
        seen.append(jobs.daily_means_state(spark, state).first())
    assert math.isnan(seen[0]["avg_temp"]) and tuple(seen[1]) == (day, 4, 20.0)


def test_daily_sums_are_added_up_in_many_tasks(spark, root, monkeypatch):
    plans, store = [], TableStore.store

    def noted(self, table, df, *args, **kwargs):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        store(self, table, df, *args, **kwargs)

    monkeypatch.setattr(TableStore, "store", noted)
    assert jobs.streaming_daily_means(spark, f"{root}/odd").count() > 0
    assert plans and not any("Repartition 1, false" in plan for plan in plans)  # only the sums, once ready, go to one task


def test_reply_ingest_and_reject_counts_with_restart(spark, root):
    folder = land(spark, root, "weather_responses", RESPONSES_SCHEMA, 3, descending=False)
    staged, counts = scratch_path(spark, "stream-ingest-test"), scratch_path(spark, "stream-rejects-test")
    def src(n):
        return jobs.stream_table(spark, folder, "weather_responses", RESPONSES_SCHEMA, n)
    two_sessions(jobs.start_response_ingest, src, staged)
    two_sessions(jobs.start_reject_counts, src, counts)
    assert_same(jobs.response_ingest_state(spark, staged),
                duck_result(f"{root}/odd", jobs.STREAMING_RESPONSE_INGEST_SQL), rel=0.0)
    assert_same(jobs.reject_counts_state(spark, counts),
                duck_result(f"{root}/odd", jobs.STREAMING_REJECT_COUNTS_SQL), rel=0.0)
