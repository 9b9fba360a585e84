"""Jobs that are stopped during a write leave the tables as they were, and a rerun completes them."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from starloom.functions.stats import exact_mean
from starloom.plans.archive import rebuild_from_history
from starloom.plans.daily import run_daily
from starloom.plans.loads import merge_batch, seeded_warehouse
from starloom.session import scratch_path
from starloom.sources.csv_export import export_csv, read_csv_text
from starloom.sources.replies import classify_replies, flatten_days
from starloom.sources.snapshots import TableStore
from starloom.sources.tables import RESPONSES_SCHEMA, STAGE_SCHEMA, read_source
from starloom.sources.warehouse import Warehouse
from starloom.streaming import jobs

LOAD = dt.datetime(2026, 1, 1)
TABLES = ("country", "city", "conditions", "temperature", "stage")


def content(wh):
    return {t: sorted(repr(tuple(r)) for r in wh.read(t).collect()) for t in TABLES}


def stop_at(monkeypatch, write):
    """From now on, the ``write``-th table write fails after its files are complete."""
    real, seen = TableStore.store, []

    def store(self, table, *args, **more):
        real(self, table, *args, **more)
        seen.append(table)
        if len(seen) == write:
            raise OSError("stopped for the test")
    monkeypatch.setattr(TableStore, "store", store)


@pytest.mark.parametrize("write", [1, 3])
def test_merge_stopped_during_a_write(spark, root, monkeypatch, write):
    stage = read_source(spark, f"{root}/sf0.001", "observations")
    wh = seeded_warehouse(spark, f"{root}/sf0.001", with_fact=True)
    before = content(wh)
    with monkeypatch.context() as patch:
        stop_at(patch, write)
        with pytest.raises(OSError):
            merge_batch(stage, wh, LOAD)
    assert content(Warehouse(spark, wh.root)) == before
    merge_batch(stage, wh, LOAD)
    undisturbed = seeded_warehouse(spark, f"{root}/sf0.001", with_fact=True)
    merge_batch(stage, undisturbed, LOAD)
    assert content(wh) == content(undisturbed)


def test_history_rebuild_stopped_during_a_write(spark, monkeypatch):
    day = dt.date(2024, 5, 1)
    older = [(7, "Natal", None, day, 20.0, "Rain", "Rain", LOAD), (9, "Natal", "Brazil", day, 21.0, "Rain", "Rain", LOAD)]
    newer = [(-3, "Natal", "Chile", day, None, "Clear", "Clear", LOAD), (-5, "Natal", "Chile", dt.date(2024, 5, 2), 25.0, "Clear", None, LOAD)]
    sources = {name: spark.createDataFrame(rows, STAGE_SCHEMA) for name, rows in (("older", older), ("none", []), ("newer", newer))}
    wh = Warehouse(spark, scratch_path(spark, "rebuild"))
    wh.create()
    before = content(wh)
    with monkeypatch.context() as patch:
        stop_at(patch, 4)
        with pytest.raises(OSError):
            rebuild_from_history(sources, wh, LOAD)
    assert content(Warehouse(spark, wh.root)) == before
    assert rebuild_from_history(sources, wh, LOAD) == {"older": (1, 3), "newer": (4, 6)}
    assert [r["temp"] for r in wh.read("temperature").orderBy("date_id").collect()] == [21.0, 25.0]
    assert [tuple(r) for r in wh.read("city").collect()] == [(1, "Natal", 1)]


def test_first_merge_creates_all_tables_and_a_failed_stage_write_keeps_the_old_one(spark, root, monkeypatch):
    replies = read_source(spark, f"{root}/sf0.001", "weather_responses")
    wh = Warehouse(spark, scratch_path(spark, "first-merge"))
    assert run_daily(replies, wh, LOAD, "merge")
    assert wh.read("date").count() == 36161 and wh.read("temperature").count() > 0
    before = content(wh)

    def fail(self, tables):
        raise OSError("stopped for the test")
    with monkeypatch.context() as patch:
        patch.setattr(TableStore, "_publish", fail)  # all files are written, but the table doesn't change yet
        with pytest.raises(OSError):
            run_daily(replies.limit(20), wh, dt.datetime(2026, 1, 2), "reload")
    assert content(wh) == before
    with pytest.raises(FileNotFoundError):
        Warehouse(spark, scratch_path(spark, "nothing")).read("stage")


def observations(spark, rows):
    # made-up observations: id, city, country, day of January 2024, temperature
    return spark.createDataFrame([(i, c, k, dt.date(2024, 1, d), t, "Clear", None, dt.datetime(2024, 2, 1))
                                  for i, c, k, d, t in rows], STAGE_SCHEMA)


@pytest.mark.parametrize("write", [1, 2, 3, 4])
def test_stream_batch_stopped_and_repeated(spark, monkeypatch, write):
    folder = scratch_path(spark, "landing")
    observations(spark, [(1, "Natal", None, 5, 10.0), (2, "Recife", "Brazil", 5, 20.0)]).write.parquet(f"{folder}/observations.parquet")
    runs = ((jobs.start_fact_upsert, jobs.fact_upsert_state, {("Natal", 10.0), ("Recife", 20.0), ("Natal", 12.0)}, ("city_name", "temp")),
            (jobs.start_daily_means, jobs.daily_means_state, {(dt.date(2024, 1, 5), 15.0), (dt.date(2024, 1, 6), 12.0)}, ("date", "avg_temp")))
    roots = [scratch_path(spark, "stopped") for _ in runs]

    def stream():
        return jobs.stream_table(spark, folder, "observations", STAGE_SCHEMA)
    for (start, *_), root in zip(runs, roots):
        start(stream(), root).awaitTermination()
    # Natal gets its country now, so its earlier day counts too
    observations(spark, [(3, "Natal", "Brazil", 6, 12.0)]).write.parquet(f"{folder}/observations-2.parquet")
    for (start, state, expected, columns), root in zip(runs, roots):
        with monkeypatch.context() as patch:
            stop_at(patch, write)
            try:
                start(stream(), root).awaitTermination()
            except Exception as stopped:
                assert "stopped for the test" in str(stopped)
        start(stream(), root).awaitTermination()
        assert {tuple(r) for r in state(spark, root).select(*columns).collect()} == expected


def test_replies_are_judged_strictly(spark):
    # made-up replies: text after the object, a repeated key, and temperatures that are no JSON numbers
    bodies = ['{"days":[]} junk', '{"days":[{"datetime":"2024-01-01","temp":1,"temp":2}]}', "[]", "",
              '{"days":[%s]}' % ",".join('{"datetime":"2024-01-01","temp":"%s"}' % t for t in
                                         ("NaN", "Infinity", "30f", "0x1p3", " 5", "-3.5e1"))]
    replies = spark.createDataFrame([(i, "Natal", LOAD.date(), LOAD.date(), 200, b, LOAD) for i, b in enumerate(bodies)], RESPONSES_SCHEMA)
    judged = classify_replies(replies)
    assert [r["reason"] for r in judged.orderBy("response_id").collect()] == ["invalid_json", None, "invalid_json", "invalid_json", None]
    days = flatten_days(judged.filter("reason IS NULL")).orderBy("response_id", "day_index").collect()
    assert [r["temp"] for r in days] == [2.0, None, None, None, None, None, -35.0]


def test_means_keep_small_values_and_infinities(spark):
    rows = [("tiny", 4e-7), ("tiny", 4e-7), ("digits", 0.1234567891), ("digits", 0.1234567893), ("endless", 1.0),
            ("endless", float("inf")), ("none", float("nan"))]
    got = {r["k"]: r["m"] for r in spark.createDataFrame(rows, "k string, v double").groupBy("k").agg(exact_mean("v").alias("m")).collect()}
    assert got == {"tiny": 4e-7, "digits": 0.1234567892, "endless": float("inf"), "none": None}


def test_csv_rows_that_equal_the_header_come_back(spark):
    path = scratch_path(spark, "csv")
    export_csv(spark.createDataFrame([("a", "x"), ("a", "b"), ("1", "2")], "a string, b string"), path)
    assert sorted(tuple(r) for r in read_csv_text(spark, path, ["a", "b"]).collect()) == [("1", "2"), ("a", "b"), ("a", "x")]
