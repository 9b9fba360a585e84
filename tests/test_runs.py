"""Daily-run guarantees: reruns write the same tables, an empty batch keeps
the old stage, a failing batch leaves it intact."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from starloom.plans.daily import run_daily, stage_replies
from starloom.plans.loads import full_reload
from starloom.session import scratch_path
from starloom.sources.tables import RESPONSES_SCHEMA, read_source
from starloom.sources.warehouse import Warehouse

LOAD = dt.datetime(2026, 1, 1)


def snapshot(wh):
    return {t: sorted(repr(tuple(r)) for r in wh.read(t).collect())
            for t in ("country", "city", "conditions", "temperature", "date")}


def test_full_reload_rerun_is_identical(spark, root):
    stage = read_source(spark, f"{root}/sf0.001", "observations")
    wh = Warehouse(spark, scratch_path(spark, "rerun"))
    full_reload(stage, wh, LOAD)
    first = snapshot(wh)
    full_reload(stage, wh, LOAD)
    assert snapshot(wh) == first


def test_empty_batch_keeps_stage_and_reload_still_runs(spark, root):
    replies = read_source(spark, f"{root}/sf0.001", "weather_responses")
    wh = Warehouse(spark, scratch_path(spark, "empty-batch"))
    assert run_daily(replies, wh, LOAD, "reload")
    staged = sorted(repr(tuple(r)) for r in wh.read("stage").collect())
    facts = wh.read("temperature").count()
    empty = spark.createDataFrame([], RESPONSES_SCHEMA)
    assert not run_daily(empty, wh, dt.datetime(2026, 1, 2), "reload")
    assert sorted(repr(tuple(r)) for r in wh.read("stage").collect()) == staged
    assert wh.read("temperature").count() == facts
    assert {r[0] for r in wh.read("temperature").select("insert_time").distinct().collect()} == {
        dt.datetime(2026, 1, 2)}


def test_failing_batch_leaves_stage_intact(spark, root):
    replies = read_source(spark, f"{root}/sf0.001", "weather_responses")
    wh = Warehouse(spark, scratch_path(spark, "failing-batch"))
    stage_replies(replies, wh, LOAD)
    staged = sorted(repr(tuple(r)) for r in wh.read("stage").collect())
    # a made-up batch whose evaluation fails part-way
    broken = replies.withColumn("body", F.when(F.col("response_id") % 7 == 3,
                                              F.raise_error(F.lit("disk gone"))).otherwise(F.col("body")))
    with pytest.raises(Exception):
        stage_replies(broken, wh, dt.datetime(2026, 1, 2))
    assert sorted(repr(tuple(r)) for r in wh.read("stage").collect()) == staged


def test_constraints_hold_and_keys_survive_across_merges(spark, root):
    from starloom.operators.checks import constraint_report
    from starloom.plans.loads import LOAD_CONSTRAINTS, merge_batch, seeded_warehouse

    stage = read_source(spark, f"{root}/sf0.001", "observations")
    wh = seeded_warehouse(spark, f"{root}/sf0.001", with_fact=True)
    tables = ("country", "city", "conditions", "temperature")
    merge_batch(stage.filter(F.col("id") % 2 == 0), wh, LOAD)
    first = {(r["date_id"], r["city_id"]): r["temperature_id"] for r in wh.read("temperature").collect()}
    dims_first = {t: {tuple(r) for r in wh.read(t).collect()} for t in tables[:3]}
    merge_batch(stage.filter(F.col("id") % 2 == 1), wh, dt.datetime(2026, 1, 2))
    after = {(r["date_id"], r["city_id"]): r["temperature_id"] for r in wh.read("temperature").collect()}
    assert all(after[k] == v for k, v in first.items())
    assert all(dims_first[t] <= {tuple(r) for r in wh.read(t).collect()} for t in tables[:3])
    report = constraint_report({t: wh.read(t) for t in tables}, LOAD_CONSTRAINTS).collect()
    assert {r["violations"] for r in report} == {0}
