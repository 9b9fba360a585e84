"""First runs, withdrawn runs, name cleaning and archived data, on small made-up rows."""

import datetime as dt
import json

from pyspark.sql import functions as F

from starloom.plans.archive import load_lines, reconcile
from starloom.plans.daily import profile, run_daily
from starloom.plans.loads import full_reload, seeded_warehouse
from starloom.plans.upkeep import apply_withdrawal, clean_names, missing_days, withdrawal_plan
from starloom.session import scratch_path
from starloom.sources.snapshots import TableStore
from starloom.sources.tables import (CITY_SCHEMA, FACT_SCHEMA, PLACES_SCHEMA, REPLY_STAGE_SCHEMA, RESPONSES_SCHEMA,
                                     STAGE_SCHEMA)
from starloom.sources.warehouse import Warehouse

LOAD = dt.datetime(2026, 1, 1)
DAY = dt.date(2025, 6, 1)


def reply(number, city, days, status=200):
    return number, city, DAY, DAY, status, json.dumps({"days": days}), LOAD


def staged(number, city, day, temp, conditions="Rain", run=10, country="Brazil"):
    return number, city, country, dt.date(2025, 6, day), temp, conditions, None, dt.datetime(2025, 6, run)


def test_first_run_fills_new_tables_and_a_second_keeps_ids(spark):
    replies = spark.createDataFrame([
        reply(1, "Aba", [{"datetime": "2025-06-01", "temp": 20.5, "conditions": "Rain"},
                         {"datetime": "2025-06-02", "temp": None, "conditions": "Rain"}]),
        reply(2, "Bela", [{"datetime": "2025-06-01", "temp": "0", "conditions": "Fog"}]),
        reply(3, "Cora", [], 500)], RESPONSES_SCHEMA)
    wh = Warehouse(spark, scratch_path(spark, "first-run"))
    run_daily(replies, wh, LOAD, "merge")
    found = {(r[0], r[1]): tuple(r[2:]) for r in profile(wh).collect()}
    assert len(found) == 29
    assert found["stage", "temp"] == (3, 2, 2) and found["stage", "city"] == (3, 3, 2)
    assert found["temperature", "temperature_id"] == (2, 2, 2)
    assert found["conditions", "condition_name"] == (2, 2, 2)
    assert found["date", "full_date"] == (36161, 36161, 36161) and found["date", "is_weekend"] == (36161, 36161, 2)
    tables = {t: sorted(map(tuple, wh.read(t).collect())) for t in ("country", "city", "temperature")}
    run_daily(replies, wh, LOAD, "merge")
    assert tables == {t: sorted(map(tuple, wh.read(t).collect())) for t in tables}


def test_profile_of_a_run_without_days(spark):
    wh = Warehouse(spark, scratch_path(spark, "no-days"))
    run_daily(spark.createDataFrame([reply(1, "Aba", [])], RESPONSES_SCHEMA), wh, LOAD, "merge")
    assert {r["table_name"] for r in profile(wh).filter("row_count > 0").collect()} == {"date"}


def test_withdrawal_restores_or_deletes_and_empties_a_month(spark):
    rows = [staged(1, "Aba", 1, 10.0), staged(2, "Aba", 1, 99.0, "Fog", run=15), staged(2, "Aba", 1, 99.0, "Fog", run=15),
            staged(3, "Aba", 2, 98.0, run=15), staged(4, "Bela", 1, 97.0, run=15), staged(5, "Bela", 1, 12.0, run=16),
            (6, "Aba", "Brazil", dt.date(2025, 5, 1), 96.0, "Rain", None, dt.datetime(2025, 6, 15))]
    stage = spark.createDataFrame(rows, STAGE_SCHEMA)
    wh = Warehouse(spark, scratch_path(spark, "withdrawal"))
    full_reload(stage, wh, LOAD)
    before = {(r["date_id"], r["city_id"]): r["temperature_id"] for r in wh.read("temperature").collect()}
    plan = withdrawal_plan(stage, F.to_date("insert_time") == F.lit(dt.date(2025, 6, 15)))
    assert {(r["city"], str(r["date"]), r["action"], r["old_temp"], r["new_id"]) for r in plan.collect()} == {
        ("Aba", "2025-06-01", "restore", 99.0, 1), ("Aba", "2025-06-02", "delete", 98.0, None),
        ("Aba", "2025-05-01", "delete", 96.0, None)}
    for _ in range(2):  # a repeated run changes nothing more
        apply_withdrawal(plan, wh, dt.datetime(2026, 1, 2))
        facts = wh.read("temperature").collect()
        assert sorted((r["temp"], r["insert_time"].day) for r in facts) == [(10.0, 2), (12.0, 1)]
        assert all(before[r["date_id"], r["city_id"]] == r["temperature_id"] for r in facts)


def test_cleaned_names_stay_clean(spark):
    stage = spark.createDataFrame([
        staged(1, "Aba", 1, 1.0), staged(2, "aba ", 2, 1.0), staged(3, "Aba", 3, 1.0, "rain"), staged(3, "Aba", 3, 1.0, "rain"),
        staged(4, None, 4, 1.0, None), staged(5, "Abá", 5, 1.0)], STAGE_SCHEMA)
    cleaned = clean_names(stage)
    got = sorted((r["id"], r["city"], r["conditions"], r["respelled"]) for r in cleaned.filter("city IS NOT NULL").collect())
    assert got == [(1, "Aba", "Rain", False), (2, "Aba", "Rain", True), (3, "Aba", "Rain", True), (3, "Aba", "Rain", True),
                   (5, "Abá", "Rain", False)]
    assert cleaned.count() == 6
    assert clean_names(cleaned.drop("respelled")).filter("respelled").isEmpty()


def test_missing_days_of_known_unknown_and_complete_cities(spark):
    places = spark.createDataFrame([(k, c, None, "XX", None, None, c != "Gone", LOAD)
                                    for k, c in enumerate(["Aba", "Aba", "Bela", "New", "Gone"])], PLACES_SCHEMA)
    cities = spark.createDataFrame([(1, "Aba", 1), (2, "Bela", 1), (3, "Gone", 1)], CITY_SCHEMA)
    facts = spark.createDataFrame([(k, d, c, 1, 1.0, LOAD) for k, (c, d) in enumerate(
        [(1, 2), (1, 4), (2, 1), (2, 2), (2, 3), (2, 4), (2, 5)])], FACT_SCHEMA)
    gaps = missing_days(places, cities, facts, dt.date(2000, 1, 1), dt.date(2000, 1, 5))
    assert sorted((r[0], r[1].day, r[2].day, r[3]) for r in gaps.collect()) == [
        ("Aba", 1, 1, 1), ("Aba", 3, 3, 1), ("Aba", 5, 5, 1), ("New", 1, 5, 5)]


def test_lines_that_do_not_fit_leave_the_stage(spark):
    good = {"city": "Aba", "date": "2025-06-01", "temp": "1.5", "country": None, "other": 1}
    lines = [json.dumps(good), None, json.dumps(good) + " x", "[]", json.dumps({**good, "date": None}),
             json.dumps({**good, "temp": "NaN"}), json.dumps({**good, "temp": "1\n"}), json.dumps({**good, "date": "2025-02-30"}),
             json.dumps({**good, "conditions": 3}), json.dumps({"city": "Bela", "date": "2025-06-01"})]
    wh = Warehouse(spark, scratch_path(spark, "lines"))
    read = load_lines(spark.createDataFrame(list(enumerate(lines)), "line_no long, line string"), wh, LOAD)
    assert [r["reason"] for r in read.orderBy("line_no").collect()] == [
        None, "invalid_json", "invalid_json", "invalid_json", "missing_required", "bad_value", "bad_value", "bad_value",
        "bad_value", None]
    assert sorted((r["id"], r["country"], r["temp"], r["insert_time"]) for r in wh.read("stage").collect()) == [
        (0, None, 1.5, LOAD), (9, "Brazil", None, LOAD)]
    assert wh.read("line_rejects").count() == 8
    load_lines(spark.createDataFrame([(1, "x")], "line_no long, line string"), wh, LOAD)
    assert wh.read("stage").count() == 2


def test_reconciliation_pairs_days_and_rows_once(spark):
    day = {"datetime": "2025-06-01", "temp": 1, "conditions": "Rain"}
    replies = spark.createDataFrame([reply(1, "Aba", [day, day]), reply(2, "Aba", []), reply(3, "Aba", [{"datetime": 5}]),
                                     reply(4, "Aba", [day])], RESPONSES_SCHEMA)
    rows = spark.createDataFrame([(k, r, "Aba", DAY, t, "Rain", LOAD) for k, (r, t) in enumerate(
        [(1, 1.0), (1, 1.0), (1, 1.0), (3, 1.0), (4, 2.0), (9, None)])], REPLY_STAGE_SCHEMA)
    assert sorted(map(tuple, reconcile(replies, rows).collect())) == [
        (1, True, 2, 3, 0, 1), (2, True, 0, 0, 0, 0), (3, False, 0, 1, 0, 1), (4, True, 1, 1, 1, 1), (9, False, 0, 1, 0, 1)]


def test_replaced_folders_go_and_others_stay(spark):
    root = scratch_path(spark, "tidy")
    first, second = TableStore(spark, root), TableStore(spark, root)
    first.store("t", spark.range(3))
    for n in (4, 5):
        second.store("t", spark.range(n))
    assert len(second.unused()) == 2 and second.unused(older_than=3600) == []
    gone = second.tidy()
    assert len(gone) == 1 and len(second.unused()) == 1  # the first store's folder is not its own
    assert second.load("t", "id BIGINT").count() == 5 and first.tidy() and second.unused() == []


def test_clustered_facts_are_skipped_by_city_and_day(spark, root):
    wh = seeded_warehouse(spark, f"{root}/sf0.01", with_fact=True)
    before = sorted(map(repr, wh.read("temperature").collect()))

    def files_with(column, value):
        """Files whose range of ``column`` includes the value, and all files."""
        spans = wh.read("temperature").groupBy(F.input_file_name()).agg(F.min(column).alias("low"), F.max(column).alias("high"))
        return spans.where(f"{value} BETWEEN low AND high").count(), spans.count()

    wh._write_fact(wh.read("temperature"), keep=False)
    assert files_with("city_id", 60)[0] == files_with("city_id", 60)[1]
    wh.cluster_fact(rows_per_file=50)
    assert sorted(map(repr, wh.read("temperature").collect())) == before
    for column, value in (("city_id", 60), ("date_id", 9000)):
        hit, files = files_with(column, value)
        assert hit < files / 2


def test_a_rerun_replaces_its_rejects(spark):
    wh = Warehouse(spark, scratch_path(spark, "rejects"))
    good, bad = reply(1, "Recife", [{"datetime": "2025-06-01", "temp": 20, "conditions": "Rain"}]), reply(2, "Natal", [], status=500)
    for rows, time in (([good, bad], LOAD), ([good, bad], LOAD + dt.timedelta(days=1)), ([good], LOAD)):
        run_daily(spark.createDataFrame(rows, RESPONSES_SCHEMA), wh, time)
    assert [(r["response_id"], r["reason"], r["batch"]) for r in wh.read("reply_rejects").collect()] == [(2, "http_status", "2026-01-02 00:00:00")]
