"""Hand-built inputs with hand-derived expectations: replies, a first load,
a merged second batch, constraint violations, the calendar and text output."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from starloom.functions.text import format_metric
from starloom.operators import report as rep
from starloom.operators.checks import IntegrityError, constraint_report
from starloom.operators.dimensions import dim_date
from starloom.plans.dashboard import kpi_summary, select_facets
from starloom.plans.loads import LOAD_CONSTRAINTS, full_reload, merge_batch
from starloom.session import scratch_path
from starloom.sources.replies import flatten_days, split_responses
from starloom.sources.tables import STAGE_SCHEMA
from starloom.sources.warehouse import Warehouse

LOAD = dt.datetime(2024, 1, 9, 6, 0, 0)
NAN = float("nan")

# Replies of a made-up API run: one good, two empty, three rejected.
GOOD_BODY = ('{"days": [{"datetime": "2024-01-06", "temp": 30.0, "conditions": "Clear", '
             '"description": "Clear all day."}, {"datetime": "2024-01-07", "temp": 29.9, "conditions": "Rain"}, '
             '{"datetime": "2024-01-08", "temp": null, "conditions": "Rain", "description": null}]}')
REPLIES = [
    (1, "Recife", 200, GOOD_BODY), (2, "Natal", 200, '{"days":[]}'), (3, "Palmas", 200, "{}"),
    (4, "Belem", 429, "quota exceeded"), (5, "Manaus", 200, '{"days":[{"temp":27.0}]}'),
    (6, "Macapa", 200, "not json"), (7, "Cuiaba", 200, '{"days":[{"datetime":"2024-02-30"}]}'),
    (8, "Aracaju", 200, "[1, 2]"),
]


def test_replies_split_and_flatten(spark):
    df = spark.createDataFrame(REPLIES, "response_id BIGINT, city STRING, status INT, body STRING")
    ok, rejects = split_responses(df)
    reasons = {r["city"]: r["reason"] for r in rejects.collect()}
    assert reasons == {"Belem": "http_status", "Manaus": "missing_date", "Macapa": "invalid_json",
                       "Cuiaba": "missing_date", "Aracaju": "invalid_json"}
    assert sorted(r["city"] for r in ok.collect()) == ["Natal", "Palmas", "Recife"]
    days = flatten_days(ok).orderBy("day_index").collect()
    assert [(d["date"].isoformat(), d["temp"], d["conditions"], d["description"]) for d in days] == [
        ("2024-01-06", 30.0, "Clear", "Clear all day."), ("2024-01-07", 29.9, "Rain", "Rain"),
        ("2024-01-08", None, "Rain", None)]
    assert {d["country"] for d in days} == {"Brazil"}


# A first stage batch exercising bucket edges, dropped rows and a namesake.
F3 = [
    (1, "Recife", "Brazil", dt.date(2024, 1, 6), 30.0, "Clear", "Clear all day."),
    (2, "Recife", "Brazil", dt.date(2024, 1, 7), 20.0, "Rain", "Showers."),
    (3, "Curitiba", "Brazil", dt.date(2024, 1, 6), 9.9, "Rain", "Storms."),
    (4, "Curitiba", "Brazil", dt.date(2024, 1, 7), 10.0, "Clear", "Clear all day."),
    (5, "Curitiba", "Brazil", dt.date(2024, 1, 8), None, "Fog", None),
    (6, "Natal", "Brazil", dt.date(2024, 1, 6), 28.0, None, None),
    (7, "Natal", "Brazil", dt.date(2099, 1, 2), 27.0, "Clear", "Clear all day."),
    (8, "Palmas", None, dt.date(2024, 1, 6), 33.0, "Clear", "Clear all day."),
    (9, "Natal", "Brazil", dt.date(2024, 1, 7), NAN, "Rain", "Showers."),
    (10, "Recife", "Portugal", dt.date(2024, 1, 8), 19.9, "Clear", "Clear all day."),
]


def stage_of(spark, rows, load=LOAD):
    return (spark.createDataFrame([r + (load,) for r in rows], STAGE_SCHEMA))


@pytest.fixture()
def first_load(spark):
    wh = Warehouse(spark, scratch_path(spark, "f3"))
    full_reload(stage_of(spark, F3), wh, LOAD)
    return wh


def report_of(wh):
    return rep.report_frame(wh.read("temperature"), wh.read("city"), wh.read("country"), wh.read("conditions"))


def test_first_load_dimensions(first_load):
    wh = first_load
    assert sorted(map(tuple, wh.read("country").collect())) == [(1, "Brazil"), (2, "Portugal")]
    assert sorted(map(tuple, wh.read("city").collect())) == [(1, "Curitiba", 1), (2, "Natal", 1), (3, "Recife", 1)]
    assert sorted(map(tuple, wh.read("conditions").collect())) == [
        (1, "Clear", "Clear all day."), (2, "Fog", None), (3, "Rain", "Showers.")]
    assert wh.read("date").count() == 36161


def test_first_load_facts_and_reports(first_load):
    frame = report_of(first_load)
    assert frame.count() == 6
    means = {r["city_name"]: r["avg_temp"] for r in rep.avg_by_city(frame).collect()}
    assert means["Recife"] == pytest.approx(23.3) and means["Curitiba"] == pytest.approx(9.95)
    assert means["Natal"] is None
    by_date = {r["full_date"].isoformat(): r["avg_temp"] for r in rep.avg_by_date(frame).collect()}
    assert by_date == pytest.approx({"2024-01-06": 19.95, "2024-01-07": 15.0, "2024-01-08": 19.9})
    buckets = {r["temp_range"]: r["count"] for r in frame.groupBy("temp_range").count().collect()}
    assert buckets == {"<10°C": 1, "10–20°C": 2, "20–30°C": 1, "≥30°C": 1, "Unknown": 1}
    k = kpi_summary(frame).first()
    assert (k["city_count"], k["record_count"], k["avg_text"]) == (3, 6, "17.96")
    natal = kpi_summary(select_facets(frame, cities=["Natal"])).first()
    assert (natal["city_count"], natal["record_count"], natal["avg_text"]) == (1, 1, "nan")
    none = kpi_summary(select_facets(frame, conditions=[])).first()
    assert (none["city_count"], none["record_count"], none["avg_text"]) == (0, 0, "–")


def test_merge_second_batch(spark, first_load):
    wh = first_load
    before = {(r["date_id"], r["city_id"]): r for r in wh.read("temperature").collect()}
    later = dt.datetime(2024, 1, 10, 6, 0, 0)
    batch = [(11, "Recife", "Brazil", dt.date(2024, 1, 6), 31.5, "Rain", "Other text."),
             (12, "Belem", "Brazil", dt.date(2024, 1, 6), 26.0, "Haze", "Hazy."),
             (13, "Curitiba", "Brazil", dt.date(2024, 1, 6), None, "Clear", None)]
    merge_batch(stage_of(spark, batch, later), wh, later)
    after = {(r["date_id"], r["city_id"]): r for r in wh.read("temperature").collect()}
    assert len(after) == 7
    recife = after[(8772, 3)]
    assert recife["temperature_id"] == before[(8772, 3)]["temperature_id"]
    assert (recife["temp"], recife["condition_id"], recife["insert_time"]) == (31.5, 3, later)
    belem = after[(8772, 4)]
    assert (belem["temperature_id"], belem["condition_id"], belem["temp"]) == (7, 4, 26.0)
    assert after[(8772, 1)] == before[(8772, 1)]
    conds = {r["condition_name"]: r["description"] for r in wh.read("conditions").collect()}
    assert conds["Rain"] == "Showers." and conds["Haze"] == "Hazy."
    # rerunning the same batch changes nothing
    merge_batch(stage_of(spark, batch, later), wh, later)
    again = {(r["date_id"], r["city_id"]): repr(r) for r in wh.read("temperature").collect()}
    assert again == {k: repr(v) for k, v in after.items()}


def test_full_reload_replaces_everything(spark, first_load):
    later = dt.datetime(2024, 1, 10, 6, 0, 0)
    batch = [(11, "Recife", "Brazil", dt.date(2024, 1, 6), 31.5, "Rain", "Other text."),
             (12, "Belem", "Brazil", dt.date(2024, 1, 6), 26.0, "Haze", "Hazy.")]
    full_reload(stage_of(spark, batch, later), first_load, later)
    assert first_load.read("temperature").count() == 2
    assert sorted(r["city_name"] for r in first_load.read("city").collect()) == ["Belem", "Recife"]


def test_constraint_violations(spark, first_load):
    wh = first_load
    tables = {n: wh.read(n) for n in ("country", "city", "conditions", "temperature")}
    clean = {r["check_name"] + ":" + r["column_list"] + "@" + r["table_name"]: r["violations"]
             for r in constraint_report(tables, LOAD_CONSTRAINTS).collect()}
    assert set(clean.values()) == {0}
    bad_city = tables["city"].unionByName(spark.createDataFrame([(9, "Recife", 1)], tables["city"].schema))
    bad_fact = tables["temperature"].unionByName(spark.createDataFrame(
        [(98, 8772, 99, 1, 20.0, LOAD), (99, 8800, None, 1, 20.0, LOAD), (100, 8800, None, 1, 21.0, LOAD)],
        tables["temperature"].schema))
    report = {(r["table_name"], r["check_name"], r["column_list"]): r["violations"]
              for r in constraint_report({**tables, "city": bad_city, "temperature": bad_fact},
                                         LOAD_CONSTRAINTS).collect()}
    assert report[("city", "unique", "city_name")] == 2
    assert report[("temperature", "foreign_key", "city_id")] == 1
    assert report[("temperature", "unique", "date_id,city_id")] == 0


def test_reload_refuses_duplicate_dimension_names(spark):
    from starloom.plans.loads import check_load
    bad = {"city": spark.createDataFrame([(1, "Recife", 1), (2, "Recife", 1)], "city_id BIGINT, city_name STRING, country_id BIGINT")}
    with pytest.raises(IntegrityError):
        check_load(bad)


def test_calendar(spark):
    cal = dim_date(spark)
    assert cal.count() == 36161
    assert cal.filter("is_weekend").count() == 10332
    assert cal.filter("month = 2 AND day = 29").count() == 25
    rows = {r["full_date"].isoformat(): (r["date_id"], r["weekday"], r["is_weekend"])
            for r in cal.filter(F.col("date_id").isin(1, 2, 60, 8772, 8774, 36161)).collect()}
    assert rows == {"2000-01-01": (1, 6, True), "2000-01-02": (2, 0, True), "2000-02-29": (60, 2, False),
                    "2024-01-06": (8772, 6, True), "2024-01-08": (8774, 1, False), "2099-01-01": (36161, 4, False)}


def test_metric_text(spark):
    df = spark.createDataFrame([(0.125, 1), (2.675, 1), (1234.5, 1), (0.375, 1), (None, 2), (None, 0), (-0.001, 1)],
                               "m DOUBLE, n BIGINT")
    got = [r[0] for r in df.select(format_metric("m", "n")).collect()]
    assert got == ["0.12", "2.67", "1234.50", "0.38", "nan", "–", "-0.00"]
    assert got[:4] == [f"{x:.2f}" for x in (0.125, 2.675, 1234.5, 0.375)]


def test_duplicate_grain_rule(spark, first_load):
    from starloom.operators.facts import DuplicateGrainError
    later = dt.datetime(2024, 1, 10, 6, 0, 0)
    batch = [(12, "Belem", "Brazil", dt.date(2024, 1, 6), 26.0, "Haze", "Hazy."),
             (14, "Belem", "Brazil", dt.date(2024, 1, 6), 26.5, "Haze", "Hazy.")]
    before = first_load.read("temperature").count()
    with pytest.raises(DuplicateGrainError):
        merge_batch(stage_of(spark, batch, later), first_load, later, on_duplicate="error")
    assert first_load.read("temperature").count() == before
    merge_batch(stage_of(spark, batch, later), first_load, later, on_duplicate="last")
    assert first_load.read("temperature").filter("city_id = 4").first()["temp"] == 26.5


def test_catalog_registration(spark, first_load):
    from starloom.sources.catalog import register_warehouse
    names = register_warehouse(spark, first_load)
    assert {"dim.city", "dim.country", "dim.conditions", "dim.date", "fact.temperature"} <= set(names)
    got = spark.sql("SELECT c.city_name, count(*) AS n FROM fact.temperature f JOIN dim.city c USING (city_id) "
                    "GROUP BY c.city_name").collect()
    assert {r["city_name"]: r["n"] for r in got} == {"Recife": 3, "Curitiba": 2, "Natal": 1}


def test_conform_casts_and_fills(spark):
    from starloom.operators.cleaning import conform
    raw = spark.createDataFrame([("Recife", "2024-01-06", "30.5"), ("Natal", "not a date", None)],
                                "city STRING, date STRING, temp STRING")
    out = conform(raw, STAGE_SCHEMA, {"country": "Brazil", "insert_time": F.lit("2024-01-09 06:00:00")}).collect()
    assert out[0]["date"] == dt.date(2024, 1, 6) and out[0]["temp"] == 30.5 and out[0]["country"] == "Brazil"
    assert out[1]["date"] is None and out[1]["temp"] is None and out[1]["id"] is None
    assert out[1]["insert_time"] == dt.datetime(2024, 1, 9, 6, 0, 0)


def test_calendar_skips_present_dates(spark):
    present = dim_date(spark).filter("date_id <= 36000")
    missing = dim_date(spark, existing=present)
    assert missing.count() == 161 and missing.agg(F.min("date_id")).first()[0] == 36001


def test_catalog_previews(spark, first_load):
    from starloom.sources.catalog import register_warehouse
    from starloom.sources.previews import preview_catalog
    register_warehouse(spark, first_load)
    got = {r["table_name"]: r["count"] for r in preview_catalog(spark).groupBy("table_name").count().collect()}
    assert got["dim.date"] == 500 and got["fact.temperature"] == 6 and got["dim.city"] == 3
