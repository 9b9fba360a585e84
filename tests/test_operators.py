"""Operators checked against brute-force versions on small built inputs."""

import math
import random
import urllib.parse

import duckdb
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starloom.functions.ranges import ALL_TEMP_RANGES, range_predicate, temp_range
from starloom.functions.stats import exact_mean
from starloom.functions.text import encode_path_segment
from starloom.operators.keys import number_rows
from starloom.operators.partitioning import ensure_parallel, tasks_for
from starloom.plans import stage_audit
from starloom.plans import dashboard, stage_audit
from starloom.plans.daily import RUN_DATE, request_plan
from starloom.sources.replies import classify_replies
from tests.oracle import duck_result


def test_number_rows_dense_in_order(spark):
    rng = random.Random(7)
    names = list({"".join(rng.choice("aAbB é~ ") for _ in range(rng.randint(1, 6))) for _ in range(3000)})
    df = spark.createDataFrame([(n,) for n in names], "name STRING").repartition(7)
    got = {r["name"]: r["k"] for r in number_rows(df, ["name"], "k", start=100).collect()}
    expected = {n: 101 + i for i, n in enumerate(sorted(names, key=lambda s: s.encode("utf-8")))}
    assert got == expected


def test_number_rows_descending_nulls_last(spark):
    rows = [("a", 1.0), ("b", None), ("c", 3.0), ("d", 3.0), ("e", None)]
    df = spark.createDataFrame(rows, "name STRING, v DOUBLE")
    got = [r["name"] for r in number_rows(df, [F.desc_nulls_last("v"), F.asc("name")], "k").orderBy("k").collect()]
    assert got == ["c", "d", "a", "b", "e"]


def test_number_rows_empty(spark):
    df = spark.createDataFrame([], "name STRING")
    assert number_rows(df, ["name"], "k").count() == 0


def test_number_rows_independent_of_partitioning(spark):
    df = spark.range(5000).select((F.col("id") * 7919 % 5000).alias("x"))
    a = {r["x"]: r["k"] for r in number_rows(df.repartition(1), ["x"], "k").collect()}
    b = {r["x"]: r["k"] for r in number_rows(df.repartition(13), ["x"], "k").collect()}
    assert a == b == {x: x + 1 for x in range(5000)}


# City names with spaces, accents, reserved and unreserved characters (made up).
ODD_NAMES = ["São Paulo", "a+b", "x*y", "tilde~", "dot.dash-under_", "100% sure", "Zürich/Ost", " lead", "日本"]


def test_path_encoding_matches_rfc3986(spark):
    df = spark.createDataFrame([(n,) for n in ODD_NAMES], "city STRING")
    got = {r["city"]: r["e"] for r in df.select("city", encode_path_segment("city").alias("e")).collect()}
    assert got == {n: urllib.parse.quote(n, safe="-_.~") for n in ODD_NAMES}


@settings(max_examples=25, deadline=None)
@given(st.lists(st.one_of(st.none(), st.just(math.nan), st.floats(-60, 60, allow_nan=False)), min_size=1, max_size=40),
       st.sets(st.sampled_from(ALL_TEMP_RANGES)))
def test_range_predicate_equals_label_test(spark, temps, chosen):
    df = spark.createDataFrame([(t,) for t in temps], "temp DOUBLE")
    by_label = df.filter(temp_range("temp").isin(list(chosen))).count()
    by_bounds = df.filter(range_predicate("temp", list(chosen))).count()
    assert by_label == by_bounds


def test_range_edges(spark):
    df = spark.createDataFrame([(9.99,), (10.0,), (19.99,), (20.0,), (29.9,), (30.0,), (math.nan,), (None,)], "temp DOUBLE")
    assert [r[0] for r in df.select(temp_range("temp")).collect()] == [
        "<10°C", "10–20°C", "10–20°C", "20–30°C", "20–30°C", "≥30°C", "Unknown", "Unknown"]


def test_request_plan_brute_force(spark, root):
    folder = f"{root}/odd"
    got = {r["city"]: r for r in request_plan(spark, folder).collect()}
    places = duckdb.sql(f"SELECT DISTINCT city FROM read_parquet('{folder}/places.parquet') "
                        "WHERE active AND city IS NOT NULL").fetchall()
    assert set(got) == {p[0] for p in places}
    for city, r in got.items():
        assert r["request_path"] == f"/timeline/{urllib.parse.quote(city, safe='-_.~')}/2025-12-27/2025-12-31"
        assert r["window_end"] == RUN_DATE and r["query"] == "unitGroup=metric&include=days&contentType=json"


def test_approx_city_count_by_date_within_tolerance(spark, root):
    folder = f"{root}/sf0.01"
    est = {r["full_date"]: r["est_cities"] for r in dashboard.approx_city_count_by_date(spark, folder).collect()}
    exact = duck_result(folder, dashboard.REPORT_ROWS_SQL + " SELECT full_date, count(DISTINCT city_name) AS n FROM r GROUP BY 1")
    exact = {r.full_date.date(): r.n for r in exact.itertuples()}
    assert set(est) == set(exact)
    assert all(abs(est[d] - n) <= 0.05 * n for d, n in exact.items())


def test_approx_stage_city_count_within_tolerance(spark, root):
    folder = f"{root}/odd"
    est = stage_audit.approx_stage_city_count(spark, folder).first()
    n = duck_result(folder, "SELECT count(DISTINCT city) c, count(DISTINCT country) k FROM observations").iloc[0]
    assert abs(est["est_cities"] - n.c) <= 0.05 * n.c and abs(est["est_countries"] - n.k) <= 0.05 * n.k


def test_approx_quantiles_are_observed_values_near_rank(spark, root):
    folder = f"{root}/sf0.01"
    got = {r["city_name"]: r for r in dashboard.approx_city_temp_quantiles(spark, folder).collect()}
    temps = duck_result(folder, "SELECT c.city_name, t.temp FROM wh_temperature t JOIN wh_city c USING (city_id) "
                                "WHERE NOT isnan(CAST(CAST(t.temp AS VARCHAR) AS DOUBLE))")
    groups = temps.groupby("city_name")["temp"].apply(sorted).to_dict()
    assert set(got) == set(groups)
    for city, values in groups.items():
        n = len(values)
        assert got[city]["facts"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90")):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got[city][col]]
            assert ranks and min(abs(r - target) for r in ranks) <= max(0.01 * n, 1)


def test_number_rows_groups_start_independently(spark):
    rows = [("a", "x"), ("a", "y"), ("b", "x"), ("b", "z"), ("b", "y"), ("c", "q")]
    df = spark.createDataFrame(rows * 1, "g STRING, name STRING").repartition(3)
    got = {(r["g"], r["name"]): r["k"] for r in
           number_rows(df, ["name"], "k", group="g", starts={"a": 10, "b": 0}).collect()}
    assert got == {("a", "x"): 11, ("a", "y"): 12, ("b", "x"): 1, ("b", "y"): 2, ("b", "z"): 3, ("c", "q"): 1}


def test_latest_per_grain_with_a_hot_city(spark):
    from starloom.operators.stage import latest_per_grain
    # made-up stage: one city holds a third of the rows, revised many times per day
    hot = [(i, "Hot", f"d{i % 50}", float(i)) for i in range(3000)]
    cold = [(3000 + i, f"c{i % 600}", f"d{i % 50}", float(i)) for i in range(6000)]
    df = spark.createDataFrame(hot + cold, "id BIGINT, city STRING, date STRING, temp DOUBLE").repartition(8)
    got = {(r["city"], r["date"]): r["id"] for r in latest_per_grain(df, ("id", "city", "date", "temp")).collect()}
    expected = {}
    for i, c, d, _ in hot + cold:
        expected[(c, d)] = max(expected.get((c, d), -1), i)
    assert got == expected


def test_means_of_any_numbers(spark):
    inf = math.inf
    groups = {"large": [1e21, 3e21], "huge": [1e300, None], "largest": [1.7e308] * 4, "many": [1e19] * 500, "mixed": [1e12, 0.1, math.nan],
              "none": [None, math.nan], "infinite": [inf, 1.0], "both": [inf, -inf], "small": [0.1, 0.2, 0.3]}
    rows = [(k, v) for k, values in groups.items() for v in values]
    got = {r["k"]: r["m"] for r in spark.createDataFrame(rows, "k string, v double").groupBy("k").agg(exact_mean("v").alias("m")).collect()}
    assert math.isnan(got.pop("both"))
    assert got == {"large": 2e21, "huge": 1e300, "largest": 1.7e308, "many": 1e19, "mixed": 500000000000.05, "none": None, "infinite": inf, "small": 0.6 / 3}


def test_more_data_are_spread_over_more_tasks(spark):
    few, many = spark.range(0, 100, 1, 1), spark.range(0, 1_900_000, 1, 1)
    assert [ensure_parallel(rows, key="id").rdd.getNumPartitions() for rows in (few, many)] == [4, 10]


def test_large_files_are_spread_over_more_tasks(spark):
    # made-up replies, in more files than tasks run at once
    replies = spark.range(0, 130_000, 1, 5).selectExpr("id response_id", "'A' city", "200 status", "'{}' body")
    assert ensure_parallel(spark.range(0, 1_900_000, 1, 5), key="id").rdd.getNumPartitions() == 10
    assert classify_replies(replies).rdd.getNumPartitions() == 7


def test_rejected_rows_of_a_large_stage_take_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(stage_audit, "tasks_for", lambda stage: tasks_for(stage, rows=10))
    stage = spark.range(200).selectExpr("id", "'A' city", "if(id < 190, NULL, 'X') country", "date'2024-01-01' + cast(id % 50 as int) date", "1D temp",
                                        "'Rain' conditions", "'' description", "timestamp_ntz'2024-03-01 06:00:00' insert_time")
    found = stage_audit.unresolved_rows(stage.union(stage))
    assert found.rdd.getNumPartitions() == 40
    assert sorted((r["id"], r["reason"]) for r in found.collect()) == [(i, "superseded") for i in range(150)]
