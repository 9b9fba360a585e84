"""Rolling means, series as of past loads, saved summaries, table selections and name proposals."""

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from starloom.operators import report as rep
from starloom.operators import similar_names
from starloom.operators.similar_names import nearest_names
from starloom.plans import dashboard, series
from starloom.plans.loads import full_reload
from starloom.session import scratch_path
from starloom.sources.tables import SourceTables
from starloom.sources.warehouse import Warehouse
from tests.oracle import duck_result
from tests.test_plans import plan_of


def test_rolling_means_do_not_depend_on_slices(spark, root):
    frame = dashboard.load_report_frame(spark, f"{root}/sf0.001")
    one, many = (sorted(map(tuple, series.rolling_means(frame, 30, days).collect())) for days in (100_000, 31))
    assert one == many


def test_series_as_of_equals_a_reload_at_that_time(spark, root):
    stage = SourceTables(spark, f"{root}/odd").observations
    times = [dt.datetime(2023, 9, 1), dt.datetime(2024, 5, 17, 12), dt.datetime(2025, 3, 1)]
    found = series.means_as_of(stage, times).collect()
    for time in times:
        wh = Warehouse(spark, scratch_path(spark, "as-of"))
        full_reload(stage.filter(F.col("insert_time") <= F.lit(str(time)).cast("timestamp_ntz")), wh, time)
        frame = rep.report_frame(*(wh.read(t) for t in ("temperature", "city", "country", "conditions")))
        expected = {r["full_date"]: r["avg_temp"] for r in rep.avg_by_date(frame).collect()}
        assert {r["full_date"]: r["avg_temp"] for r in found if r["as_of"] == time} == expected


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_saved_summaries(spark, root, scale):
    folder = f"{root}/{scale}"
    columns = ["condition_name", "country_name", "temp_range"]
    path = scratch_path(spark, "summary")
    got = {tuple(r)[:3]: r for r in series.report_summary_store(spark, folder, path).collect()}
    exact = duck_result(folder, series.REPORT_SUMMARY_STORE_SQL)
    exact = {tuple(None if isinstance(v, float) else v for v in (r[c] for c in columns)): r for r in exact.to_dict("records")}
    assert set(got) == set(exact)
    for key, r in exact.items():
        assert got[key]["record_count"] == r["record_count"] and abs(got[key]["est_cities"] - r["est_cities"]) <= 0.05 * r["est_cities"]
        assert got[key]["avg_temp"] == r["avg_temp"] or got[key]["avg_temp"] is None and math.isnan(r["avg_temp"])
    chosen = {"conditions": ("Rain", "Fog"), "ranges": ("10–20°C", "Unknown")}
    direct = dashboard.kpi_summary(dashboard.select_facets(dashboard.load_report_frame(spark, folder), **chosen)).first()
    saved = series.kpis_from_summary(spark.read.parquet(path), **chosen).first()
    assert tuple(saved)[1:] == tuple(direct)[1:] and abs(saved[0] - direct[0]) <= 0.05 * direct[0]


def test_large_selection_from_a_table(spark, root):
    t = SourceTables(spark, f"{root}/sf0.01")
    names = [r[0] for r in t.wh_city.select("city_name").distinct().limit(60).collect()]
    frame = dashboard.load_report_frame(spark, f"{root}/sf0.01")
    listed = rep.report_view(dashboard.select_facets(frame, cities=names)).collect()
    table = spark.createDataFrame([(n,) for n in names], "city_name string")
    many = spark.range(100_000).select(F.concat(F.lit("nowhere "), "id").alias("city_name")).unionByName(table).unionByName(table)
    for selection, few in ((table, 1_000), (many, 10)):
        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(rep, "FEW_KEYS", few)
            fact, cities = rep.restrict_to(t.wh_temperature, t.wh_city, "city_id", "city_name", selection)
        got = rep.report_view(rep.report_frame(fact, cities, t.wh_country, t.wh_condition))
        assert sorted(map(repr, got.collect())) == sorted(map(repr, listed))
        pushed = next(line for line in plan_of(got).splitlines() if "PushedFilters" in line and "date_id" in line)
        assert "In(city_id" in pushed if few > 60 else "LessThanOrEqual(city_id" in pushed


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_nearest_names_equal_brute_force(spark):
    rng = random.Random(3)
    known = {"".join(rng.choice("abcé ") for _ in range(rng.randrange(9))) for _ in range(250)} | {"São Paulo", "são paulo", " São Paulo", "A"}
    asked = {"".join(rng.choice("abcé ") for _ in range(rng.randrange(11))) for _ in range(250)} | {"Sao Paolo", "SÃO PAULO ", "nowhere near", ""}
    table = [spark.createDataFrame([(n,) for n in [*names, None]], "name string") for names in (asked, known)]
    expected = []
    for name in asked:
        near = sorted((edits(name.strip(" ").lower(), k.strip(" ").lower()), k.encode(), k) for k in known)
        near = [n for n in near if n[0] == near[0][0] and n[0] <= 2]
        expected.append((name, near[0][2], near[0][0], len(near)) if near else (name, None, None, 0))
    assert sorted(map(repr, map(tuple, nearest_names(*table).collect()))) == sorted(map(repr, expected))


def test_only_names_without_a_nearer_one_are_compared_further(spark, monkeypatch):
    compared, search = [], similar_names._names_at
    monkeypatch.setattr(similar_names, "_names_at", lambda asked, forms, distance: compared.append(asked.count()) or search(asked, forms, distance))
    asked, known = (spark.createDataFrame([(n,) for n in names], "name string") for names in (["OLINDA", "Olinde", "Olimde", "Natal"], ["Olinda"]))
    assert {r["name"]: r["distance"] for r in nearest_names(asked, known).collect()} == {"OLINDA": 0, "Olinde": 1, "Olimde": 2, "Natal": None}
    assert compared == [4, 3, 2]
