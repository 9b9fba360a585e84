"""The set-wise replay equals merging the daily runs one by one."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from starloom.operators.replay import replay_runs
from starloom.plans import loads
from starloom.plans.loads import merge_batch
from starloom.session import scratch_path
from starloom.sources.tables import STAGE_SCHEMA, SourceTables
from starloom.sources.warehouse import Warehouse

D = dt.date
NAN = float("nan")


def run(day):
    return dt.datetime(2024, 1, day, 6, 0, 0)


# Made-up runs: a city that gains its country late, a namesake, revisions,
# a late lower-priority row, NaN, NULLs, copies and an out-of-calendar day.
ROWS = [
    (1, "Recife", "Brazil", D(2024, 1, 1), 30.0, "Clear", "Sun.", run(2)),
    (2, "Natal", None, D(2024, 1, 1), 28.0, "Rain", "Wet.", run(2)),
    (3, "Belem", "Brazil", D(2024, 1, 1), None, "Fog", None, run(2)),
    (4, "Recife", "Brazil", D(2024, 1, 1), 31.0, "Rain", "Showers.", run(3)),
    (5, "Natal", "Brazil", D(2024, 1, 2), 27.5, "Clear", "Sun.", run(3)),
    (6, "Natal", "Chile", D(2024, 1, 1), 26.0, "Haze", "Hazy.", run(3)),
    (7, "Recife", "Portugal", D(2024, 1, 2), NAN, "Clear", None, run(3)),
    (8, "Cuiaba", "Brazil", D(2099, 1, 2), 35.0, "Clear", "Hot.", run(4)),
    (9, "Recife", "Brazil", D(2024, 1, 1), 29.0, "Fog", "Mist.", run(4)),
    (9, "Recife", "Brazil", D(2024, 1, 1), 29.0, "Fog", "Mist.", run(4)),
    (10, "Belem", "Brazil", D(2024, 1, 2), 24.0, "Clear", None, run(4)),
    (11, "Natal", "Brazil", D(2024, 1, 1), None, "Rain", None, run(5)),
    (12, "Belem", "Brazil", D(2024, 1, 2), 25.0, None, None, run(5)),
]


def test_replay_matches_sequential_merges(spark):
    stage = spark.createDataFrame(ROWS, STAGE_SCHEMA)
    wh = Warehouse.seeded(spark, scratch_path(spark, "seq"), *[spark.createDataFrame([], s) for s in (
        "country_id BIGINT, country_name STRING", "city_id BIGINT, city_name STRING, country_id BIGINT",
        "condition_id BIGINT, condition_name STRING, description STRING")])
    for t in sorted({r[-1] for r in ROWS}):
        merge_batch(stage.filter(F.col("insert_time") == F.lit(t)).dropDuplicates(["id"]), wh, t)
    fast = replay_runs(stage)
    for table in ("country", "city", "conditions", "temperature"):
        expected = sorted(repr(tuple(r)) for r in wh.read(table).collect())
        got = sorted(repr(tuple(r)) for r in fast[table].select(*wh.read(table).columns).collect())
        assert got == expected, table


def test_replay_change_log_matches_sequential_runs(spark):
    stage = spark.createDataFrame(ROWS, STAGE_SCHEMA)
    changes = replay_runs(stage)["run_changes"]
    got = sorted((r["run"], r["table_name"], r["key"], r["action"]) for r in changes.collect())
    wh = Warehouse.seeded(spark, scratch_path(spark, "seq-log"), *[spark.createDataFrame([], s) for s in (
        "country_id BIGINT, country_name STRING", "city_id BIGINT, city_name STRING, country_id BIGINT",
        "condition_id BIGINT, condition_name STRING, description STRING")])
    expected, seen = [], {t: {} for t in ("country", "city", "conditions", "temperature")}
    ids = {"country": "country_id", "city": "city_id", "conditions": "condition_id", "temperature": "temperature_id"}
    for t in sorted({r[-1] for r in ROWS}):
        merge_batch(stage.filter(F.col("insert_time") == F.lit(t)).dropDuplicates(["id"]), wh, t)
        for table, key in ids.items():
            for r in wh.read(table).collect():
                k = r[key]
                if k not in seen[table]:
                    expected.append((t, table, k, "insert"))
                elif table == "temperature" and r["insert_time"] == t:
                    expected.append((t, table, k, "update"))
                seen[table][k] = r
    assert got == sorted(expected)


def test_replay_goes_on_after_a_stop(spark, root, monkeypatch):
    stage = SourceTables(spark, f"{root}/odd").observations
    whole = Warehouse(spark, scratch_path(spark, "replay-whole"))
    loads.replay(stage, whole, months=1200)

    wh = Warehouse(spark, scratch_path(spark, "replay-stopped"))
    summed, stop_at = [], 3
    plain = loads.first_members

    def counting(rows):
        if len(summed) == stop_at:
            raise RuntimeError("stopped")
        summed.append(rows.agg(F.min("insert_time")).first()[0])
        return plain(rows)

    monkeypatch.setattr(loads, "first_members", counting)
    with pytest.raises(RuntimeError, match="stopped"):
        loads.replay(stage, wh, months=7)
    assert not wh.exists("temperature")
    stop_at = None
    loads.replay(stage, wh, months=7)
    assert summed == sorted(set(summed)) and len(summed) > 3  # no range was summed up twice
    for table in ("country", "city", "conditions", "temperature"):
        assert sorted(map(repr, wh.read(table).collect())) == sorted(map(repr, whole.read(table).collect()))
