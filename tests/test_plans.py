"""Physical plans: no Python in report plans, checked broadcasts, pruned
scans, pushed filters, and merges that read only the months they touch."""

import contextlib
import io

from starloom.plans import dashboard, loads, stage_audit
from starloom.sources.tables import SourceTables

PYTHON_NODES = ("PythonUDF", "ArrowEvalPython", "BatchEvalPython", "MapInPandas", "FlatMapGroupsInPandas")


def plan_of(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def test_report_plan_is_jvm_only_with_broadcast_dimensions(spark, root):
    plan = plan_of(dashboard.avg_temp_by_date_series(spark, f"{root}/sf0.001"))
    assert not any(node in plan for node in PYTHON_NODES)
    assert plan.count("BroadcastHashJoin") >= 3
    assert "ReadSchema: struct<date_id:bigint,city_id:bigint,condition_id:bigint,temp:double>" in plan


def test_range_filter_reaches_parquet_scan(spark, root):
    frame = dashboard.load_report_frame(spark, f"{root}/sf0.001")
    plan = plan_of(dashboard.select_facets(frame, conditions=["Rain"], ranges=["<10°C", "≥30°C"]))
    assert "PushedFilters" in plan and "LessThan(temp,10.0)" in plan and "GreaterThanOrEqual(temp,30.0)" in plan


def test_stage_aggregates_reduce_before_shuffle(spark, root):
    plan = plan_of(stage_audit.stage_dedup_latest(spark, f"{root}/sf0.001"))
    assert "partial_max_by" in plan
    assert not any(node in plan for node in PYTHON_NODES)


def test_merge_reads_only_touched_months(spark, root, monkeypatch):
    wh = loads.seeded_warehouse(spark, f"{root}/sf0.001", with_fact=True)
    seen, plain = [], loads.upsert_fact
    monkeypatch.setattr(loads, "upsert_fact", lambda existing, *rest: seen.append(plan_of(existing)) or plain(existing, *rest))
    batch = SourceTables(spark, f"{root}/sf0.001").observations.filter("date BETWEEN DATE'2023-01-05' AND DATE'2023-02-10'")
    loads.merge_batch(batch, wh, loads.RUN_LOAD_TIME)
    assert "PartitionFilters: [month" in seen[0]
    assert "IN (202301,202302)" in seen[0] or "IN (202302,202301)" in seen[0]
