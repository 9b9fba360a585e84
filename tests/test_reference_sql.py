"""Every job with reference SQL agrees with that SQL run in DuckDB, on the
smallest scale and on the folder of odd rows (NULLs, NaN, copies, repeated keys)."""

import pytest

from starloom.plans import archive, daily, dashboard, integrity, loads, series, stage_audit, upkeep
from starloom.streaming import jobs as streaming_jobs
from tests.oracle import assert_same, duck_result

JOBS = [
    (integrity, "stage_not_null"), (integrity, "stage_grain_duplicates"), (integrity, "fact_orphans"),
    (integrity, "warehouse_integrity_check"),
    (stage_audit, "namesake_cities"), (stage_audit, "unresolved_stage_rows"), (stage_audit, "late_stage_rows"),
    (stage_audit, "revision_summary"), (stage_audit, "stage_dedup_latest"), (stage_audit, "stage_run_summary"),
    (stage_audit, "new_dimension_members"), (stage_audit, "resolve_fact_keys"), (stage_audit, "fact_stage_drift"),
    (dashboard, "city_temperature_extremes"), (dashboard, "daily_city_coverage"),
    (daily, "response_rejects"), (daily, "reply_day_counts"), (daily, "ingest_weather_responses"),
    (daily, "daily_etl_run"), (daily, "daily_merge_run"),
    (loads, "warehouse_full_reload"), (loads, "warehouse_merge_batch"), (loads, "country_dimension_merge"),
    (loads, "city_dimension_merge"), (loads, "conditions_dimension_merge"), (loads, "replay_stage_runs"),
    (dashboard, "report_view_ranges"), (dashboard, "full_model_export"), (dashboard, "filtered_csv_export"),
    (dashboard, "avg_temp_by_city_ranked"), (dashboard, "avg_temp_by_date_series"),
    (dashboard, "temp_range_counts"), (dashboard, "facet_values"), (dashboard, "filtered_kpis"),
    (dashboard, "monthly_city_means"), (dashboard, "weekend_weekday_means"),
    (dashboard, "condition_counts_by_city"), (dashboard, "hottest_city_by_day"),
    (dashboard, "country_daily_means"),
    (dashboard, "temperature_departures"),
    (series, "rolling_city_means"), (series, "daily_means_as_of"), (series, "retired_city_report"),
    (upkeep, "run_withdrawal"), (upkeep, "city_day_history"), (upkeep, "stage_name_cleanup"),
    (upkeep, "missing_day_requests"), (archive, "history_stage_load"), (archive, "stage_reply_reconciliation"),
    (archive, "full_history_rebuild"),
    (streaming_jobs, "streaming_response_ingest"), (streaming_jobs, "streaming_reject_counts"),
    (streaming_jobs, "streaming_fact_upsert"), (streaming_jobs, "streaming_daily_means"),
    (streaming_jobs, "streaming_dimension_growth"),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("module,name", JOBS, ids=[n for _, n in JOBS])
def test_matches_reference_sql(spark, root, module, name, scale):
    folder = f"{root}/{scale}"
    got = getattr(module, name)(spark, folder)
    assert_same(got, duck_result(folder, getattr(module, name.upper() + "_SQL")), rel=0.0)


@pytest.mark.parametrize("name", ["avg_temp_by_city_ranked", "country_daily_means", "filtered_kpis"])
def test_means_exact_at_larger_scale(spark, root, name):
    folder = f"{root}/sf0.01"
    assert_same(getattr(dashboard, name)(spark, folder),
                duck_result(folder, getattr(dashboard, name.upper() + "_SQL")), rel=0.0)
