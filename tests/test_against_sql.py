"""Compare each query with its reference SQL on the sample, edge-case and empty datasets."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from skyledger.climate import anomalies, days, events, wind
from skyledger.forecast import conditions
from skyledger.jobs import (
    backfill,
    clock_repair,
    daily,
    direct,
    exports,
    extract_load,
    fetch,
    first_setup,
    history,
    incremental,
    migration,
    promotion,
    raw_upkeep,
    seed,
)
from skyledger.plans import models, staging, star
from skyledger.quality import (
    answers,
    gaps,
    integrity,
    loads,
    metadata,
    profile,
    repeats,
    routes,
    stand_ins,
    suspects,
)
from skyledger.reports import dashboard, extracts, periods, places, series
from skyledger.streaming import alerts, frost, monitor, readings
from tests.support import assert_same_result, run_spec, to_arrow

BATCH_STATEMENTS = {
    anomalies.monthly_anomalies: "monthly_anomalies",
    anomalies.hourly_anomalies: "hourly_anomalies",
    anomalies.warming_trend: "warming_trend",
    days.record_days: "record_days",
    days.weather_spells: "weather_spells",
    days.winter_indicators: "winter_indicators",
    events.condition_frequency: "condition_frequency",
    events.weather_episodes: "weather_episodes",
    events.peak_precipitation: "peak_precipitation",
    wind.wind_rose: "wind_rose",
    wind.wind_chill_exposure: "wind_chill_exposure",
    conditions.condition_outlook: "condition_outlook",
    backfill.backfill_load: "backfill_rows",
    clock_repair.clock_shift_repair: "repaired_loads",
    daily.daily_run: "monthly_weather_after_daily_load",
    daily.daily_incremental_run: "monthly_weather_after_daily_load",
    daily.daily_catch_up: "daily_rows",
    daily.response_rejects: "response_rejects",
    direct.direct_response_load: "direct_rows",
    direct.direct_feed_run: "facts_after_direct_feed",
    extract_load.csv_export_reload: "reloaded_extract_rows",
    exports.csv_extract_export: "exported_extract_rows",
    extract_load.csv_extract_load: "loaded_extract_rows",
    fetch.request_plan: "request_plan",
    first_setup.first_setup_run: "facts_from_answers",
    history.revision_history: "revision_history",
    incremental.fact_incremental_merge: "merged_facts",
    incremental.monthly_mart_refresh: "refreshed_months",
    migration.new_fields_migration: "widened_readings",
    promotion.dev_prod_diff: "dev_prod_diff",
    raw_upkeep.raw_quality_run: "quality_checks",
    raw_upkeep.range_reload: "reload_balance",
    raw_upkeep.raw_compaction: "compaction_balance",
    seed.code_seed_load: "seeded_codes",
    models.monthly_weather: "monthly_weather",
    models.model_build: "monthly_weather",
    models.fact_single_model_build: "hourly_facts",
    staging.staged_readings: "staged_readings",
    star.star_schema_build: "daily_facts",
    answers.response_field_drift: "response_field_drift",
    answers.series_audit: "series_audit",
    gaps.monthly_coverage: "monthly_coverage",
    gaps.refetch_plan: "refetch_plan",
    gaps.gap_interpolation: "gap_interpolation",
    integrity.model_tests: "model_tests",
    integrity.unmatched_codes: "unmatched_codes",
    loads.load_freshness: "load_freshness",
    loads.clock_shifted_loads: "clock_shifted_loads",
    metadata.response_metadata_audit: "answer_metadata",
    profile.raw_column_profile: "raw_column_profile",
    profile.top_temperatures: "top_temperatures",
    profile.duplicate_hours: "duplicate_hours",
    repeats.repeated_extract_files: "repeated_extract_files",
    repeats.repeated_locations: "repeated_locations",
    routes.backfill_daily_reconcile: "route_agreement",
    stand_ins.neighbour_gap_fill: "borrowed_hours",
    suspects.suspect_temperatures: "suspect_temperatures",
    suspects.area_outliers: "area_outliers",
    dashboard.dashboard_refresh: "dashboard_figures",
    dashboard.range_scorecards: "range_scorecards",
    extracts.extract_monthly_weather: "extract_monthly_weather",
    periods.local_day_summary: "local_day_summary",
    periods.seasonal_summary: "seasonal_summary",
    periods.diurnal_profile: "diurnal_profile",
    places.box_range_extract: "box_range_extract",
    places.area_rollup: "area_rollup",
    places.nearest_locations: "nearest_locations",
    series.six_hour_resample: "six_hour_resample",
    series.series_head_tail: "series_head_tail",
    series.measure_extremes: "measure_extremes",
    series.rolling_weather: "rolling_weather",
    series.measure_correlations: "measure_correlations",
}
STREAM_STATEMENTS = {
    alerts.stream_snowstorm_alerts: "snowstorm_alerts",
    frost.stream_frost_periods: "frost_periods",
    monitor.stream_load_monitor: "daily_load_figures",
    readings.stream_daily_load: "readings_from_daily_answers",
    readings.stream_monthly_mart: "monthly_weather",
}
STATEMENTS = BATCH_STATEMENTS | STREAM_STATEMENTS


@pytest.fixture(scope="module")
def started(request, spark):
    """Futures for the selected batch queries. They run four at a time, since one query leaves most cores idle."""

    def run_query(query, data_dir: str):
        return to_arrow(query(spark, data_dir))

    selected_params = [
        item.callspec.params
        for item in request.session.items
        if "started" in item.fixturenames
    ]
    cases = [
        (params["query"], request.getfixturevalue(params["data_dir"]))
        for params in selected_params
    ]
    pool = ThreadPoolExecutor(4)
    yield {case: pool.submit(run_query, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("query", BATCH_STATEMENTS)
def test_batch_query_matches_reference_sql(started, data_dir, query):
    assert_same_result(
        started[query, data_dir].result(), run_spec(STATEMENTS[query], data_dir)
    )


@pytest.mark.parametrize("query", STREAM_STATEMENTS)
def test_streaming_query_matches_reference_sql(spark, data_dir, query):
    assert_same_result(query(spark, data_dir), run_spec(STATEMENTS[query], data_dir))


@pytest.mark.parametrize(
    "query",
    [
        models.fact_single_model_build,
        star.star_schema_build,
        places.box_range_extract,
        places.nearest_locations,
        answers.series_audit,
        frost.stream_frost_periods,
        alerts.stream_snowstorm_alerts,
        incremental.fact_incremental_merge,
        incremental.monthly_mart_refresh,
        migration.new_fields_migration,
        daily.daily_incremental_run,
        raw_upkeep.range_reload,
        clock_repair.clock_shift_repair,
        repeats.repeated_locations,
        dashboard.dashboard_refresh,
        events.weather_episodes,
        history.revision_history,
        suspects.area_outliers,
        profile.duplicate_hours,
    ],
)
def test_large_table_plan_matches_reference_sql(spark, awkward_dir, as_if_large, query):
    assert_same_result(
        query(spark, awkward_dir), run_spec(STATEMENTS[query], awkward_dir)
    )


@pytest.mark.parametrize("statement", sorted(set(STATEMENTS.values())))
def test_reference_sql_returns_rows_on_edge_case_data(awkward_dir, statement):
    assert run_spec(statement, awkward_dir).num_rows > 0
