"""Registry of read-only reports, keyed by name. Each takes a session and ``Inputs`` (a directory or a target)."""

from skyledger.climate import anomalies, days, events, storms, wind
from skyledger.forecast import (
    analogs,
    conditions,
    cycles,
    outlook,
    precipitation,
    regimes,
    temperature,
    unusual,
)
from skyledger.jobs.fetch import request_plan
from skyledger.plans.models import monthly_weather
from skyledger.quality import (
    answers,
    gaps,
    integrity,
    loads,
    profile,
    repeats,
    routes,
    stand_ins,
    suspects,
)
from skyledger.reports import dashboard, extracts, periods, places, series

REPORTS = {
    report.__name__: report
    for report in (
        monthly_weather,
        request_plan,
        dashboard.dashboard_refresh,
        dashboard.range_scorecards,
        extracts.extract_monthly_weather,
        periods.local_day_summary,
        periods.diurnal_profile,
        periods.seasonal_summary,
        periods.approx_temperature_quantiles,
        places.box_range_extract,
        places.area_rollup,
        places.nearest_locations,
        series.series_head_tail,
        series.six_hour_resample,
        series.rolling_weather,
        series.measure_extremes,
        series.measure_correlations,
        answers.response_field_drift,
        answers.series_audit,
        gaps.monthly_coverage,
        gaps.refetch_plan,
        gaps.gap_interpolation,
        integrity.unmatched_codes,
        loads.load_freshness,
        loads.clock_shifted_loads,
        profile.raw_column_profile,
        profile.top_temperatures,
        profile.duplicate_hours,
        profile.approx_coverage_counts,
        repeats.repeated_extract_files,
        repeats.repeated_locations,
        routes.backfill_daily_reconcile,
        stand_ins.neighbour_gap_fill,
        suspects.suspect_temperatures,
        suspects.area_outliers,
        anomalies.monthly_anomalies,
        anomalies.hourly_anomalies,
        anomalies.warming_trend,
        days.record_days,
        days.weather_spells,
        days.winter_indicators,
        events.condition_frequency,
        events.weather_episodes,
        events.peak_precipitation,
        storms.storm_systems,
        wind.wind_rose,
        wind.wind_chill_exposure,
        analogs.analog_days,
        conditions.condition_outlook,
        conditions.condition_imputation,
        cycles.seasonal_cycle_fit,
        outlook.monthly_outlook,
        precipitation.precipitation_forecast,
        regimes.day_regimes,
        temperature.temperature_forecast,
        unusual.unusual_days,
    )
}
