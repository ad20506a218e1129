"""Test forecasts, imputation, clustering and similarity search against held-out data and brute-force references."""

import datetime as dt
import math
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from skyledger.forecast.analogs import analog_days, find_analogs
from skyledger.forecast.conditions import condition_imputation, impute_conditions
from skyledger.forecast.cycles import fit_cycles, seasonal_cycle_fit
from skyledger.forecast.outlook import (
    forecast_series,
    monthly_outlook,
    build_monthly_series,
)
from skyledger.forecast.precipitation import (
    backtest_precipitation,
    precipitation_forecast,
)
from skyledger.forecast.regimes import FEATURES, cluster_days, day_regimes
from skyledger.forecast.temperature import backtest_temperature, temperature_forecast
from skyledger.forecast.unusual import rank_days_by_anomaly, unusual_days
from skyledger.functions.times import utc_midnight
from skyledger.functions.weather import CONDITIONS
from skyledger.plans.staging import clean_readings, load_readings
from skyledger.schemas import WEATHER_DATA
from tests.support import (
    assert_same_result,
    assert_same_rows,
    utc_timestamp,
    frame,
    in_order,
    raw_row,
    sorted_rows,
    run_spec,
    to_arrow,
)

CUTOFF = utc_timestamp("2024-01-01")
KEY_COLUMNS = ["location_id", "date"]


def load_reference_readings(data_dir: str) -> pd.DataFrame:
    return run_spec("hourly_conditions", data_dir).to_pandas()


def join_lagged_readings(readings: pd.DataFrame, lag_hours: int) -> pd.DataFrame:
    """Inner-join each reading to the one ``lag_hours`` earlier, suffixing the lagged columns with ``_earlier``."""
    lagged = readings.assign(date=readings.date + dt.timedelta(hours=lag_hours))
    return readings.merge(lagged, on=KEY_COLUMNS, suffixes=("", "_earlier"))


def to_sorted_tuples(df: pd.DataFrame, *columns: str) -> list[tuple]:
    return in_order(df[list(columns)].itertuples(index=False, name=None))


def root_mean_square(errors) -> float:
    return math.sqrt(np.mean(np.square(errors)))


def test_temperature_forecast_covers_all_eligible_readings(spark, data_dir):
    result = to_arrow(temperature_forecast(spark, data_dir))
    expected = join_lagged_readings(load_reference_readings(data_dir), 24).query(
        "date >= @CUTOFF"
    )
    assert sorted_rows(result, *KEY_COLUMNS, "actual", "baseline") == to_sorted_tuples(
        expected, *KEY_COLUMNS, "temperature", "temperature_earlier"
    )
    assert np.isfinite(result["predicted"].to_numpy()).all()


def test_temperature_forecast_beats_persistence(spark, sample_dir):
    result = to_arrow(temperature_forecast(spark, sample_dir)).to_pandas()
    persistence_rmse = root_mean_square(result.baseline - result.actual)
    assert root_mean_square(result.predicted - result.actual) <= 0.95 * persistence_rmse


def test_precipitation_forecast_covers_all_eligible_readings(spark, data_dir):
    result = to_arrow(precipitation_forecast(spark, data_dir))
    expected = (
        join_lagged_readings(load_reference_readings(data_dir), 3)
        .query("date >= @CUTOFF")
        .dropna(subset="precipitation")
    )
    assert sorted_rows(result, *KEY_COLUMNS, "wet") == to_sorted_tuples(
        expected.assign(wet=expected.precipitation > 0), *KEY_COLUMNS, "wet"
    )
    assert all(
        0 <= probability <= 1 for probability in result["probability"].to_pylist()
    )


def test_precipitation_forecast_beats_base_rate(spark, sample_dir):
    result = to_arrow(precipitation_forecast(spark, sample_dir)).to_pandas()
    training = (
        join_lagged_readings(load_reference_readings(sample_dir), 3)
        .query("date < @CUTOFF")
        .dropna(subset="precipitation")
    )
    base_rate = (training.precipitation > 0).mean()
    assert np.mean((result.probability - result.wet) ** 2) <= 0.7 * np.mean(
        (base_rate - result.wet) ** 2
    )


@pytest.mark.parametrize(
    "backtest, lead_hours", [(backtest_temperature, 24), (backtest_precipitation, 3)]
)
def test_forecasts_have_no_lookahead_leakage(spark, sample_dir, backtest, lead_hours):
    readings = load_readings(spark, sample_dir)
    split_time = utc_midnight(dt.date(2025, 4, 3))
    measures = ("temperature", "soil_temperature", "humidity", "precipitation")
    is_past = F.col("date") < split_time
    perturbed_readings = readings.withColumns(
        {name: F.when(is_past, F.col(name)).otherwise(30.0) for name in measures}
    )
    original_forecast, perturbed_forecast = (
        result.where(
            F.col("date") < split_time + dt.timedelta(hours=lead_hours)
        ).select(*KEY_COLUMNS, result.columns[-1])
        for result in (backtest(readings), backtest(perturbed_readings))
    )
    assert original_forecast.where(F.col("date") >= split_time).count() > 0
    assert_same_result(original_forecast, perturbed_forecast)


def test_imputation_covers_all_readings_outside_training_set(spark, data_dir):
    result = to_arrow(condition_imputation(spark, data_dir))
    readings = load_reference_readings(data_dir)
    expected = readings[readings.condition.isna() | (readings.date >= CUTOFF)]
    assert sorted_rows(result, *KEY_COLUMNS, "actual") == to_sorted_tuples(
        expected, *KEY_COLUMNS, "condition"
    )
    assert set(result["predicted"].to_pylist()) <= set(CONDITIONS)


def test_imputation_beats_majority_class_baseline(spark, sample_dir):
    result = to_arrow(condition_imputation(spark, sample_dir)).to_pandas().dropna()
    assert (result.predicted != result.actual).mean() <= 0.15 * (
        result.actual != "dry"
    ).mean()


def test_imputation_has_no_label_leakage(spark, sample_dir):
    readings = load_readings(spark, sample_dir)
    masked = readings.withColumn(
        "weather_code",
        F.when(F.col("date") < utc_midnight(CUTOFF.date()), F.col("weather_code")),
    )
    assert_same_result(
        impute_conditions(masked).drop("actual"),
        impute_conditions(readings).drop("actual"),
    )


def test_regime_features_match_reference_for_all_complete_days(spark, data_dir):
    readings = load_reference_readings(data_dir)
    readings = readings.assign(
        day=readings.date.dt.date, wet=np.sign(readings.precipitation).clip(lower=0)
    )
    daily_features = readings.groupby(["location_id", "day"], as_index=False).agg(
        hours=("date", "size"),
        avg_temperature=("temperature", "mean"),
        temperature_range=("temperature", np.ptp),
        avg_humidity=("humidity", "mean"),
        wet_share=("wet", "mean"),
    )
    columns = ["location_id", "day", *FEATURES]
    expected = to_sorted_tuples(daily_features.query("hours >= 20").dropna(), *columns)
    assert_same_rows(sorted_rows(day_regimes(spark, data_dir), *columns), expected)


def test_regimes_form_six_compact_clusters(spark, sample_dir):
    result = to_arrow(day_regimes(spark, sample_dir)).to_pandas()
    features = result[list(FEATURES)]
    scaled = (features - features.mean()) / features.std()
    centroids = scaled.groupby(result.regime).mean()
    squared_distances = np.square(
        scaled.to_numpy()[:, None] - centroids.to_numpy()
    ).sum(axis=2)
    assert list(centroids.index) == list(range(6))
    assert (squared_distances.argmin(axis=1) == result.regime).mean() >= 0.97
    assert (
        squared_distances[result.index, result.regime].sum()
        <= 0.4 * np.square(scaled.to_numpy()).sum()
    )


@pytest.mark.parametrize(
    "temperatures, regimes", [([5.0], 1), ([5.0, 5.0], 1), ([5.0, 5.0, 9.0], 2)]
)
def test_clustering_handles_constant_features_and_few_days(
    spark, temperatures, regimes
):
    daily_features = spark.createDataFrame(
        [(value, 2.0, 80.0, 0.0) for value in temperatures], list(FEATURES)
    )
    assert len(set(sorted_rows(cluster_days(daily_features), "regime"))) == regimes


def fit_least_squares(readings: pd.DataFrame) -> list[tuple]:
    fits = []
    for location_id, group in readings.groupby("location_id"):
        date_parts = group.date.dt
        if (
            len(group) < 500
            or date_parts.year.nunique() < 3
            or date_parts.month.nunique() < 3
            or date_parts.hour.nunique() < 12
        ):
            continue
        days = (
            (group.date - utc_timestamp("2020-01-01")) / dt.timedelta(days=1)
        ).to_numpy()
        harmonics = [
            trig_fn(2 * np.pi * cycles)
            for cycles in (days / 365.25, days)
            for trig_fn in (np.sin, np.cos)
        ]
        design_matrix = np.column_stack([np.ones(len(days)), days / 365.25, *harmonics])
        coefficients = np.linalg.lstsq(design_matrix, group.temperature)[0]
        amplitudes = math.hypot(*coefficients[2:4]), math.hypot(*coefficients[4:6])
        rmse = root_mean_square(group.temperature - design_matrix @ coefficients)
        fits.append(
            (
                location_id,
                len(group),
                coefficients[0],
                10 * coefficients[1],
                *amplitudes,
                rmse,
            )
        )
    return fits


def test_cycle_fit_matches_least_squares_solution(spark, data_dir):
    assert_same_rows(
        sorted_rows(seasonal_cycle_fit(spark, data_dir)),
        fit_least_squares(load_reference_readings(data_dir)),
    )


def test_cycle_fit_recovers_exact_model_from_partial_year_coverage(spark):
    def true_temperature(date: dt.datetime) -> float:
        days = (date - utc_timestamp("2020-01-01")) / dt.timedelta(days=1)
        return (
            30
            + 0.05 * days / 365.25
            + 12 * math.sin(math.tau * days / 365.25 + 1)
            + 3 * math.cos(math.tau * days)
        )

    starts = [
        f"{year}-{day}" for year in (2021, 2022, 2023) for day in ("01-30", "02-27")
    ]
    dates = [utc_timestamp(start, hour) for start in starts for hour in range(96)]
    readings = clean_readings(
        frame(
            spark,
            WEATHER_DATA,
            [raw_row(date, true_temperature(date)) for date in dates],
        )
    )
    assert_same_rows(
        sorted_rows(fit_cycles(readings)), [(1, 576, 30.0, 0.5, 12.0, 3.0, 0.0)]
    )


def test_analogs_are_approximate_nearest_neighbours_with_exact_distances(
    spark, data_dir
):
    readings = load_reference_readings(data_dir).sort_values("date")
    readings = readings[readings.date == readings.date.dt.floor("h")]
    temperatures_by_day = readings.groupby(
        [readings.location_id, readings.date.dt.date]
    ).temperature
    profiles = {
        key: profile.to_numpy()
        for key, profile in temperatures_by_day
        if len(profile) == 24
    }
    candidates = {
        key: profile
        for key, profile in profiles.items()
        if key[1] < dt.date(2025, 4, 5)
    }
    targets = {
        key[0]: profile
        for key, profile in profiles.items()
        if key[1] == dt.date(2025, 4, 5)
    }

    rows = sorted_rows(analog_days(spark, data_dir))
    assert [row[:2] for row in rows] == [
        (target, rank) for target in sorted(targets) for rank in range(1, 6)
    ]
    assert len({(row[0], *row[2:4]) for row in rows}) == len(rows)
    assert rows == sorted(rows, key=lambda row: (row[0], row[4]))
    near_optimal_count = 0
    for location_id, rank, *analog_key, distance in rows:
        exact_distances = np.sort(
            np.linalg.norm(
                np.array(list(candidates.values())) - targets[location_id], axis=1
            )
        )
        assert distance == pytest.approx(
            np.linalg.norm(candidates[tuple(analog_key)] - targets[location_id])
        )
        assert distance <= 1.25 * exact_distances[rank - 1] + 0.5
        near_optimal_count += distance <= 1.1 * exact_distances[rank - 1] + 1e-9
    assert near_optimal_count >= 0.95 * len(rows)


def test_every_target_gets_all_candidates_when_they_are_few_and_distant(spark):
    days = [("2025-04-05", location_id, 50.0) for location_id in range(600)]
    days += [
        ("2020-01-01", 1, -50.0),
        ("2020-01-02", 1, -50.0),
        ("2020-01-03", 1, 0.0),
        ("2025-04-06", 1, 50.0),
    ]
    rows = [
        raw_row(utc_timestamp(day, hour), value, location_id)
        for day, location_id, value in days
        for hour in range(24)
    ]
    result = find_analogs(
        clean_readings(frame(spark, WEATHER_DATA, rows)), dt.date(2025, 4, 5)
    )
    expected = [
        (1, dt.date(2020, 1, 3), 600),
        (2, dt.date(2020, 1, 1), 600),
        (3, dt.date(2020, 1, 2), 600),
    ]
    assert sorted_rows(result.groupBy("place", "analog_day").count()) == expected


def test_unusual_days_ranks_all_complete_days(spark, data_dir):
    result = to_arrow(unusual_days(spark, data_dir))
    assert sorted_rows(result, "location_id", "day") == sorted_rows(
        run_spec("full_days", data_dir), "location_id", "day"
    )
    assert np.isfinite(result["score"].to_numpy()).all()
    for _, days in result.to_pandas().sort_values("place").groupby("location_id"):
        assert list(days.place) == list(range(1, len(days) + 1))
        assert (np.diff(days.score) <= 1e-9).all()


def test_unusual_days_detects_univariate_and_multivariate_outliers(spark):
    rng, days = random.Random(3), {}
    for day_offset in range(1000):
        day, pressure_drop = dt.date(2021, 1, 1) + dt.timedelta(
            days=day_offset
        ), rng.gauss(0, 1)
        temperature = rng.gauss(20 if 4 <= day.month <= 9 else -5, 2)
        # Wind rises as pressure falls, and both are missing on every tenth day.
        wind_and_pressure = (
            (20 + 6 * pressure_drop + rng.gauss(0, 1), 1010 - 10 * pressure_drop)
            if day_offset % 10
            else (None, None)
        )
        days[day] = (
            temperature,
            rng.gauss(80, 5),
            rng.uniform(0, 2),
            *wind_and_pressure,
        )
    days[dt.date(2022, 1, 15)] = (20.0, None, 1.0, None, None)
    days[dt.date(2022, 6, 15)] = (20.0, 80.0, 1.0, 29.0, 1025.0)
    columns = [
        "location_id",
        "day",
        "temperature",
        "humidity",
        "precipitation",
        "wind_speed",
        "pressure",
    ]
    ranked = rank_days_by_anomaly(
        spark.createDataFrame(
            [(1, day, *values) for day, values in days.items()], columns
        )
    )
    (first_day, cause, _), (second_day, _, score) = sorted_rows(
        ranked.where("place <= 2"), "day", "main_cause", "score"
    )
    assert (first_day, cause, second_day) == (
        dt.date(2022, 1, 15),
        "temperature",
        dt.date(2022, 6, 15),
    )
    assert score > 5


def test_outlook_returns_twelve_valid_prediction_intervals_per_location(
    spark, data_dir
):
    result = to_arrow(monthly_outlook(spark, data_dir)).to_pandas()
    last_months = (
        load_reference_readings(data_dir)
        .groupby("location_id")
        .date.max()
        .dt.to_period("M")
    )
    latest_month = last_months.max()
    expected = [
        (location_id, (latest_month + horizon).start_time, horizon)
        for location_id in last_months.index
        for horizon in range(1, 13)
    ]
    assert (
        to_sorted_tuples(
            result.query("measure == 'temperature'"),
            "location_id",
            "date_month",
            "months_ahead",
        )
        == expected
    )
    assert ((result.lower <= result.forecast) & (result.forecast <= result.upper)).all()
    assert (result.query("measure == 'precipitation'").lower >= 0).all()


def test_outlook_is_calibrated_and_accurate_on_held_out_months(spark, sample_dir):
    series = build_monthly_series(load_readings(spark, sample_dir))
    outlook = to_arrow(forecast_series(series, as_of=dt.date(2023, 12, 31))).to_pandas()
    observed = to_arrow(series).to_pandas().dropna()
    joined = outlook.assign(month=outlook.date_month.dt.date).merge(
        observed, on=["location_id", "month", "measure"]
    )
    joined.loc[joined.measure == "precipitation", "value"] *= (
        24 * joined.date_month.dt.days_in_month
    )
    for _, months in joined.groupby("measure"):
        assert len(months) >= 20
        assert 0.65 <= months.value.between(months.lower, months.upper).mean() <= 0.97
    temperatures = joined.query("measure == 'temperature'")
    assert (
        root_mean_square(temperatures.forecast - temperatures.value)
        <= 0.5 * temperatures.value.std()
    )
