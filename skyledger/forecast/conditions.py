"""Impute weather conditions from other measures and forecast them with a Markov chain."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.forecast.temperature import TRAIN_UNTIL
from skyledger.functions.weather import CONDITIONS, condition
from skyledger.operators.regression import BinnedFeature, fit_log_odds
from skyledger.operators.timeblocks import TimeBlocks
from skyledger.plans.staging import load_readings
from skyledger.plans.tables import STAGED_MEASURES
from skyledger.schemas import HOUR_KEY
from skyledger.sources.landed import Inputs

_STATES = range(len(CONDITIONS))


def impute_conditions(
    readings: DataFrame, train_until: dt.datetime = TRAIN_UNTIL
) -> DataFrame:
    """Train on labelled readings before ``train_until`` and predict the condition for all other readings.

    Fits one logistic model per condition on the binned measures and selects the highest-scoring
    condition. Missing values get a separate bin.
    """
    features = [
        BinnedFeature.of("rain", [0.0, 0.25, 1.0, 1.25, 1.5, 2.0]),
        BinnedFeature.of("snowfall", [0.0, 0.25, 1.0]),
        BinnedFeature.of("precipitation", [0.0, 1.0, 2.0]),
        BinnedFeature.of("temperature", [-1, -0.5, 0, 0.5, 1, 5, 10, 12, 15]),
        BinnedFeature.of("humidity", [90, 94, 96, 98]),
    ]
    labelled_df = readings.withColumn("actual", condition(F.col("weather_code")))
    is_training = F.col("actual").isNotNull() & (F.col("date") < train_until)
    scores = fit_log_odds(
        labelled_df.filter(is_training),
        features,
        [F.col("actual") == name for name in CONDITIONS],
    )
    best_position = F.array_position("scores", F.array_max("scores")).cast("int")
    scored_df = labelled_df.filter(~is_training).withColumn("scores", F.array(*scores))
    return scored_df.select(
        *HOUR_KEY,
        "actual",
        F.element_at(F.lit(list(CONDITIONS)), best_position).alias("predicted"),
    )


def count_transitions(readings: DataFrame) -> DataFrame:
    """Build each location's ``counts`` matrix of hourly condition transitions, in ``CONDITIONS`` order."""
    blocks = TimeBlocks(hours_before=1)
    state = (
        F.array_position(F.lit(list(CONDITIONS)), condition(F.col("weather_code"))) - 1
    )
    states_df = readings.select(*HOUR_KEY, state.alias("state"))
    transitions_df = blocks.annotate(
        states_df, origin=blocks.earlier("state", 1)
    ).dropna(subset=["origin", "state"])
    row_exprs = (
        ", ".join(f"count_if(origin = {i} AND state = {j})" for j in _STATES)
        for i in _STATES
    )
    return transitions_df.groupBy("location_id").agg(
        F.array(*(F.expr(f"array({row})") for row in row_exprs)).alias("counts")
    )


def project_conditions(
    transitions_df: DataFrame, horizons: Sequence[int] = (1, 6, 24)
) -> DataFrame:
    """Compute transition probabilities between conditions at each horizon, given in hours.

    Only conditions present in a location's transitions are included. A condition with no outgoing
    transitions is treated as an absorbing state.
    """

    def normalise_row(row: Column, from_state: Column) -> Column:
        total = F.aggregate(
            row, F.lit(0).cast("bigint"), lambda acc, count: acc + count
        )
        return F.transform(
            row,
            lambda count, to_state: F.coalesce(
                F.try_divide(count, total), (to_state == from_state).cast("double")
            ),
        )

    def is_observed(state: Column) -> Column:
        return (F.array_max(F.col("counts")[state]) > 0) | F.exists(
            "counts", lambda row: row[state] > 0
        )

    chains_df = transitions_df.withColumns(
        {
            "after_1": F.transform("counts", normalise_row),
            "states": F.filter(F.lit(list(_STATES)), is_observed),
        }
    )
    for horizon in horizons:
        chains_df = _with_matrix_power(chains_df, horizon)
    horizon_structs = (
        F.struct(F.lit(n).alias("hours_ahead"), F.col(f"after_{n}").alias("chances"))
        for n in horizons
    )
    condition_names = F.lit(list(CONDITIONS))
    from_state = F.col("origin")
    to_state = F.col("to")
    return (
        chains_df.select("location_id", "states", F.inline(F.array(*horizon_structs)))
        .withColumn("origin", F.explode("states"))
        .withColumn("to", F.explode("states"))
        .select(
            "location_id",
            "hours_ahead",
            condition_names[from_state].alias("from_condition"),
            condition_names[to_state].alias("to_condition"),
            F.col("chances")[from_state][to_state].alias("probability"),
        )
    )


def _with_matrix_power(chains_df: DataFrame, power: int) -> DataFrame:
    """Add ``after_<power>``, the matrix ``after_1`` raised to ``power`` by repeated squaring."""
    if f"after_{power}" in chains_df.columns:
        return chains_df
    left_power = power // 2
    right_power = power - power // 2
    entry_sql = " + ".join(
        f"chances[{k}] * after_{right_power}[{k}][to]" for k in _STATES
    )
    product = F.expr(
        f"transform(after_{left_power}, chances -> transform(chances, (unused, to) -> {entry_sql}))"
    )
    return _with_matrix_power(
        _with_matrix_power(chains_df, left_power), right_power
    ).withColumn(f"after_{power}", product)


def condition_imputation(
    spark: SparkSession, inputs: Inputs, train_until: dt.datetime = TRAIN_UNTIL
) -> DataFrame:
    """Impute conditions for readings without a valid code, and backtest on readings from ``train_until`` onwards."""
    return impute_conditions(
        load_readings(spark, inputs, *STAGED_MEASURES), train_until
    )


def condition_outlook(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return each location's condition probabilities 1, 6 and 24 hours ahead."""
    return project_conditions(
        count_transitions(load_readings(spark, inputs, "weather_code"))
    )
