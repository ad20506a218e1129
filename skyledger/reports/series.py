"""Reports on each location's hourly series: head and tail, extremes, resampling, rolling metrics and correlations."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.times import SECOND, time_bucket_start
from skyledger.operators.dedupe import top_n_per_group
from skyledger.operators.timeblocks import TimeBlocks
from skyledger.plans.staging import load_readings
from skyledger.plans.tables import RAW_NAMES, STAGED_MEASURES
from skyledger.schemas import HOUR_KEY
from skyledger.sources.landed import Inputs


def get_head_and_tail(readings: DataFrame, count: int = 5) -> DataFrame:
    """Return each location's earliest (``'head'``) and latest (``'tail'``) readings, ranked from each end."""
    head, tail = (
        top_n_per_group(readings, ["location_id"], [order], count).withColumn(
            "side", F.lit(side)
        )
        for side, order in (("head", F.asc("date")), ("tail", F.desc("date")))
    )
    return head.unionByName(tail).select(
        "location_id", "side", "place", *readings.drop("location_id").columns
    )


def resample(readings: DataFrame, step_seconds: int) -> DataFrame:
    """Compute means, totals and the most severe weather code per location and period.

    Incomplete periods are not scaled.
    """
    return readings.groupBy(
        "location_id",
        time_bucket_start("date", step_seconds * SECOND).alias("period_start"),
    ).agg(
        F.count("*").alias("hours"),
        *(F.avg(name).alias(f"avg_{name}") for name in ("temperature", "humidity")),
        *(
            F.sum(name).alias(f"total_{name}")
            for name in ("rain", "snowfall", "precipitation")
        ),
        F.max("weather_code").alias("max_weather_code"),
    )


def compute_rolling_metrics(readings: DataFrame) -> DataFrame:
    """Compute metrics over the trailing 24-hour and 7-day windows ending at each reading.

    The windows are time-based, so gaps reduce the number of readings they contain.
    """
    blocks = TimeBlocks(hours_before=168)
    last_24h = blocks.trailing(24)
    last_7d = blocks.trailing(168)
    metrics = {
        "hours_24h": last_24h.count("temperature"),
        "avg_temperature_24h": last_24h.mean("temperature"),
        "temperature_range_24h": F.max("temperature").over(last_24h.frame)
        - F.min("temperature").over(last_24h.frame),
        "avg_temperature_7d": last_7d.mean("temperature"),
        "precipitation_7d": last_7d.sum("precipitation"),
    }
    return blocks.annotate(readings, **metrics).select(*HOUR_KEY, *metrics)


def find_extremes(readings: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Find the min and max per location and measure, and when each first occurred. All-null measures are omitted."""

    def build_extremes_struct(name: str) -> Column:
        value = F.col(name)
        return F.struct(
            F.lit(name).alias("measure"),
            F.min(value).alias("min_value"),
            F.min(F.when(value.isNotNull(), F.struct(value, "date")))["date"].alias(
                "min_date"
            ),
            F.max(value).alias("max_value"),
            F.min(F.when(value.isNotNull(), F.struct(-value, "date")))["date"].alias(
                "max_date"
            ),
        )

    return _aggregate_and_explode(
        readings, [build_extremes_struct(name) for name in measures]
    ).dropna(subset="min_value")


def compute_correlations(readings: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Compute the Pearson correlation per location and pair of measures, over readings where both are non-null.

    The result is null if there are fewer than three such readings, or if either measure is constant across them.
    """

    def build_correlation_struct(a: str, b: str) -> Column:
        has_both = F.col(a).isNotNull() & F.col(b).isNotNull()
        a_varies, b_varies = (
            F.min(F.when(has_both, F.col(x))) < F.max(F.when(has_both, F.col(x)))
            for x in (a, b)
        )
        # ``corr`` raises for a constant measure in ANSI mode, even where its result is not used.
        coefficient = F.try_divide(
            F.regr_sxy(a, b), F.sqrt(F.regr_sxx(a, b)) * F.sqrt(F.regr_syy(a, b))
        )
        return F.struct(
            F.lit(a).alias("measure_a"),
            F.lit(b).alias("measure_b"),
            F.count_if(has_both).alias("pairs"),
            F.when(
                (F.count_if(has_both) >= 3) & a_varies & b_varies, coefficient
            ).alias("correlation"),
        )

    return _aggregate_and_explode(
        readings,
        [build_correlation_struct(a, b) for a, b in combinations(sorted(measures), 2)],
    )


def _aggregate_and_explode(readings: DataFrame, structs: Sequence[Column]) -> DataFrame:
    """Aggregate once per location, then explode each struct of aggregates into its own row."""
    return (
        readings.groupBy("location_id")
        .agg(F.array(*structs).alias("rows"))
        .select("location_id", F.inline("rows"))
    )


def series_head_tail(spark: SparkSession, inputs: Inputs, count: int = 5) -> DataFrame:
    """Return the first and last readings for each location, as a spot check after a load."""
    return get_head_and_tail(
        load_readings(spark, inputs, "temperature", "precipitation"), count
    )


def six_hour_resample(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Resample the readings to the six-hour resolution of the extracts."""
    return resample(load_readings(spark, inputs, *STAGED_MEASURES), step_seconds=21_600)


def rolling_weather(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return rolling temperature and precipitation metrics over the trailing day and week."""
    return compute_rolling_metrics(
        load_readings(spark, inputs, "temperature", "precipitation")
    )


def measure_extremes(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return each location's minimum and maximum temperature, humidity, rain and snowfall."""
    measures = ("temperature", "humidity", "rain", "snowfall")
    return find_extremes(load_readings(spark, inputs, *measures), measures)


def measure_correlations(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return pairwise correlations of air and soil temperature, humidity and precipitation, using raw column names."""
    measures = ("temperature", "soil_temperature", "humidity", "precipitation")
    readings = load_readings(spark, inputs, *measures).withColumnsRenamed(RAW_NAMES)
    return compute_correlations(readings, [RAW_NAMES[name] for name in measures])
