"""Data profiling for the raw table, before any cleaning."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyledger.functions.times import utc_year
from skyledger.functions.values import nan_to_null
from skyledger.operators.skew import apply_with_skew_handling
from skyledger.plans.tables import RAW_NAMES
from skyledger.schemas import HOUR_KEY, MEASURES, WEATHER_DATA
from skyledger.sources.landed import Inputs, read_input

COMPLETENESS_MEASURES = ("temperature", "rain", "snowfall")
COMPLETENESS_COLUMNS = dict.fromkeys(
    ["total_records", *(f"valid_{name}" for name in COMPLETENESS_MEASURES)], "bigint"
)
# A HyperLogLog sketch with 2^15 registers has a standard error of 0.6 percent.
SKETCH_BITS = 15


def completeness_counts() -> list[Column]:
    """Build aggregates that count all rows and the non-null, non-NaN temperature, rain and snowfall values."""
    valid_counts = (
        F.count(nan_to_null(RAW_NAMES[name])).alias(f"valid_{name}")
        for name in COMPLETENESS_MEASURES
    )
    return [F.count("*").alias("total_records"), *valid_counts]


def summarise_completeness(raw: DataFrame) -> DataFrame:
    """Return one row with the ``completeness_counts`` and the minimum and maximum temperature."""
    temperature = nan_to_null("temperature_2m")
    return raw.agg(
        *completeness_counts(),
        F.min(temperature).alias("min_temperature"),
        F.max(temperature).alias("max_temperature"),
    )


def rank_temperatures(raw: DataFrame, side: str, count: int = 10) -> DataFrame:
    """Return the ``count`` raw rows with the ``'highest'`` or ``'lowest'`` temperatures, with the rank in ``place``.

    Ties are broken by ascending location id, then ascending date with nulls last.
    """
    sign = {"highest": -1, "lowest": 1}[side]
    candidates = raw.filter(
        F.col("temperature_2m").isNotNull() & ~F.isnan("temperature_2m")
    ).select(
        (F.col("temperature_2m") * sign).alias("rank_value"),
        "location_id",
        F.col("date").isNull().alias("undated"),
        "date",
        "temperature_2m",
    )
    top_rows = (
        candidates.orderBy(*candidates.columns)
        .limit(count)
        .agg(F.collect_list(F.struct("*")).alias("rows"))
    )
    return top_rows.select(F.posexplode(F.sort_array("rows"))).select(
        F.lit(side).alias("side"),
        (F.col("pos") + 1).alias("place"),
        *(F.col("col")[name].alias(name) for name in [*HOUR_KEY, "temperature_2m"]),
    )


def profile_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per numeric column with its type, null/NaN/valid counts and statistics over valid values."""
    value = F.col("value")
    valid_value = nan_to_null("value")
    dtypes = dict(df.dtypes)
    counts = {
        "total_records": F.count("*"),
        "null_count": F.count_if(value.isNull()),
        "nan_count": F.count_if(F.isnan(value)),
        "valid_count": F.count(valid_value),
        "distinct_count": F.count_distinct(valid_value),
    }
    stats = {
        "min_value": F.min(valid_value),
        "max_value": F.max(valid_value),
        "mean_value": F.avg(valid_value),
        "stddev_value": F.stddev_samp(valid_value),
    }
    unpivoted = df.select(
        F.posexplode(F.array(*columns).cast("array<double>")).alias("position", "value")
    )
    metrics = unpivoted.groupBy("position").agg(
        *(expr.alias(name) for name, expr in (counts | stats).items())
    )
    labels = F.posexplode(F.lit([[name, dtypes[name]] for name in columns])).alias(
        "position", "label"
    )
    return (
        df.sparkSession.range(1, numPartitions=1)
        .select(labels)
        .join(metrics, "position", "left")
        .select(
            F.col("label")[0].alias("column_name"),
            F.col("label")[1].alias("data_type"),
            *(F.coalesce(name, F.lit(0)).alias(name) for name in counts),
            *stats,
        )
    )


def find_duplicate_hours(raw: DataFrame) -> DataFrame:
    """Find location-hours with multiple raw rows. ``variants`` is 1 if their measures match, more if they conflict."""
    min_max = F.min("temperature_2m").alias("min_temperature"), F.max(
        "temperature_2m"
    ).alias("max_temperature")

    def summarise_unskewed(df: DataFrame) -> DataFrame:
        # Needs only one shuffle. The maximum dense rank equals the distinct count.
        window = Window.partitionBy(*HOUR_KEY)
        duplicates = df.withColumn("row_count", F.count("*").over(window)).filter(
            F.col("row_count") > 1
        )
        rank_windows = {
            "loads": window.orderBy("ingested_at"),
            "variants": window.orderBy(*MEASURES),
        }
        ranked = duplicates.withColumns(
            {name: F.dense_rank().over(spec) for name, spec in rank_windows.items()}
        )
        distinct_counts = (
            F.max(name).cast("bigint").alias(name) for name in rank_windows
        )
        return ranked.groupBy(*HOUR_KEY, "row_count").agg(*distinct_counts, *min_max)

    def summarise_skewed(df: DataFrame) -> DataFrame:
        load_counts = df.groupBy(*HOUR_KEY).agg(
            F.count("*").alias("row_count"),
            F.count_distinct("ingested_at").alias("loads"),
        )
        variants = df.select(*HOUR_KEY, *MEASURES).distinct().groupBy(*HOUR_KEY)
        variant_stats = variants.agg(F.count("*").alias("variants"), *min_max)
        return load_counts.filter(F.col("row_count") > 1).join(variant_stats, HOUR_KEY)

    normalised = raw.filter(F.col("date").isNotNull()).withColumns(
        {name: nan_to_null(name) for name in MEASURES}
    )
    return apply_with_skew_handling(
        normalised,
        HOUR_KEY,
        summarise_unskewed,
        summarise_skewed,
        spread_by="ingested_at",
    )


def estimate_coverage(raw: DataFrame) -> DataFrame:
    """Count rows and estimate distinct locations and location-hours per UTC year. Year 0 covers all years."""
    yearly_sketches = (
        raw.filter(F.col("date").isNotNull())
        .groupBy(utc_year("date").alias("year"))
        .agg(
            F.count("*").alias("rows"),
            F.hll_sketch_agg("location_id", SKETCH_BITS).alias("locations"),
            F.hll_sketch_agg(F.xxhash64(*HOUR_KEY), SKETCH_BITS).alias("hours"),
        )
    )

    def estimate_distinct(sketch_column: str) -> Column:
        # An unmerged sketch estimates from a running total, which depends on row order. A union with itself
        # forces it to estimate from its registers, which depend only on the distinct values.
        merged = F.hll_union_agg(sketch_column)
        return F.hll_sketch_estimate(F.hll_union(merged, merged))

    aggs = [
        F.coalesce(F.sum("rows"), F.lit(0)).alias("total_records"),
        estimate_distinct("locations").alias("location_count"),
        estimate_distinct("hours").alias("location_hours"),
    ]
    return (
        yearly_sketches.groupBy("year")
        .agg(*aggs)
        .unionByName(yearly_sketches.agg(F.lit(0).alias("year"), *aggs))
    )


def raw_column_profile(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Profile the seven measures of the raw table."""
    return profile_columns(read_input(spark, inputs, WEATHER_DATA), MEASURES)


def top_temperatures(spark: SparkSession, inputs: Inputs, count: int = 10) -> DataFrame:
    """Return the highest and lowest temperatures in the raw table, as a quick check for outliers."""
    raw = read_input(spark, inputs, WEATHER_DATA)
    return rank_temperatures(raw, "highest", count).unionByName(
        rank_temperatures(raw, "lowest", count)
    )


def duplicate_hours(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return the location-hours that are duplicated in the raw table."""
    return find_duplicate_hours(read_input(spark, inputs, WEATHER_DATA))


def approx_coverage_counts(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Estimate coverage and duplication in the raw table in a single scan that shuffles only sketches."""
    return estimate_coverage(read_input(spark, inputs, WEATHER_DATA))
