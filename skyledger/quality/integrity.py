"""Key, referential integrity and range tests for the sources and the readings."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.operators.joins import join_lookup
from skyledger.plans.models import (
    deduplicate_codes,
    find_invalid_codes,
    join_code_descriptions,
)
from skyledger.plans.staging import (
    DEFAULT_RULES,
    StagingRules,
    clean_readings,
    load_readings,
    get_staging_rules,
)
from skyledger.plans.tables import RAW, STAGED_MEASURES
from skyledger.schemas import CODE_LOOKUP, HOUR_KEY, LOCATIONS, Table
from skyledger.sources.landed import Inputs, read_input
from skyledger.warehouse.sandbox import create_sandbox
from skyledger.warehouse.target import Target

TEST_RESULTS = Table(
    "model_test_results",
    {"test_name": "string", "failures": "bigint", "passed": "boolean"},
    "The outcome of the latest key, relationship and range tests.",
)


def count_failures(df: DataFrame, **tests: Column) -> DataFrame:
    """Count failures per test in a single pass over ``df``. Each test is a predicate that is true for failing rows."""
    counts = df.agg(
        *(F.count_if(predicate).alias(name) for name, predicate in tests.items())
    )
    return counts.unpivot([], list(tests), "test_name", "failures").withColumn(
        "passed", F.col("failures") == 0
    )


def run_integrity_tests(
    raw: DataFrame,
    lookup: DataFrame,
    locations: DataFrame,
    rules: StagingRules = DEFAULT_RULES,
) -> DataFrame:
    """Return one row per test with its number of ``failures``. Null measures do not count as failures."""
    hourly_counts = raw.groupBy(*HOUR_KEY).count()
    readings = join_code_descriptions(
        clean_readings(raw, *STAGED_MEASURES, rules=rules), deduplicate_codes(lookup)
    )
    known_locations = locations.select("location_id", F.lit(True).alias("listed"))
    results = [
        count_failures(raw, raw_date_filled=F.col("date").isNull()),
        count_failures(
            hourly_counts,
            raw_hour_unique=F.col("date").isNotNull() & (F.col("count") > 1),
        ),
        count_failures(
            find_invalid_codes(lookup), code_unique=F.col("code").isNotNull()
        ),
        count_failures(
            join_lookup(readings, known_locations, ["location_id"], "left"),
            code_listed=F.col("weather_code").isNotNull() & F.col("code").isNull(),
            location_listed=F.col("listed").isNull(),
            humidity_range=~F.col("humidity").between(0, 100),
            amounts_not_negative=F.least("rain", "snowfall", "precipitation") < 0,
            rain_within_precipitation=F.col("rain") > F.col("precipitation"),
        ),
    ]
    return reduce(DataFrame.unionByName, results)


def run_model_tests(target: Target, locations: DataFrame) -> DataFrame:
    """Run all tests on the target without stopping on failures, then store and return the results."""
    results = run_integrity_tests(
        target.read(RAW), target.read(CODE_LOOKUP), locations, get_staging_rules(target)
    )
    target.replace(TEST_RESULTS, results)
    return target.read(TEST_RESULTS)


def find_unlisted_codes(readings: DataFrame, lookup: DataFrame) -> DataFrame:
    """Return the weather codes missing from the lookup, with their reading count, location count and date range."""
    code_groups = readings.filter(F.col("weather_code").isNotNull()).groupBy(
        "weather_code"
    )
    usage = code_groups.agg(
        F.count("*").alias("hours"),
        F.count_distinct("location_id").alias("location_count"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )
    return usage.join(lookup, usage.weather_code == lookup.code.cast("double"), "anti")


def model_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the tests over the tables in ``data_dir`` and return the results stored in a sandbox."""
    target = create_sandbox(spark, data_dir, mount=(RAW, CODE_LOOKUP))
    return run_model_tests(target, read_input(spark, data_dir, LOCATIONS))


def unmatched_codes(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Report the weather codes that need to be added to the code lookup."""
    return find_unlisted_codes(
        load_readings(spark, inputs, "weather_code"),
        read_input(spark, inputs, CODE_LOOKUP),
    )
