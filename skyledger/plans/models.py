"""Core warehouse models and the job that builds them in dependency order."""

from __future__ import annotations

import dataclasses
import hashlib
import logging
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.times import month_start
from skyledger.operators.dedupe import keep_greatest_by_month
from skyledger.operators.joins import join_lookup, full_join_by_month
from skyledger.operators.sizes import fits_broadcast, estimate_partition_count
from skyledger.plans.progress import (
    compute_watermark,
    watermark_properties,
    get_watermark,
)
from skyledger.plans.staging import (
    StagingRules,
    deduplicate_extras,
    load_readings,
    publish_staging,
    get_staging_rules,
)
from skyledger.plans.tables import CODE_DIMENSION, EXTRAS, FACT, MONTHLY, RAW, STAGING
from skyledger.schemas import CODE_LOOKUP, EXTRA_MEASURES, HOUR_KEY, Table, doubles
from skyledger.sources.landed import Inputs
from skyledger.warehouse.layout import RowDistribution
from skyledger.warehouse.sandbox import create_sandbox
from skyledger.warehouse.target import Target

log = logging.getLogger(__name__)

MONTHLY_INPUTS = ("temperature", "rain", "snowfall", "weather_code", "humidity")

# In build order: each model depends only on the sources and the models before it.
MODELS = (STAGING.name, CODE_DIMENSION.name, FACT.name, MONTHLY.name)
# Fact table property that stores the fingerprint of the code dimension used for its descriptions.
CODE_FINGERPRINT_PROPERTY = "described_by"


def deduplicate_codes(lookup: DataFrame) -> DataFrame:
    """Return one row per non-null code with its minimum description, so joins never duplicate a reading."""
    non_null_codes = lookup.filter(F.col("code").isNotNull())
    return non_null_codes.groupBy("code").agg(F.min("description").alias("description"))


def find_invalid_codes(lookup: DataFrame) -> DataFrame:
    """Return the null and duplicate codes in the lookup table, with their row counts in ``entries``."""
    counts = lookup.groupBy("code").agg(F.count("*").alias("entries"))
    return counts.filter(F.col("code").isNull() | (F.col("entries") > 1))


def join_code_descriptions(readings: DataFrame, codes: DataFrame) -> DataFrame:
    """Add ``code`` and ``description`` from the code dimension; both are null for unmatched codes."""
    lookup = codes.select(
        F.col("code").cast("double").alias("weather_code"), "code", "description"
    )
    return join_lookup(readings, lookup, ["weather_code"], "left").select(
        *readings.columns, "code", "description"
    )


def with_extras(
    hours: DataFrame, extras: DataFrame, estimated_row_count: int = 0
) -> DataFrame:
    """Add cloud, wind and pressure from each hour's latest row in ``extras``, or nulls if there is no match.

    ``estimated_row_count`` only sizes the shuffle, so the raw row count, which is cheap to compute, is sufficient.
    """
    num_partitions = estimate_partition_count(
        hours.sparkSession, estimated_row_count + extras.count()
    )
    joined = full_join_by_month(
        hours,
        deduplicate_extras(extras, choose=keep_greatest_by_month),
        HOUR_KEY,
        num_partitions,
    )
    return joined.filter(F.col("left").isNotNull()).select(
        *HOUR_KEY, "left.*", "right.*"
    )


def summarise_months(readings: DataFrame) -> DataFrame:
    """Aggregate totals, means and the most severe code per location and UTC month; ``hours`` counts the readings."""
    return readings.groupBy("location_id", month_start("date").alias("date_month")).agg(
        F.sum("rain").alias("total_rain"),
        F.sum("snowfall").alias("totalsnowfall"),
        F.max("weather_code").alias("max_weather_code"),
        F.avg("temperature").alias("avg_temperature"),
        F.avg("humidity").alias("avg_humidity"),
        F.count("*").alias("hours"),
    )


def build_code_dimension(target: Target) -> None:
    """Rebuild ``dim_weather_codes`` from the code lookup, logging warnings for null and duplicate codes."""
    lookup = target.read(CODE_LOOKUP)
    for code, entry_count in find_invalid_codes(lookup).toLocalIterator():
        log.warning(
            "code list: %s, entries: %d",
            "null code" if code is None else f"code {code} repeated",
            entry_count,
        )
    target.replace(CODE_DIMENSION, deduplicate_codes(lookup))


def compute_code_fingerprint(target: Target) -> str:
    """Hash the code dimension, which is safe to collect because it has one row per manually maintained code."""
    return hashlib.sha256(
        repr(sorted(map(tuple, target.read(CODE_DIMENSION).collect()))).encode()
    ).hexdigest()[:16]


def resolve_fact_table(target: Target) -> Table:
    """Return the target's fact table definition.

    It includes cloud, wind and pressure if the target stores extras, or if extras are mounted and the
    existing fact table already has those columns.
    """
    has_extra_columns = target.exists(FACT) and set(EXTRA_MEASURES) <= set(
        target.table(FACT.name).columns
    )
    if target.exists(EXTRAS) and (has_extra_columns or not target.is_mounted(EXTRAS)):
        return dataclasses.replace(FACT, columns=FACT.columns | doubles(EXTRA_MEASURES))
    return FACT


def read_ingestion_times(target: Target, table: Table) -> DataFrame:
    """Return ``ingested_at`` for all source rows of the fact or monthly ``table``."""
    raw_times = target.read(RAW).select("ingested_at")
    return (
        raw_times.union(target.read(EXTRAS).select("ingested_at"))
        if EXTRA_MEASURES[0] in table.columns
        else raw_times
    )


def get_fact_grouping(target: Target) -> RowDistribution:
    """Return the distribution after ``join_code_descriptions``; only a broadcast join preserves month partitioning."""
    return (
        RowDistribution.MONTH
        if fits_broadcast(target.read(CODE_DIMENSION))
        else RowDistribution.NONE
    )


def build_fact(target: Target) -> None:
    """Rebuild ``fact_weather_data`` from the target's staging view, code dimension and any extras."""
    table = resolve_fact_table(target)
    properties = watermark_properties(
        compute_watermark(read_ingestion_times(target, table))
    ) | {CODE_FINGERPRINT_PROPERTY: compute_code_fingerprint(target)}
    readings = target.read(STAGING)
    if table != FACT:
        readings = with_extras(readings, target.read(EXTRAS), target.read(RAW).count())
    facts = join_code_descriptions(readings, target.read(CODE_DIMENSION))
    target.replace(
        table, facts, properties=properties, grouping=get_fact_grouping(target)
    )


def build_monthly(target: Target) -> None:
    """Rebuild ``dm_monthly_weather`` from the target's stored fact table."""
    target.replace(
        MONTHLY,
        summarise_months(target.read(FACT)),
        properties=watermark_properties(get_watermark(target, FACT)),
    )


def build_models(
    target: Target, select: Collection[str] = MODELS, rules: StagingRules | None = None
) -> None:
    """Build the selected models in dependency order, leaving the others unchanged.

    If ``rules`` is omitted, the target keeps its current staging rules. If a model fails, the exception
    propagates, the model keeps its previous rows, and later models are not built.
    """
    if unknown := sorted(set(select) - set(MODELS)):
        raise ValueError(
            f"unknown models {', '.join(unknown)}; choose from {', '.join(MODELS)}"
        )
    if STAGING.name in select:
        publish_staging(target, rules or get_staging_rules(target))
    if CODE_DIMENSION.name in select:
        build_code_dimension(target)
    if FACT.name in select:
        build_fact(target)
    if MONTHLY.name in select:
        build_monthly(target)


def monthly_weather(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compute the monthly summary directly from the readings, without writing any tables."""
    return summarise_months(load_readings(spark, inputs, *MONTHLY_INPUTS)).drop("hours")


def model_build(
    spark: SparkSession, data_dir: str, target_name: str = "prod"
) -> DataFrame:
    """Build all models in a sandbox and return the stored monthly summary."""
    target = create_sandbox(spark, data_dir, target_name, mount=(RAW, CODE_LOOKUP))
    build_models(target)
    return target.read(MONTHLY).drop("hours")


def fact_single_model_build(
    spark: SparkSession, data_dir: str, target_name: str = "dev"
) -> DataFrame:
    """Build the fact model on its own, in a sandbox with its two upstream models, and return the stored table."""
    target = create_sandbox(spark, data_dir, target_name, mount=(RAW, CODE_LOOKUP))
    build_models(target, [STAGING.name, CODE_DIMENSION.name])
    build_models(target, [FACT.name])
    return target.read(FACT)
