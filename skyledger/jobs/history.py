"""Build the version history (SCD Type 2) of each hour's values, for point-in-time queries by ingestion time."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.values import nan_to_null
from skyledger.operators.dedupe import deduplicate
from skyledger.operators.skew import apply_with_skew_handling
from skyledger.operators.versions import build_version_history
from skyledger.plans.staging import DEFAULT_RULES, StagingRules, get_staging_rules
from skyledger.plans.tables import RAW, RAW_NAMES
from skyledger.schemas import HOUR_COLUMNS, HOUR_KEY, Table, doubles
from skyledger.warehouse.sandbox import create_sandbox
from skyledger.warehouse.target import Target

TRACKED_COLUMNS = ("temperature", "precipitation")
HISTORY = Table(
    "weather_history",
    {
        **HOUR_COLUMNS,
        "version": "int",
        **doubles(TRACKED_COLUMNS),
        "valid_from": "timestamp",
        "valid_to": "timestamp",
    },
    "Each version of an hour's values and the load times between which it held.",
    dated_by="date",
)


def compute_revisions(raw: DataFrame, rules: StagingRules = DEFAULT_RULES) -> DataFrame:
    """Return one row per hour and version. Each load that changes temperature or precipitation starts a new version.

    Loads are filtered and deduplicated as in the staging model, so an hour's latest version matches its reading.
    This takes a single shuffle, except for skewed hours, which are split across tasks.
    """

    def deduplicate_loads(df: DataFrame) -> DataFrame:
        return deduplicate(df, [*HOUR_KEY, "ingested_at"], list(RAW_NAMES))

    def build_regular_history(df: DataFrame) -> DataFrame:
        return build_version_history(
            deduplicate_loads(df.repartition(*HOUR_KEY)),
            HOUR_KEY,
            "ingested_at",
            TRACKED_COLUMNS,
        )

    def build_skewed_history(df: DataFrame) -> DataFrame:
        return build_version_history(
            deduplicate_loads(df),
            HOUR_KEY,
            "ingested_at",
            TRACKED_COLUMNS,
            crowded=True,
        )

    measures = (
        nan_to_null(raw_name).alias(name) for name, raw_name in RAW_NAMES.items()
    )
    accepted = raw.filter(rules.accepted).select(*HOUR_KEY, "ingested_at", *measures)
    return apply_with_skew_handling(
        accepted,
        HOUR_KEY,
        build_regular_history,
        build_skewed_history,
        spread_by="ingested_at",
    )


def snapshot_as_of(history: DataFrame, timestamp: dt.datetime) -> DataFrame:
    """Return the version of each hour that was valid at ``timestamp``, as a report run then would have seen it."""
    not_expired = F.col("valid_to").isNull() | (F.col("valid_to") > timestamp)
    return history.filter((F.col("valid_from") <= timestamp) & not_expired)


def build_history(target: Target) -> int:
    """Rebuild ``weather_history`` from the target's raw table and return its row count."""
    return target.replace(
        HISTORY, compute_revisions(target.read(RAW), get_staging_rules(target))
    )


def revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the history table in a sandbox and return it."""
    target = create_sandbox(spark, data_dir, mount=(RAW,))
    build_history(target)
    return target.read(HISTORY)
