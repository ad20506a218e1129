"""Preview the impact of a model change before promoting it from dev to prod."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.plans.models import build_models
from skyledger.plans.staging import StagingRules
from skyledger.plans.tables import MONTH_KEY, MONTHLY, RAW
from skyledger.schemas import CODE_LOOKUP
from skyledger.warehouse.sandbox import create_sandbox
from skyledger.warehouse.target import Target

TIGHTER_BOUNDS = StagingRules(min_temperature=-35.0, max_temperature=35.0)


def compare_monthly(prod: Target, dev: Target, tolerance: float = 1e-6) -> DataFrame:
    """Return the monthly rows that would be ``'removed'``, ``'added'`` or ``'changed'`` by promoting ``dev``.

    A month counts as changed if its reading count differs, or if its mean temperature differs by more than
    ``tolerance``.
    """

    def read_metrics(target: Target, prefix: str) -> DataFrame:
        metric_cols = (
            F.col(name).alias(f"{prefix}_{name}")
            for name in ("hours", "avg_temperature")
        )
        return target.read(MONTHLY).select(*MONTH_KEY, *metric_cols)

    temperature_diff = F.abs(
        F.col("prod_avg_temperature") - F.col("dev_avg_temperature")
    )
    status = (
        F.when(F.col("dev_hours").isNull(), "removed")
        .when(F.col("prod_hours").isNull(), "added")
        .when(
            (F.col("prod_hours") != F.col("dev_hours"))
            | (temperature_diff > tolerance),
            "changed",
        )
    )
    joined_df = read_metrics(prod, "prod").join(
        read_metrics(dev, "dev"), MONTH_KEY, "full"
    )
    return joined_df.select(
        *MONTH_KEY,
        status.alias("status"),
        "prod_hours",
        "dev_hours",
        "prod_avg_temperature",
        "dev_avg_temperature",
    ).filter(F.col("status").isNotNull())


def dev_prod_diff(
    spark: SparkSession, data_dir: str, dev_rules: StagingRules = TIGHTER_BOUNDS
) -> DataFrame:
    """Build a prod sandbox with the default rules and a dev sandbox with ``dev_rules``, and compare them."""
    prod, dev = (
        create_sandbox(spark, data_dir, name, mount=(RAW, CODE_LOOKUP))
        for name in ("prod", "dev")
    )
    build_models(prod)
    build_models(dev, rules=dev_rules)
    return compare_monthly(prod, dev)
