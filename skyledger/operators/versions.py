"""Version history with validity intervals (SCD Type 2), built from repeated observations of each key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.times import SECOND, time_bucket
from skyledger.operators.reuse import materialise

BLOCK_LENGTH = 60 * SECOND


def build_version_history(
    df: DataFrame,
    keys: Sequence[str],
    time_column: str,
    tracked_columns: Sequence[str],
    crowded: bool = False,
) -> DataFrame:
    """Return one row per change in a key's ``tracked_columns``, with ``version``, ``valid_from`` and ``valid_to``.

    ``df`` must have one row per key and timestamp. Set ``crowded`` for skewed keys to split each key's
    history across tasks, which gives the same result at the cost of two extra shuffles.
    """
    states = df.select(
        *keys,
        F.col(time_column).alias("valid_from"),
        F.struct(*tracked_columns).alias("state"),
    )
    versions = (
        _number_changes_across_blocks(states, keys)
        if crowded
        else _number_changes(states, keys)
    )
    return versions.select(
        *keys, F.col("version").cast("int"), "state.*", "valid_from", "valid_to"
    )


def _number_changes(states: DataFrame, keys: Sequence[str]) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy("valid_from")
    is_unchanged = F.lag("state").over(window).eqNullSafe(F.col("state"))
    changes = (
        states.withColumn("repeats", is_unchanged)
        .filter(~F.col("repeats"))
        .drop("repeats")
    )
    return changes.withColumns(
        {
            "version": F.row_number().over(window),
            "valid_to": F.lead("valid_from").over(window),
        }
    )


def _number_changes_across_blocks(states: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Number the changes within each time block, then derive global versions from one summary row per block."""
    block_keys = [*keys, "block"]
    bucketed = states.withColumn("block", time_bucket("valid_from", BLOCK_LENGTH))
    local_versions = materialise(_number_changes(bucketed, block_keys), "versions")
    block_summaries = local_versions.groupBy(*block_keys).agg(
        F.min_by(F.struct("state", "valid_from", "valid_to"), "version").alias("head"),
        F.max_by("state", "version").alias("last_state"),
        F.count("*").alias("changes"),
    )
    asc_window, desc_window = (
        Window.partitionBy(*keys).orderBy(order("block")) for order in (F.asc, F.desc)
    )
    # A block's first row is not a new version if it matches the previous block's final state.
    is_continuation = (
        F.lag("last_state").over(asc_window).eqNullSafe(F.col("head.state")).cast("int")
    )
    first_change_time = F.when(F.col("carried") == 1, F.col("head.valid_to")).otherwise(
        F.col("head.valid_from")
    )
    corrections = block_summaries.withColumn("carried", is_continuation).select(
        *block_keys,
        "carried",
        (
            F.sum(F.col("changes") - F.col("carried")).over(asc_window)
            - F.col("changes")
        ).alias("offset"),
        F.min(first_change_time)
        .over(desc_window.rowsBetween(Window.unboundedPreceding, -1))
        .alias("next_opening"),
    )
    changes = local_versions.join(corrections, block_keys).filter(
        F.col("version") > F.col("carried")
    )
    return changes.withColumns(
        {
            "version": F.col("version") + F.col("offset"),
            "valid_to": F.coalesce("valid_to", "next_opening"),
        }
    )
