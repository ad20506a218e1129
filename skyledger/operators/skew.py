"""Skewed key detection, so that only those keys incur the cost of a skew-aware plan."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from skyledger.operators.joins import join_lookup
from skyledger.operators.reuse import materialise
from skyledger.operators.sizes import find_frequent_keys

CROWDED_ABOVE = 20_000


def crowded_keys(
    rows: DataFrame, keys: Sequence[str], limit: int = CROWDED_ABOVE
) -> DataFrame:
    """Return the keys estimated to have more than ``limit`` rows, based on a sample of the key columns."""
    return find_frequent_keys(rows, keys, limit).select(*keys)


def apply_with_skew_handling(
    rows: DataFrame,
    keys: Sequence[str],
    plain: Callable[[DataFrame], DataFrame],
    skew_aware: Callable[[DataFrame], DataFrame],
    spread_by: str,
) -> DataFrame:
    """Apply ``skew_aware`` to rows with skewed keys and ``plain`` to the rest, then union the results.

    Both transforms must give the same result per key, so that sampling cannot affect the output. Only
    ``plain`` may shuffle all of a key's rows to one task. ``spread_by`` is passed to ``join_lookup``.
    """
    skewed_keys = crowded_keys(rows, keys, CROWDED_ABOVE)
    if skewed_keys.isEmpty():
        return plain(rows)
    # Materialise so that both branches see the same keys even if a sampling task is retried.
    skewed_keys = materialise(skewed_keys, "crowded_keys")
    non_skewed_df, skewed_df = (
        join_lookup(rows, skewed_keys, keys, how, spread_by) for how in ("anti", "semi")
    )
    return plain(non_skewed_df).unionByName(skew_aware(skewed_df))
