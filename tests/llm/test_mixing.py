"""Test source mixing against hand-computed targets, and check that cube sampling is balanced and unbiased."""

import numpy as np
import pytest

from skyledger.llm import cube, mixing
from skyledger.llm.mixing import cyclic_weights, fixed_weights, mix_sources, plan_mix
from skyledger.llm.queries import source_mix
from skyledger.llm.statements import SOURCE_SIZES
from tests.llm.corpus import frame, run_reference_sql
from tests.support import assert_same_result, sorted_rows


def test_flight_phase_preserves_totals_and_inclusion_probabilities():
    rng = np.random.default_rng(0)
    balancing_vars = np.column_stack(
        [np.sort(rng.integers(0, 50, 40) ** 2), np.ones(40)]
    )
    inclusion_probs = rng.uniform(0.1, 0.9, 40)
    partial_flights = np.array(
        [
            cube.run_flight_largest_first(inclusion_probs, balancing_vars, 3, rng)
            for _ in range(4000)
        ]
    )
    flights = cube.run_flight_phase(partial_flights, balancing_vars, 0, rng)
    assert not cube.is_undecided(partial_flights).all(axis=1).any()
    assert cube.is_undecided(flights).sum(axis=1).max() <= 2
    assert np.allclose(flights @ balancing_vars, inclusion_probs @ balancing_vars)
    assert np.abs(flights.mean(axis=0) - inclusion_probs).max() < 0.03


def test_equal_size_units_yield_exact_sample_size():
    balancing_vars = np.tile([7.0, 1.0], (20, 1))
    rng = np.random.default_rng(1)
    assert (
        sorted(
            cube.run_landing_phase(
                cube.run_flight_phase(np.full((1, 20), 0.25), balancing_vars, 0, rng),
                balancing_vars,
            )
        )
        == [0] * 15 + [1] * 5
    )


def test_each_source_is_within_tolerance_of_target(spark, corpus_dir):
    result = source_mix(spark, corpus_dir).toArrow()
    assert_same_result(
        result.select(["doc_id", "size", "source_size"]),
        run_reference_sql(SOURCE_SIZES, corpus_dir),
    )
    plan = result.to_pandas()
    assert (plan.taken == plan["size"] * plan.copies).all() and plan.copies.between(
        0, 3
    ).all()
    source_groups = plan.groupby("source", dropna=False)
    assert source_groups.target.first().sum() == pytest.approx(plan["size"].sum())
    for _, group in source_groups:
        assert abs(group.taken.sum() - group.target.iloc[0]) <= group["size"].max() / 2


def test_excess_over_source_cap_is_redistributed_iteratively(spark):
    # Allocate 140 words with weights 1, 2, 3 and 1. The third source hits its cap immediately,
    # and the second after redistribution.
    sizes = {"B": 100, "a": 15, "é": 5, None: 20}
    docs_df = frame(
        spark,
        "documents",
        [(size, "w " * size, None, source) for source, size in sizes.items()],
    )
    plan_df = plan_mix(docs_df, cyclic_weights([1, 2, 3]))
    assert sorted_rows(plan_df, "source", "target", "taken") == [
        (None, 40, 40),
        ("B", 40, 0),
        ("a", 45, 45),
        ("é", 15, 15),
    ]


def test_skewed_source_is_balanced_across_blocks_regardless_of_partitioning(
    spark, monkeypatch
):
    monkeypatch.setattr(mixing, "BLOCK_UNITS", 256)
    sizes = np.random.default_rng(2).lognormal(3, 1, 3000).astype(int)
    rows = [
        (n, "w " * size, None, "hot" if n % 6 else "cold")
        for n, size in enumerate(sizes)
    ]
    docs_df = frame(spark, "documents", rows)
    weights = fixed_weights({"hot": 2, "cold": 1})
    plan, repartitioned_plan = (
        plan_mix(docs_df.repartition(num_partitions), weights).toArrow()
        for num_partitions in (2, 5)
    )
    assert sorted_rows(plan) == sorted_rows(repartitioned_plan)
    for _, group in plan.to_pandas().groupby("source"):
        sampling_rate = group.target.iloc[0] / group.source_size.iloc[0]
        assert group.taken.sum() == pytest.approx(group.target.iloc[0], rel=0.001)
        assert abs(group.copies.sum() - sampling_rate * len(group)) < 2
        assert set(group.copies) == {int(sampling_rate), int(sampling_rate) + 1}


def test_mix_upsamples_whole_rows_and_drops_zero_weight_or_empty_sources(spark):
    rows = [(1, "a b", None, "twice")] * 2 + [
        (None, "c d", None, None),
        (2, "e f g h", None, "unnamed"),
        (3, None),
    ]
    docs_df = frame(spark, "documents", rows + [(4, "", None, "empty")])
    mixed_df = mix_sources(docs_df, fixed_weights({"twice": 4, None: 1, "empty": 9}))
    assert mixed_df.columns == docs_df.columns
    assert sorted_rows(mixed_df, "doc_id", "unit", "copies") == [
        (id_, "extra", "extra") for id_ in (None, 1, 1, 1, 1, 3)
    ]
