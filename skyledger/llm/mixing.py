"""Mix sources to target weights using balanced sampling.

If a source's target is 2.3 times its size, each document gets two copies, plus a third with probability 0.3.
The cube method samples the extra copies so that both word and document counts match their expected values.
The flight phase runs on hash-partitioned blocks of each source, and only undecided units move on to the next, coarser
block. This bounds the work per task regardless of source size, and makes the sample independent of input partitioning.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.llm import cube
from skyledger.llm.runtime import configure_workers
from skyledger.llm.words import word_count
from skyledger.operators.joins import join_lookup
from skyledger.operators.names import unique_column_name
from skyledger.operators.reuse import materialise

BLOCK_UNITS = 4096
OUTLIER_STEPS = 24
# Each block leaves at most this many units undecided. In a source's final block, several independent flights reduce
# them to LANDING_UNITS, and the landing phase picks the best-balanced outcome. Only these units' inclusion
# probabilities can differ from the rest.
MAX_UNDECIDED_UNITS = 32
FINAL_FLIGHTS = 8
LANDING_UNITS = 8

WeightFunction = Callable[[DataFrame], DataFrame]


def fixed_weights(weights: dict[str | None, float]) -> WeightFunction:
    """Return a function that assigns weights by source name. ``None`` matches the null source; unlisted sources get 0."""

    def add_weights(sources: DataFrame) -> DataFrame:
        cases = (
            F.when(F.col("source").eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        )
        return sources.withColumn("weight", F.coalesce(*cases, F.lit(0.0)))

    return add_weights


def cyclic_weights(cycle: Sequence[float]) -> WeightFunction:
    """Return a function that assigns the weights in ``cycle`` round-robin to sources in code point order, nulls last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        # Number the sources per range partition. Range boundaries are sampled, so materialise to keep them stable.
        order = F.asc_nulls_last("source")
        partitioned = materialise(
            sources.repartitionByRange(order).withColumn(
                "range", F.spark_partition_id()
            ),
            "sources",
        )
        partition_offset = F.sum("count").over(Window.orderBy("range")) - F.col("count")
        offsets = (
            partitioned.groupBy("range")
            .count()
            .select("range", partition_offset.alias("earlier"))
        )
        position = (
            F.col("earlier")
            + F.row_number().over(Window.partitionBy("range").orderBy(order))
            - 1
        )
        weight = F.lit(list(map(float, cycle)))[(position % len(cycle)).cast("int")]
        return partitioned.join(offsets, "range").select(
            *sources.columns, weight.alias("weight")
        )

    return add_weights


def plan_mix(
    docs: DataFrame,
    weights: WeightFunction,
    budget_share: float = 1.0,
    max_copies: int = 3,
    id_col: str = "doc_id",
    source_col: str = "source",
    text_col: str = "text",
    seed: int = 0,
) -> DataFrame:
    """Return each row's id, ``size``, ``source_size``, ``target``, ``taken``, ``copies`` and source.

    Sizes are word counts. A budget of ``budget_share`` times the total word count is split among sources by weight.
    Each target is capped at ``max_copies`` times the source's size, and the excess is redistributed. ``weights`` adds
    a ``weight`` column to a DataFrame with one row per ``source``. ``taken`` is ``size`` times ``copies``, and its sum
    per source differs from the target by at most half the size of that source's longest document.

    Null is treated as a regular source. Null and empty texts have size 0 and are sampled normally, but a source with
    no words contributes nothing. Rows with the same id, source and text are sampled together as one long document.
    Other columns are ignored, and the plan is deterministic for the same rows and ``seed``.
    """
    doc_sizes = materialise(
        _with_doc_sizes(docs, id_col, source_col, text_col, seed), "mix_sizes"
    )
    targets = compute_source_targets(doc_sizes, weights, budget_share, max_copies)
    copy_counts = _sample_copy_counts(doc_sizes, targets)
    plan = join_lookup(
        doc_sizes.join(copy_counts, ["origin", "unit"]),
        targets,
        ["origin"],
        spread_by="unit",
    )
    return plan.select(
        F.col("id").alias(id_col),
        "size",
        "source_size",
        "target",
        (F.col("size") * F.col("copies")).alias("taken"),
        "copies",
        F.col("origin.source").alias(source_col),
    )


def mix_sources(
    docs: DataFrame,
    weights: WeightFunction,
    budget_share: float = 1.0,
    max_copies: int = 3,
    id_col: str = "doc_id",
    source_col: str = "source",
    text_col: str = "text",
    seed: int = 0,
) -> DataFrame:
    """Return each row of ``docs``, with all its columns, repeated by the copy count that ``plan_mix`` assigns it."""
    doc_sizes = materialise(
        _with_doc_sizes(docs, id_col, source_col, text_col, seed).drop("id"),
        "mix_sizes",
    )
    copy_counts = _sample_copy_counts(
        doc_sizes, compute_source_targets(doc_sizes, weights, budget_share, max_copies)
    )
    key_col = unique_column_name(docs.columns, "unit")
    copies_col = unique_column_name(docs.columns, "copies")
    sampled_units = copy_counts.filter("copies > 0").select(
        F.struct("origin", "unit").alias(key_col), F.col("copies").alias(copies_col)
    )
    keyed_docs = docs.withColumn(
        key_col, F.struct(*_unit_columns(id_col, source_col, text_col, seed))
    )
    sampled_docs = join_lookup(
        keyed_docs,
        materialise(sampled_units, "mix_copies"),
        [key_col],
        spread_by=id_col,
    )
    return sampled_docs.withColumn(
        copies_col, F.explode(F.sequence(F.lit(1), F.col(copies_col)))
    ).drop(key_col, copies_col)


def compute_source_targets(
    doc_sizes: DataFrame, weights: WeightFunction, budget_share: float, max_copies: int
) -> DataFrame:
    """Compute ``documents``, ``source_size`` and ``target`` per ``origin``. Null and negative weights count as 0.

    Uses water-filling: each source gets ``level`` words per unit of weight, up to its cap. Raising the level to
    redistribute the excess can cap more sources, so this repeats until the level converges.
    """
    if budget_share < 0 or max_copies < 1:
        raise ValueError(
            "the budget cannot be negative, and a document must be allowed once"
        )
    totals = doc_sizes.groupBy(F.col("origin.source").alias("source")).agg(
        F.count("*").alias("documents"), F.sum("size").alias("source_size")
    )
    sources = materialise(
        weights(totals).withColumn("weight", F.greatest("weight", F.lit(0.0))),
        "mix_sources",
    )
    cap = F.col("source_size") * max_copies
    level = 0.0
    while True:
        is_capped = F.col("weight") * level > cap
        total_words, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, cap).otherwise(0)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        if (
            not uncapped_weight
            or (
                next_level := (budget_share * total_words - capped_words)
                / uncapped_weight
            )
            <= level
        ):
            break
        level = next_level
    target = F.least(F.col("weight") * level, cap.cast("double"))
    return sources.select(
        F.struct("source").alias("origin"),
        "documents",
        "source_size",
        target.alias("target"),
    )


def _unit_columns(
    id_col: str, source_col: str, text_col: str, seed: int
) -> list[Column]:
    """Return the key columns of a sampling unit. The source is wrapped in a struct to make joins null-safe."""
    return [
        F.struct(F.col(source_col).alias("source")).alias("origin"),
        F.xxhash64(F.lit(seed), id_col, text_col).alias("unit"),
    ]


def _with_doc_sizes(
    docs: DataFrame, id_col: str, source_col: str, text_col: str, seed: int
) -> DataFrame:
    unit_cols = _unit_columns(id_col, source_col, text_col, seed)
    return docs.select(
        F.col(id_col).alias("id"), *unit_cols, word_count(text_col).alias("size")
    )


def _sample_copy_counts(doc_sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Sample the number of ``copies`` for each ``origin`` and ``unit``."""
    configure_workers(doc_sizes.sparkSession)
    rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    rates = targets.select(
        "origin",
        F.floor(rate).alias("certain"),
        (rate - F.floor(rate)).alias("chance"),
        F.ceil(F.col("documents") / BLOCK_UNITS).alias("blocks"),
    )
    units = join_lookup(doc_sizes, rates, ["origin"], spread_by="unit").groupBy(
        *rates.columns, "unit"
    )
    units = units.agg(F.sum("size").alias("size"), F.count("*").alias("documents"))
    schema = units.schema.toNullable()
    fan_in = BLOCK_UNITS // MAX_UNDECIDED_UNITS
    max_blocks = rates.agg(F.max("blocks")).first()[0] or 1
    is_decided = F.col("chance").isin(0.0, 1.0)
    decided = None
    while True:
        blocks = units.withColumn("block", F.pmod("unit", "blocks")).groupBy(
            "origin", "block"
        )
        sampled = materialise(blocks.applyInArrow(_sample_block, schema), "mix_flight")
        decided = (
            sampled.filter(is_decided)
            if decided is None
            else decided.union(sampled.filter(is_decided))
        )
        if max_blocks == 1:
            return decided.select(
                "origin",
                "unit",
                (F.col("certain") + F.col("chance")).cast("int").alias("copies"),
            )
        units = sampled.filter(~is_decided).withColumn(
            "blocks", F.ceil(F.col("blocks") / fan_in)
        )
        max_blocks = math.ceil(max_blocks / fan_in)


def _sample_block(block: pa.Table) -> pa.Table:
    """Run the flight phase on a block. If it is the source's only block, also decide all remaining units."""
    block = block.drop_columns("block").sort_by(
        [("size", "descending"), ("unit", "ascending")]
    )
    balancing_vars = np.column_stack(
        [block["size"].to_numpy(), block["documents"].to_numpy()]
    ).astype(np.float64)
    rng = np.random.default_rng(
        np.bitwise_xor.reduce(block["unit"].to_numpy().view(np.uint64))
    )
    probs = _run_flight_phase(
        block["chance"].to_numpy(), balancing_vars, MAX_UNDECIDED_UNITS, rng
    )
    if block["blocks"][0].as_py() == 1:
        undecided = cube.is_undecided(probs)
        flights = [
            _run_flight_phase(
                probs[undecided], balancing_vars[undecided], LANDING_UNITS, rng
            )
            for _ in range(FINAL_FLIGHTS)
        ]
        probs[undecided] = cube.run_landing_phase(
            np.array(flights), balancing_vars[undecided]
        )
    return block.set_column(
        block.schema.get_field_index("chance"), "chance", pa.array(probs)
    )


def _run_flight_phase(
    probs: np.ndarray,
    balancing_vars: np.ndarray,
    max_undecided: int,
    rng: np.random.Generator,
) -> np.ndarray:
    """Decide all but ``max_undecided`` units: the largest sequentially, then the rest in parallel."""
    steps = min(
        OUTLIER_STEPS, np.count_nonzero(cube.is_undecided(probs)) - max_undecided
    )
    return cube.run_flight_phase(
        cube.run_flight_largest_first(probs, balancing_vars, steps, rng)[None],
        balancing_vars,
        max_undecided,
        rng,
    )[0]
