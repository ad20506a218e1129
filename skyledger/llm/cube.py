"""The cube method of balanced sampling (Deville and Tillé 2004), with two constraints: total size and count.

The flight phase moves the inclusion probabilities in a random walk that preserves both totals, until one
probability reaches 0 or 1. Every step has zero mean, so each unit keeps its inclusion probability. Once only a few
units are undecided, the landing phase enumerates every way to round them.
"""

from __future__ import annotations

import numpy as np

NUM_CONSTRAINTS = 2
TOLERANCE = 1e-9


def is_undecided(probs: np.ndarray) -> np.ndarray:
    """Return a mask of the probabilities strictly between 0 and 1."""
    return (probs > 0) & (probs < 1)


def run_flight_phase(
    probs: np.ndarray,
    aux_vars: np.ndarray,
    max_undecided: int,
    rng: np.random.Generator,
) -> np.ndarray:
    """Decide all but ``max_undecided`` units in each row of ``probs``, treating rows as independent flights.

    ``aux_vars`` holds each unit's contribution to the two totals. Any three units have a direction that preserves
    both, so each iteration updates all disjoint triples of neighbours at once and decides at least a third of the
    units. Units of similar size should be adjacent: a large unit's probability barely changes next to small ones.
    """
    probs = probs.copy()
    while True:
        undecided = is_undecided(probs)
        num_undecided = undecided.sum(axis=1, keepdims=True)
        num_triples = np.clip(
            num_undecided - max(max_undecided, NUM_CONSTRAINTS), 0, num_undecided // 3
        )
        active = undecided & (undecided.cumsum(axis=1) <= 3 * num_triples)
        if not active.any():
            return probs
        directions = _null_space_directions(
            aux_vars[np.nonzero(active)[1]].reshape(-1, 3, NUM_CONSTRAINTS)
        )
        probs[active] = _random_walk_step(
            probs[active].reshape(-1, 3), directions, rng
        ).ravel()


def run_flight_largest_first(
    probs: np.ndarray, aux_vars: np.ndarray, steps: int, rng: np.random.Generator
) -> np.ndarray:
    """Run up to ``steps`` steps of one flight, each moving the largest undecided unit and rebalancing the rest.

    This costs a pass over all units per decision, but it resolves outliers that the landing phase would round poorly.
    """
    probs = probs.copy()
    for _ in range(steps):
        undecided = np.flatnonzero(is_undecided(probs))
        if len(undecided) <= NUM_CONSTRAINTS:
            break
        constraints = aux_vars[undecided]
        one_hot = (np.arange(len(undecided)) == constraints[:, 0].argmax()).astype(
            float
        )
        direction = one_hot - constraints @ np.linalg.lstsq(constraints, one_hot)[0]
        if (max_abs := np.abs(direction).max()) < TOLERANCE**0.5:
            break
        probs[undecided] = _random_walk_step(
            probs[None, undecided], direction[None] / max_abs, rng
        )[0]
    return probs


def run_landing_phase(probs: np.ndarray, aux_vars: np.ndarray) -> np.ndarray:
    """Return the rounding with the smallest total size error across all flights in ``probs``.

    Only roundings with a count error below two units are eligible. One exists, since continuing the flight down to
    two undecided units would produce it.
    """
    samples = []
    for flight in probs:
        undecided = np.flatnonzero(is_undecided(flight))
        samples.append(np.tile(flight, (1 << len(undecided), 1)))
        samples[-1][:, undecided] = (
            np.arange(len(samples[-1]))[:, None] >> np.arange(len(undecided)) & 1
        )
    samples = np.concatenate(samples)
    size_errors, count_errors = np.abs((samples - probs[0]) @ aux_vars).round(6).T
    violates_count = count_errors >= NUM_CONSTRAINTS * aux_vars[:, 1].max(initial=1)
    return samples[np.lexsort((count_errors, size_errors, violates_count))[0]]


def _null_space_directions(triples: np.ndarray) -> np.ndarray:
    """Return a direction orthogonal to both constraints for each triple, scaled to a maximum absolute value of 1."""
    sizes, counts = triples[..., 0], triples[..., 1]
    directions = np.cross(sizes, counts)
    # If sizes are proportional to counts, the constraints coincide and any count-preserving direction works.
    parallel = ~directions.any(axis=1)
    directions[parallel] = np.cross(counts[parallel], [0.0, 0.0, 1.0])
    return directions / np.abs(directions).max(axis=1, keepdims=True)


def _random_walk_step(
    probs: np.ndarray, directions: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Move each row forwards or backwards to a face of the cube, chosen at random so the expected change is zero."""
    with np.errstate(divide="ignore"):
        forward_step = (
            np.where(directions > 0, 1 - probs, probs) / np.abs(directions)
        ).min(axis=1)
        backward_step = (
            np.where(directions > 0, probs, 1 - probs) / np.abs(directions)
        ).min(axis=1)
    is_forward = rng.random(len(probs)) < backward_step / (forward_step + backward_step)
    updated = (
        probs + np.where(is_forward, forward_step, -backward_step)[:, None] * directions
    )
    return np.where(
        updated < TOLERANCE, 0.0, np.where(updated > 1 - TOLERANCE, 1.0, updated)
    )
