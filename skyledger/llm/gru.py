"""A bidirectional gated recurrent unit (GRU) network that labels every position of a byte sequence (Cho et al. 2014).

For each direction, with x the byte, h the previous state, and one table row per byte in place of an embedding
and its input weights:

    update    = sigmoid(inputs[0, x] + h @ recurrent[0])
    reset     = sigmoid(inputs[1, x] + h @ recurrent[1])
    candidate = tanh(inputs[2, x] + reset * (h @ recurrent[2]))
    h         = h + update * (candidate - h)

A softmax over a linear projection of both directions' states gives each position's label probabilities. Batches are
arrays of shape (positions, sequences), so one time step for the whole batch takes a few matrix operations.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

PADDING = 256
VOCAB_SIZE = 257
# Slices that order a sequence for the forward and backward directions.
DIRECTION_SLICES = (slice(None), slice(None, None, -1))
MAX_GRADIENT_NORM = 1.0


class Network(NamedTuple):
    """Network weights or their gradients. The first axis of every field except ``bias`` is the direction."""

    inputs: np.ndarray
    recurrent: np.ndarray
    outputs: np.ndarray
    bias: np.ndarray


class _StepCache(NamedTuple):
    previous: np.ndarray
    gates: np.ndarray
    recalled: np.ndarray
    fresh: np.ndarray
    state: np.ndarray


def init_network(
    hidden_size: int, num_labels: int, rng: np.random.Generator
) -> Network:
    """Initialise random weights, with a different update gate bias per unit to cover a range of timescales."""
    inputs = rng.normal(0, 0.3, (2, 3, VOCAB_SIZE, hidden_size))
    inputs[:, 0] += np.linspace(1, -3, hidden_size)
    # Saturate the update gate at 0 for padding, so it leaves the state unchanged and gets no gradient.
    inputs[:, 0, PADDING] = -1000
    recurrent = rng.normal(0, hidden_size**-0.5, (2, 3, hidden_size, hidden_size))
    outputs = rng.normal(0, hidden_size**-0.5, (2, num_labels, hidden_size))
    return Network(
        *(
            weights.astype(np.float32)
            for weights in (inputs, recurrent, outputs, np.zeros((num_labels, 1)))
        )
    )


def predict_position_probs(network: Network, tokens: np.ndarray) -> np.ndarray:
    """Return label probabilities of shape (positions, labels, sequences), with 0 at padded positions."""
    logits = np.zeros(
        (len(tokens), len(network.bias), tokens.shape[1]), network.bias.dtype
    )
    for direction, order in enumerate(DIRECTION_SLICES):
        for logit, step in zip(
            logits[order], _forward_pass(network, direction, tokens[order])
        ):
            logit += network.outputs[direction] @ step.state.T
    return _softmax(logits + network.bias, tokens)


def loss_and_gradients(
    network: Network, tokens: np.ndarray, labels: np.ndarray
) -> tuple[float, Network]:
    """Return the mean cross-entropy over non-padding positions and its gradients, given one label per sequence."""
    caches = [
        list(_forward_pass(network, direction, tokens[order]))
        for direction, order in enumerate(DIRECTION_SLICES)
    ]
    states = np.array(
        [
            [step.state for step in cache][order]
            for cache, order in zip(caches, DIRECTION_SLICES)
        ]
    )
    logits = (network.outputs[:, None] @ states.swapaxes(2, 3)).sum(
        axis=0
    ) + network.bias
    deltas = _softmax(logits, tokens)

    token_mask = tokens != PADDING
    batch_indices = np.arange(tokens.shape[1])
    loss = -np.log(deltas[:, labels, batch_indices][token_mask] + 1e-30).mean()
    deltas[:, labels, batch_indices] -= token_mask
    deltas /= int(token_mask.sum())

    direction_grads = [
        _backpropagate(
            recurrent, cache, tokens[order], (deltas.swapaxes(1, 2) @ outputs)[order]
        )
        for recurrent, outputs, cache, order in zip(
            network.recurrent, network.outputs, caches, DIRECTION_SLICES
        )
    ]
    inputs, recurrent = map(np.array, zip(*direction_grads))
    return float(loss), Network(
        inputs,
        recurrent,
        (deltas @ states).sum(axis=1),
        deltas.sum(axis=(0, 2))[:, None],
    )


def train(
    windows: np.ndarray,
    labels: np.ndarray,
    hidden_size: int,
    num_steps: int,
    batch_size: int,
    lr: float,
    seed: int,
) -> Network:
    """Fit a network to ``windows``, one per row, using Adam with learning rate decay.

    Sampling is class-balanced, and some windows are randomly truncated so the model also learns short texts.
    """
    rng = np.random.default_rng(seed)
    counts = np.bincount(labels)
    network = init_network(hidden_size, len(counts), rng)
    batches = rng.choice(
        len(labels),
        (num_steps, batch_size),
        p=1 / counts[labels] / np.count_nonzero(counts),
    )
    first_moments, second_moments = (
        [np.zeros_like(weights) for weights in network] for _ in range(2)
    )
    for step, batch in enumerate(batches, 1):
        tokens = windows[batch].T.astype(np.intp, order="C")
        tokens[
            np.arange(len(tokens))[:, None] > rng.exponential(len(tokens), batch_size)
        ] = PADDING
        _, grads = loss_and_gradients(network, tokens, labels[batch])
        grad_norm = sum(float(np.square(grad).sum()) for grad in grads) ** 0.5
        step_size = (
            lr
            * min(1.0, 2 * (1 - (step - 1) / num_steps))
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        for weights, grad, first_moment, second_moment in zip(
            network, grads, first_moments, second_moments
        ):
            grad *= MAX_GRADIENT_NORM / max(grad_norm, MAX_GRADIENT_NORM)
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.01 * (grad * grad - second_moment)
            weights -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    return network


def _forward_pass(
    network: Network, direction: int, tokens: np.ndarray
) -> Iterator[_StepCache]:
    """Run one direction over ``tokens``, which must already be ordered for that direction."""
    # sigmoid(a) is (1 + tanh(a / 2)) / 2, which cannot overflow. The inner division is folded into the weights.
    scale = np.array([0.5, 0.5, 1], network.inputs.dtype)[:, None, None]
    inputs = network.inputs[direction] * scale
    recurrent = network.recurrent[direction] * scale
    state = np.zeros((tokens.shape[1], inputs.shape[-1]), inputs.dtype)
    for step_tokens in tokens:
        input_proj = inputs.take(step_tokens, axis=1)
        hidden_proj = state @ recurrent
        gates, candidate = input_proj[:2], input_proj[2]
        gates += hidden_proj[:2]
        np.tanh(gates, out=gates)
        gates += 1
        gates *= 0.5
        candidate += gates[1] * hidden_proj[2]
        np.tanh(candidate, out=candidate)
        prev_state, state = state, candidate - state
        state *= gates[0]
        state += prev_state
        yield _StepCache(prev_state, gates, hidden_proj[2], candidate, state)


def _backpropagate(
    recurrent: np.ndarray,
    cache: list[_StepCache],
    tokens: np.ndarray,
    state_grads: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Compute gradients for one direction's input table and recurrent weights by backpropagation through time."""
    hidden_size = recurrent.shape[-1]
    input_proj_grads = np.empty((3, *state_grads.shape), recurrent.dtype)
    recurrent_grad = np.zeros_like(recurrent)
    recurrent_transposed = recurrent.swapaxes(1, 2).copy()
    upstream_grad = 0
    for position in reversed(range(len(cache))):
        prev_state, (update, reset), hidden_proj, candidate, _ = cache[position]
        state_grad = state_grads[position] + upstream_grad
        skip_grad = state_grad * (1 - update)
        gate_grads = input_proj_grads[:, position]
        gate_grads[2] = state_grad * update * (1 - candidate * candidate)
        candidate_proj_grad = gate_grads[2] * reset
        gate_grads[0] = skip_grad * update * (candidate - prev_state)
        gate_grads[1] = candidate_proj_grad * hidden_proj * (1 - reset)
        hidden_proj_grads = np.array(
            [gate_grads[0], gate_grads[1], candidate_proj_grad]
        )
        recurrent_grad += prev_state.T @ hidden_proj_grads
        upstream_grad = skip_grad + (hidden_proj_grads @ recurrent_transposed).sum(
            axis=0
        )
    flat_indices = (tokens[..., None] * hidden_size + np.arange(hidden_size)).ravel()
    input_grad = [
        np.bincount(flat_indices, grads.ravel(), VOCAB_SIZE * hidden_size)
        for grads in input_proj_grads
    ]
    return (
        np.array(input_grad, recurrent.dtype).reshape(3, VOCAB_SIZE, hidden_size),
        recurrent_grad,
    )


def _softmax(logits: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    logits -= logits.max(axis=1, keepdims=True)
    np.exp(logits, out=logits)
    logits *= ((tokens != PADDING) / logits.sum(axis=1))[:, None]
    return logits
