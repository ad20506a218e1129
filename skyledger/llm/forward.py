"""The forward algorithm in log space over a batch of lattices, with a backward pass for edge posteriors.

``scores[t, d, w]`` is the log probability of the edge of d + 1 bytes that ends with byte t of lattice w.

The recursion takes one step per byte, which is efficient only when vectorised over many lattices. Long words are
therefore split into chunks, which are processed in parallel from every possible entry node. This gives each chunk
a small transfer matrix, and chaining those takes one step per chunk. The result is exact: no path is dropped.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np

# Log probability of an unreachable node. It is finite so that subtraction does not produce NaN.
LOG_ZERO = -1e30


def forward(
    scores: np.ndarray, entry_log_probs: np.ndarray | None = None
) -> np.ndarray:
    """Return the log probability of reaching each node.

    The result starts with ``entry_log_probs``, the values for the nodes before the first byte. By default there is
    one such node, with probability 1.
    """
    entry_log_probs = (
        np.zeros((1, scores.shape[-1])) if entry_log_probs is None else entry_log_probs
    )
    log_alpha = np.concatenate(
        [entry_log_probs, np.empty((len(scores), *entry_log_probs.shape[1:]))]
    )
    for end, edge_scores in enumerate(scores, len(entry_log_probs)):
        log_alpha[end] = _logsumexp(_incoming_log_probs(log_alpha, edge_scores, end))
    return log_alpha


def edge_posteriors(
    scores: np.ndarray,
    entry_log_probs: np.ndarray | None = None,
    exit_probs: np.ndarray | None = None,
) -> np.ndarray:
    """Compute the posterior probability of each edge with a backward pass from the last node to the first.

    ``exit_probs`` is the probability of exiting from each of the final nodes. By default all paths exit from the last.
    """
    log_alpha = forward(scores, entry_log_probs)
    exit_probs = np.ones((1, 1)) if exit_probs is None else exit_probs
    node_probs = np.zeros_like(log_alpha)
    posteriors = np.zeros_like(scores)
    node_probs[-len(exit_probs) :] = exit_probs
    for end, edge_scores, step_posteriors in zip(
        reversed(range(len(log_alpha))), scores[::-1], posteriors[::-1]
    ):
        edge_probs = (
            np.exp(_incoming_log_probs(log_alpha, edge_scores, end) - log_alpha[end])
            * node_probs[end]
        )
        step_posteriors[: len(edge_probs)] = edge_probs
        node_probs[end - len(edge_probs) : end] += edge_probs[::-1]
    return posteriors


class ChunkedForward:
    """The forward algorithm across chunks, for edges of at most ``max_edge_length`` bytes.

    ``batches`` yields, in order, the word indices and scores of each batch of chunks. ``entries`` and ``exits`` have
    one row per chunk: the log probabilities of the ``max_edge_length`` nodes before it, and of its final nodes.
    """

    def __init__(
        self, batches: Iterable[tuple[np.ndarray, np.ndarray]], max_edge_length: int
    ) -> None:
        words, self._transfers = [], []
        for word_indices, scores in batches:
            words.extend(word_indices)
            self._transfers.extend(_transfers(scores, max_edge_length))
        self.words = np.array(words, np.int64)
        self.is_last = np.diff(self.words, append=-1) != 0
        self._continues = np.diff(self.words, prepend=-1) == 0
        self.entries, self.exits = np.full((2, len(words), max_edge_length), LOG_ZERO)
        self.entries[:, -1] = 0
        for chunk in range(len(words)):
            if self._continues[chunk]:
                self.entries[chunk] = self.exits[chunk - 1]
            self.exits[chunk] = np.logaddexp.reduce(self._crossings(chunk), axis=1)

    def departures(self) -> np.ndarray:
        """Return, per chunk, the probability that a path exits from each of its final nodes."""
        exit_probs = np.zeros_like(self.exits)
        exit_probs[self.is_last, -1] = 1
        for chunk in np.flatnonzero(self._continues)[::-1]:
            entry_probs = exit_probs[chunk] @ np.exp(
                self._crossings(chunk) - self.exits[chunk, :, None]
            )
            exit_probs[chunk - 1, -len(entry_probs) :] = entry_probs
        return exit_probs

    def _crossings(self, chunk: int) -> np.ndarray:
        """Return the log probability of reaching each of a chunk's exit nodes via each entry node."""
        transfer = self._transfers[chunk]
        return transfer + self.entries[chunk, -transfer.shape[1] :]


def _transfers(scores: np.ndarray, max_edge_length: int) -> np.ndarray:
    """Compute each chunk's transfer matrix: the log probability of reaching each exit node from each entry node."""
    _, depth, num_chunks = scores.shape
    log_identity = np.where(np.eye(depth, dtype=bool), 0.0, LOG_ZERO)[
        :, :, None
    ].repeat(num_chunks, axis=2)
    return (
        forward(scores[:, :, None], log_identity)[-max_edge_length:]
        .transpose(2, 0, 1)
        .copy()
    )


def _incoming_log_probs(
    log_alpha: np.ndarray, edge_scores: np.ndarray, end: int
) -> np.ndarray:
    """Return the log probability of reaching node ``end`` via each incoming edge, shortest edge first."""
    source_log_probs = log_alpha[max(0, end - len(edge_scores)) : end][::-1]
    return source_log_probs + edge_scores[: len(source_log_probs)]


def _logsumexp(terms: np.ndarray) -> np.ndarray:
    """Compute log-sum-exp per column. ``np.logaddexp`` is faster for few words, shifting by the maximum for many."""
    if terms[0].size < 16:
        return np.logaddexp.reduce(terms)
    max_term = terms.max(axis=0)
    return max_term + np.log(np.exp(terms - max_term).sum(axis=0))
