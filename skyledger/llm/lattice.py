"""Word segmentation lattices over the pieces of a unigram vocabulary (Kudo 2018).

Nodes are byte positions and each matching piece is an edge. A segmentation's probability is the product of its piece
probabilities. A word's probability is the sum over all segmentations, computed in log space by the forward algorithm.
Words of equal length are batched as the columns of one array. Long words, such as paragraphs in a script without
spaces, are split into fixed-size chunks and batched the same way.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from functools import cached_property
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece

from skyledger.llm.arrays import flatten_bytes, concat_ranges
from skyledger.llm.forward import ChunkedForward, edge_posteriors, forward
from skyledger.llm.words import NORMALIZATION_TABLE

# The end-of-text piece. It is empty, so it never appears as a lattice edge.
END = b""
WORD_MARK = "\u2581"
POSITIONS_PER_PASS = 1 << 16
STRETCH_BYTES = 128
# Left padding for a word's first chunk. It matches no trie transition and has log probability 0.
BLANK = -(1 << 40)


class PieceModel:
    """A unigram distribution over pieces, built from positive ``weights``. A leading space marks a word's start.

    ``END`` and the 256 single bytes default to the minimum weight, so every text has a nonzero probability.
    """

    def __init__(self, weights: Mapping[bytes, float]) -> None:
        min_weight = min(weights.values(), default=1.0)
        if not min_weight > 0:
            raise ValueError("the weights of pieces must be positive")
        weights = dict.fromkeys(
            [END, *(bytes([byte]) for byte in range(256))], min_weight
        ) | dict(weights)
        self.pieces = list(weights)
        self.log_probabilities = np.log(
            np.array(list(weights.values())) / sum(weights.values())
        )
        self._reach = max(map(len, self.pieces))
        self._stretch = max(STRETCH_BYTES, self._reach)

    @classmethod
    def from_sentencepiece(cls, path: str | Path) -> PieceModel:
        """Load the pieces of a SentencePiece model that can occur in a lower-cased word, weighted by score.

        Unigram model scores are log probabilities. BPE model scores are negated ranks, which are converted to
        probabilities using Zipf's law.
        """
        model = sentencepiece.SentencePieceProcessor(model_file=str(path))
        scores = {}
        for piece_id in range(len(model)):
            piece = model.id_to_piece(piece_id).replace(WORD_MARK, " ").encode()
            is_text = not (
                model.is_control(piece_id)
                or model.is_unknown(piece_id)
                or model.is_byte(piece_id)
            )
            if (
                is_text
                and piece == piece.translate(NORMALIZATION_TABLE)
                and b" " not in piece[1:]
            ):
                scores[piece] = model.get_score(piece_id)
        are_ranks = all(score.is_integer() for score in scores.values())
        return cls(
            {
                piece: 1 / (1 - score) if are_ranks else np.exp(score)
                for piece, score in scores.items()
            }
        )

    @property
    def end_log_probability(self) -> float:
        return float(self.log_probabilities[0])

    def updated(self, counts: np.ndarray, prior_strength: float) -> PieceModel:
        """Return a model re-estimated from ``counts``, with this one as a prior of ``prior_strength`` pseudocounts."""
        return PieceModel(
            dict(
                zip(
                    self.pieces,
                    counts + prior_strength * np.exp(self.log_probabilities),
                )
            )
        )

    def log_likelihoods(self, words: pa.Array) -> np.ndarray:
        """Return the natural log of each word's probability, marginalised over all segmentations."""
        likelihoods = np.zeros(len(words))
        for word_ids, edges in self._lattices(words):
            likelihoods[word_ids] = forward(self._edge_scores[edges])[-1]
        chunked = self._chain(words)
        likelihoods[chunked.words[chunked.is_last]] = chunked.exits[chunked.is_last, -1]
        return likelihoods

    def expected_counts(self, words: pa.Array, frequencies: np.ndarray) -> np.ndarray:
        """Return the expected count of each piece, weighting each word by its frequency."""

        def count_pieces(
            word_ids: np.ndarray, edges: np.ndarray, *boundary_scores: np.ndarray
        ) -> np.ndarray:
            edge_counts = (
                edge_posteriors(self._edge_scores[edges], *boundary_scores)
                * frequencies[word_ids]
            )
            return np.bincount(edges.ravel(), edge_counts.ravel(), len(self.pieces))[
                : len(self.pieces)
            ]

        counts = sum(
            (count_pieces(*lattices) for lattices in self._lattices(words)),
            np.zeros(len(self.pieces)),
        )
        chunked, batch_start = self._chain(words), 0
        backward_scores = chunked.departures()
        for word_ids, edges in self._stretches(words):
            batch = slice(batch_start, batch_start + len(word_ids))
            counts += count_pieces(
                word_ids, edges, chunked.entries[batch].T, backward_scores[batch].T
            )
            batch_start = batch.stop
        return counts

    @cached_property
    def _edge_scores(self) -> np.ndarray:
        """Log probabilities by piece id, followed by two sentinel entries for "no piece" and padding."""
        return np.append(self.log_probabilities, [-np.inf, 0.0])

    @cached_property
    def _trie(self) -> tuple[pd.Index, np.ndarray]:
        """The piece trie's transitions, encoded as ``256 * node + byte``, and the id of the piece each completes.

        Transition i leads to node i + 1, and node 0 is the root.
        """
        transitions: dict[int, int] = {}
        piece_by_node = {}
        for piece_id, piece in enumerate(self.pieces):
            node = 0
            for byte in piece:
                node = transitions.setdefault(256 * node + byte, len(transitions) + 1)
            piece_by_node[node] = piece_id
        return pd.Index(list(transitions)), np.array(
            [
                piece_by_node.get(node, len(self.pieces))
                for node in transitions.values()
            ],
            np.int32,
        )

    def _lattices(self, words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the word indices and lattice edges for each batch of short, equal-length words."""
        data, offsets = flatten_bytes(words)
        lengths = np.diff(offsets)
        for length in np.unique(lengths[(lengths > 0) & (lengths <= self._stretch)]):
            same_length_ids = np.flatnonzero(lengths == length)
            batch_size = max(1, POSITIONS_PER_PASS // length)
            for batch_start in range(0, len(same_length_ids), batch_size):
                word_ids = same_length_ids[batch_start : batch_start + batch_size]
                yield word_ids, self._edges(
                    data[offsets[word_ids] + np.arange(length)[:, None]]
                )

    def _stretches(self, words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of consecutive long-word chunks, as each chunk's word index and the edges ending in it."""
        data, offsets = flatten_bytes(words)
        lengths = np.diff(offsets)
        chunk_counts = np.where(
            lengths > self._stretch, -(-lengths // self._stretch), 0
        )
        chunk_word_ids = np.repeat(np.arange(len(chunk_counts)), chunk_counts)
        starts = offsets[chunk_word_ids + 1] + self._stretch * concat_ranges(
            -chunk_counts, chunk_counts
        )
        batch_size = max(1, POSITIONS_PER_PASS // self._stretch)
        for batch_start in range(0, len(chunk_word_ids), batch_size):
            word_ids = chunk_word_ids[batch_start : batch_start + batch_size]
            positions = (
                starts[batch_start : batch_start + batch_size]
                + np.arange(-self._reach, self._stretch)[:, None]
            )
            is_padding = positions < offsets[word_ids]
            edges = self._edges(
                np.where(
                    is_padding,
                    BLANK,
                    data.take(positions, mode="clip").astype(np.int64),
                )
            )
            edges[:, 0][is_padding] = len(self.pieces) + 1
            yield word_ids, edges[self._reach :]

    def _chain(self, words: pa.Array) -> ChunkedForward:
        return ChunkedForward(
            (
                (word_ids, self._edge_scores[edges])
                for word_ids, edges in self._stretches(words)
            ),
            self._reach,
        )

    def _edges(self, word_bytes: np.ndarray) -> np.ndarray:
        """Return ``edges``, where ``edges[t, d, w]`` is the id of the piece of d + 1 bytes ending at byte t of word w.

        The trie is traversed from all positions at once, dropping those with no matching transition.
        """
        transitions, piece_ids = self._trie
        flat_bytes = word_bytes.ravel()
        n_words = word_bytes.shape[1]
        positions = np.arange(flat_bytes.size)
        nodes = np.zeros(flat_bytes.size, np.int64)
        layers = []
        while True:
            transition_ids = transitions.get_indexer(
                256 * nodes + flat_bytes[positions]
            )
            positions = positions[transition_ids >= 0]
            transition_ids = transition_ids[transition_ids >= 0]
            if not len(positions):
                return np.stack(layers, axis=1)
            layers.append(np.full(word_bytes.shape, len(self.pieces), np.int32))
            layers[-1].ravel()[positions] = piece_ids[transition_ids]
            n_active = np.searchsorted(positions, flat_bytes.size - n_words)
            positions = positions[:n_active] + n_words
            nodes = transition_ids[:n_active] + 1
