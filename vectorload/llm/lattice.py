"""The forward-backward algorithm over all segmentations of words into subword pieces."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from math import exp, inf, log1p

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from vectorload.llm.words import flatten_bytes, positions_within_segments


class PieceTrie:
    """A byte trie for matching vocabulary pieces. Only a piece's first byte may be a space."""

    def __init__(self, pieces: Sequence[bytes]):
        edges: dict[int, int] = {}
        piece_id_by_node: dict[int, int] = {}
        for piece_id, piece in enumerate(pieces):
            node = 0
            for byte in piece:
                node = edges.setdefault(node << 8 | byte, len(edges) + 1)
            piece_id_by_node[node] = piece_id
        self._edges = np.array(sorted(edges), np.int64)
        self._targets = np.array(
            [edges[edge] for edge in self._edges.tolist()], np.int64
        )
        self._pieces = np.full(len(edges) + 1, -1)
        self._pieces[list(piece_id_by_node)] = list(piece_id_by_node.values())
        self.longest = max(map(len, pieces))

    def occurrences(self, content: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start, length and piece id of every match at any offset in ``content``."""
        data = np.frombuffer(content + b" ", np.uint8)
        starts = np.arange(len(content))
        nodes = np.zeros(len(content), np.int64)
        matches = []
        while len(starts) or not matches:
            edge_keys = nodes << 8 | data[starts + len(matches)]
            edge_idx = np.searchsorted(self._edges, edge_keys).clip(
                max=len(self._edges) - 1
            )
            has_edge = self._edges[edge_idx] == edge_keys
            starts = starts[has_edge]
            nodes = self._targets[edge_idx[has_edge]]
            piece_ids = self._pieces[nodes]
            is_piece = piece_ids >= 0
            lengths = np.full(is_piece.sum(), len(matches) + 1)
            matches.append((starts[is_piece], lengths, piece_ids[is_piece]))
        return tuple(map(np.concatenate, zip(*matches)))


class Lattice:
    """A segmentation lattice for a batch of words, each prefixed with a space.

    Each byte boundary in a word is a node, and each matching piece is an edge. The forward and
    backward passes run in log space, one byte position at a time, vectorized across words.
    """

    def __init__(self, words: pa.Array, trie: PieceTrie, log_weights: np.ndarray):
        content, offsets = flatten_bytes(
            pc.binary_join_element_wise(b"", words.cast("binary"), b" ")
        )
        starts, lengths, self._piece = trie.occurrences(content)
        word_lengths = np.diff(offsets)
        word_ids = np.arange(len(words))
        self._word = np.repeat(word_ids, word_lengths)[starts]
        self._depth = positions_within_segments(word_lengths)[starts]
        self._tail, self._head = starts + self._word, starts + self._word + lengths
        self._first = offsets[:-1] + word_ids
        self._last = offsets[1:] + word_ids
        self._weight = log_weights[self._piece]
        self._n_nodes = len(content) + len(words)
        self._n_pieces = len(log_weights)
        self._forward = self._sweep(self._first, self._tail, self._head, self._steps())

    def log_likelihoods(self) -> np.ndarray:
        """Return each word's log likelihood, marginalized over all of its segmentations."""
        return self._forward[self._last]

    def expected_counts(self, word_counts: np.ndarray) -> np.ndarray:
        """Return the expected count of each piece, weighting words by ``word_counts``."""
        steps = reversed(list(self._steps()))
        backward = self._sweep(self._last, self._head, self._tail, steps)
        edge_log_probs = self._forward[self._tail] + self._weight + backward[self._head]
        posteriors = np.exp(edge_log_probs - self.log_likelihoods()[self._word])
        return np.bincount(
            self._piece, posteriors * word_counts[self._word], self._n_pieces
        )

    def _steps(self) -> Iterator[np.ndarray]:
        """Yield edge indices grouped by start position within the word, in ascending order."""
        depth = self._depth.astype(np.min_scalar_type(self._depth.max(initial=0)))
        order, start = np.argsort(depth, kind="stable"), 0
        for end in np.cumsum(np.bincount(self._depth)).tolist():
            yield order[start:end]
            start = end

    def _sweep(self, origins, sources, targets, steps) -> np.ndarray:
        totals = np.full(self._n_nodes, -np.inf)
        totals[origins] = 0
        for edges in steps:
            np.logaddexp.at(
                totals, targets[edges], totals[sources[edges]] + self._weight[edges]
            )
        return totals


class LongLattice:
    """A :class:`Lattice` variant for a single word that is too long to batch with others.

    The passes run one edge at a time. Edges are computed for ``block_size`` bytes at a time and
    then discarded, so memory use is two floats per byte regardless of how many pieces overlap.
    """

    def __init__(
        self,
        word: bytes,
        trie: PieceTrie,
        log_weights: np.ndarray,
        block_size: int = 1 << 13,
    ):
        self._content = b" " + word
        self._trie = trie
        self._weights = log_weights
        self._firsts = range(0, len(self._content), block_size)
        self._forward = self._totals(origin=0)
        for nodes, sources, targets, piece_ids in map(self._edges, self._firsts):
            _propagate_totals(
                self._forward[nodes], sources, targets, log_weights[piece_ids]
            )

    def log_likelihoods(self) -> np.ndarray:
        return self._forward[-1:].copy()

    def expected_counts(self, word_counts: np.ndarray) -> np.ndarray:
        backward = self._totals(origin=-1)
        counts = np.zeros(len(self._weights))
        for nodes, sources, targets, piece_ids in map(
            self._edges, reversed(self._firsts)
        ):
            weights = self._weights[piece_ids]
            _propagate_totals(
                backward[nodes], targets[::-1], sources[::-1], weights[::-1]
            )
            edge_log_probs = (
                self._forward[nodes][sources] + weights + backward[nodes][targets]
            )
            counts += np.bincount(
                piece_ids, np.exp(edge_log_probs - self._forward[-1]), len(counts)
            )
        return counts * word_counts[0]

    def _totals(self, origin: int) -> np.ndarray:
        totals = np.full(len(self._content) + 1, -np.inf)
        totals[origin] = 0
        return totals

    def _edges(
        self, block_start: int
    ) -> tuple[slice, np.ndarray, np.ndarray, np.ndarray]:
        """Return a block's reachable node slice and outgoing edges, indexed within that slice."""
        nodes = slice(block_start, block_start + self._firsts.step + self._trie.longest)
        starts, lengths, piece_ids = self._trie.occurrences(self._content[nodes])
        edge_idx = np.argsort(starts, kind="stable")[
            : np.count_nonzero(starts < self._firsts.step)
        ]
        return (
            nodes,
            starts[edge_idx],
            starts[edge_idx] + lengths[edge_idx],
            piece_ids[edge_idx],
        )


def _propagate_totals(
    totals: np.ndarray, sources: np.ndarray, targets: np.ndarray, weights: np.ndarray
):
    """Propagate ``totals`` in place along each edge, in order, accumulating with log-sum-exp."""
    values = totals.tolist()
    for source, target, weight in zip(
        sources.tolist(), targets.tolist(), weights.tolist()
    ):
        incoming = values[source] + weight
        current = values[target]
        if incoming > current:
            values[target] = incoming + log1p(exp(current - incoming))
        elif incoming > -inf:
            values[target] = current + log1p(exp(incoming - current))
    totals[:] = values
