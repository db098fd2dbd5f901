"""Seed-and-extend alignment to find duplicate spans between two texts, scoring each as a whole.

A run of matching shingles is extended in both directions, across word substitutions, insertions and
deletions, into a chain of runs. Any subchain that is long and similar enough is a duplicate.
"""

from __future__ import annotations

import functools
import math
from dataclasses import dataclass
from fractions import Fraction

import numpy as np

from vectorload.llm.words import lengths_to_offsets


@dataclass(frozen=True)
class PassageConfig:
    """Configuration for duplicate passage detection.

    A passage has at least ``min_words`` words, compared with A-Z lowercased. It starts and ends
    with a shingle of ``shingle_words`` words that also occurs in the source. Its overall Jaccard
    similarity to the source is at least ``threshold``, counting shingles shared in the same order.

    Two positions are compared if their windows match on ``n_hashes`` min-hashes. More hashes yield
    more windows and fewer false-positive candidates, but do not change what counts as a passage.
    """

    min_words: int = 50
    shingle_words: int = 5
    threshold: float = 0.8
    n_hashes: int = 3

    def __post_init__(self):
        if not 1 <= self.shingle_words <= self.min_words or not 0 < self.threshold <= 1:
            raise ValueError(
                "Need 1 <= shingle_words <= min_words, and a threshold in (0, 1]"
            )
        if self.n_hashes < 1:
            raise ValueError("Need at least one hash")

    @property
    def length(self) -> int:
        """Minimum passage length, in shingles."""
        return self.min_words - self.shingle_words + 1

    @functools.cached_property
    def allowance(self) -> Fraction:
        """Number of unmatched shingles, across both texts, allowed per shared shingle."""
        return 1 / Fraction(str(self.threshold)) - 1

    @functools.cached_property
    def min_shared(self) -> int:
        return math.ceil(self.length / (1 + self.allowance))

    @functools.cached_property
    def max_gap(self) -> int:
        """Maximum unmatched shingles per gap; a wider gap needs one side to be a passage itself."""
        return math.floor(2 * (self.length - 1) * self.allowance)

    @functools.cached_property
    def anchor(self) -> int:
        """Exact-match run length, in shingles, guaranteed in any passage since edits are limited."""
        if not self.allowance:
            return self.length
        shared_per_edit = (2 * self.shingle_words - 1) / self.allowance
        longest_runs = (
            max(self.min_shared, n * shared_per_edit) / (n + 1)
            for n in range(1, self.length + 1)
        )
        return min(math.ceil(min(longest_runs)), self.length)

    @functools.cached_property
    def reach(self) -> int:
        """Maximum distance from a shingle to either end of the shortest passage containing it."""
        return 2 * self.length + self.max_gap


def find_repeated_passages(
    query: np.ndarray, source: np.ndarray, seeds: np.ndarray, passages: PassageConfig
) -> set[tuple[int, int, bool]]:
    """Return ``(start, end, is_verbatim)`` shingle spans of ``query`` that duplicate ``source``.

    Each row of ``seeds`` holds the query and source positions of a matching shingle, in ascending
    order, and is extended into a chain. Exact matches within a near-duplicate are also returned.
    """
    spans = set()
    is_covered = bytearray(len(query))
    min_length = passages.length
    # End position of the alignment in ``query`` for each offset between the two texts.
    aligned_end_by_offset: dict[int, int] = {}

    def should_skip_seed(query_pos: int, start: int) -> bool:
        if query_pos < aligned_end_by_offset.get(start - query_pos, 0):
            return True
        return (
            is_covered.find(0, max(query_pos - min_length, 0), query_pos + min_length)
            < 0
        )

    for query_pos, source_pos in hopeful_seeds(query, source, seeds, passages).tolist():
        if should_skip_seed(query_pos, source_pos):
            continue
        # If a shingle repeats within a window, any occurrence may be the window's centre.
        search_start = max(source_pos - passages.anchor, 0)
        starts = search_start + np.flatnonzero(
            source[search_start : source_pos + passages.anchor] == query[query_pos]
        )
        # Periodic text has many windows with one signature; ``crowds`` seeds each of its passages.
        is_periodic = (
            len(starts) > 1
            and np.count_nonzero(query[seeds[:, 0]] == query[query_pos]) > 1
        )
        for start in [source_pos] if is_periodic else starts.tolist():
            if should_skip_seed(query_pos, start):
                continue
            chain = _chain_matching_runs(
                query, source, query_pos, start, passages.max_gap
            )
            aligned_end_by_offset.update(
                (source_first - first, first + size)
                for first, source_first, size in chain
            )
            exact_spans = [
                (first, first + size) for first, _, size in chain if size >= min_length
            ]
            for first, end in exact_spans + (
                _find_similar_spans(chain, passages) if chain[1:] else []
            ):
                is_covered[first:end] = b"\1" * (end - first)
                spans.add((first, end, (first, end) in exact_spans))
    return spans


def hopeful_seeds(
    query: np.ndarray, source: np.ndarray, seeds: np.ndarray, passages: PassageConfig
) -> np.ndarray:
    """Filter out ``seeds`` with too few shared shingles nearby to form a passage.

    In both texts, a chain stays within a cluster of shared shingles whose gaps it can bridge.
    Hashes are truncated to 16 bits here, which is safe because collisions only enlarge clusters.
    """
    max_distance = max(passages.max_gap + 1, passages.anchor)
    truncated_hashes = [shingles.astype(np.uint16) for shingles in (query, source)]
    for side in (1, 0):
        in_other = np.zeros(1 << 16, bool)
        in_other[truncated_hashes[1 - side]] = True
        (positions,) = in_other.take(truncated_hashes[side]).nonzero()
        if len(positions) < passages.min_shared:
            return seeds[:0]
        (cluster_ends,) = (positions[1:] - positions[:-1] > max_distance).nonzero()
        if len(cluster_ends):
            bounds = np.concatenate([[-1], cluster_ends, [len(positions) - 1]])
            has_min_shared = bounds[1:] - bounds[:-1] >= passages.min_shared
            seeds = seeds[
                has_min_shared[positions[cluster_ends].searchsorted(seeds[:, side])]
            ]
    return seeds


def find_candidate_passages(places: np.ndarray, passages: PassageConfig) -> list[slice]:
    """Return slices of the ascending shingle positions ``places`` that could form passages.

    Assumes a best-case source that contains those shingles and where each edit costs the fewest.
    """
    if len(places) < passages.min_shared:
        return []
    bounds = np.flatnonzero(np.diff(places, prepend=-2, append=-2) != 1)
    run_starts = places[bounds[:-1]]
    run_sizes = np.diff(bounds)
    min_edit_cost = passages.shingle_words - 1
    gaps = np.diff(run_starts) - run_sizes[:-1]
    source_gaps = np.maximum(gaps, min_edit_cost) + min_edit_cost - gaps
    # Penalise gaps that a chain cannot bridge so that no number of shared shingles offsets them.
    source_gaps[gaps + source_gaps > passages.max_gap] = len(places) * (
        passages.max_gap + 1
    )
    chain = np.column_stack(
        [run_starts, lengths_to_offsets(run_sizes[:-1] + source_gaps), run_sizes]
    )
    candidates: list[slice] = []
    for low, high in np.searchsorted(
        places, _find_similar_spans(chain, passages)
    ).tolist():
        overlaps = candidates and low < candidates[-1].stop
        candidates.append(slice(candidates.pop().start if overlaps else low, high))
    return candidates


def _chain_matching_runs(
    query: np.ndarray, source: np.ndarray, query_pos: int, start: int, max_gap: int
) -> list[tuple]:
    """Extend a seed in both directions into runs of (query position, source position, size)."""
    backward_length = _common_prefix_length(
        query[:query_pos][::-1], source[:start][::-1]
    )
    query_pos, start = query_pos - backward_length, start - backward_length
    left_runs = _extend_alignment(
        query[:query_pos][::-1], source[:start][::-1], max_gap
    )
    right_runs = _extend_alignment(query[query_pos:], source[start:], max_gap)
    chain = [
        (query_pos - i - size, start - j - size, size)
        for i, j, size in reversed(left_runs)
    ]
    return chain + [(query_pos + i, start + j, size) for i, j, size in right_runs]


def _extend_alignment(
    query: np.ndarray, source: np.ndarray, max_gap: int
) -> list[tuple]:
    runs, i, j = [], 0, 0
    while i < len(query) and j < len(source):
        if query[i] != source[j]:
            is_equal = query[i : i + max_gap + 1, None] == source[j : j + max_gap + 1]
            query_gaps, source_gaps = is_equal.nonzero()
            gaps = query_gaps + source_gaps
            if not len(gaps) or gaps[nearest := gaps.argmin()] > max_gap:
                break
            i = i + int(query_gaps[nearest])
            j = j + int(source_gaps[nearest])
        size = _common_prefix_length(query[i:], source[j:])
        runs.append((i, j, size))
        i, j = i + size, j + size
    return runs


def _common_prefix_length(values: np.ndarray, other: np.ndarray) -> int:
    size = min(len(values), len(other))
    first_mismatch = (values[:size] != other[:size]).tobytes().find(1)
    return size if first_mismatch < 0 else first_mismatch


def _find_similar_spans(
    chain: list[tuple] | np.ndarray, passages: PassageConfig
) -> list[tuple[int, int]]:
    """Return the longest passage starting at each run of ``chain``, omitting nested spans."""
    query_starts, source_starts, sizes = np.array(chain).T
    shared_before = sizes.cumsum() - sizes
    allowance = float(passages.allowance)
    # A span meets the similarity threshold if its end score is at least its start score.
    start_scores = shared_before * allowance - (
        query_starts + source_starts - 2 * shared_before
    )
    suffix_max_scores = np.maximum.accumulate((start_scores + sizes * allowance)[::-1])
    last_runs = len(chain) - 1 - np.searchsorted(suffix_max_scores, start_scores - 1e-6)
    spans: list[tuple[int, int]] = []
    for first, end in zip(
        query_starts.tolist(), (query_starts + sizes)[last_runs].tolist()
    ):
        if end - first >= passages.length and (not spans or end > spans[-1][1]):
            spans.append((first, end))
    return spans
