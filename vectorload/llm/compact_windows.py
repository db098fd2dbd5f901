"""Compact windows: all subsequences of a text, grouped by their min-hash.

In the Cartesian tree of a text's shingle hashes, the root is the minimum hash and the subtrees are
built from the hashes to its left and right. Every subsequence that lies within a node's span and
contains the node has that node's hash as its min-hash. Nodes that span at least a given length
therefore represent all subsequences of that length, and there are only about 2 / length such nodes
per shingle (Peng, Wang and Deng, 2023).

Each hash function produces its own windows. Within the intersection of one window per function, all
subsequences share the same min-hashes, which together form their *signature*.
"""

from __future__ import annotations

import numpy as np

from vectorload.llm.words import mix_hash, positions_within_segments, rolling_hashes

_LOW_32_MASK = np.uint64(2**32 - 1)
# Break ties between equal hashes by hashed position to keep the tree shallow for repetitive text.
_HASH_MULTIPLIER = 2654435761
_HASH_MULTIPLIER_INVERSE = pow(_HASH_MULTIPLIER, -1, 2**32)


def compute_compact_windows(
    hashes: np.ndarray, offsets: np.ndarray, sizes: np.ndarray, length: int
) -> tuple[np.ndarray, ...]:
    """Compute compact windows for texts of ``sizes`` hashes starting at the ascending ``offsets``.

    Returns arrays of text index, centre, first and last: subsequences of ``length`` hashes starting
    in [first, last] have their minimum at the centre. Positions are relative to the text's start.
    All trees are built together, level by level, until the spans are shorter than ``length``.
    """
    positions = positions_within_segments(
        np.diff(offsets, append=len(hashes)).clip(min=0)
    )[: len(hashes)]
    sort_keys = (hashes & ~_LOW_32_MASK) | (
        positions.astype(np.uint64) * np.uint64(_HASH_MULTIPLIER) & _LOW_32_MASK
    )
    sort_keys = np.append(sort_keys, _LOW_32_MASK)
    text_indices = np.flatnonzero(sizes >= length)
    low = np.zeros_like(text_indices)
    high = sizes[text_indices]
    nodes = [(text_indices[:0],) * 4]
    while len(text_indices):
        bounds = np.column_stack([low, high]) + offsets[text_indices, None]
        min_keys = np.minimum.reduceat(sort_keys[: bounds[-1, 1] + 1], bounds.ravel())[
            ::2
        ]
        centre = (min_keys * np.uint64(_HASH_MULTIPLIER_INVERSE) & _LOW_32_MASK).astype(
            np.int64
        )
        first = np.maximum(low, centre - length + 1)
        last = np.minimum(centre, high - length)
        nodes.append((text_indices, centre, first, last))
        low = np.column_stack([low, centre + 1]).ravel()
        high = np.column_stack([centre, high]).ravel()
        has_min_length = high - low >= length
        text_indices = np.repeat(text_indices, 2)[has_min_length]
        low = low[has_min_length]
        high = high[has_min_length]
    return tuple(map(np.concatenate, zip(*nodes)))


def compute_signature_windows(
    shingles: np.ndarray,
    offsets: np.ndarray,
    sizes: np.ndarray,
    length: int,
    n_hashes: int,
) -> tuple[np.ndarray, ...]:
    """Interval-join the results of :func:`compute_compact_windows` for ``n_hashes`` hash functions.

    Returns arrays of text index, first, signature and centre, in order. Subsequences starting from
    first up to the next window share that signature and have their first min-hash at the centre.
    """
    starts_by_seed, centres_by_seed = [], []
    for seed in range(n_hashes):
        text_indices, centre, first, _ = compute_compact_windows(
            mix_hash(shingles, seed), offsets, sizes, length
        )
        # One tree's windows partition the text, and their starts and centres sort in the same order.
        starts_by_seed.append(np.sort(offsets[text_indices] + first))
        centres_by_seed.append(np.sort(offsets[text_indices] + centre))
    starts = np.flatnonzero(np.bincount(np.concatenate(starts_by_seed)))
    window_indices = [
        np.searchsorted(seed_starts, starts, "right") - 1
        for seed_starts in starts_by_seed
    ]
    min_positions = np.column_stack(
        [centres[indices] for centres, indices in zip(centres_by_seed, window_indices)]
    )
    text_indices = np.searchsorted(offsets, starts, "right") - 1
    signatures = rolling_hashes(shingles[min_positions], n_hashes)[:, 0]
    return (
        text_indices,
        starts - offsets[text_indices],
        signatures,
        min_positions[:, 0] - offsets[text_indices],
    )
