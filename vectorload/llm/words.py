"""Vectorised tokenisation of texts into flat arrays, with 64-bit hashes of words and n-grams.

Operators treat equal hashes as equal content. The collision probability for any two distinct
n-grams is about 1 in 10^19.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WHITE_SPACE = b" \t\n\v\f\r"

# SplitMix64 generator constants.
_INCREMENT = np.uint64(0x9E3779B97F4A7C15)
_FIRST_FACTOR = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_FACTOR = np.uint64(0x94D049BB133111EB)


def mix_hash(values: np.ndarray, seed: int | np.ndarray = 0) -> np.ndarray:
    """Apply a bijective mixing function to uint64 values. Each seed gives a different mapping."""
    mixed = values + (np.array(seed, np.uint64, ndmin=1) + np.uint64(1)) * _INCREMENT
    mixed ^= mixed >> np.uint64(30)
    mixed *= _FIRST_FACTOR
    mixed ^= mixed >> np.uint64(27)
    mixed *= _SECOND_FACTOR
    mixed ^= mixed >> np.uint64(31)
    return mixed


def rolling_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Hash each sliding window of ``window_size`` hashes along the last axis."""
    if hashes.shape[-1] < window_size:
        return hashes[..., :0]
    weights = mix_hash(
        np.arange(window_size, dtype=np.uint64), window_size
    ) | np.uint64(1)
    return (
        np.lib.stride_tricks.sliding_window_view(hashes, window_size, axis=-1) @ weights
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def positions_within_segments(lengths: np.ndarray) -> np.ndarray:
    """Return each element's index within its segment, given consecutive segment lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def sum_segments(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the values between consecutive offsets. The last offset must be ``len(values)``."""
    dtype = np.float64 if values.dtype.kind == "f" else np.int64
    sums = np.zeros(len(offsets) - 1, dtype)
    non_empty = np.diff(offsets) > 0
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=dtype)
    return sums


def flatten_bytes(values: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes and offsets of a string array, which must have no nulls."""
    binary = values.cast(pa.large_binary())
    _, offsets, data = binary.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    content = data[int(offsets[0]) : int(offsets[-1])].to_pybytes() if data else b""
    return content, offsets - offsets[0]


def split_bytes(content: bytes, offsets: np.ndarray) -> pa.Array:
    """Split ``content`` at ``offsets`` into a binary array. Inverse of :func:`flatten_bytes`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(content)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def byte_mask(content: bytes, byte_set: bytes) -> np.ndarray:
    """Return a boolean mask of the bytes of ``content`` that are in ``byte_set``."""
    lookup = np.zeros(256, np.uint8)
    lookup[list(byte_set)] = 1
    return np.frombuffer(content.translate(lookup.tobytes()), bool)


class Words:
    """A batch of texts tokenised into words: maximal runs of bytes not in ``separators``.

    ``content`` concatenates the texts, each followed by a newline, at ``text_offsets``. Word
    ``i`` is ``content[starts[i]:ends[i]]``, and text ``t`` has ``counts[t]`` words starting at word
    ``offsets[t]``. If ``lower`` is set, A-Z are lower-cased.
    """

    def __init__(
        self, texts: pa.Array, *, lower: bool = False, separators: bytes = WHITE_SPACE
    ):
        terminated = pc.binary_join_element_wise(texts.cast(pa.string()), "", "\n")
        content, self.text_offsets = flatten_bytes(terminated)
        self.content = content.lower() if lower else content
        boundaries = np.flatnonzero(
            np.diff(byte_mask(self.content, separators), prepend=True)
        )
        self.starts = boundaries[0::2]
        self.ends = boundaries[1::2]
        self.offsets = np.searchsorted(self.starts, self.text_offsets)
        self.counts = np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        return self.span_hashes(self.starts, self.ends)

    def span_hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash the given non-empty spans of ``content``, reading them in 8-byte chunks."""
        if not len(starts):
            return np.empty(0, np.uint64)
        uint64_view = np.ndarray(
            len(self.content), "<u8", self.content + bytes(7), strides=(1,)
        )
        n_chunks = (ends - starts + 7) // 8
        chunk_indices = positions_within_segments(n_chunks)
        chunk_starts = np.repeat(starts, n_chunks) + 8 * chunk_indices
        excess_bytes = np.maximum(
            chunk_starts + 8 - np.repeat(ends, n_chunks), 0
        ).astype(np.uint64)
        hashes = mix_hash(
            uint64_view[chunk_starts] << (excess_bytes * np.uint64(8)), chunk_indices
        )
        return mix_hash(
            np.add.reduceat(hashes, lengths_to_offsets(n_chunks)[:-1]), ends - starts
        )

    def strings(self) -> pa.Array:
        """Return the words as a binary array."""
        boundaries = np.append(
            np.column_stack([self.starts, self.ends]), len(self.content)
        )
        return split_bytes(self.content, boundaries).take(
            np.arange(0, 2 * len(self.starts), 2)
        )

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def count_bytes(self, byte_set: bytes) -> np.ndarray:
        """Count the bytes of each text that are in ``byte_set``, including the appended newline."""
        return sum_segments(byte_mask(self.content, byte_set), self.text_offsets)
