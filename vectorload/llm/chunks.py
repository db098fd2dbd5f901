"""Split texts at guaranteed token boundaries so that identical chunks are encoded only once."""

from __future__ import annotations

import string
from collections.abc import Callable
from typing import Generic, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from vectorload.llm.words import WHITE_SPACE, split_bytes, flatten_bytes, byte_mask

Value = TypeVar("Value")

_VISIBLE_ASCII = bytes(range(0x21, 0x7F))
# No Unicode whitespace character starts with one of these UTF-8 lead bytes.
_TWO_BYTE_LEADS = bytes(range(0xC3, 0xE0))
_LETTERS = string.ascii_letters.encode()
CLOSING_MARKS = ".,!?;:"

_REMEMBERED_CHUNKS = 350_000
_MAX_CACHED_CHUNK_LENGTH = 48


def split_chunks(texts: pa.Array) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """Split at unambiguous starts of whitespace runs and between letters and closing punctuation.

    Returns the distinct chunks, each chunk's dictionary index, and each text's offset in the chunk
    sequence. A chunk is typically one word with its leading whitespace.
    """
    content, text_offsets = flatten_bytes(texts)
    is_boundary = np.zeros(len(content) + 1, bool)
    is_boundary[1:] = byte_mask(content, _VISIBLE_ASCII)
    is_boundary[2:] |= byte_mask(content, _TWO_BYTE_LEADS)[:-1]
    is_boundary[:-1] &= byte_mask(content, WHITE_SPACE)
    is_boundary[1:-1] |= (
        byte_mask(content, _LETTERS)[:-1]
        & byte_mask(content, CLOSING_MARKS.encode())[1:]
    )
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    chunks = pc.dictionary_encode(split_bytes(content, boundaries))
    codes = chunks.indices.to_numpy()
    distinct_chunks = chunks.dictionary.to_numpy(zero_copy_only=False).tolist()
    return distinct_chunks, codes, np.searchsorted(boundaries, text_offsets)


class ChunkCache(Generic[Value]):
    """A bounded cache of ``compute`` results for recently used chunks."""

    def __init__(self, compute: Callable[[list[str]], list[Value]]):
        self._compute = compute
        self._recent: dict[bytes, Value] = {}
        self._earlier: dict[bytes, Value] = {}

    def lookup(self, chunks: list[bytes]) -> list[Value]:
        """Return the value for each of the distinct ``chunks``, computing it on a cache miss."""
        if len(self._recent) > _REMEMBERED_CHUNKS:
            self._recent, self._earlier = {}, self._recent
        values = list(map(self._recent.get, chunks))
        recent_misses = [i for i, value in enumerate(values) if value is None]
        for i in recent_misses:
            values[i] = self._earlier.get(chunks[i])
        cache_misses = [i for i in recent_misses if values[i] is None]
        for i, value in zip(
            cache_misses, self._compute([chunks[j].decode() for j in cache_misses])
        ):
            values[i] = value
        self._recent.update(
            (chunks[j], values[j])
            for j in recent_misses
            if len(chunks[j]) <= _MAX_CACHED_CHUNK_LENGTH
        )
        return values
