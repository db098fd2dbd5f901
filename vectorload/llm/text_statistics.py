"""Text statistics used by quality rules and classifiers to detect low-quality text."""

from __future__ import annotations

import string
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vectorload.llm.tasks import Columns, map_texts
from vectorload.llm.words import (
    WHITE_SPACE,
    Words,
    byte_mask,
    mix_hash,
    rolling_hashes,
    sum_segments,
)

STATISTICS = {
    "n_words": "runs of characters other than ASCII white space",
    "word_chars": "code points in words",
    "n_symbols": "characters of #*$%&|<>",
    "n_dup_lines": "lines that have a word and equal an earlier line",
    "n_repeat_words": "words in a run of three that the text has more than once",
    "n_lines": "lines that have a word",
    "n_distinct_words": "different words",
    "n_capitals": "characters of A-Z",
    "n_digits": "characters of 0-9",
    "n_stops": "full stops and commas",
    "n_exclamations": "exclamation and question marks",
}

_REPEAT_RUN_LENGTH = 3
_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))


def compute_text_statistics(
    docs: DataFrame, keep: Sequence[Column | str] = ("doc_id",)
) -> DataFrame:
    """Return each row's ``keep`` columns and all ``STATISTICS``, which are zero for null text."""
    return map_texts(
        docs, _compute_counts, ", ".join(f"{name} long" for name in STATISTICS), keep
    )


def safe_ratio(numerator: str, denominator: str) -> Column:
    """Divide two statistics, clamping the denominator to at least 1 to avoid division by zero."""
    return F.col(numerator) / F.greatest(F.col(denominator), F.lit(1))


def _compute_counts(texts: pa.Array) -> Columns:
    words = Words(texts)
    hashes = words.hashes()
    text_indices = words.owners()
    n_lines, n_distinct_lines = _count_lines(words)
    return [
        words.counts,
        np.diff(words.text_offsets)
        - words.count_bytes(WHITE_SPACE + _CONTINUATION_BYTES),
        words.count_bytes(b"#*$%&|<>"),
        n_lines - n_distinct_lines,
        sum_segments(_in_repeated_run(hashes, text_indices), words.offsets),
        n_lines,
        _count_distinct(hashes, text_indices, len(texts)),
        words.count_bytes(string.ascii_uppercase.encode()),
        words.count_bytes(string.digits.encode()),
        words.count_bytes(b".,"),
        words.count_bytes(b"!?"),
    ]


def _count_lines(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the total and distinct counts of non-blank lines in each text."""
    ends = np.flatnonzero(byte_mask(words.content, b"\n"))
    starts = np.concatenate([[0], ends[:-1] + 1])
    has_word = np.diff(np.searchsorted(words.starts, ends), prepend=0) > 0
    starts, ends = starts[has_word], ends[has_word]
    text_indices = np.searchsorted(words.text_offsets, starts, "right") - 1
    n_texts = len(words.counts)
    n_distinct = _count_distinct(words.span_hashes(starts, ends), text_indices, n_texts)
    return np.bincount(text_indices, minlength=n_texts), n_distinct


def _count_distinct(
    hashes: np.ndarray, text_indices: np.ndarray, n_texts: int
) -> np.ndarray:
    # Dictionary codes are assigned in order, so each new value increases the running maximum.
    codes = pc.dictionary_encode(
        pa.array(mix_hash(hashes, text_indices))
    ).indices.to_numpy()
    is_new = np.diff(np.maximum.accumulate(codes), prepend=-1) > 0
    return np.bincount(text_indices[is_new], minlength=n_texts)


def _in_repeated_run(hashes: np.ndarray, text_indices: np.ndarray) -> np.ndarray:
    ngrams = rolling_hashes(hashes, _REPEAT_RUN_LENGTH)
    starts = np.flatnonzero(
        text_indices[: len(ngrams)] == text_indices[_REPEAT_RUN_LENGTH - 1 :]
    )
    codes = pc.dictionary_encode(
        pa.array(mix_hash(ngrams[starts], text_indices[starts]))
    ).indices.to_numpy()
    repeated_starts = starts[np.bincount(codes)[codes] > 1]
    is_covered = np.zeros(len(hashes), bool)
    is_covered[repeated_starts[:, None] + np.arange(_REPEAT_RUN_LENGTH)] = True
    return is_covered
