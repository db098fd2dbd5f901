"""Language identification with hyperdimensional vectors.

Each letter maps to a fixed random bipolar (+1/-1) vector. A trigram is encoded by rotating each
letter's vector by its position and multiplying them elementwise. A text profile is the sum of its
trigram vectors, and a language prototype is the sum of its text profiles. Texts are classified by
cosine similarity to the prototypes. Model size is independent of the alphabet.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vectorload import storage
from vectorload.functions.columns import column
from vectorload.llm.tasks import (
    Columns,
    map_partitions,
    map_texts,
    plain_text,
    slice_batches,
)
from vectorload.llm.words import mix_hash, lengths_to_offsets

UNDETERMINED = "und"

_NGRAM_SIZE = 3
_CODE_POINT_BITS = 21
_SPACE = ord(" ")
# Number of trigram vectors materialized at a time.
_BLOCK_SIZE = 2048


@dataclass(frozen=True)
class LanguageProfiles:
    """A fitted language classifier, with one row of ``prototypes`` per entry in ``languages``."""

    languages: tuple[str, ...]
    prototypes: np.ndarray


def fit_language_profiles(
    docs_df: DataFrame,
    label_col: str = "lang",
    *,
    dimensions: int = 2048,
    max_languages: int = 1000,
) -> LanguageProfiles:
    """Fit one prototype per non-null value of ``label_col`` by summing its text profiles.

    Duplicate rows count each time, and languages whose texts have no letters are skipped. Raises
    ValueError for more than ``max_languages`` labels, since prototypes are broadcast to every task.
    """
    if dimensions % 64 or dimensions < 64 * _NGRAM_SIZE:
        raise ValueError(
            f"dimensions must be a multiple of 64, and at least {64 * _NGRAM_SIZE}"
        )
    labeled_df = docs_df.select(
        column(label_col).cast("string").alias("lang"), plain_text()
    ).dropna()
    sum_profiles = functools.partial(
        _sum_profiles_by_language, dimensions, max_languages
    )
    partial_sums_df = map_partitions(
        labeled_df, sum_profiles, "lang string, vector array<long>"
    )
    sums_df = (
        partial_sums_df.select("lang", F.posexplode("vector"))
        .groupBy("lang", "pos")
        .sum("col")
    )
    with storage.Scratch(docs_df.sparkSession) as scratch:
        prototypes_df = scratch.save(sums_df.toDF("lang", "pos", "value"))
        if prototypes_df.count() > max_languages * dimensions:
            raise ValueError(f"There are more than {max_languages} languages")
        table = prototypes_df.toArrow().sort_by(
            [("lang", "ascending"), ("pos", "ascending")]
        )
    prototypes = table["value"].to_numpy().reshape(-1, dimensions)
    is_nonzero = prototypes.any(axis=1)
    languages = pc.unique(table["lang"]).filter(pa.array(is_nonzero))
    return LanguageProfiles(tuple(languages.to_pylist()), prototypes[is_nonzero])


def identify_languages(
    docs_df: DataFrame,
    profiles: LanguageProfiles,
    keep: Sequence[Column | str] = ("doc_id",),
) -> DataFrame:
    """Return the ``keep`` columns, ``lang_pred`` and a cosine ``score`` (0 to 1) for each row.

    Prediction uses the full text and no other column. Returns ``und`` with score 0 if the text is
    null or has no letters, or if the model has no languages. Ties are broken alphabetically.
    Empty input returns no rows, and runtime is roughly linear in text length. Output columns
    overwrite ``keep`` columns of the same name.
    """
    shared = docs_df.sparkSession.sparkContext.broadcast(
        (profiles.languages, profiles.prototypes)
    )
    predict = functools.partial(_predict_languages, shared)
    return map_texts(docs_df, predict, "lang_pred string, score double", keep)


def compute_text_profiles(
    texts: pa.Array, group_ids: np.ndarray, n_groups: int, dimensions: int
) -> np.ndarray:
    """Sum text profiles by group, where ``group_ids`` holds each text's group index.

    A trigram that occurs n times in a text is weighted by the bit length of n, so that a heavily
    repeated word does not dominate the profile.
    """
    trigrams, text_ids = _extract_trigrams(texts)
    encoded = pc.dictionary_encode(pa.array(trigrams))
    pair_keys, counts = np.unique(
        encoded.indices.to_numpy().astype(np.int64) * len(texts) + text_ids,
        return_counts=True,
    )
    pair_trigram_ids, pair_text_ids = np.divmod(pair_keys, len(texts))
    weights = np.frexp(counts)[1]
    trigrams = encoded.dictionary.to_numpy()
    profiles = np.zeros((n_groups, dimensions))
    for start in range(0, len(trigrams), _BLOCK_SIZE):
        block = trigrams[start : start + _BLOCK_SIZE]
        block_slice = slice(
            *np.searchsorted(pair_trigram_ids, [start, start + _BLOCK_SIZE])
        )
        flat_idx = (
            group_ids[pair_text_ids[block_slice]] * len(block)
            + pair_trigram_ids[block_slice]
            - start
        )
        group_weights = np.bincount(
            flat_idx, weights[block_slice], n_groups * len(block)
        ).reshape(n_groups, -1)
        profiles += group_weights.astype(np.float32) @ trigram_vectors(
            block, dimensions
        )
    return profiles


def trigram_vectors(trigrams: np.ndarray, dimensions: int) -> np.ndarray:
    """Encode trigrams as bipolar vectors. Signs are bit-packed: roll rotates, XOR multiplies."""
    packed_bits = 0
    seeds = np.arange(dimensions // 64)
    for position in range(_NGRAM_SIZE):
        code_points = (trigrams >> np.uint64(_CODE_POINT_BITS * position)) & np.uint64(
            (1 << _CODE_POINT_BITS) - 1
        )
        packed_bits = packed_bits ^ mix_hash(
            mix_hash(code_points)[:, None], np.roll(seeds, position)
        )
    bits = np.unpackbits(packed_bits.astype("<u8").view(np.uint8), axis=1).view(np.int8)
    return (1 - 2 * bits).astype(np.float32)


def _extract_trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return lowercase trigrams and their text indices. Non-letter runs collapse to one space."""
    padded = [f" {text.lower()} " for text in texts.to_pylist()]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4")
    offsets = lengths_to_offsets(list(map(len, padded)))
    unique_code_points = np.flatnonzero(np.bincount(code_points))
    char_map = np.full(unique_code_points[-1] + 1, _SPACE, np.uint64)
    letters = [
        code_point
        for code_point in unique_code_points.tolist()
        if chr(code_point).isalpha()
    ]
    char_map[letters] = letters
    code_points = char_map[code_points]
    keep_mask = np.append(
        True, (code_points[1:] != _SPACE) | (code_points[:-1] != _SPACE)
    )
    keep_mask[offsets[:-1]] = True
    code_points = code_points[keep_mask]
    text_ids = np.repeat(np.arange(len(texts)), np.diff(offsets))[keep_mask]
    n_trigrams = max(len(code_points) - _NGRAM_SIZE + 1, 0)
    trigrams = np.zeros(n_trigrams, np.uint64)
    for position in range(_NGRAM_SIZE):
        trigrams |= code_points[position : position + n_trigrams] << np.uint64(
            _CODE_POINT_BITS * position
        )
    in_same_text = text_ids[:n_trigrams] == text_ids[_NGRAM_SIZE - 1 :]
    return trigrams[in_same_text], text_ids[:n_trigrams][in_same_text]


def _sum_profiles_by_language(
    dimensions: int, max_languages: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    profile_sums: dict[str, np.ndarray] = {}
    for batch in slice_batches(batches):
        labels = pc.dictionary_encode(batch["lang"])
        group_ids = labels.indices.to_numpy().astype(np.int64)
        languages = labels.dictionary.to_pylist()
        for lang, vector in zip(
            languages,
            compute_text_profiles(batch["text"], group_ids, len(languages), dimensions),
        ):
            profile_sums[lang] = profile_sums.get(lang, 0) + vector.astype(np.int64)
        if len(profile_sums) > max_languages:
            raise ValueError(f"There are more than {max_languages} languages")
    yield [list(profile_sums), list(profile_sums.values())]


def _predict_languages(shared: Broadcast, texts: pa.Array) -> Columns:
    languages, prototypes = shared.value
    if not languages:
        return [[UNDETERMINED] * len(texts), np.zeros(len(texts))]
    profiles = compute_text_profiles(
        texts, np.arange(len(texts)), len(texts), prototypes.shape[1]
    )
    similarities = (
        _normalize_vectors(profiles)
        @ _normalize_vectors(prototypes.astype(np.float64)).T
    )
    best_idx = np.where(
        profiles.any(axis=1), similarities.argmax(axis=1), len(languages)
    )
    return [
        pa.array([*languages, UNDETERMINED]).take(best_idx),
        similarities.max(axis=1).clip(0, 1),
    ]


def _normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)
