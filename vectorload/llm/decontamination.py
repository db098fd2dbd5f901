"""Detect benchmark contamination in documents using approximate substring matching.

An item with an edit budget of k is split into k + 1 segments. By the pigeonhole principle, every
occurrence of the item contains at least one segment unchanged. Edit distance is computed only
around these exact hits, using Myers' bit-parallel algorithm. No match within the budget is missed.

Edits are word-level substitutions, insertions and deletions. In scripts without spaces, each
character counts as a word. Case, whitespace and ASCII punctuation are ignored.

The corpus is scanned once, regardless of benchmark size. A fixed-size Bloom filter rejects nearly
all word n-grams that match no segment. The remaining n-grams are joined with the segments, and
only the spans around the hits are joined with their items for verification.
"""

from __future__ import annotations

import functools
import math
import string
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vectorload import storage
from vectorload.llm.identity import (
    DOC_KEY,
    key_to_doc_id,
    key_columns,
    wrap_rows_with_key,
)
from vectorload.llm.tasks import (
    Columns,
    map_partitions,
    get_or_build_per_worker,
    plain_text,
    slice_batches,
)
from vectorload.llm.words import WHITE_SPACE, Words, rolling_hashes

_SEPARATORS = WHITE_SPACE + string.punctuation.encode()
_UNSPACED_SCRIPT_PATTERN = (
    r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}\p{Tibetan}]"
)
# Only this many leading words of a segment are hashed; the rest are checked during verification.
_HASHED_WORDS = 8
# Each segment sets one Bloom filter bit per shift of its hash.
_BLOOM_FILTER_SHIFTS = (34, 18, 2)

_ITEM_SCHEMA = """item long, pattern binary, item_words int, budget int,
    pieces array<struct<hash long, first int, length int>>"""
_HIT_SCHEMA = (
    "id long, version long, words binary, hits array<struct<hash long, at int>>"
)
_MATCH_SCHEMA = (
    "id long, version long, item long, item_words int, distance int, end_word long"
)


@dataclass(frozen=True)
class EditTolerance:
    """Matching settings that allow floor(``error_rate`` * n) edits for an item of n words.

    Every item with at least one word is searched for, and short items must match exactly. Remove
    generic items, such as a bare "yes", from the benchmark to avoid false positives. The Bloom
    filter has 2 ** ``sieve_bits`` bits. Fewer than about 50 bits per segment slows the search but
    does not change the results.
    """

    error_rate: float = 0.2
    sieve_bits: int = 26

    def __post_init__(self):
        if not 0 <= self.error_rate < 1 or not 3 <= self.sieve_bits <= 28:
            raise ValueError(
                "error_rate must be from 0 to below 1, and sieve_bits from 3 to 28"
            )


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, tolerance: EditTolerance = EditTolerance()
) -> DataFrame:
    """Return one row per document and matching ``benchmark`` item (``item_id``, ``text``).

    The columns are ``doc_id``, ``item_id``, the minimum edit ``distance``, ``item_words`` and
    ``end_word``, the exclusive end offset in words of the first match at that distance. For both
    inputs, null texts and texts without words never match, duplicate rows count once, an empty
    table yields no rows, and other columns are not read. Runtime is linear in document length.
    """
    items = benchmark.select(_item_key(), "item_id").distinct()
    leaks = _find_matches(docs, benchmark, tolerance).join(items, "item")
    doc_id = key_to_doc_id(F.col("id")).alias("doc_id")
    return leaks.select(doc_id, "item_id", "distance", "item_words", "end_word")


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, tolerance: EditTolerance = EditTolerance()
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``n_items`` and ``least_distance`` for each input row.

    ``n_items`` counts the distinct item texts that :func:`find_leaks` finds in the document, and
    ``least_distance`` is the minimum edit distance among them.
    """
    matches_by_doc = _find_matches(docs, benchmark, tolerance).groupBy(*DOC_KEY)
    leaks = matches_by_doc.agg(
        F.count("*").alias("n"), F.min("distance").alias("distance")
    )
    return (
        docs.select("doc_id", *key_columns())
        .join(leaks, DOC_KEY, "left")
        .select(
            "doc_id",
            F.col("n").isNotNull().alias("contaminated"),
            F.coalesce("n", F.lit(0)).alias("n_items"),
            F.col("distance").alias("least_distance"),
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, tolerance: EditTolerance = EditTolerance()
) -> DataFrame:
    """Drop the rows of ``docs`` matched by :func:`find_leaks`, preserving all columns."""
    leaks = _find_matches(docs, benchmark, tolerance).select(*DOC_KEY)
    return wrap_rows_with_key(docs).join(leaks, DOC_KEY, "left_anti").select("row.*")


def least_distance(item: Sequence[int], text: Sequence[int]) -> tuple[int, int]:
    """Return the edit distance and end offset of the best match for ``item`` within ``text``.

    Ties go to the earliest end offset. Each column of the dynamic programming matrix is stored as
    two bit vectors, marking the positive and negative vertical deltas.
    """
    word_masks: dict[int, int] = defaultdict(int)
    for position, word in enumerate(item):
        word_masks[word] |= 1 << position
    full_mask = (1 << len(item)) - 1
    last_row_mask = 1 << (len(item) - 1)
    vert_pos = full_mask
    vert_neg = 0
    distance = len(item)
    best = (len(item), 0)
    for end, word in enumerate(text, 1):
        match_mask = word_masks.get(word, 0)
        diag_zero = (
            (((match_mask & vert_pos) + vert_pos) ^ vert_pos) | match_mask | vert_neg
        )
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        distance += bool(horiz_pos & last_row_mask) - bool(horiz_neg & last_row_mask)
        vert_pos = (horiz_neg << 1 | ~(diag_zero | horiz_pos << 1)) & full_mask
        vert_neg = diag_zero & horiz_pos << 1 & full_mask
        if distance < best[0]:
            best = (distance, end)
    return best


def _item_key() -> Column:
    return F.xxhash64(plain_text()).alias("item")


def _find_matches(
    docs: DataFrame, benchmark: DataFrame, tolerance: EditTolerance
) -> DataFrame:
    """Return one ``_MATCH_SCHEMA`` row per document and distinct item text it contains."""
    with storage.Scratch(docs.sparkSession) as scratch:
        split = functools.partial(_split_items, Fraction(str(tolerance.error_rate)))
        items = benchmark.select(_item_key(), plain_text()).distinct()
        items = scratch.save(map_partitions(items, split, _ITEM_SCHEMA))
        segments = items.select("item", "item_words", "budget", F.inline("pieces"))

        bloom_filter = docs.sparkSession.sparkContext.broadcast(
            _build_bloom_filter(segments, tolerance.sieve_bits)
        )
        scan = functools.partial(_scan_documents, bloom_filter)
        texts = docs.select(*key_columns(), plain_text())
        doc_hits = scratch.save(
            map_partitions(texts, scan, _HIT_SCHEMA).dropDuplicates(DOC_KEY)
        )
        bloom_filter.destroy()

        spans = _build_candidate_spans(doc_hits, segments).join(
            items.select("item", "pattern"), "item"
        )
        matches = map_partitions(spans, _verify_candidates, _MATCH_SCHEMA).groupBy(
            *DOC_KEY, "item", "item_words"
        )
        best_matches = matches.agg(
            F.min(F.struct("distance", "end_word")).alias("best")
        )
        return storage.materialize(
            best_matches.select(*DOC_KEY, "item", "item_words", "best.*")
        )


def _build_candidate_spans(doc_hits: DataFrame, segments: DataFrame) -> DataFrame:
    """Extract candidate spans of ``words`` starting at offset ``low``, merging nearby hits."""
    hits = doc_hits.select(*DOC_KEY, F.inline("hits")).join(segments, "hash")
    start = F.col("at") - F.col("first")
    max_length = F.col("item_words") + F.col("budget")
    spans = hits.groupBy(
        *DOC_KEY, "item", "item_words", "budget", F.floor(start / max_length)
    ).agg(
        F.greatest(F.min(start) - F.col("budget"), F.lit(0)).alias("low"),
        (F.max(start) + max_length).alias("high"),
    )
    span_words = F.expr("substring(words, 8 * low + 1, 8 * (high - low)) AS words")
    joined = spans.join(doc_hits.drop("hits"), DOC_KEY)
    return joined.select(*DOC_KEY, "item", "item_words", "budget", "low", span_words)


def _words(texts: pa.Array) -> Words:
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), _UNSPACED_SCRIPT_PATTERN, r" \0 "
    )
    return Words(normalized, separators=_SEPARATORS)


def _split_items(
    rate: Fraction, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for batch in slice_batches(batches):
        words, rows = _words(batch["text"]), []
        hashes_per_item = np.split(words.hashes(), words.offsets[1:-1])
        for key, item in zip(batch["item"].to_pylist(), hashes_per_item):
            if len(item):
                budget = math.floor(rate * len(item))
                rows.append(
                    (
                        key,
                        item.tobytes(),
                        len(item),
                        budget,
                        list(_pieces(item, budget)),
                    )
                )
        if rows:
            yield list(map(list, zip(*rows)))


def _pieces(item: np.ndarray, budget: int) -> Iterator[tuple[int, int, int]]:
    boundaries = [i * len(item) // (budget + 1) for i in range(budget + 2)]
    for start, end in zip(boundaries, boundaries[1:]):
        prefix = item[start:end][:_HASHED_WORDS]
        yield rolling_hashes(prefix, len(prefix)).view(np.int64).item(), start, len(
            prefix
        )


def _build_bloom_filter(
    segments: DataFrame, index_bits: int
) -> tuple[list[int], int, pa.Table]:
    """Return the distinct segment lengths, the filter size in bytes and its nonzero bytes."""
    lengths = [row.length for row in segments.select("length").distinct().collect()]
    slots = F.array(
        *(
            F.shiftrightunsigned("hash", shift) % 2**index_bits
            for shift in _BLOOM_FILTER_SHIFTS
        )
    )
    bit_positions = segments.select(F.explode(slots).alias("slot"))
    nonzero_bytes = bit_positions.groupBy(F.expr("int(slot div 8) AS at"))
    nonzero_bytes = nonzero_bytes.agg(
        F.expr("smallint(bit_or(shiftleft(1, slot % 8))) AS byte")
    )
    return lengths, 2**index_bits // 8, nonzero_bytes.toArrow()


def _unpack_bloom_filter(
    sieve: tuple[list[int], int, pa.Table],
) -> tuple[list[int], np.ndarray]:
    lengths, n_bytes, nonzero_bytes = sieve
    bitmap = np.zeros(n_bytes, np.uint8)
    bitmap[nonzero_bytes["at"].to_numpy()] = nonzero_bytes["byte"].to_numpy()
    return lengths, bitmap


def _probe_bloom_filter(
    ngrams: np.ndarray, sieve: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram hashes that pass the Bloom filter, along with their positions."""
    positions = np.arange(len(ngrams))
    for shift in _BLOOM_FILTER_SHIFTS:
        slots = (ngrams >> np.uint64(shift)).view(np.int64) & (8 * len(sieve) - 1)
        hit_indices = np.flatnonzero(
            sieve[slots >> 3] >> (slots & 7).astype(np.uint8) & 1
        )
        ngrams = ngrams[hit_indices]
        positions = positions[hit_indices]
    return ngrams.view(np.int64), positions


def _scan_documents(
    shared: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    lengths, bloom_filter = get_or_build_per_worker(shared, _unpack_bloom_filter)
    for batch in slice_batches(batches) if lengths else ():
        words = _words(batch["text"])
        hashes = words.hashes()
        candidates = (
            _probe_bloom_filter(rolling_hashes(hashes, length), bloom_filter)
            for length in lengths
        )
        ngrams, positions = map(np.concatenate, zip(*candidates))
        order = np.argsort(positions)
        doc_indices = np.searchsorted(words.offsets, positions[order], "right") - 1
        rows, hit_offsets = np.unique(doc_indices, return_index=True)
        fields = [ngrams[order], positions[order] - words.offsets[doc_indices]]
        hits = pa.StructArray.from_arrays(fields, ["hash", "at"])
        doc_words = [
            hashes[words.offsets[row] : words.offsets[row + 1]].tobytes()
            for row in rows
        ]
        hits_per_doc = pa.ListArray.from_arrays(np.append(hit_offsets, len(hits)), hits)
        yield [*(batch[name].take(rows) for name in DOC_KEY), doc_words, hits_per_doc]


def _verify_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for batch in slice_batches(batches, "words"):
        patterns, spans = (
            [
                np.frombuffer(packed, np.uint64).tolist()
                for packed in batch[name].to_pylist()
            ]
            for name in ("pattern", "words")
        )
        distances, ends = np.array(list(map(least_distance, patterns, spans))).T
        rows = np.flatnonzero(distances <= batch["budget"].to_numpy())
        passthrough_cols = [
            batch[name].take(rows) for name in (*DOC_KEY, "item", "item_words")
        ]
        yield [
            *passthrough_cols,
            distances[rows],
            (batch["low"].to_numpy() + ends)[rows],
        ]
