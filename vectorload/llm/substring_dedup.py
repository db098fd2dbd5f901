"""Find and remove passages that are exact or near duplicates of text in an earlier document.

1. :mod:`compact_windows` groups all subsequences of a text by their MinHash signature. The
   subsequence length is that of the edit-free segment every passage must contain, so a passage and
   its source always have a pair of windows on which all hashes agree.
2. Windows are joined on their signature. Windows with the same signature form a group represented
   by its first member, so a passage in a million documents yields a million matches rather than
   all pairs.
3. :mod:`spans` groups a document's matches against each source into candidate spans, shuffles only
   those spans, and verifies each as a whole.
4. A window left unresolved by its representative may still duplicate another member of its group.
   :mod:`crowds` finds those members, and their spans are verified the same way.

Every removal is verified. All exact duplicates are removed, and no two similar passages are both
retained. A near duplicate may remain if its source text was itself removed from the earlier
document.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vectorload import storage
from vectorload.functions.columns import evaluate_once
from vectorload.llm import crowds, spans
from vectorload.llm.alignment import PassageConfig
from vectorload.llm.compact_windows import compute_signature_windows
from vectorload.llm.identity import (
    DOC_KEY,
    key_to_doc_id,
    key_columns,
    wrap_rows_with_key,
)
from vectorload.llm.joins import join_totals
from vectorload.llm.repeats import estimate_bucket_count, find_duplicate_rows
from vectorload.llm.tasks import Columns, plain_text, slice_batches
from vectorload.llm.words import Words, rolling_hashes
from vectorload.storage import Scratch

_CUT_TYPE = """struct<text string, n_removed_words long,
    removed array<struct<start long, end long, source_id long>>>"""


def find_repeated_passages(
    docs: DataFrame, passages: PassageConfig = PassageConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, deduplicated ``text`` and removed spans.

    ``removed`` lists each span's ``start`` and ``end`` character offsets in the original text and
    the ``source_id`` of an earlier document containing the passage. ``n_removed_words`` is their
    total word count. A span removed between two retained segments is replaced with a newline.

    The document with the smallest id keeps the passage. Null ids sort last, and different texts
    with the same id are ordered by hash. Repeats within a document are retained. Rows with the same
    id and text are treated as one document and get the same result. Null, empty and short texts are
    unchanged, and an empty input yields no rows. Runtime is linear in text length, even for
    repetitive text. Only ``doc_id`` and ``text`` are read.
    """
    return _with_cuts(docs.select("doc_id", "text"), passages).select(
        "row.doc_id", "cut.*"
    )


def remove_repeated_passages(
    docs: DataFrame, passages: PassageConfig = PassageConfig()
) -> DataFrame:
    """Deduplicate ``text`` as in :func:`find_repeated_passages`, dropping rows this empties."""
    remaining = _with_cuts(docs, passages).filter(
        "cut.n_removed_words = 0 OR cut.text != ''"
    )
    return remaining.select(
        *(
            (
                F.col("cut.text")
                if name == "text"
                else F.col("row").getField(name).alias(name)
            )
            for name in docs.columns
        )
    )


def _with_cuts(docs: DataFrame, passages: PassageConfig) -> DataFrame:
    """Return each ``row`` struct with its ``cut``. Only texts with repeats are sent to Python."""

    @F.arrow_udf(_CUT_TYPE)
    def remove_runs(texts: pa.Array, runs: pa.Array) -> pa.Array:
        return _cut_texts(texts, runs, passages.shingle_words)

    rows = wrap_rows_with_key(docs).join(_find_runs(docs, passages), DOC_KEY, "left")
    has_runs = F.col("runs").isNotNull()
    text = F.col("row.text")
    result = remove_runs(
        F.when(has_runs, F.make_valid_utf8(text)).otherwise(""), "runs"
    )
    result = result.withField("text", F.when(has_runs, result["text"]).otherwise(text))
    return evaluate_once(rows, "cut", result).select("row", "cut")


def _find_runs(docs: DataFrame, passages: PassageConfig) -> DataFrame:
    """Return the shingle ``runs`` duplicating an earlier document, one row per affected document."""
    n_buckets = estimate_bucket_count(docs)
    with Scratch(docs.sparkSession) as scratch:
        matches = _match_windows(docs, passages, scratch, n_buckets)
        words = scratch.save(spans.encode_words(docs, matches))
        verify = functools.partial(
            spans.verify, words=words, passages=passages, scratch=scratch
        )
        runs = verify(matches)

        shingles = crowds.find_unresolved_shingles(
            matches, runs, words, passages, scratch, n_buckets
        )
        for find_sources in (crowds.first_and_typical_sources, crowds.kept_sources):
            runs = runs.union(verify(find_sources(shingles, runs, passages, scratch)))
        run = F.struct(
            "first", "end", key_to_doc_id(F.col("source_id")).alias("source_id")
        )
        return storage.materialize(
            runs.groupBy(*DOC_KEY).agg(F.collect_set(run).alias("runs"))
        )


def _match_windows(
    docs: DataFrame, passages: PassageConfig, scratch: Scratch, n_buckets: int
) -> DataFrame:
    """Return windows sharing a signature across documents, with its first occurrence and count."""
    windows = find_duplicate_rows(
        docs.select(*key_columns(), plain_text()),
        functools.partial(_compute_windows, passages),
        "id long, version long, at int, hash long",
        n_buckets,
    )
    with Scratch(docs.sparkSession) as staging:
        duplicates = staging.save(windows)
        groups = duplicates.groupBy("hash").agg(
            F.min(spans.place()).alias("source"),
            F.count("*").alias("count"),
            (F.min("version") < F.max("version")).alias("is_shared"),
        )
        matches = join_totals(
            duplicates, groups.filter("is_shared").drop("is_shared"), "hash"
        )
        return scratch.save(matches)


def _compute_windows(
    passages: PassageConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for batch in slice_batches(batches):
        words = Words(batch["text"], lower=True)
        width = passages.shingle_words
        shingles = rolling_hashes(
            np.append(words.hashes(), np.zeros(width, np.uint64)), width
        )
        offsets = words.offsets[:-1]
        sizes = words.counts - width + 1
        text_indices, _, signatures, centres = compute_signature_windows(
            shingles, offsets, sizes, passages.anchor, passages.n_hashes
        )
        yield [
            *(batch[name].take(text_indices) for name in DOC_KEY),
            centres,
            signatures.view(np.int64),
        ]


def _cut_texts(texts: pa.Array, runs: pa.Array, shingle_words: int) -> pa.Array:
    results = [
        (
            _cut_text(texts.slice(i, 1), doc_runs, shingle_words)
            if doc_runs
            else (None, 0, [])
        )
        for i, doc_runs in enumerate(runs.to_pylist())
    ]
    span_type = pa.struct(
        [(name, pa.int64()) for name in ("start", "end", "source_id")]
    )
    fields = [
        ("text", pa.string()),
        ("n_removed_words", pa.int64()),
        ("removed", pa.list_(span_type)),
    ]
    return pa.array(results, pa.struct(fields))


def _cut_text(
    text: pa.Array, runs: list[dict], shingle_words: int
) -> tuple[str, int, list]:
    merged_spans: list[list] = []
    for run in sorted(runs, key=lambda run: (run["first"], run["source_id"] or 0)):
        start, end = run["first"], run["end"] + shingle_words - 1
        if merged_spans and start <= merged_spans[-1][1]:
            merged_spans[-1][1] = max(merged_spans[-1][1], end)
        else:
            merged_spans.append([start, end, run["source_id"]])
    words = Words(text)
    content = words.content[:-1]
    segments = []
    removed = []
    byte_offset = 0
    char_offset = 0
    for start, end, source_id in merged_spans:
        byte_start = int(words.starts[start])
        byte_end = int(words.ends[end - 1])
        char_start = char_offset + len(content[byte_offset:byte_start].decode())
        char_offset = char_start + len(content[byte_start:byte_end].decode())
        removed.append((char_start, char_offset, source_id))
        segments.append(content[byte_offset:byte_start].strip())
        byte_offset = byte_end
    segments.append(content[byte_offset:].strip())
    n_removed = sum(end - start for start, end, _ in merged_spans)
    return b"\n".join(filter(None, segments)).decode(), n_removed, removed
