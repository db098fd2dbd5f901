"""Verify matches between documents using only the surrounding spans.

A *match* is a row that identifies a document's shingle by ``DOC_KEY`` and ``at``, and an identical
shingle by the ``source`` struct. A *run* is a row describing a repeated passage: the document's
``DOC_KEY`` and ``size`` in shingles, and the passage's ``first`` and ``end`` shingle positions,
``source_id`` and ``is_verbatim`` flag.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vectorload.llm.alignment import PassageConfig, find_repeated_passages
from vectorload.llm.identity import DOC_KEY, join_texts
from vectorload.llm.tasks import Columns, map_partitions, plain_text, slice_batches
from vectorload.llm.words import (
    Words,
    split_bytes,
    flatten_bytes,
    mix_hash,
    rolling_hashes,
)
from vectorload.storage import Scratch

# Texts are processed in chunks of this many shingles, so no step is quadratic in text length.
_CHUNK_SIZE = 1024
# Each word is encoded as its hash truncated to this many bytes.
_CODE_BYTES = 4
_RUN_SCHEMA = """id long, version long, size int, source_id long,
    first int, end int, is_verbatim boolean"""


def place() -> Column:
    """Return a row's shingle position as a struct that is sortable across all documents."""
    return F.struct(*DOC_KEY, "at")


def has_earlier_source() -> Column:
    return F.struct("source.id", "source.version") < F.struct(*DOC_KEY)


def encode_words(docs: DataFrame, doc_keys: DataFrame) -> DataFrame:
    """Return the ``DOC_KEY`` and binary-encoded ``words`` of each document in ``doc_keys``."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in slice_batches(batches):
            words = Words(batch["text"], lower=True)
            codes = words.hashes().astype(f"<u{_CODE_BYTES}").tobytes()
            yield [
                *(batch[name] for name in DOC_KEY),
                split_bytes(codes, words.offsets * _CODE_BYTES),
            ]

    texts = join_texts(docs, doc_keys.select(*DOC_KEY).distinct()).dropDuplicates(
        DOC_KEY
    )
    schema = "id long, version long, words binary"
    return map_partitions(texts.select(*DOC_KEY, plain_text()), encode, schema)


def hash_shingles(words: pa.Array, passages: PassageConfig) -> list[np.ndarray]:
    """Return the shingle hashes of each document or span encoded by :func:`encode_words`."""
    content, offsets = flatten_bytes(words)
    codes = np.frombuffer(content, f"<u{_CODE_BYTES}").astype(np.uint64)
    hashes = rolling_hashes(mix_hash(codes), passages.shingle_words)
    bounds = offsets // _CODE_BYTES
    ends = bounds[1:] - passages.shingle_words + 1
    return [hashes[start:end] for start, end in zip(bounds.tolist(), ends.tolist())]


def candidate_spans(matches: DataFrame, passages: PassageConfig) -> DataFrame:
    """Group matches by chunk pair, returning the ``seeds`` and the span bounds on both sides."""
    seeds = matches.filter(has_earlier_source()).selectExpr(
        *DOC_KEY,
        "at",
        "source.id AS source_id",
        "source.version AS source_version",
        "source.at AS to",
    )
    chunk_keys = [
        F.expr(f"{name} div {_CHUNK_SIZE} AS {name}_stretch") for name in ("at", "to")
    ]
    return seeds.groupBy(*DOC_KEY, "source_id", "source_version", *chunk_keys).agg(
        F.collect_set(F.expr("shiftleft(bigint(at), 32) + to")).alias("seeds"),
        F.greatest(F.min("at") - passages.reach, F.lit(0)).alias("low"),
        (F.max("at") + passages.reach).alias("high"),
        F.greatest(F.min("to") - passages.reach, F.lit(0)).alias("source_low"),
        (F.max("to") + passages.reach).alias("source_high"),
    )


def verify(
    matches: DataFrame, words: DataFrame, passages: PassageConfig, scratch: Scratch
) -> DataFrame:
    """Align the :func:`candidate_spans` and return the runs, materialized in ``scratch``."""

    def extract_span(low_col: str, high_col: str) -> Column:
        n_words = F.col(high_col) - F.col(low_col) + passages.shingle_words
        return F.substring(
            "words", F.col(low_col) * _CODE_BYTES + 1, n_words * _CODE_BYTES
        )

    with Scratch(matches.sparkSession) as staging:
        candidates = staging.save(candidate_spans(matches, passages))
        source_key = ["source_id", "source_version"]
        # Extract the source span first so the next join does not shuffle the full source text.
        sources = candidates.join(words.toDF(*source_key, "words"), source_key)
        sources = sources.withColumn(
            "theirs", extract_span("source_low", "source_high")
        ).drop("words")
        n_shingles = F.length("words") / _CODE_BYTES - passages.shingle_words + 1
        span_pairs = sources.join(words, DOC_KEY).select(
            *DOC_KEY,
            n_shingles.cast("int").alias("size"),
            "source_id",
            "low",
            "source_low",
            F.sort_array("seeds").alias("seeds"),
            extract_span("low", "high").alias("own"),
            "theirs",
        )
        return scratch.save(
            map_partitions(
                span_pairs, functools.partial(_align_spans, passages), _RUN_SCHEMA
            )
        )


def drop_covered_rows(rows: DataFrame, runs: DataFrame, margin: int) -> DataFrame:
    """Drop rows where a run covers the shingle ``at`` plus ``margin`` shingles on each side."""
    covered_ranges = runs.selectExpr(
        "id AS run_id",
        "version AS run_version",
        f"if(first = 0, 0, first + {margin}) AS low",
        f"if(end = size, size, end - {margin}) AS high",
        f"explode(sequence(first div {_CHUNK_SIZE}, end div {_CHUNK_SIZE})) AS stretch",
    )
    join_condition = f"""id = run_id AND version = run_version AND at div {_CHUNK_SIZE} = stretch
        AND at >= low AND at < high"""
    return rows.join(covered_ranges, F.expr(join_condition), "left_anti")


def _align_spans(
    passages: PassageConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for batch in slice_batches(batches, "own"):
        seeds = np.column_stack(np.divmod(batch["seeds"].flatten().to_numpy(), 2**32))
        seeds = np.split(seeds, batch["seeds"].value_lengths().to_numpy().cumsum())
        span_offsets = zip(batch["low"].to_pylist(), batch["source_low"].to_pylist())
        pairs = zip(
            hash_shingles(batch["own"], passages),
            hash_shingles(batch["theirs"], passages),
            span_offsets,
        )
        runs = [
            (i, offsets[0] + start, offsets[0] + end, is_verbatim)
            for i, (doc_hashes, source_hashes, offsets) in enumerate(pairs)
            for start, end, is_verbatim in find_repeated_passages(
                doc_hashes, source_hashes, seeds[i] - offsets, passages
            )
        ]
        if runs:
            row_indices, *columns = map(list, zip(*runs))
            yield [
                *(
                    batch[name].take(row_indices)
                    for name in (*DOC_KEY, "size", "source_id")
                ),
                *columns,
            ]
