"""Find a window's source within a large signature group without an all-pairs comparison.

The first window in a group may be edited or share only a phrase with the others. If aligning with
it leaves a member outside all duplicate spans, the shingles around all members go through two steps:

1. Uncovered text is matched with the first document that has the same shingle, the same
   minimum-length passage, or the most frequent passage starting with that shingle. This covers all
   exact duplicates, as well as near-duplicates in large groups.
2. Text that is still retained is matched with all earlier retained text that could be similar. Two
   passages are joined on their rarest shared shingle, so all rarer shingles can be ignored.
   Passages that differ only in those have the same *shape*, and the first represents them all. A
   template filled in a million ways therefore has one shape and produces a million matches.
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vectorload.llm.alignment import PassageConfig, find_candidate_passages
from vectorload.llm.identity import DOC_KEY
from vectorload.llm.joins import join_totals
from vectorload.llm.repeats import find_duplicate_rows
from vectorload.llm.spans import (
    has_earlier_source,
    drop_covered_rows,
    place,
    hash_shingles,
)
from vectorload.llm.tasks import Columns, map_partitions, slice_batches
from vectorload.llm.words import mix_hash, rolling_hashes
from vectorload.storage import Scratch

# Maps a document's shingle columns to the indices of the selected shingles and a value for each.
_ShingleSelector = Callable[
    [PassageConfig, dict[str, np.ndarray]], tuple[np.ndarray, np.ndarray]
]


def find_unresolved_shingles(
    matches: DataFrame,
    runs: DataFrame,
    words: DataFrame,
    passages: PassageConfig,
    scratch: Scratch,
    n_buckets: int,
) -> DataFrame:
    """Return duplicate shingles around the members of groups not fully covered by ``runs``.

    Each row has a position, a ``hash``, and the hash of the shortest ``passage`` starting there.
    """
    with Scratch(matches.sparkSession) as members_scratch:
        # A member whose context exactly duplicates an earlier one adds nothing to its group.
        exact_runs = runs.filter("is_verbatim")
        members = drop_covered_rows(
            matches.filter("count > 2"), exact_runs, passages.length - 1
        )
        members = members_scratch.save(members)
        later_members = members.filter(has_earlier_source())
        unresolved_hashes = (
            drop_covered_rows(later_members, runs, passages.anchor - 1)
            .select("hash")
            .distinct()
        )
        members = join_totals(members, unresolved_hashes, "hash", "left_semi")
        shingles = find_duplicate_rows(
            members.groupBy(*DOC_KEY)
            .agg(F.collect_set("at").alias("centres"))
            .join(words, DOC_KEY),
            functools.partial(_extract_context_shingles, passages),
            "id long, version long, at int, hash long, passage long",
            n_buckets,
        )
        return scratch.save(shingles)


def first_and_typical_sources(
    shingles: DataFrame, runs: DataFrame, passages: PassageConfig, scratch: Scratch
) -> DataFrame:
    """Match uncovered text to its earliest occurrences and most frequent variant (step 1)."""
    first_source = F.min(place()).alias("source")
    count = F.count("*").alias("count")
    variants = scratch.save(
        shingles.groupBy("hash", "passage").agg(first_source, count)
    )
    most_frequent_source = F.min(F.struct((-F.col("count")).alias("rarity"), "source"))[
        "source"
    ]
    sources = variants.groupBy("hash").agg(
        F.array(F.min("source"), most_frequent_source).alias("sources")
    )
    sources = sources.select(
        "hash", F.explode(F.array_distinct("sources")).alias("source")
    )
    candidates = scratch.save(
        _select_shingles(
            shingles, runs, _find_uncovered_passage_starts, passages, "passage"
        )
    )
    exact_matches = candidates.join(
        variants.filter("count > 1").drop("count"), ["hash", "passage"]
    )
    return join_totals(candidates, sources, "hash").unionByName(exact_matches)


def kept_sources(
    shingles: DataFrame, runs: DataFrame, passages: PassageConfig, scratch: Scratch
) -> DataFrame:
    """Match retained passages on their rarest shared shingle, with one source per shape (step 2)."""
    retained = scratch.save(
        _select_shingles(
            shingles, runs, _find_retained_passage_shingles, passages, "passage"
        )
    )
    with_counts = join_totals(
        retained, retained.groupBy("hash").count().filter("count > 1"), "hash"
    )
    rarest_shingles = scratch.save(
        _select_shingles(with_counts, runs, _find_rarest_shingles, passages, "shape")
    )
    sources = rarest_shingles.groupBy("hash", "shape").agg(
        F.min(place()).alias("source")
    )
    return join_totals(rarest_shingles, sources.drop("shape"), "hash")


def _extract_context_shingles(
    passages: PassageConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    length = passages.length
    for batch in slice_batches(batches, "words"):
        positions, hashes = [], []
        for doc_hashes, centres in zip(
            hash_shingles(batch["words"], passages), batch["centres"]
        ):
            centre_positions = centres.values.to_numpy()
            in_context = _is_in_intervals(
                np.arange(len(doc_hashes)),
                centre_positions - length + 1,
                centre_positions + length,
            )
            # Pad so that passages do not cross document boundaries. The padding is dropped below.
            positions += [np.flatnonzero(in_context), np.full(length, -1)]
            hashes += [doc_hashes[in_context], np.zeros(length, np.uint64)]
        row_indices = np.repeat(
            np.arange(len(positions)) // 2, [len(segment) for segment in positions]
        )
        positions, hashes = np.concatenate(positions), np.concatenate(hashes)
        valid_indices = np.flatnonzero(positions >= 0)
        keys = [batch[name].take(row_indices[valid_indices]) for name in DOC_KEY]
        hash_columns = [
            values[valid_indices].view(np.int64)
            for values in (hashes, rolling_hashes(hashes, length))
        ]
        yield [*keys, positions[valid_indices], *hash_columns]


def _select_shingles(
    shingles: DataFrame,
    runs: DataFrame,
    selector: _ShingleSelector,
    passages: PassageConfig,
    value_column: str,
) -> DataFrame:
    """Apply ``selector`` per document and return each result's position, hash and ``value_column``."""
    fields = [
        "at",
        *(name for name in shingles.columns if name not in (*DOC_KEY, "at")),
    ]

    def apply_selector(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            selections = []
            for row_index, (doc_shingles, doc_runs) in enumerate(
                zip(batch["shingles"], batch["runs"])
            ):
                doc_columns = {
                    name: doc_shingles.values.field(name).to_numpy() for name in fields
                }
                bounds = (field.to_numpy() for field in doc_runs.values.flatten())
                selected, values = selector(
                    passages,
                    doc_columns
                    | {"is_cut": _is_in_intervals(doc_columns["at"], *bounds)},
                )
                doc_indices = np.full(len(selected), row_index)
                selections.append(
                    (
                        doc_indices,
                        doc_columns["at"][selected],
                        doc_columns["hash"][selected],
                        values,
                    )
                )
            if selections:
                row_indices, *columns = map(np.concatenate, zip(*selections))
                yield [*(batch[name].take(row_indices) for name in DOC_KEY), *columns]

    sorted_shingles = F.sort_array(F.collect_list(F.struct(*fields)))
    shingles_by_doc = shingles.groupBy(*DOC_KEY).agg(sorted_shingles.alias("shingles"))
    runs_by_doc = runs.groupBy(*DOC_KEY).agg(
        F.collect_set(F.struct("first", "end")).alias("runs")
    )
    docs = shingles_by_doc.filter(F.size("shingles") >= passages.min_shared).join(
        runs_by_doc, DOC_KEY, "left"
    )
    docs = docs.withColumn("runs", F.coalesce("runs", F.array()))
    return map_partitions(
        docs,
        apply_selector,
        f"id long, version long, at int, hash long, {value_column} long",
    )


def _find_uncovered_passage_starts(
    passages: PassageConfig, own: dict[str, np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Select shingles that could start a minimum-length passage containing an uncovered shingle."""
    candidates = _slices_to_indices(find_candidate_passages(own["at"], passages))
    uncovered = own["at"][candidates[~own["is_cut"][candidates]]]
    selected = candidates[
        _is_in_intervals(
            own["at"][candidates], uncovered - passages.length + 1, uncovered + 1
        )
    ]
    return selected, own["passage"][selected]


def _find_retained_passage_shingles(
    passages: PassageConfig, own: dict[str, np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    retained = np.flatnonzero(~own["is_cut"])
    selected = retained[
        _slices_to_indices(find_candidate_passages(own["at"][retained], passages))
    ]
    return selected, own["passage"][selected]


def _find_rarest_shingles(
    passages: PassageConfig, own: dict[str, np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Select every shingle that could be the rarest in a passage, along with its shape hash.

    Repeatedly removes the rarest shingle of a candidate span and searches the rest for candidates.
    """
    positions = own["at"]
    hashes = own["hash"].view(np.uint64)
    radius = passages.reach
    frequency_rank = np.argsort(np.lexsort((hashes, own["count"])))
    selected = []
    shape_hashes = []
    pending = [np.arange(len(positions))]
    while pending:
        remaining = pending.pop()
        for span in (
            remaining[candidate]
            for candidate in find_candidate_passages(positions[remaining], passages)
        ):
            is_rarest = hashes[span] == hashes[span[frequency_rank[span].argmin()]]
            occurrences = np.flatnonzero(is_rarest)
            # In periodic text, the first occurrence represents those that closely follow it.
            for index in occurrences[
                np.diff(occurrences, prepend=-radius) > passages.anchor
            ].tolist():
                context = span[max(index - radius, 0) : index + radius]
                distances = (positions[context] - positions[span[index]]).astype(
                    np.uint64
                )
                selected.append(span[index])
                shape_hashes.append(mix_hash(hashes[context], distances).sum())
            pending.append(span[~is_rarest])
    return np.array(selected, np.int64), np.array(shape_hashes, np.uint64).view(
        np.int64
    )


def _slices_to_indices(slices: list[slice]) -> np.ndarray:
    return np.concatenate(
        [np.arange(0), *(np.arange(span.start, span.stop) for span in slices)]
    )


def _is_in_intervals(
    positions: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return a mask of the ``positions`` that fall within any half-open interval [start, end)."""
    n_started, n_ended = (
        np.searchsorted(np.sort(bounds), positions, "right")
        for bounds in (starts, ends)
    )
    return n_started > n_ended
