"""Exact Jaccard similarity self-join on word shingles, using adaptive prefix filtering.

Shingles are globally ordered by ascending frequency. Two sets that need an overlap of m to be
similar must share a shingle within their prefixes of length ``size - m + 1``. Extending both
prefixes by one shingle guarantees one more match (Wang, Li and Feng, 2012). Each document uses the
prefix length that minimises its estimated join and verification cost. A pair is verified only if
its prefix overlap reaches the lower of the two documents' required match counts.

Groups are found without comparing all their pairs. Identical sets are deduplicated first. Each set
is then verified against at most two hubs, chosen from a few per prefix shingle, which connects a
large cluster of near-duplicates in linear time. Other pairs are generated only if they would
connect different components, so the groups are identical to those of the full join.

Shingles that a set shares with no candidate put an upper bound on the size of a matching set. This
bound is part of the join key, so templated documents just below the threshold are never paired,
however many there are. Near misses that each omit different parts of a common text are still
paired. To prune them, postings of hot shingles carry a bitmap signature with the parity of the
set's shingle counts in 512 buckets. The Hamming distance between two signatures is a lower bound
on the size of the sets' symmetric difference (Sandes, Teodoro and Melo, 2020).
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vectorload import storage
from vectorload.llm.components import find_component_roots
from vectorload.llm.identity import (
    DOC_KEY,
    key_to_doc_id,
    key_columns,
    join_texts,
    wrap_rows_with_key,
)
from vectorload.llm.joins import join_totals
from vectorload.llm.tasks import (
    Columns,
    map_partitions,
    map_texts,
    plain_text,
    slice_batches,
)
from vectorload.llm.words import Words, rolling_hashes
from vectorload.storage import Scratch

# Cost of verifying one shingle of a candidate, relative to joining one prefix shingle.
_VERIFY_COST = 0.05
# Number of stripes the frequency sketch is split into for aggregation.
_NUM_STRIPES = 256
# A shingle that appears in more prefixes than this is hot, and gets this many additional hubs.
_HOT_SHINGLE_THRESHOLD = 16
_SIGNATURE_WORDS = 8


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for matching documents whose Jaccard similarity is at least ``threshold``.

    Similarity is computed on sets of shingles: n-grams of ``shingle_words`` words, with A-Z
    lowercased. A shorter text forms one shingle. Null texts and texts without words never match.

    The other two settings affect performance only. ``max_matches`` caps the prefix overlap that a
    document can require. Shingles are ordered using a frequency sketch of ``2 ** sketch_bits``
    counters, broadcast to every task; a larger sketch distinguishes rare shingles better.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    max_matches: int = 8
    sketch_bits: int = 22

    def __post_init__(self):
        if not 0 < self.threshold <= 1 or min(self.shingle_words, self.max_matches) < 1:
            raise ValueError(
                "threshold must be in (0, 1], shingle_words and max_matches positive"
            )
        if not 8 <= self.sketch_bits <= 28:
            raise ValueError("sketch_bits must be from 8 to 28")

    @property
    def fraction(self) -> tuple[int, int]:
        return Fraction(self.threshold).limit_denominator(10_000).as_integer_ratio()


def find_near_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Assign each row to a connected component of near-duplicates.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` and ``component_size`` (a row count).
    ``component_id`` is the smallest id in the component, including the row's own, and is null only
    if all its ids are null. Rows are matched on text alone, never on a duplicate id. Empty input
    yields no rows, and other columns are not read. Each text requires a sort of its shingles.
    """
    return _assign_components(docs, similarity).select(
        key_to_doc_id(F.col("id")).alias("doc_id"),
        "n_shingles",
        key_to_doc_id(F.col("first.id")).alias("component_id"),
        "component_size",
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row per group from :func:`find_near_duplicate_groups`, preserving all columns.

    The row with the smallest id is kept, with nulls sorted last. Repeated rows are deduplicated.
    """
    canonical_keys = (
        _assign_components(docs, similarity)
        .filter(F.struct(*DOC_KEY) == F.col("first"))
        .select(*DOC_KEY)
    )
    return (
        wrap_rows_with_key(docs)
        .dropDuplicates(DOC_KEY)
        .join(canonical_keys, DOC_KEY, "left_semi")
        .select("row.*")
    )


def similar_pairs(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct shingle sets, and each row's set representative.

    The pairs have ``doc_id``, a greater ``other_id`` and their ``jaccard``; the members have
    ``doc_id`` and ``representative_id``. A group of n distinct near-duplicates has up to n^2 / 2
    pairs; :func:`find_near_duplicate_groups` finds the groups without enumerating them.
    """
    with Scratch(docs.sparkSession) as scratch:
        prefix_join = _PrefixJoin(docs, similarity, scratch)
        postings = prefix_join.within_reach(prefix_join.postings)
        edges = prefix_join.verify(
            prefix_join.candidates(postings, postings, "node < other")
        )
        ids = prefix_join.members.select(
            "node", key_to_doc_id(F.col("id")).alias("doc_id")
        )
        edges_with_ids = edges.join(ids, "node").join(
            ids.toDF("other", "other_id"), "other"
        )
        pairs = edges_with_ids.select(
            F.least("doc_id", "other_id").alias("doc_id"),
            F.greatest("doc_id", "other_id").alias("other_id"),
            "jaccard",
        )
        members = prefix_join.members.join(
            ids.toDF("set", "representative_id"), "set"
        ).select(key_to_doc_id(F.col("id")).alias("doc_id"), "representative_id")
        return storage.materialize(pairs), storage.materialize(members)


def _assign_components(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return ``DOC_KEY``, ``n_shingles``, ``component_size`` and ``first`` for each row.

    ``first`` is the smallest key in the row's connected component.
    """
    with Scratch(docs.sparkSession) as scratch:
        prefix_join = _PrefixJoin(docs, similarity, scratch)
        roots = find_component_roots(
            prefix_join.verify(prefix_join.hub_candidates()).drop("jaccard"), scratch
        )
        bridges = prefix_join.verify(prefix_join.bridge_candidates(roots)).drop(
            "jaccard"
        )
        if not bridges.isEmpty():
            roots = find_component_roots(roots.union(bridges), scratch)
        members = prefix_join.members.join(
            roots.toDF("set", "root"), "set", "left"
        ).select(
            *DOC_KEY,
            F.col("size").alias("n_shingles"),
            F.coalesce("root", "set").alias("root"),
        )
        components = members.groupBy("root").agg(
            F.min(F.struct(*DOC_KEY)).alias("first"),
            F.count("*").alias("component_size"),
        )
        return storage.materialize(
            join_totals(members, components, "root").drop("root")
        )


class _PrefixJoin:
    """Intermediate tables and operations for a prefix-filtered self-join.

    Each input row is a ``node``, and each distinct shingle ``set`` has one representative node.
    """

    def __init__(self, docs: DataFrame, similarity: SimilarityConfig, scratch: Scratch):
        self._docs = docs
        self._similarity = similarity
        self._scratch = scratch
        sketch = docs.sparkSession.sparkContext.broadcast(
            _count_shingles(docs, similarity)
        )
        with Scratch(docs.sparkSession) as staging:
            prefixes = map_texts(
                docs,
                functools.partial(_compute_prefixes, sketch, similarity),
                "fingerprint binary, size long, matches int, prefix array<long>, bits array<long>",
                key_columns(),
            )
            prefixes = staging.save(
                prefixes.withColumn("node", F.monotonically_increasing_id())
            )
            sketch.destroy()
            self.members = scratch.save(_with_set_representatives(prefixes))
            self.postings = scratch.save(self._shared_postings(prefixes))

    def _shared_postings(self, prefixes: DataFrame) -> DataFrame:
        """Build an inverted index of the shingles that appear in more than one set's prefix."""
        representatives = self.members.filter("node = set").select("node")
        postings = prefixes.join(representatives, "node", "left_semi").select(
            "node", "size", "matches", F.posexplode("prefix").alias("place", "shingle")
        )
        counts = postings.groupBy("shingle").count().filter("count > 1")
        shared_postings = join_totals(postings, counts, "shingle")
        signature = F.when(
            F.col("count") > _HOT_SHINGLE_THRESHOLD, F.col("bits")
        ).alias("signature")
        with_bitmaps = shared_postings.join(prefixes.select("node", "bits"), "node")
        return with_bitmaps.select(*postings.columns, signature)

    def hub_candidates(self) -> DataFrame:
        """Pair each set with its first candidate hub and, for hot shingles, its nearest hub.

        A shingle's hub is the set in which it has the earliest relative position. Hot shingles
        have additional hubs, sampled by hash.
        """
        posting_cols = ["node", "size", "matches", "place", "signature"]
        slots = f"if(signature IS NULL, array(-1), array(-1, pmod(hash(node, shingle), {_HOT_SHINGLE_THRESHOLD})))"
        rank = F.expr("if(slot < 0, place / size, xxhash64(node, shingle))").alias(
            "rank"
        )
        with_slots = self.postings.withColumn("slot", F.explode(F.expr(slots)))
        hubs = with_slots.groupBy("shingle", "slot").agg(
            F.min(F.struct(rank, *posting_cols)).alias("hub")
        )
        hubs = hubs.select("shingle", *(f"hub.{name}" for name in posting_cols))
        posting_pairs = self.postings.join(_as_other(hubs), "shingle")
        pairs = self._matches(posting_pairs, "node != other").groupBy("node", "other")
        pairs = pairs.agg(
            _has_enough_matches().alias("has_enough"),
            F.min("distance").alias("distance"),
        )
        selected_hubs = pairs.groupBy("node").agg(
            F.min(F.when(F.col("has_enough"), F.col("other"))).alias("first"),
            F.min_by("other", "distance").alias("nearest"),
        )
        hub_pairs = selected_hubs.select(
            "node", F.explode(F.array("first", "nearest")).alias("other")
        ).dropna()
        return hub_pairs.select(*_ordered_pair_columns()).distinct()

    def bridge_candidates(self, roots: DataFrame) -> DataFrame:
        """Return the candidate pairs whose sets have different component ``roots``.

        For each shingle, the largest component is excluded from the left side of the join. No pair
        is missed, because every cross-component pair has at least one set outside it.
        """
        with_roots = self.postings.join(roots, "node", "left")
        with_roots = with_roots.withColumn("root", F.coalesce("root", "node"))
        component_counts = with_roots.groupBy("shingle", "root").count()
        largest_components = component_counts.groupBy("shingle").agg(
            F.max_by("root", F.struct("count", "root")).alias("largest"),
            F.count("*").alias("n"),
        )
        bridge_postings = join_totals(
            with_roots, largest_components.filter("n > 1").drop("n"), "shingle"
        )
        bridge_postings = self.within_reach(bridge_postings)
        is_new_pair = "root != other_root AND (other_root = largest OR node < other)"
        return self.candidates(
            bridge_postings.filter("root != largest"), bridge_postings, is_new_pair
        )

    def within_reach(self, postings: DataFrame) -> DataFrame:
        """Prune postings that cannot match and add ``widest``, the maximum size of a matching set.

        ``postings`` must contain every prefix shingle shared by a pair of interest. Gaps before a
        posting are then shingles that no matching set contains. For the posting to be among a
        pair's first matches, at most ``matches - 1`` of the preceding positions can be shared.
        """
        numer, denom = self._similarity.fraction
        n_preceding = (
            F.row_number().over(Window.partitionBy("node").orderBy("place")) - 1
        )
        n_unmatched = F.col("place") - F.least(n_preceding, F.col("matches") - 1)
        max_other_size = F.expr(
            f"(size - unmatched) * {numer + denom} div {numer} - size"
        )
        with_bounds = postings.withColumn("unmatched", n_unmatched).withColumn(
            "widest", max_other_size
        )
        with Scratch(postings.sparkSession) as staging:
            with_bounds = with_bounds.filter(
                f"{denom} * widest >= {numer} * size"
            ).drop("unmatched")
            with_bounds = staging.save(with_bounds)
            shingle_stats = with_bounds.groupBy("shingle").agg(
                F.min("size").alias("least"),
                F.max("widest").alias("most"),
                F.count("*").alias("n"),
            )
            with_stats = join_totals(
                with_bounds, shingle_stats.filter("n > 1"), "shingle"
            )
            eligible_postings = with_stats.filter("least <= widest AND size <= most")
            return self._scratch.save(eligible_postings.select(*with_bounds.columns))

    def candidates(
        self, left: DataFrame, right: DataFrame, predicate: str
    ) -> DataFrame:
        """Return the node pairs that satisfy ``predicate`` and have enough prefix overlap.

        ``left`` and ``right`` are postings returned by :meth:`within_reach`.
        """
        pair_filter = f"({predicate}) AND other_size <= widest AND size <= other_widest"
        pairs = self._matches(_join_postings(left, right), pair_filter).groupBy(
            *_ordered_pair_columns()
        )
        return (
            pairs.agg(_has_enough_matches().alias("has_enough"))
            .filter("has_enough")
            .drop("has_enough")
        )

    def _matches(self, posting_pairs: DataFrame, predicate: str) -> DataFrame:
        """Apply ``predicate`` and the size, position and bitmap filters to ``posting_pairs``."""
        numer, denom = self._similarity.fraction
        min_overlap = (
            f"({numer} * (size + other_size) + {numer + denom - 1}) div {numer + denom}"
        )
        word_indices = range(_SIGNATURE_WORDS)
        hamming_distance = " + ".join(
            f"bit_count(signature[{i}] ^ other_signature[{i}])" for i in word_indices
        )
        with_metrics = posting_pairs.selectExpr(
            "*",
            f"{min_overlap} AS overlap",
            "least(matches, other_matches) AS needed",
            f"{hamming_distance} AS distance",
        )
        return with_metrics.filter(f"""({predicate})
            AND overlap <= least(size, other_size)
            AND place < size - overlap + needed
            AND other_place < other_size - overlap + needed
            AND coalesce(distance, 0) <= size + other_size - 2 * overlap""")

    def verify(self, candidates: DataFrame) -> DataFrame:
        """Return the candidate pairs that meet the threshold, with their exact ``jaccard``.

        Shingle sets are recomputed only for the nodes in ``candidates``.
        """
        with Scratch(self._docs.sparkSession) as scratch:
            pairs = scratch.save(candidates)
            if pairs.isEmpty():
                return self._scratch.save(pairs.withColumn("jaccard", F.lit(0.0)))
            nodes = pairs.select(
                F.explode(F.array("node", "other")).alias("node")
            ).distinct()
            texts = join_texts(
                self._docs, self.members.join(nodes, "node").select(*DOC_KEY, "node")
            )
            build_sets = functools.partial(_signed_sets, self._similarity.shingle_words)
            sets = map_texts(
                texts.dropDuplicates(DOC_KEY), build_sets, "own array<long>", ["node"]
            )
            sets = scratch.save(sets)
            pairs_with_sets = pairs.join(sets, "node").join(
                sets.toDF("other", "others"), "other"
            )
            overlaps = pairs_with_sets.select(
                "node",
                "other",
                F.size(F.array_intersect("own", "others")).cast("long").alias("common"),
                (F.size("own").cast("long") + F.size("others")).alias("total"),
            )
            numer, denom = self._similarity.fraction
            edges = overlaps.filter(f"{numer + denom} * common >= {numer} * total")
            jaccard = F.col("common") / (F.col("total") - F.col("common"))
            return self._scratch.save(
                edges.select("node", "other", jaccard.alias("jaccard"))
            )


def _as_other(postings: DataFrame) -> DataFrame:
    renames = {name: f"other_{name}" for name in postings.columns if name != "shingle"}
    return postings.withColumnsRenamed({**renames, "node": "other"})


def _join_postings(left: DataFrame, right: DataFrame) -> DataFrame:
    """Join postings on shingle where at least one side can match a set of its own size.

    This always holds for the smaller set of a similar pair, so two postings that both require a
    smaller set are given no common join key.
    """
    compatible_flags = F.expr("if(size <= widest, array(true, false), array(true))")
    right = _as_other(right.withColumn("is_open", F.col("size") <= F.col("widest")))
    left = left.withColumn("other_is_open", F.explode(compatible_flags))
    return left.join(right, ["shingle", "other_is_open"])


def _has_enough_matches() -> Column:
    return F.count("*") >= F.min("needed")


def _ordered_pair_columns() -> list[Column]:
    return [
        F.least("node", "other").alias("node"),
        F.greatest("node", "other").alias("other"),
    ]


def _with_set_representatives(prefixes: DataFrame) -> DataFrame:
    """Map each row to the lowest-id node with the same set, or to itself if its set is empty."""
    nonempty_groups = prefixes.filter("size > 0").groupBy("fingerprint")
    representatives = nonempty_groups.agg(
        F.min_by("node", F.struct(*DOC_KEY, "node")).alias("set")
    )
    return join_totals(prefixes, representatives, "fingerprint", "left").select(
        *DOC_KEY, "node", "size", F.coalesce("set", "node").alias("set")
    )


def shingle_sets(texts: pa.Array, shingle_words: int) -> Iterator[np.ndarray]:
    """Yield each text's distinct shingle hashes in ascending order."""
    words = Words(texts, lower=True)
    hashes = words.hashes()
    shingles = rolling_hashes(hashes, shingle_words)
    for start, n_words in zip(words.offsets.tolist(), words.counts.tolist()):
        if n_words >= shingle_words:
            sorted_hashes = np.sort(
                shingles[start : start + n_words - shingle_words + 1]
            )
            yield sorted_hashes[
                np.concatenate([[True], sorted_hashes[1:] != sorted_hashes[:-1]])
            ]
        else:
            yield rolling_hashes(hashes[start : start + n_words], max(n_words, 1))


def _signed_sets(shingle_words: int, texts: pa.Array) -> Columns:
    return [
        [shingles.view(np.int64) for shingles in shingle_sets(texts, shingle_words)]
    ]


def _sketch_indices(shingles: np.ndarray, sketch_bits: int) -> np.ndarray:
    return (shingles >> np.uint64(64 - sketch_bits)).view(np.int64)


def _count_shingles(docs: DataFrame, similarity: SimilarityConfig) -> np.ndarray:
    """Build a sketch of shingle document frequencies, with the minimum count subtracted."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        sketch = np.zeros(1 << similarity.sketch_bits, np.uint32)
        for batch in slice_batches(batches):
            shingles = np.concatenate(
                list(shingle_sets(batch["text"], similarity.shingle_words))
            )
            np.add.at(
                sketch, _sketch_indices(shingles, similarity.sketch_bits), np.uint32(1)
            )
        for stripe, counts in enumerate(sketch.reshape(_NUM_STRIPES, -1)):
            if counts.any():
                yield [
                    [stripe],
                    [counts.astype(np.min_scalar_type(counts.max())).tobytes()],
                ]

    def merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for stripe, packed in zip(
                *(values.to_pylist() for values in batch.columns)
            ):
                totals.setdefault(stripe, np.zeros(width, np.uint64))
                totals[stripe] += np.frombuffer(packed, f"u{len(packed) // width}")
        for stripe, counts in totals.items():
            yield [[stripe], [counts.clip(max=2**32 - 1).astype(np.uint32).tobytes()]]

    width = (1 << similarity.sketch_bits) // _NUM_STRIPES
    schema = "stripe int, counts binary"
    partial_counts = map_partitions(
        docs.select(plain_text()), count_partition, schema
    ).repartition("stripe")
    sketch = np.zeros((_NUM_STRIPES, width), np.uint32)
    with Scratch(docs.sparkSession) as scratch:
        for stripe, counts in scratch.save(
            map_partitions(partial_counts, merge_counts, schema)
        ).collect():
            sketch[stripe] = np.frombuffer(counts, np.uint32)
    return (sketch - sketch.min()).clip(max=2**16 - 1).astype(np.uint16).ravel()


def choose_matches(
    frequencies: np.ndarray, min_prefix_len: int, max_matches: int
) -> int:
    """Choose the required prefix overlap with the lowest estimated cost.

    ``frequencies`` holds a set's shingle frequencies in ascending order. Their sum over a prefix is
    the number of postings it joins with. If a candidate requires m matches, at most one in m
    postings leads to a verification, whose cost grows with the set size.
    """
    n_postings = np.cumsum(frequencies[: min_prefix_len + max_matches - 1])[
        min_prefix_len - 1 :
    ]
    matches = np.arange(1, len(n_postings) + 1)
    return 1 + int(
        np.argmin(n_postings * (1 + _VERIFY_COST * len(frequencies) / matches))
    )


def _compute_prefixes(
    sketch: Broadcast, similarity: SimilarityConfig, texts: pa.Array
) -> Columns:
    counts, (numer, denom), rows = sketch.value, similarity.fraction, []
    # Hash collisions inflate every counter, so subtract the median count as background noise.
    noise_floor = int(np.median(counts[:4096]))
    for shingles in shingle_sets(texts, similarity.shingle_words):
        size, matches, prefix = len(shingles), 0, shingles
        if size:
            shingle_counts = counts[_sketch_indices(shingles, similarity.sketch_bits)]
            order = np.argsort(shingle_counts, kind="stable")
            min_prefix_len = size - -(-size * numer // denom) + 1
            frequencies = np.maximum(
                shingle_counts[order].astype(np.int64) - noise_floor, 1
            )
            matches = choose_matches(
                frequencies, min_prefix_len, similarity.max_matches
            )
            prefix = shingles[order[: min_prefix_len + matches - 1]]
        fingerprint = hashlib.blake2b(shingles.tobytes(), digest_size=16).digest()
        rows.append(
            (
                fingerprint,
                size,
                matches,
                prefix.view(np.int64),
                _compute_signature(shingles),
            )
        )
    return list(map(list, zip(*rows)))


def _compute_signature(shingles: np.ndarray) -> np.ndarray:
    n_buckets = 64 * _SIGNATURE_WORDS
    buckets = (shingles >> np.uint64(24)).view(np.int64) % n_buckets
    return np.packbits(np.bincount(buckets, minlength=n_buckets) & 1).view(np.int64)
