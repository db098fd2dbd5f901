"""I-Match fingerprints with lexicon randomisation (Kolcz, Chowdhury and Alspector, 2004).

The lexicon contains the terms whose inverse document frequency (IDF) is within a given range: more
common terms are uninformative, and rarer ones are mostly noise. A text's *signature* is the hash of
its sorted, distinct lexicon terms. Because a single changed term alters the signature, signatures
are also computed for random subsets of the lexicon, many of which are unaffected by a given edit.

The subsets decrease in size, so a text of any length has only a few terms in some of them. They
are disjoint, so hashing all of them costs as much as computing one full signature.

Implemented entirely with native Spark expressions; no Python runs on the executors.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vectorload import storage
from vectorload.functions.columns import evaluate_once
from vectorload.llm.tasks import plain_text

# A term is a lowercased sequence of Unicode letters, marks and digits.
_TERM_PATTERN = r"[\p{L}\p{M}\p{N}]++"
# Bit width of the random rank used to sort terms. Each subset is a contiguous range of ranks.
_RANK_BITS = 31
_OUTPUT_COLUMNS = ("n_terms", "signature", "fingerprint")


@dataclass(frozen=True)
class SubsetConfig:
    """Settings for ``count`` random lexicon subsets, sampled using ``seed``.

    The subset size halves every ``per_halving`` subsets.
    """

    count: int = 96
    per_halving: int = 8
    seed: int = 0

    def __post_init__(self):
        if not 1 <= self.count <= 255 or self.per_halving < 1:
            raise ValueError("Need from 1 to 255 subsets, and at least 1 per halving")

    def of_rank(self, rank: Column) -> Column:
        """Return the 1-based subset id for a term's rank."""
        halvings = _RANK_BITS - F.log2(rank + 0.5)
        return F.least(F.floor(halvings * self.per_halving) + 1, F.lit(self.count))


def fit_lexicon(
    docs: DataFrame, min_idf: float = math.log(10), max_idf: float = math.log(10_000)
) -> DataFrame:
    """Return each ``term`` and its ``idf``, for terms between ``min_idf`` and ``max_idf``.

    IDF is ln(total rows / rows containing the term). The defaults select terms found in 0.01% to
    10% of rows. Regardless of corpus size, the lexicon size is at most e^``max_idf`` times the
    average number of terms per text. All rows count, including null, empty and duplicate ones.
    Empty input yields an empty lexicon.
    """
    if not 0 <= min_idf <= max_idf:
        raise ValueError("Need 0 <= min_idf <= max_idf")
    doc_frequencies = (
        docs.select(F.explode_outer(_extract_terms()).alias("term"))
        .groupBy("term")
        .count()
    )
    term_idfs = doc_frequencies.select(
        "term", F.log(docs.count() / F.col("count")).alias("idf")
    )
    # Allow for floating-point error so that terms exactly on a bound are included.
    in_range = F.col("idf").between(min_idf - 1e-12, max_idf + 1e-12)
    return storage.materialize(term_idfs.filter(in_range & F.col("term").isNotNull()))


def fingerprint_texts(
    docs: DataFrame,
    lexicon: DataFrame,
    subset_config: SubsetConfig = SubsetConfig(),
    keep: Sequence[Column | str] = ("doc_id",),
    broadcast_terms: int = 2_000_000,
    key: Sequence[str] = (),
) -> DataFrame:
    """Return the ``keep`` columns plus each text's ``n_terms``, ``signature`` and ``fingerprint``.

    ``n_terms`` counts the text's distinct lexicon terms. Texts with the same lexicon terms share a
    signature, so grouping by it finds near-duplicates. The fingerprint contains the full signature
    and one per subset in which the text has a term; compare fingerprints with
    :func:`fingerprint_similarity`. A text without lexicon terms falls back to a hash of the full
    text, so it only matches exact duplicates. Null is treated as an empty string.

    Runtime is linear in text length. Rows are deduplicated on text and ``keep``, and empty input
    yields no rows. Output columns replace ``keep`` columns of the same name. A lexicon with more
    than ``broadcast_terms`` terms uses a shuffle join, with the same result.

    ``key`` optionally names ``keep`` columns that uniquely determine the text and the other
    ``keep`` columns. The same rows are then returned partitioned by ``key``, so a downstream join
    on it does not shuffle the fingerprints.
    """
    term_lookup = lexicon.select(
        F.xxhash64("term").alias("term"), F.lit(True).alias("is_known")
    )
    if lexicon.count() <= broadcast_terms:
        term_lookup = F.broadcast(term_lookup)
    rows = docs.select(F.struct(*keep).alias("kept"), plain_text())
    passthrough_cols = {
        name: F.col("kept").getField(name)
        for name in rows.schema["kept"].dataType.names
    }
    row_hash = F.xxhash64(
        *passthrough_cols.values(), *map(F.isnull, passthrough_cols.values())
    )
    text_hash = F.xxhash64("text")
    key_exprs = [passthrough_cols[name] for name in key] or [row_hash, text_hash]
    group_keys = {f"key_{i}": expr for i, expr in enumerate(key_exprs)}
    rows = rows.withColumns(
        {**group_keys, "row": F.struct("kept", text_hash.alias("text_hash"))}
    )
    terms = rows.select(*group_keys, "row", F.posexplode_outer(_extract_terms()))
    # Only a row's first term carries the passthrough columns into the aggregation.
    row_payload = F.when(F.coalesce("pos", F.lit(0)) == 0, F.col("row")).alias("row")
    terms = terms.select(*group_keys, row_payload, F.xxhash64("col").alias("term"))
    rank = F.shiftrightunsigned(
        F.xxhash64("term", F.lit(subset_config.seed)), 64 - _RANK_BITS
    )
    ranks = F.sort_array(
        F.collect_set(F.when(F.col("is_known"), rank.cast("int"))), asc=False
    )
    doc_ranks = (
        terms.join(term_lookup, "term", "left")
        .filter(F.col("is_known") | F.col("row").isNotNull())
        .groupBy(*group_keys)
        .agg(F.first("row", ignorenulls=True).alias("row"), ranks.alias("ranks"))
        .select(*group_keys, "row.*", "ranks")
    )
    # Spark tracks partitioning by the grouping columns, not by their copies in the ``kept`` struct.
    passthrough_cols |= {
        name: F.col(group_key) for name, group_key in zip(key, group_keys)
    }
    full_hash = F.when(F.size("ranks") > 0, F.xxhash64("ranks")).otherwise(
        F.col("text_hash")
    )
    signatures = _with_subset_signatures(doc_ranks, subset_config).withColumn(
        "signature", _to_hex(full_hash, 16)
    )
    return signatures.select(
        *(
            expr.alias(name)
            for name, expr in passthrough_cols.items()
            if name.lower() not in _OUTPUT_COLUMNS
        ),
        F.size("ranks").alias("n_terms"),
        "signature",
        F.concat_ws("-", F.concat(F.lit("00"), "signature"), "of_subsets").alias(
            "fingerprint"
        ),
    )


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of subsets present in either fingerprint whose signatures match."""
    parts = [F.split(fingerprint, "-") for fingerprint in (left, right)]
    subset_ids = [
        F.transform(signatures, lambda part: F.substring(part, 1, 2))
        for signatures in parts
    ]
    return F.array_size(F.array_intersect(*parts)) / F.array_size(
        F.array_union(*subset_ids)
    )


def _extract_terms() -> Column:
    return F.array_distinct(
        F.regexp_extract_all(F.lower(plain_text()), F.lit(_TERM_PATTERN), 0)
    )


def _with_subset_signatures(
    doc_ranks: DataFrame, subset_config: SubsetConfig
) -> DataFrame:
    """Add ``of_subsets``, holding each nonempty subset's id and a hash of its ``ranks``."""
    subset_ids = F.col("numbers")
    boundaries = F.col("bounds")

    def is_boundary(position: Column) -> Column:
        return ~F.get(subset_ids, position - 1).eqNullSafe(F.get(subset_ids, position))

    def hash_subset(end: Column, boundary_index: Column) -> Column:
        start = F.get(boundaries, boundary_index - 1)
        digest = F.xxhash64(F.slice("ranks", start + 1, end - start))
        return F.concat(
            _to_hex(F.get(subset_ids, start), 2),
            _to_hex(F.shiftrightunsigned(digest, 32), 8),
        )

    doc_ranks = evaluate_once(
        doc_ranks, "numbers", F.transform("ranks", subset_config.of_rank)
    )
    positions = F.sequence(F.lit(0), F.size(subset_ids))
    doc_ranks = evaluate_once(doc_ranks, "bounds", F.filter(positions, is_boundary))
    return doc_ranks.withColumn(
        "of_subsets", F.array_compact(F.transform(boundaries, hash_subset))
    )


def _to_hex(number: Column, digits: int) -> Column:
    return F.lower(F.lpad(F.hex(number), digits, "0"))
