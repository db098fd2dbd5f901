"""Document likelihood scoring with a unigram model of subword pieces.

The pieces and their initial weights come from an existing SentencePiece vocabulary, and the weights
are then adapted to the training documents. A word's probability is the sum over all its
segmentations, computed by the forward algorithm in :mod:`lattice`. Pieces never cross word
boundaries, so a document's marginal probability is the product of the probabilities of its words
and one end-of-sequence (EOS) token, and lattices are computed per distinct word, not per occurrence.

Frequent words are looked up in a size-limited broadcast table. The remaining words use a join,
which therefore has no hot keys.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vectorload import storage
from vectorload.llm.lattice import Lattice, LongLattice, PieceTrie
from vectorload.llm.tasks import (
    Columns,
    map_partitions,
    map_texts,
    plain_text,
    slice_batches,
)
from vectorload.llm.words import Words, lengths_to_offsets, sum_segments
from vectorload.storage import Scratch

# Prior strength: the total pseudo-count, in pieces, given to the vocabulary's initial weights.
_PRIOR_PIECES = 10_000
# Prior probability of the EOS token, corresponding to texts of about 1,000 pieces.
_END_PRIOR = 1e-3
_MAX_BROADCAST_WORD_LENGTH = 64
# A task merges its partial counts once it has buffered more than this many rows.
_MAX_COUNTS_IN_MEMORY = 500_000
_LATTICE_BYTES = 1 << 17
# Above this length in bytes, too few words fit in one lattice to benefit from batching.
_LONG_WORD_THRESHOLD = 1 << 13

_SUM_COLUMNS = ["n_known", "log_counts", "log_likelihood"]


@dataclass(frozen=True)
class PieceModel:
    """A unigram model. ``probabilities`` has one entry per piece, followed by one for EOS."""

    pieces: tuple[bytes, ...]
    probabilities: np.ndarray


def read_piece_model(path: str) -> PieceModel:
    """Load a SentencePiece model, replacing its word marker with a space and adding all 256 bytes.

    Unigram vocabulary scores are log probabilities. BPE vocabulary scores are ranks, which are
    converted to weights using Zipf's law.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    special_token_checks = (
        model.is_control,
        model.is_unknown,
        model.is_unused,
        model.is_byte,
    )
    scores = {
        model.id_to_piece(i)
        .replace("\N{LOWER ONE EIGHTH BLOCK}", " ")
        .encode(): model.get_score(i)
        for i in range(model.get_piece_size())
        if not any(check(i) for check in special_token_checks)
    }
    scores = {piece: score for piece, score in scores.items() if b" " not in piece[1:]}
    if all(score.is_integer() for score in scores.values()):
        ranked = sorted(scores, key=scores.get, reverse=True)
        weights = {piece: 1 / rank for rank, piece in enumerate(ranked, 1)}
    else:
        weights = {piece: math.exp(score) for piece, score in scores.items()}
    weights = {bytes([byte]): min(weights.values()) for byte in range(256)} | weights
    probabilities = np.array(list(weights.values())) / sum(weights.values())
    return PieceModel(
        tuple(weights), np.append(probabilities * (1 - _END_PRIOR), _END_PRIOR)
    )


def score_documents(
    docs_df: DataFrame,
    model: PieceModel,
    is_training: Column,
    *,
    rounds: int = 2,
    broadcast_words: int = 300_000,
) -> DataFrame:
    """Adapt ``model`` to the rows where ``is_training`` is true, then score every row.

    Words are split on ASCII whitespace, with A-Z lowercased. ``rounds`` is the number of
    expectation-maximization iterations; 0 leaves the vocabulary's weights unchanged.

    Returns ``doc_id``, ``is_training``, ``score`` (log10 probability) and ``n_tokens`` (words plus
    EOS) for each row, along with baseline columns: ``base_score`` (from add-one smoothed
    whole-token counts), ``n_known`` (tokens seen in training) and ``train_tokens``.
    Null or empty text is scored as a single EOS token. Duplicate rows are counted and scored each
    time, and rows where ``is_training`` is null are excluded from training. Empty input returns no
    rows, and other columns are not read. Time and memory are linear in text length, even if the
    text is a single long word.
    """
    sc = docs_df.sparkSession.sparkContext
    input_df = docs_df.select(
        "doc_id", F.coalesce(is_training, F.lit(False)).alias("is_training"), "text"
    )
    with Scratch(docs_df.sparkSession) as scratch:
        counts_df = scratch.save(_count_words(input_df))
        is_eos = F.col("word") == b""
        train_count = F.col("trained")
        totals_df = counts_df.agg(
            F.sum(train_count),
            F.count_if(train_count > 0),
            F.sum(F.when(is_eos, train_count)),
        )
        n_train_tokens, vocab_size, n_train_docs = (
            total or 0 for total in totals_df.first()
        )
        words_df = counts_df.filter(~is_eos)
        model = _adapt_model(
            model, words_df.filter(train_count > 0), n_train_docs, rounds
        )
        lexicon_df = scratch.save(_score_words(words_df, model))
        frequent_words_bc = sc.broadcast(
            _collect_frequent_words(lexicon_df, broadcast_words)
        )
        partial_scores_df = map_texts(
            input_df,
            _FrequentWordScorer(frequent_words_bc),
            "n_words long, n_known long, log_counts double, log_likelihood double, "
            "rare array<binary>",
            ["doc_id", "is_training"],
        )
        partial_scores_df = scratch.save(
            partial_scores_df.withColumn("row", F.monotonically_increasing_id())
        )
        frequent_words_bc.destroy()
        n_tokens = F.col("n_words") + 1
        scored_df = _add_rare_word_scores(partial_scores_df, lexicon_df).select(
            "doc_id",
            "is_training",
            n_tokens.alias("n_tokens"),
            (F.col("n_known") + int(n_train_docs > 0)).alias("n_known"),
            F.lit(n_train_tokens).cast("long").alias("train_tokens"),
            (
                F.col("log_counts")
                + math.log10(n_train_docs + 1)
                - n_tokens * math.log10(n_train_tokens + vocab_size + 1)
            ).alias("base_score"),
            (F.col("log_likelihood") + math.log10(model.probabilities[-1])).alias(
                "score"
            ),
        )
        return storage.materialize(scored_df)


def _count_words(docs_df: DataFrame) -> DataFrame:
    """Count each ``word`` overall (``seen``) and in training (``trained``). EOS is the empty word."""

    def merge_counts(tables: list[pa.Table]) -> pa.Table:
        grouped = pa.concat_tables(tables).group_by("word", use_threads=False)
        totals = grouped.aggregate([("seen", "sum"), ("trained", "sum")])
        return totals.select(["word", "seen_sum", "trained_sum"]).rename_columns(
            column_names
        )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        partial_counts: list[pa.Table] = []
        for batch in slice_batches(batches):
            words = Words(batch["text"], lower=True)
            eos_tokens = pa.array([b""] * len(batch), pa.large_binary())
            tokens = pc.dictionary_encode(
                pa.concat_arrays([words.strings(), eos_tokens])
            )
            is_training = batch["is_training"].to_numpy(zero_copy_only=False)
            is_training = np.append(np.repeat(is_training, words.counts), is_training)
            token_ids, n_distinct = tokens.indices.to_numpy(), len(tokens.dictionary)
            counts = [
                np.bincount(ids, minlength=n_distinct)
                for ids in (token_ids, token_ids[is_training])
            ]
            partial_counts.append(pa.table([tokens.dictionary, *counts], column_names))
            if sum(map(len, partial_counts[1:])) > _MAX_COUNTS_IN_MEMORY:
                partial_counts = [merge_counts(partial_counts)]
                if len(partial_counts[0]) > _MAX_COUNTS_IN_MEMORY:
                    yield partial_counts.pop().columns
        if partial_counts:
            yield merge_counts(partial_counts).columns

    column_names = ["word", "seen", "trained"]
    texts_df = docs_df.select("is_training", plain_text())
    counts_df = map_partitions(
        texts_df, count_partition, "word binary, seen long, trained long"
    )
    return counts_df.groupBy("word").agg(
        *(F.sum(name).alias(name) for name in column_names[1:])
    )


def _build_lattices(
    model_bc: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[pa.RecordBatch, Lattice | LongLattice]]:
    trie = None
    for batch in slice_batches(
        batches, "word", max_bytes=_LATTICE_BYTES, max_rows=_LATTICE_BYTES
    ):
        pieces, probabilities = model_bc.value
        trie = trie or PieceTrie(pieces)
        log_weights = np.log(probabilities[:-1])
        is_long = pc.binary_length(batch["word"]).to_numpy() > _LONG_WORD_THRESHOLD
        if short_words := batch.filter(~is_long):
            yield short_words, Lattice(short_words["word"], trie, log_weights)
        for row_idx in np.flatnonzero(is_long).tolist():
            yield batch.slice(row_idx, 1), LongLattice(
                batch["word"][row_idx].as_py(), trie, log_weights
            )


def _broadcast_model(words: DataFrame, model: PieceModel) -> Broadcast:
    return words.sparkSession.sparkContext.broadcast(
        (model.pieces, model.probabilities)
    )


def _adapt_model(
    prior: PieceModel, words: DataFrame, n_train_docs: int, rounds: int
) -> PieceModel:
    def compute_expected_counts(
        model_bc: Broadcast, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[Columns]:
        counts = np.zeros(len(model_bc.value[0]))
        for batch, lattice in _build_lattices(model_bc, batches):
            counts += lattice.expected_counts(batch["trained"].to_numpy())
        yield [np.flatnonzero(counts), counts[counts != 0]]

    model = prior
    for _ in range(rounds):
        e_step = functools.partial(
            compute_expected_counts, _broadcast_model(words, model)
        )
        partial_counts_df = map_partitions(
            words.select("word", "trained"), e_step, "piece int, n double"
        )
        expected_counts = partial_counts_df.groupBy("piece").sum("n").toArrow()
        counts = prior.probabilities * _PRIOR_PIECES
        counts[expected_counts[0].to_numpy()] += expected_counts[1].to_numpy()
        counts[-1] += n_train_docs
        model = replace(prior, probabilities=counts / counts.sum())
    return model


def _score_words(words: DataFrame, model: PieceModel) -> DataFrame:
    """Return each ``word`` with its ``seen`` count and per-occurrence ``_SUM_COLUMNS`` values."""
    model_bc = _broadcast_model(words, model)

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch, lattice in _build_lattices(model_bc, batches):
            train_counts = batch["trained"].to_numpy()
            scores = [
                np.sign(train_counts),
                np.log10(train_counts + 1),
                lattice.log_likelihoods() / np.log(10),
            ]
            yield [batch["word"], batch["seen"], *scores]

    schema = (
        "word binary, seen long, n_known long, log_counts double, log_likelihood double"
    )
    return map_partitions(words, score_partition, schema)


def _collect_frequent_words(lexicon_df: DataFrame, limit: int) -> pa.Table:
    """Collect up to ``limit`` of the most frequent short words, with a power-of-two count cutoff."""
    short_words_df = lexicon_df.filter(F.length("word") <= _MAX_BROADCAST_WORD_LENGTH)
    frequency_bucket = F.floor(F.log2("seen"))
    min_bucket, total = 64, 0
    for bucket, count in sorted(
        short_words_df.groupBy(frequency_bucket).count().collect(), reverse=True
    ):
        if (total := total + count) <= limit:
            min_bucket = bucket
    return (
        short_words_df.filter(frequency_bucket >= min_bucket)
        .select("word", *_SUM_COLUMNS)
        .toArrow()
    )


class _FrequentWordScorer:
    """Computes each text's word count, frequent-word ``_SUM_COLUMNS`` totals and rare-word list."""

    def __init__(self, frequent_words_bc: Broadcast):
        self._frequent = frequent_words_bc
        self._numbers: dict[bytes, int] | None = None

    def __call__(self, texts: pa.Array) -> Columns:
        table = self._frequent.value
        if self._numbers is None:
            self._numbers = dict(zip(table["word"].to_pylist(), range(len(table))))
        words = Words(texts, lower=True)
        tokens = words.strings()
        encoded = pc.dictionary_encode(tokens)
        distinct_word_ids = [
            self._numbers.get(word, -1) for word in encoded.dictionary.to_pylist()
        ]
        word_ids = np.array(distinct_word_ids, np.int64)[encoded.indices.to_numpy()]
        # Rare words have id -1, which indexes the zero appended to each column.
        word_scores = (
            np.append(table[name].to_numpy(), 0)[word_ids] for name in _SUM_COLUMNS
        )
        is_rare = word_ids < 0
        rare_offsets = lengths_to_offsets(sum_segments(is_rare, words.offsets)).astype(
            np.int32
        )
        rare_words = pa.ListArray.from_arrays(
            rare_offsets, tokens.filter(is_rare).cast("binary")
        )
        return [
            words.counts,
            *(sum_segments(scores, words.offsets) for scores in word_scores),
            rare_words,
        ]


def _add_rare_word_scores(
    partial_scores_df: DataFrame, lexicon_df: DataFrame
) -> DataFrame:
    rare_words_df = partial_scores_df.select(
        "row", F.explode("rare").alias("word")
    ).join(lexicon_df, "word")
    rare_sums_df = rare_words_df.groupBy("row").agg(
        *(F.sum(name).alias(f"rare_{name}") for name in _SUM_COLUMNS)
    )
    totals = {
        name: F.col(name) + F.coalesce(f"rare_{name}", F.lit(0))
        for name in _SUM_COLUMNS
    }
    return (
        partial_scores_df.drop("rare")
        .join(rare_sums_df, "row", "left")
        .withColumns(totals)
    )
