import math
import tracemalloc
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    documents,
    with_conflicting_columns,
    split_words,
)
from vectorload.llm.jobs import SCORING_VOCABULARY
from vectorload.llm.lattice import Lattice, LongLattice, PieceTrie
from vectorload.llm.lm_scoring import read_piece_model, score_documents
from vectorload.llm.tasks import get_tokenizer_path

PIECES = [b" ", b"a", b"b", b" a", b"ab", b"bb", b"aba", b" abab"]
WEIGHTS = np.array([0.2, 0.2, 0.1, 0.15, 0.15, 0.1, 0.05, 0.05])


def iter_segmentations(suffix):
    if not suffix:
        yield []
    for piece_id, piece in enumerate(PIECES):
        if suffix.startswith(piece):
            yield from (
                [piece_id, *tail] for tail in iter_segmentations(suffix[len(piece) :])
            )


@settings(deadline=None)
@given(
    st.lists(
        st.text("ab", min_size=1, max_size=9).map(str.encode), min_size=1, max_size=5
    )
)
def test_lattice_matches_brute_force_segmentation(words):
    lattice = Lattice(pa.array(words), PieceTrie(PIECES), np.log(WEIGHTS))
    likelihoods = []
    piece_counts = np.zeros(len(PIECES))
    for count, word in enumerate(words, 1):
        paths = [
            (path, WEIGHTS[path].prod()) for path in iter_segmentations(b" " + word)
        ]
        likelihoods.append(sum(prob for _, prob in paths))
        for path, prob in paths:
            np.add.at(piece_counts, path, count * prob / likelihoods[-1])
    assert lattice.log_likelihoods() == pytest.approx(np.log(likelihoods))
    assert lattice.expected_counts(np.arange(1, len(words) + 1)) == pytest.approx(
        piece_counts
    )


@settings(deadline=None)
@given(st.text("ab", min_size=1, max_size=11).map(str.encode), st.integers(1, 12))
def test_long_lattice_matches_brute_force_segmentation(word, block_size):
    lattice = LongLattice(word, PieceTrie(PIECES), np.log(WEIGHTS), block_size)
    paths = [(path, WEIGHTS[path].prod()) for path in iter_segmentations(b" " + word)]
    total = sum(prob for _, prob in paths)
    counts = sum(
        np.bincount(path, minlength=len(PIECES)) * prob / total for path, prob in paths
    )
    assert lattice.log_likelihoods() == pytest.approx([math.log(total)])
    assert lattice.expected_counts(np.array([3])) == pytest.approx(3 * counts)


@pytest.fixture(scope="module")
def model():
    return read_piece_model(get_tokenizer_path(SCORING_VOCABULARY))


def reference_score(content, model):
    """Compute the log10 likelihood by running the forward algorithm over the whole text."""
    log_probs = dict(zip(model.pieces, np.log(model.probabilities).tolist()))
    data = "".join(f" {word}" for word in split_words(content, lower=True)).encode()
    forward = [0.0]
    for end in range(1, len(data) + 1):
        starts = (
            start
            for start in range(max(end - 48, 0), end)
            if data[start:end] in log_probs
        )
        scores = [forward[start] + log_probs[data[start:end]] for start in starts]
        forward.append(
            max(scores) + math.log(sum(math.exp(s - max(scores)) for s in scores))
        )
    return forward[-1] / math.log(10) + math.log10(model.probabilities[-1])


def test_scores_match_reference_forward_algorithm(spark, model):
    assert model.probabilities.sum() == pytest.approx(1)
    docs = with_conflicting_columns(documents(spark, EDGE_CASE_DOCS))
    scored = score_documents(
        docs, model, F.col("doc_id") > 9005, rounds=0, broadcast_words=20
    )
    actual = sorted(
        (repr(row.doc_id), row.score, row.n_tokens) for row in scored.collect()
    )
    expected = sorted(
        (repr(i), reference_score(t, model), len(split_words(t)) + 1)
        for i, t in EDGE_CASE_DOCS
    )
    assert [row[::2] for row in actual] == [row[::2] for row in expected]
    assert [row[1] for row in actual] == pytest.approx([row[1] for row in expected])


def test_single_em_round_uses_expected_counts_from_training_texts_only(spark, model):
    rows = [(n, "zyx qwv " * 200) for n in range(20)] + [
        (100, "qwv zyx"),
        (101, "jkj " * 4000),
    ]
    log_probs = np.log(model.probabilities[:-1])
    lattice = Lattice(pa.array([b"zyx", b"qwv"]), PieceTrie(model.pieces), log_probs)
    counts = np.append(lattice.expected_counts(np.array([4000, 4000])), 20)
    counts += 10_000 * model.probabilities
    adapted = replace(model, probabilities=counts / counts.sum())
    scored = score_documents(
        documents(spark, rows), model, F.col("doc_id") < 100, rounds=1
    )
    scores = {row.doc_id: row.score for row in scored.collect()}
    assert scores == pytest.approx(
        {n: reference_score(content, adapted) for n, content in rows}
    )
    assert scores[100] > reference_score("qwv zyx", model) + 5


def test_training_and_scoring_are_consistent_for_long_and_short_words(spark, model):
    long_words = ["thereafter" * 2000, "漢字かな" * 1000]
    rows = [(1, f"a {long_words[0]} b"), (2, long_words[1]), (3, f"b {long_words[0]}")]
    words = pa.array([word.encode() for word in ("a", "b", *long_words)])
    lattice = Lattice(words, PieceTrie(model.pieces), np.log(model.probabilities[:-1]))
    counts = np.append(lattice.expected_counts(np.array([1, 2, 2, 1])), len(rows))
    counts += 10_000 * model.probabilities
    adapted = replace(model, probabilities=counts / counts.sum())
    scored = score_documents(documents(spark, rows), model, F.lit(True), rounds=1)
    scores = {row.doc_id: row.score for row in scored.collect()}
    assert scores == pytest.approx(
        {n: reference_score(content, adapted) for n, content in rows}
    )


def test_long_lattice_covers_megabyte_word_once_with_bounded_memory(model):
    word = b"0123456789thereafter" * 50_000
    trie = PieceTrie(model.pieces)
    tracemalloc.start()
    try:
        lattice = LongLattice(word, trie, np.log(model.probabilities[:-1]))
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    covered_bytes = lattice.expected_counts(np.array([1])) @ list(
        map(len, model.pieces)
    )
    assert covered_bytes == pytest.approx(
        len(word) + 1, rel=1e-3
    ) and peak_bytes < 20 * len(word)
