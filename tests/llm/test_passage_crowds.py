"""Tests for substring deduplication recall and comparison cost with many similar documents."""

import random
import time

import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import documents, generate_words, text
from tests.llm.plain_passages import spans_to_word_indices, reference_removed_words
from vectorload.llm import spans
from vectorload.llm.substring_dedup import find_repeated_passages


def apply_random_edits(words, rate, rng):
    """Return ``words`` with random deletions, substitutions and insertions at the given rate."""
    edits = [
        lambda _: [],
        lambda _: generate_words(rng.random(), 1),
        lambda w: [w, "the"],
    ]
    return [
        new
        for w in words
        for new in (rng.choice(edits)(w) if rng.random() < rate else [w])
    ]


def compute_recall(rows, result):
    texts = dict(rows)
    expected = reference_removed_words(rows)
    actual = {
        row.doc_id: spans_to_word_indices(texts[row.doc_id], row.removed)
        for row in result
    }
    assert [doc_id for doc_id in texts if actual[doc_id] - expected[doc_id]] == []
    return sum(map(len, actual.values())) / sum(map(len, expected.values()))


def test_high_recall_and_no_false_positives_on_sample_corpus(spark, data_root):
    table = pq.read_table(
        data_root / "sf0.01" / "documents.parquet", columns=["doc_id", "text"]
    )
    rows = list(zip(*table.to_pydict().values()))
    assert (
        compute_recall(rows, find_repeated_passages(documents(spark, rows)).collect())
        > 0.98
    )


def test_no_near_duplicates_remain_among_heavily_edited_copies(spark):
    rng = random.Random(4)
    original = generate_words(0, 150)
    rates = [0.07] * 5 + [rng.choice([0.01, 0.03, 0.05, 0.07]) for _ in range(115)]
    rows = [
        (doc_id, text(apply_random_edits(original, rate, rng)))
        for doc_id, rate in enumerate(rates)
    ]
    result = find_repeated_passages(documents(spark, rows)).collect()
    assert compute_recall(rows, result) > 0.9
    remaining_segments = [
        segment for row in sorted(result) for segment in row.text.split("\n")
    ]
    assert not any(
        reference_removed_words(list(enumerate(remaining_segments))).values()
    )


@pytest.mark.parametrize("size", [100, 400])
def test_candidate_span_count_is_linear_for_template_just_below_threshold(
    spark, monkeypatch, size
):
    candidate_spans = spans.candidate_spans
    counts = []
    template = generate_words(0, 56)

    def candidate_spans_spy(*args):
        counts.append(candidate_spans(*args).count())
        return candidate_spans(*args)

    monkeypatch.setattr(spans, "candidate_spans", candidate_spans_spy)
    rows = [
        (n, text(template[:28], generate_words(n + 1, 4), template[28:]))
        for n in range(size)
    ]
    # One late document has no inserted words, so it just meets the similarity threshold with all
    # the others. Its passage is removed. Later documents are kept, as they match no retained text.
    rows[size - 10] = (size - 10, text(template))
    duplicates = (
        find_repeated_passages(documents(spark, rows))
        .filter("n_removed_words > 0")
        .collect()
    )
    assert [row.doc_id for row in duplicates] == [size - 10]
    assert sum(counts) < 4 * size


def test_long_repetitive_texts_take_linear_time(spark):
    line = generate_words(0, 30)
    rows = [(n, text(*(line + [f"x{n}-{i}"] for i in range(3000)))) for n in (1, 2)]
    rows += [(3, "spam " * 100_000), (4, "more " + "spam " * 150_000)]
    start_time = time.monotonic()
    result = (
        find_repeated_passages(documents(spark, rows))
        .select("doc_id", "n_removed_words")
        .collect()
    )
    assert time.monotonic() - start_time < 120
    assert {1: 0, 3: 0, 4: 150_000}.items() < dict(result).items() and dict(result)[
        2
    ] > 90_000
