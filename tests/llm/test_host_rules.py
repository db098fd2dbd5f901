import random
import statistics
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.helpers import create_df, sort_rows, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    assert_columns_intact,
    documents,
    generate_words,
    text,
    with_conflicting_columns,
    split_words,
)
from vectorload.llm.host_rules import (
    filter_by_rules,
    fit_beta_prior,
    evaluate_documents,
)
from vectorload.llm.text_statistics import compute_text_statistics

HOST_DOCS_SCHEMA = "doc_id long, text string, source string"


def reference_statistics(content):
    words = split_words(content)
    lines = [line for line in (content or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_indices = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in content or "")
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_indices),
    )


def test_text_statistics_match_reference(spark):
    rows = [
        *EDGE_CASE_DOCS,
        (1, "a b c"),
        (2, "a b c"),
        (3, "a b"),
        (4, "c a b c a b c"),
    ]
    stats_df = compute_text_statistics(
        with_conflicting_columns(documents(spark, rows, 1))
    )
    assert collect_rows(stats_df, *stats_df.columns[:6]) == sort_rows(
        (doc_id, *reference_statistics(content)) for doc_id, content in rows
    )


def test_host_reputation_determines_filtering(spark):
    def generate_clean_text(seed):
        return text(generate_words(seed, 60))

    def generate_noisy_text(seed):
        return text(generate_words(seed, 60), ["###"] * 10)

    rows = [(n, generate_clean_text(n), "good") for n in range(100)]
    rows += [
        (n, generate_clean_text(n) if n % 3 else "short", "mixed")
        for n in range(100, 160)
    ]
    rows += [(n, generate_noisy_text(n), "spam") for n in range(200, 260)]
    rows += [
        (300, generate_noisy_text(300), "good"),
        (301, generate_noisy_text(301), "mixed"),
        (302, generate_clean_text(302), "spam"),
    ]
    rows += [
        (303, "short", "good"),
        (304, generate_noisy_text(304), "new"),
        (305, generate_clean_text(305), "newer"),
    ]
    rows += [(n, "short", None) for n in range(400, 450)] + [
        (450, generate_clean_text(450), None)
    ]
    results = {
        row.doc_id: row
        for row in evaluate_documents(
            create_df(spark, rows, HOST_DOCS_SCHEMA)
        ).collect()
    }
    outcomes = {
        n: (results[n].host_verdict, results[n].kept)
        for n in (*range(300, 304), 305, 450)
    }
    assert outcomes == {
        300: ("trusted", True),
        301: ("watched", False),
        302: ("blocked", False),
        303: ("trusted", False),
        305: ("watched", True),
        450: ("watched", True),
    }
    assert results[301].failed_rules == ["symbols"]
    assert 0 < results[305].host_failure_rate < results[304].host_failure_rate < 0.7


def test_recovers_beta_prior_from_simulated_hosts(spark):
    rng = random.Random(1)
    host_params = [
        (rng.choice([3, 20, 200]), rng.betavariate(2, 8)) for _ in range(4000)
    ]
    host_counts = [
        (n_docs, sum(rng.random() < rate for _ in range(n_docs)))
        for n_docs, rate in host_params
    ]
    prior = fit_beta_prior(create_df(spark, host_counts, "n_docs long, n_failed long"))
    assert prior == pytest.approx((2, 8), rel=0.25)


def test_filters_edge_case_rows_and_preserves_columns(spark):
    docs = with_conflicting_columns(
        documents(spark, EDGE_CASE_DOCS).withColumn("source", F.lit(None))
    )
    expected_rows = [
        row for row in EDGE_CASE_DOCS if len(set(split_words(row[1]))) >= 50
    ]
    actual_rows = assert_columns_intact(filter_by_rules(docs), docs)
    assert actual_rows == sort_rows((*row, None) for row in expected_rows)


def test_smoothed_failure_rates_and_verdicts_match_reference(spark):
    rng, rows = random.Random(5), []
    texts = {
        "good": text(generate_words(1, 60)),
        "soft": text(generate_words(1, 60)).replace("w", "#"),
        "hard": "x",
    }
    for host in range(30):
        weights = [rng.choice([0.1, 3, 500]), 1, 1]
        rows += [
            (f"h{host}", kind)
            for kind in rng.choices([*texts], weights, k=1 + 3 * host)
        ]
    doc_counts = Counter(h for h, _ in rows)
    failure_counts = Counter(h for h, kind in rows if kind != "good")
    rates = [failure_counts[host] / n_docs for host, n_docs in doc_counts.items()]
    mean = statistics.mean(rates)
    mean_inverse_count = statistics.mean(1 / n_docs for n_docs in doc_counts.values())
    normalized_variance = statistics.variance(rates) / mean / (1 - mean)
    prior_strength = max(
        2, (1 - mean_inverse_count) / (normalized_variance - mean_inverse_count) - 1
    )

    doc_rows = [(doc_id, texts[kind], host) for doc_id, (host, kind) in enumerate(rows)]
    docs = create_df(spark, doc_rows, "doc_id long, text string, source string")
    results = evaluate_documents(docs).collect()
    assert {row.host_verdict for row in results} == {"trusted", "watched", "blocked"}
    for row in results:
        host, kind = rows[row.doc_id]
        rate = (failure_counts[host] + mean * prior_strength) / (
            doc_counts[host] + prior_strength
        )
        assert row.host_failure_rate == pytest.approx(rate)
        assert row.kept == (rate <= {"good": 0.7, "soft": 0.05, "hard": -1}[kind])
