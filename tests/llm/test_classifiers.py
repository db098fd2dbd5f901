"""Tests for the rule ensemble, the URL filter and their shared decision tree utilities."""

import contextlib
import io
import math
import random
import re
import zlib
from collections import Counter

import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.sql import functions as F

from tests.helpers import create_df, sort_rows, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    documents,
    generate_words,
    text,
    with_conflicting_columns,
)
from vectorload.llm import trees
from vectorload.llm.jobs import URL_RULES
from vectorload.llm.rule_ensemble import fit_rule_ensemble, compute_quality_features
from vectorload.llm.url_filter import (
    FEATURES,
    entropy,
    fit_url_model,
    classify_urls,
    match_rules,
    out_of_fold_features,
)

LABELS_SCHEMA = "doc_id long, label int"
PAGES_SCHEMA = "page_id long, url string"


def reference_score(intercept, rules, features):
    def is_satisfied(condition):
        return (features[condition.feature] <= condition.threshold) == (
            condition.comparison == "<="
        )

    log_odds = intercept + sum(
        weight for rule, weight in rules if all(map(is_satisfied, rule))
    )
    return 1 / (1 + math.exp(-log_odds))


def test_compiled_trees_match_fitted_model_probabilities(spark):
    rng = random.Random(1)
    points = [(rng.random() * 1e-5, rng.gauss(0, 1e8)) for _ in range(300)]
    rows = [(x, y, int((x > 4e-6) != (y > 0))) for x, y in points]
    train_df = create_df(spark, rows, "x double, y double, label int").coalesce(1)
    model = GBTClassifier(maxIter=3, maxDepth=3).fit(
        trees.assemble_features(train_df, ["x", "y"])
    )
    leaves = [
        (path.conditions, 2 * weight * path.value)
        for tree, weight in zip(model.trees, model.treeWeights)
        for path in trees.extract_tree_paths(tree, ["x", "y"])
        if path.value is not None
    ]
    compiled_scores = [
        row[0] for row in train_df.select(trees.logistic(0.0, leaves)).collect()
    ]
    predictions = model.transform(
        trees.assemble_features(train_df, ["x", "y"])
    ).collect()
    assert compiled_scores == pytest.approx([row.probability[1] for row in predictions])


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    sample_a, sample_b = (
        trees.bounded_sample(spark.range(0, 5000, 1, n), 40, F.col("id"))
        for n in (1, 7)
    )
    assert sample_a.collect() == sample_b.collect() and sample_a.count() == 40


def test_sparse_rule_ensemble_classifies_held_out_text_quality(spark):
    def generate_text(doc_id):
        words = generate_words(doc_id, 30 + doc_id % 90)
        low_quality_texts = [
            text(words).upper(),
            text(words[:4] * 20),
            " ## ".join(words),
        ]
        return low_quality_texts[doc_id % 3] if doc_id % 4 == 0 else text(words)

    rows = [(doc_id, generate_text(doc_id)) for doc_id in range(800)]
    labels = [(doc_id, int(doc_id % 4 > 0)) for doc_id in range(600)]
    labels += [(1, 1), (2, 0), (3, None), (None, 0), (5, 7)]
    features = compute_quality_features(
        with_conflicting_columns(documents(spark, rows + EDGE_CASE_DOCS))
    )
    model = fit_rule_ensemble(
        features, create_df(spark, labels, LABELS_SCHEMA), max_training_rows=500
    )
    scores = collect_rows(features, "doc_id", model.score())
    assert 0 < len(model.rules) < 25 and " if `" in model.describe()
    assert len(scores) == len(rows + EDGE_CASE_DOCS) and all(
        0 <= score <= 1 for _, score in scores
    )
    for row in features.withColumn("score", model.score()).collect():
        assert row.score == pytest.approx(
            reference_score(model.intercept, model.rules, row)
        )
    held_out = [(n, score) for n, score in scores if n in range(600, 800)]
    assert all((score >= 0.7) == (n % 4 > 0) for n, score in held_out)


def test_duplicate_training_rows_do_not_change_model(spark):
    rows = [
        (n, text(generate_words(n, 60 + n, vocabulary=1000 if n % 2 else 3)))
        for n in range(60)
    ]
    labels = create_df(spark, [(n, n % 2) for n in range(60)], LABELS_SCHEMA)
    baseline_model, model_with_duplicates = (
        fit_rule_ensemble(
            compute_quality_features(documents(spark, train_rows)), labels, n_trees=3
        )
        for train_rows in (rows, rows + rows[:1] * 300)
    )
    assert baseline_model.rules and model_with_duplicates == baseline_model


def test_single_class_labels_produce_constant_score(spark):
    features = compute_quality_features(
        documents(spark, [(1, "a"), (2, "b c"), (3, None)])
    )
    model = fit_rule_ensemble(
        features, create_df(spark, [(1, 1), (2, 1)], LABELS_SCHEMA)
    )
    assert [row[0] for row in collect_rows(features, model.score())] == pytest.approx(
        [0.75] * 3
    )


def test_longest_matching_rule_takes_precedence(spark):
    cases = {
        "HTTP://A.Example.NET/en/?q=/de/#y": (
            "a.example.net",
            "/en/",
            "example.net/en/",
            "allow",
        ),
        "http://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://example.net?x=/en/": ("example.net", "", None, None),
        "x://net/a://org/fr/\n": ("net", "/a://org/fr/\n", "net/", "block"),
        "http://É.org:80/fr/": ("É.org:80", "/fr/", None, None),
        "example.com/de/": ("", "", None, None),
        None: ("", "", None, None),
    }
    matched_df = match_rules(
        create_df(spark, [(None, url) for url in cases], PAGES_SCHEMA), URL_RULES
    )
    assert collect_rows(matched_df, "host", "path", "rule", "verdict") == sort_rows(
        cases.values()
    )


def test_entropy_matches_shannon_formula(spark):
    urls = ["", "aaaa", "http://é.org/🙂🙂\n?a=1", "ab" * 20_000]
    char_probs = [[n / len(url) for n in Counter(url).values()] for url in urls]
    result = create_df(spark, list(enumerate(urls)), PAGES_SCHEMA).select(
        "page_id", entropy(F.col("url"))
    )
    assert [bits for _, bits in collect_rows(result)] == pytest.approx(
        [-sum(p * math.log2(p) for p in probs) for probs in char_probs]
    )


def test_url_model_blocks_unseen_bad_urls_without_python_udfs(spark):
    def generate_url(page_id):
        rng = random.Random(page_id)
        if page_id % 3:
            return f"https://{rng.choice(['news', 'wiki'])}{page_id}.test/topics/{'word' * 3}.html"
        random_path = f"{rng.getrandbits(64):x}"
        return f"http://win-{page_id}.{rng.choice(['test', 'invalid'])}/{random_path}?id={page_id}&r=1"

    labelled_urls = [
        (generate_url(n), "allow" if n % 3 else "block") for n in range(600)
    ]
    model = fit_url_model(
        create_df(
            spark,
            [*labelled_urls, (None, "block"), ("a", None)],
            "url string, verdict string",
        ),
        n_trees=3,
    )
    pages = [(n, generate_url(n)) for n in range(600, 900)]
    edge_cases = [(None, None), (0, ""), (0, ""), (1, "://" + "a" * 50_000)]
    edge_cases.append((2, "http://wiki1.net/topics/"))
    pages_df = with_conflicting_columns(
        create_df(spark, pages + edge_cases, PAGES_SCHEMA)
    ).withColumn("path", F.lit(1))
    classified_df = classify_urls(pages_df, URL_RULES, model)
    verdicts = collect_rows(classified_df, "page_id", "verdict")
    assert len(verdicts) == len(pages + edge_cases) and (2, "block") in verdicts
    assert {(n, "allow" if n % 3 else "block") for n, _ in pages} <= set(verdicts)
    with contextlib.redirect_stdout(io.StringIO()) as plan:
        classified_df.explain()
    assert not re.search("Python|Arrow|Pandas|Cartesian|NestedLoop", plan.getvalue())


def reference_url_features(url, examples, prior_block_rate):
    def parse_url(raw_url):
        host, path, query = re.fullmatch(
            r".*://([^/]*)([^?]*)\??(.*)", raw_url
        ).groups()
        host_parts = host.split(".")
        return (
            host,
            path,
            query,
            (host_parts[-1], host_parts[-2:], path.partition(".")[2]),
        )

    host, path, query, suffixes = parse_url(url)
    char_probs = [n / len(url) for n in Counter(url).values()]
    values = [
        len(url),
        len(host),
        len(path),
        host.count(".") + 1,
        len(re.findall("/[^/]", path)),
    ]
    values += [host.count("-"), sum(map(str.isdigit, url)) / len(url), query.count("=")]
    values.append(-sum(p * math.log2(p) for p in char_probs))
    for i, suffix in enumerate(suffixes):
        labels = [
            label
            for example_url, label in examples
            if parse_url(example_url)[3][i] == suffix
        ]
        values.append((sum(labels) + 20 * prior_block_rate) / (len(labels) + 20))
    return dict(zip(FEATURES, values))


def test_url_features_and_scores_match_reference_without_host_label_leakage(spark):
    def generate_host(n):
        return f"s{n % 7}.site-{n % 4}.{['test', 'invalid'][n % 2]}"

    paths = [f"{'/ab' * (n % 3)}/{n}.htm{'?a=1&b=2' * (n % 5 == 0)}" for n in range(90)]
    urls = [f"http://{generate_host(n)}{path}" for n, path in enumerate(paths)]
    examples = [(url, int(n % 4 == 1 or n % 5 == 0)) for n, url in enumerate(urls[:70])]
    labelled_df = create_df(spark, examples, "url string, label int")
    train_df = labelled_df.selectExpr(
        "url", "if(label = 1, 'block', 'allow') AS verdict"
    )
    model = fit_url_model(train_df, n_trees=3)

    folds = [zlib.crc32(generate_host(n).encode()) % 5 for n in range(70)]
    for row in out_of_fold_features(
        match_rules(labelled_df, [], "label"), 0.3
    ).collect():
        out_of_fold_examples = [
            example for example, fold in zip(examples, folds) if fold != row.fold
        ]
        expected = reference_url_features(row.url, out_of_fold_examples, 0.3)
        assert {name: row[name] for name in FEATURES} == pytest.approx(expected)
    for row in classify_urls(
        create_df(spark, list(enumerate(urls))[70:], PAGES_SCHEMA), [], model
    ).collect():
        features = reference_url_features(
            urls[row.page_id], examples, model.blocked_share
        )
        score = reference_score(model.intercept, model.leaves, features)
        assert row.block_score == pytest.approx(score)
        assert (row.verdict == "block") == (row.block_score > 0.5)
