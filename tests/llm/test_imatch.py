import itertools
import math
from collections import Counter, defaultdict

import pytest
import regex
from pyspark.sql import functions as F

from tests.helpers import collect_plan_metrics, create_df, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    documents,
    generate_words,
    text,
    with_conflicting_columns,
)
from vectorload.llm.imatch import (
    SubsetConfig,
    fingerprint_texts,
    fit_lexicon,
    fingerprint_similarity,
)

CORPUS = [
    (n, text(["The", "of"], generate_words(n, 60, 3000), [f"typo{n}"]))
    for n in range(300)
]
IDF_RANGE = (math.log(10), math.log(200))


def extract_terms(content):
    return set(regex.findall(r"[\p{L}\p{M}\p{N}]+", (content or "").lower()))


def create_lexicon_df(spark, terms):
    return create_df(spark, [(term,) for term in terms], "term string")


def compute_similarities(spark, fingerprints, pairs):
    pairs_df = create_df(
        spark,
        [(fingerprints[a], fingerprints[b]) for a, b in pairs],
        "one string, other string",
    )
    return [
        row[0]
        for row in pairs_df.select(
            fingerprint_similarity(F.col("one"), F.col("other"))
        ).collect()
    ]


def test_lexicon_matches_reference_idf_over_all_rows(spark):
    rows = CORPUS + EDGE_CASE_DOCS
    doc_freqs = Counter(term for _, content in rows for term in extract_terms(content))
    idfs = {term: math.log(len(rows) / count) for term, count in doc_freqs.items()}
    actual = dict(
        collect_rows(
            fit_lexicon(with_conflicting_columns(documents(spark, rows)), *IDF_RANGE)
        )
    )
    assert actual == pytest.approx(
        {t: idf for t, idf in idfs.items() if IDF_RANGE[0] <= idf <= IDF_RANGE[1]}
    )
    assert len(actual) > 2000 and not {"the", "typo7"} & set(actual)


@pytest.mark.parametrize("broadcast_terms", [0, 1000])
def test_fingerprint_similarity_matches_term_set_comparison(spark, broadcast_terms):
    # The fingerprint of a single-term document identifies that term's subset.
    terms = [f"w{n}" for n in range(300)]
    texts = [
        text(generate_words(0, 8 * n, 400), generate_words(n, n % 7 + 2, 300))
        for n in range(25)
    ] + terms
    docs = documents(spark, list(enumerate(texts)))
    subset_config = SubsetConfig(20, 4, seed=5)
    result = fingerprint_texts(
        docs,
        create_lexicon_df(spark, terms),
        subset_config,
        broadcast_terms=broadcast_terms,
    )
    fingerprints = dict(collect_rows(result, "doc_id", "fingerprint"))
    subset_by_term = {
        term: fingerprints[25 + n].split("-")[1][:2] for n, term in enumerate(terms)
    }
    subset_sizes = Counter(subset_by_term.values())
    assert len(subset_sizes) > 15 and subset_sizes["01"] > 2 * subset_sizes["09"]

    def group_terms_by_subset(content):
        terms_by_subset = defaultdict(set)
        for term in extract_terms(content) & set(terms):
            terms_by_subset[subset_by_term[term]].add(term)
            terms_by_subset["all"].add(term)
        return terms_by_subset

    pairs = list(itertools.combinations(range(25), 2))
    expected = []
    for left, right in (
        [group_terms_by_subset(texts[n]) for n in pair] for pair in pairs
    ):
        all_keys = left.keys() | right.keys()
        expected.append(
            sum(left.get(key) == right.get(key) for key in all_keys) / len(all_keys)
        )
    assert compute_similarities(spark, fingerprints, pairs) == pytest.approx(expected)


def test_fingerprint_ignores_order_case_duplicates_and_terms_outside_idf_range(spark):
    words = generate_words(3, 60, 3000)
    variants = [
        text(words),
        text(words[::-1], words).upper(),
        ", the ".join(words) + " typo9!",
    ]
    lexicon = fit_lexicon(documents(spark, CORPUS), *IDF_RANGE)
    docs = documents(spark, list(enumerate([*variants, text(words[10:])])))
    fingerprints = collect_rows(fingerprint_texts(docs, lexicon))
    assert fingerprints[0][1:] == fingerprints[1][1:] == fingerprints[2][1:]
    assert fingerprints[3][2] != fingerprints[0][2]


def test_edited_text_is_more_similar_than_unrelated_text_across_lengths(spark):
    lengths, texts = [20, 200, 2000, 40_000], []
    for length in lengths:
        original = generate_words(length, length, 200_000)
        unrelated = generate_words(-length - 1, length, 200_000)
        texts += [
            text(original),
            text(original[: length * 3 // 4], unrelated[: length // 4]),
            text(unrelated),
        ]
    lexicon = spark.range(200_000).selectExpr("concat('w', id) AS term")
    result = fingerprint_texts(documents(spark, list(enumerate(texts))), lexicon)
    fingerprints = dict(collect_rows(result, "doc_id", "fingerprint"))
    original_ids = range(0, len(texts), 3)
    edited_scores = compute_similarities(
        spark, fingerprints, [(n, n + 1) for n in original_ids]
    )
    assert (
        min(edited_scores)
        > 0.02
        > max(
            compute_similarities(
                spark, fingerprints, [(n, n + 2) for n in original_ids]
            )
        )
    )


def test_fingerprints_edge_case_rows_without_python_udfs(spark):
    docs = with_conflicting_columns(documents(spark, EDGE_CASE_DOCS)).selectExpr(
        "*", "1 AS signature"
    )
    keep_columns = ["doc_id", "text", "kept", "signature"]
    result = fingerprint_texts(
        docs, create_lexicon_df(spark, ["one", "çödé"]), keep=keep_columns
    )
    assert result.columns == [
        "doc_id",
        "text",
        "kept",
        "n_terms",
        "signature",
        "fingerprint",
    ]
    assert not regex.search(
        "Python|Arrow|Pandas", result._jdf.queryExecution().toString()
    )
    rows = result.collect()
    assert Counter((row.doc_id, row.text) for row in rows) == Counter(
        set(EDGE_CASE_DOCS)
    )
    fingerprints = {row.text: row.fingerprint for row in rows}
    assert (
        fingerprints[None] == fingerprints[""]
        and fingerprints["one"] == fingerprints[dict(EDGE_CASE_DOCS)[9010]]
    )
    assert len(set(fingerprints.values())) == len(fingerprints) - 2
    assert sorted(row.doc_id for row in rows if row.n_terms) == [9004, 9005, 9010]


@pytest.mark.parametrize("broadcast_terms", [0, 1000])
def test_join_key_preserves_results_and_avoids_shuffling_fingerprints(
    spark, broadcast_terms
):
    docs = documents(spark, EDGE_CASE_DOCS * 2).withColumn("row", F.md5("text"))
    lexicon = create_lexicon_df(spark, ["one", "çödé"])
    join_key = ["doc_id", "row"]
    options = {"keep": ["text", *join_key], "broadcast_terms": broadcast_terms}
    keyed_df = fingerprint_texts(docs, lexicon, key=join_key, **options)
    assert collect_rows(keyed_df) == collect_rows(
        fingerprint_texts(docs, lexicon, **options)
    )
    plan_nodes = collect_plan_metrics(
        docs.select(*join_key).join(keyed_df.hint("merge"), join_key)
    )
    shuffled_columns = [
        columns for name, columns, _ in plan_nodes if name == "Exchange"
    ]
    assert shuffled_columns and not [
        columns for columns in shuffled_columns if "fingerprint" in columns
    ]


def test_empty_input_produces_empty_lexicon_and_fingerprints(spark):
    docs = documents(spark, [])
    lexicon = fit_lexicon(docs)
    assert lexicon.collect() == fingerprint_texts(docs, lexicon).collect() == []
