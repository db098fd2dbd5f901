import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.helpers import create_df, collect_rows
from tests.llm.corpus import EDGE_CASE_DOCS, documents, with_conflicting_columns
from vectorload.llm.language_id import (
    fit_language_profiles,
    identify_languages,
    compute_text_profiles,
    trigram_vectors,
)

LABELLED_SCHEMA = "text string, lang string"

# Synthetic test data.
SENTENCES = [
    (
        "The weather is fine and the children are playing in the garden with their friends",
        "en",
    ),
    ("Das Wetter ist schön und die Kinder spielen mit ihren Freunden im Garten", "de"),
    ("Погода хорошая, и дети играют в саду со своими друзьями", "ru"),
    ("12345", "digits"),
    ("unlabelled words", None),
    (None, "en"),
]


def vector(trigram):
    packed = sum(ord(char) << 21 * i for i, char in enumerate(trigram))
    return trigram_vectors(np.array([packed], np.uint64), 2048)[0]


def test_profile_is_weighted_sum_of_trigram_vectors():
    texts = ["Abba, abba ABBA 12 é!", "", "?", "漢", "İx"]
    profiles = compute_text_profiles(
        pa.array(texts), np.arange(len(texts)), len(texts), 2048
    )
    for content, profile in zip(texts, profiles):
        normalized = re.sub(r"[\W\d_]+", " ", f" {content.lower()} ")
        counts = Counter(normalized[i : i + 3] for i in range(len(normalized) - 2))
        expected = sum(
            vector(trigram) * count.bit_length() for trigram, count in counts.items()
        )
        assert (profile == expected).all()


def test_trigram_binding_is_order_sensitive():
    assert set(vector("abc")) == {-1, 1}
    assert all(
        abs(vector("abc") @ vector(other)) < 200 for other in ("cba", "abd", "bca")
    )


def test_classifies_unseen_sentences_and_edge_cases(spark):
    profiles = fit_language_profiles(create_df(spark, SENTENCES, LABELLED_SCHEMA))
    assert profiles.languages == ("de", "en", "ru")
    rows = [
        (1, "their garden is there"),
        (2, "die Freunde spielen"),
        (3, "дети"),
        (4, "4 + 4 …"),
    ]
    docs = with_conflicting_columns(documents(spark, rows + EDGE_CASE_DOCS))
    result = collect_rows(identify_languages(docs, profiles))
    predicted = {doc_id: lang for doc_id, lang, _ in result}
    assert [predicted[n] for n in (1, 2, 3)] == ["en", "de", "ru"]
    assert {predicted[n] for n in (4, 9001, 9002, 9003)} == {"und"}
    assert len(result) == len(rows + EDGE_CASE_DOCS) and predicted[9007] != "und"
    assert all(
        0 <= score <= 1 and (lang != "und" or score == 0) for _, lang, score in result
    )


def test_breaks_ties_alphabetically_and_enforces_max_languages(spark):
    tied_df = create_df(
        spark, [("same words", "b"), ("same words", "a")], LABELLED_SCHEMA
    ).repartition(2)
    result = identify_languages(
        documents(spark, [(1, "words")]), fit_language_profiles(tied_df)
    )
    assert collect_rows(result, "lang_pred") == [("a",)]
    with pytest.raises(Exception, match="more than 1 languages"):
        fit_language_profiles(tied_df, max_languages=1)


def test_prototypes_and_predictions_match_cosine_similarity_reference(spark):
    def build_profile(content):
        normalized = re.sub(r"[\W\d_]+", " ", f" {content.lower()} ")
        counts = Counter(normalized[i : i + 3] for i in range(len(normalized) - 2))
        return sum(
            n.bit_length() * vector(trigram).astype(float)
            for trigram, n in counts.items()
        )

    labelled = [*SENTENCES[:3], ("and then the rain", "en")]
    prototypes = {
        lang: sum(
            build_profile(content) for content, label in labelled if label == lang
        )
        for lang in ("de", "en", "ru")
    }
    profiles = fit_language_profiles(create_df(spark, labelled, LABELLED_SCHEMA))
    assert profiles.prototypes.tolist() == [
        prototype.tolist() for prototype in prototypes.values()
    ]

    texts = ["die Kinder and the garden", "дети", "Regen, Regen, Regen", "xq"]
    docs = documents(spark, list(enumerate(texts))).selectExpr("text", "'old' AS score")
    for row in identify_languages(docs, profiles, keep=["text", "score"]).collect():
        unit = build_profile(row.text) / np.linalg.norm(build_profile(row.text))
        cosine, lang = max(
            (unit @ p / np.linalg.norm(p), lang) for lang, p in prototypes.items()
        )
        assert (row.lang_pred, row.score) == (lang, pytest.approx(max(cosine, 0)))
