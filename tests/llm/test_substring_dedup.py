import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.helpers import sort_rows, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    assert_columns_intact,
    documents,
    generate_words,
    text,
    with_conflicting_columns,
    split_words,
)
from vectorload.llm.compact_windows import (
    compute_compact_windows,
    compute_signature_windows,
)
from vectorload.llm.substring_dedup import (
    PassageConfig,
    remove_repeated_passages,
    find_repeated_passages,
)
from vectorload.llm.words import mix_hash, lengths_to_offsets


@settings(deadline=None)
@given(
    st.lists(st.lists(st.integers(0, 12), max_size=40), min_size=1), st.integers(1, 8)
)
def test_windows_assign_min_hash_to_each_subsequence_once(texts, length):
    hashes = mix_hash(
        np.array([value for values in texts for value in values], np.uint64)
    )
    sizes = np.array([len(values) for values in texts])
    offsets = lengths_to_offsets(sizes)[:-1]
    actual = [
        (doc_idx, start, hashes[offsets[doc_idx] + min_pos])
        for doc_idx, min_pos, first, last in zip(
            *compute_compact_windows(hashes, offsets, sizes, length)
        )
        for start in range(first, last + 1)
    ]
    assert sorted(actual) == [
        (doc_idx, start, hashes[offset + start : offset + start + length].min())
        for doc_idx, (offset, size) in enumerate(zip(offsets, sizes))
        for start in range(size - length + 1)
    ]


@settings(deadline=None)
@given(st.lists(st.integers(0, 12), max_size=60), st.integers(1, 8), st.integers(1, 4))
def test_subsequences_share_signature_iff_all_min_hashes_match(
    values, length, n_hashes
):
    shingles = mix_hash(np.array(values, np.uint64))
    bounds = np.array([0]), np.array([len(values)])
    _, window_starts, signatures, _ = compute_signature_windows(
        shingles, *bounds, length, n_hashes
    )
    starts = range(len(values) - length + 1)
    actual = [
        signatures[np.searchsorted(window_starts, start, "right") - 1]
        for start in starts
    ]
    expected = [
        tuple(
            mix_hash(shingles[start : start + length], seed).min()
            for seed in range(n_hashes)
        )
        for start in starts
    ]
    assert len(set(actual)) == len(set(expected)) == len(set(zip(actual, expected)))


def reference_kept_words(rows, min_words):
    seen = set()
    for doc_id, content in sorted(rows):
        words = split_words(content)
        ngrams = [
            tuple(words[i : i + min_words]) for i in range(len(words) - min_words + 1)
        ]
        removed = {
            i + j
            for i, ngram in enumerate(ngrams)
            if ngram in seen
            for j in range(min_words)
        }
        seen.update(ngrams)
        yield doc_id, [word for i, word in enumerate(words) if i not in removed], len(
            removed
        )


def test_finds_all_exact_duplicates_despite_spurious_shingle_matches(spark):
    # With such a small vocabulary, the first window for a min-hash is almost always unrelated.
    rng, texts = random.Random(1), []
    for doc_id in range(150):
        words = generate_words(doc_id, rng.choice([10, 80, 700]), vocabulary=6)
        if texts and doc_id % 2:
            source = rng.choice(texts)
            start = rng.randrange(len(source))
            pos = rng.randrange(len(words))
            words[pos:pos] = source[start : start + rng.choice([19, 20, 21, 400])]
        texts.append(words)
    rows = [(doc_id, text(words)) for doc_id, words in enumerate(texts)]
    rows += [(200, "la di " * 300), (201, "start " + "di la " * 40)]
    config = PassageConfig(min_words=20, shingle_words=3, threshold=1.0)
    result = find_repeated_passages(documents(spark, rows), config).collect()
    assert sorted(
        (row.doc_id, split_words(row.text), row.n_removed_words) for row in result
    ) == list(reference_kept_words(rows, 20))


@pytest.fixture(scope="module")
def planted(spark):
    passage = generate_words(0, 120)
    rng = random.Random(2)
    rows = [(1, text(generate_words(1, 300), passage, generate_words(2, 30)))]
    rows.append((2, "Début:  " + text(passage).upper() + " \n fin"))
    rows.append((3, text(generate_words(3, 30), passage[:49], generate_words(4, 30))))
    rows.append((4, text(generate_words(5, 30), passage[:50])))
    rows.append((5, text(generate_words(6, 80), generate_words(6, 80))))
    for doc_id in range(100, 200):
        edited = list(passage)
        for pos in (rng.randrange(20, 35), rng.randrange(85, 100)):
            replacement = [[f"x{doc_id}"], [], [f"x{doc_id}", edited[pos]]][doc_id % 3]
            edited[pos : pos + 1] = replacement
        rows.append(
            (
                doc_id,
                text(
                    generate_words(doc_id, rng.randrange(400)), edited, [f"end{doc_id}"]
                ),
            )
        )
    result = find_repeated_passages(
        with_conflicting_columns(documents(spark, rows))
    ).collect()
    return dict(rows), {row.doc_id: row for row in result}


def test_keeps_passage_in_first_document_and_removes_later_duplicates(planted):
    texts, result = planted
    assert [result[n].text == texts[n] for n in (1, 3, 5)] == [True] * 3
    assert (result[2].text, result[2].n_removed_words) == ("Début:\nfin", 120)
    assert [tuple(span) for span in result[2].removed] == [(8, len(texts[2]) - 6, 1)]
    assert (result[4].text, result[1].removed) == (text(generate_words(5, 30)), [])


def test_detects_passages_with_substituted_inserted_or_deleted_words(planted):
    texts, result = planted
    removed_counts = [result[doc_id].n_removed_words for doc_id in range(100, 200)]
    assert (
        sum(count >= 118 for count in removed_counts) >= 90
        and max(removed_counts) <= 122
    )
    assert all(
        result[doc_id].text.endswith(f"end{doc_id}") for doc_id in range(100, 200)
    )


def test_high_frequency_passage_is_kept_only_in_first_document(spark):
    passages = [[], generate_words(0, 60), []]
    rows = [
        (n, text(generate_words(n, 20), passages[n % 3], [f"end{n}"]))
        for n in range(1, 300)
    ]
    rows += [rows[0]] * 3 + [rows[3]] * 30
    result = find_repeated_passages(documents(spark, rows)).select(
        "doc_id", "n_removed_words"
    )
    assert collect_rows(result) == sort_rows(
        [(n, 60 if n % 3 == 1 and n > 1 else 0) for n, _ in rows]
    )


def test_keeps_edge_case_rows_and_drops_fully_duplicated_rows(spark):
    duplicates = [
        (9500, text(generate_words(9012, 70))),
        (None, text(["own"], generate_words(9013, 70))),
    ]
    docs = with_conflicting_columns(documents(spark, EDGE_CASE_DOCS + duplicates))
    actual = assert_columns_intact(remove_repeated_passages(docs), docs)
    assert actual == sort_rows([*EDGE_CASE_DOCS, (None, "own")])


def reference_removed_words(words, source):
    """Return word indices of spans similar to the aligned ``source`` span, with matching ends."""
    matches = [
        i for i in range(len(words) - 4) if words[i : i + 5] == source[i : i + 5]
    ]
    return {
        word_idx
        for low, first in enumerate(matches)
        for high, last in enumerate(matches)
        for n_shingles, n_shared in [(last - first + 1, high - low + 1)]
        if n_shingles >= 46 and 5 * n_shared >= 4 * (2 * n_shingles - n_shared)
        for word_idx in range(first, last + 5)
    }


def test_near_duplicate_clusters_match_brute_force_comparison(spark):
    rng, rows, expected = random.Random(3), [], {}
    for cluster_id in range(20):
        # All clusters share a prefix that is too short to be removed as a duplicate.
        members = [generate_words(0, 24) + generate_words(cluster_id + 1, 31)]
        for member_idx in range(1, 8):
            edited = list(rng.choice(members[-2:]))
            pos = rng.randrange(24, 48)
            width = 2 if member_idx % 2 else 1
            edited[pos : pos + width] = [
                f"x{cluster_id}-{member_idx}-{i}" for i in range(width)
            ]
            members.append(edited)
        for member_idx, words in enumerate(members):
            doc_id = 100 * cluster_id + member_idx
            rows.append(
                (
                    doc_id,
                    text(generate_words(5000 + doc_id, 30), [f"start{doc_id}"], words),
                )
            )
            removed = [
                reference_removed_words(words, source)
                for source in members[:member_idx]
            ]
            expected[doc_id] = len(set().union(*removed))
    result = find_repeated_passages(documents(spark, rows)).collect()
    assert 60 <= sum(map(bool, expected.values())) < 140
    assert {row.doc_id: row.n_removed_words for row in result} == expected
