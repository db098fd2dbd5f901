import itertools
import random
from fractions import Fraction

import numpy as np
import pytest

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
from vectorload.llm import jaccard_join
from vectorload.llm.components import find_component_roots
from vectorload.llm.jaccard_join import (
    SimilarityConfig,
    choose_matches,
    drop_near_duplicates,
    find_near_duplicate_groups,
    similar_pairs,
)
from vectorload.storage import Scratch


def shingles(content, size):
    words = split_words(content, lower=True)
    return {
        tuple(words[i : i + size])
        for i in range(max(len(words) - size + 1, 1))
        if words
    }


def find_similar_pairs(rows, similarity):
    shingle_sets = [shingles(content, similarity.shingle_words) for _, content in rows]
    for (a, left), (b, right) in itertools.combinations(enumerate(shingle_sets), 2):
        if left and Fraction(len(left & right), len(left | right)) >= Fraction(
            *similarity.fraction
        ):
            yield a, b, len(left & right) / len(left | right)


def reference_groups(rows, similarity):
    groups = [{i} for i in range(len(rows))]
    for a, b, _ in find_similar_pairs(rows, similarity):
        merged = groups[a] | groups[b]
        for member in merged:
            groups[member] = merged
    for (doc_id, content), group in zip(rows, groups):
        ids = [rows[member][0] for member in group if rows[member][0] is not None]
        n_shingles = len(shingles(content, similarity.shingle_words))
        yield doc_id, n_shingles, min(ids, default=None), len(group)


def generate_edit_chains(seed):
    """Generate edit chains over a small vocabulary so that many pairs fall near any threshold."""
    rng, texts = random.Random(seed), []
    for chain_id in range(12):
        versions = [
            generate_words(seed + chain_id, rng.choice([3, 12, 40, 150]), vocabulary=25)
        ]
        for _ in range(20):
            words = list(rng.choice(versions))
            pos = rng.randrange(len(words))
            words[pos : pos + rng.randrange(2)] = generate_words(
                rng.random(), rng.randrange(3), 25
            )
            versions.append(words or ["w0"])
        texts += [
            text(words).upper() if rng.random() < 0.2 else text(words)
            for words in versions
        ]
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize(
    "similarity",
    [
        SimilarityConfig(4, 0.85, sketch_bits=12),
        SimilarityConfig(2, 0.6, 3, sketch_bits=8),
    ],
)
def test_groups_match_brute_force_reference(spark, similarity):
    rows = generate_edit_chains(1) + EDGE_CASE_DOCS
    groups = find_near_duplicate_groups(
        with_conflicting_columns(documents(spark, rows)), similarity
    )
    assert collect_rows(groups) == sort_rows(reference_groups(rows, similarity))


def test_finds_all_similar_pairs_of_distinct_shingle_sets(spark):
    rows = generate_edit_chains(2)
    similarity = SimilarityConfig(3, 0.75, sketch_bits=12)
    edges = list(find_similar_pairs(rows, similarity))
    canonical_ids = {doc_id: doc_id for doc_id, _ in rows}
    for a, b, jaccard in edges:
        canonical_ids[b] = (
            min(canonical_ids[b], a) if jaccard == 1 else canonical_ids[b]
        )
    pairs, members = similar_pairs(documents(spark, rows), similarity)
    assert collect_rows(members) == sort_rows(canonical_ids.items())
    assert collect_rows(pairs) == sort_rows(
        edge
        for edge in edges
        if (canonical_ids[edge[0]], canonical_ids[edge[1]]) == edge[:2]
    )


def test_verification_count_is_linear_for_large_near_duplicate_group(
    spark, monkeypatch
):
    candidate_counts = []
    original_verify = jaccard_join._PrefixJoin.verify

    def verify_spy(join, candidates):
        candidate_counts.append(candidates.count())
        return original_verify(join, candidates)

    monkeypatch.setattr(jaccard_join._PrefixJoin, "verify", verify_spy)
    base = generate_words(1, 200)
    rows = [
        (n, text(base[: n % 200], [f"own{n}"], base[n % 200 :])) for n in range(600)
    ]
    groups = find_near_duplicate_groups(
        documents(spark, rows), SimilarityConfig(sketch_bits=16)
    )
    assert set(collect_rows(groups, "component_id", "component_size")) == {(0, 600)}
    assert sum(candidate_counts) < 5 * len(rows)


def generate_templated_docs(n_docs, lengths):
    """Generate documents by inserting unique words into the middle of a shared template."""
    template = generate_words(1, 200)
    insertions = (
        [f"own{n}x{i}" for i in range(lengths[n % len(lengths)])] for n in range(n_docs)
    )
    return [
        (n, text(template[:100], insertion, template[100:]))
        for n, insertion in enumerate(insertions)
    ]


# Two documents are near duplicates if their insertions total at most 40 words.
@pytest.mark.parametrize("lengths", [[21], [19, 20, 22, 23]])
def test_comparisons_scale_linearly_for_templated_docs_near_threshold(
    spark, monkeypatch, lengths
):
    comparison_counts = []
    original_matches = jaccard_join._PrefixJoin._matches

    def matches_spy(join, joined_df, match_filter):
        comparison_counts[-1] += joined_df.count()
        return original_matches(join, joined_df, match_filter)

    monkeypatch.setattr(jaccard_join._PrefixJoin, "_matches", matches_spy)
    similarity = SimilarityConfig(sketch_bits=16)
    for n_docs in (150, 600):
        comparison_counts.append(0)
        rows = generate_templated_docs(n_docs, lengths)
        groups = find_near_duplicate_groups(documents(spark, rows), similarity)
        assert collect_rows(groups) == sort_rows(reference_groups(rows, similarity))
    assert comparison_counts[1] < 4.5 * comparison_counts[0]


def test_deduplication_keeps_one_row_per_group(spark):
    base = generate_words(1, 100)
    duplicates = [
        (7, text(base)),
        (3, text(base, ["more"])),
        (None, text(base)),
        (3, text(base[1:])),
    ]
    docs = with_conflicting_columns(documents(spark, duplicates[:3] + EDGE_CASE_DOCS))
    deduplicated_rows = assert_columns_intact(
        drop_near_duplicates(docs, SimilarityConfig(sketch_bits=12)), docs
    )
    assert deduplicated_rows == sort_rows({duplicates[1], *EDGE_CASE_DOCS})


def test_prefix_is_extended_only_with_rare_shingles():
    rare_frequencies = np.ones(400, np.int64)
    assert choose_matches(rare_frequencies, 60, 8) == 8
    assert choose_matches(np.where(np.arange(400) < 62, 1, 5000), 60, 8) == 3
    assert choose_matches(rare_frequencies[:1], 1, 8) == 1


def test_finds_connected_components_of_chain_and_star_graphs(spark):
    chain = random.Random(1).sample(range(10, 50), 40)
    edges = [*zip(chain, chain[1:]), *((200, leaf) for leaf in range(100, 120)), (5, 5)]
    with Scratch(spark) as scratch:
        roots = dict(
            collect_rows(
                find_component_roots(create_df(spark, edges, "a long, b long"), scratch)
            )
        )
    assert roots == dict.fromkeys(range(11, 50), 10) | dict.fromkeys(
        [*range(101, 120), 200], 100
    )
