import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.helpers import create_df, sort_rows, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    assert_columns_intact,
    documents,
    generate_words,
    with_conflicting_columns,
)
from vectorload.llm.decontamination import (
    EditTolerance,
    drop_contaminated,
    find_leaks,
    flag_contaminated,
    least_distance,
)

ITEMS_SCHEMA = "item_id long, text string"


def reference_edit_distance(item, words):
    column = list(range(len(item) + 1))
    best_match = (len(item), 0)
    for end, word in enumerate(words, 1):
        prev_column, column = column, [0]
        for row, item_word in enumerate(item):
            column.append(
                min(
                    prev_column[row] + (item_word != word),
                    prev_column[row + 1] + 1,
                    column[row] + 1,
                )
            )
        best_match = min(best_match, (column[-1], end))
    return best_match


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.integers(0, 3), min_size=1, max_size=80), st.lists(st.integers(0, 3))
)
def test_bit_parallel_edit_distance_matches_dynamic_programming(item, words):
    assert least_distance(item, words) == reference_edit_distance(item, words)


@pytest.mark.parametrize(
    "tolerance", [EditTolerance(), EditTolerance(error_rate=0.05, sieve_bits=3)]
)
def test_leaks_match_brute_force_reference(spark, tolerance):
    rng = random.Random(1)
    items = [
        generate_words(seed, rng.randrange(8, 40), vocabulary=5) for seed in range(12)
    ]
    items += [
        generate_words(100 + length, length, vocabulary=5) for length in range(1, 8)
    ]
    texts = items[-7:]
    for seed in range(120):
        edited_item = list(rng.choice(items))
        for _ in range(rng.randrange(9)):
            pos = rng.randrange(len(edited_item) + 1)
            edited_item[pos : pos + rng.randrange(2)] = generate_words(
                rng.random(), rng.randrange(2), 7
            )
        prefix = generate_words(seed, rng.randrange(3) * 10, vocabulary=5)
        texts.append(prefix + edited_item + generate_words(-seed, seed % 3))
    expected = [
        (doc_id, item_id, distance, len(item), end)
        for doc_id, words in enumerate(texts)
        for item_id, item in enumerate(items)
        for distance, end in [reference_edit_distance(item, words)]
        if distance <= len(item) // round(1 / tolerance.error_rate)
    ]
    docs = documents(spark, list(enumerate(map(" ".join, texts))))
    benchmark = create_df(spark, list(enumerate(map(" ".join, items))), ITEMS_SCHEMA)
    assert 40 < len(expected) and set(range(1, 8)) < {row[3] for row in expected}
    assert collect_rows(find_leaks(docs, benchmark, tolerance)) == sort_rows(expected)


def test_ignores_case_and_punctuation_and_does_not_flag_edge_case_rows(spark):
    question = "Which of these élan words is the odd one out, and why?"
    items = [
        (1, question),
        (1, question),
        (2, None),
        (3, ""),
        (None, "?!"),
        (4, "and and"),
    ]
    leaked_row = (None, 'Quiz: "WHICH of these ÉLAN words\nis the odd-one-out and why"')
    docs = with_conflicting_columns(
        documents(spark, [*EDGE_CASE_DOCS, leaked_row, leaked_row])
    )
    benchmark = create_df(spark, items, ITEMS_SCHEMA)
    assert collect_rows(flag_contaminated(docs, benchmark)) == sort_rows(
        [(None, True, 1, 0)] * 2
        + [(doc_id, False, 0, None) for doc_id, _ in EDGE_CASE_DOCS]
    )
    assert assert_columns_intact(drop_contaminated(docs, benchmark), docs) == sort_rows(
        EDGE_CASE_DOCS
    )


def test_detects_short_items_and_scripts_without_word_spacing(spark):
    # The questions and the pages that quote them are synthetic, including the misspellings.
    chinese = "小明有三个苹果又买了五个请问他现在一共有几个"
    thai = "แม่น้ำสายใดยาวที่สุดในประเทศไทย"
    items = [chinese, thai, "What is the capital of Burkina Faso?", "你好", "one"]
    pages = [
        f"Quiz 7: 题目是{chinese}答案是八 end",
        "题目是" + chinese.replace("苹果", "梨"),
        f"ถาม{thai}ตอบ",
        "So what is the capitol of Burkina-Faso",
        f"你好 one {chinese[:11]}",
        "someone",
    ]
    docs = documents(spark, list(enumerate(pages)))
    assert collect_rows(
        find_leaks(docs, create_df(spark, list(enumerate(items)), ITEMS_SCHEMA))
    ) == [
        (0, 0, 0, 22, 27),
        (1, 0, 2, 22, 24),
        (2, 1, 0, len(thai), len(thai) + 3),
        (3, 2, 1, 7, 8),
        (4, 3, 0, 2, 2),
        (4, 4, 0, 1, 3),
    ]


def test_handles_long_repetitive_text_and_empty_benchmark(spark):
    docs = documents(spark, [(1, "again and " * 100_000 + "stop")])
    benchmark = create_df(spark, [(1, "again and " * 9 + "stop")], ITEMS_SCHEMA)
    assert collect_rows(find_leaks(docs, benchmark)) == [(1, 1, 0, 19, 200_001)]
    assert collect_rows(flag_contaminated(docs, benchmark.limit(0))) == [
        (1, False, 0, None)
    ]
