from tests.llm.corpus import documents, generate_words, text
from vectorload.llm.substring_dedup import find_repeated_passages


def test_passage_with_adjacent_edits_is_compared_as_single_span(spark):
    # Word counts: (on each side of the edit, deleted, inserted, expected to be removed).
    cases = [
        (44, 2, 2, 90),
        (44, 0, 3, 91),
        (44, 3, 0, 88),
        (49, 0, 14, 112),
        (30, 4, 4, 0),
    ]
    rows, expected = [], {}
    for case_id, (n_context, n_deleted, n_inserted, n_removed) in enumerate(cases, 1):
        source = generate_words(case_id, 2 * n_context + n_deleted)
        edited = (
            source[:n_context]
            + generate_words(10 + case_id, n_inserted)
            + source[-n_context:]
        )
        rows.append((case_id, text(generate_words(20 + case_id, 230), source, ["end"])))
        rows.append(
            (100 + case_id, text(generate_words(30 + case_id, 40), edited, ["fin"]))
        )
        expected |= {case_id: 0, 100 + case_id: n_removed}
    result = find_repeated_passages(documents(spark, rows)).collect()
    assert {row.doc_id: row.n_removed_words for row in result} == expected
