"""Tests for the jobs and pipeline on sample tables with edge-case rows, and on empty tables."""

import zlib
from collections import Counter

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.comparing import assert_same_rows, run_sql
from tests.helpers import sort_rows, collect_rows
from tests.llm.corpus import EDGE_CASE_DOCS, split_words
from vectorload.jobs import read_expected_sql
from vectorload.llm import jobs
from vectorload.llm.tasks import get_tokenizer_path

EXTRA_ROWS = {
    "documents": [
        {"doc_id": doc_id, "text": content} for doc_id, content in EDGE_CASE_DOCS
    ],
    "labels": [{"doc_id": None, "quality": 1}, {"doc_id": 9001, "quality": None}],
    "benchmark": [{"item_id": None, "text": None}],
    "pages": [{"page_id": None, "url": None}, {"page_id": 1, "url": "HTTP://X.NET"}],
}


@pytest.fixture(scope="module")
def tables(data_root, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("corpus")
    for name, rows in EXTRA_ROWS.items():
        sample = pq.read_table(data_root / "sf0.01" / f"{name}.parquet")
        table = pa.concat_tables([sample, pa.Table.from_pylist(rows, sample.schema)])
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def read(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def is_held_out(doc_id, n_folds):
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % n_folds == 2


def test_quality_verdicts_match_reference_sql(spark, tables):
    result = jobs.quality_verdicts(spark, tables).toArrow()
    expected = run_sql(read_expected_sql(jobs.quality_verdicts), tables)
    assert_same_rows(result.select(expected.column_names), expected)
    outcomes = Counter(
        zip(result["base_failed"].to_pylist(), result["kept"].to_pylist())
    )
    assert (
        outcomes[True, True] == 0 and outcomes[False, True] > 5 * outcomes[False, False]
    )


def test_jaccard_components_match_reference_sql(spark, tables):
    expected = run_sql(read_expected_sql(jobs.jaccard_components), tables)
    assert_same_rows(jobs.jaccard_components(spark, tables).toArrow(), expected)


def test_url_verdicts_match_reference_sql_when_rule_applies(spark, tables):
    result = jobs.url_verdicts(spark, tables)
    assert set(collect_rows(result, "verdict")) == {("allow",), ("block",)}
    masked_df = result.selectExpr(
        *result.columns[:4], "nvl2(rule, verdict, null) AS verdict"
    )
    assert_same_rows(
        masked_df.toArrow(), run_sql(read_expected_sql(jobs.url_verdicts), tables)
    )


def test_likelihood_scores_baseline_matches_reference_sql(spark, tables):
    with duckdb.connect() as connection:
        connection.create_function(
            "crc32", lambda s: zlib.crc32(s.encode()), ["VARCHAR"], "BIGINT"
        )
        connection.register("documents", pq.read_table(f"{tables}/documents.parquet"))
        expected = sort_rows(
            connection.sql(read_expected_sql(jobs.likelihood_scores)).fetchall()
        )
    result = collect_rows(jobs.likelihood_scores(spark, tables))
    assert [row[:5] for row in result] == [row[:5] for row in expected]
    assert [row[5] for row in result] == pytest.approx([row[5] for row in expected])
    assert all(-np.inf < row[6] < 0 for row in result)


def test_quality_scores_are_accurate_on_held_out_labels(spark, tables):
    labels = {row["doc_id"]: row["quality"] for row in read(tables, "labels")}
    scored = jobs.quality_scores(spark, tables).collect()
    assert all(row.held_out == is_held_out(row.doc_id, 4) for row in scored)
    holdout = [
        row for row in scored if row.held_out and labels.get(row.doc_id) is not None
    ]
    assert np.mean([row.predicted == labels[row.doc_id] for row in holdout]) > 0.95


def test_language_predictions_are_accurate_on_held_out_texts(spark, tables):
    languages = {row["doc_id"]: row["lang"] for row in read(tables, "documents")}
    holdout = (
        jobs.language_predictions(spark, tables)
        .filter("held_out AND doc_id < 9000")
        .collect()
    )
    assert np.mean([row.lang_pred == languages[row.doc_id] for row in holdout]) > 0.98


def test_token_counts_match_reference_tokenizer(spark, tables):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(jobs.COUNTING_TOKENIZER))
    expected = []
    for row in read(tables, "documents"):
        count = len(tokenizer.encode(row["text"] or "", add_special_tokens=False))
        expected.append(
            (row["doc_id"], len((row["text"] or "").encode()), count, count > 512)
        )
    assert collect_rows(jobs.token_counts(spark, tables)) == sort_rows(expected)


def test_packed_piece_checksums_match_reference_token_ids(spark, tables):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(jobs.PACKING_TOKENIZER))
    docs = read(tables, "documents")
    encoded = tokenizer.encode_batch(
        [row["text"] or "" for row in docs], add_special_tokens=False
    )
    ids_by_doc = {
        row["doc_id"]: [*encoding.ids, 2] for row, encoding in zip(docs, encoded)
    }
    for piece in jobs.packed_pieces(spark, tables).filter("doc_id < 9013").collect():
        ids = ids_by_doc[piece.doc_id]
        piece_ids = np.array(ids[piece.start : piece.start + piece.length], "<u4")
        assert (piece.ids_crc32, piece.doc_tokens) == (
            zlib.crc32(piece_ids.tobytes()),
            len(ids),
        )
        assert piece.offset + piece.length <= 4096


def test_benchmark_leaks_flags_documents_containing_benchmark_items(spark, tables):
    items = [row["text"] for row in read(tables, "benchmark") if row["text"]]
    docs = read(tables, "documents")
    expected = {
        row["doc_id"]
        for row in docs
        if any(item in (row["text"] or "") for item in items)
    }
    leaks = jobs.benchmark_leaks(spark, tables).filter("contaminated")
    assert expected and {row.doc_id for row in leaks.collect()} == expected


def test_every_pipeline_stage_takes_effect(spark, tables, monkeypatch):
    inputs = {}

    def spy_on(name, stage):
        def wrapper(session, docs, data_dir):
            inputs[name] = docs.toArrow()
            return stage(session, docs, data_dir)

        return name, wrapper

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [spy_on(*s) for s in corpus_pipeline.STAGES]
    )
    sequences = corpus_pipeline.run(spark, tables).toArrow()

    assert {tuple(table.column_names) for table in inputs.values()} == {
        ("doc_id", "text", "lang", "source", "n_chars")
    }
    sizes = [
        sum(len(t or "") for t in table["text"].to_pylist())
        for table in inputs.values()
    ]
    assert sizes == sorted(set(sizes), reverse=True) and sizes[-1] > 0.6 * sizes[0]
    final_docs = inputs["packing"].to_pylist()
    assert all(row["n_chars"] == len(row["text"]) for row in final_docs)
    passage_counts = Counter()
    for row in final_docs:
        words = split_words(row["text"], lower=True)
        passage_counts.update(
            {hash(tuple(words[i : i + 50])) for i in range(len(words) - 49)}
        )
    assert max(passage_counts.values()) == 1
    packed_ids = {
        doc_id for doc_ids in sequences["doc_ids"].to_pylist() for doc_id in doc_ids
    }
    assert packed_ids == {row["doc_id"] for row in final_docs}


@pytest.mark.parametrize(
    "job",
    [
        jobs.quality_verdicts,
        jobs.packed_pieces,
        jobs.quality_scores,
        jobs.jaccard_components,
        jobs.benchmark_leaks,
        jobs.deduplicated_passages,
        jobs.token_counts,
        jobs.url_verdicts,
        jobs.language_predictions,
        jobs.likelihood_scores,
        corpus_pipeline.run,
    ],
)
def test_empty_tables_produce_empty_results(spark, data_root, tmp_path, job):
    for name in EXTRA_ROWS:
        schema = pq.read_schema(data_root / "sf0.001" / f"{name}.parquet")
        pq.write_table(schema.empty_table(), tmp_path / f"{name}.parquet")
    assert job(spark, str(tmp_path)).collect() == []
