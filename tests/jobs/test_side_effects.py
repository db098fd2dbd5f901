"""Tests for job side effects, such as the outputs written to each job's work directory."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.helpers import (
    RecordingClient,
    collect_properties,
    read_recorded_requests,
    collect_rows,
)
from vectorload import ObjectTable, OptionError, read_quarantine
from vectorload.__main__ import main
from vectorload.jobs import discover_jobs
from vectorload.jobs.classes import ARTICLE
from vectorload.jobs.tables import read_export, read_table

JOBS = discover_jobs()


@pytest.fixture
def done(spark, runs):
    def get_job_outputs(name):
        result, work_dir = runs(JOBS[name])
        return result, ObjectTable(spark, str(work_dir / "target")), work_dir

    return get_job_outputs


def test_loaded_and_rejected_counts_sum_to_input_count(spark, tables, done):
    result, _, work_dir = done("load_articles")
    rejected_df = read_quarantine(spark, str(work_dir / "quarantine"))
    assert (
        result.count() + rejected_df.count()
        == read_table(spark, tables, "articles").count()
    )
    assert collect_rows(rejected_df.select(F.inline("faults")).distinct()) == [
        ("word_count", "out_of_range")
    ]


def test_strict_load_writes_nothing_on_failure_and_reports_no_errors_on_success(
    spark, tables, tmp_path, done
):
    assert done("load_fails_on_invalid_ids")[1].read("Headline").count() == 0
    valid_df = spark.read.parquet(str(done("validate_ids")[2] / "accepted"))
    valid_df.write.parquet(str(tmp_path / "articles.parquet"))
    report_df = JOBS["load_fails_on_invalid_ids"](
        spark, str(tmp_path), str(tmp_path / "work")
    )
    loaded_df = ObjectTable(spark, str(tmp_path / "work" / "target")).read("Headline")
    assert (report_df.count(), loaded_df.count()) == (
        0,
        valid_df.select("id_col").distinct().count(),
    )


@pytest.mark.parametrize(
    ("name", "merged"),
    [
        ("upsert_stored_articles", "class_name = 'Article'"),
        ("stream_merge_into_stored", "class_name = 'Game' AND tenant_name IS NULL"),
    ],
)
def test_merge_preserves_other_classes_and_tenants(spark, tables, done, name, merged):
    expected_df = read_export(spark, tables).filter(f"NOT ({merged})")
    actual_df = spark.read.parquet(done(name)[1].path).filter(f"NOT ({merged})")
    columns = ["class_name", "tenant_name", "object_id", "properties_json", "stored_at"]
    assert collect_rows(actual_df, *columns) == collect_rows(expected_df, *columns)


def test_sync_writes_only_new_or_changed_rows(spark, tables, done):
    result, target, _ = done("sync_changed_articles")
    n_changes = result.filter("sync_state IN ('new', 'changed')").count()
    assert (
        target.read("Article").count()
        == read_export(spark, tables, "Article").count() + n_changes
    )


def test_only_repaired_rows_are_reloaded_and_unresolved_rows_stay_quarantined(
    spark, done
):
    result, target, work_dir = done("repair_and_reload_rejects")
    reloaded_df = result.filter("repair_state = 'reloaded'")
    assert collect_rows(target.read("Headline"), "object_id") == collect_rows(
        reloaded_df, "repaired_id"
    )
    unresolved_df = result.filter("repair_state IN ('taken', 'unrepairable')")
    assert collect_rows(
        spark.read.parquet(str(work_dir / "quarantine")), "row_id"
    ) == collect_rows(unresolved_df, "row_id")


def test_documents_from_rejected_files_are_not_loaded(spark, done):
    _, target, work_dir = done("conform_by_name")
    accepted_df = spark.read.parquet(str(work_dir / "checked_files")).filter(
        "is_accepted"
    )
    n_loaded = target.read("Book").count() + target.read("AuthorList").count()
    assert collect_rows(accepted_df.agg(F.sum(F.size("documents")))) == [(n_loaded,)]


def test_nested_nulls_are_omitted_and_geo_is_serialized_as_object(done):
    people = collect_properties(done("stream_people")[1].current("Person")).values()
    assert not any(None in person.get("address", {}).values() for person in people)
    assert not any("id_column" in person for person in people)
    places = collect_properties(done("load_places_geo")[1].read("Place")).values()
    assert {type(place.get("geo")) for place in places} == {dict, type(None)}


def test_backlog_is_processed_in_multiple_micro_batches(done):
    commits_dir = done("stream_game_events")[2] / "checkpoint" / "commits"
    assert len(list(commits_dir.glob("[0-9]*"))) == 2


def test_replay_writes_every_object_twice(done):
    result, target, _ = done("stream_replay_with_stable_ids")
    assert target.read("Headline").count() == 2 * result.count()


@pytest.mark.parametrize(
    "name", ["deliver_to_remote_cluster", "load_with_target_vectorizer"]
)
def test_remote_loads_pass_their_settings_to_every_request(
    spark, tables, tmp_path, name
):
    class ArticleRecordingClient(RecordingClient):
        def get_class(self, name):
            return ARTICLE.to_dict()

    # The keys are dummy credentials for this test.
    connection = {
        "client": ArticleRecordingClient,
        "host": str(tmp_path),
        "apiKey": "k",
        "header:X-Key": "m",
    }
    result = JOBS[name](spark, tables, connection=connection)
    requests = read_recorded_requests(tmp_path)
    is_remote = name == "deliver_to_remote_cluster"
    for request in requests:
        assert (request["secrets"], request["headers"]) == (
            {"apiKey": "k"},
            {"x-key": "m"},
        )
        assert request["consistency_level"] == ("QUORUM" if is_remote else None)
        assert all(("vector" in obj) == is_remote for obj in request["objects"])
    assert 0 < result.count() == sum(len(request["objects"]) for request in requests)
    with pytest.raises(OptionError, match="connection"):
        JOBS[name](spark, tables)


def test_cli_runs_job(spark, tables, tmp_path):
    main(
        [
            "failure_summary",
            tables,
            "--work-dir",
            str(tmp_path / "w"),
            "--output",
            str(tmp_path / "o"),
        ]
    )
    assert (
        pq.read_table(tmp_path / "o").num_rows > 0
        and (tmp_path / "w" / "failed_ids").exists()
    )
    with pytest.raises(SystemExit):
        main(["pending_objects", tables, "--work-dir", str(tmp_path)])
