"""Hand-written expected results for cases where a job and its reference SQL could share a bug."""

import pytest

from tests.helpers import (
    MESSAGES,
    write_stream_file,
    message,
    sort_rows,
    collect_rows,
    make_uuid,
)
from vectorload.jobs import discover_jobs
from vectorload.jobs.tables import SCHEMAS

JOBS = discover_jobs()

# All JSON in this file is synthetic test data.
FILES = [
    (
        1,
        "books",
        '[{"title":"old","title":"new","author":{"age":1,"age":2}},{"x":1,"x":2}]',
    ),
    (
        2,
        "authors",
        '{"genre":"a","authors":[{"age":7,"firstName":"A","firstName":"B"}],'
        '"genre":"b"}',
    ),
    (
        3,
        "books",
        '{"title":"t","title":"u","author":{"name":{"firstName":"","lastName":""},'
        '"age":1}}',
    ),
]
GEO_TEXTS = [
    '{"latitude":1,"longitude":2,"other":{"a":1,"a":2}}',
    '{"latitude":1,"longitude":2,"a":1,"a":2}',
    '{"latitude":"1","latitude":"2"}',
    '{"latitude":"1"}',
]


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("edge_cases")
    phones = ["{}", *['{"a":1,"a":2}'] * 3]
    places = [
        (n, "t", None, *json_values)
        for n, json_values in enumerate(zip(GEO_TEXTS, phones))
    ]
    tables = {"json_files": FILES, "places": places, "articles": [], "passages": []}
    for name, rows in tables.items():
        write_stream_file(data_dir / f"{name}.parquet", rows, SCHEMAS[name])
    return lambda job_name: JOBS[job_name](spark, str(data_dir))


def test_duplicate_json_keys_keep_last_value(run):
    assert collect_rows(run("load_books_json"), "title", "age") == [
        ("", None),
        ("new", 2),
        ("u", 1),
    ]
    assert collect_rows(run("load_authors_json"), "genre", "first_names", "ages") == [
        ("b", ["B"], [7])
    ]
    assert collect_rows(
        run("conform_by_name"), "file_id", "extra_columns", "is_accepted"
    ) == [
        (1, ["x"], False),
        (2, [], False),
        (3, [], True),
    ]


def test_rejects_geo_and_phone_json_with_duplicate_top_level_keys(run):
    malformed = [(n, "malformed", None, None) for n in (1, 2, 3)]
    assert collect_rows(run("encode_geo_json")) == [(0, "ok", 1.0, 2.0), *malformed]
    assert collect_rows(run("encode_phone")) == []
    assert collect_rows(
        run("validate_payloads"), "row_id", "column_name", "reason"
    ) == sort_rows(
        [(n, "phone_json", "bad_json") for n in (1, 2, 3)]
        + [(1, "geo_json", "bad_json"), (2, "geo_json", "bad_json")]
        + [(3, "geo_json", "bad_coordinate")]
    )


def test_topic_routing_counts_handle_stale_duplicate_and_invalid_messages(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("vectorload.jobs.tables.micro_batch_bytes", lambda _: 1)
    payload = {"id_column": make_uuid(1)}
    first_batch = [
        message(0, payload, topic=topic, minute=9)
        for topic in ("games", "people", "vectors")
    ]
    first_batch += [
        message(0, None, topic=topic)
        for topic in ("bulletins", "bulletins", "news", None)
    ]
    second_batch = [message(1, payload, topic="games")] * 2 + [
        message(1, b"", topic="people")
    ] * 2
    for batch in (first_batch, second_batch):
        write_stream_file(tmp_path / "topic_messages.parquet", batch, MESSAGES)
    assert collect_rows(JOBS["stream_route_topics"](spark, str(tmp_path))) == [
        ("bulletins", "Bulletin", 1, 0, 1),
        ("games", "Game", 3, 0, 1),
        ("news", None, 1, 1, 0),
        ("people", "Person", 3, 2, 1),
        ("vectors", "OwnVector", 1, 1, 0),
        (None, None, 1, 1, 0),
    ]
