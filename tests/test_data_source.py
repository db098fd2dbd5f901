"""Tests for batch and streaming writes via the vectorload data source: casts, aborts and replays."""

import datetime
import json
import math
import time
import uuid
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import functions as F

import vectorload
from tests.helpers import (
    write_stream_file,
    create_df,
    read_recorded_requests,
    collect_rows,
)
from tests.test_streaming import delete_checkpoint_commit
from vectorload import define_class
from vectorload.sources.parquet import stream_parquet
from vectorload.streaming.queries import AVAILABLE_NOW_TRIGGER

NOTES_SCHEMA = "title string, stars long"
TIMES = [
    (2024, 1, 2, 4),
    (2025, 7, 1, 6, 30, 0, 120_000),
    (1969, 12, 31, 23),
    (2100, 7, 1, 7),
]
FLOAT_VALUES = [
    0.0,
    -0.0,
    3.0,
    -1.9,
    0.001,
    0.00012,
    9999999.0,
    1e7,
    1.5e-10,
    math.nan,
    -math.inf,
]
NUMERIC_VALUES = {
    "tinyint": [-128, 0],
    "bigint": [2**31 - 1, -(2**31), 2**31, 2**53 + 1],
    "float": [*FLOAT_VALUES, 0.1],
    "double": [
        *FLOAT_VALUES,
        2147483647.9,
        -2147483649.0,
        123456789.125,
        1.7976931348623157e308,
    ],
    "decimal(20,9)": [
        Decimal("0"),
        Decimal("-12.5"),
        Decimal("1e-9"),
        Decimal("2147483648"),
    ],
}
NON_NUMERIC_VALUES = {
    "string": ['é "q" \\ \n\t\x00\x1f\x7f 🙂', ""],
    "boolean": [True, False],
    "date": [datetime.date(1, 1, 1), datetime.date(9999, 12, 31)],
    "timestamp": [datetime.datetime(*fields) for fields in TIMES],
    "timestamp_ntz": [datetime.datetime(*fields) for fields in TIMES],
}
CASTS = [
    (source_type, target_type)
    for source_type in NUMERIC_VALUES
    for target_type in ("int", "number")
]
CASTS += [
    (source_type, "text") for source_type in NUMERIC_VALUES | NON_NUMERIC_VALUES
] + [("boolean", "boolean")]
CASTS += [
    (source_type, "date") for source_type in ("date", "timestamp", "timestamp_ntz")
]


@pytest.fixture(autouse=True)
def registered(spark):
    vectorload.register(spark)


def append(rows, **options):
    rows.write.format("vectorload").options(**options).mode("append").save()


def list_uncommitted_files(directory):
    files = (
        path.relative_to(directory)
        for path in Path(directory).rglob("*")
        if path.is_file()
    )
    return [
        path for path in files if "_staged" in str(path) or "_unfinished" in str(path)
    ]


def test_writer_json_matches_load_for_all_supported_casts(spark, tmp_path, target):
    values = [
        (dtype, value)
        for dtype, samples in (NUMERIC_VALUES | NON_NUMERIC_VALUES).items()
        for value in samples
    ]
    rows = [
        tuple(v if source_type == dtype else None for source_type, _ in CASTS)
        for dtype, v in values
    ]
    df = create_df(
        spark,
        rows,
        ", ".join(f"c{n} {source_type}" for n, (source_type, _) in enumerate(CASTS)),
    )
    scalar_types = {f"c{n}": target_type for n, (_, target_type) in enumerate(CASTS)}
    array_types = {
        f"{name}s": f"{target_type}[]" for name, target_type in scalar_types.items()
    }
    df = df.withColumn("nested", F.array(F.struct(*scalar_types), F.lit(None)))
    df = df.withColumns({f"{name}s": F.array(name) for name in scalar_types})
    results = []
    for name, write in {"Loaded": vectorload.load, "Written": append}.items():
        target.create_classes(
            define_class(name, **scalar_types, **array_types, nested=[scalar_types])
        )
        quarantine_uri = (tmp_path / name).as_uri()
        write(
            df.coalesce(1), className=name, path=target.path, quarantine=quarantine_uri
        )
        rejected_df = vectorload.read_quarantine(spark, quarantine_uri)
        json_strings = [
            text for (text,) in collect_rows(target.read(name), "properties_json")
        ]
        objects = [json.loads(text, parse_float=str) for text in json_strings]
        results.append((objects, collect_rows(rejected_df, "faults")))
    assert results[0] == results[1] and all(results[0])
    assert any("2024-01-01 20:00:00" in obj.values() for obj in results[1][0])


def test_rejects_string_column_for_int_property_before_writing(spark, target):
    df = create_df(spark, [("a", "1")], "title string, stars string")
    with pytest.raises(Exception, match="stars is string, which cannot be sent"):
        append(df, className="Note", path=target.path)


def test_vector_names_in_option_values_preserve_case(spark, target):
    df = create_df(spark, [([0.5], [[1.0]])], "v array<float>, m array<array<float>>")
    append(
        df,
        className="Empty",
        path=target.path,
        vectors="forSearch=v",
        multiVectors="Col=m",
    )
    stored = collect_rows(target.read("Empty"), "vectors", "multi_vectors")
    assert stored == [([("forSearch", [0.5])], [("Col", [[1.0]])])]


def test_failed_write_cleans_up_partial_output(spark, tmp_path, target):
    def fail_last_task(batches):
        for batch in batches:
            if batch["stars"][0].as_py() == 1:
                while not list(tmp_path.rglob("run-*.parquet")):
                    time.sleep(0.1)
                raise OSError("lost")
            yield batch

    df = create_df(spark, [("a", 0), ("b", 2**40), ("c", 1), ("d", 2)], NOTES_SCHEMA)
    df = df.limit(2).coalesce(1).union(df.filter("stars = 1").repartition(2))
    failing_df = df.mapInArrow(fail_last_task, NOTES_SCHEMA)
    with pytest.raises(Exception, match="lost"):
        append(
            failing_df,
            className="Note",
            path=target.path,
            quarantine=(tmp_path / "q").as_uri(),
        )
    assert list(tmp_path.rglob("*.parquet")) == list_uncommitted_files(tmp_path) == []


@pytest.mark.parametrize("is_prepared", [False, True])
def test_micro_batch_replay_is_idempotent(spark, tmp_path, target, is_prepared):
    options = {"className": "Note", "path": target.path}
    notes = [("same", 1)] * 5
    if not is_prepared:
        options["quarantine"], notes = (tmp_path / "rejects").as_uri(), [
            *notes,
            ("wide", 2**40),
        ]

    def run_stream():
        stream_df = stream_parquet(spark, str(tmp_path / "inbox"), NOTES_SCHEMA)
        stream_df = vectorload.prepare(stream_df, options) if is_prepared else stream_df
        writer = (
            stream_df.writeStream.format("vectorload")
            .options(**options)
            .trigger(**AVAILABLE_NOW_TRIGGER)
        )
        writer.option(
            "checkpointLocation", str(tmp_path / "state")
        ).start().awaitTermination()
        return collect_rows(target.read("Note"), "object_id")

    write_stream_file(tmp_path / "inbox", notes, NOTES_SCHEMA)
    first_run_ids = run_stream()
    delete_checkpoint_commit(tmp_path / "state", 0)
    write_stream_file(tmp_path / "inbox", notes, NOTES_SCHEMA)
    all_ids = run_stream()
    assert len(all_ids) == len(set(all_ids)) == 10 and set(first_run_ids) < set(all_ids)
    assert (
        is_prepared
        or vectorload.read_quarantine(spark, options["quarantine"]).count() == 2
    )
    assert list_uncommitted_files(tmp_path) == []


def test_json_client_payloads_include_generated_ids(spark, tmp_path):
    df = create_df(spark, [("a", 1), ("a", 1)], NOTES_SCHEMA)
    append(
        df, className="Note", client="tests.helpers:RecordingClient", host=str(tmp_path)
    )
    ids = {
        obj["id"]
        for request in read_recorded_requests(tmp_path)
        for obj in request["objects"]
    }
    assert len(ids) == 2 and {uuid.UUID(object_id).version for object_id in ids} == {4}
