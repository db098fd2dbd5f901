import csv
import io
import json
import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructType

from tests.helpers import NOTE, create_df, sort_rows, collect_rows
from vectorload import SchemaMismatchError, define_class, storage
from vectorload.jobs.classes import BOOK
from vectorload.sources import csv_files, json_files

# The malformed lines and files in this module are synthetic test data.
RECORD_SCHEMA = (
    StructType().add("n", DoubleType()).add("a", StringType()).add("b", StringType())
)


def parse_csv_lines(spark, lines):
    numbered_lines = [(n, line) for n, line in enumerate(["n,a,b", *lines], 1)]
    return csv_files.parse_lines(
        create_df(spark, numbered_lines, "line_no int, line_text string"), RECORD_SCHEMA
    )


def test_quoted_csv_fields_round_trip(spark):
    rng = random.Random(1)
    records = [
        (
            float(n),
            *("".join(rng.choices('",\\ \té😀#', k=rng.randrange(5))) for _ in "ab"),
        )
        for n in range(300)
    ]
    records.append((-1.5, '"' * 100_000, "x," * 100_000))

    def to_csv_line(record):
        csv.writer(buffer := io.StringIO(), lineterminator="").writerow(record)
        return buffer.getvalue()

    assert collect_rows(
        csv_files.select_valid_records(
            parse_csv_lines(spark, map(to_csv_line, records))
        )
    ) == sort_rows(records)


def test_invalid_csv_lines_report_first_matching_reason(spark):
    expected_reasons = {
        None: "blank",
        "": "blank",
        " ": "bad_shape",
        "x,a": "bad_shape",
        "1,a,b,": "bad_shape",
        '1,a,b,"': "bad_shape",
        '1,a"a,b': "bad_shape",
        '1,"a"a,b': "bad_shape",
        '1, "a",b': "bad_shape",
        '1,"a\\"",b"': "bad_shape",
        "n,a,b": "bad_number",
        " 1,a,b": "bad_number",
        "1.,a,b": "bad_number",
        "1e3,a,b": "bad_number",
        "١,a,b": "bad_number",
        '"-1.0",,': None,
        ",,": None,
    }
    assert (
        dict(
            collect_rows(
                parse_csv_lines(spark, expected_reasons), "line_text", "reason"
            )
        )
        == expected_reasons
    )


def test_line_numbers_are_continuous_across_file_splits(spark, tmp_path):
    files = {"a": [f"line {n}" if n % 7 else "" for n in range(1, 400)], "b": ["only"]}
    for name, lines in files.items():
        (tmp_path / name).write_bytes("\r\n".join(lines).encode() + b"\r\n")
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "500")
    lines = csv_files.read_lines(session, str(tmp_path))
    assert collect_rows(
        lines, F.right("file_id", F.lit(1)), "line_no", "line_text"
    ) == sort_rows(
        (name, n, line)
        for name, lines in files.items()
        for n, line in enumerate(lines, 1)
    )


def test_json_files_are_fully_parsed_or_skipped(spark, tmp_path):
    book = {
        "author": {"age": 2**40, "name": {"lastName": "L"}},
        "title": "T",
        "other": 1,
    }
    files = {
        "list": json.dumps([book, {}], indent=2).encode(),
        "single": json.dumps(book).encode(),
        "blank": b" \r\n",
        "bad_json": json.dumps([book, book]).encode()[:-9],
        "bad_json_bytes": b'{"title": "\xff"}',
        "not_objects": b"[{}, null]",
        "not_objects_at_all": b"7",
    }
    for name, content in files.items():
        (tmp_path / name).write_bytes(content)
    parsed_df = json_files.parse_files(json_files.read_files(spark, str(tmp_path)))
    skipped = collect_rows(
        json_files.skipped_files(parsed_df),
        F.substring_index("file_id", "/", -1),
        "reason",
    )
    assert len(skipped) == 5 and all(
        name.startswith(reason) for name, reason in skipped
    )
    expected_book = ("T", {"name": {"firstName": None, "lastName": "L"}, "age": None})
    assert collect_rows(json_files.documents(parsed_df, BOOK.schema)) == [
        expected_book,
        expected_book,
        (None, None),
    ]


def test_object_table_isolates_tenants_and_classes_with_special_names(spark, target):
    tenants = [
        None,
        "",
        " ",
        "a",
        "A",
        "a/b=%",
        "é" * 300,
        "__HIVE_DEFAULT_PARTITION__",
    ]
    rows = [
        (name, tenant, "id", [1.0])
        for name in ("007", "7", "a b/c")
        for tenant in tenants
    ]
    objects_df = create_df(
        spark,
        rows,
        "class_name string, tenant_name string, object_id string, vector array<float>",
    )
    target.append(objects_df)
    initial_files = set(target.read("007").inputFiles())
    target.append(objects_df.withColumn("vector", F.lit(None)))

    assert initial_files < set(target.read("007").inputFiles())
    assert collect_rows(target.current("a b/c"), "tenant_name", "vector") == sort_rows(
        (t, None) for t in tenants
    )
    for tenant_filter in ([None], ["", "a/b=%"]):
        assert {
            t
            for (t,) in collect_rows(
                target.read("7", tenants=tenant_filter), "tenant_name"
            )
        } == set(tenant_filter)
    scanned_files = collect_rows(
        target.read("007").select(F.input_file_name()).distinct()
    )
    assert all("class_name=007/" in name for (name,) in scanned_files)
    assert "vector" not in target.read("7", with_vectors=False).columns
    assert target.read("Nothing").count() == 0


def test_create_classes_is_idempotent_and_rejects_schema_changes(target):
    target.create_classes(NOTE)
    with pytest.raises(SchemaMismatchError):
        target.create_classes(define_class(NOTE.name, title="int"))


def test_partition_write_is_atomic_and_idempotent(spark, tmp_path):
    table_path = str(tmp_path / "table")
    df = spark.range(3)
    with pytest.raises(Exception, match="cut short"):
        storage.write_once(
            df.withColumn("id", F.raise_error("cut short").cast("long")),
            table_path,
            "p=1",
        )
    assert [storage.write_once(df, table_path, "p=1") for _ in range(2)] == [
        True,
        False,
    ]
    assert spark.read.parquet(table_path).count() == 3


def test_partially_committed_partition_is_rewritten(spark, tmp_path):
    spark.range(1).write.parquet(str(tmp_path / "p=1"))
    assert storage.write_once(spark.range(3), str(tmp_path), "p=1")
    assert spark.read.parquet(str(tmp_path)).count() == 3


def test_scratch_tables_are_deleted_on_context_exit(spark):
    with storage.Scratch(spark) as scratch:
        scratch_df = scratch.save(spark.range(3))
        materialized_df, (scratch_file, *_) = (
            storage.materialize(scratch_df),
            scratch_df.inputFiles(),
        )
    assert materialized_df.count() == 3 and not storage.exists(spark, scratch_file)


def test_new_folder_path_uses_configured_checkpoint_dir(spark):
    assert storage.new_folder_path(spark).startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_viewfs_path_is_resolved_for_arrow(spark, tmp_path):
    hadoop_conf = spark.sparkContext._jsc.hadoopConfiguration()
    hadoop_conf.set("fs.viewfs.mounttable.test.link./shared", tmp_path.as_uri())
    resolved_path = storage.resolve_path(spark, "viewfs://test/shared/not/there")
    assert storage.arrow_location(resolved_path)[1] == str(tmp_path / "not" / "there")
