"""Tests for CSV with multiline fields and arbitrary column order. Malformed records are synthetic."""

import csv
import gzip
import io
import random

import pytest

import vectorload
from tests.helpers import (
    collect_plan_metrics,
    sort_rows,
    collect_properties,
    collect_rows,
    make_uuid,
)
from vectorload import SchemaMismatchError, define_class
from vectorload.sources import csv_files, csv_splits
from vectorload.sources.file_manifest import list_files
from vectorload.storage import Scratch

ITEM = define_class(
    "Item", title="text", n="int", price="number", sold="boolean", day="date"
)


def generate_csv_records(seed):
    rng = random.Random(seed)
    tokens = ["a", "é", ",", '"', "\n", "\r\n", "\\", "\n\n", '",\n"']
    for _ in range(60):
        fields = [
            "".join(rng.choices(tokens, k=rng.choice([0, 1, 3, 40]))) for _ in range(3)
        ]
        csv.writer(buffer := io.StringIO()).writerow(fields)
        yield rng.choice(
            [buffer.getvalue()[:-2]] * 6 + ["", '5" disk,x', '"closed"early",x']
        )


@pytest.mark.parametrize(
    ("split_bytes", "block_bytes"), [(7, 1000), (150, 16), (10**6, 64)]
)
def test_records_are_independent_of_split_boundaries(
    spark, tmp_path, monkeypatch, split_bytes, block_bytes
):
    monkeypatch.setattr(csv_splits, "_BLOCK_BYTES", block_bytes)
    expected = []
    for name, line_ending in {"a.csv": "\n", "b.csv": "\r\n", "c.csv.gz": "\n"}.items():
        records = ['"x\ny",z', *generate_csv_records(name), '"never closed,\n1,2']
        line_no = 1
        content = line_ending.join(records).encode("utf-8-sig")
        (tmp_path / name).write_bytes(
            gzip.compress(content) if name.endswith("gz") else content
        )
        for record in records:
            expected.append((f"file:{tmp_path}/{name}", line_no, record))
            line_no += record.count("\n") + 1
    with Scratch(spark) as scratch:
        files_df = list_files(spark, str(tmp_path), scratch)
        records = csv_splits.read_records(
            csv_splits.plan_splits(files_df, scratch, True, split_bytes)
        )
        assert collect_rows(records) == sort_rows(expected)


def test_line_numbering_does_not_shuffle_line_text(spark, tmp_path):
    (tmp_path / "a b+é%.csv").write_text("header\none\n\ntwo")
    with Scratch(spark) as scratch:
        splits = csv_splits.plan_splits(
            list_files(spark, str(tmp_path), scratch), scratch, False
        )
        for lines_df in (
            csv_files.read_lines(spark, str(tmp_path)),
            csv_splits.read_records(splits),
        ):
            shuffle_outputs = [
                output
                for node, output, _ in collect_plan_metrics(lines_df)
                if "Exchange" in node
            ]
            assert shuffle_outputs and not [
                output for output in shuffle_outputs if "line_text" in output
            ]
            assert collect_rows(lines_df)[-1] == (
                f"file:{tmp_path}/a b+é%.csv",
                4,
                "two",
            )


@pytest.fixture
def load_items(spark, tmp_path, target):
    target.create_classes(ITEM)
    (csv_dir := tmp_path / "csv").mkdir()

    def load(*contents):
        for index, content in enumerate(contents):
            (csv_dir / str(index)).write_bytes(content.encode())
        options = {"className": "Item", "path": target.path, "id": "key"}
        header_names = {"title": "Name, full"}
        return vectorload.load_csv(
            spark, str(csv_dir), options, header_names=header_names, multi_line=True
        )

    return load


def test_maps_columns_by_each_file_header_and_casts_fields(load_items, target):
    invalid_records = [
        "t,1.5,,,",
        "t,2147483648,,,",
        "t,, 1,,",
        "t,,,yes,",
        "t,,,,2025-02-30",
        "t,,",
    ]
    result = load_items(
        f'key,"Name, full",N,price,sold,day\n{make_uuid(1)}," a\r\n""b"" \\",-7,1.0E7,TRUE,1969-12-31\n'
        + "".join(f"{make_uuid(9)},{record}\n" for record in invalid_records),
        f'day,unused,sold,price,n,"Name, full",key\r\n,x,,-Infinity,,,{make_uuid(2)}\r\n',
        "",
    )
    stored = {
        key: list(properties.values())
        for key, properties in collect_properties(target.read("Item")).items()
    }
    assert stored == {
        make_uuid(1): [' a\r\n"b" \\', -7, 1e7, True, "1969-12-31T00:00:00Z"],
        make_uuid(2): ["", 0, "-Infinity", False, "1970-01-01T00:00:00Z"],
    }
    reasons = [
        "bad_number",
        "out_of_range",
        "bad_number",
        "bad_boolean",
        "bad_date",
        "bad_shape",
    ]
    skipped = [
        (file[-1], line_no, reason)
        for file, line_no, _, reason in collect_rows(result.skipped)
    ]
    assert skipped == [
        *(("0", *line) for line in enumerate(reasons, 4)),
        ("2", None, "blank"),
    ]


def test_missing_header_column_fails_before_writing(load_items, target):
    valid_csv = f'key,"Name, full",n,price,sold,day\n{make_uuid(1)},t,,,,\n'
    with pytest.raises(
        SchemaMismatchError, match=r"csv/1 lacks or repeats \['n', 'price'\]"
    ):
        load_items(valid_csv, valid_csv.replace("price", "n"))
    assert target.read("Item").count() == 0
