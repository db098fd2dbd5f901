"""Tests for loading CSV and JSON files from disk. Malformed inputs are synthetic."""

import pytest
from pyspark.sql import functions as F

import vectorload
from tests.helpers import collect_properties, collect_rows
from vectorload import define_class
from vectorload.sources.file_manifest import list_files
from vectorload.sources.json_files import read_files
from vectorload.storage import Scratch


def write_files(directory, **contents):
    directory.mkdir()
    for name, content in contents.items():
        (directory / name).write_text(content, encoding="utf-8")
    return str(directory)


def test_loads_valid_lines_and_reports_invalid_lines_with_file_path(
    spark, tmp_path, target
):
    target.create_classes(define_class("Film", title="text", rating="number"))
    path = write_files(
        tmp_path / "csv", a='title,rating\n"X, É",1.5\nY,high\n', b="header\nZ,\n"
    )
    options = {"className": "Film", "path": target.path}
    result = vectorload.load_csv(spark, path, options, {"title": F.lower("title")})
    assert (result.records, result.delivery.delivered) == (2, 2)
    stored = collect_properties(target.read("Film")).values()
    assert sorted(map(tuple, map(dict.values, stored))) == [("x, é", 1.5), ("z", 0.0)]
    ((file, *line),) = collect_rows(result.skipped)
    assert file.endswith("/csv/a") and line == [3, "Y,high", "bad_number"]


def test_json_files_are_parsed_only_once(spark, tmp_path, target, monkeypatch):
    plans = []
    original_write_step = vectorload.storage._write_step

    def record_plan_and_write(df, path):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return original_write_step(df, path)

    monkeypatch.setattr(vectorload.storage, "_write_step", record_plan_and_write)
    path = write_files(
        tmp_path / "json", a='[{"title":"a"},\n{"stars":2}]', b='{"title":'
    )
    options = {
        "className": "Note",
        "path": target.path,
        "receipts": str(tmp_path / "receipts"),
    }
    result = vectorload.load_json(spark, path, options)
    assert sum(plan.count("parseJson") for plan in plans) == 1
    assert collect_rows(result.skipped, "file_text", "reason") == [
        ('{"title":', "bad_json")
    ]
    assert [
        file[-2:] for (file,) in collect_rows(result.delivery.receipts, "trace.file_id")
    ] == ["/a"] * 2


def test_every_visible_file_is_loaded_or_reported(spark, tmp_path, target):
    root = tmp_path / "é +%20"
    note_json = '{"title":"a"}'
    write_files(
        root, good=note_json, empty="", _SUCCESS="", large=note_json + " " * 100
    )
    write_files(root / "day=1", **{"good": note_json, "empty too": "", ".crc": ""})
    write_files(root / "_temporary", good=note_json, empty="")
    options = {"className": "Note", "path": target.path}
    result = vectorload.load_json(spark, f"{root}/", options, max_file_bytes=50)
    assert result.delivery.delivered == 2
    assert collect_rows(result.skipped, "file_id", "reason") == [
        (f"file:{root}/day=1/empty too", "blank"),
        (f"file:{root}/empty", "blank"),
        (f"file:{root}/large", "too_large"),
    ]


@pytest.mark.parametrize("pattern", ["one/a.json", "*/{a,c}.js?n", "t[u-x]o"])
def test_manifest_matches_files_read_by_spark(spark, tmp_path, pattern):
    contents = dict.fromkeys(["a.json", "b.json", "c.json", "aXjson"], "1")
    for directory in ("one", "two"):
        write_files(tmp_path / directory, **contents)
    with Scratch(spark) as scratch:
        manifest_files = collect_rows(
            list_files(spark, f"{tmp_path}/{pattern}", scratch), "file_id"
        )
    assert manifest_files and manifest_files == collect_rows(
        read_files(spark, f"{tmp_path}/{pattern}"), "file_id"
    )
