"""Load a folder of CSV or JSON files, parsing each file once and reporting anything skipped."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from vectorload import storage
from vectorload.functions.json_values import holds_fractions
from vectorload.operators.conform import document_schema, target_schema
from vectorload.options import LoadOptions
from vectorload.plans.load import load
from vectorload.sinks.delivery import Delivery, fetch_class_definition
from vectorload.sources import csv_files, csv_splits, json_files
from vectorload.sources.file_manifest import list_files, find_unread_files


@dataclass(frozen=True)
class FileLoadResult:
    """A file load's record count, its delivery result, and the ``skipped`` input with reasons."""

    records: int
    delivery: Delivery
    skipped: DataFrame


def load_csv(
    spark: SparkSession,
    path: str,
    options: Mapping[str, Any],
    column_overrides: Mapping[str, Any] | None = None,
    *,
    header_names: Mapping[str, str] | None = None,
    multi_line: bool = False,
    split_bytes: int = csv_splits.SPLIT_BYTES,
) -> FileLoadResult:
    """Load the CSV files under ``path``, each of which begins with a header.

    By default, fields map to the class's properties by position, and numbers are plain decimals.
    With ``header_names``, fields are resolved from each file's header: a property, id or other
    configured column is read from its mapped field, or from the field of the same name if unmapped.
    Other fields are ignored. With ``multi_line``, a quoted field may contain line breaks.

    ``column_overrides`` replaces columns with expressions. Receipts record each object's file_id,
    which is the file path. Skipped records have file_id, line_no, line_text and reason; an empty
    file is reported as a row with no line.
    """
    parsed_options = LoadOptions.of(options)
    by_header = header_names is not None
    definition = fetch_class_definition(spark, parsed_options)
    roles = parsed_options.roles
    schema = target_schema(definition, roles) if by_header else definition.schema
    with storage.Scratch(spark) as scratch:
        files = list_files(spark, path, scratch)
        if by_header:
            for name in (
                name for name in roles.side_columns if name not in schema.names
            ):
                schema.add(name, StringType())
            splits = csv_splits.plan_splits(files, scratch, multi_line, split_bytes)
            field_names = [header_names.get(name, name) for name in schema.names]
            lines = csv_splits.read_records(
                csv_files.with_layouts(splits, field_names), "layout"
            )
        elif multi_line:
            splits = csv_splits.plan_splits(files, scratch, multi_line, split_bytes)
            lines = csv_splits.read_records(splits)
        else:
            lines = csv_files.read_lines(spark, path, scratch)
        parsed = csv_files.parse_lines(lines, schema, plain_decimals=not by_header)
        is_valid = F.col("reason").isNull()
        text = F.col("line_text")
        record = F.col("record")
        payload_columns = {
            "line_text": F.when(~is_valid, text),
            "record": F.when(is_valid, record),
        }
        staged = scratch.save(parsed.withColumns(payload_columns))
        records = csv_files.select_valid_records(staged, ["file_id"]).withColumns(
            dict(column_overrides or {})
        )
        skipped = csv_files.select_invalid_lines(staged).unionByName(
            find_unread_files(files, staged), True
        )
        return _load(records, skipped, options)


def load_json(
    spark: SparkSession,
    path: str,
    options: Mapping[str, Any],
    max_file_bytes: int = json_files.MAX_FILE_BYTES,
) -> FileLoadResult:
    """Load the JSON files under ``path``; see :func:`load_json_files`.

    Every non-hidden file is either loaded or reported as skipped. Empty files are skipped as
    ``blank``, and files over ``max_file_bytes`` are skipped as ``too_large`` without being opened.
    """
    with storage.Scratch(spark) as scratch:
        files = list_files(spark, path, scratch)
        file_contents = json_files.read_files(spark, path, max_file_bytes)
        records, parsed = _parse_json(file_contents, options, scratch)
        unread = find_unread_files(files, parsed, max_file_bytes)
        return _load(
            records, json_files.skipped_files(parsed).unionByName(unread, True), options
        )


def load_json_files(files: DataFrame, options: Mapping[str, Any]) -> FileLoadResult:
    """Load a table of (file_id, file_text), where each text is a document or an array of documents.

    Receipts, if enabled, record each object's file_id. Skipped files keep their text and a reason.
    """
    with storage.Scratch(files.sparkSession) as scratch:
        records, parsed = _parse_json(files, options, scratch)
        return _load(records, json_files.skipped_files(parsed), options)


def _parse_json(
    files: DataFrame, options: Mapping[str, Any], scratch: storage.Scratch
) -> tuple[DataFrame, DataFrame]:
    """Parse and stage the files. Returns the documents as rows, and the staged files."""
    parsed_options = LoadOptions.of(options)
    definition = fetch_class_definition(files.sparkSession, parsed_options)
    schema = document_schema(definition, parsed_options.roles)
    parsed = json_files.parse_files(files, signed_zeros=holds_fractions(schema))
    staged = parsed.withColumn(
        "file_text", F.when(F.col("reason").isNotNull(), F.col("file_text"))
    )
    staged = scratch.save(staged)
    return json_files.documents(staged, schema, ["file_id"]), staged


def _load(
    records: DataFrame, skipped: DataFrame, options: Mapping[str, Any]
) -> FileLoadResult:
    passthrough_columns = ["file_id", *LoadOptions.of(options).roles.keep]
    delivery = load(records, options, keep=passthrough_columns)
    return FileLoadResult(records.count(), delivery, storage.materialize(skipped))
