"""Reader for multi-line JSON files containing one document or an array of documents.

Each file is accepted or skipped in its entirety. In an accepted file, a value with a type mismatch
is treated as missing and its sibling fields are kept, which Spark's JSON reader does not guarantee.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

from vectorload.functions import json_values
from vectorload.functions.columns import evaluate_once
from vectorload.sources.file_manifest import file_path

# Spark's size limit for a parsed JSON value.
MAX_FILE_BYTES = 128 << 20


def read_files(
    spark: SparkSession, path: str, max_bytes: int = MAX_FILE_BYTES
) -> DataFrame:
    """Read the non-empty files of at most ``max_bytes`` under ``path`` as (file_id, file_text).

    Use ``file_manifest.find_unread_files`` to identify the files that were left out.
    """
    text_df = spark.read.text(path, wholetext=True, recursiveFileLookup=True)
    return _select_file_columns(
        text_df.filter(F.col("_metadata.file_size") <= max_bytes)
    )


def stream_files(spark: SparkSession, path: str, **reader_options: str) -> DataFrame:
    """Stream files as they arrive, with the same columns as :func:`read_files`."""
    return _select_file_columns(
        spark.readStream.options(**reader_options).text(path, wholetext=True)
    )


def _select_file_columns(text_df: DataFrame) -> DataFrame:
    return text_df.select(file_path(), F.col("value").alias("file_text"))


def parse_files(files: DataFrame, *, signed_zeros: bool = False) -> DataFrame:
    """Parse each file into a ``documents`` array, adding a ``reason`` for files to skip.

    The reason is ``blank``, ``bad_json`` or ``not_objects``. When it is set, ``documents`` is null.
    """
    text = F.col("file_text")
    utf8_text = F.try_validate_utf8(text)
    parsed = json_values.with_json(
        files, "_content", utf8_text, signed_zeros=signed_zeros
    )
    content = F.col("_content")
    document_array = F.when(json_values.is_object(content), F.array(content)).otherwise(
        json_values.get_array_elements(content)
    )
    parsed = evaluate_once(parsed, "documents", document_array)
    all_objects = F.forall(
        "documents", lambda document: json_values.is_object(document)
    )
    reason = (
        F.when(json_values.is_blank(text), "blank")
        .when(content.isNull(), "bad_json")
        .when(~F.coalesce(all_objects, F.lit(False)), "not_objects")
    )
    validated = parsed.withColumn("reason", reason).drop("_content")
    return validated.withColumn(
        "documents", F.when(F.col("reason").isNull(), F.col("documents"))
    )


def documents(
    parsed: DataFrame,
    schema: StructType,
    keep: Sequence[str] = (),
    any_case: bool = False,
) -> DataFrame:
    """Return one row per document, with the fields of ``schema`` and its file's ``keep`` columns.

    Use ``conform.document_schema`` to get the schema for a load.
    """
    fields = json_values.read_fields(F.col("_document"), schema, any_case=any_case)
    exploded = parsed.select(*keep, F.explode("documents").alias("_document"))
    return exploded.select(
        *keep, *(value.alias(name) for name, value in fields.items())
    )


def skipped_files(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("reason").isNotNull()).drop("documents")


def check_columns(parsed: DataFrame, schema: StructType) -> DataFrame:
    """Compare each readable file's keys with ``schema``, recursively and case-insensitively.

    Adds extra_columns and missing_columns as sorted lower-case dotted paths, and is_accepted.
    """
    readable = parsed.filter(F.col("reason").isNull())
    actual_paths = json_values.extract_key_paths(F.col("documents"), F.col("file_text"))
    expected_paths = F.lit(sorted(_paths(schema))).cast("array<string>")
    compared = evaluate_once(readable, "_paths", actual_paths).withColumns(
        {
            "extra_columns": F.sort_array(F.array_except("_paths", expected_paths)),
            "missing_columns": F.sort_array(F.array_except(expected_paths, "_paths")),
        }
    )
    matches_schema = (F.size("extra_columns") == 0) & (F.size("missing_columns") == 0)
    return compared.withColumn("is_accepted", matches_schema).drop("_paths")


def _paths(data_type: DataType, prefix: str = "") -> set[str]:
    if isinstance(data_type, ArrayType):
        return _paths(data_type.elementType, prefix)
    paths = set()
    for field in data_type if isinstance(data_type, StructType) else ():
        path = prefix + field.name.lower()
        paths |= {path, *_paths(field.dataType, f"{path}.")}
    return paths
