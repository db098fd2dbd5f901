"""Strict CSV parsing that reports a reason for every invalid record.

Spark's CSV reader accepts malformed quoting, drops different records depending on column pruning,
and applies one file's header to all files. This module validates records independently of the
query and resolves columns from each file's own header.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    StringType,
    StructType,
)

from vectorload import storage
from vectorload.errors import SchemaMismatchError, UnsupportedTypeError
from vectorload.functions.columns import evaluate_once
from vectorload.sources.file_manifest import file_path

# Patterns for an RFC 4180 field with its trailing comma, a plain decimal, and a general number.
_FIELD_PATTERN = r'\G("(?:[^"]++|"")*+"|[^",\r\n]*+),'
_PLAIN_DECIMAL_PATTERN = r"-?[0-9]++(\.[0-9]++)?"
_NUMBER_PATTERN = (
    r"[+-]?((\d++\.?\d*+|\.\d++)([eE][+-]?\d++)?|(?i:inf|infinity))|(?i:nan)"
)
# Validation pattern and error reason for each non-string type.
_TYPE_PATTERNS = {
    DoubleType(): (_NUMBER_PATTERN, "bad_number"),
    IntegerType(): (r"[+-]?\d++", "bad_number"),
    BooleanType(): ("(?i:true|false)", "bad_boolean"),
    DateType(): (r"[+-]?\d{4,}+-\d\d-\d\d", "bad_date"),
}
# Maximum number of splits for which line offsets (two numbers per split) are broadcast.
_BROADCAST_SPLITS = 2_000_000


def read_lines(
    spark: SparkSession, path: str, scratch: storage.Scratch | None = None
) -> DataFrame:
    """Read the text files under ``path`` as (file_id, line_no, line_text) rows.

    A first pass counts the lines in each split, so only the counts are shuffled. The resulting
    offsets are materialized in ``scratch``, if given. Above two million splits, they are joined to
    the lines with a shuffle instead of a broadcast.
    """
    lines_df = spark.read.text(path, recursiveFileLookup=True).select(
        "_metadata",
        F.xxhash64("_metadata.file_path", "_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("position"),
        F.col("value").alias("line_text"),
    )
    counts_df = lines_df.groupBy(
        "split", "_metadata.file_path", "_metadata.file_block_start"
    ).agg(F.count("*").alias("count"), F.max("position").alias("last"))
    last_line_no = F.sum("count").over(
        Window.partitionBy("file_path").orderBy("file_block_start")
    )
    materialize = scratch.save if scratch else storage.materialize
    offsets_df = materialize(
        counts_df.select("split", (last_line_no - F.col("last")).alias("offset"))
    )
    if offsets_df.count() <= _BROADCAST_SPLITS:
        offsets_df = F.broadcast(offsets_df)
    line_no = (F.col("position") + F.col("offset")).alias("line_no")
    return lines_df.join(offsets_df, "split").select(file_path(), line_no, "line_text")


def with_layouts(splits_df: DataFrame, column_names: Sequence[str]) -> DataFrame:
    """Add a ``layout`` column with the positions of ``column_names`` in each split's header.

    Matching is case-insensitive. Raises an error naming the file if one of the columns is missing
    from a header or duplicated in it.
    """
    header = F.transform(
        _fields(F.col("header")), lambda field: F.lower(_unquote(field))
    )
    splits_df = evaluate_once(splits_df, "_names", header)
    expected_names = F.transform(
        F.lit(list(column_names)).cast("array<string>"), lambda name: F.lower(name)
    )
    unresolved_names = F.filter(
        expected_names,
        lambda name: F.size(F.filter("_names", lambda n: n == name)) != 1,
    )
    if (
        mismatch := splits_df.filter(F.size(unresolved_names) > 0)
        .select("file_id", unresolved_names)
        .first()
    ):
        raise SchemaMismatchError(
            f"The header of {mismatch[0]} lacks or repeats {mismatch[1]}"
        )
    positions = F.transform(
        expected_names, lambda name: F.array_position("_names", name).cast("int") - 1
    )
    layout = F.struct(F.size("_names").alias("width"), positions.alias("places"))
    return splits_df.withColumn("layout", layout).drop("_names")


def parse_lines(
    lines_df: DataFrame, schema: StructType, plain_decimals: bool = True
) -> DataFrame:
    """Drop each file's header and add a ``record`` struct and a ``reason`` to the remaining lines.

    Fields are resolved through the ``layout`` column if present, otherwise by position. Empty
    non-string fields become null. The reason is null for a valid line, and otherwise ``blank``,
    ``bad_shape`` (malformed quoting or wrong field count), or the first invalid field's
    ``bad_number``, ``out_of_range``, ``bad_boolean`` or ``bad_date``. Whitespace is not trimmed.
    If ``plain_decimals`` is set, scientific notation, NaN and infinities are invalid.
    """
    text = F.col("line_text")
    has_layout = "layout" in lines_df.columns
    lines_df = evaluate_once(
        lines_df.filter(F.col("line_no") != 1), "_fields", _fields(text)
    )
    n_fields = F.col("layout.width") if has_layout else len(schema)
    is_well_formed = (F.size("_fields") == n_fields) & (
        F.array_join("_fields", ",") == text
    )
    reason = F.when(text.isNull() | (text == ""), "blank").when(
        ~is_well_formed, "bad_shape"
    )
    values = []
    for index, field in enumerate(schema):
        position = F.col("layout.places")[index] if has_layout else index
        raw_value = _unquote(F.get("_fields", position))
        value = raw_value.try_cast(field.dataType)
        values.append(value.alias(field.name))
        if field.dataType == StringType():
            continue
        if field.dataType not in _TYPE_PATTERNS:
            raise UnsupportedTypeError(
                f"CSV field {field.name} must be of a scalar type"
            )
        pattern, error_code = _TYPE_PATTERNS[field.dataType]
        if plain_decimals and field.dataType == DoubleType():
            pattern = _PLAIN_DECIMAL_PATTERN
        reason = reason.when(~raw_value.rlike(rf"\A({pattern})?\z"), error_code)
        if field.dataType in (IntegerType(), DateType()):
            error_code = (
                "out_of_range" if field.dataType == IntegerType() else error_code
            )
            reason = reason.when((raw_value != "") & value.isNull(), error_code)
    parsed_df = lines_df.withColumns({"record": F.struct(*values), "reason": reason})
    return parsed_df.drop("_fields", "layout")


def select_valid_records(parsed_df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    return parsed_df.filter(F.col("reason").isNull()).select(*keep, "record.*")


def select_invalid_lines(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.filter(F.col("reason").isNotNull()).drop("record")


def _fields(text: Column) -> Column:
    return F.regexp_extract_all(F.concat(text, F.lit(",")), F.lit(_FIELD_PATTERN), 1)


def _unquote(field: Column) -> Column:
    unquoted = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"'), unquoted).otherwise(field)
