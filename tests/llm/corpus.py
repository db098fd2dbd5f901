"""Synthetic test documents and the edge-case rows that every operator must handle."""

from __future__ import annotations

import random
import re
import string

from pyspark.sql import DataFrame, SparkSession

from tests.helpers import create_df

DOCS_SCHEMA = "doc_id long, text string"

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = [
    "id",
    "version",
    "row",
    "host",
    "kept",
    "runs",
    "cut",
    "first",
    "part",
    "a.b`c",
]

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_words(seed: int, n_words: int, vocabulary: int = 1_000_000) -> list[str]:
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}" for _ in range(n_words)]


def text(*parts: list[str]) -> str:
    return " ".join(word for part in parts for word in part)


def split_words(content: str | None, lower: bool = False) -> list[str]:
    content = content or ""
    return re.findall(
        r"[^\x20\x09-\x0D]+", content.translate(_LOWER) if lower else content
    )


EDGE_CASE_DOCS = [
    (9001, None),
    (9002, ""),
    (9003, " \n\t\r\x0b\x0c "),
    (9004, "one"),
    (
        9005,
        "Ünï ÇÖDÉ\u00a0word \u2003 \n İß 漢字かな 🙂🙂 e\u0301 ΣΑΣ \x00\x1c\x85 it's 12,5%",
    ),
    (9006, "a <|endoftext|> b  <|endoftext|><|startoftext|>\n\n c.d, e!?  "),
    (9007, "x" * 30_000),
    (9008, text(generate_words(9008, 30_000))),
    (9009, "again and " * 400),
    (9010, "line one\n\n \nline one\nline one \nline one\n"),
    (None, text(generate_words(9011, 70))),
    (None, None),
    (9012, text(generate_words(9012, 70))),
    (9012, text(generate_words(9012, 70))),
    (9013, text(generate_words(9013, 70))),
    (9013, text(generate_words(9014, 70))),
    (-5, "a negative id"),
]


def documents(
    spark: SparkSession, rows: list[tuple], n_partitions: int = 3
) -> DataFrame:
    return create_df(spark, rows, DOCS_SCHEMA).repartition(n_partitions)


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    """Append ``CONFLICTING_COLUMNS``, using each column's name as its literal value."""
    return docs.selectExpr(
        "*",
        *(f"'{name}' AS `{name.replace('`', '``')}`" for name in CONFLICTING_COLUMNS),
    )


def assert_columns_intact(result: DataFrame, docs: DataFrame) -> list[tuple]:
    """Assert that ``result`` preserves the schema of ``docs`` and the conflicting column values.

    Return the sorted rows without the columns added by :func:`with_conflicting_columns`.
    """
    assert result.dtypes == docs.dtypes
    rows = [tuple(row) for row in result.collect()]
    assert all(
        list(row[-len(CONFLICTING_COLUMNS) :]) == CONFLICTING_COLUMNS for row in rows
    )
    return sorted((row[: -len(CONFLICTING_COLUMNS)] for row in rows), key=repr)
