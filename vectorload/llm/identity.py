"""Join keys for documents whose ids may be null or duplicated.

A document is identified by its id and text. Its key is never null and sorts by id, nulls last.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vectorload.functions.columns import column

DOC_KEY = ["id", "version"]

_NULL_ID_SENTINEL = 2**63 - 1


def key_columns() -> list[Column]:
    """Return the ``DOC_KEY`` column expressions, derived from ``doc_id`` and ``text``."""
    doc_id = F.col("doc_id").cast("long")
    version = F.xxhash64(doc_id, F.col("text").isNull(), F.col("text").cast("string"))
    return [
        F.coalesce(doc_id, F.lit(_NULL_ID_SENTINEL)).alias("id"),
        version.alias("version"),
    ]


def key_to_doc_id(key_id: Column) -> Column:
    return F.nullif(key_id, F.lit(_NULL_ID_SENTINEL))


def wrap_rows_with_key(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select ``DOC_KEY`` and ``extra_cols``, nesting the input in ``row`` to avoid name clashes."""
    return docs.select(
        *key_columns(), *extra_cols, F.struct(*map(column, docs.columns)).alias("row")
    )


def join_texts(docs: DataFrame, keyed_rows: DataFrame) -> DataFrame:
    """Join ``text`` onto ``keyed_rows`` by ``DOC_KEY``, once per matching row in ``docs``."""
    return docs.select(*key_columns(), "text").join(keyed_rows, DOC_KEY)
