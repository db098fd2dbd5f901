"""Helpers for referencing and evaluating columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def column(name: str) -> Column:
    """Return the top-level column with this exact name, even if it contains dots or backticks."""
    return F.expr("`" + name.replace("`", "``") + "`")


def evaluate_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column for an expensive expression, evaluating it only once per row.

    Spark inlines a regular column's expression into every filter that references it. A generator
    acts as an optimization barrier, and exploding a single-element array preserves the row count.
    """
    return df.withColumn(name, F.explode(F.array(expr)))
