"""Skew-aware join of rows with their group aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame


def join_totals(
    df: DataFrame, totals_df: DataFrame, join_key: str, how: str = "inner"
) -> DataFrame:
    """Join ``df`` with ``totals_df``, an aggregate by ``join_key``, so hot keys can be split.

    Spark only splits a skewed partition if both join sides come directly from a shuffle. Without
    the rebalance hint, the final aggregation runs in the join stage, which prevents the split.
    """
    return df.join(totals_df.hint("rebalance"), join_key, how)
