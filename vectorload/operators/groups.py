"""Per-key operations that tolerate heavily skewed keys."""

from __future__ import annotations

import functools
import operator
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from vectorload.functions.columns import column

# Number of salt buckets per group when joining group aggregates back to their rows.
NUM_SALTS = 1024
# Approximate number of rows per key that one task aggregates in a running total.
FAN_OUT = 1 << 17


def latest_by_key(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    **aggregates: Column,
) -> DataFrame:
    """Return the row with the greatest ``order_by`` for each key, plus any ``aggregates``.

    Null is treated as a distinct key and sorts lowest. Partial aggregation reduces each task's rows
    to one per key before the shuffle, so a hot key costs no more than any other. An aggregate
    replaces any column of the same name. Also supports streaming DataFrames.
    """
    value_columns = [
        column(name) for name in rows.columns if name not in (*keys, *aggregates)
    ]
    latest_row = F.max_by(F.struct(*value_columns), F.struct(*order_by)).alias(
        "_winner"
    )
    agg_exprs = [value.alias(name) for name, value in aggregates.items()]
    return (
        _group_by_keys(rows, keys)
        .agg(latest_row, *agg_exprs)
        .select(*keys, "_winner.*", *aggregates)
    )


def _group_by_keys(rows: DataFrame, keys: Sequence[str]) -> GroupedData:
    """Group by keys listed from lowest to highest cardinality, such as class, tenant and id.

    The keys are reversed because keeping a whole row per group forces a sort-based aggregation,
    and Spark sorts fastest when the prefix of the first key distinguishes rows.
    """
    return rows.groupBy(*reversed(keys))


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, returning each key column once."""
    right = right.withColumnsRenamed({key: f"_right_{key}" for key in keys})
    conditions = [F.col(key).eqNullSafe(F.col(f"_right_{key}")) for key in keys]
    joined = left.join(right, functools.reduce(operator.and_, conditions), how)
    if how == "full":
        joined = joined.withColumns(
            {key: F.coalesce(key, f"_right_{key}") for key in keys}
        )
    return joined.drop(*(f"_right_{key}" for key in keys))


def align_latest_by_key(
    keys: Sequence[str], **sides: tuple[DataFrame, Sequence[str]]
) -> DataFrame:
    """Return one row per key in any side, with each side's latest row as a struct named after it.

    Each side is a DataFrame and its ordering columns; its struct is null for keys it does not
    contain. Equivalent to applying :func:`latest_by_key` to each side and combining the results
    with a null-safe full outer join, but uses a single shuffle.
    """
    side_dfs, agg_exprs = [], []
    for name, (rows, order_by) in sides.items():
        value_columns = [
            column(col_name) for col_name in rows.columns if col_name not in keys
        ]
        rank = F.struct(F.lit(True), *order_by).alias(f"_rank_{name}")
        side_dfs.append(rows.select(*keys, F.struct(*value_columns).alias(name), rank))
        agg_exprs.append(F.max_by(name, f"_rank_{name}").alias(name))
    unioned = functools.reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True), side_dfs
    )
    return _group_by_keys(unioned, keys).agg(*agg_exprs).select(*keys, *sides)


def with_group_best(
    rows: DataFrame,
    key: str,
    agg_func: Callable[[Column], Column],
    rank: Column,
    spread_by: str,
) -> DataFrame:
    """Add ``group_size`` and ``group_best``, the ``agg_func`` (min or max) of ``rank`` per ``key``.

    A window over the rows would put a whole group into one task. Instead, groups are salted with
    the hash of ``spread_by``, and the partial aggregates are merged and joined back to each bucket.
    """
    salted = rows.withColumn("_salt", F.pmod(F.xxhash64(spread_by), F.lit(NUM_SALTS)))
    partials = salted.groupBy(key, "_salt").agg(
        F.count("*").alias("size"), agg_func(rank).alias("best")
    )
    window = Window.partitionBy(key)
    totals = partials.select(
        key,
        "_salt",
        F.sum("size").over(window).alias("group_size"),
        agg_func(F.col("best")).over(window).alias("group_best"),
    )
    return null_safe_join(salted, totals, [key, "_salt"], "inner").drop("_salt")


def estimate_max_span(
    rows: DataFrame, keys: Sequence[str], position: Column, default: int | None = 0
) -> int | None:
    """Estimate the largest range (max - min) of the integer ``position`` within any key.

    Triggers a Spark action. Returns ``default`` if there are no non-null positions.
    """
    spans = rows.groupBy(*keys).agg(
        (F.max(position).cast("double") - F.min(position)).alias("_span")
    )
    max_span = spans.agg(F.max("_span")).first()[0]
    return default if max_span is None else int(max_span)


def exclusive_running_totals(
    rows: DataFrame,
    keys: Sequence[str],
    position: str,
    aggregates: Mapping[str, Callable[[Column], Column]],
    span: int,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Replace each column in ``aggregates`` with its sum, min or max over the key's preceding rows.

    ``position`` is an integer column that is unique within a key; nulls sort first. The first row
    gets null. A plain window would put a whole key into one task. Instead, positions are grouped
    recursively into blocks of ``fan_out`` until ``span`` (see :func:`estimate_max_span`) fits in
    one block. Each block then receives the totals of the preceding blocks as an extra row. An
    inaccurate ``span`` affects performance only.
    """

    def with_running_totals(
        df: DataFrame, partition_by: Sequence[str], *order_by: Column
    ) -> DataFrame:
        window = Window.partitionBy(*partition_by).orderBy(*order_by)
        preceding = window.rowsBetween(Window.unboundedPreceding, -1)
        return df.withColumns(
            {name: expr.over(preceding) for name, expr in agg_exprs.items()}
        )

    if fan_out < 2:
        raise ValueError("fan_out must be at least 2")
    agg_exprs = {name: agg_func(column(name)) for name, agg_func in aggregates.items()}
    if span < fan_out:
        return with_running_totals(rows, keys, column(position))
    block_id = F.call_function("div", column(position), F.lit(fan_out))
    blocks = rows.groupBy(*keys, block_id.alias(position))
    blocks = blocks.agg(*(expr.alias(name) for name, expr in agg_exprs.items()))
    prefix_totals = exclusive_running_totals(
        blocks, keys, position, aggregates, span // fan_out, fan_out
    )
    tagged = rows.withColumns({"_block": block_id, "_is_own": F.lit(True)})
    unioned = tagged.unionByName(
        prefix_totals.withColumnRenamed(position, "_block"), allowMissingColumns=True
    )
    result = with_running_totals(
        unioned, [*keys, "_block"], F.col("_is_own"), column(position)
    )
    return result.filter("_is_own").drop("_block", "_is_own")


def number_rows(
    rows: DataFrame,
    keys: Sequence[str],
    bucket: Column,
    order_by: Column | str,
    output_column: str,
    pruned_rows: DataFrame | None = None,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Number the rows of each non-null key from 1, without shuffling a whole key to one task.

    The integer ``bucket`` must split a key's rows into ranges of bounded size and be non-decreasing
    in ``order_by``. Rows are numbered within their bucket, and :func:`exclusive_running_totals`
    turns bucket sizes into offsets, so buckets may be as small as one row. The bucket span is
    computed eagerly. Sizes and span come from ``pruned_rows`` if provided, which must hold the same
    rows with only the required columns.
    """
    rows_to_count = rows if pruned_rows is None else pruned_rows
    sizes = rows_to_count.groupBy(*keys, bucket.alias("_stretch")).agg(
        F.count("*").alias("_start")
    )
    span = estimate_max_span(rows_to_count, keys, bucket)
    offsets = exclusive_running_totals(
        sizes, keys, "_stretch", {"_start": F.sum}, span, fan_out
    )
    window = Window.partitionBy(*keys, "_stretch").orderBy(order_by)
    row_number = F.coalesce("_start", F.lit(0)) + F.row_number().over(window)
    joined = rows.withColumn("_stretch", bucket).join(offsets, [*keys, "_stretch"])
    return joined.withColumn(output_column, row_number).select(
        *map(column, rows.columns), output_column
    )
