"""Column expressions for validating and comparing vectors."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def has_invalid_elements(vector: Column) -> Column:
    """Check whether a vector has a null, NaN or infinite element. False for a null vector."""
    # array_contains returns null if there is no match and the array contains a null. Unlike a
    # higher-order function, it supports codegen.
    has_nan, has_pos_inf, has_neg_inf = (
        F.array_contains(vector, x) for x in (math.nan, math.inf, -math.inf)
    )
    return vector.isNotNull() & F.coalesce(
        has_nan | has_pos_inf | has_neg_inf, F.lit(True)
    )


def is_zero(vector: Column) -> Column:
    """Check whether a vector is non-empty and contains only zeros."""
    min_and_max_are_zero = (F.array_min(vector) == 0) & (F.array_max(vector) == 0)
    return F.coalesce(min_and_max_are_zero, F.lit(False)) & ~has_invalid_elements(
        vector
    )


def has_null_vector(multi_vector: Column) -> Column:
    """Check whether a multi-vector is null or contains a null vector."""
    return F.flatten(multi_vector).isNull()


def max_abs_difference(left: Column, right: Column) -> Column:
    """Return the maximum element-wise absolute difference between two equal-length vectors."""
    abs_diffs = F.zip_with(
        left, right, lambda a, b: F.abs(a.cast("double") - b.cast("double"))
    )
    return F.array_max(abs_diffs)
