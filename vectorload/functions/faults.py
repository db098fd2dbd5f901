"""Validation errors that prevent a row from being sent.

Validation adds two columns. ``ERRORS_COLUMN`` lists a row's errors as (column_name, reason)
structs, and ``HAS_ERRORS_COLUMN`` flags rows with any errors. Filters use the flag because it is
a simple predicate that Spark can push down to the scan.
"""

from __future__ import annotations

import functools
import operator
from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

ERRORS_COLUMN = "_faults"
HAS_ERRORS_COLUMN = "_is_faulty"
VALIDATION_COLUMNS = [ERRORS_COLUMN, HAS_ERRORS_COLUMN]
# Holds an invalid row's quarantine record when valid and invalid rows share a DataFrame.
REJECT_COLUMN = "_reject"


class ValidationCheck(NamedTuple):
    """A column check that reports ``reason`` where ``fails`` is true. ``fails`` must not be null."""

    fails: Column
    column_name: str
    reason: Column | str


def build_validation_columns(
    checks: Iterable[ValidationCheck], add_to_earlier: bool = False
) -> dict[str, Column]:
    """Return the error array and error flag expressions, keyed by column name."""
    no_errors = F.expr(
        "CAST(array() AS array<struct<column_name:string,reason:string>>)"
    )
    error_arrays, error_flags = (
        ([F.col(ERRORS_COLUMN)], [F.col(HAS_ERRORS_COLUMN)])
        if add_to_earlier
        else ([], [])
    )
    for is_invalid, column_name, reason in checks:
        error = F.struct(
            F.lit(column_name).alias("column_name"), F.lit(reason).alias("reason")
        )
        error_arrays.append(F.when(is_invalid, F.array(error)).otherwise(no_errors))
        error_flags.append(is_invalid)
    if not error_flags:
        return {ERRORS_COLUMN: no_errors, HAS_ERRORS_COLUMN: F.lit(False)}
    return {
        ERRORS_COLUMN: F.concat(*error_arrays),
        HAS_ERRORS_COLUMN: functools.reduce(operator.or_, error_flags),
    }
