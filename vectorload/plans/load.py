"""The batch load pipeline: conform, encode, quarantine, deduplicate and send."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F

from vectorload import storage
from vectorload.errors import InvalidRowsError, OptionError
from vectorload.functions.faults import HAS_ERRORS_COLUMN, REJECT_COLUMN
from vectorload.operators.objects import (
    accepted,
    fail_on_invalid,
    build_objects,
    get_latest_objects,
    rejected,
    with_rejects_inline,
)
from vectorload.options import LoadOptions, Roles, require_append
from vectorload.sinks.delivery import (
    MAX_IDS_IN_ERRORS,
    Delivery,
    deliver,
    fetch_class_definition,
    new_run_id,
    to_requests,
)


def load(
    rows: DataFrame,
    options: Mapping[str, Any] | None = None,
    /,
    mode: str = "append",
    **more: Any,
) -> Delivery:
    """Append ``rows`` to a class in the target and return the delivery result.

    The class defines the required columns and types. Invalid rows go to the ``quarantine`` table
    in the same pass that sends the valid ones. Without a quarantine, an extra validation pass fails
    the load on any invalid row before anything is sent; if ``checkFirst`` is false, the load fails
    when it reaches the row instead. There is no shuffle unless ``orderBy`` enables deduplication.
    """
    require_append(mode)
    parsed_options = LoadOptions.of(options, **more)
    return deliver(
        prepare_for_delivery(plan_objects(rows, parsed_options), parsed_options),
        parsed_options,
    )


def prepare(
    rows: DataFrame, options: Mapping[str, Any] | None = None, /, **more: Any
) -> DataFrame:
    """Convert a table or stream to objects for the ``vectorload`` data source, in the JVM.

    Evaluation is lazy. An invalid row fails the task that reads it.
    """
    parsed_options = LoadOptions.of(options, **more)
    if parsed_options.quarantine:
        raise OptionError(
            "Prepared rows have no quarantine; write the raw rows, or use load"
        )
    if rows.isStreaming and (
        parsed_options.roles.order_by or parsed_options.roles.tenant_column
    ):
        raise OptionError(
            "On a stream, orderBy and tenantColumn need vectorload.load_stream"
        )
    return to_requests(
        deduplicate_by_id(
            fail_on_invalid(plan_objects(rows, parsed_options)), parsed_options.roles
        ),
        parsed_options,
    )


def plan_objects(rows: DataFrame, options: LoadOptions) -> DataFrame:
    """Build the objects DataFrame from ``rows``, using the target's class definition."""
    return build_objects(
        rows, fetch_class_definition(rows.sparkSession, options), options.roles
    )


def prepare_for_delivery(objects: DataFrame, options: LoadOptions) -> DataFrame:
    """Prepare ``objects`` for ``deliver``, keeping rejects inline if a quarantine is configured."""
    if options.quarantine:
        return with_rejects_inline(objects, options.roles.order_by)
    valid_objects, _ = validate_objects(objects, options)
    return deduplicate_by_id(valid_objects, options.roles)


def validate_objects(objects: DataFrame, options: LoadOptions) -> tuple[DataFrame, int]:
    """Quarantine or fail on invalid rows. Returns the valid objects and the quarantined count."""
    if options.quarantine is None and not options.check_first:
        return fail_on_invalid(objects), 0
    return accepted(objects), quarantine_rejects(rejected(objects), options)


class ValidatedKeys(NamedTuple):
    """The valid (``sendable``) objects, their saved ``keys``, and the ``rejected`` row count."""

    sendable: DataFrame
    keys: DataFrame
    rejected: int


def validate_and_save_keys(
    objects: DataFrame,
    options: LoadOptions,
    keys: Sequence[Column | str],
    scratch: storage.Scratch,
) -> ValidatedKeys:
    """Like :func:`validate_objects`, for loads that plan from ``keys`` before reading payloads.

    A single pass finds the rejects and writes the keys of the valid rows to ``scratch``, where
    planning can read them repeatedly.
    """
    if options.quarantine is None and not options.check_first:
        valid_objects = fail_on_invalid(objects)
        return ValidatedKeys(
            valid_objects, scratch.save(valid_objects.select(*keys)), 0
        )
    if options.quarantine is None:
        staged = scratch.save(objects.select(*keys, HAS_ERRORS_COLUMN))
        # Rows attached to the error must outlive the scratch folder, so read them from the source.
        rejected_count = (
            0
            if staged.filter(HAS_ERRORS_COLUMN).isEmpty()
            else quarantine_rejects(rejected(objects), options)
        )
    else:
        staged = scratch.save(
            with_rejects_inline(objects).select(*keys, HAS_ERRORS_COLUMN, REJECT_COLUMN)
        )
        rejected_count = quarantine_rejects(
            staged.filter(HAS_ERRORS_COLUMN).select(f"{REJECT_COLUMN}.*"), options
        )
    return ValidatedKeys(
        accepted(objects),
        staged.filter(~F.col(HAS_ERRORS_COLUMN)).drop(HAS_ERRORS_COLUMN, REJECT_COLUMN),
        rejected_count,
    )


def deduplicate_by_id(objects: DataFrame, roles: Roles) -> DataFrame:
    """Return the latest of the accepted ``objects`` per id if ``orderBy`` is set, otherwise all."""
    return get_latest_objects(objects, roles.order_by) if roles.order_by else objects


def quarantine_rejects(
    rejects: DataFrame, options: LoadOptions, part: str | None = None
) -> int:
    """Quarantine rejected rows and return their count. Without a quarantine, raise on any reject.

    The write is idempotent: if the partition ``part`` already exists, skip it and return 0.
    """
    if options.quarantine is None:
        if (
            sample := rejects.select("object_id", "faults")
            .sort("object_id")
            .take(MAX_IDS_IN_ERRORS)
        ):
            raise InvalidRowsError(
                f"Cannot send some rows, such as {_format_rejects(sample)}", rejects
            )
        return 0
    observation = Observation()
    observed = rejects.observe(observation, F.count("*").alias("rows"))
    is_new = storage.write_once(
        observed, options.quarantine, f"part={part or new_run_id()}"
    )
    return observation.get["rows"] if is_new else 0


def _format_rejects(rejects: list[Row]) -> str:
    return "; ".join(
        f"id {row.object_id!r} ({', '.join(f'{f.column_name}: {f.reason}' for f in row.faults)})"
        for row in rejects
    )


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    """Read the rejected rows of all loads that used this quarantine; see ``objects.rejected``."""
    return spark.read.parquet(path).drop("part")
