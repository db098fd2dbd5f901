"""The Spark stage that sends a DataFrame of objects to the target and records receipts."""

from __future__ import annotations

import contextlib
import functools
import importlib
import logging
import re
import sys
import time
from collections.abc import Iterator
from dataclasses import dataclass, replace

from py4j.protocol import Py4JJavaError
from pyspark import cloudpickle
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructField, StructType
from pyspark.sql.pandas.types import from_arrow_schema

from vectorload import storage
from vectorload.classes import ClassDefinition
from vectorload.errors import (
    ClassNotFoundError,
    DeliveryError,
    InvalidRowsError,
    LoadError,
    OptionError,
)
from vectorload.functions.faults import HAS_ERRORS_COLUMN, REJECT_COLUMN
from vectorload.operators.objects import (
    INVALID_ROW_MESSAGE,
    OBJECT_KEY,
    payload,
    vector_columns,
    with_generated_ids,
)
from vectorload.options import LoadOptions
from vectorload.sinks import sender
from vectorload.sinks.client import JSON_FORMAT, Client
from vectorload.sinks.folder import FolderClient
from vectorload.sinks.http import HttpClient
from vectorload.sinks.sender import REQUEST_GROUP, Sender

log = logging.getLogger(__name__)

# Maximum number of rows listed in an error message. The rest are in the receipts or quarantine.
MAX_IDS_IN_ERRORS = 20


@dataclass(frozen=True)
class Delivery:
    """Result of a single write. ``receipts`` reads this write's receipts, if they were saved."""

    run_id: int
    delivered: int
    failed: int
    rejected: int = 0
    receipts: DataFrame | None = None


def new_run_id() -> int:
    """Return a timestamp-based run id that sorts after those of earlier writes."""
    return time.time_ns()


def register_pickle_by_value() -> None:
    """Serialize this package's code with the tasks, so executors do not need it installed."""
    cloudpickle.register_pickle_by_value(sys.modules[__name__.partition(".")[0]])


def resolve_client_class(options: LoadOptions) -> type[Client]:
    """Resolve the ``client`` option, defaulting to the built-in client for ``path`` or ``host``."""
    if options.client is None:
        return FolderClient if options.connection.path else HttpClient
    if not isinstance(options.client, str):
        return options.client
    module, _, name = options.client.partition(":")
    try:
        return getattr(importlib.import_module(module), name)
    except (ImportError, AttributeError, ValueError) as error:
        raise OptionError(
            f"client must name an importable module:Class; {error}"
        ) from error


def qualify_target_path(spark: SparkSession, options: LoadOptions) -> LoadOptions:
    """Fully qualify the ``path`` option so tasks do not mistake it for a local directory."""
    if not options.connection.path:
        return options
    path = storage.resolve_path(spark, options.connection.path)
    return replace(options, connection=replace(options.connection, path=path))


def fetch_class_definition(
    spark: SparkSession, options: LoadOptions
) -> ClassDefinition:
    """Fetch the class definition from the target, once per load."""
    return fetch_class_definition_without_session(qualify_target_path(spark, options))


def fetch_class_definition_without_session(options: LoadOptions) -> ClassDefinition:
    """Like :func:`fetch_class_definition`, but any ``path`` must already be fully qualified."""
    try:
        with contextlib.closing(
            resolve_client_class(options)(options.connection, new_run_id())
        ) as client:
            raw_definition = client.get_class(options.class_name)
    except LoadError:
        raise
    except Exception as error:
        raise DeliveryError(
            f"Could not fetch class {options.class_name}: {error}"
        ) from error
    if raw_definition is None:
        raise ClassNotFoundError(f"The target has no class {options.class_name}")
    return ClassDefinition.from_dict(raw_definition)


def make_sender(options: LoadOptions, run_id: int) -> Sender:
    return Sender(
        connect=functools.partial(
            resolve_client_class(options), options.connection, run_id
        ),
        run_id=run_id,
        batch_size=options.batch_size,
        retries=options.retries,
        pause=options.retries_backoff,
        consistency_level=options.consistency_level,
        stop_on_failure=options.stop_on_failure,
        raise_on_failure=options.receipts is None,
    )


def to_requests(
    objects: DataFrame,
    options: LoadOptions,
    id_seed: int | None = None,
    is_mixed: bool = False,
) -> DataFrame:
    """Convert valid objects to sender input in the client's request format.

    Each request covers a single class and tenant, so objects are sorted by both if they have a
    tenant column or ``is_mixed`` is set. Input with a ``request_group`` column must already be
    partitioned and sorted in send order. For streams, id generation is left to the data source,
    because Spark would generate different ids on replay.
    """
    if options.roles.version and not resolve_client_class(options).keeps_versions:
        raise OptionError(
            "This target keeps what arrives last; use orderBy in place of version"
        )
    group_cols = ["class_name", "tenant_name"]
    if REQUEST_GROUP in objects.columns:
        group_cols.append(REQUEST_GROUP)
    elif options.send_tasks:
        objects = objects.repartition(options.send_tasks)
    if options.roles.tenant_column or is_mixed:
        objects = objects.sortWithinPartitions(*group_cols)
    # Generate ids after the last shuffle, so recomputation cannot move an id to another task.
    if not objects.isStreaming:
        objects = with_generated_ids(objects, id_seed)
    if resolve_client_class(options).request_format == JSON_FORMAT:
        body_cols = [payload(options.roles).alias("payload")]
    else:
        # Exclude unused vector columns: Spark takes quadratic time to convert consecutive null
        # arrays to Arrow.
        body_cols = ["properties_json", *vector_columns(options.roles)]
    if options.roles.version:
        body_cols.append("version")
    if options.receipts and "trace" in objects.columns:
        body_cols.append("trace")
    if REJECT_COLUMN in objects.columns:
        placeholder = _placeholder_value(objects.schema[REJECT_COLUMN].dataType)
        body_cols += [
            HAS_ERRORS_COLUMN,
            F.coalesce(REJECT_COLUMN, placeholder).alias(REJECT_COLUMN),
        ]
    # The sender only compares adjacent rows, so a 64-bit hash of the values is sufficient.
    request_group = F.xxhash64(*group_cols, F.isnull("tenant_name")).alias(
        REQUEST_GROUP
    )
    return objects.select(*OBJECT_KEY, *body_cols, request_group)


def _placeholder_value(data_type: DataType) -> Column:
    """Return an empty value of ``data_type`` that Spark can convert to Arrow efficiently."""
    if isinstance(data_type, StructType):
        return F.struct(
            *(_placeholder_value(f.dataType).alias(f.name) for f in data_type)
        )
    empty_expr = {ArrayType: "array()", MapType: "map()"}.get(type(data_type), "null")
    return F.expr(empty_expr).cast(data_type)


def deliver(
    objects: DataFrame,
    options: LoadOptions,
    *,
    id_seed: int | None = None,
    is_mixed: bool = False,
    with_replaced: bool = False,
) -> Delivery:
    """Send valid objects, generating any missing ids. Runs eagerly and only once.

    Receipts are written to a new partition of the ``receipts`` table. ``with_replaced`` also keeps
    a receipt for each row that was replaced within its batch. Rejects from
    ``objects.with_rejects_inline`` are written to a new partition of the ``quarantine`` in the same
    pass. Both outputs are complete even if the delivery then raises :class:`DeliveryError`.
    """
    spark, run_id = objects.sparkSession, new_run_id()
    options = qualify_target_path(spark, options)
    partition = f"part={run_id}"
    requests_df = to_requests(objects, options, id_seed, is_mixed)
    has_rejects = REJECT_COLUMN in requests_df.columns
    send = make_sender(options, run_id)
    # A failed task would lose its rejects, so defer the error until they are written.
    outcomes_df = _send_requests(
        requests_df, replace(send, raise_on_failure=False) if has_rejects else send
    )
    if not with_replaced:
        outcomes_df = outcomes_df.where(~F.col("outcome").eqNullSafe(sender.REPLACED))

    is_ok = F.col("outcome") == sender.OK
    is_reject = F.col("outcome").isNull()
    retries_exhausted = ~is_ok & (F.col("attempt_no") > options.retries)
    count_conditions = {
        "delivered": is_ok,
        "failed": retries_exhausted,
        "rejected": is_reject,
    }
    observation = Observation()
    sample_failure = F.min(
        F.when(retries_exhausted, F.struct("object_id", "error_text"))
    ).alias("failure")
    counts = [
        F.count_if(condition).alias(name)
        for name, condition in count_conditions.items()
    ]
    outcomes_df = outcomes_df.observe(observation, sample_failure, *counts)
    saved_receipts_df = None
    with _unwrap_task_errors(), contextlib.ExitStack() as stack:
        if has_rejects and options.receipts:
            outcomes_df = stack.enter_context(storage.Scratch(spark)).save(outcomes_df)
        if options.receipts:
            receipts_df = outcomes_df.where(~is_reject).drop(REJECT_COLUMN)
            saved_receipts_df = storage.write_table(
                receipts_df, f"{options.receipts}/{partition}"
            )
        if has_rejects:
            rejects_df = outcomes_df.where(is_reject).select(f"{REJECT_COLUMN}.*")
            storage.write_once(rejects_df, options.quarantine, partition)
        if not has_rejects and not options.receipts:
            outcomes_df.write.format("noop").mode("append").save()
    metrics = observation.get
    result = Delivery(
        run_id,
        **{name: metrics[name] for name in count_conditions},
        receipts=saved_receipts_df,
    )
    log.info(
        "Run %s delivered %s objects and failed %s",
        run_id,
        result.delivered,
        result.failed,
    )
    if result.failed and options.stop_on_failure:
        if saved_receipts_df is None:
            failure_message = sender.format_failures([metrics["failure"]])
            raise DeliveryError(
                f"{failure_message}. {result.failed} failed in all; receipts would name them"
            )
        failed_rows = (
            saved_receipts_df.where(retries_exhausted)
            .select("object_id", "error_text")
            .take(MAX_IDS_IN_ERRORS)
        )
        raise DeliveryError(
            f"{sender.format_failures(failed_rows)}. All are in {options.receipts}"
        )
    return result


def read_receipts(spark: SparkSession, path: str) -> DataFrame:
    """Read all receipts written to ``path``, with one row per object per request."""
    return spark.read.parquet(path).drop("part")


def _send_requests(requests_df: DataFrame, send: Sender) -> DataFrame:
    """Return the send receipts, plus one row per reject with only ``REJECT_COLUMN`` populated."""
    register_pickle_by_value()
    receipt_schema = _receipt_schema(requests_df.schema)
    if REJECT_COLUMN not in requests_df.columns:
        return requests_df.mapInArrow(send, receipt_schema)
    combined_schema = (
        StructType()
        .add("receipt", receipt_schema)
        .add(REJECT_COLUMN, requests_df.schema[REJECT_COLUMN].dataType)
    )
    return requests_df.mapInArrow(send.beside_rejects, combined_schema).select(
        "receipt.*", REJECT_COLUMN
    )


def _receipt_schema(request_schema: StructType) -> StructType:
    result_schema = from_arrow_schema(sender.RESULT_SCHEMA, prefer_timestamp_ntz=True)
    passthrough_fields = [
        request_schema[name]
        for name in sender.PASSTHROUGH_COLUMNS
        if name in request_schema.names
    ]
    return StructType(
        result_schema.fields
        + [StructField(f.name, f.dataType) for f in passthrough_fields]
    )


@contextlib.contextmanager
def _unwrap_task_errors() -> Iterator[None]:
    """Re-raise task errors wrapped by Spark as this library's own exception types."""
    try:
        yield
    except (PySparkException, Py4JJavaError) as error:
        if error_match := re.search(rf"\b{DeliveryError.__name__}: (.*)", str(error)):
            raise DeliveryError(error_match.group(1)) from error
        if error_match := re.search(rf"{INVALID_ROW_MESSAGE} \{{.*\}}", str(error)):
            raise InvalidRowsError(error_match.group()) from error
        raise
