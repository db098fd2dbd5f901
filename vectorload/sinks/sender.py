"""Per-task send loop: split objects into batches, send them, and retry failures.

The loop tracks objects by id and does not read their payloads, which stay in Arrow memory from
Spark to the client.
"""

from __future__ import annotations

import contextlib
import itertools
import time
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext

from vectorload.errors import DeliveryError
from vectorload.functions.faults import HAS_ERRORS_COLUMN, REJECT_COLUMN
from vectorload.sinks.client import Client, get_object_ids

# Receipt outcomes. REPLACED marks an unsent row superseded by a newer row with the same id.
OK = "ok"
OBJECT_ERROR = "object_error"
REQUEST_ERROR = "request_error"
REPLACED = "replaced"

# Retryable transport or target errors. Any other exception indicates a bug and is not retried.
REQUEST_EXCEPTIONS = (OSError, DeliveryError)

# Objects with different values in this column are never sent in the same request.
REQUEST_GROUP = "request_group"

# A receipt consists of the request result fields and the columns passed through from the object.
RESULT_SCHEMA = pa.schema(
    [
        ("run_id", pa.int64()),
        ("task_no", pa.int32()),
        ("batch_no", pa.int32()),
        ("batch_in_group", pa.int32()),
        ("attempt_no", pa.int32()),
        ("outcome", pa.string()),
        ("error_text", pa.string()),
        ("paused", pa.bool_()),
        ("logged_at", pa.timestamp("us")),
    ]
)
PASSTHROUGH_COLUMNS = ["class_name", "tenant_name", "object_id", "trace"]


class Batch(NamedTuple):
    """A batch, numbered within its task and its request group.

    ``rows`` and ``replaced`` index into a chunk: the rows to send and the dropped duplicates.
    """

    number: int
    number_in_group: int
    rows: list[int]
    replaced: list[int]


class SendResult(NamedTuple):
    """The rows of one request that share the same outcome and error."""

    batch: Batch
    rows: list[int]
    attempt_no: int
    outcome: str
    error_text: str | None = None
    paused: bool = False


def split_into_batches(
    chunks: Iterable[pa.RecordBatch], size: int
) -> Iterator[tuple[pa.RecordBatch, list[Batch]]]:
    """Split a task's rows into batches of up to ``size`` distinct ids.

    Each batch is deduplicated by id, keeping the last row. If rows are versioned, the last row
    with the highest version is kept, with nulls sorting lowest.

    A batch that is still open at the end of a chunk carries over to the next one. It is also
    emitted without rows for the current chunk, so the rows replaced so far can be reported.
    """
    batch_no, batch_in_group, carryover = 1, 1, None
    for chunk in chunks:
        if carryover:
            chunk = pa.concat_batches([carryover, chunk])
        batches = []
        row_by_id = {}
        replaced = []
        current_group = None
        groups = chunk[REQUEST_GROUP].to_numpy().tolist()
        versions = None
        if "version" in chunk.schema.names:
            versions = chunk["version"].fill_null(-(2**63)).to_numpy().tolist()
        for row, (group, object_id) in enumerate(zip(groups, get_object_ids(chunk))):
            if row_by_id and (len(row_by_id) == size or group != current_group):
                batches.append(
                    Batch(batch_no, batch_in_group, list(row_by_id.values()), replaced)
                )
                batch_no = batch_no + 1
                batch_in_group = batch_in_group + 1 if group == current_group else 1
                row_by_id, replaced = {}, []
            if object_id in row_by_id:
                if versions and versions[row] < versions[row_by_id[object_id]]:
                    replaced.append(row)
                    continue
                replaced.append(row_by_id.pop(object_id))
            row_by_id[object_id], current_group = row, group
        yield chunk, [*batches, Batch(batch_no, batch_in_group, [], replaced)]
        carryover = chunk.take(list(row_by_id.values())) if row_by_id else None
    if carryover:
        yield carryover, [
            Batch(batch_no, batch_in_group, list(range(len(carryover))), [])
        ]


@dataclass(frozen=True)
class Sender:
    """Sends one task's objects and yields a receipt for each object in each request.

    Request errors and object errors share one ``retries`` budget per batch. A failed request is
    retried after a pause; after object errors, only the failed objects are retried, immediately.
    Once retries are exhausted, the sender continues with the next batch unless ``stop_on_failure``
    is set. If it stops and ``raise_on_failure`` is set, it also fails the task.
    """

    connect: Callable[[], Client]
    run_id: int
    batch_size: int
    retries: int
    pause: float
    consistency_level: str | None
    stop_on_failure: bool
    raise_on_failure: bool

    def __call__(self, chunks: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (receipts for receipts in self._by_chunk(chunks) if receipts)

    def beside_rejects(
        self, chunks: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Send the valid rows and pass through the ``REJECT_COLUMN`` of the invalid ones.

        Each output row has either a ``receipt`` struct or a ``REJECT_COLUMN`` value. All rejects
        are emitted, even if the sender stops early.
        """
        rejects, output_types = [], {}

        def filter_valid_rows() -> Iterator[pa.RecordBatch]:
            for chunk in chunks:
                passthrough_fields = [
                    (n, chunk[n].type)
                    for n in PASSTHROUGH_COLUMNS
                    if n in chunk.schema.names
                ]
                output_types["receipt"] = pa.struct(
                    [*RESULT_SCHEMA, *passthrough_fields]
                )
                output_types[REJECT_COLUMN] = chunk[REJECT_COLUMN].type
                rejects.append(chunk[REJECT_COLUMN].filter(chunk[HAS_ERRORS_COLUMN]))
                yield chunk.drop_columns([HAS_ERRORS_COLUMN, REJECT_COLUMN]).filter(
                    pc.invert(chunk[HAS_ERRORS_COLUMN])
                )

        def build_output_batch(name: str, values: pa.Array) -> pa.RecordBatch:
            null_columns = {
                column: pa.nulls(len(values), dtype)
                for column, dtype in output_types.items()
            }
            return pa.record_batch(null_columns | {name: values})

        valid_chunks = filter_valid_rows()
        for receipts in itertools.chain(
            self._by_chunk(valid_chunks), (None for _ in valid_chunks)
        ):
            if receipts:
                yield build_output_batch("receipt", receipts.to_struct_array())
            while rejects:
                yield build_output_batch(REJECT_COLUMN, rejects.pop())

    def _by_chunk(
        self, chunks: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch | None]:
        client, failures = None, []
        with contextlib.ExitStack() as stack:
            for chunk, batches in split_into_batches(chunks, self.batch_size):
                result_log = []
                for batch in batches:
                    if batch.replaced:
                        result_log.append(
                            (
                                SendResult(batch, batch.replaced, 0, REPLACED),
                                time.time_ns(),
                            )
                        )
                    if not batch.rows:
                        continue
                    client = client or stack.enter_context(
                        contextlib.closing(self.connect())
                    )
                    for result in self._deliver(client, chunk, batch):
                        result_log.append((result, time.time_ns()))
                        if self.stop_on_failure and self._is_final_failure(result):
                            failures.append(result)
                    if failures:
                        break
                yield self._receipts(chunk, result_log) if result_log else None
                if failures:
                    break
            if client:
                client.finish()
        if failures and self.raise_on_failure:
            ids = get_object_ids(chunk)
            failed_objects = [
                (ids[row], result.error_text)
                for result in failures
                for row in result.rows
            ]
            raise DeliveryError(format_failures(failed_objects))

    def _deliver(
        self, client: Client, chunk: pa.RecordBatch, batch: Batch
    ) -> Iterator[SendResult]:
        pending_rows = batch.rows
        for attempt in range(1, self.retries + 2):
            objects = _take_rows(chunk, pending_rows)
            try:
                errors_by_id = client.send(objects, self.consistency_level)
            except REQUEST_EXCEPTIONS as error:
                will_retry = attempt <= self.retries
                yield SendResult(
                    batch,
                    pending_rows,
                    attempt,
                    REQUEST_ERROR,
                    str(error) or repr(error),
                    will_retry,
                )
                if will_retry:
                    time.sleep(self.pause)
                continue
            accepted_rows, rows_by_error = pending_rows, defaultdict(list)
            if errors_by_id:
                accepted_rows = []
                for row, object_id in zip(pending_rows, get_object_ids(objects)):
                    (
                        rows_by_error[errors_by_id[object_id]]
                        if object_id in errors_by_id
                        else accepted_rows
                    ).append(row)
            if accepted_rows:
                yield SendResult(batch, accepted_rows, attempt, OK)
            for error_text, failed_rows in rows_by_error.items():
                yield SendResult(batch, failed_rows, attempt, OBJECT_ERROR, error_text)
            pending_rows = sorted(
                row for failed_rows in rows_by_error.values() for row in failed_rows
            )
            if not pending_rows:
                return

    def _is_final_failure(self, result: SendResult) -> bool:
        return result.outcome != OK and result.attempt_no > self.retries

    def _receipts(
        self, chunk: pa.RecordBatch, result_log: list[tuple[SendResult, int]]
    ) -> pa.RecordBatch:
        task = TaskContext.get()
        task_key = (self.run_id, task.partitionId() if task else 0)
        records = [
            (
                *task_key,
                batch.number,
                batch.number_in_group,
                *outcome_fields,
                timestamp_ns // 1000,
            )
            for (batch, _, *outcome_fields), timestamp_ns in result_log
        ]
        row_indices = [result.rows for result, _ in result_log]
        results = pa.record_batch(list(map(list, zip(*records))), schema=RESULT_SCHEMA)
        row_results = results.take(
            np.repeat(np.arange(len(row_indices)), list(map(len, row_indices)))
        )
        passthrough = chunk.select(
            [name for name in PASSTHROUGH_COLUMNS if name in chunk.schema.names]
        )
        objects = passthrough.take(np.concatenate(row_indices))
        names = row_results.schema.names + objects.schema.names
        return pa.record_batch(row_results.columns + objects.columns, names=names)


def _take_rows(chunk: pa.RecordBatch, indices: list[int]) -> pa.RecordBatch:
    """Select the rows at ascending ``indices``, using a zero-copy slice if they are contiguous."""
    is_contiguous = indices[-1] - indices[0] + 1 == len(indices)
    return (
        chunk.slice(indices[0], len(indices))
        if is_contiguous
        else chunk.take(np.array(indices))
    )


def format_failures(failures: Iterable[tuple[str, str | None]]) -> str:
    """Return a single-line message listing the failed ids grouped by error."""
    ids_by_error = defaultdict(list)
    for object_id, error_text in failures:
        ids_by_error[" ".join(str(error_text).split())].append(object_id)
    summary = "; ".join(f"{error} (ids {ids})" for error, ids in ids_by_error.items())
    return f"No retries are left for: {summary}"
