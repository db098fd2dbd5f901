"""Spark data source for loading through ``write.format`` and ``writeStream.format``.

Accepts raw rows, which its tasks conform to the class definition, or the output of ``prepare``,
which does the same in the JVM. No receipts are written: a batch that exhausts its retries fails
its task. The session's file system is not accessible, so paths must include a URI scheme.

Tasks stage their writes to an object table and to the quarantine. Staged data is published when
Spark commits the write or micro-batch, and deleted if Spark aborts it. File names and generated
ids are derived from the query, micro-batch and partition, so replays are idempotent.
"""

from __future__ import annotations

import contextlib
import functools
import hashlib
import re
import uuid
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.datasource import (
    DataSource,
    DataSourceArrowWriter,
    DataSourceStreamArrowWriter,
    WriterCommitMessage,
)

from vectorload.errors import InvalidRowsError, OptionError
from vectorload.operators.objects import INVALID_ROW_MESSAGE
from vectorload.options import LoadOptions, require_append
from vectorload.sinks.arrow_text import concat
from vectorload.sinks.client import Client
from vectorload.sinks.delivery import (
    resolve_client_class,
    fetch_class_definition_without_session,
    make_sender,
    new_run_id,
    register_pickle_by_value,
)
from vectorload.sinks.raw_rows import RawRowConverter
from vectorload.sinks.sender import REQUEST_GROUP
from vectorload.sinks.staging import StagingArea

FORMAT = "vectorload"

# Task-local properties in which Spark exposes the streaming query id and micro-batch id.
_MICRO_BATCH_PROPERTIES = ("sql.streaming.queryId", "streaming.sql.batchId")


def register(spark: SparkSession) -> None:
    """Register the ``vectorload`` format with a session."""
    register_pickle_by_value()
    spark.dataSource.register(TargetDataSource)


@dataclass
class _StagedCommitMessage(WriterCommitMessage):
    attempt: str


class _Writer:
    def __init__(self, options: LoadOptions, converter: RawRowConverter | None):
        self._options, self._raw_rows = options, converter
        self._sender = replace(
            make_sender(options, new_run_id()), raise_on_failure=True
        )
        self._attempt = uuid.uuid4().hex

    def _name(self) -> str:
        """Return an identifier for this write that is stable across attempts."""
        return str(self._sender.run_id)

    def write(self, iterator: Iterator[pa.RecordBatch]) -> _StagedCommitMessage:
        part_name = f"{self._name()}-{TaskContext.get().partitionId()}"
        send = replace(
            self._sender, connect=functools.partial(self._connect, part_name)
        )
        rng = np.random.default_rng(list(hashlib.sha256(part_name.encode()).digest()))
        with contextlib.ExitStack() as stack:
            batches = (
                self._converted(iterator, part_name, stack)
                if self._raw_rows
                else iterator
            )
            for _ in send(
                _fill_missing_ids(batch, rng) for batch in batches if len(batch)
            ):
                pass
        return _StagedCommitMessage(self._attempt)

    def _connect(self, part_name: str) -> Client:
        client = self._sender.connect()
        client.stage(self._attempt, part_name)
        return client

    def _converted(
        self,
        batches: Iterator[pa.RecordBatch],
        part_name: str,
        stack: contextlib.ExitStack,
    ) -> Iterator[pa.RecordBatch]:
        quarantine_writer = None
        for objects, rejects in map(self._raw_rows.convert, batches):
            if len(rejects):
                quarantine_writer = quarantine_writer or stack.enter_context(
                    self._quarantine(rejects, part_name)
                )
                quarantine_writer.write_batch(rejects)
            yield objects

    @contextlib.contextmanager
    def _quarantine(
        self, rejects: pa.RecordBatch, part_name: str
    ) -> Iterator[pq.ParquetWriter]:
        if not self._options.quarantine:
            first_reject = (
                rejects.select(["object_id", "faults"]).slice(0, 1).to_pylist()[0]
            )
            raise InvalidRowsError(f"{INVALID_ROW_MESSAGE} {first_reject}")
        staging = StagingArea(self._options.quarantine, self._attempt)
        partition_dir = f"{staging.folder}/part={self._name()}"
        temp_path = f"{partition_dir}/_unfinished-{uuid.uuid4().hex}"
        staging.files.create_dir(partition_dir)
        try:
            with pq.ParquetWriter(temp_path, rejects.schema, staging.files) as writer:
                yield writer
            staging.files.move(temp_path, f"{partition_dir}/{part_name}.parquet")
        finally:
            with contextlib.suppress(FileNotFoundError):
                staging.files.delete_file(temp_path)

    def _end(
        self, messages: Sequence[_StagedCommitMessage | None], is_committed: bool
    ) -> None:
        # A micro-batch is committed or aborted by a different writer instance than its tasks used.
        for attempt_id in {
            self._attempt,
            *(message.attempt for message in messages if message),
        }:
            if self._options.quarantine:
                staging = StagingArea(self._options.quarantine, attempt_id)
                (staging.publish if is_committed else staging.discard)()
            with contextlib.closing(self._sender.connect()) as client:
                (client.commit if is_committed else client.abort)(attempt_id)


class _BatchWriter(_Writer, DataSourceArrowWriter):
    def commit(self, messages: Sequence[_StagedCommitMessage | None]) -> None:
        self._end(messages, is_committed=True)

    def abort(self, messages: Sequence[_StagedCommitMessage | None]) -> None:
        self._end(messages, is_committed=False)


class _StreamWriter(_Writer, DataSourceStreamArrowWriter):
    def _name(self) -> str:
        return "-".join(
            map(TaskContext.get().getLocalProperty, _MICRO_BATCH_PROPERTIES)
        )

    def commit(
        self, messages: Sequence[_StagedCommitMessage | None], batchId: int
    ) -> None:
        self._end(messages, is_committed=True)

    def abort(
        self, messages: Sequence[_StagedCommitMessage | None], batchId: int
    ) -> None:
        self._end(messages, is_committed=False)


def _fill_missing_ids(
    objects: pa.RecordBatch, rng: np.random.Generator
) -> pa.RecordBatch:
    """Assign random UUIDs to objects without ids. Assumes ids are either all null or all set."""
    if not objects["object_id"].null_count:
        return objects
    octets = np.frombuffer(bytearray(rng.bytes(16 * len(objects))), np.uint8).reshape(
        -1, 16
    )
    octets[:, 6] = octets[:, 6] & 0x0F | 0x40
    octets[:, 8] = octets[:, 8] & 0x3F | 0x80
    hex_digits = np.frombuffer(octets.tobytes().hex().encode(), np.uint8).reshape(
        -1, 32
    )
    formatted_uuids = np.insert(hex_digits, [8, 12, 16, 20], ord("-"), axis=1).tobytes()
    columns = dict(zip(objects.schema.names, objects.columns))
    columns["object_id"] = pa.array(np.frombuffer(formatted_uuids, "S36")).cast(
        pa.string()
    )
    if "payload" in columns:
        payload_suffix = pc.binary_replace_slice(columns["payload"], 0, 1, '",')
        columns["payload"] = concat('{"id":"', columns["object_id"], payload_suffix)
    return pa.record_batch(columns)


class TargetDataSource(DataSource):
    """A write-only data source that supports only append mode."""

    @classmethod
    def name(cls) -> str:
        return FORMAT

    def writer(self, schema: StructType, overwrite: bool) -> DataSourceArrowWriter:
        return _BatchWriter(*self._plan(schema, overwrite))

    def streamWriter(
        self, schema: StructType, overwrite: bool
    ) -> DataSourceStreamArrowWriter:
        return _StreamWriter(*self._plan(schema, overwrite))

    def _plan(
        self, schema: StructType, overwrite: bool
    ) -> tuple[LoadOptions, RawRowConverter | None]:
        require_append("overwrite or complete" if overwrite else "append")
        raw_options = {
            key: value
            for key, value in self.options.items()
            if key.lower() != "queryname"
        }
        options = LoadOptions.of(raw_options)
        if options.receipts:
            raise OptionError(
                "The data source keeps no receipts; use vectorload.load for that"
            )
        for path in filter(None, [options.connection.path, options.quarantine]):
            if not re.match(r"\w+:", path):
                raise OptionError(
                    f"{path} would be local to each executor; give it a scheme"
                )
        if REQUEST_GROUP in schema.names:
            return options, None
        if options.send_tasks:
            raise OptionError(
                "sendTasks needs vectorload.prepare; or repartition the rows"
            )
        request_format = resolve_client_class(options).request_format
        return options, RawRowConverter(
            schema,
            fetch_class_definition_without_session(options),
            options.roles,
            request_format,
        )
