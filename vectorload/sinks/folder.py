"""Client that writes to a file-based object table instead of a database."""

from __future__ import annotations

import contextlib
import json
import time
import uuid
import zlib
from collections import defaultdict
from collections.abc import Mapping
from typing import Any
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import TaskContext

from vectorload.errors import SchemaMismatchError
from vectorload.operators.objects import VECTOR_COLUMNS
from vectorload.options import Connection
from vectorload.sinks.client import COLUMNAR_FORMAT, Client
from vectorload.sinks.staging import StagingArea
from vectorload.storage import arrow_location

# Number of hash buckets (partition directories) per class, regardless of the tenant count.
TENANT_BUCKETS = 8

_STORED_COLUMNS = [
    "tenant_name",
    "object_id",
    "properties_json",
    *VECTOR_COLUMNS,
    "version",
]
# Approximate memory overhead of a buffered request, excluding its data.
_REQUEST_BYTES = 2 << 10


def tenant_bucket(tenant: str | None) -> int:
    return zlib.crc32((tenant or "").encode()) % TENANT_BUCKETS


class FolderClient(Client):
    """Appends each request's objects to Parquet files that ``ObjectTable`` reads.

    A task's files become visible when it finishes, under names that depend only on the run and
    the partition. A failed task leaves no visible output, and a rerun task overwrites its own
    files.

    Requests are buffered until they reach ``buffer_bytes``, then flushed as one row group per
    file. This bounds a task's memory use regardless of how many objects it sends.
    """

    request_format = COLUMNAR_FORMAT
    keeps_versions = True
    buffer_bytes = 16 << 20

    def __init__(self, connection: Connection, run_id: int):
        super().__init__(connection, run_id)
        self._files, self._root = arrow_location(connection.path)
        self._folder, self._part = self._root, None
        self._unfinished_name = f"_unfinished-{uuid.uuid4().hex}"
        self._writers: dict[str, pq.ParquetWriter] = {}
        self._buffered: dict[str, list[tuple[pa.RecordBatch, int]]] = defaultdict(list)
        self._buffered_bytes = 0
        self._clock = 0

    def create_class(self, class_schema: Mapping[str, Any]) -> None:
        """Store a class schema if it does not exist yet. Existing schemas are immutable."""
        if (existing_schema := self.get_class(class_schema["class"])) is not None:
            if existing_schema != class_schema:
                raise SchemaMismatchError(
                    f"{class_schema['class']} exists with other properties"
                )
            return
        self._files.create_dir(f"{self._root}/_classes")
        with self._files.open_output_stream(
            self._class_file(class_schema["class"])
        ) as file:
            file.write(json.dumps(class_schema, indent=2).encode())

    def get_class(self, name: str) -> Mapping[str, Any] | None:
        try:
            with self._files.open_input_stream(self._class_file(name)) as file:
                return json.loads(file.read())
        except FileNotFoundError:
            return None

    def send(
        self, objects: pa.RecordBatch, consistency_level: str | None
    ) -> Mapping[str, str]:
        # Flush first, so that a request that fails on the flush is not also left in the buffer.
        if self._buffered_bytes >= self.buffer_bytes:
            self._write_buffered()
        class_name = quote(objects["class_name"][0].as_py(), safe="")
        bucket = tenant_bucket(objects["tenant_name"][0].as_py())
        partition_dir = f"{self._folder}/class_name={class_name}/tenant_bucket={bucket}"
        self._clock = max(self._clock + 1, time.time_ns() // 1000)
        projected = objects.select(
            [name for name in _STORED_COLUMNS if name in objects.schema.names]
        )
        # The request may be a slice. Copy it so the parent batch's memory can be released.
        batch_copy = pa.concat_batches([projected])
        self._buffered[partition_dir].append((batch_copy, self._clock))
        self._buffered_bytes += batch_copy.get_total_buffer_size() + _REQUEST_BYTES
        return {}

    def finish(self) -> None:
        self._write_buffered()
        task = TaskContext.get()
        part_id = self._part or f"{self.run_id}-{task.stageId()}-{task.partitionId()}"
        for partition_dir in list(self._writers):
            self._writers[partition_dir].close()
            self._files.move(
                f"{partition_dir}/{self._unfinished_name}",
                f"{partition_dir}/run-{part_id}.parquet",
            )
            del self._writers[partition_dir]

    def close(self) -> None:
        for partition_dir, writer in self._writers.items():
            with contextlib.suppress(OSError):
                writer.close()
                self._files.delete_file(f"{partition_dir}/{self._unfinished_name}")

    def stage(self, attempt_id: str, part_id: str) -> None:
        self._folder, self._part = (
            StagingArea(self.connection.path, attempt_id).folder,
            part_id,
        )

    def commit(self, attempt_id: str) -> None:
        StagingArea(self.connection.path, attempt_id).publish()

    def abort(self, attempt_id: str) -> None:
        StagingArea(self.connection.path, attempt_id).discard()

    def _class_file(self, name: str) -> str:
        return f"{self._root}/_classes/{quote(name, safe='')}.json"

    def _write_buffered(self) -> None:
        for partition_dir in list(self._buffered):
            batches, timestamps = zip(*self._buffered[partition_dir])
            stored_at = np.repeat(timestamps, [len(batch) for batch in batches])
            table = (
                pa.Table.from_batches(batches)
                .combine_chunks()
                .append_column("stored_at", pa.array(stored_at, pa.timestamp("us")))
                .append_column("run_id", pa.array(np.full(len(stored_at), self.run_id)))
            )
            if partition_dir not in self._writers:
                self._files.create_dir(partition_dir)
                self._writers[partition_dir] = pq.ParquetWriter(
                    f"{partition_dir}/{self._unfinished_name}",
                    table.schema,
                    self._files,
                    use_dictionary=["tenant_name", "stored_at", "run_id"],
                    write_statistics=["tenant_name", "object_id", "run_id"],
                )
            self._writers[partition_dir].write_table(table)
            del self._buffered[partition_dir]
        self._buffered_bytes = 0
