"""Tests for task memory usage when writing to an object table."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from vectorload.options import Connection
from vectorload.sinks.folder import FolderClient
from vectorload.sinks.sender import Sender

PAYLOAD_JSON = f'{{"title":"{"x" * 1000}"}}'


@pytest.fixture
def client(tmp_path):
    folder_client = FolderClient(Connection(path=str(tmp_path)), 1)
    folder_client.stage("attempt", "task")
    return folder_client


def chunk(ids, text=PAYLOAD_JSON):
    return pa.record_batch(
        {
            "class_name": ["Note"] * len(ids),
            "tenant_name": pa.nulls(len(ids), pa.string()),
            "object_id": ids,
            "properties_json": [text] * len(ids),
            "request_group": [0] * len(ids),
        }
    )


def measure_peak_memory(client, chunks, size):
    sender = Sender(lambda: client, 1, size, 0, 0, None, True, True)
    baseline_bytes = pa.total_allocated_bytes()
    return max(pa.total_allocated_bytes() - baseline_bytes for _ in sender(chunks))


def open_output_file(directory):
    (path,) = directory.rglob("*.parquet")
    return pq.ParquetFile(path)


def test_buffered_requests_do_not_retain_replaced_rows_in_memory(client, tmp_path):
    ids_by_chunk = [[f"{chunk_no}-{n}" for n in range(30)] for chunk_no in range(40)]
    chunks = (chunk([*ids, *["hot"] * 1000]) for ids in ids_by_chunk)
    assert measure_peak_memory(client, chunks, size=10) < 8 << 20
    stored = open_output_file(tmp_path).read()
    assert [i for i in stored["object_id"].to_pylist() if i != "hot"] == sum(
        ids_by_chunk, []
    )
    assert stored["properties_json"].unique().to_pylist() == [PAYLOAD_JSON]


def test_peak_memory_is_bounded_for_large_task(client, tmp_path):
    ids_by_chunk = [[f"{chunk_no}-{n}" for n in range(1000)] for chunk_no in range(80)]
    assert measure_peak_memory(client, map(chunk, ids_by_chunk), size=100) < 24 << 20
    stored = open_output_file(tmp_path).read(["object_id"])
    assert stored["object_id"].to_pylist() == sum(ids_by_chunk, [])


def test_small_requests_count_toward_buffer_limit(client, tmp_path):
    client.buffer_bytes, ids = 1 << 20, [str(n) for n in range(2000)]
    measure_peak_memory(client, [chunk(ids, "{}")], size=1)
    file = open_output_file(tmp_path)
    assert (
        max(file.metadata.row_group(n).num_rows for n in range(file.num_row_groups))
        < 1000
    )
    assert file.read()["object_id"].to_pylist() == ids
