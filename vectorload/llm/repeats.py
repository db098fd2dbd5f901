"""Find the few rows with a duplicate hash among a very large number of small rows.

Most windows and shingles in a corpus are unique, and Spark's per-row overhead would exceed the cost
of computing them. Rows are therefore packed into one binary value per hash range for a single
shuffle, and only the duplicates are unpacked into Spark rows.

Two rows are enough to detect a duplicate, so a task sends at most two rows per hash and chunk to
that hash's bucket. The surplus rows are known duplicates and are salted across all tasks. This
limits skew: a hash found in a third of all documents puts about as much load on its bucket as a
partial aggregate would.
"""

from __future__ import annotations

import functools
import itertools
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from vectorload.llm.identity import DOC_KEY
from vectorload.llm.tasks import Columns, map_partitions
from vectorload.llm.words import split_bytes, flatten_bytes

# Target amount of input text per bucket. Each row corresponds to at least two bytes of text.
_BUCKET_TEXT_BYTES = 1 << 22
_MIN_BUCKETS = 1024
_CHUNK_ROWS = 1 << 19
# Sentinel bucket id for surplus rows, and the number of surplus rows per packed value.
_SURPLUS, _SURPLUS_ROWS = -1, 512

_PartitionFunc = Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]]


def estimate_bucket_count(docs: DataFrame) -> int:
    """Estimate a bucket count that keeps buckets small at one row per word. Scans ``docs``."""
    n_bytes = (
        docs.agg(F.sum(F.octet_length(F.col("text").cast("string")))).first()[0] or 0
    )
    return max(n_bytes // _BUCKET_TEXT_BYTES, _MIN_BUCKETS)


def find_duplicate_rows(
    docs: DataFrame,
    partition_fn: _PartitionFunc,
    schema: str,
    n_buckets: int,
    chunk_rows: int = _CHUNK_ROWS,
) -> DataFrame:
    """Return the rows of ``map_partitions(docs, partition_fn, schema)`` with a duplicate ``hash``.

    ``docs`` must contain the ``DOC_KEY`` columns. ``partition_fn`` must yield only non-null integer
    columns, including a ``hash`` of type long.
    """
    spark_schema = StructType.fromDDL(schema)
    record = np.dtype(
        [(f.name, f"<i{f.type.byte_width}") for f in to_arrow_schema(spark_schema)]
    )

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for chunk in _iter_chunks(partition_fn(batches), record, chunk_rows):
            yield from _pack_buckets(chunk, n_buckets)

    # Row order determines which rows are surplus, so sort to keep task retries deterministic.
    packed = map_partitions(
        docs.sortWithinPartitions(*DOC_KEY), pack, "bucket int, rows binary"
    )
    salt = F.when(F.col("bucket") == _SURPLUS, F.xxhash64("rows"))
    shuffled = packed.repartition("bucket", salt).sortWithinPartitions("bucket")
    return map_partitions(
        shuffled, functools.partial(_find_bucket_duplicates, record), spark_schema
    )


def _iter_chunks(
    batches: Iterable[Columns], record: np.dtype, chunk_rows: int
) -> Iterator[np.ndarray]:
    buffer, n_rows = [], 0
    for columns in batches:
        buffer.append(np.empty(len(columns[0]), record))
        for name, values in zip(record.names, columns):
            buffer[-1][name] = np.asarray(values)
        if (n_rows := n_rows + len(buffer[-1])) >= chunk_rows:
            yield np.concatenate(buffer)
            buffer, n_rows = [], 0
    if n_rows:
        yield np.concatenate(buffer)


def _pack_buckets(rows: np.ndarray, n_buckets: int) -> Iterator[Columns]:
    def pack_rows(indices: np.ndarray, starts: np.ndarray) -> pa.Array:
        return split_bytes(
            rows.take(indices).tobytes(),
            np.append(starts, len(indices)) * rows.itemsize,
        )

    order = np.argsort(rows["hash"], kind="stable")
    hashes = rows["hash"][order]
    is_surplus = np.zeros(len(rows), bool)
    is_surplus[2:] = hashes[2:] == hashes[:-2]
    buckets = ((hashes[~is_surplus] >> 32) + 2**31) * n_buckets >> 32
    starts = np.flatnonzero(np.diff(buckets, prepend=-1))
    yield [buckets[starts], pack_rows(order[~is_surplus], starts)]
    starts = np.arange(0, is_surplus.sum(), _SURPLUS_ROWS)
    if len(starts):
        yield [np.full(len(starts), _SURPLUS), pack_rows(order[is_surplus], starts)]


def _find_bucket_duplicates(
    record: np.dtype, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for bucket, group in itertools.groupby(
        _iter_buckets(batches), lambda item: item[0]
    ):
        payloads = (payload for _, payload in group)
        for payload in payloads if bucket == _SURPLUS else [b"".join(payloads)]:
            rows = np.frombuffer(payload, record)
            if bucket != _SURPLUS:
                order = np.argsort(rows["hash"])
                equals_next = np.diff(rows["hash"][order]) == 0
                rows = rows.take(
                    order[np.append(equals_next, False) | np.append(False, equals_next)]
                )
            if len(rows):
                yield [np.ascontiguousarray(rows[name]) for name in record.names]


def _iter_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, bytes]]:
    for batch in filter(len, batches):
        content, offsets = flatten_bytes(batch["rows"])
        buckets, first_indices = np.unique(
            batch["bucket"].to_numpy(), return_index=True
        )
        bounds = np.append(offsets[first_indices], offsets[-1]).tolist()
        for bucket, start, end in zip(buckets.tolist(), bounds, bounds[1:]):
            yield bucket, content[start:end]
