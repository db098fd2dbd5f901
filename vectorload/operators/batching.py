"""Split a shard into segments that can be sent in parallel without changing batch boundaries.

A task that reads a shard sequentially closes a batch once it holds a given number of distinct ids,
so each batch depends on all earlier ones. A *segment* is a sequence of whole batches, identified by
its first batch number. A sender that starts at a segment produces exactly the same batches as the
sequential task would.
"""

from __future__ import annotations

import functools
import itertools
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from vectorload.operators.groups import latest_by_key, number_rows
from vectorload.sources.topics import (
    POSITION_COLUMNS,
    SHARD_COLUMNS,
    OFFSET_RANGE_SIZE,
    offset_range_index,
)

SEGMENT_KEY = [*SHARD_COLUMNS, "first_batch_no"]

_OFFSET_RANGE_KEY = [*SHARD_COLUMNS, "stretch"]
_OFFSET_RANGE_FIELDS = [
    ("topic", pa.string()),
    ("shard_no", pa.int64()),
    ("stretch", pa.int64()),
]

# The first distinct ids of an offset range (the "stretch" column), each with the outcome if a batch
# closes at its first occurrence: how many more batches close in the range, and how many ids remain
# in the open batch. The remaining ids are a prefix of last_ids.
_SUMMARY_SCHEMA = pa.schema(
    [
        *_OFFSET_RANGE_FIELDS,
        ("joined", pa.list_(pa.int64())),
        ("first_ids", pa.list_(pa.string())),
        ("seen_at", pa.list_(pa.int64())),
        ("later_batches", pa.list_(pa.int64())),
        ("left_open", pa.list_(pa.int64())),
        ("last_ids", pa.list_(pa.string())),
    ]
)
# The offset after which a new segment starts in a range, if any, and the segments on either side.
# A range is idle if no batch closes in it or in the previous range.
_BOUNDARY_SCHEMA = pa.schema(
    [
        *_OFFSET_RANGE_FIELDS,
        *((name, pa.int64()) for name in ("cut_after", "before_cut", "after_cut")),
        ("is_idle", pa.bool_()),
    ]
)


def find_batch_boundaries(
    df: DataFrame,
    size: int,
    width: int = OFFSET_RANGE_SIZE,
    save: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Find where the first batch of ``size`` ids closes in each range of ``width`` offsets.

    ``df`` must have topic, shard_no, offset_no and object_id. A batch that is open at the start of
    a range can only close at the first occurrence of one of the range's first ``size`` distinct
    ids. Ranges are summarised in parallel for each of these candidates, and a single pass over each
    shard's summaries then selects the actual boundaries.

    Adjacent ranges are merged until they have ``width`` rows and share one boundary, so sparse
    offsets produce no more summaries than dense ones. Only positions and ids are shuffled. The
    summaries are read twice, so ``save`` can be used to materialise them first.
    """
    keys = df.select(
        *POSITION_COLUMNS, offset_range_index(width).alias("stretch"), "object_id"
    )
    ordered = keys.repartitionByRange(*_OFFSET_RANGE_KEY).sortWithinPartitions(
        *POSITION_COLUMNS
    )
    summarise = functools.partial(_summarise_offset_ranges, size=size, width=width)
    summaries = save(ordered.mapInArrow(summarise, from_arrow_schema(_SUMMARY_SCHEMA)))
    boundaries = (
        summaries.drop("joined")
        .repartition(*SHARD_COLUMNS)
        .sortWithinPartitions(*_OFFSET_RANGE_KEY)
        .mapInArrow(
            functools.partial(_compute_boundaries, size=size),
            from_arrow_schema(_BOUNDARY_SCHEMA),
        )
    )
    merged_ranges = boundaries.join(
        summaries.select(*_OFFSET_RANGE_KEY, "joined"), _OFFSET_RANGE_KEY
    )
    return merged_ranges.withColumn("stretch", F.explode("joined")).drop("joined")


def with_segments(
    df: DataFrame, boundaries: DataFrame, width: int = OFFSET_RANGE_SIZE
) -> DataFrame:
    """Add first_batch_no, which identifies each row's segment according to ``boundaries``.

    Any number of consecutive idle ranges belong to a single batch. Their rows are deduplicated to
    the latest per id, with an aggregated message_count and first_offset. This bounds a segment to
    three merged ranges of rows plus one row per id in a batch. ``boundaries`` is evaluated eagerly,
    and ``df`` is scanned only once if no range is idle.
    """
    with_range = df.withColumn("stretch", offset_range_index(width))
    is_after_boundary = F.col("offset_no") > F.col("cut_after")
    first_batch_no = F.when(is_after_boundary, F.col("after_cut")).otherwise(
        F.col("before_cut")
    )
    active_df, idle_df = (
        with_range.join(subset, _OFFSET_RANGE_KEY).select(
            *df.columns, first_batch_no.alias("first_batch_no")
        )
        for subset in (boundaries.where("NOT is_idle"), boundaries.where("is_idle"))
    )
    if boundaries.where("is_idle").isEmpty():
        return _as_single_messages(active_df)
    deduplicated = latest_by_key(
        idle_df,
        [*SEGMENT_KEY, "object_id"],
        ["offset_no"],
        message_count=F.count("*"),
        first_offset=F.min("offset_no"),
    )
    return _as_single_messages(active_df).unionByName(deduplicated)


def with_fixed_size_segments(
    df: DataFrame,
    size: int,
    width: int = OFFSET_RANGE_SIZE,
    positions: DataFrame | None = None,
) -> DataFrame:
    """Variant of :func:`with_segments` for unique ids, where a batch is simply ``size`` rows.

    Pass a DataFrame of the row ``positions`` to avoid an extra scan of ``df``.
    """
    n_batches = max(width // size, 1)
    range_index = offset_range_index(width)
    numbered = number_rows(
        df, SHARD_COLUMNS, range_index, "offset_no", "first_batch_no", positions
    )
    first_batch_no = F.expr(
        f"(first_batch_no - 1) div {size * n_batches} * {n_batches} + 1"
    )
    return _as_single_messages(numbered.withColumn("first_batch_no", first_batch_no))


def with_shard_segments(df: DataFrame) -> DataFrame:
    """Variant of :func:`with_segments` with one segment per shard, for order-sensitive targets."""
    return _as_single_messages(df.withColumn("first_batch_no", F.lit(1).cast("long")))


def _as_single_messages(df: DataFrame) -> DataFrame:
    one = F.lit(1).cast("long")
    return df.withColumns({"message_count": one, "first_offset": F.col("offset_no")})


def _summarise_offset_ranges(
    chunks: Iterable[pa.RecordBatch], size: int, width: int
) -> Iterator[pa.RecordBatch]:
    buffered, n_rows, previous_key = [], 0, None
    for chunk in chunks:
        start = end = 0
        keys = zip(
            *(
                chunk[name].to_numpy(zero_copy_only=False).tolist()
                for name in _OFFSET_RANGE_KEY
            )
        )
        for range_key, group in itertools.groupby(keys):
            is_full = n_rows >= width and range_key != previous_key
            if is_full or n_rows and range_key[:-1] != previous_key[:-1]:
                yield _summarise(
                    pa.Table.from_batches([*buffered, chunk[start:end]]), size
                )
                buffered, n_rows, start = [], 0, end
            group_size = len(list(group))
            end = end + group_size
            n_rows = n_rows + group_size
            previous_key = range_key
        buffered.append(chunk[start:])
    if n_rows:
        yield _summarise(pa.Table.from_batches(buffered), size)


def _summarise(ordered: pa.Table, size: int) -> pa.RecordBatch:
    # Dictionary codes are assigned in order of each id's first occurrence.
    encoded = ordered["object_id"].combine_chunks().dictionary_encode()
    codes = encoded.indices.to_numpy()
    first_rows = np.unique(codes, return_index=True)[1][:size]
    latest_codes = np.argsort(np.unique(codes[::-1], return_index=True)[1])[:size]

    ends, distinct_counts = _find_batch_ends(codes.tolist(), size)
    later_batches, open_id_counts = [], []
    for start in (first_rows + 1).tolist():
        n_closed = 0
        while distinct_counts[start] == size:
            start, n_closed = ends[start], n_closed + 1
        later_batches.append(n_closed)
        open_id_counts.append(distinct_counts[start])

    summary = {name: ordered[name][0].as_py() for name in _OFFSET_RANGE_KEY} | {
        "joined": ordered["stretch"].unique().to_numpy(),
        "first_ids": encoded.dictionary[:size].to_pylist(),
        "seen_at": ordered["offset_no"].take(first_rows).to_pylist(),
        "later_batches": later_batches,
        "left_open": open_id_counts,
        "last_ids": encoded.dictionary.take(latest_codes).to_pylist(),
    }
    return pa.RecordBatch.from_pylist([summary], _SUMMARY_SCHEMA)


def _find_batch_ends(codes: list[int], size: int) -> tuple[list[int], list[int]]:
    """Return the exclusive end index and distinct id count of a batch starting at each row.

    Both lists include an extra entry for a batch starting after the last row.
    """
    ends, distinct_counts = [], []
    counts, end, n_distinct = [0] * len(codes), 0, 0
    for code in codes:
        while n_distinct < size and end < len(codes):
            n_distinct += counts[codes[end]] == 0
            counts[codes[end]] += 1
            end += 1
        ends.append(end)
        distinct_counts.append(n_distinct)
        counts[code] -= 1
        n_distinct -= counts[code] == 0
    return [*ends, len(codes)], [*distinct_counts, 0]


def _compute_boundaries(
    summaries: Iterable[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    shard = None
    for chunk in summaries:
        boundaries = []
        for row_index in range(len(chunk)):
            (summary,) = chunk.slice(row_index, 1).to_pylist()
            if shard != (summary["topic"], summary["shard_no"]):
                shard = (summary["topic"], summary["shard_no"])
                open_ids = set()
                batch_no = 1
                segment = 1
                had_boundary = True
            boundary = {name: summary[name] for name in _OFFSET_RANGE_KEY} | {
                "before_cut": segment
            }
            for i, object_id in enumerate(summary["first_ids"]):
                open_ids.add(object_id)
                if len(open_ids) == size:
                    segment = batch_no + 1
                    batch_no = segment + summary["later_batches"][i]
                    open_ids = set(summary["last_ids"][: summary["left_open"][i]])
                    boundary |= {
                        "cut_after": summary["seen_at"][i],
                        "after_cut": segment,
                    }
                    break
            boundaries.append(
                boundary | {"is_idle": not had_boundary and "cut_after" not in boundary}
            )
            had_boundary = "cut_after" in boundary
        yield pa.RecordBatch.from_pylist(boundaries, _BOUNDARY_SCHEMA)
