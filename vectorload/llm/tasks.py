"""Running numpy code over a table's texts, a bounded slice at a time."""

from __future__ import annotations

import os
import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import Any, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType
from pyspark.sql.pandas.types import to_arrow_schema

# Task code travels with the tasks, so executors need not install the library.
cloudpickle.register_pickle_by_value(sys.modules[__package__])

# Working on a slice takes some tens of times its bytes. A longer text is a slice of its own.
SLICE_BYTES = 1 << 20
SLICE_ROWS = 1024

Columns = Sequence[np.ndarray | pa.Array | list]
Built = TypeVar("Built")


def plain_text() -> Column:
    """The ``text`` column as tasks get it: null is empty, and broken UTF-8 is replaced."""
    return F.make_valid_utf8(F.coalesce(F.col("text").cast("string"), F.lit(""))).alias(
        "text"
    )


def slice_batches(
    batches: Iterable[pa.RecordBatch],
    sized_by: str = "text",
    *,
    max_bytes: int = SLICE_BYTES,
    max_rows: int = SLICE_ROWS,
) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in order, in slices that are small in the column ``sized_by``."""
    for batch in batches:
        ends = np.cumsum(pc.binary_length(batch[sized_by]).to_numpy(), dtype=np.int64)
        first = 0
        while first < batch.num_rows:
            limit = (ends[first - 1] if first else 0) + max_bytes
            count = min(max(np.searchsorted(ends, limit, "right") - first, 1), max_rows)
            yield batch.slice(first, count)
            first += count


def map_partitions(
    rows: DataFrame,
    work: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str | StructType,
) -> DataFrame:
    """``mapInArrow`` for ``work`` that yields plain columns, in the order of ``schema``."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(struct)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in work(batches):
            typed = map(_to_arrow_array, columns, arrow_schema.types)
            yield pa.RecordBatch.from_arrays(list(typed), schema=arrow_schema)

    return rows.mapInArrow(run, struct)


def map_texts(
    docs: DataFrame,
    compute: Callable[[pa.Array], Columns],
    added: str,
    keep: Sequence[Column | str] = ("doc_id",),
) -> DataFrame:
    """Per row, the columns in ``keep`` and those that ``compute`` derives from its text.

    Each task works with its own copy of ``compute``, which may therefore remember things. An
    ``added`` column replaces a kept one of its name.
    """
    outputs = StructType.fromDDL(added)
    rows = docs.select(F.struct(*keep).alias("kept"), plain_text())
    kept = [
        f for f in rows.schema["kept"].dataType if f.name.lower() not in outputs.names
    ]

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for part in slice_batches(batches):
            yield [*(part["kept"].field(f.name) for f in kept), *compute(part["text"])]

    fields = [StructField(f.name, f.dataType) for f in (*kept, *outputs)]
    return map_partitions(rows, work, StructType(fields))


def get_or_build_per_worker(shared: Broadcast, build: Callable[[Any], Built]) -> Built:
    """What ``build`` makes of a broadcast's value. A worker keeps both between its tasks."""
    if not hasattr(shared, "built"):
        shared.built = build(shared.value)
    return shared.built


def _to_arrow_array(
    values: np.ndarray | pa.Array | list, kind: pa.DataType
) -> pa.Array:
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    return values.cast(kind) if isinstance(values, pa.Array) else pa.array(values, kind)


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """The path of a vocabulary file in ``folder``, by default the one in ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
