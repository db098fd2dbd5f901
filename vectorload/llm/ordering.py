"""Global row numbering without moving all rows to a single partition."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vectorload.llm.words import lengths_to_offsets
from vectorload.storage import Scratch

# monotonically_increasing_id() stores the row index in these low bits and the partition id above.
_ROW_BITS = 33


def add_row_numbers(
    df: DataFrame, order_by: Sequence[str], scratch: Scratch
) -> tuple[DataFrame, int]:
    """Return ``df`` with a zero-based ``row_no`` ascending by ``order_by``, and the row count.

    Tied rows are numbered in arbitrary order and can be split across partitions. The driver
    collects one count per partition. The result is backed by a table in ``scratch``.
    """
    with Scratch(df.sparkSession) as staging:
        # Range partitioning scans the input again to sample boundaries, so materialize it first.
        staged_df = staging.save(
            df.withColumn("_place", F.monotonically_increasing_id())
        )
        sorted_df = staged_df.repartitionByRange(
            *order_by, "_place"
        ).sortWithinPartitions(*order_by, "_place")
        indexed_df = scratch.save(
            sorted_df.withColumn("_place", F.monotonically_increasing_id())
        )
    indexed_df = indexed_df.withColumn("_part", F.shiftright("_place", _ROW_BITS))
    partition_sizes = indexed_df.groupBy("_part").count().toArrow().sort_by("_part")
    offsets = lengths_to_offsets(partition_sizes["count"].to_numpy())
    partition_offsets = pa.table(
        {"_part": partition_sizes["_part"].to_numpy(), "_start": offsets[:-1]}
    )
    row_no = F.col("_start") + F.col("_place") % 2**_ROW_BITS
    joined_df = indexed_df.join(
        F.broadcast(df.sparkSession.createDataFrame(partition_offsets)), "_part"
    )
    return joined_df.select(*df.columns, row_no.alias("row_no")), int(offsets[-1])
