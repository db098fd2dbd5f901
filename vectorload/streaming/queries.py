"""Helpers for running ``foreachBatch`` streaming queries."""

from __future__ import annotations

import contextlib
from collections.abc import Callable, Iterator, Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from vectorload.errors import OptionError

# Trigger that processes all available data and then stops.
AVAILABLE_NOW_TRIGGER = {"availableNow": True}

# State holds one row per id, so store it in RocksDB rather than on the JVM heap.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def start_query(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    checkpoint: str | None,
    trigger: Mapping[str, Any] | None = None,
) -> StreamingQuery:
    """Start a query that calls ``process_batch`` on each micro-batch.

    The query runs in update mode, so batches contain new rows and changed aggregates.
    """
    if not checkpoint:
        raise OptionError("A streaming load needs a checkpointLocation")
    writer = stream_df.writeStream.foreachBatch(process_batch).outputMode("update")
    writer = writer.option("checkpointLocation", checkpoint)
    if trigger:
        writer = writer.trigger(**trigger)
    spark = stream_df.sparkSession
    # A query copies the session config at startup, so the settings can be unset afterwards.
    with filled_in(spark, _STATE_SETTINGS):
        return writer.start()


def get_query_id(batch: DataFrame) -> str:
    """Return a micro-batch's query id, which is stable for the lifetime of the checkpoint."""
    return batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")


@contextlib.contextmanager
def filled_in(spark: SparkSession, wanted: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply the ``wanted`` settings that are not already set on the session."""
    unset_keys = [key for key in wanted if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, wanted[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


@contextlib.contextmanager
def held(batch: DataFrame) -> Iterator[DataFrame]:
    """Persist a micro-batch for reuse across several writes, and unpersist it on exit."""
    batch.persist()
    try:
        yield batch
    finally:
        batch.unpersist()
