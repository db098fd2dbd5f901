"""Idempotent streaming jobs that can be safely stopped, restarted or replayed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vectorload.jobs.classes import GAME, HEADLINE, PERSON, RAW_MESSAGE
from vectorload.jobs.inputs import ROUTES
from vectorload.jobs.tables import stream_topics
from vectorload.jobs.workspace import Workspace
from vectorload.operators.receipts import is_ok
from vectorload.plans.load import load
from vectorload.sources.topics import POSITION_COLUMNS
from vectorload.streaming.changes import forward_changes
from vectorload.streaming.messages import load_messages, route_messages
from vectorload.streaming.queries import AVAILABLE_NOW_TRIGGER

KEYED_ROUTES = {topic: ROUTES[topic] for topic in ("games", "people")}


def start_keyed_topics(workspace: Workspace, messages: DataFrame) -> StreamingQuery:
    """Start or resume loading the games and people topics, keeping the latest message per id."""
    workspace.target.create_classes(GAME, PERSON)
    options = workspace.options(quarantine=True, receipts=True, checkpoint="checkpoint")
    return route_messages(messages, KEYED_ROUTES, options | {"keep": "topic"})


def read_stored_messages(workspace: Workspace) -> DataFrame:
    """Return the stored message for each id, with that id's message count across all runs."""
    games, people = (
        workspace.traced(definition).select("object_id", "trace")
        for definition in (GAME, PERSON)
    )
    return games.union(people).select(
        "trace.topic",
        "object_id",
        "trace.shard_no",
        "trace.offset_no",
        "trace.sent_at",
        F.col("trace.row_count").alias("message_count"),
    )


def start_changed_messages(workspace: Workspace, messages: DataFrame) -> StreamingQuery:
    """Start or resume sending each message that differs from the previous one for its key."""
    workspace.target.create_classes(RAW_MESSAGE)
    trace_cols = [*POSITION_COLUMNS, "msg_key", "skipped_before"]
    options = workspace.options(RAW_MESSAGE, receipts=True)
    options |= {"idFrom": POSITION_COLUMNS, "keep": trace_cols, "checkFirst": False}
    return forward_changes(
        messages,
        lambda changed: load(changed.select(*trace_cols, "msg_value"), options),
        workspace.path("checkpoint"),
    )


def read_sent_messages(workspace: Workspace) -> DataFrame:
    """Return the messages sent by :func:`start_changed_messages`.

    Each row includes the number of unchanged messages skipped before it.
    """
    return workspace.receipts().filter(is_ok()).select("trace.*").distinct()


def stream_replay_with_stable_ids(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Load the bulletins twice, each time from a fresh checkpoint, without creating duplicates.

    Ids are derived from each message's position in the topic, so the replay overwrites the objects
    written by the first pass.
    """
    workspace = Workspace(spark, work_dir, HEADLINE)
    for checkpoint in ("first_pass", "second_pass"):
        load_messages(
            stream_topics(spark, data_dir, "bulletins"),
            workspace.options(HEADLINE, receipts=True, checkpoint=checkpoint),
            trigger=AVAILABLE_NOW_TRIGGER,
            idFrom=POSITION_COLUMNS,
            keep=["shard_no", "offset_no"],
        ).awaitTermination()
    return workspace.traced(HEADLINE).select("object_id", "trace.*", "properties.title")
