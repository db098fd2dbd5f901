"""Streaming ingestion of JSON messages. See ``sources.topics`` for the message schema."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from vectorload.errors import OptionError
from vectorload.operators.messages import (
    Route,
    build_message_objects,
    build_routed_objects,
)
from vectorload.options import LoadOptions, require_append
from vectorload.sinks.delivery import fetch_class_definition
from vectorload.streaming.load import deliver_stream


def load_messages(
    messages: DataFrame,
    options: Mapping[str, Any] | None = None,
    /,
    output_mode: str = "append",
    trigger: Mapping[str, Any] | None = None,
    **extra_options: Any,
) -> StreamingQuery:
    """Start a query that loads messages into one class, using the same options as ``load_stream``.

    ``id`` and the vector options refer to JSON fields; ``orderBy``, ``keep`` and ``idFrom`` refer
    to message columns. Rejected messages are quarantined in full.
    """
    require_append(output_mode)
    load_options = LoadOptions.of(options, **extra_options)
    route = Route(
        fetch_class_definition(messages.sparkSession, load_options), load_options.roles
    )
    return deliver_stream(
        build_message_objects(messages, route), [load_options], trigger
    )


def route_messages(
    messages: DataFrame,
    routes: Mapping[str, Mapping[str, Any]],
    options: Mapping[str, Any],
    trigger: Mapping[str, Any] | None = None,
) -> StreamingQuery:
    """Start a query that routes a multi-topic stream to several classes, using one checkpoint.

    ``routes`` maps each topic to its className and column role options. ``options`` holds the
    remaining, shared options. Messages from topics without a route are rejected.
    """
    loads_by_topic = {
        topic: LoadOptions.of({**options, **route}) for topic, route in routes.items()
    }
    if len({load.roles.order_by for load in loads_by_topic.values()} - {()}) > 1:
        raise OptionError("Routes that have an orderBy must have the same one")
    trace_columns = tuple(
        dict.fromkeys(c for load in loads_by_topic.values() for c in load.roles.traced)
    )
    resolved_routes = {
        topic: Route(
            fetch_class_definition(messages.sparkSession, load),
            replace(load.roles, keep=trace_columns),
        )
        for topic, load in loads_by_topic.items()
    }
    return deliver_stream(
        build_routed_objects(messages, resolved_routes),
        list(loads_by_topic.values()),
        trigger,
    )
