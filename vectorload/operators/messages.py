"""Decode JSON messages using the schema of their target class.

Field names are case-sensitive, unknown fields are ignored, and values that do not match their type
are treated as missing. A message that is not a single UTF-8 JSON object yields no fields. Batch and
streaming DataFrames behave the same way.
"""

from __future__ import annotations

import functools
from collections import defaultdict
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vectorload.classes import ClassDefinition
from vectorload.functions import json_values
from vectorload.functions.columns import column, evaluate_once
from vectorload.functions.faults import ValidationCheck, build_validation_columns
from vectorload.operators.conform import document_schema
from vectorload.operators.objects import object_columns, role_checks
from vectorload.options import Roles

# Maps validation errors on a decoded row to the message's rejection reason.
MESSAGE_REASONS = {
    "null_id": "no_id",
    "invalid_id": "bad_id",
    "null_vector": "no_vector",
}

_DOCUMENT_COLUMN = "_document"


class Route(NamedTuple):
    """The target class for messages. Id and vector roles name JSON fields; others name columns."""

    definition: ClassDefinition
    roles: Roles = Roles()


def decode_messages(messages: DataFrame, route: Route) -> DataFrame:
    """Decode each msg_value into a typed row of the route's class, keeping the side columns."""
    fields = _fields(route)
    side_columns = [name for name in route.roles.side_columns if name not in fields]
    decoded = [value.alias(name) for name, value in fields.items()]
    return _parse_messages(messages, [route]).select(
        *map(column, side_columns), *decoded
    )


def build_message_objects(messages: DataFrame, route: Route) -> DataFrame:
    """Build an object frame from ``messages``, keeping each original message in ``source``.

    A message is rejected only if its object cannot be sent. The reason is the first that applies
    of ``no_value``, ``not_an_object``, ``no_id``, ``bad_id`` and ``no_vector``.
    """
    return _build_object_frame(messages, [route], *_object_and_reason(route))


def build_routed_objects(messages: DataFrame, routes: Mapping[str, Route]) -> DataFrame:
    """Like :func:`build_message_objects`, but route messages by topic in a single pass.

    All routes must trace the same columns. A vector column is null for routes that do not define
    it. Messages from topics without a route are rejected as ``unknown_topic``.
    """
    column_cases, reason_cases = defaultdict(list), []
    for topic, route in routes.items():
        matches_topic = F.col("topic") == topic
        route_columns, reason = _object_and_reason(route)
        reason_cases.append((matches_topic, reason))
        for name, value in route_columns.items():
            column_cases[name].append((matches_topic, value))
    columns = {name: _case_when(cases) for name, cases in column_cases.items()}
    reason = _case_when([*reason_cases, (F.lit(True), "unknown_topic")])
    return _build_object_frame(messages, list(routes.values()), columns, reason)


def to_dead_letters(quarantine: DataFrame) -> DataFrame:
    """Convert quarantined rows back to the original messages, each with a rejection ``reason``."""
    return quarantine.select("source.*", F.col("faults")[0]["reason"].alias("reason"))


def _build_object_frame(
    messages: DataFrame,
    routes: Sequence[Route],
    columns: Mapping[str, Column],
    row_reason: Column,
) -> DataFrame:
    validated = evaluate_once(_parse_messages(messages, routes), "_reason", row_reason)
    row_error = F.col("_reason")
    reason = _case_when(
        [
            (row_error == "unknown_topic", row_error),
            (F.coalesce(F.length("msg_value"), F.lit(0)) == 0, "no_value"),
            (~json_values.is_object(F.col(_DOCUMENT_COLUMN)), "not_an_object"),
            *(
                (row_error == row_code, message_code)
                for row_code, message_code in MESSAGE_REASONS.items()
            ),
            (F.lit(True), row_error),
        ]
    )
    columns = {
        **columns,
        **build_validation_columns(
            [ValidationCheck(row_error.isNotNull(), "msg_value", reason)]
        ),
        "source": F.struct(*map(column, messages.columns)),
    }
    return validated.select(*(value.alias(name) for name, value in columns.items()))


def _parse_messages(messages: DataFrame, routes: Sequence[Route]) -> DataFrame:
    has_floats = any(
        json_values.holds_fractions(document_schema(*route)) for route in routes
    )
    text = json_values.decode_utf8(F.col("msg_value"))
    return json_values.with_json(
        messages, _DOCUMENT_COLUMN, text, signed_zeros=has_floats
    )


def _fields(route: Route) -> dict[str, Column]:
    return json_values.read_fields(F.col(_DOCUMENT_COLUMN), document_schema(*route))


def _object_and_reason(route: Route) -> tuple[dict[str, Column], Column]:
    """Return a message's object columns and its first validation error (null if valid)."""
    fields = _fields(route)

    def get_column(name: str) -> Column:
        return fields[name] if name in fields else column(name)

    checks = [
        (check.fails, check.reason) for check in role_checks(route.roles, get_column)
    ]
    return object_columns(*route, get_column), _case_when(checks).cast("string")


def _case_when(cases: Sequence[tuple[Column, Column | str]]) -> Column:
    if not cases:
        return F.lit(None)
    return functools.reduce(
        lambda acc, case: acc.when(*case), cases[1:], F.when(*cases[0])
    )
