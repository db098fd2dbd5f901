"""Validate, generate and normalize object IDs."""

from __future__ import annotations

import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F

# UUID format: 8-4-4-4-12 ASCII hex digits. Version and variant bits are not checked.
UUID_PATTERN = (
    "[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}"
)


def is_uuid(value: Column) -> Column:
    """Return whether the entire string matches the UUID format, or false if it is null."""
    return F.coalesce(value.rlike(rf"\A{UUID_PATTERN}\z"), F.lit(False))


def classify_id(value: Column) -> Column:
    """Classify an ID as ``ok``, ``missing`` or ``malformed``."""
    return (
        F.when(value.isNull(), "missing")
        .when(is_uuid(value), "ok")
        .otherwise("malformed")
    )


def format_uuid(hex_digits: Column) -> Column:
    """Format the first 32 hex digits as a hyphenated 8-4-4-4-12 UUID."""
    formatted = F.substring(hex_digits, 1, 32)
    for position in (9, 14, 19, 24):
        formatted = F.overlay(formatted, F.lit("-"), position, 0)
    return formatted


def md5_id(name: Column) -> Column:
    """Return the MD5 hash of ``name`` formatted as a UUID."""
    return format_uuid(F.md5(name))


def uuid5(name: Column, namespace: uuid.UUID = uuid.NAMESPACE_URL) -> Column:
    """Generate a name-based version 5 UUID as defined in RFC 4122."""
    digest = F.sha1(F.concat(F.lit(namespace.bytes), name.cast("binary")))
    variant = F.translate(
        F.substring(digest, 17, 1), "0123456789abcdef", "89ab89ab89ab89ab"
    )
    versioned_digest = F.overlay(digest, F.lit("5"), 13)
    return format_uuid(F.overlay(versioned_digest, variant, 17))


def build_composite_key(*keys: Column) -> Column:
    """Concatenate key values with slashes, escaping each value to avoid collisions.

    Returns null if any key is null.
    """
    parts = []
    for key in keys:
        escaped = F.replace(key.cast("string"), F.lit("%"), F.lit("%25"))
        parts += [F.lit("/"), F.replace(escaped, F.lit("/"), F.lit("%2F"))]
    return F.concat(*parts[1:])


def normalize_uuid(value: Column) -> Column:
    """Return ``value`` as a canonical lowercase UUID, or null if it cannot be parsed.

    Accepts whitespace, braces, misplaced or missing hyphens and a ``urn:uuid:`` prefix.
    """
    stripped = F.translate(value, " \t\r\n{}-", "")
    hex_digits = F.regexp_extract(stripped, r"\A(?:urn:uuid:)?([0-9a-fA-F]{32})\z", 1)
    return format_uuid(F.lower(F.nullif(hex_digits, F.lit(""))))
