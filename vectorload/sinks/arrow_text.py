"""Format Arrow arrays as strings and JSON, matching Spark's ``cast`` and ``to_json`` output.

All conversions propagate nulls.
"""

from __future__ import annotations

import datetime
import json
import re
import zoneinfo
from collections.abc import Callable, Mapping
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Magnitudes in this half-open range are formatted without an exponent.
_PLAIN_NOTATION_RANGE = (1e-3, 1e7)
_NUMBER_PATTERN = r"(?P<sign>-?)(?P<whole>\d+)\.?(?P<fraction>\d*)e?\+?(?P<power>-?\d*)"
_FIXED_OFFSET = re.compile(r"(?:UTC|GMT|UT)?([+-])(\d\d?):?(\d\d)?")
# Arrow only has daylight saving rules up to 2037, and Python only supports years up to 9999.
_LATE_YEARS = (datetime.datetime(2037, 1, 1), datetime.datetime(9999, 12, 30))


def concat(*parts: pa.Array | str) -> pa.Array:
    return pc.binary_join_element_wise(*parts, "")


def map_elements(values: pa.Array, convert: Callable[[Any], str | None]) -> pa.Array:
    """Apply ``convert`` element-wise in Python, for the few conversions that Arrow lacks."""
    return pa.array(
        [None if v is None else convert(v) for v in values.to_pylist()], pa.string()
    )


def cast_to_string(values: pa.Array) -> pa.Array:
    """Cast string, numeric, boolean, date or timestamp values to strings."""
    if pa.types.is_floating(values.type):
        return _format_floats(values)
    if pa.types.is_decimal(values.type):
        return map_elements(values, "{:f}".format)
    if not pa.types.is_temporal(values.type):
        return values.cast(pa.string())
    text = to_local_time(values).cast(pa.string())
    if pa.types.is_timestamp(values.type):
        text = pc.ascii_rtrim(pc.ascii_rtrim(text, "0"), ".")
    return pc.replace_substring_regex(text, r"^\d{5}", r"+\0")


def to_local_time(timestamps: pa.Array) -> pa.Array:
    """Convert timestamps to local time in their time zone, which Spark sets to the session's."""
    zone = getattr(timestamps.type, "tz", None)
    if zone is None:
        return timestamps
    utc_times = timestamps.cast(pa.timestamp("us"))
    if offset_match := _FIXED_OFFSET.fullmatch("+0" if zone == "Z" else zone):
        sign, hours, minutes = offset_match.groups("0")
        offset = datetime.timedelta(
            hours=int(sign + hours), minutes=int(sign + minutes)
        )
        return pc.add(utc_times, offset)
    needs_fallback = pc.and_(
        pc.greater(utc_times, _LATE_YEARS[0]), pc.less(utc_times, _LATE_YEARS[1])
    )
    fallback_times = [
        time.replace(tzinfo=datetime.timezone.utc).astimezone(zoneinfo.ZoneInfo(zone))
        for time in utc_times.filter(needs_fallback).to_pylist()
    ]
    fallback_times = pa.array(
        [time.replace(tzinfo=None) for time in fallback_times], utc_times.type
    )
    return pc.replace_with_mask(
        pc.local_timestamp(timestamps), needs_fallback, fallback_times
    )


def json_string(texts: pa.Array) -> pa.Array:
    raw_bytes = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    for character in ["\\", '"', *map(chr, np.unique(raw_bytes[raw_bytes < 0x20]))]:
        # Spark uses uppercase hex digits in Unicode escapes.
        escape = json.dumps(character)[1:-1]
        escape = escape[:2] + escape[2:].upper()
        texts = pc.replace_substring(texts, character, escape)
    return concat('"', texts, '"')


def to_json_number(values: pa.Array) -> pa.Array:
    """Encode floats as JSON numbers, quoting NaN and infinities as strings."""
    text = _format_floats(values)
    return pc.if_else(pc.is_finite(values), text, concat('"', text, '"'))


def json_list(lists: pa.Array, elements: pa.Array) -> pa.Array:
    """Encode ``lists`` from their flattened, JSON-encoded ``elements``, omitting null elements."""
    offsets = np.append(0, list_lengths(lists).cumsum())
    encoded_lists = pa.ListArray.from_arrays(
        offsets, concat(",", elements).fill_null("")
    )
    return _wrap_in_delimiters(
        "[", pc.binary_join(encoded_lists, ""), "]", lists.is_valid()
    )


def json_object_from_members(
    members: Mapping[str, pa.Array], is_valid: pa.Array
) -> pa.Array:
    """Build objects from JSON-encoded ``members`` where ``is_valid``, omitting null members."""
    encoded_members = [
        concat(f",{json.dumps(name, ensure_ascii=False)}:", values).fill_null("")
        for name, values in members.items()
    ]
    return _wrap_in_delimiters(
        "{", concat(pa.repeat("", len(is_valid)), *encoded_members), "}", is_valid
    )


def list_lengths(lists: pa.Array) -> np.ndarray:
    return pc.list_value_length(lists).fill_null(0).to_numpy()


def _wrap_in_delimiters(
    opening: str, parts: pa.Array, closing: str, is_valid: pa.Array
) -> pa.Array:
    return pc.if_else(
        is_valid, concat(opening, pc.ascii_ltrim(parts, ","), closing), None
    )


def _format_floats(values: pa.Array) -> pa.Array:
    """Convert Arrow's shortest form to Spark's: 3 to 3.0, 1e+10 to 1.0E10, inf to Infinity."""
    arrow_repr = values.cast(pa.string())
    magnitude = pc.abs(values.cast(pa.float64()))
    text = pc.if_else(
        pc.match_substring(arrow_repr, "."), arrow_repr, concat(arrow_repr, ".0")
    )
    text = pc.replace_substring(
        pc.replace_substring(text, "inf.0", "Infinity"), "nan.0", "NaN"
    )
    magnitude = magnitude.fill_null(0).to_numpy()
    low, high = _PLAIN_NOTATION_RANGE
    needs_exponent = (magnitude > 0) & (magnitude < low) | (magnitude >= high) & (
        magnitude < np.inf
    )
    if not needs_exponent.any():
        return text

    parts = pc.extract_regex(arrow_repr.filter(needs_exponent), _NUMBER_PATTERN)
    sign, integer_part, fraction, exponent = parts.flatten()
    digits = pc.ascii_ltrim(concat(integer_part, fraction), "0")
    exponent = pc.ascii_lpad(exponent, 1, "0").cast(pa.int32()).to_numpy()
    exponent = (
        exponent
        + pc.binary_length(digits).to_numpy()
        - pc.binary_length(fraction).to_numpy()
        - 1
    )
    digits = pc.ascii_rpad(pc.ascii_rtrim(digits, "0"), 2, "0")
    mantissa = pc.binary_replace_slice(digits, 1, 1, ".")
    scientific = concat(sign, mantissa, "E", cast_to_string(pa.array(exponent)))
    return pc.replace_with_mask(text, needs_exponent, scientific)
