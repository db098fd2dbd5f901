"""Convert raw rows to objects inside the data source's write tasks.

A Python data source cannot add projections to a query plan, so this module reimplements the Spark
expressions in ``operators.objects`` as columnar Arrow operations. Tests verify that both
implementations produce the same objects and validation errors.
"""

from __future__ import annotations

import base64
import json
from collections.abc import Iterator
from dataclasses import replace
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    NullType,
    StringType,
    StructType,
)
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type

from vectorload import classes
from vectorload.classes import ClassDefinition, Property
from vectorload.errors import OptionError
from vectorload.functions.encoding import MIDNIGHT_UTC
from vectorload.functions.ids import UUID_PATTERN
from vectorload.operators.conform import (
    drop_role_properties,
    match_fields_by_name,
    require_castable,
    target_schema,
)
from vectorload.options import Roles
from vectorload.sinks.arrow_text import (
    cast_to_string,
    concat,
    map_elements,
    json_list,
    to_json_number,
    json_object_from_members,
    json_string,
    list_lengths,
    to_local_time,
)
from vectorload.sinks.client import JSON_FORMAT
from vectorload.sinks.sender import REQUEST_GROUP

# JSON default that replaces a null of each scalar type.
_DEFAULTS = {
    StringType(): '""',
    BooleanType(): "false",
    IntegerType(): "0",
    DoubleType(): "0.0",
    FloatType(): "null",
    DateType(): f'"1970-01-01{MIDNIGHT_UTC}"',
}
_NAMED_VECTOR_TYPES = {
    "vectors": classes.VECTOR_TYPE,
    "multi_vectors": classes.MULTI_VECTOR_TYPE,
}


class _EncodedColumn(NamedTuple):
    """A JSON-encoded column and a mask of invalid rows for each error reason."""

    json: pa.Array
    faults: dict[str, np.ndarray] = {}


class RawRowConverter:
    """Validates an input schema against a class definition and converts its record batches."""

    def __init__(
        self,
        schema: StructType,
        definition: ClassDefinition,
        roles: Roles,
        request_format: str,
    ):
        if replace(roles, ignore=()).side_columns or roles.require_tenant:
            raise OptionError(
                "orderBy, version, keep, idFrom, tenantColumn and requireTenant "
                "need vectorload.prepare"
            )
        expected_schema = target_schema(definition, roles)
        source_fields = match_fields_by_name(schema, expected_schema, "", roles.ignore)
        self._definition = drop_role_properties(definition, roles)
        self._roles = roles
        self._form = request_format
        self._given = {name.lower(): field for name, field in source_fields.items()}
        # Encode an empty batch to catch type mismatches before any task starts.
        empty_batch = pa.RecordBatch.from_pylist([], to_arrow_schema(schema))
        self._properties(empty_batch)
        for field in expected_schema.fields[len(self._definition.properties) :]:
            self._encoded(empty_batch, field.name, field.dataType)

    def convert(self, batch: pa.RecordBatch) -> tuple[pa.RecordBatch, pa.RecordBatch]:
        """Return the valid objects for the sender (without generated ids) and the rows to quarantine."""
        roles, n_rows = self._roles, len(batch)
        properties = self._properties(batch)
        ids = cast_to_string(
            self._column(batch, roles.id) if roles.id else pa.nulls(n_rows)
        )
        checks = [
            (name, *check)
            for name, col in properties.items()
            for check in col.faults.items()
        ]
        errors = _collect_row_errors([*checks, *self._role_checks(batch, ids)], n_rows)
        key_columns = {
            "class_name": pa.repeat(self._definition.name, n_rows),
            "tenant_name": pa.repeat(pa.scalar(roles.tenant, pa.string()), n_rows),
            "object_id": ids,
        }
        props_json = json_object_from_members(
            {n: col.json for n, col in properties.items()}, pa.repeat(True, n_rows)
        )
        if self._form == JSON_FORMAT:
            data_columns = {"payload": self._payloads(batch, key_columns, props_json)}
        else:
            data_columns = {"properties_json": props_json, **self._vectors(batch)}
        objects = pa.record_batch(
            {**key_columns, **data_columns, REQUEST_GROUP: np.zeros(n_rows, np.int64)}
        )
        rejects = pa.record_batch(
            {**key_columns, "faults": errors, "source": batch.to_struct_array()}
        )
        has_errors = list_lengths(errors) > 0
        return objects.filter(~has_errors), rejects.drop_columns("tenant_name").filter(
            has_errors
        )

    def _column(self, batch: pa.RecordBatch, name: str) -> pa.Array:
        return batch[self._given[name.lower()].name]

    def _cast(
        self, batch: pa.RecordBatch, name: str, target_type: DataType
    ) -> pa.Array:
        return self._column(batch, name).cast(to_arrow_type(target_type), safe=False)

    def _encoded(
        self, batch: pa.RecordBatch, name: str, target_type: DataType
    ) -> _EncodedColumn:
        return _encode(
            self._column(batch, name),
            self._given[name.lower()].dataType,
            target_type,
            name,
        )

    def _properties(self, batch: pa.RecordBatch) -> dict[str, _EncodedColumn]:
        property_fields = [
            (prop, self._given[prop.name.lower()])
            for prop in self._definition.properties
        ]
        return {
            prop.name: _encode_property(batch[f.name], f.dataType, prop)
            for prop, f in property_fields
        }

    def _role_checks(self, batch: pa.RecordBatch, ids: pa.Array) -> Iterator[tuple]:
        roles = self._roles
        if roles.id:
            yield roles.id, "null_id", _to_bool_mask(ids.is_null())
        if roles.id and roles.check_ids:
            is_uuid = pc.match_substring_regex(ids, rf"\A{UUID_PATTERN}\z")
            yield roles.id, "invalid_id", _to_bool_mask(pc.invert(is_uuid))
        for name in dict.fromkeys(
            filter(None, [roles.vector, *roles.vectors.values()])
        ):
            yield name, "null_vector", _to_bool_mask(
                self._column(batch, name).is_null()
            )
        for name in dict.fromkeys(roles.multi_vectors.values()):
            multi_vectors = self._cast(batch, name, classes.MULTI_VECTOR_TYPE)
            contains_null = _any_per_list(
                multi_vectors, _to_bool_mask(multi_vectors.flatten().is_null())
            )
            yield name, "null_multi_vector", _to_bool_mask(
                multi_vectors.is_null()
            ) | contains_null

    def _vectors(self, batch: pa.RecordBatch) -> dict[str, pa.Array]:
        roles, vectors = self._roles, {}
        if roles.vector:
            vectors["vector"] = self._cast(batch, roles.vector, classes.VECTOR_TYPE)
        for role, target_type in _NAMED_VECTOR_TYPES.items():
            if named_vectors := getattr(roles, role):
                columns = [
                    self._cast(batch, name, target_type)
                    for name in named_vectors.values()
                ]
                vectors[role] = _build_map_array(list(named_vectors), columns)
        return vectors

    def _payloads(
        self, batch: pa.RecordBatch, key_columns: dict, properties: pa.Array
    ) -> pa.Array:
        roles = self._roles
        all_valid = pa.repeat(True, len(batch))
        members = dict(
            zip(("class", "tenant", "id"), map(json_string, key_columns.values()))
        )
        members["properties"] = properties
        if roles.vector:
            members["vector"] = self._encoded(
                batch, roles.vector, classes.VECTOR_TYPE
            ).json
        if named_vectors := {
            name: self._encoded(batch, column, target_type).json
            for role, target_type in _NAMED_VECTOR_TYPES.items()
            for name, column in getattr(roles, role).items()
        }:
            members["vectors"] = json_object_from_members(named_vectors, all_valid)
        return json_object_from_members(members, all_valid)


def _to_bool_mask(values: pa.Array) -> np.ndarray:
    return values.fill_null(False).to_numpy(zero_copy_only=False)


def _any_per_list(lists: pa.Array, element_mask: np.ndarray) -> np.ndarray:
    parent_indices = np.repeat(np.arange(len(lists)), list_lengths(lists))
    return np.bincount(parent_indices[element_mask], minlength=len(lists)) > 0


def _collect_row_errors(
    checks: list[tuple[str, str, np.ndarray]], n_rows: int
) -> pa.Array:
    """Return each row's failed checks as a list of (column_name, reason) structs."""
    failure_matrix = (
        np.array([mask for *_, mask in checks], bool).reshape(len(checks), n_rows).T
    )
    error_type = pa.struct([("column_name", pa.string()), ("reason", pa.string())])
    errors = pa.array([check[:2] for check in checks], error_type).take(
        failure_matrix.nonzero()[1]
    )
    return pa.ListArray.from_arrays(
        np.append(0, failure_matrix.sum(1).cumsum()), errors
    )


def _build_map_array(names: list[str], columns: list[pa.Array]) -> pa.Array:
    """Build one map per row, from each name to the corresponding column's value."""
    n_rows = len(columns[0])
    row_major_indices = (
        np.arange(len(names) * n_rows).reshape(len(names), n_rows).T.ravel()
    )
    offsets = np.arange(n_rows + 1, dtype=np.int32) * len(names)
    keys = pa.array(names * n_rows, pa.string())
    return pa.MapArray.from_arrays(
        offsets, keys, pa.concat_arrays(columns).take(row_major_indices)
    )


def _encode_property(
    values: pa.Array, source_type: DataType, prop: Property
) -> _EncodedColumn:
    if prop.data_type == classes.BLOB and isinstance(source_type, BinaryType):
        values = map_elements(values, lambda raw: base64.b64encode(raw).decode())
        source_type = StringType()
    if prop.data_type == classes.GEO and isinstance(source_type, StructType):
        return _encode(values, source_type, classes.GEO_TYPE, prop.name)
    if prop.data_type == classes.PHONE and isinstance(source_type, StructType):
        return _EncodedColumn(
            map_elements(values, lambda phone: _to_json(_drop_null_values(phone)))
        )
    encoded = _encode(values, source_type, prop.spark_type, prop.name)
    if prop.data_type not in (classes.GEO, classes.PHONE):
        return _EncodedColumn(
            _fill_nulls_with_default(encoded.json, prop.spark_type), encoded.faults
        )

    strings = cast_to_string(values)
    json_objects = map_elements(strings, _validate_json_object)
    is_non_blank = _to_bool_mask(pc.match_substring_regex(strings, r"[^ \t\r\n]"))
    errors = {"bad_json": is_non_blank & _to_bool_mask(json_objects.is_null())}
    if prop.data_type == classes.PHONE:
        return _EncodedColumn(json_objects, errors)
    coordinates = map_elements(json_objects, _extract_coordinates)
    has_bad_coordinates = _to_bool_mask(json_objects.is_valid()) & _to_bool_mask(
        coordinates.is_null()
    )
    return _EncodedColumn(
        coordinates, errors | {"bad_coordinates": has_bad_coordinates}
    )


def _fill_nulls_with_default(encoded: pa.Array, target_type: DataType) -> pa.Array:
    if isinstance(target_type, StructType):
        return encoded
    return encoded.fill_null(
        "[]" if isinstance(target_type, ArrayType) else _DEFAULTS[target_type]
    )


def _encode(
    values: pa.Array, source_type: DataType, target_type: DataType, path: str
) -> _EncodedColumn:
    """Cast and JSON-encode a column, preserving null rows. Raise if the types are incompatible."""
    if isinstance(source_type, NullType):
        return _EncodedColumn(pa.nulls(len(values), pa.string()))
    if isinstance(source_type, StructType) and isinstance(target_type, StructType):
        columns, members, errors = (
            dict(zip(source_type.names, values.flatten())),
            {},
            {},
        )
        for name, f in match_fields_by_name(
            source_type, target_type, f"{path}."
        ).items():
            child = _encode(
                columns[f.name],
                f.dataType,
                target_type[name].dataType,
                f"{path}.{f.name}",
            )
            members[name] = child.json
            errors |= {
                reason: mask | errors.get(reason, False)
                for reason, mask in child.faults.items()
            }
        return _EncodedColumn(
            json_object_from_members(members, values.is_valid()), errors
        )
    if isinstance(source_type, ArrayType) and isinstance(target_type, ArrayType):
        child = _encode(
            values.flatten(),
            source_type.elementType,
            target_type.elementType,
            f"{path}[]",
        )
        errors = {
            reason: _any_per_list(values, mask) for reason, mask in child.faults.items()
        }
        return _EncodedColumn(
            json_list(
                values, _fill_nulls_with_default(child.json, target_type.elementType)
            ),
            errors,
        )

    require_castable(source_type, target_type, path)
    if target_type == StringType():
        return _EncodedColumn(json_string(cast_to_string(values)))
    if target_type == BooleanType():
        return _EncodedColumn(cast_to_string(values))
    if target_type == DateType():
        dates = to_local_time(values).cast(pa.date32())
        return _EncodedColumn(concat('"', cast_to_string(dates), f'{MIDNIGHT_UTC}"'))
    if isinstance(source_type, DecimalType):
        values = cast_to_string(
            pc.trunc(values) if target_type == IntegerType() else values
        )
    if target_type != IntegerType():
        return _EncodedColumn(
            to_json_number(values.cast(to_arrow_type(target_type), safe=False))
        )
    truncated, (int_min, int_max) = (
        pc.trunc(values.cast(pa.float64(), safe=False)),
        classes.INT_RANGE,
    )
    in_range = pc.and_(
        pc.greater_equal(truncated, int_min), pc.less_equal(truncated, int_max)
    )
    int_values = pc.if_else(in_range, truncated, None).cast(pa.int32())
    return _EncodedColumn(
        cast_to_string(int_values), {"out_of_range": _to_bool_mask(pc.invert(in_range))}
    )


def _to_json(value: Any) -> str:
    return json.dumps(value, ensure_ascii=False, separators=(",", ":"), default=str)


def _drop_null_values(members: dict) -> dict:
    return {name: value for name, value in members.items() if value is not None}


def _validate_json_object(text: str) -> str | None:
    """Return stripped ``text`` if it is a JSON object with unique top-level keys, else None."""
    try:
        value = json.loads(text, parse_constant=int)
        # Parsing into a list of pairs preserves duplicate keys, which a dict would drop.
        if isinstance(value, dict) and len(
            json.loads(text, object_pairs_hook=list)
        ) == len(value):
            return text.strip()
    except (ValueError, RecursionError):
        pass
    return None


def _extract_coordinates(text: str) -> str | None:
    """Extract a JSON object's coordinates. Return None if any is neither numeric nor null."""
    members = json.loads(text, parse_int=lambda digits: float(digits) + 0.0)
    coordinates = _drop_null_values(
        {name: members.get(name) for name in classes.GEO_TYPE.names}
    )
    if not all(isinstance(value, float) for value in coordinates.values()):
        return None
    return _to_json(
        {name: n if np.isfinite(n) else _to_json(n) for name, n in coordinates.items()}
    )
