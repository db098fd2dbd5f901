"""Convert rows to objects and flag the rows that fail validation.

An *object frame* has the following columns, regardless of class:

    class_name, tenant_name, object_id    the object's key; see ``with_generated_ids``
    properties_json                       the encoded properties
    _faults, _is_faulty                   the row's validation errors; see ``functions.faults``
    source                                the original input row; pruned by Spark when unused

Depending on the column roles, it may also have:

    vector, vectors, multi_vectors        the default vector, named vectors and multi-vectors
    trace                                 the ``keep`` and ``orderBy`` columns
    version                               used by the target to order rows with the same id
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType

from vectorload import classes
from vectorload.classes import ClassDefinition, Property
from vectorload.errors import OptionError, UnsupportedTypeError
from vectorload.functions import ids, json_values
from vectorload.functions.columns import column
from vectorload.functions.encoding import encode_property
from vectorload.functions.faults import (
    ERRORS_COLUMN,
    VALIDATION_COLUMNS,
    HAS_ERRORS_COLUMN,
    REJECT_COLUMN,
    ValidationCheck,
    build_validation_columns,
)
from vectorload.functions.vectors import has_null_vector
from vectorload.operators.conform import drop_role_properties, conform
from vectorload.operators.groups import latest_by_key
from vectorload.options import Roles

OBJECT_KEY = ["class_name", "tenant_name", "object_id"]
VECTOR_COLUMNS = ["vector", "vectors", "multi_vectors"]
# Options for serializing properties to JSON.
IGNORE_NULLS_OPTIONS = {"ignoreNullFields": "true"}
# Prefix of the error message raised when an invalid row fails its task.
INVALID_ROW_MESSAGE = "Cannot send the row"

_MICROSECOND_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
_TIMESTAMP_OPTIONS = {
    "timestampFormat": f"{_MICROSECOND_FORMAT}XXX",
    "timestampNTZFormat": _MICROSECOND_FORMAT,
}


def build_objects(
    df: DataFrame, definition: ClassDefinition, roles: Roles = Roles()
) -> DataFrame:
    """Build an object frame with one object per batch or streaming row, without a shuffle."""
    source = F.struct("*").alias("_source")
    conformed = conform(df, definition, roles, add=[source])
    if roles.version:
        _check_version(df, roles.version)
    parsed = _parse_json_text(
        conformed, drop_role_properties(definition, roles).properties
    )
    columns = object_columns(definition, roles, column)
    columns |= build_validation_columns(role_checks(roles, column), add_to_earlier=True)
    columns["source"] = F.col("_source")
    return parsed.select(*(value.alias(name) for name, value in columns.items()))


def _check_version(df: DataFrame, name: str) -> None:
    if df.isStreaming:
        raise OptionError(
            "A version only orders the rows of one write; a stream needs orderBy"
        )
    if not isinstance(df.select(column(name)).schema[0].dataType, IntegralType):
        raise UnsupportedTypeError(f"The version {name} must be an integer")


def encode_properties(
    df: DataFrame, definition: ClassDefinition, roles: Roles = Roles()
) -> DataFrame:
    """Conform ``df`` and replace each property with the encoded value that would be sent."""
    properties = drop_role_properties(definition, roles).properties
    parsed = _parse_json_text(conform(df, definition, roles), properties)
    return parsed.withColumns(
        {prop.name: _encoded(prop, column(prop.name)) for prop in properties}
    )


def _parse_json_text(conformed: DataFrame, properties: Iterable[Property]) -> DataFrame:
    """Parse geo and phone values supplied as JSON strings. Blank strings become null.

    An object with duplicate top-level keys is ambiguous, so it fails validation.
    """
    for prop in properties:
        is_string = conformed.schema[prop.name].dataType == StringType()
        if prop.data_type not in (classes.GEO, classes.PHONE) or not is_string:
            continue
        text = column(prop.name)
        document = F.col("_json")
        is_geo = prop.data_type == classes.GEO
        is_object = json_values.is_object(document) & ~json_values.has_duplicate_keys(
            text
        )
        checks = [
            ValidationCheck(
                ~is_object & ~json_values.is_blank(text), prop.name, "bad_json"
            )
        ]
        value = F.when(is_object, document)
        if is_geo:
            has_bad_coordinates = is_object & json_values.has_bad_coordinates(document)
            checks.append(
                ValidationCheck(has_bad_coordinates, prop.name, "bad_coordinates")
            )
            coordinates = json_values.read_value(document, classes.GEO_TYPE)
            value = F.when(is_object & ~has_bad_coordinates, coordinates)
        conformed = (
            json_values.with_json(conformed, "_json", text, signed_zeros=is_geo)
            .withColumns(
                {
                    prop.name: value,
                    **build_validation_columns(checks, add_to_earlier=True),
                }
            )
            .drop("_json")
        )
    return conformed


def _encoded(prop: Property, value: Column) -> Column:
    if prop.data_type in (classes.GEO, classes.PHONE):
        return value
    return encode_property(value, prop.spark_type)


def object_columns(
    definition: ClassDefinition, roles: Roles, get_column: Callable[[str], Column]
) -> dict[str, Column]:
    """Build the object columns. ``get_column`` must return each input column in its target type."""

    def build_vector_map(columns: Mapping[str, str]) -> Column:
        return F.create_map(
            *(x for name, c in columns.items() for x in (F.lit(name), get_column(c)))
        )

    object_id = get_column(roles.id) if roles.id else F.lit(None)
    if roles.id_from:
        object_id = ids.uuid5(
            ids.build_composite_key(*map(get_column, roles.id_from)), roles.id_namespace
        )
    properties = [
        _encoded(prop, get_column(prop.name)).alias(prop.name)
        for prop in drop_role_properties(definition, roles).properties
    ]
    columns = {
        "class_name": F.lit(definition.name),
        "tenant_name": _tenant(roles, get_column),
        "object_id": object_id.cast("string"),
        "properties_json": F.to_json(F.struct(*properties), IGNORE_NULLS_OPTIONS),
    }
    if roles.vector:
        columns["vector"] = get_column(roles.vector)
    if roles.vectors:
        columns["vectors"] = build_vector_map(roles.vectors)
    if roles.multi_vectors:
        columns["multi_vectors"] = build_vector_map(roles.multi_vectors)
    if roles.version:
        columns["version"] = get_column(roles.version).cast("long")
    if roles.traced:
        columns["trace"] = F.struct(
            *(get_column(name).alias(name) for name in roles.traced)
        )
    return columns


def _tenant(roles: Roles, get_column: Callable[[str], Column]) -> Column:
    tenant = (
        get_column(roles.tenant_column) if roles.tenant_column else F.lit(roles.tenant)
    )
    return tenant.cast("string")


def role_checks(
    roles: Roles, get_column: Callable[[str], Column]
) -> Iterator[ValidationCheck]:
    """Yield the checks that the id, tenant and vector columns must pass for a row to be sent."""
    if roles.id:
        object_id = get_column(roles.id)
        is_invalid = ~ids.is_uuid(object_id) if roles.check_ids else object_id.isNull()
        yield ValidationCheck(
            is_invalid,
            roles.id,
            F.when(object_id.isNull(), "null_id").otherwise("invalid_id"),
        )
    for name in roles.id_from:
        yield ValidationCheck(get_column(name).isNull(), name, "null_id")
    if roles.require_tenant:
        is_tenant_missing = F.coalesce(_tenant(roles, get_column), F.lit("")) == ""
        yield ValidationCheck(
            is_tenant_missing, roles.tenant_column or "tenant", "no_tenant"
        )
    for name in dict.fromkeys(filter(None, [roles.vector, *roles.vectors.values()])):
        yield ValidationCheck(get_column(name).isNull(), name, "null_vector")
    for name in dict.fromkeys(roles.multi_vectors.values()):
        yield ValidationCheck(
            has_null_vector(get_column(name)), name, "null_multi_vector"
        )


def vector_columns(roles: Roles) -> list[str]:
    """Return the ``VECTOR_COLUMNS`` that are configured in ``roles``."""
    return [name for name in VECTOR_COLUMNS if getattr(roles, name)]


def accepted(objects: DataFrame) -> DataFrame:
    """Return the objects that passed validation."""
    return objects.filter(~F.col(HAS_ERRORS_COLUMN)).drop(*VALIDATION_COLUMNS, "source")


def rejected(objects: DataFrame) -> DataFrame:
    """Return the invalid rows, with their full input, as (class_name, object_id, faults, source)."""
    return objects.filter(F.col(HAS_ERRORS_COLUMN)).select(*_quarantine_columns())


def with_rejects_inline(
    objects: DataFrame, order_by: tuple[str, ...] = ()
) -> DataFrame:
    """Return :func:`accepted` and :func:`rejected` rows together, for processing in a single pass.

    Rows flagged by ``HAS_ERRORS_COLUMN`` carry their quarantine record in ``REJECT_COLUMN``. With
    ``order_by``, valid rows are deduplicated by :func:`get_latest_objects`; invalid rows neither
    supersede other rows nor are superseded by them.
    """
    has_errors = F.col(HAS_ERRORS_COLUMN)
    combined = objects.withColumn(
        REJECT_COLUMN, F.when(has_errors, F.struct(*_quarantine_columns()))
    )
    combined = combined.drop(ERRORS_COLUMN, "source")
    if not order_by:
        return combined
    # Group rejects only with exact duplicates in the same partition, then restore the duplicates.
    reject_hash = F.sha2(F.to_json(REJECT_COLUMN, _TIMESTAMP_OPTIONS), 256)
    keyed = combined.withColumn(
        "_copies", F.concat(reject_hash, F.spark_partition_id().cast("string"))
    )
    latest = get_latest_objects(keyed, order_by, keys=["_copies", *OBJECT_KEY])
    num_copies = F.when(has_errors, F.col("trace.row_count")).otherwise(1)
    return latest.withColumn(
        "_copies", F.explode(F.sequence(F.lit(1), num_copies))
    ).drop("_copies")


def _quarantine_columns() -> list[Column | str]:
    return ["class_name", "object_id", F.col(ERRORS_COLUMN).alias("faults"), "source"]


def fail_on_invalid(objects: DataFrame) -> DataFrame:
    """Return all objects, failing the task when the id of an invalid object is evaluated."""
    details = F.to_json(F.struct("object_id", F.col(ERRORS_COLUMN).alias("faults")))
    error = F.raise_error(F.concat(F.lit(f"{INVALID_ROW_MESSAGE} "), details))
    # Avoid a filter: Spark could push it below a join and raise on rows that the join drops.
    checked_id = F.when(F.col(HAS_ERRORS_COLUMN), error).otherwise(F.col("object_id"))
    return objects.withColumn("object_id", checked_id).drop(
        *VALIDATION_COLUMNS, "source"
    )


def get_latest_objects(
    objects: DataFrame,
    order_by: tuple[str, ...],
    *tiebreakers: Column,
    keys: Sequence[str] = OBJECT_KEY,
) -> DataFrame:
    """Return each object's latest row by the traced ``order_by``, adding row_count to its trace."""
    sort_columns = [*traced_values(order_by), *tiebreakers]
    latest = latest_by_key(objects, keys, sort_columns, row_count=F.count("*"))
    return traced(latest, "row_count", F.col("row_count")).drop("row_count")


def rank_columns(roles: Roles) -> list[Column]:
    """Return the columns that rank objects with the same id: version if set, else ``orderBy``."""
    return [F.col("version")] if roles.version else traced_values(roles.order_by)


def traced_values(names: Iterable[str]) -> list[Column]:
    return [F.col("trace")[name] for name in names]


def traced(objects: DataFrame, name: str, value: Column) -> DataFrame:
    """Set a field of ``trace`` so that it appears in the objects' receipts."""
    if "trace" not in objects.columns:
        return objects.withColumn("trace", F.struct(value.alias(name)))
    return objects.withColumn("trace", F.col("trace").withField(name, value))


def with_generated_ids(objects: DataFrame, seed: int | None = None) -> DataFrame:
    """Assign a random UUID to each object without an id, so identical rows stay distinct.

    Spark derives the UUIDs from a seed and the partition index, so a retried task sends the same
    ids again. A fixed ``seed`` extends that guarantee to reruns of the whole job.
    """
    return objects.withColumn("object_id", F.coalesce("object_id", F.uuid(seed)))


def payload(roles: Roles) -> Column:
    """Serialize a row of an object frame to its JSON request payload."""

    def to_json_members(value: Column | str) -> Column:
        return F.regexp_extract(
            F.to_json(value, IGNORE_NULLS_OPTIONS), r"(?s)\A\{(.*)\}\z", 1
        )

    base_fields = F.struct(
        F.col("class_name").alias("class"),
        F.col("object_id").alias("id"),
        F.col("tenant_name").alias("tenant"),
        *(["vector"] if roles.vector else []),
    )
    # Concatenate as strings: the properties are already serialized, and named vectors and
    # multi-vectors share one JSON object but have different Spark types.
    parts = [
        F.lit("{"),
        to_json_members(base_fields),
        F.lit(',"properties":'),
        "properties_json",
    ]
    if named_vectors := [
        to_json_members(name) for name in vector_columns(roles) if name != "vector"
    ]:
        parts += [F.lit(',"vectors":{'), F.concat_ws(",", *named_vectors), F.lit("}")]
    return F.concat(*parts, F.lit("}"))
