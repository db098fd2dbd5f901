"""Restore a target from an object export that may span multiple classes."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import VariantType

from vectorload import classes, storage
from vectorload.classes import ClassDefinition, Property
from vectorload.errors import OptionError
from vectorload.functions import encoding, ids, json_values
from vectorload.operators.objects import OBJECT_KEY, IGNORE_NULLS_OPTIONS
from vectorload.options import LoadOptions, Roles
from vectorload.sinks.delivery import deliver


def restore(
    export_df: DataFrame,
    definitions: Sequence[ClassDefinition],
    options: Mapping[str, Any],
) -> DataFrame:
    """Send each exported object with its original class, tenant and id, and return the rejects.

    ``export_df`` has the object table's schema, and ``options`` must specify the target and a
    ``quarantine``. Properties are conformed to the class definition: unknown ones are dropped, and
    missing or mistyped ones are handled like nulls in a regular load. Vectors are sent unchanged.
    Rejected rows are kept intact, with a ``reason`` of unknown_class, invalid_id or bad_json.
    Restoring is idempotent for both the objects and the quarantine; a different set of rejects is
    appended to the quarantine.
    """
    spark = export_df.sparkSession
    load_options = LoadOptions.of(options, className="any")
    if load_options.quarantine is None:
        raise OptionError("A restore needs a quarantine")
    is_known_class = F.col("class_name").isin(
        [definition.name for definition in definitions]
    )
    exported_classes = {
        row[0]
        for row in export_df.filter(is_known_class)
        .select("class_name")
        .distinct()
        .collect()
    }

    parsed_df = json_values.with_json(
        export_df, "_document", F.col("properties_json"), signed_zeros=True
    )
    document = F.col("_document")
    conformed_json = F.lit(None).cast("string")
    reason = (
        F.when(~F.coalesce(is_known_class, F.lit(False)), "unknown_class")
        .when(~ids.is_uuid(F.col("object_id")), "invalid_id")
        .when(~json_values.is_object(document), "bad_json")
    )
    class_json_exprs = [
        F.when(
            F.col("class_name") == definition.name,
            _properties_json(document, definition),
        )
        for definition in definitions
        if definition.name in exported_classes
    ]
    conformed_json = F.when(
        reason.isNull(), F.coalesce(*class_json_exprs, conformed_json)
    ).otherwise(F.col("properties_json"))
    with storage.Scratch(spark) as scratch:
        validated_df = parsed_df.withColumns(
            {"reason": reason, "properties_json": conformed_json}
        )
        validated_df = scratch.save(validated_df.drop("_document"))
        rejects_df = validated_df.filter("reason IS NOT NULL")
        partition = f"part=restore-{_digest(rejects_df)}"
        storage.write_once(rejects_df, load_options.quarantine, partition)
        valid_df = validated_df.filter("reason IS NULL").select(
            *OBJECT_KEY, "properties_json", "vector"
        )
        vector_options = replace(load_options, roles=Roles(vector="vector"))
        deliver(valid_df.filter("vector IS NOT NULL"), vector_options, is_mixed=True)
        deliver(
            valid_df.filter("vector IS NULL"),
            replace(load_options, roles=Roles()),
            is_mixed=True,
        )
    return spark.read.parquet(f"{load_options.quarantine}/{partition}")


def _digest(df: DataFrame) -> str:
    """Return an order-independent hex digest of the rows in ``df``."""
    row_hash = F.xxhash64(F.to_json(F.struct("*"))).cast("decimal(38)")
    return f"{int(df.agg(F.sum(row_hash)).first()[0] or 0) % 2**64:016x}"


def _properties_json(document: Column, definition: ClassDefinition) -> Column:
    values = [
        _or_default(
            _extract_typed_value(
                document, json_values.build_member_path(prop.name), prop
            ),
            prop,
        )
        for prop in definition.properties
    ]
    fields = (
        value.alias(name) for value, name in zip(values, definition.property_names)
    )
    return F.to_json(F.struct(*fields), IGNORE_NULLS_OPTIONS)


def _extract_typed_value(document: Column, path: str, prop: Property) -> Column:
    """Return the value at ``path`` if its type matches ``prop``, else null. Dates stay strings."""
    if _is_list(prop):
        element_prop = replace(prop, data_type=prop.data_type[:-2])
        elements = F.transform(
            json_values.get_array_elements(document, path),
            lambda value: _or_default(
                _extract_typed_value(value, "$", element_prop), element_prop
            ),
        )
        return F.filter(elements, lambda value: value.isNotNull())
    if prop.data_type == classes.OBJECT:
        fields = [
            _extract_typed_value(
                document, json_values.build_member_path(field.name, path), field
            ).alias(field.name)
            for field in prop.nested
        ]
        return F.when(json_values.is_object(document, path), F.struct(*fields))
    if prop.data_type in (classes.GEO, classes.PHONE):
        return json_values.read_value(document, VariantType(), path)
    return json_values.read_value(
        document, encoding.get_encoded_type(prop.spark_type), path
    )


def _or_default(value: Column, prop: Property) -> Column:
    if _is_list(prop):
        return F.coalesce(value, F.array())
    if prop.data_type in (classes.OBJECT, classes.GEO, classes.PHONE):
        return value
    return F.coalesce(value, encoding.encode_property(F.lit(None), prop.spark_type))


def _is_list(prop: Property) -> bool:
    # UUID arrays are encoded as strings, as in a regular load.
    return prop.data_type.endswith("[]") and prop.data_type != "uuid[]"
