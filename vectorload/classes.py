"""Target class definitions and their corresponding Spark schemas."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from typing import Any

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

# The target's scalar types. A "[]" suffix denotes an array of that type.
SCALAR_TYPES: dict[str, DataType] = {
    "text": StringType(),
    "string": StringType(),
    "int": IntegerType(),
    "number": DoubleType(),
    "boolean": BooleanType(),
    "date": DateType(),
}
FLAT_TYPES = SCALAR_TYPES | {
    f"{name}[]": ArrayType(t) for name, t in SCALAR_TYPES.items()
}

# Target types that need special handling. Unrecognized types are treated as strings.
OBJECT = "object"
OBJECT_LIST = "object[]"
GEO = "geoCoordinates"
PHONE = "phoneNumber"
BLOB = "blob"

INT_RANGE = (-(2**31), 2**31 - 1)
VECTOR_TYPE = ArrayType(FloatType())
MULTI_VECTOR_TYPE = ArrayType(VECTOR_TYPE)
GEO_TYPE = StructType().add("latitude", DoubleType()).add("longitude", DoubleType())


@dataclass(frozen=True)
class Property:
    """A named, typed field of a class or nested object."""

    name: str
    data_type: str
    nested: tuple[Property, ...] = ()

    @property
    def spark_type(self) -> DataType:
        if self.data_type == OBJECT:
            return to_struct_type(self.nested)
        if self.data_type == OBJECT_LIST:
            return ArrayType(to_struct_type(self.nested))
        return FLAT_TYPES.get(self.data_type, StringType())

    @property
    def json_type(self) -> DataType:
        """The Spark type for parsing this property from JSON, where geo and phone are objects."""
        return {GEO: GEO_TYPE, PHONE: VariantType()}.get(
            self.data_type, self.spark_type
        )

    @classmethod
    def from_dict(cls, definition: Mapping[str, Any]) -> Property:
        """Parse a property definition from the target, using only its first data type."""
        nested = tuple(map(cls.from_dict, definition.get("nestedProperties") or ()))
        return cls(
            definition["name"], next(iter(definition["dataType"]), "text"), nested
        )

    def to_dict(self) -> dict[str, Any]:
        definition = {"name": self.name, "dataType": [self.data_type]}
        if self.nested:
            definition["nestedProperties"] = [child.to_dict() for child in self.nested]
        return definition


@dataclass(frozen=True)
class ClassDefinition:
    """The name and ordered properties of a target collection."""

    name: str
    properties: tuple[Property, ...]

    @property
    def schema(self) -> StructType:
        """The Spark schema required for the input's property columns."""
        return to_struct_type(self.properties)

    @property
    def json_schema(self) -> StructType:
        """The equivalent of :attr:`schema` for parsing JSON documents."""
        return StructType(
            [StructField(prop.name, prop.json_type) for prop in self.properties]
        )

    @property
    def property_names(self) -> list[str]:
        return [prop.name for prop in self.properties]

    @classmethod
    def from_dict(cls, definition: Mapping[str, Any]) -> ClassDefinition:
        properties = tuple(map(Property.from_dict, definition.get("properties") or ()))
        return cls(definition["class"], properties)

    def to_dict(self) -> dict[str, Any]:
        return {
            "class": self.name,
            "properties": [prop.to_dict() for prop in self.properties],
        }


def to_struct_type(properties: Iterable[Property]) -> StructType:
    return StructType([StructField(prop.name, prop.spark_type) for prop in properties])


def define_class(name: str, /, **properties: Any) -> ClassDefinition:
    """Define a class using shorthand: a dict for an object, a dict in a list for an object array.

    >>> define_class("Book", title="text", author={"age": "int"}).schema.simpleString()
    'struct<title:string,author:struct<age:int>>'
    """
    return ClassDefinition(name, _build_properties(properties))


def _build_properties(type_specs: Mapping[str, Any]) -> tuple[Property, ...]:
    def build_property(name: str, type_spec: Any) -> Property:
        if isinstance(type_spec, Mapping):
            return Property(name, OBJECT, _build_properties(type_spec))
        if isinstance(type_spec, list):
            return Property(name, OBJECT_LIST, _build_properties(type_spec[0]))
        return Property(name, type_spec)

    return tuple(
        build_property(name, type_spec) for name, type_spec in type_specs.items()
    )
