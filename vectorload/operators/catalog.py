"""Resolve column types for all classes at once from a table with one row per property.

The table has the columns property_id, class_name, property_name, ordinal_no, data_types and
parent_id. parent_id references the enclosing object property and is null at the top level.
"""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vectorload.classes import (
    FLAT_TYPES,
    OBJECT,
    OBJECT_LIST,
    ClassDefinition,
    Property,
)
from vectorload.errors import OptionError

# Opening and closing delimiters around the fields of a nested type.
_TYPE_DELIMITERS = {OBJECT: ("struct<", ">"), OBJECT_LIST: ("array<struct<", ">>")}

# Traverses the property tree top-down. A property's lineage has one step per property on its path
# from the root, so sorting by lineage gives the field order within a type.
_PROPERTY_TREE_SQL = """
WITH RECURSIVE tree MAX RECURSION LEVEL 2147483647 AS (
    SELECT *, property_name AS property_path, array(step) AS lineage
    FROM {properties}
    WHERE parent_id IS NULL
    UNION ALL
    SELECT child.*, concat(tree.property_path, '.', child.property_name),
           concat(tree.lineage, array(child.step))
    FROM tree JOIN {properties} AS child ON child.parent_id = tree.property_id
    WHERE tree.closing != ''
)
SELECT * FROM tree
"""


def resolve_column_types(class_properties: DataFrame) -> DataFrame:
    """Return the dotted path, depth and Spark type of every property reachable from a class.

    Each property emits an opening and a closing token for its own type and for each ancestor's.
    Concatenating the sorted tokens gives the type string at any depth, without a bottom-up pass.
    """
    class_type = F.get("data_types", 0)
    openings = {
        name: spark_type.simpleString() for name, spark_type in FLAT_TYPES.items()
    }
    openings |= {name: opening for name, (opening, _) in _TYPE_DELIMITERS.items()}
    closings = {name: closing for name, (_, closing) in _TYPE_DELIMITERS.items()}
    properties = class_properties.select(
        "property_id",
        "parent_id",
        "class_name",
        "property_name",
        _look_up(class_type, openings, "string").alias("opening"),
        _look_up(class_type, closings, "").alias("closing"),
        F.struct(F.lit(False).alias("closes"), "ordinal_no", "property_id").alias(
            "step"
        ),
    )
    tree = class_properties.sparkSession.sql(_PROPERTY_TREE_SQL, properties=properties)

    is_owner = F.col("property_id") == F.col("owner")
    field_prefix = F.when(is_owner, "").otherwise(F.concat("property_name", F.lit(":")))
    closing_position = F.array_append(
        "lineage", F.col("step").withField("closes", F.lit(True))
    )
    tokens = F.array(
        _piece(F.col("lineage"), F.concat(field_prefix, "opening"), opens=True),
        _piece(closing_position, F.col("closing"), opens=False),
    )
    metadata = F.struct(
        "class_name", "property_path", F.size("lineage").alias("depth_no")
    )
    assembled = (
        tree.withColumn("owner", F.explode("lineage.property_id"))
        .groupBy(F.col("owner").alias("property_id"))
        .agg(
            F.any_value(F.when(is_owner, metadata), True).alias("own"),
            F.sort_array(F.flatten(F.collect_list(tokens))).alias("pieces"),
        )
    )

    def render_token(token: Column, index: Column) -> Column:
        follows_sibling = token["opens"] & ~F.get("pieces", index - 1)["opens"]
        return F.concat(F.when(follows_sibling, ",").otherwise(""), token["text"])

    column_type = F.array_join(F.transform("pieces", render_token), "")
    return assembled.select("property_id", "own.*", column_type.alias("column_type"))


def read_definitions(
    class_properties: DataFrame, max_properties: int = 100_000
) -> list[ClassDefinition]:
    """Collect the class definitions, keeping the lowest property_id among same-named siblings.

    Definitions are needed on the driver to build a plan, so more than ``max_properties`` rows
    raise an error.
    """
    rows = class_properties.sort("property_id").limit(max_properties + 1).collect()
    if len(rows) > max_properties:
        raise OptionError(f"The classes have more than {max_properties} properties")
    children = defaultdict(dict)
    for row in rows:
        parent = row.class_name if row.parent_id is None else row.parent_id
        children[parent].setdefault(row.property_name, row)

    def build_properties(parent: str | int) -> tuple[Property, ...]:
        properties = []
        for row in sorted(children[parent].values(), key=lambda row: row.ordinal_no):
            data_type = next(iter(row.data_types), None) or "text"
            nested = (
                build_properties(row.property_id)
                if data_type in _TYPE_DELIMITERS
                else ()
            )
            properties.append(Property(row.property_name, data_type, nested))
        return tuple(properties)

    class_names = sorted({row.class_name for row in rows})
    return [ClassDefinition(name, build_properties(name)) for name in class_names]


def _look_up(key: Column, mapping: dict[str, str], default: str) -> Column:
    map_col = F.map_from_arrays(F.lit(list(mapping)), F.lit(list(mapping.values())))
    return F.coalesce(F.try_element_at(map_col, key), F.lit(default))


def _piece(position: Column, text: Column, opens: bool) -> Column:
    return F.struct(
        position.alias("position"), F.lit(opens).alias("opens"), text.alias("text")
    )
