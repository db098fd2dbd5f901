"""Jobs that denormalize relational tables into objects, with ids derived from the source keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vectorload.classes import INT_RANGE, define_class
from vectorload.functions.ids import md5_id
from vectorload.jobs.tables import read_table
from vectorload.jobs.workspace import Workspace
from vectorload.plans.load import load

# Keys are stored as text because the target only supports 32-bit integers.
DOCUMENT = define_class(
    "Document",
    doc_id="text",
    text="text",
    lang="text",
    source="text",
    n_chars="int",
    quality="int",
)
ORDER = define_class(
    "Order",
    order_key="text",
    order_date="date",
    total_price="number",
    customer={"name": "text"},
    lines=[{"line_number": "int", "quantity": "number", "ship_date": "date"}],
)


def load_embedded_documents(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Load each document that has an embedding, with its quality label if available.

    The id is a hash of the document key, so the load is idempotent. Invalid documents are
    filtered out before the join, so it runs only once, with no separate validation pass.
    """
    workspace = Workspace(spark, work_dir, DOCUMENT)
    n_chars = F.col("n_chars")
    documents = read_table(spark, data_dir, "documents").filter(
        n_chars.isNull() | n_chars.between(*INT_RANGE)
    )
    embeddings = read_table(spark, data_dir, "embeddings").select(
        F.col("vec_id").alias("doc_id"), "embedding"
    )
    labels = read_table(spark, data_dir, "labels").select("doc_id", "quality")
    object_id = md5_id(F.concat(F.lit("Document:"), F.col("doc_id").cast("string")))
    rows = (
        documents.join(embeddings.filter(F.col("embedding").isNotNull()), "doc_id")
        .join(labels, "doc_id", "left")
        .select(*DOCUMENT.property_names, "embedding", object_id.alias("object_id"))
    )
    load(
        rows,
        workspace.options(DOCUMENT),
        id="object_id",
        vector="embedding",
        checkFirst=False,
    )
    return (
        workspace.loaded(DOCUMENT)
        .select("object_id", "properties.*", F.col("vector").alias("vector_values"))
        .withColumn("doc_id", F.col("doc_id").cast("bigint"))
    )


def denormalize_orders(
    orders: DataFrame, lineitem: DataFrame, customer: DataFrame
) -> DataFrame:
    """Return one row per order with its customer and sorted line items, in ``ORDER``'s columns.

    Each table is scanned once. Line items with no matching order are dropped before aggregation.
    """
    line = F.struct(
        F.col("l_linenumber").alias("line_number"),
        F.col("l_quantity").alias("quantity"),
        F.to_date("l_shipdate").alias("ship_date"),
    )
    customers = customer.select(
        F.col("c_custkey").alias("o_custkey"),
        F.struct(F.col("c_name").alias("name")).alias("customer"),
    )
    # Join customers first, while rows are narrow and Spark can still split a skewed customer key.
    # Pre-aggregating line items into arrays would not reduce shuffle size, so collect them after
    # the join, which reuses its partitioning and avoids another shuffle.
    return (
        orders.join(customers, "o_custkey", "left")
        .join(
            lineitem.hint("merge"), F.col("o_orderkey") == F.col("l_orderkey"), "left"
        )
        .groupBy(F.col("o_orderkey").alias("order_key"))
        .agg(
            F.first("o_orderdate").alias("order_date"),
            F.first("o_totalprice").alias("total_price"),
            F.first("customer").alias("customer"),
            F.sort_array(F.collect_list(F.when(F.isnotnull("l_orderkey"), line))).alias(
                "lines"
            ),
        )
    )


def load_orders_with_lines(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Load each order as one denormalized object with its customer and sorted line items.

    Objects are never split, so all line items of an order must fit in a single task's memory.
    """
    workspace = Workspace(spark, work_dir, ORDER)
    tables = (
        read_table(spark, data_dir, name) for name in ("orders", "lineitem", "customer")
    )
    load(
        denormalize_orders(*tables),
        workspace.options(ORDER),
        idFrom="order_key",
        checkFirst=False,
    )
    order = F.col("properties")
    return workspace.loaded(ORDER).select(
        order["order_key"].cast("bigint").alias("o_orderkey"),
        "properties.order_date",
        "properties.total_price",
        order["customer"].isNotNull().alias("has_customer"),
        order["customer"]["name"].alias("customer_name"),
        order["lines"]["line_number"].alias("line_numbers"),
        order["lines"]["quantity"].alias("quantities"),
        order["lines"]["ship_date"].alias("ship_dates"),
    )
