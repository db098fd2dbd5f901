"""Streaming jobs that load JSON messages from topics into classes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vectorload.classes import ClassDefinition
from vectorload.functions.encoding import encode_property
from vectorload.jobs.classes import BULLETIN, CLASSES_BY_TOPIC, GAME, OWN_VECTOR, PERSON
from vectorload.jobs.inputs import ROUTES
from vectorload.jobs.tables import read_export, stream_table, stream_topics
from vectorload.jobs.workspace import Workspace
from vectorload.operators.messages import Route, to_dead_letters, decode_messages
from vectorload.operators.reconcile import with_stored_fields
from vectorload.options import Roles
from vectorload.sources.object_table import change_type_since
from vectorload.sources.topics import POSITION_COLUMNS
from vectorload.streaming.messages import load_messages, route_messages
from vectorload.streaming.queries import AVAILABLE_NOW_TRIGGER


def stream_json_ingest(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Decode game messages into a typed table, preserving nulls, without loading the target."""
    workspace = Workspace(spark, work_dir)
    route = Route(GAME, Roles(id="id_column", keep=("shard_no", "offset_no")))
    decoded_df = decode_messages(stream_topics(spark, data_dir, "games"), route)
    writer = decoded_df.writeStream.option(
        "checkpointLocation", workspace.path("checkpoint")
    )
    writer.trigger(**AVAILABLE_NOW_TRIGGER).start(
        workspace.path("decoded"), "parquet"
    ).awaitTermination()
    return spark.read.schema(decoded_df.schema).parquet(workspace.path("decoded"))


def stream_bulletins(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Run a basic streaming load that inserts an object for every message, even a malformed one."""
    workspace = Workspace(spark, work_dir, BULLETIN)
    load_messages(
        stream_topics(spark, data_dir, "bulletins"),
        workspace.options(BULLETIN, receipts=True, checkpoint="checkpoint"),
        trigger=AVAILABLE_NOW_TRIGGER,
        keep=["shard_no", "offset_no"],
    ).awaitTermination()
    bulletins_df = workspace.traced(BULLETIN).select(
        "trace.*", "object_id", "properties.*"
    )
    return bulletins_df.withColumnRenamed("isUrgent", "is_urgent")


def stream_game_events(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Upsert a stream of game updates, keeping the latest message per game id."""
    workspace = Workspace(spark, work_dir, GAME)
    _load_keyed_topic(workspace, data_dir, "games", GAME)
    return workspace.current(GAME).select("object_id", "properties.*")


def stream_people(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Stream people with a nested address and a phone array, leaving missing fields unset."""
    workspace = Workspace(spark, work_dir, PERSON)
    _load_keyed_topic(workspace, data_dir, "people", PERSON)
    person = F.col("properties")
    address = person["address"]
    phones = person["phoneNumbers"]
    return workspace.current(PERSON).select(
        "object_id",
        person["firstName"].alias("first_name"),
        person["lastName"].alias("last_name"),
        "properties.profession",
        person["isAlive"].alias("is_alive"),
        "properties.description",
        address.isNotNull().alias("has_address"),
        *(
            address[f].alias(f"address_{f}")
            for f in ("city", "state", "country", "zipcode")
        ),
        phones["number"].alias("phone_numbers"),
        phones["country"].alias("phone_countries"),
    )


def stream_own_vectors(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Stream messages with an id and a precomputed embedding, and return each id's stored vector."""
    workspace = Workspace(spark, work_dir, OWN_VECTOR)
    _load_keyed_topic(workspace, data_dir, "vectors", OWN_VECTOR)
    return workspace.current(OWN_VECTOR).select(
        "object_id", "properties.title", F.col("vector").alias("vector_values")
    )


def stream_merge_into_stored(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Upsert the games topic into a copy of the stored games and report each game's change type."""
    workspace = Workspace(spark, work_dir, GAME)
    baseline = workspace.target.append(read_export(spark, data_dir))
    _load_keyed_topic(workspace, data_dir, "games", GAME)
    games_df = with_stored_fields(
        workspace.target.current(GAME.name, tenants=[None]), GAME.schema
    )
    property_columns = [
        encode_property(F.col("stored")[name], GAME.schema[name].dataType).alias(name)
        for name in ("moneyline", "is_live", "scores")
    ]
    return games_df.select(
        "object_id", change_type_since(baseline).alias("change_kind"), *property_columns
    )


def _load_keyed_topic(
    workspace: Workspace, data_dir: str, topic: str, definition: ClassDefinition
) -> None:
    options = (
        workspace.options(definition, quarantine=True, checkpoint="checkpoint")
        | ROUTES[topic]
    )
    messages_df = stream_topics(workspace.spark, data_dir, topic)
    load_messages(
        messages_df, options, trigger=AVAILABLE_NOW_TRIGGER
    ).awaitTermination()


def stream_dead_letters(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Load the three keyed topics, quarantining invalid messages, and return the dead letters.

    The quarantine keeps the original payloads so that messages can be corrected and replayed.
    """
    workspace = Workspace(spark, work_dir, GAME, PERSON, OWN_VECTOR)
    routes = {topic: ROUTES[topic] for topic in ("games", "people", "vectors")}
    options = workspace.options(quarantine=True, checkpoint="checkpoint")
    messages_df = stream_topics(spark, data_dir, *routes)
    route_messages(
        messages_df, routes, options, AVAILABLE_NOW_TRIGGER
    ).awaitTermination()
    return to_dead_letters(workspace.quarantine()).select(
        *POSITION_COLUMNS,
        "reason",
        "sent_at",
        F.octet_length("msg_value").alias("value_bytes"),
    )


def stream_route_topics(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Route a multi-topic stream to four classes and return reconciliation counts per topic.

    The counts come from the target, the receipts and the quarantine, not from the source.
    """
    workspace = Workspace(spark, work_dir, *CLASSES_BY_TOPIC.values())
    options = workspace.options(quarantine=True, receipts=True, checkpoint="checkpoint")
    messages_df = stream_table(spark, data_dir, "topic_messages")
    route_messages(
        messages_df, ROUTES, options, AVAILABLE_NOW_TRIGGER
    ).awaitTermination()

    topic_column = F.coalesce(
        *(
            F.when(F.col("class_name") == definition.name, topic)
            for topic, definition in CLASSES_BY_TOPIC.items()
        )
    )
    accepted_df = workspace.traced(*CLASSES_BY_TOPIC.values(), only="row_count").select(
        topic_column,
        "class_name",
        F.coalesce("trace.row_count", F.lit(1)),
        F.lit(False),
    )
    rejected_df = workspace.quarantine().select(
        "source.topic", "class_name", F.lit(1), F.lit(True)
    )
    return (
        rejected_df.union(accepted_df)
        .toDF("topic", "class_name", "messages", "is_rejected")
        .groupBy("topic", "class_name")
        .agg(
            F.sum("messages").alias("message_count"),
            F.count_if("is_rejected").alias("rejected_count"),
            F.count_if(~F.col("is_rejected")).alias("object_count"),
        )
    )
