"""Shared test helpers: sample class definitions, row builders and a fake client."""

from __future__ import annotations

import datetime
import json
import sys
import uuid
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from vectorload import Client, define_class
from vectorload.jobs.tables import SCHEMAS

cloudpickle.register_pickle_by_value(sys.modules[__name__])

NOTE = define_class("Note", title="text", stars="int")
EMPTY = define_class("Empty")
MESSAGES = SCHEMAS["topic_messages"]


def make_uuid(number: int) -> str:
    return str(uuid.UUID(int=number))


def at(minute: int) -> datetime.datetime:
    return datetime.datetime(2025, 3, 9, 2) + datetime.timedelta(minutes=minute)


def message(offset: int, value, *, topic="notes", shard=0, minute=0, key=None) -> tuple:
    """Build a row matching the ``MESSAGES`` schema, serializing a dict value as JSON."""
    payload = json.dumps(value).encode() if isinstance(value, dict) else value
    return (offset, topic, shard, at(minute), key, payload)


def _build_arrow_table(rows: list[tuple], schema: str) -> tuple[pa.Table, StructType]:
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema


def create_df(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """Create a DataFrame readable without a Python worker. Structs may be dicts or tuples."""
    return spark.createDataFrame(*_build_arrow_table(rows, schema))


def write_stream_file(source_dir: Path, rows: list[tuple], schema: str) -> None:
    """Write the rows to a new Parquet file in a streaming source directory."""
    source_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        _build_arrow_table(rows, schema)[0], source_dir / f"{uuid.uuid4().hex}.parquet"
    )


def collect_rows(df: DataFrame, *columns) -> list[tuple]:
    """Collect the rows as plain tuples in a deterministic order."""
    selected_df = df.select(*columns) if columns else df
    return sorted(
        (tuple(row.values()) for row in selected_df.toArrow().to_pylist()), key=repr
    )


def sort_rows(rows) -> list[tuple]:
    return sorted(rows, key=repr)


def collect_properties(objects_df: DataFrame) -> dict[str, dict]:
    return {
        object_id: json.loads(text)
        for object_id, text in collect_rows(objects_df, "object_id", "properties_json")
    }


class RecordingClient(Client):
    """Fake client for the Note class that saves each request as JSON in the ``host`` directory."""

    def get_class(self, name):
        return NOTE.to_dict() if name == NOTE.name else None

    def send(self, objects, consistency_level):
        request = {
            "objects": [
                json.loads(payload) for payload in objects["payload"].to_pylist()
            ],
            "consistency_level": consistency_level,
            "headers": dict(self.connection.headers),
            "secrets": dict(self.connection.credentials.secrets),
            "timeout": self.connection.timeout,
        }
        Path(self.connection.host, f"{uuid.uuid4().hex}.json").write_text(
            json.dumps(request)
        )
        titles = {obj["id"]: obj["properties"]["title"] for obj in request["objects"]}
        return {
            object_id: "not wanted"
            for object_id, title in titles.items()
            if title == "refuse"
        }


def read_recorded_requests(requests_dir: Path) -> list[dict]:
    return [json.loads(file.read_text()) for file in requests_dir.glob("*.json")]


def collect_plan_metrics(df: DataFrame) -> list[tuple[str, str, dict[str, int]]]:
    """Execute ``df`` and return the name, output columns and metrics of each executed plan node."""
    df.collect()
    node_metrics = []
    stack = [df._jdf.queryExecution().executedPlan()]
    while stack:
        node = stack.pop()
        if node.nodeName() == "AdaptiveSparkPlan":
            stack.append(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            stack.append(node.plan())
        else:
            stack += map(node.children().apply, range(node.children().size()))
            pairs = map(node.metrics().toList().apply, range(node.metrics().size()))
            metrics = {pair._1(): pair._2().value() for pair in pairs}
            node_metrics.append(
                (node.nodeName().strip(), node.output().toString(), metrics)
            )
    return node_metrics
