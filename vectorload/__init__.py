"""Load Spark tables and streams into a vector database.

Rows are conformed to the target class schema, encoded, validated and deduplicated using Spark
expressions, then sent in batches with retries. Start with :func:`load` or :func:`load_stream`.
"""

from vectorload.classes import ClassDefinition, Property, define_class
from vectorload.errors import (
    ClassNotFoundError,
    CountMismatchError,
    DeliveryError,
    InvalidRowsError,
    LoadError,
    OptionError,
    SchemaMismatchError,
    UnsupportedTypeError,
)
from vectorload.plans.files import load_csv, load_json
from vectorload.plans.load import load, prepare, read_quarantine
from vectorload.plans.ordered import load_by_shard
from vectorload.plans.recovery import redeliver, resume
from vectorload.plans.restore import restore
from vectorload.plans.sync import sync
from vectorload.session import configure
from vectorload.sinks.client import Client
from vectorload.sinks.data_source import register
from vectorload.sinks.delivery import Delivery, read_receipts
from vectorload.sources.object_table import ObjectTable
from vectorload.streaming.load import load_stream, read_unchanged
from vectorload.streaming.messages import load_messages, route_messages

__all__ = [
    "ClassDefinition",
    "ClassNotFoundError",
    "Client",
    "CountMismatchError",
    "Delivery",
    "DeliveryError",
    "InvalidRowsError",
    "LoadError",
    "ObjectTable",
    "OptionError",
    "Property",
    "SchemaMismatchError",
    "UnsupportedTypeError",
    "configure",
    "define_class",
    "load",
    "load_by_shard",
    "load_csv",
    "load_json",
    "load_messages",
    "load_stream",
    "prepare",
    "read_quarantine",
    "read_receipts",
    "read_unchanged",
    "redeliver",
    "register",
    "restore",
    "resume",
    "route_messages",
    "sync",
]
