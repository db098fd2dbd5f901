"""The client interface that the sender uses to communicate with a target."""

from __future__ import annotations

import abc
from collections.abc import Mapping
from typing import Any, ClassVar

import pyarrow as pa

from vectorload.options import Connection

JSON_FORMAT = "json"
COLUMNAR_FORMAT = "columns"


def get_object_ids(objects: pa.RecordBatch) -> list[str]:
    return objects["object_id"].to_numpy(zero_copy_only=False).tolist()


class Client(abc.ABC):
    """A per-task connection to the target. Subclass it and pass it as the ``client`` option.

    ``request_format`` determines the columns passed to :meth:`send`. Both formats include
    class_name, tenant_name and object_id. ``JSON_FORMAT`` adds a payload column with each object's
    full JSON. ``COLUMNAR_FORMAT`` adds properties_json and whichever of vector, vectors and
    multi_vectors the load uses. It suits binary transports because vectors are never serialized
    to text.

    ``keeps_versions`` indicates that when a run sends multiple objects with the same id, the target
    keeps the highest version regardless of arrival order. Only such clients support the ``version``
    option; when it is set, they also receive a version column.
    """

    request_format: ClassVar[str] = JSON_FORMAT
    keeps_versions: ClassVar[bool] = False

    def __init__(self, connection: Connection, run_id: int):
        self.connection = connection
        self.run_id = run_id

    @abc.abstractmethod
    def get_class(self, name: str) -> Mapping[str, Any] | None:
        """Return the target's definition of a class, or None if the class does not exist."""

    @abc.abstractmethod
    def send(
        self, objects: pa.RecordBatch, consistency_level: str | None
    ) -> Mapping[str, str]:
        """Send one request for a single class and tenant, and return errors keyed by object id.

        Raise ``OSError`` or ``DeliveryError`` if the whole request fails, which triggers a retry.
        Any other exception fails the task.
        """

    def finish(self) -> None:
        """Called after a task's last request, unless the task ended early."""

    def close(self) -> None:
        """Always called last, on success or failure."""

    def stage(self, attempt_id: str, part_name: str) -> None:
        """Called by the data source before a task's first request, for targets that stage writes.

        ``attempt_id`` identifies this attempt at the whole write. ``part_name`` identifies the task
        and is stable across attempts.
        """

    def commit(self, attempt_id: str) -> None:
        """Publish staged data. Called on a new client after all tasks have finished."""

    def abort(self, attempt_id: str) -> None:
        """Discard staged data. Called on a new client after the write has failed."""
