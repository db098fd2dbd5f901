"""Manifests that track an object table's snapshot files and the appended files they replace.

A compaction writes new files that are not yet visible to readers, then publishes one manifest.
Readers use the latest manifest, so compaction is atomic. Each manifest is self-contained, so either
of two concurrent compactions can safely win.
"""

from __future__ import annotations

import json
import uuid
from bisect import bisect_left, bisect_right
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow.fs

from vectorload.storage import arrow_location

SNAPSHOTS_FOLDER = "_snapshots"
_MANIFESTS_FOLDER = "_manifests"


class SnapshotFile(NamedTuple):
    """A data file in the ``snapshot`` folder, containing current objects sorted by id."""

    snapshot: str
    name: str
    class_name: str
    first_id: str
    last_id: str

    def may_hold(self, sorted_ids: Sequence[str]) -> bool:
        return bisect_left(sorted_ids, self.first_id) < bisect_right(
            sorted_ids, self.last_id
        )


@dataclass(frozen=True)
class Manifest:
    """The live snapshot ``files`` and the appended files compacted into them (``absorbed``)."""

    number: int = 0
    files: tuple[SnapshotFile, ...] = ()
    absorbed: frozenset[str] = frozenset()

    @classmethod
    def latest(cls, table_path: str) -> Manifest:
        """Load the table's latest manifest, or return an empty one if it was never compacted."""
        published = [
            name
            for name in _list_names(f"{table_path}/{_MANIFESTS_FOLDER}")
            if name.endswith(".json")
        ]
        if not published:
            return cls()
        file_system, path = arrow_location(
            f"{table_path}/{_MANIFESTS_FOLDER}/{max(published)}"
        )
        with file_system.open_input_stream(path) as file:
            payload = json.loads(file.read())
        files = tuple(SnapshotFile(**entry) for entry in payload["files"])
        return cls(payload["number"], files, frozenset(payload["absorbed"]))

    def publish(self, table_path: str) -> None:
        file_system, folder = arrow_location(f"{table_path}/{_MANIFESTS_FOLDER}")
        payload = {
            "number": self.number,
            "files": [file._asdict() for file in self.files],
            "absorbed": sorted(self.absorbed),
        }
        base_path = f"{folder}/{self.number:010}-{uuid.uuid4().hex}"
        file_system.create_dir(folder)
        with file_system.open_output_stream(f"{base_path}.unfinished") as file:
            file.write(json.dumps(payload).encode())
        file_system.move(f"{base_path}.unfinished", f"{base_path}.json")

    def unused_snapshots(self, table_path: str) -> set[str]:
        return _list_names(f"{table_path}/{SNAPSHOTS_FOLDER}") - {
            file.snapshot for file in self.files
        }


def _list_names(folder: str) -> set[str]:
    file_system, path = arrow_location(folder)
    entries = file_system.get_file_info(
        pyarrow.fs.FileSelector(path, allow_not_found=True)
    )
    return {entry.base_name for entry in entries}
