"""Stage task output in a hidden directory until the write is committed or aborted."""

from __future__ import annotations

import contextlib
import posixpath

import pyarrow.fs

from vectorload.storage import arrow_location


class StagingArea:
    """Manages the hidden staging ``folder`` for one write attempt, inside the table at ``path``.

    The folder mirrors the table's layout. The writing run generates ``attempt_id`` at random, so
    no other write shares the folder. Files prefixed with ``_`` are incomplete task output.
    """

    def __init__(self, path: str, attempt_id: str):
        self.files, self._table = arrow_location(path)
        self.folder = posixpath.join(self._table, f"_staged-{attempt_id}")

    def publish(self) -> None:
        """Move completed files into the table, overwriting files with the same name."""
        selector = pyarrow.fs.FileSelector(
            self.folder, allow_not_found=True, recursive=True
        )
        for entry in self.files.get_file_info(selector):
            if entry.is_file and not entry.base_name.startswith("_"):
                target_path = posixpath.join(
                    self._table, posixpath.relpath(entry.path, self.folder)
                )
                self.files.create_dir(posixpath.dirname(target_path))
                self.files.move(entry.path, target_path)
        self.discard()

    def discard(self) -> None:
        with contextlib.suppress(FileNotFoundError):
            self.files.delete_dir(self.folder)
