"""Distributed file listing that builds a manifest of the files under a path.

Spark's readers silently skip empty files and do not report files that produce no rows. The manifest
lets a load account for every input file. Listing runs on executors using PyArrow file systems.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from vectorload import storage
from vectorload.sinks.delivery import register_pickle_by_value
from vectorload.storage import Scratch, arrow_location

_ENTRY_SCHEMA = pa.schema(
    [("name", pa.string()), ("file_bytes", pa.int64()), ("is_folder", pa.bool_())]
)
# Names that Spark's readers ignore: marker files, checksums and in-progress copies.
_HIDDEN_NAME_PATTERN = re.compile(r"_[^=]*|\..*|.*\._COPYING_", re.DOTALL)
# Regex equivalents of Hadoop glob wildcards. Character classes are handled separately.
_WILDCARDS = {"*": "[^/]*", "?": "[^/]", "{": "(?:", "}": ")"}


def file_path() -> Column:
    """Return each row's source file path, URL-decoded to match the manifest's file_id."""
    decoded = F.url_decode(F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B")))
    return F.replace(decoded, F.lit(":///"), F.lit(":/")).alias("file_id")


def list_files(spark: SparkSession, path: str, scratch: Scratch) -> DataFrame:
    """Recursively list the non-hidden files matching or under ``path``, saving the list in ``scratch``.

    Returns file_id (the file's path), file_bytes, and a ``location`` that tasks can open.
    Folders at the same depth are listed in parallel.
    """
    # The root ends before the first path segment that contains a wildcard.
    root, pattern = re.fullmatch(r"(?s)(.*?)(/[^/]*[*?\[{].*?)?/*", path).groups("")
    location = storage.resolve_path(spark, root)
    register_pickle_by_value()
    folders = spark.range(0, 1, 1, 1).select(F.lit("").alias("name"))
    files_by_depth = []
    while True:
        entries = folders.mapInArrow(
            functools.partial(_list_folder_entries, location),
            from_arrow_schema(_ENTRY_SCHEMA),
        )
        observation = Observation()
        entries = scratch.save(
            entries.observe(observation, F.count_if("is_folder").alias("folders"))
        )
        files_by_depth.append(entries.where("NOT is_folder"))
        if not (
            n_tasks := min(
                observation.get["folders"], spark.sparkContext.defaultParallelism
            )
        ):
            break
        folders = entries.where("is_folder").select("name").repartition(n_tasks, "name")
    files = functools.reduce(lambda acc, df: acc.union(df), files_by_depth)
    return files.where(
        F.col("name").rlike(rf"(?s)\A{_glob_to_regex(pattern)}(/.*)?\z")
    ).select(
        F.concat(F.lit(storage.absolute_path(spark, root)), "name").alias("file_id"),
        "file_bytes",
        F.concat(F.lit(location), "name").alias("location"),
    )


def find_unread_files(
    files: DataFrame, rows: DataFrame, max_bytes: int | None = None
) -> DataFrame:
    """Return the ``files`` that have no records in ``rows``, each with a ``reason``.

    The reason is ``blank``, ``too_large``, or ``unread`` if the file disappeared after listing.
    """
    size = F.col("file_bytes")
    reason = (
        F.when(size == 0, "blank")
        .when(size > max_bytes, "too_large")
        .otherwise("unread")
    )
    unread = files.join(rows.select("file_id").distinct(), "file_id", "left_anti")
    return unread.select("file_id", reason.alias("reason"))


def _glob_to_regex(pattern: str) -> str:
    def translate(match: re.Match) -> str:
        if match["set"]:
            return re.sub(r"\A\[!", "[^", match["set"])
        return (
            "|"
            if match["choice"]
            else _WILDCARDS.get(match[0]) or re.escape(match[0][-1])
        )

    return re.sub(
        r"(?s)(?P<set>\[.+?\])|(?P<choice>,(?=[^{]*\}))|\\?.", translate, pattern
    )


def _list_folder_entries(
    location: str, folders: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_system, root = arrow_location(location)
    for folder in (name for batch in folders for name in batch["name"].to_pylist()):
        if not folder and (root_info := file_system.get_file_info(root)).is_file:
            entries = {"": root_info}
        else:
            children = file_system.get_file_info(pyarrow.fs.FileSelector(root + folder))
            visible = [
                entry
                for entry in children
                if not _HIDDEN_NAME_PATTERN.fullmatch(entry.base_name)
            ]
            entries = {f"{folder}/{entry.base_name}": entry for entry in visible}
        rows = [
            (name, entry.size, not entry.is_file) for name, entry in entries.items()
        ]
        yield pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(_ENTRY_SCHEMA)))
