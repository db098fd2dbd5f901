"""Utilities for managing folders and writing tables on the cluster's shared storage."""

from __future__ import annotations

import contextlib
import posixpath
import re
import tempfile
import uuid
from collections.abc import Iterator, Sequence
from urllib.parse import quote

import pyarrow.fs
from pyspark.sql import Column, DataFrame, SparkSession

from vectorload.errors import OptionError

_COMMITTED = "_COMMITTED"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_MAX_FILE_WRITERS_CONF = "spark.sql.maxConcurrentOutputFileWriters"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the configured checkpoint directory, which holds intermediate results.

    If none is configured, only a local session falls back to a temporary directory.
    """
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not context.master.startswith("local"):
        raise OptionError(
            "Set spark.checkpoint.dir to a folder that all executors can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="vectorload-"))
    return context.getCheckpointDir()


def new_folder_path(spark: SparkSession) -> str:
    """Generate a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/vectorload-{uuid.uuid4().hex}"


def write_table(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``rows`` to a new Parquet table and read it back to avoid recomputation."""
    rows.write.partitionBy(*partition_by).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_split(
    rows: DataFrame, folder: str, target_table: Column, names: Sequence[str]
) -> list[DataFrame]:
    """Route each row to the new table in ``folder`` named by ``target_table``, in a single pass.

    ``target_table`` must evaluate to one of ``names``. Creates and returns one table per name,
    even if it is empty.
    """
    spark = rows.sparkSession
    staging_path = f"{folder}/_unfinished-{uuid.uuid4().hex}"
    try:
        # Allow one concurrent writer per table so that tasks do not need to sort their rows.
        with _override_conf(spark, _MAX_FILE_WRITERS_CONF, str(len(names) + 1)):
            rows.withColumn("_side", target_table).write.partitionBy("_side").parquet(
                staging_path
            )
        for name in names:
            if not exists(spark, f"{staging_path}/_side={name}"):
                rows.limit(0).write.parquet(f"{staging_path}/_side={name}")
            rename(spark, f"{staging_path}/_side={name}", f"{folder}/{name}")
    finally:
        remove(spark, staging_path)
    return [
        spark.read.schema(rows.schema).parquet(f"{folder}/{name}") for name in names
    ]


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as a new table in the shared folder, so it survives executor loss."""
    return _write_step(rows, new_folder_path(rows.sparkSession))


class Scratch:
    """A temporary folder for an operation's intermediate tables, deleted on exit.

    A DataFrame that outlives the ``with`` block must not read them; :func:`materialize` it first.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = new_folder_path(spark)

    def __enter__(self) -> Scratch:
        return self

    def __exit__(self, *_exc_info) -> None:
        remove(self._spark, self._folder)

    def save(self, rows: DataFrame) -> DataFrame:
        return _write_step(rows, f"{self._folder}/{uuid.uuid4().hex}")


def _write_step(rows: DataFrame, path: str) -> DataFrame:
    # Reading the table back truncates the lineage, so upstream shuffle files can be cleaned up.
    with _override_conf(rows.sparkSession, _SHUFFLE_CLEANUP_CONF, "true"):
        rows.write.parquet(path, compression="zstd")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextlib.contextmanager
def _override_conf(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    original_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, original_value)


def write_once(rows: DataFrame, folder: str, part: str) -> bool:
    """Idempotently add ``rows`` to the table in ``folder`` as ``part``.

    The part is written to a hidden staging folder and then renamed, so an interrupted write leaves
    nothing visible. Object stores rename file by file, so a commit marker is written last to mark
    the part complete. An existing part without the marker is moved to a hidden folder and
    rewritten. Returns True if the part was written, or False if it was already committed.
    """
    spark = rows.sparkSession
    path = f"{folder}/{part}"
    if exists(spark, f"{path}/{_COMMITTED}"):
        return False
    staging_path = f"{folder}/_unfinished-{uuid.uuid4().hex}"
    rows.write.parquet(staging_path)
    if exists(spark, path):
        rename(spark, path, f"{folder}/_incomplete-{uuid.uuid4().hex}")
    rename(spark, staging_path, path)
    create_marker_file(spark, f"{path}/{_COMMITTED}")
    return True


def create_marker_file(spark: SparkSession, path: str) -> None:
    """Create an empty marker file at ``path``."""
    file_system, marker = _hadoop_location(spark, path)
    file_system.create(marker).close()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the file and subfolder names in ``folder``, or an empty list if it does not exist."""
    file_system, hadoop_path = _hadoop_location(spark, folder)
    entries = (
        file_system.listStatus(hadoop_path) if file_system.exists(hadoop_path) else []
    )
    return [entry.getPath().getName() for entry in entries]


def remove(spark: SparkSession, path: str) -> None:
    """Recursively delete a folder created by this run."""
    file_system, hadoop_path = _hadoop_location(spark, path)
    file_system.delete(hadoop_path, True)


def rename(spark: SparkSession, old: str, new: str) -> None:
    """Rename a folder. The destination must not already exist."""
    file_system, target = _hadoop_location(spark, new)
    file_system.mkdirs(target.getParent())
    if file_system.exists(target) or not file_system.rename(
        _hadoop_location(spark, old)[1], target
    ):
        raise OSError(f"Could not rename {old} to {new}")


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _hadoop_location(spark, path)
    return file_system.exists(hadoop_path)


def size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a folder."""
    file_system, hadoop_path = _hadoop_location(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def absolute_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified ``path``, in the form Spark reports for the files under it."""
    file_system, hadoop_path = _hadoop_location(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def resolve_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified ``path`` with mounts resolved, for use outside Spark."""
    file_system, hadoop_path = _hadoop_location(spark, path)
    hadoop_path = file_system.makeQualified(hadoop_path)
    missing_segments = []
    while not hadoop_path.isRoot() and not file_system.exists(hadoop_path):
        missing_segments.insert(0, hadoop_path.getName())
        hadoop_path = hadoop_path.getParent()
    return posixpath.join(
        file_system.resolvePath(hadoop_path).toString(), *missing_segments
    )


def arrow_location(path: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Convert a Spark path to an Arrow file system and path. Paths without a scheme are local."""
    root, fs_path = re.fullmatch(r"(\w+:(?://[^/]*)?)?(.*)", path, re.DOTALL).groups()
    if root is None:
        return pyarrow.fs.LocalFileSystem(), fs_path
    # Arrow requires a percent-encoded URI and uses the s3 scheme instead of Hadoop's s3a or s3n.
    return pyarrow.fs.FileSystem.from_uri(
        re.sub(r"\As3[an]:", "s3:", root) + quote(fs_path)
    )


def _hadoop_location(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
