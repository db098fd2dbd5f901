"""An append-only Parquet table of objects, partitioned by class and tenant bucket.

It stores a database export in queryable form and can replace a database as the target of a load:
pass its folder as the ``path`` option. Writing an existing object appends a new version, and
:meth:`ObjectTable.current` returns the latest one.

:meth:`ObjectTable.compact` writes the current objects to a snapshot, sorted by id. Reads then use
the snapshot instead of the files it covers, and merge only the rows appended since. Later
compactions rewrite only the files that contain an updated object and reuse the rest.
"""

from __future__ import annotations

import functools
import uuid
from collections import Counter
from collections.abc import Callable, Collection, Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from vectorload import classes, storage
from vectorload.classes import ClassDefinition
from vectorload.functions.encoding import get_encoded_type
from vectorload.operators.groups import null_safe_join, latest_by_key
from vectorload.operators.objects import OBJECT_KEY, VECTOR_COLUMNS
from vectorload.operators.sieve import BloomFilter
from vectorload.options import Connection
from vectorload.sinks.delivery import new_run_id
from vectorload.sinks.folder import TENANT_BUCKETS, FolderClient, tenant_bucket
from vectorload.sources.snapshots import SNAPSHOTS_FOLDER, Manifest, SnapshotFile

KEY_COLUMNS = ["tenant_name", "object_id"]
SCHEMA = (
    StructType()
    .add("class_name", StringType())
    .add("tenant_bucket", IntegerType())
    .add("tenant_name", StringType())
    .add("object_id", StringType())
    .add("properties_json", StringType())
    .add("vector", classes.VECTOR_TYPE)
    .add("vectors", MapType(StringType(), classes.VECTOR_TYPE))
    .add("multi_vectors", MapType(StringType(), classes.MULTI_VECTOR_TYPE))
    .add("stored_at", TimestampNTZType())
    .add("run_id", LongType())
    .add("version", LongType())
)
# An object's current version is the row that sorts last by these columns.
WRITE_ORDER = ["run_id", "version", "stored_at"]

_PARTITION_COLUMNS = ["class_name", "tenant_bucket"]
# Summary of an object's version history, stored on its current row.
_HISTORY_COLUMNS = ["first_run_id", "version_count"]
_SNAPSHOT_SCHEMA = StructType(
    [*SCHEMA, *(StructField(n, LongType()) for n in _HISTORY_COLUMNS)]
)
# Limits how much of a file a lookup by id decodes. The page index may reduce this further.
_ROW_GROUP_BYTES = 8 << 20
_MAX_SNAPSHOTS = 8
_SHORT_LIST, _MOST_SINGLE_IDS = 10, 1000


class ObjectTable:
    """An object table stored in the folder ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = storage.resolve_path(spark, path)

    def create_classes(self, *definitions: ClassDefinition) -> None:
        """Declare the classes that loads may write to."""
        for definition in definitions:
            client = FolderClient(Connection(path=self.path), new_run_id())
            client.create_class(definition.to_dict())

    def append(self, objects: DataFrame) -> int:
        """Append objects as is, without a shuffle, and return the assigned run id.

        ``SCHEMA`` columns missing from ``objects`` are null. New rows supersede those of earlier
        writes. If an object appears more than once, the row with the highest version is current.
        """
        run_id = new_run_id()
        bucket = (
            F.crc32(F.coalesce("tenant_name", F.lit("")).cast("binary"))
            % TENANT_BUCKETS
        )
        rows = objects.to(SCHEMA).withColumns(
            {"tenant_bucket": bucket, "run_id": F.lit(run_id)}
        )
        sorted_rows = rows.sortWithinPartitions(*_PARTITION_COLUMNS, "tenant_name")
        sorted_rows.write.partitionBy(*_PARTITION_COLUMNS).mode("append").parquet(
            self.path
        )
        return run_id

    def read(
        self,
        class_name: str,
        tenants: Sequence[str | None] | None = None,
        with_vectors: bool = True,
        ids: Collection[str] | None = None,
    ) -> DataFrame:
        """Read all rows of a class, optionally filtered by ``tenants`` or ``ids``.

        Rows are not deduplicated, so an object rewritten since the last compaction appears more
        than once. Files of other classes are pruned, as are snapshot files and row groups whose id
        range contains none of the ``ids``.
        """
        parts = _TableState(self).parts([class_name], ids)
        rows = _union([part for part in parts if part is not None])
        return _select_objects(rows, tenants, with_vectors, ids).drop(
            "tenant_bucket", *_HISTORY_COLUMNS
        )

    def current(
        self,
        class_name: str,
        tenants: Sequence[str | None] | None = None,
        with_vectors: bool = True,
        ids: Collection[str] | None = None,
    ) -> DataFrame:
        """Return the latest row per object from :meth:`read`, with first_run_id and version_count.

        Only objects written since the last compaction are shuffled.
        """
        filter_fn = functools.partial(
            _select_objects, tenants=tenants, with_vectors=with_vectors, ids=ids
        )
        return _merge_current_objects(
            *_TableState(self).parts([class_name], ids), filter_fn
        ).drop("tenant_bucket")

    def all_current(self) -> DataFrame:
        """Return the :meth:`current` objects of all classes."""
        return _merge_current_objects(*_TableState(self).parts()).drop("tenant_bucket")

    def fetch(self, class_name: str, requests: DataFrame) -> DataFrame:
        """Look up :meth:`current` objects for any number of (tenant_name, object_id) keys.

        Duplicate requests return the object once, and few unrequested objects are shuffled.
        """
        keys = requests.select(*KEY_COLUMNS).distinct()
        candidates = _merge_current_objects(
            *_TableState(self).parts([class_name]), BloomFilter(keys).passed
        )
        return null_safe_join(candidates, keys, KEY_COLUMNS, "left_semi").drop(
            "tenant_bucket"
        )

    def compact(
        self,
        row_group_bytes: int = _ROW_GROUP_BYTES,
        max_snapshots: int = _MAX_SNAPSHOTS,
    ) -> list[str]:
        """Merge appended rows into a new snapshot and return the names of the compacted classes.

        Scans the keys of earlier snapshots and rewrites only the files that contain an updated
        object. A lookup by id may open one file per snapshot of its class, so a class that would
        exceed ``max_snapshots`` is fully rewritten.

        Compaction preserves query results and can run concurrently with loads. If interrupted, it
        leaves the table unchanged. Nothing is deleted, since readers may still be using the old
        files; see :meth:`obsolete_paths`.
        """
        state = _TableState(self)
        changed_classes = [
            row[0] for row in state.appended().select("class_name").distinct().collect()
        ]
        if not changed_classes:
            return []
        snapshot = uuid.uuid4().hex
        sort_columns = [*_PARTITION_COLUMNS, "object_id", "tenant_name"]
        stale = state.stale_files(changed_classes, max_snapshots)
        rows = _merge_current_objects(
            state.compacted(stale) if stale else None, state.appended()
        )
        rows = rows.repartitionByRange(*sort_columns).sortWithinPartitions(
            *sort_columns
        )
        writer = rows.write.option("parquet.block.size", row_group_bytes).partitionBy(
            *_PARTITION_COLUMNS
        )
        writer.parquet(f"{self.path}/{SNAPSHOTS_FOLDER}/{snapshot}")

        object_id = F.coalesce("object_id", F.lit(""))
        snapshot_rows = state.snapshot(snapshot).withColumn("file", _file_name())
        id_ranges = snapshot_rows.groupBy("file", "class_name").agg(
            F.min(object_id), F.max(object_id)
        )
        files = [file for file in state.manifest.files if file not in stale]
        files += [SnapshotFile(snapshot, *row) for row in id_ranges.collect()]
        Manifest(state.manifest.number + 1, tuple(files), state.appended_files).publish(
            self.path
        )
        return changed_classes

    def obsolete_paths(self) -> list[str]:
        """List the appended files, snapshots and snapshot files that new reads no longer use.

        They are safe to delete once no compaction or older read is in progress.
        """
        state = _TableState(self)
        superseded = map(unquote, state.appended_files & state.manifest.absorbed)
        unused = [
            f"{SNAPSHOTS_FOLDER}/{name}"
            for name in state.manifest.unused_snapshots(self.path)
        ]
        live_files = {(file.snapshot, file.name) for file in state.manifest.files}
        rewritten = [
            f"{SNAPSHOTS_FOLDER}/{snapshot}/{unquote(name)}"
            for snapshot in {snapshot for snapshot, _ in live_files}
            for name in _get_input_files(state.snapshot(snapshot))
            if (snapshot, name) not in live_files
        ]
        return sorted(
            f"{self.path}/{name}" for name in (*superseded, *unused, *rewritten)
        )


class _TableState:
    """A point-in-time view of a table's files."""

    def __init__(self, table: ObjectTable):
        self._spark, self._path = table.spark, table.path
        self.manifest = Manifest.latest(table.path)
        paths = [table.path] if storage.exists(table.spark, table.path) else []
        self._log = table.spark.read.schema(SCHEMA).parquet(*paths)

    @functools.cached_property
    def appended_files(self) -> frozenset[str]:
        return _get_input_files(self._log)

    def appended(self) -> DataFrame:
        """Return the appended rows that have not been compacted yet."""
        rows = self._log
        if self.manifest.absorbed:
            rows = rows.filter(
                _file_name().isin([*self.appended_files - self.manifest.absorbed])
            )
        return rows.withColumns(
            {"first_run_id": F.col("run_id"), "version_count": F.expr("1L")}
        )

    def snapshot(self, name: str) -> DataFrame:
        return self._spark.read.schema(_SNAPSHOT_SCHEMA).parquet(
            f"{self._path}/{SNAPSHOTS_FOLDER}/{name}"
        )

    def compacted(
        self, files: Collection[SnapshotFile], *extra_columns: Column
    ) -> DataFrame:
        """Read one or more snapshot ``files``, adding any ``extra_columns``."""
        file_filter = _file_name().isin([file.name for file in files])
        snapshots = map(self.snapshot, sorted({file.snapshot for file in files}))
        return _union(
            [rows.filter(file_filter).select("*", *extra_columns) for rows in snapshots]
        )

    def stale_files(
        self, class_names: Sequence[str], max_snapshots: int
    ) -> set[SnapshotFile]:
        """Return files with an updated object, plus all files of classes at the snapshot limit."""
        files = {file for file in self.manifest.files if file.class_name in class_names}
        snapshot_counts = Counter(
            name for name, _ in {(f.class_name, f.snapshot) for f in files}
        )
        stale = {
            file for file in files if snapshot_counts[file.class_name] >= max_snapshots
        }
        if stale == files:
            return stale
        appended_keys = self.appended().select(*OBJECT_KEY).distinct()
        existing = self.compacted(files - stale, _file_name().alias("file")).select(
            *OBJECT_KEY, "file"
        )
        replaced = null_safe_join(
            BloomFilter(appended_keys).passed(existing),
            appended_keys,
            OBJECT_KEY,
            "left_semi",
        )
        stale_names = {row.file for row in replaced.select("file").distinct().collect()}
        return stale | {file for file in files if file.name in stale_names}

    def parts(
        self,
        class_names: Sequence[str] | None = None,
        ids: Collection[str] | None = None,
    ) -> tuple[DataFrame | None, DataFrame | None]:
        """Return the (compacted, appended) rows of the given classes. At most one is None."""
        appended, files = self.appended(), self.manifest.files
        if class_names is not None:
            appended = appended.filter(_null_safe_isin("class_name", class_names))
            files = [file for file in files if file.class_name in class_names]
        if not files:
            return None, appended

        sorted_ids = sorted(ids or ())
        candidates = [
            file for file in files if ids is None or file.may_hold(sorted_ids)
        ]
        compacted = (
            self.compacted(candidates)
            if candidates
            else self.compacted(files[:1]).limit(0)
        )
        changed_classes = set(
            map(_parse_class_name, self.appended_files - self.manifest.absorbed)
        )
        has_appends = (
            changed_classes
            if class_names is None or None in class_names
            else changed_classes & {*class_names}
        )
        return compacted, appended if has_appends else None


def _get_input_files(table: DataFrame) -> frozenset[str]:
    return frozenset("/".join(uri.split("/")[-3:]) for uri in table.inputFiles())


def _file_name() -> Column:
    """Return each row's file name with its two partition folders. Filtering on it prunes files."""
    return F.substring_index("_metadata.file_path", "/", -3)


def _parse_class_name(file_name: str) -> str:
    # The class name is escaped twice: in the partition folder name and again in the URI.
    return unquote(unquote(file_name.partition("/")[0])).removeprefix("class_name=")


def _null_safe_isin(name: str, values: Sequence[str | None]) -> Column:
    in_values = F.col(name).isin([value for value in values if value is not None])
    return in_values | F.col(name).isNull() if None in values else in_values


def _select_objects(
    rows: DataFrame,
    tenants: Sequence[str | None] | None,
    with_vectors: bool,
    ids: Collection[str] | None,
) -> DataFrame:
    if tenants is not None:
        buckets = [tenant_bucket(tenant) for tenant in tenants]
        rows = rows.filter(
            F.col("tenant_bucket").isin(buckets)
            & _null_safe_isin("tenant_name", tenants)
        )
    if ids is not None:
        rows = rows.filter(_build_id_filter(sorted(ids)))
    return rows.drop(*([] if with_vectors else VECTOR_COLUMNS))


def _build_id_filter(ids: Sequence[str]) -> Column:
    """Build an object_id filter, split into short IN lists unless there are too many ids.

    Parquet prunes row groups by each value of a short list, but only by the range of a long one.
    """
    if len(ids) <= _SHORT_LIST or len(ids) > _MOST_SINGLE_IDS:
        return F.col("object_id").isin(ids)
    return _build_id_filter(ids[: len(ids) // 2]) | _build_id_filter(
        ids[len(ids) // 2 :]
    )


def _union(dfs: Sequence[DataFrame]) -> DataFrame:
    return functools.reduce(lambda acc, df: acc.unionByName(df), dfs)


def _merge_current_objects(
    compacted: DataFrame | None,
    appended: DataFrame | None,
    filter_fn: Callable[[DataFrame], DataFrame] = lambda rows: rows,
) -> DataFrame:
    """Merge compacted and appended rows into the latest version of each object.

    ``filter_fn`` is applied first and must keep either all or none of an object's rows.
    """
    resolved, to_merge = (
        [] if rows is None else [filter_fn(rows)] for rows in (compacted, appended)
    )
    if resolved and to_merge:
        bloom_filter = BloomFilter(to_merge[0].select(*OBJECT_KEY))
        resolved, to_merge = [bloom_filter.held_back(*resolved)], [
            bloom_filter.passed(*resolved),
            *to_merge,
        ]
    if to_merge:
        history_aggs = {
            "first_run_id": F.min("first_run_id"),
            "version_count": F.sum("version_count"),
        }
        resolved.append(
            latest_by_key(_union(to_merge), OBJECT_KEY, WRITE_ORDER, **history_aggs)
        )
    rows = _union(resolved)
    return rows.select(
        *(name for name in _SNAPSHOT_SCHEMA.names if name in rows.columns)
    )


def change_type_since(run_id: int) -> Column:
    """Classify :meth:`ObjectTable.current` rows as kept, replaced or inserted since ``run_id``."""
    return (
        F.when(F.col("run_id") <= run_id, "kept")
        .when(F.col("first_run_id") <= run_id, "replaced")
        .otherwise("inserted")
    )


def with_properties(objects: DataFrame, definition: ClassDefinition) -> DataFrame:
    """Add a parsed ``properties`` struct to objects encoded by this library. Dates stay strings."""
    schema = get_encoded_type(definition.json_schema)
    return objects.withColumn("properties", F.from_json("properties_json", schema))
