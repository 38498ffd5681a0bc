"""A Parquet table with atomic writes.

Spark cannot merge into plain Parquet, and overwriting a folder while reading it loses data.
Each write therefore goes to a new folder, and a version manifest lists the current folders::

    posts/_versions/00000002.json
    posts/_write=9f2c/year=2019/    the last full write
    posts/_write=9f2c/year=2020/
    posts/_write=41d7/              a patch: a small batch of changed rows

Patch rows supersede all earlier rows with the same keys, until a full write compacts them.
No version references the output of a failed write, so readers never see it. This module never
deletes files; see :meth:`Table.obsolete_folders`. Concurrent writers are not supported.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType, StructField, StructType

from askhouse.functions.names import column
from askhouse.operators.counter import RowCounter
from askhouse.operators.dedup import first_per_key
from askhouse.operators.joins import rows_with_keys, anti_join_keys, union_all
from askhouse.operators.sieve import (
    KeyBloomFilter,
    has_text_columns,
    should_use_bloom_filter,
)
from askhouse.operators.upsert import UpsertSpec, upsert_rows, upsert_with_bloom_filter
from askhouse.settings import PATCH_PERCENT, ROWS_PER_SHARD, parquet_codec
from askhouse.storage.files import Location
from askhouse.storage.scratch import materialize, scratch_scope

# Tombstone column that marks deleted keys in a patch.
REMOVED_COLUMN = "_removed"

_VERSIONS_DIR = "_versions"
_WRITE = "_write"
_MAX_PATCHES = 16


@dataclass(frozen=True)
class Version:
    """Metadata for a committed table snapshot."""

    number: int
    schema: StructType
    partition_by: str | None
    # Paths relative to the table root.
    folders: Sequence[str]
    # The writer's input offsets, committed atomically with the data.
    progress: Mapping[str, int]
    folder_rows: int = 0
    # Oldest first.
    patches: Sequence[str] = ()
    patch_keys: Sequence[str] = ()
    patch_rows: int = 0


class Table:
    """A table at ``path``, which may not exist yet. ``on_commit`` is called after each commit."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        on_commit: Callable[[Table], None] | None = None,
    ):
        self.spark = spark
        # Called after the data files are written. Raising an exception aborts the commit.
        self.before_commit: Callable[[], object] = lambda: None
        self._on_commit = on_commit
        self._root = Location(spark, path)
        self._versions = self._root / _VERSIONS_DIR
        self.path = self._root.uri
        self.name = self.path.rpartition("/")[2]

    def sibling(self, name: str) -> Table:
        """Return another table in the same parent folder."""
        return Table(
            self.spark, self.path.removesuffix(self.name) + name, self._on_commit
        )

    def version_number(self) -> int:
        """Return the current version number, starting at 1, or 0 if the table does not exist."""
        latest_manifest = self._versions.last_match("*.json")
        return int(latest_manifest.removesuffix(".json")) if latest_manifest else 0

    def exists(self) -> bool:
        return self.version_number() > 0

    def version(self, number: int | None = None) -> Version:
        """Load the metadata for a version, defaulting to the current one."""
        number = self.version_number() if number is None else number
        if not number:
            raise FileNotFoundError(f"There is no table at {self.path}")
        manifest = json.loads((self._versions / f"{number:08d}.json").read_text())
        return Version(
            **{**manifest, "schema": StructType.fromJson(manifest["schema"])}
        )

    def schema(self) -> StructType:
        return self.version().schema

    def progress(self) -> Mapping[str, int]:
        """Return the last committed progress, or an empty mapping if the table does not exist."""
        return self.version().progress if self.exists() else {}

    def read(self, version: int | None = None) -> DataFrame:
        """Read a snapshot of the table. Later writes do not affect the returned DataFrame."""
        return self._rows(self.version(version))

    def replace(
        self,
        df: DataFrame,
        partition_by: str | None = None,
        progress: Mapping[str, int] | None = None,
    ) -> None:
        """Create the table, or overwrite its schema and data.

        ``partition_by`` names a low-cardinality string column. Partition paths do not distinguish
        null from the empty string, so both are read back as the empty string.
        """
        if partition_by and df.schema[partition_by].dataType != StringType():
            raise TypeError(f"Partition column {partition_by} must be a string")
        number = self.version_number()
        schema = df.schema.toNullable()
        self._commit(
            self._adding(Version(number, schema, partition_by, [], {}), df), progress
        )

    def append(self, df: DataFrame, progress: Mapping[str, int] | None = None) -> None:
        """Append rows, leaving existing rows unchanged. Create the table if it does not exist."""
        if not self.exists():
            self.replace(df, progress=progress)
        elif self.version().patches:
            self.rewrite(lambda target_df: target_df.unionByName(df), progress)
        else:
            self._commit(self._adding(self.version(), df), progress)

    def merge(self, source_df: DataFrame, spec: UpsertSpec) -> int:
        """Upsert rows and return their distinct key count. Small batches are written as patches."""
        counter, snapshot = RowCounter(), self.version()

        def apply_upsert(target_df: DataFrame) -> DataFrame:
            merged_df = upsert_rows(target_df, source_df, spec, mark="_delivered")
            return counter.watch(merged_df, where="_delivered").drop("_delivered")

        num_rows = source_df.count() if spec.probe_keys else None
        if spec.probe_keys and self._has_room(snapshot, num_rows):
            with scratch_scope():
                matched_df = self.rows_with_keys(
                    source_df.select(*map(column, spec.keys))
                )
                self.patch(spec.keys, apply_upsert(matched_df))
        elif (
            spec.probe_keys
            and has_text_columns(source_df, besides=[*spec.keys, snapshot.partition_by])
            and should_use_bloom_filter(
                source_df, spec.keys, snapshot.folder_rows + num_rows
            )
            and set(source_df.dtypes) <= set((target_df := self._rows(snapshot)).dtypes)
        ):
            with scratch_scope():
                merged_df, num_keys = upsert_with_bloom_filter(
                    target_df, source_df, spec, num_rows
                )
                self._commit(self._holding(snapshot, merged_df), None)
            return num_keys
        else:
            self.rewrite(apply_upsert)
        return counter.total

    def rows_with_keys(self, keys: DataFrame) -> DataFrame:
        """Return the table rows that match a row in ``keys``.

        The keys are materialized first so that Spark knows their size and can broadcast a small
        key set instead of shuffling the table.
        """
        return rows_with_keys(self.read(), materialize(keys.distinct(), self.spark))

    def patch(
        self,
        keys: Sequence[str],
        df: DataFrame,
        deleted_keys: DataFrame | None = None,
        progress: Mapping[str, int] | None = None,
    ) -> None:
        """Upsert complete rows by key and delete the rows matching ``deleted_keys``.

        Each key may appear at most once across both inputs. Only the changes are written, unless
        the patches exceed the count limit (they are merged) or size limit (the table is rewritten).
        """
        snapshot = self.version()
        self._check_columns(snapshot, df)
        if snapshot.patches and list(snapshot.patch_keys) != list(keys):
            snapshot = self._holding(snapshot, self._rows(snapshot))
        if partition_col := snapshot.partition_by:
            df = df.withColumn(
                partition_col, F.coalesce(column(partition_col), F.lit(""))
            )
        changes = [df.withColumn(REMOVED_COLUMN, F.lit(False))]
        if deleted_keys is not None:
            changes.append(deleted_keys.withColumn(REMOVED_COLUMN, F.lit(True)))
        snapshot = self._patched(replace(snapshot, patch_keys=keys), union_all(changes))
        if not self._has_room(snapshot, 0):
            snapshot = self._holding(snapshot, self._rows(snapshot))
        elif len(snapshot.patches) > _MAX_PATCHES:
            base_snapshot = replace(snapshot, patches=(), patch_rows=0)
            snapshot = self._patched(base_snapshot, self._latest_changes(snapshot))
        self._commit(snapshot, progress)

    def remove(self, keys: DataFrame) -> None:
        """Delete the rows that match a row in ``keys``. Large deletes rewrite the table."""
        keys = keys.distinct()
        if self._has_room(self.version(), keys.count()):
            self.patch(keys.columns, self.read().limit(0), keys)
        else:
            self.rewrite(lambda target_df: anti_join_keys(target_df, keys))

    def rewrite(
        self,
        transform: Callable[[DataFrame], DataFrame],
        progress: Mapping[str, int] | None = None,
    ) -> None:
        """Overwrite the table with the result of applying ``transform`` to its current rows."""
        snapshot = self.version()
        self._commit(self._holding(snapshot, transform(self._rows(snapshot))), progress)

    def compact(self) -> None:
        """Rewrite the table into evenly sized files, applying all patches."""
        partition_col = self.version().partition_by
        self.rewrite(
            lambda df: df.hint("rebalance", *([partition_col] if partition_col else []))
        )

    def obsolete_folders(self, keep_versions: int = 2) -> list[str]:
        """List folders not referenced by the latest versions, for a retention job to delete.

        Call this only between loads: no version references an in-progress write's folder yet.
        """
        if keep_versions < 1:
            raise ValueError("The current version must be kept")
        retained = map(
            self.version, range(1, self.version_number() + 1)[-keep_versions:]
        )
        used = {
            folder
            for version in retained
            for folder in (*version.folders, *version.patches)
        }
        used_write_dirs = {folder.partition("/")[0] for folder in used}
        obsolete = []
        for write_dir in self._root.children():
            if write_dir in used_write_dirs:
                obsolete += [
                    folder
                    for folder in self._partitions(write_dir)
                    if folder not in used
                ]
            elif write_dir.startswith(f"{_WRITE}="):
                obsolete.append(write_dir)
        return [f"{self.path}/{folder}" for folder in obsolete]

    def _has_room(self, snapshot: Version, num_rows: int) -> bool:
        limit = PATCH_PERCENT.get(self.spark) * snapshot.folder_rows
        return 100 * (snapshot.patch_rows + num_rows) <= limit

    def _rows(self, snapshot: Version) -> DataFrame:
        df = self._folder_rows(snapshot)
        if not snapshot.patches:
            return df
        patched_keys = self._changes(snapshot).select(*map(column, snapshot.patch_keys))
        current_df = (
            self._latest_changes(snapshot)
            .filter(~F.col(REMOVED_COLUMN))
            .drop(REMOVED_COLUMN)
        )
        keys = snapshot.patch_keys
        may_shuffle = snapshot.patch_rows > ROWS_PER_SHARD.get(self.spark)
        if may_shuffle and should_use_bloom_filter(df, keys, snapshot.folder_rows):
            df, unmatched_df = KeyBloomFilter.of(
                patched_keys, keys, snapshot.patch_rows
            ).split(df, keys)
            current_df = unmatched_df.unionByName(current_df)
        return anti_join_keys(df, patched_keys).unionByName(current_df)

    def _folder_rows(self, snapshot: Version) -> DataFrame:
        if not snapshot.folders:
            null_cols = (
                F.lit(None).cast(field.dataType).alias(field.name)
                for field in snapshot.schema
            )
            return self.spark.range(0).select(*null_cols).limit(0)
        cols = {name: column(name) for name in snapshot.schema.names}
        if partition_col := snapshot.partition_by:
            cols[partition_col] = F.coalesce(cols[partition_col], F.lit("")).alias(
                partition_col
            )
        schema = StructType([*snapshot.schema, StructField(_WRITE, StringType())])
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        df = reader.parquet(*(f"{self.path}/{folder}" for folder in snapshot.folders))
        return df.select(*cols.values())

    def _changes(self, snapshot: Version) -> DataFrame:
        schema = StructType(
            [*snapshot.schema, StructField(REMOVED_COLUMN, BooleanType())]
        )
        reader = self.spark.read.schema(schema)
        return union_all(
            reader.parquet(f"{self.path}/{patch_dir}").withColumn(
                "_patch", F.lit(index)
            )
            for index, patch_dir in enumerate(snapshot.patches)
        )

    def _latest_changes(self, snapshot: Version) -> DataFrame:
        latest_df = first_per_key(
            self._changes(snapshot), snapshot.patch_keys, [F.desc("_patch")]
        )
        return latest_df.drop("_patch")

    def _adding(self, snapshot: Version, df: DataFrame) -> Version:
        """Write ``df`` and return an uncommitted snapshot with those rows appended."""
        self._check_columns(snapshot, df)
        write_dir, num_rows = self._write(df, snapshot.partition_by)
        folders = [
            *snapshot.folders,
            *(self._partitions(write_dir) if snapshot.partition_by else [write_dir]),
        ]
        return replace(
            snapshot, folders=folders, folder_rows=snapshot.folder_rows + num_rows
        )

    def _holding(self, snapshot: Version, df: DataFrame) -> Version:
        """Write ``df`` and return an uncommitted snapshot containing only those rows."""
        empty = Version(
            snapshot.number,
            snapshot.schema,
            snapshot.partition_by,
            [],
            snapshot.progress,
        )
        return self._adding(empty, df)

    def _patched(self, snapshot: Version, changes: DataFrame) -> Version:
        write_dir, num_rows = self._write(changes, None)
        patches = [*snapshot.patches, write_dir] if num_rows else snapshot.patches
        return replace(
            snapshot, patches=patches, patch_rows=snapshot.patch_rows + num_rows
        )

    def _check_columns(self, snapshot: Version, df: DataFrame) -> None:
        expected = {
            field.name: field.dataType.simpleString() for field in snapshot.schema
        }
        if dict(df.dtypes) != expected:
            raise ValueError(
                f"Table {self.name} has columns {expected}, not {dict(df.dtypes)}"
            )

    def _write(self, df: DataFrame, partition_by: str | None) -> tuple[str, int]:
        write_dir = f"{_WRITE}={uuid4().hex}"
        counter = RowCounter()
        writer = counter.watch(df).write.option(
            "compression", parquet_codec(self.spark)
        )
        writer.parquet(f"{self.path}/{write_dir}", partitionBy=partition_by)
        return write_dir, counter.total

    def _partitions(self, write_dir: str) -> list[str]:
        return [
            f"{write_dir}/{name}"
            for name in (self._root / write_dir).children()
            if "=" in name
        ]

    def _commit(self, snapshot: Version, progress: Mapping[str, int] | None) -> None:
        """Commit the snapshot as the next version after the one it was derived from."""
        self.before_commit()
        progress = {**snapshot.progress, **(progress or {})}
        snapshot = replace(snapshot, number=snapshot.number + 1, progress=progress)
        manifest_json = json.dumps(
            {**vars(snapshot), "schema": snapshot.schema.jsonValue()}
        )
        self._versions.add_file(f"{snapshot.number:08d}.json", manifest_json)
        if self._on_commit:
            self._on_commit(self)
