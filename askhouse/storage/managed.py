"""Silver and gold layers backed by a Spark catalog whose table format supports ``MERGE INTO``.

These classes are drop-in replacements for ``Table`` and ``Layer`` in batch loads. The table format
determines which files an upsert rewrites, and other engines can read the tables.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from askhouse.functions.names import column, quoted
from askhouse.operators.upsert import UpsertSpec
from askhouse.storage.scratch import materialize_and_count, scratch_scope


class ManagedTable:
    """A catalog table in a namespace such as ``lakehouse.silver``. It may not exist yet."""

    def __init__(
        self,
        spark: SparkSession,
        namespace: str,
        name: str,
        properties: Mapping[str, str],
    ):
        self.spark = spark
        self.name = name
        # The table format commits as part of the write, so this hook runs before the write starts.
        self.before_commit: Callable[[], object] = lambda: None
        self._namespace = namespace
        self._identifier = f"{namespace}.{quoted(name)}"
        self._properties = properties

    def sibling(self, name: str) -> ManagedTable:
        return ManagedTable(self.spark, self._namespace, name, self._properties)

    def exists(self) -> bool:
        return self.spark.catalog.tableExists(self._identifier)

    def schema(self) -> StructType:
        return self.read().schema

    def read(self) -> DataFrame:
        return self.spark.table(self._identifier)

    def replace(self, df: DataFrame, partition_by: str | None = None) -> None:
        writer = df.writeTo(self._identifier)
        for key, value in self._properties.items():
            writer = writer.tableProperty(key, value)
        if partition_by:
            writer = writer.partitionedBy(column(partition_by))
        self.before_commit()
        writer.createOrReplace()

    def merge(self, df: DataFrame, spec: UpsertSpec) -> int:
        """Upsert ``df`` into the table and return the number of distinct source keys."""
        updates = {name: column(name, "incoming") for name in df.columns}
        insert_values = (
            dict.fromkeys(self.schema().names, F.lit(None)) | spec.on_insert | updates
        )
        # MERGE scans its source more than once, so materialize and count it first.
        with scratch_scope():
            source_df, num_keys = materialize_and_count(spec.one_per_key(df, spec.keys))
            self.before_commit()
            (
                source_df.alias("incoming")
                .mergeInto(self._identifier, self._same_key(spec.keys))
                .whenMatched(spec.replaces(quoted(self.name), "incoming"))
                .update({quoted(name): value for name, value in updates.items()})
                .whenNotMatched()
                .insert(
                    {quoted(name): insert_values[name] for name in self.schema().names}
                )
                .merge()
            )
        return num_keys

    def remove(self, keys_df: DataFrame) -> None:
        """Delete the rows whose key matches a row in ``keys_df``."""
        self.before_commit()
        source_df = keys_df.distinct().alias("incoming")
        condition = self._same_key(keys_df.columns)
        source_df.mergeInto(self._identifier, condition).whenMatched().delete().merge()

    def _same_key(self, keys: Sequence[str]) -> Column:
        key_pairs = (
            (column(key, quoted(self.name)), column(key, "incoming")) for key in keys
        )
        return reduce(and_, (target.eqNullSafe(source) for target, source in key_pairs))


class ManagedLayer:
    """A layer backed by the catalog namespace ``name``. New tables use the given ``properties``."""

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        properties: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.name = name
        self._properties = properties or {}

    def create(self) -> None:
        self.spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {self.name}")

    def table(self, name: str) -> ManagedTable:
        return ManagedTable(self.spark, self.name, name, self._properties)

    def tables(self) -> list[ManagedTable]:
        table_rows = self.spark.sql(f"SHOW TABLES IN {self.name}").collect()
        return [
            self.table(row.tableName)
            for row in sorted(table_rows)
            if not row.isTemporary
        ]

    def publish(self, table: ManagedTable) -> None:
        """No-op: the catalog always exposes the table's current version."""
