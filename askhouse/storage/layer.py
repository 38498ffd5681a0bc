"""Lakehouse layers: folders of tables exposed as SQL namespaces."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from itertools import groupby
from urllib.parse import unquote

from pyspark.sql import SparkSession

from askhouse.functions.names import quoted
from askhouse.storage.files import Location
from askhouse.storage.managed import ManagedLayer, ManagedTable
from askhouse.storage.scratch import scratch_folder
from askhouse.storage.table import REMOVED_COLUMN, Table, Version

# The folder name that Spark uses for a null or empty partition value.
_BLANK_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class Layer:
    """The tables under ``path``, exposed in SQL as ``<name>.<table>``."""

    def __init__(self, spark: SparkSession, name: str, path: str):
        self.spark = spark
        self.name = name
        self._root = Location(spark, path)
        self.path = self._root.uri

    def create(self) -> None:
        """Create the layer's folder and namespace. This operation is idempotent."""
        self._root.make_folder()
        if not self.spark.catalog.databaseExists(self.name):
            namespace = quoted(self.name)
            path = _sql_literal(self._root.absolute_uri())
            self.spark.sql(
                f"CREATE NAMESPACE IF NOT EXISTS {namespace} LOCATION {path}"
            )

    def table(self, name: str) -> Table:
        """Return a table that updates its SQL view on every commit."""
        return Table(self.spark, f"{self.path}/{name}", on_commit=self.publish)

    def tables(self) -> list[Table]:
        """List the layer's tables from storage, without querying the catalog."""
        candidates = map(self.table, self._root.children())
        return [table for table in candidates if table.exists()]

    def publish(self, table: Table) -> None:
        """Create or replace the SQL view over the table's current version."""
        self.create()
        view = f"{quoted(self.name)}.{quoted(table.name)}"
        query = _build_version_query(
            f"{self._root.absolute_uri()}/{table.name}", table.version()
        )
        self.spark.sql(f"CREATE OR REPLACE VIEW {view} AS {query}")


AnyTable = Table | ManagedTable
AnyLayer = Layer | ManagedLayer


@dataclass(frozen=True)
class Lake:
    """The bronze, silver and gold layers. Bronze is plain folders and has no namespace."""

    bronze: str
    silver: AnyLayer
    gold: AnyLayer

    @classmethod
    def at(cls, spark: SparkSession, root: str | None = None) -> Lake:
        """Return a lake with its layers under ``root``, which defaults to a new scratch folder.

        In a catalog shared with other applications, a scratch lake uses the namespaces
        ``scratch_silver`` and ``scratch_gold`` to avoid overwriting the production views.
        """
        prefix = "scratch_" if root is None and _catalog_is_shared(spark) else ""
        root = root or scratch_folder(spark, "lake")
        layers = (
            Layer(spark, prefix + name, f"{root}/{name}") for name in ("silver", "gold")
        )
        return cls(f"{root}/bronze", *layers)


def _catalog_is_shared(spark: SparkSession) -> bool:
    return (
        spark.conf.get("spark.sql.catalogImplementation") != "in-memory"
        or spark.conf.get(f"spark.sql.catalog.{spark.catalog.currentCatalog()}", None)
        is not None
    )


def _build_version_query(path: str, version: Version) -> str:
    """Build the SQL query for a table version, merging any patches on read."""
    if not version.patches:
        return _build_folder_scans(path, version)
    cols = ", ".join(map(quoted, version.schema.names))
    keys = [*map(quoted, version.patch_keys)]
    changes_sql = " UNION ALL ".join(
        f"SELECT {cols}, {REMOVED_COLUMN}, {index} AS _patch FROM parquet.{quoted(f'{path}/{patch}')}"
        for index, patch in enumerate(version.patches)
    )
    join_condition = " AND ".join(f"stored.{key} <=> changes.{key}" for key in keys)
    row_number = (
        f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY _patch DESC)"
    )
    return f"""
        SELECT * FROM ({_build_folder_scans(path, version)}) stored
        LEFT ANTI JOIN ({changes_sql}) changes ON {join_condition}
        UNION ALL
        SELECT {cols} FROM (SELECT *, {row_number} AS _position FROM ({changes_sql}))
        WHERE _position = 1 AND NOT {REMOVED_COLUMN}"""


def _build_folder_scans(path: str, version: Version) -> str:
    """Build a ``UNION ALL`` query with one scan per write folder that the version references."""
    if not version.folders:
        return f"SELECT inline(CAST(NULL AS ARRAY<STRUCT<{version.schema.toDDL()}>>))"
    scans = []
    for write_dir, folders in groupby(
        sorted(version.folders), lambda name: name.partition("/")[0]
    ):
        exprs = {name: quoted(name) for name in version.schema.names}
        condition = "true"
        if name := version.partition_by:
            value_expr = _partition_value(exprs[name], folders)
            exprs[name], condition = (
                f"{value_expr} AS {exprs[name]}",
                f"{value_expr} IS NOT NULL",
            )
        uri = quoted(f"{path}/{write_dir}")
        scans.append(
            f"SELECT {', '.join(exprs.values())} FROM parquet.{uri} WHERE {condition}"
        )
    return " UNION ALL ".join(scans)


def _partition_value(column: str, folders: Iterable[str]) -> str:
    """Build SQL that returns the partition value as a string, regardless of its inferred type.

    The expression is null for partitions not in ``folders``.
    """
    cases = []
    for folder in folders:
        value = unquote(folder.rpartition("=")[2])
        if value == _BLANK_PARTITION:
            cases.append(f"WHEN {column} IS NULL THEN ''")
        else:
            cases.append(
                f"WHEN {column} = {_sql_literal(value)} THEN {_sql_literal(value)}"
            )
    return f"CASE {' '.join(cases)} END"


def _sql_literal(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
