"""Silver layer: tables deduplicated by id and maintained with upserts."""

from collections.abc import Callable, Iterable, Mapping
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from askhouse.concurrency import run_concurrently, run_in_turns
from askhouse.functions.dates import utc_now
from askhouse.model import LOAD_DATE, YEARLY_TABLES
from askhouse.operators.dedup import deduplicate
from askhouse.operators.joins import union_all
from askhouse.operators.schemas import SchemaError, conform_to_schema
from askhouse.operators.upsert import UpsertSpec
from askhouse.plans.merge import create_or_merge, build_audit_columns
from askhouse.plans.profiles import FULL, Profile
from askhouse.plans.report import RowCount, log_row_count
from askhouse.plans.tombstones import drop_purged_records
from askhouse.settings import small_splits
from askhouse.sources.folders import scan_static, scan_yearly
from askhouse.storage.layer import AnyLayer, AnyTable


def upsert_silver(
    table: AnyTable,
    batch_df: DataFrame,
    load_time: datetime | None = None,
    *,
    key: str = "id",
    only_newer: bool = False,
    audit_column: str = LOAD_DATE,
) -> int:
    """Upsert the batch's latest row for each key and return its number of distinct keys.

    The initial load defines the schema. Later batches may omit columns, but are rejected if they
    add any. Incoming rows overwrite even newer target rows, so that a reload can correct the
    table; pass ``only_newer`` if batches can arrive out of order. Purged records are excluded.
    """
    options = {"key": key, "only_newer": only_newer, "audit_column": audit_column}
    source_df, spec = prepare_delivery(table, batch_df, load_time, **options)
    partition_column = "year" if ("year", "string") in source_df.dtypes else None
    return create_or_merge(table, source_df, spec, partition_column)


def prepare_delivery(
    table: AnyTable,
    batch_df: DataFrame,
    load_time: datetime | None,
    *,
    key: str = "id",
    only_newer: bool = False,
    audit_column: str = LOAD_DATE,
) -> tuple[DataFrame, UpsertSpec]:
    """Return the merge source and upsert spec used by :func:`upsert_silver`."""
    source_df = batch_df.drop(audit_column)
    if table.exists():
        source_df = conform_to_schema(source_df, table.schema())
    column_lookup = {name.lower(): name for name in source_df.columns}
    required = {key.lower(), "exported_at"} if only_newer else {key.lower()}
    if missing := required - column_lookup.keys():
        raise SchemaError(f"The delivery for {table.name} lacks {sorted(missing)}")
    exported_at = column_lookup.get("exported_at")
    spec = UpsertSpec(
        keys=[column_lookup[key.lower()]],
        one_per_key=partial(deduplicate, newest_by=exported_at),
        on_insert=build_audit_columns(audit_column, load_time),
        only_if_greater=exported_at if only_newer else None,
        probe_keys=True,
    )
    return drop_purged_records(table, source_df, spec), spec


def load_deliveries(
    silver: AnyLayer,
    batches: Mapping[str, DataFrame],
    load_time: datetime | None = None,
    audit_column: str = LOAD_DATE,
) -> list[RowCount]:
    """Upsert each batch into the table of the same name, stopping at the first error.

    Tables are written concurrently but committed in order. If one fails, the tables before it are
    committed and the tables after it are not.
    """
    load_time = load_time or utc_now()
    silver.create()

    def load_table(name: str, wait_to_commit: Callable[[], object]) -> RowCount:
        table = silver.table(name)
        table.before_commit = wait_to_commit
        num_keys = upsert_silver(
            table, batches[name], load_time, audit_column=audit_column
        )
        return log_row_count(name, "deduplicated", num_keys)

    # Parquet counts come from footer metadata. Observing the scan instead would double-count
    # rows when shuffle output is recomputed after an executor is lost.
    def count_rows(name: str, _wait_to_commit: Callable[[], object]) -> RowCount:
        return log_row_count(name, "read", batches[name].count())

    actions = [
        partial(action, name) for action in (load_table, count_rows) for name in batches
    ]
    with small_splits(silver.spark):
        return run_in_turns(silver.spark, actions)


def run_silver(
    bronze_root: str,
    silver: AnyLayer,
    profile: Profile = FULL,
    load_time: datetime | None = None,
    years: Iterable[int] | None = None,
) -> list[RowCount]:
    """Load the profile's tables from bronze into silver, reading only ``years`` if given."""
    spark, years = silver.spark, None if years is None else list(years)

    def scan_bronze(table: str) -> DataFrame:
        if table in YEARLY_TABLES:
            return scan_yearly(spark, bronze_root, table, years)
        return scan_static(spark, bronze_root, table)

    scans = run_concurrently(
        spark, (partial(scan_bronze, table) for table in profile.curated)
    )
    batches = dict(zip(profile.curated, scans))
    return load_deliveries(silver, batches, load_time, profile.silver_audit_column)


def year_coverage(
    bronze_root: str, table: AnyTable, count_columns: Mapping[str, str]
) -> DataFrame:
    """Compare bronze (``rows_read``) and silver (``num_rows``) row counts per year.

    ``count_columns`` maps extra output columns to the silver columns whose non-null values they
    count. This reveals year folders whose values were lost to a column name mismatch.
    """
    bronze_df = scan_yearly(table.spark, bronze_root, table.name).select("year")
    silver_df = table.read().select(
        "year", *count_columns.values(), F.lit(True).alias("_stored")
    )
    combined_df = union_all([bronze_df, silver_df]).withColumn(
        "table_name", F.lit(table.name)
    )
    return combined_df.groupBy("table_name", "year").agg(
        F.count_if(F.isnull("_stored")).alias("rows_read"),
        F.count("_stored").alias("num_rows"),
        *(F.count(column).alias(alias) for alias, column in count_columns.items()),
    )
