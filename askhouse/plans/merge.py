"""Create-or-upsert helpers with audit timestamps, shared by the silver and gold layers."""

from datetime import datetime

from pyspark.sql import Column, DataFrame

from askhouse.functions.dates import timestamp_literal, utc_now
from askhouse.operators.counter import RowCounter
from askhouse.operators.joins import union_all
from askhouse.operators.sieve import (
    has_text_columns,
    split_duplicate_candidates,
    should_use_bloom_filter,
)
from askhouse.operators.upsert import UpsertSpec
from askhouse.storage.layer import AnyTable
from askhouse.storage.scratch import scratch_scope


def build_audit_columns(
    audit_column: str, load_time: datetime | None
) -> dict[str, Column]:
    """Build the audit timestamp column for newly inserted rows. ``load_time`` defaults to now."""
    return {audit_column: timestamp_literal(load_time or utc_now())}


def create_or_replace(
    table: AnyTable, df: DataFrame, spec: UpsertSpec, partition_by: str | None = None
) -> int:
    """Overwrite the table, treating every row as an insert, and return the distinct key count."""
    counter = RowCounter()
    keys = spec.keys
    unique_dfs = []
    is_wide = spec.probe_keys and has_text_columns(df, besides=[*keys, partition_by])
    with scratch_scope():
        if is_wide and should_use_bloom_filter(df, keys, num_rows := df.count()):
            df, *unique_dfs = split_duplicate_candidates(df, keys, num_rows)
        df = union_all([spec.one_per_key(df, keys), *unique_dfs]).withColumns(
            spec.on_insert
        )
        table.replace(counter.watch(df), partition_by)
    return counter.total


def create_or_merge(
    table: AnyTable, df: DataFrame, spec: UpsertSpec, partition_by: str | None = None
) -> int:
    """Upsert rows that conform to the table schema, or create the table from them if missing."""
    if table.exists():
        return table.merge(df, spec)
    return create_or_replace(table, df, spec, partition_by)
