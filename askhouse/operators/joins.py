"""Helpers for multi-step joins and unions."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame

from askhouse.functions.names import column
from askhouse.operators.skew import SHARD, HotKeys


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    row_id: str,
    how: str = "inner",
    max_rows: int | None = None,
) -> DataFrame:
    """Join ``df`` (many rows per key) to ``lookup_df`` (few rows per key), salting hot keys.

    Adaptive query execution cannot split a skewed join whose other side comes directly from an
    aggregation or deduplication on the join key, which is the usual case here.
    For ``row_id`` and ``max_rows`` see :meth:`HotKeys.find`.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"A {how} join would repeat the details of hot keys")
    hot_keys = HotKeys.find(df, key, row_id, max_rows)
    return (
        hot_keys.scatter(df, row_id)
        .join(hot_keys.replicate(lookup_df), hot_keys.join_columns, how)
        .drop(SHARD)
    )


def rows_with_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Semi-join ``df`` on all columns of ``keys_df``, using null-safe equality."""
    return _filter_by_keys(df, keys_df, "left_semi")


def anti_join_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Anti-join ``df`` on all columns of ``keys_df``; the complement of :func:`rows_with_keys`."""
    return _filter_by_keys(df, keys_df, "left_anti")


def _filter_by_keys(df: DataFrame, keys_df: DataFrame, how: str) -> DataFrame:
    conditions = [
        column(name, "rows").eqNullSafe(column(name, "keys"))
        for name in keys_df.columns
    ]
    return df.alias("rows").join(keys_df.distinct().alias("keys"), conditions, how)
