"""Queries that apply the generic operators to tables outside the site's data model."""

from pyspark.sql import DataFrame, SparkSession

from askhouse.operators.dedup import deduplicate


def dedup_conflicting_keys(spark: SparkSession, location: str) -> DataFrame:
    """Deduplicate ``lineitem.parquet`` by order line, keeping the row with the latest ship date."""
    line_items = spark.read.parquet(f"{location}/lineitem.parquet")
    keys = ["l_orderkey", "l_linenumber"]
    non_key_cols = [name for name in line_items.columns if name not in keys]
    return deduplicate(line_items, keys, newest_by="l_shipdate").select(
        *keys, *non_key_cols
    )
