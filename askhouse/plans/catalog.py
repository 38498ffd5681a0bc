"""Discover, preview and query lake tables from any Spark session."""

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from askhouse.concurrency import run_concurrently
from askhouse.functions.names import quoted
from askhouse.operators.joins import union_all
from askhouse.storage.layer import AnyTable, Lake


def attach(lake: Lake) -> list[tuple[str, AnyTable]]:
    """Discover each layer's tables and register their current state as ``layer.table``."""
    layers = {"silver": lake.silver, "gold": lake.gold}
    for layer in layers.values():
        layer.create()
    tables = [
        (name, table) for name, layer in layers.items() for table in layer.tables()
    ]
    publish_tasks = (partial(layers[name].publish, table) for name, table in tables)
    run_concurrently(lake.silver.spark, publish_tasks)
    return tables


def run_sql(lake: Lake, query: str) -> DataFrame:
    """Answer SQL that names tables as ``silver.posts`` or ``gold.top_tags``."""
    attach(lake)
    return lake.silver.spark.sql(query)


def list_tables(lake: Lake) -> DataFrame:
    """List every silver and gold table with its sorted column names and row count."""
    tables = attach(lake)
    if not tables:
        raise FileNotFoundError("The lake has no silver or gold table")

    def describe_table(layer: str, table: AnyTable) -> DataFrame:
        df = table.read()
        return df.agg(
            F.lit(layer).alias("layer"),
            F.lit(table.name).alias("table_name"),
            F.lit(",".join(sorted(name.lower() for name in df.columns))).alias(
                "column_names"
            ),
            F.count("*").alias("num_rows"),
        )

    return union_all(describe_table(layer, table) for layer, table in tables)


class Preview(NamedTuple):
    # The name and type of every column of the table.
    columns: list[tuple[str, str]]
    rows: DataFrame


def preview(
    df: DataFrame, columns: Sequence[str] | None = None, limit: int = 5
) -> Preview:
    """Return the schema and up to ``limit`` arbitrary rows. Spark stops scanning at the limit."""
    return Preview(
        df.dtypes, df.select(*map(quoted, columns or df.columns)).limit(limit)
    )
