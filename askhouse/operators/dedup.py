"""Deduplication by key.

Spark evaluates a ``row_number() = 1`` filter on both sides of the shuffle, so each input task
shuffles at most one row per key, regardless of the number of duplicates.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructType, VariantType

from askhouse.functions.names import column


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    """Keep the first row per key in the given order. Null is treated as a regular key value."""
    row_number = F.row_number().over(
        Window.partitionBy(*map(column, keys)).orderBy(*order_by)
    )
    return (
        rows.withColumn("_position", row_number)
        .filter("_position = 1")
        .drop("_position")
    )


def deduplicate(
    rows: DataFrame, keys: Sequence[str], newest_by: str | None = None
) -> DataFrame:
    """Keep the full row with the greatest ``newest_by`` per key, treating nulls as oldest.

    Ties are broken by the remaining columns, so the result is deterministic regardless of row
    order, partitioning or task retries.
    """
    order_by = [column(newest_by)] if newest_by else []
    order_by += [
        to_sortable(column(field.name), field.dataType)
        for field in sorted(rows.schema, key=lambda field: field.name)
        if field.name not in (*keys, newest_by)
    ]
    if not order_by:
        return rows.distinct()
    return first_per_key(rows, keys, [sort_key.desc() for sort_key in order_by])


def require_unique(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add a lazy uniqueness check that fails the consuming action on a duplicate key."""
    row_number = F.row_number().over(
        Window.partitionBy(*map(column, keys)).orderBy(F.lit(1))
    )
    row_json = F.to_json(
        F.struct(*(column(name) for name in rows.columns if name[0] != "_"))
    )
    error = F.raise_error(F.concat(F.lit("The source holds a key twice: "), row_json))
    uniqueness_check = F.when(F.col("_position") > 1, error).otherwise(True)
    return (
        rows.withColumn("_position", row_number)
        .filter(uniqueness_check)
        .drop("_position")
    )


def to_sortable(value: Column, data_type: DataType) -> Column:
    """Build a sort key for a value that may contain maps or variants at any depth."""
    if isinstance(data_type, MapType):
        entry_type = (
            StructType().add("key", data_type.keyType).add("value", data_type.valueType)
        )
        return F.sort_array(to_sortable(F.map_entries(value), ArrayType(entry_type)))
    if isinstance(data_type, ArrayType):
        return F.transform(value, lambda item: to_sortable(item, data_type.elementType))
    if isinstance(data_type, StructType):
        fields = (to_sortable(value[field.name], field.dataType) for field in data_type)
        return F.when(value.isNotNull(), F.struct(*fields))
    return F.to_json(value) if isinstance(data_type, VariantType) else value
