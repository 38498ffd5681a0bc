"""Aggregation helpers. All use partial aggregation before the shuffle, which mitigates key skew."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from askhouse.operators.joins import union_all


def sum_or_zero(value: Column | str) -> Column:
    """Sum a column, returning 0 instead of null when it has no non-null values."""
    return F.coalesce(F.sum(value), F.lit(0))


def count_by(
    df: DataFrame, keys: Sequence[str], count_col: str, min_count: int = 1
) -> DataFrame:
    """Count rows per key, dropping groups under ``min_count``."""
    counts = df.groupBy(*keys).agg(F.count("*").alias(count_col))
    return counts.filter(F.col(count_col) >= min_count) if min_count > 1 else counts


def count_categories(
    df: DataFrame,
    keys: Sequence[str],
    category_col: str,
    codes: Mapping[str, int],
    total_col: str,
) -> DataFrame:
    """Count rows per key for each named code in ``category_col``, and all rows as ``total_col``."""
    counts = (
        F.count_if(F.col(category_col) == code).alias(name)
        for name, code in codes.items()
    )
    return df.groupBy(*keys).agg(*counts, F.count("*").alias(total_col))


def score_stats(
    df: DataFrame, keys: Sequence[str], count_col: str, min_count: int = 1
) -> DataFrame:
    """Compute the row count (as ``count_col``), ``total_score`` and ``avg_score`` per key."""
    stats = df.groupBy(*keys).agg(
        F.count("*").alias(count_col),
        F.sum("score").alias("total_score"),
        F.try_divide(F.sum("score"), F.count("score")).alias("avg_score"),
    )
    return stats.filter(F.col(count_col) >= min_count)


def count_activities(
    activities: Mapping[str, DataFrame], key: str, members: DataFrame | None = None
) -> DataFrame:
    """Return one row per key with a count for each named activity, defaulting to 0.

    Each input is a single column of keys. Without ``members``, the result has every key with any
    activity, including null. With it, the result has exactly the member keys, active or not. A
    tagged union with one shuffle avoids an aggregation per activity and a chain of outer joins.
    """
    inputs = [*activities.values(), *([] if members is None else [members])]
    tagged = union_all(
        df.toDF(key).withColumn("_input", F.lit(index))
        for index, df in enumerate(inputs)
    )
    counts = tagged.groupBy(key).agg(
        *(
            F.count_if(F.col("_input") == index).alias(name)
            for index, name in enumerate([*activities, "_memberships"])
        )
    )
    return (counts if members is None else counts.filter("_memberships > 0")).drop(
        "_memberships"
    )
