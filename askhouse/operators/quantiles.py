"""Exact quantiles per group, without collecting a group's values in a single task."""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from askhouse.operators.aggregates import count_by
from askhouse.operators.joins import union_all
from askhouse.operators.timeline import Timeline, max_before, sum_before


def exact_quantiles(
    df: DataFrame, group_col: str, value_col: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute the named quantiles of finite values per non-null group, with linear interpolation.

    Spark's ``percentile`` holds all values of a group in memory. This instead ranks distinct values
    by cumulative count, splitting large groups into ranges, and keeps only the values at the
    required ranks. ``df`` is scanned more than once, and null values are ignored.
    """
    values = df.select(
        group_col, F.col(value_col).cast("double").alias("_value")
    ).dropna()
    # A sentinel row that sorts first propagates the group size to every value, avoiding a join.
    group_sizes = count_by(values, [group_col], "_size").withColumn(
        "_value", F.lit(-math.inf)
    )
    ranked = Timeline.of(values, group_col, ["_value"]).annotate(
        union_all([group_sizes, count_by(values, [group_col, "_value"], "_copies")]),
        _start=sum_before(F.col("_copies")),
        _last=max_before(F.col("_size") - 1),
    )

    def value_at(index: Column) -> Column:
        covers_index = (F.col("_start") <= index) & (
            index < F.col("_start") + F.col("_copies")
        )
        return F.max(F.when(covers_index, F.col("_value")))

    def quantile(p: float) -> Column:
        position = F.col("_last") * p
        low = value_at(F.floor(position))
        high = value_at(F.ceil(position))
        return low + (high - low) * F.max(position - F.floor(position))

    return ranked.groupBy(group_col).agg(
        *(quantile(p).alias(name) for name, p in quantiles.items())
    )
