"""Skew-tolerant window functions over each key's ordered rows.

A standard window sends all rows of a key to one task. Here each hot key is range-partitioned into
slices at boundaries sampled from its rows, which also splits rows that share a timestamp. Each
slice is evaluated independently, then combined with the result of a second window over one summary
row per slice. Without hot keys, this falls back to a standard window.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from askhouse.operators.ranking import top_k_per_group
from askhouse.operators.skew import HotKeys, hash_sample_predicate
from askhouse.storage.scratch import materialize

# Sampled boundaries produce uneven slices, so use several per shard. The boundary and hot key
# limits together cap the broadcast size; a key that reaches the limit just gets larger slices.
_BOUNDARIES_PER_SHARD = 8
_MAX_BOUNDARIES = 1000


@dataclass(frozen=True)
class WindowFunction:
    """A window function over ``value`` that can be evaluated per slice and then combined."""

    value: Column
    # The window expression, applied both to the rows of a slice and to the slice summaries.
    over: Callable[[Column, WindowSpec], Column]
    # The aggregate that summarizes a slice, given the value and the sort key.
    summarize: Callable[[Column, Column], Column]
    # Combines the within-slice result with the cross-slice result.
    combine: Callable[[Column, Column], Column]


def previous(value: Column) -> WindowFunction:
    """Return the previous row's value (null for the first row). Wrap nullable values in a struct."""
    return WindowFunction(
        value, lambda col, window: F.lag(col).over(window), F.max_by, F.coalesce
    )


def following(value: Column) -> WindowFunction:
    """Return the next row's value (null for the last row). Wrap nullable values in a struct."""
    return WindowFunction(
        value, lambda col, window: F.lead(col).over(window), F.min_by, F.coalesce
    )


def sum_before(value: Column) -> WindowFunction:
    """Return the running sum over all preceding rows, or 0 if there are none."""
    return WindowFunction(
        value,
        lambda col, window: F.coalesce(F.sum(col).over(_earlier(window)), F.lit(0)),
        lambda col, _: F.sum(col),
        lambda local_sum, offset: local_sum + F.coalesce(offset, F.lit(0)),
    )


def max_before(value: Column) -> WindowFunction:
    """Return the maximum non-null value over all preceding rows."""
    return WindowFunction(
        value,
        lambda col, window: F.max(col).over(_earlier(window)),
        lambda col, _: F.max(col),
        F.greatest,
    )


def _earlier(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


@dataclass(frozen=True)
class Timeline:
    """A per-key row ordering. Rows must not tie, and key and order columns must be non-null."""

    key: str
    order: Sequence[str]
    # The sorted slice start boundaries (``_borders``) per hot key. None if there are no hot keys.
    borders: DataFrame | None

    @classmethod
    def of(cls, df: DataFrame, key: str, order_cols: Sequence[str]) -> Timeline:
        """Build a timeline for ``df``. It is also valid for any filtered subset of ``df``."""
        row_id_col = order_cols[-1]
        hot_keys = HotKeys.find(df, key, row_id_col)
        if not hot_keys:
            return cls(key, order_cols, None)
        sample_df = hot_keys.mark(
            df.filter(hash_sample_predicate(df.sparkSession, row_id_col))
        ).filter("_shards > 1")
        boundaries = (
            top_k_per_group(sample_df, [key], [F.xxhash64(row_id_col)], _MAX_BOUNDARIES)
            .filter(F.col("place") <= F.col("_shards") * _BOUNDARIES_PER_SHARD)
            .groupBy(key)
            .agg(F.sort_array(F.collect_list(F.struct(*order_cols))).alias("_borders"))
        )
        return cls(key, order_cols, materialize(boundaries))

    def annotate(self, df: DataFrame, **window_funcs: WindowFunction) -> DataFrame:
        """Add one column per named window function."""
        if self.borders is not None:
            return self._annotate_slices(materialize(self.sliced(df)), window_funcs)
        window = Window.partitionBy(self.key).orderBy(*self.order)
        return df.withColumns(
            {name: func.over(func.value, window) for name, func in window_funcs.items()}
        )

    def sliced(self, df: DataFrame) -> DataFrame:
        """Add ``_slice``, the number of its key's boundaries at or before a row, by binary search."""
        df = df.join(F.broadcast(self.borders), self.key, "left").withColumn(
            "_slice", F.lit(0)
        )
        for power in reversed(range(_MAX_BOUNDARIES.bit_length())):
            boundary = F.get("_borders", F.col("_slice") + (2**power - 1))
            step = F.when(boundary <= F.struct(*self.order), 2**power).otherwise(0)
            df = df.withColumn("_slice", F.col("_slice") + step)
        return df.drop("_borders")

    def _annotate_slices(
        self, df: DataFrame, window_funcs: dict[str, WindowFunction]
    ) -> DataFrame:
        slice_keys = [self.key, "_slice"]
        sort_key = F.struct(*self.order)
        summaries = (
            df.join(F.broadcast(self.borders), self.key, "left_semi")
            .groupBy(*slice_keys)
            .agg(
                *(
                    func.summarize(func.value, sort_key).alias(name)
                    for name, func in window_funcs.items()
                )
            )
        )
        summary_window = Window.partitionBy(self.key).orderBy("_slice")
        cross_slice = F.struct(
            *(
                func.over(F.col(name), summary_window).alias(name)
                for name, func in window_funcs.items()
            )
        )
        cross_slice_df = summaries.select(*slice_keys, cross_slice.alias("_far"))

        slice_window = Window.partitionBy(*slice_keys).orderBy(*self.order)
        result_cols = {
            name: func.combine(func.over(func.value, slice_window), F.col("_far")[name])
            for name, func in window_funcs.items()
        }
        return (
            df.join(cross_slice_df, slice_keys, "left")
            .withColumns(result_cols)
            .drop("_slice", "_far")
        )


def number_rows(df: DataFrame, order_cols: Sequence[str], output_col: str) -> DataFrame:
    """Add a global 1-based row number in the given order, slicing inputs too large for one task."""
    df = df.withColumn("_all", F.lit(0))
    indexed_df = Timeline.of(df, "_all", order_cols).annotate(
        df, _earlier=sum_before(F.lit(1))
    )
    return indexed_df.withColumn(output_col, F.col("_earlier") + 1).drop(
        "_all", "_earlier"
    )
