"""Top-k and ranking operators that avoid sorting an entire group in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order_col: str, tiebreak_col: str, k: int) -> DataFrame:
    """Return the ``k`` rows with the highest ``order_col``. Each task keeps its local top ``k``."""
    return df.orderBy(F.desc(order_col), tiebreak_col).limit(k)


def top_k_per_group(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group, with a 1-based row number in ``place``.

    For ``k`` up to ``spark.sql.optimizer.windowGroupLimitThreshold``, each task limits every
    group to ``k`` rows before the shuffle.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*group_cols).orderBy(*order_cols)
    )
    return df.withColumn("place", row_number).filter(F.col("place") <= k)


def rank_by_count(
    df: DataFrame, group_col: str, count_col: str, output_col: str
) -> DataFrame:
    """Rank rows within each group by descending ``count_col``, with SQL ``RANK`` semantics.

    The window runs over distinct counts, not rows. Counts that sum to n have fewer than
    sqrt(2n) distinct values. ``group_col`` and ``count_col`` must not contain nulls.
    """
    window = Window.partitionBy(group_col).orderBy(F.desc(count_col))
    tie_counts = df.groupBy(group_col, count_col).agg(F.count("*").alias("_ties"))
    rank = F.sum("_ties").over(window) - F.col("_ties") + 1
    return df.join(
        tie_counts.select(group_col, count_col, rank.cast("int").alias(output_col)),
        [group_col, count_col],
    )
