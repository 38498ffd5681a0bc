"""Approximate quantiles and heavy hitters."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from askhouse.analytics.views import file_year

_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# Pre-merge per-task sketches into this many buckets so that no single task merges them all.
_MERGE_GROUPS = 256


def score_quantiles(posts: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Estimate score quantiles per year and post type, with relative rank error 1/``accuracy``."""
    grouped = posts.dropna(subset="score").groupBy(file_year(), "post_type_id")
    quantiles = F.percentile_approx("score", list(_QUANTILES.values()), accuracy)
    return grouped.agg(
        F.count("*").alias("num_posts"),
        *(quantiles[index].alias(name) for index, name in enumerate(_QUANTILES)),
    )


def heavy_hitters(
    df: DataFrame, group_col: str, item_col: str, support: float
) -> DataFrame:
    """Find the frequent non-null items in each group in a single pass.

    Returns every item whose frequency is at least ``support``, and none below half of that.
    ``estimate`` never undercounts, and overcounts by less than ``support * total / 4``, where
    ``total`` is the group's count of rows with a non-null item.
    """
    # A frequent-items sketch that tracks m items overcounts by less than 3/m of the row count.
    max_tracked = math.ceil(12 / support)
    sketch = F.call_function(
        "approx_top_k_accumulate", F.col(item_col), F.lit(max_tracked)
    )
    merged_sketch = F.call_function(
        "approx_top_k_combine", F.col("sketch"), F.lit(max_tracked)
    )
    sketches_df = (
        df.dropna(subset=item_col)
        .groupBy(group_col, F.pmod(F.spark_partition_id(), F.lit(_MERGE_GROUPS)))
        .agg(sketch.alias("sketch"), F.count("*").alias("total"))
        .groupBy(group_col)
        .agg(merged_sketch.alias("sketch"), F.sum("total").alias("total"))
    )
    # At most 2 / support items can reach a frequency of support / 2, so the top k includes all.
    top_k = F.call_function(
        "approx_top_k_estimate", F.col("sketch"), F.lit(math.ceil(2 / support))
    )
    items_df = sketches_df.select(
        group_col, F.inline(top_k).alias(item_col, "estimate"), "total"
    )
    return items_df.filter(F.col("estimate") >= F.col("total") * (0.75 * support))
