"""Change detection between two snapshots of a table. Keys must be unique and non-null."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from askhouse.functions.names import column
from askhouse.operators.timeline import Timeline, following, previous, sum_before


def compare_values(
    old_df: DataFrame, new_df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Compare a non-null column, returning ``old``, ``new`` and ``change`` per key in either snapshot."""
    old_values = old_df.select(*keys, F.col(value_col).alias("old"))
    new_values = new_df.select(*keys, F.col(value_col).alias("new"))
    change_type = (
        F.when(F.isnull("old"), "added")
        .when(F.isnull("new"), "removed")
        .when(F.col("old") != F.col("new"), "changed")
        .otherwise("same")
    )
    return old_values.join(new_values, list(keys), "full").withColumn(
        "change", change_type
    )


def build_change_feed(
    old_df: DataFrame, new_df: DataFrame, key: str, ignore: Sequence[str] = ()
) -> DataFrame:
    """Return the inserted and updated rows of ``new_df``, excluding no-op updates.

    Adds ``change`` and, for updates, ``changed_columns``: a sorted, comma-separated list of names.
    """
    changed_columns = (
        F.when(~column(name, "new").eqNullSafe(column(name, "old")), name)
        for name in sorted(set(new_df.columns) - {key, *ignore})
    )
    is_update = column(key, "old").isNotNull()
    joined = new_df.alias("new").join(
        old_df.alias("old"), column(key, "new") == column(key, "old"), "left"
    )
    changes = joined.select(
        "new.*",
        F.when(is_update, "update").otherwise("insert").alias("change"),
        F.when(is_update, F.concat_ws(",", *changed_columns)).alias("changed_columns"),
    )
    return changes.filter(~F.col("changed_columns").eqNullSafe(""))


def build_validity_periods(
    df: DataFrame, key: str, time_col: str, tracked_cols: Sequence[str]
) -> DataFrame:
    """Build SCD Type 2 history, starting a new version whenever a tracked column changes.

    Rows with the same ``key`` and ``time_col`` must be duplicates. The latest version has a null
    ``valid_to``.
    """
    states = df.select(key, time_col, *tracked_cols).distinct()
    timeline = Timeline.of(states, key, [time_col])
    tracked_values = F.struct(*tracked_cols)
    period_starts = timeline.annotate(states, _before=previous(tracked_values))
    period_starts = period_starts.filter(~tracked_values.eqNullSafe(F.col("_before")))
    periods = timeline.annotate(
        period_starts,
        _earlier=sum_before(F.lit(1)),
        valid_to=following(F.col(time_col)),
    )
    version = (F.col("_earlier") + 1).cast("int").alias("version")
    return periods.select(
        key, version, *tracked_cols, F.col(time_col).alias("valid_from"), "valid_to"
    )
