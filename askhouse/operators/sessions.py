"""Sessionize activity intervals by key."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from askhouse.functions.dates import seconds_between
from askhouse.operators.timeline import Timeline, max_before


def merge_sessions(
    intervals: DataFrame, key: str, size_col: str, max_gap: timedelta
) -> DataFrame:
    """Merge each key's intervals that are at most ``max_gap`` apart, summing ``size_col``.

    An interval runs from ``session_start`` to ``session_end``. It can be a single event or an
    existing session, so sessions can be extended incrementally without rereading their events.
    """

    def aggregate_by_start(df: DataFrame) -> DataFrame:
        return df.groupBy(key, "session_start").agg(
            F.max("session_end").alias("session_end"), F.sum(size_col).alias(size_col)
        )

    timeline = Timeline.of(intervals, key, ["session_start"])
    df = timeline.annotate(
        aggregate_by_start(intervals), _busy_until=max_before(F.col("session_end"))
    )
    gap_seconds = seconds_between("_busy_until", "session_start")
    new_session_start = F.when(
        gap_seconds.isNull() | (gap_seconds > max_gap.total_seconds()),
        F.col("session_start"),
    )
    df = timeline.annotate(df, _opened=max_before(new_session_start))
    return aggregate_by_start(
        df.withColumn("session_start", F.coalesce(new_session_start, "_opened"))
    )
