"""Streaming sessionization of user comments."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from askhouse.operators.sessions import merge_sessions
from askhouse.storage.scratch import materialize
from askhouse.storage.table import Table
from askhouse.streaming.repeats import deduplicate_stream
from askhouse.streaming.sinks import Schedule, for_each_batch_idempotent

_KEYS = ["user_id", "session_start"]


def maintain_comment_sessions(
    comments: DataFrame,
    table: Table,
    schedule: Schedule,
    gap: timedelta = timedelta(minutes=30),
) -> StreamingQuery:
    """Maintain a table of per-user sessions, grouping consecutive comments at most ``gap`` apart.

    Spark's session windows either need a watermark or re-emit every session in every batch. This
    job merges new comments into the stored sessions instead, so even a very late comment can
    combine two sessions. Each batch writes only the sessions that changed.
    """
    events = deduplicate_stream(
        comments.select("id", "user_id", "creation_date").dropna()
    )
    intervals = events.select(
        "user_id",
        F.col("creation_date").alias("session_start"),
        F.col("creation_date").alias("session_end"),
        F.lit(1).alias("num_comments"),
    )

    def sessionize(df: DataFrame) -> DataFrame:
        return merge_sessions(df, "user_id", "num_comments", gap)

    def write_batch(batch_df: DataFrame, progress: dict[str, int]) -> None:
        if not table.exists():
            table.replace(sessionize(batch_df), progress=progress)
            return
        old_df = materialize(table.rows_with_keys(batch_df.select("user_id")))
        new_df = materialize(sessionize(old_df.unionByName(batch_df)))
        deleted_keys = old_df.select(*_KEYS).subtract(new_df.select(*_KEYS))
        table.patch(
            _KEYS,
            new_df.subtract(old_df.select(*new_df.columns)),
            deleted_keys,
            progress,
        )

    return for_each_batch_idempotent(intervals, table, write_batch, schedule)
