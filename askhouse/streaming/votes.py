"""Streaming jobs that route and enrich votes."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from askhouse.analytics.views import thread_id
from askhouse.functions.dates import seconds_between
from askhouse.metrics.inputs import updown_votes
from askhouse.operators.joins import salted_join
from askhouse.storage.table import Table
from askhouse.streaming.repeats import deduplicate_stream
from askhouse.streaming.sinks import Schedule, append_files, for_each_batch_idempotent


def route_by_lateness(
    votes: DataFrame,
    path: str,
    schedule: Schedule,
    grace: timedelta = timedelta(hours=72),
) -> StreamingQuery:
    """Append every row to ``route=on_time``, ``route=late`` or ``route=undated`` under ``path``.

    A row is late if it was exported more than ``grace`` after the vote was cast, regardless of
    processing time.
    """
    delay = seconds_between("creation_date", "exported_at")
    route = F.when(delay.isNull(), "undated").when(
        delay > grace.total_seconds(), "late"
    )
    routed_df = votes.withColumn("route", route.otherwise("on_time"))
    return append_files(routed_df, path, schedule, partition_by="route")


def daily_route_counts(routed_df: DataFrame) -> DataFrame:
    """Return the row count and earliest vote timestamp for each export day and route."""
    return routed_df.groupBy(
        F.col("exported_at").cast("date").alias("export_day"), "route"
    ).agg(F.count("*").alias("num_rows"), F.min("creation_date").alias("oldest_vote"))


def label_votes(
    votes: DataFrame, posts: Table, table: Table, schedule: Schedule
) -> StreamingQuery:
    """Append each upvote or downvote version once, enriched with its post's author and question.

    Each batch joins against the current snapshot of silver ``posts``. Votes with no matching
    post are kept, with ``post_found`` set to false.
    """
    vote_versions = updown_votes(votes).select(
        F.col("id").alias("vote_id"), "exported_at", "post_id", "vote_type_id"
    )
    vote_versions = deduplicate_stream(vote_versions, ["vote_id", "exported_at"])

    # Join inside foreachBatch, since hot post ids can only be detected and salted per batch.
    def write_batch(batch_df: DataFrame, progress: dict[str, int]) -> None:
        lookup_df = posts.rows_with_keys(
            batch_df.select(F.col("post_id").alias("id"))
        ).select(
            F.col("id").alias("post_id"),
            F.lit(True).alias("post_found"),
            F.col("owner_user_id").alias("author_id"),
            thread_id().alias("question_id"),
        )
        enriched_df = salted_join(
            batch_df, lookup_df, "post_id", "vote_id", "left"
        ).fillna({"post_found": False})
        table.append(
            enriched_df.select(*batch_df.columns, *lookup_df.columns[1:]), progress
        )

    return for_each_batch_idempotent(vote_versions, table, write_batch, schedule)
