"""Update vote counts incrementally from incoming batches, without a full recompute."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from askhouse.functions.dates import timestamp_literal, utc_now
from askhouse.metrics.activity import vote_stats_per_post
from askhouse.metrics.inputs import updown_votes
from askhouse.model import DOWNVOTE, LOAD_DATE, UPVOTE
from askhouse.operators.joins import union_all
from askhouse.operators.upsert import upsert_rows
from askhouse.plans.silver import prepare_delivery, upsert_silver
from askhouse.storage.scratch import materialize
from askhouse.storage.table import Table

_COUNT_COLUMNS = ("upvotes", "downvotes", "total_votes")


def apply_vote_delivery(
    votes: Table, stats: Table, batch_df: DataFrame, load_time: datetime | None = None
) -> DataFrame:
    """Upsert newer votes into silver, update the counts, and return the affected ``post_id``s.

    A vote that changes type or post is subtracted from its previous count, and posts left without
    votes are deleted from ``stats``. Only the batch's votes and the affected counts are written.

    The counts checkpoint the silver version they reflect. If the checkpoint is stale, because a
    run failed between the two writes or another job wrote to either table, the counts are fully
    recomputed. This makes applying a batch idempotent.
    """
    load_time = load_time or utc_now()
    current_versions = {
        "votes": votes.version_number(),
        "stats": stats.version_number(),
    }
    is_in_sync = stats.exists() and stats.progress() == current_versions
    next_versions = {name: version + 1 for name, version in current_versions.items()}

    if not is_in_sync:
        upsert_silver(votes, batch_df, load_time, only_newer=True)
        counts = vote_stats_per_post(updown_votes(votes.read()))
        stats.replace(
            counts.withColumn(LOAD_DATE, timestamp_literal(load_time)),
            progress=next_versions,
        )
        return stats.read().select("post_id")

    source_df, spec = prepare_delivery(votes, batch_df, load_time, only_newer=True)
    old_votes = materialize(votes.rows_with_keys(source_df.select("id")))
    new_votes = materialize(upsert_rows(old_votes, source_df, spec))
    votes.patch(spec.keys, new_votes)

    deltas = materialize(_compute_count_deltas(old_votes, new_votes))
    current_counts = stats.rows_with_keys(deltas.select("post_id"))
    updated_counts = _apply_count_deltas(
        current_counts, deltas.withColumn(LOAD_DATE, timestamp_literal(load_time))
    )
    keys_to_delete = updated_counts.filter("total_votes = 0").select("post_id")
    stats.patch(
        ["post_id"],
        updated_counts.filter("total_votes > 0"),
        keys_to_delete,
        next_versions,
    )
    return deltas.select("post_id")


def _compute_count_deltas(old_votes: DataFrame, new_votes: DataFrame) -> DataFrame:
    """Return the net change in each count for every post referenced by the old or new votes."""
    signed_votes = union_all(
        df.select("post_id", "vote_type_id", F.lit(sign).alias("sign")).dropna(
            subset="post_id"
        )
        for df, sign in ((old_votes, -1), (new_votes, 1))
    )
    up_delta, down_delta = (
        F.sum(F.when(F.col("vote_type_id") == vote_type, F.col("sign")).otherwise(0))
        for vote_type in (UPVOTE, DOWNVOTE)
    )
    return (
        signed_votes.groupBy("post_id")
        .agg(up_delta, down_delta, up_delta + down_delta)
        .toDF("post_id", *_COUNT_COLUMNS)
    )


def _apply_count_deltas(current_counts: DataFrame, deltas: DataFrame) -> DataFrame:
    combined_df = union_all(
        [current_counts, deltas.withColumnRenamed(LOAD_DATE, "_new_stamp")]
    )
    load_date = F.coalesce(F.min(LOAD_DATE), F.min("_new_stamp")).alias(LOAD_DATE)
    sums = (F.sum(name).alias(name) for name in _COUNT_COLUMNS)
    return materialize(combined_df.groupBy("post_id").agg(*sums, load_date))
