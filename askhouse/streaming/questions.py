"""Streaming jobs for questions and answers. Every version of a post is processed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from askhouse.analytics.views import answers, explode_tags, filter_questions
from askhouse.functions.dates import seconds_between
from askhouse.operators.aggregates import count_by
from askhouse.plans.gold import upsert_gold
from askhouse.storage.scratch import materialize
from askhouse.storage.table import Table
from askhouse.streaming.repeats import deduplicate_stream
from askhouse.streaming.sinks import Schedule, append_files, for_each_batch

# Windows are aligned to the Unix epoch (1970-01-01), which was a Thursday.
_MONDAY_OFFSET = "4 days"


def maintain_tag_windows(
    posts: DataFrame,
    table: Table,
    schedule: Schedule,
    weeks: int = 4,
    min_count: int = 3,
) -> StreamingQuery:
    """Maintain distinct question counts per tag in sliding windows that start every Monday.

    Each batch upserts only the counts that changed, so open windows are always included.
    """
    window = F.window("creation_date", f"{weeks} weeks", "1 week", _MONDAY_OFFSET)
    tags_df = filter_questions(posts).select("id", "creation_date", explode_tags())
    windowed_df = deduplicate_stream(
        tags_df.select("id", "tag", window["start"].alias("window_start"))
    )
    keys = ["window_start", "tag"]

    def write_batch(batch_df: DataFrame) -> None:
        upsert_gold(table, materialize(batch_df, table.spark), keys, only_changes=True)

    counts_df = count_by(windowed_df, keys, "question_count", min_count)
    return for_each_batch(counts_df, write_batch, schedule, stateful=True)


def pair_quick_answers(
    posts: DataFrame, path: str, schedule: Schedule, hours: int = 24, shards: int = 16
) -> StreamingQuery:
    """Append each answer posted within ``hours`` of its question, regardless of arrival order.

    The join is salted into ``shards`` by answer id, which spreads a hot question across tasks
    even when its answers are close in time. Each question is replicated to every shard, and
    the shard count must not change once the stream has a checkpoint.
    """
    questions_df = filter_questions(posts).select(
        "question_id", F.col("creation_date").alias("asked_at")
    )
    all_shards = F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))
    questions_df = deduplicate_stream(questions_df.dropna()).withColumn(
        "shard", all_shards
    )

    answers_df = answers(posts).select(
        "question_id",
        F.col("id").alias("answer_id"),
        F.col("creation_date").alias("answered_at"),
    )
    answers_df = deduplicate_stream(answers_df.dropna())
    answers_df = answers_df.withColumn("shard", F.pmod(F.hash("answer_id"), shards))

    in_window = seconds_between("asked_at", "answered_at").between(0, hours * 3600)
    pairs = (
        questions_df.join(answers_df, ["question_id", "shard"])
        .filter(in_window)
        .drop("shard")
    )
    return append_files(pairs, path, schedule)
