"""Report entry points. Each reads from a silver layer or an export archive at ``location``."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from askhouse.analytics import history, posts, tags, users
from askhouse.sources.exports import Exports
from askhouse.sources.records import (
    read_for_reuse,
    read_records,
    read_tables,
    without_text,
)


def question_thread_facts(spark: SparkSession, location: str) -> DataFrame:
    """Return one wide row per question with answer, comment, vote and participant metrics."""
    columns = (
        "post_type_id",
        "parent_id",
        "accepted_answer_id",
        "owner_user_id",
        "score",
    )
    posts_df = read_for_reuse(spark, location, "posts", *columns)
    return posts.build_thread_facts(
        posts_df, **read_tables(spark, location, "comments", "votes")
    )


def post_activity_rollup(spark: SparkSession, location: str) -> DataFrame:
    """Roll up post count, distinct authors and total score by year, month and post type."""
    return posts.build_activity_rollup(
        read_records(spark, location, "posts", without_text)
    )


def linked_hosts(spark: SparkSession, location: str) -> DataFrame:
    """Count links in post bodies by external host, for spam and dead-link checks."""
    return posts.count_links_by_host(
        read_records(spark, location, "posts", derive=posts.with_hosts)
    )


def tag_answer_times(spark: SparkSession, location: str) -> DataFrame:
    """Return the number of answered questions and the time to first answer for each tag."""
    columns = "post_type_id", "parent_id", "creation_date", "tags"
    return tags.compute_answer_times(read_for_reuse(spark, location, "posts", *columns))


def tag_top_answerers(spark: SparkSession, location: str) -> DataFrame:
    """Return the top ten users per tag by total answer score."""
    return tags.get_top_answerers(read_records(spark, location, "posts"))


def tag_cooccurrence(spark: SparkSession, location: str) -> DataFrame:
    """Return co-occurring tag pairs with their question count and lift."""
    return tags.compute_cooccurrence(read_records(spark, location, "posts"))


def tag_monthly_growth(spark: SparkSession, location: str) -> DataFrame:
    """Return each tag's rank and month-over-month growth for each calendar month."""
    return tags.compute_monthly_growth(read_records(spark, location, "posts"))


def tag_renames(spark: SparkSession, location: str) -> DataFrame:
    """Find tags that were replaced by another tag on many questions. Requires an export archive."""
    return tags.detect_renames(Exports(spark, location).rows("posts"))


def tag_volume_forecast(spark: SparkSession, location: str) -> DataFrame:
    """Return each tag's trend in monthly question count and a forecast for the next month."""
    return tags.forecast_volume(read_records(spark, location, "posts"))


def post_edit_summary(spark: SparkSession, location: str) -> DataFrame:
    """Return edit, revision and editor counts for each edited post."""
    return history.summarize_edits(
        **read_tables(spark, location, "posthistory", "posts", text=True)
    )


def post_content_as_of(
    spark: SparkSession, location: str, cutoff: datetime = datetime(2021, 1, 1)
) -> DataFrame:
    """Return each post's title, body and tags as of ``cutoff`` (exclusive)."""
    return history.get_content_as_of(
        read_records(spark, location, "posthistory"), cutoff
    )


def tag_edit_balance(spark: SparkSession, location: str) -> DataFrame:
    """Count how often editors add and remove each tag, to identify commonly misused tags."""
    return history.count_tag_edits(read_records(spark, location, "posthistory"))


def post_closed_periods(spark: SparkSession, location: str) -> DataFrame:
    """Return the periods during which each post was closed."""
    return history.find_closed_periods(read_records(spark, location, "posthistory"))


def user_cohort_retention(spark: SparkSession, location: str) -> DataFrame:
    """Return monthly retention rates for each signup-month cohort."""
    tables = read_tables(spark, location, "users", "posts", "comments", "votes")
    return users.compute_cohort_retention(**tables)


def rolling_active_users(spark: SparkSession, location: str) -> DataFrame:
    """Return exact 1-, 7- and 28-day active user counts for each day with activity."""
    return users.count_rolling_active_users(
        **read_tables(spark, location, "posts", "comments", "votes")
    )


def engagement_by_reputation_tier(spark: SparkSession, location: str) -> DataFrame:
    """Summarize posts written and votes received by reputation tier."""
    return users.summarize_reputation_tiers(
        **read_tables(spark, location, "users", "posts", "votes")
    )


def badges_held_at_posting(spark: SparkSession, location: str) -> DataFrame:
    """Return the author's badge count and latest badge as of each post's creation time."""
    return users.get_badges_at_posting(
        **read_tables(spark, location, "posts", "badges")
    )


def serial_voting(spark: SparkSession, location: str) -> DataFrame:
    """Find users who cast the same type of vote on many posts by one author in one day."""
    return users.detect_serial_voting(**read_tables(spark, location, "votes", "posts"))
