"""Approximate queries over the silver layer or export archive at ``location``."""

from pyspark.sql import DataFrame, SparkSession

from askhouse.analytics.views import union_activity_events
from askhouse.plans.gold import replace_gold
from askhouse.sketches import audiences, distributions
from askhouse.sources.exports import Exports
from askhouse.sources.records import (
    read_for_reuse,
    read_records,
    read_tables,
    without_text,
)
from askhouse.storage.layer import Lake


def approx_tag_askers(spark: SparkSession, location: str) -> DataFrame:
    """Estimate the number of distinct users asking questions per tag and year."""
    return audiences.estimate_tag_askers(read_records(spark, location, "posts"))


def approx_active_users_rollup(
    spark: SparkSession, location: str, root: str | None = None
) -> DataFrame:
    """Write daily active-user summaries to gold under ``root`` and roll them up by period."""
    tables = read_tables(spark, location, "posts", "comments", "votes")
    daily_table = Lake.at(spark, root).gold.table("daily_active_users")
    replace_gold(
        daily_table, audiences.daily_summaries(union_activity_events(**tables)), ["day"]
    )
    return audiences.active_users_by_period(daily_table.read())


def approx_score_quantiles(spark: SparkSession, location: str) -> DataFrame:
    """Estimate the p50, p90 and p99 scores per year and post type."""
    return distributions.score_quantiles(
        read_records(spark, location, "posts", without_text)
    )


def approx_hot_posts(
    spark: SparkSession, location: str, support: float = 0.001
) -> DataFrame:
    """Find the heavy-hitter posts in each year's raw vote rows. Requires the export archive."""
    votes = Exports(spark, location).rows("votes")
    hot_posts = distributions.heavy_hitters(votes, "file_year", "post_id", support)
    return hot_posts.toDF("file_year", "post_id", "approx_rows", "year_rows")


def approx_tag_audience_overlap(spark: SparkSession, location: str) -> DataFrame:
    """Estimate the audience overlap between the top 50 tags."""
    columns = "post_type_id", "parent_id", "owner_user_id", "tags"
    return audiences.estimate_audience_overlap(
        read_for_reuse(spark, location, "posts", *columns)
    )
