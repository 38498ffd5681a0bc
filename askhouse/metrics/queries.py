"""Standalone gold metric queries over a silver layer or an export archive at ``location``.

Each metric is upserted into its gold table under the lake ``root``, or under a scratch folder if
none is given, then read back from that table and returned.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from askhouse.metrics import inputs, tags
from askhouse.model import LOAD_DATE
from askhouse.plans import profiles
from askhouse.plans.catalog import preview
from askhouse.plans.gold import upsert_gold
from askhouse.plans.profiles import FULL, LIGHT, Metric, Profile
from askhouse.sources.records import read_records, read_tables
from askhouse.storage.layer import Lake
from askhouse.storage.scratch import scratch_folder
from askhouse.storage.table import Table

_log = logging.getLogger(__name__)


def _stored(
    spark: SparkSession,
    location: str,
    root: str | None,
    profile: Profile,
    metric: Metric,
    text: bool = False,
) -> DataFrame:
    tables = read_tables(spark, location, *metric.inputs, text=text)
    filtered_tables = {
        name: profile.counted_rows(name, df) for name, df in tables.items()
    }
    if root is None:
        table = Table(spark, f"{scratch_folder(spark, 'gold')}/{metric.table}")
    else:
        table = Lake.at(spark, root).gold.table(metric.table)
    upsert_gold(table, metric.compute(filtered_tables), metric.keys)
    return table.read().drop(LOAD_DATE)


def post_counts_by_user(
    spark: SparkSession, location: str, root: str | None = None
) -> DataFrame:
    """Count questions, answers and total posts per author since 2020."""
    return _stored(spark, location, root, FULL, profiles.POST_COUNTS)


def vote_stats_per_post(
    spark: SparkSession, location: str, root: str | None = None
) -> DataFrame:
    """Count upvotes and downvotes per post across all years."""
    return _stored(spark, location, root, FULL, profiles.VOTE_STATS)


def top_tag_combinations(
    spark: SparkSession, location: str, root: str | None = None
) -> DataFrame:
    """Return the 1,000 most frequent complete tag lists on questions since 2020."""
    return _stored(spark, location, root, FULL, profiles.TOP_TAG_LISTS, text=True)


def top_tags(spark: SparkSession, location: str, root: str | None = None) -> DataFrame:
    """Return the 1,000 most frequent individual tags on questions from 2021."""
    return _stored(spark, location, root, LIGHT, profiles.TOP_SINGLE_TAGS, text=True)


def user_engagement(
    spark: SparkSession, location: str, root: str | None = None
) -> DataFrame:
    """Count posts since 2020, comments, votes cast and badges per user with positive reputation."""
    return _stored(spark, location, root, FULL, profiles.MEMBER_ENGAGEMENT)


def active_user_engagement(
    spark: SparkSession, location: str, root: str | None = None
) -> DataFrame:
    """Count posts from 2021 and votes cast in any year for each user who has either."""
    return _stored(spark, location, root, LIGHT, profiles.ACTIVE_ENGAGEMENT)


def badges_summary(
    spark: SparkSession, location: str, root: str | None = None
) -> DataFrame:
    """Count how many times each user earned each badge."""
    return _stored(spark, location, root, FULL, profiles.BADGES)


def trending_topics_by_month(
    spark: SparkSession, location: str, root: str | None = None
) -> DataFrame:
    """Return question counts and scores per month and tag for 2021, most frequent tags first."""
    return tags.sort_trends(
        _stored(spark, location, root, LIGHT, profiles.TRENDS, text=True)
    )


def reputable_users(spark: SparkSession, location: str) -> DataFrame:
    """Return users whose reputation parses as a positive number."""
    users = inputs.reputable_users(read_records(spark, location, "users"))
    return users.select("id", "reputation", "display_name")


def question_tags(spark: SparkSession, location: str) -> DataFrame:
    """Return one row per question tag, with its position in the original tag list."""
    exploded_tags = tags.explode_question_tags(read_records(spark, location, "posts"))
    return exploded_tags.select(F.col("id").alias("question_id"), "position", "tag")


def table_preview(spark: SparkSession, location: str) -> DataFrame:
    """Log the schema of the posts included by the light profile and return five rows."""
    posts = LIGHT.counted_rows("posts", read_records(spark, location, "posts"))
    columns, preview_df = preview(
        posts, ["id", "owner_user_id", "post_type_id", "score", "year"]
    )
    _log.info(
        "posts: %s", ", ".join(f"{name} {data_type}" for name, data_type in columns)
    )
    return preview_df
