"""Tag popularity metrics. Tags are matched exactly and are not deduplicated within a question."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from askhouse.functions.dates import month_name
from askhouse.functions.text import split_tags
from askhouse.metrics.inputs import filter_tagged_questions
from askhouse.operators.aggregates import count_by, score_stats
from askhouse.operators.ranking import top_k


def explode_question_tags(posts: DataFrame) -> DataFrame:
    """Explode questions to one row per tag occurrence, adding ``tag`` and a 1-based ``position``."""
    tags = F.posexplode(split_tags("tags")).alias("position", "tag")
    return (
        filter_tagged_questions(posts)
        .select("*", tags)
        .withColumn("position", F.col("position") + 1)
    )


def top_tag_combinations(
    posts: DataFrame, min_count: int = 5, k: int = 1000
) -> DataFrame:
    """Return the most frequent complete tag lists; ``<a><b>`` and ``<b><a>`` are distinct."""
    tag_lists = filter_tagged_questions(posts).select(
        F.col("tags").cast("string").alias("tag")
    )
    return _get_top_tags(tag_lists, min_count, k)


def top_tags(posts: DataFrame, min_count: int = 5, k: int = 1000) -> DataFrame:
    """Return the most frequent individual tags."""
    return _get_top_tags(explode_question_tags(posts), min_count, k)


def _get_top_tags(tags_df: DataFrame, min_count: int, k: int) -> DataFrame:
    return top_k(
        count_by(tags_df, ["tag"], "num_questions", min_count),
        "num_questions",
        "tag",
        k,
    )


def trending_topics_by_month(posts: DataFrame, min_count: int = 3) -> DataFrame:
    """Aggregate counts and scores by calendar month and tag. Expects a single year of posts."""
    exploded_tags = explode_question_tags(posts.dropna(subset="creation_date"))
    exploded_tags = exploded_tags.withColumn("month", F.month("creation_date"))
    trends = score_stats(exploded_tags, ["month", "tag"], "question_count", min_count)
    return trends.withColumn("month_name", month_name("month"))


def sort_trends(trends: DataFrame) -> DataFrame:
    """Sort by month, most frequent tags first. Apply on read, since stored tables are unordered."""
    return trends.orderBy("month", F.desc("question_count"), "tag")
