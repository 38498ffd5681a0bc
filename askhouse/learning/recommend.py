"""Recommend tags in which a user has not answered yet.

Tags are scored by co-occurrence with the user's own tags on answered questions, plus a small
popularity term. Popular tags also serve as a fallback for users with few related tags.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from askhouse.analytics.views import answers, filter_questions
from askhouse.functions.dates import timestamp_literal
from askhouse.functions.text import tag_set
from askhouse.graph.edges import symmetrize_edges
from askhouse.operators.aggregates import count_by
from askhouse.operators.joins import salted_join, union_all
from askhouse.operators.pairs import Baskets
from askhouse.operators.ranking import top_k_per_group
from askhouse.operators.timeline import number_rows
from askhouse.storage.scratch import materialize, materialize_and_count

# Related tags must share at least two questions and reach this affinity. A tag's affinities sum
# to less than the mean tag count of its questions, which bounds its number of related tags.
_MIN_AFFINITY = 0.02
# Pseudocount added to each tag's answer count to down-weight rare tags.
_SMOOTHING = 10


def get_answered_tags(posts: DataFrame, cutoff: datetime) -> DataFrame:
    """Return ``user_id``, ``question_id`` and ``tags`` for each answer posted before ``cutoff``."""
    prior_answers = answers(posts).filter(
        F.col("creation_date") < timestamp_literal(cutoff)
    )
    prior_answers = prior_answers.select(
        "id", "question_id", F.col("owner_user_id").alias("user_id")
    ).dropna()
    question_tags = filter_questions(posts).select("question_id", "tags")
    tagged_answers = salted_join(
        prior_answers, question_tags, "question_id", row_id="id"
    )
    return tagged_answers.select(
        "user_id", "question_id", tag_set("tags").alias("tags")
    )


def recommend_tags(
    history: DataFrame, k: int = 10, popularity_weight: float = 0.05
) -> DataFrame:
    """Recommend up to ``k`` new tags from ``history`` to each user with at least one tag in it."""
    history = materialize(history)
    interactions = history.select("user_id", F.explode("tags").alias("tag"))
    user_tags = _repartition_for_join(
        count_by(interactions, ["user_id", "tag"], "answers")
    )
    user_stats, num_users = materialize_and_count(
        user_tags.groupBy("user_id").agg(
            F.count("*").alias("num_tags"), F.sum("answers").alias("user_answers")
        )
    )
    tag_stats, num_tags = materialize_and_count(
        user_tags.groupBy("tag").agg(
            F.count("*").alias("fans"), F.sum("answers").alias("tag_answers")
        )
    )

    # Scores are scaled by the user's answer count, which does not affect the per-user ranking.
    affinities = _repartition_for_join(
        _compute_affinities(history, tag_stats, num_tags)
    )
    affinity_scores = salted_join(
        user_tags, affinities, "tag", "user_id", max_rows=num_users
    ).select(
        "user_id",
        F.col("related").alias("tag"),
        (F.col("answers") * F.col("affinity")).alias("score"),
    )
    # For a user with n tags, the n + k most popular tags include at least k new ones.
    rank_slots = user_stats.withColumn(
        "number", F.explode(F.sequence(F.lit(1), F.col("num_tags") + k))
    )
    ranked_tags = number_rows(
        tag_stats.withColumn("rarity", -F.col("fans")), ["rarity", "tag"], "number"
    )
    popularity = F.col("fans") / max(num_users, 1) * popularity_weight
    popularity_scores = salted_join(
        rank_slots, ranked_tags, "number", "user_id", max_rows=num_users
    ).select("user_id", "tag", (F.col("user_answers") * popularity).alias("score"))

    # Decimal sums are order-independent, which keeps tie-breaking deterministic.
    score = F.sum(F.col("score").cast("decimal(24,9)")).alias("score")
    candidates = union_all([affinity_scores, popularity_scores, user_tags]).groupBy(
        "user_id", "tag"
    )
    unseen_tags = candidates.agg(score, F.count("answers").alias("has_it")).filter(
        "has_it = 0"
    )
    top_tags = top_k_per_group(unseen_tags, ["user_id"], [F.desc("score"), "tag"], k)
    return top_tags.select("user_id", "place", "tag")


def _repartition_for_join(df: DataFrame) -> DataFrame:
    """Materialize a small DataFrame across many files to parallelize a high fan-out join."""
    num_partitions = df.sparkSession.sparkContext.defaultParallelism
    return materialize(df.repartition(num_partitions, *df.columns))


def _compute_affinities(
    history: DataFrame, tag_stats: DataFrame, num_tags: int
) -> DataFrame:
    """Score each ``(tag, related)`` pair as shared questions / smoothed answer count of ``tag``."""
    baskets = Baskets(history.select("question_id", "tags").distinct(), "tags")
    pairs = symmetrize_edges(
        baskets.frequent_pairs(min_count=2).toDF("src", "dst", "count")
    )
    pairs = pairs.toDF("tag", "related", "count")
    affinity = F.col("count") / (F.col("tag_answers") + _SMOOTHING)
    pairs = salted_join(pairs, tag_stats, "tag", "related", max_rows=num_tags)
    related_pairs = pairs.filter(affinity >= _MIN_AFFINITY)
    return related_pairs.select("tag", "related", affinity.alias("affinity"))
