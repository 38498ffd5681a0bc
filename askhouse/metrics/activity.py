"""User and post activity metrics. Inputs are already filtered by :mod:`askhouse.metrics.inputs`."""

from pyspark.sql import DataFrame

from askhouse.model import ANSWER, DOWNVOTE, QUESTION, UPVOTE
from askhouse.operators.aggregates import count_activities, count_by, count_categories


def post_counts_by_user(posts: DataFrame) -> DataFrame:
    """Count questions, answers and total posts of any type per author."""
    post_types = {"num_questions": QUESTION, "num_answers": ANSWER}
    counts = count_categories(
        posts, ["owner_user_id"], "post_type_id", post_types, "total_posts"
    )
    return counts.withColumnRenamed("owner_user_id", "id")


def vote_stats_per_post(votes: DataFrame) -> DataFrame:
    """Count upvotes and downvotes per post id, whether or not the post exists."""
    vote_types = {"upvotes": UPVOTE, "downvotes": DOWNVOTE}
    return count_categories(
        votes, ["post_id"], "vote_type_id", vote_types, "total_votes"
    )


def user_engagement(
    users: DataFrame,
    posts: DataFrame,
    comments: DataFrame,
    votes: DataFrame,
    badges: DataFrame,
) -> DataFrame:
    """Count posts, comments, votes cast and badges for each given user, including inactive ones."""
    activities = {
        "total_posts": posts.select("owner_user_id"),
        "total_comments": comments.select("user_id"),
        "total_votes": votes.select("user_id"),
        "total_badges": badges.select("user_id"),
    }
    return count_activities(activities, "id", members=users.select("id"))


def active_user_engagement(posts: DataFrame, votes: DataFrame) -> DataFrame:
    """Count posts and votes cast per active user. Anonymous votes are grouped under a null id."""
    activities = {
        "total_posts": posts.select("owner_user_id"),
        "total_votes": votes.select("user_id"),
    }
    return count_activities(activities, "id")


def badges_summary(badges: DataFrame) -> DataFrame:
    """Count how many times each user earned each badge."""
    return count_by(badges, ["user_id", "name"], "num_badges")
