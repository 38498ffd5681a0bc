"""Validation rules and filters for the silver records used in gold metrics."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from askhouse.functions.text import digits_to_long
from askhouse.model import DOWNVOTE, QUESTION, UPVOTE

CHECKED_TABLES = ("posts", "votes", "comments", "users", "badges")


def get_rejection_rules(table: str) -> dict[str, Column]:
    """Return the table's rejection conditions, keyed by reason, in reporting order."""
    match table:
        case "posts":
            return {"no_score": F.isnull("score"), "no_user": F.isnull("owner_user_id")}
        case "votes":
            is_other_type = F.isnull("vote_type_id") | ~F.col("vote_type_id").isin(
                UPVOTE, DOWNVOTE
            )
            return {"no_post": F.isnull("post_id"), "not_up_or_down": is_other_type}
        case "comments":
            return {"no_post": F.isnull("post_id"), "no_user": F.isnull("user_id")}
        case "badges":
            return {"no_user": F.isnull("user_id"), "no_name": F.isnull("name")}
        case "users":
            reputation = digits_to_long("reputation")
            return {
                "no_id": F.isnull("id"),
                "bad_reputation": reputation.isNull(),
                "zero_reputation": reputation == 0,
            }
    raise ValueError(f"Gold does not read the table {table}")


def _filter_valid_records(df: DataFrame, table: str) -> DataFrame:
    return df.filter(~reduce(or_, get_rejection_rules(table).values()))


def filter_posts_in_scope(
    posts: DataFrame, since: int | None = None, until: int | None = None
) -> DataFrame:
    """Keep posts with a score, an author and a ``year`` from ``since`` to ``until``, inclusive."""
    year = F.col("year").try_cast("int")
    if since is not None:
        posts = posts.filter(year >= since)
    if until is not None:
        posts = posts.filter(year <= until)
    return _filter_valid_records(posts, "posts")


def updown_votes(votes: DataFrame) -> DataFrame:
    """Keep upvotes and downvotes with a post id, from any year, including anonymous votes."""
    return _filter_valid_records(votes, "votes")


def valid_comments(comments: DataFrame) -> DataFrame:
    """Keep comments with a post id and a user id."""
    return _filter_valid_records(comments, "comments")


def valid_badges(badges: DataFrame) -> DataFrame:
    """Keep badges with a user id and a name, casting the name to string. Empty names are valid."""
    return _filter_valid_records(badges, "badges").withColumn(
        "name", F.col("name").cast("string")
    )


def reputable_users(users: DataFrame) -> DataFrame:
    """Keep users with an id and a positive reputation, parsing the reputation as a long."""
    return _filter_valid_records(users, "users").withColumn(
        "reputation", digits_to_long("reputation")
    )


def filter_tagged_questions(posts: DataFrame) -> DataFrame:
    """Keep questions whose tag list is neither null nor empty."""
    return posts.filter(
        (F.col("post_type_id") == QUESTION) & (F.col("tags").cast("string") != "")
    )
