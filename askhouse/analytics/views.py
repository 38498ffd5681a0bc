"""Views of the silver tables shared by several reports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from askhouse.functions.text import tag_set
from askhouse.model import ANSWER, QUESTION
from askhouse.operators.joins import union_all
from askhouse.operators.pairs import Baskets


def filter_questions(posts: DataFrame) -> DataFrame:
    """Return the questions, with ``id`` copied to ``question_id``."""
    return posts.filter(F.col("post_type_id") == QUESTION).withColumn(
        "question_id", F.col("id")
    )


def answers(posts: DataFrame) -> DataFrame:
    """Return answers with a non-null ``parent_id``, renamed to ``question_id``.

    The referenced question is not guaranteed to exist.
    """
    df = posts.filter((F.col("post_type_id") == ANSWER) & F.isnotnull("parent_id"))
    return df.withColumnRenamed("parent_id", "question_id")


def thread_id() -> Column:
    """Return a post's question id: ``id`` for questions, ``parent_id`` for answers, else null."""
    post_type = F.col("post_type_id")
    return F.when(post_type == QUESTION, F.col("id")).when(
        post_type == ANSWER, F.col("parent_id")
    )


def file_year() -> Column:
    """Cast the silver ``year`` column to an integer, or null if the folder has no year."""
    return F.col("year").try_cast("int").alias("file_year")


def explode_tags() -> Column:
    """Return a select expression that explodes ``tags`` into one row per distinct ``tag``."""
    return F.explode(tag_set("tags")).alias("tag")


def build_tag_baskets(posts: DataFrame) -> Baskets:
    """Build one basket of distinct tags per question."""
    return Baskets(
        filter_questions(posts).select(tag_set("tags").alias("tags")), "tags"
    )


def union_activity_events(
    posts: DataFrame, comments: DataFrame, votes: DataFrame
) -> DataFrame:
    """Union ``user_id`` and ``creation_date`` from posts, comments and votes, dropping nulls."""
    tables = [posts.withColumnRenamed("owner_user_id", "user_id"), comments, votes]
    return union_all(df.select("user_id", "creation_date") for df in tables).dropna()
