"""Train and apply models on a silver layer or an export archive at ``location``.

Queries with a ``cutoff`` train on data created before it and predict for the period that follows.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from askhouse.analytics.views import filter_questions
from askhouse.functions.dates import timestamp_literal
from askhouse.functions.text import tokenize_question, tag_set
from askhouse.learning import answered, recommend, segments, topics
from askhouse.learning.tagging import TagSuggester
from askhouse.model import QUESTION
from askhouse.sources.records import read_records, read_tables, without_text
from askhouse.storage.scratch import materialize

CUTOFF = datetime(2021, 1, 1)


def _split_by_cutoff(df: DataFrame, cutoff: datetime) -> tuple[DataFrame, DataFrame]:
    """Split into rows created before the cutoff and at or after it, dropping null dates."""
    df = materialize(df)
    is_before_cutoff = F.col("creation_date") < timestamp_literal(cutoff)
    return df.filter(is_before_cutoff), df.filter(~is_before_cutoff)


def _read_question_texts(spark: SparkSession, location: str) -> DataFrame:
    """Read posts, setting non-question bodies to null to avoid shuffling them."""
    body = F.when(F.col("post_type_id") == QUESTION, F.col("body"))
    return read_records(
        spark, location, "posts", lambda posts: posts.withColumn("body", body)
    )


def predict_answered(
    spark: SparkSession, location: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Return the actual label and predicted answer probability for each held-out question."""
    labels = answered.label_questions(
        read_records(spark, location, "posts", without_text)
    )
    questions = filter_questions(
        read_records(spark, location, "posts", derive=answered.with_traits)
    )
    examples = questions.select("question_id", "creation_date", "traits").join(
        labels, "question_id"
    )
    train_df, test_df = _split_by_cutoff(examples, cutoff)
    predictions = answered.predict_answers(
        answered.train_answer_model(train_df), test_df
    )
    return predictions.select("question_id", "answered", "probability")


def suggest_tags(
    spark: SparkSession, location: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Suggest three tags for each held-out question based on its title and body."""
    questions = filter_questions(_read_question_texts(spark, location)).select(
        "question_id",
        "creation_date",
        F.array_distinct(tokenize_question()).alias("words"),
        tag_set("tags").alias("tags"),
    )
    train_df, test_df = _split_by_cutoff(questions, cutoff)
    return TagSuggester.train(train_df).suggest(test_df)


def recommend_tags_to_answerers(
    spark: SparkSession, location: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Recommend ten new tags to each user based on their answer history before the cutoff."""
    history = recommend.get_answered_tags(
        read_records(spark, location, "posts"), cutoff
    )
    return recommend.recommend_tags(history)


def user_segments(spark: SparkSession, location: str) -> DataFrame:
    """Count each active user's activity and cluster the users into five segments."""
    tables = read_tables(spark, location, "posts", "comments", "votes")
    return segments.segment_users(segments.count_user_activity(**tables))


def question_topics(spark: SparkSession, location: str) -> DataFrame:
    """Learn topics from question titles and bodies, and compute each topic's monthly share."""
    mentions = topics.extract_keyword_mentions(_read_question_texts(spark, location))
    learned_topics = topics.learn_topics(mentions)
    posts = read_records(spark, location, "posts", without_text)
    return topics.compute_monthly_shares(
        posts, topics.assign_topics(mentions, learned_topics), learned_topics
    )
