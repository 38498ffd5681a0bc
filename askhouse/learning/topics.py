"""Unsupervised topic discovery from question text, without using tags.

Keywords are words that appear in titles disproportionately often, which separates topical terms
from stop words in any language. Consecutive keywords in a question form the edges of a
co-occurrence graph, whose communities are the topics. The number of topics is inferred.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from askhouse.analytics.views import filter_questions
from askhouse.functions.dates import month_start
from askhouse.functions.text import strip_markup, words
from askhouse.graph.communities import find_communities
from askhouse.operators.aggregates import count_by
from askhouse.operators.joins import salted_join
from askhouse.operators.ranking import top_k_per_group
from askhouse.storage.scratch import (
    materialize,
    materialize_and_count,
    materialize_and_measure,
)

# Minimum ratio of a keyword's odds of appearing in the title to the odds across all words.
_PROMINENCE = 3

# Words never contain parentheses, so this label cannot collide with a learned topic.
UNASSIGNED = "(unassigned)"


def extract_keyword_mentions(posts: DataFrame, min_occurrences: int = 3) -> DataFrame:
    """Return ``month_start``, ``word`` and ``position`` per keyword in a question's title or body."""
    texts, num_questions = materialize_and_count(
        filter_questions(posts).select(
            "question_id",
            month_start("creation_date").alias("month_start"),
            words("title").alias("title"),
            words(strip_markup("body")).alias("body"),
        )
    )
    text = F.concat("title", "body")
    tokens = texts.select(
        F.size("title").alias("title_size"),
        F.posexplode(text).alias("position", "word"),
    )
    word_counts = tokens.groupBy("word").agg(
        F.count("*").alias("uses"),
        F.count_if(F.col("position") < F.col("title_size")).alias("title_uses"),
    )
    word_counts, base_rate = materialize_and_measure(
        word_counts, F.sum("title_uses") / F.sum("uses")
    )
    base_rate = base_rate or 0.0
    threshold = _PROMINENCE * base_rate / (_PROMINENCE * base_rate + 1 - base_rate)
    is_prominent = F.col("title_uses") / F.col("uses") >= threshold
    keywords = word_counts.filter(
        is_prominent & (F.col("uses") >= min_occurrences)
    ).select("word")

    distinct_words = F.posexplode(F.array_distinct(text)).alias("position", "word")
    mentions = texts.select("question_id", "month_start", distinct_words)
    return materialize(
        salted_join(mentions, keywords, "word", "question_id", max_rows=num_questions)
    )


def learn_topics(mentions: DataFrame, min_edge_weight: int = 2) -> DataFrame:
    """Return ``word``, ``strength`` and ``topic`` for each keyword in the co-occurrence graph."""
    ordered_words = F.sort_array(F.collect_list(F.struct("position", "word")))["word"]
    sequences = mentions.groupBy("question_id").agg(ordered_words.alias("chain"))
    exploded = sequences.select(
        "chain", F.posexplode("chain").alias("index", "word")
    ).filter("index > 0")
    prev_word = F.element_at("chain", F.col("index"))
    edges = exploded.select(
        F.least(prev_word, "word"), F.greatest(prev_word, "word")
    ).toDF("src", "dst")
    communities = find_communities(
        count_by(edges, ["src", "dst"], "weight", min_edge_weight)
    )
    return communities.toDF("word", "strength", "topic")


def assign_topics(mentions: DataFrame, topics: DataFrame) -> DataFrame:
    """Assign each question the ``topic`` with the most keyword matches, omitting unmatched ones."""
    matches = salted_join(mentions, topics, "word", row_id="question_id")
    matches = matches.groupBy("question_id", "month_start", "topic").agg(
        F.struct(F.count("*"), -F.min("position")).alias("support")
    )
    return matches.groupBy("question_id", "month_start").agg(
        F.max_by("topic", "support").alias("topic")
    )


def compute_monthly_shares(
    posts: DataFrame, assignments: DataFrame, topics: DataFrame, num_words: int = 8
) -> DataFrame:
    """Return each topic's share of all questions per month, along with its top keywords.

    Topics are labeled with their top keyword, and questions that match no topic are labeled
    ``(unassigned)``. Questions without a creation date are excluded.
    """
    top_words = top_k_per_group(
        topics, ["topic"], [F.desc("strength"), "word"], num_words
    )
    ordered_words = F.sort_array(F.collect_list(F.struct("place", "word")))["word"]
    labels = top_words.groupBy("topic").agg(ordered_words.alias("words"))
    dated_questions = (
        filter_questions(posts)
        .select("question_id", month_start("creation_date").alias("month_start"))
        .dropna(subset="month_start")
        .join(assignments.drop("month_start"), "question_id", "left")
    )
    counts = materialize(
        count_by(dated_questions, ["month_start", "topic"], "num_questions")
    )
    totals = counts.groupBy("month_start").agg(F.sum("num_questions").alias("total"))
    return (
        counts.join(totals, "month_start")
        .join(labels, "topic", "left")
        .select(
            "month_start",
            F.coalesce(F.col("words")[0], F.lit(UNASSIGNED)).alias("topic"),
            F.concat_ws(" ", "words").alias("top_words"),
            "num_questions",
            (F.col("num_questions") / F.col("total")).alias("share"),
        )
    )
