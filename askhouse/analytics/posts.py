"""Reports on posts and threads."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from askhouse.analytics.views import answers, filter_questions, thread_id
from askhouse.functions.text import extract_link_hosts
from askhouse.metrics.activity import vote_stats_per_post
from askhouse.metrics.inputs import updown_votes
from askhouse.model import ANSWER, QUESTION
from askhouse.operators.aggregates import count_by, sum_or_zero
from askhouse.operators.dedup import first_per_key
from askhouse.operators.joins import salted_join, union_all


def build_thread_facts(
    posts: DataFrame, comments: DataFrame, votes: DataFrame
) -> DataFrame:
    """Return one row per question with its thread's answer, comment, vote and participant metrics.

    Comments and votes are joined to their thread, counted, and unioned with the thread's
    posts, so that a single aggregation computes every metric.
    """
    thread_posts = posts.select(
        thread_id().alias("question_id"),
        F.col("id").alias("post_id"),
        F.col("owner_user_id").alias("user_id"),
        "post_type_id",
    ).dropna(subset="question_id")
    thread_lookup = thread_posts.select("post_id", "question_id")

    post_comments = comments.dropna(subset="post_id").select("id", "post_id", "user_id")
    post_comments = salted_join(post_comments, thread_lookup, "post_id", row_id="id")
    comment_counts = count_by(post_comments, ["question_id", "user_id"], "num_comments")
    vote_stats = vote_stats_per_post(updown_votes(votes)).join(thread_lookup, "post_id")
    accepted_flags = (
        filter_questions(posts)
        .select(F.col("accepted_answer_id").alias("id"), "question_id")
        .join(answers(posts), ["id", "question_id"], "left_semi")
        .select("question_id", F.lit(True).alias("accepted"))
    )
    best_answers = first_per_key(
        answers(posts), ["question_id"], [F.desc("score"), F.asc("id")]
    )
    best_answers = best_answers.select(
        "question_id", F.col("id").alias("best_answer_id")
    )

    combined = union_all(
        [thread_posts, comment_counts, vote_stats, accepted_flags, best_answers]
    )
    facts = combined.groupBy("question_id").agg(
        F.count_if(F.col("post_type_id") == QUESTION).alias("_questions"),
        F.count_if(F.col("post_type_id") == ANSWER).alias("num_answers"),
        F.max("best_answer_id").alias("best_answer_id"),
        (F.count("accepted") > 0).alias("has_accepted"),
        *(
            sum_or_zero(name).alias(name)
            for name in ("num_comments", "upvotes", "downvotes")
        ),
        F.count_distinct("user_id").alias("num_participants"),
    )
    return facts.filter("_questions > 0").drop("_questions")


def build_activity_rollup(posts: DataFrame) -> DataFrame:
    """Roll up post count, distinct authors and total score by year, month and post type.

    The result includes subtotals and a grand total. ``depth`` is the number of grouping columns,
    which distinguishes a subtotal from a null in the data.
    """
    group_cols = ["year", "month", "post_type_id"]
    posts_with_month = posts.withColumns(
        {"year": F.year("creation_date"), "month": F.month("creation_date")}
    )
    by_author = posts_with_month.groupBy(*group_cols, "owner_user_id").agg(
        F.count("*").alias("posts"), F.sum("score").alias("score")
    )
    # A zero-count placeholder row ensures a grand total even when the input is empty.
    placeholder = posts.sparkSession.range(1, numPartitions=1).toDF("posts")
    totals = (
        union_all([by_author, placeholder])
        .rollup(*group_cols)
        .agg(
            (len(group_cols) - F.bit_count(F.grouping_id())).alias("depth"),
            F.sum("posts").alias("num_posts"),
            F.count_distinct("owner_user_id").alias("num_authors"),
            sum_or_zero("score").alias("total_score"),
        )
    )
    totals = totals.filter("num_posts > 0 OR depth = 0")
    return totals.select(
        "depth", *group_cols, "num_posts", "num_authors", "total_score"
    )


def with_hosts(posts: DataFrame) -> DataFrame:
    """Add a ``hosts`` column with the host of every absolute link in the body."""
    return posts.withColumn("hosts", extract_link_hosts("body"))


def count_links_by_host(posts_with_hosts: DataFrame) -> DataFrame:
    """Count links, linking posts and distinct authors for each lowercased host."""
    links = posts_with_hosts.select(
        "id", "owner_user_id", F.explode("hosts").alias("host")
    )
    links = links.withColumn("host", F.lower("host"))
    links_per_post = count_by(links, ["id", "host", "owner_user_id"], "links")
    return links_per_post.groupBy("host").agg(
        F.sum("links").alias("num_links"),
        F.count("*").alias("num_posts"),
        F.count_distinct("owner_user_id").alias("num_authors"),
    )
