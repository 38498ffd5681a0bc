"""Approximate distinct user counts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from askhouse.analytics.views import answers, explode_tags, file_year, filter_questions
from askhouse.functions.dates import day_of
from askhouse.operators.aggregates import count_by
from askhouse.operators.joins import salted_join, union_all
from askhouse.operators.ranking import top_k

# A sketch with 2**k entries has a standard error of about 1 / sqrt(2**k): here 1.6% and 0.8%.
_COARSE, _FINE = 12, 14


def estimate_tag_askers(posts: DataFrame) -> DataFrame:
    """Count questions that have an author and estimate distinct authors, per file year and tag."""
    questions_df = filter_questions(posts).dropna(subset="owner_user_id")
    question_tags = questions_df.select(file_year(), explode_tags(), "owner_user_id")
    return question_tags.groupBy("file_year", "tag").agg(
        F.count("*").alias("num_questions"),
        F.hll_sketch_estimate(F.hll_sketch_agg("owner_user_id", _COARSE)).alias(
            "approx_askers"
        ),
    )


def daily_summaries(activities: DataFrame) -> DataFrame:
    """Return ``num_activities`` and an HLL sketch of ``users`` (at most 16 KB) for each ``day``."""
    return activities.groupBy(day_of("creation_date").alias("day")).agg(
        F.count("*").alias("num_activities"),
        F.hll_sketch_agg("user_id", _FINE).alias("users"),
    )


def active_users_by_period(summaries: DataFrame) -> DataFrame:
    """Roll up daily summaries into one row per month, per year, and for ``all`` time."""
    year = F.format_string("%04d", F.year("day"))
    month = F.format_string("%04d-%02d", F.year("day"), F.month("day"))
    periods = summaries.withColumn(
        "period", F.explode(F.array(month, year, F.lit("all")))
    )
    return periods.groupBy("period").agg(
        F.sum("num_activities").alias("num_activities"),
        F.hll_sketch_estimate(F.hll_union_agg("users")).alias("approx_users"),
    )


def estimate_audience_overlap(posts: DataFrame, k: int = 50) -> DataFrame:
    """Estimate the Jaccard similarity of audiences for each pair of the ``k`` most used tags.

    A tag's audience is everyone who asked or answered one of its questions. Each audience is
    reduced to one Theta sketch, so the comparison cost is independent of audience size.
    """
    questions_df = filter_questions(posts).select(
        "question_id", "tags", "owner_user_id"
    )
    top_tags = top_k(
        count_by(questions_df.select(explode_tags()), ["tag"], "size"), "size", "tag", k
    )
    answers_df = answers(posts).select("id", "question_id", "owner_user_id")
    answers_df = salted_join(
        answers_df, questions_df.drop("owner_user_id"), "question_id", row_id="id"
    )
    audiences = (
        union_all([questions_df, answers_df])
        .select(explode_tags(), "owner_user_id")
        .join(F.broadcast(top_tags), "tag", "left_semi")
        .groupBy("tag")
        .agg(F.theta_sketch_agg("owner_user_id", _COARSE).alias("users"))
    )

    sketches = audiences.agg(
        F.sort_array(F.collect_list(F.struct("tag", "users"))).alias("all")
    )
    pairs = sketches.select("all", F.posexplode("all").alias("index", "a"))
    pairs = pairs.select(
        "a", F.explode(F.slice("all", F.col("index") + 2, k)).alias("b")
    )
    intersection_size = F.theta_sketch_estimate(
        F.theta_intersection("a.users", "b.users")
    )
    union_size = F.theta_sketch_estimate(F.theta_union("a.users", "b.users", _FINE))
    jaccard = F.least(
        F.coalesce(F.try_divide(intersection_size, union_size), F.lit(0.0)), F.lit(1.0)
    )
    return pairs.select("a.tag", "b.tag", jaccard).toDF("tag_a", "tag_b", "overlap")
