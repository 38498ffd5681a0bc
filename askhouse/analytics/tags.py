"""Tag reports. Tags are matched exactly and counted once per question."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from askhouse.analytics.views import (
    answers,
    explode_tags,
    filter_questions,
    build_tag_baskets,
)
from askhouse.functions.dates import month_index, month_start, seconds_between
from askhouse.functions.text import tag_set
from askhouse.operators.aggregates import count_by
from askhouse.operators.joins import salted_join
from askhouse.operators.quantiles import exact_quantiles
from askhouse.operators.ranking import rank_by_count, top_k_per_group
from askhouse.operators.timeline import Timeline, previous
from askhouse.storage.scratch import (
    materialize,
    materialize_and_count,
    materialize_and_measure,
)


def compute_answer_times(posts: DataFrame) -> DataFrame:
    """Return total and answered question counts and median/p90 seconds to first answer per tag.

    Posts with a null creation date and answers that predate their question are ignored.
    """
    questions = filter_questions(posts).dropna(subset="creation_date")
    questions = questions.select(
        "question_id", "tags", F.col("creation_date").alias("asked_at")
    )
    answer_dates = answers(posts).select("id", "question_id", "creation_date")
    first_answers = (
        salted_join(answer_dates, questions.drop("tags"), "question_id", row_id="id")
        .filter(F.col("creation_date") >= F.col("asked_at"))
        .groupBy("question_id")
        .agg(F.min("creation_date").alias("answered_at"))
    )
    wait_times = questions.join(first_answers, "question_id", "left")
    wait_times = wait_times.withColumn(
        "wait", seconds_between("asked_at", "answered_at")
    )
    wait_times = materialize(wait_times.select(explode_tags(), "wait"))

    counts = wait_times.groupBy("tag").agg(
        F.count("*").alias("num_questions"), F.count("wait").alias("num_answered")
    )
    quantiles = exact_quantiles(
        wait_times, "tag", "wait", {"median_wait": 0.5, "p90_wait": 0.9}
    )
    return counts.join(quantiles, "tag", "left")


def get_top_answerers(posts: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` users per tag by total answer score."""
    answer_scores = answers(posts).select(
        "id", "question_id", F.col("owner_user_id").alias("user_id"), "score"
    )
    question_tags = filter_questions(posts).select("question_id", "tags")
    totals = (
        salted_join(answer_scores.dropna(), question_tags, "question_id", row_id="id")
        .select(explode_tags(), "user_id", "score")
        .groupBy("tag", "user_id")
        .agg(F.count("*").alias("num_answers"), F.sum("score").alias("total_score"))
    )
    top_users = top_k_per_group(totals, ["tag"], [F.desc("total_score"), "user_id"], k)
    return top_users.select("tag", "place", "user_id", "num_answers", "total_score")


def compute_cooccurrence(posts: DataFrame, min_count: int = 5) -> DataFrame:
    """Return tag pairs that co-occur on at least ``min_count`` questions.

    ``lift`` is the ratio of the observed count to the count expected for independent tags.
    """
    baskets = build_tag_baskets(posts)
    tag_counts, num_tags = materialize_and_count(baskets.item_counts())
    pairs = baskets.frequent_pairs(min_count).toDF("tag_a", "tag_b", "num_questions")
    pairs = salted_join(
        pairs, tag_counts.toDF("tag_a", "size_a"), "tag_a", "tag_b", max_rows=num_tags
    )
    pairs = salted_join(
        pairs, tag_counts.toDF("tag_b", "size_b"), "tag_b", "tag_a", max_rows=num_tags
    )
    numerator = F.col("num_questions").cast("double") * baskets.total
    lift = numerator / (F.col("size_a").cast("double") * F.col("size_b"))
    return pairs.select("tag_a", "tag_b", "num_questions", lift.alias("lift"))


def compute_monthly_growth(posts: DataFrame) -> DataFrame:
    """Compute question count, month-over-month growth and rank per calendar month and tag."""
    questions = filter_questions(posts).dropna(subset="creation_date")
    question_tags = questions.select(
        month_start("creation_date").alias("month_start"), explode_tags()
    )
    counts = count_by(question_tags, ["month_start", "tag"], "question_count")

    # There is one row per tag and month, so window partitions stay small even for popular tags.
    prev_month_window = (
        Window.partitionBy("tag")
        .orderBy(month_index("month_start"))
        .rangeBetween(-1, -1)
    )
    current_count = F.col("question_count")
    previous_count = F.col("previous_count")
    return (
        rank_by_count(counts, "month_start", "question_count", "month_rank")
        .withColumn(
            "previous_count",
            F.coalesce(F.sum(current_count).over(prev_month_window), F.lit(0)),
        )
        .withColumn(
            "growth", F.try_divide(current_count - previous_count, previous_count)
        )
        .select(
            "month_start", "tag", current_count, previous_count, "growth", "month_rank"
        )
    )


def detect_renames(post_versions: DataFrame, min_count: int = 5) -> DataFrame:
    """Find tags that were replaced by another tag on at least ``min_count`` questions.

    A replacement is an exported version that removes exactly one tag and adds exactly one,
    relative to the previous version. A rename splits a topic's metrics across two tag names.
    """
    versions = (
        filter_questions(post_versions).select("id", "exported_at", "tags").distinct()
    )
    lagged_versions = Timeline.of(versions, "id", ["exported_at"]).annotate(
        versions, before=previous(F.struct("tags"))
    )
    old_tags = tag_set("before.tags")
    new_tags = tag_set("tags")
    replacements = (
        lagged_versions.filter(F.col("before.tags") != F.col("tags"))
        .withColumns(
            {
                "dropped": F.array_except(old_tags, new_tags),
                "added": F.array_except(new_tags, old_tags),
            }
        )
        .filter((F.size("dropped") == 1) & (F.size("added") == 1))
        .groupBy(
            F.get("dropped", 0).alias("old_tag"), F.get("added", 0).alias("new_tag")
        )
        .agg(
            F.count_distinct("id").alias("num_questions"),
            F.min("exported_at").alias("first_seen"),
            F.max("exported_at").alias("last_seen"),
        )
    )
    return replacements.filter(F.col("num_questions") >= min_count)


def forecast_volume(posts: DataFrame) -> DataFrame:
    """Fit a least-squares trend to each tag's monthly question count and forecast the next month.

    Every tag is fitted over the same range, from the site's first question to its last. Months
    without questions contribute nothing to the sums, so they do not need to be zero-filled.
    """
    questions = filter_questions(posts).dropna(subset="creation_date")
    question_tags = questions.select(
        month_index("creation_date").alias("month"),
        F.explode_outer(tag_set("tags")).alias("tag"),
    )
    tag_stats = question_tags.groupBy("tag").agg(
        F.count("*").alias("num_questions"),
        F.sum("month").alias("month_sum"),
        F.min("month").alias("first"),
        F.max("month").alias("last"),
    )
    tag_stats, (first_month, last_month) = materialize_and_measure(
        tag_stats, F.array(F.min("first"), F.max("last"))
    )
    first_month = first_month or 0
    last_month = last_month or 0
    n = last_month - first_month + 1
    mean_month = (first_month + last_month) / 2

    covariance = F.col("month_sum") - F.col("num_questions") * mean_month
    slope = covariance / (n * (n * n - 1) / 12) if n > 1 else F.lit(0.0)
    forecast = F.col("num_questions") / n + slope * (last_month + 1 - mean_month)
    return tag_stats.dropna(subset="tag").select(
        "tag",
        "num_questions",
        _snap_to_zero(slope).alias("slope"),
        _snap_to_zero(forecast).alias("forecast"),
    )


def _snap_to_zero(value: Column) -> Column:
    return F.when(F.abs(value) <= 1e-9, 0.0).otherwise(value)
