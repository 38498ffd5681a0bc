"""Reports on user activity."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from askhouse.analytics.views import union_activity_events
from askhouse.functions.dates import day_of, month_index, month_start
from askhouse.metrics.activity import vote_stats_per_post
from askhouse.metrics.inputs import reputable_users, updown_votes, valid_badges
from askhouse.model import ANSWER, QUESTION
from askhouse.operators.aggregates import count_by, sum_or_zero
from askhouse.operators.joins import salted_join, union_all
from askhouse.operators.timeline import Timeline, max_before, sum_before


def compute_cohort_retention(
    users: DataFrame, posts: DataFrame, comments: DataFrame, votes: DataFrame
) -> DataFrame:
    """Compute the share of each signup cohort active in its signup month and each later month."""
    user_cohorts = users.select(
        F.col("id").alias("user_id"), month_start("creation_date").alias("cohort_month")
    ).dropna()
    # Deduplicate to one row per user and month so that very active users do not skew the join.
    active_months = (
        union_activity_events(posts, comments, votes)
        .select("user_id", month_index("creation_date").alias("month"))
        .distinct()
        .join(user_cohorts, "user_id")
        .withColumn("months_since", F.col("month") - month_index("cohort_month"))
        .filter("months_since >= 0")
    )
    return (
        count_by(active_months, ["cohort_month", "months_since"], "active_users")
        .join(count_by(user_cohorts, ["cohort_month"], "cohort_size"), "cohort_month")
        .withColumn("retention", F.col("active_users") / F.col("cohort_size"))
    )


def count_rolling_active_users(
    posts: DataFrame,
    comments: DataFrame,
    votes: DataFrame,
    spans: Sequence[int] = (1, 7, 28),
) -> DataFrame:
    """Count exact distinct users over trailing windows of ``spans`` days, per day with activity.

    Each of a user's active days starts an interval that lasts until their next one, capped at
    the longest window. A user's intervals never overlap, so counting them counts distinct users.
    Only the aggregated counts, not per-user rows, are then exploded over the days they cover.
    """
    user_days = union_activity_events(posts, comments, votes)
    user_days = user_days.select(
        "user_id", day_of("creation_date").alias("day")
    ).distinct()
    next_day = F.lead("day").over(Window.partitionBy("user_id").orderBy("day"))
    interval_days = F.least(F.datediff(next_day, "day"), F.lit(max(spans)))
    interval_counts = count_by(
        user_days.withColumn("length", interval_days), ["day", "length"], "users"
    )

    age = F.col("age")
    exploded = interval_counts.withColumn(
        "age", F.explode(F.sequence(F.lit(0), F.col("length") - 1))
    )
    daily_counts = exploded.groupBy(F.date_add("day", age).alias("activity_day")).agg(
        F.min(age).alias("_idle_days"),
        *(
            F.sum(F.when(age < span, F.col("users"))).alias(f"users_{span}d")
            for span in spans
        ),
    )
    return daily_counts.filter("_idle_days = 0").drop("_idle_days")


def summarize_reputation_tiers(
    users: DataFrame, posts: DataFrame, votes: DataFrame
) -> DataFrame:
    """Summarize posts written and votes received by tier (the number of digits in reputation)."""
    vote_stats = vote_stats_per_post(updown_votes(votes)).withColumnRenamed(
        "post_id", "id"
    )
    measures = {
        "num_questions": F.count_if(F.col("post_type_id") == QUESTION),
        "num_answers": F.count_if(F.col("post_type_id") == ANSWER),
        "upvotes_received": F.sum("upvotes"),
        "downvotes_received": F.sum("downvotes"),
    }
    author_stats = (
        posts.join(vote_stats, "id", "left")
        .groupBy("owner_user_id")
        .agg(*(measure.alias(name) for name, measure in measures.items()))
    )
    user_tiers = reputable_users(users).select(
        F.col("id").alias("owner_user_id"),
        F.length(F.col("reputation").cast("string")).alias("tier"),
    )
    return (
        user_tiers.join(author_stats, "owner_user_id", "left")
        .groupBy("tier")
        .agg(
            F.count("*").alias("num_users"),
            F.count("num_questions").alias("num_authors"),
            *(sum_or_zero(name).alias(name) for name in measures),
        )
    )


def get_badges_at_posting(posts: DataFrame, badges: DataFrame) -> DataFrame:
    """Return the author's badge count and latest badge as of each post's creation time.

    Posts and badges are unioned into one timeline per user to avoid a many-to-many join.
    """
    badge_events = valid_badges(badges).select(
        "id",
        "user_id",
        F.col("award_date").alias("time"),
        F.lit(False).alias("is_post"),
        F.col("name").cast("string").alias("name"),
    )
    post_events = posts.select(
        "id",
        F.col("owner_user_id").alias("user_id"),
        F.col("creation_date").alias("time"),
        F.lit(True).alias("is_post"),
    )
    events = union_all([badge_events, post_events]).dropna(subset=["user_id", "time"])
    is_badge = ~F.col("is_post")
    events = Timeline.of(events, "user_id", ["time", "is_post", "id"]).annotate(
        events,
        badges_held=sum_before(is_badge.cast("long")),
        latest=max_before(F.when(is_badge, F.struct("time", "id", "name"))),
    )
    return events.filter("is_post").select(
        F.col("id").alias("post_id"),
        "user_id",
        "badges_held",
        F.col("latest.name").alias("latest_badge"),
    )


def detect_serial_voting(
    votes: DataFrame, posts: DataFrame, min_posts: int = 5
) -> DataFrame:
    """Find users who voted the same way on at least ``min_posts`` posts by one author in a day."""
    vote_events = updown_votes(votes).select(
        "id",
        "post_id",
        F.col("user_id").alias("voter_id"),
        day_of("creation_date").alias("vote_day"),
        "vote_type_id",
    )
    authors = posts.select(
        F.col("id").alias("post_id"), F.col("owner_user_id").alias("author_id")
    )
    return (
        salted_join(vote_events.dropna(), authors.dropna(), "post_id", row_id="id")
        .groupBy("voter_id", "author_id", "vote_day", "vote_type_id")
        .agg(
            F.count_distinct("post_id").alias("num_posts"),
            F.count("*").alias("num_votes"),
        )
        .filter(F.col("num_posts") >= min_posts)
    )
