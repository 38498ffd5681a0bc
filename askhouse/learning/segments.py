"""User segmentation by question, answer, comment and vote counts."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from askhouse.model import ANSWER, DOWNVOTE, QUESTION, UPVOTE
from askhouse.operators.aggregates import count_activities, count_by
from askhouse.storage.scratch import materialize, materialize_and_count


def count_user_activity(
    posts: DataFrame, comments: DataFrame, votes: DataFrame
) -> DataFrame:
    """Count questions, answers, comments and up/down votes for each active ``user_id``."""
    post_type = F.col("post_type_id")
    activities = {
        "num_questions": posts.filter(post_type == QUESTION).select("owner_user_id"),
        "num_answers": posts.filter(post_type == ANSWER).select("owner_user_id"),
        "num_comments": comments.select("user_id"),
        "num_votes": votes.filter(F.col("vote_type_id").isin(UPVOTE, DOWNVOTE)).select(
            "user_id"
        ),
    }
    return count_activities(activities, "user_id").dropna(subset="user_id")


def segment_users(activity: DataFrame, k: int = 5, seed: int = 7) -> DataFrame:
    """Assign a ``segment`` using k-means on log-transformed counts. Segment 0 is the least active.

    Many users have identical counts, so the model is trained on the distinct combinations, each
    weighted by its number of users.
    """
    count_cols = activity.drop("user_id").columns
    activity = materialize(activity)
    profiles, num_profiles = materialize_and_count(
        count_by(activity, count_cols, "users")
    )
    if num_profiles < 2:
        return activity.withColumn("segment", F.lit(0))

    features = array_to_vector(F.array(*map(F.log1p, count_cols)))
    kmeans = KMeans(k=k, seed=seed, weightCol="users", maxIter=50, tol=5e-3)
    model = kmeans.fit(profiles.withColumn("features", features))
    centers = model.clusterCenters()
    clusters_by_activity = sorted(
        range(len(centers)), key=lambda cluster: centers[cluster].sum()
    )
    segment = (
        F.array_position(F.lit(clusters_by_activity), F.col("prediction")) - 1
    ).cast("int")
    clustered = model.transform(activity.withColumn("features", features))
    return clustered.select(*activity.columns, segment.alias("segment"))
