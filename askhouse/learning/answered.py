"""Predict whether a question will be answered, using only its title, body and tags."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from askhouse.analytics.views import answers, filter_questions
from askhouse.functions.text import extract_opening_tags, tag_set, words
from askhouse.model import QUESTION
from askhouse.storage.scratch import scratch_folder

# Feature hashing keeps the model size independent of the vocabulary size.
_NUM_FEATURES = 1 << 16


def with_traits(posts: DataFrame) -> DataFrame:
    """Add question features as ``traits``: title words, tags, HTML tags and a body size bucket."""
    size_bucket = F.format_string("size %d", F.floor(F.log2(F.length("body") + 1)))
    html_tags = F.array_distinct(extract_opening_tags("body"))
    features = F.concat(
        words("title"), tag_set("tags"), html_tags, F.array(size_bucket)
    )
    return posts.withColumn(
        "traits", F.when(F.col("post_type_id") == QUESTION, features)
    )


def label_questions(posts: DataFrame) -> DataFrame:
    """Return each ``question_id`` with an ``answered`` label that is true if it has any answer."""
    answered_ids = (
        answers(posts).select("question_id", F.lit(True).alias("answered")).distinct()
    )
    labelled = (
        filter_questions(posts)
        .select("question_id")
        .join(answered_ids, "question_id", "left")
    )
    return labelled.fillna({"answered": False})


def train_answer_model(
    examples: DataFrame, standard_errors: float = 2
) -> LogisticRegressionModel | None:
    """Fit a logistic regression of ``answered`` on ``traits``, or return None for empty input."""
    examples = examples.select(
        "traits", F.col("answered").cast("double").alias("label")
    )
    num_examples = examples.count()
    if not num_examples:
        return None
    # This L1 penalty drops features whose effect is within the given standard errors of zero.
    l1_penalty = standard_errors / 2 * num_examples**-0.5
    estimator = LogisticRegression(
        family="binomial", regParam=l1_penalty, elasticNetParam=1.0, tol=1e-4
    )
    # Save and reload to keep only the coefficients. A newly fitted model's training summary holds
    # the session, which cannot be serialized to executors once it has observed metrics.
    path = f"{scratch_folder(examples.sparkSession, 'model')}/answered"
    estimator.fit(_hash_features(examples)).save(path)
    return LogisticRegressionModel.load(path)


def predict_answers(
    model: LogisticRegressionModel | None, questions: DataFrame
) -> DataFrame:
    """Add the answer ``probability`` to rows with ``traits``, defaulting to 0.5 without a model."""
    if model is None:
        return questions.withColumn("probability", F.lit(0.5))
    probability = vector_to_array(F.col("probability"))[1].alias("probability")
    return model.transform(_hash_features(questions)).select(
        *questions.columns, probability
    )


def _hash_features(df: DataFrame) -> DataFrame:
    hashing_tf = HashingTF(
        inputCol="traits", outputCol="features", numFeatures=_NUM_FEATURES, binary=True
    )
    return hashing_tf.transform(df)
