"""Toxicity scoring using gradient-boosted trees on dense features, with isotonic calibration."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from askhouse.llm.arrays import lengths_to_offsets
from askhouse.llm.batches import (
    select_ids_and_texts,
    num_parts,
    slice_bounds,
    text_or_empty,
)
from askhouse.llm.lexicon import NUM_FOLDS, Lexicon, learn_lexicon
from askhouse.llm.toxicity_features import extract_dense_features
from askhouse.storage.scratch import materialize, materialize_and_count, release

DEFAULT_THRESHOLD = 0.3

_CALIBRATION_FOLD = 0
_EXAMPLES_PER_TASK = 20_000
# Broadcast up to this many labels (nine bytes each) to avoid shuffling document text.
_MAX_BROADCAST_LABELS = 2_000_000


class ToxicityModel(NamedTuple):
    lexicon: Lexicon
    trees: GBTClassificationModel | None
    calibration: IsotonicRegressionModel | None

    def score(self, docs: DataFrame) -> DataFrame:
        """Add a ``score`` column with the probability that the row's full ``text`` is toxic.

        Scores depend only on the text, so identical texts score the same. Null is treated as empty.
        An existing ``score`` column is replaced. A model with no training examples always scores 0.
        """
        row = F.col("row").withField("score", F.col("score"))
        return self._scored_rows(docs).select(row.alias("row")).select("row.*")

    def remove_toxic(
        self, docs: DataFrame, threshold: float = DEFAULT_THRESHOLD
    ) -> DataFrame:
        """Return the rows that score below the threshold, unmodified."""
        return (
            self._scored_rows(docs).filter(F.col("score") < threshold).select("row.*")
        )

    def _scored_rows(self, docs: DataFrame) -> DataFrame:
        row = F.struct("*").alias("row")
        if self.trees is None:
            return docs.select(row, F.lit(0.0).alias("score"))
        features_df = docs.select(
            row, _build_feature_vector(self.lexicon, F.lit(NUM_FOLDS))
        )
        return self.calibration.transform(_with_raw_score(self.trees, features_df))


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 200_000,
    max_terms: int = 100_000,
    num_trees: int = 12,
) -> ToxicityModel:
    """Train on the documents whose ``doc_id`` has a non-null ``toxic`` (0 or 1) in ``labels``.

    The lexicon is built from all labelled documents and keeps the top ``max_terms`` terms. The trees
    and calibration are fitted on separate folds of a hash sample of up to about ``max_examples``.
    Folds are assigned by text hash, so duplicates never leak across them. An id with conflicting
    labels is treated as toxic, and documents are not deduplicated.
    """
    doc_labels = labels.groupBy("doc_id").agg(
        (F.max(F.col("toxic").cast("int")) > 0).alias("label")
    )
    doc_labels, num_labels = materialize_and_count(doc_labels.dropna())
    if num_labels <= _MAX_BROADCAST_LABELS:
        doc_labels = F.broadcast(doc_labels)
    labelled, num_labelled = materialize_and_count(
        select_ids_and_texts(docs)
        .join(doc_labels, "doc_id")
        .select(
            "text",
            F.col("label").cast("int"),
            F.pmod(F.xxhash64("text"), NUM_FOLDS).alias("fold"),
            F.xxhash64("doc_id").alias("draw"),
        )
    )
    lexicon = learn_lexicon(labelled, max_terms)
    sample = labelled.filter(F.pmod("draw", max(num_labelled, 1)) < max_examples)
    examples = materialize(
        sample.select("label", "fold", _build_feature_vector(lexicon, F.col("fold")))
    )
    release(labelled)

    coalesced = examples.coalesce(
        num_parts(min(num_labelled, max_examples), _EXAMPLES_PER_TASK)
    )
    train_df = coalesced.filter(F.col("fold") != _CALIBRATION_FOLD)
    if train_df.isEmpty():
        return ToxicityModel(lexicon, None, None)
    classifier = GBTClassifier(
        maxIter=num_trees, maxDepth=3, maxBins=128, stepSize=0.3, seed=0
    )
    gbt_model = classifier.setMinInstancesPerNode(5).fit(train_df)
    calibration = _calibrate(
        gbt_model, coalesced.filter(F.col("fold") == _CALIBRATION_FOLD)
    )
    release(examples)
    return ToxicityModel(lexicon, gbt_model, calibration)


def _calibrate(
    gbt_model: GBTClassificationModel, examples: DataFrame
) -> IsotonicRegressionModel:
    # Rounding limits the number of points the regression has to merge in its final step.
    points = _with_raw_score(gbt_model, examples).select(
        F.round("raw", 4).alias("raw"), "label"
    )
    # Adding both endpoints keeps the curve increasing when the fold is missing a class.
    endpoints = examples.sparkSession.range(0, 2, 1, 1).select(
        F.col("id").cast("double"), "id"
    )
    return IsotonicRegression(featuresCol="raw", predictionCol="score").fit(
        points.union(endpoints)
    )


def _with_raw_score(gbt_model: GBTClassificationModel, df: DataFrame) -> DataFrame:
    return gbt_model.transform(df).withColumn("raw", vector_to_array("probability")[1])


def _build_feature_vector(lexicon: Lexicon, held_out_fold: Column) -> Column:
    @F.arrow_udf("array<double>")
    def extract_features(texts: pa.Array, folds: pa.Array) -> pa.Array:
        matrix = np.vstack(
            [
                extract_dense_features(
                    texts[row_slice], lexicon, folds[row_slice].to_numpy()
                )
                for row_slice in slice_bounds(texts)
            ]
        )
        return pa.ListArray.from_arrays(
            lengths_to_offsets([matrix.shape[1]] * len(texts)), matrix.ravel()
        )

    return array_to_vector(extract_features(text_or_empty(), held_out_fold)).alias(
        "features"
    )
