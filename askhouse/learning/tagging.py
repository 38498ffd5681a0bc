"""Suggest tags for a question based on its words.

The model is a table of word-to-tag association rules, weighted by the gain in tag probability.
A tag's score is the sum of the matching rule weights, plus the base rate for the most common tags.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from askhouse.operators.aggregates import count_by
from askhouse.operators.joins import salted_join
from askhouse.operators.ranking import top_k, top_k_per_group
from askhouse.storage.scratch import materialize, materialize_and_measure

# Sentinel that never matches a real word or tag. Appending it to every question lets a single
# aggregation also compute marginal counts, and lets base rates be stored as ordinary rules.
_WILDCARD = ""

# Pseudocount added to each word's question count to down-weight rare words.
_SMOOTHING = 2


@dataclass(frozen=True)
class TagSuggester:
    # Columns: word, tag, weight.
    rules: DataFrame
    k: int

    @classmethod
    def train(
        cls, examples: DataFrame, k: int = 3, min_gain: float = 0.05
    ) -> "TagSuggester":
        """Learn association rules from rows with arrays of distinct ``words`` and ``tags``.

        A rule must raise its tag's probability by at least ``min_gain``. A word's probabilities sum
        to the mean tag count of its questions, which bounds its rule count. Stop words get none.
        """
        word, tag = F.col("word"), F.col("tag")
        mentions = (
            examples.filter(F.size("tags") > 0)
            .withColumn("word", F.explode(F.array_append("words", _WILDCARD)))
            .withColumn("tag", F.explode(F.array_append("tags", _WILDCARD)))
        )
        total_count = F.max(
            F.when((word == _WILDCARD) & (tag == _WILDCARD), F.col("count"))
        )
        counts, (num_pairs, num_examples) = materialize_and_measure(
            count_by(mentions, ["word", "tag"], "count"),
            F.array(F.count("count"), total_count),
        )
        base_rate = (F.col("count") / F.lit(num_examples)).alias("rate")
        tag_rates = counts.filter((word == _WILDCARD) & (tag != _WILDCARD)).select(
            "tag", base_rate
        )
        vocabulary = counts.filter(tag == _WILDCARD).select(
            "word", F.col("count").alias("uses")
        )

        pairs = counts.filter((word != _WILDCARD) & (tag != _WILDCARD))
        pairs = salted_join(pairs, vocabulary, "word", "tag", max_rows=num_pairs)
        confidence = F.col("count") / (F.col("uses") + _SMOOTHING)
        pairs = pairs.filter(confidence >= min_gain)
        pairs = salted_join(pairs, tag_rates, "tag", "word", max_rows=num_pairs)
        rules = pairs.select(
            "word", "tag", (confidence - F.col("rate")).alias("weight")
        )
        default_rules = top_k(tag_rates, "rate", "tag", k).select(
            F.lit(_WILDCARD), "tag", "rate"
        )
        return cls(
            materialize(rules.filter(F.col("weight") >= min_gain).union(default_rules)),
            k,
        )

    def suggest(self, questions: DataFrame) -> DataFrame:
        """Return the top ``k`` tags per ``question_id``, given its array of distinct ``words``."""
        mentions = questions.withColumn(
            "word", F.explode(F.array_append("words", _WILDCARD))
        )
        # Decimal sums are order-independent, which keeps tie-breaking deterministic.
        score = F.sum(F.col("weight").cast("decimal(8,7)")).alias("score")
        matched_rules = salted_join(mentions, self.rules, "word", row_id="question_id")
        scores = matched_rules.groupBy("question_id", "tag").agg(score)
        top_tags = top_k_per_group(
            scores, ["question_id"], [F.desc("score"), "tag"], self.k
        )
        return top_tags.select("question_id", "place", "tag")
