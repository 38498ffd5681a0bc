"""Language identification that models each document as a mixture of languages.

Each word is drawn from one language, with a likelihood computed from its byte n-grams.
Expectation-maximisation (EM) estimates the mixture weights. Starting from the best single language,
languages are added greedily while the log-likelihood gain exceeds a penalty (based on Lui, Lau and
Baldwin, 2014).
"""

from collections import defaultdict
from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from askhouse.llm.arrays import uint64_windows, lengths_to_offsets, ranges
from askhouse.llm.batches import (
    SLICE_BYTES,
    select_ids_and_texts,
    sliced,
    text_or_empty,
)
from askhouse.llm.words import LETTERS, Words, fold

UNDETERMINED = "und"

_NGRAM_ORDERS = (2, 3, 4)
_BUCKET_BITS = 17
_BAND_SIZE = 2048
_WORDS_PER_BATCH = 1 << 16
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
# Fraction of each language's probability mass that is spread uniformly over all n-grams.
_SMOOTHING = 0.02
# Minimum likelihood of a word relative to its best language. Limits the influence of proper nouns.
_PROBABILITY_FLOOR = 1e-4
_EM_STEPS = 12
_TRIAL_SHARE = 0.1


class LanguageModel(NamedTuple):
    languages: list[str]
    # Shape: (n-gram buckets, languages).
    log_probabilities: np.ndarray

    def word_likelihoods(self, words: Words) -> np.ndarray:
        """Return a (languages, words) likelihood matrix, scaled so each word's maximum is 1."""
        sums = np.vstack(
            [self._log_likelihoods(part) for part in words.in_parts(_WORDS_PER_BATCH)]
        )
        # Scale down because overlapping n-grams count the same evidence several times.
        log_likelihoods = np.ascontiguousarray(sums.T) / len(_NGRAM_ORDERS)
        return np.exp(log_likelihoods - log_likelihoods.max(axis=0)).clip(
            min=_PROBABILITY_FLOOR
        )

    def _log_likelihoods(self, words: Words) -> np.ndarray:
        per_position = sum(
            self.log_probabilities.take(buckets, axis=0)
            for buckets in _hash_ngrams(words)
        )
        return np.add.reduceat(
            per_position, lengths_to_offsets(words.lengths + 1)[:-1], axis=0
        )


def fit_language_model(docs: DataFrame, max_languages: int = 256) -> LanguageModel:
    """Fit an n-gram model on the ``text`` of every row with a non-null ``lang``.

    Duplicate rows are counted each time. The model takes half a megabyte per language. Raises
    ``ValueError`` if there are more than ``max_languages`` languages.
    """
    labelled = docs.filter(F.isnotnull("lang")).select(
        F.col("lang").cast("string"), text_or_empty()
    )
    num_bands = (1 << _BUCKET_BITS) // _BAND_SIZE
    total_counts = vector_to_array(
        Summarizer.sum(array_to_vector(F.col("counts"))), "float32"
    )
    bands = (
        labelled.mapInArrow(
            _count_ngrams, "lang string, band long, counts array<double>"
        )
        .groupBy("lang", "band")
        .agg(total_counts.alias("counts"))
        .limit(max_languages * num_bands + 1)
        .toArrow()
        .sort_by([("lang", "ascending"), ("band", "ascending")])
    )
    if len(bands) > max_languages * num_bands:
        raise ValueError(f"The documents have more than {max_languages} languages")
    counts = (
        bands["counts"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, 1 << _BUCKET_BITS)
    )
    frequencies = counts / counts.sum(axis=1, keepdims=True)
    log_probs = np.log(
        (1 - _SMOOTHING) * frequencies + _SMOOTHING / (1 << _BUCKET_BITS)
    )
    return LanguageModel(
        bands["lang"].to_pylist()[::num_bands], np.ascontiguousarray(log_probs.T)
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, penalty: float = 12.0
) -> DataFrame:
    """Return ``doc_id``, ``lang_pred``, ``score`` and ``languages`` for each input row.

    ``lang_pred`` is the dominant language and ``score`` is its share of the words. ``languages``
    lists every selected ``lang`` with its ``share``, sorted by descending share and then by name.
    Each additional language must improve the log-likelihood by more than ``penalty`` plus half the
    logarithm of the word count.

    Null texts and texts without letters get ``und``, score 0 and no languages, as do all texts if
    the model is empty. Other columns are ignored.
    """
    broadcast_log_probs = docs.sparkSession.sparkContext.broadcast(
        model.log_probabilities
    )
    languages = model.languages

    def predict_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_model = LanguageModel(languages, broadcast_log_probs.value)
        for batch in sliced(batches, size=4 * SLICE_BYTES // max(8, len(languages))):
            has_letter = np.asarray(pc.match_substring_regex(batch["text"], r"\pL"))
            shares = np.zeros((len(batch), len(languages)))
            if languages and has_letter.any():
                words = _tokenize(batch["text"].filter(has_letter))
                likelihoods = local_model.word_likelihoods(words)
                shares[has_letter] = select_mixtures(
                    likelihoods, words.counts(), penalty
                ).T
            yield _build_prediction_batch(batch["doc_id"], shares, languages)

    mixture_type = "array<struct<lang: string, share: double>>"
    schema = f"doc_id long, lang_pred string, score double, languages {mixture_type}"
    return select_ids_and_texts(docs).mapInArrow(predict_batches, schema)


def select_mixtures(
    likelihoods: np.ndarray, word_counts: np.ndarray, penalty: float
) -> np.ndarray:
    """Greedily select each text's languages and return a (languages, texts) matrix of shares.

    ``word_counts`` gives the number of consecutive columns of ``likelihoods`` in each text.
    """
    single_scores = _sum_by_text(np.log(likelihoods), word_counts)
    selected = single_scores.argmax(axis=0)[None]
    scores = single_scores.max(axis=0)
    active = np.arange(len(word_counts))
    shares = np.zeros(single_scores.shape)
    shares[selected, active] = 1
    mixture_probs = np.take_along_axis(
        likelihoods, selected.repeat(word_counts, axis=1), axis=0
    )[0]

    while len(active) and len(selected) < len(likelihoods):
        trial_probs = (1 - _TRIAL_SHARE) * mixture_probs + _TRIAL_SHARE * likelihoods
        trial_scores = _sum_by_text(np.log(trial_probs), word_counts)
        np.put_along_axis(trial_scores, selected, -np.inf, axis=0)
        selected = np.vstack([selected, trial_scores.argmax(axis=0)])
        selected_probs = np.take_along_axis(
            likelihoods, selected.repeat(word_counts, axis=1), axis=0
        )
        new_shares, mixture_probs = _run_em(selected_probs, word_counts)
        new_scores = _sum_by_text(np.log(mixture_probs), word_counts)

        improved = new_scores - scores > penalty + np.log(word_counts) / 2
        word_mask = improved.repeat(word_counts)
        likelihoods = likelihoods.compress(word_mask, axis=1)
        mixture_probs = mixture_probs[word_mask]
        active = active[improved]
        word_counts = word_counts[improved]
        scores = new_scores[improved]
        selected = selected[:, improved]
        shares[selected, active] = new_shares[:, improved]
    return shares / shares.sum(axis=0)


def _run_em(
    likelihoods: np.ndarray, word_counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run EM and return the language shares and each word's likelihood under that mixture."""
    joint = likelihoods
    for _ in range(_EM_STEPS):
        shares = _sum_by_text(
            joint / joint.sum(axis=0), word_counts
        ) / word_counts.astype(np.float32)
        joint = likelihoods * shares.repeat(word_counts, axis=1)
    return shares, joint.sum(axis=0)


def _sum_by_text(values: np.ndarray, word_counts: np.ndarray) -> np.ndarray:
    return np.add.reduceat(values, lengths_to_offsets(word_counts)[:-1], axis=-1)


def _build_prediction_batch(
    doc_ids: pa.Array, shares: np.ndarray, languages: list[str]
) -> pa.RecordBatch:
    labels = pa.array([UNDETERMINED, *languages])
    shares = np.pad(shares, ((0, 0), (1, 0)))
    order = np.argsort(-shares, axis=1, kind="stable")
    shares = np.take_along_axis(shares, order, axis=1)
    nonzero = shares > 0
    entries = pa.StructArray.from_arrays(
        [labels.take(order[nonzero]), shares[nonzero]], ["lang", "share"]
    )
    return pa.record_batch(
        {
            "doc_id": doc_ids,
            "lang_pred": labels.take(order[:, 0]),
            "score": shares[:, 0],
            "languages": pa.ListArray.from_arrays(
                lengths_to_offsets(nonzero.sum(axis=1)), entries
            ),
        }
    )


def _tokenize(texts: pa.Array) -> Words:
    return Words.of(fold(texts), LETTERS)


def _hash_ngrams(words: Words) -> Iterator[np.ndarray]:
    """Yield, per order, the hash buckets of n-grams starting in a word or one byte before it."""
    windows = uint64_windows(words.data)[
        ranges(words.starts - 1, words.lengths + 1)
    ].astype(np.uint32)
    for order in _NGRAM_ORDERS:
        ngrams = windows & np.uint32((1 << 8 * order) - 1)
        yield ((ngrams ^ (ngrams >> 15)) * _HASH_MULTIPLIER) >> (32 - _BUCKET_BITS)


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count a partition's n-grams per language, split into bands for parallel aggregation."""
    counts = defaultdict(lambda: np.zeros(1 << _BUCKET_BITS))
    for batch in sliced(batches):
        for language in batch["lang"].unique().to_pylist():
            words = _tokenize(batch["text"].filter(pc.equal(batch["lang"], language)))
            for buckets in chain.from_iterable(
                map(_hash_ngrams, words.in_parts(_WORDS_PER_BATCH))
            ):
                counts[language] += np.bincount(buckets, minlength=1 << _BUCKET_BITS)
    for language, bucket_counts in counts.items():
        bands = list(bucket_counts.reshape(-1, _BAND_SIZE))
        columns = [[language] * len(bands), np.arange(len(bands)), bands]
        yield pa.record_batch(columns, ["lang", "band", "counts"])
