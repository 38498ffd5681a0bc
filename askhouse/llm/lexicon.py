"""A weighted lexicon of offensive words and word stems, learned from labelled documents.

In addition to the full lexicon, one is learned per fold with that fold held out. The classifier is
trained on these out-of-fold lexicons, so a document's label cannot leak into its own features.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from askhouse.llm.arrays import (
    HashIndex,
    uint64_windows,
    mask_low_bytes,
    mix64,
    run_heads,
)
from askhouse.llm.batches import sliced
from askhouse.llm.words import LETTERS, SPACE, Words, fold, padded_bytes

NUM_FOLDS = 5

_STEM_BYTES = (4, 5, 6)
# Maps leetspeak characters to the letters they replace.
_LEETSPEAK_TABLE = np.frombuffer(bytes.maketrans(b"013457@$", b"oieastas"), np.uint8)
# Cap on a term's frequency within one document.
_MAX_USES = 4
# A toxic label is weak evidence for any one word of a long text, so term frequencies in longer
# toxic texts are normalized to this many words.
_LABELLED_WORDS = 500
# Clean occurrences weigh more because a clean label, unlike a toxic one, applies to every word.
_CLEAN_USE_WEIGHT = 2
# Pseudocount of clean occurrences, so that a few toxic ones cannot give a term a high weight.
_PRIOR_USES = 3
_MIN_TOXIC_DOCS = 2
_MIN_WEIGHT = 0.3
# Term hashes leave this many bits free to hold the batch row index during counting.
_ROW_BITS = 14


class Lexicon(NamedTuple):
    terms: HashIndex
    # Row f has the weights with fold f held out. The last row uses all folds.
    weights: np.ndarray

    def weigh(self, words: Words, held_out_folds: np.ndarray) -> np.ndarray:
        """Return each word's maximum term weight, excluding the fold held out for its text."""
        weights = np.zeros(len(words.starts))
        word_folds = held_out_folds[words.owners()]
        for positions, terms in _extract_terms(words):
            hits, term_indices = self.terms.find(terms)
            matched = positions[hits]
            weights[matched] = np.maximum(
                weights[matched], self.weights[word_folds[matched], term_indices]
            )
        return weights


def tokenize_normalized(texts: pa.Array) -> Words:
    """Split texts into lowercase words, decoding leetspeak before a letter, as in ``1d10t``."""
    data, offsets = padded_bytes(fold(texts))
    letters = LETTERS.take(data)
    decoded = LETTERS.take(_LEETSPEAK_TABLE).take(data)
    candidates = np.flatnonzero(letters != decoded)
    for _ in range(2):
        before_letter = candidates[letters[candidates + 1] != SPACE]
        letters[before_letter] = decoded[before_letter]
    return Words.between_spaces(letters, offsets)


def learn_lexicon(labelled: DataFrame, max_terms: int) -> Lexicon:
    """Learn the highest-weighted terms from rows with ``text``, ``label`` (0 or 1) and ``fold``.

    A term's weight is the smoothed fraction of its occurrences that are in toxic documents.
    """

    def compute_weight(held_out_fold: int) -> Column:
        def sum_out_of_fold(expr: str) -> Column:
            return F.sum(
                F.when(F.col("fold") != held_out_fold, F.expr(expr)).otherwise(0)
            )

        toxic = sum_out_of_fold("uses * label")
        clean = sum_out_of_fold("uses * (1 - label)") + _PRIOR_USES
        # Round away floating-point differences caused by summation order.
        toxic_ratio = F.round(toxic / (toxic + _CLEAN_USE_WEIGHT * clean), 6)
        return F.when(
            sum_out_of_fold("docs * label") >= _MIN_TOXIC_DOCS, toxic_ratio
        ).otherwise(0.0)

    counts = labelled.mapInArrow(
        _count, "term long, fold long, label long, uses double, docs long"
    )
    top_terms = (
        counts.groupBy("term")
        .agg(F.array(*map(compute_weight, range(NUM_FOLDS + 1))).alias("weights"))
        .filter(F.array_max("weights") >= _MIN_WEIGHT)
        .orderBy(F.array_max("weights").desc(), "term")
        .limit(max_terms)
        .toArrow()
        .sort_by("term")
    )
    weights = (
        top_terms["weights"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, NUM_FOLDS + 1)
    )
    terms = HashIndex(top_terms["term"].to_numpy().astype(np.uint64))
    return Lexicon(terms, np.where(weights >= _MIN_WEIGHT, weights, 0).T)


def _extract_terms(words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield word positions and term hashes, first for whole words and then for each stem length."""
    yield np.arange(len(words.starts)), words.hashes() >> _ROW_BITS
    prefixes = uint64_windows(words.data)[words.starts]
    for length in _STEM_BYTES:
        positions = np.flatnonzero(words.lengths >= length)
        yield positions, mix64(mask_low_bytes(prefixes[positions], length)) >> _ROW_BITS


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        folds = batch["fold"].to_numpy()
        labels = batch["label"].to_numpy()
        for fold_id, label in set(zip(folds.tolist(), labels.tolist())):
            group = pa.table(batch.filter((folds == fold_id) & (labels == label)))
            for chunk in sliced(group.to_batches(1 << _ROW_BITS), size=2 << 20):
                terms, term_freqs, doc_freqs = _count_terms(
                    tokenize_normalized(chunk["text"]), label == 1
                )
                keys = {
                    "fold": np.full_like(terms, fold_id),
                    "label": np.full_like(terms, label),
                }
                yield pa.record_batch(
                    {"term": terms, **keys, "uses": term_freqs, "docs": doc_freqs}
                )


def _count_terms(
    words: Words, is_toxic: bool
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct terms with their adjusted term frequencies and document frequencies."""
    rows = words.owners().astype(np.uint64)
    keys = np.concatenate(
        [terms << _ROW_BITS | rows[pos] for pos, terms in _extract_terms(words)]
    )
    keys.sort()
    starts = np.flatnonzero(run_heads(keys))
    terms = keys[starts] >> _ROW_BITS
    term_freqs = np.diff(starts, append=len(keys)).astype(float)
    if is_toxic:
        term_freqs /= np.maximum(1, words.counts() / _LABELLED_WORDS)[
            keys[starts] % (1 << _ROW_BITS)
        ]
    starts = np.flatnonzero(run_heads(terms))
    doc_freqs = np.diff(starts, append=len(terms))
    return (
        terms[starts].astype(np.int64),
        np.add.reduceat(term_freqs.clip(max=_MAX_USES), starts),
        doc_freqs,
    )
