"""Dense feature extraction for the toxicity model."""

import re

import numpy as np
import pyarrow as pa

from askhouse.llm.lexicon import Lexicon, tokenize_normalized
from askhouse.llm.words import Words, padded_bytes

# Second-person words in English, German, French and Spanish.
SECOND_PERSON = (
    "you your yours yourself u ur du dich dir dein deine euch "
    "tu toi ton vous votre tú tus usted ustedes"
)

_WEIGHT_TIERS = (0.5, 0.7, 0.9)
_SECOND_PERSON_DISTANCE = 4


def extract_dense_features(
    texts: pa.Array, lexicon: Lexicon, held_out_folds: np.ndarray
) -> np.ndarray:
    """Return one feature row per text. An empty text produces all zeros."""
    words = tokenize_normalized(texts)
    weights = lexicon.weigh(words, held_out_folds)
    return np.column_stack(
        [
            *_lexicon_features(words, weights),
            *_second_person_features(words, weights),
            *_style_features(texts),
        ]
    )


def _count_per_text(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(np.searchsorted(np.flatnonzero(mask), offsets))


def _lexicon_features(words: Words, weights: np.ndarray) -> list[np.ndarray]:
    """Compute word counts and densities per weight tier, and the length-normalized total weight.

    Chance matches vary with the square root of text length, so the total is also normalized by that.
    """
    lengths = words.counts().clip(min=1)
    counts = [_count_per_text(weights >= tier, words.offsets) for tier in _WEIGHT_TIERS]
    total_weight = np.bincount(words.owners(), weights, len(lengths))
    return [
        *counts,
        total_weight / np.sqrt(lengths),
        *(value / lengths for value in (total_weight, *counts)),
    ]


def _second_person_features(words: Words, weights: np.ndarray) -> list[np.ndarray]:
    """Compute the rate of second-person words and the number of offensive words near one."""
    is_second_person = np.isin(
        words.hashes(), tokenize_normalized(pa.array([SECOND_PERSON])).hashes()
    )
    # Leave a gap between texts so the proximity window never crosses a text boundary.
    positions = np.arange(len(weights)) + words.owners() * _SECOND_PERSON_DISTANCE
    is_targeted = weights >= _WEIGHT_TIERS[0]
    pronoun_pos = positions[is_second_person]
    insult_pos = positions[is_targeted]
    num_before = np.searchsorted(pronoun_pos, insult_pos - _SECOND_PERSON_DISTANCE)
    is_targeted[is_targeted] = (
        np.searchsorted(pronoun_pos, insult_pos + _SECOND_PERSON_DISTANCE, "right")
        > num_before
    )
    rate = _count_per_text(is_second_person, words.offsets) / words.counts().clip(min=1)
    return [rate, _count_per_text(is_targeted, words.offsets)]


def _byte_class(pattern: bytes) -> np.ndarray:
    return np.array([bool(re.fullmatch(pattern, bytes([code]))) for code in range(256)])


_CAPITAL, _LETTER, _PUNCTUATION, _EMPHASIS, _DISGUISE = map(
    _byte_class,
    (rb"[A-Z]", rb"[A-Za-z\x80-\xff]", rb"[!-/:-@\[-`{-~]", rb"[!?]", rb"[0-9@$*#!_]"),
)


def _style_features(texts: pa.Array) -> list[np.ndarray]:
    """Compute rates of capitals, punctuation, emphasis, and obfuscated (``f*ol``) or repeated letters."""
    data, offsets = padded_bytes(texts)
    codes = data.astype(np.intp)
    is_letter = _LETTER[codes]
    is_obfuscated = _DISGUISE[codes] & np.roll(is_letter, 1) & np.roll(is_letter, -1)
    is_repeated = is_letter & (data == np.roll(data, 1)) & (data == np.roll(data, -1))
    masks = (
        _CAPITAL[codes],
        _PUNCTUATION[codes],
        _EMPHASIS[codes],
        is_obfuscated,
        is_repeated,
    )
    return [_count_per_text(mask, offsets) / np.diff(offsets) for mask in masks]
