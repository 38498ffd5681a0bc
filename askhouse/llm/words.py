"""Vectorized word splitting, with words stored as positions in a shared byte buffer."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from askhouse.llm.arrays import (
    uint64_windows,
    mask_low_bytes,
    mix64,
    lengths_to_offsets,
    ranges,
    find_true_runs,
)
from askhouse.llm.batches import raw_bytes

SPACE = ord(" ")

# Padding prevents words, and n-grams of up to four bytes, from crossing text boundaries.
_BEFORE, _AFTER = " ", "   "


def _build_translation_table(is_word_char: Callable[[bytes], bool]) -> np.ndarray:
    """Build a lookup table that lowercases A-Z and maps ASCII non-word characters to spaces."""
    characters = (bytes([code]) for code in range(256))
    mapped = (
        char.lower() if is_word_char(char) or not char.isascii() else b" "
        for char in characters
    )
    return np.frombuffer(b"".join(mapped), np.uint8)


NON_BLANKS = _build_translation_table(lambda char: not char.isspace())
LETTERS = _build_translation_table(bytes.isalpha)
LETTERS_AND_DIGITS = _build_translation_table(bytes.isalnum)


def fold(texts: pa.Array) -> pa.Array:
    """Lowercase Unicode text and replace non-ASCII whitespace, punctuation and symbols with spaces."""
    return pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\x00-\x7f\pL\pM\pN]", " "
    )


def padded_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Pad each text with spaces and return the byte buffer and text offsets."""
    prefix, suffix, separator = (
        pa.scalar(part, texts.type) for part in (_BEFORE, _AFTER, "")
    )
    return raw_bytes(pc.binary_join_element_wise(prefix, texts, suffix, separator))


class Words(NamedTuple):
    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    # The words of text i have indices offsets[i] to offsets[i + 1], end exclusive.
    offsets: np.ndarray

    @staticmethod
    def of(texts: pa.Array, alphabet: np.ndarray) -> Words:
        """Split texts into maximal runs of ``alphabet`` characters, including all non-ASCII ones."""
        data, text_offsets = padded_bytes(texts)
        return Words.between_spaces(alphabet.take(data), text_offsets)

    @staticmethod
    def between_spaces(data: np.ndarray, text_offsets: np.ndarray) -> Words:
        starts, ends = find_true_runs(data != SPACE)
        return Words(data, starts, ends - starts, np.searchsorted(starts, text_offsets))

    def counts(self) -> np.ndarray:
        """Return the word count of each text."""
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.counts())

    def in_parts(self, size: int) -> Iterator[Words]:
        """Yield chunks of at most ``size`` words, each treated as a single text."""
        for first in range(0, len(self.starts), size):
            starts = self.starts[first : first + size]
            lengths = self.lengths[first : first + size]
            begin = starts[0] - len(_BEFORE)
            end = starts[-1] + lengths[-1] + len(_AFTER)
            yield Words(
                self.data[begin:end],
                starts - begin,
                lengths,
                np.array([0, len(starts)]),
            )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all of its bytes."""
        chunk_counts = (self.lengths + 7) // 8
        byte_offsets = 8 * ranges(0, chunk_counts)
        remaining = np.repeat(self.lengths, chunk_counts) - byte_offsets
        values = mask_low_bytes(
            uint64_windows(self.data)[
                np.repeat(self.starts, chunk_counts) + byte_offsets
            ],
            remaining,
        )
        return np.add.reduceat(
            mix64(values, remaining), lengths_to_offsets(chunk_counts)[:-1]
        )
