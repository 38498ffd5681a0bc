"""Encode texts as token ids using a vocabulary file from the ``tokenizers`` library."""

import re
import struct
from itertools import batched, chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from askhouse.llm.arrays import lengths_to_offsets
from askhouse.llm.batches import binary_array, raw_bytes

_ID_TYPE = np.dtype("<u4")
_MAX_CACHED_WORDS = 600_000
_MAX_CACHED_WORD_LENGTH = 40
_WORDS_PER_CALL = 256
# A plain word consists of Latin, Greek or Cyrillic letters with optional trailing punctuation.
_LETTERS = "".join(filter(str.isalpha, map(chr, [*range(0x250), *range(0x386, 0x460)])))
_PUNCTUATION = ".,;:!?"
_PROBE_TEXT = " It's 42  Small\twords,\r\n\vcafé.\f- OK?! camelCased; ... "


class Encoder:
    """Encodes texts exactly as the tokenizer does, without adding special tokens.

    A tokenizer that splits on whitespace and punctuation gives a word the same ids regardless of
    context. If a probe text confirms this, each distinct word is encoded once, and plain words are
    passed directly to the tokenizer's model, which is several times faster. Encoders with the same
    tokenizer definition may share a ``word_cache``.
    """

    def __init__(self, tokenizer_json: str, word_cache: dict[str, bytes] | None = None):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model = self._tokenizer.model
        self._known = {} if word_cache is None else word_cache
        self._spellings = _spellings(self._tokenizer)
        letters = "".join(
            letter for letter in _LETTERS if ord(letter) in self._spellings
        )
        self._plain_word = re.compile(f"([{letters}]*)([{_PUNCTUATION}]*)")
        probe_results = self._encode_by_word(
            pa.array([_PROBE_TEXT])
        ), self._encode_whole(pa.array([_PROBE_TEXT]))
        self.goes_by_word = np.array_equal(*(ids for ids, _ in probe_results))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's offset into them."""
        return (
            self._encode_by_word(texts)
            if self.goes_by_word
            else self._encode_whole(texts)
        )

    def _encode_whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids = [
            self._tokenizer.encode(text.as_py(), add_special_tokens=False).ids
            for text in texts
        ]
        return np.fromiter(chain.from_iterable(ids), _ID_TYPE), lengths_to_offsets(
            list(map(len, ids))
        )

    def _encode_by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = pc.ascii_split_whitespace(texts)
        dictionary_array = words.flatten().dictionary_encode()
        vocabulary = dictionary_array.dictionary.to_numpy(zero_copy_only=False).tolist()
        encoded = pa.array(self._look_up(vocabulary), pa.large_binary())
        data, word_offsets = raw_bytes(encoded.take(dictionary_array.indices))
        return (
            data.view(_ID_TYPE),
            word_offsets[words.offsets.to_numpy()] // _ID_TYPE.itemsize,
        )

    def _look_up(self, words: list[str]) -> list[bytes]:
        encoded = list(map(self._known.get, words))
        fallback_indices = []
        for index in [index for index, ids in enumerate(encoded) if ids is None]:
            if plain_match := self._plain_word.fullmatch(words[index]):
                ids = self._ask_model(plain_match[1]) + self._ask_model(plain_match[2])
                encoded[index] = self._remember(words[index], ids)
            else:
                fallback_indices.append(index)
        for batch in batched(fallback_indices, _WORDS_PER_CALL):
            for index, ids in zip(
                batch, self._ask_tokenizer([words[index] for index in batch])
            ):
                encoded[index] = self._remember(words[index], ids)
        return encoded

    def _ask_model(self, piece: str) -> bytes:
        if (cached := self._known.get(piece)) is not None:
            return cached
        ids = [
            token.id for token in self._model.tokenize(piece.translate(self._spellings))
        ]
        return self._remember(piece, struct.pack(f"<{len(ids)}I", *ids))

    def _ask_tokenizer(self, words: list[str]) -> list[bytes]:
        encoding = self._tokenizer.encode(" ".join(words), add_special_tokens=False)
        word_starts = lengths_to_offsets([len(word) + 1 for word in words])
        offsets = np.searchsorted([start for start, _ in encoding.offsets], word_starts)
        return binary_array(np.array(encoding.ids, _ID_TYPE), offsets).to_pylist()

    def _remember(self, word: str, ids: bytes) -> bytes:
        if (
            len(self._known) < _MAX_CACHED_WORDS
            and len(word) <= _MAX_CACHED_WORD_LENGTH
        ):
            self._known[word] = ids
        return ids


def _spellings(tokenizer: Tokenizer) -> dict[int, str]:
    """Map plain characters to their normalized, pre-tokenized form, where that is a single piece."""
    normalizer = tokenizer.normalizer
    pre_tokenizer = tokenizer.pre_tokenizer
    translation_table = {}
    for character in _LETTERS + _PUNCTUATION:
        normalized = (
            normalizer.normalize_str(character) if normalizer is not None else character
        )
        pieces = (
            pre_tokenizer.pre_tokenize_str(normalized)
            if pre_tokenizer is not None
            else [(normalized, None)]
        )
        if len(pieces) == 1:
            translation_table[ord(character)] = pieces[0][0]
    return translation_table
