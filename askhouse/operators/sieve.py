"""Bloom filters that avoid shuffling wide rows when only a few of them need it.

The relevant keys are hashed into a bit array of bounded size, which is broadcast to every task.
If any of a row's bits is unset, its key is definitely absent. The remaining rows go through an
exact join or window, so the filter affects only how rows are routed, never the result.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DatetimeType,
    DecimalType,
    IntegralType,
    StringType,
)

from askhouse.functions.names import column
from askhouse.settings import ROWS_PER_SHARD
from askhouse.storage.scratch import materialize_and_measure

# Caps the broadcast size. Beyond this cap, more keys raise the false positive rate.
_MAX_WORDS = 1 << 19
_KEYS_PER_WORD = 4
_BITS_PER_KEY = 3
# Up to this many shards of rows, a full shuffle is faster than the extra Bloom filter jobs.
_MIN_SHARDS = 5


def is_plain(kind: DataType) -> bool:
    """Return whether values of this type are equal exactly when the bytes Spark hashes are."""
    byte_comparable_types = (
        IntegralType | DecimalType | BooleanType | DatetimeType | BinaryType
    )
    return isinstance(kind, byte_comparable_types) or kind == StringType()


def has_text_columns(df: DataFrame, besides: Sequence[str | None]) -> bool:
    """Whether other columns hold text. Numbers alone cost little more to shuffle than keys do."""
    return any(
        dtype in ("string", "binary")
        for name, dtype in df.dtypes
        if name not in besides
    )


def should_use_bloom_filter(df: DataFrame, keys: Sequence[str], num_rows: int) -> bool:
    """Return whether the row count justifies a Bloom filter and the key types support one."""
    is_large = num_rows > _MIN_SHARDS * ROWS_PER_SHARD.get(df.sparkSession)
    return is_large and all(map(is_plain, _key_types(df, keys)))


@dataclass(frozen=True)
class KeyBloomFilter:
    """Bloom filter over named key sets. False positives are possible; false negatives are not."""

    words: DataFrame
    num_words: int
    types: Sequence[DataType]
    sets: Sequence[str]

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        expected_num_keys: int,
        **conditions: Column,
    ) -> KeyBloomFilter:
        """Build one key set per condition from the matching rows; by default, one set of all keys.

        ``expected_num_keys`` is an approximate upper bound on the number of keys per set.
        """
        conditions, key_types = conditions or {"_held": F.lit(True)}, _key_types(
            df, keys
        )
        num_words = min(1 + expected_num_keys // _KEYS_PER_WORD, _MAX_WORDS)
        word_index, mask = _word_index_and_mask(keys, key_types, num_words)
        set_masks = (
            F.bit_or(F.when(condition, mask)).alias(name)
            for name, condition in conditions.items()
        )
        words = df.groupBy(word_index.alias("_word")).agg(
            *set_masks, F.count("*").alias("_rows")
        )
        return cls(words, num_words, key_types, list(conditions))

    def written(self) -> tuple[KeyBloomFilter, int]:
        """Materialize the filter for reuse and return it with its input row count."""
        words, num_rows = materialize_and_measure(self.words, F.sum("_rows"))
        return replace(self, words=words), num_rows or 0

    def mark(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Add a boolean column per set indicating whether the set might contain the row's key."""
        word_index, mask = _word_index_and_mask(keys, self.types, self.num_words)
        df = df.join(
            F.broadcast(self.words.drop("_rows")), word_index == F.col("_word"), "left"
        )
        membership_flags = {
            name: F.col(name).bitwiseAND(mask).eqNullSafe(mask) for name in self.sets
        }
        return df.withColumns(membership_flags).drop("_word")

    def split(self, df: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, DataFrame]:
        """Split rows into possible matches and definite non-matches. Requires exactly one set."""
        (set_name,), flagged_df = self.sets, self.mark(df, keys)
        return flagged_df.filter(F.col(set_name)).drop(set_name), flagged_df.filter(
            ~F.col(set_name)
        ).drop(set_name)


def split_duplicate_candidates(
    df: DataFrame, keys: Sequence[str], num_rows: int
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those with possibly duplicate keys and those with definitely unique keys."""
    key_counts = df.groupBy(*map(column, keys)).agg(F.count("*").alias("_count"))
    bloom_filter, _ = KeyBloomFilter.of(
        key_counts.filter("_count > 1"), keys, num_rows // 2
    ).written()
    return bloom_filter.split(df, keys)


def _key_types(df: DataFrame, keys: Sequence[str]) -> list[DataType]:
    return [field.dataType for field in df.select(*map(column, keys)).schema]


def _word_index_and_mask(
    keys: Sequence[str], key_types: Sequence[DataType], num_words: int
) -> tuple[Column, Column]:
    """Return a key's word index (from the high hash bits) and bit mask (from the low bits)."""
    key_hash = F.xxhash64(
        *(column(key).try_cast(dtype) for key, dtype in zip(keys, key_types))
    )
    bit_positions = (
        F.shiftright(key_hash, 6 * n).bitwiseAND(63).cast("int")
        for n in range(_BITS_PER_KEY)
    )
    bits = (
        F.call_function("shiftleft", F.lit(1).cast("long"), position)
        for position in bit_positions
    )
    word_index = F.shiftrightunsigned(key_hash, 6 * _BITS_PER_KEY) % num_words
    return word_index, reduce(lambda mask, bit: mask.bitwiseOR(bit), bits)
