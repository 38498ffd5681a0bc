"""Detect benchmark contamination in a corpus, including items with reordered or edited sentences.

Documents and items are joined on seeds (word n-grams). Pairs whose shared seeds could meet the
coverage threshold are verified with greedy string tiling, where coverage is the fraction of the
item's words within tiles. A small benchmark is sent to every task as an index, so the corpus is
scanned once without a shuffle. A larger one stays distributed, and Spark joins on the seeds. Both
strategies return the same rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from askhouse.functions.names import as_column
from askhouse.llm.arrays import (
    HashIndex,
    RollingHash,
    mix64,
    ranges,
    run_heads,
    sorted_distinct,
)
from askhouse.llm.batches import select_ids_and_texts, sliced, text_or_empty
from askhouse.llm.tiling import Tile, find_greedy_tiles
from askhouse.llm.words import LETTERS_AND_DIGITS, Words, fold
from askhouse.operators.aggregates import count_by
from askhouse.operators.joins import salted_join
from askhouse.storage.scratch import materialize, materialize_and_measure, release

# Seeds that exceed this count in the benchmark are boilerplate, such as a question template.
_COMMON_SEED_THRESHOLD = 16

_LEAKS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text_hash": pa.int64(),
        "item_id": pa.int64(),
        "coverage": pa.float64(),
        "tiles": pa.list_(pa.struct(dict.fromkeys(Tile._fields, pa.int64()))),
    }
)


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    min_coverage: float = 0.5,
    min_match: int = 4,
    block_bytes: int = 8 << 20,
) -> DataFrame:
    """Return the (document, benchmark item) pairs with item coverage of at least ``min_coverage``.

    Output columns are ``doc_id``, ``text_hash``, ``item_id``, ``coverage`` and ``tiles``, measured
    in words. Words are case-insensitive alphanumeric runs. A tile spans at least ``min_match``
    words, so null or shorter texts on either side never match. Items are deduplicated, while
    duplicate documents are each reported. Null ids are preserved and other columns are ignored.
    Benchmarks larger than ``block_bytes`` use a distributed join instead of an in-memory index.
    """
    if not 0 < min_coverage <= 1:
        raise ValueError("The coverage must be above 0 and at most 1")
    items, benchmark_bytes = materialize_and_measure(
        benchmark.select(F.col("item_id").cast("long"), text_or_empty()).distinct(),
        F.sum(F.octet_length("text") + 8),
    )
    docs = select_ids_and_texts(docs).withColumn("text_hash", F.xxhash64("text"))
    schema = from_arrow_schema(_LEAKS_SCHEMA)
    if (benchmark_bytes or 0) <= block_bytes:
        index = _ItemIndex.build(items.toArrow(), min_coverage, min_match)
        return docs.mapInArrow(
            lambda batches: map(index.leaks, sliced(batches)), schema
        )

    tile_batch = partial(_tile_pairs, min_coverage=min_coverage, min_match=min_match)
    pairs = _join_candidate_pairs(docs, items, min_coverage, min_match)
    return pairs.mapInArrow(
        lambda batches: map(tile_batch, sliced(sliced(batches), "item_text")), schema
    )


def summarize_leaks(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``contaminated`` and the best match's ``item_id`` and ``coverage`` per row.

    Ties in coverage go to the lowest item id. Clean documents have a null item id and 0 coverage.
    """
    best_match = F.min(
        F.struct((-F.col("coverage")).alias("rank"), "item_id", "coverage")
    )
    return _with_leaks(
        docs, leaks.groupBy(_key("text_hash")).agg(best_match.alias("best"))
    ).select(
        "key.doc_id",
        F.isnotnull("best").alias("contaminated"),
        "best.item_id",
        F.coalesce("best.coverage", F.lit(0.0)).alias("coverage"),
    )


def remove_contaminated(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """Drop the documents flagged by :func:`find_leaks`, leaving other rows unchanged."""
    joined = _with_leaks(docs, leaks.groupBy(_key("text_hash")).count())
    return joined.where(F.isnull("count")).select("row.*")


def _key(text_hash: Column | str) -> Column:
    """Build a composite join key that distinguishes documents even when their ids are null."""
    fields = F.col("doc_id").cast("long").alias("doc_id"), as_column(text_hash).alias(
        "text_hash"
    )
    return F.struct(*fields).alias("key")


def _with_leaks(docs: DataFrame, leaks_by_key: DataFrame) -> DataFrame:
    keyed_docs = docs.select(
        _key(F.xxhash64(text_or_empty())), F.struct("*").alias("row")
    )
    return keyed_docs.join(materialize(leaks_by_key), "key", "left")


def _hash_seeds(
    words: Words, tokens: np.ndarray, ngram_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offsets and hashes of word n-grams that do not cross text boundaries."""
    starts = ranges(words.offsets[:-1], (words.counts() - ngram_size + 1).clip(min=0))
    return starts, mix64(RollingHash(tokens).windows(ngram_size)[starts])


def _explode_seeds(texts: DataFrame, key_col: str, ngram_size: int) -> DataFrame:
    """Return one row per seed: the text's key and ``size``, the ``seed`` hash and its ``start``."""

    def extract_seeds(batch: pa.RecordBatch) -> pa.RecordBatch:
        words = Words.of(fold(batch["text"]), LETTERS_AND_DIGITS)
        starts, seeds = _hash_seeds(words, words.hashes(), ngram_size)
        row_indices = words.owners()[starts]
        return pa.record_batch(
            {
                key_col: batch[key_col].take(row_indices),
                "size": words.counts()[row_indices],
                "seed": seeds.view(np.int64),
                "start": starts - words.offsets[row_indices],
            }
        )

    schema = f"{key_col} long, size long, seed long, start long"
    return texts.select(key_col, "text").mapInArrow(
        lambda batches: map(extract_seeds, sliced(batches)), schema
    )


def _select_item_seeds(
    items: DataFrame, min_coverage: float, min_match: int
) -> DataFrame:
    """Return the seeds that :meth:`_ItemIndex.build` would index, with their ``count`` per item."""
    seeds = materialize(_explode_seeds(items, "item", min_match))
    common_seeds = count_by(
        seeds, ["seed"], "stock_uses", min_count=_COMMON_SEED_THRESHOLD + 1
    )
    seeds = salted_join(seeds, materialize(common_seeds), "seed", "item", "left")

    is_common = F.isnotnull("stock_uses")
    item_window = Window.partitionBy("item")
    preceding_window = item_window.orderBy("start").rowsBetween(
        Window.unboundedPreceding, -1
    )
    gap = F.col("start") - F.max(F.when(is_common, F.col("start"))).over(
        preceding_window
    )
    seeds = seeds.withColumn("added", F.when(is_common, F.least(gap, F.lit(min_match))))
    num_covered = F.sum("added").over(item_window)
    common_word_count = F.when(
        num_covered / F.col("size") < min_coverage, num_covered
    ).otherwise(0)
    seeds = seeds.withColumn("stock_words", common_word_count)
    indexed = seeds.where(~is_common | (F.col("stock_words") == 0))
    return materialize(indexed.groupBy("item", "size", "stock_words", "seed").count())


def _join_candidate_pairs(
    docs: DataFrame, items: DataFrame, min_coverage: float, min_match: int
) -> DataFrame:
    """Join each document to the ``item_id`` and ``item_text`` of its candidate items."""
    # Item ids may be null or duplicated. Materialize a surrogate key so it is stable across reads.
    items = materialize(items.withColumn("item", F.monotonically_increasing_id()))
    texts = docs.select("text_hash", "text").distinct()
    doc_seeds = (
        _explode_seeds(texts, "text_hash", min_match)
        .select("text_hash", "seed")
        .distinct()
    )
    doc_seeds = materialize(doc_seeds)
    item_seeds = _select_item_seeds(items, min_coverage, min_match)
    max_covered = F.sum("count") * min_match + F.col("stock_words")
    pairs = materialize(
        salted_join(doc_seeds, item_seeds, "seed", "text_hash")
        .groupBy("text_hash", "item", "size", "stock_words")
        .agg(max_covered.alias("reach"))
        .where(F.col("reach") / F.col("size") >= min_coverage)
        .select("text_hash", "item")
    )
    release(doc_seeds, item_seeds)
    pairs = salted_join(
        pairs, items.withColumnRenamed("text", "item_text"), "item", "text_hash"
    )
    return salted_join(docs, pairs, "text_hash", "doc_id")


def _tile_pairs(
    pairs: pa.RecordBatch, min_coverage: float, min_match: int
) -> pa.RecordBatch:
    def tokenize(col_name: str) -> list[np.ndarray]:
        words = Words.of(fold(pairs[col_name]), LETTERS_AND_DIGITS)
        return np.split(words.hashes(), words.offsets[1:-1])

    ids = (
        pairs[col_name].to_pylist() for col_name in ("doc_id", "text_hash", "item_id")
    )
    return _find_leaks_in_pairs(
        zip(*ids, tokenize("item_text"), tokenize("text")), min_coverage, min_match
    )


def _find_leaks_in_pairs(
    pairs: Iterable[tuple], min_coverage: float, min_match: int
) -> pa.RecordBatch:
    """Run greedy string tiling on candidate pairs and return those that meet ``min_coverage``.

    Each pair is a tuple of ``(doc_id, text_hash, item_id, item_tokens, doc_tokens)``.
    """
    leaks = []
    for *ids, item_tokens, doc_tokens in pairs:
        tiles = find_greedy_tiles(item_tokens, doc_tokens, min_match)
        coverage = sum(tile.length for tile in tiles) / len(item_tokens)
        if coverage >= min_coverage:
            leaks.append((*ids, coverage, sorted(tiles)))
    return pa.RecordBatch.from_struct_array(pa.array(leaks, pa.struct(_LEAKS_SCHEMA)))


class _ItemIndex(NamedTuple):
    """The tokens of a small benchmark, with an inverted index from seeds to items."""

    ids: list[int | None]
    tokens: np.ndarray
    offsets: np.ndarray
    seeds: HashIndex
    # Seed s occurs in the items postings[posting_offsets[s] : posting_offsets[s + 1]].
    postings: np.ndarray
    posting_offsets: np.ndarray
    # Number of words in each item covered by its unindexed seeds.
    stock_words: np.ndarray
    min_coverage: float
    min_match: int

    @staticmethod
    def build(items: pa.Table, min_coverage: float, min_match: int) -> _ItemIndex:
        """Build the index, omitting an item's common seeds if they alone cannot meet ``min_coverage``.

        Any leak must then also match an indexed seed, and common phrases do not fan out to
        thousands of items.
        """
        words = Words.of(fold(items["text"].combine_chunks()), LETTERS_AND_DIGITS)
        tokens = words.hashes()
        item_indices = words.owners()
        starts, seeds = _hash_seeds(words, tokens, min_match)
        _, seed_ids, seed_counts = np.unique(
            seeds, return_inverse=True, return_counts=True
        )
        is_common = seed_counts[seed_ids] > _COMMON_SEED_THRESHOLD
        covered_positions = sorted_distinct(
            (starts[is_common, None] + np.arange(min_match)).ravel()
        )
        common_word_counts = np.bincount(
            item_indices[covered_positions], minlength=len(items)
        )
        common_word_counts[
            common_word_counts / words.counts().clip(min=1) >= min_coverage
        ] = 0

        indexed = np.flatnonzero(
            ~is_common | (common_word_counts[item_indices[starts]] == 0)
        )
        indexed = indexed[np.argsort(seeds[indexed])]
        posting_starts = np.flatnonzero(run_heads(seeds[indexed]))
        return _ItemIndex(
            items["item_id"].to_pylist(),
            tokens,
            words.offsets,
            HashIndex(seeds[indexed[posting_starts]]),
            item_indices[starts[indexed]],
            np.append(posting_starts, len(indexed)),
            common_word_counts,
            min_coverage,
            min_match,
        )

    def leaks(self, docs: pa.RecordBatch) -> pa.RecordBatch:
        words = Words.of(fold(docs["text"]), LETTERS_AND_DIGITS)
        tokens = words.hashes()
        pairs = []
        for row, item in self._candidates(words, tokens):
            item_tokens = self.tokens[self.offsets[item] : self.offsets[item + 1]]
            doc_tokens = tokens[words.offsets[row] : words.offsets[row + 1]]
            doc_key = docs["doc_id"][row].as_py(), docs["text_hash"][row].as_py()
            pairs.append((*doc_key, self.ids[item], item_tokens, doc_tokens))
        return _find_leaks_in_pairs(pairs, self.min_coverage, self.min_match)

    def _candidates(
        self, words: Words, tokens: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Yield the (row, item) index pairs whose shared seeds could meet ``min_coverage``."""
        starts, seeds = _hash_seeds(words, tokens, self.min_match)
        hits, seed_ids = self.seeds.find(seeds)
        for row, (lo, hi) in enumerate(
            pairwise(np.searchsorted(starts[hits], words.offsets))
        ):
            if lo == hi:
                continue
            shared_seeds = sorted_distinct(seed_ids[lo:hi])
            begin = self.posting_offsets[shared_seeds]
            end = self.posting_offsets[shared_seeds + 1]
            items, counts = np.unique(
                self.postings[ranges(begin, end - begin)], return_counts=True
            )
            max_covered = counts * self.min_match + self.stock_words[items]
            sizes = self.offsets[items + 1] - self.offsets[items]
            yield from (
                (row, item) for item in items[max_covered / sizes >= self.min_coverage]
            )
