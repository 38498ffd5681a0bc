"""Pack tokenized documents into training sequences with balanced compute cost.

With per-document attention masking, a chunk of n tokens costs about n + q * n**2. Sequences of
equal length can therefore differ widely in cost, and a training step waits for the slowest one.
"""

import heapq
import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from askhouse.llm.arrays import lengths_to_offsets, ranges
from askhouse.llm.batches import binary_array, select_ids_and_texts, num_parts, sliced
from askhouse.llm.tokenization import Encoder
from askhouse.operators.skew import SHARD, HotKeys
from askhouse.storage.scratch import materialize_and_count

# Per layer of width d, a token costs 24 * d**2 in matmuls and 2 * d * n in causal attention.
DEFAULT_QUADRATIC_COST = 1 / (12 * 1024)


def vocabulary_path(name: str, directory: str | None = None) -> Path:
    """Return the path of a vocabulary file in ``directory`` (default: ``$TOKENIZER_DIR``)."""
    return Path(directory or os.environ["TOKENIZER_DIR"], name)


def tokenize_and_chunk(
    docs: DataFrame, vocab_path: Path, eos_id: int, capacity: int
) -> DataFrame:
    """Tokenize each ``text``, append ``eos_id`` and split into chunks of up to ``capacity`` tokens.

    Returns one row per chunk with ``doc_id``, ``start`` (token offset in the document), ``length``,
    ``doc_tokens`` and ``ids`` (little-endian uint32). A null or empty text yields only the EOS
    token. Every row counts as a document, including duplicates and rows with a null id. Other
    columns are ignored.
    """
    vocab_text = Path(vocab_path).read_text(encoding="utf-8")
    # Each Python worker keeps its own copy of a broadcast value, so this cache lasts across tasks.
    word_cache = docs.sparkSession.sparkContext.broadcast({})

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in sliced(batches, size=4 << 20):
            encoder = encoder or Encoder(vocab_text, word_cache.value)
            token_ids, offsets = encoder.encode(batch["text"])
            doc_lengths = np.diff(offsets) + 1
            chunk_counts = -(-doc_lengths // capacity)
            rows = np.repeat(np.arange(len(batch)), chunk_counts)
            starts = capacity * ranges(0, chunk_counts)
            lengths = np.minimum(doc_lengths[rows] - starts, capacity)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(rows),
                    "start": starts,
                    "length": lengths,
                    "doc_tokens": doc_lengths[rows],
                    "ids": binary_array(
                        np.insert(token_ids, offsets[1:], eos_id),
                        lengths_to_offsets(lengths),
                    ),
                }
            )

    schema = "doc_id long, start long, length long, doc_tokens long, ids binary"
    return select_ids_and_texts(docs).mapInArrow(chunk_batches, schema)


def pack_chunks(
    chunks: DataFrame,
    capacity: int,
    quadratic_cost: float = DEFAULT_QUADRATIC_COST,
    pool_size: int = 4096,
) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and an ``offset``, filling sequences from 0 without gaps.

    Chunks are hash-partitioned into pools of about ``pool_size``, each a representative sample of
    chunk lengths. Pools are packed independently by :func:`balance_sequences`, with length ties
    broken by ``doc_id`` and ``start``. Sequence ids are unique but not consecutive. Existing
    ``sequence_id`` and ``offset`` columns are replaced, and all other columns pass through.
    """
    chunks, num_chunks = materialize_and_count(chunks.drop("sequence_id", "offset"))
    num_pools = num_parts(num_chunks, pool_size)

    def pack_pool(key: tuple[pa.Scalar, ...], pool: pa.Table) -> pa.Table:
        rows = pa.Table.from_struct_array(pool["piece"]).sort_by(
            [("length", "descending"), ("doc_id", "ascending"), ("start", "ascending")]
        )
        sequence_ids, offsets = balance_sequences(
            rows["length"].to_pylist(), capacity, quadratic_cost
        )
        rows = rows.append_column(
            "sequence_id", [sequence_ids * num_pools + key[0].as_py()]
        )
        return rows.append_column("offset", [offsets])

    output_template = chunks.withColumns(
        dict.fromkeys(("sequence_id", "offset"), F.lit(None).cast("long"))
    )
    return (
        _assign_pools(chunks, num_chunks, num_pools)
        .groupBy("pool")
        .applyInArrow(pack_pool, output_template.schema)
    )


def _assign_pools(chunks: DataFrame, num_chunks: int, num_pools: int) -> DataFrame:
    """Assign each materialized chunk a ``pool``, salting heavily duplicated ones to avoid skew."""
    pooled = chunks.select(
        F.pmod(F.xxhash64("doc_id", "start", "length"), num_pools).alias("pool"),
        F.xxhash64("_metadata.file_name", "_metadata.row_index").alias("origin"),
        F.struct("*").alias("piece"),
    )
    if hot_keys := HotKeys.find(pooled, "pool", "origin", num_chunks):
        salted_pool = (F.col("pool") + F.col(SHARD)) % num_pools
        pooled = hot_keys.scatter(pooled, "origin").withColumn("pool", salted_pool)
    return pooled.select("pool", "piece")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return the unpadded ``ids`` and attention boundary ``offsets`` for each ``sequence_id``."""
    sorted_chunks = F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias(
        "parts"
    )
    token_ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, chunk: F.concat(acc, chunk)
    )
    sequences = packed.groupBy("sequence_id").agg(sorted_chunks)
    return sequences.select(
        "sequence_id", token_ids.alias("ids"), F.col("parts.offset").alias("offsets")
    )


def balance_sequences(
    lengths: list[int], capacity: int, quadratic_cost: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return each chunk's sequence id and offset. ``lengths`` must be sorted in descending order.

    Allocates the minimum number of sequences that could hold all tokens, then greedily assigns each
    chunk to the lowest-cost sequence with enough room. Repeats for any chunks that did not fit.
    """
    if lengths and lengths[0] > capacity:
        raise ValueError(
            f"A piece of {lengths[0]} tokens exceeds the capacity of {capacity}"
        )
    sequence_ids, offsets = np.zeros((2, len(lengths)), np.int64)
    pending, num_sequences = range(len(lengths)), 0
    while pending:
        num_new = num_parts(
            sum(lengths[chunk_index] for chunk_index in pending), capacity
        )
        available_by_cost = [(0.0, num_sequences + i, 0) for i in range(num_new)]
        deferred_by_length, unassigned = [], []
        for chunk_index in pending:
            length = lengths[chunk_index]
            while deferred_by_length and deferred_by_length[0][0] + length <= capacity:
                used_tokens, sequence_id, cost = heapq.heappop(deferred_by_length)
                heapq.heappush(available_by_cost, (cost, sequence_id, used_tokens))
            if not available_by_cost:
                unassigned.append(chunk_index)
                continue
            cost, sequence_id, used_tokens = heapq.heappop(available_by_cost)
            sequence_ids[chunk_index], offsets[chunk_index] = sequence_id, used_tokens
            cost += length + quadratic_cost * length * length
            heapq.heappush(
                deferred_by_length, (used_tokens + length, sequence_id, cost)
            )
        pending, num_sequences = unassigned, num_sequences + num_new
    return sequence_ids, offsets
