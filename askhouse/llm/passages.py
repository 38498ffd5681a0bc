"""Partition text so that identical byte windows are co-located, without shuffling every window.

A window's anchor is its minimizer: the minimum hash of its fixed-length substrings. Identical
windows have the same anchor, and one anchor covers a run of consecutive windows. An anchor that
occurs only once rules out duplicates. Every other anchor is assigned a partition key, ``home``,
which identifies one of the text regions containing it. The anchors of a copied passage mostly get
the same key, so the passage is usually shuffled as a single row.

A passage is a row with ``doc_id``, ``text_hash``, ``start`` and ``bytes``.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from askhouse.llm.arrays import (
    HashIndex,
    uint64_windows,
    mask_low_bytes,
    mix64,
    lengths_to_offsets,
    ranges,
    run_heads,
)
from askhouse.llm.batches import binary_array, group_evenly, raw_bytes

PASSAGE_SCHEMA = "doc_id long, text_hash long, start long, bytes binary"

_REGION_BYTES = 8192
_WINDOWS_PER_BATCH = 1 << 15
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_32_MASK = np.uint64(0xFFFFFFFF)


class Passages(NamedTuple):
    """In-memory passages. Positions are offsets into ``data``, their concatenated bytes."""

    rows: pa.Table
    data: np.ndarray
    offsets: np.ndarray

    @staticmethod
    def of(rows: pa.Table) -> Passages:
        return Passages(rows.drop_columns("bytes"), *raw_bytes(rows["bytes"]))

    def row_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.offsets, positions, side="right") - 1

    def locate(self, positions: np.ndarray) -> pa.Table:
        """Map each position to its document and its byte offset (``start``) in that document."""
        rows = self.row_at(positions)
        starts = self.rows["start"].to_numpy()[rows] + positions - self.offsets[rows]
        return (
            self.rows.select(["doc_id", "text_hash"])
            .take(rows)
            .append_column("start", [starts])
        )

    def cut(self, positions: np.ndarray, lengths: np.ndarray) -> pa.Table:
        """Extract the given byte spans as new passages."""
        content = binary_array(
            self.data[ranges(positions, lengths)], lengths_to_offsets(lengths)
        )
        return self.locate(positions).append_column("bytes", content)


def route_passages(
    passages: DataFrame, window_size: int, anchor_size: int, num_blocks: int
) -> DataFrame:
    """Return candidate duplicate spans, each with the partition key (``home``) of its windows.

    Passages are hash-partitioned into blocks, and anchors into the same number of buckets. A block
    emits each anchor at most twice, so frequent anchors do not skew their bucket. Each entry packs
    a fingerprint and a partition key into 64 bits, and all entries for a block and bucket pair are
    sent in one row. Hash collisions can only cause extra text to be routed.
    """

    def emit_anchors(block: pa.Table) -> pa.Table:
        block_passages = Passages.of(block)
        starts, _, anchors = _find_anchor_runs(
            block_passages, window_size, anchor_size, num_blocks
        )
        locations = block_passages.locate(starts)
        regions = locations["start"].to_numpy() // _REGION_BYTES
        entries = (
            anchors << 32 | mix64(mix64(locations["doc_id"].to_numpy()), regions) >> 32
        )
        order = np.argsort(entries)
        order = order[_stable_argsort(anchors[order] >> 32, num_blocks)]
        is_first = run_heads(anchors[order])
        order = order[is_first | np.roll(is_first, 1)]
        messages = _pack_messages(entries[order], anchors[order] >> 32, "bucket")
        return messages.append_column(
            "block", pa.repeat(block["block"][0], len(messages))
        )

    def assign_partition_keys(bucket: pa.Table) -> pa.Table:
        entries, blocks = _unpack_messages(bucket, "block")
        sorted_entries = np.sort(entries)
        is_first = run_heads(sorted_entries >> 32)
        selected = sorted_entries[is_first & ~np.roll(is_first, -1)]
        hits, match_indices = HashIndex(selected >> 32).find(entries >> 32)
        messages = _pack_messages(selected[match_indices], blocks[hits], "block")
        return messages.append_column(
            "bucket", pa.repeat(bucket["bucket"][0], len(messages))
        )

    def extract_candidate_spans(block: pa.Table, messages: pa.Table) -> pa.Table:
        block_passages = Passages.of(block)
        entries, buckets = _unpack_messages(messages, "bucket")
        keys, first_indices = np.unique(
            buckets.astype(np.uint64) << 32 | entries >> 32, return_index=True
        )
        starts, ends, anchors = _find_anchor_runs(
            block_passages, window_size, anchor_size, num_blocks
        )
        hits, match_indices = HashIndex(keys).find(anchors)
        starts = starts[hits]
        ends = ends[hits]
        partition_keys = entries[first_indices[match_indices]] & _LOW_32_MASK
        is_first = run_heads(partition_keys) | (starts != np.roll(ends, 1))
        spans = block_passages.cut(
            starts[is_first],
            ends[np.roll(is_first, -1)] - starts[is_first] + window_size - 1,
        )
        return spans.append_column("home", [partition_keys[is_first].astype(np.int64)])

    block_id = F.pmod(F.xxhash64("doc_id", "start"), num_blocks).cast("int")
    blocks = group_evenly(passages.withColumn("block", block_id), "block", num_blocks)
    message_schema = "block int, bucket int, entries binary"
    anchor_buckets = group_evenly(
        blocks.applyInArrow(emit_anchors, message_schema), "bucket", num_blocks
    )
    assignments = group_evenly(
        anchor_buckets.applyInArrow(assign_partition_keys, message_schema),
        "block",
        num_blocks,
    )
    return blocks.cogroup(assignments).applyInArrow(
        extract_candidate_spans, f"{PASSAGE_SCHEMA}, home long"
    )


def flag_duplicate_candidates(
    passages: Passages, is_window_start: np.ndarray, window_size: int
) -> np.ndarray:
    """Flag the given windows that share a hash with another. The rest are locally unique."""
    position_bits = len(is_window_start).bit_length()
    entries = []
    for begin in range(0, len(is_window_start) - window_size + 1, _WINDOWS_PER_BATCH):
        end = begin + _WINDOWS_PER_BATCH
        hashes = _minimizers(
            passages.data[begin : end + window_size - 1], window_size, window_size
        )
        positions = np.flatnonzero(is_window_start[begin:end])
        entries.append(
            hashes[positions].view(np.int64) >> position_bits << position_bits
            | begin + positions
        )
    entries = np.sort(np.concatenate(entries))
    is_first = run_heads(entries >> position_bits)
    is_candidate = np.zeros_like(is_window_start)
    is_candidate[
        entries[~(is_first & np.roll(is_first, -1))] & (1 << position_bits) - 1
    ] = True
    return is_candidate


def _find_anchor_runs(
    passages: Passages, window_size: int, anchor_size: int, num_buckets: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start, end and ``bucket << 32 | fingerprint`` of each same-anchor window run."""
    data, offsets = passages.data, passages.offsets
    num_windows = max(0, len(data) - window_size + 1)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[offsets] = is_boundary[offsets[1:] - window_size + 1] = True
    starts = [np.empty(0, np.int64)]
    hashes = [np.empty(0, np.uint64)]
    for begin in range(0, num_windows, _WINDOWS_PER_BATCH):
        minimizers = _minimizers(
            data[begin : begin + _WINDOWS_PER_BATCH + window_size - 1],
            window_size,
            anchor_size,
        )
        run_starts = np.flatnonzero(
            run_heads(minimizers) | is_boundary[begin : begin + len(minimizers)]
        )
        starts.append(begin + run_starts)
        hashes.append(mix64(minimizers[run_starts]))

    starts = np.concatenate(starts)
    hashes = np.concatenate(hashes)
    ends = np.append(starts, num_windows)[1:]
    in_bounds = starts + window_size <= offsets[passages.row_at(starts) + 1]
    anchors = (hashes >> 32) % np.uint64(num_buckets) << 32 | hashes & _LOW_32_MASK
    return starts[in_bounds], ends[in_bounds], anchors[in_bounds]


def _minimizers(data: np.ndarray, window_size: int, anchor_size: int) -> np.ndarray:
    """Return the minimum hash over each window's substrings of ``anchor_size`` bytes."""
    uint64s = uint64_windows(data).copy()
    num_substrings = len(data) - anchor_size + 1
    hashes = np.zeros(num_substrings, np.uint64)
    for offset in range(0, anchor_size, 8):
        hashes ^= hashes >> 29
        hashes += mask_low_bytes(
            uint64s[offset : offset + num_substrings], anchor_size - offset
        )
        hashes *= _HASH_MULTIPLIER
    covered, width = 1, window_size - anchor_size + 1
    while covered < width:
        step = min(covered, width - covered)
        hashes = np.minimum(hashes[:-step], hashes[step:])
        covered = covered + step
    return hashes


def _stable_argsort(values: np.ndarray, upper_bound: int) -> np.ndarray:
    """Return stable sort indices, downcasting to the smallest dtype so NumPy can use radix sort."""
    return np.argsort(values.astype(np.min_scalar_type(upper_bound)), kind="stable")


def _pack_messages(
    entries: np.ndarray, destinations: np.ndarray, destination_col: str
) -> pa.Table:
    run_starts = np.flatnonzero(run_heads(destinations))
    packed = binary_array(entries, np.append(run_starts, len(entries)))
    return pa.table(
        {destination_col: destinations[run_starts].astype(np.int32), "entries": packed}
    )


def _unpack_messages(
    messages: pa.Table, source_col: str
) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = raw_bytes(messages["entries"])
    return data.view(np.uint64), np.repeat(
        messages[source_col].to_numpy(), np.diff(offsets) // 8
    )
