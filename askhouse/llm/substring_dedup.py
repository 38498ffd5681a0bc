"""Exact substring deduplication: remove long strings that occur in an earlier document.

Candidate passages are partitioned into buckets (the ``home`` column) so that all occurrences of a
string are co-located (see :mod:`askhouse.llm.passages`). Within a bucket, earlier documents are
loaded into a run-length index, later ones are streamed through it, and long matches are recorded.

A bucket too large for one task is split into slices by document. Passages left unmatched in a slice
go through another pass, this time partitioned by whole windows, which separates the occurrences of
a frequent string from the varying text around them.
"""

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from askhouse.llm.arrays import lengths_to_offsets, ranges, run_heads, find_true_runs
from askhouse.llm.batches import binary_array, num_parts, raw_bytes, sliced
from askhouse.llm.passages import (
    PASSAGE_SCHEMA,
    Passages,
    flag_duplicate_candidates,
    route_passages,
)
from askhouse.llm.run_index import RunIndex, Strings
from askhouse.operators.joins import salted_join, union_all
from askhouse.storage.scratch import (
    materialize_and_count,
    materialize_and_measure,
    release,
)

_CHUNK_BYTES = 1 << 18
_SHARDS_PER_BLOCK = 4
_SLICES_PER_SHARD = 2


def remove_repeated_strings(
    docs: DataFrame, min_bytes: int = 50, shard_bytes: int = 2 << 20
) -> DataFrame:
    """Remove all substrings of at least ``min_bytes`` that also occur under a smaller ``doc_id``.

    Each output row has ``doc_id``, ``n_bytes``, the maximal removed ``spans`` as byte ranges
    ``[start, end)``, and the remaining bytes as ``kept``, which may begin or end mid-character.
    Matches are computed on the original input, and repeats within one document are retained.

    Null text is treated as empty. Rows with the same id are not deduplicated against each other,
    and rows with a null id are excluded from matching and left intact. Other columns are ignored.
    ``shard_bytes``, the amount of text per index, controls task memory and does not affect the
    result.
    """
    if min_bytes < 2:
        raise ValueError("A repeated string has two bytes at least")
    texts = docs.select(
        F.col("doc_id").cast("long"),
        F.xxhash64("text").alias("text_hash"),
        F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("bytes"),
    )
    matches = _find_long_matches(texts, min_bytes, shard_bytes).groupBy(
        "doc_id", "text_hash"
    )
    doc_matches = matches.agg(
        F.collect_set(F.struct("start", "length")).alias("matches")
    )
    spans_type = "array<struct<start: long, end: long>>"
    return texts.join(doc_matches, ["doc_id", "text_hash"], "left").mapInArrow(
        _remove_matches, f"doc_id long, n_bytes long, spans {spans_type}, kept binary"
    )


def _find_long_matches(texts: DataFrame, window: int, shard_bytes: int) -> DataFrame:
    """Find spans (``start``, ``length``) in which every window occurs in an earlier document."""
    total_bytes = F.sum(F.length("bytes"))
    texts = texts.filter(F.isnotnull("doc_id") & (F.length("bytes") >= window))
    starts = F.sequence(F.lit(0), F.length("bytes") - window, F.lit(_CHUNK_BYTES))
    pending = texts.withColumn("start", F.explode(starts)).select(
        "doc_id",
        "text_hash",
        F.col("start").cast("long"),
        F.substring("bytes", F.col("start") + 1, _CHUNK_BYTES + window - 1).alias(
            "bytes"
        ),
    )
    size = texts.select(total_bytes).first()[0]
    anchor = max(1, window // 2 - 1)
    matches = []
    for iteration in count():
        # After the first iteration every window is an anchor, so blocks must be smaller.
        num_blocks = num_parts(
            size, shard_bytes * (1 if iteration else _SHARDS_PER_BLOCK)
        )
        routed, routed_size = materialize_and_measure(
            route_passages(pending, window, anchor, num_blocks), total_bytes
        )
        results, pending_size = materialize_and_measure(
            _search_shards(routed, routed_size, window, shard_bytes, seed=iteration),
            total_bytes,
        )
        release(routed)
        matches.append(results.filter(F.isnotnull("length")))
        if not pending_size:
            return union_all(matches)
        # Slicing makes no progress when a few self-repeating documents fill a bucket, so use
        # larger shards.
        if 2 * pending_size > size:
            shard_bytes *= 2
        pending = results.filter(F.isnull("length")).drop("length")
        size = pending_size
        anchor = window


def _search_shards(
    routed: DataFrame, size: int, window: int, shard_bytes: int, seed: int
) -> DataFrame:
    """Return matches (non-null ``length``) and the unmatched passages of sliced buckets."""
    num_slices = F.ceil(F.sum(F.length("bytes")) * _SLICES_PER_SHARD / shard_bytes)
    large, num_large = materialize_and_count(
        routed.groupBy("home")
        .agg(
            num_slices.alias("slices"),
            (F.min("doc_id") == F.max("doc_id")).alias("is_lonely"),
        )
        .filter("slices > 1")
    )
    joined = salted_join(
        routed, large, "home", "doc_id", "left", max_rows=None if num_large else 0
    )
    group = F.xxhash64("home", F.pmod(F.xxhash64("doc_id", F.lit(seed)), "slices"))
    shards = joined.filter("is_lonely IS NOT TRUE").select(
        *routed.drop("home").columns,
        group.alias("group"),
        F.isnotnull("slices").alias("is_slice"),
        F.pmod(group, num_parts(size, shard_bytes)).alias("shard"),
    )

    def search_shard(shard: pa.Table) -> pa.Table:
        passages = Passages.of(
            shard.sort_by([("group", "ascending"), ("doc_id", "ascending")])
        )
        is_window, is_new = _find_new_windows(passages, window)
        starts, ends = find_true_runs(is_window & ~is_new)
        matches = passages.locate(starts).append_column(
            "length", [ends - starts + window - 1]
        )
        in_slice = np.repeat(
            np.asarray(passages.rows["is_slice"]), np.diff(passages.offsets)
        )
        starts, ends = find_true_runs(is_new & in_slice)
        pending = passages.cut(starts, ends - starts + window - 1)
        return pa.concat_tables([matches, pending], promote_options="default")

    return shards.groupBy("shard").applyInArrow(
        search_shard, f"{PASSAGE_SCHEMA}, length long"
    )


def _find_new_windows(passages: Passages, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Return masks of all window starts and of those not found in the group's earlier documents.

    The earlier half of a group's documents is indexed and the later half is streamed through it,
    then each half is processed the same way. Matched windows are excluded from further indexing and
    querying, so the work on duplicates halves at each level.
    """
    is_window = np.ones(len(passages.data), bool)
    is_window[(passages.offsets[1:, None] - np.arange(1, window)).ravel()] = False
    groups = passages.rows["group"].to_numpy()
    ids = passages.rows["doc_id"].to_numpy()
    ranks = np.cumsum(run_heads(groups, ids))
    ranks -= np.maximum.accumulate(np.where(run_heads(groups), ranks, 0))

    is_new = is_window.copy()
    is_candidate = flag_duplicate_candidates(passages, is_window, window)
    for level in reversed(range(int(ranks.max()).bit_length())):
        starts, ends = find_true_runs(is_new & is_candidate)
        rows = passages.row_at(starts)
        pair_ids = np.cumsum(run_heads(groups[rows], ranks[rows] >> level + 1))
        is_later = ranks[rows] >> level & 1 == 1
        earlier, later = (
            Strings(
                passages.data,
                starts[mask],
                (ends - starts)[mask] + window - 1,
                pair_ids[mask],
            )
            for half in (~is_later, is_later)
            for mask in [half & np.isin(pair_ids, pair_ids[~half])]
        )
        if len(later.starts):
            match_lengths = RunIndex(earlier, window).matching_statistics(later)
            is_new[ranges(later.starts, later.lengths)[match_lengths == window]] = False
    return is_window, is_new


def _remove_matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in sliced(batches, by="bytes"):
        data, offsets = raw_bytes(batch["bytes"])
        matches = batch["matches"].flatten()
        counts = batch["matches"].value_lengths().fill_null(0).to_numpy()
        rows = np.repeat(np.arange(len(batch)), counts)
        starts = offsets[rows] + matches.field("start").to_numpy()
        order = np.argsort(starts)
        starts = starts[order]
        lengths = matches.field("length").to_numpy()[order]
        ends = np.maximum.accumulate(starts + lengths)
        is_start = run_heads(rows) | (starts > np.roll(ends, 1))
        rows = rows[is_start]
        starts = starts[is_start]
        ends = ends[np.roll(is_start, -1)]

        list_offsets = np.searchsorted(rows, np.arange(len(batch) + 1))
        spans = [starts - offsets[rows], ends - offsets[rows]]
        retained = np.delete(data, ranges(starts, ends - starts))
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": np.diff(offsets),
                "spans": pa.ListArray.from_arrays(
                    list_offsets, pa.StructArray.from_arrays(spans, ["start", "end"])
                ),
                "kept": binary_array(
                    retained, offsets - lengths_to_offsets(ends - starts)[list_offsets]
                ),
            }
        )
