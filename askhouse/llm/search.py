"""Exact top-k search by inner product, with MaxScore pruning (Turtle and Flood, 1995).

Each dimension is a term whose posting list holds the candidates' weights. Candidates are
hash-partitioned into shards and queries into blocks, both of bounded size. Each task searches one
shard for one query block, and the per-shard results are merged.
"""

from math import isqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from askhouse.functions.names import as_column
from askhouse.llm.batches import group_evenly, num_parts
from askhouse.operators.ranking import top_k_per_group
from askhouse.settings import shuffle_partitions
from askhouse.storage.scratch import materialize_and_count

_MIN_ROWS_PER_TASK = 1024
_FIRST_SEGMENT = 256
_SEGMENT_GROWTH = 8


def quantize(vector: Column | str, scale: int) -> Column:
    """Return ``floor(scale * x)`` for each component, or null if any is null or not finite."""
    vector = as_column(vector).cast("array<double>")
    all_finite = F.forall(vector, lambda x: F.abs(x) < float("inf"))
    return F.when(all_finite, F.transform(vector, lambda x: F.floor(x * scale)))


def top_k_search(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    shard_rows: int = 32_768,
    block_rows: int = 4096,
) -> DataFrame:
    """Return each query's top ``k`` candidates as ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both inputs need ``vec_id`` and integer ``weights``, which may be negative; other columns are
    ignored. Ranks start at 1, a query never matches its own id, and ties go to the smaller id.
    Rows with a null id, null weights or a null element are dropped, duplicate rows count once, and
    shorter vectors are zero-padded. Weights whose inner product could overflow a long raise an
    error.
    """
    queries, num_queries = materialize_and_count(_select_valid_vectors(queries))
    candidates, num_candidates = materialize_and_count(
        _select_valid_vectors(candidates)
    )
    num_shards = num_parts(num_candidates, shard_rows)
    # Pruning works best on large shards, so add parallelism by using smaller query blocks.
    max_useful_tasks = isqrt(num_queries * num_candidates) // _MIN_ROWS_PER_TASK
    num_tasks = min(shuffle_partitions(queries.sparkSession), max_useful_tasks)
    num_blocks = max(num_parts(num_queries, block_rows), num_tasks // num_shards)

    def group_by_tile(df: DataFrame, shard: Column, block: Column) -> GroupedData:
        tile = (F.col("shard") * num_blocks + F.col("block")).cast("int").alias("tile")
        tiled = df.withColumns({"shard": shard, "block": block}).select(
            tile, *df.columns
        )
        return group_evenly(tiled, "tile", num_shards * num_blocks)

    def search_tile(block: pa.Table, shard: pa.Table) -> pa.Table:
        return _search_shard(block, shard, k)

    blocks = group_by_tile(
        queries, _explode_partition_ids(num_shards), _hash_partition_id(num_blocks)
    )
    shards = group_by_tile(
        candidates, _hash_partition_id(num_shards), _explode_partition_ids(num_blocks)
    )
    hits = blocks.cogroup(shards).applyInArrow(
        search_tile, "query_id long, vec_id long, score long"
    )
    top_hits = top_k_per_group(hits, ["query_id"], [F.desc("score"), "vec_id"], k)
    return top_hits.select("query_id", F.col("place").alias("rank"), "vec_id", "score")


class Postings:
    """Per-term posting lists for one shard. Vectors are dense, so positions identify candidates."""

    def __init__(self, vectors: np.ndarray):
        self.weights = np.ascontiguousarray(vectors.T)
        self.least = self.weights.min(axis=1, initial=0)
        self.greatest = self.weights.max(axis=1, initial=0)
        self.num_read = 0

    def top_k(
        self, query: np.ndarray, k: int, allowed: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions and scores of the top ``k`` allowed candidates.

        Ties go to the earlier position. Postings are scanned in segments of increasing size, each
        pruned with the current score threshold.
        """
        bounds = np.maximum(query * self.least, query * self.greatest)
        terms = np.flatnonzero(query)
        terms = terms[np.argsort(bounds[terms], kind="stable")]
        cum_bounds = np.cumsum(bounds[terms])
        top_hits = scores = np.empty(0, np.int64)
        start, end = 0, _FIRST_SEGMENT
        while start < len(allowed):
            threshold = scores[-1] if len(scores) == k else np.iinfo(np.int64).min
            hits, totals = self._competitive(
                query, terms, cum_bounds, threshold, slice(start, end)
            )
            mask = allowed[hits] & (totals > threshold)
            top_hits = np.append(top_hits, hits[mask])
            scores = np.append(scores, totals[mask])
            order = np.argsort(-scores, kind="stable")[:k]
            top_hits, scores = top_hits[order], scores[order]
            start, end = end, end * _SEGMENT_GROWTH
        return top_hits, scores

    def _competitive(
        self,
        query: np.ndarray,
        terms: np.ndarray,
        cum_bounds: np.ndarray,
        threshold: int,
        segment: slice,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions and full scores of a segment's candidates left after pruning.

        ``cum_bounds[i]`` is an upper bound on the score from the terms up to ``i``. While it does
        not exceed the threshold, those terms are non-essential and are only probed for candidates
        that can still enter the top k.
        """
        split = np.searchsorted(cum_bounds, threshold, side="right")
        essential = self.weights[terms[split:], segment]
        totals = np.einsum("t,tc->c", query[terms[split:]], essential)
        hits = np.arange(segment.start, segment.start + len(totals))
        self.num_read += essential.size
        for i in reversed(range(split)):
            competitive = np.flatnonzero(totals > threshold - cum_bounds[i])
            hits = hits[competitive]
            totals = totals[competitive]
            if not len(hits):
                break
            totals += query[terms[i]] * self.weights[terms[i]].take(hits)
            self.num_read += len(hits)
        return hits, totals


def _search_shard(block: pa.Table, shard: pa.Table, k: int) -> pa.Table:
    shard = shard.sort_by("vec_id")
    ids = shard["vec_id"].to_numpy()
    weights = pa.chunked_array(
        block["weights"].chunks + shard["weights"].chunks
    ).combine_chunks()
    queries, vectors = np.split(_to_matrix(weights), [len(block)])
    postings = Postings(vectors)
    max_abs_weights = np.maximum(-postings.least.astype(float), postings.greatest)
    if (np.abs(queries.astype(float)) @ max_abs_weights >= 2.0**62).any():
        raise ValueError("The weights are too large for scores of 64 bits")

    results = [np.empty((3, 0), np.int64)]
    for query_id, query in zip(block["vec_id"].to_pylist(), queries):
        top_hits, scores = postings.top_k(query, k, ids != query_id)
        results.append(
            np.stack([np.full(len(top_hits), query_id), ids[top_hits], scores])
        )
    return pa.table(list(np.hstack(results)), ["query_id", "vec_id", "score"])


def _to_matrix(vectors: pa.Array) -> np.ndarray:
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=0)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix


def _select_valid_vectors(vectors: DataFrame) -> DataFrame:
    df = vectors.select(
        F.col("vec_id").cast("long"), F.col("weights").cast("array<long>")
    )
    return df.filter(
        F.isnotnull("vec_id") & F.forall("weights", F.isnotnull)
    ).distinct()


def _hash_partition_id(num_partitions: int) -> Column:
    return F.pmod(F.xxhash64("vec_id", "weights"), num_partitions)


def _explode_partition_ids(num_partitions: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(num_partitions - 1)))
