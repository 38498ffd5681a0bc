"""Near-duplicate detection with an LSH forest (Bawa, Condie and Ganesan, 2005).

Each tree is a sorted list of all MinHash signatures, rotated by a tree-specific offset. A
document's candidates are the neighbours with which it has the longest common prefixes, so the match
depth adapts to local density: deep where there are many copies, shallow where there are few.

A dense region therefore yields a few candidates per document instead of all pairs: the nearest
neighbours and the region's most central document. To preserve recall, a second pass searches every
root (the bucket for a minimum-length prefix) that still spans multiple connected components.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from askhouse.graph.components import connected_components
from askhouse.llm.batches import binary_array, select_ids_and_texts, raw_bytes, sliced
from askhouse.llm.set_join import SetJoin
from askhouse.llm.shingles import build_shingle_sets, compute_minhash_signatures
from askhouse.operators.dedup import deduplicate
from askhouse.operators.joins import salted_join
from askhouse.operators.ranking import top_k_per_group
from askhouse.storage.scratch import (
    materialize,
    materialize_and_count,
    materialize_in_scope,
)

_ROOT_DEPTH = 5
_BRANCH_DEPTH = 8
_LEVEL_BYTES = 2
_NUM_NEIGHBOURS = 3
# Leaves of larger root buckets are compared with a central document, in tiles of about this size.
_LARGE_BUCKET_SIZE = 32


def find_near_duplicate_clusters(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_size: int = 5,
    num_trees: int = 32,
    block_shingles: int = 1_000_000,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and a ``kept`` flag for each input row.

    Documents are linked if the exact Jaccard similarity of their shingle sets (see
    :func:`build_shingle_sets`) is at least ``threshold``, so there are no false positives. Each
    connected component is identified by its minimum ``doc_id``, and that document is kept. A pair
    with similarity s shares no root bucket with probability ``(1 - s**5) ** num_trees``, by default
    three in a million at 0.8 and seven in a billion at 0.85.

    Null, empty and blank texts are never linked. Each id must identify a single text. Duplicate
    rows get the same result, and rows with a null id are kept with a null component. Other columns
    are ignored. ``block_shingles`` bounds memory use per task.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1")
    settings = (
        Fraction(threshold).limit_denominator(10**6),
        shingle_size,
        num_trees,
        block_shingles,
    )
    return materialize_in_scope(
        _cluster_documents, select_ids_and_texts(docs), *settings
    )


def remove_near_duplicates(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Keep one full row per near-duplicate cluster, plus all rows with a null id.

    See :func:`find_near_duplicate_clusters` for how clusters are formed.
    """
    canonical_ids = (
        find_near_duplicate_clusters(docs, threshold).filter("kept").select("doc_id")
    )
    rows = docs.select("doc_id", F.struct("*").alias("row"))
    deduplicated = deduplicate(rows, ["doc_id"]).join(
        canonical_ids, "doc_id", "left_semi"
    )
    return deduplicated.union(rows.filter(F.isnull("doc_id"))).select("row.*")


def _cluster_documents(
    docs: DataFrame,
    threshold: Fraction,
    shingle_size: int,
    num_trees: int,
    block_shingles: int,
) -> DataFrame:
    sketches = materialize(
        _compute_sketches(docs, shingle_size, num_trees * _ROOT_DEPTH)
    )
    # Deduplicate identical shingle sets before indexing, keeping the minimum id.
    unique_sketches = materialize(
        sketches.filter("n_shingles > 0 AND doc_id IS NOT NULL")
        .groupBy("digest", "n_shingles", "signature")
        .agg(F.min("doc_id").alias("doc_id"))
    )
    forest = materialize(_build_lsh_forest(unique_sketches, num_trees))
    candidate_ids = forest.select("doc_id").distinct()
    texts, num_texts = materialize_and_count(
        docs.join(candidate_ids, "doc_id", "left_semi").distinct()
    )
    set_join = SetJoin(texts, num_texts, shingle_size, threshold)

    tiles = _build_neighbour_tiles(forest).union(_build_centre_tiles(forest, set_join))
    initial_edges = materialize(set_join.links_in_tiles(materialize(tiles.distinct())))
    components = connected_components(initial_edges)
    leaves = forest.select("root", "doc_id").join(
        _with_component(unique_sketches, components), "doc_id"
    )
    regions, num_unresolved = materialize_and_count(
        _find_unresolved_regions(leaves, set_join)
    )
    if num_unresolved:
        extra_edges = set_join.links_in_regions(regions, block_shingles)
        components = connected_components(initial_edges.union(extra_edges))

    clusters = _with_component(unique_sketches, components).select(
        "digest", "component"
    )
    component = F.when(F.isnotnull("doc_id"), F.coalesce("component", "doc_id"))
    return salted_join(
        sketches.drop("signature"), clusters, "digest", "doc_id", "left"
    ).select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        component.eqNullSafe(F.col("doc_id")).alias("kept"),
    )


def _compute_sketches(docs: DataFrame, shingle_size: int, num_hashes: int) -> DataFrame:
    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches):
            shingle_sets = build_shingle_sets(batch["text"], shingle_size)
            signatures = compute_minhash_signatures(shingle_sets, num_hashes).ravel()
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": [len(shingles) for shingles in shingle_sets],
                    "digest": [
                        xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets
                    ],
                    "signature": binary_array(
                        signatures, num_hashes * np.arange(len(shingle_sets) + 1)
                    ),
                }
            )

    return docs.mapInArrow(
        sketch_batches, "doc_id long, n_shingles long, digest binary, signature binary"
    )


def _build_lsh_forest(sketches: DataFrame, num_trees: int) -> DataFrame:
    """Return leaves that may share a ``root``, with their best ``neighbour`` and match ``depth``.

    The trees are range-partitioned, so a large root bucket is split across as many tasks as needed.
    """

    def slice_levels(first_level: int, num_levels: int):
        start = (F.col("tree") * _ROOT_DEPTH + first_level) * _LEVEL_BYTES + 1
        return F.substring("cycle", start, num_levels * _LEVEL_BYTES)

    cyclic_signatures = sketches.select(
        "doc_id", F.concat(*["signature"] * 3).alias("cycle")
    )
    tree_index = F.explode(F.sequence(F.lit(0), F.lit(num_trees - 1)))
    leaves = cyclic_signatures.withColumn("tree", tree_index).select(
        F.xxhash64("tree", slice_levels(0, _ROOT_DEPTH)).alias("root"),
        slice_levels(_ROOT_DEPTH, _BRANCH_DEPTH).alias("branch"),
        "doc_id",
    )
    # Break ties differently in each tree so that identical branches get different neighbours.
    sort_keys = "root", "branch", F.xxhash64("root", "doc_id")
    schema = "root long, doc_id long, neighbour long, depth long"
    return (
        leaves.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(_scan_leaves, schema)
    )


def _scan_leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        roots = batch["root"].to_numpy()
        ids = batch["doc_id"].to_numpy()
        branches = (
            raw_bytes(batch["branch"])[0].view(np.uint16).reshape(-1, _BRANCH_DEPTH)
        )
        prefix_lengths = np.logical_and.accumulate(
            branches[1:] == branches[:-1], axis=1
        ).sum(axis=1)
        pair_depths = np.pad(
            np.where(roots[1:] == roots[:-1], _ROOT_DEPTH + prefix_lengths, 0), 1
        )
        depths = np.maximum(pair_depths[:-1], pair_depths[1:])
        neighbours = np.where(
            pair_depths[:-1] >= pair_depths[1:], np.roll(ids, 1), np.roll(ids, -1)
        )
        # Keep the first and last leaves, which may share a root with a leaf in another batch.
        is_boundary = np.isin(np.arange(len(batch)), [0, len(batch) - 1])
        leaves = {
            "root": roots,
            "doc_id": ids,
            "neighbour": pa.array(neighbours, mask=depths == 0),
            "depth": depths,
        }
        yield pa.record_batch(leaves).filter((depths > 0) | is_boundary)


def _build_neighbour_tiles(forest: DataFrame) -> DataFrame:
    """Build comparison tiles that group each document with its longest-prefix neighbours.

    A tile contains a document and some of its neighbours, of which there are at most two per tree.
    """
    pairs = (
        forest.filter(F.isnotnull("neighbour"))
        .groupBy("doc_id", "neighbour")
        .agg(F.max("depth").alias("depth"), F.count("*").alias("trees"))
    )
    sort_keys = [F.desc("depth"), F.desc("trees"), "neighbour"]
    return top_k_per_group(pairs, ["doc_id"], sort_keys, _NUM_NEIGHBOURS).select(
        F.least("doc_id", "neighbour").alias("tile"),
        F.explode(F.array("doc_id", "neighbour")).alias("doc_id"),
    )


def _build_centre_tiles(forest: DataFrame, set_join: SetJoin) -> DataFrame:
    """Build tiles that group each document with the most central one in its large root buckets.

    Centrality is the total size of a document's large buckets across all trees. Among edited copies
    the most central is the original, which matches many copies that do not match each other.
    """
    large_buckets = materialize(
        forest.groupBy("root").count().filter(F.col("count") > _LARGE_BUCKET_SIZE)
    )
    centrality = F.sum("count").over(Window.partitionBy("doc_id")).alias("company")
    leaves = materialize(
        set_join.attach(forest, large_buckets, "root").select(
            "root", "doc_id", centrality
        )
    )
    centres = leaves.groupBy("root").agg(
        F.max(F.struct("company", "doc_id")).alias("centre")
    )
    centres_by_doc = set_join.attach(leaves, materialize(centres), "root").groupBy(
        "doc_id"
    )
    # Centrality is an upper bound on the number of documents assigned to a centre. It overcounts,
    # because each document usually shares many roots with its centre.
    salt = F.pmod(
        F.xxhash64("doc_id"), F.ceil(F.col("centre.company") / (8 * _LARGE_BUCKET_SIZE))
    )
    return centres_by_doc.agg(F.max("centre").alias("centre")).select(
        F.xxhash64("centre.doc_id", salt).alias("tile"),
        F.explode(F.array("doc_id", "centre.doc_id")).alias("doc_id"),
    )


def _with_component(docs: DataFrame, components: DataFrame) -> DataFrame:
    """Add a ``component`` column, defaulting to ``doc_id`` for unlinked documents."""
    labels = components.select(F.col("node").alias("doc_id"), "component")
    joined = docs.drop("signature").join(labels, "doc_id", "left")
    return joined.withColumn("component", F.coalesce("component", "doc_id"))


def _find_unresolved_regions(leaves: DataFrame, set_join: SetJoin) -> DataFrame:
    """Return the documents in root buckets that span multiple components.

    Buckets with the same minimum ``doc_id`` are merged into one ``region``, which avoids most
    redundant comparisons across trees.
    """
    is_unresolved = F.min("component") < F.max("component")
    roots = leaves.groupBy("root").agg(
        F.min("doc_id").alias("region"), is_unresolved.alias("open")
    )
    members = set_join.attach(leaves, roots.filter("open"), "root")
    return members.select("region", "doc_id", "component", "n_shingles").distinct()
