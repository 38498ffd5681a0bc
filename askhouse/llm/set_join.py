"""Exact set-similarity join on documents' full shingle sets, in tasks of bounded size.

Candidate pairs are never materialized as rows. Documents are compared within tiles, and each tile
emits at most one edge per document, which is enough to preserve its connected components.
"""

from collections.abc import Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from askhouse.graph.components import find_component_labels
from askhouse.llm.batches import sliced
from askhouse.llm.shingles import build_shingle_sets, find_similar_pairs
from askhouse.operators.joins import salted_join, union_all
from askhouse.storage.scratch import materialize, materialize_and_count

# Fixed weight added to each document's shingle count, to bound the size of a tile's overlap matrix.
_DOCUMENT_WEIGHT = 1000
# A shingle is common if it occurs in more than this fraction of a large region's documents.
_COMMON_SHARE = 1 / 8
_MEMBER_COLUMNS = ("region", "doc_id", "component", "n_shingles")


class SetJoin(NamedTuple):
    """Finds edges between documents (``doc_id``, ``text``) that meet the similarity threshold."""

    texts: DataFrame
    num_texts: int
    shingle_size: int
    threshold: Fraction

    def attach(
        self, df: DataFrame, lookup_df: DataFrame, join_key: str, row_id: str = "doc_id"
    ) -> DataFrame:
        """Apply :func:`salted_join` on a key with at most one row per document for each value."""
        return salted_join(df, lookup_df, join_key, row_id, max_rows=self.num_texts)

    def links_in_tiles(self, members: DataFrame) -> DataFrame:
        """Return edges (``src``, ``dst``) within each ``tile``, a small group of ``doc_id``."""
        shingle_size = self.shingle_size
        threshold = self.threshold

        def find_edges(tile: pa.Table) -> pa.Table:
            sets = build_shingle_sets(tile["text"].combine_chunks(), shingle_size)
            labels = find_component_labels(
                *find_similar_pairs(sets, threshold), len(tile)
            )
            non_root = labels != np.arange(len(tile))
            ids = tile["doc_id"].to_numpy()
            return pa.table({"src": ids[non_root], "dst": ids[labels[non_root]]})

        tiles = self.attach(members, self.texts, "doc_id", row_id="tile").groupBy(
            "tile"
        )
        return tiles.applyInArrow(find_edges, "src long, dst long")

    def links_in_regions(self, members: DataFrame, block_shingles: int) -> DataFrame:
        """Return edges that merge all components with similar documents within each region.

        ``members`` has ``region``, ``doc_id``, ``component`` and ``n_shingles``. Regions of any
        size are partitioned into blocks. A large region's heaviest component gets its own blocks,
        which are never paired with each other, so an already connected cluster of duplicates has
        linear cost.
        """
        members = self._with_large_regions_split(members, block_shingles)
        joined = self.attach(
            members, materialize(_count_blocks(members, block_shingles)), "region"
        )
        in_heaviest = (F.col("num_settled") > 0) & (
            F.col("component") == F.col("heaviest")
        )
        doc_hash = F.xxhash64("doc_id")
        num_open = F.col("num_open")
        block_id = F.when(in_heaviest, num_open + F.pmod(doc_hash, "num_settled"))
        num_partners = F.when(in_heaviest, num_open).otherwise(
            num_open + F.col("num_settled")
        )
        block_pairs = joined.select(
            "region",
            "doc_id",
            block_id.otherwise(F.pmod(doc_hash, num_open)).alias("own"),
            F.explode(F.sequence(F.lit(0), num_partners - 1)).alias("partner"),
        )
        tile = F.xxhash64(
            "region", F.least("own", "partner"), F.greatest("own", "partner")
        )
        return self.links_in_tiles(block_pairs.select(tile.alias("tile"), "doc_id"))

    def _with_large_regions_split(
        self, members: DataFrame, block_shingles: int
    ) -> DataFrame:
        """Split each large region into smaller ones without losing any edges.

        Documents that share too few shingles with other components cannot match and are pruned.
        Pairs that share a rare shingle are compared in that shingle's region. Pairs that share only
        common shingles can match only if those make up nearly all of both documents, so few
        documents remain in the original region.
        """
        sizes = members.groupBy("region").agg(
            _total_weight().alias("weight"), F.count("*").alias("size")
        )
        large, num_large = materialize_and_count(
            sizes.filter(F.col("weight") > block_shingles)
        )
        if not num_large:
            return members

        small = salted_join(
            members, large, "region", "doc_id", "left_anti", self.num_texts
        )
        large_members = self.attach(members, large, "region")
        (numer, denom), size = self.threshold.as_integer_ratio(), F.col("n_shingles")
        with_stats = large_members.join(self._profiles(large_members), "doc_id")
        candidates = materialize(
            with_stats.filter(F.col("num_shared") * denom >= size * numer)
        )

        by_rare = (
            candidates.withColumn("region", F.explode("rare"))
            .select(*_MEMBER_COLUMNS)
            .distinct()
        )
        by_common = candidates.filter(F.col("num_common") * denom >= size * numer)
        min_sizes = by_common.groupBy("region").agg(F.min(size).alias("smallest"))
        can_match = (
            F.col("num_common") * (denom + numer) >= (size + F.col("smallest")) * numer
        )
        by_common = self.attach(by_common, materialize(min_sizes), "region").filter(
            can_match
        )
        return materialize(
            union_all(df.select(*_MEMBER_COLUMNS) for df in (small, by_rare, by_common))
        )

    def _profiles(self, members: DataFrame) -> DataFrame:
        """Count each document's shingles shared with other components, and how many are common.

        ``rare`` lists the regions of the remaining shared shingles. Shingles with the same minimum
        ``doc_id`` map to the same region.
        """
        docs = members.groupBy("doc_id", "component").agg(F.max("size").alias("size"))
        shingles = materialize(self._shingles(docs))
        is_rare = F.count("*") <= _COMMON_SHARE * F.max("size")
        region = F.when(is_rare, F.xxhash64(F.min("doc_id"))).alias("region")
        is_shared = (F.min("component") < F.max("component")).alias("is_shared")
        shared = materialize(
            shingles.groupBy("shingle").agg(region, is_shared).filter("is_shared")
        )
        return (
            self.attach(shingles, shared, "shingle")
            .groupBy("doc_id")
            .agg(
                F.count("*").alias("num_shared"),
                F.count_if(F.isnull("region")).alias("num_common"),
                F.collect_set("region").alias("rare"),
            )
        )

    def _shingles(self, docs: DataFrame) -> DataFrame:
        shingle_size = self.shingle_size

        def explode_shingles(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in sliced(batches):
                sets = build_shingle_sets(batch["text"], shingle_size)
                rows = np.repeat(
                    np.arange(len(batch)), [len(shingles) for shingles in sets]
                )
                exploded = batch.drop_columns("text").take(rows)
                yield exploded.append_column(
                    "shingle", np.concatenate(sets).view(np.int64)
                )

        schema = "doc_id long, component long, size long, shingle long"
        return docs.join(self.texts, "doc_id").mapInArrow(explode_shingles, schema)


def _total_weight() -> Column:
    return F.sum(F.col("n_shingles") + _DOCUMENT_WEIGHT)


def _count_blocks(members: DataFrame, block_shingles: int) -> DataFrame:
    """Count the blocks needed for each region's ``heaviest`` component and for the rest.

    A region that fits in one block uses that block for all its components.
    """
    regions = (
        members.groupBy("region", "component")
        .agg(_total_weight().alias("weight"))
        .groupBy("region")
        .agg(
            F.sum("weight").alias("total"),
            F.max(F.struct("weight", "component")).alias("top"),
        )
    )
    heaviest_weight = F.when(
        F.col("total") > block_shingles, F.col("top.weight")
    ).otherwise(0)
    return regions.select(
        "region",
        F.col("top.component").alias("heaviest"),
        F.ceil(heaviest_weight / block_shingles).alias("num_settled"),
        F.ceil((F.col("total") - heaviest_weight) / block_shingles).alias("num_open"),
    ).filter("top.weight < total")
