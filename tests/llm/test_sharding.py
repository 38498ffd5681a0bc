from zlib import crc32

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from askhouse.llm.queries import shard_manifest
from askhouse.llm.sharding import assign_shards, permute, write_shards
from askhouse.settings import session_options
from tests.llm.corpus import documents, read_column, with_clashing_columns
from tests.support import assert_rows_equal, explain_plan, collect_tuples


def expected_shard_positions(count: int, num_shards: int) -> list[tuple]:
    return [
        (position % num_shards, position // num_shards) for position in range(count)
    ]


@pytest.mark.parametrize("count", [1, 2, 5, 16, 17, 1025])
def test_permute_is_one_to_one(spark, count):
    permuted = spark.range(count).select(permute(F.col("id"), count, seed=3))
    assert_rows_equal(permuted, zip(range(count)))


def test_permute_is_uncorrelated_with_input_and_across_seeds(spark):
    columns = [permute(F.col("id"), 5000, seed) for seed in (0, 1)]
    correlations = np.corrcoef(
        np.array(collect_tuples(spark.range(5000).select("id", *columns))).T
    )
    assert np.abs(correlations - np.eye(3)).max() < 0.05


def test_sample_manifest(spark, site):
    manifest = shard_manifest(spark, site)
    texts = read_column(site, "documents", "text")
    assert_rows_equal(
        manifest.select("shard", "slot"), expected_shard_positions(len(texts), 24)
    )
    encoded = {id_: text.encode() for id_, text in texts.items()}
    digests = [
        (id_, len(data) + 8, crc32(data), "rows", None) for id_, data in encoded.items()
    ]
    assert_rows_equal(manifest.drop("shard", "slot"), digests)
    assert "Python" not in explain_plan(manifest)


def test_edge_case_shard_assignment_is_independent_of_partitioning(spark):
    rows = [
        (None, "a"),
        (None, None),
        (1, ""),
        (1, "x" * 2_000_000),
        *[(2, "copy")] * 30,
    ]
    docs = documents(spark, rows + [(id_, "t") for id_ in range(3, 40)])
    docs = with_clashing_columns(docs).withColumn(
        "map", F.create_map(F.lit(1), "doc_id")
    )
    columns = "doc_id", F.length("text"), "row", "shard", "slot"
    baseline = assign_shards(docs, 7)
    assert_rows_equal(baseline.select("shard", "slot"), expected_shard_positions(71, 7))
    with session_options(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}
    ):
        repartitioned = assign_shards(docs.repartition(5), 7)
    assert_rows_equal(
        repartitioned.select(*columns), collect_tuples(baseline.select(*columns))
    )


def test_written_shards_are_in_slot_order(spark, tmp_path):
    sharded = assign_shards(documents(spark, [(id_, "t") for id_ in range(50)]), 2)
    write_shards(sharded, str(tmp_path / "out"))
    files = sorted((tmp_path / "out" / "shard=1").glob("*.parquet"))
    slots = [slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()]
    assert slots == list(range(25))


def test_empty_input(spark):
    assert_rows_equal(assign_shards(documents(spark, []), 3), [])
