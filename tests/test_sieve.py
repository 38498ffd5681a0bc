"""Large loads avoid shuffling text columns and produce the same result as a standard upsert."""

from datetime import datetime
from functools import partial
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from askhouse.operators import sieve
from askhouse.operators.dedup import deduplicate
from askhouse.operators.upsert import UpsertSpec, upsert_rows, upsert_with_bloom_filter
from askhouse.plans.silver import upsert_silver
from askhouse.settings import ROWS_PER_SHARD, session_options
from askhouse.storage.table import Table
from tests.support import (
    assert_rows_equal,
    make_df,
    count_shuffled_rows,
    collect_tuples,
)

T0 = datetime(2021, 1, 1)
T1 = datetime(2022, 1, 1)
COMMENTS_SCHEMA = "id long, post_id long, text string, exported_at timestamp_ntz"


@pytest.fixture
def shuffled_texts(spark, monkeypatch):
    """Record the number of rows shuffled with the ``text`` column for each table write."""
    counts, original_write = [], Table._write

    def write_spy(table, df, partition_by):
        write_result = original_write(table, df, partition_by)
        replay_df = df.select("*")
        replay_df.collect()
        counts.append(count_shuffled_rows(replay_df, "text"))
        return write_result

    monkeypatch.setattr(Table, "_write", write_spy)
    options = {ROWS_PER_SHARD.key: 4, "spark.sql.autoBroadcastJoinThreshold": -1}
    with session_options(spark, options):
        yield counts


@pytest.mark.parametrize("max_words", [1, 1000])
def test_bloom_filter_upsert_matches_standard_upsert_at_any_saturation(
    spark, monkeypatch, max_words
):
    monkeypatch.setattr(sieve, "_MAX_WORDS", max_words)
    rng = Random(3)
    ids = [None, *range(80)]
    texts = [("a", None), (None, "a"), ("", "a")]
    target_rows = [(n, *rng.choice(texts), "kept", "T0") for n in [*ids[:60], 7]]
    target_df = make_df(
        spark, "id int, a string, b string, own string, stamp string", target_rows
    )
    source_rows = [(n, *rng.choice(texts)) for n in [None, *rng.choices(ids, k=80)]]
    source_df = make_df(spark, "id int, a string, b string", source_rows)
    spec = UpsertSpec(
        ["id"], partial(deduplicate, newest_by="a"), {"stamp": F.lit("T1")}
    )
    merged_df, num_keys = upsert_with_bloom_filter(
        target_df, source_df, spec, len(source_rows)
    )
    assert_rows_equal(
        merged_df, collect_tuples(upsert_rows(target_df, source_df, spec))
    )
    assert num_keys == len({n for n, *_ in source_rows})


def test_upsert_detects_change_despite_hash_collision(spark):
    schema = "id int, v array<int>"
    target_df, source_df = (
        make_df(spark, schema, [(1, v)]) for v in ([1, None], [None, 1])
    )
    assert collect_tuples(
        upsert_with_bloom_filter(target_df, source_df, UpsertSpec(["id"]), 1)[0]
    ) == [(1, [None, 1])]


def test_initial_load_shuffles_text_only_for_duplicate_ids(
    spark, table, shuffled_texts
):
    rows = [(n, 1, f"comment {n}", T1) for n in [None, *range(400)]]
    duplicates = [(None, 1, "older", T0), (5, 1, "older", T0), rows[9]]
    assert (
        upsert_silver(table, make_df(spark, COMMENTS_SCHEMA, rows + duplicates), T1)
        == 401
    )
    assert_rows_equal(table.read(), [(*row, T1) for row in rows])
    assert shuffled_texts[-1] < 40
