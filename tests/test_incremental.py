from datetime import datetime

import pytest

from askhouse.plans.gold import upsert_gold
from askhouse.plans.incremental import apply_vote_delivery
from askhouse.plans.silver import upsert_silver
from tests.support import assert_rows_equal, make_df, rows_on_disk

T0 = datetime(2021, 1, 1)
T1 = datetime(2022, 4, 1)
SCHEMA = "id long, post_id long, vote_type_id int, exported_at int"
INITIAL_VOTES = [
    (1, 10, 2, 1),
    (2, 10, 2, 1),
    (3, 11, 3, 1),
    (4, 12, 2, 1),
    (5, None, 2, 1),
]
# Pad with bookmark votes so an incremental batch is small relative to the table.
INITIAL_VOTES += [(vote_id, 12, 5, 1) for vote_id in range(100, 120)]
# Vote 2 becomes a downvote, vote 3 moves to another post, and vote 6 is neither up nor down.
INCREMENTAL_VOTES = [(2, 10, 3, 2), (3, 13, 3, 2), (3, 13, 3, 2), (6, 14, 5, 2)]
EXPECTED_COUNTS = [(10, 1, 1, 2), (12, 1, 0, 1), (13, 0, 1, 1)]


@pytest.fixture
def tables(spark, lake):
    votes_table = lake.silver.table("votes")
    stats_table = lake.gold.table("vote_stats_per_post")
    apply_vote_delivery(
        votes_table, stats_table, make_df(spark, SCHEMA, INITIAL_VOTES), T0
    )
    return votes_table, stats_table


def test_vote_updates_change_only_affected_posts(spark, tables, any_size):
    affected_df = apply_vote_delivery(
        *tables, make_df(spark, SCHEMA, INCREMENTAL_VOTES), T1
    )
    assert_rows_equal(affected_df, [(10,), (11,), (13,), (14,)])
    assert_rows_equal(
        tables[1].read(),
        [(*row, load_time) for row, load_time in zip(EXPECTED_COUNTS, [T0, T0, T1])],
    )


def test_incremental_load_writes_only_batch_votes_and_affected_posts(spark, lake):
    tables = lake.silver.table("votes"), lake.gold.table("vote_stats_per_post")
    unrelated_votes = [(vote_id, vote_id, 2, 1) for vote_id in range(1000, 1100)]
    apply_vote_delivery(
        *tables, make_df(spark, SCHEMA, INITIAL_VOTES + unrelated_votes)
    )
    counts_before = [rows_on_disk(table.path) for table in tables]
    apply_vote_delivery(*tables, make_df(spark, SCHEMA, INCREMENTAL_VOTES))
    assert [
        rows_on_disk(table.path) - count for table, count in zip(tables, counts_before)
    ] == [3, 4]


def test_replayed_and_stale_batches_leave_counts_unchanged(spark, tables):
    for rows in (INCREMENTAL_VOTES, INCREMENTAL_VOTES, INITIAL_VOTES, []):
        apply_vote_delivery(*tables, make_df(spark, SCHEMA, rows))
    assert_rows_equal(tables[1].read().drop("load_date"), EXPECTED_COUNTS)


def test_recovers_from_failure_between_silver_and_gold_writes(spark, tables):
    upsert_silver(tables[0], make_df(spark, SCHEMA, INCREMENTAL_VOTES))
    apply_vote_delivery(*tables, make_df(spark, SCHEMA, INCREMENTAL_VOTES))
    assert_rows_equal(tables[1].read().drop("load_date"), EXPECTED_COUNTS)


def test_recovers_from_external_write_to_vote_stats(spark, tables):
    upsert_gold(
        tables[1], make_df(spark, "post_id long, upvotes long", [(12, 99)]), ["post_id"]
    )
    apply_vote_delivery(*tables, make_df(spark, SCHEMA, INCREMENTAL_VOTES))
    assert_rows_equal(tables[1].read().drop("load_date"), EXPECTED_COUNTS)
