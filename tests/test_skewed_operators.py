"""Skew-aware operators match brute-force reference implementations."""

from collections import Counter, defaultdict
from datetime import datetime, timedelta
from itertools import combinations
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from askhouse.operators.joins import salted_join
from askhouse.operators.pairs import Baskets
from askhouse.operators.quantiles import exact_quantiles
from askhouse.operators.ranking import rank_by_count
from askhouse.operators.sessions import merge_sessions
from askhouse.operators.skew import HotKeys
from askhouse.operators.timeline import (
    Timeline,
    following,
    max_before,
    number_rows,
    previous,
    sum_before,
)
from askhouse.settings import ROWS_PER_SHARD, session_options
from tests.support import assert_rows_equal, make_df, collect_tuples

START = datetime(2020, 1, 1)


def test_salting_distributes_hot_key_evenly(spark):
    df = spark.range(300_000).withColumn("key", F.expr("if(id < 100000, -1, id)"))
    with session_options(spark, {ROWS_PER_SHARD.key: "10000"}):
        hot_keys = HotKeys.find(df, "key", "id")
    shard_sizes_df = hot_keys.scatter(df, "id").groupBy(*hot_keys.join_columns).count()
    assert shard_sizes_df.agg(F.max("count")).first()[0] < 13_000
    assert hot_keys.replicate(df.filter("key >= 0")).count() == 200_000


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_standard_join(spark, as_if_large, how):
    keys = [1] * 30 + [None] * 20 + [9] * 10 + [2, 3, 8]
    df = make_df(spark, "id int, key int", enumerate(keys))
    lookup_df = make_df(
        spark, "key int, v string", [(1, "a"), (1, "b"), (2, None), (None, "n")]
    )
    assert_rows_equal(
        salted_join(df, lookup_df, "key", "id", how),
        collect_tuples(df.join(lookup_df, "key", how)),
    )


def test_timeline(spark, any_size):
    rng = Random(1)
    rows = [
        (
            rng.choice([0, rng.randrange(60)]),
            START + timedelta(minutes=rng.randrange(40) * 25),
            event_id,
            rng.choice([None, None, rng.randrange(100)]),
        )
        for event_id in range(200)
    ]
    expected = []
    for row in rows:
        earlier = sorted(
            other for other in rows if other[0] == row[0] and other[:3] < row[:3]
        )
        later = sorted(
            other for other in rows if other[0] == row[0] and other[:3] > row[:3]
        )
        values = [other[3] for other in earlier if other[3] is not None]
        adjacent_ids = earlier[-1][2] if earlier else None, (
            later[0][2] if later else None
        )
        expected.append((*row, *adjacent_ids, sum(values), max(values, default=None)))

    events_df = make_df(spark, "key int, time timestamp_ntz, id int, v int", rows)
    annotated_df = Timeline.of(events_df, "key", ["time", "id"]).annotate(
        events_df,
        before=previous(F.col("id")),
        after=following(F.col("id")),
        total=sum_before(F.col("v")),
        peak=max_before(F.col("v")),
    )
    assert_rows_equal(annotated_df, expected)


def test_timeline_splits_hot_key_with_identical_timestamps(spark):
    df = spark.range(300_000).selectExpr(
        "if(id < 100000, -1, id) AS key", "0 AS time", "id"
    )
    with session_options(spark, {ROWS_PER_SHARD.key: "10000"}):
        timeline = Timeline.of(df, "key", ["time", "id"])
    slice_sizes_df = timeline.sliced(df).groupBy("key", "_slice").count()
    assert slice_sizes_df.agg(F.max("count")).first()[0] < 10_000
    running_counts_df = timeline.annotate(df, earlier=sum_before(F.lit(1)))
    assert running_counts_df.filter("earlier = if(key = -1, id, 0)").count() == 300_000


def test_merges_nested_sessions_and_sessions_at_the_gap_limit(spark, any_size):
    def make_sessions(*intervals):
        return [
            (
                key,
                START + timedelta(minutes=start),
                START + timedelta(minutes=end),
                num_events,
            )
            for key, start, end, num_events in intervals
        ]

    rows = make_sessions((1, 0, 300, 5), (1, 0, 0, 1), (1, 70, 70, 1), (1, 330, 330, 1))
    rows += make_sessions((1, 361, 361, 1), (2, 5, 5, 1))
    schema = "user int, session_start timestamp_ntz, session_end timestamp_ntz, n long"
    assert_rows_equal(
        merge_sessions(
            make_df(spark, schema, rows), "user", "n", timedelta(minutes=30)
        ),
        make_sessions((1, 0, 330, 8), (1, 361, 361, 1), (2, 5, 5, 1)),
    )


def test_exact_quantiles(spark, any_size):
    rng = Random(2)
    groups = {
        "single": [4.5],
        "equal": [7.0] * 50,
        "close": [1000 + rng.random() for _ in range(201)],
        "wide": [
            0.0,
            *(rng.uniform(-1, 1) * 10 ** rng.randrange(12) for _ in range(99)),
        ],
    }
    rows = [
        (name, value) for name, values in groups.items() for value in [*values, None]
    ]
    probabilities = {"least": 0.0, "median": 0.5, "p90": 0.9, "most": 1.0}
    result_df = exact_quantiles(
        make_df(spark, "g string, v double", rows), "g", "v", probabilities
    )
    assert {name: values for name, *values in result_df.collect()} == {
        name: pytest.approx(
            list(np.quantile(values, list(probabilities.values()))), rel=1e-12
        )
        for name, values in groups.items()
    }


def test_frequent_pairs_with_an_oversized_basket(spark, any_size):
    rng = Random(3)
    baskets = [rng.sample(range(16), rng.choice([0, 1, 3, 3, 14])) for _ in range(40)]
    baskets += [baskets[0], [1, 2], [2, 1], list(range(400))]
    counts = Counter(
        pair for basket in baskets for pair in combinations(sorted(basket), 2)
    )
    df = make_df(spark, "tags array<int>", [(basket,) for basket in [*baskets, None]])
    expected = [(*pair, n) for pair, n in counts.items() if n >= 8]
    assert_rows_equal(Baskets(df, "tags").frequent_pairs(8), expected)


def test_ranks_and_row_numbers(spark, any_size):
    rng = Random(4)
    rows = [(rng.randrange(3), rng.randrange(1, 6), key) for key in range(80)]
    counts_df = make_df(spark, "g int, n long, key int", rows)
    counts_by_group = defaultdict(list)
    for group, n, _ in rows:
        counts_by_group[group].append(n)
    assert_rows_equal(
        rank_by_count(counts_df, "g", "n", "rank"),
        [
            (g, n, key, 1 + sum(other > n for other in counts_by_group[g]))
            for g, n, key in rows
        ],
    )
    numbered_df = number_rows(counts_df, ["g", "n", "key"], "number")
    assert_rows_equal(
        numbered_df,
        [(*row, row_number) for row_number, row in enumerate(sorted(rows), 1)],
    )
