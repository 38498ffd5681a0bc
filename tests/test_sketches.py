"""Sketch estimates match the exact results within their documented error bounds."""

from collections import defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from askhouse.sketches import audiences, distributions, queries
from tests.support import query_archive, collect_tuples


@pytest.fixture(params=["site", "odd_site"])
def archive(request):
    return request.getfixturevalue(request.param)


def assert_estimates(rows, expected, relative_error):
    """Assert that each row's last value is within tolerance and all other values match exactly."""
    actual, expected = (
        {row[:-1]: row[-1] for row in table} for table in (rows, expected)
    )
    assert actual == pytest.approx(expected, rel=relative_error, abs=1)


def test_tag_askers(spark, archive):
    exact_sql = """SELECT file_year, tag, count(*), count(DISTINCT owner_user_id) FROM tagged
               WHERE owner_user_id IS NOT NULL GROUP BY ALL"""
    assert_estimates(
        collect_tuples(queries.approx_tag_askers(spark, archive)),
        query_archive(archive, exact_sql),
        0.05,
    )


def test_active_users(spark, archive):
    exact_sql = """SELECT period, count(*), count(DISTINCT user_id) FROM (
                   SELECT user_id, unnest([strftime(creation_date, '%Y-%m'),
                                           strftime(creation_date, '%Y'), 'all']) AS period
                   FROM activities) GROUP BY period"""
    actual_df = queries.approx_active_users_rollup(spark, archive)
    assert_estimates(collect_tuples(actual_df), query_archive(archive, exact_sql), 0.03)


def test_daily_sketches_stay_small_and_merge_accurately(spark):
    day = F.expr("timestampadd(DAY, id DIV 100000, TIMESTAMP_NTZ '2020-12-30')")
    df = spark.range(400_000).select(
        F.expr("id % 300000 AS user_id"), day.alias("creation_date")
    )
    sketches_df = audiences.daily_summaries(df)
    assert sketches_df.agg(F.max(F.length("users"))).first()[0] < 17_000
    expected = [
        (period, 200_000, 200_000) for period in ("2020", "2021", "2020-12", "2021-01")
    ]
    actual = collect_tuples(audiences.active_users_by_period(sketches_df))
    assert_estimates(actual, [*expected, ("all", 400_000, 300_000)], 0.03)


def test_score_quantiles(spark, archive):
    exact_sql = """SELECT file_year, post_type_id, list(score ORDER BY score) FROM posts
               WHERE score IS NOT NULL GROUP BY ALL"""
    groups = {row[:2]: row[2] for row in query_archive(archive, exact_sql)}
    rows = collect_tuples(queries.approx_score_quantiles(spark, archive))
    assert {row[:2]: row[2] for row in rows} == {
        key: len(scores) for key, scores in groups.items()
    }
    for year, post_type_id, n, *estimates in rows:
        for p, estimate in zip((0.5, 0.9, 0.99), estimates):
            ranks = [
                i
                for i, score in enumerate(groups[year, post_type_id], 1)
                if score == estimate
            ]
            assert min(abs(rank - p * n) for rank in ranks) <= 0.001 * n + 1


def assert_heavy_hitters(rows, expected, min_share):
    """Check recall and error bounds, given two lists of (group, item, count, group total) rows."""
    actual, expected = (
        {row[:2]: row[2:] for row in table} for table in (rows, expected)
    )
    assert {
        key for key, (n, total) in expected.items() if n >= min_share * total
    } <= actual.keys()
    for key, (estimate, total) in actual.items():
        assert total == expected[key][1]
        assert expected[key][0] >= min_share / 2 * total
        assert 0 <= estimate - expected[key][0] <= min_share / 4 * total


def test_hot_posts(spark, archive):
    exact_sql = """SELECT file_year, post_id, count(*), sum(count(*)) OVER (PARTITION BY file_year)
               FROM raw_votes WHERE post_id IS NOT NULL GROUP BY 1, 2"""
    actual = collect_tuples(queries.approx_hot_posts(spark, archive))
    assert_heavy_hitters(actual, query_archive(archive, exact_sql), 0.001)


def test_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    item = F.expr("if(id % 2 = 0, -id, floor(exp(pmod(hash(id), 7000) / 1000)))")
    df = spark.range(100_000, numPartitions=7).select(
        F.lit(1).alias("g"), item.alias("item")
    )
    expected = collect_tuples(
        df.groupBy("g", "item").count().withColumn("total", F.lit(100_000))
    )
    assert_heavy_hitters(
        collect_tuples(distributions.heavy_hitters(df, "g", "item", 0.01)),
        expected,
        0.01,
    )


def test_audience_overlap(spark, archive):
    top_tags_sql = (
        "SELECT tag FROM tagged GROUP BY tag ORDER BY count(*) DESC, tag LIMIT 50"
    )
    tag_users_sql = """SELECT tag, owner_user_id FROM tagged
                 UNION SELECT tag, a.owner_user_id
                 FROM tagged q JOIN answers a ON a.parent_id = q.id"""
    users_by_tag = defaultdict(set)
    for tag, user_id in query_archive(archive, tag_users_sql):
        users_by_tag[tag] |= {user_id} - {None}
    tags = sorted(
        (tag for (tag,) in query_archive(archive, top_tags_sql)), key=str.encode
    )
    expected = {
        (a, b): len(users_by_tag[a] & users_by_tag[b])
        / max(len(users_by_tag[a] | users_by_tag[b]), 1)
        for a, b in combinations(tags, 2)
    }
    actual = {
        row[:2]: row[2]
        for row in collect_tuples(queries.approx_tag_audience_overlap(spark, archive))
    }
    assert actual == pytest.approx(expected, abs=0.05)


def test_overlap_of_large_and_empty_audiences(spark):
    tags_expr = """CASE WHEN id < 0 THEN '<xx><yy>' WHEN id < 30000 THEN '<aa>'
                   WHEN id < 60000 THEN '<aa><bb>' ELSE '<bb>' END AS tags"""
    posts_df = spark.range(-1, 90_000).selectExpr(
        "id",
        "1 AS post_type_id",
        "0L AS parent_id",
        "nullif(id, -1) AS owner_user_id",
        tags_expr,
    )
    actual = {
        row[:2]: row[2]
        for row in collect_tuples(audiences.estimate_audience_overlap(posts_df))
    }
    expected = dict.fromkeys(combinations(["aa", "bb", "xx", "yy"], 2), 0.0) | {
        ("aa", "bb"): 1 / 3
    }
    assert actual == pytest.approx(expected, abs=0.03)
