from datetime import datetime

from askhouse.metrics import activity, inputs, tags
from tests.support import assert_rows_equal, make_df, collect_tuples

POSTS_SCHEMA = "post_type_id int, tags string, score int, creation_date timestamp_ntz"


def make_questions_df(spark, *groups):
    rows = [
        (1, tag_string, 1, datetime(2021, month, 1))
        for tag_string, month, count in groups
        for _ in range(count)
    ]
    return make_df(spark, POSTS_SCHEMA, rows)


def test_filter_posts_in_scope_applies_year_range_and_drops_nulls(spark):
    rows = [
        ("2019", 1, 1),
        ("2020", 1, 1),
        ("2021", 1, 1),
        ("", 1, 1),
        ("2021", None, 1),
    ]
    posts_df = make_df(
        spark, "year string, score int, owner_user_id int", [*rows, ("2021", 1, None)]
    )
    assert_rows_equal(inputs.filter_posts_in_scope(posts_df, since=2020), rows[1:3])
    assert_rows_equal(inputs.filter_posts_in_scope(posts_df, 2020, 2020), rows[1:2])
    assert_rows_equal(inputs.filter_posts_in_scope(posts_df), rows[:4])


def test_top_tags_require_five_uses_and_break_ties_by_byte_order(spark):
    posts_df = make_questions_df(
        spark, ("<\U0001f600a><\uff5aa><bb>", 1, 5), ("<aa>", 1, 4)
    )
    assert collect_tuples(tags.top_tags(posts_df, k=2)) == [("bb", 5), ("\uff5aa", 5)]


def test_tag_combinations_are_not_split_or_reordered(spark):
    posts_df = make_questions_df(
        spark, ("<aa><bb>", 1, 6), ("<bb><aa>", 1, 5), ("", 1, 9)
    )
    assert collect_tuples(tags.top_tag_combinations(posts_df)) == [
        ("<aa><bb>", 6),
        ("<bb><aa>", 5),
    ]


def test_trends_require_three_uses_and_sort_by_month_then_count(spark):
    posts_df = make_questions_df(
        spark, ("<aa>", 2, 3), ("<bb><bb>", 2, 2), ("<cc>", 1, 3), ("<dd>", 1, 2)
    )
    assert collect_tuples(
        tags.sort_trends(tags.trending_topics_by_month(posts_df))
    ) == [
        (1, "cc", 3, 3, 1.0, "Enero"),
        (2, "bb", 4, 4, 1.0, "Febrero"),
        (2, "aa", 3, 3, 1.0, "Febrero"),
    ]


def test_engagement_with_and_without_users_table(spark):
    users_df = make_df(spark, "id int", [(1,), (2,)])
    posts_df = make_df(spark, "owner_user_id int", [(1,), (1,), (3,)])
    events_df = make_df(spark, "user_id int", [(1,), (None,), (None,)])
    assert_rows_equal(
        activity.user_engagement(users_df, posts_df, events_df, events_df, events_df),
        [(1, 2, 1, 1, 1), (2, 0, 0, 0, 0)],
    )
    assert_rows_equal(
        activity.active_user_engagement(posts_df, events_df),
        [(1, 2, 1), (3, 1, 0), (None, 0, 2)],
    )
