"""Edge cases for the reports, checked against hand-computed results."""

from datetime import date, datetime, timedelta

import pytest

from askhouse.analytics import history, posts, tags, users
from askhouse.operators.changes import build_validity_periods
from askhouse.quality.deliveries import detect_volume_anomalies
from askhouse.quality.integrity import audit_foreign_keys
from askhouse.settings import session_options
from askhouse.streaming.arrivals import export_schema
from tests.support import (
    assert_rows_equal,
    executed_plan_nodes,
    make_df,
    collect_tuples,
)


def day(day_number, **offset):
    return datetime(2021, 1, 1) + timedelta(day_number - 1, **offset)


@pytest.fixture
def rows_of(spark):
    return lambda table, *rows: make_df(spark, export_schema(table), rows)


def make_question(post_id, **values):
    return {"id": post_id, "post_type_id": 1, **values}


def make_answer(post_id, parent_id, **values):
    return {"id": post_id, "post_type_id": 2, "parent_id": parent_id, **values}


def test_thread_facts(rows_of):
    posts_df = rows_of(
        "posts",
        make_question(1, owner_user_id=7, accepted_answer_id=12),
        make_question(2, accepted_answer_id=12),
        make_answer(10, 1, owner_user_id=7),
        make_answer(11, 1, score=-5),
        make_answer(12, 1, score=-5, owner_user_id=8),
        make_answer(13, 99, score=1),
    )
    comments_df = rows_of(
        "comments",
        {"id": 1, "post_id": 11, "user_id": 9},
        {"id": 2, "post_id": 1},
        {"id": 3, "post_id": 13, "user_id": 6},
    )
    votes_df = rows_of(
        "votes", {"post_id": 12, "vote_type_id": 3}, {"post_id": 1, "vote_type_id": 5}
    )
    assert_rows_equal(
        posts.build_thread_facts(posts_df, comments_df, votes_df),
        [(1, 3, 11, True, 2, 0, 1, 3), (2, 0, None, False, 0, 0, 0, 0)],
    )


def test_answer_times_ignore_answers_created_before_the_question(rows_of):
    posts_df = rows_of(
        "posts",
        make_question(1, tags="<aa><aa>", creation_date=day(2)),
        make_question(2, tags="<aa><bb>", creation_date=day(2)),
        make_answer(10, 1, creation_date=day(1)),
        make_answer(11, 1, creation_date=day(2, seconds=1.5)),
        make_answer(12, 2),
    )
    assert_rows_equal(
        tags.compute_answer_times(posts_df),
        [("aa", 2, 1, 1.5, 1.5), ("bb", 1, 0, None, None)],
    )


def test_forecast_counts_months_without_questions_as_zero(rows_of):
    questions = [make_question(n, tags="<aa>", creation_date=day(60)) for n in range(6)]
    forecast_df = tags.forecast_volume(
        rows_of("posts", make_question(9, creation_date=day(1)), *questions)
    )
    assert collect_tuples(forecast_df) == [("aa", 6, 3.0, 8.0)]
    assert collect_tuples(tags.forecast_volume(rows_of("posts", *questions))) == [
        ("aa", 6, 0.0, 6.0)
    ]


def test_rename_detection_requires_exactly_one_replaced_tag(rows_of):
    versions = [
        make_question(post_id, tags=tag_string, exported_at=day(day_number))
        for post_id, tag_history in {
            1: ["<old><xx>", "<xx><new>"],
            2: ["<old>", "<old>", "<new>"],
            3: ["<old>", "<new><yy>"],
            4: ["<old>", None, "<new>"],
        }.items()
        for day_number, tag_string in enumerate(tag_history, 1)
    ]
    renames_df = tags.detect_renames(rows_of("posts", *versions * 2), min_count=2)
    assert_rows_equal(renames_df, [("old", "new", 2, day(2), day(3))])


def test_closed_periods_ignore_redundant_close_and_reopen_events(rows_of):
    event_specs = [(11, 1), (10, 2), (10, 3), (11, 4), (10, 4), (11, 4), (10, 5)]
    events = [
        {
            "id": n,
            "post_id": 1,
            "post_history_type_id": type_id,
            "creation_date": day(d),
            "user_id": n,
        }
        for n, (type_id, d) in enumerate(event_specs)
    ]
    assert_rows_equal(
        history.find_closed_periods(rows_of("posthistory", *events)),
        [(1, 1, day(2), 1, day(4)), (1, 2, day(4), 4, day(4)), (1, 3, day(5), 6, None)],
    )


def test_rolling_windows_cover_exactly_7_and_28_days(rows_of):
    activities = [(1, 1), (1, 1), (2, 7), (2, 8), (3, 28), (3, 29)]
    votes_df = rows_of(
        "votes",
        *({"user_id": user_id, "creation_date": day(d)} for user_id, d in activities)
    )
    expected = {1: (1, 1, 1), 7: (1, 2, 2), 8: (1, 1, 2), 28: (1, 1, 3), 29: (1, 1, 2)}
    assert_rows_equal(
        users.count_rolling_active_users(
            rows_of("posts"), rows_of("comments"), votes_df
        ),
        [
            (date(2021, 1, day_number), *counts)
            for day_number, counts in expected.items()
        ],
    )


def test_badge_awarded_at_posting_time_is_included(rows_of):
    questions = [
        make_question(n, owner_user_id=7, creation_date=day(n)) for n in (1, 2)
    ]
    badge_specs = [(5, "a", day(2)), (6, "", day(2)), (7, None, day(1)), (8, "b", None)]
    badges = [
        {"id": badge_id, "user_id": 7, "name": name, "award_date": award_date}
        for badge_id, name, award_date in badge_specs
    ]
    result_df = users.get_badges_at_posting(
        rows_of("posts", *questions), rows_of("badges", *badges)
    )
    assert_rows_equal(result_df, [(1, 7, 0, None), (2, 7, 2, "")])


def test_reverted_value_starts_a_new_validity_period(spark):
    versions = [(1, 1, None), (1, 2, None), (1, 3, 5), (1, 3, 5), (1, 4, None)]
    periods_df = build_validity_periods(
        make_df(spark, "id int, at int, v int", versions), "id", "at", ["v"]
    )
    assert_rows_equal(
        periods_df, [(1, 1, None, 1, 3), (1, 2, 5, 3, 4), (1, 3, None, 4, None)]
    )


def test_volume_anomalies(rows_of):
    daily_counts = [100, 100, 100, 100, 0, 100, 20, 250, 301]
    votes = [
        {"exported_at": day(n)}
        for n, count in enumerate(daily_counts, 1)
        for _ in range(count)
    ]
    sparse_users_df = rows_of("users", {"exported_at": day(1)}, {"exported_at": day(3)})
    assert_rows_equal(
        detect_volume_anomalies(
            {"votes": rows_of("votes", *votes), "users": sparse_users_df}
        ),
        [
            ("votes", date(2021, 1, 5), 0, 100.0, "missing"),
            ("votes", date(2021, 1, 7), 20, 100.0, "thin"),
            ("votes", date(2021, 1, 9), 301, 100.0, "surge"),
        ],
    )


def test_foreign_key_audit_parallelism_matches_shuffle_partitions(spark):
    votes_df = spark.range(0, 600, 1, 1).selectExpr(
        "id", "nullif(id % 6, 0) AS post_id"
    )
    tables = {"votes": votes_df, "posts": spark.range(0, 4, 1, 1)}
    with session_options(spark, {"spark.sql.shuffle.partitions": 24}):
        audit_df = audit_foreign_keys(tables, {"votes": {"post_id": "posts"}})
        assert_rows_equal(audit_df, [("votes.post_id", 600, 100, 200, 2)])
    shuffles = (
        node for node in executed_plan_nodes(audit_df) if node.nodeName() == "Exchange"
    )
    key_shuffles = [
        node for node in shuffles if "target" in node.outputPartitioning().toString()
    ]
    assert [node.numMappers() for node in key_shuffles] == [24]
