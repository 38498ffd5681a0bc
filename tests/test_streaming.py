"""Streaming job tests that restart for each file and replay the last batch to simulate a crash."""

from datetime import datetime, timedelta
from pathlib import Path

import pytest

from askhouse.model import Dataset
from askhouse.plans.bronze import land
from askhouse.plans.silver import upsert_silver
from askhouse.settings import STATE_PARTITIONS, session_options
from askhouse.sources import Extract
from askhouse.sources.folders import scan_static, scan_yearly
from askhouse.streaming.arrivals import export_schema
from askhouse.streaming.jobs import STREAM_JOBS, start_stream_job
from askhouse.streaming.repeats import deduplicate_stream
from askhouse.streaming.votes import daily_route_counts
from tests.support import assert_rows_equal, make_df, rows_on_disk

MONDAY = datetime(2021, 3, 1)


def at(**offset):
    return MONDAY + timedelta(**offset)


def make_export_row(record_id, day, **values):
    return {"id": record_id, "exported_at": at(days=day), "file_year": 2021, **values}


@pytest.fixture
def feed(spark, lake, tmp_path):
    def run(job, *batches, checkpoint="checkpoint", partitions=2):
        table, checkpoint = STREAM_JOBS[job].table, tmp_path / checkpoint

        def run_to_completion():
            start_stream_job(
                job, str(tmp_path), lake, str(checkpoint)
            ).awaitTermination()

        with session_options(spark, {STATE_PARTITIONS.key: partitions}):
            for rows in batches:
                batch_df = make_df(spark, export_schema(table), rows).coalesce(1)
                batch_df.write.parquet(f"{tmp_path}/{table}", "append")
                run_to_completion()
            Path(checkpoint, "commits", str(len(batches) - 1)).unlink()
            Path(checkpoint, "commits", f".{len(batches) - 1}.crc").unlink()
            run_to_completion()

    return run


def test_deduplication_is_null_safe(spark):
    rows = [(1, None, "a"), (1, MONDAY, None), (None, None, "b"), (0, None, "c")]
    duplicated_df = make_df(spark, "id long, time timestamp_ntz, v string", rows * 50)
    assert_rows_equal(deduplicate_stream(duplicated_df, ["id", "time"]), rows)


def test_bronze_stream_deduplicates_versions_and_supports_batch_reads(
    spark, lake, feed
):
    first = make_export_row(1, 0, text="a")
    second = make_export_row(1, 900, file_year=2020)
    feed("bronze-comments", [second, second], [first, second, make_export_row(2, -900)])
    bronze_df = scan_yearly(spark, lake.bronze, "comments").select("id", "text", "year")
    assert_rows_equal(
        bronze_df, [(1, "a", "2021"), (1, None, "2020"), (2, None, "2021")]
    )
    assert scan_yearly(spark, lake.bronze, "comments", [2020]).count() == 1


def test_batch_loads_and_a_stream_share_a_bronze_table(spark, lake, feed):
    def land_badges(*ids):
        df = make_df(
            spark,
            export_schema("badges"),
            [make_export_row(badge_id, 0) for badge_id in ids],
        )
        land(Extract(df, [Dataset("badges")]), lake.bronze)

    land_badges(1, 2)
    feed("bronze-badges", [make_export_row(3, 0)])
    assert_rows_equal(
        scan_static(spark, lake.bronze, "badges").select("id"), zip([1, 2, 3])
    )
    land_badges(4)
    assert_rows_equal(
        scan_static(spark, lake.bronze, "badges").select("id"), zip([3, 4])
    )


def test_silver_keeps_latest_version_regardless_of_arrival_order(spark, lake, feed):
    feed(
        "silver-posts",
        [make_export_row(1, 5, title="new"), make_export_row(2, 1, title="old")],
        [make_export_row(1, 1, title="old"), make_export_row(2, 5, file_year=2020)],
    )
    silver_df = spark.table("silver.posts").select("id", "title", "year")
    assert_rows_equal(silver_df, [(1, "new", "2021"), (2, None, "2020")])


def make_vote(vote_id, day, post_id, vote_type_id, **values):
    return make_export_row(
        vote_id, day, post_id=post_id, vote_type_id=vote_type_id, **values
    )


def test_vote_counts_reflect_vote_type_and_post_id_updates(lake, feed):
    feed(
        "vote-stats",
        [make_vote(1, 1, 10, 2), make_vote(2, 1, 11, 2), make_vote(3, 5, 10, 3)],
        [
            make_vote(1, 2, 10, 3),
            make_vote(2, 2, 12, 2),
            make_vote(3, 1, 13, 2),
            make_vote(4, 1, None, 2),
        ],
    )
    counts_df = lake.gold.table("vote_stats_per_post").read().drop("load_date")
    assert_rows_equal(counts_df, [(10, 0, 2, 2), (12, 1, 0, 1)])


def test_votes_are_routed_as_late_only_after_72_hours(spark, lake, feed):
    on_time_vote = make_export_row(1, 3, creation_date=MONDAY)
    before_cutoff = at(microseconds=-1)
    feed(
        "vote-routes",
        [on_time_vote, make_export_row(2, 3, creation_date=before_cutoff)],
        [on_time_vote, make_export_row(3, 3)],
    )
    day = at(days=3).date()
    assert_rows_equal(
        daily_route_counts(spark.read.parquet(f"{lake.bronze}/routed_votes")),
        [
            (day, "on_time", 2, MONDAY),
            (day, "late", 1, before_cutoff),
            (day, "undated", 1, None),
        ],
    )


def test_votes_are_labelled_exactly_once(spark, lake, feed, any_size):
    schema = "id long, post_type_id int, parent_id long, owner_user_id long"
    unrelated_posts = [(post_id, 1, None, 9) for post_id in range(100, 120)]
    posts_df = make_df(
        spark,
        schema,
        [(10, 1, 5, 7), (11, 2, 10, None), (12, 5, 10, 8), *unrelated_posts],
    )
    upsert_silver(lake.silver.table("posts"), posts_df)
    feed(
        "vote-labels",
        [make_vote(1, 1, 10, 2), make_vote(2, 1, 99, 3), make_vote(3, 1, 10, 5)],
        [make_vote(3, 1, 10, 5)],
        [make_vote(1, 1, 10, 2), make_vote(1, 2, 11, 2), make_vote(4, 1, 12, 2)],
    )
    labelled_df = lake.gold.table("labelled_votes").read()
    assert_rows_equal(
        labelled_df.select("vote_id", "post_found", "author_id", "question_id"),
        [
            (1, True, 7, 10),
            (1, True, None, 10),
            (2, False, None, None),
            (4, True, 8, None),
        ],
    )


def make_question(post_id, creation_date, tags=None, day=1):
    return make_export_row(
        post_id, day, post_type_id=1, creation_date=creation_date, tags=tags
    )


def test_tag_windows_count_distinct_questions(lake, feed):
    undated_question = make_question(5, None, "<go>")
    feed(
        "tag-windows",
        [
            make_question(1, MONDAY, "<go><go>"),
            make_question(2, at(days=7), "<go>"),
            undated_question,
        ],
        [
            make_question(1, at(hours=1), "<go>", day=2),
            make_question(3, at(days=14, seconds=-1), "<go><xx>"),
        ],
    )
    windows_df = lake.gold.table("tag_windows").read().drop("load_date")
    assert_rows_equal(windows_df, [(at(weeks=week), "go", 3) for week in (-2, -1, 0)])


def test_answers_join_to_questions_regardless_of_arrival_order(spark, lake, feed):
    asked_at = at(hours=23)
    delays = [
        timedelta(0),
        timedelta(1),
        timedelta(1, microseconds=1),
        timedelta(microseconds=-1),
    ]
    answers = [
        make_export_row(
            answer_id, 1, post_type_id=2, parent_id=1, creation_date=asked_at + delay
        )
        for answer_id, delay in enumerate(delays, 10)
    ]
    feed(
        "quick-answers",
        answers[1:],
        [make_question(1, asked_at), make_question(1, asked_at, day=2), *answers],
    )
    assert_rows_equal(
        spark.read.parquet(f"{lake.gold.path}/quick_answers"),
        [(1, asked_at, 10, asked_at), (1, asked_at, 11, asked_at + timedelta(1))],
    )


def test_answers_in_the_same_hour_are_distributed_across_tasks(spark, lake, feed):
    answers = [
        make_export_row(
            answer_id,
            1,
            post_type_id=2,
            parent_id=1,
            creation_date=at(seconds=answer_id),
        )
        for answer_id in range(2, 2002)
    ]
    feed("quick-answers", [make_question(1, MONDAY), *answers], partitions=16)
    pairs_df = spark.read.parquet(f"{lake.gold.path}/quick_answers")
    rows_per_file = [
        count for _, count in pairs_df.groupBy("_metadata.file_name").count().collect()
    ]
    assert sum(rows_per_file) == 2000 and max(rows_per_file) < 600


def comment(comment_id, minutes, user_id=7):
    return make_export_row(
        comment_id, 1, user_id=user_id, creation_date=at(minutes=minutes)
    )


def test_late_comment_merges_two_sessions(lake, feed, any_size):
    feed(
        "comment-sessions",
        [
            comment(1, 0),
            comment(2, 60),
            comment(3, 91),
            comment(4, 0, 8),
            comment(5, 0, None),
        ],
        [comment(6, 30), comment(7, 30), comment(1, 0)],
    )
    assert_rows_equal(
        lake.gold.table("comment_sessions").read(),
        [
            (7, MONDAY, at(hours=1), 4),
            (7, at(minutes=91), at(minutes=91), 1),
            (8, MONDAY, MONDAY, 1),
        ],
    )


@pytest.mark.parametrize(
    ("job", "table", "make", "num_stored", "num_changed"),
    [
        ("silver-comments", "silver/comments", lambda n: comment(n, 0), 90, 1),
        (
            "vote-stats",
            "gold/vote_stats_per_post",
            lambda n: make_vote(n, 1, n % 30, 2),
            30,
            1,
        ),
        (
            "comment-sessions",
            "gold/comment_sessions",
            lambda n: comment(n, 60 * n),
            90,
            1,
        ),
        (
            "tag-windows",
            "gold/tag_windows",
            lambda n: make_question(n, MONDAY, f"<t{n % 30}>"),
            120,
            4,
        ),
    ],
)
def test_small_batch_has_bounded_write_amplification(
    tmp_path, feed, job, table, make, num_stored, num_changed
):
    feed(job, [make(record_id) for record_id in range(90)], [make(90)])
    num_written = rows_on_disk(f"{tmp_path}/lake/{table}") - num_stored
    assert num_changed <= num_written <= 2 * num_changed


def test_table_rejects_writes_from_a_different_checkpoint(lake, feed):
    feed("comment-sessions", [comment(1, 0)])
    with pytest.raises(Exception, match="another checkpoint"):
        feed("comment-sessions", [comment(2, 0)], checkpoint="fresh")
    assert_rows_equal(
        lake.gold.table("comment_sessions").read(), [(7, MONDAY, MONDAY, 1)]
    )


def test_running_stream_processes_new_files_and_cleans_up_scratch(
    spark, lake, tmp_path
):
    def write_input_file(*rows):
        batch_df = make_df(spark, export_schema("comments"), rows).coalesce(1)
        batch_df.write.parquet(f"{tmp_path}/comments", "append")

    scratch_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    paths_before = set(scratch_dir.iterdir())
    write_input_file(comment(1, 0))
    query = start_stream_job(
        "comment-sessions", str(tmp_path), lake, f"{tmp_path}/ck", "1 second"
    )
    try:
        query.processAllAvailable()
        write_input_file(comment(1, 0), comment(2, 10))
        query.processAllAvailable()
    finally:
        query.stop()
    assert_rows_equal(
        lake.gold.table("comment_sessions").read(), [(7, MONDAY, at(minutes=10), 2)]
    )
    assert set(scratch_dir.iterdir()) == paths_before
