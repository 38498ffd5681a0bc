from dataclasses import replace
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from askhouse.functions.dates import utc_now
from askhouse.metrics.queries import table_preview
from askhouse.model import Dataset
from askhouse.operators.schemas import SchemaError
from askhouse.plans import refresh as refresh_module
from askhouse.plans.bronze import (
    inventory,
    land,
    list_obsolete_load_folders,
    run_bronze,
)
from askhouse.plans.catalog import list_tables, preview, run_sql
from askhouse.plans.gold import replace_gold, upsert_gold
from askhouse.plans.profiles import FULL, LIGHT, VOTE_STATS
from askhouse.plans.queries import silver_posthistory_create
from askhouse.plans.refresh import refresh
from askhouse.plans.silver import load_deliveries, upsert_silver
from askhouse.settings import session_options
from askhouse.sources import Extract
from askhouse.sources.exports import Exports
from askhouse.sources.folders import scan_yearly
from askhouse.sources.urls import PublishedFiles
from askhouse.storage.files import Location
from askhouse.storage.layer import Lake
from tests.support import (
    query_archive,
    assert_rows_equal,
    make_df,
    rows_on_disk,
    collect_tuples,
)

T0 = datetime(2021, 1, 1)
T1 = datetime(2022, 4, 1)
DELIVERY_SCHEMA = "id long, v string, exported_at int, year string"


def test_bronze_load_overwrites_one_dataset_and_keeps_duplicates(spark, lake):
    df = make_df(
        spark, "Id long, ExportedAt timestamp_ntz", [(1, T0), (1, T0), (None, T1)]
    )
    for year in (2019, 2020, 2020):
        counts = land(Extract(df, [Dataset("votes", year)]), lake.bronze)
        assert counts == [(f"votes_{year}", "landed", 3)]
    land(Extract(df.limit(0), [Dataset("votes", 2019)]), lake.bronze)
    assert_rows_equal(
        inventory(spark, lake.bronze),
        [("votes_2019", "id", 0, 0, None), ("votes_2020", "id", 3, 1, T1)],
    )


def test_bronze_loads_multiple_years_in_one_pass(spark, lake):
    df = make_df(spark, "id long, file_year int", [(1, 2019), (1, 2019), (2, 2021)])
    datasets = [Dataset("votes", year) for year in (2019, 2020, 2021)]
    assert [count.num_rows for count in land(Extract(df, datasets), lake.bronze)] == [
        2,
        0,
        1,
    ]
    for dataset, expected in zip(datasets, [[(1,), (1,)], [], [(2,)]]):
        assert_rows_equal(
            spark.read.parquet(f"{lake.bronze}/{dataset.folder}"), expected
        )


def test_bronze_archives_previous_load_on_success_and_keeps_it_on_failure(spark, lake):
    datasets = [Dataset("users")]
    for num_rows in (2, 3):
        land(Extract(spark.range(num_rows), datasets), lake.bronze)
    archived_path = f"{list_obsolete_load_folders(spark, lake.bronze)[-1]}/users"
    failing_df = spark.range(9).filter(F.raise_error("download broke").isNull())
    with pytest.raises(Exception, match="download broke"):
        land(Extract(failing_df, datasets), lake.bronze)
    assert spark.read.parquet(archived_path).count() == 2
    assert_rows_equal(inventory(spark, lake.bronze), [("users", "id", 3, 3, None)])


@pytest.mark.parametrize("num_moves", [1, 2])
def test_reads_fail_after_interrupted_swap_until_dataset_is_reloaded(
    spark, lake, monkeypatch, num_moves
):
    def land_votes(year, num_rows):
        land(Extract(spark.range(num_rows), [Dataset("votes", year)]), lake.bronze)

    land_votes(2019, 1)
    [first_load_folder] = list_obsolete_load_folders(spark, lake.bronze)
    land_votes(2020, 1)
    remaining_moves = [Location.move_to] * num_moves
    with monkeypatch.context() as patched, pytest.raises(IndexError):
        patched.setattr(Location, "move_to", lambda *args: remaining_moves.pop()(*args))
        land_votes(2019, 2)
    with pytest.raises(OSError, match="votes_2019"):
        scan_yearly(spark, lake.bronze, "votes")
    obsolete_folders = list_obsolete_load_folders(spark, lake.bronze)
    assert first_load_folder in obsolete_folders and not any(
        map(rows_on_disk, obsolete_folders)
    )
    land_votes(2019, 2)
    assert_rows_equal(
        scan_yearly(spark, lake.bronze, "votes"),
        [(0, "2019"), (1, "2019"), (0, "2020")],
    )


def test_bronze_writes_nothing_when_a_source_is_missing(spark, lake, tmp_path):
    spark.range(1).write.parquet(str(tmp_path / "users.parquet"))
    profile = replace(FULL, landed=("users", "badges"))
    with pytest.raises(AnalysisException, match="badges"):
        run_bronze(PublishedFiles(spark, str(tmp_path)), lake.bronze, profile)
    assert not Path(lake.bronze).exists()


def test_silver_upsert(spark, table, any_size):
    initial = [
        (1, "a", 1, "2019"),
        (2, "old", 1, "2019"),
        (2, "b", 2, "2020"),
        (None, "n", 1, ""),
    ]
    updates = [(2, None, 3, "2021"), (3, "c", 3, "2021"), (None, "m", 3, "")] * 2
    assert upsert_silver(table, make_df(spark, DELIVERY_SCHEMA, initial), T0) == 3
    for load_time in (T1, datetime(2030, 1, 1)):
        assert (
            upsert_silver(table, make_df(spark, DELIVERY_SCHEMA, updates), load_time)
            == 3
        )
    assert upsert_silver(table, make_df(spark, DELIVERY_SCHEMA, []), T1) == 0
    assert_rows_equal(
        table.read(),
        [(*initial[0], T0), (*updates[0], T0), (*updates[1], T1), (*updates[2], T0)],
    )


@pytest.mark.parametrize(
    ("only_newer", "survivor"), [(False, "older"), (True, "newer")]
)
def test_stale_batch_overwrites_unless_only_newer_is_set(
    spark, table, only_newer, survivor
):
    upsert_silver(table, make_df(spark, DELIVERY_SCHEMA, [(1, "newer", 2, "2020")]))
    upsert_silver(
        table,
        make_df(spark, DELIVERY_SCHEMA, [(1, "older", 1, "2019")]),
        only_newer=only_newer,
    )
    assert_rows_equal(table.read().select("v"), [(survivor,)])


def test_silver_enforces_initial_schema(spark, table):
    upsert_silver(table, make_df(spark, "id long, a int, b int", [(1, 1, 1)]), T0)
    with pytest.raises(SchemaError, match="surprise"):
        upsert_silver(table, make_df(spark, "id long, surprise int", [(1, 1)]))
    with pytest.raises(SchemaError, match="lacks"):
        upsert_silver(table, make_df(spark, "a int", [(1,)]))
    upsert_silver(table, make_df(spark, "B short, ID int", [(2, 1), (2, 2)]), T1)
    assert_rows_equal(table.read(), [(1, 1, 2, T0), (2, None, 2, T1)])


def test_silver_upsert_preserves_nested_and_binary_values(spark, table, any_size):
    schema = "id int, s struct<a:int>, l array<int>, m map<string,int>, d decimal(12,2), b binary"
    unchanged_row = (1, {"a": None}, [], {"k": None}, Decimal("0.01"), b"\xff")
    old_row = (2, {"a": 1}, [1], {"x": 1}, None, b"")
    new_row = (2, None, [None], {"y": 2}, None, None)
    upsert_silver(
        table, make_df(spark, schema, [unchanged_row, unchanged_row, old_row])
    )
    upsert_silver(table, make_df(spark, schema, [new_row]))
    stored_df = table.read().drop("load_date").orderBy("id")
    assert (
        stored_df.collect()
        == make_df(spark, schema, [unchanged_row, new_row]).collect()
    )


def test_task_retries_do_not_affect_rows_or_counts(spark, lake):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    df = spark.range(100, numPartitions=2).selectExpr("id % 50 AS id", "id AS v")
    flaky_df = df.mapInArrow(fail_on_first_attempt, df.schema)
    for load_time in (T0, T1):
        counts = load_deliveries(lake.silver, {"users": flaky_df}, load_time)
        assert set(counts) == {("users", "read", 100), ("users", "deduplicated", 50)}
    assert_rows_equal(
        lake.silver.table("users").read(), [(key, key + 50, T0) for key in range(50)]
    )


def test_silver_load_fails_fast(spark, lake):
    valid_df = spark.range(3)
    failing_df = valid_df.withColumn("v", F.raise_error("bad file").cast("int"))
    with pytest.raises(Exception, match="bad file"):
        load_deliveries(
            lake.silver,
            {
                "posts": valid_df,
                "votes": failing_df,
                "users": valid_df,
                "badges": valid_df,
            },
        )
    assert [table.name for table in lake.silver.tables()] == ["posts"]


def test_incremental_upsert_writes_only_batch_rows(spark, table):
    votes_df = spark.range(5000).selectExpr(
        "id", "1 AS exported_at", "string(2019 + id % 3) AS year"
    )
    upsert_silver(table, votes_df, T0)
    batch_df = make_df(
        spark,
        "id long, exported_at int, year string",
        [(7, 2, "2021"), (-1, 2, "2019")],
    )
    upsert_silver(table, batch_df.union(batch_df), T1)
    assert rows_on_disk(table.path) == 5002
    assert_rows_equal(
        table.read().filter("id IN (7, -1)"), [(7, 2, "2021", T0), (-1, 2, "2019", T1)]
    )


def test_refresh_reads_only_selected_years_and_uses_custom_audit_columns(
    spark, lake, odd_site
):
    Path(lake.bronze, "votes_2019").mkdir(parents=True)
    Path(lake.bronze, "votes_2019", "f.parquet").write_text(
        "made unreadable for the test"
    )
    profile = replace(
        FULL, landed=("votes",), curated=("votes",), metrics=(VOTE_STATS,)
    )
    profile = replace(
        profile, silver_audit_column="curated", gold_audit_column="computed"
    )
    refresh(Exports(spark, odd_site), lake, profile, T0, years=[2021])
    assert_rows_equal(
        spark.sql("SELECT DISTINCT year, curated FROM silver.votes"), [("2021", T0)]
    )
    assert spark.table("gold.vote_stats_per_post").columns[-1] == "computed"


def test_created_table_has_full_text_and_single_load_timestamp(spark, odd_site):
    start_time = utc_now()
    stored_df = silver_posthistory_create(spark, odd_site)
    expected = query_archive(
        odd_site, "SELECT * EXCLUDE (file_year), file_year::VARCHAR FROM posthistory"
    )
    assert_rows_equal(stored_df.drop("load_date"), expected)
    [(load_time,)] = collect_tuples(stored_df.select("load_date").distinct())
    assert start_time <= load_time <= utc_now()


def test_gold_upsert_writes_shared_columns_using_target_key_name(spark, table):
    initial_df = make_df(
        spark, "user_id long, n long, kept int", [(1, 1, 7), (2, 1, 7)]
    )
    upsert_gold(table, initial_df, ["user_id"], T0, audit_column="stamp")
    metric_df = make_df(spark, "id int, n int, extra int", [(2, None, 0), (3, 5, 0)])
    assert upsert_gold(table, metric_df, ["id"], T1, audit_column="stamp") == 2
    assert table.read().columns == ["user_id", "n", "kept", "stamp"]
    assert_rows_equal(table.read(), [(1, 1, 7, T0), (2, None, 7, T0), (3, 5, None, T1)])
    with pytest.raises(SchemaError, match="No shared column"):
        upsert_gold(table, metric_df.select("extra"), ["id"])


def test_gold_rejects_duplicate_keys(spark, table):
    duplicate_keys_df = make_df(spark, "id int, n int", [(1, 1), (1, 2)])
    with pytest.raises(Exception, match="key twice"):
        upsert_gold(table, duplicate_keys_df, ["id"])
    assert not table.exists()
    upsert_gold(table, duplicate_keys_df.limit(1), ["id"], T0)
    for write_fn in (upsert_gold, replace_gold):
        with pytest.raises(Exception, match="key twice"):
            write_fn(table, duplicate_keys_df, ["id"])
    assert_rows_equal(table.read(), [(1, 1, T0)])


def test_replace_gold_drops_stale_keys(spark, table):
    upsert_gold(table, spark.range(2), ["id"], T0)
    assert replace_gold(table, spark.range(1, 3), ["id"], T1) == 2
    assert_rows_equal(table.read(), [(1, T1), (2, T1)])


def test_light_refresh_of_published_files_without_export_timestamps(
    spark, lake, tmp_path
):
    schema = "Id int, PostTypeId int, OwnerUserId int, Score int, Tags binary, CreationDate date"
    posts = [
        (post_id, 1, 9, post_id, b"<sql><c>", T0.date())
        for post_id in (1, 1, 2, 3, 4, 5)
    ]
    make_df(spark, schema, posts).write.parquet(f"{lake.bronze}/posts_2021")
    votes_df = make_df(
        spark, "Id int, PostId int, VoteTypeId int, UserId int", [(1, 1, 2, None)]
    )
    votes_df.write.parquet(f"{tmp_path}/votes/2021.parquet")

    for load_time in (T0, T1):
        counts = refresh(PublishedFiles(spark, str(tmp_path)), lake, LIGHT, load_time)
    assert {("posts", "read", 6), ("posts", "deduplicated", 5)} < set(counts)
    assert ("top_tags", "result", 1) in counts
    assert_rows_equal(
        spark.table("gold.user_engagement"), [(9, 5, 0, T0), (None, 0, 1, T0)]
    )
    assert_rows_equal(
        spark.table("gold.trending_topics_by_month"),
        [(1, "sql", 5, 15, 3.0, "Enero", T0)],
    )


@pytest.mark.parametrize("failures", [1, 2])
def test_failed_layer_is_retried_once(monkeypatch, lake, failures):
    calls = []

    def make_layer_stub(name):
        def run(*_):
            calls.append(name)
            if name == "silver" and calls.count(name) <= failures:
                raise OSError("storage is away")
            return []

        return run

    for name in ("bronze", "silver", "gold"):
        monkeypatch.setattr(refresh_module, f"run_{name}", make_layer_stub(name))
    if failures == 1:
        refresh(None, lake)
        assert calls == ["bronze", "silver", "silver", "gold"]
    else:
        with pytest.raises(OSError):
            refresh(None, lake)
        assert calls == ["bronze", "silver", "silver"]


def test_new_session_discovers_tables_in_storage(spark, lake):
    upsert_silver(
        lake.silver.table("things"),
        make_df(spark, DELIVERY_SCHEMA, [(1, "a", 1, "2020")]),
    )
    upsert_gold(lake.gold.table("totals"), spark.range(3), ["id"])
    Path(lake.gold.path, "never_committed").mkdir()
    reopened_lake = Lake.at(spark.newSession(), str(Path(lake.bronze).parent))
    assert_rows_equal(
        list_tables(reopened_lake),
        [
            ("silver", "things", "exported_at,id,load_date,v,year", 1),
            ("gold", "totals", "id,load_date", 3),
        ],
    )
    joined_df = run_sql(
        reopened_lake, "SELECT v, year FROM silver.things JOIN gold.totals USING (id)"
    )
    assert_rows_equal(joined_df, [("a", "2020")])


def test_preview(spark, odd_site):
    columns, preview_df = preview(make_df(spark, "a int, b string", [(1, "x")]), ["b"])
    assert (columns, collect_tuples(preview_df)) == (
        [("a", "int"), ("b", "string")],
        [("x",)],
    )
    preview_rows = set(collect_tuples(table_preview(spark, odd_site)))
    reference_sql = (
        "SELECT id, owner_user_id, post_type_id, score, '2021' FROM scored_posts"
    )
    assert len(preview_rows) == 5
    assert preview_rows <= set(
        query_archive(odd_site, f"{reference_sql} WHERE file_year = 2021")
    )


@pytest.mark.parametrize("chosen", [None, "gzip"])
def test_refresh_compresses_all_layers_and_restores_session_config(
    spark, lake, odd_site, chosen
):
    profile = replace(
        FULL, landed=("votes", "users"), curated=("votes",), metrics=(VOTE_STATS,)
    )
    with session_options(
        spark, {"spark.sql.parquet.compression.codec": chosen} if chosen else {}
    ):
        refresh(Exports(spark, odd_site), lake, profile)
    footers = map(pq.read_metadata, Path(lake.bronze).parent.rglob("*.parquet"))
    codecs = {
        footer.row_group(0).column(0).compression
        for footer in footers
        if footer.num_rows
    }
    assert codecs == {(chosen or "zstd").upper()}
    assert spark.conf.get("spark.sql.files.maxPartitionBytes", None) is None
