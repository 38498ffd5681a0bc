from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from askhouse.operators.upsert import UpsertSpec
from askhouse.settings import PATCH_PERCENT, session_options
from askhouse.storage import table as table_module
from askhouse.storage.layer import Layer
from askhouse.storage.scratch import (
    materialize_and_count,
    scratch_folder,
    scratch_scope,
)
from askhouse.storage.table import Table
from tests.support import assert_rows_equal, make_df, rows_on_disk

SCHEMA = "id long, year string, v string"
ROWS = [(1, "2019", "a"), (2, "2020", "b"), (None, "2021", "c"), (4, "2021", "d")]
# Filler rows, so that changes to ROWS affect only a small fraction of the table.
BULK_ROWS = [(key, "2019", "bulk") for key in range(100, 120)]


def upsert(table, rows):
    table.merge(make_df(table.spark, SCHEMA, rows), UpsertSpec(["id"], probe_keys=True))


def test_missing_table(table):
    assert not table.exists()
    with pytest.raises(FileNotFoundError):
        table.read()


def test_reads_are_snapshot_isolated(spark, table):
    table.replace(make_df(spark, SCHEMA, ROWS), "year")
    snapshot_df = table.read()
    table.replace(make_df(spark, "other int", [(1,)]))
    assert_rows_equal(snapshot_df, ROWS)
    assert_rows_equal(table.read(version=1), ROWS)
    assert_rows_equal(Table(spark.newSession(), table.path).read(), [(1,)])


def test_small_changes_are_written_incrementally_and_visible_via_catalog(spark, lake):
    table = lake.silver.table("patched")
    table.replace(make_df(spark, SCHEMA, ROWS + BULK_ROWS), "year")
    changed_rows = [(2, "2022", "moved"), (None, "2021", None), (5, "2019", "new")]
    upsert(table, [(2, "2020", "first change")])
    upsert(table, changed_rows)
    table.remove(make_df(spark, "id long", [(4,), (5,), (5,)]))
    assert rows_on_disk(table.path) == len(ROWS + BULK_ROWS) + 6
    for df in (table.read(), spark.table("silver.patched")):
        assert_rows_equal(df, [ROWS[0], *changed_rows[:2], *BULK_ROWS])


def test_patches_are_merged_at_count_limit_and_compacted_at_size_limit(
    spark, table, monkeypatch
):
    monkeypatch.setattr(table_module, "_MAX_PATCHES", 2)
    table.replace(make_df(spark, SCHEMA, BULK_ROWS), "year")
    table.remove(make_df(spark, "id long", [(100,)]))
    for row in ROWS[:2]:
        upsert(table, [row])
    assert len(table.version().patches) == 1
    with session_options(spark, {PATCH_PERCENT.key: 20}):
        table.patch(["id"], make_df(spark, SCHEMA, ROWS[2:]))
    assert not table.version().patches
    assert_rows_equal(table.read(), ROWS + BULK_ROWS[1:])


def test_bulk_delete_writes_only_remaining_rows(spark, table):
    table.replace(make_df(spark, SCHEMA, ROWS + BULK_ROWS), "year")
    upsert(table, [(1, "2019", "changed")])
    num_rows_before = rows_on_disk(table.path)
    table.remove(make_df(spark, SCHEMA, ROWS[2:] + BULK_ROWS).select("id"))
    assert_rows_equal(table.read(), [(1, "2019", "changed"), ROWS[1]])
    assert rows_on_disk(table.path) == num_rows_before + 2


def test_delete_by_different_key_and_append_respect_existing_patches(spark, table):
    table.replace(make_df(spark, SCHEMA, ROWS + BULK_ROWS))
    upsert(table, [(1, "2019", "b")])
    table.remove(make_df(spark, "v string", [("b",)]))
    table.append(make_df(spark, SCHEMA, [(9, "2020", "b")]))
    assert_rows_equal(table.read(), [*ROWS[2:], *BULK_ROWS, (9, "2020", "b")])


def test_special_characters_in_paths_and_partition_values(spark, tmp_path, as_if_large):
    layer = Layer(spark, "odd_layer", f"{tmp_path}/it's a=b+c")
    table = layer.table("things")
    rows = [(1, "", "a"), (2, "0020", "b"), (3, "a b/c=d+%", "c"), (4, "a,b", "d")]
    table.replace(make_df(spark, SCHEMA, rows + BULK_ROWS), "year")
    changed_rows = [(key, year, "changed") for key, year, _ in rows]
    upsert(table, changed_rows)
    assert_rows_equal(table.read(), changed_rows + BULK_ROWS)
    assert_rows_equal(spark.table("odd_layer.things"), changed_rows + BULK_ROWS)


def test_sql_year_filter_prunes_partitions(spark, lake):
    table = lake.silver.table("yearly")
    table.replace(make_df(spark, SCHEMA, ROWS), "year")
    for file in Path(table.path).glob("*/year=2021/*.parquet"):
        file.write_text("made unreadable for the test")
    assert_rows_equal(
        spark.sql("SELECT * FROM silver.yearly WHERE year <= '2020'"), ROWS[:2]
    )


@pytest.mark.parametrize("partition_by", [None, "year"])
def test_empty_table_preserves_schema(spark, lake, any_size, partition_by):
    table = lake.silver.table("nothing")
    empty_df = make_df(spark, SCHEMA, [])
    table.replace(empty_df, partition_by)
    for df in (table.read(), spark.table("silver.nothing")):
        assert (df.dtypes, df.count()) == (empty_df.dtypes, 0)
    upsert(table, ROWS)
    upsert(table, [])
    assert_rows_equal(table.read(), ROWS)


def test_failed_write_leaves_table_unchanged_and_is_listed_as_obsolete(spark, table):
    table.replace(spark.range(3))
    failing_expr = F.when(F.col("id") < 90, F.col("id")).otherwise(
        F.raise_error("disk on fire")
    )
    with pytest.raises(Exception, match="disk on fire"):
        table.replace(
            spark.range(100, numPartitions=4).select(failing_expr.alias("id"))
        )
    assert_rows_equal(table.read(), [(0,), (1,), (2,)])
    assert len(table.obsolete_folders()) == 1


def test_obsolete_folders_are_those_unreferenced_by_retained_versions(
    spark, table, as_if_large
):
    table.replace(make_df(spark, SCHEMA, ROWS), "year")
    upsert(table, [(2, "2020", "changed")])
    assert table.obsolete_folders(keep_versions=1) == []
    pre_compaction_folders = {
        str(folder) for folder in Path(table.path).glob("_write=*")
    }
    table.compact()
    assert table.obsolete_folders(keep_versions=2) == []
    assert set(table.obsolete_folders(keep_versions=1)) == pre_compaction_folders


def test_conflicting_concurrent_write_is_rejected(spark, table):
    table.replace(spark.range(1))

    def simulate_concurrent_write(df):
        table.replace(spark.range(2))
        return df

    with pytest.raises(FileExistsError):
        table.rewrite(simulate_concurrent_write)
    assert table.read().count() == 2


def test_append_enforces_schema_and_records_progress(spark, table):
    table.append(spark.range(1), {"batch": 0})
    table.append(spark.range(2), {"batch": 1})
    assert_rows_equal(table.read(), [(0,), (0,), (1,)])
    assert table.progress() == {"batch": 1}
    with pytest.raises(ValueError, match="has columns"):
        table.append(make_df(spark, "id string", []))


def test_compaction_leaves_one_folder_per_year(spark, table):
    table.replace(make_df(spark, SCHEMA, ROWS), "year", {"batch": 0})
    table.append(make_df(spark, SCHEMA, BULK_ROWS))
    table.compact()
    assert (len(table.version().folders), table.progress()) == (3, {"batch": 0})
    assert_rows_equal(table.read(), ROWS + BULK_ROWS)


def test_scratch_files_are_written_to_checkpoint_dir(spark):
    df, count = materialize_and_count(spark.range(5))
    assert count == 5
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path for path in df.inputFiles()
    )


def test_scratch_scope_removes_only_folders_created_inside_it(spark):
    before = scratch_folder(spark, "before")
    with scratch_scope():
        inside = scratch_folder(spark, "inside")
    after = scratch_folder(spark, "after")
    assert [Path(folder).exists() for folder in (before, inside, after)] == [
        True,
        False,
        True,
    ]


def test_scratch_folder_requires_checkpoint_dir_on_a_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_folder(SimpleNamespace(conf={}, sparkContext=context), "anything")
