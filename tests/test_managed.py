"""Test that layer jobs produce the same results on a catalog with MERGE INTO as on plain Parquet."""

import shutil
import subprocess
from datetime import datetime
from pathlib import Path

import pyspark
import pytest

from askhouse.cli import main
from askhouse.definitions import get_sql_definition
from askhouse.plans import queries
from askhouse.plans.gold import replace_gold, upsert_gold
from askhouse.plans.silver import upsert_silver
from askhouse.storage.managed import ManagedLayer
from tests.support import assert_matches_sql, assert_rows_equal, make_df, collect_tuples

pytestmark = pytest.mark.skipif(
    not shutil.which("javac"), reason="needs a Java compiler"
)

T0 = datetime(2021, 1, 1)
T1 = datetime(2022, 4, 1)


@pytest.fixture(scope="module", autouse=True)
def catalog(spark, java_classes):
    jars = Path(pyspark.__file__).with_name("jars") / "*"
    source = Path(__file__).with_name("MemoryCatalog.java")
    subprocess.run(
        ["javac", "-proc:none", "-cp", jars, "-d", java_classes, source], check=True
    )
    spark.conf.set("spark.sql.catalog.memory", "MemoryCatalog")


@pytest.mark.parametrize("only_newer", [False, True])
def test_managed_silver_upsert_matches_parquet(spark, table, only_newer):
    initial = [
        (1, "a", "k", 1, "2019"),
        (2, "b", "k", 5, "2020"),
        (None, "n", "k", 1, "2020"),
    ]
    updates = [
        (1, None, 2, "2021"),
        (2, "old", 2, "2019"),
        (None, "m", 2, ""),
        (3, "c", 2, "2021"),
    ]
    schema = "id long, v string, `kept.x` string, exported_at int, year string"
    loads = [
        (make_df(spark, schema, initial), T0),
        (
            make_df(
                spark, "ID int, v string, exported_at int, year string", updates * 2
            ),
            T1,
        ),
        (make_df(spark, "id long, exported_at int", []), T1),
    ]
    managed_table = ManagedLayer(spark, "memory.trial").table(f"newer_{only_newer}")
    for target in (table, managed_table):
        assert [
            upsert_silver(target, *load, only_newer=only_newer) for load in loads
        ] == [3, 4, 0]
        target.remove(make_df(spark, "id long", [(1,), (1,), (99,)]))
    assert_rows_equal(managed_table.read(), collect_tuples(table.read()))


def test_managed_gold_validates_keys_overwrites_and_sets_table_properties(spark):
    totals_table = ManagedLayer(spark, "memory.trial", {"format-version": "2"}).table(
        "totals"
    )
    upsert_gold(totals_table, spark.range(2), ["id"], T0)
    with pytest.raises(Exception, match="key twice"):
        upsert_gold(totals_table, make_df(spark, "id long", [(7,), (7,)]), ["id"])
    assert replace_gold(totals_table, spark.range(1, 3), ["id"], T1) == 2
    assert_rows_equal(totals_table.read(), [(1, T1), (2, T1)])
    assert ("format-version", "2") in collect_tuples(
        spark.sql("SHOW TBLPROPERTIES memory.trial.totals")
    )


def test_consecutive_cli_refreshes_match_reference_sql(
    spark, odd_site, tmp_path, capsys
):
    lake_args = ["--lake", str(tmp_path), "--catalog", "memory"]
    first_load_time = queries.FULL_FIRST_LOAD.isoformat()
    last_load_time = queries.LAST_LOAD.isoformat()
    main(
        [
            "refresh",
            "--exports",
            odd_site,
            "--before",
            first_load_time,
            "--load-time",
            first_load_time,
            *lake_args,
        ]
    )
    main(["refresh", "--exports", odd_site, "--load-time", last_load_time, *lake_args])
    stored_df = spark.table("memory.gold.user_engagement")
    assert_matches_sql(stored_df, odd_site, get_sql_definition(queries.refresh_full))
    capsys.readouterr()
    main(["tables", *lake_args])
    assert "badges_summary" in capsys.readouterr().out
