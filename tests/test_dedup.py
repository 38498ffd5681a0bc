from random import Random

import pytest
from pyspark.errors import PySparkException

from askhouse.operators.dedup import deduplicate, require_unique
from askhouse.operators.queries import dedup_conflicting_keys
from tests.support import assert_rows_equal, connect_duckdb, make_df, collect_tuples


def test_keeps_latest_full_row_per_key_including_null_keys(spark):
    rows = [
        (1, 1, "old"),
        (1, 2, None),
        (1, None, "undated"),
        (None, 1, "a"),
        (None, 3, "b"),
    ]
    deduped_df = deduplicate(
        make_df(spark, "id int, at int, note string", rows * 2), ["id"], "at"
    )
    assert_rows_equal(deduped_df, [(1, 2, None), (None, 3, "b")])


def test_result_is_independent_of_row_order_and_partitioning(spark):
    schema = "id int, `a.b` int, c int, nested struct<pairs: array<map<string, int>>>"
    rows = [
        (key, a, c, {"pairs": [{"x": x, "y": 0}]})
        for key in range(3)
        for a, c in [(None, 1), (1, None)]
        for x in (1, None, 2)
    ]
    results = []
    for seed in range(3):
        Random(seed).shuffle(rows)
        deduped_df = deduplicate(
            make_df(spark, schema, rows).repartition(seed + 1), ["id"]
        )
        results.append(deduped_df.orderBy("id").collect())
    assert len(results[0]) == 3
    assert results[0] == results[1] == results[2]


def test_deduplicates_table_with_only_key_columns(spark):
    assert_rows_equal(
        deduplicate(make_df(spark, "id int", [(1,), (1,), (None,)]), ["id"]),
        [(1,), (None,)],
    )


def test_require_unique_reports_duplicate_row(spark):
    df = make_df(spark, "id int, n int", [(1, 5), (7, 6), (7, 6)])
    with pytest.raises(PySparkException, match='key twice: {"id":7'):
        require_unique(df, ["id"]).collect()


def test_lineitem_dedup_matches_brute_force(spark, data_dir):
    archive = str(data_dir / "sf0.001")
    result = dedup_conflicting_keys(spark, archive)
    line_items = (
        connect_duckdb(archive).table("lineitem").select(*result.columns).fetchall()
    )
    latest_by_key = {}
    for row in line_items:
        latest_by_key[row[:2]] = max(latest_by_key.get(row[:2], row[-1]), row[-1])
    deduped_rows = collect_tuples(result)
    assert set(deduped_rows) <= set(line_items)
    assert sorted((row[:2], row[-1]) for row in deduped_rows) == sorted(
        latest_by_key.items()
    )
