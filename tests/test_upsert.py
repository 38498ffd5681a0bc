from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from askhouse.operators.schemas import SchemaError, align_keys, conform_to_schema
from askhouse.operators.upsert import UpsertSpec, upsert_rows
from askhouse.settings import session_options
from tests.support import assert_rows_equal, make_df


def test_upsert_updates_matches_applies_on_insert_and_keeps_unmatched_rows(spark):
    target = make_df(
        spark,
        "id long, v string, keep string, stamp string",
        [(0, "a", "k1", "T0"), (2, "b", "k2", "T0"), (None, "n", "k3", "T0")],
    )
    source = make_df(spark, "id long, v string", [(2, None), (3, "c"), (None, "m")])
    assert_rows_equal(
        upsert_rows(
            target, source, UpsertSpec(["id"], on_insert={"stamp": F.lit("T1")})
        ),
        [
            (0, "a", "k1", "T0"),
            (2, None, "k2", "T0"),
            (3, "c", None, "T1"),
            (None, "m", "k3", "T0"),
        ],
    )


KEYS = st.tuples(
    st.sampled_from([None, 0, 1]),
    st.sampled_from([None, "", "0"]),
    st.sampled_from([None, date(1970, 1, 1)]),
)
TABLES = st.dictionaries(KEYS, st.none() | st.integers(0, 9))


@settings(max_examples=12, deadline=None, database=None)
@given(TABLES, TABLES)
def test_upsert_matches_dict_update_and_is_idempotent(spark, existing, incoming):
    def to_rows(entries):
        return [(*key, value) for key, value in entries.items()]

    schema = "a int, b string, c date, v int"
    keys = ["a", "b", "c"]
    source = make_df(spark, schema, to_rows(incoming))
    upserted = upsert_rows(
        make_df(spark, schema, to_rows(existing)), source, UpsertSpec(keys)
    )
    assert_rows_equal(upserted, to_rows(existing | incoming))
    assert_rows_equal(
        upsert_rows(upserted, source, UpsertSpec(keys)), to_rows(existing | incoming)
    )


def test_upsert_updates_only_if_greater(spark):
    schema = "id int, at int, v string"
    target = make_df(
        spark, schema, [(1, 5, "old"), (2, 5, "old"), (3, 5, "old"), (5, 5, "old")]
    )
    incoming = [(1, 4, "x"), (2, 5, "x"), (3, 6, None), (4, 1, "x"), (5, None, "x")]
    source = make_df(spark, schema, incoming)
    assert_rows_equal(
        upsert_rows(target, source, UpsertSpec(["id"], only_if_greater="at")),
        [(1, 5, "old"), (2, 5, "old"), (3, 6, None), (4, 1, "x"), (5, 5, "old")],
    )


def test_upsert_rejects_duplicate_source_keys(spark):
    source = make_df(spark, "id int, v int", [(None, 1), (None, 2)])
    with pytest.raises(PySparkException, match="key twice"):
        upsert_rows(
            make_df(spark, "id int, v int", []), source, UpsertSpec(["id"])
        ).collect()


def columns(spark, names):
    return make_df(spark, ", ".join(f"{name} int" for name in names.split()), [])


@pytest.mark.parametrize(
    ("keys", "source", "target", "renamed", "resolved"),
    [
        ("id", "id n", "id n", "id n", "id"),
        ("Id", "ID n", "id n", "id n", "id"),
        ("id", "id n", "user_id owner_user_id n", "owner_user_id n", "owner_user_id"),
        ("id", "owner_user_id n", "id n", "id n", "id"),
        ("user_id", "owner_id n", "user_id n", "user_id n", "user_id"),
        ("user_id", "id n", "owner_user_id user_id n", "user_id n", "user_id"),
        ("id", "user_id n", "user_id n", "user_id n", "user_id"),
        ("name user_id", "id name", "name user_id", "user_id name", "name user_id"),
    ],
)
def test_align_keys(spark, keys, source, target, renamed, resolved):
    aligned_df, aligned_keys = align_keys(
        columns(spark, source), target.split(), keys.split()
    )
    assert (aligned_df.columns, aligned_keys) == (renamed.split(), resolved.split())


def test_substring_key_matching_is_opt_in(spark):
    source = columns(spark, "post_id n")
    with pytest.raises(SchemaError):
        align_keys(source, source.columns, ["id"])
    assert align_keys(source, source.columns, ["id"], match_substring=True)[1] == [
        "post_id"
    ]


def test_unresolved_key_error_lists_source_and_target_columns(spark):
    with pytest.raises(SchemaError, match=r"'tag'.*\['id', 'n'\].*\['user_id', 'n'\]"):
        align_keys(columns(spark, "id n"), ["user_id", "n"], ["tag"])


def test_conform_to_schema(spark):
    target_schema = StructType.fromDDL("id long, n long, other int")
    source = columns(spark, "N extra ID")
    assert conform_to_schema(source, target_schema, drop_unknown=True).dtypes == [
        ("n", "bigint"),
        ("id", "bigint"),
    ]
    with pytest.raises(SchemaError, match="extra"):
        conform_to_schema(source, target_schema)
    with pytest.raises(SchemaError, match="No shared column"):
        conform_to_schema(source.select("extra"), target_schema, drop_unknown=True)


@pytest.mark.parametrize("ansi", [True, False])
@pytest.mark.parametrize(
    ("wide", "narrow"),
    [
        ("double", "int"),
        ("timestamp_ntz", "date"),
        ("bigint", "int"),
        ("decimal(12,3)", "decimal(10,2)"),
        ("array<struct<a:bigint>>", "array<struct<a:int>>"),
    ],
)
def test_conform_to_schema_widens_types_and_rejects_narrowing(
    spark, ansi, wide, narrow
):
    with session_options(spark, {"spark.sql.ansi.enabled": ansi}):
        source = make_df(spark, f"amount {narrow}", [])
        widened = conform_to_schema(source, StructType.fromDDL(f"amount {wide}"))
        assert widened.dtypes == [("amount", wide)]
        with pytest.raises(SchemaError, match="amount"):
            conform_to_schema(widened, StructType.fromDDL(f"amount {narrow}"))
