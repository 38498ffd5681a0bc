import re
from datetime import datetime, timedelta, timezone

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from askhouse.functions import dates, text
from askhouse.functions.names import normalize_column_names, snake_case
from askhouse.settings import session_options
from tests.support import make_df


def evaluate(spark, data_type, values, expression):
    df = make_df(spark, f"value {data_type}", [(value,) for value in values])
    return [row[0] for row in df.select(expression).collect()]


def assert_expression_results(spark, data_type, cases, expression):
    assert evaluate(spark, data_type, cases, expression) == list(cases.values())


def test_split_tags(spark):
    cases = {
        "<python><pandas>": ["python", "pandas"],
        "<c><r><c#>": ["c#"],
        "<go><go>": ["go", "go"],
        "< sql ><SQL>": ["sql", "SQL"],
        "<\tx><a b>": ["\tx", "a b"],
        "<a>b>": ["ab"],
        "|java|spring|": ["|java|spring|"],
        "<\U0001f600><e\u0301>": ["e\u0301"],
        "<>": [],
        "": [],
        None: [],
    }
    assert_expression_results(spark, "string", cases, text.split_tags("value"))


def test_split_tags_supports_binary_input_and_custom_delimiters(spark):
    assert_expression_results(
        spark,
        "binary",
        {b"|java|c|": ["java", "c"]},
        text.split_tags("value", 1, "|", "|"),
    )
    assert_expression_results(
        spark, "string", {"[ab] [cde]": ["cde"]}, text.split_tags("value", 3, "[", "]")
    )


@settings(max_examples=15, deadline=None, database=None)
@given(
    st.lists(st.text("<> \n\u00a0a\U0001f600", max_size=12), min_size=20),
    st.integers(1, 3),
)
def test_split_tags_matches_python_reference(spark, tag_strings, min_length):
    token_lists = (
        [token.replace(">", "").strip(" ") for token in tags.split("<")]
        for tags in tag_strings
    )
    expected = [[tag for tag in tags if len(tag) >= min_length] for tags in token_lists]
    assert (
        evaluate(spark, "string", tag_strings, text.split_tags("value", min_length))
        == expected
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_digits_to_long(spark, ansi):
    # The invalid UTF-8 bytes are synthetic test data.
    cases = {
        b"1,234": 1234,
        b"-5": 5,
        b"12.5": 125,
        b"0" * 40 + b"7": 7,
        b"\xff1\xe22": 12,
        "\u06634".encode(): 4,
        b"0": 0,
        b"9223372036854775807": 2**63 - 1,
        b"9223372036854775808": None,
        b"n/a": None,
        b"": None,
        None: None,
    }
    with session_options(spark, {"spark.sql.ansi.enabled": ansi}):
        assert_expression_results(spark, "binary", cases, text.digits_to_long("value"))


def test_year_from_path_uses_parent_directory(spark):
    cases = {
        "/b/posts_2020/f.parquet": "2020",
        "/b_7/posts_2020/f_1.parquet": "2020",
        "/b/posts_x/f.parquet": "",
        "/b_7/posts_x/f_1.parquet": "",
    }
    assert_expression_results(spark, "string", cases, text.year_from_path("value"))


def test_extract_link_hosts(spark):
    cases = {
        '<a HREF="HTTPS://Www.a-b.example:80/x"> <a href="/x">': ["Www.a-b.example"],
        'href="http://href="http://b.example': ["href", "b.example"],
        None: [],
    }
    assert_expression_results(spark, "string", cases, text.extract_link_hosts("value"))


def test_tokenization_ignores_markup(spark):
    cases = {
        '<a href="x">Caf\u00e9</a>&amp;C++, c#?': ["caf\u00e9", "c++", "c#"],
        None: [],
    }
    assert_expression_results(
        spark, "string", cases, text.words(text.strip_markup("value"))
    )


def test_month_name(spark):
    cases = {
        1: "Enero",
        9: "Septiembre",
        12: "Diciembre",
        0: None,
        13: None,
        -1: None,
        None: None,
    }
    assert_expression_results(spark, "int", cases, dates.month_name("value"))


def test_seconds_between_ignores_session_time_zone(spark):
    start = datetime(2020, 3, 8, 2, 30, tzinfo=timezone(timedelta(hours=1)))
    cases = {datetime(2020, 3, 8, 3, 30, 0, 250000): 7200.25, None: None}
    with session_options(spark, {"spark.sql.session.timeZone": "America/Los_Angeles"}):
        assert_expression_results(
            spark,
            "timestamp_ntz",
            cases,
            dates.seconds_between(dates.timestamp_literal(start), "value"),
        )


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        ("Id", "id"),
        ("OwnerUserId", "owner_user_id"),
        ("RevisionGUID", "revision_guid"),
        ("HTTPStatus", "http_status"),
        ("POST_ID", "post_id"),
        ("view count", "view_count"),
        ("already_snake", "already_snake"),
    ],
)
def test_snake_case(name, expected):
    assert snake_case(name) == expected


def test_normalize_column_names_rejects_collisions(spark):
    with pytest.raises(ValueError, match=re.escape("['PostId', 'post_id']")):
        normalize_column_names(make_df(spark, "PostId int, post_id int", []))
