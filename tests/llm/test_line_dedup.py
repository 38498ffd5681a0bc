from askhouse.definitions import get_sql_definition
from askhouse.llm.line_dedup import remove_boilerplate_lines
from askhouse.llm.queries import boilerplate_free_documents
from tests.llm.corpus import CLASHING_NAMES, with_clashing_columns
from tests.support import assert_matches_sql, assert_rows_equal, make_df

SCHEMA = "doc_id long, text string, source string"


def test_sample_documents_match_sql_definition(spark, site):
    result = boilerplate_free_documents(spark, site)
    assert_matches_sql(result, site, get_sql_definition(boilerplate_free_documents))
    assert result.filter("n_removed > 0").count() > 0


def test_detects_boilerplate_per_host(spark, any_size):
    cases = [
        (1, "menu\nown 1\n\nmenu", "a", "own 1\n", 2),
        (2, " menu\t\r\nhalf", "a", "half", 1),
        (None, "menu", "a", "", 1),
        (4, "half\nhalf\nhalf\n\n", "a", "half\nhalf\nhalf\n\n", 0),
        (5, "menu\nown 5", "b", "menu\nown 5", 0),
        (6, "twice\n ", None, " ", 1),
        (6, "twice\n ", None, " ", 1),
        (None, None, None, None, 0),
        (8, "", "c", "", 0),
    ]
    docs = with_clashing_columns(make_df(spark, SCHEMA, [case[:3] for case in cases]))
    result = remove_boilerplate_lines(docs, max_ratio=0.5, min_pages=2, count_as="n")
    assert result.columns == [*docs.columns, "n"]
    assert_rows_equal(
        result,
        [
            (id_, cleaned, host, *CLASHING_NAMES, n)
            for id_, _, host, cleaned, n in cases
        ],
    )


def test_pages_with_many_lines(spark):
    boilerplate = "\n".join(f"line {i}" for i in range(100_000))
    docs = make_df(
        spark, SCHEMA, [(id_, f"{boilerplate}\nown {id_}", "a") for id_ in range(2)]
    )
    assert_rows_equal(
        remove_boilerplate_lines(docs, min_pages=2),
        [(0, "own 0", "a"), (1, "own 1", "a")],
    )


def test_empty_input(spark):
    assert_rows_equal(remove_boilerplate_lines(make_df(spark, SCHEMA, [])), [])
