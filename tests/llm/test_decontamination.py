import re
from itertools import product
from random import Random
from unittest.mock import patch

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from askhouse.llm.arrays import mix64
from askhouse.llm.decontamination import (
    find_leaks,
    remove_contaminated,
    summarize_leaks,
)
from askhouse.llm.queries import benchmark_contamination
from askhouse.llm.tiling import find_greedy_tiles
from tests.llm.corpus import (
    CLASHING_NAMES,
    documents,
    prose,
    read_column,
    with_clashing_columns,
    words,
)
from tests.support import assert_rows_equal, make_df

BENCHMARK_SCHEMA = "item_id long, text string"
TOKENS = st.lists(st.integers(1, 3), max_size=25)


def brute_force(item: list, doc: list, min_match: int) -> list[tuple]:
    item, doc, tiles = item.copy(), doc.copy(), []
    for length in range(len(item), min_match - 1, -1):
        for i, j in product(
            range(len(item) - length + 1), range(len(doc) - length + 1)
        ):
            if item[i : i + length] == doc[j : j + length]:
                item[i : i + length], doc[j : j + length] = "i" * length, "d" * length
                tiles.append((i, j, length))
    return tiles


@given(TOKENS, TOKENS, st.integers(1, 4))
def test_tiles_match_brute_force(item, doc, min_match):
    hashed = (mix64(np.array(tokens, np.int64)) for tokens in (item, doc))
    assert find_greedy_tiles(*hashed, min_match) == brute_force(item, doc, min_match)


def test_flags_sample_documents_containing_benchmark_items(spark, site):
    def read_normalized_texts(table_name: str) -> dict[int, str]:
        texts = read_column(site, table_name, "text")
        return {
            id_: " ".join(re.findall(r"\w+", text.lower()))
            for id_, text in texts.items()
        }

    items = read_normalized_texts("benchmark").values()
    docs = read_normalized_texts("documents")
    expected = [
        (id_, any(item in text for item in items)) for id_, text in docs.items()
    ]
    assert any(is_contaminated for _, is_contaminated in expected)
    assert_rows_equal(
        benchmark_contamination(spark, site).select("doc_id", "contaminated"), expected
    )


def test_detects_reordered_and_partial_matches_with_edge_case_rows(spark):
    rng = Random(1)
    item = words(rng, 20)
    first, second, third, fourth = (
        " ".join(item[start : start + 5]) for start in range(0, 20, 5)
    )
    full_text = " ".join(item)
    items = [
        (7, full_text),
        (7, full_text),
        (8, full_text),
        (9, None),
        (10, "too short"),
        (11, prose(rng, 30)),
    ]
    cases = [
        (1, f"{fourth}. Then «{second.upper()}», {first} and {third}!", 7, 1.0),
        (2, f"{prose(rng, 200_000)} {first} x {third}", 7, 0.5),
        (3, f"{first} x {first} x {first} x {first}", None, 0.0),
        (4, " ".join(reversed(item)), None, 0.0),
        (None, full_text, 7, 1.0),
        (None, "too short", None, 0.0),
        *[(6, None, None, 0.0), (7, "", None, 0.0), (8, full_text, 7, 1.0)] * 2,
    ]
    docs = with_clashing_columns(documents(spark, [case[:2] for case in cases]))
    leaks = find_leaks(docs, make_df(spark, BENCHMARK_SCHEMA, items), block_bytes=200)
    summary = [
        (id_, item_id is not None, item_id, coverage)
        for id_, _, item_id, coverage in cases
    ]
    assert_rows_equal(summarize_leaks(docs, leaks), summary)
    clean_rows = [
        (id_, text, *CLASHING_NAMES)
        for id_, text, item_id, _ in cases
        if item_id is None
    ]
    assert_rows_equal(remove_contaminated(docs, leaks), clean_rows)


def test_common_phrases_count_towards_coverage(spark):
    rng = Random(2)
    prefix = prose(rng, 9)
    suffixes = [words(rng, 11) for _ in range(40)]
    items = [(id_, " ".join([prefix, *suffix])) for id_, suffix in enumerate(suffixes)]
    docs = documents(spark, [(1, f"{prefix} {suffixes[3][0]}"), (2, f"x {prefix}")])
    leaks = find_leaks(
        docs, make_df(spark, BENCHMARK_SCHEMA, [*items, (99, f"{prefix} y")])
    )
    actual = leaks.selectExpr("doc_id", "item_id", "coverage", "inline(tiles)")
    assert_rows_equal(
        actual, [(1, 3, 0.5, 0, 0, 10), (1, 99, 0.9, 0, 0, 9), (2, 99, 0.9, 0, 1, 9)]
    )


def test_large_benchmark_finds_same_leaks_without_collecting_text(spark, any_size):
    rng = Random(3)
    prefix = prose(rng, 9)
    suffixes = [words(rng, 11) for _ in range(40)]
    items = [
        (n % 30 or None, " ".join([prefix, *suffix]))
        for n, suffix in enumerate(suffixes)
    ]
    benchmark = make_df(
        spark,
        BENCHMARK_SCHEMA,
        [*items, (99, f"{prefix} y"), (98, "a b " * 8), (97, None)],
    )
    excerpts = [
        (n, " ".join([prefix, *suffix[: n % 12]])) for n, suffix in enumerate(suffixes)
    ]
    docs = documents(spark, [*excerpts, *excerpts[:5], (None, "a b " * 4), (50, None)])
    expected = find_leaks(docs, benchmark).collect()
    assert len(expected) > len(excerpts)

    def guarded_to_arrow(df, to_arrow=type(docs).toArrow):
        assert "text" not in df.columns
        return to_arrow(df)

    with patch.object(type(docs), "toArrow", guarded_to_arrow):
        actual = find_leaks(docs, benchmark, block_bytes=2000).collect()
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


def test_empty_tables(spark):
    text = "one two three four"
    assert_rows_equal(
        find_leaks(documents(spark, [(1, text)]), make_df(spark, BENCHMARK_SCHEMA, [])),
        [],
    )
    assert_rows_equal(
        find_leaks(documents(spark, []), make_df(spark, BENCHMARK_SCHEMA, [(1, text)])),
        [],
    )
