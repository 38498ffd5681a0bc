import re
from hashlib import sha256
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from askhouse.llm.arrays import lengths_to_offsets
from askhouse.llm.queries import repeated_string_removals
from askhouse.llm.run_index import RunIndex, Strings
from askhouse.llm.substring_dedup import remove_repeated_strings
from tests.llm.corpus import documents, prose, read_column, with_clashing_columns
from tests.support import assert_rows_equal

GROUPED_STRINGS = st.lists(
    st.tuples(
        st.integers(0, 2), st.text("ab\0", min_size=1, max_size=60).map(str.encode)
    ),
    min_size=1,
).map(sorted)


def make_strings(grouped: list[tuple[int, bytes]]) -> Strings:
    groups, values = zip(*grouped)
    lengths = np.array([len(value) for value in values])
    data = np.frombuffer(b"".join(values), np.uint8)
    return Strings(data, lengths_to_offsets(lengths)[:-1], lengths, np.array(groups))


def brute_force(rows: list[tuple], window: int) -> list[tuple]:
    encoded = [(id_, (text or "").encode()) for id_, text in rows]
    first_doc_ids, results = {}, []
    for id_, data in sorted(row for row in encoded if row[0] is not None):
        for start in range(len(data) - window + 1):
            first_doc_ids.setdefault(data[start : start + window], id_)
    for id_, data in encoded:
        removal_mask = bytearray(len(data))
        for start in range(len(data) - window + 1):
            if id_ is not None and first_doc_ids[data[start : start + window]] < id_:
                removal_mask[start : start + window] = b"x" * window
        deduped = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        results.append(
            (
                id_,
                len(data),
                [run.span() for run in re.finditer(b"x+", removal_mask)],
                deduped,
            )
        )
    return results


def assert_matches_brute_force(
    spark, rows: list[tuple], window: int, **options
) -> None:
    docs = with_clashing_columns(documents(spark, rows))
    actual = [
        (id_, size, [tuple(span) for span in spans], bytes(deduped))
        for id_, size, spans, deduped in remove_repeated_strings(
            docs, window, **options
        ).collect()
    ]
    assert sorted(actual, key=repr) == sorted(brute_force(rows, window), key=repr)


@settings(deadline=None, max_examples=200)
@given(GROUPED_STRINGS, GROUPED_STRINGS, st.integers(1, 17))
def test_matching_statistics_match_brute_force(indexed, patterns, limit):
    def get_match_length(group: int, suffix: bytes) -> int:
        texts = [text for text_group, text in indexed if text_group == group]
        return sum(
            any(suffix[: n + 1] in text for text in texts)
            for n in range(len(suffix[:limit]))
        )

    expected = [
        get_match_length(group, text[i:])
        for group, text in patterns
        for i in range(len(text))
    ]
    index = RunIndex(make_strings(indexed), limit)
    assert index.matching_statistics(make_strings(patterns)).tolist() == expected


def test_near_duplicates_add_few_index_runs():
    text = prose(Random(1), 200)
    versions = [(0, f"{i} {text}".encode()) for i in range(30)]
    single_index, full_index = (
        RunIndex(make_strings(versions[:count]), 50) for count in (1, 30)
    )
    assert full_index.num_runs < 1.1 * single_index.num_runs


def test_sample_documents_match_brute_force(spark, site):
    rows = list(read_column(site, "documents", "text").items())
    expected = [
        (id_, size, size - len(deduped), len(spans), sha256(deduped).hexdigest())
        for id_, size, spans, deduped in brute_force(rows, 50)
    ]
    assert_rows_equal(repeated_string_removals(spark, site), expected)


def test_edge_case_rows(spark):
    rng = Random(2)
    long_text = prose(rng, 100_000)
    window_text = "".join(rng.choices("abcdefgh", k=50))
    rows = [
        (-1, long_text),
        (2**62, f"x{long_text[1000:]}y"),
        *[(1, window_text * 3)] * 2,
        (2, window_text[:49]),
        (3, window_text[1:]),
        (4, window_text),
        (4, f"{window_text}|{window_text}"),
        (None, window_text),
        (5, None),
        (6, ""),
        (7, "ä" + "€" * 20 + "é"),
        (8, "¤" + "€" * 20 + "è"),
    ]
    assert_matches_brute_force(spark, rows, 50)


@pytest.mark.parametrize("num_docs", [3, 300])
def test_groups_too_large_for_one_index(spark, num_docs):
    rng = Random(3)
    passage = prose(rng, 40)
    affixes = [prose(rng, 3) for _ in range(100)]
    texts = [
        f"{rng.choice(affixes)} {passage} {rng.choice(affixes)} {'z' * (20_000 // num_docs)}"
        for _ in range(num_docs)
    ]
    assert_matches_brute_force(spark, list(enumerate(texts)), 50, shard_bytes=20_000)


def test_empty_input(spark):
    assert_matches_brute_force(spark, [], 50)
