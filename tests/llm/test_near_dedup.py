from itertools import combinations
from random import Random

from askhouse.llm.near_dedup import find_near_duplicate_clusters, remove_near_duplicates
from askhouse.llm.queries import near_duplicate_components
from askhouse.llm.set_join import SetJoin
from askhouse.settings import ROWS_PER_SHARD, session_options
from tests.llm.corpus import (
    CLASHING_NAMES,
    documents,
    prose,
    read_column,
    with_clashing_columns,
    words,
)
from tests.support import assert_rows_equal

# Keep this list small so the same edit occurs in several near-duplicates.
REPLACEMENTS = words(Random(0), 10)


def brute_force(texts: dict[int, str | None], threshold_pct: int) -> list[tuple]:
    shingles = {}
    for id_, text in texts.items():
        tokens = (text or "").encode().lower().split()
        shingles[id_] = {
            tuple(tokens[i : i + 5]) for i in range(max(1, len(tokens) - 4)) if tokens
        }
    labels = {id_: id_ for id_ in texts}
    for left, right in combinations(texts, 2):
        overlap = len(shingles[left] & shingles[right])
        if overlap and 100 * overlap >= threshold_pct * (
            len(shingles[left]) + len(shingles[right]) - overlap
        ):
            low, high = sorted((labels[left], labels[right]))
            labels = {
                id_: low if label == high else label for id_, label in labels.items()
            }
    return [(id_, len(shingles[id_]), labels[id_], labels[id_] == id_) for id_ in texts]


def apply_random_edits(rng: Random, original: list[str], num_edits: int) -> list[str]:
    edited = original.copy()
    for word in rng.choices(REPLACEMENTS, k=num_edits):
        edited[rng.randrange(len(edited))] = word
    return edited


def test_sample_documents_match_brute_force(spark, site):
    expected = brute_force(read_column(site, "documents", "text"), 85)
    assert_rows_equal(near_duplicate_components(spark, site), expected)


def test_heavily_overlapping_documents_match_brute_force(spark):
    rng = Random(1)
    original = words(rng, 120)
    passage = words(rng, 80)
    edit_chain = [words(rng, 100)]
    for _ in range(15):
        edit_chain.append(apply_random_edits(rng, edit_chain[-1], 1))
    variants = [
        apply_random_edits(rng, original, rng.randint(1, 4)) for _ in range(250)
    ]
    shared_prefix_docs = [passage + words(rng, rng.randint(5, 40)) for _ in range(100)]
    texts = [" ".join(tokens) for tokens in variants + shared_prefix_docs + edit_chain]
    rng.shuffle(texts)

    docs = documents(spark, enumerate(texts))
    with session_options(spark, {ROWS_PER_SHARD.key: 100}):
        result = find_near_duplicate_clusters(docs, 0.85, block_shingles=40_000)
    expected = brute_force(dict(enumerate(texts)), 85)
    assert 100 < sum(is_kept for *_, is_kept in expected) < 300
    assert_rows_equal(result, expected)


def test_partially_connected_variants_avoid_all_pairs_comparison(spark, monkeypatch):
    rng = Random(3)
    member_counts = []
    original_links_in_tiles = SetJoin.links_in_tiles
    original = words(rng, 150)
    texts = [" ".join(apply_random_edits(rng, original, i % 5)) for i in range(3000)]

    def spy_links_in_tiles(join, members):
        member_counts.append(members.count())
        return original_links_in_tiles(join, members)

    monkeypatch.setattr(SetJoin, "links_in_tiles", spy_links_in_tiles)
    result = find_near_duplicate_clusters(
        documents(spark, enumerate(texts)), 0.85, block_shingles=50_000
    )
    assert result.filter("kept").count() > 300
    assert sum(member_counts) < 12 * len(texts)


def test_edge_case_rows_and_threshold_boundary(spark):
    rng = Random(2)
    long_text = prose(rng, 200_000)
    base_tokens = words(rng, 24)
    rows = [
        (1, None),
        (2, ""),
        (3, " \t\n"),
        (4, "Two Words"),
        (-5, "two\x0bwords "),
        (6, "É"),
        (7, "é"),
        (8, long_text),
        (2**62, f"{long_text} more"),
        (10, " ".join(base_tokens)),
        (11, " ".join(base_tokens[:21])),
        (12, " ".join(base_tokens[4:])),
    ]
    expected = brute_force(dict(rows), 85)
    assert {(11, 17, 10, False), (12, 16, 12, True), (4, 1, -5, False)} <= set(expected)
    docs = with_clashing_columns(
        documents(spark, [*rows, rows[3], (None, "two words")])
    )
    result = find_near_duplicate_clusters(docs, 0.85)
    assert_rows_equal(result, [*expected, expected[3], (None, 1, None, True)])


def test_keeps_one_full_row_per_cluster(spark):
    rows = [(2, "a b"), (1, "A B"), (1, "A B"), (3, None), (None, "a b")]
    result = remove_near_duplicates(with_clashing_columns(documents(spark, rows)))
    assert_rows_equal(result, [(*row, *CLASHING_NAMES) for row in rows[2:]])


def test_empty_input(spark):
    assert_rows_equal(find_near_duplicate_clusters(documents(spark, [])), [])
