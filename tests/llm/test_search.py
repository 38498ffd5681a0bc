import numpy as np
import pytest

from askhouse.definitions import get_sql_definition
from askhouse.llm.queries import nearest_embeddings
from askhouse.llm.search import Postings, quantize, top_k_search
from tests.llm.corpus import with_clashing_columns
from tests.support import assert_matches_sql, assert_rows_equal, make_df, collect_tuples

SCHEMA = "vec_id long, weights array<long>"


def test_sample_embeddings_match_sql_definition(spark, site):
    assert_matches_sql(
        nearest_embeddings(spark, site), site, get_sql_definition(nearest_embeddings)
    )


def test_sharded_search_matches_brute_force_with_ties(spark):
    vectors = np.random.default_rng(1).integers(-2, 3, (1500, 6))
    vectors[::3], vectors[50] = vectors[0], 0
    df = make_df(spark, SCHEMA, enumerate(vectors.tolist()))
    expected = []
    for query_id in range(0, len(vectors), 50):
        scores = vectors @ vectors[query_id]
        ranked_ids = [
            id_ for id_ in np.argsort(-scores, kind="stable") if id_ != query_id
        ]
        expected += [
            (query_id, rank, id_, scores[id_])
            for rank, id_ in enumerate(ranked_ids[:7], 1)
        ]
    queries = df.filter("vec_id % 50 = 0")
    assert_rows_equal(
        top_k_search(queries, df, 7, shard_rows=600, block_rows=10), expected
    )


def test_score_bounds_prune_postings_without_changing_results():
    vectors = np.floor(np.random.default_rng(2).normal(0, 8, (20_000, 64))).astype(
        np.int64
    )
    postings = Postings(vectors)
    top_ids, _ = postings.top_k(vectors[0], 20, np.ones(len(vectors), bool))
    assert (
        top_ids.tolist()
        == np.argsort(-(vectors @ vectors[0]), kind="stable")[:20].tolist()
    )
    assert postings.num_read < 0.75 * vectors.size


def test_edge_case_rows(spark):
    rows = [
        (1, [2, 1]),
        (1, [2, 1]),
        (2, [-3]),
        (3, []),
        (4, None),
        (5, [1, None]),
        (None, [9, 9]),
    ]
    vectors = with_clashing_columns(make_df(spark, SCHEMA, rows))
    result = top_k_search(vectors.filter("vec_id != 3"), vectors, 5, shard_rows=1)
    assert_rows_equal(
        result, [(1, 1, 3, 0), (1, 2, 2, -6), (2, 1, 3, 0), (2, 2, 1, -6)]
    )


def test_empty_queries_or_corpus_return_no_results(spark):
    nonempty_df = make_df(spark, SCHEMA, [(1, [1])])
    empty_df = make_df(spark, SCHEMA, [])
    assert_rows_equal(top_k_search(nonempty_df, empty_df, 3), [])
    assert_rows_equal(top_k_search(empty_df, nonempty_df, 3), [])


def test_raises_when_scores_would_overflow(spark):
    vectors = make_df(spark, SCHEMA, [(1, [2**40]), (2, [2**40])])
    with pytest.raises(Exception, match="too large"):
        top_k_search(vectors, vectors, 1).collect()


def test_quantize(spark):
    vectors = [[0.5, -0.001], [float("nan")], [float("-inf")], [1.0, None], None]
    result = make_df(spark, "v array<float>", zip(vectors)).select(quantize("v", 64))
    assert collect_tuples(result) == [([32, -1],), *[(None,)] * 4]
