"""Evaluate models on a time-based holdout of questions and answers."""

from collections import Counter, defaultdict
from datetime import datetime
from itertools import permutations
from math import ceil, log1p, sqrt
from random import Random

import numpy as np
import pytest

from askhouse.learning import queries, topics
from askhouse.learning.recommend import recommend_tags
from askhouse.learning.segments import segment_users
from askhouse.learning.tagging import TagSuggester
from askhouse.sources.records import read_records
from tests.support import query_archive, assert_rows_equal, make_df, collect_tuples

HOLDOUT_FILTER = "creation_date >= '2021-01-01'"


def sets_by_key(rows):
    groups = defaultdict(set)
    for key, *_, value in rows:
        groups[key].add(value)
    return groups


def hit_rate(predictions, ground_truth):
    return np.mean(
        [bool(predictions[key] & values) for key, values in ground_truth.items()]
    )


def test_answer_prediction_meets_auc_threshold(spark, site):
    predictions = queries.predict_answered(spark, site).toArrow().to_pandas()
    ranks = predictions.probability.rank()
    num_positives = predictions.answered.sum()
    u_statistic = (
        ranks[predictions.answered].sum() - num_positives * (num_positives + 1) / 2
    )
    assert u_statistic / (num_positives * (len(predictions) - num_positives)) >= 0.65


def test_every_holdout_question_has_valid_probability(spark, odd_site):
    predictions_df = queries.predict_answered(spark, odd_site)
    labels_sql = "SELECT id, EXISTS (SELECT 1 FROM answers WHERE parent_id = q.id) FROM questions q"
    valid_df = predictions_df.where("probability BETWEEN 0 AND 1").drop("probability")
    assert_rows_equal(
        valid_df, query_archive(odd_site, f"{labels_sql} WHERE {HOLDOUT_FILTER}")
    )


def test_tag_suggestions_meet_hit_rate_threshold(spark, site):
    suggested = sets_by_key(collect_tuples(queries.suggest_tags(spark, site)))
    expected_counts = query_archive(
        site, f"SELECT id, 3 FROM questions WHERE {HOLDOUT_FILTER}"
    )
    assert {question: len(tags) for question, tags in suggested.items()} == dict(
        expected_counts
    )
    ground_truth = sets_by_key(
        query_archive(site, f"SELECT id, tag FROM tagged WHERE {HOLDOUT_FILTER}")
    )
    assert hit_rate(suggested, ground_truth) >= 0.7


def test_unknown_words_fall_back_to_most_frequent_tags(spark, any_size):
    train_rows = (
        [(["join", "how"], ["sql"])] * 6
        + [(["loop", "how"], ["go"])] * 5
        + [(["x"], [])]
    )
    model = TagSuggester.train(
        make_df(spark, "words array<string>, tags array<string>", train_rows)
    )
    test_rows = [(1, ["loop"]), (2, []), (3, ["x"])]
    assert_rows_equal(
        model.suggest(
            make_df(spark, "question_id int, words array<string>", test_rows)
        ),
        [
            (1, 1, "go"),
            (1, 2, "sql"),
            (2, 1, "sql"),
            (2, 2, "go"),
            (3, 1, "sql"),
            (3, 2, "go"),
        ],
    )


POSTS_SCHEMA = (
    "id int, post_type_id int, creation_date timestamp_ntz, title string, body string"
)


def brute_force_originals(rows):
    created_at = {post_id: timestamp for post_id, _, timestamp, *_ in rows if timestamp}
    exact_match_scores = Counter()
    similarities = Counter()
    for field_index, ngram_sizes, field_weight in (
        (3, (1, 2, 3, 4, 8, 16), 4),
        (4, (1, 6), 1),
    ):
        tokens_by_post = {
            row[0]: tuple((row[field_index] or "").split())
            for row in rows
            if row[0] in created_at
        }
        ngrams = {
            post_id: {
                tokens[start : start + size]
                for size in ngram_sizes
                for start in range(len(tokens) - size + 1)
            }
            for post_id, tokens in tokens_by_post.items()
        }
        doc_freq = Counter(
            ngram for post_ngrams in ngrams.values() for ngram in post_ngrams
        )
        idf = {
            ngram: log1p(len(created_at) / count) for ngram, count in doc_freq.items()
        }
        weights = {
            (post_id, ngram): ceil(
                1e6 * sqrt(field_weight * idf[ngram] / len(tokens_by_post[post_id]))
            )
            for post_id in created_at
            for ngram in ngrams[post_id]
        }
        for a, b in permutations(created_at, 2):
            exact_match_scores[a, b] += field_weight * (
                tokens_by_post[a] == tokens_by_post[b] != ()
            )
            similarities[a, b] += sum(
                weights[a, ngram] * weights[b, ngram] for ngram in ngrams[a] & ngrams[b]
            )
    expected = []
    for a in created_at:
        matches = sorted(
            (-exact_match_scores[a, b], -similarities[a, b], created_at[b], b)
            for b in created_at
            if created_at[b] < created_at[a] >= queries.CUTOFF
            and exact_match_scores[a, b] + similarities[a, b]
        )
        expected += [(a, rank, match[-1]) for rank, match in enumerate(matches[:5], 1)]
    return expected


def test_recommendations_outperform_popularity_baseline(spark, site):
    answered_tags_sql = """SELECT a.owner_user_id, tag FROM answers a JOIN tagged q ON q.id = a.parent_id
                  WHERE a.owner_user_id IS NOT NULL"""
    train_tags = sets_by_key(
        query_archive(site, f"{answered_tags_sql} AND NOT a.{HOLDOUT_FILTER}")
    )
    holdout_tags = sets_by_key(
        query_archive(site, f"{answered_tags_sql} AND a.{HOLDOUT_FILTER}")
    )
    ground_truth = {
        user: holdout_tags[user] - seen
        for user, seen in train_tags.items()
        if holdout_tags[user] - seen
    }
    user_counts = Counter(tag for seen in train_tags.values() for tag in seen)
    ranking = sorted(user_counts, key=lambda tag: (-user_counts[tag], tag.encode()))
    baseline = {
        user: set([t for t in ranking if t not in train_tags[user]][:10])
        for user in ground_truth
    }

    recommended = sets_by_key(
        collect_tuples(queries.recommend_tags_to_answerers(spark, site))
    )
    assert recommended.keys() == train_tags.keys()
    assert all(
        len(tags & user_counts.keys() - train_tags[user]) == 10
        for user, tags in recommended.items()
    )
    assert hit_rate(recommended, ground_truth) > 1.1 * hit_rate(baseline, ground_truth)


def test_recommendations_are_limited_to_unseen_tags(spark, any_size):
    rows = [
        (1, 1, ["aa", "bb", "cc"]),
        (2, 2, ["aa"]),
        (3, 3, ["aa", "bb"]),
        (4, 4, []),
    ]
    history_df = make_df(
        spark, "user_id int, question_id int, tags array<string>", rows
    )
    assert_rows_equal(
        recommend_tags(history_df), [(2, 1, "bb"), (2, 2, "cc"), (3, 1, "cc")]
    )


def test_segments_have_low_within_cluster_variance(spark, site):
    rows = np.array(collect_tuples(queries.user_segments(spark, site)))
    features = np.log1p(rows[:, 1:5])
    segments = rows[:, 5]
    centroids = np.array(
        [features[segments == segment_id].mean(axis=0) for segment_id in range(5)]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == segments).mean() >= 0.95
    assert ((features - centroids[segments]) ** 2).sum() <= 0.35 * features.var(
        axis=0
    ).sum() * len(rows)


def test_user_activity_counts_match_reference_sql(spark, odd_site):
    counts_sql = """SELECT who, count(*) FILTER (what = 1), count(*) FILTER (what = 2),
                       count(*) FILTER (what = -1), count(*) FILTER (what = -2)
                FROM (SELECT owner_user_id, post_type_id FROM posts WHERE post_type_id IN (1, 2)
                      UNION ALL SELECT user_id, -1 FROM comments
                      UNION ALL SELECT user_id, -2 FROM votes WHERE vote_type_id IN (2, 3)
                     ) AS acts(who, what)
                WHERE who IS NOT NULL GROUP BY who"""
    assert_rows_equal(
        queries.user_segments(spark, odd_site).drop("segment"),
        query_archive(odd_site, counts_sql),
    )


@pytest.mark.parametrize(
    ("counts", "segments"), [([3, 3], [0, 0]), ([50, 1, 1], [1, 0, 0])]
)
def test_segment_users_with_fewer_distinct_points_than_clusters(
    spark, counts, segments
):
    activity_df = make_df(spark, "user_id int, n long", enumerate(counts))
    assert_rows_equal(segment_users(activity_df).drop("n"), enumerate(segments))


def test_topic_model_recovers_synthetic_topics(spark):
    rng = Random(6)
    topic_keywords = {1: ["join", "index", "table"], 2: ["pixel", "colour", "canvas"]}
    rows = [
        (
            post_id,
            1,
            datetime(2021, month, 5),
            "how " + " ".join(rng.sample(topic_keywords[topic_id], 3)),
            "<p>how do i do this and how do i do that</p>",
        )
        for post_id, (month, topic_id) in enumerate(
            [(1, 1)] * 15 + [(1, 2)] * 5 + [(2, 2)] * 10
        )
    ]
    body_keyword_row = (90, 1, datetime(2021, 3, 1), None, "and " * 50 + "pixel")
    no_keyword_rows = [
        (92, 1, datetime(2021, 3, 2), None, None),
        (93, 1, datetime(2021, 4, 1), None, "i"),
    ]
    posts_df = make_df(
        spark,
        POSTS_SCHEMA,
        [*rows, body_keyword_row, (91, 1, None, "join", None), *no_keyword_rows],
    )
    mentions_df = topics.extract_keyword_mentions(posts_df)
    learned_topics = topics.learn_topics(mentions_df)
    assignments_df = topics.assign_topics(mentions_df, learned_topics)
    shares = topics.compute_monthly_shares(
        posts_df, assignments_df, learned_topics
    ).collect()
    actual = {
        (row.month_start.month, *sorted(row.top_words.split()), row.share)
        for row in shares
    }
    assert actual == {(3, 0.5), (4, 1.0)} | {
        (month, *sorted(topic_keywords[topic_id]), share)
        for month, topic_id, share in [
            (1, 1, 0.75),
            (1, 2, 0.25),
            (2, 2, 1.0),
            (3, 2, 0.5),
        ]
    }
    assert {row.topic for row in shares if not row.top_words} == {topics.UNASSIGNED}
    assert sum(row.num_questions for row in shares) == len(rows) + 3


def test_topics_align_with_held_out_tags(spark, site):
    mentions_df = topics.extract_keyword_mentions(
        read_records(spark, site, "posts").drop("tags")
    )
    assignments_df = topics.assign_topics(mentions_df, topics.learn_topics(mentions_df))
    questions_by_topic = sets_by_key(
        collect_tuples(assignments_df.select("topic", "question_id"))
    )
    tags_by_question = sets_by_key(query_archive(site, "SELECT id, tag FROM tagged"))

    def get_top_tag_count(questions):
        return max(
            Counter(tag for q in questions for tag in tags_by_question[q]).values(),
            default=0,
        )

    all_questions = set().union(*questions_by_topic.values())
    assert sum(
        map(get_top_tag_count, questions_by_topic.values())
    ) >= 2 * get_top_tag_count(all_questions)
