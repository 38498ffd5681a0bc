from random import Random

import numpy as np
import pyarrow as pa
import pytest

from askhouse.llm.lexicon import NUM_FOLDS
from askhouse.llm.queries import toxicity_scores
from askhouse.llm.toxicity import fit_toxicity_model
from askhouse.llm.toxicity_features import extract_dense_features
from tests.llm.corpus import (
    CLASHING_NAMES,
    documents,
    read_column,
    with_clashing_columns,
    words,
)
from tests.support import assert_rows_equal, make_df, collect_tuples

LABELS_SCHEMA = "doc_id long, toxic int"
# Synthetic insults used only in tests.
INSULTS = ["grumbolt", "snarfhead", "blorpish"]
VOCABULARY = words(Random(0), 200)


def make_synthetic_text(rng: Random, length: int, num_insults: int) -> str:
    tokens = rng.choices(VOCABULARY, k=length) + rng.choices(INSULTS, k=num_insults)
    return " ".join(rng.sample(tokens, len(tokens)))


@pytest.fixture(scope="module")
def model(spark):
    rng = Random(1)
    labels = [(id_, int(id_ % 5 == 0)) for id_ in range(400)]
    rows = [
        (id_, make_synthetic_text(rng, rng.randint(5, 200), 2 * toxic))
        for id_, toxic in labels
    ]
    docs = with_clashing_columns(
        documents(spark, [*rows, rows[0], (400, None), (None, "x")])
    )
    edge_case_labels = [(0, 0), (400, 0), (1, None), (None, 1)]
    return fit_toxicity_model(
        docs, make_df(spark, LABELS_SCHEMA, labels + edge_case_labels), num_trees=4
    )


def test_held_out_accuracy(spark, data_dir):
    input_dir = str(data_dir / "sf0.1")
    labels_by_id = read_column(input_dir, "labels", "toxic")
    rows = collect_tuples(toxicity_scores(spark, input_dir))
    assert sorted(row[0] for row in rows) == sorted(
        read_column(input_dir, "documents", "lang")
    )
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.3) for *_, score, predicted in rows
    )
    eval_rows = [
        (labels_by_id[id_], *rest)
        for id_, held_out, *rest in rows
        if held_out and id_ in labels_by_id
    ]
    labels, scores, predicted = np.array(eval_rows).T
    assert labels @ predicted >= 0.95 * max(labels.sum(), predicted.sum())
    assert np.mean((scores - labels) ** 2) < 0.01


def test_scores_full_text_and_treats_edge_cases_as_non_toxic(spark, model):
    rng = Random(2)
    clean = [
        (1, None),
        (2, ""),
        (None, "!!! 123"),
        (4, make_synthetic_text(rng, 50, 0)),
    ]
    toxic = [
        (5, f"{make_synthetic_text(rng, 300_000, 0)} grumbolt blorpish"),
        (6, "GRUMB0LT, $narfh3ad!"),
    ]
    docs = with_clashing_columns(documents(spark, clean * 2 + toxic))
    assert_rows_equal(
        model.remove_toxic(docs), [(*row, *CLASHING_NAMES) for row in clean * 2]
    )
    scores = dict(collect_tuples(model.score(docs).select("doc_id", "score")))
    assert scores[1] == scores[2] < 0.3 < scores[5]


def test_features_are_computed_independently_per_text(model):
    texts = pa.array(
        ["you grumbolt", "grumbolt a b c d you", "grumbolt", "AAA f*o?", ""]
    )
    features = extract_dense_features(
        texts, model.lexicon, np.full(len(texts), NUM_FOLDS)
    )
    targeted_insults = features[:, -6]
    style_features = features[3, -5:]
    assert targeted_insults.tolist() == [1, 0, 0, 0, 0]
    assert (style_features / style_features[-1]).tolist() == [3, 2, 1, 1, 1]
    assert not features[4].any()


def test_keeps_all_documents_when_trained_without_toxic_examples(spark):
    docs = documents(spark, [(id_, f"text {id_}") for id_ in range(20)])
    for labels in ([], [(id_, 0) for id_ in range(20)]):
        model = fit_toxicity_model(
            docs, make_df(spark, LABELS_SCHEMA, labels), num_trees=2
        )
        assert model.remove_toxic(docs).count() == 20


def test_empty_input(spark, model):
    assert_rows_equal(model.score(documents(spark, [])), [])
