from random import Random

import pytest

from askhouse.llm.language_id import fit_language_model, identify_languages
from askhouse.llm.queries import document_languages
from tests.llm.corpus import documents, read_column, with_clashing_columns, words
from tests.support import assert_rows_equal, make_df

LABELLED_SCHEMA = "text string, lang string"
# Alphabets of three synthetic languages.
ALPHABETS = {"aa": "abcdefgh", "bb": "ghijklmn", "cc": "αβγδεζ"}


def make_multilingual_text(rng: Random, **counts: int) -> str:
    tokens = [
        word
        for lang, count in counts.items()
        for word in words(rng, count, ALPHABETS[lang])
    ]
    return " ".join(tokens)


@pytest.fixture(scope="module")
def examples(spark):
    rng = Random(1)
    rows = [
        (make_multilingual_text(rng, **{lang: 400}), lang)
        for lang in ALPHABETS
        for _ in range(10)
    ]
    edge_case_rows = [rows[0], (None, "aa"), ("123", "none"), ("unlabelled", None)]
    return with_clashing_columns(make_df(spark, LABELLED_SCHEMA, rows + edge_case_rows))


@pytest.fixture(scope="module")
def model(examples):
    return fit_language_model(examples)


def test_held_out_accuracy(spark, site):
    labels = read_column(site, "documents", "lang")
    rows = document_languages(spark, site).collect()
    assert sorted(row.doc_id for row in rows) == sorted(labels)
    assert all(0 <= row.score <= 1 for row in rows)
    is_correct = [row.lang_pred == labels[row.doc_id] for row in rows if row.held_out]
    assert sum(is_correct) >= 0.97 * len(is_correct) > 0


def test_detects_languages_and_shares_in_multilingual_text(spark, model):
    rng = Random(2)
    mixtures = [
        {"bb": 3},
        {"aa": 500},
        {"cc": 70, "aa": 30},
        {"bb": 50, "cc": 30, "aa": 20},
    ]
    mixtures.append({"aa": 100_000, "bb": 150_000})
    docs = documents(
        spark,
        enumerate(make_multilingual_text(rng, **counts).upper() for counts in mixtures),
    )
    for id_, lang_pred, score, languages in identify_languages(docs, model).collect():
        shares = {
            lang: n / sum(mixtures[id_].values()) for lang, n in mixtures[id_].items()
        }
        assert dict(languages) == pytest.approx(shares, abs=0.03)
        assert (lang_pred, score) == tuple(languages[0]) and lang_pred == max(
            shares, key=shares.get
        )


def test_texts_without_letters_are_undetermined(spark, model):
    rows = [(1, None), (2, ""), (2, ""), (None, "12 ½ … ́ 😀")]
    result = identify_languages(with_clashing_columns(documents(spark, rows)), model)
    assert model.languages == list(ALPHABETS)
    assert result.collect() == [(id_, "und", 0.0, []) for id_, _ in rows]


def test_breaks_ties_alphabetically(spark):
    tied_model = fit_language_model(
        make_df(spark, LABELLED_SCHEMA, [("same", "y"), ("same", "x")])
    )
    assert (
        identify_languages(documents(spark, [(1, "same")]), tied_model)
        .first()
        .lang_pred
        == "x"
    )


def test_empty_tables(spark, model):
    assert_rows_equal(identify_languages(documents(spark, []), model), [])
    untrained = fit_language_model(make_df(spark, LABELLED_SCHEMA, []))
    assert (
        identify_languages(documents(spark, [(1, "word")]), untrained).first().lang_pred
        == "und"
    )


def test_raises_when_max_languages_is_exceeded(examples):
    with pytest.raises(ValueError, match="more than 2 languages"):
        fit_language_model(examples, max_languages=2)
