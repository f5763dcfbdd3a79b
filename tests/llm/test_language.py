"""Tests for language identification on three synthetic languages with overlapping alphabets."""

import random

import numpy as np
import pytest

from tests.llm.corpus import (
    collect_by_id,
    make_documents,
    random_words,
    with_conflicting_columns,
)
from txflow.llm.language import identify_languages, train_language_model

ALPHABETS = {"aa": "abcdefgh", "bb": "cdefghij", "cc": "αβγδεζ"}


def make_samples(seed, num_samples, num_words):
    rng = random.Random(seed)
    languages = rng.choices(list(ALPHABETS), k=num_samples)
    return [
        (" ".join(random_words(rng, num_words, ALPHABETS[lang])), lang)
        for lang in languages
    ]


def train(spark, rows, num_partitions=2):
    df = spark.createDataFrame(rows, "text string, lang string").repartition(
        num_partitions
    )
    return train_language_model(
        with_conflicting_columns(df), max_documents=900, steps=8000
    )


@pytest.fixture(scope="module")
def model(spark):
    return train(
        spark, [*make_samples(1, 1500, 60), (None, "aa"), ("abc", None), ("12", "bb")]
    )


@pytest.mark.parametrize("words, accepted_share", [(30, (0.99, 1)), (1, (0.5, 0.99))])
def test_rejects_low_confidence_and_accepts_accurate_predictions(
    spark, model, words, accepted_share
):
    texts, labels = zip(*make_samples(2, 600, words))
    predictions = identify_languages(make_documents(spark, texts), model).collect()
    accepted = [
        row.lang_pred == labels[row.doc_id] for row in predictions if row.accepted
    ]
    assert accepted_share[0] <= len(accepted) / len(predictions) <= accepted_share[1]
    assert np.mean(accepted) >= 0.9
    accuracy = np.mean([row.lang_pred == labels[row.doc_id] for row in predictions])
    assert np.mean([row.score for row in predictions]) == pytest.approx(
        accuracy, abs=0.07
    )


def test_prediction_uses_full_text_and_ignores_case(spark, model):
    text = "abab " * 2000 + "ΑΒΓ—δεζ " * 100_000
    assert (
        identify_languages(make_documents(spark, [text]), model).first().lang_pred
        == "cc"
    )


def test_texts_without_letters_are_undetermined(spark, model):
    predictions = collect_by_id(
        identify_languages(
            make_documents(spark, ["漢", None, "", "12 €!", "😀 ́"]), model
        )
    )
    assert predictions.pop(0).lang_pred in ALPHABETS
    assert {row[1:] for row in predictions.values()} == {("und", 0.0, False)}


def test_training_is_invariant_to_partitioning_and_duplicates(spark):
    rows = make_samples(3, 40, 20)
    assert np.array_equal(train(spark, rows).weights, train(spark, rows * 2, 5).weights)


def test_empty_training_set_or_documents(spark):
    model = train(spark, [])
    predictions = identify_languages(
        make_documents(spark, ["abc"] * 2, ids=[None, None]), model
    )
    assert [row.lang_pred for row in predictions.collect()] == ["und"] * 2
    assert identify_languages(make_documents(spark, []), model).isEmpty()
