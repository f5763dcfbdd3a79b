"""Test toxicity scoring on synthetic text, with nonsense words and one bigram as toxic markers."""

import random
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    random_words,
    with_conflicting_columns,
)
from tests.support import assert_rows
from txflow import settings
from txflow.llm.kneser_ney import _encode_texts
from txflow.llm.toxicity import (
    drop_toxic,
    label_texts,
    score_toxicity,
    train_toxicity_model,
)

VOCABULARY = random_words(random.Random(0), 300)
TOXIC_PHRASES = ["zorx", "Quux!", "go away"]


def make_samples(seed, count):
    rng = random.Random(seed)
    rows = []
    for is_toxic in rng.choices([0, 1], [4, 1], k=count):
        words = rng.choices(VOCABULARY, k=rng.randint(40, 200))
        phrase = rng.choice(TOXIC_PHRASES) if is_toxic else "away go"
        for position in range(0, len(words), 25):
            words[position] = phrase
        rows.append((" ".join(words), is_toxic))
    return rows


def train(spark, rows, **options):
    training_df = spark.createDataFrame(rows, "text string, toxic int")
    return train_toxicity_model(with_conflicting_columns(training_df), **options)


@pytest.fixture(scope="module")
def model(spark):
    duplicates = [("harmless phrase zorx " + make_samples(9, 1)[0][0], 1)] * 300
    return train(
        spark, [*make_samples(1, 1000), *duplicates, (None, 0), ("", 1), ("zorx", None)]
    )


def test_classifies_held_out_texts_by_words_and_word_order(spark, model):
    texts, labels = zip(*make_samples(2, 300))
    predictions = score_toxicity(make_documents(spark, texts), model).collect()
    assert (
        np.mean([(row.score >= 0.5) == labels[row.doc_id] for row in predictions])
        >= 0.99
    )


def test_probabilities_sum_to_one_for_each_class_and_context(spark):
    models = train(spark, make_samples(3, 400)).models
    unigrams = models.words.toPandas().set_index("word")
    bigrams = models.bigrams.toPandas()
    assert len(unigrams) > len(set(VOCABULARY))
    for label, unknown_prob in enumerate(models.unknown):
        probabilities = unigrams[f"probability_{label}"]
        backoff = unigrams[f"backoff_{label}"]
        assert min(probabilities.min(), unknown_prob) > 0 and backoff.min() > 0
        assert probabilities.sum() + unknown_prob == pytest.approx(1)
        bigram_mass = bigrams.groupby("before")[f"direct_{label}"].sum()
        assert backoff.add(bigram_mass, fill_value=0).to_numpy() == pytest.approx(1)


def test_learns_toxic_phrase_among_many_distinct_bigrams(spark):
    rng = random.Random(4)
    vocabulary = [f"w{i}" for i in range(3000)]

    def make_text(is_toxic):
        words = rng.choices(vocabulary, k=200)
        words[10::20] = ["plain zorx" if is_toxic else "plain"] * 10
        return " ".join(words)

    model = train(
        spark, [(make_text(i % 5 == 0), int(i % 5 == 0)) for i in range(2500)]
    )
    doc_scores = collect_by_id(
        score_toxicity(
            make_documents(spark, [make_text(False), make_text(True)]), model
        )
    )
    assert doc_scores[0].score < 0.1 and doc_scores[1].score > 0.9
    phrase_scores = collect_by_id(
        score_toxicity(make_documents(spark, ["plain zorx", "plain unseen"]), model)
    )
    assert (
        phrase_scores[0].toxic_log_likelihood
        > phrase_scores[1].toxic_log_likelihood + 1
    )


@pytest.mark.parametrize("limit", ["-1", "1000000"])
def test_scores_match_reference_formula_with_and_without_broadcast(
    spark, model, configure, limit
):
    texts = [*EDGE_CASE_TEXTS, *(text for text, _ in make_samples(5, 30))]
    unigrams = {row.word: row for row in model.models.words.collect()}
    bigrams = {(row.before, row.word): row for row in model.models.bigrams.collect()}

    def log_probability(label, prev, word):
        bigram_prob = (
            bigrams[prev, word][f"direct_{label}"] if (prev, word) in bigrams else 0
        )
        unigram_prob = (
            unigrams[word][f"probability_{label}"]
            if word in unigrams
            else model.models.unknown[label]
        )
        return np.log(
            bigram_prob
            + (unigrams[prev][f"backoff_{label}"] if prev in unigrams else 1)
            * unigram_prob
        )

    configure({settings.BROADCAST_LIMIT: limit})
    docs_df = make_documents(spark, texts)
    doc_scores = collect_by_id(score_toxicity(docs_df, model))
    for doc_id, text in enumerate(texts):
        hashes, codes, _ = _encode_texts(pa.array([text or ""]))
        word_pairs = list(pairwise(hashes[codes].tolist()))
        expected = [
            np.mean([log_probability(label, *pair) for pair in word_pairs])
            for label in (1, 0)
        ]
        assert doc_scores[doc_id][2:] == pytest.approx(expected)
    filtered_df = drop_toxic(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    assert set(collect_by_id(filtered_df)) == {
        doc_id for doc_id, row in doc_scores.items() if row.score < 0.5
    }


def test_duplicate_toxic_samples_do_not_make_benign_words_toxic(spark, model):
    assert (
        score_toxicity(make_documents(spark, ["harmless phrase"]), model).first().score
        < 0.5
    )


def test_scores_edge_cases_and_does_not_truncate_long_texts(spark, model):
    text_with_toxic_suffix = " ".join(VOCABULARY) * 100 + " zorx" * 3000
    doc_scores = collect_by_id(
        score_toxicity(
            make_documents(spark, [*EDGE_CASE_TEXTS, text_with_toxic_suffix]), model
        )
    )
    assert [doc_scores[doc_id].score for doc_id in range(4)] == [0] * 4
    assert [doc_id for doc_id, row in doc_scores.items() if row.score >= 0.5] == [
        len(EDGE_CASE_TEXTS)
    ]


def test_drop_toxic_preserves_columns_duplicates_and_null_ids(spark, model):
    docs_df = make_documents(
        spark, ["zorx zorx", "fine", "fine", None], ids=[1, 2, 2, None]
    )
    filtered_df = drop_toxic(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    assert_rows(filtered_df.select("doc_id"), [(2,), (2,), (None,)])


def test_conflicting_labels_resolve_to_toxic(spark):
    labels = [(0, 0), (0, 1), (1, None), (2, 0), (None, 1)]
    labelled_df = label_texts(
        make_documents(spark, ["a", "b", None]),
        spark.createDataFrame(labels, "doc_id long, toxic int"),
    )
    assert_rows(labelled_df, [("a", 1), ("", 0)])


@pytest.mark.parametrize("rows", [[], [(f"calm {i}", 0) for i in range(20)]])
def test_model_trained_without_toxic_labels_drops_nothing(spark, rows):
    model = train(spark, rows)
    assert drop_toxic(make_documents(spark, ["zorx", "calm"]), model).count() == 2
    assert score_toxicity(make_documents(spark, []), model).isEmpty()
