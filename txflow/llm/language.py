"""Language identification by averaged subword embeddings and a softmax (Joulin et al., 2017)."""

import itertools
from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    count,
    greatest,
    lit,
    make_valid_utf8,
    substring,
)

from txflow.llm.batches import apply_in_slices, iter_slices, to_struct_array
from txflow.llm.documents import text_or_empty, uniform
from txflow.llm.subwords import mean_embeddings, subword_indices
from txflow.operators.joins import broadcast_if_small

UNDETERMINED = "und"

_CALIBRATION_EVERY = 8


@dataclass(frozen=True)
class LanguageModel:
    """A trained language classifier whose size is set by the number of buckets and dimensions.

    The logits for a text with n subwords are scaled by ``sharpness * n / (n + half_evidence)``.
    A prediction is accepted if its probability is at least `min_probability`.
    """

    languages: tuple[str, ...]
    embeddings: np.ndarray
    weights: np.ndarray
    min_probability: float
    sharpness: float = 1.0
    half_evidence: float = 1.0

    def predict(self, text: Column) -> Column:
        """Return a struct of ``lang_pred``, its calibrated probability ``score``, and ``accepted``.

        Texts are not truncated. The result is ``und`` with score 0 if the text is null or has no
        letters, or if the model has no languages. Ties are broken by language name, ascending.
        """
        predict_udf = arrow_udf(
            apply_in_slices(self._predict),
            "lang_pred string, score double, accepted boolean",
        )
        return predict_udf(make_valid_utf8(coalesce(text, lit(""))))

    def probabilities(
        self, text_embeddings: np.ndarray, counts: np.ndarray
    ) -> np.ndarray:
        """Compute per-language probabilities from each text's mean embedding and subword count."""
        scale = self.sharpness * counts / (counts + self.half_evidence)
        return _softmax(text_embeddings @ self.weights * scale[:, None])

    def _predict(self, texts: pa.Array) -> pa.Array:
        text_embeddings, counts = mean_embeddings(texts, self.embeddings)
        language_probs = (
            self.probabilities(text_embeddings, counts) * (counts > 0)[:, None]
        )
        scores = np.column_stack((np.zeros(len(texts)), language_probs))
        best_scores = scores.max(axis=1)
        return to_struct_array(
            lang_pred=pa.array((UNDETERMINED, *self.languages)).take(
                scores.argmax(axis=1)
            ),
            score=best_scores,
            accepted=(best_scores >= self.min_probability) & (best_scores > 0),
        )


def train_language_model(
    labelled_df: DataFrame,
    *,
    max_documents: int = 5000,
    excerpt_lengths: Sequence[int] = (12, 40, 120, 360),
    buckets: int = 1 << 17,
    dimensions: int = 16,
    steps: int = 40_000,
    learning_rate: float = 0.5,
    min_probability: float = 0.9,
    seed: int = 0,
    text_col: str = "text",
    lang_col: str = "lang",
) -> LanguageModel:
    """Train the classifier with SGD on excerpts from at most `max_documents` documents.

    The sample is deduplicated and, where possible, balanced across languages. Each document yields
    one excerpt at a random offset per length in `excerpt_lengths`; short excerpts let the model
    learn how reliable short inputs are. One eighth of the sample is held out for probability
    calibration. Predictions with a calibrated probability below `min_probability` are rejected.

    Rows with a null language or no letters do not contribute to training. If there are no other
    rows, the model learns no languages.
    """
    df = labelled_df.select(col(lang_col).cast("string"), text_or_empty(text_col)).toDF(
        "lang", "text"
    )
    sample = _sample_excerpts(
        df.filter("lang IS NOT NULL"), max_documents, excerpt_lengths, seed
    )
    languages, labels = np.unique(sample["lang"].to_numpy(), return_inverse=True)
    excerpts = sample["excerpts"].combine_chunks().flatten()
    labels = np.repeat(labels, len(excerpt_lengths))
    doc_indices = np.arange(len(labels)) // len(excerpt_lengths)
    is_holdout = doc_indices % _CALIBRATION_EVERY == _CALIBRATION_EVERY - 1

    rng = np.random.default_rng(seed)
    model = LanguageModel(
        tuple(languages),
        np.zeros((buckets + 1, dimensions), np.float32),
        rng.normal(0, dimensions**-0.5, (dimensions, len(languages))).astype(
            np.float32
        ),
        min_probability,
    )
    examples = _build_examples(
        excerpts.filter(~is_holdout), labels[~is_holdout], buckets
    )
    _run_sgd(model, examples, min(steps, 100 * len(examples)), learning_rate, rng)
    return _calibrate(model, excerpts.filter(is_holdout), labels[is_holdout])


def identify_languages(
    documents: DataFrame,
    model: LanguageModel,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``doc_id`` and the `LanguageModel.predict` fields for each row, without a shuffle.

    Duplicate rows and null IDs are preserved. Other columns are ignored. Empty input produces
    empty output.
    """
    prediction = model.predict(text_or_empty(text_col)).alias("predicted")
    predictions_df = documents.select(col(id_col).alias("doc_id"), prediction)
    return predictions_df.select("doc_id", "predicted.*")


def _sample_excerpts(
    df: DataFrame, max_documents: int, excerpt_lengths: Sequence[int], seed: int
) -> pa.Table:
    language_counts = broadcast_if_small(
        df.groupBy("lang").agg(count("*").alias("size"))
    )

    def extract_excerpt(length: int) -> Column:
        max_offset = greatest(F.length("text") - length, lit(0))
        start = (uniform(col("draw"), lit(length)) * max_offset).cast("int") + 1
        return make_valid_utf8(substring("text", start, length))

    randomized_df = df.join(language_counts, "lang").withColumn(
        "draw", uniform(lit(seed), col("text"))
    )
    # A language contributes at most max_documents rows, so prune by estimated rank within it.
    candidates_df = randomized_df.withColumn("place", col("draw") * col("size"))
    candidates_df = candidates_df.filter(col("place") < max_documents)
    excerpts = array(*map(extract_excerpt, excerpt_lengths)).alias("excerpts")
    deduplicated_df = candidates_df.select("place", "lang", excerpts).distinct()
    return deduplicated_df.orderBy("place", "lang").limit(max_documents).toArrow()


def _build_examples(
    excerpts: pa.Array, labels: np.ndarray, buckets: int
) -> list[tuple]:
    """Return (unique subword IDs, relative frequencies, label) for each excerpt with letters."""
    examples = []
    for chunk in iter_slices(excerpts, 1 << 18):
        subword_ids, excerpt_indices = subword_indices(excerpts[chunk], buckets)
        split_points = np.searchsorted(
            excerpt_indices, np.arange(1, len(labels[chunk]))
        )
        for ids, label in zip(
            np.split(subword_ids, split_points, axis=1), labels[chunk]
        ):
            unique_ids, counts = np.unique(ids[ids > 0], return_counts=True)
            if len(unique_ids):
                examples.append(
                    (unique_ids, (counts / counts.sum()).astype(np.float32), label)
                )
    return examples


def _run_sgd(
    model: LanguageModel,
    examples: list[tuple],
    steps: int,
    learning_rate: float,
    rng: np.random.Generator,
) -> None:
    """Minimize cross-entropy in place using single-example SGD with linear learning rate decay."""
    embeddings = model.embeddings
    weights = model.weights
    for step in range(steps):
        subword_ids, frequencies, label = examples[rng.integers(len(examples))]
        subword_embeddings = embeddings.take(subword_ids, axis=0)
        text_embedding = frequencies @ subword_embeddings
        gradient = _softmax(text_embedding @ weights)
        gradient[label] -= 1
        gradient *= learning_rate * (1 - step / steps)
        embeddings[subword_ids] = subword_embeddings - frequencies[:, None] * (
            weights @ gradient
        )
        weights -= text_embedding[:, None] * gradient


def _calibrate(
    model: LanguageModel, excerpts: pa.Array, labels: np.ndarray
) -> LanguageModel:
    """Grid-search the logit scaling and return the model with the lowest holdout log loss."""
    text_embeddings, counts = mean_embeddings(excerpts, model.embeddings)
    text_embeddings, labels, counts = (
        text_embeddings[counts > 0],
        labels[counts > 0],
        counts[counts > 0],
    )
    if not len(labels):
        return model

    def log_loss(candidate: LanguageModel) -> float:
        true_label_probs = candidate.probabilities(text_embeddings, counts)[
            np.arange(len(labels)), labels
        ]
        return -np.log(true_label_probs + 1e-9).sum()

    grid = itertools.product(np.geomspace(0.25, 8, 16), np.geomspace(1, 512, 10))
    return min(
        (replace(model, sharpness=a, half_evidence=b) for a, b in grid), key=log_loss
    )


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True, initial=-np.inf))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)
