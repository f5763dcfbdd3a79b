"""Toxicity scoring from the log-likelihood ratio of toxic and non-toxic language models."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asinh,
    coalesce,
    col,
    exp,
    lit,
    make_valid_utf8,
    struct,
    when,
)

from txflow.llm.documents import text_or_empty, uniform
from txflow.llm.kneser_ney import ClassModels, build_class_models, count_ngrams
from txflow.llm.shuffles import materialize_and_release_shuffles
from txflow.operators.joins import broadcast_if_small

# Log-likelihood ratios beyond this many nats per word are scaled logarithmically, since a short
# text can reach a hundred times the ratio of a long one.
_RATIO_UNIT = 0.02
_HISTOGRAM_DIGITS = 2
_PRIOR_WEIGHT = 0.1


@dataclass(frozen=True)
class ToxicityModel:
    """Toxic and non-toxic language models, with a logistic calibration of their likelihood ratio."""

    models: ClassModels
    slope: float = 2.0
    intercept: float = -1.0

    def with_scores(self, df: DataFrame, text: Column, output_col: str) -> DataFrame:
        """Add a struct `output_col` with a 0-1 ``score`` and both mean per-word log-likelihoods.

        The full text is scored. Null texts and texts without words score 0.
        """
        text = make_valid_utf8(coalesce(text, lit("")))
        word_count, non_toxic_ll, toxic_ll = (
            col(output_col)[field] for field in ("words", "mean_0", "mean_1")
        )
        logit = (
            self.slope * asinh((toxic_ll - non_toxic_ll) / _RATIO_UNIT) + self.intercept
        )
        scores = struct(
            when(word_count > 0, 1 / (1 + exp(-logit))).otherwise(0.0).alias("score"),
            toxic_ll.alias("toxic_log_likelihood"),
            non_toxic_ll.alias("ordinary_log_likelihood"),
        )
        return self.models.with_log_likelihoods(df, text, output_col).withColumn(
            output_col, scores
        )


def label_texts(
    documents: DataFrame,
    labels: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
) -> DataFrame:
    """Return ``text`` and ``toxic`` for labelled documents. Conflicting labels resolve to toxic."""
    doc_labels = labels.filter(col(label_col).isNotNull()).groupBy(
        col(id_col).alias("id")
    )
    doc_labels = materialize_and_release_shuffles(
        doc_labels.agg(F.max(label_col).alias("toxic")), "labels"
    )
    texts = documents.select(
        col(id_col).alias("id"), text_or_empty(text_col).alias("text")
    )
    return texts.join(broadcast_if_small(doc_labels), "id").drop("id")


def train_toxicity_model(
    labelled: DataFrame,
    *,
    discount: float = 0.75,
    min_lift: float = 3.0,
    evidence_levels: Sequence[float] = (2, 4, 8),
    calibration_share: float = 0.2,
    text_col: str = "text",
    label_col: str = "toxic",
) -> ToxicityModel:
    """Train a toxicity model on labelled texts, holding out `calibration_share` of them.

    The holdout set is used to calibrate the scores and to select the best of `evidence_levels`, the
    candidate thresholds for treating an n-gram as class-specific. Duplicate texts always land in
    the same split. See `build_class_models` for the smoothing.

    Any label other than 0 or false means toxic, and rows with a null label are dropped. A model
    trained without labels classifies no text as toxic.
    """
    if not 0 < discount < 1:
        raise ValueError("discount must lie between 0 and 1")
    examples = labelled.filter(col(label_col).isNotNull()).select(
        make_valid_utf8(text_or_empty(text_col)).alias("text"),
        col(label_col).cast("boolean").cast("int").alias("label"),
        (
            uniform(lit("calibration"), text_or_empty(text_col)) < calibration_share
        ).alias("held_back"),
    )
    counts = materialize_and_release_shuffles(
        count_ngrams(examples.filter("NOT held_back")), "expression-counts"
    )
    candidates = (
        build_class_models(counts, discount, min_lift, level)
        for level in evidence_levels
    )
    fits = (
        _calibrate(ToxicityModel(models), examples.filter("held_back"))
        for models in candidates
    )
    return min(fits, key=lambda fit: fit[1])[0]


def score_toxicity(
    documents: DataFrame,
    model: ToxicityModel,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``doc_id`` and the fields of `ToxicityModel.with_scores` for every row.

    Duplicate rows and null ids are preserved. Other columns are ignored, and empty input produces
    empty output.
    """
    texts = documents.select(
        col(id_col).alias("doc_id"), text_or_empty(text_col).alias("text")
    )
    return model.with_scores(texts, col("text"), "scored").select("doc_id", "scored.*")


def drop_toxic(
    documents: DataFrame,
    model: ToxicityModel,
    *,
    threshold: float = 0.5,
    text_col: str = "text",
) -> DataFrame:
    """Return the rows that score below `threshold`, preserving all input columns."""
    scored = model.with_scores(documents, text_or_empty(text_col), "_toxicity")
    return scored.filter(col("_toxicity.score") < threshold).drop("_toxicity")


def _calibrate(model: ToxicityModel, holdout: DataFrame) -> tuple[ToxicityModel, float]:
    """Fit Platt scaling on a histogram of log-likelihood ratios, regularized by a weak prior.

    Return the calibrated model and its log loss.
    """
    scored = model.with_scores(holdout, col("text"), "s").select("label", "s.*")
    ratio = (col("toxic_log_likelihood") - col("ordinary_log_likelihood")) / _RATIO_UNIT
    bins = (
        scored.groupBy(F.round(asinh(ratio), _HISTOGRAM_DIGITS), "label")
        .count()
        .collect()
    )
    ratios, labels, counts = np.array(sorted(bins), float).reshape(-1, 3).T

    inputs = np.column_stack((ratios, np.ones(len(ratios))))
    weights = prior = np.array([model.slope, model.intercept])
    for _ in range(100):
        scores = _sigmoid(inputs @ weights)
        gradient = inputs.T @ (counts * (scores - labels)) + _PRIOR_WEIGHT * (
            weights - prior
        )
        hessian = inputs.T * (
            counts * scores * (1 - scores)
        ) @ inputs + _PRIOR_WEIGHT * np.eye(2)
        step = np.linalg.solve(hessian, gradient)
        weights = weights - step / max(1, np.abs(step).max())
    loss = counts @ np.logaddexp(0, (1 - 2 * labels) * (inputs @ weights))
    return (
        replace(model, slope=max(float(weights[0]), 0.0), intercept=float(weights[1])),
        loss,
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
