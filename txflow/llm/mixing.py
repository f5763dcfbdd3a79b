"""Corpus mixing to target shares by iterative proportional fitting (Deming and Stephan, 1940).

A *margin* is a column such as source, language or topic. A document's sampling probability is the
product of one factor per margin, capped at 1. Iterative proportional fitting (raking) updates each
margin's factors in turn until the expected token counts match the target shares of all margins.

All processing uses DataFrame functions. Each step aggregates a materialized contingency table of
token totals per combination of values. Targets and factors are DataFrames with one row per value,
so high-cardinality margins are supported.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat,
    expr,
    greatest,
    least,
    lit,
    size,
    when,
)

from txflow.llm.documents import text_or_empty, uniform
from txflow.llm.shuffles import materialize_and_release_shuffles
from txflow.llm.topics import classify_topic, tokenize
from txflow.operators.joins import fits_broadcast, lookup

# Maps each margin to a DataFrame of ``value`` and ``weight``, or to a value-to-weight mapping. In
# a mapping, the key None covers null and all unlisted values.
Targets = Mapping[str, DataFrame | Mapping[str | None, float]]


@dataclass(frozen=True)
class Margin:
    """A margin's materialized lookup `table`, one row per ``_key``; broadcast if `is_small`."""

    key: Column
    table: DataFrame
    is_small: bool

    def joined(self, rows: DataFrame, key: Column, **columns: str) -> DataFrame:
        """Left join `columns` from the lookup table onto `rows` by `key`; null if unmatched."""
        lookup_df = self.table.select(
            "_key", *(col(old).alias(new) for new, old in columns.items())
        )
        keyed_df = rows.withColumn("_key", key)
        if self.is_small:
            keyed_df = keyed_df.join(broadcast(lookup_df), "_key", "left")
        else:
            keyed_df = lookup(keyed_df, lookup_df, "_key")
        return keyed_df.drop("_key")


@dataclass(frozen=True)
class Mixture:
    """Fitted sampling factors and the residual `error` of the worst-fitting margin.

    The error is a fraction of the sample's token budget. Absolute deviations are summed over a
    margin's values, so deviations spread across many small values still count.
    """

    factors: Mapping[str, Margin]
    error: float = math.inf

    def with_probability(self, rows: DataFrame) -> DataFrame:
        """Add a ``probability`` column with each row's sampling probability."""
        keys = {name: margin.key for name, margin in self.factors.items()}
        return _with_probability(rows, self.factors, keys)


def tempered_targets(
    rows: DataFrame,
    margins: Sequence[str],
    *,
    exponent: float = 0.7,
    max_boost: float = 1.5,
    tokens_col: str = "n_tokens",
) -> dict[str, DataFrame]:
    """Compute smoothed targets per margin: token shares raised to `exponent`, normalized to 1.

    No value's share grows by more than a factor of `max_boost`; the excess is redistributed to the
    other values. Every value that has tokens, including null, gets its own target.
    """
    if not max_boost >= 1:
        raise ValueError("max_boost must be at least 1")
    (total_tokens,) = rows.agg(F.sum(_token_count(tokens_col))).first()
    targets = {}
    for name in margins:
        shares = rows.groupBy(col(name).cast("string").alias("value"))
        shares = shares.agg(
            (F.sum(_token_count(tokens_col)) / (total_tokens or 1)).alias("share")
        )
        shares = materialize_and_release_shuffles(
            shares.filter("share > 0"), "mixture-shares"
        )
        weight = _normalize_weights(
            shares, col("share") ** exponent, col("share") * max_boost
        )
        targets[name] = shares.select("value", weight.alias("weight"))
    return targets


def fit_mixture(
    rows: DataFrame,
    targets: Targets,
    *,
    token_share: float = 0.5,
    tolerance: float = 1e-4,
    max_sweeps: int = 50,
    tokens_col: str = "n_tokens",
) -> Mixture:
    """Fit factors so a sample of `token_share` of all tokens matches `targets` within `tolerance`.

    Targets are relative weights; targets for values with no tokens are ignored. A value without a
    target is never sampled. If the targets require more tokens than are available, fitting stops
    once the error plateaus, and the result's ``error`` reports the remaining deviation.
    """
    if not targets or not 0 < token_share <= 1:
        raise ValueError(
            "there must be a margin, and token_share must lie within (0, 1]"
        )
    initial_factor = token_share ** (1 / len(targets))
    margins = {
        name: _build_margin(rows, name, weights, initial_factor)
        for name, weights in targets.items()
    }
    group_cols = [
        margin.key.alias(f"margin_{i}") for i, margin in enumerate(margins.values())
    ]
    cells = rows.groupBy(*group_cols).agg(
        F.sum(_token_count(tokens_col)).alias("tokens")
    )
    cells = materialize_and_release_shuffles(
        cells.filter("tokens > 0"), "mixture-cells"
    )
    keys = dict(zip(targets, map(col, cells.columns)))
    token_budget = token_share * (cells.agg(F.sum("tokens")).first()[0] or 0)

    def compute_marginal_totals(name: str) -> DataFrame:
        expected_sizes = _with_probability(cells, margins, keys).select(
            keys[name].alias("_key"), expr("nullif(tokens * probability, 0) AS size")
        )
        combined = margins[name].table.select("_key", "weight", "factor")
        combined = combined.unionByName(
            expected_sizes, allowMissingColumns=True
        ).groupBy("_key")
        sums = (F.sum(column).alias(column) for column in ("weight", "factor", "size"))
        return materialize_and_release_shuffles(
            combined.agg(*sums).filter("weight > 0"), "mixture-factors"
        )

    error, target_sizes = math.inf, {}
    for _ in range(max_sweeps):
        residual_dfs = []
        for name, margin in margins.items():
            totals = compute_marginal_totals(name)
            if name not in target_sizes:
                (total_weight,) = totals.filter("size > 0").agg(F.sum("weight")).first()
                target_sizes[name] = col("weight") * (
                    token_budget / (total_weight or 1)
                )
            factor = col("factor") * coalesce(
                target_sizes[name] / col("size"), lit(1.0)
            )
            margins[name] = replace(margin, table=totals.withColumn("factor", factor))
            residual = F.abs(col("size") - target_sizes[name]).alias("miss")
            residual_dfs.append(totals.select(lit(name).alias("margin"), residual))
        margin_residuals = (
            reduce(DataFrame.union, residual_dfs)
            .groupBy("margin")
            .sum("miss")
            .collect()
        )
        prev_error = error
        error = max(
            (residual / token_budget for _, residual in margin_residuals if residual),
            default=0.0,
        )
        if error <= tolerance or abs(prev_error - error) <= tolerance / 100:
            break
    return Mixture(margins, error)


def sample_to_targets(
    rows: DataFrame,
    targets: Targets,
    *,
    seed: int = 0,
    id_col: str = "doc_id",
    **options,
) -> DataFrame:
    """Add each row's sampling ``probability`` from `fit_mixture` and a ``sampled`` flag.

    The random draw depends only on the id and `seed`, so reruns are reproducible and rows with the
    same id, including null, get the same draw. Null or negative token counts are treated as zero,
    and a null margin value maps to the None target. Existing ``probability`` and ``sampled``
    columns are overwritten. Empty input produces empty output. Rows are shuffled only when a
    margin's factor table is too large to broadcast.
    """
    weighted_df = fit_mixture(rows, targets, **options).with_probability(rows)
    return weighted_df.withColumn(
        "sampled", uniform(lit(seed), col(id_col)) < col("probability")
    )


def balance_corpus(documents: DataFrame, **options) -> DataFrame:
    """Run `sample_to_targets` with `tempered_targets` over ``source``, ``lang`` and topic.

    Expects ``doc_id``, ``text``, ``source`` and ``lang``; other columns are ignored. Drops the
    text and adds ``topic`` and ``n_tokens`` (derived from its words), ``probability`` and
    ``sampled``. Null text has zero tokens and the general topic. The text column is read once.
    """
    metadata_cols = "doc_id", "source", "lang"
    tokenized_df = documents.select(
        *metadata_cols, tokenize(text_or_empty("text")).alias("words")
    )
    topic = classify_topic(col("words"))
    n_tokens = size("words").cast("long")
    metadata_df = tokenized_df.select(
        *metadata_cols, topic.alias("topic"), n_tokens.alias("n_tokens")
    )
    metadata_df = materialize_and_release_shuffles(metadata_df, "topics")
    targets = tempered_targets(metadata_df, ("source", "lang", "topic"))
    return sample_to_targets(metadata_df, targets, **options)


def _token_count(tokens_col: str) -> Column:
    return greatest(col(tokens_col).cast("long"), lit(0))


def _normalize_weights(rows: DataFrame, weight: Column, cap: Column) -> Column:
    """Scale the weights so that they sum to 1 after each is clipped to its `cap`.

    Each pass redistributes the remaining weight to uncapped values, until no more reach their cap.
    """
    scale = 0.0
    while True:
        is_capped = weight * scale >= cap
        capped_sum, uncapped_sum = rows.agg(
            F.sum(when(is_capped, cap).otherwise(0.0)), F.sum(when(~is_capped, weight))
        ).first()
        if not uncapped_sum or capped_sum + scale * uncapped_sum >= 1 - 1e-9:
            return least(weight * scale, cap)
        scale = (1 - capped_sum) / uncapped_sum


def _null_safe_key(value: Column) -> Column:
    """Encode a value as a non-null string join key, so that nulls match each other."""
    return coalesce(concat(lit("="), value.cast("string")), lit(""))


def _build_margin(
    rows: DataFrame,
    name: str,
    weights: DataFrame | Mapping[str | None, float],
    initial_factor: float,
) -> Margin:
    value = col(name).cast("string")
    if not isinstance(weights, DataFrame):
        value = when(
            value.isin([category for category in weights if category is not None]),
            value,
        )
        columns = {
            "value": pa.array(list(weights)).cast(pa.string()),
            "weight": pa.array(list(weights.values()), pa.float64()),
        }
        weights = rows.sparkSession.createDataFrame(pa.table(columns))
    table = weights.groupBy(_null_safe_key(col("value")).alias("_key")).agg(
        F.sum("weight").cast("double").alias("weight"),
        lit(initial_factor).alias("factor"),
    )
    table = materialize_and_release_shuffles(
        table.filter("weight IS DISTINCT FROM 0"), "mixture-targets"
    )
    if not table.filter("weight IS NULL OR isnan(weight) OR weight < 0").isEmpty():
        raise ValueError("target weights must not be negative")
    return Margin(_null_safe_key(value), table, fits_broadcast(table))


def _with_probability(
    rows: DataFrame, margins: Mapping[str, Margin], keys: Mapping[str, Column]
) -> DataFrame:
    factor_cols = [f"_factor_{i}" for i in range(len(margins))]
    for factor_col, (name, margin) in zip(factor_cols, margins.items()):
        rows = margin.joined(rows, keys[name], **{factor_col: "factor"})
    product = coalesce(math.prod(map(col, factor_cols)), lit(0.0))
    return rows.withColumn("probability", least(product, lit(1.0))).drop(*factor_cols)
