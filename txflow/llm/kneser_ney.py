"""Interpolated Kneser-Ney word bigram models for two classes with a shared backoff distribution.

For a class c and the discount D (Chen and Goodman, 1998):

    P_c(w | v) = max(count_c(v w) - D, 0) / count_c(v)  +  backoff_c(v) * P_c(w)
    P_c(w)     = max(contexts_c(w) - D, 0) / contexts_c  +  backoff_c * P_shared(w)

``contexts`` is the continuation count: the number of distinct words that precede a word. An n-gram
keeps class-specific counts only if it is discriminative, i.e. significantly more frequent in one
class. The probability mass of rare and neutral n-grams goes to the backoff weight, and from there
to a distribution pooled from both classes' continuation counts. Such n-grams are therefore about
equally likely under both models and cannot outweigh the discriminative ones.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bit_count,
    bitwise_not,
    col,
    explode,
    explode_outer,
    expr,
    greatest,
    isnull,
    least,
    lit,
    log,
    monotonically_increasing_id,
    shiftright,
    struct,
    when,
    xxhash64,
)

from txflow.llm.batches import (
    PUNCTUATION_TRANSLATION,
    apply_in_slices,
    run_starts,
    iter_slices,
    split_words,
    to_struct_array,
)
from txflow.llm.shuffles import materialize_and_release_shuffles
from txflow.operators.joins import broadcast_if_small, fits_broadcast, lookup

CLASSES = (0, 1)

# Words are encoded as 31-bit hashes. This value is reserved for the start and end of each text.
_BOUNDARY = 0
# Each bigram has two bitmasks of this width to estimate its distinct preceding words and texts.
_MASK_BITS = 16
_MASK = (1 << _MASK_BITS) - 1
_MIN_BIGRAM_SOURCES = 3


@dataclass(frozen=True)
class ClassModels:
    """Both models as DataFrames with per-class columns, plus the `unknown` word probabilities.

    `words` holds each vocabulary word's ``probability`` and ``backoff`` weight, and `bigrams` holds
    each discriminative bigram's ``direct`` probability. `gains` is the derived scoring table: the
    log-likelihood added by each occurrence of an n-gram (``expression``), relative to a text of the
    same length with only unknown words. Words are keyed there by the bitwise complement of their
    hash, so unigram keys are negative and bigram keys are non-negative.
    """

    words: DataFrame
    bigrams: DataFrame
    unknown: tuple[float, ...]
    gains: DataFrame

    def with_log_likelihoods(
        self, df: DataFrame, text: Column, output_col: str
    ) -> DataFrame:
        """Add a struct column with the word count and per-class mean log probability per token.

        A text's tokens (``steps``) are its words plus the end marker. If the gains table fits the
        broadcast limit, it is shipped to the tasks; otherwise it is joined to the texts' n-grams.
        Both strategies give the same result.
        """
        add_gain_sums = (
            self._summed_in_tasks
            if fits_broadcast(self.gains)
            else self._summed_by_join
        )
        sums = col(output_col)
        means = [
            (sums[f"gain_{c}"] / sums["steps"] + math.log(self.unknown[c])).alias(
                f"mean_{c}"
            )
            for c in CLASSES
        ]
        word_count = (sums["steps"] - 1).alias("words")
        return add_gain_sums(df, text, output_col).withColumn(
            output_col, struct(word_count, *means)
        )

    def _summed_in_tasks(
        self, df: DataFrame, text: Column, output_col: str
    ) -> DataFrame:
        table = self.gains.toArrow().sort_by("expression")
        keys = table["expression"].to_numpy()
        gains = np.array([table[f"gain_{c}"].to_numpy() for c in CLASSES])
        word_lookup, bigram_lookup = (
            (keys[mask], np.pad(gains[:, mask], ((0, 0), (0, 1))))
            for mask in (keys < 0, keys >= 0)
        )
        sum_gains_udf = arrow_udf(
            apply_in_slices(
                lambda texts: _sum_gains(texts, *word_lookup, *bigram_lookup)
            ),
            "steps long, gain_0 double, gain_1 double",
        )
        return df.withColumn(output_col, sum_gains_udf(text))

    def _summed_by_join(
        self, df: DataFrame, text: Column, output_col: str
    ) -> DataFrame:
        indexed_df = materialize_and_release_shuffles(
            df.withColumn("_text_no", monotonically_increasing_id()), "texts"
        )
        ngram_counts = indexed_df.select("_text_no", text.alias("text")).mapInArrow(
            _count_ngram_occurrences, "_text_no long, expression long, uses long"
        )
        sums = struct(
            expr("sum(IF(expression < 0, uses, 0))").alias("steps"),
            *(
                expr(f"sum(uses * coalesce(gain_{c}, 0))").alias(f"gain_{c}")
                for c in CLASSES
            ),
        )
        sums_df = (
            lookup(ngram_counts, self.gains, "expression")
            .groupBy("_text_no")
            .agg(sums.alias(output_col))
        )
        return indexed_df.join(sums_df, "_text_no").drop("_text_no")


def build_class_models(
    counts: DataFrame, discount: float, min_lift: float, min_llr: float
) -> ClassModels:
    """Build both class models from the materialized output of `count_ngrams`.

    An n-gram is discriminative if the log-likelihood ratio for being more than `min_lift` times as
    frequent in one class is at least `min_llr`. The threshold is tripled for bigrams because there
    are more of them. The models keep every word and discriminative bigram, with no size limit.
    """
    words = counts.filter("before IS NULL")
    bigrams = counts.filter("before IS NOT NULL")
    sources_0, sources_1, *context_totals = _sum_columns(
        words, "sources_0", "sources_1", "contexts_0", "contexts_1"
    )
    odds = (sources_1 + 1) / (sources_0 + 1)
    llr = _log_likelihood_ratio(col("sources_0"), col("sources_1"), odds, min_lift)
    words = words.withColumn("telling", llr >= min_llr)
    bigrams = bigrams.filter(llr >= 3 * min_llr)
    bigrams = materialize_and_release_shuffles(
        bigrams.select("before", "word", "count_0", "count_1"), "telling-bigrams"
    )
    return _build_smoothed_models(words, bigrams, context_totals, discount)


def _encode_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return distinct word hashes, a flat array of indices into them, and each token's text index."""
    words = split_words(pc.utf8_lower(texts), PUNCTUATION_TRANSLATION)
    hashes = np.append((words.hashes() % (2**31 - 1) + 1).astype(np.int64), _BOUNDARY)
    codes = np.full(len(words.codes) + len(texts) + 1, len(hashes) - 1)
    codes[np.arange(len(words.codes)) + words.owners + 1] = words.codes
    lengths = np.bincount(words.owners, minlength=len(texts))
    return hashes, codes, np.repeat(np.arange(len(texts)), lengths + 1)


def _count_bigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for label in CLASSES:
            class_batch = batch.filter(pc.equal(batch["label"], label))
            for chunk in iter_slices(class_batch["text"], 4 << 20):
                hashes, codes, text_indices = _encode_texts(class_batch["text"][chunk])
                tokens = hashes[codes]
                prev_word, word = tokens[:-1], tokens[1:]
                left_context = np.where(
                    prev_word == _BOUNDARY, _BOUNDARY, np.roll(prev_word, 1)
                )
                text_hashes = class_batch["text_hash"][chunk].to_numpy()[text_indices]
                masks = (
                    1 << left_context % _MASK_BITS
                    | 1 << text_hashes % _MASK_BITS + _MASK_BITS
                )
                is_first_in_text = np.zeros(len(word), np.int64)
                is_first_in_text[
                    np.unique(text_indices << 32 | word, return_index=True)[1]
                ] = 1

                bigrams = prev_word << 32 | word
                order = np.argsort(bigrams)
                group_starts = run_starts(bigrams[order])
                yield pa.record_batch(
                    {
                        "bigram": bigrams[order[group_starts]],
                        "label": np.full(len(group_starts), label),
                        "count": np.diff(group_starts, append=len(order)),
                        "texts": np.add.reduceat(is_first_in_text[order], group_starts),
                        "masks": np.bitwise_or.reduceat(masks[order], group_starts),
                    }
                )


def count_ngrams(labelled_df: DataFrame) -> DataFrame:
    """Count the unigrams and bigrams in ``text`` for each ``label`` (0 or 1).

    Return one row per word, with a null ``before``, and one per bigram with enough support.
    ``sources`` estimates independent occurrences, so duplicate texts and repetitions within a text
    do not increase it.
    """
    partial_counts = labelled_df.withColumn("text_hash", xxhash64("text")).mapInArrow(
        _count_bigrams, "bigram long, label long, count long, texts long, masks long"
    )
    bigram_aggs = []
    ngram_aggs = [F.count("*").alias("contexts")]
    source_cols = {}
    for c in CLASSES:
        bigram_aggs += [
            expr(f"sum(IF(label = {c}, count, 0)) AS count_{c}"),
            expr(f"sum(IF(label = {c}, texts, 0)) AS texts_{c}"),
            expr(f"bit_or(IF(label = {c}, masks, 0)) AS masks_{c}"),
        ]
        ngram_aggs += [
            expr(f"sum(count_{c}) AS count_{c}"),
            expr(f"sum(texts_{c}) AS texts_{c}"),
            expr(f"bit_or(IF(before IS NULL, 0, masks_{c})) AS masks_{c}"),
            expr(f"count_if(count_{c} > 0) AS contexts_{c}"),
        ]
        word_sources = when(isnull("before"), least(f"contexts_{c}", f"texts_{c}"))
        source_cols[f"sources_{c}"] = word_sources.otherwise(
            least(
                _estimate_distinct_count(c, 0), _estimate_distinct_count(c, _MASK_BITS)
            )
        )

    bigrams = partial_counts.groupBy("bigram").agg(*bigram_aggs)
    has_min_support = (
        greatest(*(_estimate_distinct_count(c, 0) for c in CLASSES))
        >= _MIN_BIGRAM_SOURCES
    )
    ngrams = when(has_min_support, array(lit(None), shiftright("bigram", 32)))
    ngrams = bigrams.select("*", explode_outer(ngrams).alias("before"))
    word = col("bigram").bitwiseAND(2**32 - 1).alias("word")
    return ngrams.groupBy("before", word).agg(*ngram_aggs).withColumns(source_cols)


def _estimate_distinct_count(label: int, shift: int) -> Column:
    """Estimate a distinct count from a bitmask, falling back to the raw count when it saturates."""
    set_bits = bit_count(shiftright(f"masks_{label}", shift).bitwiseAND(_MASK))
    return when(set_bits < 0.75 * _MASK_BITS, set_bits).otherwise(col(f"count_{label}"))


def _log_likelihood_ratio(
    count_0: Column, count_1: Column, odds: float, lift: float
) -> Column:
    """Return the binomial log-likelihood ratio for two class counts.

    The null hypothesis is that the odds of class 1 to class 0 are within a factor `lift` of `odds`.
    """
    total = count_0 + count_1
    min_prob, max_prob = (
        lit(bound / (1 + bound)) for bound in (odds / lift, odds * lift)
    )
    expected_prob = least(greatest(count_1 / total, min_prob), max_prob)

    def llr_term(count: Column, prob: Column) -> Column:
        return when(count > 0, count * log(count / total / prob)).otherwise(0.0)

    return llr_term(count_0, 1 - expected_prob) + llr_term(count_1, expected_prob)


def _build_smoothed_models(
    words: DataFrame, bigrams: DataFrame, context_totals: list[int], discount: float
) -> ClassModels:
    is_discriminative = col("telling")
    num_classes = sum((col(f"contexts_{c}") > 0).cast("int") for c in CLASSES)
    shared_count = when(is_discriminative, discount * num_classes).otherwise(
        col("contexts")
    )

    def apply_discount(col_name: str) -> Column:
        return greatest(col(col_name) - discount, lit(0.0))

    class_probs = [
        when(
            is_discriminative,
            apply_discount(f"contexts_{c}") / max(context_totals[c], 1),
        ).otherwise(0.0)
        for c in CLASSES
    ]
    shared_total, *class_masses = _sum_columns(words, shared_count, *class_probs)
    unknown_probs = tuple((1 - mass) / (shared_total + 1) for mass in class_masses)
    words = words.select(
        "word",
        *_per_class("count_{c} AS uses_{c}"),
        *(
            (class_probs[c] + shared_count * unknown_probs[c]).alias(f"probability_{c}")
            for c in CLASSES
        ),
    )

    bigram_vocab = bigrams.select(
        explode(array("before", "word")).alias("word")
    ).distinct()
    bigram_vocab = materialize_and_release_shuffles(
        words.join(broadcast_if_small(bigram_vocab), "word", "left_semi"),
        "paired-words",
    )
    prev_word_counts = bigram_vocab.select(
        col("word").alias("before"), *_per_class("uses_{c}")
    )
    word_probs = bigram_vocab.select("word", *_per_class("probability_{c}"))
    direct_probs = {
        f"direct_{c}": apply_discount(f"count_{c}") / greatest(f"uses_{c}", lit(1))
        for c in CLASSES
    }
    bigrams = lookup(
        lookup(bigrams, prev_word_counts, "before"), word_probs, "word"
    ).withColumns(direct_probs)
    bigrams = materialize_and_release_shuffles(bigrams, "bigram-probabilities")
    backoffs = bigrams.groupBy("before").agg(
        *_per_class("1 - sum(direct_{c}) AS backoff_{c}")
    )
    word_backoffs = broadcast_if_small(backoffs.withColumnRenamed("before", "word"))
    words = words.join(word_backoffs, "word", "left").fillna(
        1.0, ["backoff_0", "backoff_1"]
    )
    return ClassModels(
        words,
        bigrams,
        unknown_probs,
        _compute_log_prob_gains(words, bigrams, backoffs, unknown_probs),
    )


def _compute_log_prob_gains(
    words: DataFrame,
    bigrams: DataFrame,
    backoffs: DataFrame,
    unknown_probs: tuple[float, ...],
) -> DataFrame:
    """Compute each n-gram's log probability gain over the unknown-word baseline.

        log P(w | v) = log backoff(v) + log P(w) + log(1 + direct(v w) / (backoff(v) P(w)))

    Every token, including the boundary, occurs once as v and once as w, so the first two terms are
    assigned to the unigram. A neutral word with a single context has the same probability as an
    unknown word, so its gain is zero.
    """
    word_gains = words.select(
        bitwise_not("word").alias("expression"),
        *(
            log(expr(f"backoff_{c} * probability_{c}") / unknown_probs[c]).alias(
                f"gain_{c}"
            )
            for c in CLASSES
        ),
    )
    bigram_gains = lookup(bigrams, backoffs, "before").select(
        expr("shiftleft(before, 32) | word AS expression"),
        *_per_class("log1p(direct_{c} / (backoff_{c} * probability_{c})) AS gain_{c}"),
    )
    return materialize_and_release_shuffles(
        word_gains.unionByName(bigram_gains).filter("gain_0 != 0 OR gain_1 != 0"),
        "gains",
    )


def _per_class(sql_template: str) -> list[Column]:
    return [expr(sql_template.format(c=c)) for c in CLASSES]


def _sum_columns(df: DataFrame, *cols: Column | str) -> list:
    return [total or 0 for total in df.agg(*map(F.sum, cols)).first()]


def _sum_gains(
    texts: pa.Array,
    word_keys: np.ndarray,
    word_gains: np.ndarray,
    bigram_keys: np.ndarray,
    bigram_gains: np.ndarray,
) -> pa.Array:
    hashes, codes, text_indices = _encode_texts(texts)
    tokens = hashes[codes]
    word_indices = _lookup_sorted(word_keys, ~hashes)[codes[1:]]
    bigram_indices = _lookup_sorted(bigram_keys, tokens[:-1] << 32 | tokens[1:])
    sums = {
        f"gain_{c}": np.bincount(
            text_indices,
            word_gains[c][word_indices] + bigram_gains[c][bigram_indices],
            len(texts),
        )
        for c in CLASSES
    }
    return to_struct_array(
        steps=np.bincount(text_indices, minlength=len(texts)), **sums
    )


def _count_ngram_occurrences(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in iter_slices(batch["text"]):
            hashes, codes, text_indices = _encode_texts(batch["text"][chunk])
            prev_word = hashes[codes[:-1]]
            word = hashes[codes[1:]]
            key_cols = {
                "_text_no": np.tile(
                    batch["_text_no"][chunk].to_numpy()[text_indices], 2
                ),
                "expression": np.append(~word, prev_word << 32 | word),
            }
            counts = pa.table(key_cols).group_by(list(key_cols), use_threads=False)
            counts = counts.aggregate([([], "count_all")]).select(
                [*key_cols, "count_all"]
            )
            yield from counts.rename_columns([*key_cols, "uses"]).to_batches()


def _lookup_sorted(sorted_keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the index of each value in `sorted_keys`, or ``len(sorted_keys)`` if it is missing."""
    indices = np.searchsorted(sorted_keys, values)
    if len(sorted_keys):
        indices[sorted_keys.take(indices, mode="clip") != values] = len(sorted_keys)
    return indices
