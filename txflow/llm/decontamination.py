"""Benchmark decontamination using an Aho-Corasick automaton over all test items' word n-grams."""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_sort,
    arrow_udf,
    col,
    collect_list,
    explode,
    expr,
    flatten,
    length,
    lit,
    pmod,
    size,
    xxhash64,
)

from txflow.llm.batches import (
    PUNCTUATION_TRANSLATION,
    apply_in_slices,
    merge_ranges,
    split_words,
)
from txflow.llm.documents import select_id_and_text, deduplicate_by_id, text_or_empty
from txflow.llm.shuffles import materialize_and_release_shuffles
from txflow.llm.window_automaton import WindowAutomaton

_SPAN_FIELDS = ("first_word", "end_word", "start", "end")
_SPANS_TYPE = f"array<struct<{', '.join(f'{name}: long' for name in _SPAN_FIELDS)}>>"
_SCAN_RESULT_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "item_ids": pa.list_(pa.string()),
        "spans": pa.list_(pa.struct(dict.fromkeys(_SPAN_FIELDS, pa.int64()))),
    }
)


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    **options,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_hit``, ``item_ids`` and ``spans`` for each document.

    Text is split on non-alphanumeric ASCII characters, with A-Z lowercased. ``n_hit`` counts the
    words covered by a match of a benchmark item's window; see `build_benchmark_scans` for windows
    and `options`. ``item_ids`` lists the matched items as sorted, distinct strings. ``spans`` holds
    the maximal runs of matched words as half-open word and character ranges in the original text.

    Null text has no words. Rows with a null id are dropped, and the rest are deduplicated by id.
    Other columns are ignored. Empty input returns no rows, and an empty benchmark matches nothing.
    """
    texts_df = select_id_and_text(
        deduplicate_by_id(documents, id_col, text_col), id_col, text_col
    )
    scan_dfs = []
    for scan_expr, is_last in build_benchmark_scans(benchmark, col("text"), **options):
        result_df = texts_df.select("doc_id", scan_expr.alias("found")).select(
            "doc_id", "found.*"
        )
        scan_dfs.append(
            result_df
            if is_last
            else materialize_and_release_shuffles(result_df, "contamination")
        )
    result_df = (
        scan_dfs[0]
        if len(scan_dfs) == 1
        else _merge_scan_results(reduce(DataFrame.unionByName, scan_dfs))
    )
    n_hit_sql = "aggregate(spans, 0L, (sum, span) -> sum + span.end_word - span.first_word) AS n_hit"
    return result_df.selectExpr("doc_id", "n_words", n_hit_sql, "item_ids", "spans")


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, *, text_col: str = "text", **options
) -> DataFrame:
    """Drop rows that match the benchmark, keeping all columns. Documents are not shuffled."""
    for scan_expr, is_last in build_benchmark_scans(
        benchmark, text_or_empty(text_col), **options
    ):
        clean_df = documents.filter(size(scan_expr["spans"]) == 0)
        documents = (
            clean_df
            if is_last
            else materialize_and_release_shuffles(clean_df, "uncontaminated")
        )
    return documents


def build_benchmark_scans(
    benchmark: DataFrame,
    text: Column,
    *,
    window_words: int = 10,
    automaton_bytes: int = 12 << 20,
    item_id_col: str = "item_id",
    item_text_cols: Sequence[str] = ("text",),
) -> Iterator[tuple[Column, bool]]:
    """Yield ``(scan_expr, is_last)`` pairs whose expressions scan `text` for benchmark matches.

    A window is `window_words` consecutive words from one of an item's `item_text_cols`, such as its
    question or answer. Shorter text forms a single window, and null or wordless text has none. An
    item with a null id still matches words but is omitted from ``item_ids``.

    Each automaton covers about `automaton_bytes` of broadcast item text. Each worker builds it
    once, using about 40 times that much memory. A larger benchmark is sharded across several
    automata, with one scan per shard.
    """
    item_texts = array(
        *(text_or_empty(col_name).cast("binary") for col_name in item_text_cols)
    )
    items_df = benchmark.select(
        col(item_id_col).cast("string").alias("item_id"),
        explode(item_texts).alias("text"),
    ).distinct()
    (total_bytes,) = items_df.agg(F.sum(length("text") + 16)).first()
    n_shards = max(1, math.ceil((total_bytes or 0) / automaton_bytes))
    for shard_index in range(n_shards):
        shard_df = items_df.filter(
            pmod(xxhash64("item_id", "text"), lit(n_shards)) == shard_index
        )
        broadcast_items = benchmark.sparkSession.sparkContext.broadcast(
            _BenchmarkItems(shard_df.toArrow(), window_words)
        )
        yield _scan(text, broadcast_items), shard_index == n_shards - 1


def _scan(text: Column, broadcast_items: Broadcast) -> Column:
    scan_fn = apply_in_slices(lambda texts: broadcast_items.value.scan(texts))
    scan_udf = arrow_udf(
        scan_fn, f"n_words long, item_ids array<string>, spans {_SPANS_TYPE}"
    )
    return scan_udf(text.cast("binary"))


@dataclass
class _BenchmarkItems:
    """Benchmark rows (``item_id``, ``text``) whose automaton each worker caches across tasks."""

    rows: pa.Table
    window_words: int

    @cached_property
    def _automaton(self) -> WindowAutomaton:
        words = split_words(self.rows["text"].combine_chunks(), PUNCTUATION_TRANSLATION)
        return WindowAutomaton(words, self.window_words)

    def scan(self, texts: pa.Array) -> pa.Array:
        """Return the word count, matched item ids and matched spans for each text."""
        words = split_words(texts, PUNCTUATION_TRANSLATION)
        word_offsets = np.searchsorted(words.owners, np.arange(len(texts) + 1))
        matches = self._automaton.find(words)
        match_offsets = np.searchsorted(matches.firsts, word_offsets)

        results = [(n_words, [], []) for n_words in np.diff(word_offsets).tolist()]
        for row in np.flatnonzero(np.diff(match_offsets)):
            starts, ends, windows = (
                field[match_offsets[row] : match_offsets[row + 1]] for field in matches
            )
            item_ids = (
                self.rows["item_id"].take(self._automaton.holders(windows)).drop_null()
            )
            spans = _merge_spans(
                texts[row].as_py(), starts - word_offsets[row], ends - word_offsets[row]
            )
            results[row] = results[row][0], sorted(set(item_ids.to_pylist())), spans
        return pa.array(results, _SCAN_RESULT_TYPE)


def _merge_spans(text: bytes, starts: np.ndarray, ends: np.ndarray) -> list[tuple]:
    """Merge overlapping or adjacent word ranges and add their character offsets in the text."""
    starts, ends = merge_ranges(starts, ends)
    in_word = np.frombuffer(text.translate(PUNCTUATION_TRANSLATION), np.uint8) != ord(
        " "
    )
    word_starts, word_ends = (
        np.flatnonzero(np.diff(in_word, prepend=0, append=0)).reshape(-1, 2).T
    )
    continuation_bytes = np.flatnonzero(np.frombuffer(text, np.uint8) >> 6 == 0b10)
    offsets = np.array([word_starts[starts], word_ends[ends - 1]])
    offsets -= np.searchsorted(continuation_bytes, offsets)
    return list(zip(starts, ends, *offsets))


def _merge_scan_results(scan_results_df: DataFrame) -> DataFrame:
    """Merge the scan results from all benchmark shards into one row per document."""
    merged_spans_sql = f"""aggregate(
        array_sort(flatten(collect_list(spans))),
        CAST(array() AS {_SPANS_TYPE}),
        (done, span) -> CASE
            WHEN span.end_word <= get(done, 0).end_word THEN done
            WHEN span.first_word <= get(done, 0).end_word THEN array_prepend(
                slice(done, 2, size(done)),
                named_struct('first_word', done[0].first_word, 'end_word', span.end_word,
                             'start', done[0].start, 'end', span.end))
            ELSE array_prepend(done, span) END,
        done -> reverse(done))"""
    return scan_results_df.groupBy("doc_id").agg(
        F.max("n_words").alias("n_words"),
        array_sort(array_distinct(flatten(collect_list("item_ids")))).alias("item_ids"),
        expr(merged_spans_sql).alias("spans"),
    )
