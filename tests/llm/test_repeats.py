"""Test induced suffix sorting and substring deduplication against brute-force results."""

import hashlib
import os
import random
import re
import tracemalloc
from collections import Counter
from unittest import mock

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, mutate_words, random_words
from tests.support import assert_rows, data_dir
from txflow.llm import induced_sort, queries
from txflow.llm.induced_sort import SpillAllocator, sort_suffixes
from txflow.llm.repeats import remove_repeats
from txflow.sources.tables import read_table

RUNS = st.tuples(st.lists(st.integers(1, 4), max_size=6), st.integers(1, 12))


def brute_force(texts, window):
    encoded = [(text or "").encode() for text in texts]
    window_counts = Counter(
        data[i : i + window] for data in encoded for i in range(len(data) - window + 1)
    )
    for data in encoded:
        duplicate_mask = bytearray(len(data))
        for i in range(len(data) - window + 1):
            if window_counts[data[i : i + window]] > 1:
                duplicate_mask[i : i + window] = b"\1" * window
        deduplicated = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
        yield len(data), [
            match.span() for match in re.finditer(b"\1+", duplicate_mask)
        ], deduplicated


def removed(df):
    rows = sorted(df.collect())
    return [
        (row.n_bytes, [tuple(span) for span in row.removed], bytes(row.kept))
        for row in rows
    ]


def make_corpus():
    rng = random.Random(4)
    passage = random_words(rng, 70)
    long_text = random_words(rng, 2500)
    texts = [random_words(rng, 30) + passage + random_words(rng, 30) for _ in range(60)]
    texts += [
        long_text,
        mutate_words(rng, long_text, 30),
        long_text[700:900],
        *[random_words(rng, 80)] * 20,
    ]
    texts += [random_words(rng, 60, "äöü€") * 2, random_words(rng, 300)]
    at_limit = "".join(random_words(rng, 60))[:200]
    below_limit = "".join(random_words(rng, 60))[:199]
    boundary_cases = [
        f"<{at_limit}",
        f"{at_limit}>",
        f"({below_limit})",
        f"[{below_limit}]",
        below_limit[:100],
        below_limit[100:],
    ]
    return [
        *map(" ".join, texts),
        *boundary_cases,
        *EDGE_CASE_TEXTS,
        "x" * 200,
        "y" * 201,
        "uv" * 101,
        "z" * 5000,
    ]


@pytest.mark.parametrize(
    "window, shard_bytes", [(200, 1 << 20), (200, 6000), (9, 20_000)]
)
def test_remove_repeats_matches_brute_force_across_shard_sizes(
    spark, window, shard_bytes
):
    texts = make_corpus()
    result_df = remove_repeats(
        make_documents(spark, texts),
        window=window,
        shard_bytes=shard_bytes,
        memory_bytes=4096,
    )
    assert removed(result_df) == list(brute_force(texts, window))


@pytest.mark.usefixtures("as_if_large")
def test_duplicate_rows_do_not_count_as_repeated_substrings(spark):
    docs_df = make_documents(
        spark, ["abcdef", "abcdef", "abcdef", "cdefgh"], ids=[1, 1, None, 2]
    )
    assert removed(remove_repeats(docs_df, window=3)) == [
        (6, [(2, 6)], b"ab"),
        (6, [(0, 4)], b"gh"),
    ]


def test_no_documents(spark):
    assert remove_repeats(make_documents(spark, [])).isEmpty()


def test_repeated_passages_query_matches_brute_force(spark):
    folder = data_dir("sf0.001")
    ids, texts = zip(
        *read_table(spark, folder, "documents").select("doc_id", "text").collect()
    )
    expected = [
        (
            doc_id,
            size,
            size - len(deduplicated),
            len(spans),
            hashlib.sha256(deduplicated).hexdigest(),
        )
        for doc_id, (size, spans, deduplicated) in zip(ids, brute_force(texts, 200))
    ]
    assert_rows(queries.repeated_passages(spark, folder), expected)


def test_shards_stay_in_memory_when_shared_folder_is_not_mounted(spark, monkeypatch):
    monkeypatch.setattr("txflow.llm.repeats._mounted_work_folder", lambda _: None)
    result_df = remove_repeats(
        make_documents(spark, ["abcabcd"]), window=3, memory_bytes=0
    )
    assert removed(result_df) == [(7, [(0, 6)], b"d")]


@settings(deadline=None)
@given(
    st.lists(RUNS, max_size=12),
    st.integers(1, 4),
    st.integers(1, 30),
    st.integers(5, 99),
)
def test_suffix_and_lcp_arrays_match_brute_force(
    tmp_path_factory, runs, repeats, depth, block_size
):
    allocator = SpillAllocator(str(tmp_path_factory.getbasetemp()), memory_bytes=64)
    symbols = [
        symbol for pattern, count in runs for symbol in pattern * count
    ] * repeats + [0]
    text = np.array(symbols + [0] * (depth - 1), np.uint16)
    with mock.patch.object(induced_sort, "BLOCK", block_size):
        suffix_array, lcp_array = sort_suffixes(text, depth, allocator)
    expected = sorted(range(len(symbols)), key=lambda i: symbols[i:])
    prefixes = [
        os.path.commonprefix([symbols[a:], symbols[b:]])
        for a, b in zip(expected, expected[1:])
    ]
    assert list(suffix_array) == expected
    assert list(lcp_array) == [0] + [min(len(prefix), depth) for prefix in prefixes]


def test_suffix_sort_peak_memory_is_well_below_output_size(tmp_path):
    half = np.random.default_rng(0).integers(1, 20, 1_000_000, np.uint16)
    text = np.concatenate((half, half, np.zeros(20, np.uint16)))
    tracemalloc.start()
    suffix_array, lcp_array = sort_suffixes(
        text, 20, SpillAllocator(str(tmp_path), memory_bytes=1 << 14)
    )
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert (lcp_array == 20).sum() == len(half) - 19
    assert peak_bytes < (suffix_array.nbytes + lcp_array.nbytes) / 3
