"""Tests for exact deduplication."""

import pytest
from pyspark.sql.functions import length

from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents
from tests.support import assert_rows
from txflow.llm.documents import lower_ascii
from txflow.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    md5_bytes,
)
from txflow.llm.shuffles import skew_aware_join


@pytest.mark.parametrize(
    "content_hash", [md5_bytes, length], ids=["sound", "colliding"]
)
def test_only_byte_identical_texts_are_duplicates(spark, content_hash):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS[2:],
        "ward",
        "Word",
        "solitary",
        *["hot"] * 30,
    ]
    keys = [text or "" for text in texts]
    expected = [
        (i, keys.index(k), keys.count(k), keys.index(k) == i)
        for i, k in enumerate(keys)
    ]
    assert_rows(
        find_exact_duplicates(make_documents(spark, texts), content_hash=content_hash),
        expected,
    )


@pytest.mark.usefixtures("as_if_large")
def test_ascii_only_case_folding_with_keep_largest(spark):
    docs = make_documents(spark, ["Äb", "ÄB", "äb", "AB", "ab"])
    assert_rows(
        find_exact_duplicates(docs, normalize=lower_ascii, keep="largest").select(
            "doc_id", "keep_id"
        ),
        [(0, 1), (1, 1), (2, 2), (3, 4), (4, 4)],
    )


def test_dedup_keeps_all_columns_and_one_row_per_id(spark):
    docs = make_documents(
        spark, ["a", "a", "a", "b", "c", "d"], ids=[5, 5, 7, 8, 8, None]
    )
    deduped = drop_exact_duplicates(docs)
    assert deduped.columns == docs.columns
    assert_rows(deduped.select("doc_id", "text"), [(5, "a"), (8, "c")])


def test_empty_input(spark):
    assert find_exact_duplicates(make_documents(spark, [])).isEmpty()


@pytest.mark.parametrize("hot_keys", [1, 3, 100])
def test_skew_aware_join_matches_inner_join_for_any_hot_key_count(spark, hot_keys):
    df = spark.range(200).selectExpr("id", "least(id % 20, 9) AS key")
    key_counts = df.filter("key > 0").groupBy("key").count()
    expected = df.join(key_counts, "key").collect()
    assert_rows(skew_aware_join(df, key_counts, "key", "count", hot_keys), expected)
