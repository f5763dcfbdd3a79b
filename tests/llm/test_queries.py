"""Test corpus queries against equivalent SQL, and trained models against held-out labels."""

import pytest
from pyspark.sql.functions import avg, expr

from tests.support import assert_matches_sql, data_dir
from txflow.equivalent_sql import equivalent_sql
from txflow.llm import queries
from txflow.sources.tables import read_table

QUERIES_WITH_SQL = [
    queries.page_url_verdicts,
    queries.exact_copies,
    queries.near_copies,
    queries.benchmark_overlap,
]


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("query", QUERIES_WITH_SQL)
def test_query_matches_equivalent_sql(spark, query, tables):
    folder = data_dir(tables)
    assert_matches_sql(query(spark, folder), folder, equivalent_sql(query))


def test_language_detection_accuracy_on_held_out_documents(spark):
    folder = data_dir("sf0.01")
    predictions_df = queries.document_languages(spark, folder).filter("held_out")
    labelled_df = predictions_df.join(read_table(spark, folder, "documents"), "doc_id")
    assert labelled_df.agg(expr("avg(int(lang_pred = lang))")).first()[0] >= 0.98


def test_toxicity_recall_and_false_positive_rate_on_held_out_documents(spark):
    folder = data_dir("sf0.1")
    predictions_df = queries.document_toxicity(spark, folder).filter("held_out")
    labelled_df = predictions_df.join(read_table(spark, folder, "labels"), "doc_id")
    positive_rates = dict(labelled_df.groupBy("toxic").agg(avg("predicted")).collect())
    assert positive_rates[1] >= 0.9 and positive_rates[0] <= 0.01


def test_detects_all_declared_licenses(spark):
    folder = data_dir("sf0.01")
    detected = set(
        queries.document_licenses(spark, folder).select("doc_id", "license").collect()
    )
    spdx_ids = {
        "MIT License": "MIT",
        "Apache License": "Apache-2.0",
        "CC BY-NC 4.0": "CC-BY-NC-4.0",
        "Public License, version 3": "GPL-3.0",
        "All rights reserved": "LicenseRef-All-Rights-Reserved",
    }
    docs = read_table(spark, folder, "documents").collect()
    expected = {
        (row.doc_id, spdx_ids[phrase])
        for row in docs
        for phrase in spdx_ids
        if phrase in row.text
    }
    assert expected and expected <= detected
    assert {spdx_id for _, spdx_id in detected} == set(spdx_ids.values())
