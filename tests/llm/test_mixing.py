"""Tests for raking (iterative proportional fitting) and sampling."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    has_python_udf,
    with_conflicting_columns,
)
from txflow import settings
from txflow.llm.mixing import (
    balance_corpus,
    fit_mixture,
    sample_to_targets,
    tempered_targets,
)

TARGETS = {
    "source": {"web": 2, "books": 1, None: 1},
    "lang": {"en": 0.6, "de": 0.4, "absent": 0.5},
    "topic": {"0": 1, "1": 1},
}


@pytest.fixture(scope="module")
def rows(spark):
    df = spark.range(30_000).selectExpr(
        "id AS doc_id",
        "CASE id % 7 WHEN 0 THEN 'books' WHEN 1 THEN NULL ELSE 'web' END AS source",
        "IF(id % 5 = 0 OR id % 14 = 0, 'de', 'en') AS lang",
        "id % 3 AS topic",
        "nullif(id % 101, 50) - 1 AS n_tokens",
        "'stale' AS probability",
    )
    return with_conflicting_columns(df)


def test_sample_matches_all_target_marginals(rows):
    mixed = sample_to_targets(rows, TARGETS, token_share=0.28)
    token_budget = 0.28 * rows.filter("n_tokens > 0").agg(F.sum("n_tokens")).first()[0]
    expected = {
        "source": {"web": 0.5, "books": 0.25, None: 0.25},
        "lang": {"en": 0.6, "de": 0.4},
        "topic": {0: 0.5, 1: 0.5, 2: 0},
    }
    for weight, tolerance in (("probability", 2e-4), ("int(sampled)", 0.02)):
        share = expr(f"sum({weight} * greatest(n_tokens, 0))") / token_budget
        for margin, shares in expected.items():
            actual = dict(mixed.groupBy(margin).agg(share).collect())
            assert actual == pytest.approx(shares, abs=tolerance)
    assert mixed.agg(F.max("probability")).first()[0] == 1


def test_sampling_depends_on_seed_but_not_partitioning(rows):
    def sample_ids(df, seed):
        mixed = sample_to_targets(df, {"lang": {"en": 3, "de": 1}}, seed=seed)
        return set(mixed.filter("sampled").select("doc_id").collect())

    assert (
        sample_ids(rows, 1) == sample_ids(rows.repartition(5), 1) != sample_ids(rows, 2)
    )


def test_infeasible_targets_report_large_fit_error(rows):
    assert fit_mixture(rows, {"lang": {"en": 1, "de": 9}}, token_share=0.9).error > 0.5


def test_tempering_caps_boost_and_keeps_rare_values(spark):
    sizes = [("a", 81), ("b", 16), ("c", 2), (None, 1)]
    df = spark.createDataFrame(sizes, "source string, n_tokens long")
    targets = tempered_targets(df, ["source"], exponent=0.5, max_boost=3)
    expected = {"a": 0.63, "b": 0.28, "c": 0.06, None: 0.03}
    assert dict(targets["source"].collect()) == pytest.approx(expected)


def test_default_targets_rebalance_medium_sized_sources(spark):
    sizes = {"hot": 10, **{f"site {n}": 1 for n in range(20)}}
    df = spark.createDataFrame(list(sizes.items()), "source string, n_tokens long")
    expected = {source: size**0.7 / (10**0.7 + 20) for source, size in sizes.items()}
    assert dict(tempered_targets(df, ["source"])["source"].collect()) == pytest.approx(
        expected
    )


@pytest.mark.parametrize("limit", ["-1", "10000000"])
def test_raking_covers_all_long_tail_sources(spark, configure, limit):
    configure({settings.BROADCAST_LIMIT: limit})
    df = spark.range(10_000).selectExpr(
        "id AS doc_id", "id AS source", "10 AS n_tokens"
    )
    mixed = sample_to_targets(df, tempered_targets(df, ["source"]))
    assert mixed.columns == [*df.columns, "probability", "sampled"]
    assert [row.probability for row in mixed.collect()] == pytest.approx([0.5] * 10_000)


@pytest.mark.parametrize(
    "texts", [[*EDGE_CASE_TEXTS, "Court: buy, SALE.", "theorem court"], []]
)
def test_balances_corpus_without_python_udfs(spark, texts):
    docs = make_documents(spark, texts).withColumns(
        {"source": lit("web"), "lang": lit(None)}
    )
    mixed = balance_corpus(docs.withColumn("lang", col("lang").cast("string")))
    actual = [
        (row.topic, row.n_tokens) for _, row in sorted(collect_by_id(mixed).items())
    ]
    expected = [("general", n) for n in (0, 0, 0, 0, 3, 2, 1, 80_000)]
    expected += [("commerce", 3), ("law", 2)]
    assert actual == expected[: len(texts)]
    assert not has_python_udf(mixed)
