"""Test the corpus pipeline on synthetic documents with one type of defect per stage."""

import random

import pytest
from pyspark.sql.functions import expr, lit

import corpus_pipeline
from tests.llm.corpus import make_documents, mutate_words, random_words
from txflow.llm.shuffles import materialize_and_release_shuffles
from txflow.sources.tables import read_table


def write_folder(spark, folder, texts, ids, labels, items):
    extra_columns = {"source": expr("string(nullif(doc_id % 3, 2))"), "lang": lit("en")}
    tables = {
        "documents": make_documents(spark, texts, ids).withColumns(extra_columns),
        "labels": spark.createDataFrame(labels, "doc_id long, toxic int"),
        "benchmark": spark.createDataFrame(items, "item_id long, text string"),
    }
    for name, df in tables.items():
        df.write.parquet(str(folder / f"{name}.parquet"))
    return str(folder)


def test_each_stage_drops_only_expected_documents(spark, tmp_path):
    rng = random.Random(5)
    vocabulary = random_words(rng, 400)
    question = random_words(rng, 12)
    texts = [rng.choices(vocabulary, k=150) for _ in range(400)]
    for toxic_text in texts[:80]:
        toxic_text[::20] = ["zorx"] * 8
    texts += [
        texts[100],
        mutate_words(rng, texts[101], 1),
        question + rng.choices(vocabulary, k=90),
    ]
    folder = write_folder(
        spark,
        tmp_path,
        texts=[*map(" ".join, texts), None, None, "no id"],
        ids=[*range(403), 403, 403, None],
        labels=[(doc_id, int(doc_id < 80)) for doc_id in range(0, 400, 2)],
        items=[(1, " ".join(question))],
    )

    docs_df, dropped_ids = read_table(spark, folder, "documents"), {}
    for name, stage in corpus_pipeline.STAGES:
        filtered_df = materialize_and_release_shuffles(
            stage(spark, docs_df, folder), name
        )
        assert filtered_df.columns == docs_df.columns
        dropped_ids[name] = {
            row.doc_id for row in docs_df.exceptAll(filtered_df).collect()
        }
        docs_df = filtered_df
    assert len(dropped_ids.pop("mixing")) == pytest.approx(160, abs=35)
    assert dropped_ids == {
        "toxicity": set(range(80)),
        "exact_dedup": {400, 403, None},
        "near_dedup": {401},
        "decontamination": {402},
    }


def test_empty_tables(spark, tmp_path):
    assert corpus_pipeline.run(
        spark, write_folder(spark, tmp_path, [], [], [], [])
    ).isEmpty()
