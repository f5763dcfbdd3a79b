"""From raw documents to a training mix: filter, deduplicate, decontaminate and rebalance.

Each stage takes the session, the previous stage's output, and the data directory. Its result is
materialized as Parquet, so losing an executor never triggers recomputation of an earlier stage.
The first deduplication drops rows with a null id and keeps one row per id. Null text is treated
as empty, other columns are passed through, and empty input produces empty output.

Usage: ``spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA_DIR OUTPUT``
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from txflow.llm.decontamination import drop_contaminated
from txflow.llm.documents import semi_join_ids
from txflow.llm.exact_dedup import drop_exact_duplicates
from txflow.llm.jaccard import drop_near_duplicates
from txflow.llm.mixing import balance_corpus
from txflow.llm.shuffles import materialize_and_release_shuffles
from txflow.llm.toxicity import drop_toxic, label_texts, train_toxicity_model
from txflow.session import get_session
from txflow.sources.tables import read_table, read_table_repartitioned


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labelled documents and drop every document it flags."""
    model = train_toxicity_model(label_texts(docs, read_table(spark, sf_dir, "labels")))
    return drop_toxic(docs, model)


def dedup_exact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate identical texts, keeping the document with the smallest id."""
    return drop_exact_duplicates(docs)


def dedup_near(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id per near-duplicate cluster (Jaccard >= 0.8 on five-word shingles)."""
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain ten consecutive words from a benchmark item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample half of the tokens, rebalancing across sources, languages and topics."""
    return semi_join_ids(docs, balance_corpus(docs).filter("sampled"))


STAGES = [
    ("toxicity", filter_toxicity),
    ("exact_dedup", dedup_exact),
    ("near_dedup", dedup_near),
    ("decontamination", decontaminate),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the retained documents."""
    docs = read_table_repartitioned(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize_and_release_shuffles(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="folder with the tables documents, labels and benchmark"
    )
    parser.add_argument(
        "output", help="new Parquet folder for the documents that are kept"
    )
    args = parser.parse_args()
    with get_session("corpus-pipeline") as spark:
        run(spark, args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
