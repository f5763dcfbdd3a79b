"""Queries that apply the corpus operators to the tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, length, sha2, size

from txflow.llm.decontamination import find_contamination
from txflow.llm.documents import lower_ascii, text_or_empty
from txflow.llm.exact_dedup import find_exact_duplicates
from txflow.llm.jaccard import jaccard_join
from txflow.llm.language import identify_languages, train_language_model
from txflow.llm.licenses import scan_licenses
from txflow.llm.mixing import balance_corpus
from txflow.llm.repeats import remove_repeats
from txflow.llm.toxicity import label_texts, score_toxicity, train_toxicity_model
from txflow.llm.urls import UrlRule, apply_url_rules
from txflow.sources.tables import read_table, read_table_repartitioned

PAGE_RULES = (
    UrlRule("allow", "org", "/"),
    UrlRule("block", "example.org", "/es/"),
    UrlRule("block", "example.org", "/en/1"),
    UrlRule("allow", "com", "/fr/"),
    UrlRule("block", "com", "/de/"),
)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model fitted on the 80% training split."""
    documents = read_table_repartitioned(spark, data_dir, "documents")
    predictions = identify_languages(
        documents, train_language_model(documents.filter(~_is_holdout()))
    )
    return predictions.select(
        "doc_id", _is_holdout().alias("held_out"), "lang_pred", "score", "accepted"
    )


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's host, path and verdict from the longest matching rule (default: allow)."""
    return apply_url_rules(
        read_table(spark, data_dir, "pages"), PAGE_RULES, bare_host=False
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model fitted on the training split's labels."""
    documents = read_table_repartitioned(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels").filter(~_is_holdout())
    scored_df = score_toxicity(
        documents, train_toxicity_model(label_texts(documents, labels))
    )
    return scored_df.select(
        "doc_id",
        _is_holdout().alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
        "toxic_log_likelihood",
        "ordinary_log_likelihood",
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates, ignoring ASCII case, and mark the largest id as the one to keep."""
    documents = read_table_repartitioned(spark, data_dir, "documents")
    digest = sha2(lower_ascii(text_or_empty("text")), 256).alias("text_sha256")
    groups = find_exact_duplicates(documents, normalize=lower_ascii, keep="largest")
    return groups.join(documents.select("doc_id", digest), "doc_id")


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicates into connected components (Jaccard >= 0.9 on three-word shingles)."""
    documents = read_table_repartitioned(spark, data_dir, "documents")
    return jaccard_join(documents, shingle_words=3, threshold=0.9)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all repeated 200-byte substrings and summarize removed and kept bytes per document."""
    deduped_df = remove_repeats(
        read_table_repartitioned(spark, data_dir, "documents"), window=200
    )
    return deduped_df.select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampling probability and flag to balance source, language and topic."""
    return balance_corpus(read_table_repartitioned(spark, data_dir, "documents"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find license statements in the documents and their differences from the standard wording."""
    findings = scan_licenses(read_table(spark, data_dir, "documents"))
    return findings.withColumns(
        {name: array_join(name, " ") for name in ("missing_words", "added_words")}
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and summarize the matched items."""
    documents = read_table_repartitioned(spark, data_dir, "documents")
    overlap_df = find_contamination(
        documents, read_table(spark, data_dir, "benchmark"), window_words=10
    )
    return overlap_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def _is_holdout() -> Column:
    """Return a predicate for the 20% of documents held out from training for evaluation."""
    return crc32(col("doc_id").cast("string")) % 5 == 0
