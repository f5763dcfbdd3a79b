"""Exact deduplication: group documents by a 128-bit hash, then verify byte for byte."""

from collections.abc import Callable
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, md5, unhex

from txflow.llm.documents import (
    select_id_and_text,
    deduplicate_by_id,
    semi_join_ids,
    anti_join_ids,
)
from txflow.llm.shuffles import skew_aware_join, materialize_and_release_shuffles


def md5_bytes(text: Column) -> Column:
    """Return the 128-bit binary MD5 digest used as the grouping key."""
    return unhex(md5(text))


def find_exact_duplicates(
    documents: DataFrame,
    *,
    normalize: Callable[[Column], Column] | None = None,
    keep: Literal["smallest", "largest"] = "smallest",
    content_hash: Callable[[Column], Column] = md5_bytes,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size`` and ``kept`` for each document.

    Documents are duplicates if their texts are byte-identical after `normalize`; the one with the
    smallest (or largest) id is kept. The first pass groups hashes only. Texts that share a hash
    are then grouped by content, with map-side deduplication before the shuffle, so a hash
    collision never drops a document and no group has to fit in a single task.

    Null text is treated as empty. Rows with a null id are dropped, and rows with the same id
    count as one document. Other columns are ignored. Empty input produces empty output.
    """
    keep_agg = {"smallest": F.min, "largest": F.max}[keep]
    agg_exprs = keep_agg("doc_id").alias("keep_id"), count("*").alias("group_size")
    texts = select_id_and_text(
        deduplicate_by_id(documents, id_col, text_col), id_col, text_col
    )

    def normalize_and_hash(df: DataFrame) -> DataFrame:
        df = df.withColumn("text", normalize(col("text"))) if normalize else df
        return df.withColumn("hash", content_hash(col("text")))

    hashes = materialize_and_release_shuffles(
        normalize_and_hash(texts).drop("text"), "hashes"
    )
    hash_groups = materialize_and_release_shuffles(
        hashes.groupBy("hash").agg(*agg_exprs), "hash-groups"
    )
    singletons = hash_groups.filter("group_size = 1").withColumn(
        "doc_id", col("keep_id")
    )
    members = materialize_and_release_shuffles(
        skew_aware_join(
            hashes, hash_groups.filter("group_size > 1"), "hash", "group_size"
        ),
        "hash-members",
    )

    distinct_texts = (
        normalize_and_hash(semi_join_ids(texts, members))
        .select("hash", "text")
        .distinct()
    )
    collisions = materialize_and_release_shuffles(
        distinct_texts.groupBy("hash").count().filter("count > 1"), "collisions"
    )
    if not collisions.isEmpty():
        colliding_members = members.join(collisions, "hash", "left_semi")
        colliding_texts = materialize_and_release_shuffles(
            normalize_and_hash(semi_join_ids(texts, colliding_members)),
            "colliding-texts",
        )
        text_groups = materialize_and_release_shuffles(
            colliding_texts.groupBy("text").agg(*agg_exprs), "text-groups"
        )
        members = anti_join_ids(members, colliding_members).unionByName(
            colliding_texts.join(text_groups, "text").drop("text")
        )
    return singletons.unionByName(members).select(
        "doc_id",
        "keep_id",
        "group_size",
        (col("doc_id") == col("keep_id")).alias("kept"),
    )


def drop_exact_duplicates(
    documents: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", **options
) -> DataFrame:
    """Return the documents kept by `find_exact_duplicates`, preserving all columns."""
    documents = deduplicate_by_id(documents, id_col, text_col)
    dedup_result = find_exact_duplicates(
        documents, id_col=id_col, text_col=text_col, **options
    )
    return anti_join_ids(documents, dedup_result.filter("NOT kept"), id_col)
