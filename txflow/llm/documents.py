"""Shared operator helpers for normalizing, deduplicating and filtering document tables."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    length,
    lit,
    lower,
    max_by,
    octet_length,
    shiftrightunsigned,
    struct,
    translate,
    when,
    xxhash64,
)

from txflow.llm.shuffles import materialize_and_release_shuffles
from txflow.operators.joins import broadcast_if_small


def lower_ascii(text: Column) -> Column:
    """Lowercase A-Z only. ``translate`` is slow, so pure ASCII text uses ``lower`` instead."""
    return when(octet_length(text) == length(text), lower(text)).otherwise(
        translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def uniform(*values: Column) -> Column:
    """Hash the values to a uniform number in [0, 1) that is deterministic across task retries."""
    return shiftrightunsigned(xxhash64(*values), 11) / float(1 << 53)


def text_or_empty(text_col: str) -> Column:
    """Cast the column to string, replacing null with an empty string."""
    return coalesce(col(text_col).cast("string"), lit(""))


def select_id_and_text(documents: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Select only ``doc_id`` and ``text`` to avoid name collisions with an operator's columns."""
    return documents.select(
        col(id_col).cast("long").alias("doc_id"), text_or_empty(text_col).alias("text")
    )


def deduplicate_by_id(documents: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Return one row per id, for operators that compare documents with each other.

    Rows with a null id are dropped. For duplicate ids, the row with the lexicographically greatest
    text is kept. Texts are shuffled only if duplicate ids exist.
    """
    valid_df = documents.filter(col(id_col).isNotNull())
    if (
        valid_df.groupBy(col(id_col).alias("id")).count().filter("count > 1").count()
        == 0
    ):
        return valid_df
    max_text_row = max_by(struct("*"), text_or_empty(text_col)).alias("row")
    return valid_df.groupBy(col(id_col).alias("id")).agg(max_text_row).select("row.*")


def semi_join_ids(
    documents: DataFrame, ids_df: DataFrame, id_col: str = "doc_id"
) -> DataFrame:
    """Keep documents listed in ``ids_df.doc_id``, broadcasting small id lists to avoid a shuffle."""
    return _join_ids(documents, ids_df, id_col, "left_semi")


def anti_join_ids(
    documents: DataFrame, ids_df: DataFrame, id_col: str = "doc_id"
) -> DataFrame:
    """Drop documents listed in ``ids_df.doc_id``."""
    return _join_ids(documents, ids_df, id_col, "left_anti")


def _join_ids(
    documents: DataFrame, ids_df: DataFrame, id_col: str, how: str
) -> DataFrame:
    join_keys_df = broadcast_if_small(
        materialize_and_release_shuffles(ids_df.select("doc_id"), "ids")
    )
    return documents.join(join_keys_df, documents[id_col] == join_keys_df.doc_id, how)
