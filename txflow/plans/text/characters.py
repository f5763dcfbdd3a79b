"""Character frequencies. A character is one Unicode code point; no normalization is applied.

Exploding text into one row per character costs far more than the counting itself, so tasks count
code points in NumPy arrays and return only the counts to Spark. The task functions are nested so
that they are pickled by value and executors do not need this package installed.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, make_valid_utf8

Batches = Iterator[pa.RecordBatch]

_NUM_CODE_POINTS = 0x110000
_CHARS_PER_CHUNK = 1 << 20
_ROWS_PER_CHUNK = 1 << 11


def char_counts(texts: DataFrame) -> DataFrame:
    """Count the occurrences of each character in the `text` column across all rows."""

    def count_partition(batches: Batches) -> Batches:
        totals = np.zeros(_NUM_CODE_POINTS, np.int64)
        for batch in batches:
            joined_text = "".join(batch["text"].drop_null().to_pylist())
            for start in range(0, len(joined_text), _CHARS_PER_CHUNK):
                chunk = joined_text[start : start + _CHARS_PER_CHUNK]
                np.add.at(totals, np.frombuffer(chunk.encode("utf-32-le"), "<u4"), 1)
        code_points = np.flatnonzero(totals)
        yield pa.record_batch(
            {
                "code_point": pa.array(code_points, pa.int32()),
                "char_text": pa.array(map(chr, code_points), pa.string()),
                "occurrences": totals[code_points],
            }
        )

    return (
        texts.select(make_valid_utf8("text").alias("text"))
        .mapInArrow(
            count_partition, "code_point int, char_text string, occurrences bigint"
        )
        .groupBy("code_point", "char_text")
        .agg(F.sum("occurrences").alias("occurrences"))
    )


def top_chars(char_counts: DataFrame, count: int = 10) -> DataFrame:
    """Return the most frequent characters in `char_counts` output, breaking ties by code point."""
    return char_counts.orderBy(desc("occurrences"), "code_point").limit(count)


def top_chars_per_document(documents: DataFrame, count: int = 5) -> DataFrame:
    """Return the most frequent characters for each (`doc_id`, `text`) row, without a shuffle."""

    def rank_chunk(
        doc_ids: pa.Array, texts: pa.Array, lengths: np.ndarray
    ) -> pa.RecordBatch:
        joined_text = pc.binary_join(
            pa.ListArray.from_arrays([0, len(texts)], texts), ""
        )[0].as_py()
        # Pack one sort key per character: row index in the high bits, code point in the low 21.
        row_indices = np.repeat(np.arange(len(texts), dtype=np.uint32) << 21, lengths)
        packed_keys = row_indices | np.frombuffer(
            joined_text.encode("utf-32-le"), "<u4"
        )
        packed_keys, counts = np.unique(packed_keys, return_counts=True)
        row_indices = packed_keys >> 21
        ranks = (
            np.arange(len(row_indices)) - np.searchsorted(row_indices, row_indices) + 1
        )
        top_indices = np.lexsort((-counts, row_indices))[ranks <= count]
        code_points, inverse = np.unique(
            packed_keys[top_indices] % (1 << 21), return_inverse=True
        )
        return pa.record_batch(
            {
                "doc_id": doc_ids.take(row_indices[top_indices]),
                "place": ranks[ranks <= count].astype(np.int32),
                "char_text": pa.array(map(chr, code_points), pa.string()).take(inverse),
                "occurrences": counts[top_indices],
            }
        )

    def rank_partition(batches: Batches) -> Batches:
        for batch in batches:
            lengths = pc.utf8_length(batch["text"]).to_numpy()
            cumulative_sizes = np.cumsum(lengths + _CHARS_PER_CHUNK // _ROWS_PER_CHUNK)
            boundaries = (
                np.flatnonzero(np.diff(cumulative_sizes // _CHARS_PER_CHUNK)) + 1
            )
            for chunk in map(slice, [0, *boundaries], [*boundaries, len(lengths)]):
                yield rank_chunk(
                    batch["doc_id"][chunk], batch["text"][chunk], lengths[chunk]
                )

    schema = "doc_id bigint, place int, char_text string, occurrences bigint"
    return (
        documents.filter(col("text").isNotNull())
        .select("doc_id", make_valid_utf8("text").alias("text"))
        .mapInArrow(rank_partition, schema)
    )
