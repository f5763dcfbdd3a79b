"""Exact substring deduplication using suffix arrays.

A single task cannot build a suffix array over the whole corpus, so the corpus is partitioned by
content, such that identical windows always land in the same shard:

1. Identical windows have identical anchors. A window whose anchor occurs only once is unique, which
   filters out most text without shuffling it.
2. The remaining windows are extracted as segments. A segment's *route* (partition key) depends only
   on its anchors and rarely changes within a repeated passage, so segments are long.
3. Duplicate segments are counted and deduplicated before the shuffle.
4. A route whose distinct segments exceed the shard size is split again using longer anchors, and
   finally whole windows. Shard size therefore does not grow with how often a passage is repeated.
5. Each shard's suffixes are sorted. Adjacent suffixes that share a full-window prefix are repeats.
"""

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    floor,
    length,
    sha2,
    sort_array,
    struct,
    unhex,
    when,
    xxhash64,
)

from txflow.llm.anchors import SECTION_BYTES, WindowRuns, find_anchor_runs
from txflow.llm.batches import concat_bytes, merge_ranges, iter_slices, to_struct_array
from txflow.llm.documents import select_id_and_text, deduplicate_by_id, semi_join_ids
from txflow.llm.induced_sort import UNKNOWN, SpillAllocator, blocks, sort_suffixes
from txflow.llm.shuffles import skew_aware_join, materialize_and_release_shuffles
from txflow.operators.joins import skew_safe_semi_join, skew_safe_anti_join
from txflow.storage import filesystem
from txflow.storage.workspace import make_work_folder

_SEGMENT_SCHEMA = "doc_id long, start long, route long, piece binary"
_RANGE_SCHEMA = "doc_id long, start long, end long"
_SEPARATOR, _FIRST_BYTE = 1, 2


def remove_repeats(
    documents: DataFrame,
    *,
    window: int = 200,
    shard_bytes: int = 6 << 20,
    memory_bytes: int = 16 << 20,
    spill_dir: str | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove repeated substrings, returning ``doc_id``, ``n_bytes``, ``removed`` and ``kept``.

    A byte of the UTF-8 text is removed if it is part of a `window`-byte substring that also occurs
    elsewhere, in the same document or another. All occurrences are removed. ``removed`` lists each
    document's maximal ranges as half-open byte offsets; ``kept`` holds the remaining bytes as
    binary, because a range may end inside a multi-byte character.

    Each task sorts about `shard_bytes` of text and spills arrays larger than `memory_bytes` to
    disk. Neither affects the result. Spill files go to `spill_dir`, by default the cluster's shared
    directory. They must be memory-mapped, so if that directory is not mounted and `spill_dir` is
    not set, shards are sorted in memory.

    Null text is treated as empty, and text shorter than the window is unchanged. Rows with a null
    id are dropped, and the rest are deduplicated by id. Other columns are ignored. Empty input
    produces empty output.
    """
    if not 0 < window < UNKNOWN:
        raise ValueError(f"window must lie between 1 and {UNKNOWN - 1}")
    texts = select_id_and_text(
        deduplicate_by_id(documents, id_col, text_col), id_col, text_col
    )
    duplicate_ranges, distinct_df = _split_oversized_routes(
        _find_candidate_segments(texts, window), window, shard_bytes
    )
    spill = SpillAllocator(
        spill_dir or _mounted_work_folder(documents.sparkSession), memory_bytes
    )
    ranges = duplicate_ranges.unionByName(
        _find_repeats_in_shards(distinct_df, window, shard_bytes, spill)
    )
    ranges_by_doc = ranges.groupBy("doc_id").agg(
        collect_list(struct("start", "end")).alias("ranges")
    )
    return texts.join(
        materialize_and_release_shuffles(ranges_by_doc, "repeated-ranges"),
        "doc_id",
        "left",
    ).mapInArrow(
        _remove_ranges,
        "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary",
    )


def _mounted_work_folder(spark: SparkSession) -> str | None:
    scheme, _, path = filesystem.qualify_path(
        spark, make_work_folder(spark, "spill")
    ).partition(":")
    return path if scheme == "file" else None


def _find_candidate_segments(texts: DataFrame, window: int) -> DataFrame:
    """Return the text segments that may contain repeated windows, each with its route."""
    anchor_bytes = math.ceil(window / 3)

    def emit_anchor_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_slices(batch["text"]):
                runs, recurs = find_anchor_runs(
                    batch["text"][row_slice], window, anchor_bytes
                )
                columns = [
                    batch["doc_id"][row_slice].take(runs.owners),
                    *runs[1:],
                    recurs,
                ]
                yield pa.record_batch(
                    columns, ["doc_id", "start", "windows", "anchor", "recurs"]
                )

    schema = "doc_id long, start long, windows long, anchor long, recurs boolean"
    runs = materialize_and_release_shuffles(
        texts.mapInArrow(emit_anchor_runs, schema), "anchor-runs"
    )
    anchors = runs.groupBy("anchor").agg(
        F.sum(when(col("recurs"), 2).otherwise(1)).alias("uses"),
        F.min(xxhash64("doc_id", floor(col("start") / SECTION_BYTES))).alias("route"),
    )
    candidate_runs = skew_aware_join(
        runs,
        materialize_and_release_shuffles(anchors.filter("uses > 1"), "anchors"),
        "anchor",
        "uses",
    )
    sorted_runs = sort_array(collect_list(struct("start", "windows", "route"))).alias(
        "runs"
    )
    candidates = materialize_and_release_shuffles(
        candidate_runs.groupBy("doc_id").agg(sorted_runs), "candidate-runs"
    )

    def emit_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_slices(batch["text"]):
                chunk = batch[row_slice]
                yield _extract_segments(
                    chunk["doc_id"], chunk["text"], _merge_runs(chunk["runs"]), window
                )

    return (
        semi_join_ids(texts, candidates)
        .join(candidates, "doc_id")
        .mapInArrow(emit_segments, _SEGMENT_SCHEMA)
    )


def _merge_runs(run_lists: pa.ListArray) -> WindowRuns:
    """Merge each text's sorted runs where they are adjacent and share a section and route."""
    doc_indices = np.repeat(
        np.arange(len(run_lists)), pc.list_value_length(run_lists).to_numpy()
    )
    starts, counts, routes = (
        field.to_numpy() for field in run_lists.flatten().flatten()
    )
    is_run_start = starts % SECTION_BYTES == 0
    is_run_start[:1] = True
    is_run_start[1:] |= (
        (np.diff(doc_indices) > 0)
        | (np.diff(starts) > counts[:-1])
        | (np.diff(routes) != 0)
    )
    first_indices = np.flatnonzero(is_run_start)
    return WindowRuns(
        doc_indices[first_indices],
        starts[first_indices],
        np.add.reduceat(counts, first_indices),
        routes[first_indices],
    )


def _extract_segments(
    doc_ids: pa.Array,
    texts: pa.Array,
    runs: WindowRuns,
    window: int,
    base_offsets: np.ndarray | int = 0,
) -> pa.RecordBatch:
    """Extract the bytes covered by each run's windows as `_SEGMENT_SCHEMA` rows."""
    data, offsets = concat_bytes(texts)
    starts = offsets[runs.owners] + runs.starts
    slices = map(slice, starts.tolist(), (starts + runs.counts + window - 1).tolist())
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(runs.owners),
            "start": runs.starts + base_offsets,
            "route": runs.anchors,
            "piece": pa.array(map(data.tobytes().__getitem__, slices), pa.binary()),
        }
    )


def _split_oversized_routes(
    segments: DataFrame, window: int, shard_bytes: int
) -> tuple[DataFrame, DataFrame]:
    """Return duplicate segment ranges and the distinct segments, split so routes fit a shard."""
    duplicate_range_dfs, segment_dfs = [], []
    for anchor_bytes in (math.ceil(window / 2), math.ceil(window * 0.9), window, None):
        segments = materialize_and_release_shuffles(
            segments.withColumn("digest", unhex(sha2("piece", 256))), "pieces"
        )
        first_occurrence = F.min(struct("doc_id", "start", "route", "piece")).alias(
            "first"
        )
        distinct_df = segments.groupBy("digest").agg(
            count("*").alias("copies"), first_occurrence
        )
        distinct_df = materialize_and_release_shuffles(
            distinct_df.select("digest", "copies", "first.*"), "distinct-pieces"
        )

        duplicates = distinct_df.filter("copies > 1").selectExpr(
            "digest", "copies", "length(piece) AS n"
        )
        occurrences = skew_aware_join(
            segments.drop("piece"), duplicates, "digest", "copies"
        )
        duplicate_range_dfs.append(
            occurrences.selectExpr("doc_id", "start", "start + n AS end")
        )

        route_sizes = distinct_df.groupBy("route").agg(
            F.sum(length("piece")).alias("load")
        )
        oversized_routes = materialize_and_release_shuffles(
            route_sizes.filter(col("load") > shard_bytes).select("route"),
            "crowded-routes",
        )
        distinct_df = distinct_df.drop("digest")
        if anchor_bytes is None or oversized_routes.isEmpty():
            segment_dfs.append(distinct_df)
            break
        segment_dfs.append(skew_safe_anti_join(distinct_df, oversized_routes))
        segments = _split_segments(
            skew_safe_semi_join(distinct_df, oversized_routes), window, anchor_bytes
        )
    return reduce(DataFrame.unionByName, duplicate_range_dfs), reduce(
        DataFrame.unionByName, segment_dfs
    )


def _split_segments(segments: DataFrame, window: int, anchor_bytes: int) -> DataFrame:
    def split_by_anchor(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_slices(batch["piece"], (16 << 20) // window):
                chunk = batch[row_slice]
                runs, _ = find_anchor_runs(chunk["piece"], window, anchor_bytes)
                base_offsets = chunk["start"].to_numpy()[runs.owners]
                yield _extract_segments(
                    chunk["doc_id"], chunk["piece"], runs, window, base_offsets
                )

    return segments.mapInArrow(split_by_anchor, _SEGMENT_SCHEMA)


def _find_repeats_in_shards(
    segments: DataFrame, window: int, shard_bytes: int, spill: SpillAllocator
) -> DataFrame:
    """Return the byte ranges covered by repeated windows within the distinct segments."""
    (total_bytes,) = segments.agg(F.sum(length("piece"))).first()
    parallelism = segments.sparkSession.sparkContext.defaultParallelism
    n_shards = max(math.ceil((total_bytes or 0) / shard_bytes), parallelism)

    def find_shard_repeats(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        text, segment_metadata = _spool_shard(batches, window, spill)
        suffix_array, lcp = sort_suffixes(text, window, spill)
        is_repeated = spill.zeros(len(suffix_array), bool)
        for block in blocks(len(suffix_array)):
            ranks = np.flatnonzero(lcp[block] == window) + block.start
            is_repeated[suffix_array[ranks]] = is_repeated[suffix_array[ranks - 1]] = (
                True
            )
        yield from _windows_to_ranges(is_repeated, segment_metadata, window)

    # Skip routes where every segment has duplicates: those segments are already removed in full.
    min_copies = F.min("copies").over(Window.partitionBy("route"))
    partitioned_df = segments.repartition(n_shards, "route").withColumn(
        "fewest", min_copies
    )
    return partitioned_df.filter("fewest = 1").mapInArrow(
        find_shard_repeats, _RANGE_SCHEMA
    )


def _spool_shard(
    batches: Iterator[pa.RecordBatch], window: int, spill: SpillAllocator
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Spill a shard to disk and return its symbols and segment metadata.

    The metadata holds each segment's end offset in the shard, its document id, and its end offset
    in that document.
    """
    with spill.file() as text_file, spill.file() as ends_file, spill.file() as ids_file, spill.file() as doc_ends_file:
        shard_offset = 0
        for batch in batches:
            for row_slice in iter_slices(batch["piece"]):
                data, offsets = concat_bytes(batch["piece"][row_slice])
                symbols = np.insert(
                    data + np.uint16(_FIRST_BYTE), offsets[1:], _SEPARATOR
                )
                text_file.write(symbols)
                ends_file.write(
                    shard_offset + offsets[1:] + np.arange(len(offsets) - 1)
                )
                ids_file.write(batch["doc_id"][row_slice].to_numpy())
                doc_ends_file.write(
                    batch["start"][row_slice].to_numpy() + np.diff(offsets)
                )
                shard_offset += len(symbols)
        text_file.write(np.zeros(window, np.uint16))
        segment_metadata = [
            spill.contents(file, np.int64)
            for file in (ends_file, ids_file, doc_ends_file)
        ]
        return spill.contents(text_file, np.uint16), segment_metadata


def _windows_to_ranges(
    is_repeated: np.ndarray, segment_metadata: list[np.ndarray], window: int
) -> Iterator[pa.RecordBatch]:
    """Map a shard's repeated windows to document ranges, skipping any that cross a segment end."""
    for block in blocks(len(is_repeated)):
        if len(positions := np.flatnonzero(is_repeated[block]) + block.start):
            segment_ends, doc_ids, doc_ends = segment_metadata
            positions = positions[
                positions + window
                <= segment_ends[np.searchsorted(segment_ends, positions)]
            ]
            starts, ends = merge_ranges(positions, positions + window)
            segment_indices = np.searchsorted(segment_ends, starts)
            shift = doc_ends[segment_indices] - segment_ends[segment_indices]
            columns = [doc_ids[segment_indices], starts + shift, ends + shift]
            yield pa.record_batch(columns, ["doc_id", "start", "end"])


def _remove_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge each document's byte ranges and remove them from its text."""
    for batch in batches:
        for row_slice in iter_slices(batch["text"]):
            data, offsets = concat_bytes(batch["text"][row_slice])
            range_lists = batch["ranges"][row_slice]
            # Pad each text by one position so that ranges from adjacent documents are not merged.
            padded_offsets = offsets + np.arange(len(offsets))
            base_offsets = np.repeat(
                padded_offsets[:-1],
                pc.list_value_length(range_lists).fill_null(0).to_numpy(),
            )
            starts, ends = (
                field.to_numpy() + base_offsets
                for field in range_lists.flatten().flatten()
            )
            starts, ends = merge_ranges(starts, ends)
            list_offsets = np.searchsorted(starts, padded_offsets)
            doc_indices = np.repeat(np.arange(len(range_lists)), np.diff(list_offsets))

            boundaries = np.column_stack(
                (starts - doc_indices, ends - doc_indices)
            ).ravel()
            lengths = np.diff(boundaries, prepend=0, append=len(data))
            kept_bytes = data[np.repeat(np.arange(len(lengths)) % 2 == 0, lengths)]
            kept_offsets = (
                offsets - np.append(0, np.cumsum(ends - starts))[list_offsets]
            )
            buffers = [
                None,
                pa.py_buffer(kept_offsets.astype(np.int32)),
                pa.py_buffer(kept_bytes),
            ]
            removed_ranges = to_struct_array(
                start=starts - padded_offsets[doc_indices],
                end=ends - padded_offsets[doc_indices],
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"][row_slice],
                    "n_bytes": np.diff(offsets),
                    "removed": pa.ListArray.from_arrays(list_offsets, removed_ranges),
                    "kept": pa.Array.from_buffers(
                        pa.binary(), len(range_lists), buffers
                    ),
                }
            )
