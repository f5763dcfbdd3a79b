"""An exact self-join of documents by the Jaccard similarity of their word shingles.

1. Shingles are ordered globally, with those made of rare words first. Two similar sets must
   share a shingle in their prefixes (prefix filtering).
2. Documents with identical sets are deduplicated to one representative.
3. Sets that share a prefix shingle are assigned to a block keyed by the smallest id containing it.
   Near-duplicates share hundreds of shingles but only a few blocks, so each text is shuffled only
   a few times.
4. Large blocks are split into tiles of bounded size, and signature trees find each tile's links
   (similar pairs).
5. A tile emits link counts and a spanning forest, never the pairs themselves. The forests are
   merged into connected components.

A large cluster of near-duplicates is not compared pairwise. The sets close to its centre form a
clique, whose size gives their link counts; only the remaining sets are compared with every set in
the block. If only components are needed, work is further limited to the tiles that could still
merge two of them.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    max_by,
    octet_length,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from txflow.llm.batches import (
    WHITESPACE_TRANSLATION,
    apply_in_slices,
    iter_slices,
    split_words,
    to_struct_array,
)
from txflow.llm.components import connected_components
from txflow.llm.documents import (
    select_id_and_text,
    deduplicate_by_id,
    semi_join_ids,
    anti_join_ids,
)
from txflow.llm.shuffles import skew_aware_join, materialize_and_release_shuffles
from txflow.llm.signature_tree import (
    common_bits,
    find_similar_clique,
    build_shared_token_bitmaps,
    find_similar_pairs,
)

_WORD_HASH_BUCKETS = 1 << 18
# Loads are integers so that their sums do not depend on aggregation order.
_PART_CAPACITY = 1 << 20
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def jaccard_join(
    documents: DataFrame,
    *,
    shingle_words: int = 5,
    threshold: float = 0.8,
    count_links: bool = True,
    tile_sets: int = 512,
    tile_bytes: int = 3 << 19,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and optionally ``n_links`` per document.

    Text is split on ASCII whitespace, with A-Z lowercased. A document's set holds its distinct
    n-grams of `shingle_words` words, compared by hash; a shorter text is a single shingle. Two
    documents are linked if their similarity is at least `threshold`, and ``component_id`` is the
    smallest id in the connected component. Each side of a tile holds about `tile_sets` sets or
    `tile_bytes` of text; these settings bound task memory and never affect the result.

    Null or blank text has no shingles and no links. Rows with a null id are dropped, and rows with
    the same id count as one document. Other columns are ignored. Empty input produces empty output.
    """
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError("shingle_words must be positive and threshold within (0, 1]")
    min_similarity = Fraction(threshold).limit_denominator(1_000_000)
    texts = select_id_and_text(
        deduplicate_by_id(documents, id_col, text_col), id_col, text_col
    )

    set_summaries = materialize_and_release_shuffles(
        _summarize_sets(texts, shingle_words, min_similarity), "shingle-sets"
    )
    non_empty_sets = set_summaries.filter("n_shingles > 0")
    agg_exprs = F.min("doc_id").alias("set_id"), count("*").alias("copies")
    distinct_sets = materialize_and_release_shuffles(
        non_empty_sets.groupBy("digest").agg(*agg_exprs), "distinct-sets"
    )
    members = materialize_and_release_shuffles(
        skew_aware_join(
            non_empty_sets.drop("prefix"), distinct_sets, "digest", "copies"
        ).drop("digest"),
        "members",
    )

    blocks = _assign_blocks(
        anti_join_ids(non_empty_sets, members.filter("doc_id != set_id"))
    )
    blocked_sets = materialize_and_release_shuffles(
        blocks.join(members, "doc_id"), "blocked-sets"
    )
    memberships = _build_block_memberships(blocked_sets, tile_sets, tile_bytes)
    processor = _TileProcessor(texts, shingle_words, min_similarity)
    links = (
        _find_all_links(memberships, processor)
        if count_links
        else _find_spanning_links(memberships, processor)
    )

    roots = connected_components(links.select("set_id", "root")).toDF("set_id", "root")
    link_counts = links.groupBy("set_id").agg(F.sum("links").alias("links"))
    set_results = distinct_sets.join(link_counts, "set_id", "left").join(
        roots, "set_id", "left"
    )
    set_results = set_results.select(
        "set_id",
        "copies",
        coalesce("root", "set_id").alias("component_id"),
        (col("copies") - 1 + coalesce("links", lit(0))).alias("n_links"),
    )
    doc_results = skew_aware_join(
        members.drop("copies"),
        materialize_and_release_shuffles(set_results, "classes"),
        "set_id",
        "copies",
    )
    empty_docs = set_summaries.filter("n_shingles = 0").selectExpr(
        "doc_id", "n_shingles", "doc_id AS component_id", "0L AS n_links"
    )
    result = doc_results.select(*empty_docs.columns).unionByName(empty_docs)
    return result if count_links else result.drop("n_links")


def drop_near_duplicates(
    documents: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", **options
) -> DataFrame:
    """Keep the document with the smallest id per `jaccard_join` component, with all its columns."""
    documents = deduplicate_by_id(documents, id_col, text_col)
    components = jaccard_join(
        documents, count_links=False, id_col=id_col, text_col=text_col, **options
    )
    return anti_join_ids(documents, components.filter("doc_id != component_id"), id_col)


def shingle_sets(
    texts: pa.Array, shingle_words: int, log_frequencies: np.ndarray | None = None
) -> list[np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text.

    If word `log_frequencies` are given, the top byte of each hash is their sum over the shingle.
    """
    words = split_words(texts, WHITESPACE_TRANSLATION)
    word_hashes = words.hashes()
    # Zero-pad each text so that one with too few words still produces a single shingle.
    positions = np.arange(len(words.codes)) + words.owners * shingle_words
    length = len(words.codes) + len(texts) * shingle_words

    def build_shifted_views(values: np.ndarray) -> list[np.ndarray]:
        padded = np.zeros(length + shingle_words, np.uint64)
        padded[positions] = values[words.codes]
        return [padded[shift : shift + length] for shift in range(shingle_words)]

    shingles = np.zeros(length, np.uint64)
    for shifted_hashes in build_shifted_views(word_hashes):
        shingles = (shingles + shifted_hashes) * _HASH_MULTIPLIER
        shingles ^= shingles >> 29
    if log_frequencies is not None:
        rank = np.minimum(
            sum(build_shifted_views(log_frequencies[word_hashes % _WORD_HASH_BUCKETS])),
            255,
        )
        shingles = rank << 56 | shingles >> 8

    word_counts = np.bincount(words.owners, minlength=len(texts))
    starts = np.cumsum(word_counts + shingle_words) - word_counts - shingle_words
    ends = starts + np.maximum(word_counts - shingle_words + 1, word_counts > 0)
    return [_sorted_distinct(shingles[start:end]) for start, end in zip(starts, ends)]


def _sorted_distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return np.concatenate((values[:1], values[1:][values[1:] != values[:-1]]))


def _word_log_frequencies(texts: DataFrame) -> np.ndarray:
    """Return the log2 corpus frequency of each of a fixed number of word hash buckets."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bucket_counts = np.zeros(_WORD_HASH_BUCKETS, np.int64)
        for batch in batches:
            for row_slice in iter_slices(batch["text"]):
                words = split_words(batch["text"][row_slice], WHITESPACE_TRANSLATION)
                word_counts = np.bincount(words.codes, minlength=len(words.vocabulary))
                np.add.at(
                    bucket_counts, words.hashes() % _WORD_HASH_BUCKETS, word_counts
                )
        buckets = np.flatnonzero(bucket_counts)
        yield pa.record_batch({"cell": buckets, "uses": bucket_counts[buckets]})

    partial_counts = texts.select("text").mapInArrow(
        count_words, "cell long, uses long"
    )
    totals = partial_counts.groupBy("cell").agg(F.sum("uses").alias("uses")).toArrow()
    log_frequencies = np.zeros(_WORD_HASH_BUCKETS, np.uint8)
    log_frequencies[totals["cell"].to_numpy()] = np.log2(totals["uses"].to_numpy())
    return log_frequencies


def _summarize_sets(
    texts: DataFrame, shingle_words: int, threshold: Fraction
) -> DataFrame:
    """Return each document's ``bytes`` and its set's size, ``digest``, ``prefix`` and ``spare``."""
    log_frequencies = _word_log_frequencies(texts)

    def summarize_batch(batch: pa.Array) -> pa.Array:
        sets = shingle_sets(batch, shingle_words, log_frequencies)
        return to_struct_array(
            n_shingles=pa.array(map(len, sets), pa.int64()),
            spare=pa.array(
                [_spare_key_count(len(shingles), threshold) for shingles in sets],
                pa.int64(),
            ),
            digest=pa.array(map(xxhash.xxh3_128_digest, sets), pa.binary()),
            prefix=pa.array(
                [_prefix_filter_keys(shingles, threshold) for shingles in sets],
                pa.list_(pa.int64()),
            ),
        )

    summarize_udf = arrow_udf(
        apply_in_slices(summarize_batch),
        "n_shingles long, spare long, digest binary, prefix array<long>",
    )
    summaries = texts.withColumns(
        {"bytes": octet_length("text"), "set": summarize_udf("text")}
    )
    return summaries.select("doc_id", "bytes", "set.*")


def _spare_key_count(size: int, threshold: Fraction) -> int:
    """Return the number of prefix keys that a set of this size can safely ignore."""
    slack_numerator = min(
        threshold.numerator, threshold.denominator - threshold.numerator
    )
    return size * slack_numerator // (5 * threshold.denominator)


def _prefix_filter_keys(shingles: np.ndarray, threshold: Fraction) -> np.ndarray:
    """Return a set's prefix keys. Similar sets share more than their combined `_spare_key_count`.

    A key combines a prefix shingle with a size bucket, which separates a long text from the short
    ones it quotes. A set has keys in its own size bucket and in those of smaller potential matches.
    """
    size = len(shingles)
    min_match_size = -(-size * threshold.numerator // threshold.denominator)
    max_match_size = size * threshold.denominator // threshold.numerator
    prefix_length = (
        size
        - min_match_size
        + 1
        + _spare_key_count(size, threshold)
        + _spare_key_count(max_match_size, threshold)
    )
    size_buckets = np.arange(
        min_match_size.bit_length() // 2, size.bit_length() // 2 + 1
    )
    return (shingles[:prefix_length].view(np.int64) + size_buckets[:, None]).ravel()


def _assign_blocks(sets: DataFrame) -> DataFrame:
    """Return the ``blocks`` of each set that shares more than ``spare`` keys with other sets.

    Each set is pruned from the blocks where it has the fewest keys, up to ``spare`` keys in total.
    This removes spurious candidates among long texts, while every similar pair still shares a block.
    """
    keys = sets.select("doc_id", "spare", explode("prefix").alias("key"))
    key_stats = keys.groupBy("key").agg(
        F.min("doc_id").alias("block"), count("*").alias("sets")
    )
    shared_keys = skew_aware_join(
        keys,
        materialize_and_release_shuffles(key_stats.filter("sets > 1"), "shared-keys"),
        "key",
        "sets",
    )
    key_count_window = Window.partitionBy("doc_id").orderBy("count", desc("block"))
    return (
        shared_keys.groupBy("doc_id", "spare", "block")
        .count()
        .withColumn("spent", F.sum("count").over(key_count_window))
        .filter("spent > spare")
        .groupBy("doc_id")
        .agg(collect_list("block").alias("blocks"))
    )


def _build_block_memberships(
    blocked_sets: DataFrame, tile_sets: int, tile_bytes: int
) -> DataFrame:
    """Return one row per set and block, with its ``load`` and the partition count ``parts``.

    Sets with the same ``root`` need not be compared. Each set starts as its own root.
    """
    capacity_fraction = greatest(col("bytes") / tile_bytes, lit(1 / tile_sets))
    load = ceil(_PART_CAPACITY * least(capacity_fraction, lit(1)))
    memberships = blocked_sets.withColumn("load", load).withColumn(
        "block", explode("blocks")
    )
    num_partitions = ceil(F.sum("load") / _PART_CAPACITY).alias("parts")
    block_sizes = materialize_and_release_shuffles(
        memberships.groupBy("block").agg(count("*").alias("sets"), num_partitions),
        "block-sizes",
    )
    earlier_blocks = F.filter("blocks", lambda block: block < col("block")).alias(
        "earlier"
    )
    memberships = skew_aware_join(
        memberships, block_sizes.filter("sets > 1"), "block", "sets"
    )
    memberships = materialize_and_release_shuffles(
        memberships.select(
            "doc_id", "copies", "block", "load", "parts", earlier_blocks
        ),
        "seats",
    )
    return memberships.withColumn("root", col("doc_id"))


def _hash_to_part(num_partitions_col: str) -> Column:
    return pmod(xxhash64("doc_id"), num_partitions_col)


def _pair_with_first_part() -> tuple[Column, Column]:
    """Return the partition id and partner count that pair each partition with partition 0 only."""
    return _hash_to_part("parts"), when(
        _hash_to_part("parts") == 0, col("parts")
    ).otherwise(1)


@dataclass(frozen=True)
class _TileProcessor:
    """Finds similar sets tile by tile. A tile is a pair of partitions of a block.

    Each result row has a ``set_id``, a ``root`` it is connected to, and ``links``, the number of
    documents it is linked to.
    """

    texts: DataFrame
    shingle_words: int
    share: Fraction

    def links(
        self, memberships: DataFrame, partition_id: Column, num_partners: Column
    ) -> DataFrame:
        """Find links between different roots, pairing each partition with the first `num_partners`."""
        shingle_words = self.shingle_words
        threshold = self.share

        def find_tile_links(key: tuple, tile: pa.Table) -> pa.Table:
            _, low, high = (value.as_py() for value in key)
            ids, copies, known_roots = (
                tile[name].to_numpy() for name in ("doc_id", "copies", "root")
            )
            sets = shingle_sets(tile["text"].combine_chunks(), shingle_words)
            left_mask = None if low == high else tile["part"].to_numpy() == low
            src, dst = find_similar_pairs(sets, left_mask, threshold)

            # Count a pair that shares several blocks only in the first of them.
            earlier_bitmaps = build_shared_token_bitmaps(
                list(tile["earlier"].to_numpy())
            )
            is_new = common_bits(earlier_bitmaps, src, earlier_bitmaps, dst) == 0
            is_new &= known_roots[src] != known_roots[dst]
            src, dst = np.append(src[is_new], dst[is_new]), np.append(
                dst[is_new], src[is_new]
            )
            link_counts = np.bincount(src, copies[dst], len(ids)).astype(np.int64)
            roots = ids[_component_roots(len(ids), src, dst)]
            return pa.table(
                {"set_id": ids, "root": roots, "links": link_counts}
            ).filter(link_counts > 0)

        tiles = self._grouped(memberships, partition_id, num_partners)
        return materialize_and_release_shuffles(
            tiles.applyInArrow(find_tile_links, "set_id long, root long, links long"),
            "tile-links",
        )

    def cliques(self, memberships: DataFrame) -> DataFrame:
        """Find the links among sets that are close to the centre of their largest block."""
        shingle_words = self.shingle_words
        threshold = self.share

        def find_clique_members(key: tuple, tile: pa.Table) -> pa.Table:
            _, _, high = (value.as_py() for value in key)
            sets = shingle_sets(tile["text"].combine_chunks(), shingle_words)
            partition_ids = tile["part"].to_numpy()
            in_clique = find_similar_clique(sets, partition_ids == 0, threshold)
            return tile.select(["doc_id", "copies", "block"]).filter(
                in_clique & (partition_ids == high)
            )

        largest_block = max_by(struct("*"), struct("parts", "block")).alias("seat")
        primary_memberships = (
            memberships.groupBy("doc_id").agg(largest_block).select("seat.*")
        )
        tiles = self._grouped(primary_memberships, *_pair_with_first_part())
        clique_members = materialize_and_release_shuffles(
            tiles.applyInArrow(
                find_clique_members, "doc_id long, copies long, block long"
            ),
            "close",
        )
        agg_exprs = F.min("doc_id").alias("root"), F.sum("copies").alias("documents")
        cliques = materialize_and_release_shuffles(
            clique_members.groupBy("block").agg(*agg_exprs), "cliques"
        )
        members_with_roots = skew_aware_join(
            clique_members, cliques, "block", "documents"
        )
        clique_links = members_with_roots.selectExpr(
            "doc_id AS set_id", "root", "documents - copies AS links"
        )
        return materialize_and_release_shuffles(clique_links, "clique-links")

    def _grouped(
        self, memberships: DataFrame, partition_id: Column, num_partners: Column
    ) -> GroupedData:
        texts = semi_join_ids(self.texts, memberships.select("doc_id").distinct())
        assignments = memberships.select(
            "doc_id", "copies", "block", "earlier", "root", partition_id, num_partners
        )
        assignments = assignments.toDF(
            *assignments.columns[:-2], "part", "partners"
        ).join(texts, "doc_id")
        partner = explode(sequence(lit(0), col("partners") - 1))
        tile_keys = {
            "low": least("part", "partner"),
            "high": greatest("part", "partner"),
        }
        return (
            assignments.withColumn("partner", partner)
            .withColumns(tile_keys)
            .groupBy("block", *tile_keys)
        )


def _find_all_links(memberships: DataFrame, processor: _TileProcessor) -> DataFrame:
    """Find every link exactly once: first within the cliques of large blocks, then the rest."""
    large_blocks = memberships.filter("parts > 1")
    if large_blocks.isEmpty():
        return processor.links(memberships, *_pair_with_first_part())
    clique_links = processor.cliques(large_blocks)
    return clique_links.union(
        _find_cross_component_links(
            memberships, clique_links.select("set_id", "root"), processor
        )
    )


def _find_spanning_links(
    memberships: DataFrame, processor: _TileProcessor
) -> DataFrame:
    """Find enough links to determine the components: with partition 0, then across components."""
    memberships = memberships.withColumn("earlier", F.slice("earlier", 1, 0))
    initial_links = processor.links(memberships, *_pair_with_first_part())
    large_blocks = memberships.filter("parts > 1")
    if large_blocks.isEmpty():
        return initial_links
    roots = connected_components(initial_links.select("set_id", "root"))
    return initial_links.union(
        _find_cross_component_links(large_blocks, roots, processor)
    )


def _find_cross_component_links(
    memberships: DataFrame, roots: DataFrame, processor: _TileProcessor
) -> DataFrame:
    """Find links between sets with different roots. `roots` has two columns: set id and root.

    If a block's largest component exceeds one partition, it gets dedicated ``inner`` partitions.
    These are paired only with the ``outer`` partitions, which hold the block's other sets, and not
    with each other.
    """
    memberships = memberships.drop("root").join(
        roots.toDF("doc_id", "root"), "doc_id", "left"
    )
    memberships = materialize_and_release_shuffles(
        memberships.withColumn("root", coalesce("root", "doc_id")), "rooted-seats"
    )
    component_loads = memberships.groupBy("block", "root").agg(
        F.sum("load").alias("load")
    )
    inner_load = when(F.max("load") > _PART_CAPACITY, F.max("load")).otherwise(0)
    block_stats = component_loads.groupBy("block").agg(
        count("*").alias("roots"),
        F.max(struct("load", "root"))["root"].alias("largest"),
        ceil(inner_load / _PART_CAPACITY).alias("inner"),
        ceil((F.sum("load") - inner_load) / _PART_CAPACITY).alias("outer"),
        F.sum("load").alias("total"),
    )
    candidates = skew_aware_join(
        memberships,
        materialize_and_release_shuffles(
            block_stats.filter("roots > 1"), "open-blocks"
        ),
        "block",
        "total",
    )
    num_inner = col("inner")
    num_outer = col("outer")
    is_inner = (num_inner > 0) & (col("root") == col("largest"))
    partition_id = when(is_inner, num_outer + _hash_to_part("inner")).otherwise(
        _hash_to_part("outer")
    )
    return processor.links(
        candidates,
        partition_id,
        when(is_inner, num_outer).otherwise(num_outer + num_inner),
    )


def _component_roots(num_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the smallest index in each node's component. Edges must be listed in both directions."""
    roots = np.arange(num_nodes)
    while (roots[src] != roots[dst]).any():
        np.minimum.at(roots, roots[src], roots[dst])
        roots = roots[roots]
    return roots
