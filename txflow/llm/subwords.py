"""Hashed subwords: character n-grams of length 1 to 4 within each word, including its boundaries."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from txflow.llm.batches import (
    PUNCTUATION_TRANSLATION,
    concat_bytes,
    run_starts,
    split_words,
)

MAX_SUBWORD_LENGTH = 4

_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_ROWS_PER_CHUNK = 1 << 13


def normalize_to_letters(texts: pa.Array) -> pa.Array:
    """Normalize to lowercase words of letters and marks, separated and padded by single spaces."""
    space, empty = (pa.scalar(value, texts.type) for value in (" ", ""))
    padded = pc.binary_join_element_wise(space, pc.utf8_lower(texts), space, empty)
    needs_cleaning = pc.invert(pc.utf8_is_alpha(texts))
    cleaned = pc.replace_substring_regex(
        padded.filter(needs_cleaning), r"[^\pL\pM]\PL*", " "
    )
    return pc.replace_with_mask(padded, needs_cleaning, cleaned)


def subword_indices(texts: pa.Array, num_buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the embedding indices of the subwords starting at each character, and its text index.

    Embedding indices range from 1 to `num_buckets`; 0 means no subword. A text without letters has
    no subwords.
    """
    normalized = normalize_to_letters(texts)
    code_points = np.frombuffer(
        concat_bytes(normalized)[0].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    text_ids = np.repeat(np.arange(len(texts)), pc.utf8_length(normalized).to_numpy())
    num_chars = len(code_points)
    code_points = np.pad(code_points, (0, MAX_SUBWORD_LENGTH), constant_values=ord(" "))
    is_letter = code_points != ord(" ")

    indices = np.empty((MAX_SUBWORD_LENGTH, num_chars), np.uint32)
    hashes = np.zeros(num_chars, np.uint32)
    for offset in range(MAX_SUBWORD_LENGTH):
        hashes = (
            hashes ^ hashes >> 15 ^ code_points[offset : offset + num_chars]
        ) * _HASH_MULTIPLIER
        if offset < 2:
            within_word = is_letter[:num_chars] | is_letter[offset : offset + num_chars]
        else:
            within_word &= is_letter[offset - 1 : offset - 1 + num_chars]
        indices[offset] = (
            (hashes.astype(np.uint64) * num_buckets >> 32) + 1
        ) * within_word
    return indices, text_ids


def mean_embeddings(
    texts: pa.Array, embeddings: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the mean subword embedding and the subword count for each text.

    Each distinct word is embedded only once.
    """
    words = split_words(texts, PUNCTUATION_TRANSLATION)
    indices, word_ids = subword_indices(words.vocabulary, len(embeddings) - 1)
    word_sums = _sum_rows(embeddings, indices, word_ids, len(words.vocabulary))
    word_counts = np.bincount(
        word_ids, (indices > 0).sum(axis=0), len(words.vocabulary)
    )
    sums = _sum_rows(
        word_sums.astype(np.float32), words.codes[None], words.owners, len(texts)
    )
    counts = np.bincount(words.owners, word_counts[words.codes], len(texts))
    return sums / np.maximum(counts, 1)[:, None], counts


def _sum_rows(
    table: np.ndarray, indices: np.ndarray, group_ids: np.ndarray, num_groups: int
) -> np.ndarray:
    """Sum the `table` rows at `indices` by group.

    `group_ids` gives the group of each column of `indices` and must be sorted in ascending order.
    """
    sums = np.zeros((num_groups, table.shape[1]))
    for start in range(0, len(group_ids), _ROWS_PER_CHUNK):
        chunk = slice(start, start + _ROWS_PER_CHUNK)
        group_starts = run_starts(group_ids[chunk])
        partial_sums = table.take(indices[:, chunk], axis=0).sum(axis=0)
        sums[group_ids[chunk][group_starts]] += np.add.reduceat(
            partial_sums, group_starts
        )
    return sums
