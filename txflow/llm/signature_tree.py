"""Signature trees and dual-tree traversal for similarity search over one tile's token sets.

Each leaf stores one set's token bitmap and size. Each internal node stores the bitwise OR of its
children's bitmaps and their min and max sizes. The number of bits two nodes share is an upper bound
on the overlap of any two sets below them, which bounds their Jaccard similarity. Every token found
in at least two of the tile's sets gets a dedicated bit, so the bound is exact at the leaves.
"""

from fractions import Fraction
from typing import NamedTuple

import numpy as np

FANOUT = 4

_WORDS_PER_CHUNK = 1 << 19


class TreeLevel(NamedTuple):
    """The nodes at one tree level. The children of node i start at index ``FANOUT * i``."""

    bitmaps: np.ndarray
    smallest: np.ndarray
    largest: np.ndarray


def find_similar_pairs(
    token_sets: list[np.ndarray], left_mask: np.ndarray | None, threshold: Fraction
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index pairs of `token_sets` whose Jaccard similarity is at least `threshold`.

    Sets must be sorted and non-empty. `left_mask` splits them into the left and right sides of the
    join; pass None for a self-join.
    """
    sizes = np.array([len(tokens) for tokens in token_sets])
    bitmaps = build_shared_token_bitmaps(token_sets)
    shared_counts = np.bitwise_count(bitmaps).sum(axis=1, dtype=np.int64)
    # Similar sets tend to share their first token, so sorting by it keeps them close in the tree.
    leaves = np.lexsort((sizes, [tokens[0] for tokens in token_sets]))
    leaves = leaves[_meets_threshold(shared_counts, sizes, threshold)[leaves]]
    left = leaves if left_mask is None else leaves[left_mask[leaves]]
    right = leaves if left_mask is None else leaves[~left_mask[leaves]]
    if not len(left) or not len(right):
        return left[:0], right[:0]

    height = 1
    while FANOUT**height < max(len(left), len(right)):
        height += 1
    left_tree = build_tree(bitmaps[left], sizes[left], height)
    right_tree = (
        left_tree
        if left_mask is None
        else build_tree(bitmaps[right], sizes[right], height)
    )
    left_idx, right_idx = traverse(left_tree, right_tree, threshold)
    return left[left_idx], right[right_idx]


def find_similar_clique(
    token_sets: list[np.ndarray], reference_mask: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Return a mask of `token_sets` that all meet `threshold` pairwise, without comparing pairs.

    Sets must be non-empty. The centroid contains the tokens found in a majority of the sets in
    `reference_mask`. The intersection of two sets is at least the centroid minus their missing
    tokens, and their union is at most the centroid plus their extra tokens. A set is selected if it
    uses at most half the slack the threshold allows, so the results of all calls with the same
    reference sets form a single clique.
    """
    sizes = np.array([len(tokens) for tokens in token_sets])
    set_ids = np.repeat(np.arange(len(token_sets)), sizes)
    _, codes = np.unique(np.concatenate(token_sets), return_inverse=True)
    in_centroid = 2 * np.bincount(codes, reference_mask[set_ids]) > reference_mask.sum()
    centroid_size = in_centroid.sum()
    overlap = np.bincount(set_ids[in_centroid[codes]], minlength=len(token_sets))
    missing = centroid_size - overlap
    extra = sizes - overlap
    return _meets_threshold(
        centroid_size - 2 * missing, centroid_size + 2 * extra, threshold
    )


def build_shared_token_bitmaps(token_sets: list[np.ndarray]) -> np.ndarray:
    """Build one row of 64-bit words per set, with a bit for each token found in multiple sets."""
    set_ids = np.repeat(
        np.arange(len(token_sets)), [len(tokens) for tokens in token_sets]
    )
    _, codes, counts = np.unique(
        np.concatenate(token_sets), return_inverse=True, return_counts=True
    )
    is_shared = counts > 1
    shared_mask = is_shared[codes]
    bits = (np.cumsum(is_shared) - 1)[codes[shared_mask]]
    width = int(is_shared.sum()) // 64 + 1
    words = np.zeros(len(token_sets) * width, np.uint64)
    np.add.at(
        words,
        set_ids[shared_mask] * width + bits // 64,
        1 << (bits % 64).astype(np.uint64),
    )
    return words.reshape(len(token_sets), width)


def build_tree(bitmaps: np.ndarray, sizes: np.ndarray, height: int) -> list[TreeLevel]:
    """Build the tree levels, ordered from the root's children down to the leaves."""
    levels = [TreeLevel(bitmaps, sizes, sizes)]
    while len(levels) < height:
        children = levels[-1]
        starts = np.arange(0, len(children.bitmaps), FANOUT)
        levels.append(
            TreeLevel(
                np.bitwise_or.reduceat(children.bitmaps, starts),
                np.minimum.reduceat(children.smallest, starts),
                np.maximum.reduceat(children.largest, starts),
            )
        )
    return levels[::-1]


def traverse(
    left: list[TreeLevel], right: list[TreeLevel], threshold: Fraction
) -> tuple[np.ndarray, np.ndarray]:
    """Return matching leaf pairs from both trees, pruning node pairs that cannot meet `threshold`."""
    left_idx = right_idx = np.zeros(1, np.int64)
    left_offsets, right_offsets = np.divmod(np.arange(FANOUT**2), FANOUT)
    for left_level, right_level in zip(left, right):
        left_idx = (left_idx[:, None] * FANOUT + left_offsets).ravel()
        right_idx = (right_idx[:, None] * FANOUT + right_offsets).ravel()
        is_valid = (left_idx < len(left_level.bitmaps)) & (
            right_idx < len(right_level.bitmaps)
        )
        if left is right:
            is_valid &= (
                left_idx < right_idx
                if left_level is left[-1]
                else left_idx <= right_idx
            )
        left_idx = left_idx[is_valid]
        right_idx = right_idx[is_valid]

        overlap = np.minimum(
            common_bits(left_level.bitmaps, left_idx, right_level.bitmaps, right_idx),
            np.minimum(left_level.largest[left_idx], right_level.largest[right_idx]),
        )
        size_sum = np.maximum(left_level.smallest[left_idx], overlap) + np.maximum(
            right_level.smallest[right_idx], overlap
        )
        is_candidate = _meets_threshold(overlap, size_sum - overlap, threshold)
        left_idx = left_idx[is_candidate]
        right_idx = right_idx[is_candidate]
    return left_idx, right_idx


def common_bits(
    left: np.ndarray, ones: np.ndarray, right: np.ndarray, others: np.ndarray
) -> np.ndarray:
    """Count the set bits in ``left[ones[i]] & right[others[i]]``, in chunks to bound memory."""
    counts = np.empty(len(ones), np.int64)
    chunk_size = max(1, _WORDS_PER_CHUNK // left.shape[1])
    for start in range(0, len(ones), chunk_size):
        chunk = slice(start, start + chunk_size)
        counts[chunk] = np.bitwise_count(left[ones[chunk]] & right[others[chunk]]).sum(
            axis=1
        )
    return counts


def _meets_threshold(
    intersection: np.ndarray, union: np.ndarray, threshold: Fraction
) -> np.ndarray:
    return intersection * threshold.denominator >= union * threshold.numerator
