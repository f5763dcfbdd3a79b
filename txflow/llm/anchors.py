"""Anchors: position-independent keys shared by identical byte windows.

A window's anchor is its minimizer: the smallest hash among its substrings of a fixed, shorter
length. Adjacent windows usually share an anchor, so a text has relatively few anchor runs.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from txflow.llm.batches import concat_bytes, run_starts

SECTION_BYTES = 4096

_WINDOWS_PER_CHUNK = 1 << 15
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class WindowRuns(NamedTuple):
    """Run i covers ``counts[i]`` windows of text ``owners[i]``, from offset ``starts[i]``."""

    owners: np.ndarray
    starts: np.ndarray
    counts: np.ndarray
    anchors: np.ndarray


def find_anchor_runs(
    texts: pa.Array, window_bytes: int, anchor_bytes: int
) -> tuple[WindowRuns, np.ndarray]:
    """Group each text's windows into runs that share an anchor, split at `SECTION_BYTES` boundaries.

    Also return a flag per run indicating whether its anchor repeats within it, as in periodic text.
    """
    data, offsets = concat_bytes(texts)
    change_positions, anchor_values, suffix_matches = _find_anchor_changes(
        data, window_bytes, anchor_bytes
    )

    n_windows = np.maximum(np.diff(offsets) - window_bytes + 1, 0)
    n_sections = -(-n_windows // SECTION_BYTES)
    section_indices = np.arange(n_sections.sum()) - np.repeat(
        np.cumsum(n_sections) - n_sections, n_sections
    )
    section_starts = (
        np.repeat(offsets[:-1], n_sections) + section_indices * SECTION_BYTES
    )
    boundaries = np.sort(
        np.concatenate((change_positions, section_starts, offsets[:-1] + n_windows))
    )
    boundaries = boundaries[run_starts(boundaries)]

    text_indices = np.searchsorted(offsets, boundaries[:-1], "right") - 1
    in_bounds = boundaries[:-1] - offsets[text_indices] < n_windows[text_indices]
    text_indices = text_indices[in_bounds]
    starts = boundaries[:-1][in_bounds]
    ends = boundaries[1:][in_bounds]
    anchors = anchor_values[np.searchsorted(change_positions, starts, "right") - 1]
    has_repeated_anchor = np.searchsorted(suffix_matches, ends) > np.searchsorted(
        suffix_matches, starts, "right"
    )
    return (
        WindowRuns(
            text_indices, starts - offsets[text_indices], ends - starts, anchors
        ),
        has_repeated_anchor,
    )


def _find_anchor_changes(
    data: np.ndarray, window_bytes: int, anchor_bytes: int
) -> tuple[np.ndarray, ...]:
    """Return anchor change positions, the new anchors, and starts of windows ending in their anchor."""
    empty = np.zeros(0, np.int64)
    chunk_results = [(empty, empty, empty)]
    for start in range(0, len(data) - window_bytes + 1, _WINDOWS_PER_CHUNK):
        end = start + _WINDOWS_PER_CHUNK + window_bytes - 1
        anchors = hashes = _substring_hashes(data[start:end], anchor_bytes)
        for step in _doubling_steps(window_bytes - anchor_bytes + 1):
            anchors = np.minimum(anchors[:-step], anchors[step:])
        run_offsets = run_starts(anchors)
        suffix_matches = np.flatnonzero(
            hashes[window_bytes - anchor_bytes :] == anchors
        )
        chunk_results.append(
            (run_offsets + start, anchors[run_offsets], suffix_matches + start)
        )
    change_positions, anchor_values, suffix_matches = map(
        np.concatenate, zip(*chunk_results)
    )
    change_indices = run_starts(anchor_values)
    return (
        change_positions[change_indices],
        anchor_values[change_indices],
        suffix_matches,
    )


def _substring_hashes(data: np.ndarray, length: int) -> np.ndarray:
    hashes = (data + np.uint64(1)) * _HASH_MULTIPLIER
    for step in _doubling_steps(length):
        hashes = hashes[:-step] * _HASH_MULTIPLIER + hashes[step:]
        hashes ^= hashes >> 29
    return hashes.view(np.int64)


def _doubling_steps(length: int) -> list[int]:
    """Return the shifts that grow a sliding window from size 1 to `length` by repeated doubling."""
    return [
        min(1 << bit, length - (1 << bit)) for bit in range((length - 1).bit_length())
    ]
