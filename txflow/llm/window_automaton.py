"""A memory-efficient Aho-Corasick automaton for matching word windows (n-grams) of test items.

Windows overlap, so a character trie would store every item about ten times. This automaton instead
indexes seeds of about half a window, spaced so that every window contains one, and encodes each word
as two symbols. The few candidate windows around each seed match are then verified word by word.
"""

from itertools import chain, repeat
from typing import NamedTuple

import ahocorasick
import numpy as np

from txflow.llm.batches import TokenizedTexts

# Keep the alphabet small, since trie nodes look up their children by linear search.
_ALPHABET_SIZE = 32
_NO_WORD, _UNKNOWN_WORD = -1, -2


class WindowMatches(NamedTuple):
    """Matched spans: the word range ``firsts[i]:ends[i]`` matches the window id ``windows[i]``."""

    firsts: np.ndarray
    ends: np.ndarray
    windows: np.ndarray


class WindowAutomaton:
    """An index of the items' sliding windows of `window_words` words. A shorter item is one window."""

    def __init__(self, items: TokenizedTexts, window_words: int):
        self._width = window_words
        self._piece = window_words // 2 + 1
        self._stride = self._width - self._piece + 1
        self._codes = {word: code for code, word in enumerate(items.entries())}

        sizes = np.bincount(items.owners)
        positions = (
            np.arange(len(items.codes)) - (np.cumsum(sizes) - sizes)[items.owners]
        )
        remaining = sizes[items.owners] - positions
        is_short = (positions == 0) & (remaining < self._width)

        starts = np.flatnonzero(is_short | (remaining >= self._width))
        keys = self._keys(items.codes, starts, remaining[starts])
        order = np.argsort(keys)
        self._windows = keys[order]
        self._holders = items.owners[starts[order]]

        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        starts = np.flatnonzero(
            is_short | (remaining >= self._piece) & (positions % self._stride == 0)
        )
        ends = starts + np.where(is_short[starts], remaining[starts], self._piece)
        encoded = _encode_words(items.codes)
        for start, end in zip(starts.tolist(), ends.tolist()):
            self._automaton.add_word(encoded[2 * start : 2 * end])
        self._automaton.make_automaton()

    def find(self, texts: TokenizedTexts) -> WindowMatches:
        """Find all window matches within each text in a single pass, ordered by position."""
        vocab_codes = map(self._codes.get, texts.entries(), repeat(_UNKNOWN_WORD))
        codes = np.fromiter(vocab_codes, np.int32)[texts.codes]
        starts, ends = self._candidates(codes)
        in_same_text = texts.owners[starts] == texts.owners[ends - 1]
        starts = starts[in_same_text]
        ends = ends[in_same_text]

        keys = self._keys(codes, starts, ends - starts)
        window_ids = np.searchsorted(self._windows, keys)
        match_idx = np.flatnonzero(self._windows.take(window_ids, mode="clip") == keys)
        match_idx = match_idx[np.argsort(starts[match_idx])]
        return WindowMatches(starts[match_idx], ends[match_idx], window_ids[match_idx])

    def holders(self, window_ids: np.ndarray) -> np.ndarray:
        """Return the distinct indices of the items that contain any of the given windows."""
        starts = np.unique(window_ids)
        ends = np.searchsorted(self._windows, self._windows[starts], "right")
        return np.unique(
            np.concatenate([self._holders[a:b] for a, b in zip(starts, ends)])
        )

    def _candidates(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return candidate word ranges: short-item matches and the windows around seed matches."""
        matches = (
            self._automaton.iter(_encode_words(codes)) if len(self._automaton) else ()
        )
        last_idx, lengths = (
            np.fromiter(chain.from_iterable(matches), np.int64).reshape(-1, 2).T
        )
        starts = (last_idx + 1 - lengths) // 2
        ends = (last_idx + 1) // 2
        window_starts = np.unique(
            starts[ends - starts == self._piece, None] - np.arange(self._stride)
        )
        window_starts = window_starts[
            (window_starts >= 0) & (window_starts + self._width <= len(codes))
        ]
        return np.append(starts, window_starts), np.append(
            ends, window_starts + self._width
        )

    def _keys(
        self, codes: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Pack each range's word codes into a sortable key, padded or truncated to window width."""
        keys = np.empty((len(starts), self._width), np.int32)
        for offset in range(self._width):
            words = codes.take(starts + offset, mode="clip")
            keys[:, offset] = np.where(offset < lengths, words, _NO_WORD)
        return keys.view(f"S{keys.itemsize * self._width}").ravel()


def _encode_words(codes: np.ndarray) -> str:
    """Encode each word as two symbols from disjoint alphabets, so matches align to word boundaries."""
    pairs = np.column_stack(
        (
            codes % _ALPHABET_SIZE,
            codes // _ALPHABET_SIZE % _ALPHABET_SIZE + _ALPHABET_SIZE,
        )
    )
    pairs[codes == _UNKNOWN_WORD] = 2 * _ALPHABET_SIZE
    return (pairs + ord("0")).astype(np.uint8).tobytes().decode()
