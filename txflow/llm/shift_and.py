"""Multi-pattern glob matching with bit-parallel Shift-And (Baeza-Yates and Gonnet, 1992).

A pattern of m symbols uses m + 1 bits of a shared state vector; bit i is set when the input so far
matches its first i symbols. Each input character shifts the bits of all patterns by one and applies
a mask. A star adds no state: it is a self-loop that lets the preceding bit stay set.
"""

import re
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from txflow.llm.batches import concat_bytes

_SYMBOL = re.compile(r"\*\*|\\.|.", re.DOTALL)
_STATE_WORDS_PER_CHUNK = 1 << 18


class GlobAutomaton:
    """Matches entire strings against glob patterns given in order of precedence.

    ``?`` matches one character other than ``/``, ``*`` matches zero or more such characters, and
    ``**`` matches any sequence of characters. A backslash escapes the next character.
    """

    def __init__(self, globs: Sequence[str]):
        patterns = [_SYMBOL.findall(glob) for glob in globs]
        alphabet = sorted({"/", *"".join(globs)})
        # Masks have one row per character in the alphabet; row 0 covers all other characters.
        char_to_row = {char: row for row, char in enumerate(alphabet, 1)}
        self._rows = np.zeros(ord(alphabet[-1]) + 2, np.int32)
        self._rows[[ord(char) for char in alphabet]] = list(char_to_row.values())

        state_counts = [
            1 + sum(symbol[0] != "*" for symbol in symbols) for symbols in patterns
        ]
        self._last_bits = np.cumsum(state_counts, dtype=np.int64) - 1
        n_words = sum(state_counts) // 64 + 1
        self._first, self._last = np.zeros((2, n_words), np.uint64)
        self._advance, self._stay = np.zeros((2, len(alphabet) + 1, n_words), np.uint64)

        non_slash_rows = np.arange(len(alphabet) + 1) != char_to_row["/"]
        wildcard_rows = {"?": non_slash_rows, "*": non_slash_rows, "**": slice(None)}
        for symbols, bit in zip(
            patterns, (self._last_bits - state_counts + 1).tolist()
        ):
            _set_bit(self._first, ..., bit)
            for symbol in symbols:
                is_star = symbol[0] == "*"
                bit += not is_star
                mask_rows = wildcard_rows.get(symbol, char_to_row[symbol[-1]])
                _set_bit(self._stay if is_star else self._advance, mask_rows, bit)
            _set_bit(self._last, ..., bit)

    def first_matches(self, texts: pa.Array) -> np.ndarray:
        """Return the index of the first matching glob for each text, or -1 if none matches."""
        decoded = concat_bytes(texts)[0].tobytes().decode()
        mask_rows = self._rows.take(
            np.frombuffer(decoded.encode("utf-32-le"), "<u4"), mode="clip"
        )
        lengths = pc.utf8_length(texts).to_numpy()
        starts = np.cumsum(lengths) - lengths

        matches = np.empty(len(texts), np.int32)
        longest_first = np.argsort(-lengths)
        chunk_size = max(1, _STATE_WORDS_PER_CHUNK // len(self._first))
        for start in range(0, len(texts), chunk_size):
            indices = longest_first[start : start + chunk_size]
            matches[indices] = self._first_accepted(
                self._run(mask_rows, starts[indices], lengths[indices])
            )
        return matches

    def _run(
        self, mask_rows: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Process texts, sorted by descending length, in lockstep and return their final states."""
        states = np.tile(self._first, (len(starts), 1))
        active_counts = np.searchsorted(-lengths, -np.arange(lengths[0]))
        for position, n_active in enumerate(active_counts):
            char_rows = mask_rows[starts[:n_active] + position]
            current = states[:n_active]
            shifted = current << 1
            shifted[:, 1:] |= current[:, :-1] >> 63
            states[:n_active] = (
                shifted & self._advance[char_rows] | current & self._stay[char_rows]
            )
        return states

    def _first_accepted(self, states: np.ndarray) -> np.ndarray:
        accepted = states & self._last
        first_word = (accepted != 0).argmax(axis=1)
        word = accepted[np.arange(len(states)), first_word]
        lowest_bit = 64 * first_word + np.bitwise_count(~word & (word - 1))
        return np.where(word, np.searchsorted(self._last_bits, lowest_bit), -1)


def _set_bit(masks: np.ndarray, rows, bit: int) -> None:
    masks[rows, bit // 64] |= np.uint64(1 << bit % 64)
