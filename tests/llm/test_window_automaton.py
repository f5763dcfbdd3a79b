"""Test word n-gram matching in WindowAutomaton against a brute-force search."""

import random

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from txflow.llm.batches import PUNCTUATION_TRANSLATION, split_words
from txflow.llm.window_automaton import WindowAutomaton

TEXTS = st.lists(
    st.lists(st.sampled_from(["a", "b", "ab", "é"]), max_size=25), max_size=5
)


def tokenize_texts(texts):
    return split_words(
        pa.array([" ".join(text) for text in texts], pa.string()),
        PUNCTUATION_TRANSLATION,
    )


def find_with_automaton(items, texts, window_size):
    automaton = WindowAutomaton(tokenize_texts(items), window_size)
    return {
        (start, end, item_index)
        for start, end, window in zip(*automaton.find(tokenize_texts(texts)))
        for item_index in automaton.holders([window])
    }


def find_with_brute_force(items, texts, window_size):
    matches, offset = set(), 0
    for text in texts:
        for item_index, item in enumerate(items):
            length = min(window_size, len(item))
            windows = {
                tuple(item[i : i + length]) for i in range(len(item) - length + 1)
            } - {()}
            positions = (
                i for i in range(len(text)) if tuple(text[i : i + length]) in windows
            )
            matches |= {
                (offset + i, offset + i + length, item_index) for i in positions
            }
        offset += len(text)
    return matches


@settings(max_examples=400, deadline=None)
@given(TEXTS, TEXTS, st.integers(1, 11))
def test_automaton_matches_brute_force(items, texts, window_size):
    texts = [*texts, *(item[1:] for item in items), *items]
    assert find_with_automaton(items, texts, window_size) == find_with_brute_force(
        items, texts, window_size
    )


def test_distinguishes_words_with_colliding_symbols():
    vocabulary = [f"w{i}" for i in range(5000)]
    items = [vocabulary, ["w7"], ["w8", "w9"]]
    colliding_text = [*vocabulary[:9], vocabulary[9 + 1024]]
    texts = [
        colliding_text,
        vocabulary[1000:1100],
        random.Random(0).sample(vocabulary, 5000),
    ]
    assert find_with_automaton(items, texts, 10) == find_with_brute_force(
        items, texts, 10
    )
