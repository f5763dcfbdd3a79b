"""Test the Jaccard join, signature trees and connected components against brute force."""

import itertools
import random
from fractions import Fraction

import numpy as np
import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, mutate_words, random_words
from tests.support import assert_rows
from txflow.llm import jaccard, signature_tree
from txflow.llm.components import connected_components
from txflow.llm.jaccard import drop_near_duplicates, jaccard_join
from txflow.llm.signature_tree import find_similar_clique


def brute_force_pairs(sets, threshold):
    return [
        (i, j)
        for (i, a), (j, b) in itertools.combinations(enumerate(sets), 2)
        if a and len(a & b) >= threshold * len(a | b)
    ]


def component_roots(num_nodes, edges):
    roots = list(range(num_nodes))
    for src, dst in edges:
        low, high = sorted((roots[src], roots[dst]))
        roots = [low if root == high else root for root in roots]
    return roots


def brute_force(texts, size, threshold):
    tokenized = [(text or "").encode().lower().split() for text in texts]
    sets = [
        {
            tuple(words[i : i + size])
            for i in range(max(len(words) - size + 1, bool(words)))
        }
        for words in tokenized
    ]
    edges = brute_force_pairs(sets, Fraction(str(threshold)))
    roots = component_roots(len(texts), edges)
    return [
        (i, len(sets[i]), roots[i], sum(i in edge for edge in edges))
        for i in range(len(sets))
    ]


def make_corpus():
    rng = random.Random(1)
    suffix = random_words(rng, 60)
    base_words = random_words(rng, 100)
    chain_words = random_words(rng, 120)
    texts = [mutate_words(rng, base_words, rng.randint(0, 3)) for _ in range(70)]
    texts += [random_words(rng, rng.randint(0, 12)) + suffix for _ in range(30)]
    texts += [base_words[:length] for length in range(1, 100, 2)]
    for _ in range(40):
        texts.append(chain_words := mutate_words(rng, chain_words, 1))
    rng.shuffle(texts)
    return [
        *map(" ".join, texts),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "WORD",
        "a b",
        "a\x0bB",
        "a\xa0b",
    ]


@pytest.mark.parametrize(
    "size, threshold, tile_sets", [(5, 0.8, 512), (3, 0.9, 16), (1, 0.3, 40)]
)
def test_links_and_components_match_brute_force(spark, size, threshold, tile_sets):
    texts = make_corpus()
    result = jaccard_join(
        make_documents(spark, texts),
        shingle_words=size,
        threshold=threshold,
        tile_sets=tile_sets,
    )
    assert_rows(result, brute_force(texts, size, threshold))


@pytest.mark.parametrize("count_links", [False, True])
def test_large_near_duplicate_cluster_needs_few_tiles(spark, monkeypatch, count_links):
    rng = random.Random(6)
    base_words = random_words(rng, 200)
    texts = [
        *make_corpus(),
        *(" ".join(mutate_words(rng, base_words, 1)) for _ in range(400)),
    ]
    replica_counts = []
    original_grouped = jaccard._TileProcessor._grouped

    def grouped_spy(processor, assignments, part, partners):
        replica_counts.extend(
            assignments.filter(f"doc_id >= {len(texts) - 400}")
            .select(partners)
            .collect()
        )
        return original_grouped(processor, assignments, part, partners)

    monkeypatch.setattr(jaccard._TileProcessor, "_grouped", grouped_spy)
    result = jaccard_join(
        make_documents(spark, texts), count_links=count_links, tile_sets=8
    )
    assert_rows(result, [row[: 3 + count_links] for row in brute_force(texts, 5, 0.8)])
    assert sum(count for (count,) in replica_counts) < 4 * 400


@pytest.mark.parametrize("threshold", [Fraction(1, 2), Fraction(4, 5), Fraction(1)])
def test_clique_members_are_pairwise_similar(threshold):
    rng = random.Random(7)
    sets = [
        {
            *rng.sample(range(20), rng.randint(12, 20)),
            *rng.sample(range(20, 999), i % 5),
        }
        for i in range(300)
    ]
    arrays = [np.array(sorted(s)) for s in sets]
    reference_mask = np.arange(300) < 40
    clique = list(
        itertools.compress(sets, find_similar_clique(arrays, reference_mask, threshold))
    )
    assert 1 < len(clique) < len(sets)
    assert brute_force_pairs(clique, threshold) == list(
        itertools.combinations(range(len(clique)), 2)
    )
    assert not find_similar_clique(arrays, np.zeros(300, bool), threshold).any()


@pytest.mark.usefixtures("as_if_large")
def test_threshold_is_inclusive_and_smallest_id_is_kept(spark):
    texts = ["a b c d e", "a b c d", "a b c d", "a b c", "a b c d"]
    docs = make_documents(spark, texts, ids=[9, 4, 4, 2, None])
    deduped = drop_near_duplicates(docs, shingle_words=1)
    assert deduped.columns == docs.columns
    assert_rows(deduped.select("doc_id"), [(2,), (4,)])


def test_empty_input(spark):
    assert jaccard_join(make_documents(spark, [])).isEmpty()


def test_signature_trees_find_all_similar_pairs_and_prune_most_others(monkeypatch):
    rng = random.Random(2)
    base_sets = [rng.sample(range(10**9), 40) for _ in range(100)]
    sets = [
        set(rng.sample(base, rng.randint(34, 40)))
        for base in base_sets
        for _ in range(4)
    ]
    comparison_counts = []
    original_common_bits = signature_tree.common_bits

    def common_bits_spy(left, left_indices, right, right_indices):
        comparison_counts.append(len(left_indices))
        return original_common_bits(left, left_indices, right, right_indices)

    monkeypatch.setattr(signature_tree, "common_bits", common_bits_spy)
    pairs = signature_tree.find_similar_pairs(
        [np.array(sorted(s)) for s in sets], None, Fraction(4, 5)
    )
    assert sorted(tuple(sorted(pair)) for pair in zip(*pairs)) == brute_force_pairs(
        sets, Fraction(4, 5)
    )
    assert sum(comparison_counts) < len(sets) ** 2 / 20


def test_connected_components_of_long_path_and_star_graphs(spark):
    rng = random.Random(3)
    path = rng.sample(range(150), 150)
    edges = [
        *zip(path, path[1:]),
        *((199, leaf) for leaf in range(160, 199)),
        (155, 155),
    ]
    expected = [
        (n, root) for n, root in enumerate(component_roots(200, edges)) if n != root
    ]
    assert_rows(
        connected_components(spark.createDataFrame(edges, "a long, b long")), expected
    )
