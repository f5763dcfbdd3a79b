"""Test sigma clipping, PageRank and k-means against their mathematical definitions."""

import math
import random
import statistics

import numpy as np
import pytest

from tests.support import assert_rows, power_iteration
from txflow.operators.clipping import sigma_clip
from txflow.operators.k_means import fit_centroids, nearest_centroid
from txflow.operators.page_rank import page_rank
from txflow.settings import BROADCAST_LIMIT, TASK_VALUE_LIMIT


def clip(values, sigmas):
    while True:
        mean, stddev = statistics.mean(values), statistics.pstdev(values)
        inliers = [value for value in values if abs(value - mean) <= sigmas * stddev]
        if len(inliers) == len(values):
            return inliers
        values = inliers


@pytest.mark.parametrize("broadcast_limit", [1 << 20, -1])
def test_sigma_clipping(spark, configure, broadcast_limit):
    configure({BROADCAST_LIMIT: broadcast_limit})
    rng = random.Random(3)
    groups = {
        None: [math.floor(rng.lognormvariate(3, 1.1)) * 1.0 for _ in range(1500)]
        + [-1e300],
        "equal": [0.1] * 30,
        "exactly four deviations out": [0.0] * 16 + [17.0],
        "": [1e9 + rng.random() for _ in range(40)] + [1e9 + 50],
        "tiny": [1e-310 * (i % 3) for i in range(40)] + [1e-300],
        "huge": [1.7e308, -1.7e308, 1e308],
        "neighbours": [1.0] * 30 + [math.nextafter(1, 2)],
    }
    rows = [(name, value) for name, values in groups.items() for value in values]
    expected = [
        (
            name,
            len(inliers),
            len(values) - len(inliers),
            statistics.mean(inliers),
            max(inliers),
        )
        for name, values in groups.items()
        for inliers in [clip(values, 4)]
    ]
    df = spark.createDataFrame(rows, "name string, amount double")
    assert_rows(sigma_clip(df, "name", "amount", 4), expected)


@pytest.mark.parametrize(("limit", "damping"), [(1 << 20, 0.85), (1, 0.3)])
def test_page_rank_with_cycles_sources_and_dangling_nodes(
    spark, configure, limit, damping
):
    configure({BROADCAST_LIMIT: limit, TASK_VALUE_LIMIT: limit})
    edges = [(1, 2, 5), (2, 1, 1), (2, 2, 3), (2, 3, 1), (-4, 1, 2)]
    edges += [(5, 6, 1), (6, 5, 7), (1, 6, 1)]
    edges_df = spark.createDataFrame(edges, "source int, target int, weight bigint")
    assert_rows(page_rank(edges_df, damping), power_iteration(edges, damping).items())


def cluster(spark, points, num_partitions):
    rows = [(key, *map(float, point)) for key, point in enumerate(points)]
    points_df = spark.createDataFrame(rows, "key int, x double, y double").repartition(
        num_partitions
    )
    centroids = fit_centroids(points_df, ["x", "y"], 4)
    labelled_df = points_df.select("key", nearest_centroid(["x", "y"], centroids))
    return np.array([label for _, label in sorted(labelled_df.collect())])


def test_k_means_converges_and_is_independent_of_partitioning(spark):
    points = np.random.default_rng(4).normal(size=(600, 2))
    labels = cluster(spark, points, 2)
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(4)])
    nearest_labels = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)

    assert (nearest_labels == labels).mean() >= 0.99
    assert (cluster(spark, points, 5) == labels).all()


@pytest.mark.parametrize("spacing", [1 / 1000, 1 / 3])
@pytest.mark.parametrize("distinct", [1, 3, 4])
def test_k_means_uses_one_cluster_per_distinct_point(spark, distinct, spacing):
    points = [(0, 0)] * 200 + [(step * spacing, 0) for step in range(distinct)]
    assert set(cluster(spark, points, 3)) == set(range(distinct))
