"""K-means clustering in few dimensions whose result does not depend on the partitioning.

MLlib draws its starting centres partition by partition, so the same rows cluster differently on
a cluster of another size. Here one aggregation counts all points into a grid of bounded size, and
the starting centres are chosen on that grid. They are usually so good that two of Lloyd's steps,
each an aggregation over all points, finish the search.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    count,
    count_if,
    expr,
    lit,
    stddev_pop,
    width_bucket,
)

Centroid = tuple[float, ...]

_MAX_ITERATIONS = 200
# Means are cut to this many decimals, which hides the order in which sums were added up.
_DECIMALS = 12
# That rounding leaves a point well within this squared distance of a centre that lies on it.
_DISTANCE_EPSILON = 1e-22
_MAX_CELLS = 40_000
# The grid spans this many standard deviations either way; points beyond fall into its rim.
_GRID_RADIUS = 4
_NUM_INITIALIZATIONS = 8


def standardize_features(rows: DataFrame, features: dict[str, Column]) -> DataFrame:
    """Add each feature scaled to mean 0 and variance 1 over all rows; 0 if it is constant."""
    moments = rows.agg(
        *[array(avg(f), stddev_pop(f)) for f in features.values()]
    ).first()
    return rows.withColumns(
        {
            name: (feature - mean) / deviation if deviation else lit(0.0)
            for (name, feature), (mean, deviation) in zip(features.items(), moments)
        }
    )


def fit_centroids(
    points: DataFrame, features: Sequence[str], clusters: int, tolerance: float = 0.01
) -> list[Centroid]:
    """Centres for stored, standardized `points`, none empty; fewer if distinct points are lacking.

    The search ends when moving every centre to the mean of its points would reassign at most a
    share `tolerance` of the points.
    """
    centres = _fill_missing_centroids(
        points, features, _init_centroids(points, features, clusters), clusters
    )
    earlier: list[Centroid] = []
    for _ in range(_MAX_ITERATIONS):
        cluster = nearest_centroid(features, centres)
        reassigned = count_if(~cluster.eqNullSafe(nearest_centroid(features, earlier)))
        groups = (
            points.groupBy(cluster.alias("cluster"))
            .agg(*_mean_and_size(features), reassigned.alias("reassigned"))
            .collect()
        )
        means = [tuple(group.mean) for group in sorted(groups)]
        if sum(g.reassigned for g in groups) <= tolerance * sum(g.size for g in groups):
            return earlier
        if len(means) == len(centres):
            earlier, centres = centres, means
        else:
            earlier = []
            centres = _fill_missing_centroids(points, features, means, clusters)
    raise RuntimeError(f"k-means did not settle within {_MAX_ITERATIONS} steps")


def nearest_centroid(features: Sequence[str], centres: Sequence[Centroid]) -> Column:
    """Index of the centre nearest to a row, the lowest on a tie; null if there are no centres."""
    distances = _squared_distances(features, centres)
    return (array_position(distances, array_min(distances)) - 1).cast("int")


def _init_centroids(
    points: DataFrame, features: Sequence[str], clusters: int
) -> list[Centroid]:
    """The best of several clusterings of the grid cells, each weighted by its points."""
    steps = int(_MAX_CELLS ** (1 / len(features))) - 2
    grid = [
        width_bucket(f, lit(-_GRID_RADIUS), lit(_GRID_RADIUS), steps) for f in features
    ]
    cells = sorted(points.groupBy(*grid).agg(*_mean_and_size(features)).collect())
    if len(cells) <= clusters:
        return [tuple(cell.mean) for cell in cells]
    means = np.array([cell.mean for cell in cells])
    sizes = np.array([cell.size for cell in cells])
    attempts = [
        _cluster_cells(means, sizes, clusters, seed)
        for seed in range(_NUM_INITIALIZATIONS)
    ]
    return min(attempts)[1]


def _cluster_cells(
    means: np.ndarray, sizes: np.ndarray, clusters: int, seed: int
) -> tuple[float, list[Centroid]]:
    """Cost and centres after k-means++ draws (Arthur and Vassilvitskii, 2007) and Lloyd's steps."""

    def distances(centres: list[np.ndarray]) -> np.ndarray:
        return ((means[:, None] - np.array(centres)) ** 2).sum(axis=2)

    random = np.random.default_rng(seed)
    centres, odds = [], sizes
    while len(centres) < clusters and odds.any():
        centres.append(random.choice(means, p=odds / odds.sum()))
        odds = sizes * distances(centres).min(axis=1)

    labels = None
    for _ in range(_MAX_ITERATIONS):
        earlier, labels = labels, distances(centres).argmin(axis=1)
        if np.array_equal(earlier, labels):
            break
        centres = [
            np.average(means, 0, sizes * (labels == label))
            for label in np.unique(labels)
        ]
    return sizes @ distances(centres).min(axis=1), [
        tuple(centre.tolist()) for centre in centres
    ]


def _fill_missing_centroids(
    points: DataFrame, features: Sequence[str], centres: list[Centroid], clusters: int
) -> list[Centroid]:
    """Make the point farthest from all centres another one, as long as centres are missing."""
    centres = list(centres)
    while len(centres) < clusters:
        distance = array_min(_squared_distances(features, centres))
        apart = points.filter(distance > _DISTANCE_EPSILON)
        (farthest,) = apart.agg(F.max(array(distance, *features))).first()
        if farthest is None:
            break
        centres.append(tuple(farthest[1:]))
    return centres


def _mean_and_size(features: Sequence[str]) -> list[Column]:
    mean = array(*[F.round(avg(name), _DECIMALS) for name in features])
    return [mean.alias("mean"), count("*").alias("size")]


def _squared_distances(features: Sequence[str], centres: Sequence[Centroid]) -> Column:
    """One array element per centre, built as SQL text: that is one call into the JVM, not fifty."""
    distances = [
        " + ".join(
            f"power(`{name}` - ({at!r}D), 2)" for name, at in zip(features, centre)
        )
        for centre in centres
    ]
    return expr(f"array({', '.join(distances)})").cast("array<double>")
