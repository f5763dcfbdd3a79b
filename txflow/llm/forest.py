"""A random forest (Breiman, 2001) trained with aggregations and scored as one SQL expression.

All trees are trained together, one level per pass: rows are routed to their nodes and counted per
feature value, and each node takes the split with the highest Gini gain. Features must be small
integers.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    col,
    expr,
    lit,
    posexplode,
    struct,
    try_divide,
)

from txflow.llm.documents import uniform


class Node(NamedTuple):
    """A tree node: its positive rate and, for internal nodes, the split ``feature <= threshold``."""

    share: float
    feature: str | None = None
    threshold: int | None = None


# The root is node 1. Node n has children 2n (split condition true) and 2n + 1 (false).
Tree = Mapping[int, Node]


@dataclass(frozen=True)
class RandomForest:
    """A fitted random forest classifier."""

    trees: Sequence[Tree]

    def probability(self) -> Column:
        """Score each row from its feature columns as the mean leaf positive rate across trees."""
        tree_probs = [
            expr(_tree_to_sql(tree, lambda _, node: f"{node.share!r}D"))
            for tree in self.trees
        ]
        return aggregate(array(*tree_probs), lit(0.0), lambda acc, x: acc + x) / len(
            tree_probs
        )


def train_random_forest(
    examples: DataFrame,
    features: Sequence[str],
    num_trees: int,
    max_depth: int,
    seed: int,
) -> RandomForest:
    """Fit on a materialized DataFrame of features, a boolean ``label`` and a ``row_key``.

    ``row_key`` determines the bootstrap samples. If `examples` is empty, the model predicts 0.5
    for every row.
    """
    (positive_rate,) = examples.agg(avg(col("label").cast("double"))).first()
    forest = [
        {1: Node(0.5 if positive_rate is None else positive_rate)}
        for _ in range(num_trees)
    ]
    for depth in range(max_depth):
        splits = _find_best_splits(
            _build_histograms(examples, features, forest, depth, seed), features, seed
        )
        for split in (split_rows := splits.collect()):
            tree, node_id = forest[split.tree], split.node
            tree[node_id] = Node(
                tree[node_id].share, features[split.feature], split.value
            )
            tree[2 * node_id], tree[2 * node_id + 1] = Node(split.left), Node(
                split.right
            )
        if not split_rows:
            break
    return RandomForest(forest)


def _tree_to_sql(
    tree: Tree, leaf_to_sql: Callable[[int, Node], str], node_id: int = 1
) -> str:
    node = tree[node_id]
    if node.feature is None:
        return leaf_to_sql(node_id, node)
    left, right = (
        _tree_to_sql(tree, leaf_to_sql, child_id)
        for child_id in (2 * node_id, 2 * node_id + 1)
    )
    return f"IF(`{node.feature}` <= {node.threshold}, {left}, {right})"


def _build_histograms(
    examples: DataFrame,
    features: Sequence[str],
    forest: Sequence[Tree],
    depth: int,
    seed: int,
) -> DataFrame:
    """Sum total and positive sample weights per tree, node at this depth, feature and value."""
    node_ids = array(
        *(expr(_tree_to_sql(tree, lambda node_id, _: str(node_id))) for tree in forest)
    )
    routed = examples.select(
        "row_key",
        "label",
        array(*features).alias("values"),
        posexplode(node_ids).alias("tree", "node"),
    ).filter(col("node") >= 2**depth)

    # Poisson bootstrap: each tree samples each row a Poisson-distributed number of times.
    poisson_cdf = [
        sum(1 / math.factorial(k) for k in range(max_k + 1)) / math.e
        for max_k in range(7)
    ]
    with_draws = routed.withColumn(
        "draw", uniform(lit(seed), col("tree"), col("row_key"))
    )
    weight = sum((col("draw") >= cutoff).cast("int") for cutoff in poisson_cdf)
    weighted = with_draws.withColumn("weight", weight).filter(
        col("draw") >= poisson_cdf[0]
    )
    return (
        weighted.select("*", posexplode("values").alias("feature", "value"))
        .groupBy("tree", "node", "feature", "value")
        .agg(
            F.sum("weight").alias("rows"), expr("sum(IF(label, weight, 0)) AS positive")
        )
    )


def _find_best_splits(
    histograms: DataFrame, features: Sequence[str], seed: int
) -> DataFrame:
    """Return each node's best split over a random feature subset.

    Falls back to all features if no sampled feature gives a positive gain.
    """
    feature_window = Window.partitionBy("tree", "node", "feature")
    cumulative_window = feature_window.orderBy("value")
    left_rows, left_positive = (
        F.sum(name).over(cumulative_window) for name in ("rows", "positive")
    )
    total_rows, total_positive = (
        F.sum(name).over(feature_window) for name in ("rows", "positive")
    )
    left_rate = left_positive / left_rows
    right_rate = try_divide(total_positive - left_positive, total_rows - left_rows)
    feature_draw = uniform(lit(seed), col("tree"), col("node"), col("feature"))
    splits = histograms.repartition("tree", "node").withColumns(
        {
            "left": left_rate,
            "right": right_rate,
            "gain": left_rows
            * (total_rows - left_rows)
            * (left_rate - right_rate) ** 2,
            "offered": feature_draw < len(features) ** -0.5,
        }
    )
    best_split_agg = F.max(
        struct("offered", "gain", "feature", "value", "left", "right")
    ).alias("best")
    best_splits = splits.filter("gain > 0").groupBy("tree", "node").agg(best_split_agg)
    return best_splits.select("tree", "node", "best.*")
