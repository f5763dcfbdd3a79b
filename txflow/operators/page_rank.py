"""PageRank (Page, Brin, Motwani and Winograd, 1999) on a weighted graph, by power iteration.

Teleportation and the score of dangling nodes are routed through a virtual hub node that links
uniformly to all nodes. Each iteration is then a single join and sum that conserves the total
score, so several iterations can share one query plan, and convergence follows the graph's mixing
rate. Self-loops would only slow convergence, so the iterations track the score leaving each node.
Adding back the self-loop score, dropping the hub and normalizing to a sum of 1 turns the fixed
point into PageRank.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    expr,
    floor,
    isnull,
    lit,
    sequence,
    when,
)

from txflow.operators.joins import fits_broadcast, lookup
from txflow.settings import task_value_limit
from txflow.storage.workspace import materialize

_TOLERANCE = 1e-10
_ITERATIONS_PER_CHECK = 8
# The hub's self-loop prevents oscillation on graphs that consist mostly of dangling nodes.
_HUB_SELF_LOOP_WEIGHT = 0.25


def page_rank(edges_df: DataFrame, damping: float = 0.85) -> DataFrame:
    """Compute the PageRank `score` of every `node`.

    `edges_df` must be materialized, with non-null `source` and `target` columns and a `weight`.
    """
    if not 0 <= damping < 1:
        raise ValueError("damping must be at least 0 and below 1")
    nodes_df = materialize(_build_nodes(edges_df, damping), "nodes")
    transitions_df = materialize(
        _build_transitions(edges_df, nodes_df, damping), "links"
    )
    can_broadcast = fits_broadcast(nodes_df)

    def propagate_scores(scores_df: DataFrame) -> DataFrame:
        salt = explode(sequence(lit(0), col("slices") - 1)).alias("own_slice")
        salted_df = scores_df.select(col("node").alias("holder"), "score", salt)
        join_condition = col("source").eqNullSafe(col("holder")) & expr(
            "slice = own_slice"
        )
        contributions_df = transitions_df.join(
            broadcast(salted_df) if can_broadcast else salted_df, join_condition
        )
        return contributions_df.groupBy("node", "slices").agg(
            expr("sum(score * share) AS score")
        )

    scores_df = transitions_df.filter("source IS NULL").selectExpr(
        "node", "slices", "share AS score"
    )
    residual = 1.0
    while residual > _TOLERANCE:
        previous_df = scores_df
        for _ in range(_ITERATIONS_PER_CHECK):
            scores_df = propagate_scores(scores_df)
        scores_df = materialize(scores_df, "ranks")
        deltas = scores_df.union(
            previous_df.withColumn("score", -col("score"))
        ).groupBy("node")
        (residual,) = (
            deltas.agg(F.abs(F.sum("score")).alias("move")).agg(F.sum("move")).first()
        )
        residual = residual or 0.0
    ranks_df = scores_df.join(nodes_df, "node").selectExpr(
        "node", "score / leaves AS score"
    )
    total = ranks_df.agg(F.sum("score")).scalar()
    return ranks_df.select("node", (col("score") / total).alias("score"))


def _build_nodes(edges_df: DataFrame, damping: float) -> DataFrame:
    """Compute per-node statistics.

    `outflow` is the total outgoing weight, `leaves` the fraction of the score that leaves the
    node, and `slices` the number of salt buckets for its outgoing edges.
    """
    endpoints_df = edges_df.selectExpr(
        "stack(2, source, weight, target, NULL) AS (node, weight)", "target"
    )
    self_loop_fraction = expr(
        "coalesce(sum(IF(node = target, weight, 0)) / sum(weight), 0)"
    )
    return endpoints_df.groupBy("node").agg(
        F.sum("weight").alias("outflow"),
        (1 - damping * self_loop_fraction).alias("leaves"),
        (floor(count("weight") / _edges_per_slice(edges_df)) + 1).alias("slices"),
    )


def _build_transitions(
    edges_df: DataFrame, nodes_df: DataFrame, damping: float
) -> DataFrame:
    """Compute the transition probability (`share`) from `source` to `node`. Null denotes the hub.

    Each node's outgoing edges are salted into buckets that each fit in one task.
    """
    node_count = nodes_df.count()
    hub = lit(None).cast(nodes_df.schema["node"].dataType)
    hub_buckets = lit(node_count // _edges_per_slice(edges_df) + 1)
    sources_df = nodes_df.toDF("source", "outflow", "leaves", "source_slices")
    outgoing_df = lookup(edges_df.filter("source != target"), sources_df, "source")
    enriched_df = lookup(
        outgoing_df, nodes_df.selectExpr("node AS target", "slices"), "target"
    )
    edge_prob = damping * expr("weight / outflow / leaves")
    teleport_prob = when(isnull("outflow"), 1.0).otherwise(
        (1 - damping) / col("leaves")
    )
    hub_to_node_prob = lit((1 - _HUB_SELF_LOOP_WEIGHT) / max(node_count, 1))
    transitions_df = (
        enriched_df.select("source", "source_slices", "target", "slices", edge_prob)
        .union(nodes_df.select("node", "slices", hub, hub_buckets, teleport_prob))
        .union(nodes_df.select(hub, hub_buckets, "node", "slices", hub_to_node_prob))
        .union(
            nodes_df.limit(1).select(
                hub, hub_buckets, hub, hub_buckets, lit(_HUB_SELF_LOOP_WEIGHT)
            )
        )
        .toDF("source", "source_slices", "node", "slices", "share")
    )
    return transitions_df.selectExpr(
        "* EXCEPT (source_slices)", "pmod(hash(node), source_slices) AS slice"
    )


def _edges_per_slice(edges_df: DataFrame) -> int:
    return max(task_value_limit(edges_df.sparkSession), 1)
