"""Iterative graph algorithms built from joins and aggregations, with state checkpointed between passes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    when,
)

from draftmill.functions.numbers import sum_or_zero
from draftmill.operators.joins import lookup_join
from draftmill.sources.scratch import materialize, stores_result, replace_checkpoint

# Number of PageRank iterations planned as one job between checkpoints.
_STEPS_PER_PASS = 6


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Label each `node` of the edges `(a, b)` with its `component`, identified by the component's minimum node.

    The minimum node itself has no row. Uses the alternating large-star, small-star algorithm (Kiveris et al.,
    "Connected Components in MapReduce and Beyond", 2014). The edge count never grows, and long chains shrink
    geometrically.
    """
    edges = input_edges.select(
        greatest("a", "b").alias("high"), least("a", "b").alias("low")
    )
    edges = materialize(edges.filter("high <> low").distinct())
    while not _is_star_forest(edges):
        edges = replace_checkpoint(edges, _small_star(_large_star(edges)).distinct())
    return edges.toDF("node", "component")


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    edges_with_min = lookup_join(
        edges, _find_min_neighbours(edges).withColumnRenamed("high", "low"), ["low"]
    )
    return edges_with_min.select("high", coalesce("least", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    min_neighbours = _find_min_neighbours(edges)
    rewired_edges = (
        lookup_join(edges, min_neighbours, ["high"])
        .filter("low <> least")
        .select("low", "least")
    )
    return min_neighbours.union(rewired_edges).toDF("high", "low")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return True if every node with a lower neighbour has degree 1."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    degrees = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), count("*").alias("degree")
    )
    return degrees.filter("is_high = 1 AND degree > 1").isEmpty()


def _shuffle_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Force a sort-merge lookup join. A broadcast would collect all scores on the driver at every iteration."""
    return lookup_join(df, lookup.hint("merge"), keys, how)


@stores_result
def hub_pagerank(
    ends: DataFrame, hub: Sequence[str], damping: float = 0.85, tolerance: float = 1e-9
) -> DataFrame:
    """Compute PageRank on the graph in which every source of a hub has an edge to every target of that hub.

    `ends` has one row per hub and `node`, with `is_target`. Scores propagate from sources through hubs to targets,
    so the edges, whose count is quadratic in hub size, are never materialized. Iterates until the estimated L1
    error of the scores is within `tolerance`, then returns each non-isolated node with its `in_weight`,
    `out_weight` and `score`.
    """
    is_target = col("is_target")
    hubs = ends.groupBy(*hub).agg(
        count_if(is_target).alias("targets"), count_if(~is_target).alias("sources")
    )
    hubs = hubs.filter("sources > 0 AND targets > 0").withColumn(
        "hub_id", monotonically_increasing_id()
    )
    ends = materialize(_shuffle_join(ends, materialize(hubs), hub, "inner").drop(*hub))
    weights = ends.groupBy("node").agg(
        sum_or_zero(when(is_target, col("sources"))).alias("in_weight"),
        sum_or_zero(when(~is_target, col("targets"))).alias("out_weight"),
    )
    # Every iteration shuffles and sorts by node, which is cheaper with numeric IDs than with names.
    nodes = materialize(weights.withColumn("node_id", monotonically_increasing_id()))
    hub_edges = materialize(
        _shuffle_join(ends, nodes, ["node"]).select(
            "node_id", "hub_id", "is_target", "out_weight"
        )
    )
    source_edges = hub_edges.filter(~is_target).select(
        "node_id", "hub_id", (damping / col("out_weight")).alias("share")
    )
    target_edges = hub_edges.filter(is_target).select("node_id", "hub_id")

    def propagate_scores(inflows: DataFrame) -> DataFrame:
        contribution = (coalesce("inflow", lit(0.0)) + 1) * col("share")
        hub_inflows = (
            _shuffle_join(source_edges, inflows, ["node_id"])
            .groupBy("hub_id")
            .agg(F.sum(contribution).alias("inflow"))
        )
        target_inflows = _shuffle_join(target_edges, hub_inflows, ["hub_id"], "inner")
        return target_inflows.groupBy("node_id").agg(F.sum("inflow").alias("inflow"))

    # Random jumps and dangling nodes contribute equally to every node, so each node gets a base score of 1 plus
    # its inflow, and the scores are normalized at the end.
    state = nodes.select("node_id", lit(0.0).alias("inflow"), lit(0.0).alias("gain"))
    total_score = nodes.count()
    total_gain = 0.0
    max_decay_ratio = damping**_STEPS_PER_PASS
    while True:
        inflows = state.drop("gain", "last_gain")
        for _ in range(_STEPS_PER_PASS):
            inflows = propagate_scores(inflows)
        previous_state = state.selectExpr(
            "node_id", "inflow AS before", "gain AS last_gain"
        )
        inflows = inflows.join(previous_state.hint("merge"), "node_id")
        state = replace_checkpoint(
            state,
            inflows.selectExpr(
                "node_id", "inflow", "inflow - before AS gain", "last_gain"
            ),
        )
        previous_total_gain = total_gain
        total_gain = state.agg(sum_or_zero("gain")).first()[0]
        total_score += total_gain
        # All gains soon decay by the same ratio per pass, so the remainder is extrapolated as a geometric series.
        decay_ratio = (
            min(total_gain / previous_total_gain, max_decay_ratio)
            if previous_total_gain
            else 0.0
        )
        residual = state.agg(
            sum_or_zero(F.abs(col("gain") - col("last_gain") * decay_ratio))
        ).first()[0]
        if (
            residual * max_decay_ratio / (1 - max_decay_ratio)
            <= tolerance * total_score
        ):
            break
    tail_factor = decay_ratio / (1 - decay_ratio)
    score = (1 + coalesce(col("inflow") + col("gain") * tail_factor, lit(0.0))) / (
        total_score + total_gain * tail_factor
    )
    return nodes.join(state.hint("merge"), "node_id", "left").select(
        *weights.columns, score.alias("score")
    )
