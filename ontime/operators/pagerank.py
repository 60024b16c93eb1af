"""Weighted PageRank by power iteration on DataFrames.

Teleportation is modelled with an auxiliary state, the *relay*: every node sends it the fraction of its
score that does not follow an edge, and it redistributes that score uniformly. It fans out through *lanes*
(hash buckets of nodes), so that no single task handles every node. An iteration is then a plain join and
sum with no global aggregate, so several iterations fit in one Spark job. Dropping the relay and lanes from
the stationary distribution and normalizing the rest to sum to 1 gives the standard PageRank.
"""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ontime.operators.joins import join_lookup
from ontime.operators.materialize import Sized, checkpoint, materialize

_ITERATIONS_PER_JOB = 8
_MAX_JOBS = 500

# Fraction of its score that the relay retains per iteration. Without this self-loop, scores would
# oscillate between the relay and the nodes when few nodes have outgoing edges.
_RELAY_SELF_LOOP_PROBABILITY = 0.5


def pagerank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-9
) -> DataFrame:
    """Compute PageRank from edges with ``source``, ``target`` (non-null strings) and a positive ``weight``.

    Each node distributes ``damping`` of its score along its edges in proportion to their weights; a dangling
    node distributes uniformly to all nodes. Returns ``node`` and ``score``. The scores sum to 1, and their L1
    distance from the fixed point is at most about ``tolerance``. ``edges`` is read more than once.
    """
    endpoints = edges.select(F.col("source").alias("node"), "weight").union(
        edges.select("target", F.lit(0))
    )
    nodes = materialize(
        endpoints.groupBy("node").agg(F.sum("weight").alias("out_weight"))
    )
    if nodes.rows == 0:
        return nodes.frame.select("node", F.lit(0.0).alias("score"))

    transitions = checkpoint(_build_transitions(edges, nodes, damping))
    scores = nodes.frame.select(
        _state("node").alias("state"), F.lit(1 / nodes.rows).alias("score")
    )
    is_node = F.isnotnull("state.node")
    for _ in range(_MAX_JOBS):
        previous_scores = scores
        scores = checkpoint(_run_power_iterations(scores, transitions))
        l1_delta, node_score_sum = (
            scores.join(
                previous_scores.withColumnRenamed("score", "previous"), "state", "left"
            )
            .select(
                F.sum(F.abs(F.col("score") - F.zeroifnull("previous"))),
                F.sum(F.when(is_node, F.col("score"))),
            )
            .first()
        )
        if l1_delta <= tolerance:
            return scores.where(is_node).select(
                "state.node", (F.col("score") / node_score_sum).alias("score")
            )
    raise RuntimeError(
        f"PageRank did not settle within {_MAX_JOBS * _ITERATIONS_PER_JOB} steps."
    )


def _state(node: str | None = None, lane: str | None = None) -> Column:
    """Build the state key for a node or lane column, or the relay by default. Null struct fields compare equal."""
    return F.expr(
        f"struct(string({node or 'NULL'}) AS node, int({lane or 'NULL'}) AS lane)"
    )


def _build_transitions(edges: DataFrame, nodes: Sized, damping: float) -> DataFrame:
    """Build the transition matrix as rows of ``state``, ``next_state`` and probability (``chance``)."""
    relay = _state()
    node = _state("node")
    lane = _state(lane="lane")
    weighted = join_lookup(
        edges, nodes.select(F.col("node").alias("source"), "out_weight"), ["source"]
    )
    along_edges = weighted.select(
        _state("source"),
        _state("target"),
        damping * F.col("weight") / F.col("out_weight"),
    )
    to_relay = nodes.frame.select(
        node, relay, F.when(F.col("out_weight") > 0, 1 - damping).otherwise(1.0)
    )
    node_lanes = nodes.frame.withColumn(
        "lane", F.pmod(F.hash("node"), F.lit(math.isqrt(nodes.rows)))
    )
    to_lanes = (
        node_lanes.groupBy("lane")
        .count()
        .select(
            relay,
            lane,
            (1 - _RELAY_SELF_LOOP_PROBABILITY) * F.col("count") / nodes.rows,
        )
    )
    from_lanes = node_lanes.select(
        lane, node, 1 / F.count("*").over(Window.partitionBy("lane"))
    )
    relay_self_loop = edges.sparkSession.range(1, numPartitions=1).select(
        relay, relay, F.lit(_RELAY_SELF_LOOP_PROBABILITY)
    )
    transitions = reduce(
        DataFrame.union, [along_edges, to_relay, to_lanes, from_lanes, relay_self_loop]
    )
    return transitions.toDF("state", "next_state", "chance")


def _run_power_iterations(scores: DataFrame, transitions: DataFrame) -> DataFrame:
    """Run a batch of iterations. Transitions are shuffled once; each sum is already partitioned for the next join."""
    for _ in range(_ITERATIONS_PER_JOB):
        scores = (
            transitions.join(scores.hint("shuffle_hash"), "state")
            .groupBy(F.col("next_state").alias("state"))
            .agg(F.sum(F.col("score") * F.col("chance")).alias("score"))
        )
    return scores
