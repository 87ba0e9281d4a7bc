"""Graph algorithms that traverse to any depth in a logarithmic number of iterations.

Each iteration is checkpointed to scratch storage to truncate lineage and survive executor loss.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    isnotnull,
    lit,
    struct,
    when,
)

from feedlake.scaling.joins import skew_join
from feedlake.scaling.scratch import ScratchDir, materialize
from feedlake.scaling.sizes import WriteMetrics


def resolve_chains(edges: DataFrame) -> DataFrame:
    """Resolve each ``node`` to its root by following ``parent``, which is another node or null.

    Returns each ``node`` with its root (``top``), its ``depth`` and the number of other nodes
    whose chain passes through it (``descendants``). ``top`` and ``depth`` are null if the chain
    leads into a cycle.

    Uses pointer doubling: after iteration *k*, each node stores its ancestor ``2**k`` steps up
    and the number of nodes fewer than ``2**k`` steps below it. The state always has one row per
    node, never one per node-ancestor pair.
    """
    with ScratchDir(edges.sparkSession, "chains") as scratch:
        state = scratch.keep(
            edges.select(
                "node",
                coalesce("parent", "node").alias("reach"),
                isnotnull("parent").cast("bigint").alias("steps"),
                lit(1).cast("bigint").alias("below"),
                col("node").alias("lowest"),
            )
        )
        jump_size, prev_reached_count = 1, None
        while True:
            metrics = WriteMetrics(
                _pointer_jump(state, jump_size),
                climbing=col("steps") == 2 * jump_size,
                reached=col("reached"),
                lowered=col("lowered"),
            )
            state, jump_size = scratch.keep(metrics.rows), 2 * jump_size
            # Once the set of reached nodes stops shrinking, it contains only cycles. Once no
            # node finds a smaller ancestor ID, each cycle is labelled by its minimum ID.
            cycles_converged = (
                metrics["reached"] == prev_reached_count and not metrics["lowered"]
            )
            if cycles_converged or not metrics["climbing"]:
                return materialize(_finalize_chains(state, jump_size))
            prev_reached_count = metrics["reached"]


def _pointer_jump(state: DataFrame, jump_size: int) -> DataFrame:
    active_nodes = state.filter(col("steps") == jump_size)
    ancestors = state.select(
        col("node").alias("reach"), struct("reach", "steps", "lowest").alias("ahead")
    )
    descendant_increments = active_nodes.groupBy(col("reach").alias("node")).agg(
        F.sum("below").alias("gain")
    )
    return (
        skew_join(active_nodes, ancestors, "reach")
        .unionByName(state.filter(col("steps") < jump_size), allowMissingColumns=True)
        .join(descendant_increments, "node", "left")
        .selectExpr(
            "node",
            "coalesce(ahead.reach, reach) AS reach",
            "steps + coalesce(ahead.steps, 0) AS steps",
            "below + coalesce(gain, 0) AS below",
            "least(lowest, ahead.lowest) AS lowest",
            "ahead.lowest AS circle",
            "ahead.lowest < lowest AS lowered",
            "gain IS NOT NULL AS reached",
        )
    )


def _finalize_chains(state: DataFrame, jump_size: int) -> DataFrame:
    reaches_cycle = col("steps") == jump_size
    # Every node that leads into a cycle is a descendant of all nodes in that cycle.
    cycle_counts = (
        state.filter(reaches_cycle).groupBy("circle").agg(count("*").alias("below"))
    )
    in_cycle = reaches_cycle & col("reached")
    cycle_nodes = skew_join(
        state.filter(in_cycle).drop("below"), cycle_counts, "circle"
    )
    return cycle_nodes.unionByName(state.filter(~in_cycle)).select(
        "node",
        when(~reaches_cycle, col("reach")).alias("top"),
        when(~reaches_cycle, col("steps")).alias("depth"),
        (col("below") - 1).alias("descendants"),
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its component's ``root``, given ``(high, low)`` edges with ``high > low``.

    The root is the component's minimum node and has no row of its own. Applies the large-star
    and small-star operations from Kiveris et al., "Connected Components in MapReduce and
    Beyond" (2014), until every component is a star. The edge count never increases.
    """
    with ScratchDir(edges.sparkSession, "components") as scratch:
        edges = scratch.keep(edges.select("high", "low").distinct())
        while True:
            metrics = WriteMetrics(
                _small_star(_large_star(edges), edges), moved=col("moved")
            )
            edges = scratch.keep(metrics.rows).drop("moved")
            if not metrics["moved"]:
                return materialize(edges.toDF("node", "root"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    min_neighbours = edges.groupBy("high").agg(F.min("low")).toDF("low", "lowest")
    return skew_join(edges, min_neighbours, "low", "left").select(
        "high",
        coalesce("lowest", "low").alias("low"),
        isnotnull("lowest").alias("moved"),
    )


def _small_star(edges: DataFrame, keys_like: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum node among them."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("lowest"))
    needs_rewiring = col("low") != col("lowest")
    rewired = skew_join(edges, min_neighbours, "high", keys_like=keys_like).select(
        when(needs_rewiring, col("low")).otherwise(col("high")).alias("high"),
        col("lowest").alias("low"),
        (needs_rewiring | col("moved")).alias("moved"),
    )
    return rewired.groupBy("high", "low").agg(bool_or("moved").alias("moved"))
