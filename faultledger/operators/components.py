"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020).

In each step, every node picks the first member of its neighbourhood under some ordering as its leader, and nodes
with the same leader are merged. A step with a new random ordering removes a constant fraction of the nodes on
average, so even a long chain needs only O(log n) steps, and the graph never grows. Every step is materialised, so
losing an executor only recomputes the current step.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultledger.operators.skew import hot_key_threshold, skew_aware_left_join
from faultledger.sources.scratch import materialise

# Reusing an ordering for a few steps lets a hub take the lowest rank in its neighbourhood, then merge all neighbours.
STEPS_PER_ORDER = 3


def connected_components(edges: DataFrame) -> DataFrame:
    """Return one row per ``node`` with its ``component``, given undirected edges ``(a, b)``.

    The component ID is the ID of one of its nodes. Nodes with only self-loops are omitted.
    """
    steps = []
    edges = materialise(_simplify_edges(edges))
    while edge_count := edges.count():
        leaders = materialise(
            _choose_leaders(edges, order=len(steps) // STEPS_PER_ORDER)
        )
        hubs = _find_hub_nodes(leaders, edge_count)
        for endpoint in ("a", "b"):
            edges = _replace_with_leaders(edges, endpoint, leaders, hubs)
        edges = materialise(_simplify_edges(edges))
        steps.append((leaders.select("node", "leader"), hubs))

    labels = edges.limit(0).toDF("node", "leader")
    for leaders, hubs in reversed(steps):
        # With hubs, the skew-aware join reads the lookup table twice; materialise it so the plan doesn't double each step.
        labels = _replace_with_leaders(
            leaders, "leader", materialise(labels) if hubs else labels, hubs
        )
    return labels.withColumnRenamed("leader", "component")


def _simplify_edges(edges: DataFrame) -> DataFrame:
    """Remove self-loops and deduplicate undirected edges."""
    non_loops = edges.filter(F.col("a") != F.col("b"))
    return non_loops.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    ).distinct()


def _choose_leaders(edges: DataFrame, order: int) -> DataFrame:
    """Return each node's leader and degree. ``order`` 0 ranks by node ID; other values seed a random ordering."""
    rank_a, rank_b = (
        F.xxhash64(F.lit(order), endpoint) if order else F.col(endpoint)
        for endpoint in ("a", "b")
    )
    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"),
        F.when(rank_a < rank_b, F.col("a")).otherwise(F.col("b")).alias("candidate"),
        F.least(rank_a, rank_b).alias("draw"),
    )
    return candidates.groupBy("node").agg(
        F.min_by("candidate", "draw").alias("leader"), F.count("*").alias("degree")
    )


def _find_hub_nodes(leaders: DataFrame, edge_count: int) -> list[int]:
    """Return the nodes whose degree reaches the hot-key threshold; at most four per shuffle partition."""
    threshold = hot_key_threshold(leaders.sparkSession, edge_count)
    if edge_count < threshold:
        return []
    return [row.node for row in leaders.filter(F.col("degree") >= threshold).collect()]


def _replace_with_leaders(
    df: DataFrame, column: str, leaders: DataFrame, hubs: list[int]
) -> DataFrame:
    """Replace each node in ``column`` with its leader, leaving unmatched nodes unchanged."""
    lookup = leaders.select(
        F.col("node").alias(column), F.col("leader").alias("_moved_to")
    )
    relabelled = skew_aware_left_join(df, lookup, column, hubs).withColumn(
        column, F.coalesce("_moved_to", column)
    )
    return relabelled.select(df.columns)
