"""Iterative graph algorithms built from joins and aggregations.

Each iteration is checkpointed to shared storage, which truncates lineage and limits recomputation
after executor loss to one iteration. Adjacency lists are never collected, and joins on a node use
``lookup_join``.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    inline,
    least,
    lit,
    struct,
    when,
    xxhash64,
)

from ratingyard.operators.joins import SkewedRows, lookup_join
from ratingyard.operators.rows import sum_per_key
from ratingyard.sources.workspace import IterationCheckpoint, stash, stashed


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return each (``src``, ``dst``) edge and its reverse in a single pass."""
    forward = struct("src", "dst")
    backward = struct(col("dst").alias("src"), col("src").alias("dst"))
    return edges.select(inline(array(forward, backward)))


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` on an edge with a representative node of its ``component``.

    Each iteration contracts the graph by merging every node into its minimum-hash neighbour, or
    into that neighbour's own minimum-hash neighbour if its hash is lower. A hub's leaves merge at
    once and even long chains shrink by a constant factor, so the iteration count is logarithmic.
    This is a variant of randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).
    """
    graph = IterationCheckpoint(_canonicalize_edges(edges), count("*"))
    contractions = []
    while graph.measured:
        leaders = _choose_leaders(graph.rows, seed=len(contractions))
        contractions.append(leaders)
        graph.advance(
            _canonicalize_edges(
                _replace_with_leaders(
                    _replace_with_leaders(graph.rows, "src", leaders), "dst", leaders
                )
            )
        )

    labels = contractions.pop() if contractions else graph.rows.toDF("node", "leader")
    for leaders in reversed(contractions):
        labels = stash(_replace_with_leaders(leaders, "leader", labels))
    return labels.withColumnRenamed("leader", "component")


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter(col("src") != col("dst"))
        .select(least("src", "dst").alias("src"), greatest("src", "dst").alias("dst"))
        .distinct()
    )


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    priority = struct(xxhash64(lit(seed), "dst").alias("hash"), "dst")
    with stashed(
        symmetrize_edges(edges).groupBy("src").agg(F.min(priority).alias("choice"))
    ) as min_neighbours:
        two_hops = lookup_join(
            min_neighbours.withColumn("via", col("choice.dst")),
            min_neighbours.toDF("via", "onward"),
            ["via"],
        )
        leader = least("choice", "onward")["dst"]
        return stash(two_hops.select(col("src").alias("node"), leader.alias("leader")))


def _replace_with_leaders(df: DataFrame, column: str, leaders: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its leader, if it has one."""
    lookup = leaders.select(col("node").alias(column), col("leader").alias("_next"))
    joined = lookup_join(df, lookup, [column], "left")
    return joined.withColumn(column, coalesce("_next", column)).select(df.columns)


def page_rank(
    nodes: DataFrame, edges: DataFrame, damping: float, n_steps: int
) -> DataFrame:
    """Compute each node's PageRank ``score`` using a fixed number of iterations.

    ``edges`` must be distinct and materialised. Scores of dangling nodes (no outgoing edges) are
    redistributed across all nodes, so the scores sum to one.
    """
    out_degrees = edges.groupBy(col("src").alias("node")).agg(count("*").alias("n_out"))
    # Weights are scores scaled by the node count, so they can be initialised to 1.
    dangling_share = avg(when(col("n_out").isNull(), col("weight")).otherwise(0.0))
    state = IterationCheckpoint(
        nodes.join(out_degrees, "node", "left").withColumn("weight", lit(1.0)),
        dangling_share,
    )
    with SkewedRows(edges, ["src"]) as out_edges:
        for _ in range(n_steps):
            shares = state.rows.select(
                col("node").alias("src"), (col("weight") / col("n_out")).alias("share")
            )
            contributions = out_edges.join(shares).select(
                col("dst").alias("node"), "share"
            )
            dangling_contributions = state.rows.select(
                "node", "n_out", lit(state.measured).alias("share")
            )
            state.advance(
                dangling_contributions.unionByName(
                    contributions, allowMissingColumns=True
                )
                .groupBy("node")
                .agg(
                    F.max("n_out").alias("n_out"),
                    (1 - damping + damping * F.sum("share")).alias("weight"),
                )
            )
    n_nodes = state.rows.select(count("*")).scalar()
    return state.rows.select("node", (col("weight") / n_nodes).alias("score"))


def find_k_core_nodes(edges: DataFrame, min_degree: int) -> DataFrame:
    """Return the nodes of the largest subgraph in which every degree is at least ``min_degree``.

    ``edges`` must be distinct and materialised. Each iteration removes low-degree nodes and
    decrements their neighbours' degrees, so it rewrites only the node table, never the much larger
    edge table.
    """
    symmetric_edges = symmetrize_edges(edges)
    is_low_degree = col("degree") < min_degree
    degrees = symmetric_edges.groupBy(col("src").alias("node")).agg(
        count("*").alias("degree")
    )
    active_nodes = IterationCheckpoint(degrees, count_if(is_low_degree))
    with SkewedRows(symmetric_edges, ["src"]) as out_edges:
        while active_nodes.measured:
            removed_nodes = active_nodes.rows.filter(is_low_degree).select(
                col("node").alias("src")
            )
            decrements = out_edges.join(removed_nodes, "left_semi").select(
                "dst", lit(-1)
            )
            # Drop removed nodes, which have only decrements, and isolated nodes, which affect no others.
            active_nodes.advance(
                sum_per_key(
                    active_nodes.rows.filter(~is_low_degree).union(decrements), ["node"]
                ).filter("degree > 0")
            )
    return active_nodes.rows.select("node")


def find_ancestors(parents: DataFrame) -> DataFrame:
    """Pair each ``node`` with itself and every ``ancestor`` reachable through ``parent`` links.

    Each iteration doubles the path length covered. Only the shortest distance per pair is kept, so
    the search also terminates on cycles.
    """
    self_pairs = parents.select(
        "node", col("node").alias("ancestor"), lit(0).alias("distance")
    )
    parent_pairs = parents.filter(col("parent") != col("node")).select(
        "node", "parent", lit(1)
    )
    closure = IterationCheckpoint(self_pairs.union(parent_pairs), F.max("distance"))
    max_distance = 1
    while closure.measured == max_distance:
        frontier = closure.rows.filter(col("distance") == max_distance)
        extended_pairs = lookup_join(
            closure.rows.select("node", col("ancestor").alias("via"), "distance"),
            frontier.select(col("node").alias("via"), "ancestor"),
            ["via"],
        ).select("node", "ancestor", col("distance") + max_distance)
        closure.advance(
            closure.rows.union(extended_pairs)
            .groupBy("node", "ancestor")
            .agg(F.min("distance").alias("distance"))
        )
        max_distance *= 2
    return closure.rows.drop("distance")
