"""Multilevel graph coarsening, where each coarse node represents a cluster of nearby nodes.

Some nodes are chosen as leaders, and every other node merges into the leader it shares its heaviest
edge with. Divisions are the leaders at the first level; later levels use a hash-based sample of the
clusters, so each level shrinks the graph by a factor.
"""

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapgraph.graph.indexed import Graph
from snapgraph.operators.frames import observe_metrics
from snapgraph.operators.skew import shard_count
from snapgraph.sources.scratch import materialize, release

_NODES_PER_LEADER = 3


@dataclass(frozen=True)
class Contraction:
    """A ``fine`` graph, its ``coarse`` version, and the ``leader`` of each fine ``node``.

    A cluster has its leader's ID and name and the summed degree of its members. Intra-cluster
    weight is stored on a self-loop. A cluster with no edges to other clusters is a whole connected
    component and is omitted.
    """

    fine: Graph
    coarse: Graph
    leaders: DataFrame

    def release(self) -> None:
        """Release the tables materialized by this contraction."""
        release(self.leaders, self.coarse.nodes, self.coarse.arcs)


def coarsen(graph: Graph, max_nodes: int) -> list[Contraction]:
    """Contract at least once, until at most ``max_nodes`` remain. Return the levels, finest first."""
    levels = [contract(graph, graph.is_division("dst"))]
    while levels[-1].coarse.n_nodes > max_nodes:
        is_sampled = (
            F.pmod(F.xxhash64("dst", F.lit(len(levels))), F.lit(_NODES_PER_LEADER)) == 0
        )
        levels.append(contract(levels[-1].coarse, is_sampled))
    return levels


def contract(graph: Graph, dst_is_leader: Column) -> Contraction:
    """Merge each node into the adjacent leader with the heaviest edge, breaking ties by lowest ID.

    ``dst_is_leader`` indicates whether the ``dst`` node is a leader. Leaders, and nodes with no
    adjacent leader, start their own clusters.
    """
    sort_key = F.struct(F.col("src") != F.col("dst"), -F.col("weight"), "dst")
    leader = F.coalesce(F.min(F.when(dst_is_leader, sort_key))["dst"], "src").alias(
        "leader"
    )
    leaders = materialize(graph.arcs.groupBy("src").agg(leader).toDF("node", "leader"))

    # Arcs are symmetric, so two message-passing rounds relabel both endpoints without a hot key.
    members = graph.nodes.select("node", "degree").join(leaders, "node")
    node_to_cluster = graph.send(members, by=["leader"]).agg(
        F.sum("weight").alias("weight")
    )
    reverse_arcs = node_to_cluster.select(
        F.col("node").alias("src"),
        _shard(graph, "leader"),
        F.col("leader").alias("dst"),
        F.lit(0).alias("dst_degree"),
        "weight",
    )
    cluster_weights = (
        replace(graph, arcs=reverse_arcs).send(members, by=["leader"]).sum("weight")
    )
    cluster_edges = materialize(
        cluster_weights.drop("degree").toDF("src", "dst", "weight")
    )
    coarse = _build_coarse_graph(graph, cluster_edges)
    release(cluster_edges)
    return Contraction(graph, coarse, leaders)


def _shard(graph: Graph, neighbor_column: str) -> Column:
    n_shards = shard_count(F.col("degree"), graph.degree_per_shard)
    return F.pmod(F.hash(neighbor_column), n_shards).alias("shard")


def _build_coarse_graph(fine: Graph, cluster_edges: DataFrame) -> Graph:
    """Build the cluster graph from symmetric ``cluster_edges``, dropping isolated clusters."""
    clusters = (
        cluster_edges.groupBy(F.col("src").alias("node"))
        .agg(
            F.sum("weight").alias("degree"), F.expr("bool_or(src <> dst) AS is_linked")
        )
        .filter("is_linked")
    )
    cluster_nodes = fine.nodes.drop("degree").join(clusters.drop("is_linked"), "node")
    observed_nodes, observation = observe_metrics(cluster_nodes, n_nodes=F.count("*"))
    nodes = materialize(observed_nodes)
    degrees = nodes.select("node", "degree")
    arcs = (
        cluster_edges.join(degrees.toDF("src", "degree"), "src")
        .join(degrees.toDF("dst", "dst_degree"), "dst")
        .select("src", _shard(fine, "dst"), "dst", "dst_degree", "weight")
    )
    return replace(
        fine, nodes=nodes, arcs=materialize(arcs), n_nodes=observation.get["n_nodes"]
    )
