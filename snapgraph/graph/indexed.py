"""The partner network with integer node IDs, structured for message passing along its edges."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from snapgraph.operators import network, partner_network
from snapgraph.operators.network import NODE_KEY
from snapgraph.operators.partner_network import DIVISION, ORG
from snapgraph.operators.ranking import with_row_numbers
from snapgraph.operators.skew import shard_count
from snapgraph.sources.scratch import materialize, release

# To limit join skew, a high-degree node's edges are salted into shards of about this total weight.
DEGREE_PER_SHARD = 100_000

_SOURCE_SHARD_KEY = ["src", "shard"]


@dataclass(frozen=True)
class Graph:
    """Indexed ``nodes`` and the directed edges (``arcs``) between them.

    Nodes have ``node``, ``node_type``, ``name`` and ``degree``. IDs start at 0 and are assigned to
    divisions first, then by name, so ID order matches name order within a node type.

    Arcs have ``src``, ``shard``, ``dst``, ``dst_degree`` and ``weight``. Each undirected edge is
    stored in both directions, with ``src < dst`` when the source is the division. Each node also
    has a zero-weight self-loop that carries its own state through an iteration. An iteration thus
    reads the state only once, and iterations can be chained without doubling the query plan.
    """

    nodes: DataFrame
    arcs: DataFrame
    n_nodes: int
    n_divisions: int
    total_degree: int
    degree_per_shard: int

    def is_division(self, node_col: str) -> Column:
        """Return whether the node ID in ``node_col`` belongs to a division."""
        return F.col(node_col) < self.n_divisions

    @contextmanager
    def resident(self) -> Iterator["Graph"]:
        """Yield this graph with its edges partitioned by source and cached.

        Each iteration then shuffles only the state, not the edges. If an executor is lost, its
        cached partitions are recomputed from the materialized table. A graph that fits in one
        shard does not benefit from caching and is yielded unchanged.
        """
        if self.total_degree <= self.degree_per_shard:
            yield self
            return
        max_partitions = int(
            self.arcs.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        n_partitions = min(
            max_partitions, self.total_degree // self.degree_per_shard + 1
        )
        partitioned_edges = self.arcs.repartition(
            n_partitions, *_SOURCE_SHARD_KEY
        ).sortWithinPartitions(*_SOURCE_SHARD_KEY)
        try:
            partitioned_edges.persist().count()
            yield replace(self, arcs=partitioned_edges)
        finally:
            partitioned_edges.unpersist()

    def send(
        self, state: DataFrame, edge_filter: str = "true", by: Sequence[str] = ()
    ) -> GroupedData:
        """Send each ``state`` row along its node's out-edges and group the messages by destination.

        ``state`` must have ``node`` and ``degree``, which are also grouping keys of the result.
        ``edge_filter`` is a SQL predicate on the edge and its source's state; ``by`` lists
        additional grouping columns.
        """
        senders = state.withColumns({"src": F.col("node"), "shard": self._every_shard})
        messages = senders.join(self.arcs, _SOURCE_SHARD_KEY).filter(edge_filter)
        return messages.groupBy(
            F.expr("dst AS node"), F.expr("dst_degree AS degree"), *by
        )

    @cached_property
    def _every_shard(self) -> Column:
        last_shard = shard_count(F.col("degree"), self.degree_per_shard) - 1
        return F.explode_outer(F.sequence(F.lit(0), last_shard))

    def named(self, state: DataFrame, how: str = "inner") -> DataFrame:
        """Join the nodes with ``state`` on the node ID."""
        return self.nodes.join(state.drop("degree"), "node", how)


def build_partner_graph(
    registry: DataFrame, degree_per_shard: int = DEGREE_PER_SHARD
) -> Graph:
    """Build the bipartite graph of divisions and organizations."""
    pairs = materialize(partner_network.pairs(registry))
    nodes = with_row_numbers(
        network.degrees(partner_network.as_edges(pairs)), "node", NODE_KEY, start=0
    )

    def select_endpoints(node_type: str, column: str) -> DataFrame:
        return nodes.filter(F.col("node_type") == node_type).select(
            F.col("name").alias(column),
            F.struct("node", "degree").alias(f"{column}_end"),
        )

    def build_edge(src: Column, dst: Column, weight: Column) -> Column:
        shard = F.pmod(
            F.hash(dst["node"]), shard_count(src["degree"], degree_per_shard)
        )
        return F.struct(
            src["node"].alias("src"),
            shard.alias("shard"),
            dst["node"].alias("dst"),
            dst["degree"].alias("dst_degree"),
            weight.alias("weight"),
        )

    endpoints = (F.col("division_end"), F.col("organization_end"))
    weight = F.col("weight")
    partner_edges = (
        pairs.join(select_endpoints(DIVISION, "division"), "division")
        .join(select_endpoints(ORG, "organization"), "organization")
        .select(
            F.inline(
                F.array(
                    build_edge(*endpoints, weight),
                    build_edge(*reversed(endpoints), weight),
                )
            )
        )
    )
    endpoint = F.struct("node", "degree")
    self_loops = nodes.select(
        build_edge(endpoint, endpoint, F.lit(0)).alias("arc")
    ).select("arc.*")
    n_nodes, n_divisions, total_degree = nodes.agg(
        F.count("*"), F.count_if(F.col("node_type") == DIVISION), F.sum("degree")
    ).first()
    edges = materialize(partner_edges.unionByName(self_loops))
    release(pairs)
    return Graph(
        nodes, edges, n_nodes, n_divisions, total_degree or 0, degree_per_shard
    )
