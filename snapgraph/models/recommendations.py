"""Recommend to each division the organizations that its peers work with.

Peers are divisions in the same fine-grained community. An organization's score is the number of
peers that work with it, plus a global popularity score below 1.

All divisions in a community share one ranking. For a division with ``n`` partners, the top ``k``
candidates are within the first ``n + k`` entries. Computing the exact top ``k`` is therefore
linear in the number of edges and needs no cross join of divisions and organizations.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snapgraph.graph.communities import merge_divisions
from snapgraph.graph.indexed import Graph
from snapgraph.operators import partner_network
from snapgraph.operators.frames import union_all
from snapgraph.operators.ranking import with_row_numbers
from snapgraph.operators.skew import prepare_for_skew_join

# Sentinel community that contains every division and ranks organizations by popularity alone.
_GLOBAL_COMMUNITY_ID = -1


def recommend(graph: Graph, k: int = 10, merge_passes: int = 2) -> DataFrame:
    """Return the top ``k`` organizations for each division, excluding its existing partners.

    More ``merge_passes`` produce larger communities and less personalized recommendations.
    """
    labels, _ = merge_divisions(graph, merge_passes)
    peers = labels.filter(graph.is_division("node"))
    peer_counts = graph.send(peers, "src < dst", by=["community"]).agg(
        F.count("*").alias("n_peers")
    )
    popularity = _popularity_scores(graph)
    community_scores = peer_counts.join(
        prepare_for_skew_join(popularity.drop("community")), "node"
    ).select("community", "node", (F.col("n_peers") + F.col("score")).alias("score"))
    memberships = peers.select(
        F.col("node").alias("src"),
        F.explode(F.array("community", F.lit(_GLOBAL_COMMUNITY_ID))).alias("community"),
    )
    return _top_k_new_partners(
        graph, union_all([community_scores, popularity]), memberships, k
    )


def recommend_most_popular(graph: Graph, k: int = 10) -> DataFrame:
    """Return each division's top ``k`` new partners by global popularity, as a baseline."""
    memberships = graph.nodes.filter(graph.is_division("node")).select(
        F.col("node").alias("src"),
        F.lit(_GLOBAL_COMMUNITY_ID).cast("bigint").alias("community"),
    )
    return _top_k_new_partners(graph, _popularity_scores(graph), memberships, k)


def mark_hits(recommendations: DataFrame, later_registry: DataFrame) -> DataFrame:
    """Add a ``hit`` flag for whether the recommended pair appears in a later registry."""
    pairs = (
        partner_network.links(later_registry)
        .select("division", "organization")
        .distinct()
    )
    joined = recommendations.join(
        pairs.withColumn("hit", F.lit(True)), pairs.columns, "left"
    )
    return joined.select(
        *recommendations.columns, F.col("hit").isNotNull().alias("hit")
    )


def _popularity_scores(graph: Graph) -> DataFrame:
    degrees = graph.arcs.filter("src < dst").groupBy(F.col("dst").alias("node")).count()
    return degrees.select(
        F.lit(_GLOBAL_COMMUNITY_ID).cast("bigint").alias("community"),
        "node",
        (F.col("count") / (graph.n_divisions + 1)).alias("score"),
    )


def _rank_bucket(rank: Column) -> Column:
    """Bucket ranks logarithmically: 1 to 16 map to bucket 4, and each later bucket doubles."""
    return F.length(F.bin(rank + 15)) - 1


def _top_k_new_partners(
    graph: Graph, scores: DataFrame, memberships: DataFrame, k: int
) -> DataFrame:
    rankings = with_row_numbers(
        scores, "place", [F.desc("score"), "node"], within=["community"]
    )
    bucketed = rankings.withColumn(
        "band", _rank_bucket(F.col("place"))
    ).withColumnRenamed("node", "dst")
    partners = graph.arcs.filter("src < dst").select("src", "dst")
    rank_window = Window.partitionBy("src").orderBy(F.desc("score"), "dst")
    top_k = (
        partners.groupBy("src")
        .agg((F.count("*") + k).alias("depth"))
        .join(memberships, "src")
        .withColumn(
            "band",
            F.explode(F.sequence(_rank_bucket(F.lit(1)), _rank_bucket(F.col("depth")))),
        )
        .join(bucketed, ["community", "band"])
        .filter("place <= depth")
        .join(partners, ["src", "dst"], "left_anti")
        .groupBy("src", "dst")
        .agg(F.max("score").alias("score"))
        # Spark limits each partition to the top k rows per division before this window's shuffle.
        .withColumn("rank", F.row_number().over(rank_window))
        .filter(F.col("rank") <= k)
    )
    node_names = graph.nodes.select("node", "name")
    return (
        top_k.join(node_names.toDF("src", "division"), "src")
        .join(node_names.toDF("dst", "organization"), "dst")
        .select("division", "rank", "organization", "score")
    )
