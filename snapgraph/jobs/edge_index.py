"""Index both networks so that a node lookup scans only a small part of the data.

Each edge is stored once per endpoint. The node hash determines the partition and the sort order
within it, so a lookup reads only its nodes' partitions and skips row groups outside their hash range.
"""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snapgraph.jobs.outcome import JobResult, finish_job
from snapgraph.operators import neighborhood
from snapgraph.operators.frames import observe_metrics, create_local_df
from snapgraph.operators.neighborhood import DIRECTED_EDGE_KEY, Nodes
from snapgraph.operators.network import NODE_KEY
from snapgraph.sources import files
from snapgraph.sources.files import Location
from snapgraph.sources.scratch import materialize, release
from snapgraph.sources.sinks import next_version_path, read_result, write_table

ENDS_PER_BUCKET = 1 << 22
MIN_BUCKETS = 16

_SCHEMA = (
    ", ".join(f"{name} string" for name in DIRECTED_EDGE_KEY)
    + ", weight bigint, node_hash bigint"
)
_METADATA_SCHEMA = "version string, n_buckets int, n_ends bigint"


def _bucket(n_buckets: int) -> Column:
    return F.pmod("node_hash", n_buckets).cast("int").alias("bucket")


def _with_node_hash(nodes: DataFrame) -> DataFrame:
    return nodes.withColumn("node_hash", F.xxhash64(*NODE_KEY))


def build_edge_index(
    registry: DataFrame, output: Location, ends_per_bucket: int = ENDS_PER_BUCKET
) -> JobResult:
    """Write ``edge_index``, replacing any previous index. The bucket count scales with its size.

    Edges are range-partitioned, so a high-degree node's edges are spread across many tasks. Lookups
    use the ``edge_index_layout`` metadata, which is written last and returned as the result table.
    """
    spark = registry.sparkSession
    observed_df, observation = observe_metrics(
        _with_node_hash(neighborhood.directed_edges(registry)), n_ends=F.count("*")
    )
    edges = materialize(observed_df)
    n_buckets = max(math.ceil(observation.get["n_ends"] / ends_per_bucket), MIN_BUCKETS)

    path = next_version_path(spark, output, "edge_index")
    sorted_edges = edges.select("*", _bucket(n_buckets)).orderBy(
        "bucket", "node_hash", "neighbor"
    )
    sorted_edges.write.partitionBy("bucket").parquet(path)
    release(edges)
    metrics = {"n_buckets": n_buckets, **observation.get}
    metadata_df = create_local_df(
        spark, [{"version": path.rpartition("/")[2], **metrics}], _METADATA_SCHEMA
    )
    return finish_job(
        "edge index", write_table(metadata_df, output, "edge_index_layout"), **metrics
    )


def look_up_neighborhoods(
    spark: SparkSession, output: Location, nodes: Nodes
) -> DataFrame:
    """Like :func:`snapgraph.operators.neighborhood.neighborhoods`, using the index in ``output``.

    Each hop first collects its nodes' buckets, so the driver receives at most one row per bucket.
    """
    metadata = read_result(spark, output, "edge_index_layout").first()
    index_path = files.join(output, "edge_index", metadata.version)

    def read_edges(frontier: DataFrame) -> DataFrame:
        by_bucket = _with_node_hash(frontier).groupBy(_bucket(metadata.n_buckets))
        hash_ranges = by_bucket.agg(F.min("node_hash"), F.max("node_hash")).collect()
        existing_ranges = [
            row
            for row in hash_ranges
            if files.exists(spark, f"{index_path}/bucket={row.bucket}")
        ]
        if not existing_ranges:
            return create_local_df(spark, [], _SCHEMA).drop("node_hash")
        buckets, min_hashes, max_hashes = zip(*existing_ranges, strict=True)
        edges = (
            spark.read.schema(f"{_SCHEMA}, bucket int")
            .option("basePath", index_path)
            .parquet(*(f"{index_path}/bucket={bucket}" for bucket in buckets))
            .filter(F.col("bucket").isin(*buckets))
            .filter(F.col("node_hash").between(min(min_hashes), max(max_hashes)))
            .select(*DIRECTED_EDGE_KEY, "weight")
        )
        return edges.join(frontier, list(NODE_KEY), "left_semi")

    return neighborhood.expand_neighborhoods(spark, nodes, read_edges)
