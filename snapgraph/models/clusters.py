"""Cluster divisions by their distribution of science categories."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapgraph.functions.literals import collection_literal
from snapgraph.operators.frames import scalar_aggregate, unnest
from snapgraph.operators.taxonomy import UNCATEGORIZED, entries, with_category
from snapgraph.sources.scratch import materialize


def division_profiles(registry: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Compute each division's ``profile``: the fraction of its field mentions in each category.

    The array has one element per taxonomy category plus ``UNCATEGORIZED``, sorted by category.
    """
    division_rows = registry.filter(F.col("division").isNotNull())
    field_counts = (
        unnest(division_rows, "science_fields", "field")
        .groupBy("division", "field")
        .count()
    )
    category_counts = (
        with_category(field_counts, taxonomy)
        .groupBy("division", "category")
        .agg(F.sum("count").alias("n"))
        .groupBy("division")
        .agg(
            F.sum("n").alias("n_mentions"),
            F.map_from_entries(F.collect_list(F.struct("category", "n"))).alias("mix"),
        )
    )
    categories = F.sort_array(
        F.array_union(F.collect_set("category"), F.array(F.lit(UNCATEGORIZED)))
    )

    def category_share(category: Column) -> Column:
        return F.coalesce(F.try_element_at("mix", category), F.lit(0)) / F.col(
            "n_mentions"
        )

    return category_counts.withColumn(
        "names", scalar_aggregate(entries(taxonomy), categories)
    ).select(
        "division", "n_mentions", F.transform("names", category_share).alias("profile")
    )


def cluster_divisions(
    registry: DataFrame, taxonomy: DataFrame, k: int = 8, seed: int = 0
) -> DataFrame:
    """Run k-means on the division profiles and add each one's ``cluster`` and ``center``."""
    profiles = materialize(division_profiles(registry, taxonomy))
    fitted_centers = []
    if not profiles.isEmpty():
        features_df = profiles.select(
            array_to_vector(F.col("profile")).alias("features")
        )
        model = KMeans(k=k, seed=seed).fit(features_df)
        fitted_centers = [center.tolist() for center in model.clusterCenters()]
    centers = collection_literal(fitted_centers, "array<array<double>>")

    # The model's own assignment approximates distances, and could miss the nearest center.
    def squared_distance(center: Column) -> Column:
        squared_diffs = F.zip_with("profile", center, lambda a, b: (a - b) * (a - b))
        return F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x)

    distances = F.transform(
        centers, lambda c, i: F.struct(squared_distance(c), i.alias("number"))
    )
    return profiles.withColumn("cluster", F.array_min(distances)["number"]).withColumn(
        "center", F.get(centers, "cluster")
    )
