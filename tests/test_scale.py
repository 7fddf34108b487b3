"""Test that hot keys are distributed across tasks and plans avoid unnecessary reads and shuffles."""

import random
import re

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from snapgraph.operators.ranking import (
    collect_in_chunks,
    concat_chunks,
    with_row_numbers,
    top_k,
)
from snapgraph.operators.skew import (
    sharded_join,
    prepare_for_skew_join,
    with_group_aggregates,
)
from snapgraph.plans.catalog import named_queries
from snapgraph.sources.scratch import materialize_bucketed
from tests.helpers import (
    make_df,
    find_unscalable_operators,
    get_physical_plan,
    collect_tuples,
)

N_ROWS = 20_000


@pytest.fixture
def skewed(spark, like_a_cluster):
    """Return a skewed DataFrame in which two thirds of the rows share one key."""
    key = F.when(F.col("id") % 3 > 0, -1).otherwise(F.col("id") % 500).alias("key")
    return spark.range(N_ROWS, numPartitions=8).select(
        "id", key, F.hash("id").alias("score")
    )


def largest_task_share(df):
    partition_sizes = [
        n for _, n in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize("within", [[], ["key"]])
def test_row_numbers_match_window_function(skewed, within):
    order_by = [F.desc("score"), "id"]
    numbered_df = with_row_numbers(skewed, "number", order_by, within=within)
    row_number = F.row_number().over(Window.partitionBy(*within).orderBy(*order_by))
    assert collect_tuples(numbered_df, "id", "number") == collect_tuples(
        skewed, "id", row_number
    )
    assert largest_task_share(numbered_df) < 0.5


def test_hot_key_values_are_chunked_and_concatenated_in_order(skewed):
    chunks_df = collect_in_chunks(skewed, ["key"], "score", size=100)
    assert chunks_df.agg(F.max(F.size("items"))).first()[0] == 100
    expected_df = skewed.groupBy("key").agg(F.sort_array(F.collect_list("score")))
    assert collect_tuples(
        chunks_df.groupBy("key").agg(concat_chunks())
    ) == collect_tuples(expected_df)


def test_group_aggregates_match_window_functions(skewed):
    aggregates = {"size": (F.sum, F.lit(1)), "lowest": (F.min, "score")}
    actual_df = with_group_aggregates(skewed, ["key"], aggregates, spread_by=["id"])
    window = Window.partitionBy("key")
    expected = collect_tuples(
        skewed, "id", F.count("*").over(window), F.min("score").over(window)
    )
    assert collect_tuples(actual_df, "id", "size", "lowest") == expected
    assert largest_task_share(actual_df) < 0.5


def test_sharded_join_matches_regular_join(spark, skewed):
    tags_df = make_df(
        spark, [(-1, "a"), (-1, "b"), (3, "c"), (999, "d")], "key bigint, tag string"
    )
    joined_df = sharded_join(skewed, tags_df, "key", spread_by="id", rows_per_shard=200)
    assert collect_tuples(joined_df, "id", "tag") == collect_tuples(
        skewed.join(tags_df, "key"), "id", "tag"
    )
    assert largest_task_share(joined_df) < 0.5


def test_prepared_aggregate_enables_aqe_skew_join(skewed, configure):
    configure(
        {
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    counts_df = skewed.groupBy("key").count()
    for right_df, expect_skew_join in [
        (counts_df, False),
        (prepare_for_skew_join(counts_df), True),
    ]:
        joined_df = skewed.join(right_df, "key")
        joined_df.collect()
        assert ("skew=true" in get_physical_plan(joined_df)) == expect_skew_join


def test_bucketed_table_aggregates_without_shuffle_and_leaves_no_catalog_entry(
    spark, skewed
):
    tables_before = spark.catalog.listTables()
    counts_df = materialize_bucketed(skewed, "key", 3).groupBy("key").count()
    assert collect_tuples(counts_df) == collect_tuples(skewed.groupBy("key").count())
    assert "Exchange" not in get_physical_plan(counts_df)
    assert spark.catalog.listTables() == tables_before


def test_top_k_breaks_ties_by_name(spark):
    rows = [(f"n{i:02}", random.Random(i).randrange(4)) for i in range(40)]
    top_df = top_k(
        make_df(spark, rows, "name string, score int").repartition(4),
        "score",
        "name",
        5,
    )
    expected = sorted(rows, key=lambda row: (-row[1], row[0]))[:5]
    assert collect_tuples(top_df) == [
        (rank, *row) for rank, row in enumerate(expected, 1)
    ]


def test_detects_unscalable_operators(spark):
    df = spark.range(9)
    assert find_unscalable_operators(
        get_physical_plan(df.select(F.rank().over(Window.orderBy(-F.col("id")))))
    )
    assert find_unscalable_operators(get_physical_plan(df.crossJoin(df)))


@pytest.mark.parametrize(
    ("name", "n_shuffles"),
    [
        ("list_values_exploded", 0),
        ("taxonomy_revision_impact", 0),
        ("registry_as_of", 1),
        ("diff_change_cards", 2),
        ("reverted_changes", 2),
        ("cell_blame", 2),
    ],
)
def test_number_of_shuffles(spark, odd_folder, name, n_shuffles):
    assert (
        get_physical_plan(named_queries()[name](spark, odd_folder)).count("- Exchange")
        == n_shuffles
    )
