"""Lookups must match the equivalent join and avoid shuffling the large side."""

import pytest

from snapgraph import enrich
from snapgraph.operators.bloom import might_contain
from snapgraph.operators.skew import salted_lookup
from snapgraph.plans import inputs
from tests.helpers import get_physical_plan, collect_tuples

ENTRIES = {f"key {n}": f"value {n % 7}" for n in range(300)} | {
    "": "blank",
    'é"\\\n🙂': "odd",
}


def test_enrich_plan_has_no_join_or_shuffle(spark, odd_folder, like_a_cluster):
    registry = inputs.registry(spark, odd_folder, ["row_no", "science_fields"])
    plan = get_physical_plan(enrich(registry, inputs.taxonomy(spark, odd_folder)))
    assert "Exchange" not in plan and "Join" not in plan
    assert "from_json(ArrayType(MapType" not in plan


@pytest.mark.parametrize(
    ("max_words", "most_strangers"), [(1 << 20, 1000), (4, 99_000)]
)
def test_bloom_filter_has_no_false_negatives_at_any_size(
    spark, max_words, most_strangers
):
    df = spark.range(100_000).selectExpr("id DIV 1000 AS a", "id % 1000 AS b")
    filtered_df = df.filter(
        might_contain(df.filter("b % 100 = 7"), ["a", "b"], max_words)
    )
    n_true_positives, n_positives = filtered_df.selectExpr(
        "count_if(b % 100 = 7)", "count(*)"
    ).first()
    assert n_true_positives == 1000 and n_positives - n_true_positives <= most_strangers


def test_empty_bloom_filter_matches_no_rows(spark):
    assert spark.range(100).filter(might_contain(spark.range(0), ["id"])).count() == 0


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_lookup_matches_join_and_splits_hot_key(
    spark, like_a_cluster, task_metrics, how
):
    skewed_df = spark.range(6000).selectExpr(
        "id", "if(id % 2 = 0, 0, nullif(id % 50, 1)) AS key"
    )
    lookup_df = spark.range(0, 50, 3).selectExpr("id AS key", "-id AS value")
    with task_metrics() as tasks:
        actual = collect_tuples(
            salted_lookup(skewed_df, lookup_df, ["key"], ["id"], how)
        )
    assert actual == collect_tuples(skewed_df.join(lookup_df, "key", how))
    assert (
        max(task["Shuffle Read Metrics"]["Total Records Read"] for task in tasks) < 3000
    )
