from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from snapgraph import load_registry
from snapgraph.graph.communities import merge_divisions
from snapgraph.graph.indexed import build_partner_graph
from snapgraph.jobs import predict
from snapgraph.models import recommendations
from snapgraph.models.classification import classify
from snapgraph.models.clusters import cluster_divisions
from snapgraph.models.removal_risk import removal_risk
from snapgraph.operators.partner_network import INPUT_COLUMNS
from snapgraph.plans import inputs
from snapgraph.plans.insights import queries
from snapgraph.sources.tables import SCHEMAS, read_table
from tests import brute_force
from tests.brute_force import clean, items
from tests.helpers import (
    make_df,
    make_registry,
    collect_dicts,
    read_table_rows,
    make_taxonomy,
    collect_tuples,
)


def lookup(folder):
    rows = sorted(read_table_rows(folder, "taxonomy"), key=lambda row: row["line_no"])
    pairs = [(clean(row["field"]), clean(row["category"])) for row in rows]
    return dict(filter(all, pairs))


def assign_split(label, row_no):
    if label is None:
        return "unlabelled"
    return "train" if row_no % 5 else "test"


def check_accuracy(result):
    rows = collect_dicts(result.table)
    train_label_counts = Counter(
        row["label"] for row in rows if row["split"] == "train"
    )
    test_rows = [row for row in rows if row["split"] == "test"]
    accuracy = np.mean([row["predicted"] == row["label"] for row in test_rows])
    baseline = np.mean(
        [row["label"] == train_label_counts.most_common(1)[0][0] for row in test_rows]
    )
    assert {row["predicted"] for row in rows} <= train_label_counts.keys()
    assert accuracy >= baseline + 0.2
    assert result.figures == pytest.approx(
        {"n_test": len(test_rows), "accuracy": accuracy, "baseline_accuracy": baseline}
    )


def test_category_suggestions_beat_baseline(spark, tmp_path, sample_folder):
    registry = load_registry(read_table(spark, sample_folder, "partnerships"))
    taxonomy = inputs.taxonomy(spark, sample_folder)
    check_accuracy(predict.suggest_categories(registry, taxonomy, tmp_path))


def test_type_predictions_beat_baseline(spark, tmp_path, sample_folder):
    registry = inputs.registry(spark, sample_folder, INPUT_COLUMNS)
    check_accuracy(predict.predict_organization_types(registry, tmp_path))


def test_category_labels_and_train_test_split(spark, odd_folder):
    category_by_field = lookup(odd_folder)
    expected = []
    for row in read_table_rows(odd_folder, "partnerships"):
        fields = brute_force.value(row["science_fields"])
        categories = (
            set(map(category_by_field.get, fields)) - {None}
            if isinstance(fields, list)
            else set()
        )
        if clean(row["description"]) and len(categories) < 2:
            label = min(categories, default=None)
            expected.append((row["row_no"], assign_split(label, row["row_no"]), label))
    suggestions_df = queries.category_suggestion(spark, odd_folder)
    assert collect_tuples(
        suggestions_df.dropna(subset="predicted").drop("predicted")
    ) == sorted(expected)


def test_organization_type_labels_and_train_test_split(spark, odd_folder):
    type_counts = defaultdict(Counter)
    first_row_no = {}
    for row in sorted(
        read_table_rows(odd_folder, "partnerships"), key=lambda row: row["row_no"]
    ):
        names = items(row["organizations"])
        types = items(row["organization_types"])
        for name in names:
            first_row_no.setdefault(name, row["row_no"])
            type_counts[name].update(types if len(names) == len(types) == 1 else [])
    labels = {
        name: max(sorted(counts), key=counts.get, default=None)
        for name, counts in type_counts.items()
    }
    assert collect_tuples(
        queries.organization_type_prediction(spark, odd_folder).drop("predicted")
    ) == [
        (name, assign_split(labels[name], first_row_no[name]), labels[name])
        for name in sorted(labels)
    ]


@pytest.mark.parametrize(
    ("taught", "predicted"),
    [
        ([], None),
        ([("fog", "Sky")], "Sky"),
        ([("?", "Land"), ("!", "Sky"), ("...", "Sky")], "Sky"),
        ([("fog", "Sky")] * 3 + [("Silt", "Water")] * 2, "Water"),
    ],
)
def test_classifier_fits_on_training_split_only(spark, taught, predicted):
    rows = [(*example, "train") for example in taught] + [("silt", "Leak", "test")] * 9
    predictions_df = classify(
        make_df(spark, rows, "text string, label string, split string")
    )
    assert set(
        collect_tuples(predictions_df.filter("split = 'test'"), "predicted")
    ) == {(predicted,)}


def test_recommendations_beat_popularity_baseline(spark, tmp_path, sample_folder):
    previous, current = (
        brute_force.neighbors(read_table_rows(sample_folder, table))
        for table in ("partnerships_prev", "partnerships")
    )
    popular_orgs = sorted(
        (n for n in previous if n[0] == "org"), key=lambda n: (-len(previous[n]), n)
    )
    baseline_hits = sum(
        candidate in current.get(division, ())
        for division in previous.keys() - set(popular_orgs)
        for candidate in [
            node for node in popular_orgs if node not in previous[division]
        ][:10]
    )
    registries = inputs.load_registry_pair(spark, sample_folder, INPUT_COLUMNS)
    result = predict.recommend_partners(*registries, tmp_path)
    rows = collect_tuples(result.table, "division", "organization", "hit")
    assert all(
        hit == (("org", o) in current.get(("division", d), ())) for d, o, hit in rows
    )
    assert result.figures == {
        "n_hits": sum(row[2] for row in rows),
        "n_baseline_hits": baseline_hits,
    }
    assert result.figures["n_hits"] > 2 * baseline_hits


@pytest.mark.parametrize("k", [3, 100])
def test_recommendations_match_brute_force_top_k(spark, odd_folder, k):
    neighbors = brute_force.neighbors(read_table_rows(odd_folder, "partnerships"))
    graph = build_partner_graph(inputs.registry(spark, odd_folder, INPUT_COLUMNS))
    labels_df = graph.named(merge_divisions(graph, max_passes=2)[0])
    community = dict(
        collect_tuples(labels_df.filter("node_type = 'division'"), "name", "community")
    )
    expected = []
    for division in sorted(community):
        scores = {
            name: sum(community[peer] == community[division] for _, peer in divisions)
            + len(divisions) / (len(community) + 1)
            for (node_type, name), divisions in neighbors.items()
            if node_type == "org" and ("division", division) not in divisions
        }
        top_k = sorted(scores.items(), key=lambda item: (-item[1], item[0]))[:k]
        expected += [(division, rank, *item) for rank, item in enumerate(top_k, 1)]
    assert collect_tuples(recommendations.recommend(graph, k)) == expected


def test_removal_risk_meets_min_auc_without_leaking_last_upload(
    spark, tmp_path, sample_folder
):
    lines, uploads = inputs.history(spark, sample_folder)
    result = predict.score_removal_risk(lines, uploads, tmp_path)
    scored_rows = collect_tuples(result.table)
    removed_risks = [risk for _, removed, risk in scored_rows if removed]
    retained_risks = [risk for _, removed, risk in scored_rows if not removed]
    auc = np.mean(
        [(a > b) + (a == b) / 2 for a in removed_risks for b in retained_risks]
    )
    assert all(0 <= risk <= 1 for risk in removed_risks + retained_risks)
    assert result.figures["auc"] == pytest.approx(auc) and auc >= 0.6

    last_upload_id = uploads.agg(F.max("upload_id")).first()[0]
    risk_without_last_df = removal_risk(
        lines.filter(F.col("upload_id") < last_upload_id), uploads
    )
    assert collect_tuples(risk_without_last_df) == [
        (record_id, True, risk) for record_id, _, risk in scored_rows
    ]


def test_removal_risk_excludes_filtered_exports_from_training(spark):
    ids_by_upload = {1: range(20), 2: range(10), 3: range(10), 4: range(9)}
    rows = [
        {
            "upload_id": upload_id,
            "row_no": n,
            "id": str(n),
            "status": "Closed" if n > 7 else "Open",
        }
        for upload_id, ids in ids_by_upload.items()
        for n in ids
    ]
    history = make_df(spark, rows, SCHEMAS["partnership_history"])
    uploads = make_df(
        spark, [(upload_id,) for upload_id in ids_by_upload], "upload_id bigint"
    )
    assert collect_tuples(removal_risk(history, uploads)) == [
        (n, n == 9, 0.0) for n in range(10)
    ]
    assert removal_risk(history, uploads.limit(1)).isEmpty()


def test_division_clusters(spark, sample_folder):
    category_by_field = lookup(sample_folder)
    counts = defaultdict(Counter)
    for row in read_table_rows(sample_folder, "partnerships"):
        for field in items(row["science_fields"]):
            counts[clean(row["division"])][
                category_by_field.get(field, "Uncategorized")
            ] += 1
    categories = sorted({*category_by_field.values(), "Uncategorized"})
    actual = collect_tuples(queries.division_clusters(spark, sample_folder))
    assert [row[:3] for row in actual] == [
        (
            name,
            counts[name].total(),
            [counts[name][c] / counts[name].total() for c in categories],
        )
        for name in sorted(counts.keys() - {None})
    ]
    profiles, centers = (np.array([row[i] for row in actual]) for i in (2, 4))
    squared_distances = ((profiles[:, None] - centers) ** 2).sum(axis=2)
    assert {row[3] for row in actual} <= set(range(8))
    assert squared_distances.diagonal() == pytest.approx(
        squared_distances.min(axis=1), abs=1e-12
    )
    assert (
        squared_distances.trace()
        <= 0.65 * ((profiles - profiles.mean(axis=0)) ** 2).sum()
    )


def test_fewer_profiles_than_clusters(spark):
    registry = make_registry(
        spark, *({"division": name, "science_fields": "Silt"} for name in "ab")
    )
    clustered_df = cluster_divisions(registry, make_taxonomy(spark, ("Water", "Silt")))
    assert collect_tuples(clustered_df, "cluster", "center") == [(0, [0.0, 1.0])] * 2


def test_sharding_frequent_words_does_not_change_predictions(spark, like_a_cluster):
    rows = [(f"hot a{n % 2} own{n}", f"label {n % 2}", "train") for n in range(200)]
    rows += [
        (f"cold b{n % 2} own{n}", f"label {2 + n % 2}", "train")
        for n in range(200, 400)
    ]
    rows += [("hot a1 unheard", "label 1", "test"), ("cold b0", "label 2", "test")] * 3
    examples_df = make_df(spark, rows, "text string, label string, split string")
    predictions_df = classify(examples_df, texts_per_shard=7)
    assert collect_tuples(predictions_df, "label", "predicted") == sorted(
        (r[1], r[1]) for r in rows
    )


def test_classifier_handles_high_label_cardinality(spark):
    rows = [
        (f"the word{n}", f"label {n}", "train")
        for n in range(1200)
        for _ in range(1 + n % 3)
    ]
    rows += [(f"a word{n}, the end", f"label {n}", "test") for n in range(1200)]
    predictions_df = classify(
        make_df(spark, rows, "text string, label string, split string")
    )
    assert collect_tuples(predictions_df, "label", "predicted") == sorted(
        (r[1], r[1]) for r in rows
    )
