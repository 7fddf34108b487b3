"""Tests for URL filtering. All URLs are synthetic."""

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from snapgraph.llm import urls
from snapgraph.llm.urls import boosting, lexical
from tests.helpers import (
    CLUSTER_LIKE_SETTINGS,
    make_df,
    get_physical_plan,
    collect_dicts,
)
from tests.llm.corpus import collected, sort_rows, lower_ascii

PAGES = "page_id bigint, url string"
LABELLED = "url string, blocked boolean"
RULES_SCHEMA = "rule string, verdict string"
FAST_BOOSTING = boosting.BoostingParams(max_trees=6)

RULES = {
    "test/": urls.ALLOW,
    "shop.test/en/": urls.BLOCK,
    "www.shop.test/en/": urls.ALLOW,
    "test/a/very/long/path": urls.BLOCK,
    "a.invalid/b": urls.BLOCK,
    "invalid/bcd": urls.ALLOW,
    "Bare.example": urls.BLOCK,
}
EDGE_CASE_URLS = [
    None,
    "",
    "shop.test/en/",
    "://",
    "http://test",
    "http://test/",
    "http://contest/",
    "http://myshop.test/en/",
    "HTTP://WWW.SHOP.TEST/en/x?a=1&b=%20#top",
    "http://m.shop.test/EN/",
    "http://m.shop.test/en/",
    "http://m.shop.test/en/",
    "http://www.shop.test/a/very/long/path/on",
    "http://shop.test:80/en/",
    "http://shop.test?/en/",
    "http://x.example/?to=http://shop.test/en/",
    "a?b#c://É.shop.test/en/\n🙂#d",
    "http://a.invalid/bcde",
    "http://bare.example",
    "http://shop.test/en/" + "a.b/" * 100_000,
]


def split_url(url):
    _, separator, rest = (url or "").partition("://")
    host, path = re.match(r"([^/?#]*)([^?#]*)", rest if separator else "").groups()
    return lower_ascii(host), path


def find_matching_rule(url, rules):
    host, path = split_url(url)
    matches = []
    for rule in rules:
        rule_host, slash, rule_path = rule.partition("/")
        if f".{host}".endswith(f".{rule_host.lower()}") and path.startswith(
            slash + rule_path
        ):
            matches.append((len(rule), len(rule_host), rule))
    return max(matches, default=[None])[-1]


def make_labelled_urls(seed, count):
    """Yield (url, blocked) pairs with random hosts. One of the three blocked patterns is a feature interaction."""
    rng = random.Random(seed)

    def random_name():
        return "".join(rng.choice("bklmnrst") + rng.choice("aeiou") for _ in range(4))

    for _ in range(count):
        has_hex_host = rng.random() < 0.15
        has_risky_suffix = rng.random() < 0.15
        depth, n_parameters = rng.randrange(1, 7), rng.randrange(6)
        host = f"{rng.getrandbits(48):012x}" if has_hex_host else random_name()
        suffix = rng.choice(
            ["aaa", "ccc"] if has_risky_suffix else ["bbb", "ddd", "eee"]
        )
        query = "&".join(f"p{n}={random_name()}" for n in range(n_parameters))
        url = f"https://{host}.{suffix}.test/{'/'.join(random_name() for _ in range(depth))}?{query}"
        yield url, has_hex_host or has_risky_suffix or (depth > 3 and n_parameters > 3)


@pytest.fixture(scope="module")
def model(spark):
    return urls.train(
        make_df(spark, make_labelled_urls(1, 2000), LABELLED), settings=FAST_BOOSTING
    )


def test_model_generalizes_to_unseen_hosts(spark, model):
    held_out = list(make_labelled_urls(2, 1000))
    pages = make_df(spark, [(n, url) for n, (url, _) in enumerate(held_out)], PAGES)
    verdicts = collected(urls.judge(pages, {}, model), "page_id", "verdict")
    assert (
        sum((verdict == urls.BLOCK) == held_out[n][1] for n, verdict in verdicts) >= 980
    )


def test_performance_metrics_match_reference_at_each_threshold(spark, model):
    indexed_rows = enumerate(make_labelled_urls(3, 400))
    noisy_rows = [(url, blocked != (n % 9 == 0)) for n, (url, blocked) in indexed_rows]
    rows = [*noisy_rows, *noisy_rows[:50], ("", True)]
    labelled_df = make_df(
        spark, [*rows, (None, True), ("http://test/", None)], LABELLED
    )
    pages = make_df(spark, [(n, url) for n, (url, _) in enumerate(rows)], PAGES)
    risks = dict(collected(urls.judge(pages, {}, model), "page_id", "risk"))
    n_positive = sum(blocked for _, blocked in rows)
    expected = []
    for step in range(101):
        flagged_labels = [
            blocked for n, (_, blocked) in enumerate(rows) if risks[n] > step / 100
        ]
        counts = (
            sum(flagged_labels),
            len(flagged_labels) - sum(flagged_labels),
            n_positive - sum(flagged_labels),
        )
        precision = (
            sum(flagged_labels) / len(flagged_labels) if flagged_labels else None
        )
        expected.append(
            (step / 100, *counts, precision, sum(flagged_labels) / n_positive)
        )
    metrics_df = urls.performance(
        labelled_df.selectExpr("*", "1 AS risk", "2 AS host"), model
    )
    assert collected(metrics_df) == sort_rows(expected)
    assert urls.threshold_for(metrics_df, 0.8) == min(
        e[0] for e in expected if (e[4] or 0) >= 0.8
    )


def test_threshold_blocks_nothing_without_labels(spark, model):
    assert (
        urls.threshold_for(urls.performance(make_df(spark, [], LABELLED), model), 0.8)
        == 1
    )


def test_holdout_split_is_grouped_by_host(spark):
    rows = [
        (f"http://{h}{n % 200}.test/{n}", n % 2 == 0) for n in range(600) for h in "hH"
    ]
    labelled_df = make_df(spark, [*rows, (None, None)], LABELLED).selectExpr(
        "*", "1 AS host"
    )
    train_rows, test_rows = map(collected, urls.hold_out(labelled_df, 0.25))
    assert sort_rows(train_rows + test_rows) == collected(labelled_df)
    train_hosts, test_hosts = (
        {split_url(row[0])[0] for row in split} for split in (train_rows, test_rows)
    )
    assert not train_hosts & test_hosts and 30 < len(test_hosts) < 70


def test_applies_longest_matching_rule_and_falls_back_to_model(spark, model):
    rows = [*enumerate(EDGE_CASE_URLS), (None, "http://test/"), (5, "http://test/")]
    pages = make_df(spark, rows, PAGES).selectExpr(
        "*", "1 AS host", "2 AS rule", "3 AS length"
    )
    classified_df = urls.judge(pages, RULES, model)
    assert collected(classified_df, "page_id", "host", "path", "rule") == sort_rows(
        (page_id, *split_url(url), find_matching_rule(url, RULES))
        for page_id, url in rows
    )
    for rule, verdict, risk in collected(classified_df, "rule", "verdict", "risk"):
        assert verdict == RULES.get(rule, urls.BLOCK if risk > 0.5 else urls.ALLOW)

    allowed_df = urls.keep_allowed(pages, RULES, model)
    assert allowed_df.dtypes == pages.dtypes
    assert collected(allowed_df, "page_id") == collected(
        classified_df.filter("verdict = 'allow'"), "page_id"
    )


def test_lexical_features_match_hand_computed_values(spark):
    def entropy(text):
        return -sum(
            n / len(text) * math.log2(n / len(text)) for n in Counter(text).values()
        )

    url, host = "https://A-1.b-2.test/x//y🙂.html?a=1&&b=%2F;c#d&e", "a-1.b-2.test"
    parsed_df = lexical.with_url_parts(make_df(spark, [(1, url), (2, None)], PAGES))
    features_df = (
        parsed_df.withColumns(lexical.features())
        .orderBy("page_id")
        .select(*lexical.features())
    )
    url_features, null_url_features = collect_dicts(features_df)
    assert set(null_url_features.values()) == {0}
    assert url_features == pytest.approx(
        {
            "length": len(url),
            "host_length": len(host),
            "host_depth": 3,
            "path_depth": 2,
            "digit_ratio": 4 / len(url),
            "host_digit_ratio": 2 / len(host),
            "host_hyphens": 2,
            "entropy": entropy(url),
            "host_entropy": entropy(host),
            "n_parameters": 3,
            "n_escapes": 1,
        }
    )


def reference_boosting(rows, params):
    """Return each row's predicted probability from gradient boosting with exact greedy splits."""
    n_positive = sum(row[-1] for row in rows)
    log_odds = [math.log((n_positive + 1) / (len(rows) - n_positive + 1))] * len(rows)

    def leaf_weight_and_score(indices):
        gradient = sum(probabilities[n] - rows[n][-1] for n in indices)
        hessian = (
            sum(probabilities[n] * (1 - probabilities[n]) for n in indices) + params.l2
        )
        return -gradient / hessian, gradient**2 / hessian / 2

    def grow_tree(indices, depth):
        best_gain, children = params.min_gain, None
        for feature in range(2 if depth else 0):
            for threshold in sorted({rows[n][feature] for n in indices})[:-1]:
                left = {n for n in indices if rows[n][feature] <= threshold}
                scores = [
                    leaf_weight_and_score(node)[1]
                    for node in (left, indices - left, indices)
                ]
                if scores[0] + scores[1] - scores[2] > best_gain:
                    best_gain = scores[0] + scores[1] - scores[2]
                    children = (left, indices - left)
        for child in children or ():
            grow_tree(child, depth - 1)
        update = (
            0 if children else params.learning_rate * leaf_weight_and_score(indices)[0]
        )
        for n in indices:
            log_odds[n] += update

    for _ in range(params.max_trees):
        probabilities = [1 / (1 + math.exp(-value)) for value in log_odds]
        grow_tree(set(range(len(rows))), params.max_depth)
    return [1 / (1 + math.exp(-value)) for value in log_odds]


def test_boosting_matches_exact_greedy_reference(spark):
    rng = random.Random(6)
    points = [(float(rng.randrange(6)), float(rng.randrange(5))) for _ in range(400)]
    rows = [
        (x, y, rng.random() < (0.9 if x > 2 and y < 3 else 0.1 + y / 20))
        for x, y in points
    ]
    params = boosting.BoostingParams(max_trees=3, max_depth=2, min_gain=0.1)
    df = make_df(spark, rows, "x double, y double, label boolean").repartition(3)
    ensemble = boosting.fit(df, ["x", "y"], "label", params)
    actual = {(x, y): p for x, y, p in collected(df, "x", "y", ensemble.probability())}
    assert actual == pytest.approx(
        dict(zip(points, reference_boosting(rows, params))), abs=1e-5
    )


def test_training_sample_is_bounded_and_independent_of_partitioning_and_duplicates(
    spark,
):
    rows = list(make_labelled_urls(3, 2500))
    params = boosting.BoostingParams(max_trees=2, max_depth=2)
    noisy_rows = [*rows[::-1], *rows[:1] * 1500, (None, True), ("http://a.test/", None)]
    clean_model = urls.train(make_df(spark, rows, LABELLED), 300, params)
    noisy_model = urls.train(
        make_df(spark, noisy_rows, LABELLED).repartition(7), 300, params
    )
    assert clean_model.ensemble == noisy_model.ensemble and clean_model.ensemble.trees
    assert (
        sum(row["n_urls"] for row in collect_dicts(clean_model.suffix_counts))
        == 4 * 300
    )


@pytest.mark.parametrize(
    ("labels", "verdict"),
    [([], "allow"), ([False] * 3, "allow"), ([True] * 3, "block")],
)
def test_training_on_empty_or_single_class_data(spark, labels, verdict):
    rows = [(f"http://h{n}.test/", label) for n, label in enumerate(labels)]
    trained_model = urls.train(make_df(spark, rows, LABELLED))
    classified_df = urls.judge(
        make_df(spark, [(1, "http://new.test/")], PAGES), {}, trained_model
    )
    assert collected(classified_df, "verdict") == [(verdict,)]


def test_empty_input_returns_empty_result(spark, model):
    assert collected(urls.judge(make_df(spark, [], PAGES), RULES, model)) == []


def test_plan_has_no_shuffle_or_python_udf(spark, model, sample_folder):
    plan = get_physical_plan(
        urls.judge(spark.read.parquet(f"{sample_folder}/pages.parquet"), RULES, model)
    )
    assert not re.search(r"- Exchange|Python|Arrow|RDD", plan)
    assert "ReadSchema: struct<page_id:bigint,url:string>" in plan


@pytest.mark.parametrize("rules", [{"/path": urls.ALLOW}, {"a.test/": "maybe"}])
def test_rejects_malformed_rule_in_mapping(spark, model, rules):
    with pytest.raises(ValueError, match="needs a host"):
        urls.judge(make_df(spark, [], PAGES), rules, model)


@pytest.mark.parametrize(
    "row", [("/path", "allow"), ("a.test/", None), (None, "block")]
)
def test_rejects_malformed_rule_in_dataframe(spark, model, row):
    with pytest.raises(ValueError, match="needs a host"):
        urls.judge(
            make_df(spark, [], PAGES), make_df(spark, [row], RULES_SCHEMA), model
        )


def test_rules_dataframe_and_mapping_give_same_result(spark, model):
    rows = [*enumerate(EDGE_CASE_URLS), (None, "http://test/"), (5, "http://test/")]
    pages = make_df(spark, rows, PAGES).selectExpr(
        "*", "map(1, 2) AS ending", "2 AS best"
    )
    rule_rows = [*RULES.items(), *RULES.items(), ("shop.test/en/", urls.ALLOW)]
    rules_df = make_df(spark, rule_rows, RULES_SCHEMA).selectExpr("*", "1 AS host")
    expected_df = urls.judge(pages, RULES, model)
    assert collected(urls.judge(pages, rules_df, model)) == collected(expected_df)

    allowed_df = urls.keep_allowed(pages, rules_df, model)
    assert allowed_df.dtypes == pages.dtypes
    assert allowed_df.count() == expected_df.filter("verdict = 'allow'").count()


def test_empty_rules_dataframe_falls_back_to_model(spark, model):
    pages = make_df(spark, [(1, "http://a.test/")], PAGES)
    classified_df = urls.judge(pages, make_df(spark, [], RULES_SCHEMA), model)
    assert collected(classified_df, "page_id", "rule") == [(1, None)]


def test_skewed_host_is_distributed_across_tasks(spark, model, configure, task_metrics):
    configure({**CLUSTER_LIKE_SETTINGS, "spark.sql.shuffle.partitions": "40"})
    n_pages = 30_000
    user_expr = "if(id % 3 = 0, 0, id)"
    pages = spark.range(n_pages).selectExpr(
        "id AS page_id", f"'x://b.test/' || {user_expr} || '/a' url"
    )
    rules = spark.range(0, n_pages, 2).selectExpr(
        "'b.test/' || id || '/' rule", "'block' verdict"
    )
    with task_metrics() as tasks:
        classified_df = urls.judge(pages, rules, model).withColumnRenamed(
            "page_id", "id"
        )
        expected_rule = F.expr(
            f"if({user_expr} % 2 = 0, 'b.test/' || {user_expr} || '/', NULL)"
        )
        assert (
            classified_df.filter(expected_rule.eqNullSafe(F.col("rule"))).count()
            == n_pages
        )
    assert (
        max(task["Shuffle Read Metrics"]["Total Records Read"] for task in tasks)
        < n_pages / 3
    )


def test_model_save_and_load_preserves_predictions(spark, model, tmp_path):
    model.save(tmp_path)
    loaded = urls.UrlModel.load(spark, tmp_path)
    pages = make_df(spark, enumerate(EDGE_CASE_URLS), PAGES)
    assert loaded.ensemble == model.ensemble
    assert collected(urls.judge(pages, {}, loaded)) == collected(
        urls.judge(pages, {}, model)
    )
