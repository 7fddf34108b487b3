"""Predict missing labels from text: categories from descriptions, and types from names."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snapgraph.operators.frames import scalar_aggregate, unnest
from snapgraph.operators.skew import sharded_join, prepare_for_skew_join
from snapgraph.operators.taxonomy import enrich
from snapgraph.sources.scratch import materialize

TRAIN = "train"
TEST = "test"
UNLABELLED = "unlabelled"

# Every fifth labelled example is held out for testing.
TEST_EVERY = 5

# Approximate number of texts per shard when joining a word's texts to its label weights.
TEXTS_PER_SHARD = 100_000


def suggest_categories(registry: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Predict a science category from the description of each row with at most one category."""
    enriched = enrich(
        registry.filter(F.col("description") != ""), taxonomy, unmapped=None
    )
    examples = enriched.select(
        "row_no",
        F.col("description").alias("text"),
        F.get("categories", 0).alias("label"),
        F.get("categories", 1).alias("second_label"),
    ).filter(F.col("second_label").isNull())
    return classify(examples.withColumn("split", _split("row_no"))).select(
        "row_no", "split", "label", "predicted"
    )


def predict_organization_types(registry: DataFrame) -> DataFrame:
    """Predict each organization's type from its name.

    The type and organization arrays are not aligned by position, so labels come only from rows
    with exactly one of each. An organization's label is its most frequent type in those rows.
    """
    is_unambiguous = (F.size("organizations") == 1) & (
        F.size("organization_types") == 1
    )
    votes = (
        unnest(registry, "organizations", "organization")
        .groupBy(
            "organization",
            F.when(is_unambiguous, F.get("organization_types", 0)).alias("vote"),
        )
        .agg(F.count("*").alias("n"), F.min("row_no").alias("row_no"))
    )
    sort_key = F.when(F.col("vote").isNotNull(), F.struct(-F.col("n"), "vote"))
    examples = votes.groupBy("organization").agg(
        F.min(sort_key)["vote"].alias("label"), F.min("row_no").alias("row_no")
    )
    examples = examples.withColumns(
        {"text": F.col("organization"), "split": _split("row_no")}
    )
    return classify(examples).select("organization", "split", "label", "predicted")


def _split(row_no_col: str) -> Column:
    return (
        F.when(F.col("label").isNull(), UNLABELLED)
        .when(F.col(row_no_col) % TEST_EVERY == 0, TEST)
        .otherwise(TRAIN)
    )


def _label_counts(examples: DataFrame) -> DataFrame:
    """Count the training examples for each label."""
    return (
        examples.filter(F.col("split") == TRAIN)
        .groupBy("label")
        .agg(F.count("*").alias("size"))
    )


def _majority_label(label_counts: DataFrame) -> Column:
    return scalar_aggregate(
        label_counts, F.min(F.struct(-F.col("size"), "label"))["label"]
    )


def classify(
    examples: DataFrame, smoothing: float = 0.5, texts_per_shard: int = TEXTS_PER_SHARD
) -> DataFrame:
    """Classify rows with naive Bayes, replacing ``text`` with ``predicted``.

    The input also needs ``label`` and ``split``. The model is a DataFrame with one row per
    co-occurring label and selected word, so neither the label count nor the vocabulary is limited.
    Each text is scored against the labels it shares a word with, falling back to the majority
    label. The model is fit on training rows only; if there are none, predictions are null.
    """
    words = F.regexp_extract_all(F.lower("text"), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0)
    word_hashes = F.array_distinct(F.transform(words, lambda word: F.xxhash64(word)))
    examples = materialize(
        examples.withColumns({"words": word_hashes, "text": F.xxhash64("text")})
    )
    label_counts = materialize(_label_counts(examples))
    word_counts = materialize(
        _select_chi_squared_features(
            examples.filter(F.col("split") == TRAIN), label_counts
        )
    )
    texts = materialize(examples.select("text", "words").distinct())
    smoothing_mass = smoothing * (
        scalar_aggregate(word_counts, F.count_if("is_first_label")) + 1
    )
    label_totals = (
        word_counts.groupBy("label")
        .agg(F.sum("count").alias("total"))
        .join(label_counts, "label")
    )

    # Decimal sums are order-independent, so rounding errors cannot break ties.
    log_weight = F.log1p(F.col("count") / smoothing).cast("decimal(18, 12)")
    score = (
        F.log("size")
        + F.col("evidence")
        - F.col("n_words") * F.log(F.col("total") + smoothing_mass)
    )
    text_words = unnest(texts, "words", "word").select("text", "word")
    weights = word_counts.select(
        "word", "label", "is_first_label", log_weight.alias("evidence")
    )
    best_labels = (
        sharded_join(text_words, weights, "word", "text", texts_per_shard)
        .groupBy("text", "label")
        .agg(
            F.sum("evidence").alias("evidence"),
            F.count_if("is_first_label").alias("n_words"),
        )
        .withColumn("n_words", F.sum("n_words").over(Window.partitionBy("text")))
        .join(prepare_for_skew_join(label_totals), "label")
        .withColumn("score", score)
        .groupBy("text")
        .agg(F.min(F.struct(-F.col("score"), "label"))["label"].alias("best"))
    )
    predicted = F.coalesce("best", _majority_label(label_counts))
    scored = examples.join(
        prepare_for_skew_join(best_labels), "text", "left"
    ).withColumn("predicted", predicted)
    return scored.drop("text", "words", "best")


def _select_chi_squared_features(
    train_df: DataFrame, label_counts: DataFrame
) -> DataFrame:
    """Count texts per word and label, keeping only words associated with the label.

    A word is selected if its chi-squared statistic exceeds ``2 * (n - 1)``, where ``n`` is the
    number of labels it occurs with. This drops common words, which would only add noise.
    ``is_first_label`` flags exactly one row per word.
    """
    word_counts = unnest(train_df, "words", "word").groupBy("word", "label").count()
    priors = label_counts.withColumn(
        "share", F.col("size") / scalar_aggregate(label_counts, F.sum("size"))
    )
    n_texts = F.sum("count")
    chi_squared = F.sum(F.pow("count", 2) / F.col("share")) / n_texts - n_texts
    is_informative = F.round(chi_squared, 6) > 2 * (F.count("*") - 1)
    selected_words = (
        word_counts.join(priors, "label")
        .groupBy("word")
        .agg(is_informative.alias("tells"), F.min("label").alias("first_label"))
        .filter("tells")
    )
    return word_counts.join(selected_words, "word").selectExpr(
        "word", "label", "count", "label = first_label AS is_first_label"
    )


def accuracy(predictions: DataFrame) -> dict[str, float | None]:
    """Compute test-set accuracy for the predictions and for a majority-class baseline."""
    majority_label = _majority_label(_label_counts(predictions))
    test_df = predictions.filter(F.col("split") == TEST).withColumn(
        "commonest", majority_label
    )
    metrics = test_df.agg(
        F.count("*").alias("n_test"),
        F.avg((F.col("predicted") == F.col("label")).cast("int")).alias("accuracy"),
        F.avg((F.col("commonest") == F.col("label")).cast("int")).alias(
            "baseline_accuracy"
        ),
    )
    return metrics.first().asDict()
