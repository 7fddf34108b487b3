"""Predict the probability that each record is removed in the next upload."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snapgraph.functions import cells
from snapgraph.functions.text import names_where
from snapgraph.operators import timeline
from snapgraph.operators.registry import as_export
from snapgraph.sources.scratch import materialize, new_scratch_path

# An upload that drops more than 1 in this many records is treated as a filtered, partial export.
FAULTY_EXPORT_RATIO = 10

# Columns where a missing value may indicate an unmaintained record.
_COMPLETENESS_COLUMNS = ("organizations", "investments", "contact")

_RISK_DIGITS = 6


def removal_risk(
    history: DataFrame,
    uploads: DataFrame,
    *,
    n_features: int = 2**12,
    max_iterations: int = 20,
) -> DataFrame:
    """Return the ``risk`` and ``removed`` label of each record in the second-to-last upload.

    A logistic regression is trained on the records of earlier uploads and their outcomes. The
    last upload only supplies ``removed`` and does not affect the risk. Features are hashed into
    ``n_features`` dimensions, and the optimizer runs for at most ``max_iterations`` iterations.
    """
    missing_fields = names_where(
        {f"lacks {name}": ~_has_alphanumeric(name) for name in _COMPLETENESS_COLUMNS}
    )
    outcomes = materialize(
        timeline.build_timeline(
            as_export(history).withColumn("gaps", missing_fields),
            uploads,
            ["status", "gaps"],
        )
        .filter(F.col("next_upload_id").isNotNull())
        .select(
            "upload_no",
            "id",
            F.col("leaves").alias("removed"),
            "new_status",
            "new_gaps",
        )
    )
    test_upload_no = uploads.count() - 2
    train_df = materialize(
        _aggregate_examples(outcomes.filter(F.col("upload_no") < test_upload_no))
    )
    test_df = outcomes.filter(F.col("upload_no") == test_upload_no)
    test_df, train_df = (_with_features(df, n_features) for df in (test_df, train_df))
    scored = _with_risk(test_df, train_df, max_iterations)
    return scored.select("id", "removed", F.round("risk", _RISK_DIGITS).alias("risk"))


def _has_alphanumeric(column: str) -> Column:
    return F.coalesce(cells.clean(column).rlike(r"[\p{L}\p{N}]"), F.lit(False))


def _with_features(records: DataFrame, n_features: int) -> DataFrame:
    status_terms = F.transform(
        cells.items("new_status"), lambda item: F.concat(F.lit("is "), item)
    )
    terms = F.array_union(status_terms, "new_gaps")
    encoder = HashingTF(inputCol="traits", outputCol="features", numFeatures=n_features)
    return encoder.transform(records.withColumn("traits", terms))


def _aggregate_examples(outcomes: DataFrame) -> DataFrame:
    """Aggregate identical examples into weighted rows so training does not scan every record."""
    counts = outcomes.groupBy("upload_no", "new_status", "new_gaps", "removed").count()
    upload_window = Window.partitionBy("upload_no")
    n_removed = F.sum(F.col("label") * F.col("count")).over(upload_window)
    return (
        counts.withColumn("label", F.col("removed").cast("double"))
        .withColumn(
            "is_sound",
            n_removed * FAULTY_EXPORT_RATIO <= F.sum("count").over(upload_window),
        )
        .filter("is_sound")
        .groupBy("new_status", "new_gaps", "label")
        .agg(F.sum("count").alias("n"))
    )


def _with_risk(
    records: DataFrame, train_df: DataFrame, max_iterations: int
) -> DataFrame:
    base_rate = (
        train_df.agg(F.sum(F.col("label") * F.col("n")) / F.sum("n")).first()[0] or 0.0
    )
    if base_rate in (0, 1):
        return records.withColumn("risk", F.lit(base_rate))
    # L1 regularization zeroes out the coefficients of uninformative features.
    estimator = LogisticRegression(
        weightCol="n", regParam=0.001, elasticNetParam=1.0, maxIter=max_iterations
    )
    # Save and reload the model to drop its training summary. The summary references the session,
    # which Spark 4.1 cannot serialize to tasks once the session has used an Observation.
    model_path = new_scratch_path(records.sparkSession)
    estimator.fit(train_df).save(model_path)
    scored = LogisticRegressionModel.load(model_path).transform(records)
    return scored.withColumn("risk", vector_to_array(F.col("probability"))[1])


def compute_auc(scored: DataFrame) -> dict[str, float | None]:
    """Compute the ROC AUC of ``risk`` against ``removed``, counting tied pairs as half correct."""
    n_removed, n_records = scored.agg(F.count_if("removed"), F.count("*")).first()
    auc = None
    if 0 < n_removed < n_records:
        evaluator = BinaryClassificationEvaluator(rawPredictionCol="risk", numBins=0)
        auc = evaluator.evaluate(
            scored.withColumn("label", F.col("removed").cast("double"))
        )
    return {"n_records": n_records, "n_removed": n_removed, "auc": auc}
