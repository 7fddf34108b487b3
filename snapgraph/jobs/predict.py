"""Train a model, write its predictions, and evaluate them on held-out data."""

from pyspark.sql import DataFrame

from snapgraph.graph.indexed import build_partner_graph
from snapgraph.jobs.outcome import JobResult, finish_job
from snapgraph.models import classification, recommendations
from snapgraph.models.removal_risk import compute_auc, removal_risk
from snapgraph.sources.files import Location
from snapgraph.sources.sinks import write_table


def suggest_categories(
    registry: DataFrame, taxonomy: DataFrame, output: Location
) -> JobResult:
    """Write ``category_suggestions`` and report model and baseline test accuracy."""
    predictions = classification.suggest_categories(registry, taxonomy)
    result_df = write_table(predictions, output, "category_suggestions")
    return finish_job(
        "category suggestions", result_df, **classification.accuracy(result_df)
    )


def predict_organization_types(registry: DataFrame, output: Location) -> JobResult:
    """Write ``organization_types`` and report model and baseline test accuracy."""
    predictions = classification.predict_organization_types(registry)
    result_df = write_table(predictions, output, "organization_types")
    return finish_job(
        "organization types", result_df, **classification.accuracy(result_df)
    )


def recommend_partners(
    earlier: DataFrame, later: DataFrame, output: Location, k: int = 10
) -> JobResult:
    """Write ``recommendations`` from a model trained on the ``earlier`` registry.

    Reports the number of hits in the ``later`` registry for the model and a popularity baseline.
    """
    graph = build_partner_graph(earlier)
    evaluated_df = recommendations.mark_hits(recommendations.recommend(graph, k), later)
    result_df = write_table(evaluated_df, output, "recommendations")
    baseline_df = recommendations.mark_hits(
        recommendations.recommend_most_popular(graph, k), later
    )
    return finish_job(
        "recommendations",
        result_df,
        n_hits=result_df.filter("hit").count(),
        n_baseline_hits=baseline_df.filter("hit").count(),
    )


def score_removal_risk(
    history: DataFrame, uploads: DataFrame, output: Location
) -> JobResult:
    """Write ``removal_risk`` and report its AUC against the actual removals."""
    result_df = write_table(removal_risk(history, uploads), output, "removal_risk")
    return finish_job("removal risk", result_df, **compute_auc(result_df))
