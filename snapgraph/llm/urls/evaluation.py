"""Evaluate a model on held-out hosts and select its risk threshold for blocking."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapgraph.llm.urls import lexical
from snapgraph.llm.urls.model import UrlModel

_HASH_BUCKETS = 1 << 20


def hold_out(
    labelled_df: DataFrame, test_fraction: float = 0.2
) -> tuple[DataFrame, DataFrame]:
    """Split rows into training and test sets, holding out about ``test_fraction`` of the hosts.

    All URLs of a host go to the same set. Other hosts in its domain may go to the other set, so
    suffix counts can leak across the split. Every row appears in exactly one set, with all its
    columns. A null ``url`` is treated as having an empty host.
    """
    parsed_df = lexical.with_url_parts(
        labelled_df.selectExpr("struct(*) AS given", "string(url) AS url")
    )
    is_held_out = F.pmod(F.hash("host"), _HASH_BUCKETS) < test_fraction * _HASH_BUCKETS
    return parsed_df.filter(~is_held_out).select("given.*"), parsed_df.filter(
        is_held_out
    ).select("given.*")


def performance(labelled_df: DataFrame, model: UrlModel, steps: int = 100) -> DataFrame:
    """Compute the model's precision-recall curve over rows of ``url`` and ``blocked``.

    Returns one row per ``threshold``, from 0 to 1 in ``steps`` increments, with ``n_caught`` (true
    positives), ``n_wrongly_blocked`` (false positives), ``n_missed`` (false negatives), ``precision``
    and ``recall``. The ratios are null when their denominator is zero. Duplicate rows are each
    counted, rows with a null in either column are dropped, and other columns are ignored. Empty
    input produces an empty result. Rows are scored once, and only counts are shuffled.
    """
    if steps < 1:
        raise ValueError("steps must be positive")
    valid_df = labelled_df.selectExpr(
        "string(url) AS url", "boolean(blocked) AS blocked"
    ).dropna()
    nearest_step = F.round(F.col("risk") * steps).cast("int")
    n_exceeded = nearest_step + (F.col("risk") > nearest_step / steps).cast("int")
    scored_df = model.score(lexical.with_url_parts(valid_df))
    counts_df = scored_df.groupBy(n_exceeded.alias("n_exceeded"), "blocked").count()
    per_step_df = counts_df.withColumn(
        "step", F.explode(F.sequence(F.lit(0), F.lit(steps)))
    )
    confusion_df = per_step_df.groupBy((F.col("step") / steps).alias("threshold")).agg(
        F.expr("sum(if(step < n_exceeded AND blocked, count, 0)) AS n_caught"),
        F.expr(
            "sum(if(step < n_exceeded AND NOT blocked, count, 0)) AS n_wrongly_blocked"
        ),
        F.expr("sum(if(step >= n_exceeded AND blocked, count, 0)) AS n_missed"),
    )
    return confusion_df.selectExpr(
        "*",
        "try_divide(n_caught, n_caught + n_wrongly_blocked) AS precision",
        "try_divide(n_caught, n_caught + n_missed) AS recall",
    )


def threshold_for(metrics_df: DataFrame, min_precision: float) -> float:
    """Return the lowest :func:`performance` threshold that meets ``min_precision``, maximizing recall.

    If no threshold qualifies, returns 1, at which the model blocks nothing.
    """
    eligible_df = metrics_df.filter(F.col("precision") >= min_precision)
    return eligible_df.agg(F.coalesce(F.min("threshold"), F.lit(1.0))).first()[0]
