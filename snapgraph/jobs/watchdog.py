"""The ID watchdog: diff an incoming export against the previous one, and gate its publication."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapgraph.columns import TRACKED_COLUMNS
from snapgraph.jobs.outcome import JobResult, finish_job
from snapgraph.operators import diff
from snapgraph.operators.frames import observe_metrics
from snapgraph.operators.ranking import with_row_numbers
from snapgraph.sources.exports import Source, read_export
from snapgraph.sources.files import Location
from snapgraph.sources.scratch import materialize
from snapgraph.sources.sinks import write_json


def run_watchdog(
    spark: SparkSession,
    old: Source,
    new: Source,
    output: Location,
    ids_per_part: int = 10_000,
) -> JobResult:
    """Write the diff of two exports as JSON. The exit code is 2 on an ID collision, otherwise 0.

    ``diff`` has one line per part and ``diff_summary`` has one line of totals; all lines share the
    same ``diff_id``. Parts are numbered from 0 in ID order. Each is a diff document with at most
    ``ids_per_part`` IDs, so no task has to hold the entire diff. Tracked columns missing from
    either export are reported as ``not_compared``.
    """
    comparison = diff.compare(read_export(spark, old), read_export(spark, new))
    return write_diff(comparison, output, ids_per_part)


def write_diff(
    comparison: DataFrame, output: Location, ids_per_part: int = 10_000
) -> JobResult:
    """Like :func:`run_watchdog`, but for an existing comparison, e.g. of two stored snapshots."""
    spark = comparison.sparkSession
    diff_df = diff.filter_differences(comparison)
    digest = F.hex(F.coalesce(F.bit_xor(F.xxhash64(*diff_df.columns)), F.lit(0)))
    observed_df, observation = observe_metrics(
        diff_df, digest.alias("diff_id"), *diff.gate_counts()
    )
    changes_df = materialize(observed_df)
    summary = (
        diff.with_gate_verdict(_metrics_to_df(spark, observation.get))
        .drop("n_unchanged")
        .first()
        .asDict()
    )
    n_ids = summary["n_new"] + summary["n_removed"] + summary["n_changed"]
    summary["n_parts"] = max(math.ceil(n_ids / ids_per_part), 1)

    numbered_ids = with_row_numbers(changes_df.select("id"), "place", ["id"], start=0)
    chunked_df = changes_df.join(
        numbered_ids.selectExpr("id", f"place DIV {ids_per_part} AS part_no"), "id"
    )
    parts_df = spark.range(summary["n_parts"], numPartitions=1).select(
        F.lit(summary["diff_id"]).alias("diff_id"), F.col("id").alias("part_no")
    )
    write_json(
        diff.with_document_sections(parts_df, chunked_df, "part_no"), output, "diff"
    )
    write_json(_metrics_to_df(spark, summary), output, "diff_summary")

    skipped_columns = [
        name
        for name in TRACKED_COLUMNS
        if name not in diff.compared_columns(changes_df)
    ]
    return finish_job(
        "watchdog",
        diff.differences(changes_df),
        **summary,
        not_compared=skipped_columns,
    )


def _metrics_to_df(spark: SparkSession, metrics: dict) -> DataFrame:
    columns = (F.lit(value).alias(name) for name, value in metrics.items())
    return spark.range(1, numPartitions=1).select(*columns)
