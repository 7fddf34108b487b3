"""Count changelog issues per month and label as diff documents arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from snapgraph.jobs.changelog import quarantined_documents
from snapgraph.operators import changelog
from snapgraph.sources import files
from snapgraph.sources.batch_table import BatchTable
from snapgraph.sources.diff_documents import (
    SECTIONS,
    parse_documents,
    get_rejected_documents,
)
from snapgraph.sources.files import Location
from snapgraph.streaming import runner
from snapgraph.streaming.deliveries import deduplicate_stream

_COUNT_COLUMNS = ("n_issues", "n_new", "n_removed", "n_changed")


def _sum_counts(rows: DataFrame) -> DataFrame:
    return rows.groupBy("month", "label").agg(
        *(F.sum(name).alias(name) for name in _COUNT_COLUMNS)
    )


def label_counts(spark: SparkSession, store: Location) -> BatchTable:
    """Return the table of issue counts and new, removed and changed ID counts by month and label."""
    return BatchTable(spark, files.join(store, "label_counts"), _sum_counts)


def track_labels(
    documents: DataFrame, store: Location, interval: str | None = None
) -> StreamingQuery:
    """Aggregate documents into :func:`label_counts`, deduplicating them by ``doc_id``.

    Valid documents are reduced to their counts before the shuffle. Only rejected documents, which
    are quarantined in full, have their raw text shuffled.
    """
    spark = documents.sparkSession
    summaries = (
        changelog.with_labels(parse_documents(documents))
        .withColumn("diff_json", F.when(F.col("state") != "ok", F.col("diff_json")))
        .drop(*SECTIONS)
    )

    def apply_batch(batch: DataFrame, batch_no: int) -> None:
        with runner.cached(batch):
            rejected_df = get_rejected_documents(batch).select(
                *documents.columns, "state"
            )
            quarantined_documents(spark, store).update(rejected_df, batch_no)
            labelled_df = batch.select(
                "*",
                F.trunc(F.col("created_at").cast("date"), "month").alias("month"),
                F.explode("labels").alias("label"),
                F.lit(1).alias("n_issues"),
            )
            label_counts(spark, store).update(_sum_counts(labelled_df), batch_no)

    deduplicated_df = deduplicate_stream(summaries, ["doc_id"])
    return runner.start("label_counts", deduplicated_df, store, apply_batch, interval)
