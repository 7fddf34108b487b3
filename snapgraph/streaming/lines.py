"""Maintain tables from a stream of export lines that may be late, duplicated or out of order."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from snapgraph.functions import cells
from snapgraph.operators import partner_network
from snapgraph.operators.frames import unnest
from snapgraph.operators.registry import load_registry, typed_cell
from snapgraph.operators.taxonomy import with_category
from snapgraph.operators.timeline import LINE_KEY
from snapgraph.sources import files
from snapgraph.sources.batch_table import BatchTable, merge_latest_by_key
from snapgraph.sources.files import Location
from snapgraph.sources.upload_table import UploadTable
from snapgraph.streaming import runner
from snapgraph.streaming.deliveries import DeliveryLog

STATE_COLUMNS = ("organizations", "status", "science_fields", "division", "contact")


def _merge_states(rows: DataFrame) -> DataFrame:
    """Keep each ID's row from the latest upload, breaking ties by lowest row number."""
    recency = F.struct("last_upload_id", F.bitwise_not("row_no"))
    merged_df = rows.groupBy("id").agg(
        F.min("first_upload_id").alias("first_upload_id"),
        F.max_by(F.struct("last_upload_id", "row_no", *STATE_COLUMNS), recency).alias(
            "line"
        ),
    )
    return merged_df.select("id", "first_upload_id", "line.*")


def registry_state(spark: SparkSession, store: Location) -> BatchTable:
    """Return the table of all IDs seen, each with its first line in its latest upload."""
    return BatchTable(spark, files.join(store, "registry_state"), _merge_states)


def quarantined_lines(spark: SparkSession, store: Location) -> BatchTable:
    """Return the table of lines that :func:`track_registry_state` rejected for an invalid ID."""
    return BatchTable(
        spark, files.join(store, "quarantined_lines"), merge_latest_by_key(LINE_KEY)
    )


def track_registry_state(
    lines: DataFrame, store: Location, interval: str | None = None
) -> StreamingQuery:
    """Upsert lines into :func:`registry_state`.

    Keeping the latest line is idempotent and order-independent, so the query is stateless.
    """
    spark = lines.sparkSession

    def apply_batch(batch: DataFrame, batch_no: int) -> None:
        has_valid_id = cells.valid_id("id").isNotNull()
        quarantined_lines(spark, store).update(
            batch.filter(~has_valid_id).distinct(), batch_no
        )
        valid_df = batch.filter(has_valid_id).withColumns(
            {
                "id": cells.valid_id("id"),
                "first_upload_id": F.col("upload_id"),
                "last_upload_id": F.col("upload_id"),
            }
        )
        latest_df = _merge_states(valid_df).withColumns(
            {c: typed_cell(c) for c in STATE_COLUMNS}
        )
        registry_state(spark, store).update(latest_df, batch_no)

    return runner.start("registry_state", lines, store, apply_batch, interval)


def _start_deduplicated_merge(
    name: str,
    lines: DataFrame,
    store: Location,
    table: BatchTable,
    transform: Callable[[DataFrame], DataFrame],
    interval: str | None,
) -> StreamingQuery:
    """Start a query that deduplicates ``lines``, applies ``transform`` and merges into ``table``.

    Every line must be tracked indefinitely. That would cost one entry per line in the state store,
    but costs only one bit in the bitmaps of :class:`DeliveryLog`.
    """
    delivery_log = DeliveryLog(
        UploadTable(lines.sparkSession, files.join(store, f"{name}_delivered"))
    )

    def apply_batch(batch: DataFrame, batch_no: int) -> None:
        with runner.cached(delivery_log.unseen(batch, batch_no)) as new_lines:
            delivery_log.record(new_lines, batch_no)
            table.update(table.merge(transform(new_lines)), batch_no)

    return runner.start(name, lines, store, apply_batch, interval)


def _field_counts_table(spark: SparkSession, store: Location) -> BatchTable:
    def sum_mentions(rows: DataFrame) -> DataFrame:
        return rows.groupBy("upload_id", "field").agg(
            F.sum("n_mentions").alias("n_mentions")
        )

    return BatchTable(spark, files.join(store, "field_counts"), sum_mentions)


def track_coverage(
    lines: DataFrame, store: Location, interval: str | None = None
) -> StreamingQuery:
    """Count the mentions of each science field in each upload."""

    def extract_mentions(new_lines: DataFrame) -> DataFrame:
        fields = unnest(new_lines, cells.items("science_fields"), "field")
        return fields.select("upload_id", "field", F.lit(1).alias("n_mentions"))

    table = _field_counts_table(lines.sparkSession, store)
    projected_df = lines.select(*LINE_KEY, "science_fields")
    return _start_deduplicated_merge(
        "field_counts", projected_df, store, table, extract_mentions, interval
    )


def read_coverage_counts(store: Location, taxonomy: DataFrame) -> DataFrame:
    """Read the counts written by :func:`track_coverage`, with categories from ``taxonomy``."""
    counts = _field_counts_table(taxonomy.sparkSession, store).read()
    return with_category(counts, taxonomy).select(
        "upload_id", "field", "category", "n_mentions"
    )


def partner_edges(spark: SparkSession, store: Location) -> BatchTable:
    """Return the table of all edges seen, with their first and last upload and latest weight."""

    def merge_edges(rows: DataFrame) -> DataFrame:
        first_seen = F.min("first_upload_id").alias("first_upload_id")
        per_upload = rows.groupBy("division", "organization", "last_upload_id").agg(
            first_seen, F.sum("last_weight").alias("weight")
        )
        return per_upload.groupBy("division", "organization").agg(
            first_seen,
            F.max("last_upload_id").alias("last_upload_id"),
            F.max_by("weight", "last_upload_id").alias("last_weight"),
        )

    return BatchTable(spark, files.join(store, "edge_history"), merge_edges)


def track_partner_edges(
    lines: DataFrame, store: Location, interval: str | None = None
) -> StreamingQuery:
    """Upsert the division-organization edges of incoming lines into :func:`partner_edges`."""

    def extract_edges(new_lines: DataFrame) -> DataFrame:
        return partner_network.links(load_registry(new_lines)).select(
            "division",
            "organization",
            F.col("upload_id").alias("first_upload_id"),
            F.col("upload_id").alias("last_upload_id"),
            F.col("weight").alias("last_weight"),
        )

    table = partner_edges(lines.sparkSession, store)
    projected_df = lines.select(
        *LINE_KEY, "division", "organizations", "organization_types"
    )
    return _start_deduplicated_merge(
        "edge_history", projected_df, store, table, extract_edges, interval
    )


def edit_activity(spark: SparkSession, store: Location) -> BatchTable:
    """Return the table of edit counts and last edit times by week (starting Monday) and editor."""

    def aggregate_edits(rows: DataFrame) -> DataFrame:
        return rows.groupBy("week_start", "editor").agg(
            F.sum("n_edits").alias("n_edits"),
            F.max("last_edit_at").alias("last_edit_at"),
        )

    return BatchTable(spark, files.join(store, "weekly_edits"), aggregate_edits)


def track_edit_activity(
    lines: DataFrame, store: Location, interval: str | None = None
) -> StreamingQuery:
    """Aggregate edits into :func:`edit_activity`, deduplicating them across exports."""
    edits = lines.select(
        cells.valid_id("id").alias("id"),
        cells.edit_time("modified").alias("last_edit_at"),
        F.coalesce(cells.clean("modified_by"), F.lit("")).alias("editor"),
    )
    week_start = F.trunc(F.col("last_edit_at").cast("date"), "week").alias("week_start")
    table = edit_activity(lines.sparkSession, store)

    def apply_batch(batch: DataFrame, batch_no: int) -> None:
        edit_counts = batch.select(
            week_start, "editor", F.lit(1).alias("n_edits"), "last_edit_at"
        )
        table.update(table.merge(edit_counts), batch_no)

    # Unlike dropDuplicates, an aggregation combines duplicates before the shuffle. In a stream,
    # current_timestamp() is the batch timestamp, which stays the same when the batch is retried.
    grouped_edits = (
        edits.dropna()
        .withColumn("batch_time", F.current_timestamp())
        .groupBy(*edits.columns)
    )
    new_edits = grouped_edits.agg(
        F.expr("min(batch_time) = max(batch_time) AS is_new")
    ).filter("is_new")
    return runner.start("weekly_edits", new_edits, store, apply_batch, interval)
