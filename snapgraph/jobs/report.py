"""Build the report tables: coverage, both networks and the latest changes."""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapgraph.jobs.outcome import JobResult, finish_job, run_concurrently
from snapgraph.operators import (
    changelog,
    coverage,
    diff,
    partner_network,
    staff_network,
)
from snapgraph.operators.frames import create_local_df
from snapgraph.operators.registry import PLAIN_COLUMNS, load_registry
from snapgraph.operators.taxonomy import enrich
from snapgraph.sources import files
from snapgraph.sources.diff_documents import (
    parse_documents,
    read_diff,
    get_rejected_documents,
)
from snapgraph.sources.exports import Source, read_export, read_taxonomy
from snapgraph.sources.files import Location
from snapgraph.sources.scratch import on_demand
from snapgraph.sources.sinks import resolve_current_version, read_result, write_table

logger = logging.getLogger(__name__)

_INPUT_COLUMNS = {
    *partner_network.INPUT_COLUMNS,
    *staff_network.INPUT_COLUMNS,
    PLAIN_COLUMNS,
}
_MANIFEST_SCHEMA = (
    "result string, n_rows bigint, total bigint, version string, note string"
)
_NETWORK_TABLES = {"partner_edges", "partner_nodes", "staff_edges", "staff_nodes"}


@dataclass(frozen=True)
class _ReportTable:
    """A report table's builder, SQL aggregate (``total``) and optional skip reason (``obstacle``)."""

    name: str
    build: Callable[[], DataFrame]
    total: str = "NULL"
    obstacle: str | None = None


def build_report(
    spark: SparkSession,
    export: Source,
    output: Location,
    *,
    taxonomy: Source | None = None,
    previous: Source | None = None,
    diff_path: Location | None = None,
) -> JobResult:
    """Write the six report tables and their ``manifest``, replacing any previous report.

    Changes are read from the watchdog output at ``diff_path``, falling back to a diff against the
    ``previous`` export. A table that fails or has a missing input is skipped without affecting the
    others, and the manifest records the reason. The exit code is 1 if any non-network table failed.
    Read the tables with :func:`read_report`, which never mixes tables from different runs.

    Each network scans and aggregates the export once, and reuses the result for its nodes and edges.
    """
    export_df = read_export(spark, export)
    registry = load_registry(
        export_df.select([c for c in export_df.columns if c in _INPUT_COLUMNS])
    )
    taxonomy_skip_reason = _get_missing_reason(spark, taxonomy, "taxonomy")
    taxonomy_df = None if taxonomy_skip_reason else read_taxonomy(spark, taxonomy)
    diff_skip_reason = _get_missing_reason(spark, diff_path, "diff")

    def build_changes() -> DataFrame:
        if diff_skip_reason:
            return diff.differences(
                diff.compare(read_export(spark, previous), export_df)
            )
        return _read_stored_changes(spark, diff_path)

    def build_coverage() -> DataFrame:
        return coverage.by_field(registry, taxonomy_df)

    collision_count_expr = f"count_if(warning = '{diff.COLLISION}')"
    with (
        on_demand(lambda: partner_network.aggregate_links(registry)) as get_links,
        on_demand(
            lambda: staff_network.first_mentions(enrich(registry, taxonomy_df))
        ) as get_staff,
    ):
        tables = [
            _ReportTable(
                "coverage", build_coverage, _sum("n_mentions"), taxonomy_skip_reason
            ),
            _ReportTable(
                "partner_edges",
                lambda: partner_network.edges_of(get_links()),
                _sum("weight"),
            ),
            _ReportTable(
                "partner_nodes",
                lambda: partner_network.nodes_of(get_links()),
                _sum("degree"),
            ),
            _ReportTable(
                "staff_edges",
                lambda: staff_network.edges_of(get_staff()),
                obstacle=taxonomy_skip_reason,
            ),
            _ReportTable(
                "staff_nodes",
                lambda: staff_network.nodes_of(get_staff()),
                obstacle=taxonomy_skip_reason,
            ),
            _ReportTable(
                "changes",
                build_changes,
                collision_count_expr,
                diff_skip_reason if previous is None else None,
            ),
        ]
        entries = run_concurrently(
            spark, lambda table: _write(spark, table, output), tables
        )

    created_at = datetime.now(UTC)
    manifest = create_local_df(spark, entries, _MANIFEST_SCHEMA).withColumn(
        "made_at", F.lit(created_at)
    )
    failed_tables = {
        entry["result"]
        for entry in entries
        if entry.get("note", "").startswith("failed")
    }
    return finish_job(
        "report",
        write_table(manifest, output, "manifest"),
        made_at=created_at,
        notes={entry["result"]: entry["note"] for entry in entries if "note" in entry},
        exit_code=1 if failed_tables - _NETWORK_TABLES else 0,
    )


def read_report(spark: SparkSession, output: Location, table_name: str) -> DataFrame:
    """Read a table from the latest report. Raises ``LookupError`` with the reason if it is missing."""
    entry = (
        read_result(spark, output, "manifest")
        .filter(F.col("result") == table_name)
        .first()
    )
    if entry is None or entry.version is None:
        raise LookupError(
            f"The report has no {table_name} ({entry.note if entry else 'unknown'})"
        )
    return spark.read.parquet(files.join(output, table_name, entry.version))


def _sum(column: str) -> str:
    return f"coalesce(sum({column}), 0)"


def _get_missing_reason(
    spark: SparkSession, source: Source | None, source_name: str
) -> str | None:
    if source is None:
        return f"skipped: no {source_name} was given"
    if not isinstance(source, DataFrame) and not files.exists(spark, source):
        return f"skipped: there is no {source_name} at '{source}'"
    return None


def _read_stored_changes(spark: SparkSession, path: Location) -> DataFrame:
    documents = parse_documents(read_diff(spark, path))
    if not get_rejected_documents(documents).isEmpty():
        raise ValueError(f"'{path}' holds an invalid diff document")
    return changelog.differences(documents)


def _write(spark: SparkSession, table: _ReportTable, output: Location) -> dict:
    """Write a report table and return its manifest entry, with metrics from the written data."""
    if table.obstacle:
        return {"result": table.name, "note": table.obstacle}
    try:
        written_df = write_table(table.build(), output, table.name)
        n_rows, total = written_df.selectExpr("count(*)", table.total).first()
    except Exception as error:
        logger.exception("The report's %s failed", table.name)
        return {"result": table.name, "note": f"failed: {error}"}
    version = resolve_current_version(spark, files.join(output, table.name)).rpartition(
        "/"
    )[2]
    return {"result": table.name, "n_rows": n_rows, "total": total, "version": version}
