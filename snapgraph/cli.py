"""Command-line interface with one subcommand per job."""

import argparse
import json
import sys
from collections.abc import Callable, Sequence
from datetime import datetime
from typing import NoReturn

from pyspark.sql import DataFrame, SparkSession

from snapgraph.columns import HEADERS, get_agency_headers
from snapgraph.jobs import (
    archive,
    changelog,
    edge_index,
    list_charts,
    load,
    merge,
    publish,
    snapshots,
    uploaded_files,
    versions,
)
from snapgraph.jobs.charts import export_chart_data, export_rollup
from snapgraph.jobs.list_reports import report_lists
from snapgraph.jobs.outcome import JobResult, finish_job
from snapgraph.jobs.report import build_report
from snapgraph.jobs.watchdog import run_watchdog, write_diff
from snapgraph.operators import history
from snapgraph.operators.neighborhood import NODE_TYPES, neighborhoods
from snapgraph.operators.registry import load_registry
from snapgraph.plans import inputs
from snapgraph.plans.catalog import named_queries
from snapgraph.session import build_session
from snapgraph.sources.exports import Source, read_export
from snapgraph.sources.sinks import resolve_current_version, write_table_with_metrics
from snapgraph.sources.tables import read_stream, read_table, table_path
from snapgraph.streaming import lines
from snapgraph.streaming.changelog import track_labels
from snapgraph.streaming.upload_diff import track_upload_diffs
from snapgraph.streaming.uploaded_files import track_latest_exports

Command = Callable[[SparkSession, argparse.Namespace], JobResult | None]

_HISTORY = "partnership_history"
_UPLOADS = "uploads"
_FILES = "upload_files"

# Jobs with the signature ``job(*tables, output)``, and their input tables in the data directory.
_BATCH_JOBS = {
    "changelog": (changelog.write_issues, ["diff_documents"]),
    "publish": (publish.publish_uploads, [_HISTORY, _UPLOADS]),
    "archive": (archive.archive_uploads, [_HISTORY, _UPLOADS]),
    "versions": (versions.update_versions, [_HISTORY, _UPLOADS]),
    "check-files": (uploaded_files.validate_files, [_FILES]),
    "ingest-files": (uploaded_files.ingest_files, [_FILES]),
    "diff-files": (uploaded_files.diff_files, [_FILES]),
    "collisions": (uploaded_files.follow_collisions, [_FILES]),
    "list-reports": (report_lists, [_FILES, "taxonomy"]),
    "partner-charts": (list_charts.chart_partners, [_FILES]),
    "staff-charts": (list_charts.chart_staff, [_FILES, "taxonomy"]),
}
_STREAMING_JOBS = {
    "upload-diff": (track_upload_diffs, [_HISTORY, _UPLOADS]),
    "latest-exports": (track_latest_exports, [_FILES]),
    "registry-state": (lines.track_registry_state, [_HISTORY]),
    "coverage": (lines.track_coverage, [_HISTORY]),
    "partner-edges": (lines.track_partner_edges, [_HISTORY]),
    "edit-activity": (lines.track_edit_activity, [_HISTORY]),
    "changelog-labels": (track_labels, ["diff_documents"]),
}


def _parse_source(spark: SparkSession, text: str) -> Source:
    """Resolve a source argument: a CSV path, ``parquet:PATH`` or ``table:NAME``."""
    scheme, _, location = text.partition(":")
    if scheme == "parquet":
        return spark.read.parquet(resolve_current_version(spark, location))
    return spark.table(location) if scheme == "table" else text


def _read_export_arg(
    spark: SparkSession, text: str, args: argparse.Namespace
) -> DataFrame:
    headers = get_agency_headers(args.agency) if args.agency else {}
    headers |= dict(args.header)
    return read_export(
        spark, _parse_source(spark, text), headers, python_lists=args.python_lists
    )


def _run_load(spark: SparkSession, args: argparse.Namespace) -> JobResult:
    """Write an export as a typed, normalized table."""
    return load.load_export(
        spark, _read_export_arg(spark, args.export, args), args.output
    )


def _run_taxonomy(spark: SparkSession, args: argparse.Namespace) -> JobResult:
    """Write a taxonomy as a field-to-category lookup table."""
    return load.load_taxonomy(spark, _parse_source(spark, args.taxonomy), args.output)


def _run_enrich(spark: SparkSession, args: argparse.Namespace) -> JobResult:
    """Write an export enriched with the science categories of each row."""
    export = _read_export_arg(spark, args.export, args)
    taxonomy = _parse_source(spark, args.taxonomy)
    return load.enrich_export(spark, export, taxonomy, args.output)


def _run_diff(spark: SparkSession, args: argparse.Namespace) -> JobResult:
    """Compare two exports and write the diff. Exits with status 2 on an ID collision."""
    old, new = (_read_export_arg(spark, text, args) for text in (args.old, args.new))
    return run_watchdog(spark, old, new, args.output)


def _run_snapshot(spark: SparkSession, args: argparse.Namespace) -> JobResult:
    """Store an export under a label, bucketed by ID for later comparisons."""
    export = _read_export_arg(spark, args.export, args)
    n_buckets = int(args.buckets or snapshots.N_BUCKETS)
    return snapshots.store_snapshot(spark, export, args.store, args.label, n_buckets)


def _run_diff_snapshots(spark: SparkSession, args: argparse.Namespace) -> JobResult:
    """Like diff, but compare two stored snapshots by label without shuffling them."""
    comparison = snapshots.compare_snapshots(spark, args.store, args.old, args.new)
    return write_diff(comparison, args.output)


def _run_issue(spark: SparkSession, args: argparse.Namespace) -> JobResult:
    """Write the changelog issue for a stored diff to an outbox."""
    return changelog.announce_diff(
        spark, args.diff, args.commit, args.output, report_url=args.report_url
    )


def _run_report(spark: SparkSession, args: argparse.Namespace) -> JobResult:
    """Write coverage, both networks and the latest changes."""
    return build_report(
        spark,
        _read_export_arg(spark, args.export, args),
        args.output,
        taxonomy=args.taxonomy and _parse_source(spark, args.taxonomy),
        previous=args.previous and _read_export_arg(spark, args.previous, args),
        diff_path=args.diff,
    )


def _run_rollup(spark: SparkSession, args: argparse.Namespace) -> JobResult:
    """Roll up partnership counts or a column's sum over a comma-separated column hierarchy."""
    registry = load_registry(_read_export_arg(spark, args.export, args))
    hierarchy_columns = args.path.split(",")
    return export_rollup(
        registry, hierarchy_columns, args.output, args.value, args.color
    )


def _run_charts(spark: SparkSession, args: argparse.Namespace) -> JobResult:
    """Write nested coverage, node labels, adjacency, pair details, hubs and legend as files."""
    export = _read_export_arg(spark, args.export, args)
    taxonomy = _parse_source(spark, args.taxonomy)
    return export_chart_data(spark, export, taxonomy, args.output)


def _run_neighbors(spark: SparkSession, args: argparse.Namespace) -> JobResult:
    """Write the neighborhood of one division, organization, staff member or field."""
    registry = load_registry(_read_export_arg(spark, args.export, args))
    neighborhood_df = neighborhoods(registry, [(args.name, args.node)])
    return _write_result(neighborhood_df, args.output, "neighborhood")


def _run_index(spark: SparkSession, args: argparse.Namespace) -> JobResult:
    """Store both networks as an edge index keyed by node."""
    registry = load_registry(_read_export_arg(spark, args.export, args))
    return edge_index.build_edge_index(registry, args.store)


def _run_lookup(spark: SparkSession, args: argparse.Namespace) -> JobResult:
    """Like neighbors, but query a stored index, scanning only a small part of it."""
    neighborhood_df = edge_index.look_up_neighborhoods(
        spark, args.store, [(args.name, args.node)]
    )
    return _write_result(neighborhood_df, args.output, "neighborhood")


def _run_merge(spark: SparkSession, args: argparse.Namespace) -> JobResult:
    """Merge an export into a stored registry, creating the registry if it does not exist."""
    registry_exists = merge.registry_table(spark, args.store).exists()
    job = merge.merge_export if registry_exists else merge.start_registry
    return job(spark, _read_export_arg(spark, args.export, args), args.store)


def _run_as_of(spark: SparkSession, args: argparse.Namespace) -> JobResult:
    """Reconstruct the registry as of a timestamp such as 2025-07-01T00:00."""
    timestamp = datetime.fromisoformat(args.moment)
    registry = history.as_of(*inputs.history(spark, args.data), timestamp)
    return _write_result(registry, args.output, "registry_as_of")


def _run_batch_job(spark: SparkSession, args: argparse.Namespace) -> JobResult:
    job, tables = _BATCH_JOBS[args.command]
    return job(*(read_table(spark, args.data, table) for table in tables), args.output)


def _run_stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a streaming job on the available data, or with --interval until it is stopped."""
    job, tables = _STREAMING_JOBS[args.name]
    streams = (
        read_stream(spark, table_path(args.data, table), table) for table in tables
    )
    job(*streams, args.store, args.interval).awaitTermination()


def _run_query(spark: SparkSession, args: argparse.Namespace) -> JobResult | None:
    """Run a named query on a data directory and write the result or show its first rows."""
    result = named_queries()[args.name](spark, args.data)
    if args.output:
        return _write_result(result, args.output, args.name)
    result.show()
    return None


def _write_result(df: DataFrame, output: str, name: str) -> JobResult:
    table, metrics = write_table_with_metrics(df, output, name)
    return finish_job(name, table, **metrics)


class _ArgumentParser(argparse.ArgumentParser):
    def error(self, message: str) -> NoReturn:
        """Exit with status 1, since argparse's default of 2 here means publishing is blocked."""
        self.print_usage(sys.stderr)
        self.exit(1, f"{self.prog}: {message}\n")


def _parse_header_override(text: str) -> tuple[str, str]:
    column, _, header = text.partition("=")
    if column not in HEADERS or not header:
        raise argparse.ArgumentTypeError(
            f"expected COLUMN=HEADER with one of {list(HEADERS)}"
        )
    return column, header


def _build_parser() -> argparse.ArgumentParser:
    parser = _ArgumentParser(
        prog="snapgraph",
        epilog="An export or a taxonomy is a .csv path, parquet:PATH or table:NAME.",
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    parser.add_argument(
        "--agency", help="the acronym in headers such as 'ABC Investments'"
    )
    parser.add_argument(
        "--header",
        action="append",
        default=[],
        type=_parse_header_override,
        metavar="COLUMN=HEADER",
        help="the CSV header of a column that exports label differently; may be repeated",
    )
    parser.add_argument(
        "--python-lists",
        action="store_true",
        help="read cells such as ['a',] and [1, 2] as lists",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Command, *arguments: str, choices=None, help_from=None
    ) -> None:
        summary = (help_from or handler).__doc__.splitlines()[0]
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(run=handler)
        if choices:
            subparser.add_argument(
                "name", choices=sorted(choices), metavar="name", help="%(choices)s"
            )
        for argument in arguments:
            subparser.add_argument(argument)

    add_command("load", _run_load, "export", "output")
    add_command("taxonomy", _run_taxonomy, "taxonomy", "output")
    add_command("enrich", _run_enrich, "export", "taxonomy", "output")
    add_command("diff", _run_diff, "old", "new", "output")
    add_command("snapshot", _run_snapshot, "export", "store", "label", "--buckets")
    add_command("diff-snapshots", _run_diff_snapshots, "store", "old", "new", "output")
    add_command("issue", _run_issue, "diff", "commit", "output", "--report-url")
    add_command(
        "report", _run_report, "export", "output", "--taxonomy", "--previous", "--diff"
    )
    add_command("rollup", _run_rollup, "export", "path", "output", "--value", "--color")
    add_command("charts", _run_charts, "export", "taxonomy", "output")
    add_command(
        "neighbors", _run_neighbors, "node", "export", "output", choices=NODE_TYPES
    )
    add_command("index", _run_index, "export", "store")
    add_command("look-up", _run_lookup, "node", "store", "output", choices=NODE_TYPES)
    add_command("merge", _run_merge, "export", "store")
    add_command("as-of", _run_as_of, "data", "moment", "output")
    for name, (job, _) in _BATCH_JOBS.items():
        add_command(name, _run_batch_job, "data", "output", help_from=job)
    add_command(
        "stream", _run_stream, "data", "store", "--interval", choices=_STREAMING_JOBS
    )
    add_command("query", _run_query, "data", "--output", choices=named_queries())
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command, print its metrics as JSON, and return its exit status."""
    args = _build_parser().parse_args(argv)
    try:
        result = args.run(build_session(args.master), args)
    except (ValueError, FileNotFoundError) as error:
        print(f"snapgraph: {error}", file=sys.stderr)
        return 1
    if result is None:
        return 0
    print(json.dumps(result.figures, default=str))
    return result.exit_code
