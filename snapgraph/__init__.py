"""Coverage, network and change analytics for registry exports, on Apache Spark."""

from snapgraph.jobs.report import build_report, read_report
from snapgraph.jobs.watchdog import run_watchdog
from snapgraph.operators.diff import compare
from snapgraph.operators.hierarchy import roll_up
from snapgraph.operators.registry import explode_column, load_registry, preview
from snapgraph.operators.taxonomy import enrich
from snapgraph.session import build_session
from snapgraph.sources.exports import read_export, read_taxonomy
from snapgraph.sources.sinks import read_result

__all__ = [
    "build_report",
    "build_session",
    "compare",
    "enrich",
    "explode_column",
    "load_registry",
    "preview",
    "read_export",
    "read_report",
    "read_result",
    "read_taxonomy",
    "roll_up",
    "run_watchdog",
]
