"""Export chart data as files that a web page can load."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapgraph.columns import AMOUNT_COLUMNS
from snapgraph.functions import cells
from snapgraph.jobs.outcome import JobResult, finish_job, run_concurrently
from snapgraph.operators import coverage, hierarchy, partner_network
from snapgraph.operators.frames import create_local_df
from snapgraph.operators.partner_network import DETAIL_COLUMNS, INPUT_COLUMNS
from snapgraph.operators.registry import PLAIN_COLUMNS, load_registry
from snapgraph.sources.exports import Source, read_export, read_taxonomy
from snapgraph.sources.files import Location
from snapgraph.sources.scratch import materialize, release
from snapgraph.sources.sinks import (
    CSV_OPTIONS,
    write_table_with_metrics,
    write_csv,
    write_json,
)

_INPUT_COLUMNS = {*INPUT_COLUMNS, *DETAIL_COLUMNS, PLAIN_COLUMNS}


class _DatasetSpec(NamedTuple):
    """A dataset's builder function and the SQL expression that is summed to get its total."""

    name: str
    build: Callable[[DataFrame], DataFrame]
    amount: str
    is_csv: bool = False


def export_chart_data(
    spark: SparkSession, export: Source, taxonomy: Source, output: Location
) -> JobResult:
    """Write six complete datasets: the node labels as CSV and the rest as JSON Lines.

    Each overwrites its previous version in ``output``. The result's metrics include their
    ``paths``, and its table has each dataset's row count and total, computed by reading it back.
    """
    export_df = read_export(spark, export)
    taxonomy_df = read_taxonomy(spark, taxonomy)
    input_columns = [name for name in export_df.columns if name in _INPUT_COLUMNS]
    registry = materialize(load_registry(export_df.select(input_columns)))

    def build_coverage_document(df: DataFrame) -> DataFrame:
        return coverage.document(coverage.by_field(df, taxonomy_df)).orderBy("position")

    def write_dataset(spec: _DatasetSpec) -> dict:
        df = spec.build(registry)
        reader = spark.read.schema(df.schema).option("mode", "failfast")
        if spec.is_csv:
            path = write_csv(df, output, spec.name)
            written_df = reader.options(header="true", **CSV_OPTIONS).csv(path)
        else:
            path = write_json(df, output, spec.name)
            written_df = reader.json(path)
        n_rows, total = written_df.agg(F.count("*"), F.sum(F.expr(spec.amount))).first()
        return {
            "data_set": spec.name,
            "n_rows": n_rows,
            "total": total or 0,
            "path": path,
        }

    mention_count_expr = "aggregate(subfields.count, 0L, (a, b) -> a + b)"
    specs = [
        _DatasetSpec("coverage_document", build_coverage_document, mention_count_expr),
        _DatasetSpec(
            "node_label_table", partner_network.node_labels, "degree", is_csv=True
        ),
        _DatasetSpec("partner_adjacency", partner_network.adjacency, "size(neighbors)"),
        _DatasetSpec("partner_pair_details", partner_network.pair_details, "repeats"),
        _DatasetSpec("top_partner_hubs", partner_network.top_hubs, "connections"),
        _DatasetSpec(
            "organization_type_legend", partner_network.type_legend, "n_links"
        ),
    ]
    summaries = run_concurrently(spark, write_dataset, specs)
    release(registry)
    summary_df = create_local_df(
        spark, summaries, "data_set string, n_rows bigint, total bigint"
    )
    return finish_job(
        "charts",
        summary_df,
        paths={entry["data_set"]: entry["path"] for entry in summaries},
    )


def export_rollup(
    registry: DataFrame,
    path: Sequence[str],
    output: Location,
    value: str | None = None,
    color: str | None = None,
    amounts: Sequence[str] = (),
) -> JobResult:
    """Write a treemap's nodes to ``rollup``; see :func:`snapgraph.operators.hierarchy.roll_up`.

    Non-empty values in ``value`` and ``color`` that are not finite numbers are counted and written
    to ``rollup_unreadable``. If those columns are derived from monetary amounts, pass the source
    string columns as ``amounts`` to report their unparseable values too.
    """
    rollup_df = hierarchy.roll_up(registry, path, value, color)
    nodes, metrics = write_table_with_metrics(rollup_df, output, "rollup")
    unparseable_df = hierarchy.find_unparseable_numbers(
        registry, filter(None, [value, color]), amounts
    )
    _, unparseable_metrics = write_table_with_metrics(
        unparseable_df, output, "rollup_unreadable", n_cells=F.sum("n_cells")
    )
    return finish_job(
        "rollup", nodes, **metrics, n_unreadable=unparseable_metrics["n_cells"] or 0
    )


def export_contract_revisions(
    registry: DataFrame, path: Sequence[str], output: Location
) -> JobResult:
    """Roll up changes in contract amounts, colored by the ratio of revised to original amount.

    A row without both amounts contributes nothing. Non-empty, unparseable amounts are reported.
    """
    original, revised = map(cells.amount, AMOUNT_COLUMNS)
    ratio = F.when(original > 0, revised.cast("double") / original)
    revisions_df = registry.withColumns(
        {"revision": revised - original, "ratio": ratio}
    )
    return export_rollup(
        revisions_df, path, output, "revision", "ratio", AMOUNT_COLUMNS
    )
