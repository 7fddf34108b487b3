"""Named queries that load, validate and roll up exports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapgraph.columns import AMOUNT_COLUMNS, LIST_COLUMNS, TRACKED_COLUMNS
from snapgraph.functions import cells
from snapgraph.jobs import charts, load, report
from snapgraph.operators import audit, hierarchy
from snapgraph.operators.registry import PLAIN_COLUMNS, explode_list_values, preview
from snapgraph.plans import inputs
from snapgraph.sources.scratch import new_scratch_path
from snapgraph.sources.tables import read_table

# Singular name for each list column after it is exploded.
_ITEM_NAMES = {
    "organization_types": "organization_type",
    "partnership_types": "partnership_type",
    "programs": "program",
    "investments": "investment",
    "science_fields": "field",
}


def registry_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the incoming export into the typed table that every report reads."""
    export = read_table(spark, folder, inputs.CURRENT)
    return load.load_export(spark, export, new_scratch_path(spark)).table


def registry_preview(spark: SparkSession, folder: str, n_rows: int = 5) -> DataFrame:
    """Parse and return the first ``n_rows`` rows of the incoming export."""
    export = read_table(spark, folder, inputs.CURRENT).select(
        "row_no", "id", *TRACKED_COLUMNS
    )
    return preview(export, n_rows).drop(PLAIN_COLUMNS)


def report_build(spark: SparkSession, folder: str) -> DataFrame:
    """Write coverage, both networks and the changes, and return each output's row count and total."""
    previous, export = inputs.read_export_pair(spark, folder)
    taxonomy = inputs.taxonomy(spark, folder)
    output_path = new_scratch_path(spark)
    result = report.build_report(
        spark, export, output_path, taxonomy=taxonomy, previous=previous
    )
    if result.exit_code:
        raise RuntimeError(f"The report is incomplete: {result.figures['notes']}")
    return result.table.select("result", "n_rows", "total")


def chart_data_export(spark: SparkSession, folder: str) -> DataFrame:
    """Write the six chart datasets to files and return the size and total of each."""
    export = read_table(spark, folder, inputs.CURRENT)
    taxonomy = inputs.taxonomy(spark, folder)
    return charts.export_chart_data(
        spark, export, taxonomy, new_scratch_path(spark)
    ).table


def list_cell_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count the empty, well-formed, malformed and plain-text cells in each list column."""
    return audit.audit_list_cells(inputs.registry(spark, folder, LIST_COLUMNS))


def id_audit(spark: SparkSession, folder: str) -> DataFrame:
    """List the rows excluded from diffs because their ID is missing, invalid or duplicated."""
    return audit.audit_ids(read_table(spark, folder, inputs.CURRENT))


def duplicate_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Find partnerships that were entered more than once under different IDs."""
    return audit.find_duplicate_entries(read_table(spark, folder, inputs.CURRENT))


def list_values_exploded(spark: SparkSession, folder: str) -> DataFrame:
    """Explode every list column to one row per item, keeping empty cells."""
    return explode_list_values(
        inputs.registry(spark, folder, ["row_no", "id", *LIST_COLUMNS])
    )


def hierarchy_leaf_rows(spark: SparkSession, folder: str) -> DataFrame:
    """List each partnership's combinations of division, partnership type and investment."""
    levels = ["division", "partnership_types", "investments"]
    leaves = hierarchy.explode_leaf_rows(
        inputs.registry(spark, folder, ["row_no", "id", *levels]), levels
    )
    return leaves.drop(PLAIN_COLUMNS).withColumnsRenamed(_ITEM_NAMES)


def rollup_partnership_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up partnership counts by organization type, partnership type and science field."""
    levels = ["organization_types", "partnership_types", "science_fields"]
    nodes = hierarchy.roll_up(inputs.registry(spark, folder, levels), levels)
    return nodes.drop("n_leaves").withColumnsRenamed(_ITEM_NAMES)


def rollup_contract_amounts(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up contract amounts by division and status, with the revised amount as the color measure."""
    levels = ["division", "status"]
    registry = inputs.registry(spark, folder, [*levels, *AMOUNT_COLUMNS])
    with_amounts = registry.withColumns(
        {name: cells.amount(name) for name in AMOUNT_COLUMNS}
    )
    return hierarchy.roll_up(with_amounts, levels, *AMOUNT_COLUMNS).drop("exact_value")


def rollup_numeric_measure(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up contract revision deltas by program and investment, colored by revision ratio."""
    levels = ["programs", "investments"]
    registry = inputs.registry(spark, folder, [*levels, *AMOUNT_COLUMNS])
    result = charts.export_contract_revisions(registry, levels, new_scratch_path(spark))
    return result.table.drop("exact_value").withColumnsRenamed(_ITEM_NAMES)


def rollup_written_amounts(spark: SparkSession, folder: str) -> DataFrame:
    """Sum raw contract amounts by division, regardless of sign or number of digits."""
    registry = inputs.registry(spark, folder, ["division", "contract_amount"])
    return hierarchy.roll_up(registry, ["division"], "contract_amount")


def unreadable_amounts(spark: SparkSession, folder: str) -> DataFrame:
    """List the values that cannot be parsed as monetary amounts and are excluded from totals."""
    registry = inputs.registry(spark, folder, AMOUNT_COLUMNS)
    return hierarchy.find_unparseable_numbers(registry, [], amounts=AMOUNT_COLUMNS)
