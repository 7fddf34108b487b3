"""Compare two exports by ID and generate data quality warnings.

:func:`compare` builds a *comparison*: one row per ID with its ``change``, its ``changed_columns``
and the text cells of both sides as ``old_<column>`` and ``new_<column>``. The other functions
derive views from a comparison, including one built from an upload history or from uploaded files.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapgraph.columns import HEADERS, IDENTITY_COLUMN, TRACKED_COLUMNS
from snapgraph.functions import cells, labels
from snapgraph.functions.literals import collection_literal
from snapgraph.functions.spelling import match_keys
from snapgraph.functions.text import names_where
from snapgraph.operators.frames import with_pushdown_barrier, require_columns, unnest
from snapgraph.operators.ranking import with_row_numbers
from snapgraph.operators.registry import as_export, records, typed_cell

SIDES = ("old", "new")
NEW = "new"
REMOVED = "removed"
CHANGED = "changed"
SAME = "same"
ORPHAN = "orphan"
COLLISION = "collision"
REUSE = "reuse"

BLOCKED_EXIT_CODE = 2


def compare(
    old_df: DataFrame, new_df: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compare the records of two exports on the tracked columns they have in common.

    Each side is shuffled once, by ID. Use ``group_cols`` to compare many pairs of exports at once.
    """
    return compare_records(
        tracked_records(old_df, group_cols),
        tracked_records(new_df, group_cols),
        group_cols,
    )


def tracked_records(export: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Return the records of an export with its available tracked columns."""
    require_columns(export, ["id"], "Exports are compared by ID.")
    return records(
        as_export(export),
        [n for n in TRACKED_COLUMNS if n in export.columns],
        group_cols,
    )


def compare_records(
    old_df: DataFrame, new_df: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compare two outputs of :func:`tracked_records`, preserving their partitioning."""
    tracked_cols = [
        name
        for name in TRACKED_COLUMNS
        if name in old_df.columns and name in new_df.columns
    ]

    def prefix_columns(df: DataFrame, prefix: str) -> DataFrame:
        renamed = (
            F.col(name).alias(f"{prefix}_{name}") for name in [*tracked_cols, "n_rows"]
        )
        return df.select(*group_cols, "id", *renamed)

    joined_df = prefix_columns(old_df, "old").join(
        prefix_columns(new_df, "new"), [*group_cols, "id"], "full"
    )
    return classify(
        joined_df, F.col("old_n_rows").isNotNull(), F.col("new_n_rows").isNotNull()
    )


def classify(joined_df: DataFrame, in_old: Column, in_new: Column) -> DataFrame:
    """Add ``changed_columns`` and ``change`` to rows that contain both old and new values."""
    diff_cols = cells.differing_columns(
        {c: (f"old_{c}", f"new_{c}") for c in compared_columns(joined_df)}
    )
    change = (
        F.when(~in_old, NEW)
        .when(~in_new, REMOVED)
        .when(F.size("changed_columns") > 0, CHANGED)
        .otherwise(SAME)
    )
    changed_columns = with_pushdown_barrier(
        F.when(in_old & in_new, diff_cols).otherwise(F.array())
    )
    return joined_df.withColumn("changed_columns", changed_columns).withColumn(
        "change", change
    )


def compared_columns(comparison: DataFrame) -> list[str]:
    """Return the tracked columns present in a comparison."""
    return [name for name in TRACKED_COLUMNS if f"old_{name}" in comparison.columns]


def is_collision() -> Column:
    """Check whether an ID present in both exports now refers to different organizations."""
    return F.array_contains("changed_columns", IDENTITY_COLUMN)


def warning() -> Column:
    """Return ``orphan`` for a removed ID, ``collision`` for a collision, and null otherwise."""
    warning_type = F.when(F.col("change") == REMOVED, ORPHAN).when(
        is_collision(), COLLISION
    )
    return warning_type.alias("warning")


def filter_differences(comparison: DataFrame) -> DataFrame:
    """Filter a comparison to new, removed and changed records."""
    return comparison.filter(F.col("change") != SAME)


def differences(comparison: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Return one row per differing ID with its change type, changed columns and warning."""
    return filter_differences(comparison).select(
        *group_cols, "id", "change", "changed_columns", warning()
    )


def change_counts() -> list[Column]:
    """Return aggregates for ``n_new``, ``n_removed``, ``n_changed`` and ``n_collisions``."""
    counts = [
        F.count_if(F.col("change") == c).alias(f"n_{c}")
        for c in (NEW, REMOVED, CHANGED)
    ]
    return [*counts, F.count_if(is_collision()).alias("n_collisions")]


def gate_counts() -> list[Column]:
    """Return the comparison aggregates required by :func:`with_gate_verdict`."""
    return [
        *change_counts(),
        F.count_if(F.col("change") == SAME).alias("n_unchanged"),
        F.coalesce(F.sum(F.size("changed_columns")), F.lit(0)).alias("n_field_changes"),
    ]


def evaluate_publish_gate(comparison: DataFrame) -> DataFrame:
    """Summarize a comparison in one row. Collisions block publishing; orphans only warn."""
    return with_gate_verdict(comparison.agg(*gate_counts()))


def with_gate_verdict(counts_df: DataFrame) -> DataFrame:
    """Add the publish gate's status flags, exit code and headline to a row of :func:`gate_counts`."""
    is_blocked = F.col("n_collisions") > 0
    return counts_df.withColumns(
        {
            "is_empty": F.col("n_new") + F.col("n_removed") + F.col("n_changed") == 0,
            "has_warnings": is_blocked | (F.col("n_removed") > 0),
            "publishable": ~is_blocked,
            "exit_code": F.when(is_blocked, BLOCKED_EXIT_CODE).otherwise(0),
            "headline": labels.headline(),
        }
    )


def _get_cell_text(comparison: DataFrame, side: str, column_name: Column) -> Column:
    """Look up the old or new text of the column named by ``column_name``."""
    compared_cols = compared_columns(comparison)
    position = F.array_position(
        collection_literal(compared_cols, "array<string>"), column_name
    ).cast("int")
    return F.get(
        F.array(*(f"{side}_{name}" for name in compared_cols)).cast("array<string>"),
        position - 1,
    )


def changed_cells(
    comparison: DataFrame, *extra_cols: str, keep_whole_records: bool = False
) -> DataFrame:
    """Return one row per changed cell: ``id``, ``column_name``, and its ``old`` and ``new`` text.

    With ``keep_whole_records``, an ID with no changed cells is kept as one row with null values.
    """
    exploded_df = unnest(
        comparison, "changed_columns", "column_name", keep_empty=keep_whole_records
    )
    text_cols = (
        _get_cell_text(comparison, side, F.col("column_name")).alias(side)
        for side in SIDES
    )
    return exploded_df.select(*extra_cols, "id", "column_name", *text_cols)


def field_changes(comparison: DataFrame) -> DataFrame:
    """Return each changed cell with its old, new, added and dropped items."""
    items_df = changed_cells(comparison).select(
        "id",
        "column_name",
        cells.items("old").alias("old_items"),
        cells.items("new").alias("new_items"),
    )
    return items_df.withColumns(
        {
            "added": F.sort_array(F.array_except("new_items", "old_items")),
            "dropped": F.sort_array(F.array_except("old_items", "new_items")),
        }
    )


def _with_changed_texts(comparison: DataFrame) -> DataFrame:
    """Add ``old_texts`` and ``new_texts``: arrays of cell text aligned with ``changed_columns``."""

    def get_changed_texts(side: str) -> Column:
        return F.transform(
            "changed_columns", lambda name: _get_cell_text(comparison, side, name)
        )

    return comparison.withColumns(
        {f"{side}_texts": get_changed_texts(side) for side in SIDES}
    )


def with_changes(comparison: DataFrame) -> DataFrame:
    """Add ``changes``: each changed column with its old and new display text."""
    changes = F.arrays_zip(
        F.col("changed_columns").alias("column_name"),
        *(cells.display_each(f"{side}_texts").alias(f"{side}_value") for side in SIDES),
    )
    return _with_changed_texts(comparison).select(
        *comparison.columns, changes.alias("changes")
    )


def change_cards(comparison: DataFrame) -> DataFrame:
    """Build a before/after card per changed ID, labeled with its old organizations if they changed."""
    identity_changes = F.filter(
        "changes", lambda change: change["column_name"] == IDENTITY_COLUMN
    )
    label = F.coalesce(
        F.get(identity_changes, 0)["old_value"], labels.id_label(F.col("id"))
    )
    cards_df = with_changes(comparison.filter(F.col("change") == CHANGED))
    return cards_df.select(
        "id",
        label.alias("label"),
        F.size("changes").alias("n_changes"),
        labels.change_caption(F.size("changes")).alias("caption"),
        "changes",
    )


def _organizations(comparison: DataFrame, side: str) -> Column:
    """Return the sorted organizations of one side, or null if that side has no record."""
    if IDENTITY_COLUMN not in compared_columns(comparison):
        return F.lit(None).cast("array<string>")
    has_record = F.col("change") != (NEW if side == "old" else REMOVED)
    return F.when(has_record, F.sort_array(cells.items(f"{side}_{IDENTITY_COLUMN}")))


def _format_warning(warning_type: Column, old_orgs: Column, new_orgs: Column) -> Column:
    orphan_template = "ID %d is no longer in the export. Confirm that it was deleted and not renumbered."
    collision_template = (
        f"ID %d: {IDENTITY_COLUMN} ({HEADERS[IDENTITY_COLUMN]}) went from '%s' to '%s'. "
        "Confirm that this is a rename and not a reused ID."
    )
    reuse_template = (
        "ID %d stands on several rows of one export. Only the first is compared."
    )
    org_names = [
        F.array_join(orgs, cells.ITEM_SEPARATOR) for orgs in (old_orgs, new_orgs)
    ]
    return (
        F.when(warning_type == ORPHAN, F.format_string(orphan_template, "id"))
        .when(
            warning_type == COLLISION,
            F.format_string(collision_template, "id", *org_names),
        )
        .when(warning_type == REUSE, F.format_string(reuse_template, "id"))
    )


def id_warnings(comparison: DataFrame) -> DataFrame:
    """Return warnings for a :func:`compare` result: orphans, collisions and duplicate IDs in an export."""
    warning_types = names_where(
        {
            ORPHAN: F.col("change") == REMOVED,
            COLLISION: is_collision(),
            REUSE: F.greatest("old_n_rows", "new_n_rows") > 1,
        }
    )
    warnings_df = unnest(comparison, warning_types, "kind").select(
        "kind",
        "id",
        _organizations(comparison, "old").alias("old_organizations"),
        _organizations(comparison, "new").alias("new_organizations"),
        (F.col("kind") == COLLISION).alias("blocking"),
    )
    return warnings_df.withColumn(
        "message",
        _format_warning(
            F.col("kind"), F.col("old_organizations"), F.col("new_organizations")
        ),
    )


def triage_collisions(comparison: DataFrame) -> DataFrame:
    """Classify each collision by how its organizations changed, to help prioritize review.

    The verdict is ``filled``, ``cleared``, ``respelled``, ``extended``, ``reduced``, ``mixed``
    or ``replaced``. Only ``replaced`` suggests a reused ID and is flagged as ``likely_reuse``.
    """
    collisions_df = comparison.filter(is_collision()).select(
        "id",
        *(
            _organizations(comparison, side).alias(f"{side}_organizations")
            for side in SIDES
        ),
    )
    normalized_df = collisions_df.withColumns(
        {s: match_keys(F.col(f"{s}_organizations")) for s in SIDES}
    )
    n_shared = F.size(F.array_intersect("old", "new"))
    none_removed = n_shared == F.size("old")
    none_added = n_shared == F.size("new")
    verdict = (
        F.when(F.size("old_organizations") == 0, "filled")
        .when(F.size("new_organizations") == 0, "cleared")
        .when(n_shared == 0, "replaced")
        .when(none_removed & none_added, "respelled")
        .when(none_removed, "extended")
        .when(none_added, "reduced")
        .otherwise("mixed")
    )
    return normalized_df.select(
        *collisions_df.columns, verdict.alias("verdict")
    ).withColumn("likely_reuse", F.col("verdict") == "replaced")


def documents(comparison: DataFrame, group_cols: Sequence[Column | str]) -> DataFrame:
    """Aggregate the differences into one diff document per group, with IDs in ascending order.

    Each document is a single row, so ``group_cols`` must bound the number of IDs per group. Old
    and new values are the cleaned cells, with ``[]`` for an empty cell.
    """
    header_map = collection_literal(HEADERS, "map<string, string>")

    def format_values(side: str) -> Column:
        texts = cells.clean_each(f"{side}_texts")
        return F.transform(
            texts, lambda text: F.when(text != "", text).otherwise("[]")
        ).alias(side)

    fields = F.transform("changed_columns", lambda name: header_map[name]).alias(
        "field"
    )
    changes = F.arrays_zip(fields, *map(format_values, SIDES))
    org_cols = [_organizations(comparison, side) for side in SIDES]
    diff_df = _with_changed_texts(filter_differences(comparison)).withColumns(
        {
            "changes": changes,
            "kind": warning(),
            "message": _format_warning(warning(), *org_cols),
        }
    )

    def collect_section(condition: Column, element: Column) -> Column:
        entry = F.when(condition, F.struct("id", element.alias("element")))
        return F.sort_array(F.collect_list(entry))["element"]

    change = F.col("change")
    return diff_df.groupBy(*group_cols).agg(
        collect_section(change == NEW, F.col("id")).alias("new_ids"),
        collect_section(change == REMOVED, F.col("id")).alias("removed_ids"),
        collect_section(change == CHANGED, F.struct("id", "changes")).alias(
            "changed_rows"
        ),
        collect_section(
            F.col("kind").isNotNull(), F.struct("kind", "id", "message")
        ).alias("warnings"),
    )


def with_document_sections(
    keys_df: DataFrame, comparison: DataFrame, join_key: str
) -> DataFrame:
    """Left join the :func:`documents` sections onto ``keys_df``, defaulting to empty arrays."""
    documents_df = documents(comparison, [join_key])
    sections = {
        section: F.coalesce(section, F.array()) for section in documents_df.columns[1:]
    }
    return keys_df.join(documents_df, join_key, "left").withColumns(sections)


def id_status(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Classify each ID of two exports as new, removed or shared, with its sort position per status."""

    def select_ids(export: DataFrame, is_new: bool) -> DataFrame:
        return as_export(export).select(typed_cell("id"), F.lit(is_new).alias("new"))

    counts_df = (
        select_ids(old_df, False)
        .union(select_ids(new_df, True))
        .dropna()
        .groupBy("id")
        .agg(
            F.count_if(~F.col("new")).alias("n_old_rows"),
            F.count_if("new").alias("n_new_rows"),
        )
    )
    status = (
        F.when(F.col("n_old_rows") == 0, NEW)
        .when(F.col("n_new_rows") == 0, REMOVED)
        .otherwise("shared")
    )
    return with_row_numbers(
        counts_df.withColumn("id_status", status),
        "position",
        ["id"],
        within=["id_status"],
    ).select("id", "id_status", "position", "n_old_rows", "n_new_rows")
