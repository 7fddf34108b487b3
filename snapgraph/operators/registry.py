"""Parse an export's string columns into the typed registry, and deduplicate records by ID."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from snapgraph.columns import LIST_COLUMNS
from snapgraph.functions import cells
from snapgraph.functions.binding import let
from snapgraph.functions.python_lists import as_ordinary_list
from snapgraph.functions.text import names_where, quote_name
from snapgraph.operators.frames import (
    with_pushdown_barrier,
    scalar_aggregate,
    require_columns,
    unnest,
)

PLAIN_COLUMNS = "plain_columns"


def typed_cell(column: str) -> Column:
    """Parse an export's string column into its registry type, keeping the column name."""
    if column == "id":
        parse = cells.valid_id
    elif column in LIST_COLUMNS:
        parse = cells.items
    else:
        parse = cells.clean
    return parse(column).alias(column)


def is_registry(df: DataFrame) -> bool:
    """Return whether a DataFrame is a typed registry rather than a raw export."""
    return PLAIN_COLUMNS in df.columns


def normalize_python_lists(export: DataFrame) -> DataFrame:
    """Normalize cells like ``['a',]`` and ``[1, None]`` to ordinary lists; leave others unchanged."""
    normalized_cols = {
        name: F.coalesce(let(cells.clean(name), as_ordinary_list), name)
        for name, dtype in export.dtypes
        if name in LIST_COLUMNS and dtype == "string"
    }
    return export.withColumns(normalized_cols)


def parse_python_lists(df: DataFrame, column: str) -> DataFrame:
    """Add ``is_list`` and ``items`` for a cleaned string column that may contain Python lists.

    Null and ``''`` parse as empty lists. Malformed input is treated as a single plain-text item.
    """
    text = F.col(quote_name(column))
    normalized_df = df.withColumn(
        "_text", with_pushdown_barrier(F.coalesce(as_ordinary_list(text), text))
    )
    parsed_cols = {
        "is_list": ~cells.is_plain("_text", cleaned=True),
        "items": cells.items("_text", cleaned=True),
    }
    return normalized_df.withColumns(parsed_cols).drop("_text")


def load_registry(export: DataFrame, *, python_lists: bool = False) -> DataFrame:
    """Clean every string column, parsing the ID as a number and the list columns as arrays.

    No rows are dropped, and missing columns are allowed. Arrays are never null; plain text in a
    list column becomes a single item, and ``plain_columns`` lists the affected columns. This is a
    single projection with no shuffle. ``python_lists`` applies :func:`normalize_python_lists` first.
    """
    if is_registry(export):
        return export
    if python_lists:
        export = normalize_python_lists(export)
    typed_cols = [
        typed_cell(name) if dtype == "string" else F.col(quote_name(name))
        for name, dtype in export.dtypes
    ]
    plain_flags = {
        name: cells.is_plain(name) for name in LIST_COLUMNS if name in export.columns
    }
    return export.select(*typed_cols, names_where(plain_flags).alias(PLAIN_COLUMNS))


def as_export(registry: DataFrame) -> DataFrame:
    """Serialize a registry to string columns that round-trip through :func:`load_registry`."""
    if not is_registry(registry):
        return registry

    def serialize_column(name: str, dtype: str) -> Column:
        value = F.col(quote_name(name))
        if name == "id":
            return value.cast("string")
        if name in LIST_COLUMNS:
            return F.when(
                is_plain_text(name), cells.escape_null_tokens(value[0])
            ).otherwise(F.to_json(value))
        return cells.escape_null_tokens(value) if dtype == "string" else value

    return registry.select(
        [
            serialize_column(name, dtype).alias(name)
            for name, dtype in registry.dtypes
            if name != PLAIN_COLUMNS
        ]
    )


def is_plain_text(column: str) -> Column:
    """Return whether a registry row had plain text in the given list column."""
    return F.array_contains(PLAIN_COLUMNS, column)


def get_list_items(column: str) -> Column:
    """Return the items of a non-empty list cell, or null for empty and plain-text cells."""
    return F.when((F.size(column) > 0) & ~is_plain_text(column), F.col(column))


def get_column_items(registry: DataFrame, column: str) -> Column:
    """Return any registry column as an array, parsing strings that are formatted as lists."""
    data_type = registry.schema[column].dataType
    if isinstance(data_type, ArrayType):
        return F.col(quote_name(column))
    if data_type.typeName() == "string":
        return cells.items(column, cleaned=True)
    return F.array_compact(F.array(F.col(quote_name(column))))


def packed_records(
    export: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate like :func:`records`, but nest the raw ``columns`` in a ``cells`` struct."""
    first_row = F.min_by(F.struct(*columns), "row_no").alias("cells")
    # Drop the null-ID group after aggregating; filtering first would parse each ID twice.
    return (
        export.withColumn("id", cells.valid_id("id"))
        .groupBy(*by, "id")
        .agg(first_row, F.count("id").alias("n_rows"))
        .filter(F.col("n_rows") > 0)
    )


def records(
    export: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return the first row per valid ID: numeric ``id``, raw ``columns`` and the ID's ``n_rows``.

    ``by`` lists the columns that distinguish multiple exports. Rows are partially aggregated
    before the shuffle, so each task emits only one row for a heavily duplicated ID.
    """
    return packed_records(export, columns, by).select(*by, "id", "cells.*", "n_rows")


def preview(export: DataFrame, num_rows: int = 5) -> DataFrame:
    """Load the first ``num_rows`` rows in file order. Only ``row_no`` is read for the other rows."""
    max_row_no = scalar_aggregate(
        export.select("row_no").orderBy("row_no").limit(num_rows), F.max("row_no")
    )
    return load_registry(
        export.filter(F.col("row_no") <= max_row_no).orderBy("row_no").limit(num_rows)
    )


def explode_column(registry: DataFrame, column: str) -> DataFrame:
    """Explode ``column`` in place into one row per item; an empty cell yields one row with null."""
    require_columns(registry, [column])
    exploded_df = unnest(
        registry, get_column_items(registry, column), "_item", keep_empty=True
    )
    return exploded_df.withColumn(column, F.col("_item")).drop("_item")


def explode_list_cells(registry: DataFrame) -> DataFrame:
    """Add ``column_name`` and ``items``, repeating each row once per list column."""
    list_cols = [column for column in LIST_COLUMNS if column in registry.columns]
    structs = [
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("items"))
        for c in list_cols
    ]
    return registry.select("*", F.inline(F.array(*structs)))


def explode_list_values(registry: DataFrame) -> DataFrame:
    """Return one row per registry row, list column and item; empty cells get ``item_no`` 0."""
    items_df = unnest(
        explode_list_cells(registry), "items", "item", position="place", keep_empty=True
    )
    item_no = F.coalesce(F.col("place") + 1, F.lit(0))
    return items_df.select(
        "row_no", "column_name", item_no.alias("item_no"), "id", "item"
    )
