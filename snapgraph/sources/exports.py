"""Read a registry export or a taxonomy from CSV files or a DataFrame."""

import csv
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence

from pyspark.errors import SparkRuntimeException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapgraph.columns import HEADERS, TAXONOMY_HEADERS
from snapgraph.functions import csv_text
from snapgraph.functions.text import quote_name
from snapgraph.operators.frames import with_pushdown_barrier, observe_metrics
from snapgraph.operators.registry import is_registry, normalize_python_lists
from snapgraph.sources import files
from snapgraph.sources.csv_records import read_records
from snapgraph.sources.files import Location
from snapgraph.sources.scratch import materialize
from snapgraph.sources.sinks import CSV_OPTIONS

Source = DataFrame | Location

# Size of the row number range reserved for each part file of an export.
_ROWS_PER_PART = 2**40


def read_export(
    spark: SparkSession,
    source: Source,
    headers: Mapping[str, str] | None = None,
    *,
    python_lists: bool = False,
) -> DataFrame:
    """Read an export as ``row_no`` plus string columns with the library's canonical names.

    ``source`` is a DataFrame or a path ending in ``.csv``: a file, a folder of part files or a
    glob. ``headers`` overrides the default mapping of column names to source headers. Unknown
    columns pass through, and an already loaded registry is returned unchanged. With
    ``python_lists``, cells such as ``['a',]`` and ``[1, 2]`` are parsed as lists, not plain text.
    """
    if isinstance(source, DataFrame) and is_registry(source):
        return source
    raw_df = _read_table_with_row_numbers(spark, source, "row_no")
    names = _resolve_column_names(raw_df.columns, {**HEADERS, **(headers or {})})
    typed_columns = [
        F.col(quote_name(n)).cast("bigint" if n == "row_no" else "string")
        for n in names
    ]
    export = raw_df.toDF(*names).select(typed_columns)
    return normalize_python_lists(export) if python_lists else export


def read_taxonomy(spark: SparkSession, source: Source) -> DataFrame:
    """Read ``line_no``, ``category`` and ``field``, ignoring case and extra spaces in headers."""
    raw_df = _read_table_with_row_numbers(spark, source, "line_no")
    columns_by_header = {
        _normalize_header(name).lower(): name for name in raw_df.columns
    }
    level_columns = []
    for level, header in TAXONOMY_HEADERS.items():
        source_column = columns_by_header.get(header.lower()) or columns_by_header.get(
            level
        )
        if source_column is None:
            raise ValueError(
                f"The taxonomy has no column '{header}'; it has {raw_df.columns}"
            )
        level_columns.append(
            F.col(quote_name(source_column)).cast("string").alias(level)
        )
    return raw_df.select("line_no", *level_columns)


def _normalize_header(header: str) -> str:
    return " ".join(header.split())


def _resolve_column_names(
    source_headers: Sequence[str], headers: Mapping[str, str]
) -> list[str]:
    columns_by_header = {
        _normalize_header(header): column for column, header in headers.items()
    }
    names = [
        columns_by_header.get(_normalize_header(header), _normalize_header(header))
        for header in source_headers
    ]
    _check_duplicate_columns(names)
    # Spark is case-insensitive, so an unknown "Status" that collides with ``status`` is suffixed
    # with its column index.
    name_counts = Counter(name.lower() for name in names)
    return [
        name if name in headers or name_counts[name.lower()] == 1 else f"{name}_{index}"
        for index, name in enumerate(names)
    ]


def _check_duplicate_columns(names: Sequence[str]) -> None:
    duplicates = [name for name, count in Counter(names).items() if count > 1]
    if duplicates:
        raise ValueError(f"Columns occur more than once: {duplicates}")


def _read_table_with_row_numbers(
    spark: SparkSession, source: Source, row_number_col: str
) -> DataFrame:
    if not isinstance(source, DataFrame):
        return _read_csv(spark, str(source), row_number_col)
    if row_number_col in source.columns:
        return source
    return materialize(
        source.select((F.monotonically_increasing_id() + 1).alias(row_number_col), "*")
    )


def _iter_leading_lines(spark: SparkSession, path: str) -> Iterator[str]:
    """Lazily yield the physical lines of a file, fetching them in batches of increasing size."""
    lines_df, offset = spark.read.text(path), 0
    while batch := lines_df.head(16 * (offset + 1))[offset:]:
        yield from (row.value + "\n" for row in batch)
        offset += len(batch)


def _read_header(spark: SparkSession, path: str) -> list[str]:
    for cells in csv.reader(_iter_leading_lines(spark, path)):
        if len(cells) > 1 or "".join(cells).strip(" \t"):
            return [
                _normalize_header(cell) or f"unnamed_{index}"
                for index, cell in enumerate(cells, 1)
            ]
    raise ValueError(f"'{path}' has no header row")


def _read_csv(spark: SparkSession, path: str, row_number_col: str) -> DataFrame:
    """Read every cell as a string and number the rows in file order.

    A large file is split across tasks. An export may also consist of part files, which each repeat
    the header and are ordered by name.
    """
    if not path.rstrip("/").lower().endswith(".csv"):
        raise ValueError(f"Expected a path ending in .csv, not '{path}'")
    if not files.exists(spark, path):
        raise FileNotFoundError(f"No such file: '{path}'")
    header = _read_header(spark, path)
    _check_duplicate_columns(header)
    cell_columns = [f"cell_{index}" for index in range(len(header))]
    header_digest = F.when(
        F.col("record_no") == 0, F.sha2(F.to_json(F.array(*cell_columns)), 256)
    )
    headers_differ = F.min(header_digest) != F.max(header_digest)
    rows, observation = observe_metrics(
        _parse_cells(read_records(spark, path), cell_columns),
        headers_differ=headers_differ,
    )
    try:
        rows = materialize(rows)
    except SparkRuntimeException as error:
        if error.getCondition() != "USER_RAISED_EXCEPTION":
            raise
        raise ValueError(error.getMessageParameters()["errorMessage"]) from None
    if observation.get["headers_differ"]:
        raise ValueError(f"The parts of '{path}' have different headers")
    row_number = F.col("part_no") * _ROWS_PER_PART + F.col("record_no")
    return (
        rows.filter("record_no > 0")
        .select(row_number, *cell_columns)
        .toDF(row_number_col, *header)
    )


def _parse_cells(records: DataFrame, cell_columns: Sequence[str]) -> DataFrame:
    """Parse each record into cells. Short rows are padded; rows with extra cells fail the job."""
    schema = ", ".join(f"{name} string" for name in [*cell_columns, "misfit"])
    options = {"columnNameOfCorruptRecord": "misfit", **CSV_OPTIONS}
    parsed_df = records.withColumn(
        "row", with_pushdown_barrier(F.from_csv("text", schema, options))
    )
    has_extra_cells = F.size(csv_text.split_raw_cells(F.col("row.misfit"))) > len(
        cell_columns
    )
    error_message = F.format_string(
        "A row of '%s' is longer than the header: %s", "file", "text"
    )
    validated_df = parsed_df.filter(
        F.when(has_extra_cells, F.raise_error(error_message)).otherwise(True)
    )
    return validated_df.select("part_no", "record_no", "row.*").drop("misfit")
