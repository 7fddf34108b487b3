"""Helpers for building small DataFrames and comparing results regardless of row order."""

import json
import math
import re

import duckdb
import pyarrow.parquet as pq

from snapgraph.columns import TRACKED_COLUMNS
from snapgraph.operators.registry import load_registry
from tests.odd_tables import TABLE_SCHEMAS

EXPORT_SCHEMA = "row_no bigint, " + ", ".join(
    f"{c} string" for c in ["id", *TRACKED_COLUMNS]
)

# Force production-scale plans on small inputs: shuffle joins and multiple partitions.
CLUSTER_LIKE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "5",
}


def make_df(spark, rows, schema):
    """Create a DataFrame from dicts or tuples. It is built in the JVM, which is much faster."""
    empty_df = spark.createDataFrame([], schema)
    records = [
        row if isinstance(row, dict) else dict(zip(empty_df.columns, row))
        for row in rows
    ]
    return spark.sql(
        "SELECT inline(from_json(:rows, :schema))",
        {
            "rows": json.dumps(records, default=str),
            "schema": f"array<struct<{schema}>>",
        },
    )


def to_export_cells(row):
    """Serialize lists as JSON and integers as strings, matching the export format."""
    return {
        name: json.dumps(value) if isinstance(value, list | int) else value
        for name, value in row.items()
    }


def make_export(spark, *rows):
    """Create an export DataFrame from the given rows; omitted cells are null."""
    numbered_rows = [
        {"row_no": row_no, **to_export_cells(row)} for row_no, row in enumerate(rows, 1)
    ]
    return make_df(spark, numbered_rows, EXPORT_SCHEMA)


def make_registry(spark, *rows):
    return load_registry(make_export(spark, *rows))


def make_taxonomy(spark, *entries):
    lines = [(line_no, *entry) for line_no, entry in enumerate(entries, 1)]
    return make_df(spark, lines, "line_no bigint, category string, field string")


def collect_dicts(df):
    return df.toArrow().to_pylist()


def collect_tuples(df, *columns):
    """Collect the given columns (all by default) as a sorted list of tuples."""
    selected_df = df.select(*columns) if columns else df
    return sorted(
        (tuple(row.values()) for row in collect_dicts(selected_df)), key=_sort_key
    )


def get_physical_plan(df):
    """Return the physical plan, which is the final AQE plan once ``df`` has been collected."""
    return df._jdf.queryExecution().executedPlan().toString()


def find_unscalable_operators(plan):
    """Find plan operators that do not scale: cross joins and unpartitioned windows."""
    return re.findall(
        r"CartesianProduct|NestedLoopJoin|Window .*\n(?:.*Sort .*\n)?.*SingleP", plan
    )


def read_table_rows(folder, table):
    return pq.read_table(f"{folder}/{table}.parquet").to_pylist()


def run_sql(folder, statement, tables=TABLE_SCHEMAS):
    with duckdb.connect() as connection:
        for table in tables:
            connection.read_parquet(f"{folder}/{table}.parquet").create_view(table)
        result = connection.execute(statement)
        column_names = [column[0] for column in result.description]
        return [dict(zip(column_names, row, strict=True)) for row in result.fetchall()]


def _sort_key(value):
    if isinstance(value, dict):
        value = list(value.values())
    if isinstance(value, list | tuple):
        return (1, [_sort_key(item) for item in value])
    if isinstance(value, float):
        return (1, float(f"{value:.9g}"))
    return (0, 0) if value is None else (1, value)


def _values_equal(left, right):
    if isinstance(left, dict) and isinstance(right, dict):
        return list(left) == list(right) and _values_equal(
            list(left.values()), list(right.values())
        )
    if isinstance(left, list) and isinstance(right, list):
        return len(left) == len(right) and all(map(_values_equal, left, right))
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9)
    return type(left) is type(right) and left == right


def assert_same_rows(actual, expected):
    """Assert that two lists of dicts match in column names, column order, types and values."""
    assert len(actual) == len(expected)
    for left, right in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert _values_equal(left, right), f"{left} != {right}"
