"""Look up named queries and their DuckDB reference SQL by name."""

import inspect
from collections.abc import Callable
from importlib import import_module, resources

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

AREAS = (
    "registry",
    "coverage",
    "partners",
    "staff",
    "changes",
    "history",
    "streams",
    "insights",
)


def named_queries() -> dict[str, Query]:
    """Return the public functions of each area's ``queries`` module, keyed by name."""
    modules = [import_module(f"{__package__}.{area}.queries") for area in AREAS]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def with_shared_ctes(select_sql: str) -> str:
    """Prepend the shared common table expressions to a DuckDB statement."""
    shared_ctes = (resources.files(__package__) / "cleaned_tables.sql").read_text(
        encoding="utf-8"
    )
    return f"{shared_ctes}\nSELECT * FROM (\n{select_sql})"


def sql_statements() -> dict[str, str]:
    """Return the DuckDB statement for each query expressible in SQL, keyed by query name.

    The statements read from views named after the input tables.
    """
    root = resources.files(__package__)
    return {
        file.name.removesuffix(".sql"): with_shared_ctes(file.read_text("utf-8"))
        for area in AREAS
        for file in sorted((root / area).iterdir(), key=lambda file: file.name)
        if file.name.endswith(".sql")
    }
