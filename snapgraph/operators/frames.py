"""Small DataFrame helpers shared by the operators."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from snapgraph.functions.literals import collection_literal
from snapgraph.functions.text import quote_name


def require_columns(df: DataFrame, columns: Iterable[str], hint: str = "") -> None:
    """Raise ``ValueError`` if ``df`` lacks any of ``columns``, listing missing and available ones."""
    missing = [column for column in columns if column not in df.columns]
    if missing:
        message = f"Missing columns {missing}; available are {df.columns}."
        raise ValueError(f"{message} {hint}".strip())


def unnest(
    df: DataFrame,
    array_col: Column | str,
    output_col: str,
    *,
    position: str | None = None,
    keep_empty: bool = False,
) -> DataFrame:
    """Explode ``array_col`` into ``output_col``; ``position`` names an optional 0-based index column.

    Rows with no elements are dropped, or kept once with a null if ``keep_empty`` is set. An outer
    explode is used in both cases: for an inner explode, Spark infers a non-empty filter and pushes
    it down to the scan, which would parse every list cell three times.
    """
    if position:
        exploded_df = df.select(
            "*", F.posexplode_outer(array_col).alias(position, output_col)
        )
    else:
        exploded_df = df.select("*", F.explode_outer(array_col).alias(output_col))
    return (
        exploded_df
        if keep_empty
        else exploded_df.filter(F.col(quote_name(output_col)).isNotNull())
    )


def with_pushdown_barrier(expr: Column) -> Column:
    """Wrap an expensive ``withColumn`` expression so that downstream filters do not recompute it.

    Predicate pushdown inlines the expressions of the columns that a filter references. Spark cannot
    push such a filter past a generator, and this generator yields exactly one row per input row.
    """
    return F.explode_outer(F.array(expr))


def is_first_occurrence(array_col: str, item_col: str, position: str) -> Column:
    """Check whether a row from :func:`unnest` is the item's first occurrence in its array.

    Counting first occurrences gives the number of source rows per item without the extra shuffle
    of a distinct count.
    """
    return F.array_position(array_col, F.col(item_col)) == F.col(position) + 1


def scalar_aggregate(df: DataFrame, aggregate: Column) -> Column:
    """Return a global aggregate of ``df`` as a scalar subquery."""
    return df.agg(aggregate).scalar()


def observe_metrics(
    df: DataFrame, *aliased_metrics: Column, **metrics: Column
) -> tuple[DataFrame, Observation]:
    """Attach metrics to collect during a write, and return the DataFrame and its ``Observation``.

    This avoids a second scan. Write the DataFrame in full, once, and with no downstream shuffle:
    Spark counts a task in the final stage only once, however often it is retried.
    """
    observation = Observation()
    aggregates = (metric.alias(name) for name, metric in metrics.items())
    return df.observe(observation, *aliased_metrics, *aggregates), observation


def create_local_df(spark: SparkSession, rows: list[dict], schema: str) -> DataFrame:
    """Create a DataFrame from driver-side rows, such as job metadata, without starting Python workers."""
    values = collection_literal(rows, f"array<struct<{schema}>>")
    return spark.range(1, numPartitions=1).select(F.inline(values))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
