"""Roll up partnerships along any path of columns to produce the data for an ad-hoc treemap."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DecimalType,
    DoubleType,
    IntegralType,
    LongType,
    NumericType,
)

from snapgraph.functions import cells, fixed_point
from snapgraph.functions.text import quote_name
from snapgraph.operators.frames import (
    with_pushdown_barrier,
    scalar_aggregate,
    require_columns,
    unnest,
)
from snapgraph.operators.registry import explode_column, get_column_items
from snapgraph.sources.scratch import materialize

# Result type for sums over text columns, regardless of the values they contain.
TEXT_SUM_TYPE = DecimalType(38, 18)


def explode_leaf_rows(registry: DataFrame, path: Sequence[str]) -> DataFrame:
    """Explode each row into the Cartesian product of the items in its path columns.

    Each path column then holds a single item. Rows with an empty path column are dropped.
    """
    require_columns(registry, path)
    if not path or len(set(path)) < len(path):
        raise ValueError(
            f"A path needs at least one column and none twice, not {list(path)}"
        )
    leaves_df = registry
    for column in path:
        leaves_df = explode_column(leaves_df, column).filter(
            F.col(quote_name(column)).isNotNull()
        )
    return leaves_df


def roll_up(
    registry: DataFrame,
    path: Sequence[str],
    value: str | None = None,
    color: str | None = None,
) -> DataFrame:
    """Return one row per path prefix, with ``depth``, ``n_leaves``, ``value`` and ``share`` of the root.

    ``value`` names the numeric or text column to sum; if omitted, leaves are counted. ``color``
    names a second column to average, weighted by the absolute value of ``value``.

    Sums are exact, and a node's sum depends only on its own leaves. ``exact_value`` holds the
    full-precision sum as text. ``value`` holds it in the widest type of the column's type family,
    or :data:`TEXT_SUM_TYPE`; it is null rather than rounded if that type cannot represent it.
    Floating-point cells are summed as their printed decimal values, and the sum is rounded once.

    Non-numeric text, NaN and infinities are treated as empty; :func:`find_unparseable_numbers`
    lists them.
    """
    require_columns(registry, [*path, *filter(None, [value, color])])
    measures_df = registry
    measures = {"n_leaves": F.lit(1)}
    weight = F.lit(1.0)
    if value:
        measures_df = measures_df.withColumn(
            "_value", with_pushdown_barrier(_numeric_text(registry, value))
        )
        weight = F.abs(F.col("_value").cast("double"))
    if color:
        color_value = _numeric_text(registry, color).cast("double")
        measures_df = measures_df.withColumns(
            {"_weight": weight, "_color": color_value}
        )
        measures["color_sum"] = F.col("_weight") * F.col("_color")
        measures["color_weight"] = F.when(F.col("_color").isNotNull(), F.col("_weight"))

    if value:
        nodes_df = materialize(_with_exact_sums(measures_df, path, measures))
        total = F.col("exact_value")
        sum_type = _sum_type(registry.schema[value].dataType)
        output_cols = [
            fixed_point.cast_if_representable(total, sum_type).alias("value"),
            total,
        ]
    else:
        nodes_df = materialize(
            _rollup_by_prefix(explode_leaf_rows(measures_df, path), path, measures)
        )
        total = F.col("n_leaves")
        output_cols = [total.alias("value")]

    root_total = scalar_aggregate(
        nodes_df.filter(F.col("depth") == 0), F.max(total.cast("double"))
    )
    output_cols.append(_safe_divide(total.cast("double"), root_total).alias("share"))
    if color:
        output_cols.append(
            _safe_divide(F.col("color_sum"), F.col("color_weight")).alias("color")
        )
    return nodes_df.filter("n_leaves > 0").select(
        "depth", *map(quote_name, path), "n_leaves", *output_cols
    )


def _rollup_by_prefix(
    leaves_df: DataFrame,
    path: Sequence[str],
    measures: Mapping[str, Column],
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Sum per path prefix, pre-aggregating by full path so that grouping sets expand only those sums."""
    keys = [F.col(quote_name(column)) for column in [*group_cols, *path]]
    path_sums_df = leaves_df.groupBy(*keys).agg(
        *(F.sum(m).alias(name) for name, m in measures.items())
    )
    prefixes = [keys[:end] for end in range(len(group_cols), len(keys) + 1)]
    depth = (len(path) - F.bit_count(F.grouping_id())).alias("depth")
    return path_sums_df.groupingSets(prefixes, *keys).agg(
        depth, *(F.sum(n).alias(n) for n in measures)
    )


def _with_exact_sums(
    measures_df: DataFrame, path: Sequence[str], measures: Mapping[str, Column]
) -> DataFrame:
    """Sum ``_value`` exactly by summing its fixed-point parts per place value.

    Other measures are taken only from a leaf's first part, to avoid double counting.
    """
    parts = fixed_point.parts(F.col("_value"))
    parts_df = unnest(measures_df, parts, "_part", position="_part_no", keep_empty=True)
    leaves_df = explode_leaf_rows(
        parts_df.withColumn("_place", F.col("_part.place")), path
    )
    is_first_part = F.coalesce("_part_no", F.lit(0)) == 0
    first_part_measures = {
        name: F.when(is_first_part, measure) for name, measure in measures.items()
    }
    place_sums_df = _rollup_by_prefix(
        leaves_df,
        path,
        {**first_part_measures, "_total": F.col("_part.part")},
        ["_place"],
    )

    totals = F.collect_list(
        F.when(F.col("_place").isNotNull(), F.struct("_place", "_total"))
    )
    nodes_df = place_sums_df.groupBy("depth", *map(quote_name, path)).agg(
        totals.alias("exact_value"), *(F.sum(name).alias(name) for name in measures)
    )
    return nodes_df.withColumn(
        "exact_value", fixed_point.format_totals(F.col("exact_value"))
    )


def _sum_type(data_type: DataType) -> DataType:
    if isinstance(data_type, IntegralType):
        return LongType()
    if isinstance(data_type, DecimalType):
        return DecimalType(38, data_type.scale)
    return DoubleType() if isinstance(data_type, NumericType) else TEXT_SUM_TYPE


def _safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide, returning null if ``denominator`` is 0 or both operands overflow the double range."""
    return F.nanvl(F.try_divide(numerator, denominator), F.lit(None))


def find_unparseable_numbers(
    registry: DataFrame, columns: Iterable[str], amounts: Iterable[str] = ()
) -> DataFrame:
    """Return each non-empty ``text`` in ``columns`` that is not a finite number, with its ``n_cells``.

    ``amounts`` names additional text columns whose cells must parse as monetary amounts.
    """
    parsed_by_column = {column: _numeric_text(registry, column) for column in columns}
    parsed_by_column |= {column: cells.amount(column) for column in amounts}
    error_structs = (
        F.struct(F.lit(column), F.when(parsed.isNull(), _text(registry, column)))
        for column, parsed in parsed_by_column.items()
    )
    error_array = F.array(*error_structs).cast(
        "array<struct<column_name: string, text: string>>"
    )
    invalid_df = registry.select(F.inline(error_array)).filter(F.col("text") != "")
    return invalid_df.groupBy("column_name", "text").agg(F.count("*").alias("n_cells"))


def _text(registry: DataFrame, column: str) -> Column:
    if isinstance(registry.schema[column].dataType, NumericType):
        return F.col(quote_name(column)).cast("string")
    return F.array_join(
        get_column_items(registry, column).cast("array<string>"), cells.ITEM_SEPARATOR
    )


def _numeric_text(registry: DataFrame, column: str) -> Column:
    return cells.normalize_number(_text(registry, column))
