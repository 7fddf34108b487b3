"""Verify rollup sums against exact arithmetic using Python's ``Fraction``."""

import math
import random
from collections import defaultdict
from decimal import Decimal
from fractions import Fraction

import pytest

from snapgraph import load_registry, read_result, roll_up
from snapgraph.jobs.charts import export_contract_revisions, export_rollup
from tests.helpers import make_df, collect_tuples


def make_cost_registry(spark, rows, cost_type="string"):
    return load_registry(make_df(spark, rows, f"unit string, cost {cost_type}"))


def sum_by_unit(registry, column="value"):
    return dict(collect_tuples(roll_up(registry, ["unit"], "cost"), "unit", column))


def random_number(rng):
    def random_digits():
        alphabet = rng.choice(["0123456789", "9", "09"])
        return "".join(
            rng.choices(alphabet, k=rng.choice([1, 2, 17, 18, 19, 36, 37, 90]))
        )

    exponent = f"e{rng.randint(-60, 60)}" if rng.random() < 0.2 else ""
    return (
        rng.choice(["", "-", "+"])
        + random_digits()
        + rng.choice(["", ".", f".{random_digits()}"])
        + exponent
    )


def test_arbitrary_precision_sums_are_exact_at_every_level(spark, like_a_cluster):
    rng = random.Random(5)
    rows = [
        (f"u{rng.randrange(40)}", rng.choice("abc"), random_number(rng))
        for _ in range(400)
    ]
    expected = defaultdict(list)
    for unit, team, cost in rows:
        for node in [(None, None), (unit, None), (unit, team)]:
            expected[node].append(Fraction(cost))

    registry = load_registry(
        make_df(spark, rows, "unit string, team string, cost string")
    )
    rollup_df = roll_up(registry.repartition(7), ["unit", "team"], "cost")
    actual = collect_tuples(rollup_df, "unit", "team", "n_leaves", "exact_value")
    assert {(unit, team): (n, Fraction(total)) for unit, team, n, total in actual} == {
        node: (len(numbers), sum(numbers)) for node, numbers in expected.items()
    }


def test_sums_carry_and_borrow_across_limbs_and_use_plain_notation(spark):
    cases = {
        "1" + "0" * 54: ["9" * 54 + ".5", "0.5"],
        "0." + "9" * 40: ["1", "-1e-40"],
        "-0." + "9" * 40: ["-1", "1e-40"],
        "-1" + "0" * 18: ["-1e18"],
        "0": ["12.50", "-012.5", "-0.0"],
        "1200": ["$1,000.00", "2e2"],
    }
    rows = [(total, cost) for total, numbers in cases.items() for cost in numbers]
    actual = sum_by_unit(make_cost_registry(spark, rows), "exact_value")
    assert all(actual[total] == total for total in cases)


@pytest.mark.parametrize("other", ["0.30000000000000004", "0." + "3" * 70, "7" * 400])
def test_group_sum_is_unaffected_by_other_groups(spark, other):
    registry = make_cost_registry(
        spark, [("A", "123456789012345.67"), ("A", "0.01"), ("B", other)]
    )
    rollup_df = roll_up(registry, ["unit"], "cost")
    assert dict(rollup_df.dtypes)["value"] == "decimal(38,18)"
    _, a, b = collect_tuples(rollup_df, "unit", "value", "exact_value", "share")
    assert a[:3] == ("A", Decimal("123456789012345.68"), "123456789012345.68")
    assert b[1:3] == (Decimal(other) if len(other) < 20 else None, other)
    assert not any(math.isnan(share or 0) for share in (a[3], b[3]))


def test_numeric_columns_preserve_type_without_overflow_errors(spark):
    max_bigint = 2**63 - 1
    bigint_registry = make_cost_registry(
        spark, [("A", max_bigint), ("A", max_bigint), ("B", -max_bigint)], "bigint"
    )
    assert sum_by_unit(bigint_registry) == {
        None: max_bigint,
        "A": None,
        "B": -max_bigint,
    }
    assert sum_by_unit(bigint_registry, "exact_value")["A"] == str(2 * max_bigint)
    decimal_registry = make_cost_registry(
        spark, [("A", "1e-30"), ("A", "2e-30")], "decimal(35, 30)"
    )
    assert sum_by_unit(decimal_registry)["A"] == Decimal("3e-30")


def test_double_sums_are_order_independent(spark):
    rows = [("A", 1e100), ("A", 0.1), ("A", -1e100), ("A", 0.2)]
    assert sum_by_unit(make_cost_registry(spark, rows, "double")) == sum_by_unit(
        make_cost_registry(spark, rows[::-1], "double")
    )
    assert sum_by_unit(make_cost_registry(spark, rows, "double"))["A"] == 0.3


def test_nan_and_infinity_are_reported_and_excluded_from_aggregates(spark, tmp_path):
    rows = [
        ("A", 1.5, 2.0),
        ("A", math.nan, 3.0),
        ("B", -math.inf, 1.0),
        ("B", 0.5, math.nan),
    ]
    registry = load_registry(
        make_df(spark, rows, "unit string, cost double, score float")
    )
    result = export_rollup(registry, ["unit"], tmp_path, "cost", "score")
    assert collect_tuples(
        result.table, "unit", "n_leaves", "value", "share", "color"
    ) == [
        (None, 4, 2.0, 1.0, 2.0),
        ("A", 2, 1.5, 0.75, 2.0),
        ("B", 2, 0.5, 0.25, None),
    ]
    assert result.figures["n_unreadable"] == 3
    assert collect_tuples(read_result(spark, tmp_path, "rollup_unreadable")) == [
        ("cost", "-Infinity", 1),
        ("cost", "NaN", 1),
        ("score", "NaN", 1),
    ]


def test_derived_measure_reports_unparseable_source_values(spark, tmp_path):
    rows = [
        ("A", "tbd", "5"),
        ("A", "tbd", "1.005"),
        ("A", "$2", "5"),
        ("A", " ", "N/A"),
    ]
    schema = "unit string, contract_amount string, contract_amount_v2 string"
    result = export_contract_revisions(
        load_registry(make_df(spark, rows, schema)), ["unit"], tmp_path
    )
    assert collect_tuples(result.table, "n_leaves", "value") == [(4, 3), (4, 3)]
    assert collect_tuples(read_result(spark, tmp_path, "rollup_unreadable")) == [
        ("contract_amount", "tbd", 2),
        ("contract_amount_v2", "1.005", 1),
    ]
