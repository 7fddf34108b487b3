import random
from bisect import bisect_left, bisect_right
from collections import defaultdict
from decimal import Decimal

import pytest

from snapgraph import load_registry
from snapgraph.operators.sketches import QUANTILES, estimate_amount_quantiles
from snapgraph.plans.insights.queries import approx_network_size
from tests.brute_force import clean, items
from tests.helpers import make_df, collect_dicts, read_table_rows, collect_tuples


@pytest.mark.parametrize("data", ["sample_folder", "odd_folder"])
def test_approx_network_size_is_within_five_percent(request, spark, data):
    folder = request.getfixturevalue(data)
    exact = defaultdict(set)
    for row in read_table_rows(folder, "partnership_history"):
        upload_id, division = row["upload_id"], clean(row["division"])
        names = items(row["organizations"])
        exact[upload_id, "organizations"].update(names)
        exact[upload_id, "contacts"].update({clean(row["contact"])} - {None})
        exact[upload_id, "edges"].update(
            (division, name) for name in names if division is not None
        )
    estimates = collect_tuples(approx_network_size(spark, folder))
    seen = defaultdict(set)
    assert [row[:2] for row in estimates] == sorted(exact)
    for upload_id, measure, upload_estimate, cumulative_estimate in estimates:
        seen[measure] |= exact[upload_id, measure]
        assert upload_estimate == pytest.approx(
            len(exact[upload_id, measure]), rel=0.05
        )
        assert cumulative_estimate == pytest.approx(len(seen[measure]), rel=0.05)


def test_quantiles_are_input_amounts_within_rank_tolerance(spark):
    rng = random.Random(5)
    amounts = {
        "many": sorted(Decimal(rng.randrange(10**7)) / 100 for _ in range(30_000)),
        "huge": [Decimal(10**17 - n) / 100 for n in range(9, 0, -1)],
        "zero": [Decimal(0)],
    }
    rows = [
        (f'["{org_type}", "{org_type}"]', f"${x:,}")
        for org_type in amounts
        for x in amounts[org_type]
    ]
    rows += [("many", "TBD"), (None, "5"), ("unpriced", None)]
    export = make_df(spark, rows, "organization_types string, contract_amount string")
    actual = collect_dicts(
        estimate_amount_quantiles(load_registry(export.repartition(5)))
    )
    assert {row["organization_type"] for row in actual} == amounts.keys()
    for row in actual:
        values = amounts[row["organization_type"]]
        n = len(values)
        assert row["n_amounts"] == n
        assert (row["min_amount"], row["max_amount"]) == (values[0], values[-1])
        for name, quantile in QUANTILES.items():
            min_rank = bisect_left(values, row[name]) + 1
            max_rank = bisect_right(values, row[name])
            assert min_rank <= max_rank
            assert (
                min_rank - (0.01 * n + 1) <= quantile * n <= max_rank + (0.01 * n + 1)
            )
