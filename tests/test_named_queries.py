"""Run every named query on sample, edge-case and empty tables and compare it with its SQL version.

Queries that cannot be expressed in SQL are checked against brute force in the other test modules.
"""

from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import DataFrameWriter

from snapgraph.plans.catalog import named_queries, sql_statements
from tests.helpers import (
    CLUSTER_LIKE_SETTINGS,
    assert_same_rows,
    find_unscalable_operators,
    get_physical_plan,
    collect_dicts,
    run_sql,
)

QUERIES = named_queries()
STATEMENTS = sql_statements()

SETTINGS = {
    "sample": {},
    "odd": {
        **CLUSTER_LIKE_SETTINGS,
        "spark.sql.session.timeZone": "America/Los_Angeles",
    },
    "empty": {},
}


@pytest.fixture(scope="module")
def written_plans(spark):
    """Record the physical plan of each Parquet write, including intermediate ones, by test case."""
    plans = defaultdict(list)
    original_parquet = DataFrameWriter.parquet

    def record_and_write(writer, *args, **kwargs):
        plans[spark.sparkContext.getLocalProperty("case")].append(
            get_physical_plan(writer._df)
        )
        original_parquet(writer, *args, **kwargs)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", record_and_write)
        yield plans


@pytest.fixture(scope="module")
def runs(request, spark, written_plans):
    """Run the selected cases concurrently, since each uses only one core on small tables."""

    def run_query(dataset, folder, name):
        session = spark.newSession()
        for key, value in SETTINGS[dataset].items():
            session.conf.set(key, value)
        spark.sparkContext.setLocalProperty("case", dataset + name)
        result_df = QUERIES[name](session, folder)
        return collect_dicts(result_df), [
            *written_plans[dataset + name],
            get_physical_plan(result_df),
        ]

    cases = [
        (item.callspec.params["data"], item.callspec.params["name"])
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {
            (dataset, name): pool.submit(
                run_query, dataset, request.getfixturevalue(f"{dataset}_folder"), name
            )
            for dataset, name in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", SETTINGS)
@pytest.mark.parametrize("name", QUERIES)
def test_named_query(request, runs, name, data):
    rows, plans = runs[data, name].result()
    assert [
        operator for plan in plans for operator in find_unscalable_operators(plan)
    ] == []
    if name in STATEMENTS:
        assert_same_rows(
            rows, run_sql(request.getfixturevalue(f"{data}_folder"), STATEMENTS[name])
        )
    elif data == "empty":
        assert rows == []
    if data == "sample":
        assert rows
