"""Run queries on supplied, edge-case and empty tables, checking against SQL definitions where available."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from tallyhouse.cli import find_queries
from tallyhouse.definitions import find_definition_files
from tallyhouse.operators.joins import BROADCAST_BYTES_SETTING
from tallyhouse.operators.skew import HOT_ROWS_SETTING
from tests.support import assert_matches_definition, assert_scalable, inspecting

QUERIES = find_queries()
QUERIES_WITH_DEFINITIONS = [name for name in QUERIES if name in find_definition_files()]

# Force the edge-case tables through the large-data code paths: hot key handling and no broadcast joins.
LARGE_DATA_SETTINGS = {
    HOT_ROWS_SETTING: "6",
    BROADCAST_BYTES_SETTING: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "16",
}

CASES = [
    *[(name, "small_dir", "as_is") for name in QUERIES_WITH_DEFINITIONS],
    *[
        (name, tables, "as_is")
        for tables in ("odd_dir", "empty_dir")
        for name in QUERIES
    ],
    *[(name, "odd_dir", "as_if_large") for name in QUERIES_WITH_DEFINITIONS],
]


@pytest.fixture(scope="module")
def outcomes(request, spark):
    """Yield a future per selected case. Cases run concurrently because a small query leaves most cores idle."""
    sessions = {"as_is": spark, "as_if_large": spark.newSession()}
    for setting, value in LARGE_DATA_SETTINGS.items():
        sessions["as_if_large"].conf.set(setting, value)

    def run_query(name, data_dir, session_name):
        result_df = QUERIES[name](sessions[session_name], data_dir)
        assert_scalable(result_df)
        return result_df.toArrow()

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.function is test_query
    ]
    with inspecting(spark, assert_scalable), ThreadPoolExecutor(
        max_workers=5
    ) as executor:
        yield {
            (case["name"], case["tables"], case["session"]): executor.submit(
                run_query,
                case["name"],
                request.getfixturevalue(case["tables"]),
                case["session"],
            )
            for case in selected_cases
        }
        executor.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("name", "tables", "session"), CASES)
def test_query(request, outcomes, name, tables, session):
    actual = outcomes[name, tables, session].result()
    if name in QUERIES_WITH_DEFINITIONS:
        assert_matches_definition(actual, name, request.getfixturevalue(tables))


def test_detects_cross_join_upstream_of_table_write(spark, odd_dir, monkeypatch):
    def cross_join_deliveries(stock_counts_df, deliveries_df):
        return stock_counts_df.crossJoin(deliveries_df.drop("shop_id"))

    monkeypatch.setattr(
        "tallyhouse.plans.marts.stock.prior_deliveries", cross_join_deliveries
    )
    with inspecting(spark, assert_scalable), pytest.raises(
        AssertionError, match="NestedLoop|Cartesian"
    ):
        QUERIES["dm_revizion"](spark, odd_dir)
