"""Tests for the data marts and their lookups, using a hand-computed example and larger datasets."""

from __future__ import annotations

import json
from collections import defaultdict
from datetime import date, datetime

import pytest

from tallyhouse.definitions import load_sql_definition
from tallyhouse.plans.inventory.sales import compute_monthly_revenue
from tallyhouse.plans.lookups.replies import (
    find_stock,
    build_json_replies,
    lookup_revizion,
    build_paged_replies,
)
from tallyhouse.plans.marts.late_changes import apply_late_deliveries
from tallyhouse.plans.marts.profit import (
    INFO_UNKNOWN,
    PROFIT_MART,
    profit_mart,
    refresh_profit_mart,
)
from tallyhouse.plans.marts.stock import (
    OVERFLOW_GROUPS,
    STOCK_MART,
    dm_revizion,
    refresh_stock_mart,
    stock_mart,
)
from tallyhouse.plans.reports.fact_table import VISIT_FACTS, publish_visit_facts
from tallyhouse.schemas import (
    DELIVERIES,
    DUMP_LINES,
    MARKET_BANDS,
    REQUESTS,
    STOCK_COUNTS,
    VISITS,
)
from tallyhouse.sources.tables import read_table
from tallyhouse.sources.warehouse import create_scratch_warehouse
from tests.support import (
    to_multiset,
    create_df,
    get_physical_plan,
    run_sql,
    session_settings,
)

JANUARY = date(2022, 1, 10)
FEBRUARY = date(2022, 2, 10)


@pytest.fixture
def tables(spark):
    stock_counts = [
        (1, "Огурцы", 1, JANUARY, 10, 2.25),
        (2, "Огурцы", 1, FEBRUARY, 4, 3.5),
        (3, "Красный лук", 1, JANUARY, 1, 2.5),
        (4, "Сельдь", 2, JANUARY, 7, 9.0),
        (5, "Соль", 2, JANUARY, None, 1.0),
    ]
    deliveries = [
        (1, 1, 1, date(2022, 1, 1), 3.5, 5),
        (1, 1, 1, JANUARY, 1.0, 6),
        (1, 2, 1, date(2022, 1, 20), 9.0, 3),
        (2, 1, 1, FEBRUARY, 2.5, 8),
        (3, 1, 1, date(2022, 1, 5), 0.5, 2),
        (4, 1, 1, date(2022, 1, 5), 5.0, 9),
        (5, 1, 2, date(2022, 1, 5), None, 1),
    ]
    return create_df(spark, STOCK_COUNTS, stock_counts), create_df(
        spark, DELIVERIES, deliveries
    )


def test_stock_mart_sums_stock_count_once_per_delivery_and_rounds_half_to_even(tables):
    assert to_multiset(stock_mart(*tables)) == to_multiset(
        [
            (1, "Огурцы", JANUARY, 20, 45, 4),
            (1, "Огурцы", FEBRUARY, 4, 14, 2),
            (1, "Красный лук", JANUARY, 1, 2, 0),
            (2, "Соль", JANUARY, None, None, None),
        ]
    )


def test_profit_requires_chained_stock_counts(tables):
    unchained = profit_mart(*tables, chain_by_name=False)
    assert to_multiset(unchained, "month_profit", "info") == {(-1, INFO_UNKNOWN): 5}
    chained = profit_mart(*tables)
    assert to_multiset(chained, "month_profit", "info") == {
        (-1, INFO_UNKNOWN): 4,
        (47.25, "Ok"): 1,
    }
    assert to_multiset(compute_monthly_revenue(*tables), "revenue") == {
        (None,): 4,
        (38.25,): 1,
    }


def test_lookup_statuses(spark, tables):
    cases = [
        ("Огурцы, Сельдь", "2021-12-30", "2024-12-31", "ok", 2),
        ("Огурцы!, Огурцы", "2022-1-10", "2022-02-10", "ok", 1),
        ("Красный лук", "2021-12-30", "2024-12-31", "no_data", 0),
        ("Огурцы", "2022-01-10", "2022-01-10", "no_data", 0),
        # Synthetic SQL injection attempt; it must be treated as a literal product name.
        ("') OR 1=1 --", "2021-12-30", "2024-12-31", "no_data", 0),
        ("Огурцы", "2026-12-30", "2024-12-31", "start_after_end", 0),
        ("Огурцы", "30.12.2021", "2024-12-31", "bad_date", 0),
        ("Огурцы", None, "never", "missing_field", 0),
    ]
    requests = [
        (n, datetime(2024, 1, 1), "lookup", None, *case[:3])
        for n, case in enumerate(cases)
    ]
    responses = build_json_replies(
        create_df(spark, REQUESTS, requests), stock_mart(*tables)
    )
    expected = [(n, *case[3:]) for n, case in enumerate(cases)]
    assert to_multiset(responses, "request_id", "status", "row_count") == to_multiset(
        expected
    )


def get_expected_responses(data_dir):
    responses = defaultdict(list)
    for row in run_sql(data_dir, load_sql_definition("lookup_matches")).to_pylist():
        matches = responses[row.pop("request_id"), row.pop("status")]
        if row["shop_id"] is not None:
            matches.append({**row, "revizion_date": str(row["revizion_date"])})
    return {
        request: sort_in_page_order(matches) for request, matches in responses.items()
    }


def sort_in_page_order(matches):
    return sorted(
        matches, key=lambda m: (m["product_name"], m["revizion_date"], m["shop_id"])
    )


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_response_contains_all_matches_and_preserves_nulls(request, spark, folder):
    data_dir = request.getfixturevalue(folder)
    actual = {}
    for request_id, status, row_count, response in lookup_revizion(
        spark, data_dir
    ).collect():
        assert (response is None) == (status != "ok")
        actual[request_id, status] = sort_in_page_order(json.loads(response or "[]"))
        assert row_count == len(actual[request_id, status])
    assert actual == get_expected_responses(data_dir)


def test_concatenated_pages_match_full_response(spark, odd_dir, small_blocks):
    pages = build_paged_replies(
        read_table(spark, odd_dir, REQUESTS), dm_revizion(spark, odd_dir), 4
    )
    actual = defaultdict(list)
    for page in pages.orderBy("request_id", "page_no").collect():
        assert page.row_count == 4 or page.page_no == page.pages
        actual[page.request_id, page.status] += json.loads(page.reply or "[]")
    assert actual == get_expected_responses(odd_dir)


def test_single_lookup_uses_predicate_pushdown(spark, tiny_dir):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_physical_plan(
            find_stock(dm_revizion(spark, tiny_dir), ["a", "b"], JANUARY, FEBRUARY)
        )
    assert "In(product_name, [a,b])" in plan
    assert "LessThan(revizion_date,2022-02-10)" in plan


def test_incremental_mart_update_matches_full_rebuild(spark, odd_dir):
    warehouse = create_scratch_warehouse(spark, odd_dir, STOCK_COUNTS, DELIVERIES)
    with warehouse.transaction() as tx:
        refresh_stock_mart(tx)
        refresh_profit_mart(tx)
    with warehouse.transaction() as tx:
        assert not apply_late_deliveries(
            tx, read_table(spark, odd_dir, DUMP_LINES)
        ).isEmpty()
    rebuilt = stock_mart(warehouse.read(STOCK_COUNTS), warehouse.read(DELIVERIES))
    assert to_multiset(warehouse.read(STOCK_MART)) == to_multiset(rebuilt)
    rebuilt = profit_mart(warehouse.read(STOCK_COUNTS), warehouse.read(DELIVERIES))
    assert to_multiset(warehouse.read(PROFIT_MART)) == to_multiset(
        rebuilt.drop("scored_rows")
    )


def test_bigint_overflow_is_quarantined_until_corrected(spark, warehouse):
    def refresh_with_price(price):
        with warehouse.transaction() as tx:
            tx.replace(
                STOCK_COUNTS,
                create_df(spark, STOCK_COUNTS, [(1, "Соль", 1, JANUARY, 2, price)]),
            )
            tx.replace(
                DELIVERIES, create_df(spark, DELIVERIES, [(1, 1, 1, JANUARY, 3.0, 1)])
            )
            refresh_stock_mart(tx)
        return to_multiset(tx.read(STOCK_MART), "total_value"), to_multiset(
            tx.read(OVERFLOW_GROUPS), "excess.total_value"
        )

    assert refresh_with_price(1e30) == (to_multiset([(None,)]), to_multiset([(2e30,)]))
    assert refresh_with_price(4.0) == (to_multiset([(8,)]), {})


def test_fact_table_publish_overwrites_only_target_month(spark, warehouse):
    def publish(visits, month=None):
        with warehouse.transaction() as tx:
            tx.replace(VISITS, create_df(spark, VISITS, visits))
            publish_visit_facts(tx, create_df(spark, MARKET_BANDS), month)
        return sorted(row.id for row in warehouse.read(VISIT_FACTS).collect())

    assert publish([(1, 1, JANUARY), (2, 1, FEBRUARY), (3, 1, None)]) == [1, 2, 3]
    new_visits = [(4, 1, JANUARY), (5, 1, date(2022, 2, 28))]
    assert publish(new_visits, month=FEBRUARY) == [1, 3, 5]
    assert publish(new_visits) == [4, 5]
