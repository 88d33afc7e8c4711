"""One small test case per report, with expected rows computed by hand, independently of any SQL."""

from __future__ import annotations

import math
from datetime import date, datetime

import pytest

from tallyhouse.cli import find_queries
from tests.support import to_multiset, write_tables

QUERIES = find_queries()


def jan(day, year=2024):
    return date(year, 1, day)


def feb(day):
    return date(2024, 2, day)


def at(hour):
    return datetime(2024, 1, 5, hour)


def visits(*rows):
    """Prepend sequential IDs, starting at 1, to (product, date, amount, employee, shop) rows."""
    return [(visit_id, *row) for visit_id, row in enumerate(rows, 1)]


def version(version_id, pool, hour, launched=True, draws=1):
    return (
        version_id,
        launched,
        "retail",
        "pools",
        pool,
        "drawn",
        "{}",
        5,
        draws,
        at(hour),
    )


PRODUCT_NAMES = [(1, "tea"), (2, "salt"), (3, "rice"), (4, "oil"), (5, "tea")]
BANDS = [("small", 0, 1, 100), ("large", 50, 5, 300)]

# Tea has stock counts of 10, 4 and 6 units. Deliveries are 5 units at a unit cost of 2 before the
# first count, 5 units at 4 between the first two counts, and 10 units at 6 on the day of the third.
TEA_TABLES = {
    "product": [
        (1, "tea", 1, jan(10), 10, 5.0),
        (2, "tea", 1, jan(20), 4, 6.0),
        (3, "tea", 1, feb(9), 6, 7.0),
    ],
    "product_deliv": [
        (1, 1, 1, jan(5), 2.0, 5),
        (1, 2, 1, jan(15), 4.0, 5),
        (3, 1, 1, feb(9), 6.0, 10),
    ],
}

VERSION_LOG = [
    version(1, "a", 1),
    version(2, "a", 2),
    version(3, "a", 4, False),
    version(4, "b", 3, draws=None),
]

CASES = {
    "count_periods": (
        TEA_TABLES,
        [
            (1, 1, "tea", jan(10), 10, jan(20), 4, 10),
            (2, 1, "tea", jan(20), 4, feb(9), 6, 20),
            (3, 1, "tea", feb(9), 6, date(2099, 1, 1), None, None),
        ],
    ),
    "month_revenue_by_period": (
        TEA_TABLES,
        [
            (1, "tea", jan(1), 2, 0, 11 + 8, 55.0 + 48.0),
            (1, "tea", feb(1), 0, 1, None, None),
        ],
    ),
    "month_gross_margin": (TEA_TABLES, [(1, jan(1), 2, 103.0, 11 * 3 + 8 * 4.5, 34.0)]),
    "shop_operating_result": (
        {
            **TEA_TABLES,
            "shops": [(1, "", 10.0)],
            "market_bands": BANDS,
            "employers": [(1, "", 1, 20.0)],
        },
        [(1, jan(1), 34.0, 20.0, 100, -86.0)],
    ),
    "moving_average_cost": (
        TEA_TABLES,
        [(1, 5, 2.0), (2, 5, 40 / 15), (3, 10, (4 * 40 / 15 + 60) / 14)],
    ),
    "fifo_stock_value": (
        TEA_TABLES,
        [(1, 10, 5, 10.0, jan(5)), (2, 4, 4, 16.0, jan(15)), (3, 6, 6, 36.0, feb(9))],
    ),
    "month_end_stock": (
        TEA_TABLES,
        [
            (1, "tea", jan(31), jan(20), 4, 24.0, 11),
            (1, "tea", feb(29), feb(9), 6, 42.0, 20),
        ],
    ),
    "stock_cover_days": (TEA_TABLES, [(1, "tea", feb(9), 6, 19 / 30, 6 * 30 / 19)]),
    "replenishment_orders": (
        TEA_TABLES,
        [(1, "tea", math.ceil(28 * 19 / 30 - 6), 2, 4.0)],
    ),
    "stock_mart_latest_price": (
        TEA_TABLES,
        [
            (1, "tea", jan(10), 10, 50.0, 2.0, jan(5)),
            (1, "tea", jan(20), 4, 24.0, None, None),
            (1, "tea", feb(9), 6, 42.0, 6.0, feb(9)),
        ],
    ),
    "period_visit_reconciliation": (
        {
            **TEA_TABLES,
            "visits": visits(
                (1, jan(10), 9.0, 1, 1),
                (3, jan(20), 2.5, 1, 1),
                (1, jan(25), 9.0, 1, 2),
            ),
        },
        [(1, 2, 5, 11, 1, 2.5, False), (2, 3, 10, 8, 0, 0.0, True)],
    ),
    "purchase_price_changes": (
        TEA_TABLES,
        [(1, 1, "tea", feb(9), jan(5), 2.0, 6.0, 3.0)],
    ),
    "vendor_scorecard": (
        {**TEA_TABLES, "deliv_vendors": [(1, "Leaf", "IN")]},
        [
            (1, jan(1), "Leaf", "IN", 2, 1, 1, 15, 70.0, 70 / 30),
            (2, jan(1), None, None, 1, 1, 1, 5, 20.0, 2.0),
        ],
    ),
    "stockout_spells": (
        {
            "product": [
                (n, "tea", 1, jan(day), units)
                for n, (day, units) in enumerate(
                    [(1, 0), (3, 5), (3, -1), (8, 2), (9, 0)]
                )
            ]
        },
        [
            (1, "tea", jan(1), jan(3), 2, jan(8), 7),
            (1, "tea", jan(9), jan(9), 1, None, None),
        ],
    ),
    "price_elasticity": (
        {
            "product": [
                (day, "tea", 1, jan(day), 0, 2.0 ** (day % 3)) for day in range(1, 12)
            ],
            "product_deliv": [
                (day, 1, 1, jan(day + 1), 1.0, 16 // 4 ** (day % 3))
                for day in range(1, 11)
            ],
        },
        [("tea", 10, -2.0, math.log(16))],
    ),
    "abc_product_classes": (
        {
            "product": PRODUCT_NAMES,
            "visits": visits(
                (1, None, 5.0),
                (5, None, 3.0),
                (2, None, 1.5),
                (3, None, 0.5),
                (4, None, -1.0),
            ),
        },
        [
            ("tea", 800, 1, 800, "A"),
            ("salt", 150, 2, 950, "B"),
            ("rice", 50, 3, 1000, "C"),
        ],
    ),
    "top_products_per_shop_month": (
        {
            "product": PRODUCT_NAMES,
            "visits": visits(
                *[(product_id, jan(2), 1.0, 1, 7) for product_id in range(1, 7)]
            ),
        },
        [
            (7, jan(1), 1, "tea", 2, 0.4),
            (7, jan(1), 2, "oil", 1, 0.2),
            (7, jan(1), 3, "rice", 1, 0.2),
        ],
    ),
    "unusual_visits": (
        {
            "product": PRODUCT_NAMES,
            "visits": visits(
                *[
                    (1, None, amount)
                    for amount in [5.01, 5.0, -2.01, *[1.0] * 9, *[2.0] * 8]
                ]
            ),
        },
        [(1, "tea", 501, 100, 200, "high"), (3, "tea", -201, 100, 200, "low")],
    ),
    "daily_shop_visits": (
        {
            "visits": visits(
                (1, jan(1), 2.0, 1, 7), (1, jan(1), None, 1, 7), (1, jan(8), -1.0, 1, 7)
            )
        },
        [
            (7, jan(1), 2, 2.0, 2, 2, 2),
            *[(7, jan(day), 0, 0.0, 2, 2, 2) for day in range(2, 8)],
            (7, jan(8), 1, -1.0, 1, 3, 3),
        ],
    ),
    "employer_month_ranking": (
        {
            "employers": [(1, "", 7, 4.0), (2, "", 7, 0.0), (3, "", 7, 2.0)],
            "visits": visits(
                *[
                    (1, jan(day), 1.0, employer_id, 9)
                    for day, employer_id in [(1, 1), (1, 1), (1, 2), (2, 2), (3, 3)]
                ]
            ),
        },
        [
            (1, jan(1), 7, 2, 1, 2.0, 0.5, 1),
            (2, jan(1), 7, 2, 2, 2.0, None, 1),
            (3, jan(1), 7, 1, 1, 1.0, 0.5, 3),
        ],
    ),
    "shop_month_performance": (
        {
            "shops": [(7, "", 4.0)],
            "employers": [(1, "", 7), (2, "", 7)],
            "visits": visits(
                (1, jan(9, 2023), 8.0, 1, 7),
                (1, jan(9), 4.0, 1, 7),
                (1, feb(9), None, 1, 7),
            ),
        },
        [
            (7, jan(1, 2023), 1, 8.0, 4.0, 2.0, 0, 0),
            (7, jan(1), 1, 4.0, 2.0, 1.0, 0, 1),
            (7, feb(1), 1, 0.0, 0.0, 0.0, 1, 0),
        ],
    ),
    "shop_size_bands": (
        {
            "shops": [(1, "", 49.5), (2, "", 50.0), (3, "", -1.0)],
            "market_bands": BANDS,
            "employers": [(1, "", 2, 9.0)],
        },
        [
            (1, "small", 1, 100, 0, 0.0, -1),
            (2, "large", 5, 300, 1, 9.0, -4),
            (3, None, None, None, 0, 0.0, None),
        ],
    ),
    "visit_fact_table": (
        {
            **TEA_TABLES,
            "shops": [(7, "", 60.0, "Tver")],
            "market_bands": BANDS,
            "employers": [(2, "", 1, 1.0, 1, "till")],
            "visits": visits((1, jan(9), 3.0, 2, 7), (9, None, None, 9, 9)),
        },
        [
            (1, jan(1), jan(9), 3.0, 7, "Tver", "large", "till", "tea", 5.0),
            (2, None, None, None, 9, *[None] * 5),
        ],
    ),
    "visits_rollup": (
        {
            "shops": [(7, "", 1.0, "Tver")],
            "visits": visits((1, jan(9), 3.0, 2, 7), (4, None, 1.0, 2, 7)),
        },
        [
            ("chain", None, None, None, 2, 4.0, 1, 2),
            ("city", "Tver", None, None, 2, 4.0, 1, 2),
            ("shop", "Tver", 7, None, 2, 4.0, 1, 2),
            ("month", "Tver", 7, jan(1), 1, 3.0, 1, 1),
            ("month", "Tver", 7, None, 1, 1.0, 1, 1),
        ],
    ),
    "expected_salary": (
        {
            "employers": [
                (1, "", 1, 10.0, 0, "Till"),
                (2, "", 1, 14.0, 2, " till"),
                (3, "", 1, 30.0, 5, None),
                (4, "", 1, None, 6, ""),
                (5, "", 1, 0.0, 1, "yard"),
            ]
        },
        [
            (1, 10.0, 1.0),
            (2, 14.0, 1.0),
            (3, 30.0, 1.0),
            (4, 32.0, None),
            (5, None, None),
        ],
    ),
    "cross_shop_mismatch": (
        {
            "product": [(1, "tea", 1)],
            "employers": [(1, "", 2), (2, "", 3)],
            "visits": visits((1, None, None, 1, 2), (9, None, None, 2, 2)),
            "product_deliv": [(1, 1, 1, jan(1), 1.0, 4), (1, 1, 2, jan(1), 1.0, 5)],
        },
        [(1, 0, 0, 0, 1, 0, 0), (2, 2, 1, 1, 1, 1, 5)],
    ),
    "orphan_reference_audit": (
        {
            **TEA_TABLES,
            "shops": [(1,)],
            "visits": visits((9, None, None, None, 1), (8,), (9,)),
        },
        [
            ("employers", "shop_id", 0, 0, 0, 0, None),
            ("product", "shop_id", 3, 0, 0, 0, None),
            ("product_deliv", "product_id", 3, 0, 0, 0, None),
            ("product_deliv", "vendor_id", 3, 0, 3, 2, 1),
            ("product_deliv", "shop_id", 3, 0, 0, 0, None),
            ("visits", "product_id", 3, 0, 3, 2, 9),
            ("visits", "employer_id", 3, 3, 0, 0, None),
            ("visits", "shop_id", 3, 2, 0, 0, None),
        ],
    ),
    "product_name_variants": (
        {
            "product": [
                (1, "Green  tea"),
                (2, "green tea "),
                (3, "green tea "),
                (4, " "),
                (5, "salt"),
            ]
        },
        [
            ("Green  tea", "green tea", 1, 2, "green tea "),
            ("green tea ", "green tea", 2, 2, "green tea "),
            ("salt", "salt", 1, 1, "salt"),
        ],
    ),
    "lookup_name_suggestions": (
        {
            "product": PRODUCT_NAMES,
            "api_requests": [
                (1, at(1), "lookup", None, "Tea, sal,rice,coffee"),
                (2, at(1), "lookup", None, "sal"),
            ],
        },
        [("Tea", 1, "tea", 0), ("sal", 2, "salt", 1), ("coffee", 1, None, None)],
    ),
    "dump_warehouse_diff": (
        {
            "visits": visits(*[(1, jan(1), 5.0, 1, 1)] * 3),
            "dump_rows": [
                (line_no, "visits", f"{visit_id}\t1\t2024-01-01\t{amount}\t1\t1")
                for line_no, (visit_id, amount) in enumerate(
                    [(1, 6), (1, 5), (2, 6), (4, 5), (3, "five")]
                )
            ],
        },
        [
            ("visits", 1, 1, 1, 1),
            ("product", 0, 0, 0, 0),
            ("product_deliv", 0, 0, 0, 0),
        ],
    ),
    "increment_file_report": (
        {
            "visit_increments": [
                (1, at(1), "h\n1,2024-01-04,,,\n"),
                (2, at(1), "h\n1,2024-01-04,,,\n"),
                (3, at(1), "h\n,,,,\nx"),
                (4, at(1), "h"),
            ]
        },
        [
            (1, "accepted", 1, 0, None, 1, None),
            (2, "accepted", 1, 0, None, 1, 1),
            (3, "rejected", 2, 1, 3, 0, None),
            (4, "empty", 0, 0, None, 0, None),
        ],
    ),
    "latest_settings": (
        {"day_gen_visits_config": VERSION_LOG},
        [
            ("a", 3, False, 5, 1, at(4), 3, True),
            ("b", 4, True, 5, None, at(3), 1, False),
        ],
    ),
    "settings_history_intervals": (
        {"day_gen_visits_config": VERSION_LOG},
        [
            ("a", at(1), at(4), True, 5, 1, 2),
            ("a", at(4), None, False, 5, 1, 1),
            ("b", at(3), None, True, 5, None, 1),
        ],
    ),
    "increments_with_settings": (
        {
            "day_gen_visits_config": VERSION_LOG,
            "visit_increments": [(1, at(0)), (2, at(3))],
        },
        [(1, at(0), None, None, None, None), (2, at(3), 4, at(3), True, None)],
    ),
    "count_for_day": (
        {"day_gen_visits": [(1, jan(1), 5), (2, jan(1), 5)]},
        [(jan(1), 2, 1), (date(2024, 7, 1), 0, 0)],
    ),
}


def to_rounded_multiset(rows):
    return to_multiset(
        [round(value, 9) if isinstance(value, float) else value for value in row]
        for row in rows
    )


@pytest.mark.parametrize("name", CASES)
def test_query_matches_hand_computed_rows(spark, tmp_path, name):
    tables, expected = CASES[name]
    assert to_rounded_multiset(
        QUERIES[name](spark, write_tables(tmp_path, **tables)).collect()
    ) == to_rounded_multiset(expected)
