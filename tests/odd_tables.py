"""Small edge-case tables with nulls, ties, orphaned foreign keys and hot keys.

All data is synthetic, including the deliberately corrupted JSON, CSV and dump text.
"""

from __future__ import annotations

import json
from datetime import date, datetime, timedelta
from decimal import Decimal
from random import Random

from tallyhouse.plans.pool.spec import DEFAULT_SPEC_JSON
from tallyhouse.schemas import VISIT_FIELDS

LARGE_ID = 2**62 + 1
SHOP_IDS = [1, 1, 1, 2, 3, -4, LARGE_ID, 99, None]
NAMES = ["Сахар"] * 8 + [
    *[
        "сахар",
        "Сахар ",
        "Сахарр",
        "Красный лук",
        "Красныйлук",
        "Красный\tлук",
        "Красный лак",
    ],
    *["Йогурт", "И\u0306огурт", "Йогурт🍓", "Йогурт🍒", "Чай.", "O'Чай", "", " ", None],
]
DAYS = [
    date(2023, 1, 31) + timedelta(days)
    for days in (0, 1, 1, 9, 28, 29, 60, 200, 365, 394, 430)
]
PRICES = [0.0, 0.5, 1.5, 2.5, 2.5, 7.25, 300.0, -3.5, None]

# 02:30 on this date falls in New York's daylight saving time gap.
TIMES = [
    datetime(2024, 3, 10, hour, 30, 0, micro)
    for hour in (1, 2, 3, 23)
    for micro in (0, 1)
]

SPECS = [
    DEFAULT_SPEC_JSON,
    json.dumps(json.loads(DEFAULT_SPEC_JSON), indent=2, sort_keys=True),
    '{"shops": {"id": {"type": "extra"}, "City": {"note": 1}}, "product": {}}',
    '{"a_b": {"c": {}}, "a": {"b_c": {}}}',
    *[
        '{"shops": {"id": 5}}',
        '{"shops": null}',
        '{"shops": []}',
        "{}",
        "[]",
        "{} x",
        "{",
        "",
    ],
]


def generate_edge_case_tables(seed: int) -> dict[str, list]:
    rng = Random(seed)
    choice = rng.choice
    stock_counts = [
        (n, choice(NAMES), choice(SHOP_IDS), choice([*DAYS, None]))
        + (
            choice([0, 0, -2, 1, 3, 8, 40, 10**9, None]),
            choice(PRICES),
            choice([0.1, 5.0, None]),
        )
        for n in [*range(1, 200), LARGE_ID]
    ]

    stock_counts[0] = (1, "Сахар", 1, DAYS[6], 8, 2.5, 0.1)

    def make_product_shop_key() -> tuple:
        stock_count = choice(
            [choice(stock_counts), choice(stock_counts), stock_counts[0]]
        )
        return choice([stock_count[0]] * 9 + [777]), choice(
            [stock_count[2] or 1] * 9 + [2]
        )

    def make_delivery_key() -> tuple:
        product_id, shop_id = make_product_shop_key()
        return (
            product_id,
            choice([1, 1, 2, 55]),
            shop_id,
            choice(DAYS) - timedelta(choice([0, 0, 3])),
        )

    def make_visit() -> tuple:
        product_id, shop_id = make_product_shop_key()
        amount = choice(
            [0.0, 0.005, 0.125, 1.0, 1.005, 1.1, 1.2, -0.125, 1e7, 0.1 + 0.2]
        )
        fields = (
            product_id,
            choice(DAYS),
            amount,
            choice([1, 1, 2, 3, 4, 5, 66]),
            shop_id,
        )
        return tuple(None if rng.random() < 0.05 else field for field in fields)

    common_visits = [make_visit() for _ in range(12)]
    tables = {
        "shops": [
            (1, "Первый", 50.0, "Тверь"),
            (2, None, 49.5, "тверь"),
            (3, "", None, None),
            (-4, "я" * 51, -1.0, "Тверь"),
            (5, "Пустой", 0.0, ""),
            (LARGE_ID, "Большой", 9000.0, None),
        ],
        "market_bands": [
            ("б", 50, 5, Decimal("20.50")),
            ("Б", 50, None, None),
            ("малый", 0, 1, Decimal("1.00")),
            ("без порога", None, 9, Decimal("9.00")),
        ],
        "employers": [
            (
                n,
                choice(["Имя ", "", "я" * 100]),
                choice(SHOP_IDS),
                choice([0.0, 10.0, 25.5, 90.0, None]),
            )
            + (choice([0, 3, 7, None]), choice(["Касса", " касса ", "склад", "", None]))
            for n in [*range(1, 30), LARGE_ID]
        ],
        "deliv_vendors": [(1, 'ООО "А, Б"', "Россия", 3), (2, None, None, None)],
        "product": stock_counts,
        "product_deliv": [
            (*key, choice(PRICES), choice([1, 2, 5, 30, 0, -3, None]))
            for key in sorted({make_delivery_key() for _ in range(600)})
        ],
        "visits": [
            (-1,),
            *[
                (
                    2 * n,
                    *choice(
                        [
                            make_visit(),
                            make_visit(),
                            choice(common_visits),
                            common_visits[0],
                        ]
                    ),
                )
                for n in range(500)
            ],
        ],
        "day_gen_visits": [
            (
                n,
                choice([*DAYS[:2], None]),
                choice([1, 1, 1, 2, 3, None]),
                choice(PRICES),
                *make_product_shop_key(),
            )
            for n in range(1, 120, 2)
        ],
        "day_gen_visits_config": [
            (
                n,
                choice([True, True, False]),
                choice("ab"),
                choice("cd"),
                choice("ppppP"),
                "drawn",
            )
            + (
                choice(SPECS),
                choice([2, 2, -1]),
                choice([None, 0, 2, 2]),
                choice(TIMES[1:5]),
            )
            for n in range(1, 50)
        ]
        + [(50, True, "a", "c", "../q", "drawn", DEFAULT_SPEC_JSON, 2, 3, TIMES[5])],
    }
    return {
        **tables,
        "api_requests": [_make_request(n, rng, common_visits) for n in range(1, 300)],
        "visit_increments": [
            (n, choice(TIMES), _make_csv_text(rng, common_visits)) for n in range(1, 60)
        ],
        "dump_rows": [(n, *_make_dump_line(rng, tables)) for n in range(1, 400)],
    }


def _make_request(request_id: int, rng: Random, visits: list[tuple]) -> dict:
    choice = rng.choice
    route = choice(
        ["insert", "insert", "delete", "lookup", "lookup", "patch", "patch", "Insert"]
    )
    records = [
        dict(zip(VISIT_FIELDS, choice(visits))) for _ in range(choice([0, 1, 1, 3]))
    ]
    payload = json.dumps(records, default=str)
    malformed_payloads = [
        None,
        "",
        payload[:-1],
        payload + "]",
        "{}",
        "[null]",
        '[{"shop_id": 1.5}]',
    ]
    dates = [*map(str, DAYS), "2023-2-1", "2023-02-30", "01.02.2023", "", None]
    return {
        "request_id": request_id,
        "received_at": choice(TIMES),
        "route": route,
        "visits_data": choice(
            [payload, payload, payload.replace('"', "'"), choice(malformed_payloads)]
        ),
        "products_text": choice([",", ", ", "!,"]).join(
            choice(NAMES) or "" for _ in range(3)
        )
        + choice(["", "", "а"]),
        "start_date": choice([*dates, "1900-01-01", "1900-01-01"]),
        "end_date": choice([*dates, "9999-12-31", "9999-12-31"]),
        "day_gen_store": choice(["p", "p", "p", "P", "../q", "unknown", None]),
        "launched": choice(["True", "False", "true", None, None]),
        "gen_records": choice(
            ["7", "-32768", "007", "32768", "+1", "1.0", None, None, None]
        ),
    }


def _make_csv_text(rng: Random, visits: list[tuple]) -> str | None:
    choice = rng.choice
    field_template = choice(["{}", '"{}"'])
    lines = [
        ",".join(
            "" if field is None else field_template.format(field)
            for field in choice(visits[:3])
        )
        for _ in range(choice([0, 1, 1, 4]))
    ]
    lines += choice(
        [
            [],
            [],
            [],
            [",,,,"],
            [""],
            ["1,2023-02-30,1,1,1"],
            ["1,,1,5,1,1"],
            ["1, ,1,1,1"],
        ]
    )
    line_break = choice(["\n", "\r\n"])
    text = line_break.join(["any header", *lines]) + choice(["", line_break])
    return choice([text] * 10 + ["", None])


def _make_dump_line(rng: Random, tables: dict[str, list]) -> tuple:
    choice = rng.choice
    table_name = choice(
        ["shops", "employers", "deliv_vendors", "product", "visits"]
        + ["product_deliv"] * 4
    )
    fields = [
        r"\N" if field is None else str(field)
        for field in choice(tables[table_name][:60])
    ]
    if rng.random() < 0.7:
        replacements = [
            "7",
            "07",
            "1",
            "2.50",
            "1e2",
            "1e39",
            r"\N",
            "",
            "x" * 51,
            "2023-01-01",
        ]
        fields[rng.randrange(len(fields))] = choice(replacements)
    line = "\t".join(fields)
    return choice([table_name] * 15 + [table_name.upper(), None]), choice(
        [line] * 15 + [line + "\t", None]
    )
