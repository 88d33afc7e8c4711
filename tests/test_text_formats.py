"""Tests for parsing values, JSON batches, CSV files and dump lines. The malformed inputs are synthetic."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import functions as F

from tallyhouse.functions.parsing import parse_date, parse_value
from tallyhouse.plans.loading.dump import validate_dump
from tallyhouse.schemas import DUMP_LINES, VISIT_FIELDS
from tallyhouse.sources.csv_batches import parse_csv_batches
from tallyhouse.sources.json_batches import parse_json_batches
from tests.support import create_df

DAY = date(2024, 2, 29)
VISIT = (1, DAY, 2.5, 3, 4)
NULL_VISIT = (None,) * 5


def parse_texts(spark, parser, texts):
    rows = parser(
        create_df(spark, "text string", zip(texts)), "text", VISIT_FIELDS
    ).collect()
    return {row.text: row.reason or row.records for row in rows}


@pytest.mark.parametrize(
    ("data_type", "accepted", "refused"),
    [
        (
            "bigint",
            {"007": 7, "-0": 0, "9223372036854775807": 2**63 - 1},
            ["", " 1", "1\n", "+1", "1.0", "1e2", "1L", "٣", "9223372036854775808"],
        ),
        ("smallint", {"-32768": -32768}, ["32768"]),
        (
            "double",
            {"5": 5.0, "-.5": -0.5, "5.": 5.0, "1E+2": 100.0},
            ["1,5", "NaN", "Infinity", "1e999", "1d", "0x1p3", ".", "e1"],
        ),
        ("float", {"0.5": 0.5}, ["1e39"]),
        (
            "date",
            {"2024-02-29": DAY},
            [
                "2023-02-29",
                "2024-2-29",
                "2024",
                "0000-01-01",
                "2024-02-29T00:00",
                "29.02.2024",
            ],
        ),
    ],
)
def test_values_are_parsed_strictly(spark, data_type, accepted, refused):
    input_df = create_df(spark, "text string", zip([*accepted, *refused]))
    parsed_df = input_df.select("text", parse_value(F.col("text"), data_type))
    assert dict(parsed_df.collect()) == {**accepted, **dict.fromkeys(refused)}


def test_lookup_date_does_not_require_zero_padding(spark):
    expected = {
        "2024-2-29": DAY,
        "2024-02-29": DAY,
        "24-2-29": None,
        "2024-2-29 ": None,
    }
    input_df = create_df(spark, "text string", zip(expected))
    assert (
        dict(input_df.select("text", parse_date(F.col("text"))).collect()) == expected
    )


def test_json_batches(spark):
    record = "'product_id': 1, 'visit_date': '2024-02-29', 'line_size': '2.5', 'employer_id': '3'"
    malformed_payloads = [
        "",
        "{}",
        "null",
        "[1]",
        "[null]",
        "[[]]",
        "[{},]",
        "[{}",
        "[] []",
        "[],[]] x",
    ]
    invalid_values = ["1.5", "true", '""', "[4]", '"4 "', "9223372036854775808"]
    expected = {
        f"\n [{{{record}, 'shop_id': 4, 'note': {{'a': []}}}}]\r\n": [VISIT],
        f"[{{'shop_id': 'x', {record}, 'shop_id': 4}}, {{}}]": [VISIT, NULL_VISIT],
        '[{"SHOP_ID": 4, "line_size": null}]': [NULL_VISIT],
        "[]": [],
        None: "no_payload",
        '[{"note": "it\'s"}]': "not_an_array_of_objects",
        '[{"line_size": NaN}]': "not_an_array_of_objects",
        **dict.fromkeys(malformed_payloads, "not_an_array_of_objects"),
        **{f'[{{}}, {{"shop_id": {value}}}]': "bad_value" for value in invalid_values},
    }
    assert parse_texts(spark, parse_json_batches, expected) == expected


def test_csv_batches(spark):
    line = "1,2024-02-29,2.5,3,4"
    expected = {
        f"header\n{line}": [VISIT],
        f'{line}\r\n"1","2024-02-29",2.5,3,"4"\r\n,"",,,\r\n': [VISIT, NULL_VISIT],
        f"\n{line}\n": [VISIT],
        **dict.fromkeys([None, "", "\n", "header", "header\r\n"], []),
        f"header\n{line}\n\n": "bad line 3",
        f"header\n{line},\n{line}": "bad line 2",
        f"header\n{line}\n1,2024-02-29,2.5": "bad line 3",
        'header\n1,2024-02-29,"2,5",3': "bad line 2",
        'header\n1,2024-02-29,"2"5,3,4': "bad line 2",
    }
    assert parse_texts(spark, parse_csv_batches, expected) == expected


def test_dump_validation_reports_first_error_per_line(spark):
    cases = [
        ("shops", "1\t" + "я" * 51 + "\t5\t", "too_long"),
        ("shops", "1\t" + "🍓" * 50 + "\t\\N\t", None),
        ("shops", "01\tимя\t5\tгород", "repeated_key"),
        ("deliv_vendors", "1\tимя\t\\N\t5", None),
        ("deliv_vendors", "2\tимя\t\\N\t2147483648", "bad_value"),
        ("shops", "\\N\t" + "я" * 51 + "\t5\t", "null_required"),
        ("shops", "\\N\tимя\t\tгород", "bad_value"),
        ("employers", "1\t\\N\t1\t1\t1\t", "null_required"),
        ("shops", "x\tимя\t5", "field_count"),
        ("shops", None, "field_count"),
        ("Shops", None, "unknown_table"),
        (None, "1", "unknown_table"),
    ]
    lines_df = create_df(
        spark,
        DUMP_LINES,
        [(n, table, text) for n, (table, text, _) in enumerate(cases)],
    )
    reasons = [
        row.reason for row in validate_dump(lines_df).orderBy("line_no").collect()
    ]
    assert reasons == [reason for _, _, reason in cases]
