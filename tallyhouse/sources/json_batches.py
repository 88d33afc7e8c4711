"""Parse JSON batches: arrays of flat records, each accepted or rejected as a whole."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.parsing import has_parse_error, parse_json, parse_record


def normalize_payload(payload: Column | str) -> Column:
    """Replace single quotes with double quotes and trim surrounding whitespace."""
    return F.btrim(F.replace(payload, F.lit("'"), F.lit('"')), F.lit(" \t\r\n"))


def parse_json_batches(
    rows: DataFrame, payload: str, columns: Mapping[str, str]
) -> DataFrame:
    """Parse the ``payload`` column, adding a typed ``records`` array and a rejection ``reason``.

    Missing keys become null, unknown keys are ignored and quoted numbers are cast. Any other error
    rejects the batch: ``records`` is null and ``reason`` identifies the error.
    """

    def get_raw_values(raw: Column) -> list[Column]:
        return [raw[name] for name in columns]

    json_text = normalize_payload(payload)
    raw_schema = f"array<struct<{', '.join(f'{name}: string' for name in columns)}>>"
    parse_errors = F.zip_with(
        "_raw",
        "_typed",
        lambda raw, typed: has_parse_error(get_raw_values(raw), typed, columns),
    )
    reason = (
        F.when(F.isnull(payload), "no_payload")
        .when(
            F.expr("_raw IS NULL OR exists(_raw, r -> r IS NULL)"),
            "not_an_array_of_objects",
        )
        .when(F.array_contains(parse_errors, True), "bad_value")
    )
    return (
        rows.withColumn(
            "_raw", F.when(json_text.startswith("["), parse_json(json_text, raw_schema))
        )
        .withColumn(
            "_typed",
            F.transform("_raw", lambda raw: parse_record(get_raw_values(raw), columns)),
        )
        .withColumn("reason", reason)
        .withColumn("records", F.expr("IF(reason IS NULL, _typed, NULL)"))
        .drop("_raw", "_typed")
    )
