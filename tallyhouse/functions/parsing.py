"""Strict parsers for string columns. Each returns null for invalid input.

Spark's casts alone are too lenient: they accept ``" 5"``, ``"NaN"``, ``"1d"`` or ``"2024"``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER_PATTERN = r"-?[0-9]+"
_NUMBER_PATTERN = r"-?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"
_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_UNPADDED_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}"

_PATTERNS_BY_TYPE = {
    "smallint": _INTEGER_PATTERN,
    "int": _INTEGER_PATTERN,
    "bigint": _INTEGER_PATTERN,
    "float": _NUMBER_PATTERN,
    "double": _NUMBER_PATTERN,
    "date": _DATE_PATTERN,
}

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _matches_fully(text: Column, pattern: str) -> Column:
    return F.regexp_like(text, F.lit(rf"\A{pattern}\z"))


def parse_value(text: Column, data_type: str) -> Column:
    """Parse ``text`` as ``data_type``.

    Numbers must fit the type's range and dates must be valid YYYY-MM-DD. Strings pass through unchanged.
    """
    if data_type == "string":
        return text
    value = text.try_cast(data_type)
    if data_type in ("float", "double"):
        value = F.when(F.abs(value) < float("inf"), value)
    return F.when(_matches_fully(text, _PATTERNS_BY_TYPE[data_type]), value)


def parse_date(text: Column) -> Column:
    """Parse a year-month-day date, with optional zero padding of the month and day."""
    return F.when(_matches_fully(text, _UNPADDED_DATE_PATTERN), text.try_cast("date"))


def parse_record(
    raw_values: Sequence[Column], column_types: Mapping[str, str]
) -> Column:
    """Parse one raw string per column into a struct with the given field names and types."""
    fields = zip(raw_values, column_types.items(), strict=True)
    return F.struct(
        *[
            parse_value(text, data_type).alias(name)
            for text, (name, data_type) in fields
        ]
    )


def has_parse_error(
    raw_values: Sequence[Column], record: Column, column_types: Mapping[str, str]
) -> Column:
    """Check whether ``parse_record`` returned null for any non-null input value."""
    fields = zip(raw_values, column_types.items(), strict=True)
    error_conditions = [
        F.isnotnull(text) & F.isnull(record[name])
        for text, (name, data_type) in fields
        if data_type != "string"
    ]
    return reduce(or_, error_conditions, F.lit(False))


def parse_json(text: Column, schema: str) -> Column:
    """Parse JSON like ``from_json``, but reject non-standard syntax and trailing content.

    ``from_json`` ignores anything after the first value. To detect this, the text is wrapped in an
    array with its own hash appended as a sentinel. The sentinel is the second element only if the
    text is exactly one JSON value.
    """
    sentinel = F.xxhash64(text).cast("string")
    wrapped = F.concat(F.lit("["), text, F.lit(","), sentinel, F.lit("]"))
    is_single_value = F.get_json_object(wrapped, "$[1]") == sentinel
    return F.when(is_single_value, F.from_json(text, schema, _STRICT_JSON_OPTIONS))
