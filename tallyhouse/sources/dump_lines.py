"""Parse text dumps in which each line is one tab-separated, unquoted row of a named table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.parsing import has_parse_error, parse_record
from tallyhouse.operators.constraints import first_row_violation
from tallyhouse.operators.ranking import latest_per_key
from tallyhouse.schemas import DUMP_LINES, RETAIL_TABLES, Table
from tallyhouse.sources.tables import repartition_to_cores

NULL_MARKER = r"\N"


def parse_dump(lines: DataFrame, tables: Sequence[Table] = RETAIL_TABLES) -> DataFrame:
    """Parse and validate the lines of all ``tables`` in a single pass.

    Adds one struct column per table, named after it and populated only for that table's lines.
    Also adds ``reason``: null for a valid line, otherwise the first of ``unknown_table``,
    ``field_count``, ``bad_value``, ``null_required`` and ``too_long`` that applies.
    """
    max_field_count = max(len(table.columns) for table in tables)
    fields = {
        f"_text{index}": F.nullif(F.get("_fields", index), F.lit(NULL_MARKER))
        for index in range(max_field_count)
    }
    raw_values = [F.col(name) for name in fields]

    def when_target_table(table: Table, value: Column) -> Column:
        return F.when(F.col("target_table") == table.name, value)

    def get_rejection_reason(table: Table) -> Column:
        field_count = len(table.columns)
        return (
            F.when(
                F.expr(f"line_text IS NULL OR size(_fields) != {field_count}"),
                "field_count",
            )
            .when(
                has_parse_error(
                    raw_values[:field_count], F.col(table.name), table.columns
                ),
                "bad_value",
            )
            .otherwise(first_row_violation(F.col(table.name), table))
        )

    records = {
        table.name: when_target_table(
            table, parse_record(raw_values[: len(table.columns)], table.columns)
        )
        for table in tables
    }
    reason = F.when(
        F.col("target_table").isin(list(records)),
        F.coalesce(
            *[when_target_table(table, get_rejection_reason(table)) for table in tables]
        ),
    ).otherwise("unknown_table")
    return (
        repartition_to_cores(lines, DUMP_LINES)
        .withColumn("_fields", F.split("line_text", "\t"))
        .withColumns(fields)
        .withColumns(records)
        .withColumn("reason", reason)
        .drop("_fields", *fields)
    )


def get_valid_rows(parsed: DataFrame, table: Table) -> DataFrame:
    """Return the valid, typed rows of ``table`` from a parsed dump, with their ``line_no``."""
    valid = parsed.filter(F.isnull("reason") & (F.col("target_table") == table.name))
    return valid.select("line_no", f"{table.name}.*")


def get_latest_rows(parsed: DataFrame, table: Table) -> DataFrame:
    """Deduplicate the table's valid rows by key, keeping the row with the highest ``line_no``."""
    latest = latest_per_key(get_valid_rows(parsed, table), table.key, ["line_no"])
    return latest.select(*table.columns)
