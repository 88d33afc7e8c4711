"""Validation of unique key, not-null and length constraints, which Parquet does not enforce."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.schemas import Table


class ConstraintViolation(ValueError):
    """Raised when rows about to be written violate the table's constraints."""


def _build_row_checks(row: Column, table: Table) -> list[tuple[str, str, Column]]:
    """Return a (rule, column name, violation predicate) tuple for each check on the struct ``row``."""
    null_checks = [
        ("null_required", name, F.isnull(row[name])) for name in table.not_null
    ]
    length_checks = [
        ("too_long", name, F.length(row[name]) > limit)
        for name, limit in table.max_length.items()
    ]
    return null_checks + length_checks


def first_row_violation(row: Column, table: Table) -> Column:
    """Return the name of the first row-level rule that the struct ``row`` violates, or null."""
    violations = [
        F.when(is_violated, rule)
        for rule, _, is_violated in _build_row_checks(row, table)
    ]
    return F.coalesce(*violations, F.lit(None))


def count_violations(df: DataFrame, table: Table) -> DataFrame:
    """Return the number of ``violations`` for each ``rule`` and ``column_name`` of the table.

    For duplicate keys, all rows but one count as ``repeated_key`` violations.
    """

    def build_result(rule: str, column_name: str, violation_count: Column) -> Column:
        return F.struct(
            F.lit(rule).alias("rule"),
            F.lit(column_name).alias("column_name"),
            violation_count.alias("violations"),
        )

    results = [
        build_result(rule, name, F.count_if(is_violated))
        for rule, name, is_violated in _build_row_checks(
            F.struct(*table.columns), table
        )
    ]
    duplicate_count = F.count("*") - F.count_distinct(F.struct(*table.key))
    results.append(build_result("repeated_key", ",".join(table.key), duplicate_count))
    return df.agg(F.array(*results).alias("findings")).select(F.inline("findings"))


def enforce_constraints(df: DataFrame, table: Table) -> None:
    """Raise ``ConstraintViolation`` if ``df`` violates any of the table's constraints."""
    failed_checks = count_violations(df, table).filter("violations > 0").collect()
    if failed_checks:
        details = ", ".join(
            f"{r.violations} x {r.rule} in {r.column_name}" for r in failed_checks
        )
        raise ConstraintViolation(f"{table.full_name}: {details}")
