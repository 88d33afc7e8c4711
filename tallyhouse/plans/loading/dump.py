"""Validate, load, diff and merge a branch system's text dump."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.joins import join_aggregate, union_all
from tallyhouse.operators.merging import changed_rows
from tallyhouse.schemas import (
    DELIVERIES,
    DUMP_LINES,
    RETAIL_TABLES,
    STOCK_COUNTS,
    VISITS,
    Table,
)
from tallyhouse.sources.changes import filter_new_rows, upsert
from tallyhouse.sources.dump_lines import get_latest_rows, parse_dump
from tallyhouse.sources.scratch import for_the_caller, stage
from tallyhouse.sources.sequences import ensure_sequence, advance_sequence
from tallyhouse.sources.tables import read_table
from tallyhouse.sources.warehouse import Transaction, create_scratch_warehouse

REJECTED_LINES = Table(
    "quarantine",
    "dump_lines",
    {**DUMP_LINES.columns, "reason": "string"},
    key=list(DUMP_LINES.columns),
)


def validate_dump(lines: DataFrame) -> DataFrame:
    """Parse the dump and flag every valid line after the first for each key as ``repeated_key``."""
    key_exprs = [
        F.when(
            F.col("target_table") == table.name,
            F.concat_ws(",", *[f"{table.name}.{name}" for name in table.key]),
        )
        for table in RETAIL_TABLES
    ]
    valid_key = F.when(F.isnull("reason"), F.coalesce(*key_exprs))
    parsed = stage(parse_dump(lines).withColumn("sound_key", valid_key))
    duplicate_keys = (
        parsed.filter("reason IS NULL")
        .groupBy("target_table", "sound_key")
        .agg(F.min("line_no").alias("first_line"), F.count("*").alias("lines"))
        .filter("lines > 1")
    )
    return (
        join_aggregate(parsed, duplicate_keys, ["target_table", "sound_key"], "left")
        .withColumn(
            "reason", F.expr("IF(line_no > first_line, 'repeated_key', reason)")
        )
        .drop("sound_key", "first_line", "lines")
    )


def compare_with_stored(
    parsed: DataFrame, table: Table, stored: DataFrame
) -> DataFrame:
    """Return one row counting the table's dump-only, warehouse-only, changed and unchanged keys."""
    value_struct = F.struct(*[name for name in table.columns if name not in table.key])
    dump_rows = get_latest_rows(parsed, table).select(
        *table.key, value_struct.alias("dumped")
    )
    joined = stored.select(*table.key, value_struct.alias("stored")).join(
        dump_rows, list(table.key), "full"
    )
    return joined.agg(
        F.lit(table.name).alias("target_table"),
        F.expr("count_if(stored IS NULL) AS only_in_dump"),
        F.expr("count_if(dumped IS NULL) AS only_in_warehouse"),
        F.expr("count_if(dumped != stored) AS changed_rows"),
        F.expr("count_if(dumped = stored) AS equal_rows"),
    )


def merge_dump(tx: Transaction, lines: DataFrame, table: Table) -> DataFrame:
    """Upsert the dump's lines for one table, keeping the last valid line for each key.

    Returns the inserted and updated rows, with ``is_new`` true for inserts. The result is staged
    only until the transaction ends.
    """
    parsed = stage(
        parse_dump(lines.filter(F.col("target_table") == table.name), [table])
    )
    tx.append(
        REJECTED_LINES,
        filter_new_rows(tx, parsed.filter("reason IS NOT NULL"), REJECTED_LINES),
    )
    changes = stage(
        changed_rows(get_latest_rows(parsed, table), tx.read(table), table.key)
    )
    if "id" in table.key:
        ensure_sequence(tx, table)
        advance_sequence(tx, table, changes.agg(F.max("id")).first()[0])
    upsert(tx, table, changes)
    return changes


def dump_constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every rejected dump line with its first rejection reason."""
    validated = validate_dump(read_table(spark, data_dir, DUMP_LINES))
    return validated.filter("reason IS NOT NULL").select(
        "line_no", "target_table", "reason"
    )


def dump_warehouse_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the dump's new, missing, changed and unchanged keys for each fact table."""
    fact_tables = (STOCK_COUNTS, DELIVERIES, VISITS)
    parsed = stage(
        parse_dump(read_table(spark, data_dir, DUMP_LINES), fact_tables).drop(
            "line_text"
        )
    )
    return union_all(
        compare_with_stored(parsed, table, read_table(spark, data_dir, table))
        for table in fact_tables
    )


def merge_dump_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the dump's deliveries and return the resulting table with each row's ``outcome``."""
    warehouse = create_scratch_warehouse(spark, data_dir, DELIVERIES)
    with warehouse.transaction() as tx:
        changes = merge_dump(tx, read_table(spark, data_dir, DUMP_LINES), DELIVERIES)
        outcomes = changes.selectExpr(
            *DELIVERIES.key, "IF(is_new, 'inserted', 'updated') AS outcome"
        )
        with for_the_caller():
            outcomes = stage(outcomes)
    merged = warehouse.read(DELIVERIES).join(outcomes, list(DELIVERIES.key), "left")
    return merged.fillna({"outcome": "unchanged"})
