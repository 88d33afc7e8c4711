"""Key-based table updates and maintenance. Only the affected partitions are rewritten."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import replace

from pyspark.sql import DataFrame

from tallyhouse.operators.joins import (
    join_aggregate,
    join_null_safe,
    union_all,
    semi_join_keys,
)
from tallyhouse.schemas import Table
from tallyhouse.sources.scratch import stage
from tallyhouse.sources.warehouse import Snapshot, Transaction, partition_expr


def collect_partitions(df: DataFrame, table: Table) -> set[int]:
    """Collect the distinct partitions of ``table`` that the rows of ``df`` belong to."""
    return {row[0] for row in df.select(partition_expr(table)).distinct().collect()}


def with_stored_columns(snapshot: Snapshot, table: Table) -> Table:
    """Merge the stored schema into ``table`` so that a rewrite preserves columns added by other jobs."""
    stored_table = snapshot.declared(table.full_name) or table
    return replace(table, columns={**stored_table.columns, **table.columns})


def filter_new_rows(snapshot: Snapshot, df: DataFrame, table: Table) -> DataFrame:
    """Return the rows of ``df`` whose key is not in ``table`` yet.

    The table is first semi-joined to the incoming keys, so for a small ``df`` it is scanned but
    not shuffled.
    """
    if not snapshot.is_written(table):
        return df
    is_prunable = table.partition_by and _key_determines_partition(table)
    existing = snapshot.read(
        table, collect_partitions(df, table) if is_prunable else None
    )
    matched = join_null_safe(existing, df.select(*table.key), table.key, "left_semi")
    return join_null_safe(df, matched.select(*table.key), table.key, "left_anti")


def upsert(tx: Transaction, table: Table, df: DataFrame) -> None:
    """Upsert ``df``, which must have one row per key, into ``table``. Key matching is null-safe."""
    if not tx.is_written(table):
        return tx.append(table, df)
    df = stage(df.select(*table.columns))
    table, keys = with_stored_columns(tx, table), df.select(*table.key)
    affected_partitions = collect_partitions(df, table)
    if not _key_determines_partition(table):
        affected_partitions |= collect_partitions(
            semi_join_keys(tx.read(table), keys), table
        )
    if affected_partitions:
        unchanged = join_aggregate(
            tx.read(table, affected_partitions), keys, table.key, "left_anti"
        )
        tx.replace(table, union_all([unchanged, df]), affected_partitions)


def adopt(tx: Transaction, table: Table) -> None:
    """Copy the table's external source data into the warehouse, removing its dependency on that source."""
    if tx.source(table):
        table = with_stored_columns(tx, table)
        tx.replace(table, tx.read(table, partitions=()), partitions=())


def compact(tx: Transaction, table: Table) -> None:
    """Rewrite each partition that appends have fragmented across multiple folders."""
    table = with_stored_columns(tx, table)
    folder_counts = Counter(partition for partition, _ in tx.layout(table))
    if fragmented := {
        partition for partition, count in folder_counts.items() if count > 1
    }:
        tx.replace(table, tx.read(table, fragmented), fragmented)


def _key_determines_partition(table: Table) -> bool:
    return set(re.findall(r"\w+", table.partition_by or "")) & set(
        table.columns
    ) <= set(table.key)
