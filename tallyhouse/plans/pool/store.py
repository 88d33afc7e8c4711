"""Pool storage: a candidate table partitioned by day, plus a tombstone table of drawn candidates.

A draw takes a few rows from every partition of a very large table, so appending tombstones is much
cheaper than rewriting it. ``purge_drawn_candidates`` performs the rewrite on demand.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame

from tallyhouse.operators.joins import join_aggregate
from tallyhouse.schemas import VISIT_POOL, Table, day_partition
from tallyhouse.sources.sequences import ensure_sequence
from tallyhouse.sources.warehouse import Snapshot, Transaction


def get_drawn_table(pool: Table) -> Table:
    """Return the definition of the table that tracks the pool's drawn candidates."""
    columns = {
        name: VISIT_POOL.columns[name] for name in ("id", "pool_date", "employers_id")
    }
    return replace(VISIT_POOL, namespace="drawn", name=pool.full_name, columns=columns)


def read_remaining_candidates(
    snapshot: Snapshot, pool: Table, partitions: set[int] | None = None
) -> DataFrame:
    """Read the candidates not yet drawn, optionally limited to ``partitions``."""
    drawn_ids = snapshot.read(get_drawn_table(pool), partitions).select("id")
    return join_aggregate(
        snapshot.read(pool, partitions), drawn_ids, ["id"], "left_anti"
    )


def count_candidates(snapshot: Snapshot, pool: Table, day: date | None = None) -> int:
    """Count the candidates not yet drawn, optionally limited to ``day``; 0 if there are none."""
    partitions = [day_partition(day)] if day else None
    total_count, drawn_count = (
        snapshot.count(table, partitions) if snapshot.is_written(table) else 0
        for table in (pool, get_drawn_table(pool))
    )
    return total_count - drawn_count


def purge_drawn_candidates(tx: Transaction, pool: Table) -> None:
    """Rewrite the affected partitions without their drawn rows, then truncate the tombstone table."""
    if partitions := {partition for partition, _ in tx.layout(get_drawn_table(pool))}:
        ensure_sequence(tx, pool)
        tx.replace(pool, read_remaining_candidates(tx, pool, partitions), partitions)
        tx.create(get_drawn_table(pool))
