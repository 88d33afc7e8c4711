"""ID sequences, committed atomically with the rows that use them so that no ID is assigned twice."""

from __future__ import annotations

from pyspark.sql import functions as F

from tallyhouse.schemas import Table
from tallyhouse.sources.warehouse import Snapshot, Transaction


def _sequence_key(table: Table) -> str:
    return f"sequence/{table.full_name}"


def sequence_value(snapshot: Snapshot, table: Table) -> int | None:
    """Return the current value of the table's sequence. The next ID is one higher."""
    return snapshot.mark(_sequence_key(table))


def advance_sequence(tx: Transaction, table: Table, max_id: int | None) -> None:
    """Advance the sequence to ``max_id + 1``, unless it is already higher."""
    target = (max_id or 0) + 1
    current = sequence_value(tx, table)
    tx.set_mark(
        _sequence_key(table), target if current is None else max(target, current)
    )


def ensure_sequence(tx: Transaction, table: Table) -> int:
    """Return the sequence's value, initializing it from the table's maximum ID if needed.

    Call this before deleting rows, or the highest ID could be reused after its row is deleted.
    """
    if sequence_value(tx, table) is None:
        max_id = (
            tx.read(table).agg(F.max("id")).first()[0] if tx.is_written(table) else None
        )
        advance_sequence(tx, table, max_id)
    return sequence_value(tx, table)


def reserve_ids(tx: Transaction, table: Table, count: int) -> int:
    """Reserve ``count`` consecutive IDs and return their offset, which is the first ID minus one."""
    offset = ensure_sequence(tx, table)
    tx.set_mark(_sequence_key(table), offset + count)
    return offset
