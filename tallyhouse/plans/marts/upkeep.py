"""Incrementally refresh a mart, matching a full rebuild while recomputing only stale month partitions.

A checkpoint records the partition directories the mart was last built from. Diffing it against the current
layout identifies the stale months, regardless of which job changed the counts or deliveries, or by how much.
"""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from tallyhouse.operators.joins import union_all, semi_join_keys
from tallyhouse.plans.inventory.series import SERIES_KEY
from tallyhouse.plans.marts.profit import PROFIT_MART, refresh_profit_mart
from tallyhouse.plans.marts.stock import STOCK_MART, refresh_stock_mart
from tallyhouse.schemas import DELIVERIES, STOCK_COUNTS, Table
from tallyhouse.sources.changes import collect_partitions
from tallyhouse.sources.warehouse import Snapshot, Transaction

Layouts = dict[str, set[tuple[int, str]]]


def refresh_mart(tx: Transaction, mart: Table) -> None:
    """Bring the stock mart or the profit mart up to date with the warehouse's counts and deliveries."""
    find_stale_months, refresh = {
        STOCK_MART.name: (_find_stale_stock_months, refresh_stock_mart),
        PROFIT_MART.name: (_find_stale_profit_months, refresh_profit_mart),
    }[mart.name]
    tables = (STOCK_COUNTS, DELIVERIES, mart)
    checkpoint_key = f"made_from/{mart.full_name}"
    before = {
        name: set(map(tuple, layout))
        for name, layout in (tx.mark(checkpoint_key) or {}).items()
    }
    now = {table.name: set(tx.layout(table)) for table in tables}

    # Do a full rebuild if a table is external (its changes are untracked) or another job wrote the mart.
    has_external_source = any(map(tx.source, tables))
    is_incremental = before.get(mart.name) == now[mart.name] and not has_external_source
    stale_months = find_stale_months(tx, before, now) if is_incremental else None
    if stale_months != set():
        refresh(tx, months=stale_months)
    tx.set_mark(
        checkpoint_key,
        (
            None
            if has_external_source
            else {table.name: tx.layout(table) for table in tables}
        ),
    )


def _find_changed_months(before: Layouts, now: Layouts, table: Table) -> set[int]:
    return {month for month, _ in before[table.name] ^ now[table.name]}


def _find_stale_stock_months(
    snapshot: Snapshot, before: Layouts, now: Layouts
) -> set[int]:
    """Return the months with changed counts, plus all count months from the first changed delivery onward."""
    first_delivery_month = min(
        _find_changed_months(before, now, DELIVERIES), default=math.inf
    )
    later_months = {
        month for month, _ in now[STOCK_COUNTS.name] if month >= first_delivery_month
    }
    return later_months | _find_changed_months(before, now, STOCK_COUNTS)


def _find_stale_profit_months(
    snapshot: Snapshot, before: Layouts, now: Layouts
) -> set[int] | None:
    """Return the stale months of the profit mart, or None if it needs a full rebuild.

    A new row affects the period it falls in, which may have opened in any earlier month. So does a
    deleted row, but its series is unknown, so a possible deletion makes all months stale.
    """
    if any(
        before[table.name] - now[table.name] for table in (STOCK_COUNTS, DELIVERIES)
    ):
        return None
    count_months, delivery_months = (
        _find_changed_months(before, now, t) for t in (STOCK_COUNTS, DELIVERIES)
    )
    if not count_months | delivery_months:
        return set()
    all_months = {month for month, _ in now[STOCK_COUNTS.name]}
    earlier_months = {
        month for month in all_months if month < min(count_months | delivery_months)
    }
    if not earlier_months:
        return all_months

    counts = snapshot.read(STOCK_COUNTS, earlier_months)
    referenced_counts = semi_join_keys(
        counts,
        snapshot.read(DELIVERIES, delivery_months).selectExpr("product_id AS id"),
    )
    affected_keys = union_all(
        [snapshot.read(STOCK_COUNTS, count_months), referenced_counts]
    ).select(*SERIES_KEY)
    period_starts = (
        semi_join_keys(counts, affected_keys)
        .groupBy(*SERIES_KEY)
        .agg(F.max("revizion_date").alias("revizion_date"))
    )
    return all_months - earlier_months | collect_partitions(period_starts, STOCK_COUNTS)
