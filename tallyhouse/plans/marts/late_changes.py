"""Update the stock mart by recomputing only the groups affected by late-arriving deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.joins import semi_join_keys
from tallyhouse.operators.merging import changed_rows
from tallyhouse.plans.loading.dump import merge_dump
from tallyhouse.plans.marts.profit import PROFIT_MART
from tallyhouse.plans.marts.stock import (
    STOCK_MART,
    STORED_STOCK_MART,
    quarantine_overflow_groups,
    refresh_stock_mart,
    build_stored_stock_mart,
)
from tallyhouse.plans.marts.upkeep import refresh_mart
from tallyhouse.schemas import DELIVERIES, DUMP_LINES, STOCK_COUNTS
from tallyhouse.sources.changes import upsert
from tallyhouse.sources.scratch import for_the_caller, stage
from tallyhouse.sources.tables import read_table
from tallyhouse.sources.warehouse import Snapshot, Transaction, create_scratch_warehouse


def recompute_affected_stock_rows(
    snapshot: Snapshot, count_ids: DataFrame
) -> DataFrame:
    """Recompute the stock mart rows for the groups that contain the given stock counts."""
    counts = snapshot.read(STOCK_COUNTS)
    affected_keys = semi_join_keys(counts, count_ids.toDF("id")).select(*STOCK_MART.key)
    counts = stage(semi_join_keys(counts, affected_keys))
    deliveries = semi_join_keys(
        snapshot.read(DELIVERIES), counts.selectExpr("id AS product_id")
    )
    return build_stored_stock_mart(counts, deliveries)


def apply_late_deliveries(tx: Transaction, dump: DataFrame) -> DataFrame:
    """Merge a dump's deliveries and propagate the changes to the stored marts.

    Returns the upserted stock mart rows with an ``outcome`` of ``added`` or ``changed``.
    """
    corrections = merge_dump(tx, dump, DELIVERIES)
    recomputed = recompute_affected_stock_rows(tx, corrections.select("product_id"))
    changes = stage(
        changed_rows(recomputed, tx.read(STORED_STOCK_MART), STOCK_MART.key)
    )
    upsert(tx, STORED_STOCK_MART, changes)
    quarantine_overflow_groups(tx)
    if tx.is_written(PROFIT_MART):
        refresh_mart(tx, PROFIT_MART)
    return changes.selectExpr(
        *STOCK_MART.columns, "IF(is_new, 'added', 'changed') AS outcome"
    )


def dm_revizion_late_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the stock mart, apply the dump's late deliveries and return the changed rows."""
    warehouse = create_scratch_warehouse(spark, data_dir, STOCK_COUNTS, DELIVERIES)
    with warehouse.transaction() as tx:
        refresh_stock_mart(tx)
        changes = apply_late_deliveries(tx, read_table(spark, data_dir, DUMP_LINES))
        with for_the_caller():
            return stage(changes)
