"""Resumable warehouse pipeline: load data, apply changes, refresh marts, then answer lookups."""

from __future__ import annotations

import logging
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.joins import union_all
from tallyhouse.plans.lookups.replies import LOOKUP_REPLIES, answer_lookups
from tallyhouse.plans.marts.profit import PROFIT_MART, refresh_profit_mart
from tallyhouse.plans.marts.stock import STOCK_MART, refresh_stock_mart
from tallyhouse.plans.settings.patches import apply_patches
from tallyhouse.plans.visits.increments import load_increments
from tallyhouse.plans.visits.requests import apply_requests
from tallyhouse.schemas import (
    DELIVERIES,
    INCREMENTS,
    REQUESTS,
    SETTINGS_LOG,
    STOCK_COUNTS,
    VISITS,
)
from tallyhouse.sources.changes import adopt, with_stored_columns
from tallyhouse.sources.scratch import new_scratch_path
from tallyhouse.sources.tables import check_schemas, read_table, read_tables, table_path
from tallyhouse.sources.warehouse import Transaction, Warehouse

logger = logging.getLogger(__name__)

MART_RETRIES = 3

MUTABLE_INPUTS = (VISITS, SETTINGS_LOG)
MART_INPUTS = (STOCK_COUNTS, DELIVERIES)
OUTPUT_TABLES = (VISITS, SETTINGS_LOG, STOCK_MART, PROFIT_MART, LOOKUP_REPLIES)


def run_warehouse(
    spark: SparkSession, input_dir: str, output_dir: str, run_id: str
) -> DataFrame:
    """Run the jobs not yet completed for ``run_id`` and return the output tables' row counts.

    Increments, requests and patches already processed by the warehouse at ``output_dir`` are
    skipped, so the inputs of consecutive runs may overlap. The input must not change until the run
    has finished.
    """
    check_schemas(
        spark, input_dir, (*MUTABLE_INPUTS, *MART_INPUTS, INCREMENTS, REQUESTS)
    )
    increment_files, requests = read_tables(spark, input_dir, INCREMENTS, REQUESTS)
    warehouse = Warehouse(spark, output_dir)

    run_job = partial(run_once, warehouse, run_id)
    run_job("inputs", partial(_bootstrap_input_tables, input_dir=input_dir))
    run_job("increments", partial(load_increments, files=increment_files))
    run_job("requests", partial(_apply_visit_requests, requests=requests))
    run_job("patches", partial(apply_patches, requests=requests))
    run_job("stock_mart", refresh_stock_mart, retries=MART_RETRIES)
    run_job("profit_mart", refresh_profit_mart, retries=MART_RETRIES)
    run_job("lookups", partial(answer_lookups, requests=requests))

    snapshot = warehouse.snapshot()
    single_row = spark.range(1, numPartitions=1)
    return union_all(
        single_row.select(
            F.lit(table.name).alias("table_name"),
            F.lit(snapshot.count(table)).cast("bigint").alias("row_count"),
        )
        for table in OUTPUT_TABLES
    )


def _bootstrap_input_tables(tx: Transaction, input_dir: str) -> None:
    """Initialize the input tables that have no warehouse-managed data yet.

    Mutable tables are copied once; read-only tables are registered as external tables. Copying the
    visits is deferred to the requests job, whose deletes would immediately rewrite an earlier copy.
    """
    if not tx.is_written(VISITS):
        tx.create(with_stored_columns(tx, VISITS), source=table_path(input_dir, VISITS))
    if not tx.is_written(SETTINGS_LOG):
        tx.append(SETTINGS_LOG, read_table(tx.spark, input_dir, SETTINGS_LOG))
    for table in MART_INPUTS:
        if not tx.folders(table):
            tx.create(table, source=table_path(input_dir, table))


def _apply_visit_requests(tx: Transaction, requests: DataFrame) -> None:
    """Apply the requests and ensure all visits are in warehouse-managed files, even with no deletes."""
    apply_requests(tx, requests)
    adopt(tx, VISITS)


def run_once(
    warehouse: Warehouse,
    run_id: str,
    name: str,
    job: Callable[[Transaction], None],
    retries: int = 0,
) -> None:
    """Run a job unless it has already completed for ``run_id``.

    The job's writes and its checkpoint are committed atomically.
    """
    checkpoint_key = f"run/{run_id}"
    for retries_left in reversed(range(retries + 1)):
        try:
            with warehouse.transaction() as tx:
                completed_jobs = tx.mark(checkpoint_key) or []
                if name not in completed_jobs:
                    logger.info("run %s: %s", run_id, name)
                    job(tx)
                    tx.set_mark(checkpoint_key, [*completed_jobs, name])
            return
        except Exception:
            if not retries_left:
                raise
            logger.warning(
                "run %s: %s failed, trying again", run_id, name, exc_info=True
            )


def warehouse_full_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline in a scratch warehouse and return the output tables' row counts."""
    return run_warehouse(
        spark, data_dir, new_scratch_path(spark, "warehouse"), run_id="first"
    )
