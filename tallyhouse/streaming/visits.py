"""Streaming jobs that update the visits table or maintain its aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.plans.visits.increments import load_csv_files, load_increments
from tallyhouse.plans.visits.requests import apply_requests
from tallyhouse.plans.visits.table import VISITS_WITH_LINEAGE, count_occurrences
from tallyhouse.schemas import INCREMENTS, REQUESTS, VISITS, Table, month_partition_sql
from tallyhouse.sources.changes import upsert
from tallyhouse.sources.csv_batches import read_csv_folder
from tallyhouse.sources.warehouse import (
    Transaction,
    Warehouse,
    create_scratch_warehouse,
)
from tallyhouse.streaming.runner import replay_into, start_stream

DAILY_TOTALS = Table(
    "marts",
    "daily_shop_totals",
    {
        "shop_id": "bigint",
        "visit_date": "date",
        "visit_count": "bigint",
        "line_total": "double",
        "min_line": "double",
        "max_line": "double",
    },
    key=["shop_id", "visit_date"],
    partition_by=month_partition_sql("visit_date"),
)


def start_increment_loads(
    warehouse: Warehouse, files: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Load each CSV increment exactly once as it arrives as a row of the increments table."""
    return start_stream(warehouse, "increments", files, load_increments, every)


def start_folder_loads(
    warehouse: Warehouse,
    folder: str,
    every: str | None = None,
    archive: str | None = None,
) -> StreamingQuery:
    """Load each new CSV file in a folder exactly once; Spark later moves it to ``archive``, if given."""
    lines_df = read_csv_folder(warehouse.spark, folder, watch=True, archive=archive)
    return start_stream(warehouse, "csv_folder", lines_df, load_csv_files, every)


def start_visit_requests(
    warehouse: Warehouse, requests: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Apply inserts and deletes as if in received order, even when they reach the stream out of order."""
    return start_stream(warehouse, "visit_requests", requests, apply_requests, every)


def start_daily_totals(
    warehouse: Warehouse, visits: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Upsert the daily shop totals updated by each micro-batch. State holds one row per shop and day."""
    totals_df = visits.groupBy(*DAILY_TOTALS.key).agg(
        F.count("*").alias("visit_count"),
        F.sum("line_size").alias("line_total"),
        F.min("line_size").alias("min_line"),
        F.max("line_size").alias("max_line"),
    )

    def upsert_batch(tx: Transaction, batch_df: DataFrame) -> None:
        upsert(tx, DAILY_TOTALS, batch_df)

    return start_stream(warehouse, "daily_totals", totals_df, upsert_batch, every)


def stream_visit_increments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the CSV increments into visits; return the final distinct rows with occurrence counts."""
    warehouse = create_scratch_warehouse(spark, data_dir, VISITS_WITH_LINEAGE)
    replay_into(warehouse, start_increment_loads, data_dir, INCREMENTS)
    return count_occurrences(warehouse.read(VISITS))


def stream_visit_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the requests into visits; return the final distinct rows with occurrence counts."""
    warehouse = create_scratch_warehouse(spark, data_dir, VISITS_WITH_LINEAGE)
    replay_into(warehouse, start_visit_requests, data_dir, REQUESTS)
    return count_occurrences(warehouse.read(VISITS))


def stream_daily_shop_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all visits and return the daily totals per shop after the last micro-batch."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    replay_into(warehouse, start_daily_totals, data_dir, VISITS)
    return warehouse.read(DAILY_TOTALS)
