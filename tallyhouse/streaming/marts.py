"""Refresh the marts incrementally as stock counts and deliveries arrive in any order.

The warehouse tables hold the streaming state. Each micro-batch appends its rows and recomputes the
marts' stale months in one commit, so readers always see complete marts consistent with the data.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.functions.nulls import not_null
from tallyhouse.operators.joins import union_all
from tallyhouse.plans.marts.profit import PROFIT_MART
from tallyhouse.plans.marts.stock import STOCK_MART
from tallyhouse.plans.marts.upkeep import refresh_mart
from tallyhouse.schemas import DELIVERIES, STOCK_COUNTS, Table
from tallyhouse.sources.changes import filter_new_rows
from tallyhouse.sources.scratch import stage
from tallyhouse.sources.warehouse import (
    Transaction,
    Warehouse,
    create_scratch_warehouse,
)
from tallyhouse.streaming.runner import replay_into, start_stream


def start_mart_refresh(
    warehouse: Warehouse,
    counts: DataFrame,
    deliveries: DataFrame,
    marts: Sequence[Table] = (STOCK_MART, PROFIT_MART),
    every: str | None = None,
) -> StreamingQuery:
    """Ingest both streams, deduplicating by key, and refresh ``marts``.

    The two streams run as a single query, so refreshes never overlap.
    """

    def process_batch(tx: Transaction, batch_df: DataFrame) -> None:
        batch_df = stage(batch_df)
        for table in (STOCK_COUNTS, DELIVERIES):
            incoming_df = batch_df.select(*table.columns).filter(not_null(*table.key))
            tx.append(
                table, filter_new_rows(tx, incoming_df, table).dropDuplicates(table.key)
            )
        for mart in marts:
            refresh_mart(tx, mart)

    return start_stream(
        warehouse, "marts", union_all([counts, deliveries]), process_batch, every
    )


def _replay_and_read_mart(spark: SparkSession, data_dir: str, mart: Table) -> DataFrame:
    warehouse = create_scratch_warehouse(spark, data_dir)
    replay_into(
        warehouse,
        partial(start_mart_refresh, marts=[mart]),
        data_dir,
        STOCK_COUNTS,
        DELIVERIES,
    )
    return warehouse.read(mart)


def stream_refresh_dm_revizion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all stock counts and deliveries as streams and return the final stock mart."""
    return _replay_and_read_mart(spark, data_dir, STOCK_MART)


def stream_refresh_dm_month_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all stock counts and deliveries as streams and return the final profit mart."""
    return _replay_and_read_mart(spark, data_dir, PROFIT_MART)
