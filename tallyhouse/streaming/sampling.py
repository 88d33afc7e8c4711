"""End-to-end sampling service: streamed settings patches stop, restart or resize scheduled samples."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.dates import timestamp_ntz_literal
from tallyhouse.functions.randomness import DEFAULT_SEED, Seed
from tallyhouse.plans.pool.draws import is_cycle_due, run_cycle
from tallyhouse.plans.pool.fill import DEFAULT_SOURCES, VISIT_POOL_SETTINGS
from tallyhouse.plans.pool.store import count_candidates
from tallyhouse.plans.settings.patches import apply_patches
from tallyhouse.plans.settings.versions import (
    PATCHED_LOG,
    Settings,
    get_active_settings,
)
from tallyhouse.schemas import REQUESTS, SETTINGS_LOG, VISIT_POOL, VISITS, Table
from tallyhouse.sources.scratch import staging
from tallyhouse.sources.warehouse import (
    Transaction,
    Warehouse,
    create_scratch_warehouse,
)
from tallyhouse.streaming.runner import replay_table, start_stream

DEFAULT_CYCLE_TIMES = tuple(
    datetime(2024, month, day, hour)
    for month, day in ((5, 1), (6, 10), (7, 1))
    for hour in (12, 13)
)

GOVERNED_CYCLES = Table(
    "audit",
    "governed_cycles",
    {
        "cycle_at": "timestamp_ntz",
        "request_id": "bigint",
        "launched": "boolean",
        "rows_added": "bigint",
        "rows_drawn": "bigint",
        "pool_rows": "bigint",
        "visit_rows": "bigint",
    },
    key=["cycle_at"],
)


def run_governed_cycles(
    warehouse: Warehouse,
    requests: DataFrame,
    cycle_times: Sequence[datetime],
    increments_folder: str | None = None,
    seed: Seed = DEFAULT_SEED,
) -> None:
    """Run each pending cycle after applying all available patches from the ``requests`` stream to the log.

    A cycle uses the latest settings version of any pool as of the cycle time, but always samples the
    visit pool. The sampled rows are loaded through a CSV increment in ``increments_folder``.
    """
    for cycle_at in sorted(cycle_times):
        if is_cycle_due(warehouse.snapshot(), cycle_at):
            start_stream(
                warehouse, "sampling_patches", requests, apply_patches
            ).awaitTermination()
            with warehouse.transaction() as tx:
                _run_and_log_cycle(tx, cycle_at, increments_folder, seed)


def _run_and_log_cycle(
    tx: Transaction, cycle_at: datetime, increments_folder: str | None, seed: Seed
) -> None:
    active_settings = get_active_settings(
        tx.read(PATCHED_LOG).filter(F.col("dt") <= timestamp_ntz_literal(cycle_at))
    )
    settings = replace(
        active_settings or Settings(launched=False), **VISIT_POOL_SETTINGS
    )
    rows_added, rows_drawn = run_cycle(tx, cycle_at, settings, seed, increments_folder)
    audit_cols = {
        "cycle_at": timestamp_ntz_literal(cycle_at),
        "request_id": F.lit(settings.request_id),
        "launched": F.lit(settings.launched),
        "rows_added": F.lit(rows_added),
        "rows_drawn": F.lit(rows_drawn),
        "pool_rows": F.lit(count_candidates(tx, VISIT_POOL)),
        "visit_rows": F.lit(tx.count(VISITS)),
    }
    tx.append(
        GOVERNED_CYCLES, tx.spark.range(1, numPartitions=1).withColumns(audit_cols)
    )


def stream_governed_sampling(
    spark: SparkSession,
    data_dir: str,
    cycle_times: Sequence[datetime] = DEFAULT_CYCLE_TIMES,
) -> DataFrame:
    """Replay all patches, run the sampling cycles and return each cycle's settings and row counts."""
    warehouse = create_scratch_warehouse(
        spark, data_dir, SETTINGS_LOG, *DEFAULT_SOURCES
    )
    with staging():
        run_governed_cycles(
            warehouse, replay_table(spark, data_dir, REQUESTS), cycle_times
        )
    return warehouse.read(GOVERNED_CYCLES)
