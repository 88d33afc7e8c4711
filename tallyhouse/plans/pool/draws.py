"""Sample candidates from the visit pool without replacement and load them as visits."""

from __future__ import annotations

import logging
from dataclasses import replace
from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.dates import INCREMENT_PREFIX, timestamp_ntz_literal
from tallyhouse.functions.nulls import nulls_last
from tallyhouse.functions.randomness import DEFAULT_SEED, Seed, uniform
from tallyhouse.operators.joins import union_all
from tallyhouse.operators.ordered import assign_ids, group_sum, row_number, scan
from tallyhouse.operators.sampling import (
    SamplingCutoff,
    likely_cutoff,
    sample_per_group,
)
from tallyhouse.plans.pool.fill import (
    DEFAULT_DAY,
    DEFAULT_SOURCES,
    VISIT_POOL_SETTINGS,
    FillResult,
    fill_pool,
)
from tallyhouse.plans.pool.spec import SpecError
from tallyhouse.plans.pool.store import (
    get_drawn_table,
    read_remaining_candidates,
    purge_drawn_candidates,
)
from tallyhouse.plans.settings.versions import Settings, get_active_settings
from tallyhouse.plans.visits.increments import read_increment, write_increment
from tallyhouse.schemas import (
    MAX_PARTITION,
    SETTINGS_LOG,
    VISIT_FIELDS,
    VISIT_POOL,
    VISITS,
    Table,
    day_partition,
)
from tallyhouse.sources.changes import collect_partitions
from tallyhouse.sources.scratch import for_the_caller, new_scratch_path, stage
from tallyhouse.sources.sequences import ensure_sequence, reserve_ids
from tallyhouse.sources.tables import read_table
from tallyhouse.sources.warehouse import Snapshot, Transaction, create_scratch_warehouse

logger = logging.getLogger(__name__)

DEFAULT_RUN_TIME = datetime.combine(DEFAULT_DAY, time())

# Maps pool column names to visit column names.
POOL_TO_VISIT = {
    "pool_date": "visit_date",
    "visits_line_size": "line_size",
    "employers_id": "employer_id",
    "shops_id": "shop_id",
}

CYCLE_LOG = Table(
    "audit",
    "sampling_cycles",
    {
        "run_at": "timestamp_ntz",
        "employer_id": "bigint",
        "refilled": "boolean",
        "rows_drawn": "bigint",
        "rows_left": "bigint",
    },
    key=["run_at", "employer_id"],
)


def draw(
    pool: DataFrame,
    k: int,
    seed: Seed,
    drawn_before: DataFrame | None = None,
    cutoff: SamplingCutoff | None = None,
) -> DataFrame:
    """Sample up to ``k`` rows per employee across all pool dates, with the remaining count in ``rows_left``.

    To avoid a full shuffle, only each employee's rows with the lowest random values are shuffled and sorted.
    """
    sample = sample_per_group(
        pool, ["employers_id"], ["id"], k, seed, used=drawn_before, cutoff=cutoff
    )
    return sample.withColumnsRenamed(POOL_TO_VISIT).selectExpr(
        "employer_id",
        "sample_no AS draw_no",
        "id AS pool_id",
        "product_id",
        "visit_date",
        "line_size",
        "shop_id",
        f"greatest(group_size - {k}, 0) AS rows_left",
    )


def build_draw_schedule(pool: DataFrame, k: int, seed: Seed) -> DataFrame:
    """Randomly order each employee's candidates once and split them into rounds of up to ``k`` rows."""
    if k < 1:
        return build_draw_schedule(pool.limit(0), 1, seed)
    ranked_df = scan(
        pool.selectExpr("employers_id AS employer_id", "id AS pool_id"),
        ["employer_id"],
        [uniform(seed, "pool_id"), "pool_id"],
        place=row_number(),
        size=group_sum(F.lit(1)),
    )
    return ranked_df.withColumn("turn", F.expr(f"(place - 1) div {k} + 1")).selectExpr(
        "employer_id",
        "int(turn) AS round_no",
        f"int((place - 1) % {k} + 1) AS draw_no",
        f"greatest(size - turn * {k}, 0) AS rows_left",
        "pool_id",
    )


def consume_draw(
    tx: Transaction,
    pool: Table,
    k: int,
    run_at: datetime,
    seed: Seed = DEFAULT_SEED,
    increments_dir: str | None = None,
    cutoff: SamplingCutoff | None = None,
) -> tuple[DataFrame, int]:
    """Load one draw from the pool into visits via a CSV increment; return the drawn rows and their count.

    The drawn ids and the new visits are committed atomically, so a failure cannot lose or duplicate
    rows. The increment and the staged draw are cleaned up after the transaction ends.
    """
    if missing_columns := set(VISIT_POOL.columns) - set(pool.columns):
        raise SpecError(
            f"pool {pool.name} cannot give visits without {', '.join(sorted(missing_columns))}"
        )
    drawn_table = get_drawn_table(pool)
    drawn_before = tx.read(drawn_table) if tx.is_written(drawn_table) else None
    drawn_df = stage(
        draw(tx.read(pool), k, f"{seed}/{run_at.isoformat()}", drawn_before, cutoff)
    )
    row_count = drawn_df.count()
    if cutoff and row_count != cutoff.sample_rows:
        logger.info(
            "pool %s: the cut-off left an employee short, drawing again without it",
            pool.name,
        )
        return consume_draw(tx, pool, k, run_at, seed, increments_dir)
    if row_count:
        tx.append(
            drawn_table,
            drawn_df.select("pool_id", "visit_date", "employer_id").toDF(
                *drawn_table.columns
            ),
        )
        label = f"{INCREMENT_PREFIX}{run_at:%Y%m%d_%H%M}"
        increment_path = new_scratch_path(
            tx.spark, label, increments_dir or f"{tx.root}/increments"
        )
        write_increment(drawn_df, increment_path)
        id_offset = reserve_ids(tx, VISITS, row_count)
        tx.append(
            VISITS,
            assign_ids(
                read_increment(tx.spark, increment_path),
                list(VISIT_FIELDS),
                id_offset,
                row_count,
            ),
        )
    logger.info("pool %s: %d rows drawn", pool.name, row_count)
    return drawn_df, row_count


def is_cycle_due(snapshot: Snapshot, run_at: datetime) -> bool:
    """Return True if no cycle has run at or after ``run_at``."""
    return run_at.isoformat() > (snapshot.mark("last_cycle") or "")


def run_cycle(
    tx: Transaction,
    run_at: datetime,
    settings: Settings | None = None,
    seed: Seed = DEFAULT_SEED,
    increments_dir: str | None = None,
) -> tuple[int, int]:
    """Refill the day's pool if it is empty, then draw from it. Return the added and drawn row counts.

    ``settings`` defaults to the active settings. No table is modified if sampling is disabled or if
    a cycle has already run at or after ``run_at``.
    """
    if not is_cycle_due(tx, run_at):
        logger.info("the cycle of %s has run already", run_at)
        return 0, 0
    tx.set_mark("last_cycle", run_at.isoformat())
    settings = settings or get_active_settings(tx.read(SETTINGS_LOG))
    if settings is None or not settings.launched:
        logger.info("sampling is switched off")
        return 0, 0
    fill_result = fill_pool(tx, settings, run_at.date(), f"{seed}/{run_at.time()}")
    k = settings.rows_per_draw
    group_sizes = _infer_group_sizes(tx, fill_result)
    cutoff = (
        likely_cutoff(stage(group_sizes), k) if k and group_sizes is not None else None
    )
    drawn_df, drawn_count = consume_draw(
        tx, fill_result.pool, k, run_at, seed, increments_dir, cutoff
    )
    if k:
        report = drawn_df.groupBy("employer_id", "rows_left").agg(
            F.count("*").alias("rows_drawn")
        )
    else:
        report = read_remaining_candidates(tx, fill_result.pool).groupBy(
            F.col("employers_id").alias("employer_id")
        )
        report = report.agg(
            F.count("*").alias("rows_left"), F.lit(0).alias("rows_drawn")
        )
    audit_columns = {
        "run_at": timestamp_ntz_literal(run_at),
        "refilled": F.lit(fill_result.was_due),
    }
    tx.append(CYCLE_LOG, report.withColumns(audit_columns))
    if group_sizes is not None:
        tx.set_mark(
            _remaining_marker_key(fill_result.pool),
            {"run_at": run_at.isoformat(), **_get_pool_layouts(tx, fill_result.pool)},
        )
    return fill_result.rows_added, drawn_count


def _remaining_marker_key(pool: Table) -> str:
    return f"left_by_cycle/{pool.full_name}"


def _get_pool_layouts(snapshot: Snapshot, pool: Table) -> dict[str, list]:
    tables = {"filled": pool, "drawn": get_drawn_table(pool)}
    return {
        name: list(map(list, snapshot.layout(table))) for name, table in tables.items()
    }


def _infer_group_sizes(snapshot: Snapshot, fill_result: FillResult) -> DataFrame | None:
    """Compute each employee's ``group_size`` as the last cycle's ``rows_left`` plus the rows just added.

    Return None unless the pool was modified only by sampling cycles and its primary key is the employee.
    """
    if (
        snapshot.source(fill_result.pool)
        or fill_result.pool.columns.get("employers_id") != "bigint"
    ):
        return None
    count_dfs = []
    pre_fill_layouts = _get_pool_layouts(snapshot, fill_result.pool)
    if fill_result.rows_added:
        if ("employers_id", "bigint") not in fill_result.shares.dtypes:
            return None
        count_dfs.append(fill_result.shares)
        # A fill covers a single day, so it added exactly one directory.
        pre_fill_layouts["filled"].pop()
    if any(pre_fill_layouts.values()):
        marker = snapshot.mark(_remaining_marker_key(fill_result.pool))
        if not marker or any(
            marker[name] != layout for name, layout in pre_fill_layouts.items()
        ):
            return None
        is_last_cycle = F.col("run_at") == timestamp_ntz_literal(
            datetime.fromisoformat(marker["run_at"])
        )
        last_cycle_df = snapshot.read(CYCLE_LOG).filter(
            is_last_cycle & (F.col("rows_left") > 0)
        )
        count_dfs.append(
            last_cycle_df.selectExpr(
                "employer_id AS employers_id", "rows_left AS _rows"
            )
        )
    if not count_dfs:
        return None
    return (
        union_all(count_dfs)
        .groupBy("employers_id")
        .agg(F.sum("_rows").alias("group_size"))
    )


def expire_candidates_before(
    tx: Transaction, pool: Table, day: date | None = None
) -> None:
    """Drop candidates with a null date or a date before ``day`` (default: the pool's latest date).

    Whole partitions are dropped, so the remaining partitions are not rewritten.
    """
    ensure_sequence(tx, pool)
    partitions = collect_partitions(tx.read(pool), pool)
    min_retained = (
        day_partition(day)
        if day
        else max(partitions - {MAX_PARTITION}, default=MAX_PARTITION)
    )
    expired_partitions = {
        partition
        for partition in partitions
        if not min_retained <= partition < MAX_PARTITION
    }
    for table in (pool, get_drawn_table(pool)):
        tx.replace(table, tx.read(table, partitions=()), expired_partitions)


def _get_rows_per_draw(spark: SparkSession, data_dir: str) -> int:
    settings = get_active_settings(read_table(spark, data_dir, SETTINGS_LOG))
    return settings.rows_per_draw if settings else 0


def draw_and_consume(
    spark: SparkSession,
    data_dir: str,
    run_at: datetime = DEFAULT_RUN_TIME,
    seed: Seed = DEFAULT_SEED,
) -> DataFrame:
    """Move a random sample per employee from the pool into visits, and return the drawn rows."""
    with create_scratch_warehouse(
        spark, data_dir, VISIT_POOL, VISITS
    ).transaction() as tx:
        drawn_df, _ = consume_draw(
            tx, VISIT_POOL, _get_rows_per_draw(spark, data_dir), run_at, seed
        )
        purge_drawn_candidates(tx, VISIT_POOL)
        with for_the_caller():
            return stage(drawn_df)


def draws_until_pool_empty(
    spark: SparkSession, data_dir: str, seed: Seed = DEFAULT_SEED
) -> DataFrame:
    """Split the entire pool into successive random draws of the configured size."""
    pool = read_table(spark, data_dir, VISIT_POOL)
    return build_draw_schedule(pool, _get_rows_per_draw(spark, data_dir), seed)


def sampling_cycle(
    spark: SparkSession,
    data_dir: str,
    start: datetime = DEFAULT_RUN_TIME,
    cycles: int = 3,
    seed: Seed = DEFAULT_SEED,
) -> DataFrame:
    """Run hourly sampling cycles on the visit pool; return drawn and remaining counts per cycle and employee."""
    warehouse = create_scratch_warehouse(
        spark, data_dir, SETTINGS_LOG, VISIT_POOL, *DEFAULT_SOURCES
    )
    for hour in range(cycles):
        with warehouse.transaction() as tx:
            if settings := get_active_settings(tx.read(SETTINGS_LOG)):
                run_cycle(
                    tx,
                    start + timedelta(hours=hour),
                    replace(settings, **VISIT_POOL_SETTINGS),
                    seed,
                )
    cycle_no = (
        F.timestamp_diff("HOUR", timestamp_ntz_literal(start), "run_at").cast("int") + 1
    )
    return (
        warehouse.read(CYCLE_LOG).select(cycle_no.alias("cycle_no"), "*").drop("run_at")
    )


def expire_pool_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expire candidates from earlier days and return the expired and retained row counts per employee."""
    warehouse = create_scratch_warehouse(spark, data_dir, VISIT_POOL)
    before_df = warehouse.read(VISIT_POOL).selectExpr(
        "employers_id", "1 AS held", "0 AS kept"
    )
    with warehouse.transaction() as tx:
        expire_candidates_before(tx, VISIT_POOL)
    after_df = warehouse.read(VISIT_POOL).selectExpr(
        "employers_id", "0 AS held", "1 AS kept"
    )
    return (
        union_all([before_df, after_df])
        .groupBy("employers_id")
        .agg(
            F.expr("sum(held - kept) AS rows_expired"),
            F.sum("kept").alias("rows_kept"),
            F.expr("sum(kept) = 0 AS exhausted"),
        )
    )


def assign_visit_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each pool row to the visit id it would receive, ordered by date, employee and pool id."""
    pool = read_table(spark, data_dir, VISIT_POOL)
    pool = pool.selectExpr("id AS pool_id", "pool_date", "employers_id")
    row_count = pool.count()
    with create_scratch_warehouse(spark, data_dir, VISITS).transaction() as tx:
        id_offset = reserve_ids(tx, VISITS, row_count)
    order_by = [*nulls_last("pool_date"), *nulls_last("employers_id"), "pool_id"]
    return assign_ids(pool, order_by, id_offset, row_count).selectExpr(
        "pool_id", "id AS new_id"
    )
