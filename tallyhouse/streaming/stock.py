"""Maintain the latest stock count per shop and product, and answer streamed lookup requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.operators.joins import join_null_safe, union_all
from tallyhouse.operators.ranking import top_per_group
from tallyhouse.plans.inventory.series import (
    SERIES_KEY,
    SERIES_ORDER,
    filter_valid_counts,
)
from tallyhouse.plans.lookups.replies import build_summary_replies
from tallyhouse.plans.marts.stock import STOCK_MART, refresh_stock_mart
from tallyhouse.schemas import DELIVERIES, REQUESTS, STOCK_COUNTS, Table
from tallyhouse.sources.changes import filter_new_rows, upsert
from tallyhouse.sources.warehouse import (
    Transaction,
    Warehouse,
    create_scratch_warehouse,
)
from tallyhouse.streaming.runner import replay_into, start_stream

_COUNT_STRUCT_TYPE = "struct<revizion_date:date,id:bigint,stock_count:bigint>"

CURRENT_STOCK = Table(
    "marts",
    "current_stock",
    {
        "shop_id": "bigint",
        "product_name": "string",
        "id": "bigint",
        "revizion_date": "date",
        "stock_count": "bigint",
        "stock_change": "bigint",
        "counts_seen": "bigint",
        "count_before": _COUNT_STRUCT_TYPE,
    },
    key=SERIES_KEY,
    partition_by="pmod(shop_id, 16)",
)

LOOKUP_SUMMARIES = Table(
    "marts",
    "lookup_summaries",
    {
        "request_id": "bigint",
        "status": "string",
        "row_count": "bigint",
        "shop_count": "bigint",
        "newest_date": "date",
    },
    key=["request_id"],
)


def compute_stock_updates(current_df: DataFrame, counts: DataFrame) -> DataFrame:
    """Return the updated current-stock rows for the series that appear in ``counts``.

    Only the two latest counts per series are stored, since an incoming count can affect no others.
    """
    counts = filter_valid_counts(counts, "stock_count")
    existing_df = join_null_safe(
        current_df, counts.select(*SERIES_KEY).distinct(), SERIES_KEY, "left_semi"
    )
    candidates_df = union_all(
        [
            counts.select(
                *SERIES_KEY, *SERIES_ORDER, "stock_count", F.lit(1).alias("counts_seen")
            ),
            existing_df.select(
                *SERIES_KEY, *SERIES_ORDER, "stock_count", "counts_seen"
            ),
            existing_df.filter("count_before IS NOT NULL").select(
                *SERIES_KEY, "count_before.*"
            ),
        ]
    )
    count_struct = F.struct(*SERIES_ORDER, "stock_count")
    return (
        top_per_group(
            candidates_df, SERIES_KEY, list(map(F.desc, SERIES_ORDER)), 2, rank_as="age"
        )
        .groupBy(*SERIES_KEY)
        .agg(
            F.max(count_struct).alias("newest"),
            F.max(F.when(F.col("age") == 2, count_struct)).alias("before"),
        )
        .join(
            candidates_df.groupBy(*SERIES_KEY).agg(
                F.sum("counts_seen").alias("counts_seen")
            ),
            SERIES_KEY,
        )
        .selectExpr(
            *SERIES_KEY,
            "newest.*",
            "newest.stock_count - before.stock_count AS stock_change",
            "counts_seen",
            "before AS count_before",
        )
    )


def start_current_stock(
    warehouse: Warehouse, counts: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Upsert the current stock of every series that appears in each micro-batch of counts."""

    def process_batch(tx: Transaction, batch_df: DataFrame) -> None:
        upsert(
            tx, CURRENT_STOCK, compute_stock_updates(tx.read(CURRENT_STOCK), batch_df)
        )

    return start_stream(warehouse, "current_stock", counts, process_batch, every)


def start_lookup_replies(
    warehouse: Warehouse, requests: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Answer each incoming lookup request once, using the stock mart as of processing time."""

    def process_batch(tx: Transaction, batch_df: DataFrame) -> None:
        new_requests_df = filter_new_rows(tx, batch_df, LOOKUP_SUMMARIES)
        tx.append(
            LOOKUP_SUMMARIES,
            build_summary_replies(new_requests_df, tx.read(STOCK_MART)),
        )

    return start_stream(warehouse, "lookups", requests, process_batch, every)


def stream_current_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all stock counts and return each series' latest count and its change from the previous one."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    replay_into(warehouse, start_current_stock, data_dir, STOCK_COUNTS)
    return warehouse.read(CURRENT_STOCK).drop("count_before")


def stream_lookup_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the stock mart, replay the lookup requests against it and return the replies."""
    warehouse = create_scratch_warehouse(spark, data_dir, STOCK_COUNTS, DELIVERIES)
    with warehouse.transaction() as tx:
        refresh_stock_mart(tx)
    replay_into(warehouse, start_lookup_replies, data_dir, REQUESTS)
    return warehouse.read(LOOKUP_SUMMARIES)
