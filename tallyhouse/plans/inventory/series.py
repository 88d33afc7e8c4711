"""Stock count series, the periods between counts and the flows (deliveries, visits) in each period.

A series is the stock counts for one exact product name in one shop, ordered by date and then ID.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.dates import OPEN_END_DATE
from tallyhouse.functions.money import sum_or_zero
from tallyhouse.functions.nulls import not_null, nulls_last
from tallyhouse.operators.joins import join_dimension, union_all
from tallyhouse.operators.ordered import (
    Ordering,
    ScanStep,
    next_row,
    backward_fill,
    previous_row,
    scan,
)
from tallyhouse.schemas import STOCK_COUNTS
from tallyhouse.sources.tables import read_table

SERIES_KEY = ["shop_id", "product_name"]
SERIES_ORDER = ["revizion_date", "id"]


def filter_valid_counts(counts: DataFrame, *extra_required_cols: str) -> DataFrame:
    """Keep counts whose series key, date and ``extra_required_cols`` are all non-null."""
    return counts.filter(not_null(*SERIES_KEY, "revizion_date", *extra_required_cols))


def filter_purchases(deliveries: DataFrame) -> DataFrame:
    """Keep deliveries with a positive quantity and a non-null price, which excludes returns."""
    return deliveries.filter("deliv_count > 0 AND price_sale_in IS NOT NULL")


def join_to_series(events: DataFrame, counts: DataFrame) -> DataFrame:
    """Add ``product_name`` to deliveries or visits by joining to counts on product and shop ID."""
    product_names = counts.selectExpr("id AS product_id", *SERIES_KEY)
    return join_dimension(events, product_names, ["product_id", "shop_id"])


def with_next_count(counts: DataFrame) -> DataFrame:
    """Add the date and quantity of the next count in the series. Null dates sort last."""
    counts_with_next = scan(
        counts,
        SERIES_KEY,
        [*nulls_last("revizion_date"), "id"],
        _next=next_row("revizion_date", "stock_count"),
    )
    return counts_with_next.withColumns(
        {
            "next_revizion_date": F.coalesce(
                "_next.revizion_date", F.lit(OPEN_END_DATE)
            ),
            "next_revizion_count": F.col("_next.stock_count"),
            "period_days": F.datediff("_next.revizion_date", "revizion_date"),
        }
    ).drop("_next")


def with_flows(counts: DataFrame, flows: DataFrame, **steps: ScanStep) -> DataFrame:
    """Add flow totals since the previous count to each valid count, then apply the scan ``steps``.

    ``flows`` has ``product_id``, ``shop_id``, ``day`` and any numeric columns. Each flow is assigned
    to the first count in its series on or after its day. Flows are aggregated to one row per series
    and day, then unioned and sorted with the counts, which avoids a range join.
    """
    measure_cols = [
        name for name in flows.columns if name not in ("product_id", "shop_id", "day")
    ]
    non_key_cols = [name for name in counts.columns if name not in SERIES_KEY]
    daily_flows = (
        join_to_series(flows.filter(not_null("day")), counts)
        .groupBy(*SERIES_KEY, F.col("day").alias("revizion_date"))
        .agg(*[F.sum(name).alias(name) for name in measure_cols])
    )
    # Flow rows have a null ID, so they sort before counts on the same day.
    ordering = Ordering.of(counts, SERIES_KEY, SERIES_ORDER)
    period_totals = (
        ordering.scan(union_all([counts, daily_flows]), _count_id=backward_fill("id"))
        .filter(not_null("_count_id"))
        .groupBy(*SERIES_KEY, "_count_id")
        .agg(
            *[F.max(name).alias(name) for name in non_key_cols],
            *[sum_or_zero(name).alias(name) for name in measure_cols],
        )
    )
    return ordering.scan(period_totals.drop("_count_id"), **steps)


def deliveries_to_flows(deliveries: DataFrame) -> DataFrame:
    """Convert deliveries to flows with ``delivered`` (units) and ``spent`` (cost) measures."""
    return deliveries.selectExpr(
        "product_id",
        "shop_id",
        "delivery_day AS day",
        "deliv_count AS delivered",
        "deliv_count * price_sale_in AS spent",
    )


def closed_periods(counts: DataFrame, flows: DataFrame, **steps: ScanStep) -> DataFrame:
    """Return one row per pair of consecutive counts: the closing count with the period's flow totals.

    ``opening`` is the previous count, and ``units_gone`` is the stock outflow between the two.
    """
    opening = previous_row("id", "revizion_date", "stock_count", "price_sale_out")
    periods = with_flows(counts, flows, opening=opening, **steps).filter(
        "opening IS NOT NULL"
    )
    return periods.withColumn(
        "units_gone", F.expr("opening.stock_count + delivered - stock_count")
    )


def count_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid count with the date and quantity of the next count for its product and shop."""
    return with_next_count(
        filter_valid_counts(read_table(spark, data_dir, STOCK_COUNTS))
    ).select(
        "id",
        *SERIES_KEY,
        "revizion_date",
        "stock_count",
        "next_revizion_date",
        "next_revizion_count",
        "period_days",
    )
