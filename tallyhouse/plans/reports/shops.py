"""Shop reports: size bands, daily time series, monthly performance and rollups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions.dates import month_start
from tallyhouse.functions.money import sum_or_zero
from tallyhouse.functions.nulls import not_null
from tallyhouse.operators.as_of import as_of_join
from tallyhouse.operators.skew import choose_partition_count
from tallyhouse.plans.inventory.sales import month_gross_margin
from tallyhouse.schemas import EMPLOYEES, MARKET_BANDS, SHOPS, VISITS
from tallyhouse.sources.tables import read_table, read_tables

# The grain at index n groups by the first n rollup columns.
GRAINS = ["chain", "city", "shop", "month"]
ROLLUP_COLUMNS = ["city", "shop_id", "visit_month"]


def with_size_band(shops: DataFrame, bands: DataFrame) -> DataFrame:
    """Add ``band``: the size band with the largest ``min_square`` not exceeding the shop's area."""
    lower_bounds = (
        bands.filter(not_null("min_square"))
        .groupBy(F.col("min_square").cast("double").alias("area"))
        .agg(F.min(F.struct("size_name", "count_employers", "base_cost")).alias("band"))
    )
    shops_with_area = shops.withColumn("area", F.col("square").cast("double"))
    return as_of_join(shops_with_area, lower_bounds, "area").drop("area")


def aggregate_staff_per_shop(employees: DataFrame) -> DataFrame:
    return employees.groupBy("shop_id").agg(
        F.count("*").alias("staff"), sum_or_zero("salary").alias("payroll")
    )


def compare_staffing_to_band(
    shops: DataFrame, bands: DataFrame, employees: DataFrame
) -> DataFrame:
    """Return each shop's size band, headcount, payroll and headcount in excess of the band's target."""
    return (
        with_size_band(shops.selectExpr("id AS shop_id", "square"), bands)
        .join(aggregate_staff_per_shop(employees), "shop_id", "left")
        .fillna(0, subset=["staff", "payroll"])
        .selectExpr(
            "shop_id",
            "band.*",
            "staff",
            "payroll",
            "staff - band.count_employers AS staff_gap",
        )
    )


def operating_result(margins: DataFrame, staffing: DataFrame) -> DataFrame:
    """Subtract payroll and band base cost from each known shop's monthly margin; null without a band.

    Neither cost has history in the source tables, so the current amounts are applied to every month.
    """
    return margins.join(staffing, "shop_id").selectExpr(
        "shop_id",
        "revizion_month",
        "margin",
        "payroll",
        "base_cost",
        "margin - payroll - double(base_cost) AS operating_result",
    )


def aggregate_daily_visits(visits: DataFrame) -> DataFrame:
    """Compute ``visit_count`` and ``line_total`` for each shop and day that has visits."""
    return (
        visits.filter(not_null("shop_id", "visit_date"))
        .groupBy("shop_id", "visit_date")
        .agg(
            F.count("*").alias("visit_count"),
            sum_or_zero("line_size").alias("line_total"),
        )
    )


def build_dense_daily_series(visits: DataFrame) -> DataFrame:
    """Return one row per day from each shop's first visit to its last, with rolling and cumulative counts."""
    daily_window = Window.partitionBy("shop_id").orderBy("visit_date")

    def rolling_visit_count(start_offset: int) -> Column:
        return F.sum("visit_count").over(daily_window.rowsBetween(start_offset, 0))

    gap_end = F.coalesce(
        F.date_sub(F.lead("visit_date").over(daily_window), 1), "visit_date"
    )
    return (
        aggregate_daily_visits(visits)
        .withColumn("gap_end", gap_end)
        .select(
            "*",
            F.posexplode(F.sequence("visit_date", "gap_end")).alias("offset", "day"),
        )
        .selectExpr(
            "shop_id",
            "day AS visit_date",
            "IF(offset = 0, visit_count, 0) AS visit_count",
            "IF(offset = 0, line_total, 0) AS line_total",
        )
        .withColumns(
            {
                "visits_7d": rolling_visit_count(-6),
                "visits_28d": rolling_visit_count(-27),
                "visits_to_date": rolling_visit_count(Window.unboundedPreceding),
            }
        )
    )


def compute_monthly_performance(
    visits: DataFrame, shops: DataFrame, employees: DataFrame
) -> DataFrame:
    """Compute monthly turnover per employee and unit of area, with prior-month and prior-year visits."""
    monthly_window = Window.partitionBy("shop_id").orderBy(
        F.expr("year(visit_month) * 12 + month(visit_month)")
    )

    def lagged_visit_count(months: int) -> Column:
        lag_window = monthly_window.rangeBetween(-months, -months)
        return F.coalesce(F.sum("visit_count").over(lag_window), F.lit(0))

    return (
        visits.filter(not_null("visit_date"))
        .groupBy("shop_id", month_start("visit_date").alias("visit_month"))
        .agg(
            F.count("*").alias("visit_count"),
            sum_or_zero("line_size").alias("line_total"),
        )
        .join(shops.selectExpr("id AS shop_id", "square"), "shop_id")
        .join(aggregate_staff_per_shop(employees), "shop_id", "left")
        .withColumns(
            {
                "total_per_employee": F.expr("line_total / staff"),
                "total_per_square": F.expr("IF(square > 0, line_total / square, NULL)"),
                "prior_month_visits": lagged_visit_count(1),
                "prior_year_visits": lagged_visit_count(12),
            }
        )
        .drop("square", "staff", "payroll")
    )


def roll_up_visits(visits: DataFrame, shops: DataFrame) -> DataFrame:
    """Compute totals and exact distinct counts at chain, city, shop and shop-month grain.

    Within each group of a grain, an employee or product is counted only in the first shop and month
    it appears in. This makes the distinct counts additive, so only one row per shop and month has
    to be exploded across the four grains.
    """

    def count_first_occurrences(member_type: str) -> Column:
        is_member = (F.col("kind") == member_type) & F.isnotnull("member")
        return F.array(
            *[F.count_if(is_member & F.col(f"first_in_{grain}")) for grain in GRAINS]
        )

    group_cols = [
        F.expr(f"IF(depth > {index}, {name}, NULL) AS {name}")
        for index, name in enumerate(ROLLUP_COLUMNS)
    ]
    return (
        _aggregate_monthly_members(visits, shops)
        .groupBy(*ROLLUP_COLUMNS)
        .agg(
            F.expr("sum(IF(kind = 'employer_id', visits, 0)) AS visit_count"),
            F.expr("sum(IF(kind = 'employer_id', amount, 0)) AS line_total"),
            count_first_occurrences("employer_id").alias("employees"),
            count_first_occurrences("product_id").alias("products"),
        )
        .select("*", F.posexplode(F.lit(GRAINS)).alias("depth", "grain"))
        .groupBy("grain", *group_cols)
        .agg(
            F.expr("sum(visit_count) AS visit_count"),
            F.expr("sum(line_total) AS line_total"),
            F.expr("sum(employees[depth]) AS employees"),
            F.expr("sum(products[depth]) AS products"),
        )
    )


def _aggregate_monthly_members(visits: DataFrame, shops: DataFrame) -> DataFrame:
    """Aggregate visits per shop, month and member (employee or product), with ``first_in_<grain>`` flags.

    Each member has one row per shop and month, regardless of its visit count. The partition count
    scales with the input to keep task size bounded.
    """
    member_types = ["employer_id", "product_id"]
    monthly_keys = ["shop_id", "visit_month", "kind", "member"]
    num_partitions = choose_partition_count(
        visits.sparkSession, len(member_types) * visits.count()
    )
    # Null members are excluded from the distinct counts, so spread them by shop to avoid skew.
    member_keys = ["member", "kind", "shop_of_null"]
    previous = F.lag(F.struct(*ROLLUP_COLUMNS)).over(
        Window.partitionBy(*member_keys).orderBy(*ROLLUP_COLUMNS)
    )
    change_conditions = [
        "before IS NULL",
        *[f"before.{name} IS DISTINCT FROM {name}" for name in ROLLUP_COLUMNS],
    ]
    first_flags = {
        f"first_in_{grain}": F.expr(" OR ".join(change_conditions[:n]))
        for n, grain in enumerate(GRAINS, 1)
    }
    return (
        visits.withColumn("visit_month", month_start("visit_date"))
        .unpivot(
            ["shop_id", "visit_month", "line_size"], member_types, "kind", "member"
        )
        .repartition(num_partitions, *monthly_keys)
        .groupBy(*monthly_keys)
        .agg(F.count("*").alias("visits"), F.sum("line_size").alias("amount"))
        .join(shops.selectExpr("id AS shop_id", "city"), "shop_id", "left")
        .withColumn("shop_of_null", F.expr("IF(member IS NULL, shop_id, NULL)"))
        .repartition(num_partitions, *member_keys)
        .withColumn("before", previous)
        .withColumns(first_flags)
    )


def shop_size_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each shop to a floor-area band and compare its headcount to the band's target."""
    return compare_staffing_to_band(
        *read_tables(spark, data_dir, SHOPS, MARKET_BANDS, EMPLOYEES)
    )


def shop_operating_result(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each shop's monthly profit after cost of goods, payroll and band base cost."""
    return operating_result(
        month_gross_margin(spark, data_dir), shop_size_bands(spark, data_dir)
    )


def daily_shop_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each shop's gap-filled daily visits with rolling 7-day and 28-day totals."""
    return build_dense_daily_series(read_table(spark, data_dir, VISITS))


def shop_month_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each shop's monthly turnover per employee and area, with prior-month and prior-year visits."""
    return compute_monthly_performance(
        *read_tables(spark, data_dir, VISITS, SHOPS, EMPLOYEES)
    )


def visits_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up visits by chain, city, shop and month in one report."""
    return roll_up_visits(*read_tables(spark, data_dir, VISITS, SHOPS))
