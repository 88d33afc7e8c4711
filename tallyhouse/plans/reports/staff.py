"""Staff reports: monthly employee rankings and groups of shops that share staff."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions.dates import month_start
from tallyhouse.functions.money import sum_or_zero
from tallyhouse.functions.nulls import not_null
from tallyhouse.operators.components import with_component
from tallyhouse.operators.joins import join_aggregate, join_null_safe
from tallyhouse.schemas import EMPLOYEES, VISITS
from tallyhouse.sources.scratch import stage
from tallyhouse.sources.tables import read_table, read_tables


def rank_employees(visits: DataFrame, employees: DataFrame) -> DataFrame:
    """Compute monthly metrics per employee, ranked by visits served within their home shop.

    The window ranks only the distinct visit counts of a shop and month, so each window partition
    has at most sqrt(2 * total visits) rows, regardless of headcount.
    """
    home_shops = employees.selectExpr(
        "id AS employer_id", "shop_id AS home_shop_id", "salary"
    )
    monthly_stats = stage(
        visits.filter(not_null("visit_date"))
        .groupBy("employer_id", month_start("visit_date").alias("visit_month"))
        .agg(
            F.count("*").alias("visit_count"),
            # Count distinct days with a day-of-month bitmask to avoid a second shuffle.
            F.expr(
                "bigint(bit_count(bit_or(shiftleft(1L, day(visit_date))))) AS active_days"
            ),
            sum_or_zero("line_size").alias("line_total"),
        )
        .join(home_shops.filter(not_null("home_shop_id")), "employer_id")
    )
    rank_keys = ["home_shop_id", "visit_month", "visit_count"]
    rank_window = Window.partitionBy("home_shop_id", "visit_month").orderBy(
        F.desc("visit_count")
    )
    rank = F.sum("count").over(rank_window) - F.col("count") + 1
    ranks = (
        monthly_stats.groupBy(*rank_keys)
        .count()
        .select(*rank_keys, rank.cast("int").alias("place"))
    )
    return join_aggregate(monthly_stats, ranks, rank_keys).selectExpr(
        "employer_id",
        "visit_month",
        "home_shop_id",
        "visit_count",
        "active_days",
        "line_total",
        "IF(salary > 0, line_total / salary, NULL) AS total_per_salary",
        "place",
    )


def find_staff_sharing_groups(visits: DataFrame, min_visits: int = 5) -> DataFrame:
    """Find connected components of shops linked by employees who served at least ``min_visits`` in each."""
    employee_shops = (
        visits.filter(not_null("employer_id", "shop_id"))
        .groupBy("employer_id", "shop_id")
        .count()
        .filter(F.col("count") >= min_visits)
    )
    first_shops = employee_shops.groupBy("employer_id").agg(
        F.min("shop_id").alias("first_shop")
    )
    # Each employee adds an edge from their lowest shop id to each of their other shops, and is
    # counted only at that first shop to avoid double counting.
    edges = stage(
        join_null_safe(employee_shops, first_shops, ["employer_id"])
        .groupBy("shop_id", "first_shop")
        .agg(F.expr("count_if(shop_id = first_shop) AS employees"))
    )
    shops = edges.groupBy("shop_id").agg(F.sum("employees").alias("employees"))
    shop_components = with_component(
        shops, "shop_id", edges.select("shop_id", "first_shop")
    )
    component_totals = shop_components.groupBy("component").agg(
        F.count("*").alias("group_shops"), F.sum("employees").alias("group_employees")
    )
    return join_null_safe(shop_components, component_totals, ["component"]).selectExpr(
        "shop_id", "component AS group_id", "group_shops", "group_employees"
    )


def employer_month_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank employees by visits served within each home shop and month."""
    return rank_employees(*read_tables(spark, data_dir, VISITS, EMPLOYEES))


def shop_staff_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group shops that share staff, directly or transitively, so their staffing can be assessed together."""
    return find_staff_sharing_groups(read_table(spark, data_dir, VISITS))
