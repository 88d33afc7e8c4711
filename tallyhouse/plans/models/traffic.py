"""Visit traffic models: per-shop forecasts and shop segmentation by weekday profile."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.nulls import not_null
from tallyhouse.functions.randomness import DEFAULT_SEED
from tallyhouse.operators.kmeans import with_cluster
from tallyhouse.plans.reports.shops import aggregate_daily_visits
from tallyhouse.schemas import VISITS
from tallyhouse.sources.scratch import stage
from tallyhouse.sources.tables import read_table

HORIZON_DAYS = 28

# Half-life of the exponential decay that weights past days in a shop's current level.
HALF_LIFE_DAYS = 14

# Pseudo-count added to each weekday to shrink a low-traffic shop's profile towards uniform.
WEEKDAY_PRIOR = 2


def forecast_visits(visits: DataFrame, backtest: bool = False) -> DataFrame:
    """Forecast each shop's daily visits for the four weeks after the latest visit.

    With ``backtest``, the latest four weeks are held out and forecast instead, for comparison with
    ``actual_visits``. The forecast is the shop's share of visits on that weekday times its weekly
    level, an exponentially weighted mean in which days without visits count as 0.
    """
    max_date = visits.filter(not_null("shop_id")).agg(F.max("visit_date")).scalar()
    forecast_origin = F.date_sub(max_date, HORIZON_DAYS if backtest else 0)
    decay = f"{0.5 ** (1 / HALF_LIFE_DAYS)}D"
    weekday_count_exprs = [
        f"sum(IF(age >= 0 AND weekday(visit_date) = {day}, visit_count, 0)) + {WEEKDAY_PRIOR}"
        for day in range(7)
    ]
    shop_stats = (
        aggregate_daily_visits(visits)
        .withColumn("origin", forecast_origin)
        .withColumn("age", F.datediff("origin", "visit_date"))
        .groupBy("shop_id", "origin")
        .agg(
            F.max("age").alias("oldest"),
            F.expr(f"array({', '.join(weekday_count_exprs)}) AS profile"),
            F.expr(
                f"sum(IF(age >= 0, visit_count * pow({decay}, age), 0)) AS recent_visits"
            ),
            F.expr(
                "map_from_entries(collect_list(IF(age < 0, struct(-age, visit_count), NULL)))"
            ).alias("actual"),
        )
        .filter("oldest >= 0")
    )
    exposure = f"""aggregate(sequence(0, oldest), 0D, (total, age) ->
                     total + pow({decay}, age) * profile[weekday(date_sub(origin, age))])"""
    return (
        shop_stats.withColumn("level", F.expr(f"recent_visits / {exposure}"))
        .withColumn("ahead", F.expr(f"explode(sequence(1, {HORIZON_DAYS}))"))
        .selectExpr(
            "shop_id",
            "date_add(origin, ahead) AS visit_date",
            "coalesce(try_element_at(actual, ahead), 0) AS actual_visits",
            "level * profile[weekday(date_add(origin, ahead))] AS forecast",
        )
    )


def compute_weekday_profiles(visits: DataFrame, min_visits: int) -> DataFrame:
    """Compute the share of visits per weekday, Monday to Sunday, for shops with at least ``min_visits``."""
    weekday_counts_sql = ", ".join(
        f"count_if(weekday(visit_date) = {day})" for day in range(7)
    )
    return (
        visits.filter(not_null("shop_id", "visit_date"))
        .groupBy("shop_id")
        .agg(
            F.count("*").alias("visit_count"),
            F.expr(f"array({weekday_counts_sql}) AS weekdays"),
        )
        .filter(F.col("visit_count") >= min_visits)
        .selectExpr(
            "shop_id",
            "visit_count",
            "int(array_position(weekdays, array_max(weekdays))) AS peak_weekday",
            "transform(weekdays, visits -> visits / visit_count) AS profile",
        )
    )


def cluster_by_weekday_profile(
    visits: DataFrame,
    num_segments: int = 4,
    min_visits: int = 50,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Cluster shops by weekday profile with k-means, numbering segments in order of lowest shop id."""
    profiles = stage(compute_weekday_profiles(visits, min_visits))
    clustered = with_cluster(profiles, ["shop_id"], "profile", num_segments, seed)
    centroid = F.array(*[F.avg(F.get("profile", day)) for day in range(7)])
    centroids = (
        clustered.groupBy("cluster")
        .agg(
            F.struct(F.min("shop_id"), "cluster", centroid.alias("centre")).alias(
                "summary"
            )
        )
        .agg(F.sort_array(F.collect_list("summary")).alias("summaries"))
        .select(F.posexplode("summaries"))
        .selectExpr("pos + 1 AS segment", "col.cluster", "col.centre")
    )
    squared_distance = " + ".join(
        f"pow(profile[{day}] - centre[{day}], 2)" for day in range(7)
    )
    # Safe to broadcast: there are at most `num_segments` centroids.
    return clustered.join(F.broadcast(centroids), "cluster").selectExpr(
        "shop_id",
        "visit_count",
        "peak_weekday",
        "segment",
        f"sqrt({squared_distance}) AS segment_distance",
    )


def forecast_shop_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the forecast on the latest four weeks, returning actual and forecast daily visits per shop."""
    return forecast_visits(read_table(spark, data_dir, VISITS), backtest=True)


def forecast_next_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each shop's daily visits for the four weeks after the latest visit."""
    return forecast_visits(read_table(spark, data_dir, VISITS)).drop("actual_visits")


def segment_shops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster shops into four segments by the distribution of their visits across weekdays."""
    return cluster_by_weekday_profile(read_table(spark, data_dir, VISITS))
