"""Reproducible random samples for audits, and sample-based estimates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.nulls import not_null
from tallyhouse.functions.randomness import DEFAULT_SEED, Seed
from tallyhouse.operators.sampling import sample_n, sample_per_group
from tallyhouse.schemas import STOCK_COUNTS, VISITS
from tallyhouse.sources.tables import read_table


def estimate_turnover(
    visits: DataFrame, k: int = 400, seed: Seed = DEFAULT_SEED
) -> DataFrame:
    """Estimate each shop's turnover from a sample of ``k`` visits.

    The standard error includes the finite population correction.
    """
    amounts = visits.filter(not_null("shop_id", "line_size")).select(
        "id", "shop_id", "line_size"
    )
    std_error_sql = """IF(sample_size = visit_count, 0,
                  sqrt(variance * visit_count * (visit_count - sample_size) / sample_size))"""
    return (
        sample_per_group(amounts, ["shop_id"], ["id"], k, seed)
        .groupBy("shop_id", F.col("group_size").alias("visit_count"))
        .agg(
            F.count("*").alias("sample_size"),
            F.sum("line_size").alias("sample_total"),
            F.var_samp("line_size").alias("variance"),
        )
        .selectExpr(
            "shop_id",
            "visit_count",
            "sample_size",
            "sample_total * (visit_count / sample_size) AS total_estimate",
            f"{std_error_sql} AS standard_error",
        )
    )


def sample_products(
    spark: SparkSession, data_dir: str, n: int = 500, seed: Seed = DEFAULT_SEED
) -> DataFrame:
    """Return a uniform sample of ``n`` stock counts from the whole table."""
    counts = read_table(spark, data_dir, STOCK_COUNTS)
    return sample_n(
        counts.select("id", "product_name", "shop_id", "revizion_date"), ["id"], n, seed
    )


def sample_visits_per_shop(
    spark: SparkSession, data_dir: str, k: int = 100, seed: Seed = DEFAULT_SEED
) -> DataFrame:
    """Return a stratified sample of ``k`` uniformly drawn visits per shop, regardless of shop size."""
    sample = sample_per_group(
        read_table(spark, data_dir, VISITS), ["shop_id"], ["id"], k, seed
    )
    return sample.selectExpr(
        "shop_id",
        "sample_no",
        "group_size AS shop_visits",
        "id",
        "visit_date",
        "line_size",
    )


def approx_turnover_from_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each shop's turnover and its standard error from a sample of 400 visits."""
    return estimate_turnover(read_table(spark, data_dir, VISITS))
