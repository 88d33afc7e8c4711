"""Impute missing visit amounts with a log-linear regression."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.joins import join_star
from tallyhouse.operators.regression import fit_linear
from tallyhouse.schemas import EMPLOYEES, SHOPS, STOCK_COUNTS, VISITS
from tallyhouse.sources.tables import read_tables

TEST_DAYS = 56


def predict_amounts(
    visits: DataFrame, counts: DataFrame, shops: DataFrame, employees: DataFrame
) -> DataFrame:
    """Predict missing amounts (``fill``) and, for evaluation, those in the holdout period (``test``).

    The log amount is regressed on product price, pack size, shop area and employee experience,
    using visits before the holdout period. Exponentiating the prediction estimates the median,
    which is robust to outliers.
    """
    max_date = visits.agg(F.max("visit_date")).first()[0]
    in_train_period = F.col("visit_date") <= F.lit(
        max_date and max_date - timedelta(days=TEST_DAYS)
    )
    split_label = (
        F.when(F.isnull("line_size"), "fill")
        .when(F.expr("line_size > 0") & in_train_period, "train")
        .when(F.expr("line_size > 0") & ~in_train_period, "test")
    )
    dataset = join_star(
        visits.withColumn("row_use", split_label),
        shop_id=shops.select("id", _safe_log("square")),
        employer_id=employees.select("id", "years_exp"),
        product_id=counts.select(
            "id", _safe_log("price_sale_out"), _safe_log("base_size")
        ),
    )
    feature_cols = ["price_sale_out", "base_size", "square", "years_exp"]
    log_prediction = fit_linear(
        dataset.filter("row_use = 'train'"), feature_cols, _safe_log("line_size")
    )
    if log_prediction is None:
        dataset = dataset.limit(0)
        log_prediction = F.lit(0.0)
    return dataset.filter("row_use IN ('fill', 'test')").select(
        "id", "row_use", "line_size", F.exp(log_prediction).alias("predicted")
    )


def _safe_log(col_name: str) -> Column:
    """Return the column's natural log under the same name, or null unless the value is positive and finite."""
    return F.expr(
        f"IF({col_name} > 0 AND {col_name} < double('inf'), ln({col_name}), NULL) AS {col_name}"
    )


def predict_line_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict amounts for visits that lack one, and for the latest eight weeks as a test set."""
    return predict_amounts(
        *read_tables(spark, data_dir, VISITS, STOCK_COUNTS, SHOPS, EMPLOYEES)
    )
