"""Predict the probability that a product is out of stock at its next stock count."""

from __future__ import annotations

import logging

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.ordered import next_row, previous_row, row_number, running_sum
from tallyhouse.plans.inventory.series import (
    deliveries_to_flows,
    filter_valid_counts,
    with_flows,
)
from tallyhouse.schemas import DELIVERIES, STOCK_COUNTS
from tallyhouse.sources.scratch import stage
from tallyhouse.sources.tables import read_tables

logger = logging.getLogger(__name__)

TEST_DAYS = 90
MAX_PASSES = 300


def _log_units_sql(units_expr: str) -> str:
    return f"log1p(greatest({units_expr}, 0))"


# Point-in-time features, using only what is known about a series on the count date.
FEATURES = {
    "stock": _log_units_sql("stock_count"),
    "is_empty": "double(stock_count <= 0)",
    "stock_before": _log_units_sql("coalesce(before.stock_count, stock_count)"),
    "usual_stock": "log_stock_so_far / counts_so_far",
    "empty_rate": "empty_so_far / (counts_so_far + 2)",
    "intake": _log_units_sql("delivered"),
}


def build_stockout_dataset(counts: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Build one example per count that has a next count, with ``features`` and the label ``ran_out``.

    ``ran_out`` is true if the next count is a stockout, and ``is_test`` if it falls in the latest 90 days.
    """
    counts = filter_valid_counts(counts, "stock_count")
    history = with_flows(
        counts,
        deliveries_to_flows(deliveries),
        before=previous_row("stock_count"),
        after=next_row("revizion_date", "stock_count"),
        counts_so_far=row_number(),
        empty_so_far=running_sum(F.expr("int(stock_count <= 0)")),
        log_stock_so_far=running_sum(F.expr(_log_units_sql("stock_count"))),
    )
    max_date = counts.agg(F.max("revizion_date")).scalar()
    return history.filter("after IS NOT NULL").select(
        "id",
        F.expr("after.stock_count <= 0 AS ran_out"),
        (F.datediff(max_date, "after.revizion_date") < TEST_DAYS).alias("is_test"),
        F.array(*map(F.expr, FEATURES.values())).alias("features"),
    )


def predict_stockout_risks(counts: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Fit a logistic regression on the training set and predict ``risk`` for each test example."""
    dataset = stage(build_stockout_dataset(counts, deliveries)).withColumns(
        {
            "features": array_to_vector(F.col("features")),
            "label": F.expr("double(ran_out)"),
        }
    )
    train_df = dataset.filter("NOT is_test")
    test_df = dataset.filter("is_test")
    num_examples, num_stockouts = train_df.selectExpr(
        "count(*)", "count_if(ran_out)"
    ).first()
    if num_stockouts in (0, num_examples):
        # A classifier needs both classes, so fall back to the Laplace-smoothed base rate.
        return test_df.select(
            "id",
            "ran_out",
            F.lit((num_stockouts + 1) / (num_examples + 2)).alias("risk"),
        )
    model = LogisticRegression(regParam=1e-3, maxIter=MAX_PASSES, tol=1e-4).fit(
        train_df
    )
    if model.summary.totalIterations >= MAX_PASSES:
        logger.warning("the stockout model had not settled after %d passes", MAX_PASSES)
    risk = vector_to_array(F.col("probability"))[1]
    return model.transform(test_df).select("id", "ran_out", risk.alias("risk"))


def predict_stockout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted stockout risk and the actual outcome for the latest counts."""
    return predict_stockout_risks(
        *read_tables(spark, data_dir, STOCK_COUNTS, DELIVERIES)
    )
