"""Tests for model accuracy on holdout data and for leakage of holdout rows into training."""

from __future__ import annotations

from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tallyhouse.plans.models.amounts import predict_amounts, predict_line_size
from tallyhouse.plans.models.assortment import recommend_assortment, recommend_products
from tallyhouse.plans.models.prices import shop_price_levels
from tallyhouse.plans.models.stockouts import predict_stockout, build_stockout_dataset
from tallyhouse.plans.models.traffic import (
    forecast_next_weeks,
    forecast_shop_visits,
    forecast_visits,
    segment_shops,
    cluster_by_weekday_profile,
)
from tallyhouse.schemas import DELIVERIES, EMPLOYEES, SHOPS, STOCK_COUNTS, VISITS
from tallyhouse.sources.tables import read_table, read_tables
from tests.odd_tables import DAYS
from tests.support import to_multiset, read_stored_rows


def load_non_null_rows(data_dir, table, *columns):
    """Load ``columns`` into a pandas DataFrame, dropping rows where any of them is null."""
    rows = [
        [row[name] for name in columns] for row in read_stored_rows(data_dir, table)
    ]
    return pd.DataFrame([row for row in rows if None not in row], columns=columns)


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_price_levels_match_ten_iteration_pandas_reference(request, spark, folder):
    data_dir = request.getfixturevalue(folder)
    prices = load_non_null_rows(
        data_dir, STOCK_COUNTS, "shop_id", "product_name", "price_sale_out"
    )
    prices = prices[prices.price_sale_out > 0]
    log_price = np.log(prices.price_sale_out)
    shop_effect = 0
    for _ in range(10):
        product_effect = (
            (log_price - shop_effect).groupby(prices.product_name).transform("mean")
        )
        shop_effect = (
            (log_price - product_effect).groupby(prices.shop_id).transform("mean")
        )

    levels = shop_price_levels(spark, data_dir).collect()
    assert {
        row.shop_id: row.price_rows for row in levels
    } == prices.shop_id.value_counts().to_dict()
    expected = dict(zip(prices.shop_id, np.exp(shop_effect)))
    assert {row.shop_id: row.price_level for row in levels} == pytest.approx(
        expected, rel=1e-9
    )


def test_predicted_amounts_beat_median_baseline(spark, small_dir):
    predictions = predict_line_size(spark, small_dir).toPandas()
    visits = load_non_null_rows(
        small_dir, VISITS, "id", "visit_date", "line_size"
    ).query("line_size > 0")
    is_test = visits.visit_date > visits.visit_date.max() - timedelta(days=56)
    unlabeled_ids = [
        row["id"]
        for row in read_stored_rows(small_dir, VISITS)
        if row["line_size"] is None
    ]
    holdout = predictions[predictions.row_use == "test"]
    assert sorted(holdout.id) == sorted(visits.id[is_test])
    assert sorted(predictions.id[predictions.row_use == "fill"]) == sorted(
        unlabeled_ids
    )
    assert predictions.predicted.between(0, np.inf, inclusive="neither").all()

    baseline_mae = (
        (holdout.line_size - visits.line_size[~is_test].median()).abs().mean()
    )
    assert (holdout.line_size - holdout.predicted).abs().mean() <= 0.8 * baseline_mae


def test_holdout_amounts_do_not_leak_into_predictions(spark, odd_dir):
    visits, *other_tables = read_tables(
        spark, odd_dir, VISITS, STOCK_COUNTS, SHOPS, EMPLOYEES
    )
    factor = F.when(F.col("visit_date") > DAYS[-1] - timedelta(days=56), 9).otherwise(1)
    original, perturbed = (
        dict(predict_amounts(df, *other_tables).select("id", "predicted").collect())
        for df in (visits, visits.withColumn("line_size", F.col("line_size") * factor))
    )
    assert original == pytest.approx(perturbed)
    assert all(0 < predicted < np.inf for predicted in original.values())


def test_forecast_beats_seasonal_naive_baseline(spark, small_dir):
    visits = load_non_null_rows(small_dir, VISITS, "shop_id", "visit_date")
    daily_counts = visits.value_counts().to_dict()
    origin = visits.visit_date.max() - timedelta(days=28)
    rows = forecast_shop_visits(spark, small_dir).collect()
    assert to_multiset(row[:3] for row in rows) == to_multiset(
        (
            shop,
            origin + timedelta(n),
            daily_counts.get((shop, origin + timedelta(n)), 0),
        )
        for shop in set(visits.shop_id[visits.visit_date <= origin])
        for n in range(1, 29)
    )
    assert all(0 <= row.forecast < np.inf for row in rows)
    baseline = [
        daily_counts.get((row.shop_id, row.visit_date - timedelta(28)), 0)
        for row in rows
    ]
    baseline_sse = sum((row.actual_visits - n) ** 2 for row, n in zip(rows, baseline))
    assert (
        sum((row.actual_visits - row.forecast) ** 2 for row in rows)
        <= 0.8 * baseline_sse
    )

    history = read_table(spark, small_dir, VISITS).where(F.col("visit_date") <= origin)
    history_only_forecast = {
        row[:2]: row.forecast for row in forecast_visits(history).collect()
    }
    assert {row[:2]: row.forecast for row in rows} == pytest.approx(
        history_only_forecast
    )


def test_forecast_horizon_covers_four_weeks_after_latest_visit(spark, odd_dir):
    days = {row.visit_date for row in forecast_next_weeks(spark, odd_dir).collect()}
    assert days == {DAYS[-1] + timedelta(n) for n in range(1, 29)}


def test_stockout_risk_meets_auc_threshold(spark, small_dir):
    predictions = predict_stockout(spark, small_dir).toPandas()
    columns = ["shop_id", "product_name", "revizion_date", "id", "stock_count"]
    counts = load_non_null_rows(small_dir, STOCK_COUNTS, *columns).sort_values(columns)
    next_counts = counts.groupby(["shop_id", "product_name"]).shift(-1).dropna()
    next_counts = next_counts[
        next_counts.revizion_date > counts.revizion_date.max() - timedelta(days=90)
    ]
    expected = zip(counts.id[next_counts.index], next_counts.stock_count <= 0)
    assert to_multiset(zip(predictions.id, predictions.ran_out)) == to_multiset(
        expected
    )

    assert predictions.risk.between(0, 1).all()
    risk_diffs = np.subtract.outer(
        predictions.risk[predictions.ran_out].values,
        predictions.risk[~predictions.ran_out].values,
    )
    assert np.heaviside(risk_diffs, 0.5).mean() >= 0.8


def test_stockout_features_do_not_leak_future_data(spark, tiny_dir):
    counts, deliveries = read_tables(spark, tiny_dir, STOCK_COUNTS, DELIVERIES)
    cutoff = "DATE '2023-10-01'"
    perturbed_tables = (
        counts.withColumn(
            "stock_count", F.expr(f"stock_count * IF(revizion_date > {cutoff}, 0, 1)")
        ),
        deliveries.where(f"delivery_day <= {cutoff}"),
    )
    historical_ids = counts.where(f"revizion_date <= {cutoff}").select("id")
    original, perturbed = (
        dict(
            build_stockout_dataset(*tables)
            .join(historical_ids, "id")
            .select("id", "features")
            .collect()
        )
        for tables in ((counts, deliveries), perturbed_tables)
    )
    assert original and original == perturbed


def test_segments_explain_most_weekday_profile_variance(spark, small_dir):
    visits = load_non_null_rows(small_dir, VISITS, "shop_id", "visit_date")
    weekday_counts = pd.crosstab(
        visits.shop_id, visits.visit_date.map(lambda day: day.isoweekday())
    )
    weekday_counts = weekday_counts[weekday_counts.sum(axis=1) >= 50]
    profiles = weekday_counts.div(weekday_counts.sum(axis=1), axis=0)

    shops = segment_shops(spark, small_dir).toPandas().set_index("shop_id").sort_index()
    assert shops.visit_count.to_dict() == weekday_counts.sum(axis=1).to_dict()
    assert shops.peak_weekday.to_dict() == weekday_counts.idxmax(axis=1).to_dict()
    assert list(shops.segment.unique()) == [1, 2, 3, 4]
    residuals = profiles - profiles.groupby(shops.segment).transform("mean")
    assert list(shops.segment_distance) == pytest.approx(
        list(np.linalg.norm(residuals, axis=1))
    )
    assert (residuals**2).values.sum() <= 0.5 * (
        (profiles - profiles.mean()) ** 2
    ).values.sum()

    repartitioned = cluster_by_weekday_profile(
        read_table(spark, small_dir, VISITS).repartition(5)
    )
    assert (
        dict(repartitioned.select("shop_id", "segment").collect())
        == shops.segment.to_dict()
    )


@pytest.mark.parametrize("folder", ["large_dir", "odd_dir"])
def test_recommendations_exclude_listed_products_and_beat_popularity_baseline(
    request, spark, folder
):
    data_dir = request.getfixturevalue(folder)
    counts = load_non_null_rows(
        data_dir, STOCK_COUNTS, "shop_id", "product_name", "revizion_date"
    )
    is_train = counts.revizion_date <= counts.revizion_date.max() - timedelta(days=180)
    train = counts[is_train]
    shops_per_product = train.groupby("product_name").shop_id.nunique()
    by_popularity = sorted(
        shops_per_product.index, key=lambda name: (-shops_per_product[name], name)
    )
    holdout_pairs = set(zip(counts.shop_id[~is_train], counts.product_name[~is_train]))

    recommendations = (
        recommend_assortment(spark, data_dir).toPandas().sort_values("place")
    )
    assert set(recommendations.shop_id) == set(train.shop_id)
    hits = baseline_hits = 0
    for shop, listed_products in train.groupby("shop_id").product_name.agg(set).items():
        candidates = [name for name in by_popularity if name not in listed_products]
        top = recommendations[recommendations.shop_id == shop]
        assert list(top.place) == list(range(1, min(5, len(candidates)) + 1))
        assert len(set(top.product_name) & set(candidates)) == len(top)
        assert top.score.is_monotonic_decreasing
        hits += sum((shop, name) in holdout_pairs for name in top.product_name)
        baseline_hits += sum((shop, name) in holdout_pairs for name in candidates[:5])
    # The edge-case tables are random, so they contain no signal to learn.
    assert hits >= baseline_hits or folder == "odd_dir"


def test_shops_with_large_assortments_get_same_category_recommendations(spark):
    # Each shop lists about 500 of its category's 550 products; the second category has far fewer shops.
    listings = (
        spark.range(50 * 550)
        .where("pmod(xxhash64(id), 11) > 0")
        .selectExpr(
            "id DIV 550 AS shop_id",
            "concat(IF(shop_id < 40, 'food', 'tools'), id % 550) AS product_name",
        )
    )
    categories = recommend_products(listings).selectExpr(
        "shop_id < 40", "left(product_name, 4)"
    )
    assert to_multiset(categories) == {(True, "food"): 200, (False, "tool"): 50}
