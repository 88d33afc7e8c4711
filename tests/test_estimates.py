"""Check samples, sketches and clusterings that have no SQL definition against exact or brute-force results."""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from itertools import combinations
from statistics import variance

import pytest

from tallyhouse.plans.estimates.samples import (
    approx_turnover_from_sample,
    sample_products,
    sample_visits_per_shop,
)
from tallyhouse.plans.estimates.sketches import (
    QUANTILES,
    approx_distinct_products,
    approx_line_size_quantiles,
)
from tallyhouse.plans.quality.names import product_name_clusters
from tallyhouse.plans.reports.staff import shop_staff_groups
from tallyhouse.schemas import STOCK_COUNTS, VISITS
from tests.support import (
    to_multiset,
    edit_distance,
    reference_connected_components,
    run_sql,
    read_stored_rows,
)


@pytest.fixture(params=["small_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def amounts_per_shop(data_dir):
    amounts = defaultdict(list)
    for visit in read_stored_rows(data_dir, VISITS):
        if visit["line_size"] is not None:
            amounts[visit["shop_id"]].append(visit["line_size"])
    return amounts


def test_product_sample_contains_distinct_source_rows(spark, data_dir):
    source_rows = {
        tuple(row.values())[:4] for row in read_stored_rows(data_dir, STOCK_COUNTS)
    }
    sample = sample_products(spark, data_dir).collect()
    expected_size = min(500, len(source_rows))
    assert sorted(row.sample_no for row in sample) == list(range(1, expected_size + 1))
    assert len({row[1:] for row in sample} & source_rows) == expected_size


def test_samples_up_to_100_visits_per_shop(spark, data_dir):
    visits = read_stored_rows(data_dir, VISITS)
    visit_counts = Counter(visit["shop_id"] for visit in visits)
    sample = sample_visits_per_shop(spark, data_dir).collect()
    assert to_multiset(row[:3] for row in sample) == to_multiset(
        (shop, n + 1, count)
        for shop, count in visit_counts.items()
        for n in range(min(count, 100))
    )
    source_rows = {
        (v["shop_id"], v["id"], v["visit_date"], v["line_size"]) for v in visits
    }
    assert len({(row.shop_id, *row[3:]) for row in sample} & source_rows) == len(sample)


def test_turnover_is_within_four_standard_errors(spark, data_dir):
    amounts = amounts_per_shop(data_dir)
    estimates = approx_turnover_from_sample(spark, data_dir).collect()
    assert {row.shop_id for row in estimates} == set(amounts) - {None}
    for shop, population_size, sample_size, estimate, reported_error in estimates:
        assert (population_size, sample_size) == (
            len(amounts[shop]),
            min(len(amounts[shop]), 400),
        )
        amount_variance = variance(amounts[shop]) if population_size > 1 else 0
        standard_error = math.sqrt(
            population_size
            * (population_size - sample_size)
            * amount_variance
            / sample_size
        )
        assert estimate == pytest.approx(
            sum(amounts[shop]), rel=1e-12, abs=4 * standard_error
        )
        assert reported_error == pytest.approx(standard_error, rel=0.5)


def test_distinct_product_counts_are_within_five_percent(spark, large_dir):
    exact_counts = run_sql(
        large_dir,
        """SELECT shop_id, month, count(*), count(DISTINCT product_id)
           FROM (SELECT *, date_trunc('month', visit_date)::DATE AS month FROM visits)
           WHERE shop_id IS NOT NULL AND month IS NOT NULL AND product_id IS NOT NULL
           GROUP BY CUBE (shop_id, month)""",
    )
    expected = {
        (shop, month): counts
        for shop, month, *counts in map(dict.values, exact_counts.to_pylist())
    }
    for grain, shop, month, visits, products in approx_distinct_products(
        spark, large_dir
    ).collect():
        assert grain == (
            "_".join(["shop"] * bool(shop) + ["month"] * bool(month)) or "chain"
        )
        expected_visits, expected_products = expected.pop((shop, month))
        assert visits == expected_visits
        assert products == pytest.approx(expected_products, rel=0.05, abs=1)
    assert not expected


def test_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    groups = {
        ("shop", shop): sorted(values)
        for shop, values in amounts_per_shop(data_dir).items()
    }
    groups["chain", None] = sorted(
        value for values in groups.values() for value in values
    )
    for row in approx_line_size_quantiles(spark, data_dir).collect():
        values = groups.pop((row.grain, row.shop_id))
        assert row.value_count == len(values)
        tolerance = 0.002 * len(values) + 1
        for name, fraction in QUANTILES.items():
            min_rank = bisect_left(values, row[name]) + 1
            max_rank = bisect_right(values, row[name])
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= fraction * len(values)
                <= max_rank + tolerance
            )
    assert not groups


def test_name_clusters_match_brute_force(spark, data_dir):
    name_counts = Counter(
        row["product_name"] for row in read_stored_rows(data_dir, STOCK_COUNTS)
    )
    normalized_names = {
        name: name.lower().replace(" ", "")
        for name in name_counts
        if name and name.strip(" ")
    }
    edges = [
        (a, b)
        for (a, x), (b, y) in combinations(normalized_names.items(), 2)
        if x == y or (min(len(x), len(y)) >= 6 and edit_distance(x, y) == 1)
    ]
    cluster_by_name = reference_connected_components(normalized_names, edges)
    expected = []
    for name in normalized_names:
        cluster = [
            member
            for member in normalized_names
            if cluster_by_name[member] == cluster_by_name[name]
        ]
        canonical_name = min(cluster, key=lambda member: (-name_counts[member], member))
        expected.append(
            (
                name,
                canonical_name,
                len(cluster),
                sum(name_counts[member] for member in cluster),
            )
        )
    assert to_multiset(product_name_clusters(spark, data_dir)) == to_multiset(expected)


def test_staff_groups_match_brute_force(spark, data_dir):
    visit_counts = Counter(
        (v["employer_id"], v["shop_id"]) for v in read_stored_rows(data_dir, VISITS)
    )
    assignments = [
        pair for pair, count in visit_counts.items() if count >= 5 and None not in pair
    ]
    edges = [(a, b) for (x, a), (y, b) in combinations(assignments, 2) if x == y]
    group_by_shop = reference_connected_components(
        {shop for _, shop in assignments}, edges
    )
    shop_counts = Counter(group_by_shop.values())
    staff_counts = Counter(
        group
        for _, group in {
            (employee, group_by_shop[shop]) for employee, shop in assignments
        }
    )
    expected = [
        (shop, group, shop_counts[group], staff_counts[group])
        for shop, group in group_by_shop.items()
    ]
    assert to_multiset(shop_staff_groups(spark, data_dir)) == to_multiset(expected)
