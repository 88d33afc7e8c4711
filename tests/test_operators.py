from __future__ import annotations

from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations, pairwise, product
from random import Random

import pytest
from pyspark.sql import functions as F

from tallyhouse.functions.money import round_half_even, to_cents
from tallyhouse.functions.randomness import uniform
from tallyhouse.operators import kmeans
from tallyhouse.operators import similar_sets as similarity
from tallyhouse.operators.components import connected_components, with_component
from tallyhouse.operators.constraints import count_violations
from tallyhouse.operators.joins import (
    BROADCAST_BYTES_SETTING,
    join_null_safe,
    join_star,
    semi_join_keys,
)
from tallyhouse.operators.near_text import with_edit_keys
from tallyhouse.operators.ranking import top_per_group
from tallyhouse.operators.regression import fit_linear
from tallyhouse.operators.sampling import sample_n, sample_per_group
from tallyhouse.schemas import EMPLOYEES
from tests.support import (
    to_multiset,
    edit_distance,
    create_df,
    reference_connected_components,
    get_physical_plan,
    session_settings,
)

NO_AUTO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def test_connected_components_on_shuffled_chain_star_and_isolated_nodes(spark):
    nodes = list(range(260))
    Random(1).shuffle(nodes)
    edges = [*pairwise(nodes[:150]), *[(nodes[150], leaf) for leaf in nodes[150:250]]]
    labelled = with_component(
        create_df(spark, "node int", zip(nodes)),
        "node",
        create_df(spark, "a int, b int", edges + edges[:5]),
    )
    assert dict(labelled.collect()) == reference_connected_components(nodes, edges)


def test_connected_components_converge_on_long_chain(spark):
    labels = connected_components(spark.range(20_000).selectExpr("id", "id + 1"))
    assert to_multiset(labels.groupBy("component").count()) == to_multiset(
        [(0, 20_000)]
    )


def test_strings_share_edit_key_iff_edit_distance_is_one(spark):
    texts = [
        "".join(letters)
        for size in range(5)
        for letters in product("аб🍓", repeat=size)
    ]
    keys = defaultdict(set)
    for text, *key in with_edit_keys(
        create_df(spark, "text string", zip(texts)), "text"
    ).collect():
        keys[text].add(tuple(key))
    for a, b in combinations(texts, 2):
        assert bool(keys[a] & keys[b]) == (edit_distance(a, b) == 1), (a, b)


@pytest.mark.parametrize("threshold", [Fraction(1, 4), Fraction(2, 3)])
def test_find_similar_sets_matches_brute_force_jaccard(spark, monkeypatch, threshold):
    monkeypatch.setattr(similarity, "SETS_PER_TILE", 4)
    rng = Random(2)
    sets = [
        {int(rng.expovariate(0.15)) for _ in range(rng.randrange(1, 14))}
        for _ in range(70)
    ]
    sets += sets[:3]
    members = create_df(
        spark,
        "id int, item int",
        [(n, i) for n, items in enumerate(sets) for i in items],
    )
    expected = [
        (m, n, len(a & b), len(a & b) / len(a | b))
        for (m, a), (n, b) in combinations(enumerate(sets), 2)
        if min(len(a), len(b)) >= 2 and Fraction(len(a & b), len(a | b)) >= threshold
    ]
    assert to_multiset(
        similarity.find_similar_sets(members, threshold, min_size=2)
    ) == to_multiset(expected)


def test_null_safe_join_to_aggregate_splits_skewed_partition(spark):
    df = spark.range(60_000, numPartitions=8).selectExpr(
        "IF(id % 2 = 0, NULL, id) AS key", "id"
    )
    skew_join_conf = {
        **NO_AUTO_BROADCAST_CONF,
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    }
    with session_settings(spark, skew_join_conf):
        joined = join_null_safe(df, df.groupBy("key").count(), ["key"])
        assert Counter(row["count"] for row in joined.collect()) == {
            1: 30_000,
            30_000: 30_000,
        }
        assert "skew=true" in get_physical_plan(joined)


@pytest.mark.parametrize(
    ("keys", "text", "join"),
    [
        (5, "", "BroadcastHashJoin"),
        (500, "", "SortMergeJoin"),
        (5, "long" * 99, "SortMergeJoin"),
    ],
    ids=["few", "many", "wide"],
)
def test_semi_join_broadcasts_only_below_size_threshold(spark, keys, text, join):
    df = spark.range(1000).withColumn("text", F.concat(F.lit(text), "id"))
    with session_settings(
        spark, {**NO_AUTO_BROADCAST_CONF, BROADCAST_BYTES_SETTING: "1000"}
    ):
        filtered = semi_join_keys(df, df.filter(F.col("id") < keys))
        assert join in get_physical_plan(filtered)
    assert filtered.count() == keys


def test_star_join_distributes_hot_keys_without_aqe(spark, small_blocks):
    facts = spark.range(4000, numPartitions=8).selectExpr(
        "IF(id % 2 = 0, 7, id) AS shop", "IF(id % 3 = 0, NULL, id) AS product"
    )
    with session_settings(
        spark, {**NO_AUTO_BROADCAST_CONF, "spark.sql.adaptive.enabled": "false"}
    ):
        joined = join_star(
            facts,
            shop=spark.range(4000).selectExpr("id", "-id AS area"),
            product=spark.range(1, 3000).selectExpr("id", "2 * id AS price"),
        )
        rows = joined.select(
            "shop", "area", "product", "price", F.spark_partition_id()
        ).collect()
    assert to_multiset(row[:4] for row in rows) == to_multiset(
        (shop, -shop, item, 2 * item if item and item < 3000 else None)
        for shop, item in facts.collect()
    )
    assert max(Counter(row[4] for row in rows).values()) < 4000 / 8


@pytest.mark.parametrize("k", [2, 1500])
def test_top_per_group(spark, k):
    df = spark.range(4000).selectExpr("IF(id < 3999, 'large', NULL) AS key", "id")
    top = top_per_group(df, ["key"], [F.desc("id")], k, rank_as="place")
    assert to_multiset(top) == to_multiset(
        [(None, 3999, 1), *[("large", 3999 - n, n) for n in range(1, k + 1)]]
    )
    assert ("WindowGroupLimit" in get_physical_plan(top)) == (k == 2)


@pytest.mark.parametrize("k", [0, 1, 25])
def test_sample_per_group_selects_rows_with_lowest_random_values(spark, k):
    df = spark.range(3000).selectExpr("nullif(int(log2(id + 1)), 7) AS key", "id")
    groups = defaultdict(list)
    for key, row_id, _ in sorted(
        df.withColumn("u", uniform(9, "id")).collect(), key=lambda r: r.u
    ):
        groups[key].append(row_id)
    expected = [
        (key, row_id, len(ids), rank)
        for key, ids in groups.items()
        for rank, row_id in enumerate(ids[:k], 1)
    ]
    assert to_multiset(
        sample_per_group(df.repartition(5), ["key"], ["id"], k, seed=9)
    ) == to_multiset(expected)


def test_sample_n_is_uniform_and_deterministic_per_seed(spark):
    df = spark.range(20_000)
    sample = to_multiset(sample_n(df, ["id"], 2000, seed=1))
    assert sorted(rank for rank, _ in sample) == list(range(1, 2001))
    decile_counts = Counter(row_id // 2000 for _, row_id in sample)
    assert sum((observed - 200) ** 2 / 200 for observed in decile_counts.values()) < 28
    assert sample == to_multiset(sample_n(df.repartition(3), ["id"], 2000, seed=1))
    assert sample != to_multiset(sample_n(df, ["id"], 2000, seed=2))


@pytest.mark.parametrize(("blobs", "noise"), [(1, 0), (2, 0), (4, 1)])
def test_kmeans_recovers_blobs_even_when_fewer_than_k(spark, blobs, noise):
    points = spark.range(300).selectExpr(
        "id",
        f"id % {blobs} AS blob",
        f"array(id % {blobs} * -9D, {noise} * sin(id)) AS at",
    )
    pairs = to_multiset(
        kmeans.with_cluster(points, ["id"], "at", k=4, seed=1), "blob", "cluster"
    )
    assert len(pairs) == len({cluster for _, cluster in pairs}) == blobs


def test_kmeans_assigns_rare_outliers_to_singleton_clusters(spark):
    points = spark.range(40_000).selectExpr(
        "id", "array(IF(id < 3, id + 1D, 0D), 0.001 * sin(id)) AS at"
    )
    cluster_sizes = (
        kmeans.with_cluster(points, ["id"], "at", k=4, seed=1)
        .groupBy("cluster")
        .count()
    )
    assert to_multiset(cluster_sizes, "count") == {(1,): 3, (39_997,): 1}


def test_kmeans_warns_when_not_converged(spark, monkeypatch, caplog):
    monkeypatch.setattr(kmeans, "MAX_PASSES", 1)
    kmeans.with_cluster(
        spark.range(50).selectExpr("id", "array(sin(id)) AS at"),
        ["id"],
        "at",
        k=2,
        seed=1,
    )
    assert "had not settled" in caplog.text


def test_frequent_items_do_not_inflate_candidate_pairs(spark, monkeypatch):
    rng = Random(1)
    sets = [
        {*rng.sample(range(30), 5), *range(100 + 5 * n, 105 + 5 * n)}
        for n in range(1000)
    ]
    members = create_df(
        spark,
        "set_id int, item int",
        [(n, item) for n, items in enumerate(sets) for item in items],
    )
    candidate_dfs = []
    find_candidates = similarity._candidates
    monkeypatch.setattr(
        similarity,
        "_candidates",
        lambda *args: candidate_dfs.append(find_candidates(*args)) or candidate_dfs[0],
    )
    pairs = to_multiset(
        similarity.find_similar_sets(members, Fraction(1, 4)), "set_a", "set_b"
    )
    assert pairs == to_multiset(
        (a, b) for a, b in combinations(range(1000), 2) if len(sets[a] & sets[b]) >= 4
    )
    assert candidate_dfs[0].count() < 3 * len(pairs)


def test_fit_linear_recovers_line_and_null_feature_effect(spark):
    df = create_df(
        spark,
        "x double, constant int, y double",
        [
            *[(x, 5, 3 - 2 * x) for x in range(6)],
            (None, 5, 1.5),
            (2.5, 5, None),
            (99, 5, None),
        ],
    )
    fitted = df.select(fit_linear(df, ["x", "constant"], F.col("y"))).collect()
    assert [row[0] for row in fitted] == pytest.approx(
        [3, 1, -1, -3, -5, -7, 1.5, -2, -7]
    )
    assert fit_linear(df.limit(0), ["x"], F.col("y")) is None


def test_violations_are_counted_per_rule(spark):
    df = create_df(
        spark, EMPLOYEES, [(1, "🍓" * 100), (1, "я" * 101), (1, None), (None, "")]
    )
    assert to_multiset(
        count_violations(df, EMPLOYEES).filter("violations > 0")
    ) == to_multiset(
        [
            ("null_required", "id", 1),
            ("null_required", "full_name", 1),
            ("too_long", "full_name", 1),
            ("repeated_key", "id", 2),
        ]
    )


def test_ties_round_to_even_in_mart_and_away_from_zero_in_cents(spark):
    amounts = create_df(
        spark, "x double", zip([0.5, 1.5, -2.5, 0.125, -0.125, 0.004999])
    )
    rounded = amounts.select(round_half_even(F.col("x")), to_cents(F.col("x")))
    assert to_multiset(rounded) == to_multiset(
        [(0, 50), (2, 150), (-2, -250), (0, 13), (0, -13), (0, 0)]
    )
