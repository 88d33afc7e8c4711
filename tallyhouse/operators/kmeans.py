"""K-means clustering over the full dataset, deterministic for a given seed.

MLlib's result also depends on partitioning, and it fails with fewer than k distinct points.
Multiple runs share each pass over the data, and only their centroids are collected to the driver.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.randomness import uniform

logger = logging.getLogger(__name__)

NUM_INITIALIZATIONS = 8

# A run has converged when an iteration reduces its sum of squared distances by less than this fraction.
CONVERGENCE_TOLERANCE = 1e-4
MAX_PASSES = 300

Centroids = list[list[float]]


def with_cluster(
    points_df: DataFrame, id_cols: Sequence[str], features: str, k: int, seed: int
) -> DataFrame:
    """Add a ``cluster`` column assigning each point to one of at most ``k`` clusters.

    ``features`` names an array column. ``points_df`` should be staged.
    """
    runs = _init_centroids(points_df, id_cols, features, k, seed)
    costs = np.full(NUM_INITIALIZATIONS, np.inf)
    active_runs = list(range(NUM_INITIALIZATIONS)) if runs[0] else []
    for _ in range(MAX_PASSES):
        if not active_runs:
            break
        clusters, prev_costs = (
            _compute_cluster_stats(points_df, features, [runs[n] for n in active_runs]),
            costs.copy(),
        )
        for position, n in enumerate(active_runs):
            runs[n] = [
                cluster.mean for cluster in clusters if cluster.attempt == position
            ]
            costs[n] = sum(
                cluster.cost for cluster in clusters if cluster.attempt == position
            )
        active_runs = [
            n
            for n in active_runs
            if costs[n] < (1 - CONVERGENCE_TOLERANCE) * prev_costs[n]
        ]
    if active_runs:
        logger.warning(
            "k-means: %d attempts had not settled after %d passes",
            len(active_runs),
            MAX_PASSES,
        )
    # Pick the first lowest-cost run, allowing for floating-point error from the summation order.
    best_run = np.flatnonzero(costs <= costs.min() * (1 + 1e-9))[0]
    return points_df.withColumn(
        "cluster", _nearest(features, [runs[best_run]])[0]["cluster"]
    )


def _nearest(features: str, runs: list[Centroids]) -> Column:
    """Return the nearest ``cluster`` and its squared ``distance`` per run, or null if it has no centroids."""

    def distance_to(centroid: Column, cluster_id: Column) -> Column:
        squared_diffs = F.zip_with(features, centroid, lambda x, y: (x - y) * (x - y))
        distance = F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x)
        return F.struct(distance.alias("distance"), cluster_id.alias("cluster"))

    # Pass the centroids as a single JSON literal so every iteration reuses the same generated code.
    run_centroids = F.from_json(F.lit(json.dumps(runs)), "array<array<array<double>>>")
    return F.transform(
        run_centroids,
        lambda centroids: F.array_min(F.transform(centroids, distance_to)),
    )


def _compute_cluster_stats(
    points_df: DataFrame, features: str, runs: list[Centroids]
) -> list:
    mean = F.array(*[F.avg(F.get(features, axis)) for axis in range(len(runs[0][0]))])
    assigned_df = points_df.select(
        features, F.posexplode(_nearest(features, runs)).alias("attempt", "_nearest")
    )
    clusters = assigned_df.groupBy("attempt", "_nearest.cluster")
    return sorted(
        clusters.agg(
            mean.alias("mean"), F.sum("_nearest.distance").alias("cost")
        ).collect()
    )


def _init_centroids(
    points_df: DataFrame, id_cols: Sequence[str], features: str, k: int, seed: int
) -> list[Centroids]:
    """Initialize centroids with k-means++, weighting points by squared distance to the nearest centroid.

    The first run always picks the farthest point, so small groups of outliers are not missed.
    """
    runs: list[Centroids] = [[] for _ in range(NUM_INITIALIZATIONS)]
    for cluster_id in range(k):
        centroid_exprs = []
        for n in range(NUM_INITIALIZATIONS):
            weight = F.coalesce(F.col("_nearest")[n]["distance"], F.lit(1.0))
            exp_draw = (
                -F.log1p(-uniform(f"{seed}/{n}/{cluster_id}", *id_cols))
                if n
                else F.lit(1.0)
            )
            centroid_exprs.append(
                F.min(F.when(weight > 0, F.struct(exp_draw / weight, features)))[
                    features
                ]
            )
        new_centroids = (
            points_df.withColumn("_nearest", _nearest(features, runs))
            .agg(*centroid_exprs)
            .first()
        )
        for centroids, centroid in zip(runs, new_centroids, strict=True):
            if centroid is not None:
                centroids.append(centroid)
    return runs
