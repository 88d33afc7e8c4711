"""Exact-size uniform sampling that depends only on the seed and the row IDs."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.randomness import Seed, uniform
from tallyhouse.operators.joins import join_aggregate, join_null_safe, union_all
from tallyhouse.operators.ranking import top_per_group
from tallyhouse.sources.scratch import stage

# Maximum fraction of rows worth ranking in order to skip the counting pass.
MAX_RANKED_FRACTION = 0.25


@dataclass(frozen=True)
class SamplingCutoff:
    """A ``draw`` threshold very likely to retain all ``sample_rows`` sampled rows, given group ``sizes``."""

    sizes: DataFrame
    draw: float
    sample_rows: int


def likely_cutoff(sizes: DataFrame, k: int) -> SamplingCutoff | None:
    """Estimate one cutoff for sampling ``k`` rows per group, or None if groups are too small or uneven.

    ``sizes`` holds the keys and ``group_size`` of each group with rows remaining, and should be staged.
    """
    num_groups, min_size, max_size = sizes.selectExpr(
        "count(*)", "min(group_size)", "max(group_size)"
    ).first()
    if not num_groups or max_size > 2 * min_size:
        return None
    # Chernoff bound: a group has fewer than k draws below the threshold with probability <= exp(-margin).
    margin = math.log(10 * num_groups)
    threshold = (k + math.sqrt(2 * k * margin) + margin) / min_size
    return (
        SamplingCutoff(sizes, threshold, k * num_groups)
        if threshold <= MAX_RANKED_FRACTION
        else None
    )


def sample_n(df: DataFrame, id_cols: Sequence[str], n: int, seed: Seed) -> DataFrame:
    """Sample ``min(n, row count)`` rows, numbered by ``sample_no``. ``id_cols`` must be a unique key."""
    draws_df = df.select(
        uniform(seed, *id_cols).alias("draw"), F.struct("*").alias("row")
    )
    sample_df = draws_df.orderBy("draw", *[f"row.{name}" for name in id_cols]).limit(
        max(n, 0)
    )
    return (
        sample_df.agg(
            F.sort_array(F.collect_list(F.struct("draw", "row"))).alias("sample")
        )
        .select(F.posexplode("sample.row"))
        .selectExpr("pos + 1 AS sample_no", "col.*")
    )


def sample_per_group(
    df: DataFrame,
    keys: Sequence[str],
    id_cols: Sequence[str],
    k: int,
    seed: Seed,
    used: DataFrame | None = None,
    cutoff: SamplingCutoff | None = None,
) -> DataFrame:
    """Sample ``min(k, group size)`` rows from each group, adding ``sample_no`` and ``group_size``.

    The sample is the ``k`` rows with the lowest random draws. A first pass builds a histogram of each
    group's draws in power-of-two buckets, which gives a guaranteed cutoff. Only rows within the cutoff
    are ranked, usually fewer than ``2k`` regardless of group size.

    ``used`` holds the keys and ID columns of rows to exclude. They are subtracted from the histogram,
    so only the few candidate rows need to be anti-joined against them.

    Passing ``cutoff`` skips the first pass. The sample is identical if it has ``cutoff.sample_rows`` rows.
    In the rare case that it has fewer, the caller must retry without a cutoff.
    """
    if k < 1:
        # An empty sample needs neither pass.
        df, used = df.limit(0), None

    def with_draws(input_df: DataFrame, weight: int) -> DataFrame:
        input_df = input_df.withColumns(
            {"_draw": uniform(seed, *id_cols), "_weight": F.lit(weight)}
        )
        return input_df.withColumn(
            "_level", F.expr("coalesce(floor(log2(_draw)), -64)")
        )

    def take_lowest_draws(candidates_df: DataFrame) -> DataFrame:
        sample_df = top_per_group(
            candidates_df, keys, ["_draw", *id_cols], k, rank_as="sample_no"
        )
        return sample_df.drop("_draw", "_weight", "_level", "_cutoff")

    draws_df = with_draws(df, 1)
    if cutoff:
        is_below_cutoff = F.col("_draw") < cutoff.draw
        candidates_df = draws_df.filter(is_below_cutoff)
        if used is not None:
            excluded_df = with_draws(used, -1).filter(is_below_cutoff).select(*id_cols)
            candidates_df = join_aggregate(
                candidates_df, excluded_df, id_cols, "left_anti"
            )
        return join_null_safe(take_lowest_draws(candidates_df), cutoff.sizes, keys)

    weighted_df = (
        draws_df
        if used is None
        else union_all([draws_df, with_draws(used.select(*keys, *id_cols), -1)])
    )
    level_window = Window.partitionBy(*keys).orderBy("_level")
    cutoffs_df = (
        weighted_df.groupBy(*keys, "_level")
        .agg(F.sum("_weight").alias("_rows"))
        .withColumn("_so_far", F.sum("_rows").over(level_window))
        .groupBy(*keys)
        .agg(
            F.sum("_rows").alias("group_size"),
            F.expr(f"max(_level) FILTER (WHERE _so_far - _rows < {k}) AS _cutoff"),
        )
    )
    candidates_df = join_aggregate(
        draws_df, cutoffs_df, keys, condition=F.expr("_level <= _cutoff")
    )
    if used is not None:
        # Staging stops Spark from pushing the anti-join below the cutoff, where it would run on all rows.
        candidates_df = stage(candidates_df).join(used, list(id_cols), "left_anti")
    return take_lowest_draws(candidates_df)
