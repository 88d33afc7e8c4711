"""Latest-record and top-k selection per group, with map-side reduction before the shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

NUM_SALT_BUCKETS = 256


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    count_as: str | None = None,
) -> DataFrame:
    """Return the latest row per key by ``order``, optionally with the key's row count as ``count_as``."""
    value_cols = [name for name in df.columns if name not in (*keys, *order)]
    count_exprs = [F.count("*").alias(count_as)] if count_as else []
    latest_df = df.groupBy(*keys).agg(
        F.max(F.struct(*order, *value_cols)).alias("_latest"), *count_exprs
    )
    return latest_df.select("*", "_latest.*").drop("_latest")


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    k: int,
    rank_as: str,
) -> DataFrame:
    """Return the top ``k`` rows of each group by ``order``, with a 1-based rank in ``rank_as``.

    For small ``k``, Spark's window group limit keeps only ``k`` rows per group in each task before
    the shuffle. Above that optimization's threshold, a salted first pass reduces the groups instead.
    """

    def take_top_k(input_df: DataFrame, *partition_cols: Column | str) -> DataFrame:
        rank = F.row_number().over(Window.partitionBy(*partition_cols).orderBy(*order))
        return input_df.withColumn(rank_as, rank).filter(F.col(rank_as) <= k)

    if k > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        df = take_top_k(
            df, *keys, F.pmod(F.xxhash64(*df.columns), F.lit(NUM_SALT_BUCKETS))
        )
    return take_top_k(df, *keys)
