"""Data skew detection and shuffle partition sizing."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# A key is hot if its row count exceeds both the average shuffle partition size and this minimum.
# The session config overrides the default.
HOT_ROWS_SETTING = "spark.tallyhouse.hotGroupRows"
DEFAULT_HOT_ROWS = 40_000

# Expected number of sampled rows for the smallest hot key.
SAMPLES_PER_HOT_KEY = 32

# Target rows per task when sizing a shuffle. The session config overrides the default.
TASK_ROWS_SETTING = "spark.tallyhouse.taskRows"
DEFAULT_TASK_ROWS = 1_000_000


@dataclass(frozen=True)
class SkewProfile:
    """A predicate matching rows with hot keys, and the estimated total row count."""

    is_hot: Column
    total_rows: float


def get_hot_key_threshold(spark: SparkSession, total_rows: float) -> float:
    """Return the row count above which a key is considered hot."""
    avg_partition_rows = total_rows / int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
    return max(
        avg_partition_rows, int(spark.conf.get(HOT_ROWS_SETTING, str(DEFAULT_HOT_ROWS)))
    )


def choose_partition_count(spark: SparkSession, total_rows: int) -> int:
    """Return a partition count that uses every core and keeps rows per task bounded."""
    rows_per_task = int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))
    return max(
        spark.sparkContext.defaultParallelism, math.ceil(total_rows / rows_per_task)
    )


def detect_skew(df: DataFrame, keys: Sequence[str]) -> SkewProfile | None:
    """Sample ``df`` for hot keys, returning None if there are none. ``df`` should be a table or staged.

    There are always fewer hot keys than shuffle partitions, so they are safe to collect at any scale.
    """
    spark = df.sparkSession
    key_hash = F.xxhash64(*keys)
    fraction = min(
        1.0, SAMPLES_PER_HOT_KEY / get_hot_key_threshold(spark, total_rows=0)
    )
    key_sizes_df = (
        df.sample(fraction, seed=1)
        .groupBy(key_hash.alias("hash"))
        .agg((F.count("*") / fraction).alias("size"))
    )
    total_rows, max_key_size = key_sizes_df.agg(F.sum("size"), F.max("size")).first()
    if not total_rows or max_key_size <= get_hot_key_threshold(spark, total_rows):
        return None
    hot_keys = key_sizes_df.filter(
        F.col("size") > get_hot_key_threshold(spark, total_rows)
    ).collect()
    return SkewProfile(key_hash.isin([key.hash for key in hot_keys]), total_rows)
