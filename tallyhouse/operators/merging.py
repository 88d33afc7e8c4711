"""Change detection for upserts, comparing incoming and stored rows by key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.joins import join_null_safe, semi_join_keys
from tallyhouse.sources.scratch import stage


def changed_rows(
    source_df: DataFrame, target_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the source rows that an upsert would insert (``is_new``) or that differ from the target.

    Both DataFrames must have one row per key. Key and value comparisons are null-safe.
    """
    source_df = stage(source_df)
    values = F.struct(*[name for name in source_df.columns if name not in keys])
    target_df = semi_join_keys(target_df, source_df.select(*keys)).select(
        *keys, values.alias("_stored")
    )
    joined_df = join_null_safe(source_df, target_df, keys, "left")
    changed_df = joined_df.filter(~values.eqNullSafe(F.col("_stored")))
    return changed_df.withColumn("is_new", F.isnull("_stored")).drop("_stored")
