"""Join helpers that broadcast small tables to avoid a shuffle and handle skewed join keys."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.skew import detect_skew
from tallyhouse.sources.scratch import stage

# Maximum measured size of a DataFrame to broadcast. The session config overrides the default.
BROADCAST_BYTES_SETTING = "spark.tallyhouse.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 32 * 1024 * 1024


def join_null_safe(
    rows: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    condition: Column | None = None,
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping the key columns from ``rows``.

    Each side gets its own shuffle, so adaptive query execution (AQE) can split skewed partitions.
    It cannot do so for a window, or for a plain join that reuses an aggregate's partitioning.
    """
    key_aliases = {key: f"_other_{key}" for key in keys}
    keys_match = F.expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in key_aliases.items())
    )
    join_condition = keys_match if condition is None else keys_match & condition
    return rows.join(other.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


def join_dimension(
    rows: DataFrame,
    dimension_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    skew_source_df: DataFrame | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Join a large table to a dimension table with one row per key.

    If ``rows`` is itself a join result, pass the table to sample for hot keys as ``skew_source_df``.
    If the join needs a shuffle, ``partitions`` overrides the session's shuffle partition count.
    """

    def join(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
        return left_df.join(right_df, list(keys), how)

    if _would_auto_broadcast(dimension_df):
        return join(rows, dimension_df)
    repartitioned_df = _spread(rows, keys, partitions)
    return _join_with_skew_isolation(
        join, rows, repartitioned_df, dimension_df, keys, skew_source_df or rows
    )


def join_star(fact_df: DataFrame, **dimensions: DataFrame) -> DataFrame:
    """Left-join each dimension's ``id`` to the ``fact_df`` foreign key named by its keyword."""
    joined_df = fact_df
    for key, dimension_df in dimensions.items():
        joined_df = join_dimension(
            joined_df, dimension_df.withColumnRenamed("id", key), [key], "left", fact_df
        )
    return joined_df


def join_aggregate(
    rows: DataFrame,
    aggregate_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    condition: Column | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Null-safe join a large table to a derived DataFrame with one row per key.

    Spark can only estimate the size of a derived DataFrame. AQE corrects an overestimate, but
    only after shuffling the large side, so the actual size is measured first.
    If the join needs a shuffle, ``partitions`` overrides the session's shuffle partition count.
    """
    join = partial(join_null_safe, keys=keys, how=how, condition=condition)
    if _would_auto_broadcast(aggregate_df):
        return join(rows, aggregate_df)
    aggregate_df = stage(aggregate_df)
    if fits_broadcast(aggregate_df):
        return join(rows, F.broadcast(aggregate_df))
    repartitioned_df = _spread(rows, keys, partitions, null_safe=True)
    return _join_with_skew_isolation(
        join, rows, repartitioned_df, aggregate_df, keys, rows
    )


def semi_join_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi-join ``rows`` to ``keys`` on all its columns, without shuffling ``rows`` if ``keys`` is small."""
    return join_aggregate(rows, keys.distinct(), keys.columns, "left_semi")


def get_broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum measured size, in bytes, of a DataFrame to broadcast."""
    return int(spark.conf.get(BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES)))


def fits_broadcast(rows: DataFrame) -> bool:
    """Measure whether ``rows`` fits the broadcast limit, assuming string and fixed-width columns."""
    limit = get_broadcast_limit(rows.sparkSession)
    string_sizes = [
        f"coalesce(octet_length(`{name}`), 0)"
        for name, dtype in rows.dtypes
        if dtype == "string"
    ]
    row_bytes = " + ".join([str(8 * (len(rows.columns) + 1)), *string_sizes])
    return (rows.selectExpr(f"sum({row_bytes})").first()[0] or 0) <= limit


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Stage ``rows`` and hint a broadcast or sort-merge join based on its measured size.

    Use this when Spark would underestimate the size, such as after an explode.
    """
    rows = stage(rows)
    return rows.hint("broadcast" if fits_broadcast(rows) else "merge")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def _spread(
    rows: DataFrame,
    keys: Sequence[str],
    partitions: int | None,
    null_safe: bool = False,
) -> DataFrame:
    """Repartition ``rows`` so a join on ``keys`` can reuse the shuffle; no-op if ``partitions`` is None."""
    if partitions is None:
        return rows
    if not null_safe:
        return rows.repartition(partitions, *keys)
    # Spark partitions a null-safe join by coalesce(key, type default) and isnull(key), so match that.
    dtypes, partition_exprs = dict(rows.dtypes), []
    for key in keys:
        default = F.lit(
            {"string": "", "date": "1970-01-01"}.get(dtypes[key], "0")
        ).try_cast(dtypes[key])
        partition_exprs += [F.coalesce(key, default), F.isnull(key)]
    return rows.repartition(partitions, *partition_exprs)


def _join_with_skew_isolation(
    join: Callable[[DataFrame, DataFrame], DataFrame],
    rows: DataFrame,
    repartitioned_df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    skew_source_df: DataFrame,
) -> DataFrame:
    """Use a broadcast join for hot keys and shuffle only the remaining rows."""
    skew = detect_skew(skew_source_df, keys)
    if skew is None:
        return join(repartitioned_df, lookup_df)
    hot_joined_df = join(
        rows.filter(skew.is_hot), F.broadcast(lookup_df.filter(skew.is_hot))
    )
    return join(repartitioned_df.filter(~skew.is_hot), lookup_df).unionByName(
        hot_joined_df
    )


def _would_auto_broadcast(rows: DataFrame) -> bool:
    estimated_bytes = rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return estimated_bytes <= rows.sparkSession._jconf.autoBroadcastJoinThreshold()
