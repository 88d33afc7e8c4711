"""Skew-aware window functions over ordered groups that may be too large for one task.

The input is sampled to detect hot groups. If there are none, a scan is a plain Spark window.
Otherwise, hot groups are range-partitioned into blocks of consecutive rows. Each block is windowed
independently, then adjusted using one-row summaries of the other blocks in its group.
Sampling affects only the partitioning, never the result.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from tallyhouse.operators.joins import join_null_safe
from tallyhouse.operators.skew import SkewProfile, detect_skew, get_hot_key_threshold
from tallyhouse.sources.scratch import stage

# Maximum number of blocks per shuffle partition. This bounds the size of the broadcast block
# summaries regardless of data volume.
BLOCKS_PER_PARTITION = 4

_WindowFunction = Callable[[Column, WindowSpec], Column]


@dataclass(frozen=True)
class ScanStep:
    """Defines how one output column of a scan is computed per block and combined across blocks."""

    value: Column
    within_block: _WindowFunction
    summarize: Callable[[Column, Column], Column]
    across_blocks: _WindowFunction
    combine: Callable[[Column, Column], Column] = F.coalesce
    backward: bool = False


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def _cumulative_window(window: WindowSpec, offset: int) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, offset)


def running_sum(value: Column | str) -> ScanStep:
    """Compute the cumulative sum within the group, including the current row."""
    return ScanStep(
        _to_column(value),
        within_block=lambda value, window: F.sum(value).over(
            _cumulative_window(window, 0)
        ),
        summarize=lambda value, sort_key: F.sum(value),
        across_blocks=lambda total, window: F.sum(total).over(
            _cumulative_window(window, -1)
        ),
        combine=lambda local_sum, carry: F.coalesce(
            carry + local_sum, local_sum, carry
        ),
    )


def row_number() -> ScanStep:
    """Compute the 1-based row number within the group as a 64-bit integer."""
    return running_sum(F.lit(1))


def group_sum(value: Column | str) -> ScanStep:
    """Compute the sum over all rows in the group."""

    def sum_over_partition(value: Column, window: WindowSpec) -> Column:
        return F.sum(value).over(_cumulative_window(window, Window.unboundedFollowing))

    return ScanStep(
        _to_column(value),
        within_block=sum_over_partition,
        summarize=lambda value, sort_key: F.sum(value),
        across_blocks=sum_over_partition,
        combine=lambda local_sum, group_total: F.coalesce(group_total, local_sum),
    )


def previous_row(*columns: Column | str) -> ScanStep:
    """Get a struct of ``columns`` from the previous row, or null for the group's first row."""

    def lag(value: Column, window: WindowSpec) -> Column:
        return F.lag(value).over(window)

    return ScanStep(
        F.struct(*columns), within_block=lag, summarize=F.max_by, across_blocks=lag
    )


def next_row(*columns: Column | str) -> ScanStep:
    """Get a struct of ``columns`` from the next row, or null for the group's last row."""

    def lead(value: Column, window: WindowSpec) -> Column:
        return F.lead(value).over(window)

    return ScanStep(
        F.struct(*columns), within_block=lead, summarize=F.min_by, across_blocks=lead
    )


def _nearest_non_null(value: Column | str, backward: bool) -> ScanStep:
    boundary_agg = F.min_by if backward else F.max_by
    return ScanStep(
        _to_column(value),
        within_block=lambda value, window: F.last(value, True).over(
            _cumulative_window(window, 0)
        ),
        summarize=lambda value, sort_key: boundary_agg(
            value, F.when(F.isnotnull(value), sort_key)
        ),
        across_blocks=lambda value, window: F.last(value, True).over(
            _cumulative_window(window, -1)
        ),
        backward=backward,
    )


def forward_fill(value: Column | str) -> ScanStep:
    """Get the last non-null value at or before the current row."""
    return _nearest_non_null(value, backward=False)


def backward_fill(value: Column | str) -> ScanStep:
    """Get the first non-null value at or after the current row."""
    return _nearest_non_null(value, backward=True)


@dataclass(frozen=True)
class Ordering:
    """A window specification and skew profile: group by ``keys``, sort by ``order`` ascending, nulls first.

    With no keys, the whole table is one group. Rows that tie in ``order`` cannot be split across
    blocks, so it should end with a unique tiebreaker.
    """

    keys: Sequence[str]
    order: Sequence[Column | str]
    skew: SkewProfile | None

    @classmethod
    def of(
        cls, rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
    ) -> Ordering:
        """Create an ordering, detecting hot groups by sampling ``rows``, which should be a table or staged."""
        if not keys:
            return cls.of_whole(rows.sparkSession, order, rows.count())
        return cls(keys, order, detect_skew(rows, keys))

    @classmethod
    def of_whole(
        cls, spark: SparkSession, order: Sequence[Column | str], size: int
    ) -> Ordering:
        """Create a global ordering over approximately ``size`` rows."""
        return cls(
            [],
            order,
            (
                SkewProfile(F.lit(True), size)
                if size > get_hot_key_threshold(spark, size)
                else None
            ),
        )

    def scan(self, rows: DataFrame, **steps: ScanStep) -> DataFrame:
        """Add one column per step. ``rows`` can be any DataFrame with the key and order columns."""
        if self.keys and not self.skew:
            return rows.withColumns(self._windows(self.keys, steps))

        blocks_df = self._partition(rows).withColumn("_block", F.spark_partition_id())
        columns = self._windows([*self.keys, "_block"], steps)
        if self.skew:
            # Stage the blocks so both sides of the join see the same block IDs.
            blocks_df = stage(blocks_df)
            carries_df = F.broadcast(
                self._carries(blocks_df.filter(self.skew.is_hot), steps)
            )
            blocks_df = join_null_safe(
                blocks_df, carries_df, [*self.keys, "_block"], "left"
            )
            columns = {
                name: step.combine(columns[name], F.col(f"_carry.{name}"))
                for name, step in steps.items()
            }
        return blocks_df.withColumns(columns).drop("_block", "_carry")

    def _partition(self, rows: DataFrame) -> DataFrame:
        """Repartition into one partition per block. A global ordering that is not hot uses one block."""
        if not self.skew:
            return rows.repartition(1)
        total_rows = self.skew.total_rows
        num_blocks = round(
            BLOCKS_PER_PARTITION
            * total_rows
            / get_hot_key_threshold(rows.sparkSession, total_rows)
        )
        # Rows of a non-hot group all get the same sort key, which keeps them in one partition.
        sort_keys = [
            F.when(self.skew.is_hot, _to_column(column)) for column in self.order
        ]
        return rows.repartitionByRange(num_blocks, *self.keys, *sort_keys)

    def _windows(
        self, partition_cols: Sequence[str], steps: dict[str, ScanStep]
    ) -> dict[str, Column]:
        return {
            name: step.within_block(
                step.value, _build_window(partition_cols, self.order, step.backward)
            )
            for name, step in steps.items()
        }

    def _carries(self, hot_df: DataFrame, steps: dict[str, ScanStep]) -> DataFrame:
        """Compute the values carried into each block of a hot group from the group's other blocks.

        The result averages fewer than two rows per block.
        """
        sort_key = F.struct(*self.order)
        summaries_df = hot_df.groupBy(*self.keys, "_block").agg(
            *[
                step.summarize(step.value, sort_key).alias(name)
                for name, step in steps.items()
            ]
        )
        carry_exprs = [
            step.across_blocks(
                F.col(name), _build_window(self.keys, ["_block"], step.backward)
            ).alias(name)
            for name, step in steps.items()
        ]
        return summaries_df.select(
            *self.keys, "_block", F.struct(*carry_exprs).alias("_carry")
        )


def _build_window(
    partition_cols: Sequence[str], order: Sequence[Column | str], backward: bool
) -> WindowSpec:
    return Window.partitionBy(*partition_cols).orderBy(
        *map(F.desc if backward else F.asc, order)
    )


def scan(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    **steps: ScanStep,
) -> DataFrame:
    """Sample ``rows`` for hot groups, then add one column per step."""
    return Ordering.of(rows, keys, order).scan(rows, **steps)


def assign_ids(
    rows: DataFrame, order: Sequence[Column | str], after: int, count: int
) -> DataFrame:
    """Add a sequential ``id`` starting at ``after + 1`` to ``count`` rows, regardless of partitioning."""
    numbered_df = Ordering.of_whole(rows.sparkSession, order, count).scan(
        rows, _number=row_number()
    )
    return numbered_df.withColumn("id", F.col("_number") + after).drop("_number")
