from __future__ import annotations

from itertools import groupby
from random import Random

import pytest
from pyspark.sql import functions as F

from tallyhouse.functions.nulls import nulls_last
from tallyhouse.operators.as_of import as_of_join
from tallyhouse.operators.ordered import (
    Ordering,
    assign_ids,
    next_row,
    group_sum,
    forward_fill,
    backward_fill,
    previous_row,
    row_number,
    running_sum,
    scan,
)
from tests.support import to_multiset, create_df, get_physical_plan, session_settings

SCHEMA = "key string, day int, id int, value bigint"


def make_skewed_rows():
    """Generate rows with two hot keys (one null) and runs of null values that span entire blocks."""
    rng = Random(3)
    hot_keys = ["hot"] * 5 + [None] * 3
    return [
        (
            rng.choice([*hot_keys, f"cold{n % 9}"]),
            rng.choice([None, 1, 1, 1, 2]),
            n,
            rng.randrange(-5, 9) if rng.random() < 0.06 else None,
        )
        for n in range(300)
    ]


def compute_expected_results(rows, partition_by_key):
    def group_key(row):
        return str(row[0]) if partition_by_key else ""

    def drop_nulls(values):
        return [value for value in values if value is not None]

    for _, group_rows in groupby(
        sorted(rows, key=lambda r: (group_key(r), r[1] or 0, r[2])), group_key
    ):
        _, _, ids, values = zip(*group_rows)
        for i, row_id in enumerate(ids):
            preceding = drop_nulls(values[: i + 1])
            following = drop_nulls(values[i:])
            yield (
                row_id,
                i + 1,
                sum(preceding) if preceding else None,
                sum(drop_nulls(values)) if drop_nulls(values) else None,
                (ids[i - 1],) if i else None,
                (ids[i + 1],) if i + 1 < len(ids) else None,
                preceding[-1] if preceding else None,
                following[0] if following else None,
            )


@pytest.mark.parametrize("keys", [["key"], []])
@pytest.mark.parametrize("is_cut", [False, True])
def test_window_operations_match_sequential_reference(request, spark, keys, is_cut):
    if is_cut:
        request.getfixturevalue("small_blocks")
    df = create_df(spark, SCHEMA, make_skewed_rows())
    ordering = Ordering.of(df, keys, ["day", "id"])
    assert (ordering.skew is not None) == is_cut
    window_ops = {
        "place": row_number(),
        "so_far": running_sum("value"),
        "total": group_sum("value"),
        "before": previous_row("id"),
        "after": next_row("id"),
        "last": forward_fill("value"),
        "next": backward_fill("value"),
    }
    result = ordering.scan(df, **window_ops)
    assert result.columns == [*df.columns, *window_ops]
    assert to_multiset(result, "id", *window_ops) == to_multiset(
        compute_expected_results(make_skewed_rows(), keys)
    )


def test_scan_distributes_hot_key_across_partitions(spark, small_blocks):
    df = spark.range(3000).selectExpr("IF(id % 2 = 0, -1, id) AS key", "id")
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        numbered = scan(df, ["key"], ["id"], place=row_number())
        partition_counts = numbered.groupBy(F.spark_partition_id()).agg(
            F.count_if(F.col("place") > 1)
        )
        assert max(hot_rows for _, hot_rows in partition_counts.collect()) < 1500 / 2


def test_scan_without_hot_keys_uses_single_shuffle(spark):
    numbered = scan(
        create_df(spark, SCHEMA, make_skewed_rows()),
        ["key"],
        ["id"],
        place=row_number(),
    )
    assert get_physical_plan(numbered).count("Exchange") == 1


def test_assigned_ids_are_independent_of_partitioning(spark, small_blocks):
    df = create_df(
        spark, "day int, n int", [(day, n) for _, day, n, _ in make_skewed_rows()]
    )
    sorted_rows = sorted(make_skewed_rows(), key=lambda row: (row[1] or 9, row[2]))
    expected = to_multiset(
        (row[2], 2**40 + rank) for rank, row in enumerate(sorted_rows, 1)
    )
    for partitioned_df in (df.coalesce(1), df.repartition(7)):
        numbered = assign_ids(
            partitioned_df, [*nulls_last("day"), "n"], after=2**40, count=300
        )
        assert to_multiset(numbered, "n", "id") == expected


@pytest.mark.parametrize("forward", [False, True])
def test_as_of_join_finds_nearest_event(spark, small_blocks, forward):
    rng = Random(5)
    rows = [(rng.choice(["a", "a", None]), rng.randrange(12), n) for n in range(120)]
    events = [
        (rng.choice(["a", None, "b"]), rng.randrange(2, 10), n) for n in range(20)
    ]

    def find_nearest_event(key, timestamp):
        candidates = [
            (t, n)
            for k, t, n in events
            if k == key and (t >= timestamp if forward else t <= timestamp)
        ]
        return (min if forward else max)(candidates, default=(None, None))[1]

    joined = as_of_join(
        create_df(spark, "key string, at int, id int", rows),
        create_df(spark, "key string, at int, event int", events),
        "at",
        ["key"],
        forward,
    )
    assert to_multiset(joined) == to_multiset(
        (key, timestamp, n, find_nearest_event(key, timestamp))
        for key, timestamp, n in rows
    )
