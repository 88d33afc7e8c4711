from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tallyhouse.operators.joins import BROADCAST_BYTES_SETTING
from tallyhouse.operators.sieve import BloomFilter, SemiJoinSplitter
from tests.support import to_multiset, create_df, session_settings


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    passed_df, rejected_df = BloomFilter(spark.range(1000)).split(spark.range(21_000))
    assert passed_df.filter("id < 1000").count() == 1000
    assert 19_800 < rejected_df.count() == 21_000 - passed_df.count()


@pytest.mark.parametrize("broadcast_bytes", ["0", "2000", "1000000"])
def test_semi_join_splitter_is_exact_for_any_filter_size(spark, broadcast_bytes):
    nan = float("nan")
    edge_case_rows = [(1, 0.0, 9), (2, nan, 9), (None, None, 9), (3, 1.0, 0)]
    right_df = create_df(
        spark,
        "a bigint, b double, until int",
        [*edge_case_rows, *[(n, 2.0, 9) for n in range(200)]],
    )
    matched_rows = [(1, 1, -0.0), (1, 1, -0.0), (2, 2, nan), (3, None, None)]
    left_df = create_df(
        spark,
        "n int, a int, b double",
        [*matched_rows, (4, 3, 1.0), (5, 1, None), (5, 1, None)],
    )
    with session_settings(spark, {BROADCAST_BYTES_SETTING: broadcast_bytes}):
        splitter = SemiJoinSplitter(right_df, ["a", "b"])
        join_condition = F.expr("n < until")
        assert to_multiset(
            splitter.matched(left_df, join_condition), "n"
        ) == to_multiset(zip([1, 1, 2, 3]))
        assert to_multiset(
            splitter.unmatched(left_df, join_condition), "n"
        ) == to_multiset(zip([4, 5, 5]))
