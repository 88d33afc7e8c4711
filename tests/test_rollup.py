from __future__ import annotations

from datetime import date

from tallyhouse.operators.skew import TASK_ROWS_SETTING
from tallyhouse.plans.reports.shops import visits_rollup
from tests.support import (
    assert_matches_definition,
    session_settings,
    capture_shuffles,
    write_tables,
)

TASK_ROWS = 200


def test_distinct_counts_are_exact_with_bounded_rows_per_task(spark, tmp_path):
    days = [date(2024, 1, 5), date(2024, 2, 5), None]
    visits = [
        (n, n % 701 or None, days[n % 3], n % 4 or None, n % 53 or None, n % 5 or None)
        for n in range(4000)
    ]
    shops = [
        {"id": 1, "city": "North"},
        {"id": 2, "city": "South"},
        {"id": 3, "city": "North"},
    ]
    data_dir = write_tables(tmp_path, visits=visits, shops=shops)
    with session_settings(spark, {TASK_ROWS_SETTING: str(TASK_ROWS)}):
        result, shuffles = capture_shuffles(
            spark, lambda: visits_rollup(spark, data_dir)
        )
        assert_matches_definition(result, "visits_rollup", data_dir)
    assert (
        max(num_rows / num_partitions for num_rows, num_partitions in shuffles)
        <= TASK_ROWS
    )
