from __future__ import annotations

import pytest

from tallyhouse.operators.joins import BROADCAST_BYTES_SETTING
from tallyhouse.operators.skew import HOT_ROWS_SETTING, TASK_ROWS_SETTING
from tallyhouse.plans.reports.products import unusual_visits
from tests.support import (
    assert_matches_definition,
    session_settings,
    capture_shuffles,
    write_tables,
)

TASK_ROWS = 100

SMALL_TASKS_CONF = {
    TASK_ROWS_SETTING: str(TASK_ROWS),
    BROADCAST_BYTES_SETTING: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture
def data_dir(spark, tmp_path):
    visits = [
        (n, n % 2 * n % 40, None, 900.0 if n % 97 == 0 else n % 307 / 4)
        for n in range(4000)
    ]
    return write_tables(
        tmp_path, visits=visits, product=[(n, f"name {n % 6}") for n in range(40)]
    )


def test_every_shuffle_has_bounded_rows_per_task(spark, data_dir):
    with session_settings(spark, SMALL_TASKS_CONF):
        result, shuffles = capture_shuffles(
            spark, lambda: unusual_visits(spark, data_dir)
        )
        assert_matches_definition(result, "unusual_visits", data_dir)
    assert (
        max(num_rows / num_partitions for num_rows, num_partitions in shuffles)
        <= TASK_ROWS
    )


def test_quartiles_stay_exact_when_hot_key_is_salted_and_split_into_blocks(
    spark, data_dir
):
    with session_settings(spark, {**SMALL_TASKS_CONF, HOT_ROWS_SETTING: "12"}):
        result = unusual_visits(spark, data_dir).toArrow()
    assert result.num_rows == 42
    assert_matches_definition(result, "unusual_visits", data_dir)
