"""Tests that a cycle scans the pool only once when each employee's remaining candidate count is known."""

from __future__ import annotations

from dataclasses import replace
from datetime import date, datetime

import pytest

from tallyhouse.operators.sampling import likely_cutoff
from tallyhouse.plans.pool import draws
from tallyhouse.plans.pool.fill import DEFAULT_SOURCES
from tallyhouse.plans.settings.versions import Settings
from tallyhouse.schemas import VISIT_POOL, VISITS
from tallyhouse.sources.warehouse import create_scratch_warehouse
from tests.support import to_multiset, measure_rows_read, write_tables

NUM_KEYS = 20
SHARE = NUM_KEYS * NUM_KEYS


@pytest.fixture
def data_dir(tmp_path):
    keys = [{"id": n} for n in range(NUM_KEYS)]
    employees = [{"id": n} for n in (1, 1, 2, 2, 2, None, None)]
    visits = [(1, 7, date(2024, 5, 1), 0.5, 2, 3), (2, None, None, 9.0)]
    return write_tables(
        tmp_path, employers=employees, product=keys, shops=keys, visits=visits
    )


def cycle(warehouse, day, hour):
    with warehouse.transaction() as tx:
        draws.run_cycle(
            tx,
            datetime(2024, 7, day, hour),
            Settings(keys_per_column=NUM_KEYS, rows_per_draw=2),
        )


def test_cycle_scans_pool_once_until_another_job_consumes_rows(spark, data_dir):
    warehouse = create_scratch_warehouse(spark, data_dir, *DEFAULT_SOURCES)
    for hour in (12, 13):
        _, rows_read = measure_rows_read(spark, lambda: cycle(warehouse, 1, hour))
        assert rows_read < 1.5 * warehouse.snapshot().count(VISIT_POOL)
    with warehouse.transaction() as tx:
        draws.consume_draw(tx, VISIT_POOL, 1, datetime(2024, 7, 1, 14))
    cycle(warehouse, 1, 15)
    last_cycle_log = warehouse.read(draws.CYCLE_LOG).filter("hour(run_at) = 15")
    expected_remaining = [(1, 2 * SHARE - 7), (2, 3 * SHARE - 7), (None, 2 * SHARE - 7)]
    assert to_multiset(last_cycle_log, "employer_id", "rows_left") == to_multiset(
        expected_remaining
    )


def test_sampled_rows_are_independent_of_cutoff(spark, data_dir, monkeypatch):
    def run_with_cutoff(cutoff_fn):
        monkeypatch.setattr(draws, "likely_cutoff", cutoff_fn)
        warehouse = create_scratch_warehouse(spark, data_dir, *DEFAULT_SOURCES)
        for day in (1, 2):
            cycle(warehouse, day, 12)
        return [
            to_multiset(warehouse.read(table)) for table in (VISITS, draws.CYCLE_LOG)
        ]

    baseline = run_with_cutoff(lambda sizes, k: None)
    assert run_with_cutoff(likely_cutoff) == baseline
    assert (
        run_with_cutoff(lambda sizes, k: replace(likely_cutoff(sizes, k), draw=0.001))
        == baseline
    )


@pytest.mark.parametrize(
    ("groups", "size"), [(0, "1000"), (5, "3"), (5, "IF(id = 0, 1000000, 1000)")]
)
def test_no_cutoff_for_empty_input_or_small_or_skewed_groups(spark, groups, size):
    assert (
        likely_cutoff(spark.range(groups).selectExpr("id", f"{size} AS group_size"), 2)
        is None
    )
