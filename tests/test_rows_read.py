"""Tests that jobs avoid unnecessary scans of large tables, regardless of their contents."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from tallyhouse.operators.sampling import sample_per_group
from tallyhouse.plans.full_run import OUTPUT_TABLES, run_warehouse
from tallyhouse.plans.settings.patches import PATCH_RESULTS, apply_patches
from tallyhouse.schemas import MAX_PARTITION, REQUESTS, VISITS
from tallyhouse.sources.tables import read_table
from tallyhouse.sources.warehouse import create_scratch_warehouse
from tallyhouse.streaming.sampling import stream_governed_sampling
from tests.support import (
    to_multiset,
    create_df,
    measure_rows_read,
    session_settings,
    write_tables,
)

NO_AUTO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}

MANY_VISITS = [(n, n, date(2024, 1 + n % 3, 1), 0.5, 2, 3) for n in range(3000)]


def run_in_transaction(warehouse, job, *inputs):
    with warehouse.transaction() as tx:
        job(tx, *inputs)


def test_cycle_reports_visit_count_without_full_scan(spark, tmp_path):
    data_dir = write_tables(tmp_path, visits=MANY_VISITS)
    run_times = [datetime(2024, 7, 1, hour) for hour in (12, 13)]
    report_df, rows_read = measure_rows_read(
        spark, lambda: stream_governed_sampling(spark, data_dir, run_times)
    )
    assert to_multiset(report_df, "pool_rows", "visit_rows") == to_multiset(
        [(0, len(MANY_VISITS))] * 2
    )
    assert rows_read < len(MANY_VISITS)


@pytest.mark.parametrize("copies", [0, 2])
def test_count_matches_scan_with_nulls_duplicates_and_empty_files(
    spark, tmp_path, copies
):
    visits = [(1, 7, date(2024, 5, 1)), (2, None, None), (None, None, None)]
    warehouse = create_scratch_warehouse(
        spark, write_tables(tmp_path, visits=visits * copies), VISITS
    )
    assert warehouse.snapshot().count(REQUESTS) == 0
    assert warehouse.snapshot().count(VISITS) == 3 * copies
    with warehouse.transaction() as tx:
        tx.append(VISITS, create_df(spark, VISITS, visits))
        for partitions in (None, [202405], [MAX_PARTITION], []):
            assert tx.count(VISITS, partitions) == tx.read(VISITS, partitions).count()


def test_empty_sample_reads_no_rows(spark, tmp_path):
    visits_df = read_table(spark, write_tables(tmp_path, visits=MANY_VISITS), VISITS)
    with session_settings(spark, NO_AUTO_BROADCAST_CONF):
        sample_df, rows_read = measure_rows_read(
            spark,
            lambda: sample_per_group(
                visits_df, ["shop_id"], ["id"], 0, seed=1, used=visits_df.limit(5)
            ),
        )
    assert (sample_df.collect(), rows_read) == ([], 0)
    assert sample_df.columns == [*VISITS.columns, "group_size", "sample_no"]


def test_patch_batch_is_scanned_once(spark, warehouse, tmp_path):
    def make_patch(request_id, **fields):
        return {
            "request_id": request_id,
            "received_at": datetime(2024, 7, 1),
            "route": "patch",
            **fields,
        }

    processed = make_patch(1, day_gen_store="a", launched="True")
    duplicate = make_patch(2, launched="False")
    lookups = [(n, datetime(2024, 7, 1), "lookup") for n in range(10, 1000)]
    data_dir = write_tables(
        tmp_path / "in",
        api_requests=[processed, duplicate, duplicate, make_patch(3), *lookups],
    )
    run_in_transaction(
        warehouse, apply_patches, create_df(spark, REQUESTS, [processed])
    )
    batch_df = read_table(spark, data_dir, REQUESTS)
    _, rows_read = measure_rows_read(
        spark, lambda: run_in_transaction(warehouse, apply_patches, batch_df)
    )
    expected = [(1, "no_base"), (2, "no_base"), (2, "no_base"), (3, "invalid")]
    assert to_multiset(
        warehouse.read(PATCH_RESULTS), "request_id", "status"
    ) == to_multiset(expected)
    assert rows_read < 2 * len(lookups)


def test_run_reports_table_row_counts_without_full_scan(spark, warehouse, tmp_path):
    visits = [*MANY_VISITS, MANY_VISITS[0], (None, None, None)]
    data_dir = write_tables(tmp_path / "in", visits=visits)

    def run_and_get_counts():
        return dict(run_warehouse(spark, data_dir, warehouse.root, "night").collect())

    first_counts = run_and_get_counts()
    rerun_counts, rows_read = measure_rows_read(spark, run_and_get_counts)
    assert (
        first_counts
        == rerun_counts
        == {table.name: 0 for table in OUTPUT_TABLES} | {VISITS.name: len(visits)}
    )
    assert rows_read < 0.1 * len(visits)
