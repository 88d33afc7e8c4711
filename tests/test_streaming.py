"""Tests for streams that fail between commit and checkpoint, restart, and receive out-of-order data."""

from __future__ import annotations

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tallyhouse.definitions import load_sql_definition
from tallyhouse.plans.loading.dump import merge_dump
from tallyhouse.plans.marts.profit import PROFIT_MART, profit_mart
from tallyhouse.plans.marts.stock import STOCK_MART, refresh_stock_mart, stock_mart
from tallyhouse.plans.visits.table import count_occurrences
from tallyhouse.schemas import (
    DELIVERIES,
    DUMP_LINES,
    INCREMENTS,
    REQUESTS,
    SETTINGS_LOG,
    STOCK_COUNTS,
    VISITS,
)
from tallyhouse.sources import files
from tallyhouse.sources.tables import read_table, table_path
from tallyhouse.sources.warehouse import create_scratch_warehouse
from tallyhouse.streaming.marts import start_mart_refresh
from tallyhouse.streaming.runner import replay_table, start_stream, watch_folder
from tallyhouse.streaming.settings import CURRENT_SETTINGS, start_settings_patches
from tallyhouse.streaming.stock import (
    CURRENT_STOCK,
    LOOKUP_SUMMARIES,
    start_current_stock,
    start_lookup_replies,
)
from tallyhouse.streaming.visits import (
    DAILY_TOTALS,
    start_daily_totals,
    start_folder_loads,
    start_increment_loads,
    start_visit_requests,
)
from tests.support import (
    assert_matches_definition,
    to_multiset,
    create_df,
    run_sql,
    session_settings,
    read_stored_rows,
)


def fail_after_first_commit(start_query):
    """Fail the query after the warehouse commits a batch but before Spark checkpoints it."""
    original_publish = files.publish_text

    def publish_then_fail(spark, path, text):
        original_publish(spark, path, text)
        if '"stream/' in text:
            raise OSError("stopped")

    with pytest.MonkeyPatch.context() as monkeypatch:
        monkeypatch.setattr(files, "publish_text", publish_then_fail)
        with pytest.raises(StreamingQueryException, match="stopped"):
            start_query().awaitTermination()


@pytest.fixture
def feed(spark, odd_dir, tmp_path):
    """Stream each table in two halves by its time column, newer first, with a failure and restart in between."""

    def run(start_query, warehouse, *sources):
        def stream_half(half):
            for table, time_column in sources:
                rows = pq.read_table(table_path(odd_dir, table)).sort_by(time_column)
                rows = (
                    rows[len(rows) // 2 :]
                    if half == "newer"
                    else rows[: len(rows) // 2]
                )
                (tmp_path / table.name).mkdir(exist_ok=True)
                pq.write_table(rows, tmp_path / table.name / f"{half}.parquet")
            streams = [
                watch_folder(spark, str(tmp_path / t.name), t) for t, _ in sources
            ]
            return start_query(warehouse, *streams)

        fail_after_first_commit(lambda: stream_half("newer"))
        stream_half("older").awaitTermination()

    return run


def test_both_marts_reflect_late_counts_and_deliveries(feed, warehouse, odd_dir):
    feed(
        start_mart_refresh,
        warehouse,
        (STOCK_COUNTS, "revizion_date"),
        (DELIVERIES, "vendor_id"),
    )
    assert_matches_definition(warehouse.read(STOCK_MART), "dm_revizion", odd_dir)
    assert_matches_definition(
        warehouse.read(PROFIT_MART), "dm_month_profit_by_name", odd_dir
    )


@pytest.mark.parametrize("batch_size", [1, 200])
def test_marts_match_full_rebuild_after_streamed_and_external_changes(
    spark, warehouse, tmp_path, batch_size
):
    def ingest_and_verify(counts, deliveries=()):
        streams = []
        for table, rows in ((STOCK_COUNTS, counts), (DELIVERIES, deliveries)):
            create_df(spark, table, rows).coalesce(1).write.parquet(
                str(tmp_path / table.name), "append"
            )
            streams.append(watch_folder(spark, str(tmp_path / table.name), table))
        start_mart_refresh(warehouse, *streams).awaitTermination()
        inputs = warehouse.read(STOCK_COUNTS), warehouse.read(DELIVERIES)
        assert to_multiset(warehouse.read(STOCK_MART)) == to_multiset(
            stock_mart(*inputs)
        )
        assert to_multiset(warehouse.read(PROFIT_MART)) == to_multiset(
            profit_mart(*inputs).drop("scored_rows")
        )
        return [
            warehouse.snapshot().folders(mart, [202401])
            for mart in (STOCK_MART, PROFIT_MART)
        ]

    def make_stock_count(row_id, month):
        return (row_id, "чай", 1, date(2024, month, 10), 100 - 10 * month, 2.0)

    january_dirs = ingest_and_verify(
        [make_stock_count(1, 1), make_stock_count(2, 2)],
        [(1, 1, 1, date(2024, 1, 5), 1.0, 3)],
    )
    assert (
        ingest_and_verify(
            [make_stock_count(3, 5)], [(2, 1, 1, date(2024, 4, 5), 1.0, 3)]
        )
        == january_dirs
    )

    # The dump line is synthetic test data.
    correction_df = create_df(
        spark, DUMP_LINES, [(1, DELIVERIES.name, "1\t1\t1\t2024-01-05\t99\t3")]
    )
    with warehouse.transaction() as tx:
        merge_dump(tx, correction_df, DELIVERIES)
    ingest_and_verify([make_stock_count(10 + n, 6) for n in range(batch_size)])
    assert to_multiset(warehouse.read(STOCK_MART), "nearest_price") == to_multiset(
        [(99,)]
    )


def test_late_requests_are_applied_in_event_time_order(spark, feed, odd_dir):
    warehouse = create_scratch_warehouse(spark, odd_dir, VISITS)
    feed(start_visit_requests, warehouse, (REQUESTS, "received_at"))
    visits_df = warehouse.read(VISITS)
    assert_matches_definition(
        count_occurrences(visits_df), "stream_visit_requests", odd_dir
    )
    assert set(to_multiset(visits_df, "id").values()) == {1}


def test_daily_totals_do_not_double_count_visits(feed, warehouse, odd_dir):
    feed(start_daily_totals, warehouse, (VISITS, "id"))
    assert_matches_definition(
        warehouse.read(DAILY_TOTALS), "stream_daily_shop_totals", odd_dir
    )


def test_late_stock_count_does_not_overwrite_newer_count(feed, warehouse, odd_dir):
    feed(start_current_stock, warehouse, (STOCK_COUNTS, "revizion_date"))
    stock_df = warehouse.read(CURRENT_STOCK).drop("count_before")
    assert_matches_definition(stock_df, "stream_current_stock", odd_dir)


def test_late_patch_does_not_overwrite_newer_patch(spark, feed, odd_dir):
    warehouse = create_scratch_warehouse(spark, odd_dir, SETTINGS_LOG)
    feed(start_settings_patches, warehouse, (REQUESTS, "received_at"))
    settings_df = warehouse.read(CURRENT_SETTINGS).select(
        *list(CURRENT_SETTINGS.columns)[:5]
    )
    assert_matches_definition(settings_df, "stream_settings_patches", odd_dir)


def test_lookups_are_answered_exactly_once(spark, feed, odd_dir):
    warehouse = create_scratch_warehouse(spark, odd_dir, STOCK_COUNTS, DELIVERIES)
    with warehouse.transaction() as tx:
        refresh_stock_mart(tx)
    feed(start_lookup_replies, warehouse, (REQUESTS, "received_at"))
    assert_matches_definition(
        warehouse.read(LOOKUP_SUMMARIES), "stream_lookup_replies", odd_dir
    )


def test_csv_files_in_watched_folder_are_loaded_exactly_once(spark, odd_dir, tmp_path):
    warehouse = create_scratch_warehouse(spark, odd_dir, VISITS)
    increments = read_stored_rows(odd_dir, INCREMENTS)

    def write_and_load(new_files):
        for file in new_files:
            (tmp_path / f"{file['file_id']}.csv").write_bytes(
                (file["csv_text"] or "").encode()
            )
        return start_folder_loads(warehouse, str(tmp_path))

    fail_after_first_commit(lambda: write_and_load(increments[30:]))
    write_and_load(increments[:30]).awaitTermination()

    visits_df = warehouse.read(VISITS)
    assert_matches_definition(
        count_occurrences(visits_df), "stream_visit_increments", odd_dir
    )
    assert set(to_multiset(visits_df, "id").values()) == {1}
    assert len(list(Path(tmp_path).glob("*.csv"))) == len(increments)


def test_loaded_files_can_be_archived(spark, warehouse, tmp_path):
    (inbox := tmp_path / "inbox").mkdir()
    with session_settings(
        spark, {"spark.sql.streaming.fileSource.cleaner.numThreads": "0"}
    ):
        for i in range(3):
            (inbox / f"{i}.csv").write_text(f"header\n{i},,,,\n")
            start_folder_loads(
                warehouse, str(inbox), archive=str(tmp_path / "archive")
            ).awaitTermination()
    assert to_multiset(warehouse.read(VISITS), "product_id") == to_multiset(
        [(0,), (1,), (2,)]
    )
    assert not (inbox / "0.csv").exists() and list(
        (tmp_path / "archive").rglob("0.csv")
    )


def test_concurrent_streams_write_all_visits_with_unique_ids(spark, odd_dir, warehouse):
    inserts = replay_table(spark, odd_dir, REQUESTS, batches=2).filter(
        "route = 'insert'"
    )
    increments = replay_table(spark, odd_dir, INCREMENTS, batches=2)
    queries = [
        start_visit_requests(warehouse, inserts),
        start_increment_loads(warehouse, increments),
    ]
    for query in queries:
        query.awaitTermination()

    expected_rows = [
        run_sql(odd_dir, load_sql_definition(name))
        for name in ("insert_visits", "load_visit_increments")
    ]
    assert to_multiset(warehouse.read(VISITS), "id") == to_multiset(
        zip(range(2, 2 + sum(map(len, expected_rows))))
    )


@pytest.mark.parametrize("stored_files", [1, 6])
def test_replay_emits_every_row_once_in_three_batches(
    spark, odd_dir, warehouse, tmp_path, stored_files
):
    visits_df = read_table(spark, odd_dir, VISITS)
    visits_df.repartition(stored_files).write.parquet(table_path(str(tmp_path), VISITS))
    batches = []
    stream = replay_table(spark, str(tmp_path), VISITS)
    start_stream(
        warehouse, "copy", stream, lambda tx, df: batches.append(to_multiset(df))
    ).awaitTermination()
    assert len(batches) == 3
    assert batches[0] + batches[1] + batches[2] == to_multiset(visits_df)
