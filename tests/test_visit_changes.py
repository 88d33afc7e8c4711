from __future__ import annotations

import json
from datetime import date, datetime
from pathlib import Path

from tallyhouse.operators.joins import BROADCAST_BYTES_SETTING
from tallyhouse.plans.visits.copies import REMOVED_DUPLICATES, remove_duplicate_visits
from tallyhouse.plans.visits.increments import (
    REJECTED_FILES,
    REJECTED_PATHS,
    ARCHIVED_FILES,
    export_visits,
    load_csv_files,
    load_increments,
)
from tallyhouse.plans.visits.requests import RECEIPTS, REJECTED_REQUESTS, apply_requests
from tallyhouse.plans.visits.table import VISITS_WITH_LINEAGE
from tallyhouse.schemas import INCREMENTS, REQUESTS, VISIT_FIELDS, VISITS
from tallyhouse.sources.csv_batches import read_csv_folder
from tallyhouse.sources.tables import read_table
from tallyhouse.sources.warehouse import create_scratch_warehouse
from tests.support import (
    assert_matches_definition,
    to_multiset,
    create_df,
    get_physical_plan,
    session_settings,
)

DAY = date(2024, 5, 1)
NOON = datetime(2024, 5, 1, 12)

NO_BROADCAST_CONF = {
    BROADCAST_BYTES_SETTING: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

# Ten sample visits: product, date, amount, employee and shop.
SAMPLE_VISITS = [
    (4864, "2022-11-01", 39.08, 438, 30),
    (466, "2022-03-22", 114.01, 42, 10),
    (5856, "2023-04-10", 88.47, 211, 6),
    (691, "2022-05-10", 3.53, 390, 10),
    (4178, "2022-06-30", 104.97, 226, 37),
    (5835, "2022-10-17", 49.24, 317, 15),
    (4333, "2022-07-14", 137.06, 13, 20),
    (667, "2023-02-18", 133.87, 101, 6),
    (9204, "2023-05-12", 45.1, 24, 10),
    (1349, "2023-05-06", 89.88, 163, 38),
]


def record(product_id, **overrides):
    return {**dict(zip(VISIT_FIELDS, (product_id, str(DAY), 0.1, 2, 3))), **overrides}


def commit_requests(warehouse, *requests):
    rows = [
        (request_id, NOON, route, json.dumps(records))
        for request_id, route, records in requests
    ]
    with warehouse.transaction() as tx:
        apply_requests(tx, create_df(warehouse.spark, REQUESTS, rows))


def test_delete_removes_all_duplicates_but_never_matches_null(warehouse):
    records = [record(n) for n in range(10)]
    commit_requests(
        warehouse,
        (1, "insert", records),
        (2, "insert", records),
        (3, "insert", [record(0, shop_id=None)]),
        (4, "delete", [record(0, shop_id=None)]),
        (5, "delete", [record(0)] * 3),
        (6, "delete", records),
        (7, "insert", [record(0), record(1, visit_date="2022-13-45")]),
    )
    receipts_df = (
        warehouse.read(RECEIPTS).orderBy("request_id").select("rows_in", "rows_changed")
    )
    assert receipts_df.collect() == [
        (10, 10),
        (10, 10),
        (1, 1),
        (1, 0),
        (3, 2),
        (10, 18),
        (0, 0),
    ]
    assert to_multiset(warehouse.read(VISITS)) == to_multiset(
        [(22, 0, DAY, 0.1, 2, None)]
    )
    assert to_multiset(
        warehouse.read(REJECTED_REQUESTS), "request_id", "reason"
    ) == to_multiset([(7, "bad_value")])


def test_deleted_ids_are_not_reused_and_requests_are_idempotent(spark, warehouse):
    with warehouse.transaction() as tx:
        tx.append(VISITS, create_df(spark, VISITS, [(50, 1, DAY, 0.1, 2, 3)]))
    delete_request = (1, "delete", [record(1)])
    insert_request = (2, "insert", [record(1)])
    commit_requests(warehouse, delete_request)
    commit_requests(warehouse, delete_request, insert_request)
    commit_requests(warehouse, delete_request, insert_request)
    assert to_multiset(warehouse.read(VISITS), "id") == to_multiset([(52,)])
    assert warehouse.read(RECEIPTS).count() == 2


def test_stored_receipts_match_preview(spark, odd_dir):
    warehouse = create_scratch_warehouse(spark, odd_dir, VISITS)
    with warehouse.transaction() as tx:
        apply_requests(tx, read_table(spark, odd_dir, REQUESTS))
    assert_matches_definition(
        warehouse.read(RECEIPTS), "visit_request_receipts", odd_dir
    )


def test_file_load_is_atomic_and_idempotent(spark, warehouse):
    # Both files are synthetic; the second is deliberately truncated.
    valid_csv = "h\n1,,,,\n2,,,,\n"
    truncated_csv = "h\n3,,,,\n4,"
    files = [(1, NOON, valid_csv), (2, NOON, truncated_csv), (3, NOON, valid_csv)]
    for backlog in (files[:2], files):
        with warehouse.transaction() as tx:
            load_increments(tx, create_df(spark, INCREMENTS, backlog))
    assert to_multiset(warehouse.read(VISITS), "id", "product_id") == to_multiset(
        [(2, 1), (3, 2), (4, 1), (5, 2)]
    )
    assert to_multiset(warehouse.read(REJECTED_FILES)) == to_multiset(
        [(2, NOON, truncated_csv, "bad line 3")]
    )
    expected_archived = [(1, "loaded", 2), (2, "rejected", 0), (3, "loaded", 2)]
    assert to_multiset(warehouse.read(ARCHIVED_FILES)) == to_multiset(expected_archived)


def test_repeated_export_writes_each_visit_once_and_round_trips(
    spark, odd_dir, warehouse, tmp_path
):
    visits_df = read_table(spark, odd_dir, VISITS)
    export_dir = tmp_path / "export"
    export_visits(
        visits_df.union(create_df(spark, VISITS, [(0, 1, date(1999, 1, 1))])),
        str(export_dir),
    )
    (export_dir / "_notes.txt").write_text("not the library's")
    export_visits(visits_df, str(export_dir))
    for path in Path(export_dir).glob("batch_label=visits_incr_*/*.csv"):
        assert path.read_text().splitlines()[0] == ",".join(VISIT_FIELDS)
    assert spark.read.csv(str(export_dir), header=True).count() == visits_df.count()
    assert (export_dir / "_notes.txt").exists()

    with warehouse.transaction() as tx:
        load_csv_files(tx, read_csv_folder(spark, str(export_dir)))
    assert to_multiset(warehouse.read(VISITS), *VISIT_FIELDS) == to_multiset(
        visits_df, *VISIT_FIELDS
    )


def test_large_file_split_across_tasks_loads_atomically(spark, warehouse, tmp_path):
    # Both files are synthetic; one line of the second is deliberately malformed.
    lines = ["1,,,,", *[f"{n},,,," for n in range(1, 3001)]]
    (input_dir := tmp_path / "inbox").mkdir()
    (input_dir / "good.csv").write_bytes("\r\n".join(lines).encode())
    (input_dir / "bad.csv").write_text("\n".join([*lines[:2500], "x", *lines[2500:]]))
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "4000"}):
        assert (
            read_csv_folder(spark, str(input_dir))
            .select("block_start")
            .distinct()
            .count()
            > 5
        )
        for _ in range(2):
            with warehouse.transaction() as tx:
                load_csv_files(tx, read_csv_folder(spark, str(input_dir)))
    loaded_rows = to_multiset(
        warehouse.read(VISITS_WITH_LINEAGE), "id", "record_no", "product_id"
    )
    assert loaded_rows == to_multiset((n + 1, n, n) for n in range(1, 3001))
    assert to_multiset(warehouse.read(REJECTED_PATHS), "reason") == to_multiset(
        [("bad line 2501",)]
    )
    assert to_multiset(
        warehouse.read(ARCHIVED_FILES), "status", "rows_loaded"
    ) == to_multiset([("loaded", 3000), ("rejected", 0)])


def test_delete_rewrites_only_affected_partitions_and_reads_need_no_shuffle(
    spark, warehouse
):
    records = [dict(zip(VISIT_FIELDS, visit)) for visit in SAMPLE_VISITS]
    with session_settings(spark, NO_BROADCAST_CONF):
        commit_requests(
            warehouse, (1, "insert", [*records, record(1, visit_date="2023-05-31")])
        )
        files_before = set(warehouse.read(VISITS).inputFiles())
        commit_requests(warehouse, (2, "delete", records[-1:]))
        changed_files = files_before ^ set(warehouse.read(VISITS).inputFiles())
        assert changed_files and all("/part=202305/" in path for path in changed_files)
        assert "Exchange" not in get_physical_plan(warehouse.read(VISITS))
        commit_requests(warehouse, (3, "delete", records))
    assert to_multiset(
        warehouse.read(RECEIPTS), "rows_in", "rows_changed"
    ) == to_multiset([(11, 11), (1, 1), (10, 9)])
    assert to_multiset(warehouse.read(VISITS), "product_id") == to_multiset([(1,)])


def test_removed_duplicates_are_recorded_once(spark, warehouse):
    with warehouse.transaction() as tx:
        tx.append(
            VISITS,
            create_df(spark, VISITS, [(3, 1), (1, 1), (2, 1), (4, 2), (6,), (5,)]),
        )
        remove_duplicate_visits(tx)
        remove_duplicate_visits(tx)
    assert to_multiset(warehouse.read(VISITS), "id") == to_multiset([(1,), (4,), (5,)])
    assert to_multiset(warehouse.read(REMOVED_DUPLICATES)) == to_multiset(
        [(2, 1), (3, 1), (6, 5)]
    )
