from __future__ import annotations

import json
from datetime import date, datetime

import pytest

from tallyhouse.operators.joins import BROADCAST_BYTES_SETTING
from tallyhouse.plans.visits.requests import (
    RECEIPTS,
    apply_requests,
    delete_visits,
    replay_visit_requests,
)
from tallyhouse.schemas import REQUESTS, VISIT_FIELDS, VISITS
from tallyhouse.sources.unshuffled import DEFAULT_MIN_FILE_ROWS, MIN_FILE_ROWS_SETTING
from tallyhouse.sources.warehouse import SCRATCH_PARTITION, create_scratch_warehouse
from tests.support import (
    assert_matches_definition,
    to_multiset,
    create_df,
    measure_rows_read,
    session_settings,
    capture_shuffles,
    write_tables,
)

LOW_BROADCAST_THRESHOLD_CONF = {
    BROADCAST_BYTES_SETTING: "1000",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def make_request(request_id, route, visits):
    records = [dict(zip(VISIT_FIELDS, visit[1:])) for visit in visits]
    return request_id, datetime(2024, 7, 1), route, json.dumps(records, default=str)


@pytest.mark.parametrize("query", [replay_visit_requests, delete_visits])
def test_deletes_above_broadcast_threshold_shuffle_visits_only_on_write(
    spark, tmp_path, query
):
    visits = [(n, n, date(2024, 1 + n % 3, 1), 0.5, 2, 3) for n in range(5000)]
    requests = [
        make_request(1, "insert", visits[:5]),
        make_request(2, "delete", visits[:40]),
        make_request(3, "insert", visits[3:8]),
    ]
    data_dir = write_tables(tmp_path, visits=visits, api_requests=requests)
    with session_settings(spark, LOW_BROADCAST_THRESHOLD_CONF):
        result_df, shuffles = capture_shuffles(spark, lambda: query(spark, data_dir))
    assert_matches_definition(result_df, query.__name__, data_dir)
    assert (
        result_df.count()
        <= sum(row_count for row_count, _ in shuffles)
        < 1.2 * len(visits)
    )


def make_two_months_of_visits():
    """Return visits alternating between January and February, enough to fill one file per month."""
    return [
        (n, n, date(2024, 1 + n % 2, 1), 0.5, 2, 3)
        for n in range(2 * DEFAULT_MIN_FILE_ROWS)
    ]


@pytest.mark.parametrize(
    "settings", [{}, LOW_BROADCAST_THRESHOLD_CONF], ids=["broadcast", "filtered"]
)
def test_replay_over_large_partitions_does_not_shuffle_unchanged_visits(
    spark, tmp_path, settings
):
    visits = make_two_months_of_visits()
    requests = [
        make_request(1, "insert", visits[:5]),
        make_request(2, "delete", visits[:40]),
        make_request(3, "insert", visits[3:8]),
    ]
    data_dir = write_tables(tmp_path, visits=visits, api_requests=requests)
    with session_settings(spark, settings):
        result_df, shuffles = capture_shuffles(
            spark, lambda: replay_visit_requests(spark, data_dir)
        )
    assert_matches_definition(result_df, "replay_visit_requests", data_dir)
    assert 0 < sum(row_count for row_count, _ in shuffles) < 0.05 * len(visits)


def test_shuffle_free_rewrite_handles_edge_case_visits(spark, odd_dir):
    with session_settings(
        spark, {**LOW_BROADCAST_THRESHOLD_CONF, MIN_FILE_ROWS_SETTING: "1"}
    ):
        assert_matches_definition(
            replay_visit_requests(spark, odd_dir), "replay_visit_requests", odd_dir
        )


@pytest.mark.parametrize(
    "settings", [{}, LOW_BROADCAST_THRESHOLD_CONF], ids=["broadcast", "filtered"]
)
def test_first_delete_copies_unaffected_partitions_without_shuffle(
    spark, tmp_path, settings
):
    visits = make_two_months_of_visits()
    requests = [make_request(1, "delete", visits[:80:2])]
    data_dir = write_tables(tmp_path, visits=visits, api_requests=requests)
    with session_settings(spark, settings):
        result_df, shuffles = capture_shuffles(
            spark, lambda: delete_visits(spark, data_dir)
        )
    assert_matches_definition(result_df, "delete_visits", data_dir)
    assert 0 < sum(row_count for row_count, _ in shuffles) < 0.05 * len(visits)


@pytest.mark.parametrize(
    "settings",
    [{}, {**LOW_BROADCAST_THRESHOLD_CONF, MIN_FILE_ROWS_SETTING: "100"}],
    ids=["gathered", "filtered in place"],
)
def test_subsequent_delete_scans_partitions_once_and_preserves_edge_case_rows(
    spark, tmp_path, settings
):
    visits = [(n, n, date(2024, 1 + n % 3, 1), 0.5, 2, 3) for n in range(6000)]
    edge_case_rows = [
        (7000, None, date(2024, 1, 1), 0.5, 2, 3),
        (None,) * 6,
        visits[99],
    ]
    data_dir = write_tables(tmp_path, visits=[*visits, *edge_case_rows, visits[1]])
    warehouse = create_scratch_warehouse(spark, data_dir, VISITS)

    def apply_delete(request_id, records):
        with session_settings(spark, settings), warehouse.transaction() as tx:
            apply_requests(
                tx,
                create_df(
                    spark, REQUESTS, [make_request(request_id, "delete", records)]
                ),
            )

    apply_delete(1, visits[:1])
    _, rows_read = measure_rows_read(
        spark, lambda: apply_delete(2, [*visits[:40], visits[2], *edge_case_rows[:2]])
    )
    assert rows_read < 1.5 * len(visits)
    assert to_multiset(warehouse.read(VISITS)) == to_multiset(
        [*visits[40:], *edge_case_rows]
    )
    assert to_multiset(
        warehouse.read(RECEIPTS), "request_id", "rows_changed"
    ) == to_multiset([(1, 1), (2, 40)])
    assert not [
        folder
        for folder in warehouse.unused_folders()
        if folder.endswith(str(SCRATCH_PARTITION))
    ]
