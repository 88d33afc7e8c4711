from __future__ import annotations

import json
from datetime import date, datetime
from itertools import chain, repeat
from pathlib import Path
from unittest.mock import DEFAULT, Mock

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tallyhouse.plans import full_run
from tallyhouse.plans.full_run import OUTPUT_TABLES, run_once, run_warehouse
from tallyhouse.schemas import VISIT_FIELDS, VISITS
from tallyhouse.sources.tables import SchemaMismatch
from tallyhouse.sources.warehouse import Warehouse
from tests.support import to_multiset, list_scratch_entries, write_tables


def test_run_resumed_after_each_job_matches_uninterrupted_run(
    spark, odd_dir, tmp_path, monkeypatch
):
    baseline, resumed = (
        Warehouse(spark, str(tmp_path / name)) for name in ("unbroken", "broken")
    )
    scratch_entries_before = list_scratch_entries(spark)
    run_warehouse(spark, odd_dir, baseline.root, "night")

    downstream_jobs = [
        "apply_requests",
        "apply_patches",
        "refresh_stock_mart",
        "refresh_profit_mart",
        "answer_lookups",
    ]
    for name in downstream_jobs:
        interrupt_once = chain([KeyboardInterrupt], repeat(DEFAULT))
        mock_job = Mock(wraps=getattr(full_run, name), side_effect=interrupt_once)
        monkeypatch.setattr(full_run, name, mock_job)
    for _ in downstream_jobs:
        with pytest.raises(KeyboardInterrupt):
            run_warehouse(spark, odd_dir, resumed.root, "night")
    run_warehouse(spark, odd_dir, resumed.root, "night")
    for table in OUTPUT_TABLES:
        assert to_multiset(resumed.read(table)) == to_multiset(
            baseline.read(table)
        ), table.name
    assert list_scratch_entries(spark) <= scratch_entries_before

    files_before = set(Path(resumed.root).rglob("*"))
    run_warehouse(spark, odd_dir, resumed.root, "night")
    assert set(Path(resumed.root).rglob("*")) == files_before

    run_warehouse(spark, odd_dir, resumed.root, "next night")
    for table in OUTPUT_TABLES:
        assert to_multiset(resumed.read(table)) == to_multiset(
            baseline.read(table)
        ), table.name


@pytest.mark.parametrize(("route", "ids"), [("delete", [2]), ("insert", [1, 2, 4])])
def test_first_run_writes_visits_once_and_no_longer_depends_on_input_files(
    spark, warehouse, tmp_path, route, ids
):
    visits = [(1, 7, date(2024, 5, 1), 0.5, 2, 3), (2, 7, date(2024, 6, 1), 0.5, 2, 3)]
    payload = json.dumps([dict(zip(VISIT_FIELDS, visits[0][1:]))], default=str)
    requests = [(1, datetime(2024, 7, 1), route, payload)]
    data_dir = write_tables(tmp_path / "in", visits=visits, api_requests=requests)
    run_warehouse(spark, data_dir, warehouse.root, "night")
    write_tables(tmp_path / "in")
    assert to_multiset(warehouse.read(VISITS), "id") == to_multiset(zip(ids))
    assert not [
        folder for folder in warehouse.unused_folders() if "/retail/visits/" in folder
    ]


def test_job_is_retried_up_to_retry_limit(warehouse):
    flaky_job = Mock(side_effect=[OSError, OSError, OSError, None])
    run_once(warehouse, "night", "mart", flaky_job, retries=3)
    run_once(warehouse, "night", "mart", flaky_job, retries=3)
    assert flaky_job.call_count == 4

    failing_job = Mock(side_effect=OSError)
    with pytest.raises(OSError):
        run_once(warehouse, "night", "other mart", failing_job, retries=3)
    assert failing_job.call_count == 4


def test_validates_schemas_before_writing(spark, tmp_path):
    data_dir = write_tables(tmp_path / "in")
    pq.write_table(pa.table({"id": ["one"]}), f"{data_dir}/product.parquet")
    with pytest.raises(
        SchemaMismatch, match="product.id should be bigint but is string"
    ):
        run_warehouse(spark, data_dir, str(tmp_path / "out"), "night")
    assert not (tmp_path / "out").exists()
