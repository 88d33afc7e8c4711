from __future__ import annotations

import json
from collections import Counter
from dataclasses import replace
from datetime import date, datetime
from itertools import product
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tallyhouse.plans.pool import fill
from tallyhouse.plans.pool.draws import (
    CYCLE_LOG,
    consume_draw,
    draw,
    draw_and_consume,
    draws_until_pool_empty,
    expire_candidates_before,
    run_cycle,
    sampling_cycle,
)
from tallyhouse.plans.pool.fill import (
    fill_candidate_pool,
    fill_pool,
    fill_pool_from_any_spec,
)
from tallyhouse.plans.pool.layout import reconcile_pool, explode_spec_entries
from tallyhouse.plans.pool.spec import DEFAULT_SPEC_JSON, SpecError
from tallyhouse.plans.pool.store import (
    count_candidates,
    read_remaining_candidates,
    purge_drawn_candidates,
)
from tallyhouse.plans.settings.versions import Settings
from tallyhouse.schemas import (
    EMPLOYEES,
    REQUESTS,
    SETTINGS_LOG,
    SHOPS,
    STOCK_COUNTS,
    VISIT_FIELDS,
    VISIT_POOL,
    VISITS,
)
from tallyhouse.sources.tables import read_table
from tallyhouse.sources.warehouse import create_scratch_warehouse
from tallyhouse.streaming.runner import replay_table, replay_into
from tallyhouse.streaming.sampling import GOVERNED_CYCLES, run_governed_cycles
from tallyhouse.streaming.settings import start_settings_patches
from tests.support import (
    to_multiset,
    create_df,
    inspecting,
    get_physical_plan,
    read_stored_rows,
    write_tables,
)

DAY = date(2024, 7, 1)


def at(hour):
    return datetime(2024, 7, 1, hour)


def version(version_id, spec=DEFAULT_SPEC_JSON, launched=True, keys=3, draws=4):
    return (
        version_id,
        launched,
        "retail",
        "pools",
        VISIT_POOL.name,
        "drawn",
        spec,
        keys,
        draws,
        at(version_id),
    )


def make_config_entry(role="extra", data_type="Integer", function="all"):
    return {"type": role, "data_type": data_type, "function": function}


@pytest.fixture
def stocked(spark, warehouse):
    """Return a warehouse with three employees, five products, two shops and visit amounts of 3.53 and 6.06."""
    with warehouse.transaction() as tx:
        tx.append(
            EMPLOYEES, create_df(spark, EMPLOYEES, [(n, "имя") for n in (1, 2, 2**40)])
        )
        tx.append(STOCK_COUNTS, create_df(spark, STOCK_COUNTS, zip(range(10, 15))))
        tx.append(SHOPS, create_df(spark, SHOPS, [(1,), (2,)]))
        tx.append(
            VISITS, create_df(spark, VISITS, [(1, 1, DAY, 3.53), (2, 1, DAY, 6.06)])
        )
    return warehouse


def test_every_employee_gets_the_same_sampled_products_and_shops(spark, small_dir):
    pool = fill_candidate_pool(spark, small_dir).collect()
    latest_settings = max(
        read_stored_rows(small_dir, SETTINGS_LOG),
        key=lambda row: (row["dt"], row["id"]),
    )
    ranks = range(1, latest_settings["extra_columns_length_limit"] + 1)
    employee_ids = [row["id"] for row in read_stored_rows(small_dir, EMPLOYEES)]
    assert to_multiset(row[:3] for row in pool) == to_multiset(
        product(employee_ids, ranks, ranks)
    )
    assert len({row.id for row in pool}) == len(pool)
    assert {row.pool_date for row in pool} == {DAY}

    for rank_col, key_col, table in (
        ("product_no", "product_id", STOCK_COUNTS),
        ("shop_no", "shops_id", SHOPS),
    ):
        sampled_keys = sorted({row[key_col] for row in pool})
        assert {(row[rank_col], row[key_col]) for row in pool} == set(
            zip(ranks, sampled_keys, strict=True)
        )
        assert set(sampled_keys) <= {
            row["id"] for row in read_stored_rows(small_dir, table)
        }

    amounts = [
        row["line_size"]
        for row in read_stored_rows(small_dir, VISITS)
        if row["line_size"]
    ]
    sampled_amounts = [row.visits_line_size for row in pool]
    low, high = min(amounts), max(amounts)
    assert all(
        amount.is_integer() and low - 1 < amount < high + 1
        for amount in sampled_amounts
    )
    assert sum(sampled_amounts) / len(sampled_amounts) == pytest.approx(
        (low + high) / 2, rel=0.02
    )


def test_fill_is_deterministic_per_seed_and_idempotent_per_day(stocked, monkeypatch):
    def fill_and_read(pool_name, day=DAY, seed=1):
        with stocked.transaction() as tx:
            result = fill_pool(
                tx, Settings(pool_name=pool_name, keys_per_column=3), day, seed
            )
        return to_multiset(stocked.read(result.pool)), result.was_due

    first_rows, was_due = fill_and_read("first")
    assert was_due and first_rows.total() == 18
    assert fill_and_read("first") == (first_rows, False)
    assert fill_and_read("reseeded", seed=2)[0] != first_rows
    monkeypatch.setattr(fill, "CHUNK_ROWS", 4)
    assert fill_and_read("chunked")[0] == first_rows
    assert (
        len({row[0] for row in fill_and_read("first", day=date(2024, 7, 2))[0]}) == 36
    )


def test_fill_uses_latest_valid_spec_with_arbitrary_key_columns(
    spark, tmp_path, caplog
):
    spec = {
        "product": {"revizion_date": make_config_entry(data_type="Date")},
        "shops": {
            "city": make_config_entry("primary", "String"),
            "square": make_config_entry(data_type="Integer", function="random_range"),
        },
    }
    data_dir = write_tables(
        tmp_path,
        day_gen_visits_config=[
            version(1),
            version(2, json.dumps(spec)),
            version(3, "{}"),
            version(4, DEFAULT_SPEC_JSON.replace("shops", "kiosks")),
            version(5, DEFAULT_SPEC_JSON.replace("line_size", "visit_date")),
        ],
        shops=[(1, "", 7.0, "Тверь"), (2, "", 7.0, "Тверь"), (3, "", None, None)],
        product=[(1, "", 1, DAY), (2, "", 1, DAY), (3, "", 1, None)],
    )
    pool_df = fill_pool_from_any_spec(spark, data_dir)
    assert "version 5 cannot be filled; version used: 2" in caplog.text
    assert pool_df.columns[2:] == [
        "product_revizion_date",
        "shops_city",
        "shops_square",
        "settings_id",
    ]
    assert to_multiset(pool_df.drop("id")) == to_multiset(
        product([DAY], [DAY, DAY, None], ["Тверь", None], [7], [2])
    )


# These specs, including the injection attempts, are synthetic test data.
@pytest.mark.parametrize(
    "spec",
    [
        [],
        {"shops": {"id": make_config_entry()}},
        {
            "shops": {"id": make_config_entry("primary")},
            "product": {"id": make_config_entry("primary")},
        },
        {"shops": {"id": make_config_entry("primary", data_type="exit()")}},
        {
            "shops": {
                "id": make_config_entry("primary"),
                "city": make_config_entry(function="random_range"),
            }
        },
        {"shops": {"id": make_config_entry("primary", function="some")}},
        {"shops": {"missing": make_config_entry("primary")}},
        {"shops": {"id`": make_config_entry("primary")}},
    ],
)
def test_invalid_spec_is_rejected(warehouse, spec):
    with pytest.raises(SpecError), warehouse.transaction() as tx:
        fill_pool(tx, Settings(spec_json=json.dumps(spec), keys_per_column=3), DAY)
    assert warehouse.snapshot().tables() == []


def test_duplicate_spec_key_uses_last_value(spark):
    spec = '{"a": {"x": {}}, "b": {"y": {"type": "old"}, "y": {"type": "new"}}, "a": {"z": {}}}'
    entries_df = explode_spec_entries(
        create_df(spark, SETTINGS_LOG, [version(1, spec)])
    )
    assert to_multiset(
        entries_df, "entry_no", "pool_column", "key_role"
    ) == to_multiset([(1, "a_z", None), (2, "b_y", "new")])


def test_pool_is_truncated_only_when_column_names_change(spark, warehouse):
    def reconcile_and_get_shape(version_id, spec):
        with warehouse.transaction() as tx:
            tx.append(
                SETTINGS_LOG,
                create_df(spark, SETTINGS_LOG, [version(version_id, spec)]),
            )
            reconcile_pool(tx)
        pool_df = warehouse.read(tx.declared(VISIT_POOL.full_name))
        return len(pool_df.columns), pool_df.count()

    with warehouse.transaction() as tx:
        tx.append(VISIT_POOL, create_df(spark, VISIT_POOL, [(1, DAY)]))
    assert reconcile_and_get_shape(
        1, DEFAULT_SPEC_JSON.replace("Float", "Integer")
    ) == (6, 1)
    assert reconcile_and_get_shape(
        2, json.dumps({"shops": {"id": make_config_entry(data_type="Blob")}})
    ) == (6, 1)
    assert reconcile_and_get_shape(
        3, json.dumps({"shops": {"id": make_config_entry()}})
    ) == (3, 0)


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_draw_samples_up_to_three_rows_per_employee(request, spark, folder):
    data_dir = request.getfixturevalue(folder)
    pool_by_id = {
        row["id"]: tuple(row.values()) for row in read_stored_rows(data_dir, VISIT_POOL)
    }
    rows_per_employee = Counter(row[2] for row in pool_by_id.values())
    drawn = draw_and_consume(spark, data_dir).collect()
    assert to_multiset(
        (row.employer_id, row.draw_no, row.rows_left) for row in drawn
    ) == to_multiset(
        (employee, n + 1, max(size - 3, 0))
        for employee, size in rows_per_employee.items()
        for n in range(min(size, 3))
    )
    assert len({row.pool_id for row in drawn}) == len(drawn)
    for r in drawn:
        assert pool_by_id[r.pool_id][1:] == (
            r.visit_date,
            r.employer_id,
            r.line_size,
            r.product_id,
            r.shop_id,
        )


def test_draw_depends_on_seed_but_not_partitioning(spark, odd_dir):
    pool_df = read_table(spark, odd_dir, VISIT_POOL)
    drawn = to_multiset(draw(pool_df, 2, seed=1))
    assert drawn == to_multiset(draw(pool_df.repartition(5), 2, seed=1))
    assert drawn != to_multiset(draw(pool_df, 2, seed=2))


def test_draw_is_applied_exactly_once_after_interrupted_transaction(spark, odd_dir):
    warehouse = create_scratch_warehouse(spark, odd_dir, VISIT_POOL)
    ids_before = to_multiset(warehouse.read(VISIT_POOL), "id")
    with pytest.raises(KeyboardInterrupt), warehouse.transaction() as tx:
        consume_draw(tx, VISIT_POOL, 2, at(9))
        raise KeyboardInterrupt
    with warehouse.transaction() as tx:
        drawn_df, _ = consume_draw(tx, VISIT_POOL, 2, at(9))
        drawn_ids = to_multiset(drawn_df, "pool_id")
        drawn_visits = to_multiset(drawn_df, *VISIT_FIELDS)
        increments_dir = Path(warehouse.root.removeprefix("file:"), "increments")
        assert list(increments_dir.glob("visits_incr_20240701_0900-*/*.csv"))

    assert not list(increments_dir.rglob("*.csv"))
    assert (
        to_multiset(read_remaining_candidates(warehouse.snapshot(), VISIT_POOL), "id")
        + drawn_ids
        == ids_before
    )
    assert to_multiset(warehouse.read(VISITS), *VISIT_FIELDS) == drawn_visits
    assert to_multiset(warehouse.read(VISITS), "id") == to_multiset(zip(range(2, 10)))

    with warehouse.transaction() as tx:
        purge_drawn_candidates(tx, VISIT_POOL)
    assert to_multiset(warehouse.read(VISIT_POOL), "id") + drawn_ids == ids_before
    assert (
        count_candidates(warehouse.snapshot(), VISIT_POOL)
        == ids_before.total() - drawn_ids.total()
    )


def test_draw_prefilters_before_shuffle_and_excludes_drawn_rows(spark):
    pool_df = spark.range(50_000).select(
        *[
            F.lit(None).cast(data_type).alias(name)
            for name, data_type in list(VISIT_POOL.columns.items())[1:]
        ],
        "id",
    )
    pool_df = pool_df.withColumn("employers_id", F.expr("id % 5"))
    first_draw_df = create_df(
        spark,
        "id bigint, employers_id bigint",
        to_multiset(draw(pool_df, 40, seed=1), "pool_id", "employer_id"),
    )
    staged_counts = []
    with inspecting(spark, lambda df: staged_counts.append(df.count())):
        second_draw_df = draw(pool_df, 3, seed=1, drawn_before=first_draw_df)
    assert 0 < max(staged_counts) < 1000
    assert "Range" not in get_physical_plan(second_draw_df)
    assert to_multiset(second_draw_df) == to_multiset(
        draw(pool_df.join(first_draw_df, "id", "left_anti"), 3, seed=1)
    )


def test_same_named_pools_and_their_sources_are_isolated_by_namespace(spark, stocked):
    spec = json.dumps({"shops": {"id": make_config_entry("primary")}})
    with stocked.transaction() as tx:
        tx.append(replace(SHOPS, namespace="branch"), create_df(spark, SHOPS, [(77,)]))
        default_pool = fill_pool(tx, Settings(spec_json=spec), DAY).pool
        trial_pool = fill_pool(
            tx,
            Settings(spec_json=spec, pool_namespace="trial", source_namespace="branch"),
            DAY,
        ).pool
        for invalid_overrides in (
            {"source_namespace": "nowhere"},
            {"pool_namespace": "retail", "pool_name": "visits"},
        ):
            with pytest.raises(SpecError):
                fill_pool(tx, Settings(spec_json=spec, **invalid_overrides), DAY)
    assert to_multiset(stocked.read(default_pool), "shops_id") == to_multiset(
        [(1,), (2,)]
    )
    assert to_multiset(stocked.read(trial_pool), "shops_id") == to_multiset([(77,)])
    assert stocked.read(VISITS).count() == 2


def test_each_pool_is_filled_or_rejected_based_on_its_latest_spec(spark, tmp_path):
    spec = json.dumps({"shops": {"id": make_config_entry("primary")}})
    invalid_trial_version = (*version(3, "[]")[:3], "trial", *version(3, "[]")[4:])
    data_dir = write_tables(
        tmp_path,
        pool_specs=[version(1), version(2, spec), invalid_trial_version],
        shops=[(1,), (2,)],
    )
    assert to_multiset(
        fill.fill_all_pools(spark, data_dir).drop("pool_name")
    ) == to_multiset(
        [("pools", 2, 2, None), ("trial", 3, 0, "the spec is not a JSON object")]
    )


def patch(request_id, received_at, **fields):
    return {
        "request_id": request_id,
        "received_at": received_at,
        "route": "patch",
        "day_gen_store": VISIT_POOL.name,
        **fields,
    }


def test_streamed_patch_disables_next_cycle(spark, stocked, tmp_path):
    with stocked.transaction() as tx:
        tx.append(SETTINGS_LOG, create_df(spark, SETTINGS_LOG, [version(1)]))
    data_dir = write_tables(
        tmp_path / "in", api_requests=[patch(1, at(2), launched="False")]
    )
    replay_into(stocked, start_settings_patches, data_dir, REQUESTS)
    with stocked.transaction() as tx:
        assert run_cycle(tx, at(3)) == (0, 0)
    assert stocked.read(VISITS).count() == 2


def test_governed_cycles_apply_patches_as_of_run_time_and_resume(
    spark, stocked, tmp_path
):
    with stocked.transaction() as tx:
        tx.append(SETTINGS_LOG, create_df(spark, SETTINGS_LOG, [version(2)]))
    patches = [
        patch(1, at(4), launched="True", gen_records="1"),
        patch(2, at(3), launched="False"),
        patch(3, at(4), launched="no"),
    ]
    requests = replay_table(
        spark, write_tables(tmp_path / "in", api_requests=patches), REQUESTS
    )
    for last_hour in (2, 4):
        run_governed_cycles(
            stocked,
            requests,
            [at(hour + 1) for hour in range(last_hour)],
            str(tmp_path / "out"),
        )
    assert to_multiset(stocked.read(GOVERNED_CYCLES)) == to_multiset(
        [
            (at(1), None, False, 0, 0, 0, 2),
            (at(2), None, True, 18, 12, 6, 14),
            (at(3), 2, False, 0, 0, 6, 14),
            (at(4), 1, True, 0, 3, 3, 17),
        ]
    )
    assert not list((tmp_path / "out").iterdir())


def test_successive_draws_exhaust_pool(spark, odd_dir, small_blocks):
    pool = read_stored_rows(odd_dir, VISIT_POOL)
    schedule = draws_until_pool_empty(spark, odd_dir).collect()
    expected_pairs = to_multiset((row["id"], row["employers_id"]) for row in pool)
    assert (
        to_multiset((row.pool_id, row.employer_id) for row in schedule)
        == expected_pairs
    )
    assert to_multiset(row[:4] for row in schedule) == to_multiset(
        (employee, n // 3 + 1, n % 3 + 1, max(size - (n // 3 + 1) * 3, 0))
        for employee, size in Counter(row["employers_id"] for row in pool).items()
        for n in range(size)
    )


def test_cycles_refill_empty_pool_and_use_settings_as_of_run_time(spark, stocked):
    def run_and_read_log(hour, *new_versions):
        with stocked.transaction() as tx:
            if new_versions:
                tx.append(SETTINGS_LOG, create_df(spark, SETTINGS_LOG, new_versions))
            run_cycle(tx, at(hour))
        log = stocked.read(CYCLE_LOG).collect()
        return to_multiset(row[2:] for row in log if row.run_at == at(hour))

    assert run_and_read_log(1, version(1)) == {(True, 4, 2): 3}
    assert run_and_read_log(1) == {(True, 4, 2): 3}
    assert run_and_read_log(2, version(2, launched=False)) == {}
    assert run_and_read_log(3, version(3, draws=None)) == {(False, 0, 2): 3}
    assert run_and_read_log(4, version(4)) == {(False, 2, 0): 3}
    assert run_and_read_log(5) == {(True, 4, 2): 3}

    assert (
        min(
            row.id
            for row in read_remaining_candidates(
                stocked.snapshot(), VISIT_POOL
            ).collect()
        )
        > 19
    )
    visits = stocked.read(VISITS).collect()
    assert len(visits) == len({row.id for row in visits}) == 2 + 12 + 6 + 12


def test_three_sampling_cycles_on_existing_pool(spark, odd_dir):
    rows_per_employee = Counter(
        row["employers_id"] for row in read_stored_rows(odd_dir, VISIT_POOL)
    )
    rows_per_employee.update(
        {row["id"]: 4 for row in read_stored_rows(odd_dir, EMPLOYEES)}
    )
    assert to_multiset(sampling_cycle(spark, odd_dir)) == to_multiset(
        (n + 1, employee, n == 0, min(size - 3 * n, 3), max(size - 3 * n - 3, 0))
        for employee, size in rows_per_employee.items()
        for n in range(3)
        if size > 3 * n
    )


def test_draw_rejects_pool_missing_visit_columns(warehouse):
    incomplete_pool = replace(VISIT_POOL, columns={"id": "bigint", "pool_date": "date"})
    with pytest.raises(SpecError, match="employers_id"), warehouse.transaction() as tx:
        consume_draw(tx, incomplete_pool, 1, at(1))


def test_expiry_keeps_rows_on_or_after_cutoff_date(spark, warehouse):
    rows = [(1, date(2024, 6, 30)), (2, DAY), (3, date(2024, 7, 2)), (4, None)]
    with warehouse.transaction() as tx:
        tx.append(VISIT_POOL, create_df(spark, VISIT_POOL, rows))
        expire_candidates_before(tx, VISIT_POOL, DAY)
    assert to_multiset(warehouse.read(VISIT_POOL), "id") == to_multiset([(2,), (3,)])
