from __future__ import annotations

from datetime import datetime

import pytest

from tallyhouse.plans.pool.spec import DEFAULT_SPEC_JSON
from tallyhouse.plans.settings.patches import REJECTED_PATCHES, apply_patches
from tallyhouse.plans.settings.versions import (
    Settings,
    add_pool,
    reset_to_defaults,
    get_active_settings,
)
from tallyhouse.schemas import REQUESTS, SETTINGS_LOG
from tests.support import to_multiset, create_df


def at(hour):
    return datetime(2024, 5, 1, hour)


def patch(hour, pool="main", **fields):
    return {
        "request_id": hour,
        "received_at": at(hour),
        "route": "patch",
        "day_gen_store": pool,
    } | fields


def test_patches_append_full_versions_idempotently_and_reset_restores_defaults(
    spark, warehouse
):
    patches = [
        patch(1, gen_records="2"),
        patch(2, launched="False"),
        patch(3, launched="yes", gen_records="3"),
        patch(4, pool="other", gen_records="4"),
    ]
    with warehouse.transaction() as tx:
        add_pool(tx, "main", at(0))
    for _ in range(2):
        with warehouse.transaction() as tx:
            apply_patches(tx, create_df(spark, REQUESTS, patches))

    log_df = warehouse.read(SETTINGS_LOG)
    expected_history = [(2, True, 1, at(0)), (3, True, 2, at(1)), (4, False, 2, at(2))]
    assert to_multiset(log_df, "id", "launched", "gen_records", "dt") == to_multiset(
        expected_history
    )
    assert log_df.dropna().count() == 3
    assert get_active_settings(log_df) == Settings(
        False, "main", DEFAULT_SPEC_JSON, 500, 2
    )
    rejected = to_multiset(warehouse.read(REJECTED_PATCHES), "request_id", "reason")
    assert rejected == to_multiset([(3, "bad_launched"), (4, "no_base")])

    with warehouse.transaction() as tx:
        reset_to_defaults(tx, at(5))
    after_reset_df = warehouse.read(SETTINGS_LOG)
    assert get_active_settings(after_reset_df) == Settings(
        True, "main", DEFAULT_SPEC_JSON, 500, 1
    )
    assert to_multiset(after_reset_df.filter("id < 5")) == to_multiset(log_df)


@pytest.mark.parametrize(
    "runs", [[[0, 1, 2, 3]], [[2, 3], [0], [1]]], ids=["together", "late"]
)
def test_point_in_time_settings_are_independent_of_patch_arrival_order(
    spark, warehouse, runs
):
    patches = [
        patch(1, launched="False"),
        patch(2, pool="other", gen_records="5", received_at=at(3)),
        patch(3, gen_records="7"),
        patch(4, gen_records="8"),
    ]
    with warehouse.transaction() as tx:
        add_pool(tx, "main", at(0))
        add_pool(tx, "other", at(0))
    for patch_indices in runs:
        with warehouse.transaction() as tx:
            apply_patches(
                tx, create_df(spark, REQUESTS, [patches[i] for i in patch_indices])
            )
    log = sorted(warehouse.read(SETTINGS_LOG).collect(), key=lambda version: version.id)
    settings_by_hour = {
        version.dt.hour: (version.launched, version.gen_records) for version in log
    }
    assert settings_by_hour == {
        0: (True, 1),
        1: (False, 1),
        3: (False, 7),
        4: (False, 8),
    }
