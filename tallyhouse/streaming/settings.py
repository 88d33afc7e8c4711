"""Maintain a table of each pool's current settings from a stream of patches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.operators.joins import join_dimension
from tallyhouse.plans.settings.patches import apply_patches, parse_patches
from tallyhouse.plans.settings.versions import get_current_versions
from tallyhouse.schemas import REQUESTS, SETTINGS_LOG, Table
from tallyhouse.sources.changes import upsert
from tallyhouse.sources.warehouse import (
    Transaction,
    Warehouse,
    create_scratch_warehouse,
)
from tallyhouse.streaming.runner import replay_into, start_stream

_PATCH_STRUCT_TYPE = "struct<dt:timestamp_ntz,request_id:bigint>"

# `since` is the timestamp of the pool's initial version. The two `_patch` columns identify the
# patch that last set each field, so a late-arriving patch cannot overwrite a newer one.
CURRENT_SETTINGS = Table(
    "settings",
    "current_settings",
    {
        "day_gen_store": "string",
        "launched": "boolean",
        "gen_records": "smallint",
        "patches": "bigint",
        "changed_at": "timestamp_ntz",
        "since": "timestamp_ntz",
        "launched_patch": _PATCH_STRUCT_TYPE,
        "gen_records_patch": _PATCH_STRUCT_TYPE,
    },
    key=["day_gen_store"],
)

PATCHED_FIELDS = ("launched", "gen_records")


def get_initial_settings(log_df: DataFrame) -> DataFrame:
    """Return each pool's unpatched settings, taken from its latest stored version."""
    return get_current_versions(log_df).selectExpr(
        "day_gen_store",
        *PATCHED_FIELDS,
        "0L AS patches",
        "dt AS changed_at",
        "dt AS since",
        *[
            f"CAST(NULL AS {_PATCH_STRUCT_TYPE}) AS {field}_patch"
            for field in PATCHED_FIELDS
        ],
    )


def compute_settings_updates(current_df: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the updated rows for pools with valid patches dated at or after their ``since``."""

    def latest_non_null(field: str) -> Column:
        versioned_value = f"struct(struct(dt, request_id) AS patch, {field} AS value)"
        return F.expr(
            f"max({versioned_value}) FILTER (WHERE {field} IS NOT NULL) AS new_{field}"
        )

    patch_summary_df = (
        join_dimension(
            parse_patches(requests),
            current_df.select("day_gen_store", "since"),
            ["day_gen_store"],
        )
        .filter("problem IS NULL AND dt >= since")
        .groupBy("day_gen_store")
        .agg(
            F.count("*").alias("new_patches"),
            F.max("dt").alias("newest"),
            *map(latest_non_null, PATCHED_FIELDS),
        )
    )
    updated_cols = {
        "patches": F.expr("patches + new_patches"),
        "changed_at": F.greatest("changed_at", "newest"),
    }
    for field in PATCHED_FIELDS:
        latest = F.expr(
            f"greatest(struct({field}_patch AS patch, {field} AS value), new_{field})"
        )
        updated_cols |= {field: latest["value"], f"{field}_patch": latest["patch"]}
    return (
        current_df.join(patch_summary_df, "day_gen_store")
        .withColumns(updated_cols)
        .select(*CURRENT_SETTINGS.columns)
    )


def start_settings_patches(
    warehouse: Warehouse, requests: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Initialize the table from the settings log if needed, then upsert the pools patched in each batch.

    The same commit appends the patches to the log, so they take effect in the next sampling cycle.
    """
    with warehouse.transaction() as tx:
        if not tx.is_written(CURRENT_SETTINGS):
            tx.append(CURRENT_SETTINGS, get_initial_settings(tx.read(SETTINGS_LOG)))

    def process_batch(tx: Transaction, batch_df: DataFrame) -> None:
        upsert(
            tx,
            CURRENT_SETTINGS,
            compute_settings_updates(tx.read(CURRENT_SETTINGS), batch_df),
        )
        apply_patches(tx, batch_df)

    return start_stream(warehouse, "settings", requests, process_batch, every)


def stream_settings_patches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all patches as a stream and return each pool's final settings."""
    warehouse = create_scratch_warehouse(spark, data_dir, SETTINGS_LOG)
    replay_into(warehouse, start_settings_patches, data_dir, REQUESTS)
    return warehouse.read(CURRENT_SETTINGS).select(
        "day_gen_store", *PATCHED_FIELDS, "patches", "changed_at"
    )
