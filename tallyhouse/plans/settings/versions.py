"""Read the settings log and reset it to the defaults.

Each row is a complete settings version for one pool, identified by ``day_gen_store``. The version
with the latest ``dt`` takes precedence, with ties broken by the highest id.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace
from datetime import datetime

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.dates import timestamp_ntz_literal
from tallyhouse.operators.as_of import as_of_join
from tallyhouse.operators.ordered import (
    Ordering,
    assign_ids,
    next_row,
    group_sum,
    previous_row,
    row_number,
)
from tallyhouse.operators.ranking import latest_per_key
from tallyhouse.plans.pool.spec import DEFAULT_SPEC_JSON
from tallyhouse.schemas import INCREMENTS, SETTINGS_LOG, VISIT_POOL, VISITS
from tallyhouse.sources.scratch import stage
from tallyhouse.sources.sequences import reserve_ids
from tallyhouse.sources.tables import read_table, read_tables
from tallyhouse.sources.warehouse import Transaction, create_scratch_warehouse

VERSION_ORDER = ["dt", "id"]

# The same table as SETTINGS_LOG, plus a column for the patch that produced a version and its values.
PATCHED_LOG = replace(
    SETTINGS_LOG,
    columns={
        **SETTINGS_LOG.columns,
        "patch": "struct<request_id:bigint,launched:boolean,gen_records:smallint>",
    },
)

# Applied to every pool on reset.
DEFAULT_SETTINGS = {
    "launched": True,
    "source_tables": DEFAULT_SPEC_JSON,
    "extra_columns_length_limit": 500,
    "gen_records": 1,
}

SAMPLING_FIELDS = ["launched", "extra_columns_length_limit", "gen_records"]


@dataclass(frozen=True)
class Settings:
    """A settings version as used by the sampling jobs. Null and negative sizes are treated as 0."""

    launched: bool = True
    pool_name: str = VISIT_POOL.name
    spec_json: str = DEFAULT_SPEC_JSON
    keys_per_column: int = 0
    rows_per_draw: int = 0
    pool_namespace: str = VISIT_POOL.namespace
    source_namespace: str = VISITS.namespace
    version_id: int | None = field(default=None, compare=False)
    request_id: int | None = field(default=None, compare=False)

    @classmethod
    def of(cls, version: Row) -> Settings:
        patch = version.asDict().get("patch")
        return cls(
            launched=version.launched,
            pool_name=version.day_gen_store,
            spec_json=version.source_tables,
            keys_per_column=max(version.extra_columns_length_limit, 0),
            rows_per_draw=max(version.gen_records or 0, 0),
            pool_namespace=version.gen_store_schema,
            source_namespace=version.source_schema,
            version_id=version.id,
            request_id=patch.request_id if patch else None,
        )


def get_active_settings(log: DataFrame) -> Settings | None:
    """Return the latest version across all pools, or None if the log is empty."""
    latest = log.orderBy(*map(F.desc, VERSION_ORDER)).first()
    return Settings.of(latest) if latest else None


def get_current_versions(log: DataFrame) -> DataFrame:
    """Return the latest version of each pool, with the pool's version count in ``versions``."""
    return latest_per_key(log, ["day_gen_store"], VERSION_ORDER, count_as="versions")


def build_validity_intervals(log: DataFrame) -> DataFrame:
    """Collapse each pool's history into contiguous intervals with unchanged sampling fields (SCD Type 2)."""
    log = log.select("day_gen_store", *VERSION_ORDER, *SAMPLING_FIELDS)
    ordering = Ordering.of(log, ["day_gen_store"], ["dt"])
    versions = ordering.scan(
        latest_per_key(log, ["day_gen_store", "dt"], ["id"]),
        before=previous_row(*SAMPLING_FIELDS),
        place=row_number(),
        total=group_sum(F.lit(1)),
    )
    changes = versions.filter(~F.col("before").eqNullSafe(F.struct(*SAMPLING_FIELDS)))
    return ordering.scan(changes, after=next_row("dt", "place")).selectExpr(
        "day_gen_store",
        "dt AS valid_from",
        "after.dt AS valid_to",
        *SAMPLING_FIELDS,
        "coalesce(after.place, total + 1) - place AS versions",
    )


def with_settings_as_of(df: DataFrame, timestamp_col: str, log: DataFrame) -> DataFrame:
    """As-of join each row to the settings version in effect at ``timestamp_col``, across all pools."""
    versions = log.selectExpr(
        f"dt AS {timestamp_col}",
        "id AS settings_id",
        "dt AS settings_dt",
        "launched",
        "gen_records",
    )
    return as_of_join(df, versions, timestamp_col)


def append_versions(tx: Transaction, versions: DataFrame, tiebreak: str) -> int:
    """Append complete, already staged versions, assigning new ids in ``dt`` and ``tiebreak`` order.

    Returns the id offset, which is one less than the first new id.
    """
    count = versions.count()
    id_offset = reserve_ids(tx, SETTINGS_LOG, count)
    if count:
        log_table = PATCHED_LOG if "patch" in versions.columns else SETTINGS_LOG
        tx.append(log_table, assign_ids(versions, ["dt", tiebreak], id_offset, count))
    return id_offset


def add_pool(tx: Transaction, name: str, effective_at: datetime) -> None:
    """Append a version with the default settings for a new or existing pool."""
    values = {
        **DEFAULT_SETTINGS,
        "source_schema": VISITS.namespace,
        "gen_store_schema": VISIT_POOL.namespace,
        "day_gen_store": name,
        "external_day_gen_store": f"drawn_{name}",
    }
    columns = {column: F.lit(value) for column, value in values.items()}
    version = tx.spark.range(1).withColumns(
        {**columns, "dt": timestamp_ntz_literal(effective_at)}
    )
    append_versions(tx, version, tiebreak="day_gen_store")


def reset_to_defaults(tx: Transaction, effective_at: datetime | None = None) -> int:
    """Append a default version for every pool, keeping its namespaces and staging table name.

    The versions are timestamped ``effective_at``, which defaults to one second after the log's
    latest version. Returns the id offset, which is one less than the first new id.
    """
    log = tx.read(SETTINGS_LOG)
    timestamp = (
        timestamp_ntz_literal(effective_at)
        if effective_at
        else log.selectExpr("max(dt) + INTERVAL 1 SECOND").scalar()
    )
    defaults = {name: F.lit(value) for name, value in DEFAULT_SETTINGS.items()}
    versions = stage(
        get_current_versions(log).withColumns({**defaults, "dt": timestamp})
    )
    return append_versions(tx, versions, tiebreak="day_gen_store")


def latest_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pool's current settings version, flagging the one that is active overall."""
    log = read_table(spark, data_dir, SETTINGS_LOG)
    active_id = log.selectExpr("max(struct(dt, id)).id").scalar()
    return get_current_versions(
        log.select("day_gen_store", *VERSION_ORDER, *SAMPLING_FIELDS)
    ).select(
        "day_gen_store",
        "id",
        *SAMPLING_FIELDS,
        "dt",
        "versions",
        (F.col("id") == active_id).alias("in_force"),
    )


def settings_history_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the settings log as validity intervals per pool."""
    return build_validity_intervals(read_table(spark, data_dir, SETTINGS_LOG))


def increments_with_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each CSV increment to the settings in effect when it was written."""
    increments, log = read_tables(spark, data_dir, INCREMENTS, SETTINGS_LOG)
    return with_settings_as_of(
        increments.select("file_id", "written_at"), "written_at", log
    )


def write_default_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reset every pool to the default settings and return the newly stored versions."""
    warehouse = create_scratch_warehouse(spark, data_dir, SETTINGS_LOG)
    with warehouse.transaction() as tx:
        id_offset = reset_to_defaults(tx)
    other_columns = [name for name in SETTINGS_LOG.columns if name != "day_gen_store"]
    return (
        warehouse.read(SETTINGS_LOG)
        .filter(F.col("id") > id_offset)
        .select("day_gen_store", *other_columns)
    )
