"""Derive the pool schema from each settings version and reconcile pool tables with it."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.parsing import parse_json
from tallyhouse.operators.ordered import Ordering, previous_row
from tallyhouse.plans.pool.spec import SpecError, parse_spec, build_pool_table
from tallyhouse.plans.pool.store import get_drawn_table
from tallyhouse.plans.settings.versions import VERSION_ORDER, get_active_settings
from tallyhouse.schemas import SETTINGS_LOG, Table
from tallyhouse.sources.scratch import for_the_caller, stage
from tallyhouse.sources.tables import read_table
from tallyhouse.sources.warehouse import Transaction, create_scratch_warehouse

logger = logging.getLogger(__name__)


def explode_spec_entries(settings_log: DataFrame) -> DataFrame:
    """Return one row per version and pool column, in JSON order. Malformed specs produce no rows."""
    attributes_type = "struct<type: string, data_type: string, function: string>"
    valid_entries_sql = "IF(exists(entries, e -> e.attributes IS NULL), NULL, entries)"
    return (
        _with_spec_entries(settings_log, attributes_type)
        .selectExpr("id", f"posexplode({valid_entries_sql}) AS (place, e)")
        .selectExpr(
            "id",
            "place + 1 AS entry_no",
            "e.source_table",
            "e.source_column",
            "e.pool_column",
            "e.attributes.type AS key_role",
            "e.attributes.data_type",
            "e.attributes.function AS fill_function",
        )
    )


def with_column_names(settings_log: DataFrame) -> DataFrame:
    """Add ``column_names``, the version's sorted, comma-separated pool columns; null if its spec is malformed."""
    names_sql = "array_sort(array_union(array('id', 'pool_date'), entries.pool_column))"
    versions = _with_spec_entries(settings_log, "string").withColumn(
        "column_names", F.expr(f"array_join({names_sql}, ',')")
    )
    return versions.drop("entries")


def build_schema_history(versions: DataFrame) -> DataFrame:
    """Classify each version by comparing its ``column_names`` with the pool's previous valid version."""
    versions = versions.select("id", "dt", "day_gen_store", "column_names")
    valid_df = versions.filter("column_names IS NOT NULL")
    ordering = Ordering.of(valid_df, ["day_gen_store"], VERSION_ORDER)
    outcome_sql = """CASE WHEN before IS NULL THEN 'created'
                      WHEN before.column_names = column_names THEN 'kept'
                      ELSE 'recreated' END"""
    lagged_df = ordering.scan(valid_df, before=previous_row("column_names"))
    invalid_df = versions.filter("column_names IS NULL").withColumn(
        "outcome", F.lit("invalid")
    )
    return (
        lagged_df.withColumn("outcome", F.expr(outcome_sql))
        .drop("before")
        .union(invalid_df)
        .drop("dt")
    )


def _members(json_object: Column) -> Column:
    """Return the key-value pairs of a parsed JSON object, keeping the last value for duplicate keys."""
    pairs = F.map_entries(json_object)
    return F.transform(
        F.array_distinct(F.map_keys(json_object)),
        lambda key: F.element_at(F.filter(pairs, lambda pair: pair["key"] == key), -1),
    )


def _with_spec_entries(settings_log: DataFrame, attributes_type: str) -> DataFrame:
    """Add an ``entries`` array with one element per spec column; null unless the spec is an object of objects."""

    def build_table_entries(table: Column) -> Column:
        return F.transform(
            _members(table["value"]),
            lambda column: F.struct(
                table["key"].alias("source_table"),
                column["key"].alias("source_column"),
                F.concat_ws("_", table["key"], column["key"]).alias("pool_column"),
                column["value"].alias("attributes"),
            ),
        )

    spec = parse_json(
        F.col("source_tables"), f"map<string, map<string, {attributes_type}>>"
    )
    entries = F.flatten(F.transform(_members(F.col("_spec")), build_table_entries))
    return (
        settings_log.withColumn("_spec", spec)
        .withColumn("entries", entries)
        .drop("_spec")
    )


def ensure_table(tx: Transaction, table: Table) -> str:
    """Ensure that the table exists with the given column names, and return the action taken.

    The table is ``created`` if missing, ``kept`` with its existing rows and types if the column names
    match, and otherwise ``recreated`` empty.
    """
    existing = tx.declared(table.full_name)
    if existing is not None and existing.partition_by != table.partition_by:
        raise SpecError(f"{table.full_name} is not a pool")
    if existing is not None and set(existing.columns) == set(table.columns):
        return "kept"
    tx.create(table)
    tx.create(get_drawn_table(table))
    return "created" if existing is None else "recreated"


def reconcile_pool(tx: Transaction) -> DataFrame:
    """Apply the latest well-formed spec to its pool table and return the schema history.

    A spec with an unknown type name is rejected with a warning, leaving the table unchanged.
    """
    versions = stage(with_column_names(tx.read(SETTINGS_LOG)))
    if settings := get_active_settings(versions.filter("column_names IS NOT NULL")):
        try:
            pool = build_pool_table(
                settings.pool_namespace,
                settings.pool_name,
                parse_spec(settings.spec_json),
            )
            logger.info("pool %s: %s", pool.full_name, ensure_table(tx, pool))
        except SpecError as error:
            logger.warning("pool %s is left as it is: %s", settings.pool_name, error)
    return build_schema_history(versions)


def flatten_source_spec(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the nested spec of each settings version into one row per pool column."""
    return explode_spec_entries(read_table(spark, data_dir, SETTINGS_LOG))


def reconcile_pool_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each settings version creates, keeps or recreates its pool, and apply the latest."""
    with create_scratch_warehouse(spark, data_dir, SETTINGS_LOG).transaction() as tx:
        with for_the_caller():
            return reconcile_pool(tx)
