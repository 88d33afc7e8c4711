"""Remove duplicate visits caused by retried requests and repeated files."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.joins import join_aggregate
from tallyhouse.schemas import VISIT_FIELDS, VISITS, Table
from tallyhouse.sources.sequences import ensure_sequence
from tallyhouse.sources.warehouse import Transaction, create_scratch_warehouse

REMOVED_DUPLICATES = Table(
    "audit", "removed_copies", {"id": "bigint", "kept_id": "bigint"}, key=["id"]
)


def keep_first_occurrences(visits: DataFrame) -> DataFrame:
    """Deduplicate on ``VISIT_FIELDS``, keeping the lowest id and adding the group size as ``copies``.

    Nulls compare as equal.
    """
    extra_columns = [
        name for name in visits.columns if name not in (*VISITS.columns, "copies")
    ]
    return visits.groupBy(*VISIT_FIELDS).agg(
        F.min("id").alias("id"),
        *[F.min_by(name, "id").alias(name) for name in extra_columns],
        F.count("*").alias("copies"),
    )


def remove_duplicate_visits(tx: Transaction) -> Table:
    """Rewrite the visits table without duplicates, and record the retained id for each removed row.

    Returns the table definition, extended with the ``copies`` column.
    """
    current_table = tx.declared(VISITS.full_name) or VISITS
    deduped_table = replace(
        current_table, columns={**current_table.columns, "copies": "bigint"}
    )
    ensure_sequence(tx, VISITS)
    visits = tx.read(current_table)
    tx.replace(deduped_table, keep_first_occurrences(visits))

    duplicate_groups = (
        tx.read(deduped_table)
        .filter("copies > 1")
        .selectExpr(*VISIT_FIELDS, "id AS kept_id")
    )
    duplicates = join_aggregate(visits, duplicate_groups, list(VISIT_FIELDS))
    tx.append(REMOVED_DUPLICATES, duplicates.filter("id != kept_id"))
    return deduped_table


def dedupe_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the visits and return the table, with each visit's occurrence count in ``copies``."""
    warehouse = create_scratch_warehouse(spark, data_dir, VISITS)
    with warehouse.transaction() as tx:
        deduped_table = remove_duplicate_visits(tx)
    return warehouse.read(deduped_table)
