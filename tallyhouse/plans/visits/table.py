"""Warehouse schema for the visits table and id assignment for batches of new records."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.ordered import Ordering, running_sum
from tallyhouse.schemas import VISIT_FIELDS, VISITS
from tallyhouse.sources.sequences import reserve_ids
from tallyhouse.sources.warehouse import Transaction

# The same table as VISITS, plus lineage columns: `origin` is "inserted" (a request) or "increment"
# (a CSV file), `origin_id` is the request or file id, `record_no` is the position within it and
# `entered_at` is its timestamp. These columns are null for rows written without them.
VISITS_WITH_LINEAGE = replace(
    VISITS,
    columns={
        **VISITS.columns,
        "origin": "string",
        "origin_id": "bigint",
        "record_no": "int",
        "entered_at": "timestamp_ntz",
    },
)


def explode_batch_records(batches: DataFrame) -> DataFrame:
    """Explode each batch's ``records`` into one row per record, with a 1-based ``record_no``."""
    batch_columns = [name for name in batches.columns if name != "records"]
    # With a non-outer explode, Spark infers a filter on the array, which would parse each batch again.
    exploded = batches.select(*batch_columns, F.posexplode_outer("records")).filter(
        "pos IS NOT NULL"
    )
    return exploded.selectExpr(*batch_columns, "pos + 1 AS record_no", "col.*")


def build_new_visits(
    tx: Transaction, batches: DataFrame, origin: str, record_count: int
) -> DataFrame:
    """Convert the ``record_count`` records in ``batches`` to visits with newly reserved ids.

    ``batches`` must have ``origin_id``, ``entered_at`` and ``records``. Ids are assigned in order of
    timestamp, batch id and position within the batch. Only the batches are sorted; each record's id
    is its batch's offset plus its position.
    """
    id_offset = reserve_ids(tx, VISITS, record_count)
    batches = batches.filter("size(records) > 0").select(
        "origin_id", "entered_at", "records"
    )
    ordering = Ordering.of_whole(tx.spark, ["entered_at", "origin_id"], record_count)
    cumulative = ordering.scan(batches, through=running_sum(F.size("records")))
    records = explode_batch_records(
        cumulative.withColumn("start", F.expr("through - size(records)"))
    )
    return records.withColumns(
        {"id": F.expr("start + record_no") + id_offset, "origin": F.lit(origin)}
    ).select(*VISITS_WITH_LINEAGE.columns)


def count_occurrences(visits: DataFrame) -> DataFrame:
    """Count the visits for each distinct combination of ``VISIT_FIELDS``."""
    return visits.groupBy(*VISIT_FIELDS).agg(F.count("*").alias("copies"))
