"""Apply insert and delete requests whose JSON payloads contain visits.

Requests take effect in (``received_at``, ``request_id``) order, but are not replayed sequentially:
a visit is deleted if and only if a delete matching all five visit fields is ordered after its insert.
A log of any length can therefore be applied in a single join, and requests may arrive out of order.
"""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.nulls import not_null
from tallyhouse.operators.as_of import as_of_join
from tallyhouse.operators.joins import broadcast_if_small, union_all
from tallyhouse.operators.sieve import SemiJoinSplitter
from tallyhouse.plans.visits.table import (
    VISITS_WITH_LINEAGE,
    explode_batch_records,
    build_new_visits,
)
from tallyhouse.schemas import REQUESTS, VISIT_FIELDS, VISITS, Table
from tallyhouse.sources.changes import (
    collect_partitions,
    filter_new_rows,
    with_stored_columns,
)
from tallyhouse.sources.json_batches import parse_json_batches
from tallyhouse.sources.scratch import stage
from tallyhouse.sources.sequences import ensure_sequence
from tallyhouse.sources.tables import repartition_to_cores, read_table, read_tables
from tallyhouse.sources.warehouse import (
    SCRATCH_PARTITION,
    Transaction,
    create_scratch_warehouse,
)

logger = logging.getLogger(__name__)

RECEIPTS = Table(
    "audit",
    "request_receipts",
    {
        "request_id": "bigint",
        "route": "string",
        "status": "string",
        "rows_in": "bigint",
        "rows_changed": "bigint",
    },
    key=["request_id"],
)

# Tombstones for all deletes, retained so they also apply to earlier inserts that arrive late.
DELETE_LOG = Table(
    "audit",
    "visit_deletes",
    {**VISIT_FIELDS, "turn": "struct<entered_at:timestamp_ntz,origin_id:bigint>"},
    partition_by=VISITS.partition_by,
)

REJECTED_REQUESTS = Table(
    "quarantine",
    "requests",
    {
        "request_id": "bigint",
        "received_at": "timestamp_ntz",
        "route": "string",
        "reason": "string",
        "visits_data": "string",
    },
    key=["request_id"],
)

VISIT_FIELD_NAMES = list(VISIT_FIELDS)


def parse_visit_requests(requests: DataFrame) -> DataFrame:
    """Parse insert and delete requests into ``records``; invalid ones keep a ``reason`` and raw payload."""
    change_requests = requests.filter("route IN ('insert', 'delete')")
    return parse_json_batches(change_requests, "visits_data", VISIT_FIELDS).selectExpr(
        "request_id",
        "received_at",
        "route",
        "records",
        "coalesce(array_size(records), 0L) AS rows_in",
        "reason",
        "IF(reason IS NULL, NULL, visits_data) AS visits_data",
    )


def preview_receipts(visits: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the receipts for a dry run of ``requests`` against ``visits``, without modifying any table."""
    parsed = stage(parse_visit_requests(repartition_to_cores(requests, REQUESTS)))
    inserted = explode_batch_records(
        _select_route_batches(parsed, "insert")
    ).withColumn("origin", F.lit("inserted"))
    deletes = _extract_delete_records(parsed)
    removed = _stage_deleted_visits(
        union_all([visits, inserted]), _get_latest_deletes(deletes)
    )
    return _build_receipts(parsed, removed, deletes)


def _select_route_batches(parsed: DataFrame, route: str) -> DataFrame:
    route_requests = parsed.filter(F.col("route") == route)
    return route_requests.selectExpr(
        "request_id AS origin_id", "received_at AS entered_at", "records"
    )


def _extract_delete_records(parsed: DataFrame) -> DataFrame:
    """Return the delete records with their request's ordering key, ``turn``.

    Records with a null field are dropped because they can never match a visit.
    """
    records = explode_batch_records(_select_route_batches(parsed, "delete")).filter(
        not_null(*VISIT_FIELD_NAMES)
    )
    return records.selectExpr(
        *VISIT_FIELD_NAMES, "struct(entered_at, origin_id) AS turn"
    )


def _get_latest_deletes(deletes: DataFrame) -> SemiJoinSplitter:
    """Return a splitter over the distinct delete records, each with its latest ordering key."""
    return SemiJoinSplitter(
        deletes.groupBy(*VISIT_FIELD_NAMES).agg(F.max("turn").alias("last_turn")),
        VISIT_FIELD_NAMES,
    )


def _filter_by_deletes(
    visits: DataFrame, latest_deletes: SemiJoinSplitter, removed: bool
) -> DataFrame:
    """Return the visits matched by a later delete if ``removed`` is true, otherwise the remaining visits.

    Visits that were not inserted by a request are treated as older than all deletes.
    """
    ordering_key = F.expr(
        "IF(origin = 'inserted', struct(entered_at, origin_id), NULL)"
    )
    deleted_later = F.expr("turn IS NULL OR turn < last_turn")
    filter_fn = latest_deletes.matched if removed else latest_deletes.unmatched
    return filter_fn(visits.withColumn("turn", ordering_key), deleted_later)


def _stage_deleted_visits(
    visits: DataFrame, latest_deletes: SemiJoinSplitter
) -> DataFrame:
    return stage(
        _filter_by_deletes(visits, latest_deletes, removed=True).select(
            "id", *VISIT_FIELD_NAMES, "turn"
        )
    )


def _build_receipts(
    parsed: DataFrame,
    removed: DataFrame | None = None,
    deletes: DataFrame | None = None,
) -> DataFrame:
    """Build one receipt per request, attributing each removed visit to the first delete after its insert."""
    if removed is None:
        parsed = parsed.withColumn("rows_deleted", F.lit(0))
    else:
        attributed = as_of_join(
            removed,
            deletes.selectExpr("*", "turn.origin_id"),
            "turn",
            VISIT_FIELD_NAMES,
            forward=True,
        )
        delete_counts = attributed.groupBy(F.col("origin_id").alias("request_id")).agg(
            F.count("*").alias("rows_deleted")
        )
        parsed = parsed.join(delete_counts, "request_id", "left")
    return parsed.selectExpr(
        "request_id",
        "route",
        "IF(reason IS NULL, 'applied', 'rejected') AS status",
        "rows_in",
        "IF(route = 'insert', rows_in, coalesce(rows_deleted, 0)) AS rows_changed",
    )


def apply_requests(tx: Transaction, requests: DataFrame) -> None:
    """Atomically apply or reject each insert and delete request that has no receipt yet.

    Deletes read and rewrite only the affected month partitions, in a single pass. Visits that cannot
    match a delete are written straight back; the few candidates are staged and joined to the deletes.
    """
    parsed = stage(
        parse_visit_requests(
            filter_new_rows(tx, repartition_to_cores(requests, REQUESTS), RECEIPTS)
        )
    )
    totals = parsed.selectExpr(
        "count(*) AS requests",
        "count(reason) AS rejected",
        "sum(IF(route = 'insert', rows_in, 0)) AS to_insert",
        "sum(IF(route = 'delete', rows_in, 0)) AS to_delete",
    ).first()
    logger.info(
        "%d new visit requests, %d of them rejected", totals.requests, totals.rejected
    )

    if totals.rejected:
        tx.append(REJECTED_REQUESTS, parsed.filter("reason IS NOT NULL"))
    inserted = (
        [_build_undeleted_inserts(tx, parsed, totals.to_insert)]
        if totals.to_insert
        else []
    )
    if totals.to_delete:
        deletes = _extract_delete_records(parsed)
        tx.append(DELETE_LOG, deletes)
        ensure_sequence(tx, VISITS)
        table = with_stored_columns(tx, VISITS_WITH_LINEAGE)
        latest_deletes = _get_latest_deletes(deletes)
        partitions = collect_partitions(deletes, table)
        existing = tx.read_to_rewrite(table, partitions)
        candidates = latest_deletes.split(
            existing, divide=partial(tx.set_aside, table, partitions)
        )
        visits = stage(union_all([candidates, *inserted]))
        tx.replace(
            table,
            _filter_by_deletes(visits, latest_deletes, removed=False),
            [SCRATCH_PARTITION],
        )
        tx.append(
            RECEIPTS,
            _build_receipts(
                parsed, _stage_deleted_visits(visits, latest_deletes), deletes
            ),
        )
    elif totals.requests:
        if inserted:
            tx.append(VISITS_WITH_LINEAGE, *inserted)
        tx.append(RECEIPTS, _build_receipts(parsed))


def _build_undeleted_inserts(
    tx: Transaction, parsed: DataFrame, record_count: int
) -> DataFrame:
    """Build the new visits, excluding those matched by a later delete that arrived out of order."""
    inserted = build_new_visits(
        tx, _select_route_batches(parsed, "insert"), "inserted", record_count
    )
    if not tx.is_written(DELETE_LOG):
        return inserted
    records = explode_batch_records(_select_route_batches(parsed, "insert")).select(
        *VISIT_FIELD_NAMES
    )
    logged_deletes = tx.read(DELETE_LOG, collect_partitions(records, DELETE_LOG))
    matching_deletes = logged_deletes.join(
        broadcast_if_small(records), VISIT_FIELD_NAMES, "left_semi"
    )
    return _filter_by_deletes(
        inserted, _get_latest_deletes(matching_deletes), removed=False
    )


def _apply_requests_and_read_visits(
    spark: SparkSession, data_dir: str, *routes: str
) -> DataFrame:
    requests = read_table(spark, data_dir, REQUESTS).filter(
        F.col("route").isin(*routes)
    )
    warehouse = create_scratch_warehouse(spark, data_dir, VISITS_WITH_LINEAGE)
    with warehouse.transaction() as tx:
        apply_requests(tx, requests)
    return warehouse.read(VISITS_WITH_LINEAGE)


def insert_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the insert requests and read the appended visits back from the warehouse."""
    inserted = _apply_requests_and_read_visits(spark, data_dir, "insert").filter(
        "origin = 'inserted'"
    )
    return inserted.selectExpr("origin_id AS request_id", "record_no", *VISITS.columns)


def delete_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the delete requests and read the remaining visits back from the warehouse."""
    return _apply_requests_and_read_visits(spark, data_dir, "delete").select(
        *VISITS.columns
    )


def replay_visit_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply inserts and deletes in request order and return the resulting visits with their lineage."""
    return _apply_requests_and_read_visits(
        spark, data_dir, "insert", "delete"
    ).selectExpr(
        "coalesce(origin, 'stored') AS origin",
        "coalesce(origin_id, id) AS origin_id",
        "coalesce(record_no, 0) AS record_no",
        *VISIT_FIELD_NAMES,
    )


def visit_request_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the input and affected row counts for each insert or delete request."""
    return preview_receipts(*read_tables(spark, data_dir, VISITS, REQUESTS))


def json_recordset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the JSON payload of every accepted insert and delete request into typed rows."""
    parsed = parse_visit_requests(
        repartition_to_cores(read_table(spark, data_dir, REQUESTS), REQUESTS)
    )
    return explode_batch_records(parsed.select("request_id", "route", "records"))
