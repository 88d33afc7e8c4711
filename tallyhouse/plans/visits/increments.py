"""Validate, load and export incremental CSV files of visits."""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions.dates import (
    INCREMENT_PREFIX,
    format_increment_name,
    month_start,
)
from tallyhouse.operators.joins import join_aggregate, join_null_safe
from tallyhouse.operators.ordered import running_sum, scan
from tallyhouse.plans.visits.table import VISITS_WITH_LINEAGE, build_new_visits
from tallyhouse.schemas import INCREMENTS, VISIT_FIELDS, VISITS, Table
from tallyhouse.sources.changes import filter_new_rows
from tallyhouse.sources.csv_batches import parse_csv_batches, parse_csv_lines
from tallyhouse.sources.files import move_path, list_names
from tallyhouse.sources.scratch import new_scratch_path, stage, staging
from tallyhouse.sources.sequences import reserve_ids
from tallyhouse.sources.tables import FORMAT_OPTIONS, repartition_to_cores, read_table
from tallyhouse.sources.warehouse import Snapshot, Transaction, create_scratch_warehouse

logger = logging.getLogger(__name__)

# Files recorded here are skipped by later loads. The source files are not moved or deleted.
ARCHIVED_FILES = Table(
    "audit",
    "retired_files",
    {"file_id": "bigint", "status": "string", "rows_loaded": "bigint"},
    key=["file_id"],
)

REJECTED_FILES = Table(
    "quarantine", "files", {**INCREMENTS.columns, "reason": "string"}, key=["file_id"]
)

# Files on disk can be arbitrarily large, so quarantine the path instead of the contents.
REJECTED_PATHS = Table(
    "quarantine",
    "file_paths",
    {
        "file_id": "bigint",
        "written_at": "timestamp_ntz",
        "file_path": "string",
        "reason": "string",
    },
    key=["file_id"],
)

_BLOCK_KEY = ["file_id", "block_start"]
_BATCH_FOLDER_PREFIX = f"batch_label={INCREMENT_PREFIX}"
_VISIT_SCHEMA_DDL = ", ".join(
    f"{name} {data_type}" for name, data_type in VISIT_FIELDS.items()
)


def inspect_increments(files: DataFrame) -> DataFrame:
    """Report each file's status, malformed and late line counts, and any earlier file it duplicates."""
    files = files.withColumn("digest", F.sha2("csv_text", 256))
    originals = files.groupBy("digest").agg(F.min("file_id").alias("original_id"))
    parsed = parse_csv_batches(
        repartition_to_cores(files, INCREMENTS), "csv_text", VISIT_FIELDS
    )
    file_stats = parsed.selectExpr(
        "file_id",
        """CASE WHEN size(lines) = 0 THEN 'empty'
                WHEN reason IS NULL THEN 'accepted'
                ELSE 'rejected' END AS status""",
        "bigint(size(lines)) AS data_lines",
        "bigint(size(filter(lines, l -> l IS NULL))) AS bad_lines",
        "first_bad_line",
        "bigint(size(filter(lines, l -> l.visit_date < date(written_at)))) AS late_lines",
        "digest",
    )
    duplicate_of = F.expr(
        "IF(data_lines > 0 AND original_id != file_id, original_id, NULL)"
    )
    with_original = join_null_safe(file_stats, originals, ["digest"])
    return with_original.withColumn("copy_of", duplicate_of).drop(
        "digest", "original_id"
    )


def load_increments(tx: Transaction, files: DataFrame) -> None:
    """Load or reject each unprocessed file atomically, and record it in ``ARCHIVED_FILES``."""
    pending = filter_new_rows(
        tx, repartition_to_cores(files, INCREMENTS), ARCHIVED_FILES
    )
    parsed = stage(
        parse_csv_batches(pending, "csv_text", VISIT_FIELDS).selectExpr(
            "file_id",
            "written_at",
            "records",
            "coalesce(array_size(records), 0) AS rows_loaded",
            "reason",
            "IF(reason IS NULL, 'loaded', 'rejected') AS status",
            "IF(reason IS NULL, NULL, csv_text) AS csv_text",
        )
    )
    totals = parsed.selectExpr(
        "count(*) AS files", "count(reason) AS rejected", "sum(rows_loaded) AS records"
    ).first()
    logger.info("%d new increments, %d of them rejected", totals.files, totals.rejected)

    if totals.files:
        tx.append(ARCHIVED_FILES, parsed)
    if totals.rejected:
        tx.append(REJECTED_FILES, parsed.filter("reason IS NOT NULL"))
    if totals.records:
        batches = parsed.withColumnsRenamed(
            {"file_id": "origin_id", "written_at": "entered_at"}
        )
        tx.append(
            VISITS_WITH_LINEAGE,
            build_new_visits(tx, batches, "increment", totals.records),
        )


def load_csv_files(tx: Transaction, lines: DataFrame) -> None:
    """Load ``read_csv_folder`` output like ``load_increments``, with no limit on file size.

    Lines stay in their input partitions. Only the per-block summaries are sorted, to find each
    file's first malformed line and each block's starting id.
    """
    lines = stage(
        parse_csv_lines(
            lines.withColumn("place", F.monotonically_increasing_id()),
            "line",
            VISIT_FIELDS,
        )
    )
    blocks = stage(_summarize_blocks(tx, lines))
    files = blocks.groupBy("file_id", "written_at", "file_path", "reason").agg(
        F.sum("loaded").alias("rows_loaded")
    )
    file_count, rejected_count, record_count = files.selectExpr(
        "count(*)", "count(reason)", "sum(rows_loaded)"
    ).first()
    logger.info("%d new files, %d of them rejected", file_count, rejected_count)

    if file_count:
        tx.append(
            ARCHIVED_FILES,
            files.withColumn(
                "status", F.expr("IF(reason IS NULL, 'loaded', 'rejected')")
            ),
        )
    if rejected_count:
        tx.append(REJECTED_PATHS, files.filter("reason IS NOT NULL"))
    if record_count:
        id_offset = reserve_ids(tx, VISITS, record_count)
        cumulative = scan(
            blocks.filter("loaded > 0"),
            [],
            ["written_at", *_BLOCK_KEY],
            through=running_sum("loaded"),
        )
        block_offsets = cumulative.selectExpr(
            *_BLOCK_KEY,
            "first_place",
            "earlier",
            f"{id_offset} + through - loaded AS id_before",
        )
        visits = (
            join_aggregate(lines, block_offsets, _BLOCK_KEY)
            .filter("place >= first_place")
            .selectExpr(
                "id_before + place - first_place + 1 AS id",
                "record.*",
                "'increment' AS origin",
                "file_id AS origin_id",
                "earlier + place - first_place + 1 AS record_no",
                "written_at AS entered_at",
            )
        )
        tx.append(VISITS_WITH_LINEAGE, visits)


def _summarize_blocks(snapshot: Snapshot, lines: DataFrame) -> DataFrame:
    """Return one summary row per block of each unprocessed file.

    ``first_place`` is the position of the block's first data line, ``earlier`` counts the data lines
    in the file's preceding blocks, and ``loaded`` counts the lines to load (0 for a rejected file).
    """
    headers = (
        lines.filter("block_start = 0")
        .groupBy("file_id")
        .agg(F.min("place").alias("place"))
    )
    bad_lines = lines.filter("record IS NULL").join(
        headers, ["file_id", "place"], "left_anti"
    )
    blocks = lines.groupBy(*_BLOCK_KEY, "written_at", "file_path").agg(
        F.expr("min(place) + int(block_start = 0) AS first_place"),
        F.expr("count(*) - int(block_start = 0) AS data_lines"),
    )
    file_window = Window.partitionBy("file_id")
    first_bad_line = F.min(F.expr("earlier + first_bad_place - first_place + 2")).over(
        file_window
    )
    return (
        filter_new_rows(snapshot, blocks, ARCHIVED_FILES)
        .join(
            bad_lines.groupBy(*_BLOCK_KEY).agg(F.min("place").alias("first_bad_place")),
            _BLOCK_KEY,
            "left",
        )
        .withColumn(
            "earlier",
            F.sum("data_lines").over(file_window.orderBy("block_start"))
            - F.col("data_lines"),
        )
        .withColumn("reason", F.concat(F.lit("bad line "), first_bad_line))
        .withColumn("loaded", F.expr("IF(reason IS NULL, data_lines, 0)"))
    )


def write_increment(visits: DataFrame, folder: str) -> None:
    """Write the ``VISIT_FIELDS`` columns to a new folder as CSV with a header row."""
    visits.select(*VISIT_FIELDS).write.options(**FORMAT_OPTIONS["csv"]).csv(folder)


def read_increment(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``write_increment`` output, mapping columns by position. Fails on a malformed line."""
    return (
        spark.read.schema(_VISIT_SCHEMA_DDL)
        .options(**FORMAT_OPTIONS["csv"])
        .csv(folder)
    )


def export_visits(visits: DataFrame, folder: str) -> None:
    """Export all visits to ``folder`` as CSV with a header row, partitioned by monthly batch label.

    Once the new batches are fully written, they replace those of any previous export, which are
    moved to ``<folder>.replaced``. None of the caller's files are deleted.
    """
    spark = visits.sparkSession
    folder = folder.rstrip("/")
    label = format_increment_name(month_start("visit_date").cast("timestamp_ntz"))
    # Rebalance to write few files per month while still splitting oversized months.
    rebalanced = visits.select(*VISIT_FIELDS, label.alias("batch_label")).hint(
        "rebalance", "batch_label"
    )
    with staging():
        staging_path = new_scratch_path(spark, "_draft", folder)
        rebalanced.write.partitionBy("batch_label").options(
            **FORMAT_OPTIONS["csv"]
        ).csv(staging_path)
        for source, target in (
            (folder, f"{folder}.replaced/{uuid.uuid4().hex}"),
            (staging_path, folder),
        ):
            for name in list_names(spark, source):
                if name.startswith(_BATCH_FOLDER_PREFIX):
                    move_path(spark, f"{source}/{name}", f"{target}/{name}")


def load_visit_increments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the backlog of CSV increments and read the appended visits back from the warehouse."""
    warehouse = create_scratch_warehouse(spark, data_dir, VISITS_WITH_LINEAGE)
    with warehouse.transaction() as tx:
        load_increments(tx, read_table(spark, data_dir, INCREMENTS))
    loaded = warehouse.read(VISITS_WITH_LINEAGE).filter("origin = 'increment'")
    return loaded.select(
        F.col("origin_id").alias("file_id"),
        "record_no",
        format_increment_name(F.col("entered_at")).alias("batch_label"),
        *VISITS.columns,
    )


def increment_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check CSV increments for malformed lines, late-arriving rows and duplicate files before loading."""
    return inspect_increments(read_table(spark, data_dir, INCREMENTS))


def export_visits_csv(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Export the visits as monthly CSV batches and read the exported files back."""
    folder = folder or new_scratch_path(spark, "export")
    export_visits(read_table(spark, data_dir, VISITS), folder)
    reader = spark.read.schema(f"{_VISIT_SCHEMA_DDL}, batch_label string").options(
        **FORMAT_OPTIONS["csv"]
    )
    return reader.csv(folder).select("batch_label", *VISIT_FIELDS)
