"""Initialize a new warehouse from a text dump or from one extract per table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.constraints import enforce_constraints, first_row_violation
from tallyhouse.operators.joins import union_all
from tallyhouse.plans.loading.dump import REJECTED_LINES, validate_dump
from tallyhouse.plans.marts.profit import PROFIT_MART
from tallyhouse.plans.marts.stock import STOCK_MART
from tallyhouse.schemas import (
    DUMP_LINES,
    MARKET_BANDS,
    RETAIL_TABLES,
    SETTINGS_LOG,
    Table,
)
from tallyhouse.sources.dump_lines import get_valid_rows
from tallyhouse.sources.files import exists
from tallyhouse.sources.scratch import stage
from tallyhouse.sources.sequences import (
    ensure_sequence,
    advance_sequence,
    sequence_value,
)
from tallyhouse.sources.tables import check_schemas, read_table, read_tables, table_path
from tallyhouse.sources.warehouse import Snapshot, Transaction, create_scratch_warehouse

MARKET_SIZE_BANDS = Table(
    "retail",
    "market_size",
    {"size_name": "string", "min_square": "int"},
    key=["size_name"],
)

BAND_STAFFING = Table(
    "retail",
    "market_board",
    {"size_name": "string", "count_employers": "int", "base_cost": "decimal(19,2)"},
    key=["size_name"],
)

REJECTED_ROWS = Table(
    "quarantine",
    "extract_rows",
    {"target_table": "string", "row_json": "string", "reason": "string"},
)

# Default floor-area bands: name, minimum area, standard headcount and base cost.
DEFAULT_BANDS = [
    ("Ларек", 0, 1, 15000),
    ("Минимаркет", 50, 5, 20000),
    ("Магазин у дома", 250, 10, 22000),
    ("Супермаркет", 1000, 40, 30000),
    ("Гипермаркет", 3000, 100, 45000),
]


def build_load_report(snapshot: Snapshot) -> DataFrame:
    """Report loaded rows, rejected rows, null cells and the ID sequence value per retail table."""
    quarantined = union_all(
        [snapshot.read(REJECTED_LINES), snapshot.read(REJECTED_ROWS)]
    )
    rejected_counts = quarantined.groupBy("target_table").count()

    def summarize_table(table: Table) -> DataFrame:
        null_count_sql = " + ".join(
            f"count_if({name} IS NULL)" for name in table.columns
        )
        return snapshot.read(table).agg(
            F.lit(table.name).alias("target_table"),
            F.count("*").alias("rows_loaded"),
            F.expr(null_count_sql).alias("null_cells"),
            F.lit(sequence_value(snapshot, table))
            .cast("bigint")
            .alias("sequence_value"),
        )

    return (
        union_all(map(summarize_table, RETAIL_TABLES))
        .join(rejected_counts, "target_table", "left")
        .withColumn("rows_rejected", F.coalesce("count", F.lit(0)))
        .select(
            "target_table",
            "rows_loaded",
            "rows_rejected",
            "null_cells",
            "sequence_value",
        )
    )


def create_tables(tx: Transaction, bands: DataFrame | None = None) -> None:
    """Create any missing retail, mart and settings tables, and populate the two band tables."""
    for table in (*RETAIL_TABLES, STOCK_MART, PROFIT_MART, SETTINGS_LOG):
        if tx.declared(table.full_name) is None:
            tx.create(table)
    if bands is None:
        band_structs = [F.struct(*map(F.lit, band)) for band in DEFAULT_BANDS]
        bands = tx.spark.tvf.inline(F.array(*band_structs)).toDF(*MARKET_BANDS.columns)
    tx.replace(MARKET_SIZE_BANDS, bands)
    tx.replace(BAND_STAFFING, bands)


def load_dump(
    tx: Transaction, lines: DataFrame, bands: DataFrame | None = None
) -> None:
    """Initialize an empty warehouse from a dump, preserving source IDs. Later calls are no-ops."""
    if tx.mark("dump_loaded"):
        return
    _require_empty(tx, RETAIL_TABLES)
    create_tables(tx, bands)
    validated = stage(validate_dump(lines))
    tx.append(REJECTED_LINES, validated.filter("reason IS NOT NULL"))
    for table in RETAIL_TABLES:
        tx.append(table, get_valid_rows(validated, table))

    tables_with_id = [table for table in RETAIL_TABLES if "id" in table.key]
    max_ids = validated.filter("reason IS NULL").agg(
        *[F.max(f"{t.name}.id") for t in tables_with_id]
    )
    for table, max_id in zip(tables_with_id, max_ids.first(), strict=True):
        advance_sequence(tx, table, max_id)
    tx.set_mark("dump_loaded", True)


def load_extracts(
    tx: Transaction,
    input_dir: str,
    file_format: str = "parquet",
    tables: Sequence[Table] = RETAIL_TABLES,
) -> None:
    """Load empty tables from ``<input_dir>/<table>.<format>``, preserving source IDs.

    Rows with a null in a required column or a string over its length limit are quarantined. A
    duplicate key fails the whole load, since an extract does not indicate which row is correct. A
    missing column fails the load before anything is written.
    """
    _require_empty(tx, tables)
    check_schemas(tx.spark, input_dir, tables, file_format)
    rejected_dfs = []
    for table in tables:
        extract = read_table(tx.spark, input_dir, table, file_format)
        row_struct = F.struct(*table.columns)
        validated = extract.withColumn("reason", first_row_violation(row_struct, table))
        tx.append(table, validated.filter("reason IS NULL"))
        rejected_dfs.append(
            validated.filter("reason IS NOT NULL").select(
                F.lit(table.name).alias("target_table"),
                F.to_json(row_struct).alias("row_json"),
                "reason",
            )
        )
    tx.append(REJECTED_ROWS, union_all(rejected_dfs))
    for table in tables:
        enforce_constraints(tx.read(table), table)
        if "id" in table.key:
            ensure_sequence(tx, table)


def initialize_from_extracts(
    tx: Transaction, input_dir: str, file_format: str = "parquet"
) -> None:
    """Load all extracts and create the remaining tables, using the bands in ``input_dir`` if present."""
    bands = None
    if exists(tx.spark, table_path(input_dir, MARKET_BANDS, file_format)):
        check_schemas(tx.spark, input_dir, [MARKET_BANDS], file_format)
        bands = read_table(tx.spark, input_dir, MARKET_BANDS, file_format)
    load_extracts(tx, input_dir, file_format)
    create_tables(tx, bands)


def _require_empty(snapshot: Snapshot, tables: Sequence[Table]) -> None:
    if populated_tables := [
        table.full_name for table in tables if snapshot.is_written(table)
    ]:
        raise ValueError(
            f"an initial load needs empty tables, unlike {', '.join(populated_tables)}"
        )


def warehouse_initial_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialize a warehouse from the text dump and return the load report."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    with warehouse.transaction() as tx:
        load_dump(tx, *read_tables(spark, data_dir, DUMP_LINES, MARKET_BANDS))
    return build_load_report(warehouse.snapshot())


def bulk_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialize a warehouse from one Parquet extract per table and return the load report."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    with warehouse.transaction() as tx:
        initialize_from_extracts(tx, data_dir)
    return build_load_report(warehouse.snapshot())
