"""Input table definitions. The library never infers a schema from data."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import date

# Partition for rows whose partition expression is null. It sorts after every date partition.
MAX_PARTITION = 10**12


def month_partition_sql(column: str) -> str:
    """Return the SQL expression for a monthly partition value (YYYYMM)."""
    return f"year({column}) * 100L + month({column})"


def day_partition_sql(column: str) -> str:
    """Return the SQL expression for a daily partition value (YYYYMMDD)."""
    return f"({month_partition_sql(column)}) * 100 + day({column})"


def month_partition(day: date) -> int:
    return day.year * 100 + day.month


def day_partition(day: date) -> int:
    return month_partition(day) * 100 + day.day


@dataclass(frozen=True)
class Table:
    """A table definition: columns (name to Spark SQL type), constraints and storage layout.

    ``partition_by`` is a SQL expression that evaluates to a row's integer partition value.
    """

    namespace: str
    name: str
    columns: Mapping[str, str]
    key: Sequence[str] = ()
    not_null: Sequence[str] = ()
    max_length: Mapping[str, int] = field(default_factory=dict)
    partition_by: str | None = None
    sort_by: Sequence[str] = ()

    @property
    def full_name(self) -> str:
        return f"{self.namespace}.{self.name}"

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"`{name}` {data_type}" for name, data_type in self.columns.items()
        )


SHOPS = Table(
    "retail",
    "shops",
    {"id": "bigint", "market_name": "string", "square": "float", "city": "string"},
    key=["id"],
    not_null=["id"],
    max_length={"market_name": 50, "city": 50},
)

EMPLOYEES = Table(
    "retail",
    "employers",
    {
        "id": "bigint",
        "full_name": "string",
        "shop_id": "bigint",
        "salary": "double",
        "years_exp": "int",
        "departament": "string",
    },
    key=["id"],
    not_null=["id", "full_name"],
    max_length={"full_name": 100, "departament": 50},
)

VENDORS = Table(
    "retail",
    "deliv_vendors",
    {
        "id": "bigint",
        "vendor_name": "string",
        "country": "string",
        "employers_count": "int",
    },
    key=["id"],
    not_null=["id"],
    max_length={"vendor_name": 100, "country": 50},
)

# A row of `product` is one stock count of a named product in a shop, not a catalogue entry.
STOCK_COUNTS = Table(
    "retail",
    "product",
    {
        "id": "bigint",
        "product_name": "string",
        "shop_id": "bigint",
        "revizion_date": "date",
        "stock_count": "bigint",
        "price_sale_out": "double",
        "base_size": "float",
    },
    key=["id"],
    not_null=["id"],
    max_length={"product_name": 50},
    partition_by=month_partition_sql("revizion_date"),
)

DELIVERIES = Table(
    "retail",
    "product_deliv",
    {
        "product_id": "bigint",
        "vendor_id": "bigint",
        "shop_id": "bigint",
        "delivery_day": "date",
        "price_sale_in": "double",
        "deliv_count": "bigint",
    },
    key=["product_id", "vendor_id", "shop_id", "delivery_day"],
    not_null=["product_id", "vendor_id", "shop_id", "delivery_day"],
    partition_by=month_partition_sql("delivery_day"),
)

# Visit fields supplied by the source, in CSV increment column order. The warehouse assigns the id.
VISIT_FIELDS = {
    "product_id": "bigint",
    "visit_date": "date",
    "line_size": "double",
    "employer_id": "bigint",
    "shop_id": "bigint",
}

VISITS = Table(
    "retail",
    "visits",
    {"id": "bigint", **VISIT_FIELDS},
    key=["id"],
    not_null=["id"],
    partition_by=month_partition_sql("visit_date"),
)

RETAIL_TABLES = (SHOPS, EMPLOYEES, VENDORS, STOCK_COUNTS, DELIVERIES, VISITS)

SETTINGS_LOG = Table(
    "settings",
    "day_gen_visits_config",
    {
        "id": "bigint",
        "launched": "boolean",
        "source_schema": "string",
        "gen_store_schema": "string",
        "day_gen_store": "string",
        "external_day_gen_store": "string",
        "source_tables": "string",
        "extra_columns_length_limit": "smallint",
        "gen_records": "smallint",
        "dt": "timestamp_ntz",
    },
    key=["id"],
    not_null=[
        "id",
        "launched",
        "source_schema",
        "gen_store_schema",
        "day_gen_store",
        "external_day_gen_store",
        "source_tables",
        "extra_columns_length_limit",
        "dt",
    ],
)

# A second log with the same schema, for pools whose specs differ from the visit pool's.
POOL_SPECS = replace(SETTINGS_LOG, name="pool_specs")

VISIT_POOL = Table(
    "pools",
    "day_gen_visits",
    {
        "id": "bigint",
        "pool_date": "date",
        "employers_id": "bigint",
        "visits_line_size": "double",
        "product_id": "bigint",
        "shops_id": "bigint",
    },
    key=["id"],
    not_null=["id"],
    partition_by=day_partition_sql("pool_date"),
)

MARKET_BANDS = Table(
    "inbox",
    "market_bands",
    {
        "size_name": "string",
        "min_square": "int",
        "count_employers": "int",
        "base_cost": "decimal(19,2)",
    },
    key=["size_name"],
    not_null=["size_name"],
)

REQUESTS = Table(
    "inbox",
    "api_requests",
    {
        "request_id": "bigint",
        "received_at": "timestamp_ntz",
        "route": "string",
        "visits_data": "string",
        "products_text": "string",
        "start_date": "string",
        "end_date": "string",
        "day_gen_store": "string",
        "launched": "string",
        "gen_records": "string",
    },
    key=["request_id"],
    not_null=["request_id", "received_at", "route"],
)

INCREMENTS = Table(
    "inbox",
    "visit_increments",
    {"file_id": "bigint", "written_at": "timestamp_ntz", "csv_text": "string"},
    key=["file_id"],
    not_null=["file_id", "written_at"],
)

DUMP_LINES = Table(
    "inbox",
    "dump_rows",
    {"line_no": "bigint", "target_table": "string", "line_text": "string"},
    key=["line_no"],
    not_null=["line_no"],
)

INPUT_TABLES = (
    *RETAIL_TABLES,
    SETTINGS_LOG,
    POOL_SPECS,
    VISIT_POOL,
    MARKET_BANDS,
    REQUESTS,
    INCREMENTS,
    DUMP_LINES,
)
