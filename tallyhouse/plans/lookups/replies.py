"""Answer a batch of stock lookup requests with a single join against the stock mart."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.names import split_names
from tallyhouse.functions.parsing import parse_date
from tallyhouse.operators.joins import broadcast_if_small
from tallyhouse.operators.ordered import group_sum, row_number, scan
from tallyhouse.plans.marts.stock import STOCK_MART, dm_revizion, stock_mart
from tallyhouse.schemas import DELIVERIES, REQUESTS, STOCK_COUNTS, Table
from tallyhouse.sources.changes import filter_new_rows
from tallyhouse.sources.scratch import stage
from tallyhouse.sources.tables import read_table, read_tables
from tallyhouse.sources.warehouse import Transaction

LOOKUP_REPLIES = Table(
    "marts",
    "lookup_replies",
    {
        "request_id": "bigint",
        "status": "string",
        "row_count": "bigint",
        "reply": "string",
    },
    key=["request_id"],
)

# The join key includes a date bucket, modulo NUM_DATE_BUCKETS. This reduces skew on popular names
# and skips most comparisons for short ranges, while the modulo caps the fan-out of long ranges.
DATE_BUCKET_DAYS = 14
NUM_DATE_BUCKETS = 64

ROWS_PER_PAGE = 1000


def parse_lookups(requests: DataFrame, keep_inner_spaces: bool = False) -> DataFrame:
    """Parse lookup requests into ``names``, typed dates and the first validation ``problem``, if any."""
    validation_error = F.expr("""CASE
             WHEN products_text IS NULL OR start_date IS NULL OR end_date IS NULL
               THEN 'missing_field'
             WHEN start_day IS NULL OR end_day IS NULL THEN 'bad_date'
             WHEN start_day > end_day THEN 'start_after_end'
           END""")
    parsed = requests.filter("route = 'lookup'").withColumns(
        {
            "names": split_names("products_text", keep_inner_spaces),
            "start_day": parse_date(F.col("start_date")),
            "end_day": parse_date(F.col("end_date")),
        }
    )
    return parsed.select(
        "request_id", "names", "start_day", "end_day", validation_error.alias("problem")
    )


def match_lookups(lookups: DataFrame, mart: DataFrame) -> DataFrame:
    """Join valid parsed lookups to mart rows on product name and the date range [start, end)."""

    def date_bucket_sql(date_col: str) -> str:
        return f"floor(unix_date({date_col}) / {DATE_BUCKET_DAYS})"

    last_bucket = f"least({date_bucket_sql('end_day')}, {date_bucket_sql('start_day')} + {NUM_DATE_BUCKETS - 1})"
    bucketed_lookups = broadcast_if_small(
        lookups.filter("problem IS NULL")
        .withColumn("product_name", F.explode("names"))
        .withColumn(
            "span",
            F.expr(f"explode(sequence({date_bucket_sql('start_day')}, {last_bucket}))"),
        )
        .withColumn("slot", F.expr(f"pmod(span, {NUM_DATE_BUCKETS})"))
        .select("request_id", "product_name", "slot", "start_day", "end_day")
    )
    bucketed_mart = mart.withColumn(
        "slot", F.expr(f"pmod({date_bucket_sql('revizion_date')}, {NUM_DATE_BUCKETS})")
    )
    return (
        bucketed_mart.join(bucketed_lookups, ["product_name", "slot"])
        .filter("start_day <= revizion_date AND revizion_date < end_day")
        .select("request_id", *mart.columns)
    )


def find_stock(
    mart: DataFrame, names: Sequence[str], start: date, end: date
) -> DataFrame:
    """Run a single lookup using filters that are pushed down to the Parquet scan."""
    count_date = F.col("revizion_date")
    return mart.filter(
        F.col("product_name").isin(list(names))
        & (count_date >= start)
        & (count_date < end)
    )


def build_json_replies(requests: DataFrame, mart: DataFrame) -> DataFrame:
    """Return one row per lookup with its ``status``, ``row_count`` and all matches as a JSON array.

    Each reply is a single value and must fit in memory; ``build_paged_replies`` has no such limit.
    """
    return _aggregate_matches(
        requests, mart, _json_array(F.collect_list(_row_to_json())).alias("reply")
    )


def build_summary_replies(requests: DataFrame, mart: DataFrame) -> DataFrame:
    """Return one row per lookup with its ``status``, row and shop counts, and latest matching date."""
    return _aggregate_matches(
        requests,
        mart,
        F.count_distinct("shop_id").alias("shop_count"),
        F.max("revizion_date").alias("newest_date"),
    ).fillna({"shop_count": 0})


def build_paged_replies(
    requests: DataFrame, mart: DataFrame, rows_per_page: int = ROWS_PER_PAGE
) -> DataFrame:
    """Return each lookup's ``status`` and matches as numbered JSON pages, sorted by name, date and shop.

    A lookup that is invalid or has no matches gets a single page with no rows and a null reply.
    """
    lookups = parse_lookups(requests)
    numbered_matches = scan(
        stage(match_lookups(lookups, mart)),
        ["request_id"],
        ["product_name", "revizion_date", "shop_id"],
        place=row_number(),
        matches=group_sum(F.lit(1)),
    )
    items = F.sort_array(
        F.collect_list(F.struct("place", _row_to_json().alias("item")))
    )["item"]
    pages = numbered_matches.groupBy(
        "request_id",
        F.expr(f"ceil(place / {rows_per_page}) AS page_no"),
        F.expr(f"ceil(matches / {rows_per_page}) AS pages"),
    ).agg(F.count("*").alias("row_count"), _json_array(items).alias("reply"))
    return _with_status(lookups, pages).fillna({"page_no": 1, "pages": 1})


def _row_to_json() -> Column:
    return F.to_json(F.struct(*STOCK_MART.columns), {"ignoreNullFields": "false"})


def _json_array(items: Column) -> Column:
    return F.concat(F.lit("["), F.array_join(items, ","), F.lit("]"))


def _aggregate_matches(
    requests: DataFrame, mart: DataFrame, *aggregates: Column
) -> DataFrame:
    lookups = parse_lookups(requests)
    results = (
        match_lookups(lookups, mart)
        .groupBy("request_id")
        .agg(F.count("*").alias("row_count"), *aggregates)
    )
    return _with_status(lookups, results)


def _with_status(lookups: DataFrame, results: DataFrame) -> DataFrame:
    """Left join lookups to their results and derive each lookup's status."""
    return (
        lookups.selectExpr("request_id", "problem AS status")
        .join(results, "request_id", "left")
        .withColumn(
            "status", F.expr("coalesce(status, IF(row_count > 0, 'ok', 'no_data'))")
        )
        .fillna({"row_count": 0})
    )


def answer_lookups(tx: Transaction, requests: DataFrame) -> None:
    """Append a reply for every unanswered lookup, using the stored stock mart."""
    tx.append(
        LOOKUP_REPLIES,
        build_json_replies(
            filter_new_rows(tx, requests, LOOKUP_REPLIES), tx.read(STOCK_MART)
        ),
    )


def lookup_revizion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the stock mart, then validate every lookup and answer it with a JSON reply."""
    return build_json_replies(
        read_table(spark, data_dir, REQUESTS), dm_revizion(spark, data_dir)
    )


def lookup_reply_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the stock mart, then answer every lookup in JSON pages of up to 1,000 rows."""
    return build_paged_replies(
        read_table(spark, data_dir, REQUESTS), dm_revizion(spark, data_dir)
    )


def lookup_revizion_full_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each lookup's matches as rows, preserving inner spaces so multi-word names match."""
    lookups = parse_lookups(
        read_table(spark, data_dir, REQUESTS), keep_inner_spaces=True
    )
    return match_lookups(
        lookups, stock_mart(*read_tables(spark, data_dir, STOCK_COUNTS, DELIVERIES))
    )


def validate_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each lookup's parsed names, dates and validation error without querying the mart."""
    lookups = parse_lookups(read_table(spark, data_dir, REQUESTS))
    return lookups.withColumn("names", F.array_join(F.array_sort("names"), ","))
