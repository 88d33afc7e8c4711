"""Column statistics and constraint checks over whole tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.constraints import count_violations
from tallyhouse.operators.joins import union_all
from tallyhouse.schemas import DELIVERIES, RETAIL_TABLES, STOCK_COUNTS, VISITS
from tallyhouse.sources.tables import read_table

_INTEGRAL_TYPES = ("smallint", "int", "bigint")
_FLOATING_POINT_TYPES = ("float", "double")


def profile_numeric_columns(df: DataFrame) -> DataFrame:
    """Compute the null count, exact distinct count, min and max of each numeric column in one scan.

    Integral and floating-point values use separate fields, because casting large ids to double
    loses precision and would merge distinct values.
    """
    numeric_types = {
        name: dtype
        for name, dtype in df.dtypes
        if dtype in _INTEGRAL_TYPES + _FLOATING_POINT_TYPES
    }

    def build_value_struct(index: int, name: str) -> Column:
        int_sql, float_sql = (
            (name, "NULL") if numeric_types[name] in _INTEGRAL_TYPES else ("NULL", name)
        )
        return F.expr(
            f"struct({index} AS place, bigint({int_sql}) AS whole, double({float_sql}) AS fraction)"
        )

    unpivoted = df.select(
        F.inline(
            F.array(
                *[build_value_struct(*column) for column in enumerate(numeric_types)]
            )
        )
    )
    # Add an uncounted placeholder row per column so that an empty table still appears in the report.
    placeholders = df.sparkSession.range(
        len(numeric_types), numPartitions=1
    ).selectExpr("int(id) AS place")
    return (
        union_all([unpivoted.withColumn("weight", F.lit(1)), placeholders])
        .groupBy("place", "whole", "fraction")
        .agg(F.count("weight").alias("uses"))
        .groupBy("place")
        .agg(
            F.get(F.lit(list(numeric_types)), "place").alias("column_name"),
            F.sum("uses").alias("row_count"),
            F.expr(
                "sum(IF(whole IS NULL AND fraction IS NULL, uses, 0)) AS null_count"
            ),
            F.expr("count(whole) + count(fraction) AS distinct_count"),
            F.expr("coalesce(double(min(whole)), min(fraction)) AS min_value"),
            F.expr("coalesce(double(max(whole)), max(fraction)) AS max_value"),
        )
        .drop("place")
    )


def warehouse_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the numeric columns of the three fact tables."""
    return union_all(
        profile_numeric_columns(read_table(spark, data_dir, table)).select(
            F.lit(table.name).alias("table_name"), "*"
        )
        for table in (VISITS, STOCK_COUNTS, DELIVERIES)
    )


def check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that violate each key, not-null and length constraint of the retail tables."""
    return union_all(
        count_violations(read_table(spark, data_dir, table), table).select(
            F.lit(table.name).alias("table_name"), "*"
        )
        for table in RETAIL_TABLES
    )
