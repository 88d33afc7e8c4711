"""Input tables: one file or folder per table, read with its declared schema."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tallyhouse.schemas import Table

# These options make text formats round-trip losslessly and fail fast on malformed records.
FORMAT_OPTIONS = {
    "parquet": {},
    "orc": {},
    "json": {"mode": "FAILFAST", "ignoreNullFields": "false"},
    "csv": {
        "mode": "FAILFAST",
        "header": "true",
        "escape": '"',
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
}


class SchemaMismatch(ValueError):
    """An input table is missing, lacks a declared column, or has a column of the wrong type."""


def table_path(data_dir: str, table: Table, file_format: str = "parquet") -> str:
    return f"{data_dir}/{table.name}.{file_format}"


def read_table(
    spark: SparkSession, data_dir: str, table: Table, file_format: str = "parquet"
) -> DataFrame:
    reader = (
        spark.read.format(file_format)
        .schema(table.ddl)
        .options(**FORMAT_OPTIONS[file_format])
    )
    if file_format == "csv" and "string" in table.columns.values():
        # multiLine allows line breaks in strings but makes files non-splittable. With a custom
        # nullValue, only an unquoted empty field is null and a quoted one stays an empty string.
        reader = reader.options(multiLine=True, nullValue="\0")
    return reader.load(table_path(data_dir, table, file_format))


def read_tables(spark: SparkSession, data_dir: str, *tables: Table) -> list[DataFrame]:
    return [read_table(spark, data_dir, table) for table in tables]


def repartition_to_cores(df: DataFrame, table: Table) -> DataFrame:
    """Repartition rows read from ``table`` across all cores if there are fewer input files than cores.

    The shuffle pays off before parsing text, which is small on disk but CPU-intensive.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df
        if len(df.inputFiles()) >= num_cores
        else df.repartition(num_cores, *table.key)
    )


def check_schemas(
    spark: SparkSession,
    data_dir: str,
    tables: Iterable[Table],
    file_format: str = "parquet",
) -> None:
    """Validate files against their declared schemas, since a plain read fills missing columns with nulls.

    Text formats are untyped, so only column names are checked, plus column order for CSV.
    """
    errors = []
    for table in tables:
        reader = spark.read.format(file_format).options(**FORMAT_OPTIONS[file_format])
        try:
            actual_types = dict(
                reader.load(table_path(data_dir, table, file_format)).dtypes
            )
        except AnalysisException as exc:
            errors.append(f"{table.name} cannot be read ({exc.getCondition()})")
            continue
        if file_format in ("csv", "json"):
            actual_types = {
                name: table.columns.get(name) for name in actual_types or table.columns
            }
        errors += [
            f"{table.name}.{name} should be {expected_type} but is {actual_types.get(name, 'absent')}"
            for name, expected_type in table.columns.items()
            if actual_types.get(name) != expected_type
        ]
        if file_format == "csv" and list(actual_types) != list(table.columns):
            errors.append(
                f"{table.name} should have the header {','.join(table.columns)}"
            )
    if errors:
        raise SchemaMismatch("; ".join(errors))
