"""Parse CSV batches: files with a header row and numeric or date fields.

Columns are mapped by position, and each file is accepted or rejected as a whole.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.parsing import has_parse_error, parse_record

# Matches a field fully enclosed in double quotes. Valid values never contain a comma or quote, so
# a line with any other quoting is malformed regardless of how it is split.
_QUOTED_FIELD_PATTERN = r'(?<![^,])"([^",]*)"(?![^,])'


def _extract_data_lines(text: Column) -> Column:
    lines = F.split(F.coalesce(text, F.lit("")), r"\r?\n")
    trailing_empty_count = F.when(text.endswith("\n"), 1).otherwise(0)
    return F.slice(lines, 2, F.size(lines) - 1 - trailing_empty_count)


def _split_fields(line: Column) -> Column:
    return F.split(F.regexp_replace(line, _QUOTED_FIELD_PATTERN, "$1"), ",")


def _texts(fields: Column, columns: Mapping[str, str]) -> list[Column]:
    return [F.nullif(F.get(fields, index), F.lit("")) for index in range(len(columns))]


def _null_if_invalid(
    fields: Column, typed: Column, columns: Mapping[str, str]
) -> Column:
    is_malformed = (F.size(fields) != len(columns)) | has_parse_error(
        _texts(fields, columns), typed, columns
    )
    return F.when(~is_malformed, typed)


def parse_csv_batches(
    rows: DataFrame, text: str, columns: Mapping[str, str]
) -> DataFrame:
    """Parse the CSV contents of the ``text`` column, always skipping the first line as the header.

    Adds ``lines`` (one typed struct per data line, null if malformed), ``first_bad_line`` (the header
    is line 1) and, as in ``parse_json_batches``, either ``records`` or a rejection ``reason``.
    """
    first_bad_line = (
        "nullif(array_position(transform(lines, l -> l IS NULL), true), 0) + 1"
    )
    return (
        rows.withColumn(
            "_raw", F.transform(_extract_data_lines(F.col(text)), _split_fields)
        )
        .withColumn(
            "_typed",
            F.transform(
                "_raw", lambda raw: parse_record(_texts(raw, columns), columns)
            ),
        )
        .withColumn(
            "lines",
            F.zip_with(
                "_raw",
                "_typed",
                lambda raw, typed: _null_if_invalid(raw, typed, columns),
            ),
        )
        .withColumn("first_bad_line", F.expr(first_bad_line))
        .withColumn("reason", F.expr("concat('bad line ', first_bad_line)"))
        .withColumn("records", F.expr("IF(reason IS NULL, lines, NULL)"))
        .drop("_raw", "_typed")
    )


def parse_csv_lines(
    rows: DataFrame, line: str, columns: Mapping[str, str]
) -> DataFrame:
    """Replace the ``line`` column with ``record``, a typed struct that is null for malformed lines."""
    return (
        rows.withColumn("_raw", _split_fields(F.col(line)))
        .withColumn("_typed", parse_record(_texts(F.col("_raw"), columns), columns))
        .withColumn("record", _null_if_invalid(F.col("_raw"), F.col("_typed"), columns))
        .drop(line, "_raw", "_typed")
    )


def read_csv_folder(
    spark: SparkSession,
    folder: str,
    watch: bool = False,
    files_per_batch: int = 10_000,
    archive: str | None = None,
) -> DataFrame:
    """Read a folder's ``.csv`` files as one row per ``line``, in order; as a stream if ``watch`` is set.

    Large files are split across tasks, each reading from its own ``block_start`` offset. ``file_id`` is
    a hash of ``file_path``, and ``written_at`` is the modification time in UTC. If ``archive`` is given,
    the stream moves files from completed micro-batches to that folder.
    """
    reader = (
        spark.readStream.option("maxFilesPerTrigger", files_per_batch)
        if watch
        else spark.read
    )
    if archive:
        reader = reader.options(cleanSource="archive", sourceArchiveDir=archive)
    return reader.text(folder, lineSep="\n", pathGlobFilter="*.csv").selectExpr(
        "xxhash64(_metadata.file_path) AS file_id",
        "_metadata.file_path",
        "convert_timezone('UTC', _metadata.file_modification_time) AS written_at",
        "_metadata.file_block_start AS block_start",
        r"IF(endswith(value, '\r'), left(value, length(value) - 1), value) AS line",
    )
