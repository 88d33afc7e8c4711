"""Write partitioned files directly from the tasks that read the rows, without a shuffle or sort."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.session import clone_session

# Shuffle before writing if output files would otherwise average fewer rows than this. The session
# setting overrides the default.
MIN_FILE_ROWS_SETTING = "spark.tallyhouse.minFileRows"
DEFAULT_MIN_FILE_ROWS = 50_000

# Each open file uses memory, so a task that reaches this many partitions sorts its remaining rows.
MAX_OPEN_FILES_PER_TASK = 32


def can_write_without_shuffle(rows: DataFrame, partition_col: Column) -> bool:
    """Check whether one file per task and partition of the table scan ``rows`` would be large enough."""
    min_file_rows = int(
        rows.sparkSession.conf.get(MIN_FILE_ROWS_SETTING, str(DEFAULT_MIN_FILE_ROWS))
    )
    file_keys_df = rows.select(
        F.spark_partition_id().alias("task"), partition_col.alias("part")
    )
    avg_file_rows = (
        file_keys_df.groupBy("task", "part").count().agg(F.avg("count")).first()[0]
    )
    return (avg_file_rows or 0) >= min_file_rows


def can_rewrite_without_shuffle(
    rows: DataFrame, partition_col: Column, row_count: int, num_partitions: int
) -> bool:
    """Like ``can_write_without_shuffle``, for ``row_count`` rows already stored in ``num_partitions`` partitions.

    A rewrite produces at least one file per partition, and at most one per input file plus one per task.
    The rows are scanned only if these bounds are inconclusive.
    """
    min_file_rows = int(
        rows.sparkSession.conf.get(MIN_FILE_ROWS_SETTING, str(DEFAULT_MIN_FILE_ROWS))
    )
    if row_count < min_file_rows * max(num_partitions, 1):
        return False
    max_files = len(rows.inputFiles()) + rows.rdd.getNumPartitions()
    return row_count >= min_file_rows * max_files or can_write_without_shuffle(
        rows, partition_col
    )


@contextmanager
def unsorted(rows: DataFrame) -> Iterator[DataFrame]:
    """Yield ``rows`` in a session whose writer keeps one file open per partition instead of sorting.

    The required setting is applied to a cloned session, because changing the caller's session
    would affect concurrent writes.
    """
    spark = rows.sparkSession
    view_name = f"rows_{uuid.uuid4().hex}"
    writer_session = clone_session(
        spark,
        {"spark.sql.maxConcurrentOutputFileWriters": str(MAX_OPEN_FILES_PER_TASK)},
    )
    rows.createGlobalTempView(view_name)
    try:
        yield writer_session.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)
