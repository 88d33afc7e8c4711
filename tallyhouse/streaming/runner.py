"""Write streams to the warehouse with exactly-once semantics, and replay stored tables as streams.

These streams have no watermark, because the warehouse accepts arbitrarily late data.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.schemas import Table
from tallyhouse.sources.files import get_size_in_bytes
from tallyhouse.sources.scratch import new_scratch_path, staging
from tallyhouse.sources.tables import read_table, table_path
from tallyhouse.sources.warehouse import Transaction, Warehouse, WriteConflict

logger = logging.getLogger(__name__)

REPLAY_BATCHES = 3
REPLAY_FILE_BYTES = 32 * 1024 * 1024


def watch_folder(
    spark: SparkSession, folder: str, table: Table, max_files_per_trigger: int = 10_000
) -> DataFrame:
    """Stream the Parquet files that arrive in ``folder``, using the table's declared schema."""
    reader = spark.readStream.schema(table.ddl).option(
        "maxFilesPerTrigger", max_files_per_trigger
    )
    return reader.parquet(folder)


def replay_table(
    spark: SparkSession, data_dir: str, table: Table, batches: int = REPLAY_BATCHES
) -> DataFrame:
    """Replay all rows of a stored table, unchanged, as several micro-batches in no guaranteed order.

    A table with enough files is read in place. Otherwise it is first repartitioned into a scratch folder.
    """
    folder = table_path(data_dir, table)
    df = read_table(spark, data_dir, table)
    num_files = len(df.inputFiles())
    if num_files < max(batches, 2):
        num_files = batches * math.ceil(
            get_size_in_bytes(spark, folder) / (batches * REPLAY_FILE_BYTES)
        )
        folder = new_scratch_path(spark, table.name)
        df.repartition(num_files, *table.key).write.parquet(folder)
    return watch_folder(spark, folder, table, math.ceil(num_files / batches))


def replay_into(
    warehouse: Warehouse,
    start_query: Callable[..., StreamingQuery],
    data_dir: str,
    *tables: Table,
) -> None:
    """Run a ``start_*`` function on replays of ``tables`` and wait until it has processed all rows."""
    with staging():
        start_query(
            warehouse,
            *[replay_table(warehouse.spark, data_dir, table) for table in tables],
        ).awaitTermination()


def start_stream(
    warehouse: Warehouse,
    name: str,
    stream_df: DataFrame,
    process_batch: Callable[[Transaction, DataFrame], None],
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a query that runs ``process_batch`` on each micro-batch in its own transaction.

    Without a ``trigger_interval``, the query processes all available data and stops. The batch ID
    is committed with the table changes, so a batch that Spark replays after a restart is not
    applied twice. The stream's checkpoint is stored under the warehouse root.
    """
    last_batch_key = f"stream/{name}"

    def apply_once(tx: Transaction, batch_df: DataFrame, batch_id: int) -> None:
        last_batch_id = tx.mark(last_batch_key)
        if last_batch_id is None or batch_id > last_batch_id:
            process_batch(tx, batch_df)
            tx.set_mark(last_batch_key, batch_id)
        elif batch_id == last_batch_id:
            # A streaming aggregation updates its state store only if the batch is consumed.
            batch_df.write.format("noop").mode("append").save()
        else:
            raise RuntimeError(
                f"the checkpoint of stream {name} is older than the warehouse"
            )

    def commit_with_retry(batch_df: DataFrame, batch_id: int) -> None:
        while True:
            try:
                with warehouse.transaction() as tx:
                    return apply_once(tx, batch_df, batch_id)
            except WriteConflict as conflict:
                logger.info("stream %s repeats batch %d: %s", name, batch_id, conflict)

    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return (
        stream_df.writeStream.outputMode("update")
        .option("checkpointLocation", f"{warehouse.root}/streams/{name}")
        .trigger(**trigger)
        .foreachBatch(commit_with_retry)
        .start()
    )
