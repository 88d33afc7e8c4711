from __future__ import annotations

import pytest
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from tallyhouse.schemas import Table
from tallyhouse.sources.changes import adopt, upsert
from tallyhouse.sources.unshuffled import (
    MIN_FILE_ROWS_SETTING,
    MAX_OPEN_FILES_PER_TASK,
    can_write_without_shuffle,
    unsorted,
)
from tests.support import to_multiset, create_df, session_settings

MAX_CONCURRENT_WRITERS_SETTING = "spark.sql.maxConcurrentOutputFileWriters"


def test_output_files_are_counted_per_task_and_partition(spark):
    df = spark.range(400, numPartitions=4)
    with session_settings(spark, {MIN_FILE_ROWS_SETTING: "100"}):
        assert can_write_without_shuffle(df, F.expr("id div 100"))
        assert not can_write_without_shuffle(df, F.expr("id % 4"))
        assert not can_write_without_shuffle(df.filter("false"), F.expr("id div 100"))


def test_unsorted_write_inherits_session_conf_without_modifying_it(spark):
    settings = {
        "spark.sql.session.timeZone": "Asia/Tokyo",
        "parquet.block.size": "1048576",
    }
    with session_settings(spark, settings), unsorted(spark.range(1)) as df:
        assert {name: df.sparkSession.conf.get(name) for name in settings} == settings
        assert df.sparkSession.conf.get(MAX_CONCURRENT_WRITERS_SETTING) == str(
            MAX_OPEN_FILES_PER_TASK
        )
        assert spark.conf.get(MAX_CONCURRENT_WRITERS_SETTING) == "0"
    assert spark.catalog.listTables("global_temp", "rows_*") == []


def test_unsorted_write_tolerates_application_level_conf_in_session(spark):
    app_conf = {"spark.executor.memory": "3g"}
    session = SparkSession(
        spark.sparkContext, spark.newSession()._jsparkSession, app_conf
    )
    with unsorted(session.range(3)) as df:
        assert df.count() == 3


def test_all_rows_are_written_when_partitions_exceed_open_file_limit(spark, tmp_path):
    df = spark.range(500, numPartitions=1).withColumn(
        "part", F.col("id") % (MAX_OPEN_FILES_PER_TASK + 5)
    )
    with unsorted(df) as output_df:
        output_df.write.partitionBy("part").parquet(str(tmp_path / "rows"))
    assert to_multiset(spark.read.parquet(str(tmp_path / "rows"))) == to_multiset(df)


@pytest.mark.parametrize("changes", [{}, {1: "ccc", 5: "a"}], ids=["adopt", "upsert"])
def test_external_data_is_fully_imported_without_shuffle(
    spark, warehouse, tmp_path, changes
):
    notes_table = Table(
        "test",
        "notes",
        {"id": "bigint", "text": "string"},
        ["id"],
        partition_by="length(text)",
    )
    source_rows = {1: "a", 2: "a", None: "bb", 4: None}
    create_df(spark, notes_table, source_rows.items()).write.parquet(
        str(tmp_path / "source")
    )
    with session_settings(
        spark, {MIN_FILE_ROWS_SETTING: "1"}
    ), warehouse.transaction() as tx:
        tx.create(notes_table, source=str(tmp_path / "source"))
        upsert(tx, notes_table, create_df(spark, notes_table, changes.items()))
        adopt(tx, notes_table)
    assert warehouse.snapshot().source(notes_table) is None
    assert to_multiset(warehouse.read(notes_table)) == to_multiset(
        {**source_rows, **changes}.items()
    )
    assert to_multiset(warehouse.snapshot().read(notes_table, [2])) == to_multiset(
        [(None, "bb")]
    )
