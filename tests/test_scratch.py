from __future__ import annotations

from unittest.mock import Mock

import pytest

from tallyhouse.sources.scratch import (
    for_the_caller,
    new_scratch_path,
    stage,
    stage_as_table,
    staging,
)
from tests.support import to_multiset, list_scratch_entries


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in new_scratch_path(spark, "trial")
    assert new_scratch_path(spark, "trial") != new_scratch_path(spark, "trial")


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_without_checkpoint_dir_is_rejected(master):
    mock_spark = Mock()
    mock_spark.sparkContext.master = master
    mock_spark.sparkContext.getCheckpointDir.return_value = (
        mock_spark.conf.get.return_value
    ) = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(mock_spark, "trial")


@pytest.mark.parametrize("keep", [stage, stage_as_table])
def test_staged_data_survives_loss_of_source_and_shuffle_output(spark, tmp_path, keep):
    source_path = str(tmp_path / "source")
    spark.range(9).write.parquet(source_path)
    staged_df = keep(
        spark.read.parquet(source_path)
        .selectExpr("id % 3 AS key")
        .groupBy("key")
        .count()
    )

    spark.range(0).write.parquet(source_path, mode="overwrite")
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert to_multiset(staged_df) == to_multiset([(0, 3), (1, 3), (2, 3)])


@pytest.mark.parametrize("keep", [stage, stage_as_table])
def test_staging_scope_cleans_up_intermediates_but_keeps_result(spark, keep):
    entries_before = list_scratch_entries(spark)
    with staging():
        with staging():
            intermediate_df = keep(spark.range(3))
            with for_the_caller():
                result = keep(intermediate_df.filter("id > 0"))
            assert len(list_scratch_entries(spark) - entries_before) == 2
        assert len(list_scratch_entries(spark) - entries_before) == 1
        assert result.count() == 2
    assert list_scratch_entries(spark) <= entries_before
