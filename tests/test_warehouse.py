from __future__ import annotations

from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from tallyhouse.schemas import Table
from tallyhouse.sources.changes import compact, upsert
from tallyhouse.sources.sequences import reserve_ids
from tallyhouse.sources.warehouse import Warehouse, WriteConflict
from tests.support import to_multiset, create_df, get_physical_plan

NOTES_TABLE = Table("test", "notes", {"id": "bigint", "text": "string"}, key=["id"])
OTHER_TABLE = replace(NOTES_TABLE, name="other")
PARTITIONED_TABLE = replace(NOTES_TABLE, name="by_length", partition_by="length(text)")


def commit_write(warehouse, method_name, *rows, table=NOTES_TABLE):
    with warehouse.transaction() as tx:
        getattr(tx, method_name)(table, create_df(warehouse.spark, table, rows))


def test_readers_have_snapshot_isolation(spark, warehouse):
    commit_write(warehouse, "replace", (1, "old"))
    pre_commit_df = warehouse.read(NOTES_TABLE)
    with warehouse.transaction() as tx:
        tx.replace(NOTES_TABLE, tx.read(NOTES_TABLE).selectExpr("id", "'new' AS text"))
        assert to_multiset(tx.read(NOTES_TABLE)) == to_multiset([(1, "new")])
        assert to_multiset(warehouse.read(NOTES_TABLE)) == to_multiset([(1, "old")])
    assert to_multiset(
        Warehouse(spark, warehouse.root).read(NOTES_TABLE)
    ) == to_multiset([(1, "new")])
    assert to_multiset(pre_commit_df) == to_multiset([(1, "old")])
    assert to_multiset(spark.read.parquet(*warehouse.unused_folders())) == to_multiset(
        [(1, "old")]
    )


def test_failed_write_rolls_back_and_leaves_no_orphan_files(spark, warehouse):
    commit_write(warehouse, "replace", (1, "old"))
    with pytest.raises(PySparkException), warehouse.transaction() as tx:
        tx.append(OTHER_TABLE, create_df(spark, OTHER_TABLE, [(2, "lost")]))
        tx.set_mark("done", True)
        tx.replace(
            NOTES_TABLE,
            spark.range(1).selectExpr("id", "raise_error('disk full') AS text"),
        )
    assert to_multiset(warehouse.read(NOTES_TABLE)) == to_multiset([(1, "old")])
    assert warehouse.read(OTHER_TABLE).isEmpty()
    assert warehouse.snapshot().mark("done") is None
    assert len(list(Path(warehouse.root).glob("test/*/write=*"))) == 1


@pytest.mark.parametrize("table", [NOTES_TABLE, OTHER_TABLE])
def test_second_concurrent_commit_raises_write_conflict(spark, warehouse, table):
    with pytest.raises(WriteConflict), warehouse.transaction() as tx:
        tx.append(NOTES_TABLE, create_df(spark, NOTES_TABLE, [(1, "slow")]))
        commit_write(
            Warehouse(spark, warehouse.root), "append", (2, "fast"), table=table
        )
    assert to_multiset(
        warehouse.read(NOTES_TABLE).union(warehouse.read(OTHER_TABLE))
    ) == to_multiset([(2, "fast")])
    assert warehouse.unused_folders() == []


def test_upsert_rewrites_only_affected_partitions(spark, warehouse):
    commit_write(
        warehouse,
        "append",
        (1, "a"),
        (2, "a"),
        (None, "bb"),
        (4, "dddd"),
        table=PARTITIONED_TABLE,
    )
    unaffected_folders = warehouse.snapshot().folders(PARTITIONED_TABLE, [4])
    with warehouse.transaction() as tx:
        upsert(
            tx,
            PARTITIONED_TABLE,
            create_df(spark, NOTES_TABLE, [(1, "ccc"), (None, None), (5, "a")]),
        )
    assert to_multiset(warehouse.read(PARTITIONED_TABLE)) == to_multiset(
        [(1, "ccc"), (2, "a"), (None, None), (4, "dddd"), (5, "a")]
    )
    assert warehouse.snapshot().folders(PARTITIONED_TABLE, [2, 4]) == unaffected_folders
    assert "Join" not in get_physical_plan(warehouse.read(PARTITIONED_TABLE))


def test_compaction_rewrites_only_fragmented_partitions(warehouse):
    commit_write(warehouse, "append", (1, "a"), (2, "bb"), table=PARTITIONED_TABLE)
    commit_write(warehouse, "append", (3, "c"), table=PARTITIONED_TABLE)
    unaffected_folders = warehouse.snapshot().folders(PARTITIONED_TABLE, [2])
    with warehouse.transaction() as tx:
        compact(tx, PARTITIONED_TABLE)
    assert len(tx.folders(PARTITIONED_TABLE, [1])) == 1
    assert tx.folders(PARTITIONED_TABLE, [2]) == unaffected_folders
    assert to_multiset(warehouse.read(PARTITIONED_TABLE), "id") == to_multiset(
        [(1,), (2,), (3,)]
    )


def test_external_source_is_unmodified_and_upsert_preserves_added_columns(
    spark, warehouse, tmp_path
):
    source_dir = tmp_path / "source"
    create_df(spark, NOTES_TABLE, [(1, "a"), (2, "b")]).write.parquet(str(source_dir))
    files_before = {path: path.read_bytes() for path in source_dir.iterdir()}
    evolved_table = replace(
        NOTES_TABLE, columns={**NOTES_TABLE.columns, "author": "string"}
    )
    with warehouse.transaction() as tx:
        tx.create(NOTES_TABLE, source=str(source_dir))
        tx.append(evolved_table, create_df(spark, evolved_table, [(3, "c", "me")]))
        upsert(tx, NOTES_TABLE, create_df(spark, NOTES_TABLE, [(1, "new")]))
    assert to_multiset(warehouse.read(evolved_table)) == to_multiset(
        [(1, "new", None), (2, "b", None), (3, "c", "me")]
    )
    assert {path: path.read_bytes() for path in source_dir.iterdir()} == files_before


def test_table_name_cannot_cause_path_traversal(warehouse):
    traversal_table = replace(NOTES_TABLE, name="../../up *")
    commit_write(warehouse, "append", (1, "a"), table=traversal_table)
    (folder,) = warehouse.snapshot().folders(traversal_table)
    assert Path(folder).resolve().parents[2] == Path(warehouse.root, "test")
    assert to_multiset(warehouse.read(traversal_table)) == to_multiset([(1, "a")])


def test_id_sequence_persists_across_warehouse_instances(spark, warehouse):
    commit_write(warehouse, "append", (7, "a"))
    with warehouse.transaction() as tx:
        assert reserve_ids(tx, NOTES_TABLE, 3) == 8
        assert reserve_ids(tx, OTHER_TABLE, 3) == 1
    commit_write(warehouse, "replace")
    with Warehouse(spark, warehouse.root).transaction() as tx:
        assert reserve_ids(tx, NOTES_TABLE, 1) == 11


def test_snapshot_resolves_latest_commit(spark, warehouse):
    for commit_number in range(1, 12):
        with warehouse.transaction() as tx:
            tx.set_mark("number", commit_number)
        assert (
            Warehouse(spark, warehouse.root).snapshot().mark("number") == commit_number
        )
