"""A warehouse of partitioned Parquet tables with atomic multi-table commits.

Plain Parquet cannot be overwritten while it is being read, so every write goes to a new folder and
a numbered JSON commit file lists the folders that make up each table. The same file stores small
metadata values ("marks"), such as ID sequences and completed jobs, keeping them consistent with
the data. Reading a table is a plain scan of its folders.
"""

from __future__ import annotations

import json
import re
from collections import defaultdict
from collections.abc import Collection, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager, nullcontext
from dataclasses import asdict, replace
from functools import cached_property
from typing import Any
from urllib.parse import quote

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.joins import union_all
from tallyhouse.schemas import MAX_PARTITION, Table
from tallyhouse.session import clone_session
from tallyhouse.sources import files
from tallyhouse.sources.scratch import (
    new_scratch_path,
    register_scratch_partition,
    staging,
)
from tallyhouse.sources.tables import table_path
from tallyhouse.sources.unshuffled import (
    can_write_without_shuffle,
    can_rewrite_without_shuffle,
    unsorted,
)

# The contents of a commit file: "tables" and "marks", each keyed by name.
State = dict[str, dict[str, Any]]

# Reserved for the rows flagged in `Transaction.set_aside`. No table's partition expression produces it.
SCRATCH_PARTITION = MAX_PARTITION + 1

# Let Spark compute unfiltered counts from Parquet footers. This requires the DataSource V2 reader.
_AGGREGATE_PUSHDOWN_SETTINGS = {
    "spark.sql.parquet.aggregatePushdown": "true",
    "spark.sql.sources.useV1SourceList": "",
}


class WriteConflict(RuntimeError):
    """Another job committed first. Nothing was published, so it is safe to retry."""


def partition_expr(table: Table) -> Column:
    """Return an expression for the partition number of each row in the table."""
    return F.coalesce(
        F.expr(table.partition_by or "0").cast("bigint"), F.lit(MAX_PARTITION)
    )


def in_partitions(table: Table, partitions: Collection[int] | None) -> Column:
    """Return a predicate for rows in ``partitions``, which may be a ``range``. None matches all rows."""
    if isinstance(partitions, range):
        return partition_expr(table).between(partitions.start, partitions.stop - 1)
    return (
        F.lit(True)
        if partitions is None
        else partition_expr(table).isin(list(partitions))
    )


def _prepare_for_write(table: Table, rows: DataFrame, rebalance: bool) -> DataFrame:
    """Apply the table's schema and sort order to ``rows`` and add the partition column ``part``."""
    cast_exprs = [
        f"CAST(`{name}` AS {dtype}) AS `{name}`"
        for name, dtype in table.columns.items()
    ]
    rows = rows.selectExpr(*cast_exprs).withColumn("part", partition_expr(table))
    if table.partition_by and rebalance:
        rows = rows.hint("rebalance", "part")
    return rows.sortWithinPartitions("part", *table.sort_by) if table.sort_by else rows


class Snapshot:
    """A read-only view of the warehouse as of one commit. Later commits do not affect it."""

    def __init__(self, spark: SparkSession, root: str, state: State):
        self.spark = spark
        self.root = root
        self._state = state

    def tables(self) -> list[Table]:
        return [self.declared(name) for name in self._state["tables"]]

    def declared(self, full_name: str) -> Table | None:
        """Return the table's stored definition, or None if the table does not exist."""
        entry = self._state["tables"].get(full_name)
        return Table(**entry["declared"]) if entry else None

    def mark(self, name: str) -> Any:
        return self._state["marks"].get(name)

    def source(self, table: Table) -> str | None:
        """Return the path of the external Parquet data that still backs the table, if any."""
        return self._entry(table)["source"]

    def layout(self, table: Table) -> list[tuple[int, str]]:
        """Return the partition number and write ID of each of the table's managed folders."""
        return [tuple(folder) for folder in self._entry(table)["folders"]]

    def is_written(self, table: Table) -> bool:
        return bool(self.source(table) or self.layout(table))

    def folders(
        self, table: Table, partitions: Collection[int] | None = None
    ) -> list[str]:
        """Return the paths of the table's current folders, optionally limited to ``partitions``."""
        return [
            f"{self._table_folder(table)}/write={write_id}/part={partition}"
            for partition, write_id in self.layout(table)
            if partitions is None or partition in partitions
        ]

    def read(
        self, table: Table, partitions: Collection[int] | None = None
    ) -> DataFrame:
        """Read the table or the given partitions. The result is empty if the table was never written."""
        scans = self._scans(self.spark, table, partitions)
        if not scans:
            null_exprs = [
                f"CAST(NULL AS {dtype}) AS `{name}`"
                for name, dtype in table.columns.items()
            ]
            return self.spark.range(1).selectExpr(*null_exprs).filter("false")
        return union_all(scans)

    def read_to_rewrite(self, table: Table, partitions: Collection[int]) -> DataFrame:
        """Read the rows that a rewrite must cover: those in ``partitions`` plus all external data."""
        if not (source := self.source(table)):
            return self.read(table, partitions)
        _, *managed_scans = self._scans(self.spark, table, partitions)
        return union_all(
            [self.spark.read.schema(table.ddl).parquet(source), *managed_scans]
        )

    def count(self, table: Table, partitions: Collection[int] | None = None) -> int:
        """Count the rows that ``read`` would return, using the Parquet footers.

        A row scan is needed only when external data is filtered by partition.
        """
        count_dfs = [
            scan.agg(F.count("*"))
            for scan in self._scans(self._counting_session, table, partitions)
        ]
        return (
            sum(row_count or 0 for (row_count,) in union_all(count_dfs).collect())
            if count_dfs
            else 0
        )

    def register_views(self) -> None:
        """Register each table for ``spark.sql`` as a temporary view named ``<namespace>_<table>``."""
        for table in self.tables():
            view_name = re.sub(r"\W", "_", table.full_name)
            self.read(table).createOrReplaceTempView(f"`{view_name}`")

    @cached_property
    def _counting_session(self) -> SparkSession:
        return clone_session(self.spark, _AGGREGATE_PUSHDOWN_SETTINGS)

    def _scans(
        self, spark: SparkSession, table: Table, partitions: Collection[int] | None
    ) -> list[DataFrame]:
        reader = spark.read.schema(table.ddl)
        scans = []
        if source := self.source(table):
            scans.append(
                reader.parquet(source).filter(in_partitions(table, partitions))
            )
        if folders := self.folders(table, partitions):
            scans.append(reader.parquet(*folders, recursiveFileLookup=True))
        return scans

    def _entry(self, table: Table) -> dict:
        return self._state["tables"].get(
            table.full_name, {"source": None, "folders": []}
        )

    def _table_folder(self, table: Table) -> str:
        # Pool names come from the settings log, so escape each name into a single safe path segment.
        names = (quote(name, safe="") for name in (table.namespace, table.name))
        return "/".join(
            [self.root, *[name.replace(".", "%2E").replace("%", "~") for name in names]]
        )


class Transaction(Snapshot):
    """A set of changes that are committed atomically. A transaction reads its own writes.

    Writes to different tables run concurrently as separate Spark jobs.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        state: State,
        thread_pool: ThreadPoolExecutor,
    ):
        super().__init__(spark, root, state)
        self._threads = thread_pool
        self._running: dict[str, list[Future]] = defaultdict(list)
        self._made: list[files.ManagedFolder] = []

    def create(self, table: Table, source: str | None = None) -> None:
        """Create or reset the table, either empty or backed by read-only Parquet data at ``source``."""
        source = files.qualify_path(self.spark, source) if source else None
        self._state["tables"][table.full_name] = {
            "declared": asdict(table),
            "source": source,
            "folders": [],
        }

    def append(self, table: Table, rows: DataFrame, rebalance: bool = True) -> None:
        """Append rows. Rebalancing writes few files per partition while still splitting skewed partitions."""
        self._write(table, _prepare_for_write(table, rows, rebalance))

    def replace(
        self,
        table: Table,
        rows: DataFrame,
        partitions: Collection[int] | None = None,
        retained_df: DataFrame | None = None,
    ) -> None:
        """Overwrite the table with ``rows``, or only ``partitions``, leaving other partitions' files intact.

        ``retained_df`` holds existing rows to keep alongside ``rows``, read and filtered but not shuffled.
        They are written by the tasks that read them, unless that would produce small files.
        External data is unpartitioned, so the first partial overwrite copies in the rest of it the same way.
        """
        retained_dfs = [] if retained_df is None else [retained_df]
        rewritten_partitions = partitions
        if partitions is not None and (source := self.source(table)):
            external_df = self.spark.read.schema(table.ddl).parquet(source)
            retained_dfs.append(external_df.filter(~in_partitions(table, partitions)))
            rewritten_partitions = None
        skip_shuffle = bool(retained_dfs) and self._needs_no_gathering(
            table, rewritten_partitions
        )
        if partitions is None:
            self.create(table)
        entry = self._entry(table)
        entry["source"] = None
        entry["folders"] = [
            folder for folder in entry["folders"] if folder[0] not in partitions
        ]
        if skip_shuffle:
            unshuffled_df = _prepare_for_write(
                table, union_all(retained_dfs), rebalance=False
            )
            self._write(
                table,
                unshuffled_df.union(_prepare_for_write(table, rows, rebalance=True)),
                sort=False,
            )
        else:
            self.append(table, union_all([rows, *retained_dfs]))

    def set_aside(
        self, table: Table, partitions: Collection[int], rows: DataFrame, flag_col: str
    ) -> DataFrame:
        """Rewrite ``partitions`` in one pass, splitting out and returning the rows where ``flag_col`` is true.

        ``rows`` must come from ``read_to_rewrite``, flagged but not shuffled. Flagged rows are written to
        ``SCRATCH_PARTITION``. The caller must ``replace`` that partition, because its files are deleted
        when the transaction ends.
        """
        if self.source(table):
            skip_shuffle = self._needs_no_gathering(table, None)
        else:
            existing_partitions = {
                partition
                for partition, _ in self.layout(table)
                if partition in partitions
            }
            row_count = self.count(table, partitions)
            skip_shuffle = can_rewrite_without_shuffle(
                self.read(table, partitions),
                partition_expr(table),
                row_count,
                len(existing_partitions),
            )
        entry = self._entry(table)
        entry["source"] = None
        entry["folders"] = [
            folder for folder in entry["folders"] if folder[0] not in partitions
        ]
        partition_sql = (
            f"IF({flag_col}, {SCRATCH_PARTITION}, {table.partition_by or 0})"
        )
        flagged_table = replace(
            table,
            columns={**table.columns, flag_col: "boolean"},
            partition_by=partition_sql,
        )
        self._write(
            table,
            _prepare_for_write(flagged_table, rows, rebalance=not skip_shuffle).drop(
                flag_col
            ),
            sort=not skip_shuffle,
        )
        register_scratch_partition(self._made[-1], SCRATCH_PARTITION)
        return self.read(table, [SCRATCH_PARTITION])

    def set_mark(self, name: str, value: Any) -> None:
        self._state["marks"][name] = json.loads(json.dumps(value))

    def _needs_no_gathering(
        self, table: Table, partitions: Collection[int] | None
    ) -> bool:
        if not table.partition_by or table.sort_by:
            return False
        return can_write_without_shuffle(
            self.read(table, partitions), partition_expr(table)
        )

    def _write(self, table: Table, rows: DataFrame, sort: bool = True) -> None:
        if self.declared(table.full_name) is None:
            self.create(table)
        entry = self._entry(table)
        # Schema evolution: a write may add columns, which read as null from older files.
        entry["declared"]["columns"].update(table.columns)
        folder = files.ManagedFolder(self.spark, f"{self._table_folder(table)}/write=")
        self._made.append(folder)

        @inheritable_thread_target(self.spark)
        def write_files() -> None:
            with nullcontext(rows) if sort else unsorted(rows) as output_df:
                output_df.write.partitionBy("part").parquet(folder.path)
            partition_dirs = [
                name
                for name in files.list_names(self.spark, folder.path)
                if name.startswith("part=")
            ]
            entry["folders"] += sorted(
                [int(name.removeprefix("part=")), folder.suffix]
                for name in partition_dirs
            )

        self._running[table.full_name].append(self._threads.submit(write_files))

    def _entry(self, table: Table) -> dict:
        for future in self._running[table.full_name]:
            future.result()
        return super()._entry(table)

    def _remove_own_folders(self, keep: Collection[str] = ()) -> None:
        for folder in self._made:
            if folder.suffix not in keep:
                folder.remove()


class Warehouse:
    """The tables under one root folder, which need not exist yet."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._newest_known = 0

    def snapshot(self) -> Snapshot:
        return Snapshot(self.spark, self.root, self._load(self._newest_commit()))

    def read(self, table: Table) -> DataFrame:
        return self.snapshot().read(table)

    def unused_folders(self) -> list[str]:
        """List the folders that the latest commit does not reference, without deleting them.

        A reader of an older snapshot or an in-progress transaction may still need them.
        """
        snapshot = self.snapshot()
        referenced = {
            path.rpartition("/write=")[2]
            for t in snapshot.tables()
            for path in snapshot.folders(t)
        }
        all_paths = files.glob_paths(self.spark, f"{self.root}/*/*/write=*/part=*")
        return [
            path
            for path in all_paths
            if path.rpartition("/write=")[2] not in referenced
        ]

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Commit the block's changes atomically on exit, or roll them back if it raises.

        Concurrency is optimistic: if another writer commits first, this raises ``WriteConflict``.
        Data staged in the block is deleted either way.
        """
        base_version = self._newest_commit()
        state = self._load(base_version)
        base_json = json.dumps(state)
        thread_pool = ThreadPoolExecutor()
        tx = Transaction(self.spark, self.root, state, thread_pool)
        with staging():
            try:
                with thread_pool:
                    yield tx
                    referenced_write_ids = {
                        write_id
                        for table in tx.tables()
                        for _, write_id in tx.layout(table)
                    }
            except BaseException:
                tx._remove_own_folders()
                raise
            try:
                if (commit_json := json.dumps(state)) != base_json:
                    files.publish_text(
                        self.spark, self._commit_path(base_version + 1), commit_json
                    )
            except FileExistsError:
                # Clean up only on a conflict. After any other error the commit may have succeeded.
                tx._remove_own_folders()
                raise WriteConflict(
                    f"another job has changed the warehouse since commit {base_version}"
                ) from None
            tx._remove_own_folders(keep=referenced_write_ids)

    def _commit_path(self, version: int) -> str:
        return f"{self.root}/commits/{version:010d}.json"

    def _newest_commit(self) -> int:
        """Find the latest commit by exponential search. Versions are contiguous, so no listing is needed."""
        version, step = self._newest_known, 1
        while step:
            if files.exists(self.spark, self._commit_path(version + step)):
                version, step = version + step, step * 2
            else:
                step //= 2
        self._newest_known = version
        return version

    def _load(self, version: int) -> State:
        if version == 0:
            return {"tables": {}, "marks": {}}
        return json.loads(files.read_text(self.spark, self._commit_path(version)))


def create_scratch_warehouse(
    spark: SparkSession, data_dir: str, *tables: Table
) -> Warehouse:
    """Create a temporary warehouse whose ``tables`` start as zero-copy clones of the input tables."""
    warehouse = Warehouse(spark, new_scratch_path(spark, "warehouse"))
    with warehouse.transaction() as tx:
        for table in tables:
            tx.create(table, source=table_path(data_dir, table))
    return warehouse
