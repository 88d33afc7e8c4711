"""Helpers for building small test tables and comparing Spark results with DuckDB."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.definitions import load_sql_definition
from tallyhouse.schemas import INPUT_TABLES, Table
from tallyhouse.sources.tables import table_path


def _to_arrow_table(ddl: str, rows: Iterable[Sequence | Mapping]) -> pa.Table:
    """Build an Arrow table from tuples or dicts, filling missing columns with null."""
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def create_df(
    spark: SparkSession, schema: Table | str, rows: Iterable = ()
) -> DataFrame:
    ddl = schema.ddl if isinstance(schema, Table) else schema
    return spark.createDataFrame(_to_arrow_table(ddl, rows), ddl)


def write_tables(data_dir: Path, **rows: Iterable) -> str:
    """Write every input table to ``data_dir`` and return its path. Omitted tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for table in INPUT_TABLES:
        pq.write_table(
            _to_arrow_table(table.ddl, rows.pop(table.name, ())),
            table_path(str(data_dir), table),
        )
    assert not rows, f"unknown tables {list(rows)}"
    return str(data_dir)


def read_stored_rows(data_dir: str, table: Table) -> list[dict]:
    return pq.read_table(table_path(data_dir, table)).to_pylist()


def to_multiset(rows: DataFrame | Iterable[Sequence], *columns: str) -> Counter:
    """Return the rows as a multiset of tuples for order-independent comparison."""
    if isinstance(rows, DataFrame):
        rows = (rows.select(*columns) if columns else rows).collect()
    return Counter(map(tuple, rows))


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def get_physical_plan(rows: DataFrame) -> str:
    return rows._jdf.queryExecution().executedPlan().toString()


def assert_scalable(rows: DataFrame) -> None:
    plan = rows._jdf.queryExecution().sparkPlan().toString()
    for operator in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
        assert operator not in plan, f"{operator} in\n{plan}"


@contextmanager
def inspecting(
    spark: SparkSession, inspect: Callable[[DataFrame], None]
) -> Iterator[None]:
    """Call ``inspect`` on every checkpointed or written DataFrame, since those plans do the real work."""
    df_class = type(spark.range(0))
    original_checkpoint = df_class.checkpoint
    original_write = df_class.write.fget
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            df_class,
            "checkpoint",
            lambda rows: inspect(rows) or original_checkpoint(rows),
        )
        patch.setattr(
            df_class,
            "write",
            property(lambda rows: inspect(rows) or original_write(rows)),
        )
        yield


def capture_shuffles(
    spark: SparkSession, job: Callable[[], DataFrame]
) -> tuple[DataFrame, list[tuple[int, int]]]:
    """Run ``job`` and return its result with the (row count, partition count) of every shuffle."""
    shuffles = []

    def visit(node) -> None:
        if node.nodeName() == "AdaptiveSparkPlan":
            visit(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            visit(node.plan())
        elif node.nodeName() == "Exchange":
            shuffles.append(
                (
                    node.metrics().apply("shuffleRecordsWritten").value(),
                    node.numPartitions(),
                )
            )
        for index in range(node.children().size()):
            visit(node.children().apply(index))

    def record_shuffles(rows: DataFrame) -> None:
        copy_df = rows.select("*")
        copy_df.collect()
        visit(copy_df._jdf.queryExecution().executedPlan())

    with inspecting(spark, record_shuffles):
        result_df = job()
    record_shuffles(result_df)
    return result_df, shuffles


def measure_rows_read(spark: SparkSession, job: Callable[[], Any]) -> tuple[Any, int]:
    """Run ``job`` and return its result with the number of rows its tasks read from files."""
    context = spark._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    first_job_id = context.dagScheduler().numTotalJobs()
    result = job()
    context.listenerBus().waitUntilEmpty()
    job_infos = map(
        tracker.getJobInfo, range(first_job_id, context.dagScheduler().numTotalJobs())
    )
    # Spark evicts skipped stages from its status store early, so their info may be missing.
    stage_ids = filter(
        tracker.getStageInfo,
        {stage_id for job_info in job_infos for stage_id in job_info.stageIds},
    )
    return result, sum(
        context.statusStore().lastStageAttempt(stage_id).inputRecords()
        for stage_id in stage_ids
    )


def list_scratch_entries(spark: SparkSession) -> set[Path]:
    """Return the paths in the session's scratch (checkpoint) directory."""
    return set(Path(spark.conf.get("spark.checkpoint.dir")).glob("*/*"))


def reference_connected_components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def edit_distance(a: str, b: str) -> int:
    costs = list(range(len(b) + 1))
    for i, char_a in enumerate(a, 1):
        prev_costs, costs = costs, [i]
        for j, char_b in enumerate(b, 1):
            costs.append(
                min(
                    prev_costs[j] + 1,
                    costs[-1] + 1,
                    prev_costs[j - 1] + (char_a != char_b),
                )
            )
    return costs[-1]


def run_sql(data_dir: str, statement: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in INPUT_TABLES:
            connection.read_parquet(table_path(data_dir, table)).create_view(table.name)
        return connection.sql(statement).to_arrow_table()


def assert_matches_definition(
    result: DataFrame | pa.Table, name: str, data_dir: str
) -> None:
    """Assert that columns, types and rows match the SQL definition, within floating-point tolerance."""
    actual = result.toArrow() if isinstance(result, DataFrame) else result
    expected = run_sql(data_dir, load_sql_definition(name))
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    for got, wanted in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert got == wanted or all(map(_close, got, wanted)), f"{got} != {wanted}"


def _sorted_rows(table: pa.Table) -> Iterable[tuple]:
    fields_floats_last = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sorted_table = table.sort_by(
        [(field.name, "ascending") for field in fields_floats_last]
    )
    return zip(*[column.to_pylist() for column in sorted_table.columns])


def _close(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-8)
    return got == wanted
