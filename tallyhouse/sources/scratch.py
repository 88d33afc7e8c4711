"""Intermediate results, kept in the shared folder that ``spark.checkpoint.dir`` names.

They belong to the innermost ``staging`` block, such as a transaction, and go when it ends.
"""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.sources.files import ManagedFolder

_STAGING_SCOPES: ContextVar[tuple[ExitStack, ...]] = ContextVar(
    "staging blocks", default=()
)


@contextmanager
def staging() -> Iterator[None]:
    """Open a scope that deletes its staged data and scratch folders on exit. Write any results first."""
    with ExitStack() as scope:
        scope.callback(
            _STAGING_SCOPES.reset, _STAGING_SCOPES.set((*_STAGING_SCOPES.get(), scope))
        )
        yield


@contextmanager
def for_the_caller() -> Iterator[None]:
    """Stage data in the parent scope, so the innermost ``staging`` scope can return it as a result."""
    token = _STAGING_SCOPES.set(_STAGING_SCOPES.get()[:-1])
    try:
        yield
    finally:
        _STAGING_SCOPES.reset(token)


def _register_cleanup(cleanup: Callable[[], None]) -> None:
    if scopes := _STAGING_SCOPES.get():
        scopes[-1].callback(cleanup)


def _get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the application's checkpoint directory. Only local mode may fall back to local disk."""
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        folder = spark.conf.get("spark.checkpoint.dir", None)
        if not folder and context.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        context.setCheckpointDir(folder or tempfile.mkdtemp(prefix="tallyhouse-"))
    return context.getCheckpointDir()


def new_scratch_path(
    spark: SparkSession, prefix: str, parent: str | None = None
) -> str:
    """Return a unique scratch path under ``parent``, which defaults to the checkpoint directory."""
    folder = ManagedFolder(
        spark, f"{parent or _get_checkpoint_folder(spark)}/{prefix}-"
    )
    _register_cleanup(folder.remove)
    return folder.path


def register_scratch_partition(folder: ManagedFolder, partition: int) -> None:
    """Register one partition of a newly written folder for deletion when the staging scope exits."""
    _register_cleanup(lambda: folder.remove_partition(partition))


def stage(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` for reuse in a reliable checkpoint, which survives executor loss."""
    _get_checkpoint_folder(rows.sparkSession)
    checkpointed_df = rows.checkpoint()
    _register_cleanup(lambda: _drop_checkpoint(checkpointed_df))
    return checkpointed_df


def _drop_checkpoint(checkpointed_df: DataFrame) -> None:
    """Delete the checkpoint through Spark's ContextCleaner without waiting for garbage collection."""
    cleaner = checkpointed_df.sparkSession._jsc.sc().cleaner()
    if cleaner.isDefined():
        cleaner.get().doCleanCheckpoint(
            checkpointed_df._jdf.queryExecution().logical().rdd().id()
        )


def stage_as_table(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as Parquet, so Spark has accurate size statistics. Use this in loops.

    The checkpoint from ``stage`` keeps its plan's size estimate. Self-joins multiply these estimates,
    and after a dozen iterations the number has so many digits that query planning hangs.
    """
    folder = new_scratch_path(rows.sparkSession, "staged")
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)
