"""Spark utilities shared by the corpus operators."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from functools import partial, wraps

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.words import TextBatch
from tallyhouse.sources.scratch import stage_as_table

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def to_utf8_bytes(text: Column | str) -> Column:
    """Encode a text column as UTF-8 bytes, treating null as empty."""
    text = F.col(text) if isinstance(text, str) else text
    return F.coalesce(text.cast("string"), F.lit("")).cast("binary")


def apply_batch_udf(
    func: Callable[[TextBatch], pa.Array], result_type: str, text: Column | str
) -> Column:
    """Apply ``func`` to a text column as an Arrow UDF, one batch of complete texts at a time."""
    return apply_iterator_udf(partial(map, func), result_type, text)


def apply_iterator_udf(
    func: Callable[[Iterator[TextBatch]], Iterator[pa.Array]],
    result_type: str,
    text: Column | str,
) -> Column:
    """Like ``apply_batch_udf``, but ``func`` iterates over all batches of a task, so it can keep state."""

    @tidy
    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return func(
            texts for batch in batches for _, texts in TextBatch.of(batch).slices()
        )

    return F.arrow_udf(apply, result_type)(to_utf8_bytes(text))


def tidy(task: Callable[[Iterator], Iterator]) -> Callable[[Iterator], Iterator]:
    """Wrap a task to release unused Arrow memory when it finishes, since Spark keeps idle workers alive."""

    @wraps(task)
    def wrapper(batches: Iterator) -> Iterator:
        yield from task(batches)
        for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
            pool.release_unused()

    return wrapper


def build_struct_array(**fields: object) -> pa.Array:
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))


def temp_column_name() -> str:
    """Generate a temporary column name that cannot collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def stage_and_clean_shuffle(df: DataFrame) -> DataFrame:
    """Stage ``df`` on shared storage and have Spark delete the upstream shuffle files.

    A multi-step job then only needs enough disk space for its largest step, not for all steps combined.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_SETTING)
    conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        return stage_as_table(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)
