"""Batched shuffle for records that are too small and numerous to store as individual Spark rows.

Each task serializes its buffered records for a shuffle key (``address``) into one compressed row, called a
parcel. Spark shuffles and sorts the parcels, and the receiving task deserializes them one bucket at a time.

The bucket count grows with the data, so one parcel per bucket would degrade to single-record parcels.
With many buckets the shuffle therefore runs in stages, like a radix sort: an address covers a range of
buckets, and receiving tasks regroup the records into narrower ranges until each address is one bucket.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import count, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.frames import get_shuffle_partitions, tidy
from tallyhouse.llm.words import find_run_bounds

PARCEL_SCHEMA = "address int, records binary"

# Bytes of records a task buffers before flushing, and the target size of a bucket.
GATHERED_BYTES = 12 << 20
BUCKET_BYTES = 4 << 20

# Maximum number of addresses a single task writes to.
MAX_FAN_OUT = 4096

# Default number of buckets per task, raised up to the maximum when that avoids an extra shuffle.
BUCKETS_PER_TASK = 6
MAX_BUCKETS_PER_TASK = 64

Batches = Iterator[pa.RecordBatch]

_BUCKET_FIELD = pa.field("_bucket", pa.int32())


def gathered(batches: Iterable[pa.RecordBatch]) -> Batches:
    """Coalesce consecutive batches into batches of about ``GATHERED_BYTES``."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= GATHERED_BYTES:
            batch = pa.concat_batches(buffer)
            buffer = []
            buffered_bytes = 0
            yield batch
    if buffer:
        yield pa.concat_batches(buffer)


@dataclass(frozen=True)
class ShuffleRoute:
    """A plan for shuffling records into buckets. ``spans`` lists buckets per address at each stage, ending in 1.

    The stages affect only how records are shuffled, never which records end up in the same bucket.
    """

    schema: pa.Schema
    buckets: int
    tasks: int
    spans: tuple[int, ...]

    @classmethod
    def plan(
        cls, spark: SparkSession, schema: pa.Schema, total_bytes: float
    ) -> ShuffleRoute:
        """Plan a shuffle with the fewest buckets that each fit in memory and divide evenly across partitions."""
        num_partitions = get_shuffle_partitions(spark)
        num_buckets = num_partitions * max(
            math.ceil(total_bytes / BUCKET_BYTES / num_partitions), 1
        )
        if num_buckets <= MAX_FAN_OUT:
            return cls(
                schema,
                num_buckets,
                max(num_partitions, math.ceil(num_buckets / BUCKETS_PER_TASK)),
                (1,),
            )

        buckets_per_task = min(
            max(math.ceil(num_buckets / MAX_FAN_OUT), BUCKETS_PER_TASK),
            MAX_BUCKETS_PER_TASK,
        )
        num_tasks = math.ceil(num_buckets / buckets_per_task)
        num_shuffles = next(n for n in count(1) if MAX_FAN_OUT**n >= num_tasks)
        fan_out = next(n for n in count(1) if n**num_shuffles >= num_tasks)
        spans = [
            buckets_per_task * fan_out**level for level in reversed(range(num_shuffles))
        ]
        return cls(schema, num_buckets, num_tasks, (*spans, 1))

    def wrap(self, records: pa.RecordBatch, hashes: np.ndarray) -> pa.RecordBatch:
        """Assign records to buckets by hash and serialize them into parcels for the first shuffle stage."""
        return _serialize_parcels(
            records, hashes.view(np.uint64) % np.uint64(self.buckets), self.spans[0]
        )

    def per_bucket(
        self,
        parcels: DataFrame,
        function: Callable[[Batches], Batches],
        result_schema: str,
    ) -> DataFrame:
        """Shuffle the parcels and apply ``function`` to each bucket's iterator of record batches."""

        @tidy
        def process_buckets(batches: Batches) -> Batches:
            for _, group in groupby(
                _deserialize_parcels(batches, self.schema), itemgetter(0)
            ):
                yield from function(map(itemgetter(1), group))

        return (
            self._deliver(parcels)
            .sortWithinPartitions("address")
            .mapInArrow(process_buckets, result_schema)
        )

    def _deliver(self, parcels: DataFrame) -> DataFrame:
        if len(self.spans) == 1:
            # With so few buckets, hash partitioning would give some tasks twice the average load.
            return parcels.repartitionById(self.tasks, "address")
        for span, next_span in pairwise(self.spans):
            # Split each address across tasks by source partition id, so a retried task routes records identically.
            tasks_per_address = span // self.spans[-2]
            task_id = (
                F.col("address") * tasks_per_address
                + F.spark_partition_id() % tasks_per_address
            )
            shuffled_df = parcels.withColumn("task", task_id).repartitionById(
                self.tasks, "task"
            )
            parcels = shuffled_df.mapInArrow(self._forwarding(next_span), PARCEL_SCHEMA)
        return parcels

    def _forwarding(self, span: int) -> Callable[[Batches], Batches]:
        @tidy
        def regroup_records(batches: Batches) -> Batches:
            for records in gathered(
                map(
                    itemgetter(1),
                    _deserialize_parcels(batches, self.schema.append(_BUCKET_FIELD)),
                )
            ):
                yield _serialize_parcels(
                    records.select(self.schema.names),
                    records[_BUCKET_FIELD.name].to_numpy(),
                    span,
                )

        return regroup_records


def _serialize_parcels(
    records: pa.RecordBatch, bucket_ids: np.ndarray, span: int
) -> pa.RecordBatch:
    """Serialize records into one parcel per ``span`` buckets, including the bucket id if more stages follow."""
    if span > 1:
        records = records.append_column(
            _BUCKET_FIELD, pa.array(bucket_ids, _BUCKET_FIELD.type)
        )
    addresses = bucket_ids // span
    addresses = addresses.astype(np.min_scalar_type(addresses.max(initial=0)))
    order = np.argsort(addresses, kind="stable")
    addresses, records = addresses[order], records.take(order)
    bounds = find_run_bounds(addresses)
    compress = zstandard.ZstdCompressor(level=1).compress
    payloads = [
        compress(records[start:stop].serialize())
        for start, stop in pairwise(bounds.tolist())
    ]
    return pa.record_batch(
        {
            "address": addresses[bounds[:-1]].astype(np.int32),
            "records": pa.array(payloads, pa.binary()),
        }
    )


def _deserialize_parcels(
    parcels: Batches, schema: pa.Schema
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Yield the address and deserialized record batch of each parcel."""
    decompress = zstandard.ZstdDecompressor().decompress
    for batch in parcels:
        for address, payload in zip(batch["address"].to_pylist(), batch["records"]):
            yield address, pa.ipc.read_record_batch(
                pa.py_buffer(decompress(payload.as_py())), schema
            )
