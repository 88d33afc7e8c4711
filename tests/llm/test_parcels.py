from __future__ import annotations

from itertools import pairwise

import pyarrow as pa
import pytest

from tallyhouse.llm import parcels
from tallyhouse.llm.parcels import PARCEL_SCHEMA, ShuffleRoute
from tests.support import to_multiset, get_physical_plan

NUMBERS_SCHEMA = pa.schema({"id": pa.int64()})


@pytest.mark.parametrize(
    ("buckets", "shuffles"), [(8, 1), (16, 1), (64, 1), (72, 2), (504, 2), (520, 3)]
)
def test_groups_records_by_bucket_for_any_number_of_shuffles(
    spark, monkeypatch, buckets, shuffles
):
    monkeypatch.setattr(parcels, "MAX_FAN_OUT", 8)
    monkeypatch.setattr(parcels, "MAX_BUCKETS_PER_TASK", 8)
    monkeypatch.setattr(parcels, "GATHERED_BYTES", 500)
    route = ShuffleRoute.plan(spark, NUMBERS_SCHEMA, buckets * parcels.BUCKET_BYTES)

    def wrap_batches(batches):
        for batch in batches:
            for records in (batch, batch[:0]):
                yield route.wrap(records, records["id"].to_numpy())

    def collect_sorted_ids(batches):
        yield pa.record_batch(
            {"ids": [sorted(pa.Table.from_batches(batches)["id"].to_pylist())]}
        )

    wrapped_df = spark.range(3000, numPartitions=5).mapInArrow(
        wrap_batches, PARCEL_SCHEMA
    )
    result_df = route.per_bucket(wrapped_df, collect_sorted_ids, "ids array<bigint>")
    assert get_physical_plan(result_df).count("Exchange") == shuffles
    assert to_multiset(row.ids for row in result_df.collect()) == to_multiset(
        range(n, 3000, buckets) for n in range(buckets)
    )


@pytest.mark.parametrize(
    "total_bytes", [0, 10**9, 2 * 10**10, 2 * 10**11, 10**13, 4 * 10**14]
)
def test_fan_out_per_shuffle_stage_is_bounded_for_any_data_size(spark, total_bytes):
    route = ShuffleRoute.plan(spark, NUMBERS_SCHEMA, total_bytes)
    assert route.buckets * parcels.BUCKET_BYTES >= total_bytes
    assert route.spans[-1] == 1 and len(route.spans) <= 3
    for span, next_span in pairwise([route.buckets, *route.spans]):
        assert span <= next_span * parcels.MAX_FAN_OUT
