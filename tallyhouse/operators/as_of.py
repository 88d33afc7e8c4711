"""As-of join implemented as one ordered scan over the union of both sides, avoiding a range join."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.joins import union_all
from tallyhouse.operators.ordered import forward_fill, backward_fill, scan


def as_of_join(
    df: DataFrame,
    events_df: DataFrame,
    on: str,
    keys: Sequence[str] = (),
    forward: bool = False,
) -> DataFrame:
    """Join each row to the latest event with the same ``keys`` at or before its ``on`` value.

    With ``forward``, match the earliest event at or after it instead. Ties in ``on`` are broken
    by the remaining event columns, left to right. Null ``on`` values sort first, and unmatched
    rows get nulls in the event columns.
    """
    payload_cols = [name for name in events_df.columns if name not in (*keys, on)]
    timeline_df = union_all(
        [
            # The hash is a tiebreaker, so many rows with the same `on` value can be split into blocks.
            df.withColumns({"_side": F.lit(0), "_spread": F.xxhash64(*df.columns)}),
            events_df.select(
                *keys,
                on,
                F.lit(1 if forward else -1).alias("_side"),
                F.struct(*payload_cols).alias("_event"),
            ),
        ]
    )
    fill_step = backward_fill("_event") if forward else forward_fill("_event")
    matched_df = scan(
        timeline_df, keys, [on, "_side", "_event", "_spread"], _match=fill_step
    )
    return matched_df.filter("_side = 0").select(*df.columns, "_match.*")
