"""Semi and anti joins that use a Bloom filter to shuffle only rows that may match.

A side that is too large to broadcast is summarized in a Bloom filter of bounded size. Rows rejected
by the filter skip the shuffle, and the rest go through an exact join. False positives therefore
affect only the shuffle volume, never the result.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import TypeVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.joins import (
    get_broadcast_limit,
    fits_broadcast,
    join_null_safe,
)
from tallyhouse.sources.scratch import stage

# Each key sets bits in a single 64-bit word. These values keep the false positive rate under 1%
# until the filter size reaches the broadcast limit.
KEYS_PER_WORD = 4
BITS_PER_KEY = 4

_WORD_ROW_BYTES = 24

_Parts = TypeVar("_Parts")


def _split_by_flag(rows: DataFrame, flag: str) -> tuple[DataFrame, DataFrame]:
    return rows.filter(F.col(flag)).drop(flag), rows.filter(~F.col(flag)).drop(flag)


class BloomFilter:
    """A broadcast Bloom filter over the rows of ``keys``, which should be a table or staged."""

    def __init__(self, keys: DataFrame):
        self._types = dict(keys.dtypes)
        max_words = get_broadcast_limit(keys.sparkSession) // _WORD_ROW_BYTES
        self._size = max(1, min(keys.count() // KEYS_PER_WORD, max_words))
        self._words = stage(
            self._locate(keys).groupBy("_word").agg(F.bit_or("_mask").alias("_bits"))
        )

    def split(
        self,
        rows: DataFrame,
        divide: Callable[[DataFrame, str], _Parts] = _split_by_flag,
    ) -> _Parts:
        """Split ``rows`` into those whose key may be in the filter and those whose key is definitely not."""
        probed_df = self._locate(rows).join(F.broadcast(self._words), "_word", "left")
        might_contain = F.expr("(_bits & _mask) <=> _mask")
        return divide(
            probed_df.select(*rows.columns, might_contain.alias("_candidate")),
            "_candidate",
        )

    def _locate(self, rows: DataFrame) -> DataFrame:
        """Add ``_mask`` from the low bits of the key hash and the ``_word`` index from the remaining bits."""
        # Cast first, because equal values only hash equally if they have the same type.
        key_hash = F.xxhash64(
            *[F.col(name).try_cast(dtype) for name, dtype in self._types.items()]
        )
        bit_exprs = [
            f"shiftleft(1L, int(shiftright(_hash, {6 * n}) & 63))"
            for n in range(BITS_PER_KEY)
        ]
        return rows.withColumn("_hash", key_hash).selectExpr(
            "*",
            f"{' | '.join(bit_exprs)} AS _mask",
            f"pmod(shiftright(_hash, {6 * BITS_PER_KEY}), {self._size}) AS _word",
        )


class SemiJoinSplitter:
    """Splits the rows of a large table by whether they have a match in ``other``.

    Rows match if their ``keys`` are null-safe equal and they satisfy the optional ``condition``.
    """

    def __init__(self, other: DataFrame, keys: Sequence[str]):
        other = stage(other)
        self._keys = keys
        self._filter = (
            None if fits_broadcast(other) else BloomFilter(other.select(*keys))
        )
        self._other = other.hint("merge" if self._filter else "broadcast")

    def split(
        self,
        rows: DataFrame,
        divide: Callable[[DataFrame, str], _Parts] = _split_by_flag,
    ) -> _Parts:
        """Split ``rows`` into possible matches and definite non-matches, without shuffling either.

        Each output reads ``rows`` separately. To split in one pass, provide ``divide``: it receives all
        rows and the name of a boolean column flagging possible matches, and its result is returned.
        """
        if self._filter:
            return self._filter.split(rows, divide)
        keys_df = (
            self._other.select(*self._keys)
            .distinct()
            .withColumn("_candidate", F.lit(True))
        )
        flagged_df = join_null_safe(rows, keys_df, self._keys, "left").fillna(
            {"_candidate": False}
        )
        return divide(flagged_df, "_candidate")

    def matched(self, rows: DataFrame, condition: Column | None = None) -> DataFrame:
        candidates_df = self._filter.split(rows)[0] if self._filter else rows
        return join_null_safe(
            candidates_df, self._other, self._keys, "left_semi", condition
        )

    def unmatched(self, rows: DataFrame, condition: Column | None = None) -> DataFrame:
        """Return the rows with no match. ``rows`` may be read twice, so it should be a table or staged."""
        if not self._filter:
            return join_null_safe(rows, self._other, self._keys, "left_anti", condition)
        candidates_df, unmatched_df = self._filter.split(rows)
        return join_null_safe(
            candidates_df, self._other, self._keys, "left_anti", condition
        ).unionByName(unmatched_df)
