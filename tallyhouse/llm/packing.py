"""Pack tokenized documents into fixed-capacity sequences using best-fit decreasing bin packing.

Pieces are processed longest first. Each is assigned to the open sequence with the smallest remaining
capacity that fits it, found in logarithmic time with a segment tree (Ding et al., "Fewer Truncations
Improve Language Modeling", 2024).

Pieces of equal length are interchangeable, so the plan needs only a histogram of piece lengths and
run-length encodes identically filled sequences. Its size is bounded by the capacity, regardless of corpus
size. Spark numbers the pieces of each length and joins them to the plan. The result matches a single
best-fit pass over the whole corpus, with no capacity wasted at partition boundaries.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.frames import (
    stage_and_clean_shuffle,
    get_shuffle_partitions,
    tidy,
    temp_column_name,
    to_utf8_bytes,
)
from tallyhouse.llm.token_memo import TokenCache
from tallyhouse.llm.tokenizer import ByteLevelTokenizer
from tallyhouse.llm.words import (
    RaggedArray,
    TextBatch,
    sizes_to_bounds,
    sizes_to_group_ids,
    concat_ranges,
)


def tokenize_into_pieces(
    documents: DataFrame, tokenizer: ByteLevelTokenizer, capacity: int, eos_id: int
) -> DataFrame:
    """Tokenize each ``text``, append ``eos_id``, and split the result only if it exceeds ``capacity``.

    Returns ``doc_id``, ``piece`` (zero-based), ``start``, ``length`` and ``ids`` (little-endian 32-bit
    integers). Every piece of a document except the first has exactly ``capacity`` tokens. Special token
    strings are encoded as ordinary text. A null or empty text produces only ``eos_id``. Each row is a
    separate document, even with a null or duplicate ``doc_id``. Empty input gives empty output, and other
    columns are ignored.
    """
    if capacity < 1:
        raise ValueError("a sequence holds at least one token")

    @tidy
    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        token_cache = TokenCache(tokenizer.encoder())
        for batch in batches:
            for rows, texts in TextBatch.of(batch["text"]).slices():
                chunks = tokenizer.chunks(texts)
                token_ids = token_cache.ids(
                    chunks.to_binary(), np.searchsorted(chunks.bounds, texts.bounds)
                )
                piece_counts = token_ids.sizes // capacity + 1
                doc_indices = sizes_to_group_ids(piece_counts)
                piece_indices = concat_ranges(0, piece_counts)
                stops = (
                    token_ids.sizes[doc_indices] % capacity
                    + 1
                    + piece_indices * capacity
                )
                lengths = np.minimum(stops, capacity)
                pieces = RaggedArray(
                    np.insert(token_ids.values, token_ids.bounds[1:], eos_id),
                    sizes_to_bounds(lengths),
                )
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][rows].take(doc_indices),
                        "piece": piece_indices.astype(np.int32),
                        "start": stops - lengths,
                        "length": lengths,
                        "ids": pieces.to_binary().cast(batch["text"].type),
                    }
                )

    texts_df = documents.select(
        F.col("doc_id").cast("bigint"), to_utf8_bytes("text").alias("text")
    )
    return texts_df.mapInArrow(
        tokenize_and_split,
        "doc_id bigint, piece int, start bigint, length bigint, ids binary",
    )


def pack_pieces(
    pieces: DataFrame, capacity: int, key_cols: Sequence[str] = ("doc_id", "piece")
) -> DataFrame:
    """Pack pieces contiguously by ``length``, adding each piece's ``sequence_id`` and ``offset``.

    Pieces of equal length are distributed by a hash of ``key_cols``; duplicate rows are placed separately.
    A piece whose length is null, below 1 or above the capacity gets nulls. Empty input gives empty output.
    Other columns pass through unless an output column overwrites them.
    """
    spark = pieces.sparkSession
    length_col, salt_col, salt_offset_col, index_col, placement_col = (
        temp_column_name() for _ in range(5)
    )
    pieces = stage_and_clean_shuffle(pieces).withColumns(
        {
            length_col: F.when(F.col("length").between(1, capacity), F.col("length"))
            .otherwise(0)
            .cast("bigint"),
            salt_col: F.pmod(
                F.xxhash64(*key_cols), F.lit(get_shuffle_partitions(spark))
            ),
        }
    )
    length_counts = dict(
        pieces.filter(F.col(length_col) > 0).groupBy(length_col).count().collect()
    )
    plan = pa.Table.from_pylist(
        [placement._asdict() for placement in plan_best_fit(length_counts, capacity)],
        pa.schema(dict.fromkeys(Placement._fields, pa.int64())),
    )
    plan_df = spark.createDataFrame(plan).select(F.struct("*").alias(placement_col))

    # Salt the row numbering to avoid skew, since most pieces may have the same length.
    salt_offsets_df = pieces.groupBy(length_col, salt_col).count()
    salt_window = Window.partitionBy(length_col).orderBy(salt_col)
    salt_offsets_df = salt_offsets_df.select(
        length_col,
        salt_col,
        (F.sum("count").over(salt_window) - F.col("count")).alias(salt_offset_col),
    )
    row_number = F.row_number().over(
        Window.partitionBy(length_col, salt_col).orderBy(*key_cols)
    )
    indexed_df = pieces.join(salt_offsets_df, [length_col, salt_col]).withColumn(
        index_col, F.col(salt_offset_col) + row_number - 1
    )

    placement = F.col(placement_col)
    relative_index = F.col(index_col) - placement["first_piece"]
    join_condition = (
        (F.col(length_col) == placement["length"])
        & (relative_index >= 0)
        & (relative_index < placement["pieces"])
    )
    output_cols = {
        "sequence_id": placement["first_sequence"]
        + F.call_function("div", relative_index, placement["per_sequence"]),
        "offset": placement["offset"]
        + relative_index % placement["per_sequence"] * F.col(length_col),
    }
    packed_df = indexed_df.join(
        F.broadcast(plan_df), join_condition, "left"
    ).withColumns(output_cols)
    return packed_df.drop(
        length_col, salt_col, salt_offset_col, index_col, placement_col
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Aggregate packed ``tokenize_into_pieces`` rows into ``ids``, ``doc_ids`` and ``offsets`` per ``sequence_id``."""
    sorted_pieces = F.array_sort(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("pieces")
    token_ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(sorted_pieces)
        .select(
            "sequence_id",
            token_ids.alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )


class Placement(NamedTuple):
    """An assignment of consecutive equal-length pieces to consecutive sequences, ``per_sequence`` to each."""

    length: int
    first_piece: int
    pieces: int
    first_sequence: int
    per_sequence: int
    offset: int


class _OpenSequences:
    """Runs of consecutive sequence ids, indexed by remaining capacity with a max segment tree."""

    def __init__(self, capacity: int):
        self._width = 1 << capacity.bit_length()
        self._most_room = [0] * (2 * self._width)
        self._runs: dict[int, list[range]] = {}

    def add(self, run: range, free_space: int) -> None:
        if run and free_space:
            self._runs.setdefault(free_space, []).append(run)
            self._update(free_space)

    def take_tightest(self, length: int) -> tuple[range, int] | None:
        """Pop the best-fit run for ``length`` and return it with its free space, or None if none fits."""
        if self._most_room[1] < length:
            return None
        node = 1
        while node < self._width:
            node = 2 * node + (self._most_room[2 * node] < length)
        free_space = node - self._width
        run = self._runs[free_space].pop()
        self._update(free_space)
        return run, free_space

    def _update(self, free_space: int) -> None:
        node = self._width + free_space
        self._most_room[node] = free_space if self._runs[free_space] else 0
        while node := node // 2:
            self._most_room[node] = max(
                self._most_room[2 * node], self._most_room[2 * node + 1]
            )


def plan_best_fit(
    length_counts: Mapping[int, int], capacity: int
) -> Iterator[Placement]:
    """Yield best-fit decreasing placements, given the number of pieces of each length.

    Each length adds at most two runs, and a run holds fewer than ``sqrt(2 * capacity)`` distinct lengths,
    so there are fewer than ``3 * capacity ** 1.5`` placements regardless of the number of pieces.
    """
    open_sequences = _OpenSequences(capacity)
    num_sequences = 0
    for length in sorted(length_counts, reverse=True):
        num_placed = 0
        while num_remaining := length_counts[length] - num_placed:
            best_fit = open_sequences.take_tightest(length)
            if best_fit is None:
                num_new = -(-num_remaining // (capacity // length))
                best_fit = (range(num_sequences, num_sequences + num_new), capacity)
                num_sequences = num_sequences + num_new
            run, free_space = best_fit
            # Adding a piece makes a sequence an even better fit, so it receives as many pieces as it can hold.
            per_sequence = free_space // length
            num_pieces = min(num_remaining, len(run) * per_sequence)
            yield Placement(
                length,
                num_placed,
                num_pieces,
                run.start,
                per_sequence,
                capacity - free_space,
            )
            num_placed += num_pieces
            num_filled, remainder = divmod(num_pieces, per_sequence)
            num_used = num_filled + bool(remainder)
            open_sequences.add(run[:num_filled], free_space - per_sequence * length)
            open_sequences.add(
                run[num_filled:num_used], free_space - remainder * length
            )
            open_sequences.add(run[num_used:], free_space)
