"""Vectorized word splitting, hashing and shingling over NumPy arrays of UTF-8 bytes."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

# Approximate number of text bytes a task processes at a time, regardless of Spark's batch size.
SLICE_BYTES = 1 << 20

_GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 finalizer."""
    mixed = values.astype(np.uint64)
    mixed += np.uint64(_GOLDEN_RATIO_64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(factor)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def sizes_to_bounds(sizes: np.ndarray) -> np.ndarray:
    """Convert consecutive group sizes to start offsets, followed by the end offset of the last group."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def sizes_to_group_ids(sizes: np.ndarray) -> np.ndarray:
    """Return the group index of each element, given the sizes of consecutive groups."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    bounds = sizes_to_bounds(sizes)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], sizes)


def find_run_bounds(*columns: np.ndarray) -> np.ndarray:
    """Return the bounds of each run of consecutive rows that are equal in all columns."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def hash_word_sequences(
    word_hashes: np.ndarray, starts: np.ndarray, lengths: np.ndarray | int
) -> np.ndarray:
    """Compute a polynomial rolling hash of each word sequence, at a cost independent of sequence length."""
    prefix_sums = np.zeros(len(word_hashes) + 1, np.uint64)
    np.cumsum(
        word_hashes
        * np.cumprod(np.full(len(word_hashes), _GOLDEN_RATIO_64, np.uint64)),
        out=prefix_sums[1:],
    )
    inverse_powers = np.cumprod(
        np.full(len(word_hashes), pow(_GOLDEN_RATIO_64, -1, 1 << 64), np.uint64)
    )
    return mix64(
        (prefix_sums[starts + lengths] - prefix_sums[starts]) * inverse_powers[starts]
    )


@dataclass(frozen=True)
class RaggedArray:
    """Variable-length rows in a flat array: row ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of_lists(cls, lists: pa.Array) -> RaggedArray:
        """Create from an Arrow list array, treating null lists as empty."""
        sizes = lists.value_lengths().fill_null(0).to_numpy()
        return cls(
            lists.flatten().to_numpy(zero_copy_only=False), sizes_to_bounds(sizes)
        )

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.bounds[row] : self.bounds[row + 1]]

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:stop] for start, stop in pairwise(self.bounds.tolist())
        )

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    def slices(self, size: int = SLICE_BYTES) -> Iterator[tuple[slice, RaggedArray]]:
        """Yield ``(row slice, batch)`` pairs of consecutive whole rows, with about ``size`` values per batch."""
        # Add a fixed per-row overhead to limit how many very short rows end up in one slice.
        cumulative_costs = self.bounds[:-1] + 64 * np.arange(len(self))
        for start, stop in pairwise(find_run_bounds(cumulative_costs // size).tolist()):
            bounds = self.bounds[start : stop + 1]
            yield slice(start, stop), type(self)(
                self.values[bounds[0] : bounds[-1]], bounds - bounds[0]
            )

    def to_lists(self) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(self.bounds, pa.int32()), self.values)

    def to_binary(self) -> pa.Array:
        """Return the raw bytes of each row as an Arrow binary array."""
        buffers = [
            None,
            pa.py_buffer(self.bounds * self.values.itemsize),
            pa.py_buffer(self.values),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)


class TextBatch(RaggedArray):
    """A batch of texts stored as rows of UTF-8 bytes."""

    @classmethod
    def of(cls, texts: pa.Array) -> TextBatch:
        """Create from an Arrow string or binary array, which must not contain nulls."""
        texts = texts.cast(pa.large_binary())
        _, offsets, data = texts.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
            bounds - bounds[0],
        )

    def lower(self) -> TextBatch:
        """Lowercase ASCII letters, leaving all other bytes unchanged."""
        is_upper = self.values - np.uint8(ord("A")) < 26
        return TextBatch(
            self.values + is_upper.view(np.uint8) * np.uint8(32), self.bounds
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each full text."""
        return WordBatch(
            self.values, self.bounds[:-1], self.bounds[1:], np.arange(len(self) + 1)
        ).hashes()

    def words(self, word_mask: np.ndarray | None = None) -> WordBatch:
        """Split into runs of bytes where ``word_mask`` is true. By default, split on ASCII whitespace."""
        if word_mask is None:
            word_mask = (self.values != ord(" ")) & (
                self.values - np.uint8(ord("\t")) > 4
            )
        is_continuation = np.zeros(len(word_mask) + 1, bool)
        np.logical_and(word_mask[1:], word_mask[:-1], out=is_continuation[1:-1])
        is_continuation[self.bounds] = False
        starts = np.flatnonzero(word_mask & ~is_continuation[:-1])
        stops = np.flatnonzero(word_mask & ~is_continuation[1:]) + 1
        return WordBatch(
            self.values, starts, stops, np.searchsorted(starts, self.bounds)
        )


@dataclass(frozen=True)
class WordBatch:
    """Word offsets for a batch of texts.

    Word ``j`` is ``data[starts[j]:stops[j]]``; text ``i`` has words ``bounds[i]`` up to ``bounds[i + 1]``.
    """

    data: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is deterministic across tasks."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_windows = np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))

        def hash_chunks(starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
            remaining = stops - starts
            return mix64(
                mix64(
                    uint64_windows[starts] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
                )
                + remaining.view(np.uint64)
            )

        hashes = hash_chunks(self.starts, self.stops)
        long_word_ids = np.flatnonzero(self.stops - self.starts > 8)
        n_extra_chunks = (
            self.stops[long_word_ids] - self.starts[long_word_ids] - 1
        ) // 8
        word_ids = np.repeat(long_word_ids, n_extra_chunks)
        np.add.at(
            hashes,
            word_ids,
            hash_chunks(
                self.starts[word_ids] + 8 * concat_ranges(1, n_extra_chunks),
                self.stops[word_ids],
            ),
        )
        return hashes

    def codes(self) -> np.ndarray:
        """Dictionary-encode the words. Codes are collision-free but only comparable within this batch."""
        offsets = np.append(
            np.column_stack([self.starts, self.stops]).ravel(), len(self.data)
        )
        words_and_gaps = RaggedArray(self.data, offsets).to_binary()
        return (
            words_and_gaps.take(np.arange(0, len(offsets) - 1, 2))
            .dictionary_encode()
            .indices.to_numpy()
        )

    def shingles(self, width: int) -> tuple[RaggedArray, np.ndarray]:
        """Return each text's distinct ``width``-word shingles as sorted hashes, with their occurrence counts.

        A text shorter than ``width`` words forms a single shingle. A text with no words has none.
        """
        counts = self.counts
        sizes = np.maximum(counts - width + 1, np.minimum(counts, 1))
        widths = np.repeat(np.minimum(counts, width), sizes)
        hashes = hash_word_sequences(
            self.hashes(), concat_ranges(self.bounds[:-1], sizes), widths
        )
        all_shingles = RaggedArray(hashes, sizes_to_bounds(sizes))
        for row in all_shingles:
            row.sort()
        run_bounds = find_run_bounds(hashes, sizes_to_group_ids(sizes))
        return RaggedArray(
            hashes[run_bounds[:-1]], np.searchsorted(run_bounds, all_shingles.bounds)
        ), np.diff(run_bounds)
