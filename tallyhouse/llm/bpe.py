"""Byte-level BPE encoding and decoding, using a segment tree to select each merge.

A regex pre-tokenizes the text into pieces. Each piece has a min segment tree over its byte positions.
A leaf packs the rank of the pair starting at that position with the position itself, so the root is the
leftmost lowest-ranked pair. A merge updates three leaves and their paths to the root: the merged token,
its active left neighbour, and the vacated position. A piece of n bytes therefore takes O(n log n).
Encoding and decoding are narrow transformations and need no shuffle.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator, Mapping
from copy import copy
from functools import cached_property, partial
from itertools import chain
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.frames import apply_iterator_udf, build_struct_array, tidy
from tallyhouse.llm.splitting import GPT2_PATTERN, RegexSplitter
from tallyhouse.llm.token_memo import TOKEN_ID_DTYPE, TokenCache
from tallyhouse.llm.words import RaggedArray, TextBatch, sizes_to_bounds, concat_ranges

# Minimum number of similar-length pieces at which the vectorized NumPy merge is faster.
_IN_STEP = 24

_DECODE_BATCH_SIZE = 256

_NO_RANK = (1 << 31) - 1
_POSITION_BITS = 32
_POSITION_MASK = (1 << _POSITION_BITS) - 1
_NO_PAIR = _NO_RANK << _POSITION_BITS
_MERGED_SLOT = -1


class Vocabulary:
    """A byte-level BPE vocabulary. A token's rank is both its id and its merge priority."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = GPT2_PATTERN):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self.ranks = dict(ranks)
        self.pattern = pattern
        self.splitter = RegexSplitter(pattern)

    @classmethod
    def read(cls, path: Path | str, pattern: str = GPT2_PATTERN) -> Vocabulary:
        """Load a tiktoken rank file, which has a Base64-encoded token and its rank on each line."""
        lines = map(bytes.split, Path(path).read_bytes().splitlines())
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in filter(None, lines)},
            pattern,
        )

    @cached_property
    def tokens(self) -> pa.Array:
        """Token bytes indexed by id, with nulls for unused ids and a trailing null sentinel."""
        token_by_rank = {rank: token for token, rank in self.ranks.items()}
        return pa.array(
            map(token_by_rank.get, range(max(token_by_rank) + 2)), pa.large_binary()
        )

    @cached_property
    def byte_ids(self) -> np.ndarray:
        return np.array([self.ranks[bytes([byte])] for byte in range(256)])

    @cached_property
    def pair_ranks(self) -> dict[int, int]:
        """Rank of the merged token for each mergeable pair, keyed by ``left << 32 | right``."""
        ranks = self.ranks
        return {
            ranks[token[:split]] << 32 | ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }

    @cached_property
    def _pair_table(self) -> tuple[pd.Index, np.ndarray]:
        return pd.Index(list(self.pair_ranks), np.int64), np.array(
            [*self.pair_ranks.values(), _NO_RANK]
        )

    def ranks_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs, ranks = self._pair_table
        return ranks[pairs.get_indexer(left << 32 | right)]


def encode(df: DataFrame, vocabulary: Vocabulary, text: str = "text") -> DataFrame:
    """Add a ``token_ids`` column that matches tiktoken's encoding without special tokens.

    Null or empty text yields no ids, and long text is not truncated. Rows are encoded independently, so
    duplicates are preserved and empty input yields empty output. Other columns are kept, but an existing
    ``token_ids`` column is overwritten.
    """
    ids = apply_iterator_udf(
        partial(_encode_slices, vocabulary=vocabulary), "array<int>", text
    )
    return df.withColumn("token_ids", ids)


def decode(
    rows: DataFrame, vocabulary: Vocabulary, ids: str = "token_ids"
) -> DataFrame:
    """Add a ``decoded`` column with the bytes of the token ids, which may not be valid UTF-8.

    The result is null if the array is null or contains a null or unknown id. Rows and other columns are
    preserved as in ``encode``.
    """
    tokens = vocabulary.tokens

    @tidy
    def decode_lists(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for start in range(0, len(batch), _DECODE_BATCH_SIZE):
                yield _decode_token_lists(
                    batch[start : start + _DECODE_BATCH_SIZE], tokens
                )

    return rows.withColumn(
        "decoded", F.arrow_udf(decode_lists, "binary")(F.col(ids).cast("array<int>"))
    )


def round_trip(df: DataFrame, vocabulary: Vocabulary, text: str = "text") -> DataFrame:
    """Apply ``encode`` and ``decode`` in a single UDF, using one Python worker per task instead of two."""

    def encode_and_decode(slices: Iterator[TextBatch]) -> Iterator[pa.Array]:
        for ids in _encode_slices(slices, vocabulary):
            yield build_struct_array(
                token_ids=ids, decoded=_decode_token_lists(ids, vocabulary.tokens)
            )

    result = apply_iterator_udf(
        encode_and_decode, "token_ids array<int>, decoded binary", text
    )
    return df.withColumns({name: result[name] for name in ("token_ids", "decoded")})


def _encode_slices(
    slices: Iterator[TextBatch], vocabulary: Vocabulary
) -> Iterator[pa.Array]:
    # Copy the vocabulary so that its cached lookup tables are freed when the task ends.
    cache = TokenCache(partial(merge_pieces, vocabulary=copy(vocabulary)))
    for texts in slices:
        pieces = vocabulary.splitter.split(
            [row.tobytes().decode(errors="replace") for row in texts]
        )
        all_pieces = pa.array(list(chain.from_iterable(pieces)), pa.large_string())
        yield cache.ids(
            all_pieces, sizes_to_bounds([len(row) for row in pieces])
        ).to_lists()


def _decode_token_lists(id_lists: pa.Array, tokens: pa.Array) -> pa.Array:
    bounds = sizes_to_bounds(id_lists.value_lengths().fill_null(0).to_numpy())
    ids = id_lists.flatten().fill_null(-1).to_numpy().view(np.uint32)
    token_bytes = tokens.take(np.minimum(ids, len(tokens) - 1))
    unknown_idx = np.flatnonzero(token_bytes.is_null().to_numpy(zero_copy_only=False))
    is_invalid = (
        np.diff(unknown_idx.searchsorted(bounds)) > 0
    ) | id_lists.is_null().to_numpy(zero_copy_only=False)
    token_batch = TextBatch.of(token_bytes.fill_null(b""))
    decoded = RaggedArray(token_batch.values, token_batch.bounds[bounds]).to_binary()
    return decoded.take(pa.array(np.arange(len(id_lists)), mask=is_invalid))


def merge_pieces(pieces: TextBatch, vocabulary: Vocabulary) -> RaggedArray:
    """Return the token ids of each piece. As in tiktoken, a piece that is already a token skips merging."""
    tokens = vocabulary.byte_ids[pieces.values]
    sizes = pieces.sizes
    exact_match_ids = (
        pc.index_in(pieces.to_binary(), vocabulary.tokens).fill_null(-1).to_numpy()
    )
    matched_rows = np.flatnonzero((exact_match_ids >= 0) & (sizes > 0))
    tokens[concat_ranges(pieces.bounds[matched_rows], sizes[matched_rows])] = (
        _MERGED_SLOT
    )
    tokens[pieces.bounds[matched_rows]] = exact_match_ids[matched_rows]
    sizes[matched_rows] = 0
    # Use the smallest power of two strictly above the size, so every tree has an unused sentinel position.
    widths = np.int64(1) << np.frexp(sizes)[1]
    for width in np.unique(widths[sizes > 1]).tolist():
        rows = np.flatnonzero(widths == width)
        if len(rows) >= _IN_STEP:
            indices = concat_ranges(pieces.bounds[rows], sizes[rows])
            tokens[indices] = _merge_pieces_vectorized(
                tokens[indices], sizes[rows], width, vocabulary
            )
        else:
            for start, stop in zip(pieces.bounds[rows], pieces.bounds[rows + 1]):
                tokens[start:stop] = _merge_single_piece(
                    tokens[start:stop].tolist(), width, vocabulary.pair_ranks
                )
    is_active = tokens != _MERGED_SLOT
    return RaggedArray(
        tokens[is_active].astype(TOKEN_ID_DTYPE),
        sizes_to_bounds(is_active)[pieces.bounds],
    )


def _merge_single_piece(
    tokens: list[int], width: int, pair_ranks: dict[int, int]
) -> list[int]:
    """Apply BPE merges to one piece, returning the token starting at each byte position or ``_MERGED_SLOT``."""
    size = len(tokens)
    tokens = [*tokens, _MERGED_SLOT]
    prev_pos = list(range(-1, size))
    next_pos = list(range(1, size + 1))
    tree = [_NO_PAIR] * (2 * width)

    def update_leaf(position: int) -> None:
        rank = pair_ranks.get(
            tokens[position] << 32 | tokens[next_pos[position]], _NO_RANK
        )
        node = width + position
        min_key = rank << _POSITION_BITS | position
        while node and tree[node] != min_key:
            tree[node] = min_key
            node, min_key = node >> 1, min(min_key, tree[node ^ 1])

    for position in range(size):
        update_leaf(position)
    while tree[1] < _NO_PAIR:
        left = tree[1] & _POSITION_MASK
        right = next_pos[left]
        tokens[left], tokens[right] = tree[1] >> _POSITION_BITS, _MERGED_SLOT
        next_pos[left] = next_pos[right]
        prev_pos[next_pos[left]] = left
        for position in (right, left, max(prev_pos[left], 0)):
            update_leaf(position)
    return tokens[:size]


def _merge_pieces_vectorized(
    ids: np.ndarray, sizes: np.ndarray, width: int, vocabulary: Vocabulary
) -> np.ndarray:
    """Vectorized ``_merge_single_piece``: each iteration applies the next merge to every unfinished piece.

    Piece ``i`` occupies ``width`` positions from offset ``i * width``, and its tree starts at twice that.
    """
    offsets = np.arange(len(sizes)) * width
    indices = concat_ranges(offsets, sizes)
    positions = np.tile(np.arange(width), len(sizes))
    tokens = np.full(len(positions), _MERGED_SLOT)
    tokens[indices] = ids
    prev_pos = np.maximum(positions - 1, 0)
    next_pos = positions + 1

    trees = np.full((len(sizes), 2 * width), _NO_PAIR)
    nodes = trees.ravel()
    leaves = 2 * indices - positions[indices] + width
    nodes[leaves] = (
        vocabulary.ranks_of(ids, tokens[indices + 1]) << _POSITION_BITS
        | positions[indices]
    )
    level = width
    while level := level // 2:
        children = trees[:, 2 * level : 4 * level]
        trees[:, level : 2 * level] = np.minimum(children[:, ::2], children[:, 1::2])

    def update_leaves(position: np.ndarray, ranks: np.ndarray | int) -> None:
        tree_offsets = 2 * offsets
        node = width + position
        min_key = ranks << _POSITION_BITS | position
        for _ in range(width.bit_length()):
            nodes[tree_offsets + node] = min_key
            node, min_key = node >> 1, np.minimum(
                min_key, nodes[tree_offsets + (node ^ 1)]
            )

    while len(offsets := offsets[nodes[2 * offsets + 1] < _NO_PAIR]):
        roots = nodes[2 * offsets + 1]
        left = roots & _POSITION_MASK
        right = next_pos[offsets + left]
        tokens[offsets + left], tokens[offsets + right] = (
            roots >> _POSITION_BITS,
            _MERGED_SLOT,
        )
        next_pos[offsets + left] = successor = next_pos[offsets + right]
        prev_pos[offsets + successor] = left
        update_leaves(right, _NO_RANK)
        for position in (left, prev_pos[offsets + left]):
            update_leaves(
                position,
                vocabulary.ranks_of(
                    tokens[offsets + position],
                    tokens[offsets + next_pos[offsets + position]],
                ),
            )
    return tokens[indices]
