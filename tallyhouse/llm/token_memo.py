"""Token id cache that avoids re-encoding text pieces, since most pieces in a corpus are duplicates."""

from __future__ import annotations

import os
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyhouse.llm.words import RaggedArray, TextBatch

TOKEN_ID_DTYPE = np.dtype("<i4")

# The cache is cleared once it exceeds MEMO_BYTES. Its hash table has CACHE_SLOTS slots.
MEMO_BYTES = 32 << 20
CACHE_SLOTS = 1 << 22


def resolve_tokenizer_file(name: str, tokenizer_dir: str | None = None) -> Path:
    """Return the path of ``name`` in ``tokenizer_dir``, which defaults to the TOKENIZER_DIR environment variable."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError(
            "pass the folder of the tokenizer files, or name it in TOKENIZER_DIR"
        )
    return Path(tokenizer_dir, name)


class TokenCache:
    """Per-task cache of the token ids that ``encode`` returns for each text piece."""

    def __init__(self, encode: Callable[[TextBatch], RaggedArray]):
        self._encode = encode
        self._forget()

    def _forget(self) -> None:
        self._slots = np.zeros(CACHE_SLOTS, np.int32)
        self._pieces = self._ids = pa.array([b""], pa.large_binary())

    def ids(self, pieces: pa.Array, bounds: np.ndarray) -> RaggedArray:
        """Return the token ids of each text, where text ``i`` consists of ``pieces[bounds[i]:bounds[i + 1]]``."""
        if self._pieces.nbytes + self._ids.nbytes > MEMO_BYTES:
            self._forget()
        dict_array = pieces.cast(pa.large_binary()).dictionary_encode()
        slots = TextBatch.of(dict_array.dictionary).hashes() % np.uint64(CACHE_SLOTS)
        entry_indices = self._slots[slots]
        is_miss = pc.not_equal(self._pieces.take(entry_indices), dict_array.dictionary)
        if len(misses := np.flatnonzero(is_miss.to_numpy(zero_copy_only=False))):
            entry_indices[misses] = self._slots[slots[misses]] = len(
                self._pieces
            ) + np.arange(len(misses))
            uncached_pieces = dict_array.dictionary.take(misses)
            self._pieces = pa.concat_arrays([self._pieces, uncached_pieces])
            self._ids = pa.concat_arrays(
                [self._ids, self._encode(TextBatch.of(uncached_pieces)).to_binary()]
            )
        packed_ids = TextBatch.of(
            self._ids.take(entry_indices).take(dict_array.indices)
        )
        return RaggedArray(
            packed_ids.values.view(TOKEN_ID_DTYPE),
            packed_ids.bounds[bounds] // TOKEN_ID_DTYPE.itemsize,
        )
