"""Apply a byte-level ``tokenizers`` tokenizer word by word, so each word's token ids can be cached."""

from __future__ import annotations

import json
from collections.abc import Callable
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tallyhouse.llm.token_memo import TOKEN_ID_DTYPE
from tallyhouse.llm.words import RaggedArray, TextBatch, sizes_to_bounds, concat_ranges

_CHUNK_BATCH_SIZE = 256

# An optional space followed by Latin or Cyrillic letters. The pre-tokenizer never splits such a chunk.
_PLAIN_WORD_PATTERN = "^ ?[A-Za-zÀ-ÖØ-öø-ɏЀ-ҁ]+$"

# Byte-level models map visible bytes to their Latin-1 characters, and the rest to code points from U+0100 up.
_IS_VISIBLE_BYTE = np.array(
    [chr(byte).isprintable() and chr(byte) != " " for byte in range(256)]
)
_BYTE_TO_UNICODE = np.where(
    _IS_VISIBLE_BYTE, np.arange(256), 255 + np.cumsum(~_IS_VISIBLE_BYTE)
).astype("<u2")


class ByteLevelTokenizer:
    """Wrapper for a ``tokenizers`` file that uses GPT-2 pre-tokenization and no normalizer."""

    def __init__(self, path: Path | str):
        self._definition = Path(path).read_text(encoding="utf-8")
        config = json.loads(self._definition)
        pre_tokenizer = config.get("pre_tokenizer") or {}
        uses_gpt2_split = pre_tokenizer.get(
            "type"
        ) == "ByteLevel" and pre_tokenizer.get("use_regex", True)
        has_non_special_tokens = any(
            not token["special"] for token in config.get("added_tokens", ())
        )
        if (
            not uses_gpt2_split
            or pre_tokenizer.get("add_prefix_space")
            or config.get("normalizer")
            or has_non_special_tokens
        ):
            raise ValueError(f"{path} is not a plain byte-level tokenizer")

    def encoder(self) -> Callable[[TextBatch], RaggedArray]:
        """Load the tokenizer and return a function that encodes each chunk in a batch independently."""
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        vocabulary = tokenizer.get_vocab()
        token_lengths = np.bincount(
            list(vocabulary.values()), list(map(len, vocabulary))
        ).astype(np.int64)

        def encode(chunks: TextBatch) -> RaggedArray:
            decoded = [
                chunk.decode(errors="replace")
                for chunk in chunks.to_binary().to_numpy(False)
            ]
            strings = pa.array(decoded, pa.large_string())
            is_word = pc.match_substring_regex(strings, _PLAIN_WORD_PATTERN).to_numpy(
                zero_copy_only=False
            )
            words = strings.filter(is_word)
            other_chunks = strings.filter(~is_word)
            ids = np.array(
                _encode_plain_words(tokenizer, words)
                + _encode_chunks(tokenizer, other_chunks),
                TOKEN_ID_DTYPE,
            )

            # Tokenization is lossless, so cumulative token byte lengths give the start of each chunk's ids.
            byte_bounds = TextBatch.of(pa.concat_arrays([words, other_chunks])).bounds
            token_bounds = np.searchsorted(
                sizes_to_bounds(token_lengths[ids]), byte_bounds
            )
            row_indices = (
                np.where(is_word, np.cumsum(is_word), len(words) + np.cumsum(~is_word))
                - 1
            )
            sizes = np.diff(token_bounds)[row_indices]
            return RaggedArray(
                ids[concat_ranges(token_bounds[row_indices], sizes)],
                sizes_to_bounds(sizes),
            )

        return encode

    @staticmethod
    def chunks(texts: TextBatch) -> TextBatch:
        """Split texts into roughly word-sized chunks, only where the pre-tokenizer would split in any context."""
        data = texts.values
        # Bytes above 0x20, excluding the UTF-8 lead bytes that can start non-ASCII whitespace.
        is_non_space = (data > 0x20) & (data != 0xC2) & (data - np.uint8(0xE1) > 2)
        is_letter = (data | np.uint8(0x20)) - np.uint8(ord("a")) < 26
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[:-2] = (data[:-1] == ord(" ")) & is_non_space[1:]
        is_boundary[1:-1] |= is_letter[:-1] & (data[1:] < ord("0"))
        is_boundary[2:-1] |= (
            (data[:-2] - np.uint8(0x21) < 0x5E)
            & (data[1:-1] == ord("\n"))
            & is_non_space[2:]
        )
        is_boundary[texts.bounds] = True
        return TextBatch(data, np.flatnonzero(is_boundary))


def _encode_plain_words(tokenizer: Tokenizer, words: pa.Array) -> list[int]:
    """Encode plain words into a flat list of token ids. Calling the model directly is twice as fast."""
    texts = TextBatch.of(words)
    tokenize = tokenizer.model.tokenize
    byte_level_text = _BYTE_TO_UNICODE[texts.values].tobytes().decode("utf-16-le")
    spans = pairwise(texts.bounds.tolist())
    return [
        token.id
        for start, stop in spans
        for token in tokenize(byte_level_text[start:stop])
    ]


def _encode_chunks(tokenizer: Tokenizer, chunks: pa.Array) -> list[int]:
    """Encode arbitrary chunks into a flat list of token ids."""
    strings, ids = chunks.to_numpy(False).tolist(), []
    for start in range(0, len(strings), _CHUNK_BATCH_SIZE):
        batch = [strings[start : start + _CHUNK_BATCH_SIZE]]
        ids += tokenizer.encode_batch_fast(
            batch, is_pretokenized=True, add_special_tokens=False
        )[0].ids
    return ids
