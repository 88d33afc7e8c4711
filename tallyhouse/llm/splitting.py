"""Regex pre-tokenization: split texts into pieces that a byte-level tokenizer encodes independently.

The ``regex`` package may support a newer Unicode version than the tokenizer libraries, which treat newly
added letters as unassigned code points that end a word. This module does the same for compatibility.
"""

from __future__ import annotations

import sys
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Regex
from tokenizers.normalizers import Replace

from tallyhouse.llm.words import find_run_bounds

# Pre-tokenization pattern used by GPT-2 and GPT-2-style vocabularies.
GPT2_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_UNICODE_NONCHARACTER = "\uffff"


class RegexSplitter:
    """Regex pre-tokenizer that matches the behaviour of the tokenizer libraries."""

    def __init__(self, pattern: str = GPT2_PATTERN):
        self._pattern = regex.compile(pattern)
        if self._pattern.groups:
            raise ValueError("write the groups of a split pattern as (?:...)")
        self._too_new = _unsupported_char_class()

    def split(self, texts: list[str]) -> list[list[str]]:
        """Split each text into the pieces matched by the pattern."""
        has_unsupported = pc.match_substring_regex(
            pa.array(texts, pa.large_string()), self._too_new
        ).to_pylist()
        return [
            self._split_masked(text) if needs_masking else self._pattern.findall(text)
            for text, needs_masking in zip(texts, has_unsupported)
        ]

    def _split_masked(self, text: str) -> list[str]:
        masked = regex.sub(self._too_new, _UNICODE_NONCHARACTER, text)
        return [
            text[match.start() : match.end()]
            for match in self._pattern.finditer(masked)
        ]


def _unsupported_char_class() -> str:
    """Build a character class of the code points assigned in ``regex`` but unassigned in ``tokenizers``."""
    all_chars = (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "ignore")
    )
    assigned = regex.sub(r"[\p{Cn}\p{Co}]+", "", all_chars)
    unsupported = (
        Replace(Regex(r"\P{Cn}+"), "").normalize_str(assigned) + _UNICODE_NONCHARACTER
    )
    code_points = np.frombuffer(unsupported.encode("utf-32-le"), "<u4")
    runs = pairwise(find_run_bounds(code_points - np.arange(len(code_points))).tolist())
    return (
        "["
        + "".join(
            f"{unsupported[start]}-{unsupported[stop - 1]}" for start, stop in runs
        )
        + "]"
    )
