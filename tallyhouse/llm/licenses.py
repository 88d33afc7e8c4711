"""Detect license text in documents using patience alignment.

Words that occur exactly once in both the template and a text window are anchors. The longest increasing
subsequence of the anchors is matched, then the gaps between them are aligned recursively, since more
words are unique within a gap. Coverage is the fraction of the template's words that are matched.

The bag-of-words overlap is an upper bound on the number of aligned words. It is cheap to compute and
filters out nearly all documents. The scan requires no shuffle.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections import Counter
from collections.abc import Hashable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.frames import apply_batch_udf
from tallyhouse.llm.license_templates import STANDARD_TEMPLATES, LicenseTemplate
from tallyhouse.llm.words import RaggedArray, TextBatch, WordBatch, sizes_to_group_ids

# Maximum length of a match, as a multiple of the template's word count.
MAX_SPAN_RATIO = 1.5

_MATCH_TYPE = pa.struct(
    {
        "license": pa.string(),
        "coverage": pa.float64(),
        "start": pa.int64(),
        "stop": pa.int64(),
    }
)


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[LicenseTemplate] = STANDARD_TEMPLATES,
    min_coverage: float = 0.8,
) -> DataFrame:
    """Add all license ``matches`` in ``text``, plus the ``license`` and ``coverage`` of the best match.

    Each match has a ``license``, a ``coverage`` and a half-open span [``start``, ``stop``) in code points.
    Words are case-insensitive runs of ASCII letters and digits. Matches are sorted by descending score
    (matched words minus missing and inserted words), then by template and position. A match that
    overlaps a better one is dropped.

    A text with no match, including a null or empty text, gets an empty list, a null license and coverage
    0. Long texts are not truncated. Rows are processed independently, so duplicates are preserved and
    empty input gives empty output. Other columns pass through unless an output column overwrites them.
    """
    result_type = (
        "array<struct<license: string, coverage: double, start: bigint, stop: bigint>>"
    )
    scanned_df = documents.withColumn(
        "matches",
        apply_batch_udf(
            _LicenseScanner(templates, min_coverage).scan, result_type, "text"
        ),
    )
    best_match = F.get("matches", 0)
    return scanned_df.withColumns(
        {
            "license": best_match["license"],
            "coverage": F.coalesce(best_match["coverage"], F.lit(0.0)),
        }
    )


def patience_align(
    text: Sequence[Hashable], template: Sequence[Hashable]
) -> list[tuple[int, int]]:
    """Return the (text index, template index) pairs of matched words, increasing in both indices."""
    matched = []
    gaps = [((-1, -1), (len(text), len(template)))]
    while gaps:
        left_anchor, right_anchor = gaps.pop()
        text_range, template_range = (
            range(start + 1, stop) for start, stop in zip(left_anchor, right_anchor)
        )
        if not text_range or not template_range:
            continue
        template_positions = _unique_word_positions(template, template_range)
        pairs = [
            (pos, template_positions[word])
            for word, pos in _unique_word_positions(text, text_range).items()
            if word in template_positions
        ]
        anchors = _longest_increasing_subsequence(pairs)
        if not anchors:
            endpoints = ((text_range[end], template_range[end]) for end in (0, -1))
            anchors = [(i, j) for i, j in endpoints if text[i] == template[j]][:1]
        if anchors:
            matched += anchors
            gaps += pairwise([left_anchor, *anchors, right_anchor])
    return sorted(matched)


def _unique_word_positions(words: Sequence[Hashable], positions: range) -> dict:
    counts = Counter(words[positions.start : positions.stop])
    return {words[pos]: pos for pos in positions if counts[words[pos]] == 1}


def _longest_increasing_subsequence(
    pairs: list[tuple[int, int]],
) -> list[tuple[int, int]]:
    """Return the longest subsequence of pairs with increasing second elements, using patience sorting."""
    pile_tops, chains = [], []
    for pair in pairs:
        pile = bisect_left(pile_tops, pair[1])
        pile_tops[pile : pile + 1] = [pair[1]]
        chains[pile : pile + 1] = [(pair, chains[pile - 1] if pile else None)]
    longest = []
    chain = chains[-1] if chains else None
    while chain:
        pair, chain = chain
        longest.append(pair)
    return longest[::-1]


def _split_alphanumeric_words(texts: TextBatch) -> WordBatch:
    texts = texts.lower()
    return texts.words(
        (texts.values - np.uint8(ord("a")) < 26)
        | (texts.values - np.uint8(ord("0")) < 10)
    )


class _EncodedTemplate(NamedTuple):
    """A license template with its words encoded as vocabulary ids.

    A match must contain every keyword in ``telling`` and at least ``needed`` of the template's words.
    """

    license: str
    words: list[int]
    counts: Counter
    telling: set[int]
    needed: int


class _TemplateMatch(NamedTuple):
    merit: int
    first: int
    last: int
    license: str
    coverage: float


class _LicenseScanner:
    def __init__(self, templates: Sequence[LicenseTemplate], min_coverage: float):
        def hash_words(texts: list[str]) -> RaggedArray:
            words = _split_alphanumeric_words(
                TextBatch.of(pa.array(texts, pa.string()))
            )
            return RaggedArray(words.hashes(), words.bounds)

        hashed_texts = hash_words([t.text for t in templates])
        hashed_keywords = hash_words([t.telling for t in templates])
        if (
            not 0 < min_coverage <= 1
            or not len(hashed_texts)
            or not hashed_texts.sizes.all()
        ):
            raise ValueError(
                "give templates with words, and a coverage above 0 and up to 1"
            )
        self._vocabulary = pd.Index(np.unique(hashed_texts.values))
        self._wordings = []
        for template, word_hashes, keyword_hashes in zip(
            templates, hashed_texts, hashed_keywords
        ):
            word_ids = self._vocabulary.get_indexer(word_hashes).tolist()
            keyword_ids = set(self._vocabulary.get_indexer(keyword_hashes).tolist())
            if not keyword_ids <= set(word_ids):
                raise ValueError(
                    f"a telling word of {template.license} is not in its text"
                )
            min_matched = math.ceil(round(min_coverage * len(word_ids), 9))
            self._wordings.append(
                _EncodedTemplate(
                    template.license,
                    word_ids,
                    Counter(word_ids),
                    keyword_ids,
                    min_matched,
                )
            )

    def scan(self, texts: TextBatch) -> pa.Array:
        words = _split_alphanumeric_words(texts)
        vocab_size = len(self._vocabulary)
        word_ids = RaggedArray(
            self._vocabulary.get_indexer(words.hashes()), words.bounds
        )
        flat_indices = (
            sizes_to_group_ids(words.counts) * vocab_size + word_ids.values
        )[word_ids.values >= 0]
        counts = np.bincount(flat_indices, minlength=len(texts) * vocab_size).reshape(
            -1, vocab_size
        )

        candidates_by_row: dict[int, list[_TemplateMatch]] = {}
        for template in self._wordings:
            overlap = np.minimum(
                counts[:, list(template.counts)], list(template.counts.values())
            ).sum(axis=1)
            may_match = (overlap >= template.needed) & counts[
                :, list(template.telling)
            ].all(axis=1)
            for row in np.flatnonzero(may_match).tolist():
                candidates_by_row.setdefault(row, []).extend(
                    _find_template_matches(word_ids[row], template)
                )

        matches: list[list[tuple]] = [[] for _ in range(len(texts))]
        for row, candidates in candidates_by_row.items():
            char_offsets = np.flatnonzero(texts[row] & 0xC0 != 0x80) + texts.bounds[row]
            starts = words.starts[words.bounds[row] :]
            stops = words.stops[words.bounds[row] :]
            is_covered = np.zeros(len(word_ids[row]), bool)
            for match in sorted(candidates, key=lambda match: -match.merit):
                if not is_covered[match.first : match.last + 1].any():
                    is_covered[match.first : match.last + 1] = True
                    span = char_offsets.searchsorted(
                        [starts[match.first], stops[match.last]]
                    )
                    matches[row].append((match.license, match.coverage, *span))
        return pa.array(matches, pa.list_(_MATCH_TYPE))


def _find_template_matches(
    word_ids: np.ndarray, template: _EncodedTemplate
) -> Iterator[_TemplateMatch]:
    """Align the template with each candidate window and yield matches, using each word at most once."""
    word_ids = word_ids.copy()
    window_size = int(MAX_SPAN_RATIO * len(template.words))
    for start in _find_candidate_starts(word_ids, template, window_size):
        if word_ids[start] < 0:
            continue
        window = word_ids[start : start + window_size].tolist()
        pairs = patience_align(window, template.words)
        if len(pairs) >= template.needed and template.telling <= {
            template.words[pos] for _, pos in pairs
        }:
            first, last = (
                start + pos
                for pos in _find_minimal_span(window, [pos for pos, _ in pairs])
            )
            word_ids[first : last + 1] = -1
            num_edits = len(template.words) + last + 1 - first - 2 * len(pairs)
            yield _TemplateMatch(
                len(pairs) - num_edits,
                first,
                last,
                template.license,
                len(pairs) / len(template.words),
            )


def _find_minimal_span(
    words: list[int], matched_positions: list[int]
) -> tuple[int, int]:
    """Return the first and last index of a minimal span that contains the matched words in order.

    This is needed because a common word at the edge of a template may have aligned with an adjacent notice.
    """
    last = matched_positions[0] - 1
    for pos in matched_positions:
        last = words.index(words[pos], last + 1)
    reversed_words, offset = words[last::-1], -1
    for pos in reversed(matched_positions):
        offset = reversed_words.index(words[pos], offset + 1)
    return last - offset, last


def _find_candidate_starts(
    word_ids: np.ndarray, template: _EncodedTemplate, window_size: int
) -> list[int]:
    """Return the start positions of sliding windows that share enough words with the template.

    Windows whose first word occurs earliest in the template come first.
    """
    positions = np.flatnonzero(np.isin(word_ids, template.words))
    hits = list(zip(positions.tolist(), word_ids[positions].tolist()))
    missing_counts = dict(template.counts)
    overlap = 0
    end = 0
    candidates = []
    for start, word in hits:
        while end < len(hits) and hits[end][0] < start + window_size:
            overlap += missing_counts[hits[end][1]] > 0
            missing_counts[hits[end][1]] -= 1
            end += 1
        if overlap >= template.needed:
            candidates.append((template.words.index(word), -overlap, start))
        missing_counts[word] += 1
        overlap -= missing_counts[word] > 0
    return [start for *_, start in sorted(candidates)]
