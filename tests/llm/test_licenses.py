from __future__ import annotations

from itertools import combinations, pairwise, product
from random import Random

import pytest

from tallyhouse.llm.license_templates import STANDARD_TEMPLATES
from tallyhouse.llm.licenses import patience_align, scan_licenses
from tests.llm.corpora import documents, generate_text, with_edge_case_rows
from tests.support import to_multiset

MIT = STANDARD_TEMPLATES[0].text


def matches(spark, texts):
    return [
        row.matches
        for row in sorted(scan_licenses(documents(spark, enumerate(texts))).collect())
    ]


def test_detects_every_template_at_correct_offsets(spark):
    prefix = f"{generate_text(Random(1), 50)} Ж😀\n"
    texts = [
        f"{prefix}{template.text.upper()}\n{generate_text(Random(2), 50)}"
        for template in STANDARD_TEMPLATES
    ]
    for template, text, (match,) in zip(
        STANDARD_TEMPLATES, texts, matches(spark, texts)
    ):
        assert (match.license, match.coverage) == (template.license, 1.0)
        assert text[match.start : match.stop] == template.text.upper().rstrip(".")


def test_handles_modified_repeated_and_misleading_license_text(spark):
    # The modified license texts are synthetic.
    cases = {
        MIT.replace("free of charge,", "").replace(
            "any person", "any living person or firm"
        ): ["MIT"],
        f"{MIT} {MIT} All rights reserved.": [
            "MIT",
            "MIT",
            "LicenseRef-All-Rights-Reserved",
        ],
        f"{generate_text(Random(1), 200_000)} Licensed under the MIT license": ["MIT"],
        "Released under the XYZ License.": [],
        "Reserved rights all.": [],
        " ".join(sorted(MIT.split())): [],
        MIT[: len(MIT) // 2]: [],
    }
    results = matches(spark, cases)
    assert [
        [match.license for match in doc_matches] for doc_matches in results
    ] == list(cases.values())
    assert 0.9 < results[0][0].coverage < 1 and results[2][0].coverage == 0.8


def test_detects_adjacent_notices_with_separate_spans(spark):
    pairs = list(product(STANDARD_TEMPLATES, repeat=2))
    texts = [f"{first.text}\n{second.text}" for first, second in pairs]
    for pair, text, doc_matches in zip(
        pairs, texts, matches(spark, texts), strict=True
    ):
        sorted_matches = sorted(doc_matches, key=lambda match: match.start)
        assert [
            (match.license, match.coverage, text[match.start : match.stop])
            for match in sorted_matches
        ] == [(template.license, 1.0, template.text.rstrip(".")) for template in pair]


def test_edge_case_rows_have_no_license_and_keep_input_columns(spark):
    input_df = documents(spark, with_edge_case_rows(["a", "b", "c"]))
    scanned_df = scan_licenses(input_df)
    assert to_multiset(scanned_df.drop("matches")) == to_multiset(
        (*row, None, 0.0) for row in input_df.collect()
    )
    assert scan_licenses(documents(spark, [])).collect() == []


def test_patience_align_matches_repeated_words_between_anchors():
    assert patience_align(list("xaxybx"), list("xaxbx")) == [
        (0, 0),
        (1, 1),
        (2, 2),
        (4, 3),
        (5, 4),
    ]


@pytest.mark.parametrize("seed", range(20))
def test_patience_align_finds_longest_common_subsequence_of_unique_words(seed):
    words = Random(seed).sample(range(10), 8)
    lcs_length = max(
        size
        for size in range(9)
        for subsequence in combinations(words, size)
        if list(subsequence) == sorted(subsequence)
    )
    pairs = patience_align(words, list(range(10)))
    assert len(pairs) == lcs_length
    assert all(words[i] == j for i, j in pairs) and all(
        a[1] < b[1] for a, b in pairwise(pairs)
    )
