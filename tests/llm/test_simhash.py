from __future__ import annotations

import math
from itertools import combinations
from random import Random

import pyarrow as pa
import pytest

from tallyhouse.llm import simhash
from tallyhouse.llm.simhash import cluster_near_duplicates, find_near_fingerprints
from tallyhouse.llm.words import TextBatch
from tests.llm.corpora import (
    documents,
    apply_random_edits,
    generate_text,
    with_edge_case_rows,
)
from tests.support import to_multiset, create_df, reference_connected_components


def to_signed_int64(bits):
    return bits - (bits >> 63 << 64)


def distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


def reference_fingerprint(text):
    terms, term_counts = (
        TextBatch.of(pa.array([text or ""])).lower().words().shingles(2)
    )
    weighted_terms = [
        (int(term), round(16 + 16 * math.log(count)))
        for term, count in zip(terms[0], term_counts)
    ]
    votes = [
        sum(weight if term >> bit & 1 else -weight for term, weight in weighted_terms)
        for bit in range(64)
    ]
    return to_signed_int64(sum((vote > 0) << bit for bit, vote in enumerate(votes)))


def test_fingerprints_and_clusters_match_reference_implementation(spark):
    rng = Random(1)
    originals = [generate_text(rng, num_words) for num_words in (400, 400, 900, 8000)]
    rows = with_edge_case_rows(
        [*originals, *[apply_random_edits(rng, text, 1) for text in originals * 2]]
    )
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    edges = [
        (a, b)
        for a, b in combinations(range(len(rows)), 2)
        if distance(fingerprints[a], fingerprints[b]) <= 3
    ]
    components = reference_connected_components(range(len(rows)), edges)
    assert components[7] == 3 and distance(fingerprints[0], fingerprints[1]) > 16
    assert to_multiset(cluster_near_duplicates(documents(spark, rows))) == to_multiset(
        (rows[n][0], fingerprints[n], rows[components[n]][0]) for n in components
    )


@pytest.mark.parametrize(
    ("radius", "bucket"), [(3, 1024), (3, 40), (6, 1024), (0, 1024)]
)
def test_finds_all_fingerprints_within_hamming_radius(
    spark, monkeypatch, radius, bucket
):
    monkeypatch.setattr(simhash, "BUCKET_FINGERPRINTS", bucket)
    rng = Random(2)
    centres = [0, 2**64 - 1, *[rng.getrandbits(64)] * 4]
    fingerprints = [
        to_signed_int64(
            rng.choice(centres)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randrange(6)))
        )
        for _ in range(400)
    ]
    expected = {
        fp: sorted(
            other for other in set(fingerprints) if 0 < distance(fp, other) <= radius
        )
        for fp in fingerprints
    }
    result_df = find_near_fingerprints(
        create_df(spark, "fingerprint bigint, mask string", zip([*fingerprints, None])),
        radius,
    )
    assert dict(result_df.collect()) == {
        fp: neighbours for fp, neighbours in expected.items() if neighbours
    }


def test_empty_input_returns_empty_result(spark):
    assert cluster_near_duplicates(documents(spark, [])).isEmpty()
