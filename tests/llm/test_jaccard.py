from __future__ import annotations

import math
from itertools import combinations
from random import Random

import numpy as np
import pytest

from tallyhouse.llm import jaccard, parcels
from tallyhouse.llm.jaccard import JaccardJoin, SimilarityConfig, build_parity_sketch
from tests.llm.corpora import (
    documents,
    apply_random_edits,
    generate_text,
    with_edge_case_rows,
)
from tests.support import to_multiset, reference_connected_components


def make_corpus():
    """Build a corpus with a near-duplicate cluster, an edit chain, pairs of varied size and boilerplate."""
    rng = Random(1)
    cluster_text = generate_text(rng, 150)
    edit_chain = [generate_text(rng, 200)]
    boilerplate = generate_text(rng, 60)
    for _ in range(12):
        edit_chain.append(apply_random_edits(rng, edit_chain[-1], 2))
    originals = [
        generate_text(rng, num_words) for num_words in [*range(3, 140, 2), 30_000]
    ]
    return with_edge_case_rows(
        [
            *edit_chain,
            *[
                apply_random_edits(rng, cluster_text, rng.randrange(6))
                for _ in range(90)
            ],
            *originals,
            *[
                f"{text} {generate_text(rng, round(len(text.split()) * rng.uniform(0.05, 0.27)))}"
                for text in originals
            ],
            *[
                f"{boilerplate} {generate_text(rng, rng.randrange(25))}"
                for _ in range(40)
            ],
        ]
    )


def brute_force_jaccard(rows, config):
    """Return each row's shingle set and the (intersection, union) sizes of pairs meeting the threshold."""
    shingle_sets = []
    shingle_size = config.shingle_words
    for _, text in rows:
        words = (text or "").encode().lower().split()
        shingle_sets.append(
            {
                tuple(words[n : n + shingle_size])
                for n in range(max(len(words) - shingle_size + 1, bool(words)))
            }
        )
    overlaps = {
        (a, b): len(shingle_sets[a] & shingle_sets[b])
        for a, b in combinations(range(len(rows)), 2)
    }
    pair_sizes = {
        (a, b): (overlap, len(shingle_sets[a]) + len(shingle_sets[b]) - overlap)
        for (a, b), overlap in overlaps.items()
        if overlap
    }
    return shingle_sets, {
        pair: sizes
        for pair, sizes in pair_sizes.items()
        if 100 * sizes[0] >= config.percent * sizes[1]
    }


@pytest.fixture
def small_tiles(monkeypatch):
    monkeypatch.setattr(jaccard, "TILE_NODES", 8)
    monkeypatch.setattr(parcels, "GATHERED_BYTES", 2000)


@pytest.mark.parametrize(
    "similarity",
    [SimilarityConfig(3, 90), SimilarityConfig(5, 80), SimilarityConfig(1, 40)],
    ids=str,
)
def test_components_and_links_match_brute_force(spark, small_tiles, similarity):
    rows = sorted(make_corpus(), key=lambda row: math.inf if row[0] is None else row[0])
    shingle_sets, links = brute_force_jaccard(rows, similarity)
    roots = reference_connected_components(range(len(rows)), links)
    join = JaccardJoin(documents(spark, rows), similarity)
    assert to_multiset(join.components()) == to_multiset(
        (rows[n][0], len(shingle_sets[n]), rows[roots[n]][0]) for n in roots
    )

    first_index = [
        shingle_sets.index(shingles) if shingles else n
        for n, shingles in enumerate(shingle_sets)
    ]
    assert to_multiset(join.membership()) == to_multiset(
        (rows[n][0], len(shingle_sets[n]), rows[first_index[n]][0]) for n in roots
    )
    assert to_multiset(join.links()) == to_multiset(
        (rows[a][0], rows[b][0], *sizes)
        for (a, b), sizes in links.items()
        if (first_index[a], first_index[b]) == (a, b)
    )
    deduplicated_df = join.deduplicated()
    assert deduplicated_df.columns == documents(spark, []).columns
    assert to_multiset(deduplicated_df, "doc_id", "text") == to_multiset(
        rows[n] for n in set(roots.values())
    )


def test_similarity_threshold_is_inclusive(spark):
    words = [f"w{n}" for n in range(10)]
    rows = [(1, " ".join(words)), (2, " ".join(words[:9])), (3, " ".join(words[2:]))]
    components_df = JaccardJoin(
        documents(spark, rows), SimilarityConfig(1, 90)
    ).components()
    assert to_multiset(components_df) == to_multiset([(1, 10, 1), (2, 9, 1), (3, 8, 3)])


def test_empty_input_returns_no_rows(spark):
    join = JaccardJoin(documents(spark, []))
    assert (
        join.components().isEmpty()
        and join.links().isEmpty()
        and join.deduplicated().isEmpty()
    )


def test_sketch_hamming_distance_never_exceeds_symmetric_difference():
    shingles = np.random.default_rng(1).integers(0, 2**64, 400, np.uint64)
    for shift in range(0, 100, 7):
        sketch_a = build_parity_sketch(shingles[:300], 1024)
        sketch_b = build_parity_sketch(shingles[shift : 300 + shift], 1024)
        assert shift <= np.bitwise_count(sketch_a ^ sketch_b).sum() <= 2 * shift
