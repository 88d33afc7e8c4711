from __future__ import annotations

import math

import numpy as np
import pytest

from tallyhouse.llm import neighbours
from tallyhouse.llm.neighbours import InvertedIndex, PermutationIndex
from tests.support import to_multiset, create_df

EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<float>, vector string, score string"


@pytest.mark.parametrize("crowded_share", [0, 1 / 3])
def test_search_has_high_recall_and_exact_scores(spark, monkeypatch, crowded_share):
    monkeypatch.setattr(neighbours, "SHARD_VECTORS", 2000)
    monkeypatch.setattr(neighbours, "BLOCK_QUERIES", 25)
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(4000, 48))
    in_dense_cluster = rng.random(len(vectors)) < crowded_share
    vectors[in_dense_cluster] = 1 + 0.01 * vectors[in_dense_cluster]
    vectors = vectors.astype(np.float32).astype(float)
    embeddings_df = create_df(spark, EMBEDDINGS_SCHEMA, enumerate(vectors.tolist()))
    index = PermutationIndex.build(embeddings_df)
    queries_df = embeddings_df.filter("vec_id % 100 = 0")
    results = sorted(index.search(queries_df).collect())

    hits = 0
    for query_id in range(0, len(vectors), 100):
        distances = np.linalg.norm(vectors - vectors[query_id], axis=1)
        _, ranks, ids, scores = zip(
            *[row for row in results if row.query_id == query_id]
        )
        assert ranks == tuple(range(1, 11))
        assert (
            list(scores)
            == sorted(scores)
            == pytest.approx(distances[list(ids)], rel=1e-12)
        )
        hits += len(set(ids) & set(np.argsort(distances)[1:11]))
    assert hits / len(results) >= 0.9
    assert index.recall(queries_df) == hits / len(results)


def test_search_ignores_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    invalid_vectors = [
        None,
        [],
        [0, 0],
        [None, 1],
        [math.nan, 1],
        [1, math.inf],
        [-math.inf, 1],
        [1, 1, 1],
    ]
    valid_rows = [(0, [1, 0]), (3, [1, 3]), (2, [1, -3]), (2, [1, -3]), (9, [1, 0])]
    embeddings_df = create_df(
        spark,
        EMBEDDINGS_SCHEMA,
        [*valid_rows, (None, [1, 0]), *enumerate(invalid_vectors, 10)],
    )
    result_df = PermutationIndex.build(embeddings_df).search(
        embeddings_df.filter("vec_id = 0 OR vec_id >= 10")
    )
    assert to_multiset(result_df) == to_multiset(
        [(0, 1, 9, 0.0), (0, 2, 2, 3.0), (0, 3, 3, 3.0)]
    )


def test_empty_input_returns_no_rows(spark):
    empty_df = create_df(spark, EMBEDDINGS_SCHEMA)
    assert PermutationIndex.build(empty_df).search(empty_df).isEmpty()


def test_inverted_index_computes_footrule_distance():
    rng = np.random.default_rng(2)
    permutations = np.array([rng.permutation(12) for _ in range(30)])
    positions = np.minimum(np.argsort(permutations), 5)
    distances = InvertedIndex(permutations[:, :5], 12).footrule(permutations[0, :5])
    assert distances.tolist() == np.abs(positions - positions[0]).sum(axis=1).tolist()
