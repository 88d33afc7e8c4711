"""Approximate nearest neighbour search using a permutation index.

Nearby vectors rank a set of pivots by distance in nearly the same order. Each vector is therefore
represented by its ordered nearest pivots and added, with the pivot's rank, to each pivot's posting list.
A query reads only the posting lists of its own nearest pivots, ranks candidates by Spearman's footrule,
and reranks the top candidates by exact distance (Amato et al., "MI-File", 2014).

The index is hash-partitioned by id into shards of bounded size, so no pivot or cluster can cause skew.
Queries are replicated to every shard in blocks of bounded size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from tallyhouse.llm.frames import stage_and_clean_shuffle
from tallyhouse.llm.words import RaggedArray, sizes_to_bounds

SHARD_VECTORS = 4096
BLOCK_QUERIES = 4096

_SEARCH_RESULT_SCHEMA = (
    "query_id bigint, query_hash bigint, vec_id bigint, score double"
)


@dataclass(frozen=True)
class PermutationIndex:
    """An index whose ``entries`` hold each ``vec_id``, its ``vector`` and its ``permutation`` of ``pivots``."""

    pivots: np.ndarray
    prefix: int
    entries: DataFrame

    @classmethod
    def build(
        cls, embeddings: DataFrame, num_pivots: int = 512, prefix: int = 64
    ) -> PermutationIndex:
        """Index each ``embedding`` by its ``prefix`` nearest pivots, out of ``num_pivots`` sampled by hash.

        A row is dropped if its ``vec_id`` or vector is null, or if the vector is zero, contains a null or
        non-finite value, or does not have the most common dimension. Rows are deduplicated and other
        columns are ignored. Empty input produces an index that returns no results.
        """
        vectors_df = filter_valid_vectors(embeddings)
        most_common = (
            vectors_df.groupBy(F.size("vector").alias("length"))
            .count()
            .orderBy(F.desc("count"), "length")
            .first()
        )
        dimensions = most_common.length if most_common else 1
        vectors_df = vectors_df.filter(F.size("vector") == dimensions).distinct()
        sample = (
            vectors_df.orderBy(F.xxhash64("vec_id", "vector"))
            .limit(num_pivots)
            .collect()
        )
        pivots = np.unique(np.array([row.vector for row in sample] or [[1.0]]), axis=0)
        prefix = min(prefix, len(pivots))
        return cls(
            pivots,
            prefix,
            stage_and_clean_shuffle(
                vectors_df.withColumn("permutation", _pivot_permutation(pivots, prefix))
            ),
        )

    def search(
        self, queries: DataFrame, k: int = 10, first_batch: int = 128
    ) -> DataFrame:
        """Return each query's approximate top ``k`` as ``query_id``, ``rank``, ``vec_id`` and ``score``.

        The score is the Euclidean distance in double precision. Ties are broken by the lower id, and a
        query's own id is excluded. Queries are filtered as in ``build``. The candidate count is adaptive:
        each shard reranks its top ``first_batch`` candidates by footrule, then keeps doubling the count
        until the new candidates no longer change the top ``k``.
        """
        queries = (
            filter_valid_vectors(queries)
            .filter(F.size("vector") == self.pivots.shape[1])
            .distinct()
        )
        queries = stage_and_clean_shuffle(
            queries.withColumn(
                "permutation", _pivot_permutation(self.pivots, self.prefix)
            )
        )
        num_shards = max(1, math.ceil(self.entries.count() / SHARD_VECTORS))
        num_blocks = max(1, math.ceil(queries.count() / BLOCK_QUERIES))
        num_pivots, prefix = len(self.pivots), self.prefix

        def partition_and_replicate(
            df: DataFrame,
            partition_col: str,
            num_partitions: int,
            replica_col: str,
            num_replicas: int,
        ) -> GroupedData:
            df = df.withColumn("hash", F.xxhash64("vec_id", "vector"))
            df = df.withColumn(
                partition_col, F.pmod("hash", F.lit(num_partitions)).cast("int")
            )
            df = df.withColumn(
                replica_col, F.expr(f"explode(sequence(0, {num_replicas - 1}))")
            )
            return df.groupBy("shard", "block")

        def search_shard(entries: pa.Table, query_block: pa.Table) -> pa.Table:
            return _search_shard(
                entries, query_block, num_pivots, prefix, k, max(first_batch, 2 * k)
            )

        candidates_df = (
            partition_and_replicate(
                self.entries, "shard", num_shards, "block", num_blocks
            )
            .cogroup(
                partition_and_replicate(
                    queries, "block", num_blocks, "shard", num_shards
                )
            )
            .applyInArrow(search_shard, _SEARCH_RESULT_SCHEMA)
        )
        rank = F.row_number().over(
            Window.partitionBy("query_id", "query_hash").orderBy("score", "vec_id")
        )
        return candidates_df.select(
            "query_id", rank.alias("rank"), "vec_id", "score"
        ).filter(F.col("rank") <= k)

    def recall(self, queries: DataFrame, k: int = 10) -> float:
        """Return the recall@k of ``search``, using an exhaustive rerank of all vectors as ground truth."""
        exact_df = stage_and_clean_shuffle(self.search(queries, k, first_batch=1 << 62))
        hits_df = exact_df.join(
            self.search(queries, k), ["query_id", "vec_id"], "left_semi"
        )
        return hits_df.count() / exact_df.count() if not exact_df.isEmpty() else 1.0


def filter_valid_vectors(embeddings: DataFrame) -> DataFrame:
    """Return ``vec_id`` and ``vector`` for rows with a non-null id and a finite, non-zero vector."""
    is_float = dict(embeddings.dtypes)["embedding"] == "array<float>"
    vector = F.col("embedding").cast("array<float>" if is_float else "array<double>")
    # Spark sorts NaN above infinity. array_contains returns null if the value is absent and the array has a null.
    max_abs = F.greatest(F.abs(F.array_max(vector)), F.abs(F.array_min(vector)))
    is_valid = (
        (max_abs > 0) & (max_abs < math.inf) & ~F.array_contains(vector, math.inf)
    )
    valid_df = embeddings.filter(is_valid & F.isnotnull("vec_id"))
    return valid_df.select(F.col("vec_id").cast("bigint"), vector.alias("vector"))


def _to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    return lists.flatten().to_numpy().reshape(len(lists), -1)


def _pivot_permutation(pivots: np.ndarray, prefix: int) -> Column:
    def find_nearest_pivots(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        half_squared_norms = (pivots**2).sum(axis=1) / 2
        for batch in batches:
            for start in range(0, len(batch), 1024):
                vectors = _to_matrix(batch[start : start + 1024])
                nearest = np.argsort(half_squared_norms - vectors @ pivots.T, axis=1)[
                    :, :prefix
                ].astype(np.int32)
                yield RaggedArray(
                    nearest.ravel(), np.arange(len(vectors) + 1) * prefix
                ).to_lists()

    return F.arrow_udf(find_nearest_pivots, "array<int>")("vector")


class InvertedIndex:
    """Per-pivot posting lists of the vectors whose prefix contains the pivot, with its rank in each."""

    def __init__(self, permutations: np.ndarray, num_pivots: int):
        self._count, self._prefix = permutations.shape
        bounds = sizes_to_bounds(
            np.bincount(permutations.ravel(), minlength=num_pivots)
        )
        rows, ranks = np.divmod(
            np.argsort(permutations.ravel(), kind="stable"), self._prefix
        )
        self._rows = list(RaggedArray(rows, bounds))
        self._places = list(RaggedArray(ranks.astype(float), bounds))
        self._sizes = np.diff(bounds)

    def footrule(self, permutation: np.ndarray) -> np.ndarray:
        """Return Spearman's footrule distance to each vector: the sum of absolute pivot rank differences.

        All pivots outside the prefix share the same rank.
        """
        pivots = permutation.tolist()
        prefix = self._prefix
        rows = np.concatenate([self._rows[pivot] for pivot in pivots])
        ranks = np.concatenate([self._places[pivot] for pivot in pivots])
        max_ranks = np.maximum(
            ranks, np.repeat(np.arange(float(prefix)), self._sizes[permutation])
        )
        return prefix * (prefix + 1) - 2 * np.bincount(
            rows, prefix - max_ranks, self._count
        ).astype(np.int64)


def _search_shard(
    entries: pa.Table,
    queries: pa.Table,
    num_pivots: int,
    prefix: int,
    k: int,
    first_batch: int,
) -> pa.Table:
    query_indices, neighbour_ids, scores = [], [], []
    if len(entries) and len(queries):
        ids = entries["vec_id"].to_numpy()
        vectors = _to_matrix(entries["vector"]).astype(np.float64)
        inverted_index = InvertedIndex(_to_matrix(entries["permutation"]), num_pivots)
        query_rows = zip(
            queries["vec_id"].to_numpy(),
            _to_matrix(queries["vector"]),
            _to_matrix(queries["permutation"]),
        )
        for query_index, (query_id, query, permutation) in enumerate(query_rows):
            footrule = inverted_index.footrule(permutation)
            candidates = np.argsort(footrule)
            candidates = candidates[ids[candidates] != query_id]
            nearest, distances = _rerank(
                query, vectors, ids, candidates, footrule[candidates], k, first_batch
            )
            query_indices += [query_index] * len(nearest)
            neighbour_ids += ids[nearest].tolist()
            scores += distances.tolist()
    query_indices = pa.array(query_indices, pa.int64())
    return pa.table(
        {
            "query_id": queries["vec_id"].take(query_indices),
            "query_hash": queries["hash"].take(query_indices),
            "vec_id": pa.array(neighbour_ids, pa.int64()),
            "score": pa.array(scores, pa.float64()),
        }
    )


def _rerank(
    query: np.ndarray,
    vectors: np.ndarray,
    ids: np.ndarray,
    candidates: np.ndarray,
    footrule: np.ndarray,
    k: int,
    first_batch: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Rerank ``candidates`` by exact distance in growing batches until the top ``k`` stops changing.

    Candidates with equal footrule distance are always in the same batch.
    """
    nearest = candidates[:0]
    distances = np.empty(0)
    num_scored = 0
    while num_scored < len(candidates):
        stop = footrule.searchsorted(
            footrule[min(max(2 * num_scored, first_batch), len(candidates)) - 1],
            "right",
        )
        rows = np.concatenate([nearest, candidates[num_scored:stop]])
        distances = np.concatenate(
            [
                distances,
                np.linalg.norm(vectors[candidates[num_scored:stop]] - query, axis=1),
            ]
        )
        top_k = np.lexsort((ids[rows], distances))[:k]
        has_converged = top_k.max() < len(nearest)
        nearest = rows[top_k]
        distances = distances[top_k]
        num_scored = stop
        if has_converged:
            break
    return nearest, distances
