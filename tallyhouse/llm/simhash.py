"""SimHash fingerprinting and near-duplicate search within a Hamming radius.

Each term adds its weight to, or subtracts it from, each of 64 bit positions according to its hash
(Charikar, 2002). The search splits the bits into blocks. Two fingerprints within the radius differ in at
most ``radius`` blocks, so they collide in a table keyed on the remaining blocks (Manku et al.,
"Detecting Near-Duplicates for Web Crawling", 2007). The paper's permutations only move the key blocks to
the front, so this implementation uses bit masks instead, and a Spark shuffle replaces the sorted tables.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.frames import apply_batch_udf, stage_and_clean_shuffle
from tallyhouse.llm.words import TextBatch
from tallyhouse.operators.components import with_component
from tallyhouse.operators.joins import join_null_safe, union_all

FINGERPRINT_BITS = 64

# Buckets with more fingerprints than this are split further, using bits not already in their key.
BUCKET_FINGERPRINTS = 1024

_BIT_VOTES_BY_BYTE = 2.0 * (np.arange(256)[:, None] >> np.arange(8) & 1) - 1


def fingerprint(text: Column | str = "text", shingle_words: int = 2) -> Column:
    """Return the SimHash of the full text as a signed 64-bit integer, or 0 if it is null or has no words.

    Terms are ASCII-lowercased shingles of ``shingle_words`` words; a shorter text forms a single shingle.
    Each term has weight 1 + ln(term frequency). Ties produce a 0 bit.
    """

    def compute_simhash(texts: TextBatch) -> pa.Array:
        terms, term_counts = texts.lower().words().shingles(shingle_words)
        # Integer-valued weights sum exactly, regardless of order.
        weights = np.rint(16 + 16 * np.log(term_counts))
        bin_offsets = np.repeat(256 * np.arange(len(texts)), terms.sizes)
        votes = [
            np.bincount(bin_offsets + byte, weights, 256 * len(texts)).reshape(-1, 256)
            @ _BIT_VOTES_BY_BYTE
            for byte in terms.values.view(np.uint8).reshape(-1, 8).T
        ]
        return pa.array(
            np.packbits(np.hstack(votes) > 0, bitorder="little").view("<i8")
        )

    return apply_batch_udf(compute_simhash, "bigint", text)


def hamming_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching bits: 1 for identical texts and about 0.5 for unrelated ones."""
    return 1 - F.bit_count(left.bitwiseXOR(right)) / FINGERPRINT_BITS


def find_near_fingerprints(rows: DataFrame, radius: int = 3) -> DataFrame:
    """Return each distinct ``fingerprint`` that has neighbours within ``radius`` bits, listed in ``near``.

    Nulls are dropped and fingerprints are deduplicated, so the radius bounds the length of ``near``
    (43,744 at radius 3). Empty input gives empty output, and other columns are ignored.
    """
    if not 0 <= radius < FINGERPRINT_BITS:
        raise ValueError(f"the radius runs from 0 to {FINGERPRINT_BITS - 1}")
    fingerprints = stage_and_clean_shuffle(
        rows.select("fingerprint").dropna().distinct()
    )
    masks = build_table_masks(
        0, _choose_block_count(fingerprints.count(), radius), radius
    )
    entries = fingerprints.select(
        "fingerprint", F.explode(_mask_array(masks)).alias("mask")
    )

    buckets = []
    while True:
        entries = entries.withColumn(
            "key", F.col("fingerprint").bitwiseAND(F.col("mask"))
        )
        bucket_sizes = entries.groupBy("mask", "key").count().filter("count > 1")
        candidates = stage_and_clean_shuffle(
            join_null_safe(entries, bucket_sizes, ["mask", "key"])
        )
        needs_split = (F.col("count") > BUCKET_FINGERPRINTS) & (
            F.bit_count("mask") < FINGERPRINT_BITS - radius
        )
        buckets.append(candidates.filter(~needs_split))
        skewed_masks = [
            row.mask
            for row in candidates.filter(needs_split)
            .select("mask")
            .distinct()
            .collect()
        ]
        if not skewed_masks:
            break
        refined_masks = [
            (mask, refined)
            for mask in skewed_masks
            for refined in build_table_masks(mask, radius + 1, radius)
        ]
        refined_masks = rows.sparkSession.createDataFrame(
            refined_masks, "mask bigint, finer bigint"
        )
        entries = candidates.filter(needs_split).join(
            F.broadcast(refined_masks), "mask"
        )
        entries = entries.select("fingerprint", F.col("finer").alias("mask")).distinct()

    def is_within_radius(other: Column) -> Column:
        return F.bit_count(other.bitwiseXOR(F.col("fingerprint"))).between(1, radius)

    return (
        union_all(buckets)
        .groupBy("mask", "key")
        .agg(F.collect_set("fingerprint").alias("members"))
        .select(F.explode("members").alias("fingerprint"), "members")
        .select("fingerprint", F.filter("members", is_within_radius).alias("near"))
        .groupBy("fingerprint")
        .agg(
            F.sort_array(F.array_distinct(F.flatten(F.collect_list("near")))).alias(
                "near"
            )
        )
        .filter(F.size("near") > 0)
    )


def cluster_near_duplicates(documents: DataFrame, radius: int = 3) -> DataFrame:
    """Cluster near-duplicates, returning ``doc_id``, ``fingerprint`` and ``class_id`` for each input row.

    Clusters are connected components of fingerprints within ``radius`` bits. ``class_id`` is the cluster's
    lowest ``doc_id``, or null if all its ids are null. Null texts and texts with no words share a cluster,
    as do duplicate rows. Empty input gives empty output, and other columns are ignored.
    """
    fingerprints = stage_and_clean_shuffle(
        documents.select("doc_id", fingerprint().alias("fingerprint"))
    )
    edges = find_near_fingerprints(fingerprints, radius).select(
        "fingerprint", F.explode("near")
    )
    fingerprints = with_component(fingerprints, "fingerprint", edges)
    clusters = fingerprints.groupBy("component").agg(F.min("doc_id").alias("class_id"))
    return join_null_safe(fingerprints, clusters, ["component"]).drop("component")


def build_table_masks(base_mask: int, num_blocks: int, radius: int) -> list[int]:
    """Return one signed 64-bit key mask per table.

    The bits outside ``base_mask`` are split into ``num_blocks`` blocks. Each mask is ``base_mask`` plus
    one combination of ``num_blocks - radius`` blocks.
    """
    free_bits = [bit for bit in range(FINGERPRINT_BITS) if not base_mask >> bit & 1]
    block_masks = [
        sum(1 << bit for bit in block.tolist())
        for block in np.array_split(free_bits, num_blocks)
    ]
    masks = (
        base_mask | sum(key_blocks)
        for key_blocks in combinations(block_masks, num_blocks - radius)
    )
    return [
        (mask + 2 ** (FINGERPRINT_BITS - 1)) % 2**FINGERPRINT_BITS
        - 2 ** (FINGERPRINT_BITS - 1)
        for mask in masks
    ]


def _choose_block_count(num_fingerprints: int, radius: int) -> int:
    """Return the smallest block count (and so the fewest tables) that keeps random key collisions rare."""
    block_counts = range(radius + 1, min(radius + 5, FINGERPRINT_BITS) + 1)
    min_key_bits = num_fingerprints.bit_length() + 4
    return next(
        (
            n
            for n in block_counts
            if FINGERPRINT_BITS * (n - radius) // n >= min_key_bits
        ),
        block_counts[-1],
    )


def _mask_array(masks: list[int]) -> Column:
    return F.array(*[F.lit(mask).cast("bigint") for mask in masks])
