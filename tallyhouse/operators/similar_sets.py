"""Exact Jaccard similarity join using prefix and positional filtering.

The filters are from Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection" (2008).
Sets are joined on up to two of their rarest shared items, and a parity sketch prunes most candidates.
Sets are stored as one row per item throughout, so there is no limit on set size.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.joins import join_null_safe
from tallyhouse.operators.ordered import group_sum, row_number, scan
from tallyhouse.sources.scratch import stage

# Sets with the same signature are salted into tiles of about this size, each with its own join key.
SETS_PER_TILE = 1000

# Number of 64-bit words in the parity sketch. Each item that occurs in multiple sets flips one bit.
SKETCH_WORDS = 4


def find_similar_sets(
    set_items_df: DataFrame, threshold: Fraction, min_size: int = 1
) -> DataFrame:
    """Return all pairs of sets with a Jaccard similarity of at least ``threshold``.

    ``set_items_df`` has two columns: a set ID and an item. The result has ``set_a`` < ``set_b``,
    the intersection size ``shared``, and the Jaccard similarity ``ratio``.
    """
    entries = stage(
        _rank_items_by_rarity(set_items_df.toDF("set_id", "item")).filter(
            f"size >= {min_size}"
        )
    )
    items_df = entries.select("set_id", "item")
    overlaps_df = (
        _candidates(entries, threshold)
        .join(items_df.withColumnRenamed("set_id", "small"), "small")
        .join(items_df.withColumnRenamed("set_id", "large"), ["large", "item"])
        .groupBy("small", "large", "sizes")
        .agg(F.count("*").alias("shared"))
    )
    return overlaps_df.filter(
        _meets_threshold_sql("shared", "sizes", threshold)
    ).selectExpr(
        "least(small, large) AS set_a",
        "greatest(small, large) AS set_b",
        "shared",
        "shared / (sizes - shared) AS ratio",
    )


def _meets_threshold_sql(shared: str, size_sum: str, threshold: Fraction) -> str:
    """Build a SQL predicate for Jaccard similarity >= ``threshold`` from the overlap and summed set sizes."""
    numerator, denominator = threshold.as_integer_ratio()
    return f"({shared}) * {numerator + denominator} >= ({size_sum}) * {numerator}"


def _rank_items_by_rarity(set_items_df: DataFrame) -> DataFrame:
    """Rank each set's items rarest first, adding the set ``size`` and inclusive suffix length ``remaining``."""
    set_items_df = set_items_df.distinct()
    frequencies_df = set_items_df.groupBy("item").agg(F.count("*").alias("holders"))
    ranked_df = scan(
        stage(join_null_safe(set_items_df, frequencies_df, ["item"])),
        ["set_id"],
        ["holders", "item"],
        place=row_number(),
        size=group_sum(F.lit(1)),
    )
    return ranked_df.withColumn("remaining", F.expr("size - place + 1")).drop("place")


def _build_prefix_signatures(entries: DataFrame, threshold: Fraction) -> DataFrame:
    """Build join signatures for each prefix item, i.e. any that could be a matching pair's rarest shared item.

    The signature is the item's hash, unless the item is so frequent that it is cheaper to include the
    second shared item too. This avoids pairing sets that share only one frequent item.
    """
    shared_df = entries.filter("holders > 1")
    prefix_df = shared_df.filter(
        _meets_threshold_sql("remaining", "size + remaining", threshold)
    )
    frequency_flags_df = prefix_df.groupBy("item").agg(
        F.expr("count(*) > avg(remaining) AS is_staple")
    )
    prefix_df = join_null_safe(prefix_df, frequency_flags_df, ["item"])
    second_items_df = shared_df.filter(
        _meets_threshold_sql("remaining + 1", "size + remaining + 1", threshold)
    )
    second_items_df = second_items_df.selectExpr(
        "set_id", "item AS second_item", "remaining + 1 AS with_second"
    )
    single_items_df = prefix_df.filter(
        f"NOT is_staple OR {_meets_threshold_sql('1', 'size + 1', threshold)}"
    )
    item_pairs_df = (
        prefix_df.filter("is_staple")
        .join(second_items_df, "set_id")
        .filter("with_second <= remaining")
    )
    return single_items_df.selectExpr(
        "xxhash64(item) AS signature", "set_id", "size", "remaining"
    ).union(
        item_pairs_df.selectExpr(
            "xxhash64(item, second_item)", "set_id", "size", "with_second"
        )
    )


def _sketches(entries: DataFrame) -> DataFrame:
    """Compute the count and parity sketch of each set's items that also occur in other sets."""
    bit_index = f"pmod(xxhash64(item), {64 * SKETCH_WORDS})"
    word_exprs = [
        F.expr(
            f"bit_xor(IF({bit_index} DIV 64 = {n}, shiftleft(1L, int({bit_index} % 64)), 0)) AS word{n}"
        )
        for n in range(SKETCH_WORDS)
    ]
    return (
        entries.filter("holders > 1")
        .groupBy("set_id")
        .agg(F.count("*").alias("sketched"), *word_exprs)
    )


def _candidates(entries: DataFrame, threshold: Fraction) -> DataFrame:
    """Return candidate pairs that share a signature and pass the positional and sketch filters."""
    sketches_df = _sketches(entries)
    set_struct = (
        f"struct(size, set_id, remaining, {', '.join(sketches_df.columns[1:])})"
    )
    large_df = stage(
        _build_prefix_signatures(entries, threshold).join(sketches_df, "set_id")
    )
    small_df = large_df.filter(_meets_threshold_sql("remaining", "2 * size", threshold))
    tile_counts_df = small_df.groupBy("signature").agg(
        F.expr(f"ceil(count(*) / {SETS_PER_TILE}) AS tiles")
    )
    small_df = join_null_safe(small_df, tile_counts_df, ["signature"]).selectExpr(
        "signature", "pmod(xxhash64(set_id), tiles) AS tile", f"{set_struct} AS s"
    )
    large_df = join_null_safe(large_df, tile_counts_df, ["signature"]).selectExpr(
        "signature", "explode(sequence(0, tiles - 1)) AS tile", f"{set_struct} AS l"
    )
    # The Hamming distance between two sketches is a lower bound on the number of unshared items.
    hamming_distance = " + ".join(
        f"bit_count(s.word{n} ^ l.word{n})" for n in range(SKETCH_WORDS)
    )
    max_overlap = f"least(s.remaining, l.remaining, (s.sketched + l.sketched - ({hamming_distance})) DIV 2)"
    return (
        small_df.join(large_df, ["signature", "tile"])
        .filter("(s.size, s.set_id) < (l.size, l.set_id)")
        .filter(_meets_threshold_sql(max_overlap, "s.size + l.size", threshold))
        .selectExpr(
            "s.set_id AS small", "l.set_id AS large", "s.size + l.size AS sizes"
        )
        .distinct()
    )
