"""Recommend products to a shop based on what similar shops stock, without pairwise comparisons.

Shops are bucketed into cohorts by several MinHash functions. For each hash function, two shops share
a cohort with probability equal to the Jaccard similarity of their assortments. The cost is one pass
over the listings per hash function, regardless of cohort size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.randomness import DEFAULT_SEED
from tallyhouse.operators.joins import join_null_safe
from tallyhouse.operators.ordered import row_number, scan
from tallyhouse.operators.ranking import top_per_group
from tallyhouse.plans.inventory.series import SERIES_KEY, filter_valid_counts
from tallyhouse.schemas import STOCK_COUNTS
from tallyhouse.sources.scratch import stage
from tallyhouse.sources.tables import read_table

HOLDOUT_DAYS = 180
NUM_COHORT_SPLITS = 24

# Pseudo-count added to each cohort's size, so that very small cohorts do not produce high scores.
SHARE_SMOOTHING = 3

# The whole chain is also a cohort, down-weighted because it is a much weaker signal than similar shops.
CHAIN_COHORT_ID = 0
CHAIN_WEIGHT = 0.25


def recommend_products(
    listings: DataFrame, k: int = 5, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return the top ``k`` products each shop does not stock, given ``shop_id`` and ``product_name`` rows.

    A product's score is the highest share of shops stocking it in any of the shop's cohorts. Candidate pruning
    keeps the ranking exact: a shop with ``n`` products lacks at least ``k`` of a cohort's top ``n + k``, so no
    lower-ranked product can reach the top ``k`` through that cohort.
    """
    listings = stage(listings.select(*SERIES_KEY).distinct())
    minhash_exprs = [
        f"min(xxhash64({seed}, {hash_index}, product_name))"
        for hash_index in range(NUM_COHORT_SPLITS)
    ]
    memberships = stage(
        listings.groupBy("shop_id")
        .agg(
            F.count("*").alias("names"),
            F.expr(f"array({CHAIN_COHORT_ID}L, {', '.join(minhash_exprs)}) AS cohorts"),
        )
        .select("shop_id", "names", F.explode("cohorts").alias("cohort"))
    )
    product_counts = stage(
        memberships.join(listings, "shop_id").groupBy("cohort", "product_name").count()
    )
    ranked_products = scan(
        product_counts,
        ["cohort"],
        [F.negative("count"), "product_name"],
        rank=row_number(),
    )

    cohort_sizes = (
        memberships.groupBy("cohort")
        .agg(F.count("*").alias("shops"))
        .filter("shops > 1")
    )
    eligible_memberships = join_null_safe(memberships, cohort_sizes, ["cohort"])
    scores = (
        eligible_memberships.withColumn(
            "rank", F.expr(f"explode(sequence(1, names + {k}))")
        )
        .transform(join_null_safe, ranked_products, ["cohort", "rank"])
        .groupBy(*SERIES_KEY)
        .agg(
            F.expr(
                f"max(IF(cohort = {CHAIN_COHORT_ID}, {CHAIN_WEIGHT}D, 1) * count / (shops + {SHARE_SMOOTHING})) AS score"
            )
        )
        .join(listings, SERIES_KEY, "left_anti")
    )
    top_k = top_per_group(
        scores, ["shop_id"], [F.desc("score"), "product_name"], k, rank_as="place"
    )
    return top_k.select("shop_id", "place", "product_name", "score")


def recommend_assortment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five new products per shop, holding out the latest 180 days of stock counts."""
    counts = filter_valid_counts(read_table(spark, data_dir, STOCK_COUNTS))
    max_date = counts.agg(F.max("revizion_date")).scalar()
    return recommend_products(
        counts.filter(F.datediff(max_date, "revizion_date") >= HOLDOUT_DAYS)
    )
