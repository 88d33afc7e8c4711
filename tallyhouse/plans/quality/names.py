"""Detect near-duplicate product names, which the marts treat as different products."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.names import plain_name
from tallyhouse.functions.nulls import not_null
from tallyhouse.operators.components import build_shared_key_edges, with_component
from tallyhouse.operators.joins import join_null_safe
from tallyhouse.operators.near_text import EDIT_KEY_COLUMNS, with_edit_keys
from tallyhouse.schemas import STOCK_COUNTS
from tallyhouse.sources.scratch import stage
from tallyhouse.sources.tables import read_table

# Below this length, a one-character difference is more likely a different word than a typo.
MIN_TYPO_LENGTH = 6


def count_product_names(stock_counts: DataFrame) -> DataFrame:
    """Count the stock count rows for each non-null ``product_name`` as ``count_rows``."""
    non_null_df = stock_counts.filter(not_null("product_name"))
    return non_null_df.groupBy("product_name").agg(F.count("*").alias("count_rows"))


def map_spelling_variants(stock_counts: DataFrame) -> DataFrame:
    """Map names that differ only in case, whitespace or Unicode form to their most frequent spelling."""
    names = stage(
        count_product_names(stock_counts).withColumn(
            "plain_name", plain_name("product_name")
        )
    )
    names = names.filter("plain_name != ''")
    groups = names.groupBy("plain_name").agg(
        F.count("*").alias("spellings"), _canonical_name()
    )
    return join_null_safe(names, groups, ["plain_name"]).select(
        "product_name", "plain_name", "count_rows", "spellings", "main_name"
    )


def cluster_typos(stock_counts: DataFrame) -> DataFrame:
    """Cluster names into connected components linked by single edits, ignoring case and spaces."""
    normalized_name = F.lower(F.translate("product_name", " ", ""))
    names = stage(
        count_product_names(stock_counts).withColumn("form", normalized_name)
    ).filter("form != ''")
    eligible_names = names.select("form").filter(F.length("form") >= MIN_TYPO_LENGTH)
    edges = build_shared_key_edges(
        with_edit_keys(eligible_names, "form"), "form", *EDIT_KEY_COLUMNS
    )
    members = with_component(names, "form", edges)
    clusters = members.groupBy("component").agg(
        _canonical_name(),
        F.count("*").alias("cluster_names"),
        F.sum("count_rows").alias("cluster_rows"),
    )
    return join_null_safe(members, clusters, ["component"]).select(
        "product_name", "main_name", "cluster_names", "cluster_rows"
    )


def _canonical_name() -> Column:
    """Return an aggregate that picks the group's most frequent name, breaking ties by code point order."""
    return F.expr("min(struct(-count_rows, product_name)).product_name AS main_name")


def product_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product name with its normalized form and canonical spelling."""
    return map_spelling_variants(read_table(spark, data_dir, STOCK_COUNTS))


def product_name_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product name with the canonical spelling and size of its typo cluster."""
    return cluster_typos(read_table(spark, data_dir, STOCK_COUNTS))
