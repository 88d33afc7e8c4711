"""Suggest corrections for unknown product names in lookups using fuzzy matching."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.names import clean_name
from tallyhouse.operators.near_text import EDIT_KEY_COLUMNS, with_edit_keys
from tallyhouse.plans.lookups.replies import parse_lookups
from tallyhouse.plans.quality.names import count_product_names
from tallyhouse.schemas import REQUESTS, STOCK_COUNTS
from tallyhouse.sources.scratch import stage
from tallyhouse.sources.tables import read_tables


def suggest_names(requests: DataFrame, counts: DataFrame) -> DataFrame:
    """For each unknown requested name, return the closest known name within edit distance 1.

    Names are cleaned and lowercased before comparison. Ties go to the name with the most stock counts.
    """
    known_names = stage(
        count_product_names(counts).withColumn(
            "form", F.lower(clean_name("product_name"))
        )
    )
    unknown_names = (
        parse_lookups(requests)
        .select(F.explode("names").alias("asked_name"))
        .filter("asked_name != ''")
        .groupBy("asked_name")
        .agg(F.count("*").alias("requests"))
        .join(known_names, F.expr("asked_name = product_name"), "left_anti")
        .withColumn("form", F.lower(clean_name("asked_name")))
    )
    best_match_per_key = (
        _build_match_keys(known_names, near=known_names)
        .groupBy(*EDIT_KEY_COLUMNS)
        .agg(
            F.expr(
                "min(struct(int(edit_at >= 0) AS edits, -count_rows, product_name)) AS match"
            )
        )
    )
    # A name more than one character longer than the longest known name cannot be within one edit.
    max_length = known_names.agg(F.max(F.length("form")) + 1).scalar()
    return (
        _build_match_keys(
            unknown_names, near=unknown_names.filter(F.length("form") <= max_length)
        )
        .join(best_match_per_key, EDIT_KEY_COLUMNS, "left")
        .groupBy("asked_name", "requests")
        .agg(
            F.expr("min(match).product_name AS suggestion"),
            F.expr("min(match).edits AS edits"),
        )
    )


def _build_match_keys(exact: DataFrame, near: DataFrame) -> DataFrame:
    """Union exact-match keys (edit position -1) for ``exact`` with the edit keys of ``near``."""
    exact_keys = exact.withColumns({"edit_at": F.lit(-1), "edit_rest": F.col("form")})
    return exact_keys.unionByName(with_edit_keys(near, "form"))


def lookup_name_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the most likely known product name for each unknown requested name."""
    return suggest_names(*read_tables(spark, data_dir, REQUESTS, STOCK_COUNTS))
