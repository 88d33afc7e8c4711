"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the input table directory.
Every stage except the last preserves its input columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.frames import read_corpus_table, stage_and_clean_shuffle
from tallyhouse.llm.jaccard import JaccardJoin, SimilarityConfig
from tallyhouse.llm.packing import pack_pieces
from tallyhouse.llm.queries import (
    QUALITY_THRESHOLD,
    MAX_SEQUENCE_TOKENS,
    train_quality_model,
    build_training_pieces,
)
from tallyhouse.llm.substrings import remove_repeats
from tallyhouse.sources.scratch import for_the_caller, staging

NEAR_DUPLICATE_SIMILARITY = SimilarityConfig(shingle_words=5, percent=80)
MIN_REPEATED_WORDS = 50


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that meet the quality threshold, or all documents if there are no labels.

    Null and empty texts are scored like any other. Duplicate rows are kept or dropped together.
    """
    return docs.filter(train_quality_model(docs, sf_dir).score() >= QUALITY_THRESHOLD)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate exact and near duplicates, keeping the row with the lowest id in each group.

    Null texts and texts with no words are never treated as duplicates.
    """
    return JaccardJoin(docs, NEAR_DUPLICATE_SIMILARITY).deduplicated()


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated passages of 50 or more words and update ``n_chars``.

    Documents with all their words removed are dropped. Documents with nothing removed, including null
    and empty ones, are returned unchanged.
    """
    rows_df = docs.select("doc_id", "text", F.struct("*").alias("row"))
    deduped_df = remove_repeats(rows_df, MIN_REPEATED_WORDS).filter(
        "n_removed = 0 OR n_removed < n_words"
    )
    row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        row = row.withField(
            "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
        )
    row = F.when(F.col("n_removed") > 0, row).otherwise(F.col("row"))
    return deduped_df.select(row.alias("row")).select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document piece with its token ids and its position in a packed training sequence.

    A null or empty text yields a single piece containing only the end token.
    """
    return pack_pieces(build_training_pieces(docs), MAX_SEQUENCE_TOKENS)


STAGES = [
    ("quality_classifier", drop_low_quality),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output as Parquet."""
    return _run_stages(spark, sf_dir, STAGES)


def _run_stages(spark: SparkSession, sf_dir: str, stages: list) -> DataFrame:
    """Run the stages recursively and return the last stage's materialized output.

    A stage's staged input and intermediate data are deleted once its output is written.
    """
    if not stages:
        return read_corpus_table(spark, sf_dir, "documents")
    *upstream_stages, (_, stage) = stages
    with staging():
        result_df = stage(spark, _run_stages(spark, sf_dir, upstream_stages), sf_dir)
        with for_the_caller():
            return stage_and_clean_shuffle(result_df)
