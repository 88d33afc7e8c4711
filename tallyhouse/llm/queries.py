"""Queries that run each corpus operator on a data directory with production parameters and compact output."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm import bpe
from tallyhouse.llm.articles import extract_articles
from tallyhouse.llm.frames import read_corpus_table
from tallyhouse.llm.jaccard import JaccardJoin, SimilarityConfig
from tallyhouse.llm.licenses import scan_licenses
from tallyhouse.llm.neighbours import PermutationIndex
from tallyhouse.llm.packing import pack_pieces, tokenize_into_pieces
from tallyhouse.llm.quality import QualityModel, classify, train
from tallyhouse.llm.token_memo import resolve_tokenizer_file
from tallyhouse.llm.tokenizer import ByteLevelTokenizer

MAX_SEQUENCE_TOKENS = 1024
EOS_TOKEN_ID = 2
QUALITY_THRESHOLD = 0.3


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the article from each web page as plain text."""
    return extract_articles(read_corpus_table(spark, data_dir, "pages"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours of each embedding whose id is divisible by 100, excluding itself."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return PermutationIndex.build(embeddings).search(
        embeddings.filter("vec_id % 100 = 0"), k=10
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's best license match, with its coverage and span, and all detected licenses."""
    scanned = scan_licenses(read_corpus_table(spark, data_dir, "documents"))
    best_match = F.get("matches", 0)
    return scanned.select(
        "doc_id",
        "license",
        "coverage",
        best_match["start"].alias("start"),
        best_match["stop"].alias("stop"),
        F.size("matches").alias("n_matches"),
        F.array_join(F.sort_array(F.array_distinct("matches.license")), ",").alias(
            "licenses"
        ),
    )


def similar_document_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with the lowest id in its connected component.

    Documents are linked when the Jaccard similarity of their 3-word shingles is at least 90%.
    """
    documents = read_corpus_table(spark, data_dir, "documents")
    return JaccardJoin(
        documents, SimilarityConfig(shingle_words=3, percent=90)
    ).components()


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token ids and decoded text."""
    vocabulary = bpe.Vocabulary.read(
        resolve_tokenizer_file("byte_bpe_multi_50k.tiktoken", tokenizer_dir)
    )
    documents = read_corpus_table(spark, data_dir, "documents")
    return bpe.round_trip(documents, vocabulary).select(
        "doc_id",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def is_held_out() -> Column:
    """Return a predicate for the 20% holdout set, whose labels are never used for training."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def train_quality_model(documents: DataFrame, data_dir: str) -> QualityModel:
    """Train the quality classifier on the labelled ``documents`` outside the holdout set."""
    labels = read_corpus_table(documents.sparkSession, data_dir, "labels")
    return train(documents, labels.filter(~is_held_out()))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label and holdout flag."""
    documents = read_corpus_table(spark, data_dir, "documents")
    scored = classify(
        documents, train_quality_model(documents, data_dir), QUALITY_THRESHOLD
    )
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def build_training_pieces(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize documents into pieces that fit in one sequence, each with ``ids`` and an ``ids_crc32`` checksum."""
    tokenizer = ByteLevelTokenizer(
        resolve_tokenizer_file("byte_bpe_50k.json", tokenizer_dir)
    )
    return tokenize_into_pieces(
        documents, tokenizer, MAX_SEQUENCE_TOKENS, EOS_TOKEN_ID
    ).withColumn("ids_crc32", F.crc32("ids"))


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack document pieces into 1,024-token sequences and return the position of each piece."""
    pieces = build_training_pieces(
        read_corpus_table(spark, data_dir, "documents"), tokenizer_dir
    )
    return pack_pieces(pieces.drop("ids"), MAX_SEQUENCE_TOKENS)
