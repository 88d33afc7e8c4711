"""Check queries on the supplied tables against SQL or the reference tokenizer libraries."""

from __future__ import annotations

import html
import re
import zlib
from hashlib import sha256

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tallyhouse.llm import queries
from tallyhouse.llm.articles import extract_articles
from tallyhouse.llm.bpe import GPT2_PATTERN, Vocabulary
from tallyhouse.llm.frames import read_corpus_table
from tallyhouse.llm.token_memo import resolve_tokenizer_file
from tests.support import assert_scalable, to_multiset, inspecting


@pytest.fixture
def run(spark, small_dir):
    def run_query(query):
        with inspecting(spark, assert_scalable):
            assert_scalable(result_df := query(spark, small_dir))
        return result_df.collect()

    return run_query


@pytest.fixture
def stored(small_dir):
    def read_column_by_id(table_name, column):
        table = pq.read_table(f"{small_dir}/{table_name}.parquet")
        return dict(zip(table[0].to_pylist(), table[column].to_pylist()))

    return read_column_by_id


def test_extracts_article_element_text_from_each_page(run, stored):
    html_by_id = stored("pages", "html")
    for page in run(queries.page_articles):
        article = re.search(
            "<article>(.*)</article>", html_by_id.pop(page.page_id), re.DOTALL
        )[1]
        blocks = (
            " ".join(html.unescape(block).split())
            for block in re.split("<[^>]*>", article)
        )
        assert page.text == "\n".join(filter(None, blocks))
    assert not html_by_id


def test_wrappers_extract_same_articles_without_semantic_tags_or_attributes(
    spark, run, small_dir
):
    plain_div_html = F.regexp_replace(
        "html", "<(/?)(nav|article|footer|div)[^>]*>", "<$1div>"
    )
    pages_df = read_corpus_table(spark, small_dir, "pages").withColumn(
        "html", plain_div_html
    )
    assert to_multiset(extract_articles(pages_df)) == to_multiset(
        run(queries.page_articles)
    )


def test_nearest_neighbour_recall_is_at_least_90_percent(run, stored):
    ids, vectors = map(np.array, zip(*stored("embeddings", "embedding").items()))
    expected = {
        (query_id, neighbour_id)
        for query_id, vector in zip(ids[ids % 100 == 0], vectors[ids % 100 == 0])
        for neighbour_id in ids[
            np.argsort(np.linalg.norm(vectors - vector, axis=1))[1:11]
        ]
    }
    actual = {(row.query_id, row.vec_id) for row in run(queries.nearest_embeddings)}
    assert len(actual) == len(expected) and len(actual & expected) >= 0.9 * len(
        expected
    )


def test_detects_license_if_and_only_if_text_mentions_one(run, stored):
    text_by_id = stored("documents", "text")
    for row in run(queries.document_licenses):
        assert bool(row.license) == bool(
            re.search("License|rights reserved", text_by_id.pop(row.doc_id))
        )
    assert not text_by_id


def test_token_digests_match_tiktoken(run, stored):
    ranks = Vocabulary.read(resolve_tokenizer_file("byte_bpe_multi_50k.tiktoken")).ranks
    encoder = tiktoken.Encoding(
        "test", pat_str=GPT2_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    expected = []
    for doc_id, text in stored("documents", "text").items():
        token_ids = encoder.encode_ordinary(text)
        digests = [
            sha256(value.encode()).hexdigest()
            for value in (",".join(map(str, token_ids)), text)
        ]
        expected.append((doc_id, len(token_ids), *digests))
    assert to_multiset(run(queries.token_round_trip)) == to_multiset(expected)


def test_packing_preserves_all_tokens_with_under_one_percent_padding(run, stored):
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_file("byte_bpe_50k.json")))
    token_ids = {
        doc_id: np.array([*tokenizer.encode(text).ids, 2], "<u4")
        for doc_id, text in stored("documents", "text").items()
    }
    pieces = run(queries.packed_pieces)
    total_tokens = sum(map(len, token_ids.values()))
    assert all(
        zlib.crc32(token_ids[p.doc_id][p.start : p.start + p.length]) == p.ids_crc32
        for p in pieces
    )
    assert sum(piece.length for piece in pieces) == total_tokens
    assert 1024 * len({piece.sequence_id for piece in pieces}) < 1.01 * total_tokens
