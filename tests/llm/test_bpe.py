from __future__ import annotations

import sys
from random import Random

import pyarrow as pa
import pytest
import tiktoken

from tallyhouse.llm import bpe, token_memo
from tallyhouse.llm.token_memo import resolve_tokenizer_file
from tallyhouse.llm.words import TextBatch
from tests.llm.corpora import documents, generate_text, with_edge_case_rows
from tests.support import to_multiset, create_df


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.Vocabulary.read(resolve_tokenizer_file("byte_bpe_multi_50k.tiktoken"))


def make_tiktoken_encoder(vocabulary):
    return tiktoken.Encoding(
        "test",
        pat_str=vocabulary.pattern,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )


def test_token_ids_match_tiktoken_and_round_trip(spark, vocabulary, monkeypatch):
    monkeypatch.setattr(token_memo, "MEMO_BYTES", 10_000)
    rng = Random(1)
    characters = "ab AB's'll 12\n\t\r.,!é漢😀  \x1c\x85́"
    rows = with_edge_case_rows(
        [
            *["".join(rng.choices(characters, k=300)) for _ in range(60)],
            "\n".join(token.decode(errors="ignore") for token in vocabulary.ranks),
            "".join(rng.choices("etaoin", k=30_000)),
            f"<|endoftext|>{' ' * 3000}{generate_text(rng, 220_000)}",
        ]
    )
    encoder = make_tiktoken_encoder(vocabulary)
    result = bpe.decode(
        bpe.encode(documents(spark, rows), vocabulary), vocabulary
    ).collect()
    assert bpe.round_trip(documents(spark, rows), vocabulary).collect() == result
    assert to_multiset(
        (row.doc_id, tuple(row.token_ids), bytes(row.decoded), row.node)
        for row in result
    ) == to_multiset(
        (
            doc_id,
            tuple(encoder.encode_ordinary(text or "")),
            (text or "").encode(),
            "extra",
        )
        for doc_id, text in rows
    )


@pytest.mark.parametrize("kind", [r"\p{L}", r"\p{N}", r"\s"])
def test_character_classes_match_tiktoken_for_every_code_point(kind):
    all_chars = (
        "".join(map(chr, range(sys.maxunicode + 1))).encode(errors="ignore").decode()
    )
    vocabulary = bpe.Vocabulary({bytes([byte]): byte for byte in range(256)}, kind)
    (pieces,) = vocabulary.splitter.split([all_chars])
    assert "".join(pieces).encode() == bytes(
        make_tiktoken_encoder(vocabulary).encode_ordinary(all_chars)
    )


def test_encoding_matches_tiktoken_for_letters_from_newer_unicode_versions(
    spark, vocabulary
):
    texts = [
        f"it{char}'s 1{char}2 {char}{char}'ll ({char})"
        for char in "\u088f\ua7ce\U00011de0\U000323b0\uffff"
    ]
    result = (
        bpe.encode(documents(spark, enumerate(texts)), vocabulary)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.token_ids for row in result] == list(
        map(make_tiktoken_encoder(vocabulary).encode_ordinary, texts)
    )


@pytest.mark.parametrize("in_step", [1, 10**9])
def test_both_merge_strategies_pick_leftmost_lowest_rank_pair(monkeypatch, in_step):
    monkeypatch.setattr(bpe, "_IN_STEP", in_step)
    rng = Random(2)
    merged_tokens = dict.fromkeys(
        "".join(rng.choices("ab", k=rng.randrange(2, 7))).encode() for _ in range(40)
    )
    tokens = [*[bytes([byte]) for byte in range(256)], *merged_tokens]
    vocabulary = bpe.Vocabulary({token: rank for rank, token in enumerate(tokens)})
    pieces = [
        *map(bytes.decode, merged_tokens),
        *["".join(rng.choices("aab", k=size)) for size in list(range(70)) * 4],
    ]
    result = bpe.merge_pieces(TextBatch.of(pa.array(pieces)), vocabulary)
    assert [ids.tolist() for ids in result] == list(
        map(make_tiktoken_encoder(vocabulary).encode_ordinary, pieces)
    )


def test_invalid_token_ids_decode_to_null(spark, vocabulary):
    letter_id = vocabulary.ranks[b"a"]
    id_lists = [
        None,
        [],
        [letter_id, letter_id],
        [letter_id, None],
        [-1],
        [10**6],
        [vocabulary.ranks[b"\xff"]],
    ]
    decoded_df = bpe.decode(
        create_df(spark, "n int, token_ids array<int>", enumerate(id_lists)), vocabulary
    )
    assert [row.decoded for row in sorted(decoded_df.collect())] == [
        None,
        b"",
        b"aa",
        None,
        None,
        None,
        b"\xff",
    ]


def test_empty_input_returns_no_rows(spark, vocabulary):
    assert (
        bpe.decode(bpe.encode(documents(spark, []), vocabulary), vocabulary).collect()
        == []
    )


def test_rejects_vocabulary_with_missing_byte_tokens():
    with pytest.raises(ValueError, match="256 bytes"):
        bpe.Vocabulary({b"a": 0})
