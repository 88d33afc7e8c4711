from __future__ import annotations

from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tallyhouse.llm.packing import (
    plan_best_fit,
    pack_pieces,
    assemble_sequences,
    tokenize_into_pieces,
)
from tallyhouse.llm.token_memo import resolve_tokenizer_file
from tallyhouse.llm.tokenizer import ByteLevelTokenizer
from tallyhouse.llm.words import TextBatch
from tests.llm.corpora import documents, generate_text, with_edge_case_rows
from tests.support import to_multiset, create_df

CAPACITY, END = 64, 2


@pytest.fixture(scope="module")
def path():
    return resolve_tokenizer_file("byte_bpe_50k.json")


@pytest.mark.parametrize(
    "chunks",
    [
        [],
        ["only", " words"],
        ["1", "a\n", ""],
        [f"{prefix}{chr(n)}s" for prefix in " a" for n in range(0x500)],
    ],
    ids=["none", "words", "others", "mixed"],
)
def test_chunk_token_ids_match_reference_tokenizer(path, chunks):
    tokenizer = Tokenizer.from_file(str(path))
    result = ByteLevelTokenizer(path).encoder()(
        TextBatch.of(pa.array(chunks, pa.string()))
    )
    assert [ids.tolist() for ids in result] == [
        tokenizer.encode(chunk).ids for chunk in chunks
    ]


def reference_best_fit(lengths, capacity):
    bin_loads = []
    for length in sorted(lengths, reverse=True):
        candidate_bins = [
            index for index, load in enumerate(bin_loads) if load + length <= capacity
        ]
        if candidate_bins:
            bin_loads[max(candidate_bins, key=bin_loads.__getitem__)] += length
        else:
            bin_loads.append(length)
    return sorted(bin_loads)


def test_packed_pieces_match_reference_tokenizer_and_best_fit(spark, path):
    rng = Random(1)
    characters = "ab  AB's'll 12\n\n\t\r.,!é漢😀  　\x1c\x85́’"
    rows = with_edge_case_rows(
        [
            *[
                "".join(rng.choices(characters, k=rng.randrange(200)))
                for _ in range(300)
            ],
            *[" a" * (CAPACITY + delta) for delta in (-2, -1, 0, CAPACITY - 1)],
            f"<|endoftext|> {generate_text(rng, 5000)}",
        ]
    )
    tokenizer = Tokenizer.from_file(str(path))
    tokenizer.encode_special_tokens = True
    expected = []
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, END], "<u4"
        )
        for piece, stop in enumerate(reversed(range(len(ids), 0, -CAPACITY))):
            start = max(stop - CAPACITY, 0)
            expected.append(
                (doc_id, piece, start, stop - start, ids[start:stop].tobytes())
            )

    packed_df = pack_pieces(
        tokenize_into_pieces(
            documents(spark, rows), ByteLevelTokenizer(path), CAPACITY, END
        ),
        CAPACITY,
    )
    pieces = sorted(packed_df.collect(), key=lambda piece: piece.offset)
    ids_by_sequence = {}
    assert to_multiset(piece[:5] for piece in pieces) == to_multiset(expected)
    for piece in pieces:
        assert (
            len(ids_by_sequence.setdefault(piece.sequence_id, b"")) == 4 * piece.offset
        )
        ids_by_sequence[piece.sequence_id] += piece.ids
    assert sorted(
        len(ids) // 4 for ids in ids_by_sequence.values()
    ) == reference_best_fit([p[3] for p in expected], CAPACITY)
    assert to_multiset(
        assemble_sequences(packed_df), "sequence_id", "ids"
    ) == to_multiset(ids_by_sequence.items())


@pytest.mark.parametrize("seed", range(30))
def test_plan_matches_reference_best_fit(seed):
    rng = Random(seed)
    capacity = rng.randrange(1, 70)
    lengths = rng.choices([rng.randint(1, capacity) for _ in range(seed + 1)], k=300)
    sequence_lengths = Counter()
    for run in plan_best_fit(Counter(lengths), capacity):
        for piece_index in range(run.pieces):
            sequence_index, slot = divmod(piece_index, run.per_sequence)
            assert (
                sequence_lengths[run.first_sequence + sequence_index]
                == run.offset + slot * run.length
            )
            sequence_lengths[run.first_sequence + sequence_index] += run.length
    assert sorted(sequence_lengths.values()) == reference_best_fit(lengths, capacity)


def test_plan_size_is_bounded_for_large_piece_counts():
    assert (
        len(
            list(
                plan_best_fit(
                    {length: 10**12 // length for length in range(1, 1025)}, 1024
                )
            )
        )
        < 5000
    )


def test_pieces_with_invalid_length_are_left_unassigned(spark):
    rows = [
        (1, 0, None, "x"),
        (2, 0, 0, "x"),
        (3, 0, 9, "x"),
        *[(None, None, 4, "x")] * 3,
    ]
    packed_df = pack_pieces(
        create_df(spark, "doc_id bigint, piece int, length int, count string", rows), 8
    )
    assignments = to_multiset(packed_df, "sequence_id", "offset", "count")
    assert assignments == to_multiset(
        [*[(None, None, "x")] * 3, (0, 0, "x"), (0, 4, "x"), (1, 0, "x")]
    )


def test_empty_input_returns_no_rows(spark, path):
    assert pack_pieces(
        tokenize_into_pieces(
            documents(spark, []), ByteLevelTokenizer(path), CAPACITY, END
        ),
        CAPACITY,
    ).isEmpty()


def test_rejects_tokenizer_without_byte_level_pre_tokenization():
    with pytest.raises(ValueError, match="byte-level"):
        ByteLevelTokenizer(resolve_tokenizer_file("word_bpe_49k.json"))
