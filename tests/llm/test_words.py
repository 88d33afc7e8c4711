from __future__ import annotations

from collections import Counter
from random import Random

import pyarrow as pa

from tallyhouse.llm.words import TextBatch


def random_texts():
    rng = Random(1)
    return [
        "".join(rng.choices("aaaaaaabBé\0 \n\x0b", k=rng.randrange(60))).encode()
        for _ in range(400)
    ]


def test_words_match_builtin_split_and_have_unique_hashes_and_codes():
    texts = random_texts()
    words = TextBatch.of(pa.array([b"skipped", *texts])[1:]).words()
    expected = [word for text in texts for word in text.split()]
    assert [
        words.data[start:stop].tobytes()
        for start, stop in zip(words.starts, words.stops)
    ] == expected
    assert words.counts.tolist() == [len(text.split()) for text in texts]
    for word_ids in (words.hashes(), words.codes()):
        assert (
            len(set(zip(expected, word_ids)))
            == len(set(word_ids))
            == len(set(expected))
        )


def test_shingles_are_counted_correctly_and_independent_of_slicing():
    batch = TextBatch.of(pa.array(random_texts()))
    shingles, counts = batch.lower().words().shingles(2)
    sliced_shingles = [
        row
        for _, chunk in batch.slices(300)
        for row in chunk.lower().words().shingles(2)[0]
    ]
    assert [row.tolist() for row in sliced_shingles] == [
        row.tolist() for row in shingles
    ]
    for index, text in enumerate(random_texts()):
        words = text.lower().split()
        expected = Counter(zip(words, words[1:])) or Counter(words)
        assert sorted(
            counts[shingles.bounds[index] : shingles.bounds[index + 1]]
        ) == sorted(expected.values())
