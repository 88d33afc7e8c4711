from __future__ import annotations

from random import Random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tallyhouse.llm.frames import stage_and_clean_shuffle
from tests.llm.corpora import (
    documents,
    apply_random_edits,
    generate_text,
    with_edge_case_rows,
)
from tests.support import (
    assert_scalable,
    to_multiset,
    create_df,
    inspecting,
    list_scratch_entries,
)


def write_labels(spark, data_dir, rows):
    create_df(spark, "doc_id bigint, quality int", rows).write.parquet(
        str(data_dir / "labels.parquet")
    )


def test_each_stage_removes_only_its_target_content(spark, tmp_path):
    rng = Random(1)
    clean = {
        n: f"{generate_text(rng, 100)}\n{generate_text(rng, 100)}" for n in range(100)
    }
    # The spam is synthetic.
    spam = {
        n: " ".join(f"{word}$$$" for word in generate_text(rng, 80).upper().split())
        for n in range(100, 140)
    }
    duplicates = {200: clean[1], 201: apply_random_edits(rng, clean[2], 2)}
    passage = generate_text(rng, 55)
    unique_texts = {300: generate_text(rng, 150), 301: generate_text(rng, 150)}
    with_passage = {n: f"{text} {passage}" for n, text in unique_texts.items()} | {
        302: passage
    }
    write_labels(spark, tmp_path, [(n, int(n < 100)) for n in range(0, 140, 2)])

    docs_df = documents(
        spark, (clean | spam | duplicates | with_passage).items()
    ).withColumn("n_chars", F.length("text"))
    input_dtypes = docs_df.dtypes
    expected_by_stage = [
        clean | duplicates | with_passage,
        clean | with_passage,
        clean | unique_texts,
    ]
    with inspecting(spark, assert_scalable):
        for (_, stage), expected in zip(corpus_pipeline.STAGES, expected_by_stage):
            docs_df = stage_and_clean_shuffle(stage(spark, docs_df, str(tmp_path)))
            assert docs_df.dtypes == input_dtypes
            assert to_multiset(docs_df, "doc_id", "text", "n_chars") == to_multiset(
                (n, text, len(text)) for n, text in expected.items()
            )
        packed_df = stage_and_clean_shuffle(
            corpus_pipeline.STAGES[-1][1](spark, docs_df, str(tmp_path))
        )
    assert to_multiset(packed_df.filter("piece = 0"), "doc_id") == to_multiset(
        zip(expected_by_stage[-1])
    )
    assert packed_df.filter(
        "offset + length > 1024 OR length(ids) != 4 * length"
    ).isEmpty()


@pytest.mark.parametrize(
    "rows",
    [[], with_edge_case_rows(["a", "b", generate_text(Random(1), 30_000)])],
    ids=["empty", "odd"],
)
def test_run_handles_edge_case_tables_and_cleans_up_intermediate_data(
    spark, tmp_path, rows
):
    documents(spark, rows).withColumn("n_words", F.lit("extra")).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    write_labels(spark, tmp_path, [])
    entries_before = list_scratch_entries(spark)
    packed_df = corpus_pipeline.run(spark, str(tmp_path))
    assert len(list_scratch_entries(spark) - entries_before) == 1
    # Four edge-case rows are dropped: three duplicates and the purely repetitive text.
    assert packed_df.filter("piece = 0").count() == max(len(rows) - 4, 0)
