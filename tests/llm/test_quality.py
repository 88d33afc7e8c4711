from __future__ import annotations

from random import Random

import numpy as np
import pytest

from tallyhouse.llm import quality
from tallyhouse.llm.frames import read_corpus_table
from tallyhouse.llm.quality import (
    TrainingConfig,
    Weights,
    classify,
    forward,
    compute_gradients,
    train,
)
from tallyhouse.llm.queries import document_quality
from tallyhouse.llm.words import RaggedArray
from tests.llm.corpora import documents, generate_text, with_edge_case_rows
from tests.support import to_multiset, create_df

LABELS_SCHEMA = "doc_id bigint, quality int"


def test_learns_to_detect_single_spam_passage_from_document_labels(spark):
    rng, rows = Random(1), []
    for doc_id in range(400):
        passages = [generate_text(rng, 64) for _ in range(8)]
        if doc_id % 2:
            # Replace one passage with synthetic spam.
            passages[doc_id // 2 % 8] = " ".join(
                f"{word}!!" for word in generate_text(rng, 64).upper().split()
            )
        rows.append((doc_id, " ".join(passages)))
    model = train(
        documents(spark, rows),
        create_df(spark, LABELS_SCHEMA, [(n, 1 - n % 2) for n in range(300)]),
    )
    for doc_id, (score, attention) in (
        documents(spark, rows[300:]).select("doc_id", model.explain()).collect()
    ):
        assert (score < 0.3) == bool(doc_id % 2)
        assert sum(attention) == pytest.approx(1)
        assert not doc_id % 2 or np.argmax(attention) == doc_id // 2 % 8


def test_classifies_held_out_documents_accurately(spark, small_dir):
    scored_df = document_quality(spark, small_dir).filter("held_out")
    confusion_matrix = to_multiset(
        scored_df.join(read_corpus_table(spark, small_dir, "labels"), "doc_id"),
        "quality",
        "predicted",
    )
    assert (
        confusion_matrix[0, 0] > 4 * confusion_matrix[0, 1]
        and confusion_matrix[1, 1] > 50 * confusion_matrix[1, 0]
    )


def test_edge_case_row_scores_depend_only_on_text(spark, monkeypatch):
    rows = with_edge_case_rows(
        [
            generate_text(Random(n), length)
            for n, length in enumerate([50, 70, 90, 200_000])
        ]
    )
    labels_df = create_df(
        spark,
        LABELS_SCHEMA,
        [
            (None, 1),
            (1, None),
            (2, 7),
            (999, 1),
            *[(n, n % 2) for n in range(3, 14)] * 2,
        ],
    )
    captured_bags, original_fit = [], quality.fit
    monkeypatch.setattr(
        quality,
        "fit",
        lambda bags, *args: captured_bags.append(bags) or original_fit(bags, *args),
    )
    model = train(
        documents(spark, rows),
        labels_df,
        training=TrainingConfig(max_passages=100, steps=50),
    )
    assert len(captured_bags[0]) == 10 and len(captured_bags[0].values) <= 100

    scored_rows = classify(documents(spark, rows), model).collect()
    assert to_multiset(row[:2] for row in scored_rows) == to_multiset(rows)
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
        for row in scored_rows
    )
    assert len({(row.text or "", row.score) for row in scored_rows}) == len(
        {text or "" for _, text in rows}
    )


def test_score_defaults_to_one_half_without_labels(spark):
    model = train(documents(spark, []), create_df(spark, LABELS_SCHEMA))
    assert classify(documents(spark, []), model).collect() == []
    assert to_multiset(
        classify(documents(spark, [(1, "text")]), model), "score", "predicted"
    ) == to_multiset([(0.5, 1)])


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    weights = Weights(
        *[rng.normal(size=shape) for shape in [(5, 4), 4, (4, 3), (4, 3), 3, 4, 1]]
    )
    bags = RaggedArray(rng.normal(size=(9, 5)), np.array([0, 1, 5, 9]))
    labels = np.array([1.0, 0.0, 1.0])

    def perturbed_loss(weight, index, delta):
        weight[index] += delta
        scores = forward(weights, bags).scores
        weight[index] -= delta
        return -np.log(np.where(labels == 1, scores, 1 - scores)).mean()

    for weight, gradient in zip(weights, compute_gradients(weights, bags, labels)):
        for index in np.ndindex(weight.shape):
            numerical_gradient = (
                perturbed_loss(weight, index, 1e-3)
                - perturbed_loss(weight, index, -1e-3)
            ) / 2e-3
            assert gradient[index] == pytest.approx(numerical_gradient, abs=1e-4)
