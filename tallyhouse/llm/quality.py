"""Attention-based multiple instance learning (MIL) classifier for document quality.

Each document is a bag of passages. Passages are encoded and weighted by gated attention, and a
logistic layer scores the weighted mean of the encodings (Ilse et al., "Attention-based Deep Multiple
Instance Learning", 2018). All three layers are trained jointly on a bounded sample of labelled
documents. Inference is a single scan over the full texts and needs no other input.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.frames import (
    apply_batch_udf,
    stage_and_clean_shuffle,
    build_struct_array,
)
from tallyhouse.llm.words import (
    RaggedArray,
    TextBatch,
    sizes_to_bounds,
    sizes_to_group_ids,
    mix64,
    concat_ranges,
    find_run_bounds,
)

WORDS_PER_PASSAGE = 64
NUM_WORD_BUCKETS = 128

# Features per passage: 256 byte frequencies, hashed word frequencies, and six summary statistics.
NUM_FEATURES = 256 + NUM_WORD_BUCKETS + 6


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters.

    The sample is capped at ``max_documents`` whole documents and ``max_passages`` passages in total.
    """

    max_documents: int = 8_000
    max_passages: int = 80_000
    encoding_size: int = 32
    attention_size: int = 16
    steps: int = 600
    batch_documents: int = 64
    learning_rate: float = 0.005
    weight_decay: float = 0.001
    seed: int = 1


class Weights(NamedTuple):
    encoder: np.ndarray
    encoder_bias: np.ndarray
    relevance: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    head: np.ndarray
    head_bias: np.ndarray


class _ForwardPass(NamedTuple):
    encodings: np.ndarray
    relevance: np.ndarray
    gates: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    scores: np.ndarray


@dataclass(frozen=True)
class QualityModel:
    """Trained weights and the statistics used to standardize their input features."""

    weights: Weights
    centre: np.ndarray
    spread: np.ndarray

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability of label 1. Null or empty text is treated as one empty passage."""
        return apply_batch_udf(
            lambda texts: pa.array(self._run(extract_passage_features(texts)).scores),
            "double",
            text,
        )

    def explain(self, text: Column | str = "text") -> Column:
        """Return a struct of ``score`` and ``attention``, the attention weights in passage order."""

        def explain_batch(texts: TextBatch) -> pa.Array:
            bags = extract_passage_features(texts)
            result = self._run(bags)
            return build_struct_array(
                score=result.scores,
                attention=RaggedArray(result.attention, bags.bounds).to_lists(),
            )

        return apply_batch_udf(
            explain_batch, "score double, attention array<double>", text
        )

    def inputs(self, bags: RaggedArray) -> RaggedArray:
        return RaggedArray((bags.values - self.centre) / self.spread, bags.bounds)

    def _run(self, bags: RaggedArray) -> _ForwardPass:
        return forward(self.weights, self.inputs(bags))


def classify(
    documents: DataFrame, model: QualityModel, threshold: float = 0.3
) -> DataFrame:
    """Score ``text`` and add the columns ``score`` and ``predicted`` (1 if score >= threshold, else 0).

    Every text is scored without truncation, including null and empty ones. Rows are scored independently,
    so duplicates are preserved and empty input gives empty output. Existing ``score`` and ``predicted``
    columns are overwritten; all others pass through.
    """
    scored = documents.withColumn("score", model.score())
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def train(
    documents: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    training: TrainingConfig = TrainingConfig(),
) -> QualityModel:
    """Train a classifier on the binary ``label`` column of ``labels``, joined to ``documents`` on ``doc_id``.

    Null ids and labels other than 0 or 1 are ignored, and rows are deduplicated. With no labelled
    documents, every score is 0.5. Sampling uses a hash of the id, so it is independent of partitioning.
    """
    sampled_labels = (
        labels.filter(F.col(label).cast("double").isin(0, 1))
        .select("doc_id", F.col(label).cast("double").alias("label"))
        .distinct()
        .join(documents.select("doc_id").distinct(), "doc_id", "left_semi")
        .orderBy(F.xxhash64("doc_id"), "label")
        .limit(training.max_documents)
    )
    sample = stage_and_clean_shuffle(
        documents.select("doc_id", "text")
        .join(F.broadcast(sampled_labels), "doc_id")
        .select(
            F.xxhash64("doc_id", "text", "label").alias("key"),
            "label",
            apply_batch_udf(_extract_packed_features, "binary", "text").alias(
                "features"
            ),
        )
    )
    passage_counts = (
        sample.select("key", F.length("features") / NUM_FEATURES)
        .distinct()
        .orderBy("key")
    )
    keys, passage_budget = [], training.max_passages
    for key, num_passages in passage_counts.limit(training.max_documents).collect():
        if num_passages <= passage_budget:
            keys.append(key)
            passage_budget -= num_passages
    keys_df = sample.sparkSession.createDataFrame(
        pa.table({"key": pa.array(keys, pa.int64())})
    )
    train_table = (
        sample.join(F.broadcast(keys_df), "key")
        .dropDuplicates(["key"])
        .toArrow()
        .sort_by("key")
    )
    packed_features = TextBatch.of(train_table["features"].combine_chunks())
    bags = RaggedArray(
        packed_features.values.reshape(-1, NUM_FEATURES),
        packed_features.bounds // NUM_FEATURES,
    )
    return fit(bags, train_table["label"].to_numpy(), training)


def extract_passage_features(texts: TextBatch) -> RaggedArray:
    """Split each full text into passages of similar length and return one uint8 feature vector per passage."""
    words = texts.lower().words()
    bag_sizes = np.maximum(-(-words.counts // WORDS_PER_PASSAGE), 1)
    bag_ids = sizes_to_group_ids(bag_sizes)
    positions = concat_ranges(0, bag_sizes)
    word_offsets = (
        words.bounds[bag_ids] + positions * words.counts[bag_ids] // bag_sizes[bag_ids]
    )
    byte_offsets = np.where(
        positions == 0, texts.bounds[bag_ids], np.append(words.starts, 0)[word_offsets]
    )
    n_words = np.diff(word_offsets, append=len(words.starts))
    n_bytes = np.diff(byte_offsets, append=len(texts.values))
    hashes = words.hashes()
    passage_ids = sizes_to_group_ids(n_words)

    def sqrt_frequencies(
        bin_ids: np.ndarray, num_bins: int, sizes: np.ndarray
    ) -> np.ndarray:
        flat_indices = np.repeat(np.arange(len(sizes)) * num_bins, sizes) + bin_ids
        counts = np.bincount(flat_indices, minlength=len(sizes) * num_bins).reshape(
            -1, num_bins
        )
        return np.sqrt(
            counts.astype(np.float32) / np.maximum(sizes, 1).astype(np.float32)[:, None]
        )

    def passage_mean(values: np.ndarray) -> np.ndarray:
        return np.bincount(passage_ids, values, len(n_words)) / np.maximum(n_words, 1)

    prev_hashes = np.roll(hashes, 1)
    prev_hashes[words.bounds[:-1][words.counts > 0]] = 0
    summary_stats = [
        n_words / WORDS_PER_PASSAGE,
        passage_mean(np.minimum(words.stops - words.starts, 24)) / 24,
        passage_mean(words.stops - words.starts <= 3),
        passage_mean(hashes == prev_hashes),
        passage_mean(1 / _count_occurrences(hashes + mix64(passage_ids))),
        passage_mean(
            1
            / _count_occurrences(
                hashes + mix64(prev_hashes + mix64(bag_ids[passage_ids]))
            )
        ),
    ]
    features = np.empty((len(bag_ids), NUM_FEATURES), np.float32)
    features[:, :256] = sqrt_frequencies(texts.values, 256, n_bytes)
    features[:, 256:-6] = sqrt_frequencies(
        (hashes % np.uint64(NUM_WORD_BUCKETS)).view(np.int64), NUM_WORD_BUCKETS, n_words
    )
    features[:, -6:] = np.column_stack(summary_stats)
    return RaggedArray(
        np.rint(255 * features).astype(np.uint8), sizes_to_bounds(bag_sizes)
    )


def _extract_packed_features(texts: TextBatch) -> pa.Array:
    bags = extract_passage_features(texts)
    return RaggedArray(bags.values.ravel(), bags.bounds * NUM_FEATURES).to_binary()


def _count_occurrences(values: np.ndarray) -> np.ndarray:
    order = np.argsort(values)
    run_lengths = np.diff(find_run_bounds(values[order]))
    counts = np.empty(len(values), np.int64)
    counts[order] = np.repeat(run_lengths, run_lengths)
    return counts


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)


def forward(weights: Weights, bags: RaggedArray) -> _ForwardPass:
    starts, sizes = bags.bounds[:-1], bags.sizes
    encodings = np.tanh(bags.values @ weights.encoder + weights.encoder_bias)
    relevance = np.tanh(encodings @ weights.relevance)
    gates = _sigmoid(encodings @ weights.gate)
    logits = relevance * gates @ weights.attention
    attention = np.exp(logits - np.repeat(np.maximum.reduceat(logits, starts), sizes))
    attention /= np.repeat(np.add.reduceat(attention, starts), sizes)
    pooled = np.add.reduceat(attention[:, None] * encodings, starts)
    # Round so identical texts score the same: matmul floating-point error depends on the rest of the batch.
    scores = _sigmoid(pooled @ weights.head + weights.head_bias).round(10)
    return _ForwardPass(encodings, relevance, gates, attention, pooled, scores)


def compute_gradients(
    weights: Weights, bags: RaggedArray, labels: np.ndarray
) -> Weights:
    """Return the gradient of the mean cross-entropy loss with respect to each weight."""
    encodings, relevance, gates, attention, pooled, scores = forward(weights, bags)
    bag_ids = sizes_to_group_ids(bags.sizes)
    errors = (scores - labels) / len(labels)
    weighted_errors = errors[bag_ids] * attention
    grad_logits = weighted_errors * ((encodings - pooled[bag_ids]) @ weights.head)
    grad_product = np.outer(grad_logits, weights.attention)
    grad_relevance = grad_product * gates * (1 - relevance**2)
    grad_gates = grad_product * relevance * gates * (1 - gates)
    grad_encodings = (
        np.outer(weighted_errors, weights.head) + grad_relevance @ weights.relevance.T
    )
    grad_encodings += grad_gates @ weights.gate.T
    grad_encodings *= 1 - encodings**2
    return Weights(
        encoder=bags.values.T @ grad_encodings,
        encoder_bias=grad_encodings.sum(axis=0),
        relevance=encodings.T @ grad_relevance,
        gate=encodings.T @ grad_gates,
        attention=grad_logits @ (relevance * gates),
        head=errors @ pooled,
        head_bias=errors.sum(keepdims=True),
    )


def _init_weights(training: TrainingConfig, rng: np.random.Generator) -> Weights:
    """Initialize small random weights and an all-zero head, so the untrained model always scores 0.5."""
    encoding_size = training.encoding_size
    attention_size = training.attention_size

    def init_normal(*shape: int) -> np.ndarray:
        return rng.normal(0, 0.5 * shape[0] ** -0.5, shape)

    return Weights(
        encoder=init_normal(NUM_FEATURES, encoding_size),
        encoder_bias=np.zeros(encoding_size),
        relevance=init_normal(encoding_size, attention_size),
        gate=init_normal(encoding_size, attention_size),
        attention=init_normal(attention_size),
        head=np.zeros(encoding_size),
        head_bias=np.zeros(1),
    )


def fit(
    bags: RaggedArray, labels: np.ndarray, training: TrainingConfig = TrainingConfig()
) -> QualityModel:
    """Fit the model with Adam on mini-batches of whole documents, decaying the learning rate linearly to zero."""
    rng = np.random.default_rng(training.seed)
    weights = _init_weights(training, rng)
    if not len(bags):
        return QualityModel(weights, np.zeros(NUM_FEATURES), np.ones(NUM_FEATURES))
    # Add a constant to the standard deviation so rare features do not dominate after standardization.
    scale = np.array([feature.std() for feature in bags.values.T]) + 16
    model = QualityModel(weights, bags.values.mean(axis=0), scale)

    first_moments, second_moments = (
        [np.zeros_like(weight) for weight in weights] for _ in range(2)
    )
    sizes = bags.sizes
    for step in range(1, training.steps + 1):
        indices = rng.choice(
            len(bags), min(len(bags), training.batch_documents), replace=False
        )
        batch = RaggedArray(
            bags.values[concat_ranges(bags.bounds[indices], sizes[indices])],
            sizes_to_bounds(sizes[indices]),
        )
        decayed_lr = training.learning_rate * (1 - step / training.steps)
        step_size = decayed_lr * (1 - 0.999**step) ** 0.5 / (1 - 0.9**step)
        grads = compute_gradients(weights, model.inputs(batch), labels[indices])
        for weight, grad, first_moment, second_moment in zip(
            weights, grads, first_moments, second_moments
        ):
            grad += training.weight_decay * weight
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.001 * (grad**2 - second_moment)
            weight -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    return model
