"""Document quality classifier using attention-based multiple-instance learning (Ilse et al., 2018).

Each document is a bag of passages with a single document-level label. Passages are encoded, pooled
with gated attention, and the pooled vector is scored. A single low-quality passage can therefore
determine a long document's score, and the attention weights identify that passage.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from runsheet.llm.batches import (
    with_computed_columns,
    chunks,
    group_indices,
    broadcast_per_worker,
    positions_in_group,
    run_starts,
    cumulative_offsets,
    sanitized_text,
)
from runsheet.llm.training import (
    SAMPLE_BYTES,
    SAMPLE_ROWS,
    collect_labelled_sample,
    prior_logit,
    sigmoid,
)
from runsheet.llm.words import Words

PASSAGE_WORDS = 64

_WORD_BUCKETS, _LENGTH_BUCKETS = 64, 16
_NUM_FEATURES = 256 + _WORD_BUCKETS + _LENGTH_BUCKETS + 3
_ENCODING_WIDTH, _ATTENTION_WIDTH = 32, 16
_STEPS = 800
_BAGS_PER_STEP = 64
_LEARNING_RATE = 0.01
_WEIGHT_DECAY = 0.05


class AttentionModel(NamedTuple):
    """Parameters of the passage encoder, gated attention and output layers."""

    encoder: np.ndarray
    encoder_bias: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray


class Activations(NamedTuple):
    """Forward pass outputs: four per-passage arrays followed by two per-bag arrays."""

    encodings: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    weights: np.ndarray
    pooled: np.ndarray
    scores: np.ndarray


def train_attention_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = SAMPLE_ROWS,
    max_bytes: int = SAMPLE_BYTES,
    seed: int = 0,
) -> AttentionModel:
    """Train all layers with AdamW on a labelled sample capped at ``max_rows`` and ``max_bytes``.

    Features come from the text only. Unless both classes are present, the model always predicts
    the smoothed positive rate, which is 0.5 for an empty sample.
    """
    texts, targets = collect_labelled_sample(docs, labels, max_rows, max_bytes)
    rng = np.random.default_rng(seed)
    model = initialize_model(rng, prior_logit(targets))
    if len(np.unique(targets)) < 2:
        return model

    features, sizes = map(np.concatenate, zip(*map(passage_features, chunks([texts]))))
    features -= (feature_means := features.mean(axis=0))
    offsets = cumulative_offsets(sizes)
    moments = [(np.zeros_like(param), np.zeros_like(param)) for param in model]
    for step in range(1, _STEPS + 1):
        batch = np.unique(rng.integers(len(sizes), size=_BAGS_PER_STEP))
        passage_ids = np.repeat(offsets[batch], sizes[batch]) + positions_in_group(
            sizes[batch]
        )
        grads = compute_gradients(
            model, features[passage_ids], sizes[batch], targets[batch]
        )
        learning_rate = _LEARNING_RATE * (1 - (step - 1) / _STEPS)
        for param, grad, (m, v) in zip(model, grads, moments):
            m += 0.1 * (grad - m)
            v += 0.001 * (grad**2 - v)
            update = m / (1 - 0.9**step) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
            param -= learning_rate * (update + _WEIGHT_DECAY * param)
    return model._replace(
        encoder_bias=model.encoder_bias - feature_means @ model.encoder
    )


def score_documents(docs: DataFrame, model: AttentionModel) -> DataFrame:
    """Score each document using all passages of its ``text``, overwriting same-named columns.

    Adds ``score`` (the probability of a good label), ``n_passages``, and the zero-based index and
    weight of the highest-attention passage: ``top_passage`` and ``top_attention``. Null or wordless
    text is treated as one empty passage. Rows are scored independently, without a shuffle.
    """
    get_model = broadcast_per_worker(docs.sparkSession, AttentionModel, *model)

    def score_batch(texts: pa.Array) -> tuple:
        features, sizes = passage_features(texts)
        activations = forward(get_model(), features, sizes)
        starts = cumulative_offsets(sizes)[:-1]
        # Round off floating-point noise: matrix products vary with the other texts in the batch.
        weights = activations.weights.round(9)
        top_indices = np.lexsort((-weights, group_indices(sizes)))[starts]
        return (
            activations.scores.round(9),
            sizes,
            top_indices - starts,
            weights[top_indices],
        )

    schema = "score DOUBLE, n_passages LONG, top_passage LONG, top_attention DOUBLE"
    return with_computed_columns(docs, sanitized_text(), schema, score_batch)


def passage_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a feature matrix with one row per passage, and the passage count of each text.

    Each text is split evenly into the fewest passages of at most ``PASSAGE_WORDS`` words. Features
    are histograms of bytes, hashed words and word lengths, plus length and repetition ratios.
    """
    words = Words(texts)
    sizes = np.maximum(-(-words.counts // PASSAGE_WORDS), 1)
    offsets = cumulative_offsets(sizes)
    local_idx = (
        positions_in_group(words.counts)
        * sizes[words.owner]
        // words.counts[words.owner]
    )
    passage = offsets[words.owner] + local_idx
    n_passages = offsets[-1]
    hashes = (words.hashes() >> np.uint64(32)).astype(np.int64)
    lengths = np.diff(words.starts)

    def histogram(flat_bins: np.ndarray, n_bins: int) -> np.ndarray:
        counts = np.bincount(flat_bins, minlength=n_passages * n_bins).reshape(
            n_passages, n_bins
        )
        return np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))

    keys = np.sort(passage << 32 | hashes)
    adjacent_repeats = passage[1:][
        (hashes[1:] == hashes[:-1]) & (passage[1:] == passage[:-1])
    ]
    n_words, n_distinct, n_repeats = (
        np.bincount(passage_ids, minlength=n_passages)
        for passage_ids in (passage, keys[run_starts(keys)] >> 32, adjacent_repeats)
    )
    columns = [
        histogram(
            np.repeat(passage * 256, lengths) + np.frombuffer(words.joined, np.uint8),
            256,
        ),
        histogram(passage * _WORD_BUCKETS + hashes % _WORD_BUCKETS, _WORD_BUCKETS),
        histogram(
            passage * _LENGTH_BUCKETS + np.minimum(lengths, _LENGTH_BUCKETS) - 1,
            _LENGTH_BUCKETS,
        ),
        n_words / PASSAGE_WORDS,
        n_distinct / np.maximum(n_words, 1),
        n_repeats / np.maximum(n_words, 1),
    ]
    return np.column_stack(columns).astype(np.float32), sizes


def initialize_model(rng: np.random.Generator, logit: float) -> AttentionModel:
    """Initialise random hidden weights and an output layer that gives every bag ``logit``."""

    def init_weights(*shape: int) -> np.ndarray:
        return rng.normal(0, shape[0] ** -0.5, shape)

    return AttentionModel(
        encoder=init_weights(_NUM_FEATURES, _ENCODING_WIDTH),
        encoder_bias=np.zeros(_ENCODING_WIDTH),
        content=init_weights(_ENCODING_WIDTH, _ATTENTION_WIDTH),
        gate=init_weights(_ENCODING_WIDTH, _ATTENTION_WIDTH),
        attention=init_weights(_ATTENTION_WIDTH),
        output=np.zeros(_ENCODING_WIDTH),
        output_bias=np.array([logit]),
    )


def forward(
    model: AttentionModel, features: np.ndarray, sizes: np.ndarray
) -> Activations:
    """Run the forward pass over contiguous bags with passage counts given by ``sizes``."""
    starts = cumulative_offsets(sizes)[:-1]
    bag_ids = group_indices(sizes)
    encodings = np.tanh(features @ model.encoder + model.encoder_bias)
    content = np.tanh(encodings @ model.content)
    gate = sigmoid(encodings @ model.gate)
    logits = (content * gate) @ model.attention
    weights = np.exp(logits - np.maximum.reduceat(logits, starts)[bag_ids])
    weights /= np.add.reduceat(weights, starts)[bag_ids]
    pooled = np.add.reduceat(weights[:, None] * encodings, starts)
    scores = sigmoid(pooled @ model.output + model.output_bias)
    return Activations(encodings, content, gate, weights, pooled, scores)


def compute_gradients(
    model: AttentionModel, features: np.ndarray, sizes: np.ndarray, targets: np.ndarray
) -> AttentionModel:
    """Compute the gradient of the mean bag-level cross-entropy loss for each parameter."""
    encodings, content, gate, weights, pooled, scores = forward(model, features, sizes)
    bag_ids = group_indices(sizes)
    error = (scores - targets) / len(targets)
    weighted_error = error[bag_ids] * weights
    d_logits = weighted_error * ((encodings - pooled[bag_ids]) @ model.output)
    d_gated = np.outer(d_logits, model.attention)
    d_content = d_gated * gate * (1 - content**2)
    d_gate = d_gated * content * gate * (1 - gate)
    d_encodings = (
        np.outer(weighted_error, model.output)
        + d_content @ model.content.T
        + d_gate @ model.gate.T
    )
    d_encoder = d_encodings * (1 - encodings**2)
    return AttentionModel(
        encoder=features.T @ d_encoder,
        encoder_bias=d_encoder.sum(axis=0),
        content=encodings.T @ d_content,
        gate=encodings.T @ d_gate,
        attention=(content * gate).T @ d_logits,
        output=pooled.T @ error,
        output_bias=error.sum(keepdims=True),
    )
