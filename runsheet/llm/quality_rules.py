"""A quality filter: two hard rules, then a calibrated logistic regression over hashed n-grams."""

from collections import Counter
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runsheet.llm.batches import (
    with_computed_columns,
    chunks,
    code_points,
    broadcast_per_worker,
    run_starts,
    text_bytes,
    sanitized_text,
)
from runsheet.llm.training import (
    SAMPLE_BYTES,
    SAMPLE_ROWS,
    collect_labelled_sample,
    prior_logit,
    sigmoid,
)
from runsheet.llm.words import WHITESPACE, SpanHashes, Words, scramble

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
MIN_PROBABILITY = 0.5
REPEAT_WINDOW = 8
SYMBOLS = b"#*$%&|<>"

_FEATURE_BITS = 18
_CHAR_NGRAM_SIZE = 3
# An odd 32-bit constant from the golden ratio, for multiplicative hashing.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_EPOCHS, _LEARNING_RATE = 6, 2.0
_CALIBRATION_FOLD = 5

_METRICS_SCHEMA = (
    "n_words LONG, word_chars LONG, n_symbols LONG, n_dup_lines LONG, n_repeat_words LONG, "
    "probability DOUBLE"
)


class NgramModel(NamedTuple):
    """A weight for each hashed n-gram and a bias, scaled to give calibrated log odds."""

    weights: np.ndarray
    bias: float


def train_ngram_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = SAMPLE_ROWS,
    max_bytes: int = SAMPLE_BYTES,
) -> NgramModel:
    """Train on up to ``max_rows`` and ``max_bytes`` of data from ``collect_labelled_sample``.

    The weights are fitted on 80% of each class and calibrated on the rest with Platt scaling.
    If either class has fewer than five examples, the model always predicts the smoothed positive
    rate, which is 0.5 when there are no labels.
    """
    texts, targets = collect_labelled_sample(docs, labels, max_rows, max_bytes)
    weights = np.zeros(1 << _FEATURE_BITS)
    bias = prior_logit(targets)
    class_indices = [np.flatnonzero(targets == label) for label in (0, 1)]
    if min(map(len, class_indices)) < _CALIBRATION_FOLD:
        return NgramModel(weights, bias)

    features = []
    for chunk in chunks([texts]):
        words = Words(chunk)
        offsets, buckets, values = _extract_features(chunk, words, words.hashes())
        features += [
            (buckets[start:end], values[start:end]) for start, end in pairwise(offsets)
        ]
    holdout_rows = np.concatenate(
        [indices[::_CALIBRATION_FOLD] for indices in class_indices]
    )
    train_rows = np.setdiff1d(np.arange(len(features)), holdout_rows)
    rng = np.random.default_rng(0)
    for epoch in range(_EPOCHS):
        learning_rate = _LEARNING_RATE * (1 - epoch / _EPOCHS)
        for row in rng.permutation(train_rows):
            buckets, values = features[row]
            error = sigmoid(weights[buckets] @ values + bias) - targets[row]
            weights[buckets] -= learning_rate * error * values

    margins = np.array(
        [weights[features[row][0]] @ features[row][1] for row in holdout_rows]
    )
    slope, intercept = fit_platt_scaling(margins, targets[holdout_rows])
    return NgramModel(weights * slope, intercept)


def apply_quality_rules(
    docs: DataFrame, model: NgramModel, min_probability: float = MIN_PROBABILITY
) -> DataFrame:
    """Add quality metrics and flags for each full ``text``, replacing columns of the same name.

    - ``n_words``, ``word_chars``: counts of words (split on ASCII whitespace) and their characters.
    - ``n_symbols``: number of characters that are in ``SYMBOLS``.
    - ``n_dup_lines``: number of non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: number of words in eight-word windows that repeat within the text.
    - ``probability``: predicted probability that the text is high quality.
    - ``base_failed``: under ``MIN_WORDS`` words, or over ``MAX_REPEAT_PERCENT`` percent repeated.
    - ``kept``: passes both hard rules and scores at least ``min_probability``.

    Null or empty text has no words and fails. Rows are evaluated independently, with no shuffle.
    """
    get_model = broadcast_per_worker(docs.sparkSession, NgramModel, *model)
    metrics_df = with_computed_columns(
        docs,
        sanitized_text(),
        _METRICS_SCHEMA,
        lambda texts: _compute_metrics(texts, get_model()),
    )
    fails_rules = f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    passes_filter = ~F.expr(fails_rules) & (F.col("probability") >= min_probability)
    return metrics_df.withColumns(
        {"base_failed": F.expr(fails_rules), "kept": passes_filter}
    )


def filter_by_quality(
    docs: DataFrame, model: NgramModel, min_probability: float = MIN_PROBABILITY
) -> DataFrame:
    """Return the rows of ``docs`` that pass ``apply_quality_rules``, with columns unchanged."""
    nested_df = docs.select("text", F.struct("*").alias("row"))
    return (
        apply_quality_rules(nested_df, model, min_probability)
        .filter("kept")
        .select("row.*")
    )


def fit_platt_scaling(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the slope and intercept that map margins to log odds, using damped Newton steps.

    Platt's smoothed targets keep both finite when the margins perfectly separate the classes.
    """
    n_positive = labels.sum()
    n_negative = len(labels) - labels.sum()
    targets = np.where(
        labels == 1, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    inputs = np.column_stack([margins, np.ones(len(margins))])

    def log_loss(params: np.ndarray) -> float:
        return np.sum(np.logaddexp(0, inputs @ params) - targets * (inputs @ params))

    params = np.array([0.0, prior_logit(labels)])
    for _ in range(50):
        probs = sigmoid(inputs @ params)
        hessian = (inputs.T * probs * (1 - probs)) @ inputs + 1e-9 * np.eye(2)
        step = np.linalg.solve(hessian, inputs.T @ (probs - targets))
        params = min(
            (params - step / 2**halvings for halvings in range(12)), key=log_loss
        )
    return float(params[0]), float(params[1])


def _compute_metrics(texts: pa.Array, model: NgramModel) -> tuple:
    words = Words(texts)
    hashes = words.hashes()
    offsets, buckets, values = _extract_features(texts, words, hashes)
    margins = np.zeros(len(texts))
    has_features = np.diff(offsets) > 0
    terms = model.weights[buckets] * values
    margins[has_features] = np.add.reduceat(terms, offsets[:-1][has_features])

    n_whitespace, n_symbols, n_dup_lines = np.array(
        list(map(_count_bytes_and_lines, texts.cast(pa.large_binary()).to_pylist()))
    ).T
    word_chars = pc.utf8_length(texts).to_numpy() - n_whitespace
    n_repeats = _count_repeated_words(words, hashes)
    return (
        words.counts,
        word_chars,
        n_symbols,
        n_dup_lines,
        n_repeats,
        sigmoid(margins + model.bias),
    )


def _count_bytes_and_lines(text: bytes) -> tuple[int, int, int]:
    n_whitespace, n_symbols = (
        len(text) - len(text.translate(None, x)) for x in (WHITESPACE, SYMBOLS)
    )
    lines = list(filter(bytes.strip, text.split(b"\n")))
    return n_whitespace, n_symbols, len(lines) - len(set(lines))


def _count_repeated_words(words: Words, hashes: np.ndarray) -> np.ndarray:
    """Count each text's words in repeated windows, found by hash and verified by exact match."""
    starts = words.windows(REPEAT_WINDOW)
    keys = SpanHashes(hashes)(starts, starts + REPEAT_WINDOW) + words.owner[
        starts
    ].astype(np.uint64)
    order = np.argsort(keys)
    hash_matches = np.flatnonzero(np.diff(keys[order]) == 0)
    is_candidate = np.zeros(len(starts), bool)
    is_candidate[order[hash_matches]] = is_candidate[order[hash_matches + 1]] = True
    starts = starts[is_candidate]

    windows = list(
        zip(words.owner[starts].tolist(), words.phrases(starts, REPEAT_WINDOW))
    )
    counts = np.fromiter(map(Counter(windows).get, windows), np.int64, len(windows))
    return words.per_text(words.covered(starts[counts > 1], REPEAT_WINDOW))


def _extract_features(
    texts: pa.Array, words: Words, hashes: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Hash words, word bigrams and character trigrams into CSR ``(offsets, buckets, values)``.

    Each value is the square root of the bucket's relative frequency in the text, so every row has
    unit L2 norm regardless of text length.
    """
    pairs = words.windows(2)
    word_grams = np.concatenate(
        [hashes, scramble(scramble(hashes[pairs]) + hashes[pairs + 1])]
    )
    word_rows = np.concatenate([words.owner, words.owner[pairs]])

    characters = code_points(text_bytes(texts)[0])
    char_rows = np.repeat(
        np.arange(len(texts), dtype=np.uint32), pc.utf8_length(texts).to_numpy()
    )
    last_char_rows = char_rows[_CHAR_NGRAM_SIZE - 1 :]
    char_grams = np.zeros(len(last_char_rows), np.uint32)
    for i in range(_CHAR_NGRAM_SIZE):
        char_grams = (
            char_grams + characters[i : i + len(char_grams)]
        ) * _HASH_MULTIPLIER
    in_same_text = char_rows[: len(char_grams)] == last_char_rows

    # Chunks are small enough to pack the row index and the bucket into one 32-bit key.
    keys = [
        word_rows.astype(np.uint32) << _FEATURE_BITS
        | np.uint32(word_grams >> 64 - _FEATURE_BITS),
        (last_char_rows << _FEATURE_BITS | char_grams >> 32 - _FEATURE_BITS)[
            in_same_text
        ],
    ]
    keys = np.sort(np.concatenate(keys))
    row_start_keys = np.arange(len(texts) + 1, dtype=np.uint32) << _FEATURE_BITS
    totals = np.diff(np.searchsorted(keys, row_start_keys))
    starts = run_starts(keys)
    counts = np.diff(starts, append=len(keys))
    keys = keys[starts]
    offsets = np.searchsorted(keys, row_start_keys)
    values = np.sqrt(counts / np.repeat(totals, np.diff(offsets)), dtype=np.float32)
    return offsets, keys & (1 << _FEATURE_BITS) - 1, values
