"""Exact token counts using a two-tier map-side lookup.

A few frequent pre-tokens make up most of a corpus, so their token counts are broadcast in a
compact hash table. The rest are encoded by the tokenizers library and cached per worker.
Documents and their pre-tokens are never shuffled.
"""

from collections.abc import Iterable, Iterator
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from runsheet.llm.batches import (
    with_computed_columns,
    chunks,
    broadcast_per_worker,
    cumulative_offsets,
    text_bytes,
    sanitized_text,
)
from runsheet.llm.pretokens import (
    Cache,
    library_encoder,
    read_tokenizer,
    split_pre_tokens,
)
from runsheet.llm.words import scramble

TABLE_ENTRIES = 1 << 16
# A key is the pre-token itself with its length in the last byte, so there are no false positives.
_KEY_BYTES = 15
_LOW_BYTES = np.array([(1 << 8 * size) - 1 for size in range(9)], np.uint64)
_MERGES_PER_CORE, _FAN_IN = 3, 32
_SUMMARY_SCHEMA = "pre_tokens ARRAY<STRING>, counts ARRAY<LONG>"

PreTokenCounts = tuple[pa.Array, np.ndarray]


def count_tokens(
    docs: DataFrame,
    tokenizer_file: str,
    frequent_pre_tokens: Iterable[str] | None = None,
) -> DataFrame:
    """Add or replace ``n_tokens``, the token count of each full ``text``.

    BOS and EOS tokens are not added, a special token's string counts as one token, and null or
    empty text counts as zero. Duplicate rows are each counted. ``frequent_pre_tokens`` populates
    the broadcast table and only affects performance: pass an earlier result of
    ``find_frequent_pre_tokens`` to avoid an extra scan.
    """
    tokenizer_json = read_tokenizer(tokenizer_file)
    frequent_pre_tokens = (
        find_frequent_pre_tokens(docs)
        if frequent_pre_tokens is None
        else frequent_pre_tokens
    )
    frequent_pre_tokens = sorted(
        {
            pre_token
            for pre_token in frequent_pre_tokens
            if 0 < len(pre_token.encode()) <= _KEY_BYTES
        }
    )
    table = _build_table(
        frequent_pre_tokens,
        list(map(len, library_encoder(tokenizer_json)(frequent_pre_tokens))),
    )
    get_counter = broadcast_per_worker(
        docs.sparkSession, _TokenCounter, tokenizer_json, *table
    )
    return with_computed_columns(
        docs, sanitized_text(), "n_tokens LONG", lambda texts: [get_counter()(texts)]
    )


def find_frequent_pre_tokens(
    docs: DataFrame, entries: int = TABLE_ENTRIES
) -> list[str]:
    """Return up to ``entries`` frequent pre-tokens.

    The result includes every short pre-token with more than 1/``entries`` of all occurrences.
    Each task reduces its texts to one Misra-Gries summary of size ``entries``, and the summaries
    are merged by tree reduction.
    """

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return _summarize_counts(
            map(_count_pre_tokens, chunks(batch[0] for batch in batches)), entries
        )

    def merge_summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _summarize_counts(
            ((b[0].flatten(), b[1].flatten().to_numpy()) for b in batches), entries
        )

    summaries = docs.select(sanitized_text().alias("text")).mapInArrow(
        summarize_partition, _SUMMARY_SCHEMA
    )
    num_partitions = (
        _MERGES_PER_CORE * docs.sparkSession.sparkContext.defaultParallelism
    )
    while num_partitions > 1:
        summaries = summaries.repartition(num_partitions).mapInArrow(
            merge_summaries, _SUMMARY_SCHEMA
        )
        num_partitions = ceil(num_partitions / _FAN_IN)
    merged = (
        summaries.repartition(1)
        .mapInArrow(merge_summaries, _SUMMARY_SCHEMA)
        .select("pre_tokens")
    )
    return [pre_token for row in merged.collect() for pre_token in row.pre_tokens]


class _TokenCounter:
    """Counts tokens using an open-addressing hash table, falling back to the tokenizers library."""

    def __init__(self, tokenizer_json: str, keys: np.ndarray, lengths: np.ndarray):
        encode = library_encoder(tokenizer_json)
        self._rare_lengths = Cache(
            lambda pre_tokens: list(map(len, encode(pre_tokens)))
        )
        self._keys, self._lengths = keys, lengths

    def __call__(self, texts: pa.Array) -> np.ndarray:
        pre_tokens, offsets = split_pre_tokens(texts)
        lengths = self._look_up(pre_tokens)
        miss_indices = np.flatnonzero(lengths < 0)
        misses = pre_tokens.take(miss_indices).dictionary_encode()
        miss_lengths = self._rare_lengths(
            misses.dictionary.to_numpy(zero_copy_only=False).tolist()
        )
        lengths[miss_indices] = np.array(miss_lengths, np.int64)[
            misses.indices.to_numpy()
        ]
        return np.diff(cumulative_offsets(lengths)[offsets])

    def _look_up(self, pre_tokens: pa.Array) -> np.ndarray:
        """Return the stored token count of each pre-token, or -1 if it is not in the table."""
        low, high = _keys(pre_tokens)
        lengths = np.full(len(pre_tokens), -1)
        pending = np.arange(len(pre_tokens))
        slots = _home_slots(low, high, len(self._lengths))
        while len(pending):
            stored_high = self._keys[1][slots]
            is_hit = (stored_high == high) & (self._keys[0][slots] == low)
            lengths[pending[is_hit]] = self._lengths[slots[is_hit]]
            collisions = np.flatnonzero(~is_hit & (stored_high != 0))
            pending = pending[collisions]
            low = low[collisions]
            high = high[collisions]
            slots = (slots[collisions] + 1) % len(self._lengths)
        return lengths


def _build_table(
    pre_tokens: list[str], lengths: list[int]
) -> tuple[np.ndarray, np.ndarray]:
    """Build the hash table's key and length arrays: 17 bytes per slot, load factor at most 0.5."""
    capacity = 1 << max(2 * len(pre_tokens) - 1, 1).bit_length()
    keys = np.zeros((2, capacity), np.uint64)
    values = np.zeros(capacity, np.uint8)
    low, high = _keys(pa.array(pre_tokens, pa.string()))
    for i, slot in enumerate(_home_slots(low, high, capacity).tolist()):
        while keys[1, slot]:
            slot = (slot + 1) % capacity
        keys[0, slot], keys[1, slot], values[slot] = low[i], high[i], lengths[i]
    return keys, values


def _keys(pre_tokens: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Pack each pre-token into two uint64s. Oversized ones get a length that no stored key has."""
    data, bounds = text_bytes(pre_tokens)
    starts = bounds[:-1]
    sizes = np.minimum(np.diff(bounds), _KEY_BYTES + 1)
    uint64_view = np.ndarray(len(data) + 9, "<u8", data + bytes(16), strides=(1,))
    low = uint64_view[starts] & _LOW_BYTES[np.minimum(sizes, 8)]
    high = uint64_view[starts + 8] & _LOW_BYTES[np.clip(sizes - 8, 0, 7)]
    return low, high | sizes.astype(np.uint64) << np.uint64(56)


def _home_slots(low: np.ndarray, high: np.ndarray, capacity: int) -> np.ndarray:
    return (scramble(scramble(low) + high) & np.uint64(capacity - 1)).astype(np.int64)


def _count_pre_tokens(texts: pa.Array) -> PreTokenCounts:
    pre_tokens, counts = split_pre_tokens(texts)[0].value_counts().flatten()
    fits_key = pc.less_equal(pc.binary_length(pre_tokens), _KEY_BYTES)
    return (
        pre_tokens.filter(fits_key).cast(pa.string()),
        counts.filter(fits_key).to_numpy(),
    )


def _summarize_counts(
    partial_counts: Iterable[PreTokenCounts], entries: int
) -> Iterator[pa.RecordBatch]:
    """Merge partial counts into a single summary row. Yield nothing for empty input."""
    pending = []
    for batch_counts in partial_counts:
        pending.append(batch_counts)
        if sum(len(counts) for _, counts in pending) > 8 * entries:
            pending = [_heavy_hitters(pending, entries)]
    if pending:
        columns = _heavy_hitters(pending, entries)
        list_arrays = [
            pa.ListArray.from_arrays([0, len(column)], column) for column in columns
        ]
        yield pa.record_batch(list_arrays, ["pre_tokens", "counts"])


def _heavy_hitters(
    partial_counts: list[PreTokenCounts], entries: int
) -> PreTokenCounts:
    pre_tokens, counts = zip(*partial_counts)
    pre_tokens = pa.concat_arrays(pre_tokens).dictionary_encode()
    totals = np.bincount(pre_tokens.indices.to_numpy(), np.concatenate(counts)).astype(
        np.int64
    )
    if len(totals) > entries:
        totals -= np.partition(totals, -entries - 1)[-entries - 1]
    return pre_tokens.dictionary.filter(totals > 0), totals[totals > 0]
