"""Detect and remove benchmark contamination in training documents.

The hashes of the benchmark's word n-grams are broadcast. Each task computes the same rolling hash
over its documents and verifies hash matches against the actual words, so every hit is exact.
"""

from collections import defaultdict
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runsheet.functions.syntax import exprs, quote_identifier
from runsheet.llm.batches import (
    with_computed_columns,
    chunks,
    broadcast_per_worker,
    sanitized_text,
    with_struct_fields,
)
from runsheet.llm.words import ASCII_NON_ALPHANUMERICS, SpanHashes, Words
from runsheet.sources.scratch import ScratchFolder

WINDOW_WORDS = 10
# Indexing this much text takes about 80 MB per worker.
BENCHMARK_BYTES_PER_PASS = 16 << 20
_ITEM_OVERHEAD = 64

_SPANS_TYPE = (
    "ARRAY<STRUCT<first_word: LONG, end_word: LONG, start_byte: LONG, end_byte: LONG>>"
)
_SCAN_SCHEMA = f"n_words LONG, spans {_SPANS_TYPE}, item_ids ARRAY<STRING>"
_MERGED_SPANS = f"""
    aggregate(array_sort(flatten(collect_list(spans))), CAST(array() AS {_SPANS_TYPE}), (done, next) ->
        IF(next.first_word <= try_element_at(done, -1).end_word,
           array_append(slice(done, 1, size(done) - 1), named_struct(
               'first_word', element_at(done, -1).first_word,
               'end_word', greatest(element_at(done, -1).end_word, next.end_word),
               'start_byte', element_at(done, -1).start_byte,
               'end_byte', greatest(element_at(done, -1).end_byte, next.end_byte))),
           array_append(done, next)))"""
_TEXT_BETWEEN_SPANS = """
    array_join(transform(sequence(0, size(spans)), gap -> CAST(substring(
        bytes,
        coalesce(get(spans, gap - 1).end_byte, 0) + 1,
        coalesce(get(spans, gap).start_byte, length(bytes))
            - coalesce(get(spans, gap - 1).end_byte, 0)) AS STRING)), '')"""


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    bytes_per_pass: int = BENCHMARK_BYTES_PER_PASS,
) -> DataFrame:
    """Flag the words of each ``text`` that are covered by an n-gram of a benchmark item.

    Words are runs of ASCII letters (lowercased), digits and non-ASCII characters. N-grams are
    ``window_words`` words long; a shorter item is matched whole. Adds or replaces the columns
    ``n_words``, ``n_hit``, ``spans`` (runs of matched words, as half-open word and byte ranges)
    and ``item_ids`` (distinct, as sorted strings).

    A null text in either input has no words. An item with a null ``item_id`` matches but is not
    listed. Duplicate documents each get their own result, and duplicate items have no effect.
    A benchmark larger than ``bytes_per_pass`` is broadcast in shards, with one scan per shard.
    """
    items = benchmark.select(
        F.col("item_id").cast("string"), sanitized_text().alias("text")
    ).distinct()
    if len(shards := _partition_benchmark(items, bytes_per_pass)) > 1:
        scanned = _scan_in_passes(docs, shards, window_words)
    else:
        scanned = _scan(docs, items, window_words)
    hit_word_count = (
        "aggregate(spans, 0L, (sum, span) -> sum + span.end_word - span.first_word)"
    )
    return scanned.withColumn("n_hit", F.expr(hit_word_count))


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Return the rows of ``docs``, unchanged, in which ``find_contamination`` finds no match."""
    rows = docs.select("text", F.struct("*").alias("row"))
    return (
        find_contamination(rows, benchmark, window_words)
        .filter("n_hit = 0")
        .select("row.*")
    )


def remove_spans(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Remove contaminated spans from ``text``, keeping all rows. Clean texts are unchanged."""
    rows = docs.select("text", F.struct("*").alias("row"))
    scanned = find_contamination(rows, benchmark, window_words)
    scanned = with_struct_fields(
        scanned, F.struct(sanitized_text().cast("binary").alias("bytes")), ["bytes"]
    )
    cleaned = F.expr(f"IF(n_hit = 0, text, {_TEXT_BETWEEN_SPANS})")
    return scanned.select(F.col("row").withField("text", cleaned).alias("row")).select(
        "row.*"
    )


def _partition_benchmark(items: DataFrame, max_bytes: int) -> list[DataFrame]:
    """Hash-partition the items into shards of at most ``max_bytes``, or of one oversized item."""
    size_expr = f"sum(octet_length(text) + coalesce(octet_length(item_id), 0) + {_ITEM_OVERHEAD}L)"
    num_shards = 1
    while True:
        shard_key = F.expr(
            f"pmod(xxhash64(item_id IS NULL, item_id, text), {num_shards})"
        )
        shard_stats = (
            items.groupBy(shard_key).agg(*exprs(size_expr, "count(*)")).collect()
        )
        if all(size <= max_bytes or count == 1 for _, size, count in shard_stats):
            return [items.filter(shard_key == shard_id) for shard_id, *_ in shard_stats]
        num_shards = (
            max(
                num_shards * 5 // 4,
                sum(size for _, size, _ in shard_stats) // max_bytes,
            )
            + 1
        )


def _scan(docs: DataFrame, items: DataFrame, window_words: int) -> DataFrame:
    get_scanner = broadcast_per_worker(
        docs.sparkSession, _Scanner, *_build_index(items.toArrow(), window_words)
    )
    return with_computed_columns(
        docs, sanitized_text(), _SCAN_SCHEMA, lambda texts: get_scanner()(texts)
    )


def _scan_in_passes(
    docs: DataFrame, shards: list[DataFrame], window_words: int
) -> DataFrame:
    """Scan once per shard, materializing only the hits (deduplicated by text), then merge them."""
    scratch = ScratchFolder(docs.sparkSession)
    digest = F.sha2(sanitized_text(), 256)
    hits = []
    for shard in shards:
        shard_hits = _scan(docs.select("text"), shard, window_words).filter(
            "size(spans) > 0"
        )
        shard_hits = shard_hits.select(digest.alias("digest"), "spans", "item_ids")
        hits.append(scratch.keep(shard_hits.distinct()))
    all_item_ids = "array_sort(array_distinct(flatten(collect_list(item_ids))))"
    merged = (
        reduce(DataFrame.union, hits)
        .groupBy("digest")
        .agg(*exprs(f"{_MERGED_SPANS} AS spans", f"{all_item_ids} AS item_ids"))
    )
    rows = _scan(
        docs.select("text", F.struct("*").alias("row")),
        shards[0].limit(0),
        window_words,
    )
    rows = rows.select("row", "n_words", digest.alias("digest"))
    passthrough_cols = (
        name
        for name in docs.columns
        if name.lower() not in ("n_words", "spans", "item_ids")
    )
    return rows.join(scratch.keep(merged), "digest", "left").selectExpr(
        *(f"row.{quote_identifier(name)}" for name in passthrough_cols),
        "n_words",
        "coalesce(spans, array()) AS spans",
        "coalesce(item_ids, array()) AS item_ids",
    )


def _tokenize_and_hash(texts: pa.Array) -> tuple[Words, SpanHashes]:
    words = Words(texts, ASCII_NON_ALPHANUMERICS, lower=True)
    return words, SpanHashes(words.hashes())


def _find_hit_spans(words: Words, is_hit: np.ndarray) -> list[list[tuple]]:
    """Return the spans of consecutive matched words in each text."""
    spans = [[] for _ in words.counts]
    continues_span = np.zeros(len(words) + 1, bool)
    continues_span[1:-1] = (
        is_hit[:-1] & is_hit[1:] & (words.owner[:-1] == words.owner[1:])
    )
    firsts = np.flatnonzero(is_hit & ~continues_span[:-1])
    lasts = np.flatnonzero(is_hit & ~continues_span[1:])
    for first, last, text_idx in zip(firsts, lasts, words.owner[firsts]):
        offset = words.offsets[text_idx]
        spans[text_idx].append(
            (first - offset, last + 1 - offset, *words.byte_range(first, last))
        )
    return spans


def _build_index(items: pa.Table, window_words: int) -> tuple:
    """Build the n-gram hash index of ``items`` and return it as ``_Scanner`` arguments."""
    hashes = [np.empty(0, np.uint64)]
    entries = [np.empty((0, 3), np.int32)]
    joined = bytearray()
    ngram_sizes = set()
    item_offset = 0
    for texts in chunks(items["text"].chunks):
        words, hash_spans = _tokenize_and_hash(texts)
        short_items = np.flatnonzero((words.counts > 0) & (words.counts < window_words))
        starts = np.concatenate(
            [words.windows(window_words), words.offsets[short_items]]
        )
        item_indices = words.owner[starts]
        ends = starts + np.minimum(words.counts[item_indices], window_words)
        byte_offsets = words.starts + len(joined)
        hashes.append(hash_spans(starts, ends))
        entries.append(
            np.int32(
                [
                    byte_offsets[starts],
                    byte_offsets[ends] - 1,
                    item_indices + item_offset,
                ]
            ).T
        )
        ngram_sizes.update(np.unique(ends - starts).tolist())
        joined += words.joined
        item_offset += len(texts)
    hashes = np.concatenate(hashes)
    entries = np.concatenate(entries)
    order = np.argsort(hashes)
    return (
        hashes[order],
        entries[order],
        bytes(joined),
        items["item_id"].to_pylist(),
        ngram_sizes,
    )


class _Scanner:
    """Looks up n-grams in sorted ``hashes``; ``entries`` maps each to a ``joined`` slice and item."""

    def __init__(
        self,
        hashes: np.ndarray,
        entries: np.ndarray,
        joined: bytes,
        item_ids: list,
        ngram_sizes: set,
    ):
        self._hashes = hashes
        self._entries = entries
        self._joined = joined
        self._item_ids = item_ids
        self._sizes = ngram_sizes
        # Prefilter on the hashes' leading bits to reject most n-grams without a binary search.
        prefix_bits = min(len(hashes).bit_length() + 5, 25)
        self._shift = np.uint64(64 - prefix_bits)
        self._occupied = np.zeros(1 << prefix_bits, bool)
        self._occupied[hashes >> self._shift] = True

    def __call__(self, texts: pa.Array) -> tuple:
        words, hash_spans = _tokenize_and_hash(texts)
        is_hit = np.zeros(len(words), bool)
        ngrams_by_text = defaultdict(set)
        items_by_ngram = {}
        for size in self._sizes:
            starts = words.windows(size)
            starts, hashes = self._candidates(starts, hash_spans(starts, starts + size))
            verified = []
            for start, ngram, ngram_hash in zip(
                starts.tolist(), words.phrases(starts, size), hashes
            ):
                if ngram not in items_by_ngram:
                    items_by_ngram[ngram] = self._items_with(ngram, ngram_hash)
                if items_by_ngram[ngram]:
                    verified.append(start)
                    ngrams_by_text[words.owner[start]].add(ngram)
            is_hit |= words.covered(np.array(verified, np.int64), size)
        item_ids = [
            sorted(
                set().union(*map(items_by_ngram.get, ngrams_by_text.get(text_idx, ())))
                - {None}
            )
            for text_idx in range(len(texts))
        ]
        return words.counts, _find_hit_spans(words, is_hit), item_ids

    def _candidates(
        self, starts: np.ndarray, hashes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        prefix_hits = np.flatnonzero(self._occupied[hashes >> self._shift])
        indices = np.minimum(
            np.searchsorted(self._hashes, hashes[prefix_hits]), len(self._hashes) - 1
        )
        hash_hits = prefix_hits[self._hashes[indices] == hashes[prefix_hits]]
        return starts[hash_hits], hashes[hash_hits]

    def _items_with(self, ngram: bytes, ngram_hash: np.uint64) -> set:
        low, high = (
            self._hashes.searchsorted(ngram_hash, side) for side in ("left", "right")
        )
        entries = self._entries[low:high].tolist()
        return {
            self._item_ids[item_idx]
            for start, end, item_idx in entries
            if self._joined[start:end] == ngram
        }
