"""Near-duplicate detection by SimHash.

Texts are scanned once. All later steps operate on distinct 64-bit fingerprints, so a million
exact duplicates cost as much as one document.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from runsheet.functions.syntax import exprs
from runsheet.llm.batches import (
    with_computed_columns,
    group_indices,
    positions_in_group,
    sanitized_text,
)
from runsheet.llm.bit_slices import BITS, find_close_pairs, label_components
from runsheet.llm.words import Words
from runsheet.operators.graph import connected_components
from runsheet.operators.joins import (
    broadcast_if_small,
    lookup_dimension,
    prepare_for_skew_join,
)
from runsheet.sources.scratch import ScratchFolder

SHINGLE_WORDS = 3
RADIUS = 3
BUCKET_SIZE = 2048
HASH_SEED = 42
HOT_FINGERPRINTS = 10_000

_BITS_OF_BYTE = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(float)


def with_fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Add ``fingerprint``, the bitwise majority of the XXH64 hashes of the text's shingles.

    Words are split on ASCII whitespace and A-Z is lowercased. A text shorter than a shingle is
    treated as one shingle; a null text or one with no words has fingerprint zero.
    """
    compute = partial(_compute_fingerprints, shingle_words=shingle_words)
    return with_computed_columns(docs, sanitized_text(), "fingerprint LONG", compute)


def near_duplicate_groups(
    docs: DataFrame,
    scratch: ScratchFolder,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = RADIUS,
    bucket_size: int = BUCKET_SIZE,
) -> DataFrame:
    """Group documents whose fingerprints are transitively within Hamming distance ``radius``.

    Returns one row per input row, including duplicates, with ``doc_id``, ``fingerprint``,
    ``component_id`` (the group's smallest id, null if it has none) and ``is_first``, which flags
    the group's smallest id and fingerprint. Other columns are ignored. ``bucket_size`` bounds the
    comparison cost per bucket and does not affect the result.
    """
    fingerprinted = with_fingerprints(docs.select("doc_id", "text"), shingle_words)
    members = scratch.keep(fingerprinted.select("doc_id", "fingerprint"))
    aggregates = exprs("min(doc_id) AS first_id", "count(*) AS copies")
    fingerprints = scratch.keep(members.groupBy("fingerprint").agg(*aggregates))
    edges = link_fingerprints(
        fingerprints.select("fingerprint"), scratch, radius, bucket_size
    )

    nodes = fingerprints.join(
        connected_components(edges, scratch), F.expr("fingerprint = node")
    )
    leaders = nodes.groupBy("component").agg(
        *exprs("min(struct(first_id IS NULL, first_id, fingerprint)) AS leader")
    )
    node_leaders = nodes.join(prepare_for_skew_join(leaders), "component")
    labels = lookup_dimension(
        fingerprints, node_leaders, ("fingerprint", "node"), "leader"
    ).selectExpr(
        "fingerprint",
        "copies",
        "coalesce(leader.first_id, first_id) AS component_id",
        "coalesce(leader.fingerprint = fingerprint, true) AS leads",
    )
    return _join_labels(members, scratch.keep(labels)).selectExpr(
        "doc_id",
        "fingerprint",
        "component_id",
        "leads AND doc_id <=> component_id AS is_first",
    )


def drop_near_duplicates(
    docs: DataFrame,
    scratch: ScratchFolder,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = RADIUS,
) -> DataFrame:
    """Keep one row, with all its columns, per group found by ``near_duplicate_groups``.

    The row with the smallest ``doc_id`` is kept, with nulls last. Ties are broken by the smallest
    fingerprint, then by the sort order of the row's JSON.
    """
    groups = scratch.keep(near_duplicate_groups(docs, scratch, shingle_words, radius))
    id_flags = groups.groupBy(F.col("doc_id").alias("id")).agg(
        *exprs("bool_or(is_first) AS stays", "count(*) > 1 AS shared")
    )
    excluded_ids = scratch.keep(id_flags.filter("shared OR NOT stays"))
    rows = docs.select(F.struct("*").alias("row"))
    same_id = F.expr("row.doc_id <=> id")
    deduplicated = rows.join(
        broadcast_if_small(excluded_ids.select("id")), same_id, "left_anti"
    )

    duplicate_ids = excluded_ids.filter("stays").select("id")
    if not duplicate_ids.isEmpty():
        # These rows share an id, so recompute their fingerprints to distinguish them.
        candidates = rows.join(broadcast_if_small(duplicate_ids), same_id, "left_semi")
        candidates = with_fingerprints(
            candidates.select("row", "row.text"), shingle_words
        )
        leader_keys = groups.filter("is_first").selectExpr(
            "doc_id AS id", "fingerprint AS wanted"
        )
        window = Window.partitionBy("row.doc_id", "fingerprint").orderBy(
            F.to_json("row")
        )
        leader_rows = (
            candidates.select(
                "row", "fingerprint", F.row_number().over(window).alias("place")
            )
            .filter("place = 1")
            .join(
                leader_keys.distinct(),
                same_id & F.expr("fingerprint = wanted"),
                "left_semi",
            )
        )
        deduplicated = deduplicated.union(leader_rows.select("row"))
    return deduplicated.select("row.*")


def link_fingerprints(
    fingerprints: DataFrame,
    scratch: ScratchFolder,
    radius: int = RADIUS,
    bucket_size: int = BUCKET_SIZE,
) -> DataFrame:
    """Return edges ``(a, b)`` connecting distinct fingerprints within Hamming distance ``radius``.

    Each bucket emits a spanning forest, so it never produces more edges than it has members.
    """
    if not 0 <= radius < BITS or bucket_size < 1 << radius:
        raise ValueError(
            "the radius must be 0 to 63, and a bucket must hold 2 ** radius members"
        )
    entries = _build_bounded_buckets(fingerprints, scratch, radius, bucket_size)
    sorted_entries = entries.repartition("mask", "key").sortWithinPartitions(
        "mask", "key", "fingerprint"
    )
    return sorted_entries.mapInArrow(
        partial(_link_buckets, radius=radius), "a LONG, b LONG"
    )


def _join_labels(members: DataFrame, labels: DataFrame) -> DataFrame:
    """Join members to their labels on fingerprint, handling skewed keys separately.

    Labels for the top ``HOT_FINGERPRINTS`` keys by ``copies`` are broadcast, so their members are
    not shuffled. The rest use a shuffle join, where no key has more than 1/``HOT_FINGERPRINTS``
    of all rows.
    """
    hot_labels = F.broadcast(
        labels.orderBy(F.desc("copies"), "fingerprint").limit(HOT_FINGERPRINTS)
    )
    cold_members = members.join(hot_labels, "fingerprint", "left_anti").join(
        labels, "fingerprint"
    )
    return members.join(hot_labels, "fingerprint").unionByName(cold_members)


def _build_bounded_buckets(
    fingerprints: DataFrame, scratch: ScratchFolder, radius: int, max_size: int
) -> DataFrame:
    """Assign fingerprints to buckets of at most ``max_size`` so every close pair shares a bucket.

    A bucket's members match on the bits of its ``mask``. If the remaining bits are split into
    ``radius + 1`` bands, a close pair also matches on at least one whole band. Oversized buckets
    are therefore split repeatedly, without losing pairs, until they fit or have too few unmasked
    bits to exceed the limit.
    """
    completed = []
    pending = fingerprints.selectExpr(
        "fingerprint", f"{_refine_masks(0, radius)} AS masks"
    )
    while True:
        entries = pending.selectExpr("fingerprint", "explode(masks) AS mask")
        entries = entries.selectExpr("mask", "fingerprint & mask AS key", "fingerprint")
        oversized = scratch.keep(
            entries.groupBy("mask", "key").count().filter(f"count > {max_size}")
        )
        # There are at most (radius + 1) ** depth masks, regardless of corpus size.
        masks = [row.mask for row in oversized.select("mask").distinct().collect()]
        if not masks:
            return reduce(DataFrame.union, completed, entries)
        oversized = broadcast_if_small(oversized)
        completed.append(entries.join(oversized, ["mask", "key"], "left_anti"))
        refinements = ", ".join(
            f"{mask}L, {_refine_masks(mask, radius)}" for mask in masks
        )
        pending = scratch.keep(entries.join(oversized, ["mask", "key"], "left_semi"))
        pending = pending.selectExpr(
            "fingerprint", f"map({refinements})[mask] AS masks"
        )


def _refine_masks(mask: int, radius: int) -> str:
    """Build a SQL array of ``mask`` extended by each of ``radius + 1`` bands of its unset bits."""
    weights = [1 << bit for bit in range(BITS - 1)] + [-(1 << (BITS - 1))]
    unset_bits = [weight for weight in weights if not mask & weight]
    masks = (mask | sum(unset_bits[band :: radius + 1]) for band in range(radius + 1))
    return f"array({', '.join(f'{refined_mask}L' for refined_mask in masks)})"


def _link_buckets(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    """Yield edges from sorted ``(mask, key, fingerprint)`` rows.

    The last bucket of each batch is buffered because it may continue in the next batch.
    """

    def build_edges(
        fingerprints: np.ndarray, bucket_ends: np.ndarray
    ) -> pa.RecordBatch:
        bucket_end_by_row = np.repeat(bucket_ends, np.diff(bucket_ends, prepend=0))
        pairs = find_close_pairs(
            fingerprints.view(np.uint64), bucket_end_by_row, radius
        )
        roots = fingerprints[label_components(len(fingerprints), *pairs)]
        is_non_root = roots != fingerprints
        return pa.record_batch(
            {"a": roots[is_non_root], "b": fingerprints[is_non_root]}
        )

    buffer = np.empty((3, 0), np.int64)
    for batch in batches:
        buffer = np.hstack([buffer, [column.to_numpy() for column in batch.columns]])
        bucket_ends = (
            np.flatnonzero((buffer[:2, 1:] != buffer[:2, :-1]).any(axis=0)) + 1
        )
        if len(bucket_ends):
            yield build_edges(buffer[2, : bucket_ends[-1]], bucket_ends)
            buffer = buffer[:, bucket_ends[-1] :]
    if buffer.size:
        yield build_edges(buffer[2], np.array([buffer.shape[1]]))


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    words = Words(texts, lower=True)
    shingle_sizes = np.minimum(words.counts, shingle_words)
    shingle_counts = np.where(words.counts > 0, words.counts - shingle_sizes + 1, 0)
    text_idx = group_indices(shingle_counts)
    shingles = words.phrases(
        words.offsets[text_idx] + positions_in_group(shingle_counts),
        shingle_sizes[text_idx],
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8", len(text_idx)
    )
    # Counting each text's byte values first avoids expanding every hash into 64 separate bits.
    bit_counts = [
        np.bincount(text_idx * 256 + byte, minlength=len(texts) * 256).reshape(-1, 256)
        @ _BITS_OF_BYTE
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    majority = 2 * np.hstack(bit_counts) > shingle_counts[:, None]
    return [np.packbits(majority, axis=1, bitorder="little").view("<i8").ravel()]
