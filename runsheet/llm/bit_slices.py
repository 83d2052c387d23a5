"""Hamming-distance search within buckets of 64-bit fingerprints, 64 comparisons at a time."""

import numpy as np

from runsheet.llm.batches import group_indices, positions_in_group

BITS = LANES = 64
_ALL_LANES = np.uint64((1 << LANES) - 1)
_PLANES_BETWEEN_CHECKS = 8


def find_close_pairs(
    fingerprints: np.ndarray, bucket_ends: np.ndarray, radius: int
) -> tuple[np.ndarray, np.ndarray]:
    """Find index pairs ``i < j < bucket_ends[i]`` with Hamming distance at most ``radius``.

    A *probe* compares one fingerprint with a block of 64, stored as one 64-lane word per bit
    plane. The 64 distances accumulate in bit-sliced counters, initialised so that a lane overflows
    exactly when it exceeds the radius. A probe is pruned once all its lanes have overflowed.
    """
    planes = _bit_planes(fingerprints)
    query, block, lane_mask = _build_probes(bucket_ends)
    counter_bits = max(radius.bit_length(), 1)
    bias = (1 << counter_bits) - 1 - radius
    counters = [
        np.full(len(query), _ALL_LANES * (bias >> k & 1)) for k in range(counter_bits)
    ]

    for start_bit in range(0, BITS, _PLANES_BETWEEN_CHECKS):
        query_bits = fingerprints[query]
        for bit in range(start_bit, start_bit + _PLANES_BETWEEN_CHECKS, 2):
            a, b = (
                planes[k][block] ^ (query_bits >> k & 1) * _ALL_LANES
                for k in (bit, bit + 1)
            )
            # A carry-save adder consumes two difference planes with a single carry propagation.
            partial_sum = a ^ b
            counters[0], carry = (
                counters[0] ^ partial_sum,
                a & b | counters[0] & partial_sum,
            )
            for k in range(1, counter_bits):
                counters[k], carry = counters[k] ^ carry, counters[k] & carry
            lane_mask &= ~carry
        active = np.flatnonzero(lane_mask)
        query, block, lane_mask, *counters = (
            x[active] for x in (query, block, lane_mask, *counters)
        )

    probe, lane = np.nonzero(_unpack_bits(lane_mask))
    return query[probe], block[probe] * LANES + lane


def label_components(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label each node with the lowest index in its connected component over ``(src, dst)``."""
    root = np.arange(n_nodes)
    while (root[src] != root[dst]).any():
        np.minimum.at(
            root, np.maximum(root[src], root[dst]), np.minimum(root[src], root[dst])
        )
        while (root != root[root]).any():
            root = root[root]
    return root


def _unpack_bits(words: np.ndarray) -> np.ndarray:
    return np.unpackbits(words.astype("<u8").view(np.uint8), bitorder="little").reshape(
        -1, BITS
    )


def _bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose so lane ``n`` of ``planes[k][b]`` is bit ``k`` of fingerprint ``64 * b + n``."""
    padded = np.pad(fingerprints, (0, -len(fingerprints) % LANES))
    return np.packbits(_unpack_bits(padded).T.copy(), axis=1, bitorder="little").view(
        "<u8"
    )


def _build_probes(bucket_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return query indices, blocks and lane masks covering later members of each query's bucket."""
    first = np.arange(len(bucket_ends)) + 1
    last = bucket_ends - 1
    block_counts = np.where(first <= last, last // LANES - first // LANES + 1, 0)
    query = group_indices(block_counts)
    block = first[query] // LANES + positions_in_group(block_counts)
    unused_low = np.maximum(first[query] - block * LANES, 0).astype(np.uint64)
    unused_high = np.maximum((block + 1) * LANES - bucket_ends[query], 0).astype(
        np.uint64
    )
    return query, block, (_ALL_LANES << unused_low) & (_ALL_LANES >> unused_high)
