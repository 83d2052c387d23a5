"""Vectorized word splitting and n-gram hashing for text chunks, with no Python object per word."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from runsheet.llm.batches import group_indices, cumulative_offsets, text_bytes

WHITESPACE = b" \t\n\v\f\r"
ASCII_NON_ALPHANUMERICS = bytes(code for code in range(128) if not chr(code).isalnum())

_SPACE = ord(" ")
# Two odd 64-bit constants: the golden ratio, and the first multiplier of SplitMix64.
_BASE = 0x9E3779B97F4A7C15
_MIX_MULTIPLIER = 0xBF58476D1CE4E5B9


class Words:
    """Words split on ``separators``, indexed consecutively across all texts in a chunk.

    ``joined`` holds every word followed by one space, so an n-gram is a slice of it.
    Word ``i`` starts at ``starts[i]`` in ``joined`` and belongs to text ``owner[i]``. Text ``t``
    has ``counts[t]`` words, starting at word index ``offsets[t]``.
    """

    def __init__(
        self, texts: pa.Array, separators: bytes = WHITESPACE, lower: bool = False
    ):
        data, bounds = text_bytes(texts)
        table = bytes.maketrans(separators, b" " * len(separators))
        data = np.frombuffer(
            data.translate(table.lower() if lower else table), np.uint8
        )
        data = np.insert(data, bounds[1:], _SPACE)
        self._text_starts = bounds + np.arange(len(bounds))

        keep_mask = data != _SPACE
        self._found_at, ends = (
            np.flatnonzero(np.diff(keep_mask, prepend=False)).reshape(-1, 2).T
        )
        keep_mask[ends] = True
        self.joined = data[keep_mask].tobytes()
        self.starts = cumulative_offsets(ends - self._found_at + 1)
        self.offsets = np.searchsorted(self._found_at, self._text_starts)
        self.counts = np.diff(self.offsets)
        self.owner = group_indices(self.counts)

    def __len__(self) -> int:
        return len(self.owner)

    def windows(self, size: int) -> np.ndarray:
        """Return the start index of every n-gram of ``size`` words that lies within one text."""
        end_text_indices = self.owner[size - 1 :]
        return np.flatnonzero(self.owner[: len(end_text_indices)] == end_text_indices)

    def phrases(
        self, start_indices: np.ndarray, size: int | np.ndarray
    ) -> Iterator[bytes]:
        """Return the space-joined n-gram of ``size`` words at each of ``start_indices``."""
        starts = self.starts[start_indices]
        ends = self.starts[start_indices + size] - 1
        return map(self.joined.__getitem__, map(slice, starts.tolist(), ends.tolist()))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of every word."""
        hash_spans = SpanHashes(np.frombuffer(self.joined, np.uint8))
        return hash_spans(self.starts[:-1], self.starts[1:])

    def byte_range(self, first_word: int, last_word: int) -> tuple[int, int]:
        """Return the UTF-8 byte range from ``first_word`` to ``last_word`` in their source text."""
        text_start = self._text_starts[self.owner[first_word]]
        end = (
            self._found_at[last_word]
            + self.starts[last_word + 1]
            - self.starts[last_word]
            - 1
        )
        return int(self._found_at[first_word] - text_start), int(end - text_start)

    def covered(self, start_indices: np.ndarray, size: int) -> np.ndarray:
        """Return a mask of the words covered by n-grams of ``size`` words at ``start_indices``.

        The start indices must be distinct.
        """
        coverage_deltas = np.zeros(len(self) + 1, np.int32)
        coverage_deltas[start_indices] += 1
        coverage_deltas[start_indices + size] -= 1
        return np.cumsum(coverage_deltas[:-1]) > 0

    def per_text(self, selected: np.ndarray) -> np.ndarray:
        """Count the ``selected`` words in each text."""
        return np.bincount(self.owner[selected], minlength=len(self.counts))


class SpanHashes:
    """Rolling hashes: after one pass over ``values``, any slice is hashed in constant time.

    Equal slices have the same hash across chunks. Collisions are possible, so callers that need
    exact matches must verify them.
    """

    def __init__(self, values: np.ndarray):
        self._powers = np.cumprod(np.full(len(values) + 1, _BASE, np.uint64))
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(self._powers[:-1] * values, out=self._sums[1:])
        self._unshift = np.uint64(pow(_BASE, -len(values), 1 << 64))

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        shifted = (self._sums[ends] - self._sums[starts]) * self._powers[::-1][starts]
        return scramble(shifted * self._unshift)


def scramble(values: np.ndarray) -> np.ndarray:
    """Mix uint64 values bijectively so that any subset of their bits can be used for bucketing."""
    mixed = (values ^ (values >> np.uint64(32))) * np.uint64(_MIX_MULTIPLIER)
    return mixed ^ (mixed >> np.uint64(29))
