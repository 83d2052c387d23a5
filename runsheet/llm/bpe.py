"""BPE encoding and decoding, using forced boundaries to vectorize the merges.

A merge always yields a vocabulary token, so two bytes that are not adjacent in any token can
never be merged. Pre-tokens are split at these boundaries; the fragments are merged independently
and then concatenated. The resulting ids match those of the tokenizers library.
"""

import json
import re
from array import array
from collections.abc import Iterator
from functools import cached_property
from heapq import heappop, heappush
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from runsheet.llm.batches import (
    with_computed_columns,
    broadcast_per_worker,
    positions_in_group,
    run_starts,
    cumulative_offsets,
    sanitized_text,
)
from runsheet.llm.pretokens import (
    BYTE_ALPHABET,
    TextEncoder,
    match_plain_word,
    read_tokenizer,
)

_BYTE_OF = {character: byte for byte, character in enumerate(BYTE_ALPHABET)}
_ABSORBED = _UNRANKED = -1
_NO_MERGE = 1 << 31
_SHARED_PASSES = 64


def encode(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Add or replace the ``ids`` column with the token ids of each full ``text``.

    No BOS or EOS token is added, but special token strings in a text are encoded as those tokens.
    Null and empty texts have no ids. Rows are independent: nothing is shuffled or deduplicated.
    """
    get_encoder = broadcast_per_worker(
        docs.sparkSession, _text_encoder, read_tokenizer(tokenizer_file)
    )
    return with_computed_columns(
        docs, sanitized_text(), "ids ARRAY<INT>", lambda texts: [get_encoder()(texts)]
    )


def decode(rows: DataFrame, tokenizer_file: str) -> DataFrame:
    """Add or replace the ``decoded`` column with the text of ``ids``, including special tokens.

    If the tokenizer has no decoder, tokens are joined with spaces. Null and unknown ids are
    skipped, and a null list decodes to an empty string.
    """
    get_decoder = broadcast_per_worker(
        rows.sparkSession, Decoder, read_tokenizer(tokenizer_file)
    )
    ids = F.expr("coalesce(ids, array())")
    return with_computed_columns(
        rows, ids, "decoded STRING", lambda id_lists: [get_decoder()(id_lists)]
    )


def encode_and_decode(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Apply ``encode`` and then ``decode``, using one Python worker per task instead of two."""
    get_codec = broadcast_per_worker(
        docs.sparkSession,
        lambda tokenizer_json: (_text_encoder(tokenizer_json), Decoder(tokenizer_json)),
        read_tokenizer(tokenizer_file),
    )

    def round_trip(texts: pa.Array) -> tuple:
        encoder, decoder = get_codec()
        ids = encoder(texts)
        return ids, decoder(ids)

    return with_computed_columns(
        docs, sanitized_text(), "ids ARRAY<INT>, decoded STRING", round_trip
    )


class FragmentEncoder:
    """Encodes a batch of short texts, vectorizing BPE merges across all their fragments."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        model = spec["model"]
        vocab = model["vocab"]
        word_suffix = model["end_of_word_suffix"] or ""
        self._byte_ids = np.array(
            [[vocab[c + suffix] for c in BYTE_ALPHABET] for suffix in ("", word_suffix)]
        )
        self._joinable = np.zeros((256, 256), bool)
        for a, b in {
            pair
            for token in vocab
            for pair in pairwise(token.removesuffix(word_suffix))
        }:
            self._joinable[_BYTE_OF[a], _BYTE_OF[b]] = True

        merges = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        pairs = np.array([vocab[a] << 32 | vocab[b] for a, b in merges])
        self._ranks = np.argsort(pairs)
        self._pairs = pairs[self._ranks]
        self._merged = np.array([vocab[a + b] for a, b in merges])

        self._special_ids = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        self._specials = re.compile(
            f"({'|'.join(map(re.escape, self._special_ids)) or '(?!)'})"
        )
        empty_model = {"model": model | {"vocab": {}, "merges": []}, "added_tokens": []}
        preprocessor = Tokenizer.from_str(json.dumps(spec | empty_model))
        self._normalizer = preprocessor.normalizer
        self._pre_tokenizer = preprocessor.pre_tokenizer

    def __call__(self, texts: list[str]) -> list[list[int]]:
        """Return the token ids of each text."""
        parts_by_text = list(map(self._pre_tokens, texts))
        words = [
            part for parts in parts_by_text for part in parts if isinstance(part, bytes)
        ]
        encoded, result = self._encode_words(words), []
        for parts in parts_by_text:
            result.append(ids := [])
            for part in parts:
                ids += next(encoded) if isinstance(part, bytes) else [part]
        return result

    def forced_boundaries(self, data: np.ndarray) -> np.ndarray:
        """Return a mask that is true where no token contains the pair (previous byte, byte)."""
        is_boundary = np.ones(len(data), bool)
        is_boundary[1:] = ~self._joinable[data[:-1], data[1:]]
        return is_boundary

    def _pre_tokens(self, text: str) -> list[bytes | int]:
        """Split a text into normalized pre-tokens (as bytes) and special tokens (as ids)."""
        if word := match_plain_word(text, self._normalizer is not None):
            return [word]
        pre_tokens = []
        for part in self._specials.split(text):
            if part in self._special_ids:
                pre_tokens.append(self._special_ids[part])
                continue
            normalized = (
                part
                if self._normalizer is None
                else self._normalizer.normalize_str(part)
            )
            pre_tokenized = self._pre_tokenizer.pre_tokenize_str(normalized)
            pre_tokens += [bytes(map(_BYTE_OF.get, word)) for word, _ in pre_tokenized]
        return pre_tokens

    def _encode_words(self, words: list[bytes]) -> Iterator[list[int]]:
        data = np.frombuffer(b"".join(words), np.uint8)
        offsets = cumulative_offsets(list(map(len, words)))
        symbols = self._byte_ids[0, data]
        word_ends = offsets[1:] - 1
        symbols[word_ends] = self._byte_ids[1, data[word_ends]]
        is_boundary = self.forced_boundaries(data)
        is_boundary[offsets[:-1]] = True
        self._merge(symbols, np.cumsum(is_boundary))
        is_token = symbols != _ABSORBED
        ids = symbols[is_token].tolist()
        return (
            ids[start:end]
            for start, end in pairwise(cumulative_offsets(is_token)[offsets].tolist())
        )

    def _merge(self, symbols: np.ndarray, fragment_ids: np.ndarray) -> None:
        """Merge in place: each pass merges all occurrences of each fragment's lowest-rank pair.

        Forced boundaries keep most fragments short. A long run of letters could need one pass per
        vocabulary token, so fragments left after the vectorized passes are merged individually.
        """
        indices = np.arange(len(symbols))
        ranks = np.full(len(symbols), _UNRANKED)
        for _ in range(_SHARED_PASSES):
            if not len(indices):
                return
            starts = run_starts(fragment_ids)
            ranks[starts - 1] = _NO_MERGE
            unranked = np.flatnonzero(ranks == _UNRANKED)
            ranks[unranked] = self._rank_of(
                symbols[indices[unranked]] << 32 | symbols[indices[unranked + 1]]
            )
            min_ranks = np.repeat(
                np.minimum.reduceat(ranks, starts), np.diff(starts, append=len(indices))
            )
            active = min_ranks != _NO_MERGE
            left = np.flatnonzero(active & (ranks == min_ranks))
            # When occurrences overlap, as in "aaaa", merge every other one.
            chain_starts = run_starts(left - np.arange(len(left)))
            left = left[
                positions_in_group(np.diff(chain_starts, append=len(left))) % 2 == 0
            ]

            symbols[indices[left]], symbols[indices[left + 1]] = (
                self._merged[ranks[left]],
                _ABSORBED,
            )
            ranks[left] = ranks[left - 1] = _UNRANKED
            active[left + 1] = False
            indices = indices[active]
            fragment_ids = fragment_ids[active]
            ranks = ranks[active]
        for fragment_indices in np.split(indices, run_starts(fragment_ids)[1:]):
            symbols[fragment_indices] = self._merge_alone(
                symbols[fragment_indices].tolist()
            )

    def _merge_alone(self, fragment: list[int]) -> array:
        """Merge one fragment's pairs by rank, then position, with a heap over a linked list."""
        size = len(fragment)
        # The sentinel never merges. It follows the last symbol and, at -1, precedes the first.
        symbols = array("i", [*fragment, _ABSORBED])
        prev_idx = array("i", range(-1, size))
        next_idx = array("i", [*range(1, size + 1), 0])
        heap = []

        def get_rank(left: int) -> int | None:
            return self._rank_by_pair.get(symbols[left] << 32 | symbols[next_idx[left]])

        def push_pair(left: int) -> None:
            if (rank := get_rank(left)) is not None:
                heappush(heap, rank * size + left)

        for left in range(size):
            push_pair(left)
        while heap:
            rank, left = divmod(heappop(heap), size)
            if get_rank(left) == rank:
                right = next_idx[left]
                symbols[left], symbols[right] = self._merged[rank], _ABSORBED
                next_idx[left], prev_idx[next_idx[right]] = next_idx[right], left
                push_pair(prev_idx[left])
                push_pair(left)
        return symbols[:size]

    @cached_property
    def _rank_by_pair(self) -> dict[int, int]:
        return dict(zip(self._pairs.tolist(), self._ranks.tolist()))

    def _rank_of(self, pairs: np.ndarray) -> np.ndarray:
        indices = np.minimum(np.searchsorted(self._pairs, pairs), len(self._pairs) - 1)
        return np.where(self._pairs[indices] == pairs, self._ranks[indices], _NO_MERGE)


class Decoder:
    """Decodes lists of token ids to text with one vocabulary lookup per chunk."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        self._byte_level = spec["decoder"] is not None
        if self._byte_level and spec["decoder"]["type"] != "ByteLevel":
            raise ValueError(f"the {spec['decoder']['type']} decoder is not supported")
        to_bytes = (
            (lambda token: bytes(map(_BYTE_OF.get, token)))
            if self._byte_level
            else str.encode
        )
        tokens = {
            token_id: to_bytes(token)
            for token, token_id in spec["model"]["vocab"].items()
        }
        tokens |= {
            token["id"]: token["content"].encode() for token in spec["added_tokens"]
        }
        self._tokens = pa.array(map(tokens.get, range(max(tokens) + 1)), pa.binary())

    def __call__(self, id_lists: pa.Array) -> list[str]:
        """Return the decoded text for each list of token ids."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        tokens = self._tokens.take(
            pa.array(ids, mask=(ids < 0) | (ids >= len(self._tokens)))
        )
        offsets = cumulative_offsets(pc.list_value_length(id_lists).to_numpy())
        if tokens.null_count:
            offsets = cumulative_offsets(
                tokens.is_valid().to_numpy(zero_copy_only=False)
            )[offsets]
            tokens = tokens.drop_null()
        separator = b"" if self._byte_level else b" "
        joined = pc.binary_join(pa.ListArray.from_arrays(offsets, tokens), separator)
        return [text.decode(errors="replace") for text in joined.to_pylist()]


def _text_encoder(tokenizer_json: str) -> TextEncoder:
    return TextEncoder(FragmentEncoder(tokenizer_json))
