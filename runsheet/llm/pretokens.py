"""Load tokenizer files and split texts into pre-tokens that can be encoded independently.

Byte-level BPE tokenizers never merge across pre-token boundaries. This module splits only at
guaranteed boundaries, so one of its pre-tokens may span several of the tokenizer's own, but
encoding them separately always gives the same ids as encoding the whole text.
"""

import json
import os
import re
import string
import unicodedata
from array import array
from codecs import charmap_decode
from collections.abc import Callable
from itertools import count
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from runsheet.llm.batches import code_points, cumulative_offsets, text_bytes

CACHE_ENTRIES = 1 << 18
_MAX_CACHED_KEY_LENGTH = 48

# Split pattern for tokenizers that drop whitespace and use end-of-word markers instead.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_KNOWN_PIPELINES = (
    [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}],
    [
        {"type": "NFC"},
        {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
        {"type": "Lowercase"},
        {"pattern": {"Regex": _WORD_PATTERN}, "behavior": "Removed", "invert": True},
        {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
    ],
)

_PLAIN_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ÿ]+")
_OTHER, _WORD, _PUNCTUATION, _RARE_SPACE, _SPACE, _BREAK = range(6)


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def read_tokenizer(path: str) -> str:
    """Return the JSON of a byte-level BPE tokenizer, with truncation and padding disabled.

    Raises ``ValueError`` if this module cannot split at the tokenizer's pre-token boundaries.
    """
    spec = json.loads(Path(path).read_text("utf-8"))
    normalizer = spec["normalizer"]
    splitter = spec["pre_tokenizer"] or {}
    model = spec["model"]
    steps = normalizer.get("normalizers", [normalizer]) if normalizer else []
    steps = steps + splitter.get("pretokenizers", [splitter])
    pipeline_supported = any(
        len(known) == len(steps)
        and all(a.items() <= b.items() for a, b in zip(known, steps))
        for known in _KNOWN_PIPELINES
    )
    model_supported = model["type"] == "BPE" and not any(
        map(model.get, ("dropout", "continuing_subword_prefix", "ignore_merges"))
    )
    special_tokens_supported = all(
        re.fullmatch(r"<\|[a-z]+\|>", token["content"])
        and not any(map(token.get, ("single_word", "lstrip", "rstrip", "normalized")))
        for token in spec["added_tokens"]
    )
    if not (pipeline_supported and model_supported and special_tokens_supported):
        raise ValueError(
            f"{path} is not a byte-level BPE tokenizer of a supported kind"
        )
    return json.dumps(spec | {"truncation": None, "padding": None})


def match_plain_word(pre_token: str, normalize: bool) -> bytes | None:
    """Return the UTF-8 bytes of a Latin-1 word, which can skip the pre-tokenizer, or else None."""
    if _PLAIN_WORD.fullmatch(pre_token):
        return (pre_token.lstrip().lower() if normalize else pre_token).encode()
    return None


def library_encoder(tokenizer_json: str) -> Callable[[list[str]], list[list[int]]]:
    """Return a function that encodes each pre-token with the ``tokenizers`` library."""
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenize = tokenizer.model.tokenize
    normalize = tokenizer.normalizer is not None

    def encode(pre_token: str) -> list[int]:
        if word := match_plain_word(pre_token, normalize):
            return [
                tok.id
                for tok in tokenize(charmap_decode(word, "strict", BYTE_ALPHABET)[0])
            ]
        return tokenizer.encode(pre_token, add_special_tokens=False).ids

    return lambda pre_tokens: list(map(encode, pre_tokens))


def split_pre_tokens(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into a flat, ordered array of pre-tokens, with each text's offset into it."""
    data, _ = text_bytes(texts)
    char_classes = _CHARACTER_CLASSES.take(code_points(data), mode="clip")
    is_word = char_classes == _WORD
    is_whitespace = char_classes >= _SPACE
    is_boundary = np.zeros(len(char_classes) + 1, bool)
    is_boundary[1:-1] = (
        (char_classes[:-1] < _RARE_SPACE) & is_whitespace[1:]
        | is_word[:-1] & (char_classes[1:] == _PUNCTUATION)
        | (char_classes[:-1] == _BREAK) & is_word[1:]
    )
    text_starts = cumulative_offsets(pc.utf8_length(texts).to_numpy())
    is_boundary[text_starts] = True
    # Split off the last character of a whitespace run only if a word follows in the same text.
    is_word[text_starts[text_starts < len(is_word)]] = False
    is_boundary[:-2] |= is_whitespace[:-1] & is_word[1:]

    boundaries = np.flatnonzero(is_boundary)
    character_starts = np.flatnonzero(
        np.frombuffer(data + b" ", np.uint8) & 0xC0 != 0x80
    )
    buffers = map(pa.py_buffer, (character_starts[boundaries], data))
    pre_tokens = pa.LargeStringArray.from_buffers(len(boundaries) - 1, *buffers)
    return pre_tokens, np.searchsorted(boundaries, text_starts)


class Cache:
    """A bounded, two-generation cache of ``compute`` results. Only short keys are cached."""

    def __init__(
        self, compute: Callable[[list[str]], list], capacity: int = CACHE_ENTRIES
    ):
        self._compute, self._capacity = compute, capacity
        self._recent, self._older = {}, {}

    def __call__(self, keys: list[str]) -> list:
        """Return the value for each key, computing cache misses. ``keys`` must be distinct."""
        if len(self._recent) >= self._capacity:
            self._recent, self._older = {}, self._recent
        values = list(map(self._recent.get, keys))
        miss_indices = [i for i, value in enumerate(values) if value is None]
        uncached_keys = [keys[i] for i in miss_indices if keys[i] not in self._older]
        computed = dict(zip(uncached_keys, self._compute(uncached_keys)))
        for i in miss_indices:
            key = keys[i]
            values[i] = computed[key] if key in computed else self._older.pop(key)
            if len(key) <= _MAX_CACHED_KEY_LENGTH:
                self._recent[key] = values[i]
        return values


class TextEncoder:
    """Encodes texts, calling ``encode`` only for pre-tokens that are not already cached."""

    def __init__(self, encode: Callable[[list[str]], list[list[int]]]):
        self._packed = Cache(
            lambda keys: [array("i", ids).tobytes() for ids in encode(keys)]
        )

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text."""
        pre_tokens, offsets = split_pre_tokens(texts)
        pre_tokens = pre_tokens.dictionary_encode()
        packed = self._packed(
            pre_tokens.dictionary.to_numpy(zero_copy_only=False).tolist()
        )
        lengths = np.fromiter(map(len, packed), np.int64, len(packed)) // 4
        flat_ids = np.frombuffer(b"".join(packed), np.int32)
        ids = pa.ListArray.from_arrays(cumulative_offsets(lengths), flat_ids).take(
            pre_tokens.indices
        )
        return pa.ListArray.from_arrays(ids.offsets.take(offsets), ids.values)


def _classify_character(character: str) -> int:
    if character in string.whitespace:
        return _SPACE if character == " " else _BREAK
    if character.isspace() or character == "\N{MONGOLIAN VOWEL SEPARATOR}":
        return _RARE_SPACE
    if character in string.punctuation:
        # A pipe may end the name of a special token, which must not be split.
        return _OTHER if character == "|" else _PUNCTUATION
    # Accept only characters that are letters in every Unicode version and after normalization.
    is_letter = (
        character.isalpha()
        and unicodedata.ucd_3_2_0.category(character).startswith("L")
        and unicodedata.normalize("NFC", character).lower().isalpha()
    )
    return _WORD if is_letter or character in string.digits else _OTHER


def _build_byte_alphabet() -> str:
    """Build the byte-level alphabet: visible bytes map to themselves, the rest to U+0100 and up."""
    substitutes = map(chr, count(256))
    characters = map(chr, range(256))
    return "".join(
        c if c.isprintable() and c != " " else next(substitutes) for c in characters
    )


BYTE_ALPHABET = _build_byte_alphabet()
_CHARACTER_CLASSES = np.array(
    [_classify_character(chr(code)) for code in range(1 << 16)], np.uint8
)
