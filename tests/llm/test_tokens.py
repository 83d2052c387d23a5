import random
from itertools import chain

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from runsheet.llm import bpe
from runsheet.llm.pretokens import (
    Cache,
    TextEncoder,
    library_encoder,
    read_tokenizer,
    split_pre_tokens,
    tokenizer_path,
)
from runsheet.llm.token_counts import count_tokens, find_frequent_pre_tokens
from tests.helpers import get_physical_plan
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_column_by_doc_id,
    create_documents_df,
    prose,
    table,
)

EDGE_CASE_FRAGMENTS = [
    *" \n\t\r\v\x1c\x85\xa0\u2003\u180e\u3000'|<>=.,aZs1é²İΣ",
    *"\u0301\u0338\u0958\u1100\u1161한😀",
    *("  ", "'ll", "'s", "<|endoftext|>", "<|startoftext|>", "the", "</w>"),
]


@pytest.fixture(scope="module")
def fragment_encoder(tokenizer_file):
    return bpe.FragmentEncoder(read_tokenizer(tokenizer_file))


@pytest.fixture(scope="module", params=[bpe.FragmentEncoder, library_encoder])
def text_encoder(request, tokenizer_file):
    return TextEncoder(request.param(read_tokenizer(tokenizer_file)))


def test_splits_prose_into_individual_pre_tokens():
    pre_tokens, offsets = split_pre_tokens(pa.array(["Café, au  lait.\nOui", "", "x"]))
    assert pre_tokens.to_pylist() == [
        "Café",
        ",",
        " au",
        " ",
        " lait",
        ".",
        "\n",
        "Oui",
        "x",
    ]
    assert offsets.tolist() == [0, 8, 8, 9]


def test_encoding_matches_library_for_edge_case_sequences(text_encoder, library_ids):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randint(0, 12)))
        for _ in range(20_000)
    ]
    encoded = text_encoder(pa.array(texts)).to_pylist()
    assert [text for text, ids in zip(texts, encoded) if ids != library_ids(text)] == []


def test_encoding_matches_library_across_unicode_ranges(text_encoder, library_ids):
    characters = map(
        chr, chain(range(0x3400), range(0xA000, 0xAD00), range(0xF900, 0x10400))
    )
    texts = [f"{c}.  {c}  a\n\n{c}" for c in characters]
    encoded = text_encoder(pa.array(texts)).to_pylist()
    assert [text for text, ids in zip(texts, encoded) if ids != library_ids(text)] == []


@settings(deadline=None, database=None)
@given(texts=st.lists(st.text(), min_size=1, max_size=5))
def test_encoding_matches_library_for_arbitrary_text(text_encoder, library_ids, texts):
    encoded = text_encoder(pa.array(texts))
    assert encoded.to_pylist() == list(map(library_ids, texts))


def test_byte_pairs_absent_from_vocabulary_force_boundaries(fragment_encoder):
    boundary_mask = fragment_encoder.forced_boundaries(
        np.frombuffer(b"the\x00end", np.uint8)
    )
    assert np.flatnonzero(boundary_mask).tolist() == [0, 3, 4]


@pytest.mark.parametrize("alphabet", ["acgt", "etaoinshrdlqxz", "東京大阪の人は", "=-"])
def test_encodes_long_texts_without_spaces(fragment_encoder, library_ids, alphabet):
    text = "".join(random.Random(0).choices(alphabet, k=20_000))
    assert fragment_encoder([text]) == [library_ids(text)]


@pytest.mark.parametrize("passes", [0, 1, 3])
def test_token_ids_are_independent_of_shared_pass_count(
    fragment_encoder, library_ids, monkeypatch, passes
):
    monkeypatch.setattr(bpe, "_SHARED_PASSES", passes)
    texts = [
        *filter(None, EDGE_CASE_TEXTS[:-1]),
        prose(1, 500),
        *("a" * size for size in range(20)),
    ]
    assert fragment_encoder(texts) == list(map(library_ids, texts))
    assert fragment_encoder(["", "a"]) == [[], library_ids("a")]


def test_encoding_and_decoding_match_library(
    spark, tokenizer_file, library, library_ids
):
    encoded_df = bpe.encode(create_documents_df(spark, EDGE_CASE_TEXTS), tokenizer_file)
    rows = sorted(
        bpe.decode(encoded_df, tokenizer_file)
        .select("doc_id", "ids", "decoded")
        .collect()
    )
    assert [row.ids for row in rows] == list(map(library_ids, EDGE_CASE_TEXTS))
    assert all(
        row.decoded == library.decode(row.ids, skip_special_tokens=False)
        for row in rows
    )
    round_trip_df = bpe.encode_and_decode(
        create_documents_df(spark, EDGE_CASE_TEXTS), tokenizer_file
    )
    assert sorted(round_trip_df.drop("text").collect()) == rows


def test_decoding_skips_unknown_ids_and_handles_truncated_utf8(
    spark, tokenizer_file, library
):
    rows = [(0, None), (1, [500, None, 10**6, -1, 501]), (2, [127])]
    decoded_df = bpe.decode(
        table(spark, "doc_id LONG, ids ARRAY<INT>", rows), tokenizer_file
    )
    assert collect_column_by_doc_id(decoded_df, "decoded") == [
        "",
        library.decode([500, 501]),
        library.decode([127]),
    ]


def test_rejects_unsupported_pre_tokenizer(tmp_path):
    spec = read_tokenizer(tokenizer_path("byte_bpe_50k.json"))
    (tmp_path / "t.json").write_text(
        spec.replace('"use_regex": true', '"use_regex": false')
    )
    with pytest.raises(ValueError, match="supported"):
        read_tokenizer(str(tmp_path / "t.json"))


@pytest.mark.parametrize(
    "frequent", [None, [], [" echo", "echo\x00", "x" * 15, "x" * 16, ""]]
)
def test_token_counts_match_library_for_any_broadcast_table(
    spark, tokenizer_file, library_ids, frequent
):
    texts = [*EDGE_CASE_TEXTS, "x" * 15, "x" * 16, "x" * 15 + "y"]
    counts_df = count_tokens(
        create_documents_df(spark, texts), tokenizer_file, frequent
    )
    assert collect_column_by_doc_id(counts_df, "n_tokens") == [
        len(library_ids(text)) for text in texts
    ]
    assert "Exchange" not in get_physical_plan(counts_df)


def test_frequent_pre_tokens_are_bounded_and_include_heavy_hitters(spark):
    texts = [prose(seed, 300) for seed in range(20)] + [" often" * 1000]
    pre_tokens = find_frequent_pre_tokens(create_documents_df(spark, texts), entries=16)
    assert " often" in pre_tokens and len(pre_tokens) <= 16


def test_cache_retains_recently_used_keys_and_evicts_others():
    cache_misses = []
    cache = Cache(
        lambda keys: cache_misses.extend(keys) or list(map(len, keys)), capacity=2
    )
    for keys in (["a", "bb"], ["a", "c"], ["a", "d"], ["a", "bb"]):
        assert cache(keys) == list(map(len, keys))
    assert cache_misses == ["a", "bb", "c", "d", "bb"]
