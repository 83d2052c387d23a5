import os
import struct
import zlib
from itertools import accumulate

import pytest
from pyspark import TaskContext
from tokenizers import Tokenizer

from runsheet.llm import queries, records
from runsheet.llm.pretokens import tokenizer_path
from runsheet.llm.records import (
    encode_record,
    read_index,
    read_records,
    shuffle_index,
    decode_record,
    write_records,
)
from tests.helpers import assert_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, create_documents_df, prose, table

TOKENIZER_PATH = tokenizer_path("word_bpe_49k.json")
TEXTS = EDGE_CASE_TEXTS + [prose(seed, 30) for seed in range(40)]


def encode_with_eos(texts, eos_id=2):
    encode = Tokenizer.from_file(TOKENIZER_PATH).encode
    return [
        encode(text or "", add_special_tokens=False).ids + [eos_id] for text in texts
    ]


def compute_masked_crc(data):
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + 0xA282EAD8) % 2**32


def read_records_sequentially(path):
    data = path.read_bytes()
    while data:
        length, length_checksum = struct.unpack_from("<QI", data)
        *ids, payload_checksum = struct.unpack_from(f"<{length // 2}HI", data, 12)
        assert (length_checksum, payload_checksum) == (
            compute_masked_crc(data[:8]),
            compute_masked_crc(data[12 : 12 + length]),
        )
        data = data[16 + length :]
        yield ids


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("records") / "a set 100%"
    write_records(
        create_documents_df(spark, TEXTS).repartition(5),
        str(output_dir),
        TOKENIZER_PATH,
        2,
        shards=3,
    )
    return output_dir


def test_shards_contain_all_documents_in_order(folder):
    shard_paths = sorted((folder / "records").iterdir())
    assert len(shard_paths) == 3
    assert [
        ids for path in shard_paths for ids in read_records_sequentially(path)
    ] == encode_with_eos(TEXTS)


def test_index_supports_shuffled_reads(spark, folder):
    rows = read_records(shuffle_index(read_index(spark, str(folder)), seed=7)).collect()
    ids = encode_with_eos(TEXTS)
    assert sorted(rows) == list(
        zip(range(len(ids)), accumulate(map(len, ids), initial=0), ids)
    )
    assert rows != sorted(rows)


def test_decode_rejects_corrupted_or_truncated_records():
    record = encode_record(b"payload!")
    assert decode_record(record) == b"payload!"
    for i in range(len(record)):
        for corrupted in (
            record[:i] + bytes([record[i] ^ 1]) + record[i + 1 :],
            record[:i],
        ):
            with pytest.raises(ValueError, match="damaged"):
                decode_record(corrupted)


def test_handles_32_bit_token_ids_edge_case_keys_and_orphaned_shards(spark, tmp_path):
    docs_df = table(
        spark,
        "doc_id LONG, text STRING",
        [(None, "z"), (4, "a b"), (4, "a b"), (-1, "")],
    )
    write_records(docs_df, str(tmp_path), TOKENIZER_PATH, end_id=70_000)
    (tmp_path / "records" / "shard-00000000-lost.bin").write_bytes(b"half a rec")
    empty_text_ids, duplicate_text_ids, null_key_ids = encode_with_eos(
        ["", "a b", "z"], 70_000
    )
    rows = read_records(read_index(spark, str(tmp_path))).orderBy("start").collect()
    assert rows == [
        (-1, 0, empty_text_ids),
        (4, 1, duplicate_text_ids),
        (4, 4, duplicate_text_ids),
        (None, 7, null_key_ids),
    ]


def test_task_retry_after_partial_write_loses_no_records(spark, tmp_path, monkeypatch):
    def chunk_rows_and_crash_first_attempt(sizes):
        for i in range(len(sizes)):
            if i == 5 and TaskContext.get().attemptNumber() == 0:
                os._exit(1)
            yield i, i + 1

    with monkeypatch.context() as patch:
        patch.setattr(records, "chunk_ranges", chunk_rows_and_crash_first_attempt)
        write_records(
            create_documents_df(spark, TEXTS),
            str(tmp_path),
            TOKENIZER_PATH,
            2,
            shards=2,
        )
    assert len(list((tmp_path / "records").iterdir())) == 4
    rows = read_records(read_index(spark, str(tmp_path))).orderBy("start").collect()
    ids = encode_with_eos(TEXTS)
    assert rows == list(zip(range(len(ids)), accumulate(map(len, ids), initial=0), ids))


def test_write_fails_if_output_already_exists(spark, folder):
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        write_records(
            create_documents_df(spark, ["again"]), str(folder), TOKENIZER_PATH, 2
        )


def test_token_records_reports_offsets_counts_and_checksums(spark, sample):
    docs = sorted(queries.read_corpus_table(spark, sample, "documents").collect())
    ids = encode_with_eos(row.text for row in docs)
    expected = [
        (
            row.doc_id,
            start,
            len(token_ids),
            zlib.crc32(struct.pack(f"<{len(token_ids)}I", *token_ids)),
        )
        for row, start, token_ids in zip(
            docs, accumulate(map(len, ids), initial=0), ids
        )
    ]
    assert_rows(
        queries.token_records(spark, sample),
        "doc_id start n_tokens ids_crc32",
        expected,
    )
