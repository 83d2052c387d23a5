"""Store token ids as length-delimited binary records, with an offset index for random access.

A record set is a folder containing ``records/`` (one file per shard), ``index/`` (a Parquet row
per record) and ``shards/`` (a Parquet row per file, written last). All numbers are little-endian:

    uint64  length of the payload
    uint32  masked CRC-32 of the length field
    bytes   payload: the ids as uint16, or as uint32 if the vocabulary needs it
    uint32  masked CRC-32 of the payload

Each task attempt writes a uniquely named file, and Spark commits the index rows of only one
attempt. A lost executor can therefore leave an orphaned file, but never a corrupt record set.
"""

import json
import zlib
from collections.abc import Callable, Iterator
from functools import partial
from itertools import chain, groupby
from operator import itemgetter
from urllib.parse import quote
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runsheet.functions.syntax import exprs, literal
from runsheet.llm.batches import (
    chunk_ranges,
    broadcast_per_worker,
    cumulative_offsets,
    sanitized_text,
)
from runsheet.llm.pretokens import TextEncoder, library_encoder, read_tokenizer
from runsheet.sources.files import HadoopFileSystem

_LENGTH_BYTES, _CHECKSUM_BYTES = 8, 4
FRAME_BYTES = _LENGTH_BYTES + 2 * _CHECKSUM_BYTES
# Standard CRC mask constant for record log formats, added to the rotated checksum.
_MASK_DELTA = 0xA282EAD8

Batches = Iterator[pa.RecordBatch]


def write_records(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int,
    shards: int | None = None,
) -> None:
    """Write one record per row to a new ``folder``: all token ids of ``text``, then ``end_id``.

    Records are sorted by ascending ``doc_id`` within and across files, with nulls last. Rows with
    duplicate ids are all written, ordered by a hash of their text. Null or empty text produces
    only the end id, empty input produces an empty record set, and other columns are ignored.
    Spark chooses the number of files unless ``shards`` is given.
    """
    spark = docs.sparkSession
    tokenizer_json = read_tokenizer(tokenizer_file)
    spec = json.loads(tokenizer_json)
    vocab_ids = chain(
        spec["model"]["vocab"].values(), map(itemgetter("id"), spec["added_tokens"])
    )
    id_bytes = 2 if max(end_id, *vocab_ids) < 1 << 16 else 4
    write = partial(
        _write_shard,
        folder=_records_uri(spark, folder),
        encoder=broadcast_per_worker(
            spark, lambda spec: TextEncoder(library_encoder(spec)), tokenizer_json
        ),
        end=end_id.to_bytes(id_bytes, "little"),
    )

    df = docs.select(F.col("doc_id").cast("long"), sanitized_text().alias("text"))
    order = [F.col("doc_id").asc_nulls_last(), F.xxhash64("text")]
    sharded_df = (
        df.repartitionByRange(shards, *order)
        if shards
        else df.repartitionByRange(*order)
    )
    schema = "doc_id LONG, file STRING, offset LONG, n_tokens LONG, tokens_before LONG"
    sharded_df.sortWithinPartitions(*order).mapInArrow(write, schema).write.parquet(
        f"{folder}/index"
    )

    index = spark.read.parquet(f"{folder}/index")
    file_stats = index.groupBy("file").agg(
        *exprs("count(*) AS records", "sum(n_tokens) AS tokens")
    )
    file_stats.selectExpr(
        "*",
        "sum(tokens) OVER (ORDER BY file) - tokens AS file_start",
        f"{id_bytes} AS id_bytes",
    ).write.parquet(f"{folder}/shards")


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Return each record's location and ``start``, its token offset within the record set."""
    index, shards = (
        spark.read.parquet(f"{folder}/{table}") for table in ("index", "shards")
    )
    return index.join(shards, "file").selectExpr(
        "doc_id",
        "file_start + tokens_before AS start",
        "n_tokens",
        f"concat({literal(_records_uri(spark, folder))}, '/', file) AS path",
        "offset",
        "id_bytes",
    )


def shuffle_index(index: DataFrame, seed: int) -> DataFrame:
    """Return the index in a reproducible random order, without rewriting the record files."""
    return index.orderBy(F.xxhash64(F.lit(seed), "start"), "start")


def read_records(index: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``start`` and ``ids`` for the records referenced by ``index``.

    ``index`` may be any subset of ``read_index``, in any order. A corrupt record fails the job.
    """
    return _read_indexed_records(index, "ids ARRAY<INT>", _as_lists)


def checksum_records(index: DataFrame) -> DataFrame:
    """Like ``read_records``, but return ``n_tokens`` and ``ids_crc32`` instead of ``ids``.

    The checksum covers the ids as little-endian 32-bit integers, regardless of their stored width.
    """
    return _read_indexed_records(index, "n_tokens LONG, ids_crc32 LONG", _as_checksums)


def encode_record(payload: bytes) -> bytes:
    """Frame ``payload`` as a record with a length prefix and checksums."""
    length = len(payload).to_bytes(_LENGTH_BYTES, "little")
    return b"".join(
        [length, _masked_checksum(length), payload, _masked_checksum(payload)]
    )


def decode_record(record: bytes) -> bytes:
    """Return a record's payload. Raises ``ValueError`` on a length or checksum mismatch."""
    payload = record[_LENGTH_BYTES + _CHECKSUM_BYTES : -_CHECKSUM_BYTES]
    if encode_record(payload) != record:
        raise ValueError("damaged record: its length or a checksum does not match")
    return payload


def _masked_checksum(data: bytes) -> bytes:
    """Compute a CRC-32, masked so it stays reliable for data with embedded checksums."""
    crc = zlib.crc32(data)
    masked = ((crc >> 15 | crc << 17) + _MASK_DELTA) & 0xFFFFFFFF
    return masked.to_bytes(_CHECKSUM_BYTES, "little")


def _records_uri(spark: SparkSession, folder: str) -> str:
    """Resolve ``folder/records`` as Spark does and return it as a PyArrow-compatible URI."""
    scheme, path = (
        HadoopFileSystem(spark, folder).qualified(f"{folder}/records").split(":", 1)
    )
    return f"{'s3' if scheme == 's3a' else scheme}:{quote(path, safe='/:@')}"


def _write_shard(
    batches: Batches, folder: str, encoder: Callable, end: bytes
) -> Batches:
    chunks = (
        batch[start:stop]
        for batch in batches
        for start, stop in chunk_ranges(pc.binary_length(batch["text"]).to_numpy())
    )
    if (first_chunk := next(chunks, None)) is None:
        return
    fs, path = FileSystem.from_uri(folder)
    fs.create_dir(path)
    file_name = f"shard-{TaskContext.get().partitionId():08d}-{uuid4().hex}.bin"
    offset = total_tokens = 0
    with fs.open_output_stream(f"{path}/{file_name}") as file:
        for chunk in chain([first_chunk], chunks):
            ids = encoder()(chunk["text"])
            packed = ids.values.to_numpy().astype(f"<u{len(end)}")
            bounds = ids.offsets.to_numpy()
            records = [
                encode_record(tokens.tobytes() + end)
                for tokens in np.split(packed, bounds[1:-1])
            ]
            file.write(b"".join(records))

            n_tokens = np.diff(bounds).astype(np.int64) + 1
            *offsets, offset = offset + cumulative_offsets(
                n_tokens * len(end) + FRAME_BYTES
            )
            *tokens_before, total_tokens = total_tokens + cumulative_offsets(n_tokens)
            columns = [
                chunk["doc_id"],
                [file_name] * len(chunk),
                offsets,
                n_tokens,
                tokens_before,
            ]
            column_names = ["doc_id", "file", "offset", "n_tokens", "tokens_before"]
            yield pa.record_batch(columns, column_names)


def _read_indexed_records(
    index: DataFrame, schema: str, to_columns: Callable[[list], dict]
) -> DataFrame:
    def read_partition(batches: Batches) -> Batches:
        for batch in batches:
            for start, stop in chunk_ranges(batch["n_tokens"].to_numpy()):
                chunk = batch[start:stop]
                key_columns = {name: chunk[name] for name in ("doc_id", "start")}
                yield pa.record_batch(key_columns | to_columns(_read_chunk(chunk)))

    locations_df = index.select(
        "doc_id", "start", "path", "offset", "n_tokens", "id_bytes"
    )
    return locations_df.mapInArrow(read_partition, f"doc_id LONG, start LONG, {schema}")


def _as_lists(records: list[np.ndarray]) -> dict:
    offsets = cumulative_offsets(list(map(len, records)))
    return {
        "ids": pa.ListArray.from_arrays(
            offsets, np.concatenate(records).astype(np.int32)
        )
    }


def _as_checksums(records: list[np.ndarray]) -> dict:
    checksums = [zlib.crc32(ids.astype("<u4")) for ids in records]
    return {"n_tokens": list(map(len, records)), "ids_crc32": checksums}


def _read_chunk(chunk: pa.RecordBatch) -> list[np.ndarray]:
    """Read each record's token ids, opening each file once and coalescing contiguous reads."""
    paths = chunk["path"].to_pylist()
    offsets = chunk["offset"].to_numpy()
    widths = chunk["id_bytes"].to_numpy()
    ends = offsets + chunk["n_tokens"].to_numpy() * widths + FRAME_BYTES
    ids = [None] * len(chunk)
    sorted_rows = sorted(range(len(chunk)), key=lambda row: (paths[row], offsets[row]))
    for uri, rows in groupby(sorted_rows, paths.__getitem__):
        fs, path = FileSystem.from_uri(uri)
        rows = np.fromiter(rows, np.int64)
        with fs.open_input_file(path) as file:
            for run in np.split(
                rows, np.flatnonzero(offsets[rows[1:]] != ends[rows[:-1]]) + 1
            ):
                run_start = offsets[run[0]]
                data = file.read_at(ends[run[-1]] - run_start, run_start)
                for row in run:
                    payload = decode_record(
                        data[offsets[row] - run_start : ends[row] - run_start]
                    )
                    ids[row] = np.frombuffer(payload, f"<u{widths[row]}")
    return ids
