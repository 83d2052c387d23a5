"""Helpers for applying vectorised Python functions to a column in bounded-size chunks."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from runsheet.functions.syntax import quote_identifier

CHUNK_SIZE = 1 << 20
_ROW_OVERHEAD = 256


def sanitized_text() -> Column:
    """Return the ``text`` column with nulls as empty strings and invalid UTF-8 replaced."""
    return F.expr("make_valid_utf8(coalesce(text, ''))")


def with_struct_fields(
    df: DataFrame, struct: Column, field_names: Sequence[str]
) -> DataFrame:
    """Flatten a struct into columns, replacing existing columns listed in ``field_names``.

    Expanding through a generator prevents filter pushdown from evaluating the struct twice.
    """
    other_cols = [
        quote_identifier(name) for name in df.columns if name.lower() not in field_names
    ]
    return df.select(*other_cols, F.inline(F.array(struct)))


def with_computed_columns(
    df: DataFrame,
    input_col: Column,
    schema: str,
    compute: Callable[[pa.Array], Sequence],
) -> DataFrame:
    """Apply ``compute`` to each chunk of ``input_col`` and add the columns defined by ``schema``.

    Requires no shuffle, and only ``input_col`` is sent to the Python workers.
    """
    struct = StructType.fromDDL(schema)
    fields = list(to_arrow_type(struct))

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for chunk in chunks(batches):
            columns = zip(compute(chunk), fields, strict=True)
            arrays = [pa.array(values, field.type) for values, field in columns]
            yield pa.StructArray.from_arrays(arrays, fields=fields)

    return with_struct_fields(
        df, F.arrow_udf(process_batches, struct)(input_col), struct.names
    )


def chunks(batches: Iterable[pa.Array]) -> Iterator[pa.Array]:
    """Split string or list arrays into slices of about ``CHUNK_SIZE`` bytes or items.

    Values are never split, so task memory scales with the largest value, not total input size.
    """
    for batch in batches:
        length_fn = (
            pc.list_value_length if pa.types.is_nested(batch.type) else pc.binary_length
        )
        for start, end in chunk_ranges(length_fn(batch).to_numpy()):
            yield batch[start:end]


def chunk_ranges(sizes: np.ndarray) -> Iterator[tuple[int, int]]:
    """Return ``(start, end)`` ranges of consecutive rows totalling about ``CHUNK_SIZE`` each."""
    chunk_ids = cumulative_offsets(sizes + _ROW_OVERHEAD)[:-1] // CHUNK_SIZE
    return pairwise([*run_starts(chunk_ids).tolist(), len(sizes)])


def broadcast_per_worker(
    spark: SparkSession, factory: Callable, *data: object
) -> Callable:
    """Broadcast plain ``data`` and return a getter that caches ``factory(*data)`` per worker."""
    broadcast = spark.sparkContext.broadcast({"data": data})

    def get_or_create():
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = factory(*cache["data"])
        return cache["built"]

    return get_or_create


def text_bytes(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated UTF-8 bytes of the texts and their boundary offsets."""
    _, offsets_buffer, data = (texts := texts.cast(pa.large_string())).buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return data[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0]


def code_points(data: bytes) -> np.ndarray:
    """Decode UTF-8 bytes into an array of Unicode code points."""
    return np.frombuffer(data.decode().encode("utf-32-le"), "<u4")


def cumulative_offsets(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the prefix sums of ``sizes``: each start offset, followed by the total."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def group_indices(sizes: np.ndarray) -> np.ndarray:
    """Return each element's group index, given the sizes of contiguous groups."""
    return np.repeat(np.arange(len(sizes)), sizes)


def positions_in_group(sizes: np.ndarray) -> np.ndarray:
    """Return each element's index within its group, given the sizes of contiguous groups."""
    offsets = cumulative_offsets(sizes)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], sizes)
