"""Surrogate key generation without a database sequence or a single-partition sort."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NUM_KEY_BUCKETS = 256


def assign_surrogate_keys(
    df: DataFrame, natural_key: Sequence[str], key: str, max_key: int
) -> DataFrame:
    """Fill each null ``key`` with a unique surrogate key greater than ``max_key``.

    Rows are hashed into buckets that are numbered independently: bucket *n* assigns keys from
    offset *n* in steps of ``NUM_KEY_BUCKETS``. Keys therefore have gaps, but depend only on the
    set of new rows, so a retried task assigns the same keys.
    """
    columns = ", ".join(natural_key)
    bucket = f"pmod(xxhash64({columns}), {NUM_KEY_BUCKETS})"
    row_number = f"row_number() OVER (PARTITION BY {bucket} ORDER BY {key} NULLS FIRST, {columns})"
    new_key = f"{max_key + 1}L + {bucket} + ({row_number} - 1L) * {NUM_KEY_BUCKETS}"
    return df.withColumn(key, F.expr(f"coalesce({key}, {new_key})"))
