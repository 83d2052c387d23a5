"""Repartitioning that bounds the number of rows per task.

Spark sizes tasks by compressed bytes. A measurement takes about 4 bytes in Parquet but over 100 in
a sort or hash table, so a normal-sized input split can need gigabytes of memory.
"""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runsheet.functions.syntax import is_in

ROWS_PER_TASK = 2_000_000
_BUCKETS = 1024


def repartition_by_key(
    rows: DataFrame, key: Sequence[str], size: str = "count(*)", *, fan_out: int = 1
) -> DataFrame:
    """Repartition by ``key`` into partitions of at most roughly ``ROWS_PER_TASK`` rows.

    One scan evaluates ``size``, an aggregate giving the number of rows the input will produce.
    Grouping or ranking by columns that include the key then needs no further shuffle, unless a key
    is too skewed for one task. Its rows are not repartitioned, so Spark can reduce them map-side.

    ``fan_out`` multiplies the partition count for operations that hold several copies of each row.
    """
    bucket = f"pmod(xxhash64({', '.join(key)}), {_BUCKETS})"
    sizes = dict(rows.groupBy(F.expr(bucket)).agg(F.expr(size)).collect())
    total = sum(sizes.values())
    min_partitions = ceil(total * fan_out / ROWS_PER_TASK)
    num_partitions = max(
        min_partitions, rows.sparkSession.sparkContext.defaultParallelism
    )
    skewed_buckets = [
        b for b, count in sizes.items() if count > total / _BUCKETS + ROWS_PER_TASK
    ]
    if not skewed_buckets:
        return rows.repartition(num_partitions, *key)
    is_skewed = F.expr(is_in(bucket, skewed_buckets))
    return (
        rows.filter(~is_skewed)
        .repartition(num_partitions, *key)
        .unionByName(rows.filter(is_skewed))
    )
