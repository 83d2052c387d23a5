"""Dimension lookups, size-checked broadcasts, and joins on skewed keys.

Lookups use no join hint. Dimensions are read from Parquet, so Spark knows their size: it broadcasts
those under its threshold, and otherwise shuffles and splits skewed partitions.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BROADCAST_LIMIT_BYTES = 64 << 20
SALTS = 256
MAY_MATCH = "_may_match"
_HASH_ENTRY_BYTES = 64


def lookup_dimension(
    rows: DataFrame,
    dimension: DataFrame,
    on: tuple[str, str],
    *attributes: str,
    required: bool = False,
) -> DataFrame:
    """Join ``rows`` to ``dimension`` and add the matching dimension row's ``attributes``.

    ``on`` holds the join key expressions for ``rows`` and ``dimension``, in that order. Unmatched
    rows get null attributes, or are dropped if ``required`` is set.
    """
    left_key, dimension_key = on
    lookup_df = dimension.selectExpr(f"{dimension_key} AS _member", *attributes)
    joined = rows.join(
        lookup_df, F.expr(f"{left_key} = _member"), "inner" if required else "left"
    )
    return joined.drop("_member")


def key_bytes(string_columns: Sequence[str]) -> str:
    """Build an expression that estimates the size of a row's key in a broadcast hash table."""
    lengths = (f"coalesce(octet_length({column}), 0)" for column in string_columns)
    return " + ".join([f"{_HASH_ENTRY_BYTES}L", *lengths])


def fits_broadcast(size_bytes: int) -> bool:
    """Return whether a ``key_bytes`` total is within the broadcast limit."""
    return size_bytes <= BROADCAST_LIMIT_BYTES


def estimate_broadcast_bytes(rows: DataFrame) -> int:
    """Scan a DataFrame of numeric and string columns to estimate its broadcast size in bytes."""
    string_columns = [name for name, type_name in rows.dtypes if type_name == "string"]
    return rows.selectExpr(f"coalesce(sum({key_bytes(string_columns)}), 0)").first()[0]


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Estimate the size of ``rows`` and add a broadcast hint only if it is within the limit."""
    return F.broadcast(rows) if fits_broadcast(estimate_broadcast_bytes(rows)) else rows


def mark_possible_matches(
    rows: DataFrame, keys: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Add ``MAY_MATCH``, which is false only if a row's ``on`` columns have no match in ``keys``.

    ``rows`` is not shuffled. Each key sets two bits of one word in a Bloom filter that always fits
    in a broadcast, so more keys only raise the false positive rate: about 20% at 20 million
    distinct keys.
    """
    num_words = BROADCAST_LIMIT_BYTES // _HASH_ENTRY_BYTES
    if not num_words:
        return rows.selectExpr("*", f"true AS {MAY_MATCH}")
    dtypes = dict(rows.dtypes)
    cast_keys = ", ".join(f"CAST({column} AS {dtypes[column]})" for column in on)
    key_hash = f"xxhash64({cast_keys})"
    word_index = f"pmod({key_hash}, {num_words})"
    mask = " | ".join(
        f"shiftleft(1L, int(shiftright({key_hash}, {shift}) & 63))"
        for shift in (52, 58)
    )
    key_masks = keys.selectExpr(f"{word_index} AS _word", f"{mask} AS _bits")
    bloom_filter = key_masks.groupBy("_word").agg(F.bit_or("_bits").alias("_bits"))
    return rows.join(
        F.broadcast(bloom_filter), F.expr(f"{word_index} = _word"), "left"
    ).selectExpr(
        "* EXCEPT (_word, _bits)",
        f"(({mask}) & ~coalesce(_bits, 0)) = 0 AS {MAY_MATCH}",
    )


def anti_join_keys(
    rows: DataFrame, keys: DataFrame, filter_on: Sequence[str]
) -> DataFrame:
    """Anti-join ``rows`` against ``keys``, which may be too large to broadcast.

    Only rows that pass a Bloom filter on the ``filter_on`` columns are shuffled for the exact join.
    """
    flagged = mark_possible_matches(rows, keys, filter_on)
    false_positives = flagged.filter(MAY_MATCH).join(
        keys.hint("merge"), keys.columns, "left_anti"
    )
    return (
        flagged.filter(f"NOT {MAY_MATCH}").unionByName(false_positives).drop(MAY_MATCH)
    )


def enrich_by_salted_key(
    rows: DataFrame,
    key: Sequence[str],
    salt_columns: Sequence[str],
    enrich: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply ``enrich`` to the distinct values of a skewed, non-null ``key`` and join them back.

    The key is salted with a hash of ``salt_columns``, which spreads its rows across many tasks
    while ``enrich`` looks up each key at most ``SALTS`` times.
    """
    salted = rows.selectExpr(
        "*", f"pmod(xxhash64({', '.join(salt_columns)}), {SALTS}) AS _salt"
    )
    enriched_keys = enrich(salted.select(*key, "_salt").distinct())
    return salted.join(enriched_keys, [*key, "_salt"]).drop("_salt")


def prepare_for_skew_join(aggregated_df: DataFrame) -> DataFrame:
    """Rebalance per-key aggregates before joining them back to rows with a possibly skewed key.

    Spark only splits a skewed join if both sides come directly from a shuffle. An aggregation on
    the join key does not, so this adds one.
    """
    return aggregated_df.hint("rebalance")
