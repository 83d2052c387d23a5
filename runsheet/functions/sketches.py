"""Fixed-size sketches and fingerprints for rows and arbitrarily large groups."""

from collections.abc import Iterable

# 2**14 registers give a standard error of 0.8 percent.
HLL_LG_CONFIG_K = 14
# The relative rank error of a percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 1_000


def distinct_sketch(column: str) -> str:
    """Aggregate the non-null values into a HyperLogLog sketch.

    Values are hashed first because the sketch supports few types and skips empty strings.
    """
    return f"hll_sketch_agg(IF({column} IS NULL, NULL, xxhash64({column})), {HLL_LG_CONFIG_K})"


def approximate_percentiles(column: str, percentiles: Iterable[int]) -> str:
    """Aggregate values into an array of approximate percentiles (0-100), without interpolation."""
    fractions = ", ".join(f"{percentile / 100}D" for percentile in percentiles)
    return f"percentile_approx({column}, array({fractions}), {PERCENTILE_ACCURACY})"


def row_fingerprint(columns: Iterable[str]) -> list[str]:
    """Return two null-aware 64-bit hash expressions that fingerprint the given columns."""
    # xxhash64 skips nulls, so add null flags to distinguish (x, NULL) from (NULL, x).
    hash_inputs = ", ".join(f"{column} IS NULL, {column}" for column in columns)
    return [f"xxhash64({seed}, {hash_inputs}) AS fingerprint{seed}" for seed in (1, 2)]


def multiset_fingerprint(column: str) -> str:
    """Aggregate a group's values into an order-independent 128-bit fingerprint."""
    hash_sums = (
        f"sum(CAST(xxhash64({seed}, {column}) AS DECIMAL(28, 0)))" for seed in (1, 2)
    )
    return f"concat_ws('/', {', '.join(hash_sums)})"
