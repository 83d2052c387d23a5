"""Exact percentiles of integer values, computed from a histogram.

Spark's built-in exact percentile holds a group's values in one in-memory buffer. Counting each
value first reduces a group of any size to its distinct values before they reach a single task. This
suits values such as durations in seconds, whose cardinality does not grow with the row count.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from runsheet.functions.syntax import exprs


def cumulative_histogram(
    df: DataFrame, group_by: Sequence[str], value: str, *aggregates: str
) -> DataFrame:
    """Return one row per group and ``value``, including null, as input to the aggregates below.

    ``frequency`` is the row count for the value. ``at_or_below`` is the cumulative count and
    ``total`` is the group count, both excluding nulls. Extra ``aggregates`` use the same grouping.
    """
    grouped = df.groupBy(*group_by, *exprs(f"{value} AS value"))
    counts = grouped.agg(*exprs("count(*) AS frequency", *aggregates))
    non_null_count = "sum(IF(value IS NULL, 0, frequency))"
    window = f"PARTITION BY {', '.join(group_by)} ORDER BY value ROWS BETWEEN UNBOUNDED PRECEDING"
    return counts.selectExpr(
        "*",
        f"{non_null_count} OVER ({window} AND CURRENT ROW) AS at_or_below",
        f"{non_null_count} OVER ({window} AND UNBOUNDED FOLLOWING) AS total",
    )


def nearest_rank_percentile(percent: int) -> str:
    """Build an aggregate for the smallest value whose cumulative percentage reaches ``percent``."""
    return f"min(IF(at_or_below * 100 >= total * {percent}, value, NULL))"


def interpolated_percentile(percent: int) -> str:
    """Build an aggregate for the percentile, interpolating linearly between adjacent values."""
    scaled_rank = f"(total - 1) * {percent}"
    lower = f"min(IF(at_or_below > {scaled_rank} DIV 100, value, NULL))"
    upper = f"min(IF(at_or_below > ({scaled_rank} + 99) DIV 100, value, NULL))"
    return f"{lower} + ({upper} - {lower}) * max({scaled_rank} % 100) / 100"


def mean() -> str:
    """Build an aggregate for the frequency-weighted mean of the values."""
    return "try_divide(sum(double(value) * frequency), max(total))"
