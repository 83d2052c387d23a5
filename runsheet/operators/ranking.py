"""Top-N selection and deduplication by key."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame


class SortOrder(NamedTuple):
    """A single ORDER BY term. Defaults to ascending with nulls last."""

    expression: str
    descending: bool = False
    nulls_first: bool = False

    def __str__(self) -> str:
        direction = "DESC" if self.descending else "ASC"
        return f"{self.expression} {direction} NULLS {'FIRST' if self.nulls_first else 'LAST'}"


def top_per_key(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[SortOrder],
    limit: int,
    rank_column: str,
) -> DataFrame:
    """Return the first ``limit`` rows for each key, numbered from 1 in ``rank_column``.

    Spark applies the limit in each task before the shuffle, so a skewed key shuffles at most
    ``limit`` rows per task rather than all of its rows.
    """
    window = f"PARTITION BY {', '.join(key)} ORDER BY {', '.join(map(str, order_by))}"
    ranked = df.selectExpr("*", f"row_number() OVER ({window}) AS {rank_column}")
    return ranked.filter(f"{rank_column} <= {limit}")


def first_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[SortOrder]
) -> DataFrame:
    """Deduplicate by ``key``, keeping the row that sorts first."""
    return top_per_key(df, key, order_by, 1, "_rank").drop("_rank")
