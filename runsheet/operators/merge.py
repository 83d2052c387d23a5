"""Upsert operators that return a change set instead of writing it.

Each operator compares incoming rows with stored rows, both unique on ``key``, and returns only
the rows to write, flagged with ``IS_UPDATE``. Stored columns missing from the incoming rows are
preserved. Rows are never deleted, and replaying a batch produces no changes.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from runsheet.functions.syntax import exprs, case_when
from runsheet.operators.ranking import SortOrder, first_per_key

IS_UPDATE = "_is_update"


def upsert(
    stored: DataFrame,
    incoming: DataFrame,
    key: Sequence[str],
    *,
    values: Mapping[str, str] | None = None,
    when: str | None = None,
    partitioned_by: Sequence[str] = (),
) -> DataFrame:
    """Insert new keys and update matched rows that satisfy the ``when`` condition.

    ``when`` and ``values`` refer to the stored row as ``old`` and the incoming row as ``new``. By
    default each column takes its incoming value, even if null, and only changed rows are updated.

    If ``incoming`` is already partitioned by a subset of the key, pass it as ``partitioned_by`` to
    avoid another shuffle. Keys that share those values are compared pairwise, so they must be few.
    """
    value_columns = [column for column in incoming.columns if column not in key]
    stored_only = [
        column for column in stored.columns if column not in (*key, *value_columns)
    ]
    updates = {column: f"new.{column}" for column in value_columns} | dict(values or {})
    if when is None:
        when = " OR ".join(
            f"NOT ({value} <=> old.{name})" for name, value in updates.items()
        )
    old = stored.selectExpr("*", "true AS _found").alias("old")
    # Spark shuffles on every equi-join column, so match the other key columns with range predicates.
    shuffle_key = partitioned_by or key
    join_conditions = (
        (
            f"new.{c} = old.{c}"
            if c in shuffle_key
            else f"new.{c} >= old.{c} AND new.{c} <= old.{c}"
        )
        for c in key
    )
    return (
        incoming.alias("new")
        .join(
            old.hint("merge") if partitioned_by else old,
            exprs(*join_conditions),
            "left",
        )
        .filter(f"_found IS NULL OR ({when})")
        .selectExpr(
            *(f"new.{column}" for column in key),
            *(
                f"IF(_found, {value}, new.{name}) AS {name}"
                for name, value in updates.items()
            ),
            *(f"old.{column}" for column in stored_only),
            f"_found IS NOT NULL AS {IS_UPDATE}",
        )
    )


def insert_missing(
    stored: DataFrame, incoming: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Insert new keys without updating stored rows."""
    return incoming.join(stored, list(key), "left_anti").selectExpr(
        "*", f"false AS {IS_UPDATE}"
    )


def upsert_coalesce(
    stored: DataFrame, incoming: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Insert new keys and update stored rows, never overwriting a value with null."""
    values = {
        c: f"coalesce(new.{c}, old.{c})" for c in incoming.columns if c not in key
    }
    return upsert(stored, incoming, key, values=values)


def upsert_newer(
    stored: DataFrame,
    incoming: DataFrame,
    key: Sequence[str],
    *,
    version: str = "last_modified",
    insert_only: Sequence[str] = (),
    undated_is_oldest: bool = False,
    partitioned_by: Sequence[str] = (),
) -> DataFrame:
    """Insert new keys and replace a stored row if the incoming version is strictly newer.

    A null version on either side blocks the update, unless ``undated_is_oldest`` is set. The
    ``insert_only`` columns keep their original values. No other stored columns are read.
    """
    is_newer = f"new.{version} > old.{version}"
    if undated_is_oldest:
        is_newer = f"coalesce({is_newer}, new.{version} IS NOT NULL)"
    values = {column: f"old.{column}" for column in insert_only}
    versions = stored.select(*key, version, *insert_only)
    return upsert(
        versions,
        incoming,
        key,
        values=values,
        when=is_newer,
        partitioned_by=partitioned_by,
    )


def upsert_best(
    stored: DataFrame,
    incoming: DataFrame,
    key: Sequence[str],
    order_by: Sequence[SortOrder],
    *,
    partitioned_by: Sequence[str] = (),
) -> DataFrame:
    """Upsert the row that sorts first for each key, keeping the stored row on a tie.

    ``incoming`` may contain duplicate keys. The result does not depend on how rows are split into
    batches or on the order in which the batches arrive.
    """
    terms = {f"_term{index}": term for index, term in enumerate(order_by)}
    sort_exprs = [f"{term.expression} AS {name}" for name, term in terms.items()]
    sorts_first = case_when(
        (
            f"NOT (new.{name} <=> old.{name})",
            f"coalesce(new.{name} {'>' if term.descending else '<'} old.{name}, "
            f"{'new' if term.nulls_first else 'old'}.{name} IS NULL)",
        )
        for name, term in terms.items()
    )
    deduped = first_per_key(incoming, key, order_by).selectExpr("*", *sort_exprs)
    existing = stored.selectExpr(*key, *sort_exprs)
    return upsert(
        existing, deduped, key, when=sorts_first, partitioned_by=partitioned_by
    ).drop(*terms)
