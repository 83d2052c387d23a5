"""A warehouse of Parquet tables with validated, atomic writes."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import replace
from datetime import datetime, timezone
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from runsheet.functions.syntax import exprs, is_in, quote_identifier
from runsheet.model.mart import get_referencing_columns
from runsheet.model.table import BOOLEAN, TEXT, Field, Table
from runsheet.operators.constraints import (
    VIOLATION_COLUMN,
    ConstraintError,
    with_violations,
)
from runsheet.operators.joins import (
    MAY_MATCH,
    estimate_broadcast_bytes,
    fits_broadcast,
    key_bytes,
    mark_possible_matches,
    prepare_for_skew_join,
    anti_join_keys,
)
from runsheet.operators.keys import assign_surrogate_keys
from runsheet.operators.merge import IS_UPDATE
from runsheet.operators.reshape import conform_to_schema, union_all
from runsheet.session import run_concurrently
from runsheet.sources.files import HadoopFileSystem
from runsheet.sources.scratch import ScratchFolder
from runsheet.sources.table_folder import (
    OPEN_FILES_PER_TASK,
    PERIOD_COLUMN,
    POINTER_FILE,
    Load,
    Part,
    LoadRecord,
    Snapshot,
    TableFolder,
)

# Each merge adds a folder to the partitions it writes to. Above this count, they are compacted.
FOLDERS_PER_PERIOD = 32
# From this row count, rewriting a partition in its own job is cheaper than sorting it with others.
LARGE_PERIOD_ROWS = 250_000
# From this row count, shuffling into a few partitions costs more than a file per task and partition.
BULK_ROWS = 250_000

_UPDATE_FLAG = Field(IS_UPDATE, BOOLEAN, default=False)


class _PendingWrite(NamedTuple):
    """Parts and metrics of a validated write that has not been committed yet."""

    parts: tuple[Part, ...]
    inserted: int
    updated: int
    updated_key_bytes: int
    highest_key: int


class Warehouse:
    """A collection of tables stored at ``<root>/<zone>/<name>``.

    Data files are never modified or deleted, so reads have snapshot isolation and a failed write
    leaves the previous state intact. Writes that specify a ``Load`` are idempotent: they are
    skipped if that load has already been applied to the table.

    Tables with a date column are partitioned by day to keep rewrites small. Tables created with
    ``by_month`` are permanently partitioned by month, which suits small or short-lived warehouses.
    """

    def __init__(self, spark: SparkSession, root: str, *, by_month: bool = False):
        self.spark = spark
        self.root = root.rstrip("/")
        self._by_month = by_month
        self._files = HadoopFileSystem(spark, self.root)

    def exists(self) -> bool:
        """Return whether any table exists in the landing, stage or mart zone."""
        return bool(
            self._files.names(f"{self.root}/{{landing,stage,mart}}/*/{POINTER_FILE}")
        )

    def snapshot(self, table: Table) -> Snapshot:
        """Return the table's current snapshot."""
        return self._folder(table).snapshot() or Snapshot(self._by_month)

    def as_stored(self, table: Table) -> Table:
        """Return the table definition, including any columns added in this warehouse."""
        return self.snapshot(table).with_stored_columns(table)

    def folders(self, table: Table) -> list[str]:
        """Return the Parquet folders in the table's current snapshot."""
        return list(map(self._folder(table).locate, self.snapshot(table).parts))

    def read(self, table: Table) -> DataFrame:
        """Read the table, returning an empty DataFrame if it does not exist yet."""
        return self._scan(table, self.snapshot(table).parts)

    def read_overlap(
        self, table: Table, batch: DataFrame, join_key: str = "pcr_number"
    ) -> DataFrame:
        """Read a cheaply filtered superset of the stored rows whose keys could match the batch.

        If the table key includes the date column, partitions outside the batch are pruned. Rows
        are then filtered on ``join_key`` before any shuffle: exactly with a broadcast semi-join if
        the batch is small, and approximately with a Bloom filter otherwise.
        """
        snapshot = self.snapshot(table)
        if not snapshot.parts:
            return self._scan(table, ())
        keyed_by_date = table.date_column in table.key
        period_expr = snapshot.period(table) if keyed_by_date else "NULL"
        sizes = dict(
            batch.groupBy(F.expr(period_expr))
            .agg(F.expr(f"sum({key_bytes([join_key])})"))
            .collect()
        )
        parts = snapshot.parts_in({None, *sizes}) if keyed_by_date else snapshot.parts
        stored_df = self._scan(table, parts)
        if fits_broadcast(sum(sizes.values())):
            return stored_df.join(
                F.broadcast(batch.select(join_key)), join_key, "left_semi"
            )
        filter_cols = [join_key, table.date_column] if keyed_by_date else [join_key]
        return (
            mark_possible_matches(stored_df, batch, filter_cols)
            .filter(MAY_MATCH)
            .drop(MAY_MATCH)
        )

    def is_bulk(self, table: Table, df: DataFrame) -> bool:
        """Return whether ``df`` has enough rows in few enough date partitions to skip a shuffle."""
        if (period_expr := self.snapshot(table).period(table)) is None:
            return False
        row_count, period_count = df.selectExpr(
            "count(*)", f"count(DISTINCT {period_expr})"
        ).first()
        return row_count >= BULK_ROWS and period_count < OPEN_FILES_PER_TASK

    def adopt(self, table: Table, *paths: str) -> None:
        """Register existing Parquet data as a new table without copying or modifying it."""
        if (before := self.snapshot(table)).schema:
            raise FileExistsError(f"{table.name} exists already")
        file_schema = (
            self.spark.read.parquet(*paths, mergeSchema=True).schema
            if paths
            else table.schema
        )
        # Record only the columns present in the files, so that ``create`` can backfill the rest.
        fields = table.widened(
            *(Field.of(c) for c in file_schema if c.name != IS_UPDATE)
        ).fields
        stored_table = replace(
            table, fields=tuple(f for f in fields if f.name in file_schema.names)
        )
        parts = tuple(Part(path, adopted=True) for path in paths)
        self._publish(stored_table, replace(before, parts=parts, deliveries=1))

    def create(self, table: Table) -> None:
        """Create the table if it does not exist, and add any missing columns.

        Stored rows are rewritten only if a new column has a default.
        """
        snapshot = self.snapshot(table)
        stored_table = snapshot.with_stored_columns(replace(table, fields=()))
        missing_fields = [
            field for field in table.fields if field.name not in stored_table.columns
        ]
        if snapshot.parts and any(
            field.default is not None for field in missing_fields
        ):
            df = self._scan(stored_table, snapshot.parts)
            snapshot = self._rewrite(table, snapshot, snapshot.parts, df, regroup=True)
        if missing_fields:
            self._publish(table, snapshot)

    def append(
        self, table: Table, df: DataFrame, *, once_per: Sequence[str] | None = None
    ) -> None:
        """Append to a table without a key, skipping rows whose ``once_per`` values exist in it."""
        if table.key:
            raise ValueError(f"{table.name} has a unique key; merge into it instead")
        before = self.snapshot(table)
        if once_per and before.parts:
            existing_keys_df = (
                self._scan(table, before.parts).select(*once_per).distinct()
            )
            df = df.join(
                prepare_for_skew_join(existing_keys_df), list(once_per), "left_anti"
            )
        parts = before.parts + self._folder(table).write(
            table, df, before.period(table)
        )
        self._publish(
            table, replace(before, parts=parts, deliveries=before.deliveries + 1)
        )

    def clear(self, table: Table, as_of: Snapshot) -> None:
        """Remove the ``as_of`` snapshot's rows from an append-only table, keeping later appends."""
        before = self.snapshot(table)
        if (after := before.swapped(as_of.parts)) != before:
            self._publish(table, after)

    def overwrite(self, table: Table, df: DataFrame, load: Load | None = None) -> None:
        """Overwrite the entire table. ``df`` may be derived from the table itself."""
        before = self.snapshot(table)
        if before.has_taken(load):
            return
        pending = self._write_checked(table, before, df)
        after = replace(before, parts=pending.parts, deliveries=before.deliveries + 1)
        if table.surrogate:
            max_key = max(self._highest_key(table, before), pending.highest_key)
            after = replace(after, highest_key=max_key)
        self._publish(table, after, load)

    def publish_result(self, zone: str, name: str, df: DataFrame) -> DataFrame:
        """Materialize a query result as a table and read it back."""
        table = Table.for_rows(zone, name, df)
        parts = self._folder(table).write(table, df, None)
        self._publish(table, Snapshot(self._by_month, parts=parts))
        return self._scan(table, parts)

    def merge(
        self,
        table: Table,
        changes: DataFrame,
        load: Load | None = None,
        batch_counts: DataFrame | None = None,
        *,
        bulk: bool = False,
    ) -> None:
        """Upsert a merge operator's output, assigning surrogate keys to new dimension members.

        The changes are written first, then only partitions with updated rows are rewritten.
        ``batch_counts`` supplies additional metrics for the load record: a single row with the
        source batch's counts of rows read, rows dropped and distinct keys.

        Set ``bulk`` if ``is_bulk`` is true for that batch. The changes are then written directly
        by the tasks that produce them, without repartitioning by period.
        """
        started_at = _utc_now_iso()
        after = before = self.snapshot(table)
        if before.has_taken(load):
            return
        flagged_table = table.widened(_UPDATE_FLAG)
        if table.surrogate:
            max_key = self._highest_key(table, before)
            members_df = conform_to_schema(changes, flagged_table.fields)
            keyed_df = assign_surrogate_keys(
                members_df, table.key, table.surrogate, max_key
            )
            pending = self._write_checked(flagged_table, before, keyed_df)
            after = replace(after, highest_key=max(max_key, pending.highest_key))
        else:
            pending = self._write_checked(flagged_table, before, changes, bulk=bulk)

        if pending.updated:
            updated_keys_df = (
                self._scan(flagged_table, pending.parts)
                .filter(IS_UPDATE)
                .select(*table.key)
            )
            after = self._without(
                table, after, updated_keys_df, pending.updated_key_bytes
            )
        if pending.inserted or pending.updated:
            after = self._with_parts(table, after, pending.parts)
        if load:
            collect_metrics = (
                batch_counts.first if batch_counts is not None else lambda: None
            )
            steps = [partial(self._count_rows, table, before, after), collect_metrics]
            (rows_before, rows_after), batch_metrics = run_concurrently(
                self.spark, steps
            )
            counts = [rows_before, pending.inserted, pending.updated, rows_after]
            counts += [started_at, _utc_now_iso()]
            if batch_metrics:
                counts += [
                    *batch_metrics[:2],
                    batch_metrics[2] - pending.inserted - pending.updated,
                ]
            self._publish(table, after, load, *counts)
        elif after != before:
            self._publish(table, after)

    def replace_groups(
        self,
        table: Table,
        groups_df: DataFrame,
        df: DataFrame,
        load: Load | None = None,
    ) -> None:
        """Delete stored rows that match ``groups_df`` on all its columns, and insert ``df``."""
        snapshot = self.snapshot(table)
        if snapshot.has_taken(load):
            return
        pending = self._write_checked(table, snapshot, df)
        if snapshot.parts:
            snapshot = self._without(
                table, snapshot, groups_df, estimate_broadcast_bytes(groups_df)
            )
        self._publish(table, self._with_parts(table, snapshot, pending.parts), load)

    def _folder(self, table: Table) -> TableFolder:
        return TableFolder(
            self.spark, self._files, f"{self.root}/{table.zone}/{table.name}"
        )

    def _scan(self, table: Table, parts: Sequence[Part]) -> DataFrame:
        return self._folder(table).scan(table, parts)

    def _publish(
        self, table: Table, snapshot: Snapshot, load: Load | None = None, *metrics
    ) -> None:
        row_count = None
        load_records = dict(snapshot.receipts)
        if load:
            load_records[load.source] = LoadRecord(load.number, *metrics)
            row_count = load_records[load.source].rows_after
        self._folder(table).publish(
            table, replace(snapshot, rows=row_count, receipts=load_records)
        )

    def _write_checked(
        self, table: Table, before: Snapshot, df: DataFrame, *, bulk: bool = False
    ) -> _PendingWrite:
        """Write rows, collecting metrics and validating all constraints in the same pass.

        Stored columns missing from both ``table`` and ``df`` are preserved by joining on the key.
        """
        full_table = before.with_stored_columns(table)
        period_expr = before.period(table)
        known_cols = {*table.columns, *df.columns}
        extra_cols = [
            quote_identifier(column)
            for column in full_table.columns
            if column not in known_cols
        ]
        with ScratchFolder(self.spark) as scratch:
            if extra_cols and table.key and before.parts:
                df = scratch.keep(df)
                stored_df = self.read_overlap(full_table, df, table.key[0])
                df = df.join(
                    stored_df.select(*table.key, *extra_cols), list(table.key), "left"
                )
            df = conform_to_schema(df, full_table.widened(_UPDATE_FLAG).fields)
            df, observation = with_violations(df, table, self.read), Observation()
            observed_df = (
                _repartition_by_period(df, period_expr)
                if period_expr and not bulk
                else df
            ).observe(
                observation,
                *exprs(
                    f"min({VIOLATION_COLUMN}) AS problem",
                    f"count_if(NOT {IS_UPDATE}) AS inserted",
                    f"count_if({IS_UPDATE}) AS updated",
                    f"sum(IF({IS_UPDATE}, {_key_size_expr(table, table.key)}, 0)) AS updated_key_bytes",
                    f"coalesce(max({table.surrogate or 0}), 0) AS highest_key",
                ),
            )
            folder = self._folder(table)
            parts = (folder.write_directly if bulk else folder.write)(
                full_table, observed_df, period_expr
            )
        metrics = dict(observation.get)
        if violation := metrics.pop("problem"):
            raise ConstraintError(f"{table.name} was left unchanged: {violation}")
        return _PendingWrite(parts, **metrics)

    def _without(
        self, table: Table, snapshot: Snapshot, keys_df: DataFrame, size_bytes: int
    ) -> Snapshot:
        """Delete rows matching ``keys_df`` by rewriting the affected parts.

        ``size_bytes`` is the total size of the keys. To avoid shuffling stored rows, partitions
        are processed in groups whose keys can be broadcast. Other parts are repartitioned by
        period, unless ``is_bulk`` is true for them.
        """
        full_table = snapshot.with_stored_columns(table)
        period_expr = snapshot.period(table)
        join_keys = keys_df.columns
        filter_cols = [
            column
            for column in join_keys
            if column in (join_keys[0], table.date_column)
        ]
        dated_parts = [part for part in snapshot.parts if part.period is not None]

        def delete_matches(
            parts: Sequence[Part], delete_keys_df: DataFrame, can_broadcast: bool
        ) -> Snapshot:
            stored_df = self._scan(full_table, parts)
            if can_broadcast:
                retained_df = stored_df.join(
                    F.broadcast(delete_keys_df), join_keys, "left_anti"
                )
            else:
                retained_df = anti_join_keys(stored_df, delete_keys_df, filter_cols)
            has_mixed_periods = not can_broadcast or (
                period_expr is not None and parts[0].period is None
            )
            if has_mixed_periods and self.is_bulk(table, stored_df):
                new_parts = self._folder(table).write_directly(
                    full_table, retained_df, period_expr
                )
                return snapshot.swapped(parts, new_parts)
            return self._rewrite(
                table, snapshot, parts, retained_df, regroup=has_mixed_periods
            )

        if undated_parts := snapshot.parts_in([None]):
            snapshot = delete_matches(
                undated_parts, keys_df, fits_broadcast(size_bytes)
            )
        if not dated_parts:
            return snapshot
        with ScratchFolder(self.spark) as scratch:
            if table.date_column not in join_keys:
                lookup_df = (
                    F.broadcast(keys_df) if fits_broadcast(size_bytes) else keys_df
                )
                matched_df = self._scan(table, dated_parts).join(
                    lookup_df, join_keys, "left_semi"
                )
                keys_df = scratch.keep(matched_df.select(*join_keys, table.date_column))
            sizes_df = keys_df.groupBy(F.expr(period_expr)).agg(
                F.expr(f"sum({_key_size_expr(table, join_keys)})")
            )
            for periods, total_bytes in _group_periods_for_broadcast(
                dict(sizes_df.collect())
            ):
                can_broadcast = fits_broadcast(total_bytes)
                large_periods = (
                    self._large_periods(table, snapshot, periods)
                    if can_broadcast
                    else set()
                )
                if large_periods:
                    period_keys_df = scratch.keep(
                        keys_df.filter(is_in(period_expr, large_periods))
                    )
                    snapshot = self._copy_without(
                        table, snapshot, large_periods, period_keys_df, join_keys
                    )
                if remaining_periods := periods - large_periods:
                    period_keys_df = keys_df.filter(
                        is_in(period_expr, remaining_periods)
                    ).select(*join_keys)
                    snapshot = delete_matches(
                        snapshot.parts_in(remaining_periods),
                        period_keys_df,
                        can_broadcast,
                    )
        return snapshot

    def _large_periods(
        self, table: Table, snapshot: Snapshot, periods: set[int]
    ) -> set[int]:
        stored_df = self._scan(table, snapshot.parts_in(periods))
        counts = stored_df.groupBy(F.expr(snapshot.period(table))).count().collect()
        return {
            period for period, row_count in counts if row_count >= LARGE_PERIOD_ROWS
        }

    def _copy_without(
        self,
        table: Table,
        snapshot: Snapshot,
        periods: set[int],
        keys_df: DataFrame,
        join_keys: list[str],
    ) -> Snapshot:
        """Rewrite each partition with a broadcast anti-join, avoiding a sort or shuffle.

        The keys to delete must fit in a single broadcast.
        """
        full_table = snapshot.with_stored_columns(table)

        def rewrite_partition(period: int) -> Part:
            period_keys_df = F.broadcast(
                keys_df.filter(f"{snapshot.period(table)} = {period}").select(
                    *join_keys
                )
            )
            retained_df = self._scan(full_table, snapshot.parts_in([period])).join(
                period_keys_df, join_keys, "left_anti"
            )
            [part] = self._folder(table).write(full_table, retained_df, None)
            return replace(part, period=period)

        new_parts = run_concurrently(
            self.spark,
            [partial(rewrite_partition, period) for period in sorted(periods)],
        )
        return snapshot.swapped(snapshot.parts_in(periods), new_parts)

    def _with_parts(
        self, table: Table, snapshot: Snapshot, parts: Sequence[Part]
    ) -> Snapshot:
        snapshot = snapshot.swapped((), parts)
        managed_parts = [part for part in snapshot.parts if not part.adopted]
        folder_counts = Counter(part.period for part in managed_parts)
        if parts_to_compact := [
            part
            for part in managed_parts
            if folder_counts[part.period] > FOLDERS_PER_PERIOD
        ]:
            df = self._scan(snapshot.with_stored_columns(table), parts_to_compact)
            return self._rewrite(table, snapshot, parts_to_compact, df, regroup=True)
        return snapshot

    def _rewrite(
        self,
        table: Table,
        snapshot: Snapshot,
        old_parts: Sequence[Part],
        df: DataFrame,
        regroup: bool,
    ) -> Snapshot:
        full_table = snapshot.with_stored_columns(table)
        period_expr = snapshot.period(table)
        df = conform_to_schema(df, full_table.fields)
        df = _repartition_by_period(df, period_expr) if regroup else df
        return snapshot.swapped(
            old_parts, self._folder(table).write(full_table, df, period_expr)
        )

    def _count_rows(
        self, table: Table, before: Snapshot, after: Snapshot
    ) -> tuple[int, int]:
        """Return row counts before and after a merge, reusing the stored count when available."""

        def count(parts: Sequence[Part]) -> int:
            return self._scan(table, parts).count() if parts else 0

        removed = before.swapped(after.parts).parts
        added = after.swapped(before.parts).parts
        uncounted = before.swapped(removed).parts if before.rows is None else ()
        steps = [partial(count, parts) for parts in (removed, added, uncounted)]
        rows_removed, rows_added, rows_unchanged = run_concurrently(self.spark, steps)
        rows_before = (
            rows_removed + rows_unchanged if before.rows is None else before.rows
        )
        return rows_before, rows_before - rows_removed + rows_added

    def _highest_key(self, dimension: Table, snapshot: Snapshot) -> int:
        """Return the highest surrogate key ever assigned. Facts may reference deleted members."""
        if snapshot.highest_key is not None:
            return snapshot.highest_key
        key_dfs = [
            self._scan(table, parts).selectExpr(f"{column} AS used")
            for table, column in [
                (dimension, dimension.surrogate),
                *get_referencing_columns(dimension),
            ]
            if (parts := self.snapshot(table).parts)
        ]
        return (
            union_all(key_dfs).selectExpr("greatest(max(used), 0)").first()[0]
            if key_dfs
            else 0
        )


def _repartition_by_period(df: DataFrame, period_expr: str | None) -> DataFrame:
    """Rebalance rows into evenly sized tasks, each with few periods. Spark splits large periods."""
    if period_expr is None:
        return df.hint("rebalance")
    return df.selectExpr("*", f"{period_expr} AS {PERIOD_COLUMN}").hint(
        "rebalance", PERIOD_COLUMN
    )


def _group_periods_for_broadcast(
    sizes: Mapping[int, int],
) -> Iterator[tuple[set[int], int]]:
    """Pack periods into groups that fit a broadcast, yielding each group with its total size.

    Periods that are individually too large to broadcast are yielded together as the last group.
    """
    oversized = {period for period, size in sizes.items() if not fits_broadcast(size)}
    group, total_bytes = set(), 0
    for period in sorted(sizes.keys() - oversized):
        if not fits_broadcast(total_bytes + sizes[period]):
            yield group, total_bytes
            group, total_bytes = set(), 0
        group.add(period)
        total_bytes += sizes[period]
    for remaining_periods in filter(None, (group, oversized)):
        yield remaining_periods, sum(map(sizes.get, remaining_periods))


def _key_size_expr(table: Table, columns: Sequence[str]) -> str:
    return key_bytes(
        [field.name for field in table.pick(*columns) if field.type == TEXT]
    )


def _utc_now_iso() -> str:
    return datetime.now(timezone.utc).isoformat()
