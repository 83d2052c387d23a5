"""Table storage layout: immutable Parquet data and a pointer file holding the current snapshot.

Plain Parquet cannot be overwritten safely, so every write goes to a new subfolder and is committed
by replacing the pointer file. This requires a file system with atomic renames and a single writer
per table at a time. Snapshot history is not retained.
"""

from __future__ import annotations

import json
from collections.abc import Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field, replace
from itertools import groupby
from threading import Lock
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from runsheet.functions.syntax import quote_identifier
from runsheet.functions.times import day_id, month_id
from runsheet.model.table import Field, Table
from runsheet.operators.reshape import conform_to_schema, union_all
from runsheet.sources.files import HadoopFileSystem
from runsheet.sources.literals import create_literal_df

POINTER_FILE = "current.json"
PERIOD_COLUMN = "_period"
# Limit concurrent writers per task, since each open Parquet file has its own buffers.
OPEN_FILES_PER_TASK = 32

_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
_OPEN_FILES_LOCK = Lock()


def read_parquet(spark: SparkSession, table: Table, *paths: str) -> DataFrame:
    """Read Parquet with the table's schema, keeping partition columns in their declared order."""
    df = spark.read.schema(table.schema).parquet(*paths)
    return df if df.columns == table.columns else df.select(*table.columns)


class Load(NamedTuple):
    """A batch ID that increases monotonically per source. Each load is applied once per table."""

    source: str
    number: int


@dataclass(frozen=True)
class LoadRecord:
    """A source's latest load into a table. Only merges populate counts and ISO 8601 timestamps."""

    load_number: int
    rows_before: int | None = None
    rows_inserted: int | None = None
    rows_changed: int | None = None
    rows_after: int | None = None
    started_at: str | None = None
    finished_at: str | None = None
    rows_read: int | None = None
    rows_dropped: int | None = None
    rows_unchanged: int | None = None


@dataclass(frozen=True)
class Part:
    """A Parquet folder belonging to a table.

    ``path`` is relative to the table folder unless the data is external (``adopted``).
    A part without a ``period`` may contain rows from any date partition.
    """

    path: str
    period: int | None = None
    adopted: bool = False


@dataclass(frozen=True)
class Snapshot:
    """Table metadata stored in the pointer file. A table without a ``schema`` does not exist yet.

    ``deliveries`` counts append, overwrite and adopt operations.
    ``rows`` and ``highest_key`` are None until a write needs to compute them.
    """

    by_month: bool
    schema: dict | None = None
    parts: tuple[Part, ...] = ()
    deliveries: int = 0
    rows: int | None = None
    highest_key: int | None = None
    receipts: Mapping[str, LoadRecord] = field(default_factory=dict)

    def has_taken(self, load: Load | None) -> bool:
        """Return whether this load, or a later one from the same source, has been applied."""
        last_load = load and self.receipts.get(load.source)
        return last_load is not None and last_load.load_number >= load.number

    def period(self, table: Table) -> str | None:
        """Return the SQL expression for a row's date partition, or None if unpartitioned."""
        return table.date_column and (month_id if self.by_month else day_id)(
            table.date_column
        )

    def parts_in(self, periods: Collection[int | None]) -> tuple[Part, ...]:
        """Return the parts belonging to the given date partitions."""
        return tuple(part for part in self.parts if part.period in periods)

    def swapped(
        self, old_parts: Collection[Part], new_parts: Sequence[Part] = ()
    ) -> Snapshot:
        """Return a copy of the snapshot with ``old_parts`` replaced by ``new_parts``."""
        removed = set(old_parts)
        return replace(
            self,
            parts=(*(part for part in self.parts if part not in removed), *new_parts),
        )

    def with_stored_columns(self, table: Table) -> Table:
        """Extend the table with columns added by other writers so that writes preserve them."""
        stored_schema = StructType.fromJson(self.schema) if self.schema else ()
        return table.widened(*map(Field.of, stored_schema))


@dataclass(frozen=True)
class TableFolder:
    """Reader and writer for a single table's data and pointer files."""

    spark: SparkSession
    files: HadoopFileSystem
    path: str

    def snapshot(self) -> Snapshot | None:
        """Read the current snapshot, or return None if the pointer file does not exist."""
        if not self.files.exists(pointer_path := f"{self.path}/{POINTER_FILE}"):
            return None
        data = json.loads(self.files.read_text(pointer_path))
        data["parts"] = tuple(Part(**part) for part in data["parts"])
        data["receipts"] = {
            source: LoadRecord(**record) for source, record in data["receipts"].items()
        }
        return Snapshot(**data)

    def publish(self, table: Table, snapshot: Snapshot) -> None:
        """Commit the snapshot to the pointer file, adding missing table columns to its schema."""
        snapshot = replace(
            snapshot, schema=snapshot.with_stored_columns(table).schema.jsonValue()
        )
        self.files.replace_text(
            f"{self.path}/{POINTER_FILE}", json.dumps(asdict(snapshot))
        )

    def locate(self, part: Part) -> str:
        """Return the full path of a part."""
        return part.path if part.adopted else f"{self.path}/{part.path}"

    def scan(self, table: Table, parts: Sequence[Part]) -> DataFrame:
        """Read the given parts with the table's schema."""
        if not parts:
            return create_literal_df(self.spark, table.fields)
        # External data may have its own partition layout, and Spark cannot mix layouts in one read.
        groups = groupby(
            parts,
            key=lambda part: part.adopted and f"/{PERIOD_COLUMN}=" not in part.path,
        )
        paths = (map(self.locate, group) for _, group in groups)
        return union_all(read_parquet(self.spark, table, *group) for group in paths)

    def write(
        self, table: Table, df: DataFrame, period_expr: str | None
    ) -> tuple[Part, ...]:
        """Write one uncommitted part per date partition. Partitioned output is sorted by key."""
        return self._write(table, df, period_expr, order=(PERIOD_COLUMN, *table.key))

    def write_directly(
        self, table: Table, df: DataFrame, period_expr: str
    ) -> tuple[Part, ...]:
        """Like ``write``, but without sorting: each task keeps one file open per date partition.

        Spark sorts a task's remaining rows once it reaches ``OPEN_FILES_PER_TASK`` open files.
        """
        with _enable_concurrent_writers(df.sparkSession):
            return self._write(table, df, period_expr, order=())

    def _write(
        self, table: Table, df: DataFrame, period_expr: str | None, order: Sequence[str]
    ) -> tuple[Part, ...]:
        folder = f"data/{uuid4().hex}"
        path = f"{self.path}/{folder}"
        # The optimizer only preserves column metadata that is attached to an alias.
        aliases = (
            F.col(quote_identifier(c.name)).alias(c.name, metadata=c.metadata)
            for c in table.schema
        )
        df = conform_to_schema(df, table.fields).select(*aliases)
        if period_expr is None:
            df.write.parquet(path)
            return (Part(folder),)
        df = df.selectExpr("*", f"{period_expr} AS {PERIOD_COLUMN}")
        df = df.sortWithinPartitions(*order) if order else df
        df.write.partitionBy(PERIOD_COLUMN).parquet(path)
        names = self.files.names(f"{path}/{PERIOD_COLUMN}=*")
        return tuple(
            Part(f"{folder}/{name}", int(name.partition("=")[2])) for name in names
        )


@contextmanager
def _enable_concurrent_writers(spark: SparkSession) -> Iterator[None]:
    """Enable concurrent file writers, holding a lock because the setting is session-wide."""
    with _OPEN_FILES_LOCK:
        original = spark.conf.get(_OPEN_FILES_SETTING)
        spark.conf.set(_OPEN_FILES_SETTING, OPEN_FILES_PER_TASK)
        try:
            yield
        finally:
            spark.conf.set(_OPEN_FILES_SETTING, original)
