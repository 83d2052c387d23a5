"""Types and helpers for declaring table schemas and constraints."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from runsheet.functions.syntax import is_in
from runsheet.functions.text import normalize_code

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DECIMAL = DecimalType(18, 4)
BOOLEAN = BooleanType()
DATE = DateType()
TIME = TimestampNTZType()
INSTANT = TimestampType()


@dataclass(frozen=True)
class Field:
    """A documented column. ``default`` applies only when the column is missing from a source."""

    name: str
    type: DataType
    description: str | None = None
    nemsis_element: str | None = None
    default: object = None

    @classmethod
    def of(cls, column: StructField) -> Field:
        """Build a field from a Spark ``StructField``, keeping any documentation in its metadata."""
        meta = column.metadata
        return cls(
            column.name,
            column.dataType,
            meta.get("comment"),
            meta.get("nemsis_element"),
        )

    @property
    def type_name(self) -> str:
        return self.type.simpleString()

    def as_struct_field(self) -> StructField:
        """Convert to a ``StructField`` with documentation as metadata, which Parquet preserves."""
        meta = {"comment": self.description, "nemsis_element": self.nemsis_element}
        return StructField(
            self.name, self.type, metadata={k: v for k, v in meta.items() if v}
        )


@dataclass(frozen=True)
class Rule:
    """A check constraint on one column. As in SQL, false is a violation but null is not."""

    column: str
    name: str
    condition: str

    @property
    def is_broken(self) -> str:
        return f"(({self.condition}) IS FALSE)"


def not_null(*columns: str) -> tuple[Rule, ...]:
    """Build a NOT NULL rule for each column."""
    return tuple(
        Rule(column, "not_null", f"{column} IS NOT NULL") for column in columns
    )


def allowed_values(column: str, values: tuple[str, ...]) -> Rule:
    """Build a rule that restricts a column to the given values."""
    return Rule(column, "allowed_values", is_in(column, values))


def normalized_code(column: str) -> Rule:
    """Build a rule that requires a code to be trimmed and uppercase."""
    return Rule(column, "normalized", f"{column} = {normalize_code(column)}")


@dataclass(frozen=True)
class ForeignKey:
    """A nullable column that references the surrogate key of ``dimension``."""

    column: str
    dimension: Table


@dataclass(frozen=True)
class Table:
    """A warehouse table definition.

    ``key`` is the unique key, ``surrogate`` is the surrogate key generated by the warehouse, and
    ``date_column`` is the timestamp column whose date is used to partition the files.
    """

    zone: str
    name: str
    fields: tuple[Field, ...]
    key: tuple[str, ...] = ()
    surrogate: str | None = None
    rules: tuple[Rule, ...] = ()
    foreign_keys: tuple[ForeignKey, ...] = ()
    date_column: str | None = None

    @classmethod
    def for_rows(cls, zone: str, name: str, df: DataFrame) -> Table:
        """Build a table definition from the schema of ``df``, with no constraints."""
        return cls(zone, name, tuple(map(Field.of, df.schema)))

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def schema(self) -> StructType:
        return StructType([field.as_struct_field() for field in self.fields])

    def pick(self, *names: str) -> tuple[Field, ...]:
        """Return the named fields in the requested order."""
        by_name = {field.name: field for field in self.fields}
        return tuple(by_name[name] for name in names)

    def widened(self, *fields: Field) -> Table:
        """Return a copy with any new fields appended. They are null in rows written without them."""
        new_fields = tuple(field for field in fields if field.name not in self.columns)
        return replace(self, fields=self.fields + new_fields)
