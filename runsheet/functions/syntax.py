"""Helpers for building Spark SQL expressions from Python values and collections."""

from collections.abc import Iterable, Mapping
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def literal(value: object) -> str:
    """Format ``value`` as a SQL literal, quoting and escaping strings."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    if isinstance(value, datetime):
        return f"TIMESTAMP_NTZ'{value.isoformat(' ')}'"
    if isinstance(value, date):
        return f"DATE'{value.isoformat()}'"
    if isinstance(value, float):
        return f"{value!r}D"
    return str(value)


def is_in(expression: str, values: Iterable[object]) -> str:
    """Build an ``IN`` predicate from Python ``values``, or ``false`` if there are none."""
    in_list = ", ".join(map(literal, values))
    return f"{expression} IN ({in_list})" if in_list else "false"


def case_when(branches: Iterable[tuple[str, str]], otherwise: str = "NULL") -> str:
    """Build a ``CASE WHEN`` expression from ordered ``(condition, result)`` pairs."""
    when_clauses = " ".join(
        f"WHEN {condition} THEN {result}" for condition, result in branches
    )
    return f"CASE {when_clauses} ELSE {otherwise} END" if when_clauses else otherwise


def map_lookup(expression: str, mapping: Mapping[object, object]) -> str:
    """Look up ``expression`` in a Python mapping, returning null for missing keys."""
    return case_when(
        (f"{expression} = {literal(k)}", literal(v)) for k, v in mapping.items()
    )


def let(name: str, value: str, body: str) -> str:
    """Bind ``name`` to ``value`` within ``body``, so that ``value`` is evaluated only once."""
    return f"transform(array({value}), {name} -> {body})[0]"


def quote_identifier(name: str) -> str:
    """Quote a column name that may contain dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def exprs(*expressions: str) -> list[Column]:
    """Convert SQL expressions to ``Column`` objects for ``agg`` and ``groupBy``."""
    return [F.expr(expression) for expression in expressions]
