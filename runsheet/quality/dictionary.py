"""Export the warehouse data dictionary as a DataFrame and as Markdown documents."""

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from runsheet.model.mart import MART, REPORT_CREW
from runsheet.model.stage import STAGE_TABLES
from runsheet.model.table import BOOLEAN, LONG, TEXT, Field, Table
from runsheet.session import run_concurrently
from runsheet.sources.files import HadoopFileSystem
from runsheet.sources.literals import create_literal_df
from runsheet.sources.warehouse import Warehouse

# REPORT_CREW is excluded because it only tracks which version of each crew is in the bridge table.
DOCUMENTED_TABLES = (*STAGE_TABLES, *(table for table in MART if table != REPORT_CREW))


class DictionaryEntry(NamedTuple):
    """Metadata and row counts for one declared column."""

    table_name: str
    column_name: str
    data_type: str
    is_nullable: bool
    key_role: str
    nemsis_element: str
    description: str
    qa_logic: str
    total_rows: int
    null_count: int


def export_dictionary(warehouse: Warehouse) -> DataFrame:
    """Write ``docs/<table>.md`` for each documented table and return all dictionary entries.

    Each table is scanned once to collect a single row of counts.
    """
    spark = warehouse.spark
    fs = HadoopFileSystem(warehouse.spark, warehouse.root)
    scan_tasks = [
        partial(_entries, table, warehouse.read(table)) for table in DOCUMENTED_TABLES
    ]
    entries_per_table = run_concurrently(spark, scan_tasks)
    for table, entries in zip(DOCUMENTED_TABLES, entries_per_table):
        fs.replace_text(
            f"{warehouse.root}/docs/{table.name}.md", _render_markdown(table, entries)
        )
    spark_types = {str: TEXT, bool: BOOLEAN, int: LONG}
    fields = [
        Field(name, spark_types[py_type])
        for name, py_type in DictionaryEntry.__annotations__.items()
    ]
    return create_literal_df(
        spark, fields, (entry for entries in entries_per_table for entry in entries)
    )


def _entries(table: Table, rows: DataFrame) -> list[DictionaryEntry]:
    total_rows, *non_null_counts = rows.selectExpr(
        "count(*)", *(f"count({c})" for c in table.columns)
    ).first()
    return [
        _build_entry(table, field, total_rows, total_rows - n)
        for field, n in zip(table.fields, non_null_counts)
    ]


def _build_entry(
    table: Table, field: Field, total_rows: int, null_count: int
) -> DictionaryEntry:
    rules = {
        rule.name: rule.condition for rule in table.rules if rule.column == field.name
    }
    key_roles = {}
    if field.name == table.surrogate:
        key_roles["surrogate key"] = "unique"
    if field.name in table.key:
        key_roles["natural key"] = f"({', '.join(table.key)}) is unique"
    for foreign_key in table.foreign_keys:
        if foreign_key.column == field.name:
            key_roles["foreign key"] = f"names a member of {foreign_key.dimension.name}"
    return DictionaryEntry(
        table_name=table.name,
        column_name=field.name,
        data_type=field.type_name,
        is_nullable="not_null" not in rules or null_count > 0,
        key_role=", ".join(key_roles) or "none",
        nemsis_element=field.nemsis_element or "none",
        description=field.description,
        qa_logic="; ".join([*rules.values(), *key_roles.values()]) or "none",
        total_rows=total_rows,
        null_count=null_count,
    )


def _render_markdown(table: Table, entries: list[DictionaryEntry]) -> str:
    headers = [
        name
        for name in DictionaryEntry._fields
        if name not in ("table_name", "total_rows")
    ]
    rows = [headers, ["---"] * len(headers)]
    rows += [
        [str(getattr(entry, name)).replace("|", r"\|") for name in headers]
        for entry in entries
    ]
    heading = f"# {table.zone}.{table.name}\n\n{entries[0].total_rows:,} rows.\n\n"
    return heading + "".join(f"| {' | '.join(row)} |\n" for row in rows)
