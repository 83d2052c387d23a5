"""ETL audit tables: load history, quality gate results and quarantined records."""

from runsheet.model.stage import EXPORT_DATE, EXPORT_LINES, FILE_NAME
from runsheet.model.table import (
    BOOLEAN,
    INSTANT,
    LONG,
    TEXT,
    Field,
    Table,
    allowed_values,
    not_null,
)

_SOURCE = Field("source", TEXT, "The job or stream that loaded")
_LOAD_NUMBER = Field("load_number", LONG, "The source's own number for the load")
_TABLE_NAME = Field("table_name", TEXT, "The table that was loaded")
_REASON = Field(
    "reason", TEXT, "unknown_feed, empty_file, malformed, missing_key or bad_value"
)
_BAD_COLUMN = Field("column_name", TEXT, "The first column with a bad value")

FILE_LEDGER = Table(
    "etl",
    "file_ledger",
    (
        FILE_NAME,
        Field("feed", TEXT, "The feed that the file's name puts it in"),
        Field("records", LONG, "Records in the file, without the header"),
        Field("status", TEXT, "Whether the file was loaded or refused"),
        Field("staged_rows", LONG, "Records that reached the stage"),
        Field("line_no", LONG, "Where the first bad record is"),
        _REASON,
        _BAD_COLUMN,
        Field(
            "signature",
            TEXT,
            "How the file was read, with its size and time of modification",
        ),
    ),
    key=("file_name",),
    rules=(
        *not_null("file_name", "status"),
        allowed_values("status", ("loaded", "refused")),
    ),
)

QUARANTINE = Table("etl", "quarantine", (*EXPORT_LINES.fields, _REASON, _BAD_COLUMN))

LOAD_LOG = Table(
    "etl",
    "load_log",
    (
        _SOURCE,
        _TABLE_NAME,
        _LOAD_NUMBER,
        Field("rows_before", LONG, "Rows in the table before the load"),
        Field("rows_inserted", LONG, "Natural keys that were new"),
        Field("rows_changed", LONG, "Stored rows in which a column changed"),
        Field("rows_after", LONG, "Rows counted in the written table"),
        Field("started_at", INSTANT, "When the table's load began"),
        Field("finished_at", INSTANT, "When it was published"),
        Field("rows_read", LONG, "Staged rows behind a fact's load, repeats included"),
        Field("rows_dropped", LONG, "Those of them that gave nothing to load"),
        Field(
            "rows_unchanged",
            LONG,
            "Keys of the batch whose stored row was left as it was",
        ),
    ),
    key=("source", "table_name", "load_number"),
)

QUALITY_GATE_HISTORY = Table(
    "etl",
    "gate_history",
    (
        _SOURCE,
        _LOAD_NUMBER,
        Field("check_name", TEXT, "The quality check that ran after the load"),
        Field("findings", LONG, "Rows that it found"),
        Field("reports_affected", LONG, "Reports among them"),
        Field("passed", BOOLEAN, "Whether those were few enough"),
        Field("checked_at", INSTANT, "When this entry was written"),
    ),
    key=("source", "load_number", "check_name"),
)

EXPORT_LOG = Table(
    "etl",
    "export_log",
    (
        _TABLE_NAME,
        EXPORT_DATE,
        Field("rows_read", LONG, "Staged rows of that date"),
        Field("rows_dropped", LONG, "Staged rows that gave nothing to load"),
        Field("inserted", LONG, "Keys that were new"),
        Field("updated", LONG, "Keys that came with a later version"),
        Field("unchanged", LONG, "Keys that did not"),
        Field("logged_at", INSTANT, "When this entry was written"),
    ),
)

LOADED_EXPORTS = Table(
    "etl",
    "loaded_exports",
    (
        EXPORT_DATE,
        Field("loaded_at", INSTANT, "When a backfill finished loading that date"),
    ),
)
