"""Load, validate and query an ambulance service's quality reporting warehouse."""

import argparse
import logging
from collections.abc import Sequence
from datetime import date
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame

from runsheet.catalog import discover_queries
from runsheet.model.etl import (
    EXPORT_LOG,
    FILE_LEDGER,
    LOAD_LOG,
    LOADED_EXPORTS,
    QUARANTINE,
)
from runsheet.model.mart import MART
from runsheet.plans.backfill import backfill
from runsheet.plans.daily import run_daily_load
from runsheet.plans.loads import repair_keys
from runsheet.plans.logs import get_audit_trail, get_load_summary
from runsheet.plans.promotion import promote
from runsheet.plans.setup import ALL_STAGE_TABLES, create_and_seed
from runsheet.quality.dictionary import export_dictionary
from runsheet.quality.extended import check_extended_tables
from runsheet.quality.gate import GATE_THRESHOLD_PERCENT, run_quality_gate
from runsheet.session import get_session
from runsheet.sources.drop_folder import DropFolder
from runsheet.sources.warehouse import Warehouse
from runsheet.staging.feeds import ALL_FEEDS
from runsheet.staging.loader import quarantine_folder, refused_files, stage_folder
from runsheet.streaming.batches import StreamConfig
from runsheet.streaming.loading import watch_drop_folder

MAX_DISPLAY_ROWS = 50
TABLES = {
    table.name: table
    for table in (
        *ALL_STAGE_TABLES,
        *MART,
        FILE_LEDGER,
        QUARANTINE,
        LOAD_LOG,
        EXPORT_LOG,
        LOADED_EXPORTS,
    )
}

_ARGUMENTS = {
    "exports": {"help": "folder of CSV exports"},
    "warehouse": {"help": "folder of the warehouse"},
    "table": {"choices": TABLES, "metavar": "table", "help": "name of a table"},
    "path": {"help": "existing Parquet file or folder"},
    "name": {
        "choices": discover_queries(),
        "metavar": "name",
        "help": "see the list command",
    },
    "folder": {"help": "a warehouse, or a folder of <table>.parquet tables"},
    "checkpoint": {"help": "folder in which the stream saves its progress"},
    "--by-name": {
        "action": "store_true",
        "help": "map CSV fields by header, not by position",
    },
    "--promote": {
        "action": "store_true",
        "help": "promote each batch once it is staged",
    },
    "--corrected": {
        "action": "store_true",
        "help": "use the corrected merge and scoring rules",
    },
    "--extended": {
        "action": "store_true",
        "help": "also load crews, procedures and medications",
    },
    "--by-month": {
        "action": "store_true",
        "help": "give new tables a folder per month, not day",
    },
    "--salt-file": {
        "dest": "salt",
        "metavar": "FILE",
        "type": lambda path: Path(path).read_text().strip(),
        "help": "hash identifiers with the salt in this file, and keep no record's text",
    },
    "--first": {"type": date.fromisoformat, "help": "first export date to load"},
    "--last": {"type": date.fromisoformat, "help": "last export date to load"},
    "--percent": {
        "type": float,
        "default": GATE_THRESHOLD_PERCENT,
        "help": "reports that a check may flag",
    },
    "--every": {"help": "keep looking for files this often, such as '1 minute'"},
    "--batch-bytes": {
        "type": int,
        "help": "take a backlog of single files in batches this large",
    },
    "--output": {"help": "write the whole result to this new Parquet folder"},
}


def _setup(args: argparse.Namespace) -> None:
    """Create missing tables and columns, and seed the dimensions."""
    create_and_seed(_open_warehouse(args))


def _adopt(args: argparse.Namespace) -> None:
    """Register existing Parquet data as a table without copying it."""
    warehouse = _open_warehouse(args)
    table = TABLES[args.table]
    warehouse.adopt(table, args.path)
    warehouse.create(table)


def _daily_load(args: argparse.Namespace) -> None:
    """Stage new exports, promote them, run the quality gate and log the load."""
    options = {
        "by_name": args.by_name,
        "corrected": args.corrected,
        "extended": args.extended,
    }
    _show(
        run_daily_load(
            get_session(), args.exports, args.warehouse, salt=args.salt, **options
        )
    )


def _stage(args: argparse.Namespace) -> None:
    """Stage new exports, rejecting any file that contains an invalid record."""
    warehouse = _open_warehouse(args)
    stage_folder(warehouse, DropFolder(args.exports), ALL_FEEDS, by_name=args.by_name)
    _show(refused_files(warehouse))


def _land(args: argparse.Namespace) -> None:
    """Land new exports as raw data, stage valid records and quarantine the rest."""
    warehouse = _open_warehouse(args)
    quarantine_folder(warehouse, DropFolder(args.exports), ALL_FEEDS, salt=args.salt)
    _show(warehouse.read(QUARANTINE).groupBy("reason", "column_name").count())


def _watch(args: argparse.Namespace) -> None:
    """Stage exports as they arrive in a folder, and optionally promote them."""
    folder = DropFolder(args.exports)
    stream_config = StreamConfig(args.checkpoint, args.every)
    promote_batch = partial(promote, corrected=args.corrected, extended=args.extended)
    options = {"by_name": args.by_name, "bytes_per_batch": args.batch_bytes}
    callback = promote_batch if args.promote else None
    watch_drop_folder(
        _open_warehouse(args),
        folder,
        stream_config,
        ALL_FEEDS,
        then=callback,
        **options,
    ).awaitTermination()


def _promote(args: argparse.Namespace) -> None:
    """Merge the staging tables into the mart, or resume an interrupted promotion."""
    warehouse = _open_warehouse(args)
    load = promote(warehouse, corrected=args.corrected, extended=args.extended)
    _show(get_load_summary(warehouse, load))


def _backfill(args: argparse.Namespace) -> None:
    """Backfill a date range of staged incident exports, equivalent to sequential daily loads."""
    backfill(_open_warehouse(args), args.first, args.last)


def _repair_keys(args: argparse.Namespace) -> None:
    """Re-resolve the dimension keys of all stored reports after a dimension correction."""
    _show(repair_keys(_open_warehouse(args)).groupBy("key_column").count())


def _run_quality_gate(args: argparse.Namespace) -> int:
    """Run the quality checks; exit with status 1 if any of them fails."""
    summary = run_quality_gate(_open_warehouse(args), args.percent)
    _show(summary)
    return 0 if summary.filter("NOT passed").isEmpty() else 1


def _check_extended(args: argparse.Namespace) -> None:
    """Validate the crew bridge and the procedure and medication facts, and write failing rows."""
    _show(check_extended_tables(_open_warehouse(args)))


def _audit(args: argparse.Namespace) -> None:
    """Show the row counts and quality results of the latest loads."""
    _show(
        get_audit_trail(_open_warehouse(args)).orderBy(
            "load_number", "entry_type", ascending=False
        )
    )


def _write_data_dictionary(args: argparse.Namespace) -> None:
    """Write a Markdown data dictionary of staging and mart tables to the warehouse docs folder."""
    export_dictionary(_open_warehouse(args))


def _list_queries(_: argparse.Namespace) -> None:
    """List the named queries."""
    for name, query in discover_queries().items():
        print(f"{name:32}{query.__doc__.splitlines()[0]}")


def _run_query(args: argparse.Namespace) -> None:
    """Run a named query without modifying the input folder."""
    result = discover_queries()[args.name](get_session(), args.folder)
    if args.output:
        result.write.parquet(args.output)
    else:
        _show(result)


_COMMANDS = {
    "setup": (_setup, "warehouse --by-month"),
    "adopt": (_adopt, "warehouse table path --by-month"),
    "daily-load": (
        _daily_load,
        "exports warehouse --by-name --corrected --extended --salt-file",
    ),
    "stage": (_stage, "exports warehouse --by-name"),
    "land": (_land, "exports warehouse --salt-file"),
    "watch": (
        _watch,
        "exports warehouse checkpoint --every --batch-bytes --by-name "
        "--promote --corrected --extended",
    ),
    "promote": (_promote, "warehouse --corrected --extended"),
    "backfill": (_backfill, "warehouse --first --last"),
    "repair-keys": (_repair_keys, "warehouse"),
    "gate": (_run_quality_gate, "warehouse --percent"),
    "check-extended": (_check_extended, "warehouse"),
    "audit": (_audit, "warehouse"),
    "dictionary": (_write_data_dictionary, "warehouse"),
    "list": (_list_queries, ""),
    "query": (_run_query, "name folder --output"),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    parser = argparse.ArgumentParser(prog="runsheet", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for argument in arguments.split():
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    return args.run(args) or 0


def _open_warehouse(args: argparse.Namespace) -> Warehouse:
    return Warehouse(
        get_session(), args.warehouse, by_month=getattr(args, "by_month", False)
    )


def _show(df: DataFrame) -> None:
    df.show(MAX_DISPLAY_ROWS, truncate=False)
