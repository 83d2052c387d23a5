"""Inputs for named queries: a warehouse or a folder of plain ``<table>.parquet`` tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from runsheet.model.table import Table
from runsheet.operators.constraints import Reader
from runsheet.session import run_concurrently
from runsheet.sources.scratch import new_work_folder
from runsheet.sources.table_folder import read_parquet
from runsheet.sources.warehouse import Warehouse


def table_path(folder: str, table: Table) -> str:
    """Return the path of a plain table's Parquet file or directory under ``folder``."""
    return f"{folder.rstrip('/')}/{table.name}.parquet"


def table_reader(spark: SparkSession, folder: str) -> Reader:
    """Return a function that reads any table in the folder with its declared schema."""
    warehouse = Warehouse(spark, folder)
    if warehouse.exists():
        return warehouse.read
    return lambda table: read_parquet(spark, table, table_path(folder, table))


def read_table(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    """Read a single table from the folder."""
    return table_reader(spark, folder)(table)


def read_tables(spark: SparkSession, folder: str, *tables: Table) -> list[DataFrame]:
    """Read multiple tables from the folder, in the order given."""
    return list(map(table_reader(spark, folder), tables))


def create_sandbox(spark: SparkSession, folder: str, *tables: Table) -> Warehouse:
    """Shallow-clone the given tables into a new warehouse in the session's work folder.

    No data is copied and ``folder`` is never modified, so the sandbox can dry-run any load.
    Tables are partitioned by month, as a sandbox runs too few loads to justify daily partitions.
    """
    source = Warehouse(spark, folder)
    sandbox = Warehouse(spark, new_work_folder(spark), by_month=True)
    if source.exists():
        adopt_args = [
            (source.as_stored(table), *source.folders(table)) for table in tables
        ]
    else:
        adopt_args = [(table, table_path(folder, table)) for table in tables]
    run_concurrently(spark, [partial(sandbox.adopt, *args) for args in adopt_args])
    return sandbox
