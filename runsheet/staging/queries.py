"""Staging queries that replay landing-zone exports from a folder of tables into a sandbox."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from runsheet.functions.syntax import literal
from runsheet.mart.queries import EXAMPLE_SALT
from runsheet.model.etl import QUARANTINE
from runsheet.model.stage import (
    EXPORT_LINES,
    LINE_NO,
    MEDICATION_LINES,
    VITALS_STG,
    exported_fields,
)
from runsheet.model.table import Table
from runsheet.operators.reshape import union_all
from runsheet.session import run_concurrently
from runsheet.sources.tables import read_table, create_sandbox
