"""Fact-to-dimension joins shared by reporting queries. The joins preserve unmatched fact rows."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runsheet.functions.syntax import literal, is_in
from runsheet.functions.times import elapsed_seconds
from runsheet.model.mart import UNKNOWN_CODE, UNKNOWN_NAME
from runsheet.model.stage import CALL_INTERVALS
from runsheet.operators.joins import lookup_dimension


def interval_seconds(name: str) -> str:
    """Return SQL for a call interval's duration; null if a bound is missing or it is negative."""
    return elapsed_seconds(*CALL_INTERVALS[name])


def with_service_level(df: DataFrame, units: DataFrame) -> DataFrame:
    """Look up ``service_level`` by ``unit_key``, defaulting to ``UNKNOWN_NAME``."""
    return _with_dimension_attribute(
        df, units, "unit_key", "service_level", UNKNOWN_NAME
    )


def with_unit_code(df: DataFrame, units: DataFrame) -> DataFrame:
    """Set ``unit_code`` from the unit dimension, defaulting to ``UNKNOWN_CODE``."""
    return _with_dimension_attribute(df, units, "unit_key", "unit_code", UNKNOWN_CODE)


def with_destination_code(df: DataFrame, destinations: DataFrame) -> DataFrame:
    """Set ``destination_code`` from the destination dimension, defaulting to ``UNKNOWN_CODE``."""
    return _with_dimension_attribute(
        df, destinations, "destination_key", "destination_code", UNKNOWN_CODE
    )


def with_disposition(
    df: DataFrame, dispositions: DataFrame, role: str, *attributes: str
) -> DataFrame:
    """Add attributes of the report's 'transport' or 'unit' disposition; null if it has none."""
    return lookup_dimension(
        df, dispositions, (f"{role}_disp_key", "disposition_key"), *attributes
    )


def with_type_code(measurements: DataFrame, vital_types: DataFrame) -> DataFrame:
    """Add ``vital_type_code``; null if the type is missing from the dimension."""
    join_keys = ("vital_type_key", "vital_type_key")
    return lookup_dimension(measurements, vital_types, join_keys, "vital_type_code")


def readings(
    measurements: DataFrame,
    vital_types: DataFrame,
    codes: Collection[str] | None = None,
) -> DataFrame:
    """Return numeric measurements with a known vital type, optionally filtered to ``codes``."""
    type_filter = (
        "vital_type_code IS NOT NULL"
        if codes is None
        else is_in("vital_type_code", codes)
    )
    numeric_df = with_type_code(
        measurements.filter("value_numeric IS NOT NULL"), vital_types
    )
    return numeric_df.filter(type_filter).select(
        "pcr_number", "vital_type_code", "vital_taken_time", "value_numeric"
    )


def _with_dimension_attribute(
    df: DataFrame, dimension_df: DataFrame, key: str, attribute: str, default: str
) -> DataFrame:
    joined_df = lookup_dimension(
        df.drop(attribute), dimension_df, (key, key), attribute
    )
    return joined_df.withColumn(
        attribute, F.expr(f"coalesce({attribute}, {literal(default)})")
    )
