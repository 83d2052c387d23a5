"""Entry points that train and apply each model on a folder of tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from runsheet.learning.response_time import benchmark_units, predict_response_times
from runsheet.learning.transport_category import suggest_categories
from runsheet.learning.volume import forecast_volume
from runsheet.model.mart import DIM_DISPOSITION, DIM_UNIT, FACT_INCIDENT
from runsheet.sources.scratch import ScratchFolder
from runsheet.sources.tables import read_table, read_tables

TRAINING_CUTOFF = date(2024, 10, 1)
FORECAST_ORIGIN = date(2024, 12, 2)


def infer_transport_category(
    spark: SparkSession, folder: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Predict the transport category of reports whose label is missing, uncurated or recent."""
    return suggest_categories(
        *read_tables(spark, folder, FACT_INCIDENT, DIM_DISPOSITION), cutoff
    )


def expected_response_time(
    spark: SparkSession, folder: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Return actual and expected response times for recent calls, to compare units fairly."""
    reports = read_table(spark, folder, FACT_INCIDENT)
    return predict_response_times(reports, cutoff, ScratchFolder(spark))


def unit_response_benchmark(
    spark: SparkSession, folder: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Identify units that respond slower or faster than expected for their call mix."""
    reports, units = read_tables(spark, folder, FACT_INCIDENT, DIM_UNIT)
    predictions = predict_response_times(
        reports, cutoff, ScratchFolder(spark), keep="unit_key"
    )
    return benchmark_units(predictions, units)


def forecast_daily_volume(
    spark: SparkSession, folder: str, origin: date = FORECAST_ORIGIN
) -> DataFrame:
    """Forecast four weeks of daily report counts per service level, alongside the actuals."""
    return forecast_volume(*read_tables(spark, folder, FACT_INCIDENT, DIM_UNIT), origin)
