"""Entry points for operational reports. Each reads its input tables from a folder."""

from pyspark.sql import DataFrame, SparkSession

from runsheet.mart.incidents import Dimensions
from runsheet.model.mart import (
    DIM_DESTINATION,
    DIM_DISPOSITION,
    DIM_UNIT,
    FACT_INCIDENT,
)
from runsheet.model.stage import INCIDENTS_STG
from runsheet.reports import calls, timeliness, workload
from runsheet.sources.scratch import ScratchFolder
from runsheet.sources.tables import read_table, read_tables, create_sandbox


def response_times(spark: SparkSession, folder: str) -> DataFrame:
    """Compute report counts and response times by service level and transport category."""
    tables = read_tables(spark, folder, FACT_INCIDENT, DIM_UNIT, DIM_DISPOSITION)
    return timeliness.response_times(*tables)


def rolling_response_trend(
    spark: SparkSession,
    folder: str,
    target_seconds: int = timeliness.RESPONSE_TARGET_SECONDS,
) -> DataFrame:
    """Compute each unit's response time and on-time rate over a rolling four-week window."""
    tables = read_tables(spark, folder, FACT_INCIDENT, DIM_UNIT)
    return timeliness.compute_response_trend(*tables, target_seconds)


def hospital_offload_times(spark: SparkSession, folder: str) -> DataFrame:
    """Rank facilities each month by offload time, from arrival to transfer of care."""
    return timeliness.compute_offload_times(
        *read_tables(spark, folder, FACT_INCIDENT, DIM_DESTINATION)
    )


def interval_percentiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each unit's median, 90th and 99th percentile of the five call intervals."""
    return timeliness.estimate_interval_percentiles(
        *read_tables(spark, folder, FACT_INCIDENT, DIM_UNIT)
    )


def unit_busy_time(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each unit's daily utilization, the fraction of the day spent on calls."""
    return workload.unit_busy_time(*read_tables(spark, folder, FACT_INCIDENT, DIM_UNIT))


def peak_concurrent_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the peak number of concurrently open reports per clock hour, to plan staffing."""
    return workload.compute_hourly_peaks(read_table(spark, folder, FACT_INCIDENT))


def incident_star(spark: SparkSession, folder: str) -> DataFrame:
    """Write the denormalized dashboard table of reports, dimension attributes and intervals."""
    dimensions = Dimensions(
        *read_tables(spark, folder, DIM_UNIT, DIM_DESTINATION, DIM_DISPOSITION)
    )
    denormalized = calls.build_incident_star(
        read_table(spark, folder, FACT_INCIDENT), dimensions
    )
    return create_sandbox(spark, folder).publish_result(
        "reports", "incident_star", denormalized
    )


def transport_outcome(spark: SparkSession, folder: str) -> DataFrame:
    """Derive one outcome per report from its unit and transport dispositions."""
    return calls.classify_transport_outcomes(
        *read_tables(spark, folder, FACT_INCIDENT, DIM_DISPOSITION)
    )


def call_volume_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Count reports, incidents and transports by month, service level and reason, with subtotals."""
    return calls.build_volume_cube(
        *read_tables(spark, folder, FACT_INCIDENT, DIM_UNIT, DIM_DISPOSITION)
    )


def incident_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll patient reports up to incidents, so that a call with several patients counts once."""
    return calls.incident_rollup(read_table(spark, folder, FACT_INCIDENT))


def link_incident_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Group reports transitively linked by shared incident numbers, for review as one case."""
    sources = read_tables(spark, folder, FACT_INCIDENT, INCIDENTS_STG)
    return calls.group_linked_reports(*sources, scratch=ScratchFolder(spark))


def top_impressions_by_location(spark: SparkSession, folder: str) -> DataFrame:
    """List the three most frequent primary impressions per postal code."""
    return calls.get_top_impressions(read_table(spark, folder, FACT_INCIDENT))


def milestones_to_utc(spark: SparkSession, folder: str) -> DataFrame:
    """Convert milestones to UTC for external benchmarking, flagging DST overlaps and gaps."""
    return calls.convert_milestones_to_utc(read_table(spark, folder, FACT_INCIDENT))
