"""Named queries for clinical measures and reviews. Each reads its input tables from a folder."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from runsheet.clinical import heart_and_stroke, pain, procedures, vital_signs
from runsheet.clinical.care_timeline import build_care_timeline
from runsheet.clinical.follow_through import (
    INDICATIONS,
    Indication,
    compute_treatment_follow_up,
)
from runsheet.model.mart import (
    DIM_DISPOSITION,
    DIM_UNIT,
    DIM_VITAL_TYPE,
    FACT_INCIDENT,
    FACT_VITAL,
)
from runsheet.model.stage import (
    INCIDENTS_STG,
    MEDICATIONS_STG,
    PROCEDURES_STG,
    VITALS_STG,
)
from runsheet.sources.scratch import ScratchFolder
from runsheet.sources.tables import read_table, read_tables

_PAIN_TABLES = (FACT_INCIDENT, FACT_VITAL, DIM_DISPOSITION, DIM_VITAL_TYPE)
_VITAL_TABLES = (FACT_VITAL, DIM_VITAL_TYPE)


def missing_pain_scores(spark: SparkSession, folder: str) -> DataFrame:
    """List the transported injury patients whose report has no pain score."""
    return pain.missing_pain_scores(*read_tables(spark, folder, *_PAIN_TABLES))


def pain_assessment_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Compute pain assessment rates for transported injury patients by month and service level."""
    return pain.compute_assessment_rate(
        *read_tables(spark, folder, *_PAIN_TABLES, DIM_UNIT)
    )


def pain_reassessment(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise pain reassessment and improvement for transported injury patients by unit."""
    return pain.summarize_reassessments(
        *read_tables(spark, folder, *_PAIN_TABLES, DIM_UNIT)
    )


def cardiac_stroke_measures(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the monthly rate of each cardiac and stroke care measure."""
    tables = read_tables(
        spark,
        folder,
        FACT_INCIDENT,
        FACT_VITAL,
        PROCEDURES_STG,
        DIM_VITAL_TYPE,
        DIM_DISPOSITION,
    )
    return heart_and_stroke.compute_measure_rates(
        heart_and_stroke.evaluate_measures(*tables)
    )


def treatment_follow_through(
    spark: SparkSession,
    folder: str,
    indications: Mapping[str, Indication] = INDICATIONS,
) -> DataFrame:
    """Summarise treatment, time to first dose and reassessment after abnormal readings."""
    tables = (FACT_INCIDENT, FACT_VITAL, MEDICATIONS_STG, DIM_VITAL_TYPE, DIM_UNIT)
    return compute_treatment_follow_up(
        *read_tables(spark, folder, *tables), indications
    )


def care_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """List each report's milestones, vital sets, procedures and medications chronologically."""
    tables = read_tables(
        spark, folder, FACT_INCIDENT, FACT_VITAL, PROCEDURES_STG, MEDICATIONS_STG
    )
    return build_care_timeline(*tables, ScratchFolder(spark))


def gcs_total_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    """Flag vital sets whose Glasgow Coma Scale total differs from the sum of its components."""
    return vital_signs.find_coma_total_mismatches(
        *read_tables(spark, folder, *_VITAL_TABLES)
    )


def implausible_vitals(
    spark: SparkSession,
    folder: str,
    ranges: Mapping[str, tuple[float, float]] = vital_signs.PLAUSIBLE_RANGES,
) -> DataFrame:
    """Flag stored measurements outside the plausible range for their vital type."""
    return vital_signs.find_implausible_readings(
        *read_tables(spark, folder, *_VITAL_TABLES), ranges
    )


def vital_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise the trend of each numeric vital sign per report."""
    return vital_signs.compute_trends(*read_tables(spark, folder, *_VITAL_TABLES))


def vital_sets_wide(spark: SparkSession, folder: str) -> DataFrame:
    """Pivot the stored measurements back into one row per vital set, for charts."""
    return vital_signs.pivot_vital_sets(*read_tables(spark, folder, *_VITAL_TABLES))


def vital_distributions_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each numeric vital sign's distribution and patient count, per month and overall."""
    return vital_signs.estimate_distributions(
        *read_tables(spark, folder, *_VITAL_TABLES)
    )


def vitals_around_procedures(spark: SparkSession, folder: str) -> DataFrame:
    """Show the closest vital signs before and after each procedure, to review its effect."""
    tables = read_tables(spark, folder, PROCEDURES_STG, *_VITAL_TABLES)
    return procedures.find_surrounding_readings(*tables)


def procedure_success_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each procedure's success rate and first-attempt successes by performer role."""
    return procedures.compute_success_rates(read_table(spark, folder, PROCEDURES_STG))


def provider_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Compute report, documentation and procedure metrics per crew member from staging tables."""
    tables = read_tables(spark, folder, INCIDENTS_STG, VITALS_STG, PROCEDURES_STG)
    return procedures.provider_scorecard(*tables, ScratchFolder(spark))
