"""Pain management measures for transported injury patients.

These approximate the national pain-assessment measures using the fields available in the mart.
They do not implement the official specifications, which also require age and responsiveness.
"""

from pyspark.sql import DataFrame

from runsheet.functions.syntax import exprs
from runsheet.mart.star import with_disposition, with_service_level, with_unit_code
from runsheet.reports.calls import DISPATCH_MONTH

# ICD-10 codes for injury and poisoning start with S or T.
IS_INJURY = "primary_impression_code RLIKE '^ *[SsTt]'"


def filter_transported(reports: DataFrame, dispositions: DataFrame) -> DataFrame:
    """Return the reports of patients transported by this service."""
    categorized = with_disposition(reports, dispositions, "transport", "category")
    return categorized.filter("category = 'transport'").drop("category")


def missing_pain_scores(
    reports: DataFrame,
    measurements: DataFrame,
    dispositions: DataFrame,
    vital_types: DataFrame,
    cohort: str = IS_INJURY,
) -> DataFrame:
    """Return transported patients in the cohort who have no recorded pain score."""
    assessed = (
        _filter_pain_scores(measurements, vital_types).select("pcr_number").distinct()
    )
    return find_unassessed_reports(reports, assessed, dispositions, cohort)


def find_unassessed_reports(
    reports: DataFrame,
    assessed: DataFrame,
    dispositions: DataFrame,
    cohort: str = IS_INJURY,
) -> DataFrame:
    """Return transported patients in the cohort whose ``pcr_number`` is not in ``assessed``."""
    return (
        filter_transported(reports.filter(cohort), dispositions)
        .join(assessed, "pcr_number", "left_anti")
        .select(
            "pcr_number", "unit_code", "unit_dispatch_time", "primary_impression_code"
        )
    )


def compute_assessment_rate(
    reports: DataFrame,
    measurements: DataFrame,
    dispositions: DataFrame,
    vital_types: DataFrame,
    units: DataFrame,
    cohort: str = IS_INJURY,
) -> DataFrame:
    """Compute the pain assessment rate of the transported cohort by month and service level."""
    assessed = _filter_pain_scores(measurements, vital_types).selectExpr(
        "pcr_number", "true AS is_assessed"
    )
    patients = with_service_level(
        filter_transported(reports.filter(cohort), dispositions), units
    )
    return (
        patients.join(assessed.distinct(), "pcr_number", "left")
        .groupBy(*exprs(DISPATCH_MONTH, "service_level"))
        .agg(*exprs("count(*) AS denominator", "count(is_assessed) AS numerator"))
        .selectExpr("*", "numerator / denominator AS rate")
    )


def summarize_reassessments(
    reports: DataFrame,
    measurements: DataFrame,
    dispositions: DataFrame,
    vital_types: DataFrame,
    units: DataFrame,
    cohort: str = IS_INJURY,
) -> DataFrame:
    """Summarise reassessment and improvement per unit for patients with initial pain above zero.

    When several scores share a timestamp, the highest is used.
    """
    pain_trends = (
        _filter_pain_scores(measurements, vital_types)
        .filter("value_numeric IS NOT NULL")
        .groupBy("pcr_number")
        .agg(
            *exprs(
                "-min(struct(vital_taken_time, -value_numeric AS negated)).negated AS earliest",
                "max(struct(vital_taken_time, value_numeric)).value_numeric AS latest",
                "max(vital_taken_time) > min(vital_taken_time) AS is_reassessed",
            )
        )
    )
    patients = with_unit_code(
        filter_transported(reports.filter(cohort), dispositions), units
    )
    return (
        patients.join(pain_trends.filter("earliest > 0"), "pcr_number")
        .groupBy("unit_code")
        .agg(
            *exprs(
                "count(*) AS eligible",
                "count_if(is_reassessed) AS reassessed",
                "count_if(is_reassessed AND latest < earliest) AS improved",
                "avg(IF(is_reassessed, double(latest - earliest), NULL)) AS mean_change",
            )
        )
    )


def _filter_pain_scores(measurements: DataFrame, vital_types: DataFrame) -> DataFrame:
    return measurements.join(
        vital_types.filter("is_pain_score"), "vital_type_key", "left_semi"
    )
