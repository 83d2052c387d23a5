"""Procedure outcomes and provider performance metrics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from runsheet.functions.syntax import exprs, literal
from runsheet.functions.text import non_blank
from runsheet.mart.lists import get_report_crews
from runsheet.mart.star import readings
from runsheet.mart.treatments import PROCEDURES, get_latest_treatments
from runsheet.mart.vitals import HAS_VITAL_SET_KEY
from runsheet.operators.graph import count_distinct_neighbors
from runsheet.operators.timeline import asof_join_nearest
from runsheet.sources.scratch import ScratchFolder

REVIEWED_TYPES = ("sbp", "heart_rate", "spo2", "pain_score")
REVIEW_WINDOW_SECONDS = 30 * 60


def compute_success_rates(procedures: DataFrame) -> DataFrame:
    """Compute success rates by procedure and performer role, excluding procedures prior to EMS."""
    ems_procedures = get_latest_treatments(procedures, PROCEDURES).filter(
        "prior_to_ems IS NOT TRUE"
    )
    role = f"{non_blank('performer_role', 'unknown')} AS performer_role"
    return (
        ems_procedures.groupBy(*exprs("procedure_code", role))
        .agg(
            *exprs(
                "count(*) AS procedures",
                "count(successful) AS known_outcomes",
                "count_if(successful) AS successes",
                "count_if(successful AND attempts = 1) AS first_attempt_successes",
            )
        )
        .selectExpr("*", "try_divide(successes, known_outcomes) AS success_rate")
    )


def find_surrounding_readings(
    procedures: DataFrame,
    measurements: DataFrame,
    vital_types: DataFrame,
    vital_codes: Sequence[str] = REVIEWED_TYPES,
    tolerance_seconds: int = REVIEW_WINDOW_SECONDS,
) -> DataFrame:
    """Find the nearest reading of each type before and after each procedure, within tolerance."""
    events = procedures.filter(PROCEDURES.is_keyed).selectExpr(
        "pcr_number",
        f"{PROCEDURES.member_code} AS procedure_code",
        "procedure_time AS time",
    )
    observations = readings(measurements, vital_types, vital_codes).selectExpr(
        "pcr_number",
        "vital_type_code",
        "vital_taken_time AS time",
        "value_numeric AS value",
    )
    vital_type_expr = (
        f"explode(array({', '.join(map(literal, vital_codes))})) AS vital_type_code"
    )
    exploded_events = events.distinct().selectExpr("*", vital_type_expr)
    matched = asof_join_nearest(
        exploded_events,
        observations,
        ["pcr_number", "vital_type_code"],
        tolerance_seconds,
    )
    return matched.filter("before IS NOT NULL OR after IS NOT NULL").selectExpr(
        "pcr_number",
        "procedure_code",
        "time AS procedure_time",
        "vital_type_code",
        "before.time AS before_time",
        "before.value AS before_value",
        "after.time AS after_time",
        "after.value AS after_value",
    )


def provider_scorecard(
    incidents: DataFrame,
    vitals: DataFrame,
    procedures: DataFrame,
    scratch: ScratchFolder,
) -> DataFrame:
    """Return one row per crew member with report, documentation, partner and procedure metrics."""
    crews = scratch.keep(_aggregate_by_crew(incidents, vitals))
    documentation_stats = (
        crews.selectExpr("*", "explode(members) AS member")
        .groupBy("member")
        .agg(
            *exprs(
                "sum(reports) AS reports",
                "try_divide(sum(score_total), sum(scored)) AS mean_validity_score",
                "sum(charted) AS charted",
            )
        )
    )
    procedure_stats = (
        get_latest_treatments(procedures, PROCEDURES)
        .groupBy(*exprs(f"{non_blank('crew_member_id')} AS member"))
        .agg(*exprs("count(*) AS procedures", "count_if(successful) AS successes"))
        .filter("member IS NOT NULL")
    )
    return (
        documentation_stats.join(count_distinct_neighbors(crews), "member")
        .join(procedure_stats, "member", "full")
        .selectExpr(
            "member AS crew_member_id",
            "coalesce(reports, 0) AS reports",
            "mean_validity_score",
            "coalesce(charted, 0) AS reports_with_vitals",
            "coalesce(companions, 0) AS partners",
            "coalesce(procedures, 0) AS procedures",
            "coalesce(successes, 0) AS successful_procedures",
        )
    )


def _aggregate_by_crew(incidents: DataFrame, vitals: DataFrame) -> DataFrame:
    """Aggregate report counts and validity scores for each distinct set of crew ``members``."""
    reports_with_vitals = (
        vitals.filter(HAS_VITAL_SET_KEY)
        .selectExpr("pcr_number", "true AS has_vitals")
        .distinct()
    )
    reports = get_report_crews(incidents, "incident_validity_score").join(
        reports_with_vitals, "pcr_number", "left"
    )
    return reports.groupBy(*exprs("sort_array(crew) AS members")).agg(
        *exprs(
            "count(*) AS reports",
            "sum(incident_validity_score) AS score_total",
            "count(incident_validity_score) AS scored",
            "count(has_vitals) AS charted",
        )
    )
