"""Checks that flag individual reports with missing, invalid or inconsistent data."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from runsheet.functions.coma_scale import COMPONENTS, coma_score
from runsheet.functions.syntax import exprs, case_when, literal, is_in
from runsheet.functions.text import is_blank
from runsheet.functions.times import seconds_between
from runsheet.mart.star import interval_seconds, with_disposition
from runsheet.model import seeds
from runsheet.model.mart import DISPOSITION_ROLES
from runsheet.model.stage import CALL_SEQUENCE
from runsheet.operators.reshape import stack, union_all

REQUIRED_COLUMNS = (
    "incident_number",
    "unit_code",
    "unit_dispatch_time",
    "unit_in_service_time",
    "unit_disposition",
    "scene_postal_code",
    "last_modified",
)
DURATION_LIMITS = {
    "turnout": 600,
    "response": 3_600,
    "scene": 7_200,
    "transport": 7_200,
    "total": 43_200,
}
# Tolerated clock skew between a patient monitor and the dispatch system.
CLOCK_GRACE_SECONDS = 300
NO_CONTACT_SLUGS = ("no_patient_contact", "no_patient_found", "canceled_prior")
CURATED_OTHER_SLUGS = sorted(
    {seed.slug for seed in seeds.DISPOSITIONS if seed.category == "other"}
)

# Each milestone is compared with its first non-null predecessor, listed nearest first.
_PREDECESSORS = {
    **{
        name: CALL_SEQUENCE[:index][::-1]
        for index, name in enumerate(CALL_SEQUENCE)
        if index
    },
    "unit_cancel_time": ("unit_dispatch_time",),
}
_PREVIOUS_TIME_EXPRS = {
    name: f"coalesce({', '.join(predecessors)})"
    for name, predecessors in _PREDECESSORS.items()
}
_IS_OUT_OF_ORDER = " OR ".join(
    f"{name} < {previous_time}" for name, previous_time in _PREVIOUS_TIME_EXPRS.items()
)
_IS_CONFLICT = f"is_transport_expected = {is_blank('destination_code')}"


def may_be_flagged(reports_df: DataFrame) -> str:
    """Build a prefilter predicate matching every report that the checks below flag by default.

    Requires ``is_transport_expected`` (transport disposition) and ``slug`` (unit disposition).
    """
    duration_conditions = (
        f"{interval_seconds(name)} > {limit}" for name, limit in DURATION_LIMITS.items()
    )
    missing_conditions = (
        f"{_null_or_blank_label(reports_df, column)} IS NOT NULL"
        for column in REQUIRED_COLUMNS
    )
    is_no_contact = is_in("slug", NO_CONTACT_SLUGS)
    return f"({' OR '.join([_IS_OUT_OF_ORDER, *duration_conditions, *missing_conditions, _IS_CONFLICT, is_no_contact])})"


def count_rows_per_report(df: DataFrame, *aggregates: str) -> DataFrame:
    """Count rows per non-null report number as ``child_rows``, with any extra aggregates."""
    non_null_df = df.filter("pcr_number IS NOT NULL")
    return non_null_df.groupBy("pcr_number").agg(
        *exprs("count(*) AS child_rows", *aggregates)
    )


def find_chronology_violations(
    reports_df: DataFrame, keep: Sequence[str] = ("pcr_number",)
) -> DataFrame:
    """Return milestones earlier than their nearest non-null predecessor, without a shuffle."""
    milestones_df = stack(
        reports_df.filter(_IS_OUT_OF_ORDER),
        keep,
        ["milestone", "previous_milestone", "milestone_time", "previous_time"],
        [
            (
                literal(name),
                case_when(
                    (f"{column} IS NOT NULL", literal(column))
                    for column in predecessors
                ),
                name,
                _PREVIOUS_TIME_EXPRS[name],
            )
            for name, predecessors in _PREDECESSORS.items()
        ],
    )
    return milestones_df.filter("milestone_time < previous_time").selectExpr(
        "*", f"{seconds_between('milestone_time', 'previous_time')} AS seconds_early"
    )


def extreme_durations(
    reports_df: DataFrame, limits: Mapping[str, int] = DURATION_LIMITS
) -> DataFrame:
    """Return call intervals that exceed their limit in seconds."""
    intervals_df = stack(
        reports_df,
        ["pcr_number"],
        ["interval_name", "duration_seconds", "limit_seconds"],
        [
            (literal(name), interval_seconds(name), f"{limit}L")
            for name, limit in limits.items()
        ],
    )
    return intervals_df.filter("duration_seconds > limit_seconds")


def find_missing_values(
    reports_df: DataFrame, required_columns: Sequence[str] = REQUIRED_COLUMNS
) -> DataFrame:
    """Return one row per report and required column that is null or blank."""
    row_exprs = [
        (literal(column), _null_or_blank_label(reports_df, column))
        for column in required_columns
    ]
    unpivoted_df = stack(
        reports_df, ["pcr_number"], ["column_name", "problem"], row_exprs
    )
    return unpivoted_df.filter("problem IS NOT NULL")


def disposition_conflicts(
    reports_df: DataFrame, dispositions_df: DataFrame
) -> DataFrame:
    """Return reports with a missing or unexpected destination for their curated disposition."""
    curated_df = dispositions_df.filter("category != 'other'")
    enriched_df = with_disposition(
        reports_df, curated_df, "transport", "slug", "is_transport_expected"
    )
    return enriched_df.filter(_IS_CONFLICT).selectExpr(
        "pcr_number",
        "IF(is_transport_expected, 'missing_destination', 'unexpected_destination') AS conflict",
        "slug AS transport_slug",
        "destination_code",
    )


def contact_contradictions(
    reports_df: DataFrame, measurement_counts_df: DataFrame, dispositions_df: DataFrame
) -> DataFrame:
    """Return reports with a no-contact disposition that have a contact time or measurements.

    ``measurement_counts_df`` is ``count_rows_per_report`` applied to the measurements. The check
    filters on slug because the encounter flag is also false for uncurated labels.
    """
    enriched_df = with_disposition(reports_df, dispositions_df, "unit", "slug")
    return (
        enriched_df.filter(is_in("slug", NO_CONTACT_SLUGS))
        .join(measurement_counts_df, "pcr_number", "left")
        .selectExpr(
            "pcr_number",
            "slug AS unit_slug",
            "unit_pt_contact_time IS NOT NULL AS has_contact_time",
            "coalesce(child_rows, 0) AS measurements",
        )
        .filter("has_contact_time OR measurements > 0")
    )


def vitals_outside_call(
    reports_df: DataFrame,
    measurements_df: DataFrame,
    grace_seconds: int = CLOCK_GRACE_SECONDS,
) -> DataFrame:
    """Return vital sets more than ``grace_seconds`` before dispatch or after return to service."""
    vital_sets_df = measurements_df.groupBy("pcr_number", "vital_taken_time").agg(
        *exprs("count(*) AS measurements")
    )
    seconds_early = seconds_between("vital_taken_time", "unit_dispatch_time")
    seconds_late = seconds_between("unit_in_service_time", "vital_taken_time")
    return (
        vital_sets_df.join(reports_df, "pcr_number")
        .filter(f"greatest({seconds_early}, {seconds_late}) > {grace_seconds}")
        .selectExpr(
            *vital_sets_df.columns,
            f"IF({seconds_early} > {grace_seconds}, 'before_dispatch', 'after_in_service') AS problem",
            f"IF({seconds_early} > {grace_seconds}, {seconds_early}, {seconds_late}) AS seconds_outside",
        )
    )


def find_gcs_score_mismatches(vitals_df: DataFrame) -> DataFrame:
    """Return GCS text values whose classic and corrected scores differ, with usage counts.

    Each distinct value is scored once, regardless of how many vital sets contain it.
    """
    unpivoted_df = stack(
        vitals_df, [], ["column_name", "text"], [(literal(c), c) for c in COMPONENTS]
    )
    score_exprs = (
        case_when(
            (
                f"column_name = {literal(column)}",
                coma_score("text", component, corrected=corrected),
            )
            for column, component in COMPONENTS.items()
        )
        + f" AS {alias}"
        for alias, corrected in (("classic_score", False), ("corrected_score", True))
    )
    scores_df = unpivoted_df.groupBy("column_name", "text").agg(
        *exprs("count(*) AS staged_sets", *score_exprs)
    )
    # Reference the count so Spark cannot push the filter, and the scoring, below the aggregation.
    return scores_df.filter("IF(classic_score <=> corrected_score, 0, staged_sets) > 0")


def uncurated_dispositions(
    reports_df: DataFrame, dispositions_df: DataFrame
) -> DataFrame:
    """Return disposition labels that still have the default category, with usage statistics."""
    unpivoted_df = stack(
        reports_df,
        ["unit_dispatch_time"],
        ["role", "disposition_key"],
        [(literal(role), f"{role}_disp_key") for role in DISPOSITION_ROLES],
    )
    usage_df = unpivoted_df.groupBy("role", "disposition_key").agg(
        *exprs(
            "count(*) AS reports",
            "min(unit_dispatch_time) AS first_used",
            "max(unit_dispatch_time) AS last_used",
        )
    )
    return (
        dispositions_df.filter(
            f"category = 'other' AND NOT {is_in('slug', CURATED_OTHER_SLUGS)}"
        )
        .selectExpr("*", "IF(source_type = 'transport', 'transport', 'unit') AS role")
        .join(usage_df, ["role", "disposition_key"], "left")
        .fillna(0, "reports")
        .select(
            "source_type", "label_raw", "slug", "reports", "first_used", "last_used"
        )
    )


def orphan_records(
    child_counts: Mapping[str, DataFrame],
    reports_df: DataFrame,
    staged_reports_df: DataFrame,
) -> DataFrame:
    """Return report numbers that appear in child tables but not in the report fact table.

    ``child_counts`` maps each table name to its ``count_rows_per_report`` result.

    Sort-merge joins are forced because Spark underestimates the size of one column of a wide
    table and would otherwise broadcast millions of report numbers to every task.
    """
    child_keys_df = union_all(
        counts_df.selectExpr(
            f"{literal(name)} AS table_name", "pcr_number", "child_rows"
        )
        for name, counts_df in child_counts.items()
    )
    staged_keys_df = staged_reports_df.selectExpr(
        "pcr_number", "true AS is_pending"
    ).distinct()
    stored_keys_df = reports_df.selectExpr("pcr_number", "true AS is_stored")
    # Avoid an anti join: Spark would repeat it, and the sort of all reports, for each child table.
    return (
        child_keys_df.join(stored_keys_df.hint("merge"), "pcr_number", "left")
        .filter("is_stored IS NULL")
        .join(staged_keys_df.hint("merge"), "pcr_number", "left")
        .fillna(False, "is_pending")
        .select("table_name", "pcr_number", "child_rows", "is_pending")
    )


def _null_or_blank_label(reports_df: DataFrame, column: str) -> str:
    """Build an expression that labels missing values 'null' or 'blank' and is otherwise null."""
    blank_cases = (
        [(is_blank(column), "'blank'")]
        if dict(reports_df.dtypes)[column] == "string"
        else []
    )
    return case_when([(f"{column} IS NULL", "'null'"), *blank_cases])
