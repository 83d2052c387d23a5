"""Data-quality gate that runs after each load."""

from functools import partial

from pyspark.sql import DataFrame

from runsheet.clinical.pain import IS_INJURY, find_unassessed_reports
from runsheet.functions.syntax import exprs, literal
from runsheet.mart.star import with_disposition
from runsheet.model.mart import (
    DIM_DISPOSITION,
    DIM_VITAL_TYPE,
    FACT_INCIDENT,
    FACT_VITAL,
)
from runsheet.model.stage import INCIDENTS_STG, MILESTONES, PROCEDURES_STG, VITALS_STG
from runsheet.operators.constraints import Reader
from runsheet.operators.joins import lookup_dimension
from runsheet.operators.reshape import union_all
from runsheet.quality import findings, versions
from runsheet.session import run_concurrently
from runsheet.sources.scratch import ScratchFolder
from runsheet.sources.warehouse import Warehouse

GATE_THRESHOLD_PERCENT = 2
CHILD_TABLES = (FACT_VITAL, VITALS_STG, PROCEDURES_STG)
GATE_INPUTS = (
    FACT_INCIDENT,
    INCIDENTS_STG,
    DIM_DISPOSITION,
    DIM_VITAL_TYPE,
    *CHILD_TABLES,
)

_CHECKED_COLUMNS = {
    *("pcr_number", "transport_disp_key", "unit_disp_key"),
    *("destination_code", "primary_impression_code"),
    *MILESTONES,
    *findings.REQUIRED_COLUMNS,
}


def build_stage_checks(read: Reader) -> dict[str, DataFrame]:
    """Return findings by check name for the gate checks that read only staging tables."""
    return {
        "duplicate_vitals": versions.duplicate_vitals(read(VITALS_STG)),
        "duplicate_incidents": versions.duplicate_incidents(read(INCIDENTS_STG)),
    }


def build_mart_checks(read: Reader, scratch: ScratchFolder) -> dict[str, DataFrame]:
    """Return findings by check name for the gate checks that read fact tables.

    The checks share one scan of the measurements, aggregated per report, and one scan of the
    reports, filtered to those that a check may flag. Only report numbers are read again.
    """
    reports_df = read(FACT_INCIDENT)
    dispositions_df = read(DIM_DISPOSITION)
    shared_dfs = (
        _filter_candidate_reports(reports_df, dispositions_df),
        _summarize_measurements(read(FACT_VITAL), read(DIM_VITAL_TYPE)),
    )
    materialize_tasks = [partial(scratch.keep, df) for df in shared_dfs]
    candidates_df, measurement_counts_df = run_concurrently(
        reports_df.sparkSession, materialize_tasks
    )
    child_counts = {
        table.name: (
            measurement_counts_df
            if table == FACT_VITAL
            else findings.count_rows_per_report(read(table))
        )
        for table in CHILD_TABLES
    }
    return {
        "chronology_violations": findings.find_chronology_violations(candidates_df),
        "missing_pain_scores": find_unassessed_reports(
            candidates_df,
            measurement_counts_df.filter("has_pain_score"),
            dispositions_df,
        ),
        "disposition_conflicts": findings.disposition_conflicts(
            candidates_df, dispositions_df
        ),
        "contact_contradictions": findings.contact_contradictions(
            candidates_df, measurement_counts_df, dispositions_df
        ),
        "orphan_records": findings.orphan_records(
            child_counts, reports_df, read(INCIDENTS_STG)
        ),
        "missing_required_values": findings.find_missing_values(candidates_df),
        "extreme_durations": findings.extreme_durations(candidates_df),
    }


def run_quality_gate(
    warehouse: Warehouse, threshold_percent: float = GATE_THRESHOLD_PERCENT
) -> DataFrame:
    """Write each check's findings and a summary to the ``qa`` zone, and return the summary.

    A check passes if its flagged report count is at most ``threshold_percent`` of stored reports.
    """
    spark, read = warehouse.spark, warehouse.read

    def publish(checks: dict[str, DataFrame]) -> dict[str, DataFrame]:
        write_tasks = [
            partial(warehouse.publish_result, "qa", *check) for check in checks.items()
        ]
        return dict(zip(checks, run_concurrently(spark, write_tasks)))

    with ScratchFolder(spark) as scratch:
        check_tasks = (
            lambda: publish(build_stage_checks(read)),
            lambda: publish(build_mart_checks(read, scratch)),
        )
        stage_findings, mart_findings, report_count = run_concurrently(
            spark, [*check_tasks, read(FACT_INCIDENT).count]
        )
    findings_by_check = stage_findings | mart_findings
    flagged_df = union_all(
        df.selectExpr(f"{literal(name)} AS check_name", "pcr_number", "1 AS findings")
        for name, df in findings_by_check.items()
    )
    zero_counts_df = spark.sql(
        f"SELECT explode(array({', '.join(map(literal, findings_by_check))})), NULL, 0"
    )
    totals_df = (
        flagged_df.union(zero_counts_df)
        .groupBy("check_name")
        .agg(
            *exprs(
                "sum(findings) AS findings",
                "count(DISTINCT pcr_number) AS reports_affected",
            )
        )
    )
    passed_expr = (
        f"reports_affected * 100 <= {threshold_percent} * {report_count}L AS passed"
    )
    return warehouse.publish_result(
        "qa", "summary", totals_df.selectExpr("*", passed_expr)
    )


def _filter_candidate_reports(
    reports_df: DataFrame, dispositions_df: DataFrame
) -> DataFrame:
    df = with_disposition(
        reports_df, dispositions_df, "transport", "category", "is_transport_expected"
    )
    df = with_disposition(df, dispositions_df, "unit", "slug")
    is_candidate = f"{findings.may_be_flagged(reports_df)} OR category = 'transport' AND {IS_INJURY}"
    return df.filter(is_candidate).select(*sorted(_CHECKED_COLUMNS))


def _summarize_measurements(
    measurements_df: DataFrame, vital_types_df: DataFrame
) -> DataFrame:
    enriched_df = lookup_dimension(
        measurements_df, vital_types_df, ("vital_type_key",) * 2, "is_pain_score"
    )
    return findings.count_rows_per_report(
        enriched_df, "any(is_pain_score) AS has_pain_score"
    )
