"""Entry points for data quality checks. Each reads its input tables from a folder."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from runsheet.model.mart import CORE_MART, DIM_DISPOSITION, FACT_INCIDENT, FACT_VITAL
from runsheet.model.stage import (
    EXPORT_LINES,
    INCIDENTS_STG,
    VITALS_STG,
    exported_fields,
)
from runsheet.operators.reshape import union_all
from runsheet.quality import findings, gate, integrity, profiles, versions
from runsheet.sources.tables import (
    read_table,
    read_tables,
    create_sandbox,
    table_reader,
)


def qa_gate(
    spark: SparkSession,
    folder: str,
    threshold_percent: float = gate.GATE_THRESHOLD_PERCENT,
) -> DataFrame:
    """Run the nine quality gate checks, write their findings, and return pass/fail for each."""
    return gate.run_quality_gate(
        create_sandbox(spark, folder, *gate.GATE_INPUTS), threshold_percent
    )


def check_row_constraints(spark: SparkSession, folder: str) -> DataFrame:
    """Write and count the rows that violate a not-null, allowed-value or normalization rule."""
    read = table_reader(spark, folder)
    warehouse = create_sandbox(spark, folder)
    failing_rows = warehouse.publish_result(
        "qa", "failing_rows", integrity.find_failing_rows(read)
    )
    return integrity.summarize_rules(read, failing_rows)


def check_unique_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Validate the mart's unique keys and count duplicate keys in each staging table."""
    return integrity.summarize_key_uniqueness(table_reader(spark, folder))


def check_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find fact table foreign keys with no matching dimension row."""
    return integrity.find_missing_members(table_reader(spark, folder))


def chronology_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Flag stored reports whose milestones are out of order."""
    return findings.find_chronology_violations(read_table(spark, folder, FACT_INCIDENT))


def extreme_durations(spark: SparkSession, folder: str) -> DataFrame:
    """Flag implausibly long turnout, response, scene, transport and total times."""
    return findings.extreme_durations(read_table(spark, folder, FACT_INCIDENT))


def missing_required_values(
    spark: SparkSession,
    folder: str,
    required: Sequence[str] = findings.REQUIRED_COLUMNS,
) -> DataFrame:
    """List the required fields that are null or blank in each stored report."""
    return findings.find_missing_values(
        read_table(spark, folder, FACT_INCIDENT), required
    )


def disposition_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Flag reports whose destination conflicts with their transport disposition."""
    tables = read_tables(spark, folder, FACT_INCIDENT, DIM_DISPOSITION)
    return findings.disposition_conflicts(*tables)


def contact_contradictions(spark: SparkSession, folder: str) -> DataFrame:
    """Flag reports marked as no patient contact that have a contact time or vital signs."""
    read = table_reader(spark, folder)
    vital_counts = findings.count_rows_per_report(read(FACT_VITAL))
    return findings.contact_contradictions(
        read(FACT_INCIDENT), vital_counts, read(DIM_DISPOSITION)
    )


def vitals_outside_call(spark: SparkSession, folder: str) -> DataFrame:
    """Flag vital sets timestamped outside their call, suggesting a clock error or wrong report."""
    return findings.vitals_outside_call(
        *read_tables(spark, folder, FACT_INCIDENT, FACT_VITAL)
    )


def coma_score_disagreements(spark: SparkSession, folder: str) -> DataFrame:
    """List the staged GCS text values whose score would change under the corrected rules."""
    return findings.find_gcs_score_mismatches(read_table(spark, folder, VITALS_STG))


def uncurated_dispositions(spark: SparkSession, folder: str) -> DataFrame:
    """List uncurated disposition labels with their usage counts."""
    tables = read_tables(spark, folder, FACT_INCIDENT, DIM_DISPOSITION)
    return findings.uncurated_dispositions(*tables)


def orphan_records(spark: SparkSession, folder: str) -> DataFrame:
    """Find vitals and procedures with no stored parent report, and flag whether one is staged."""
    read = table_reader(spark, folder)
    child_counts = {
        table.name: findings.count_rows_per_report(read(table))
        for table in gate.CHILD_TABLES
    }
    return findings.orphan_records(
        child_counts, read(FACT_INCIDENT), read(INCIDENTS_STG)
    )


def duplicate_incidents(spark: SparkSession, folder: str) -> DataFrame:
    """Find reports staged more than once, and flag those whose latest version is ambiguous."""
    return versions.duplicate_incidents(read_table(spark, folder, INCIDENTS_STG))


def duplicate_vitals(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate staged measurements, distinguishing identical from conflicting values."""
    return versions.duplicate_vitals(read_table(spark, folder, VITALS_STG))


def resent_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Find export files that were resent under a different name."""
    return versions.find_resent_files(read_table(spark, folder, EXPORT_LINES))


def reconcile_stage_with_mart(spark: SparkSession, folder: str) -> DataFrame:
    """Preview what a load would do with each staged report, without changing the mart."""
    incidents = read_table(spark, folder, INCIDENTS_STG)
    stored = create_sandbox(spark, folder, FACT_INCIDENT).read_overlap(
        FACT_INCIDENT, incidents
    )
    return versions.reconcile(incidents, stored)


def report_change_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Write an audit trail of the fields filled, cleared or changed between report versions."""
    audit_trail = versions.change_audit(read_table(spark, folder, INCIDENTS_STG))
    return create_sandbox(spark, folder).publish_result(
        "etl", "report_changes", audit_trail
    )


def mart_data_dictionary(spark: SparkSession, folder: str) -> DataFrame:
    """Build the core mart's data dictionary, with constraints and null counts per column."""
    read = table_reader(spark, folder)
    return union_all(
        profiles.profile_completeness(read(table), table) for table in CORE_MART
    )


def profile_incident_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Return the incident staging table's data dictionary with exact counts per column."""
    return profiles.profile_columns_exact(
        read_table(spark, folder, INCIDENTS_STG), INCIDENTS_STG
    )


def profile_vital_columns_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the vitals feed by month, using approximate distinct counts."""
    vitals = read_table(spark, folder, VITALS_STG)
    return profiles.profile_columns_by_month(vitals, exported_fields(VITALS_STG))
