"""Duplicate detection and version comparison for exported files, reports and measurements."""

from pyspark.sql import DataFrame

from runsheet.functions.sketches import multiset_fingerprint, row_fingerprint
from runsheet.functions.syntax import exprs, case_when, literal
from runsheet.mart.incidents import CONTENT_ORDERING, get_latest_versions
from runsheet.mart.vitals import (
    VITAL_SET_KEY,
    repartition_vital_sets,
    unpivot_measurements,
)
from runsheet.model.stage import REPORT_CONTENT
from runsheet.operators.joins import prepare_for_skew_join
from runsheet.operators.ranking import first_per_key
from runsheet.operators.reshape import stack
from runsheet.operators.timeline import get_previous_times


def duplicate_incidents(incidents: DataFrame) -> DataFrame:
    """Find reports staged more than once, and flag those whose latest version is ambiguous.

    Contents are compared by a 128-bit fingerprint to avoid shuffling the wide rows.
    """
    fingerprint = exprs(*row_fingerprint(REPORT_CONTENT))
    content_counts = incidents.groupBy("pcr_number", "last_modified", *fingerprint).agg(
        *exprs("count(*) AS copies")
    )
    version_counts = content_counts.groupBy("pcr_number", "last_modified").agg(
        *exprs("sum(copies) AS copies", "count(*) AS contents")
    )
    report_stats = version_counts.groupBy("pcr_number").agg(
        *exprs(
            "sum(copies) AS staged_rows",
            "sum(contents) AS distinct_contents",
            "count(last_modified) AS distinct_versions",
            "any(last_modified IS NULL) AS has_null_version",
            "(max_by(contents, last_modified) > 1) IS TRUE AS newest_is_tied",
        )
    )
    return report_stats.filter("staged_rows > 1")


def duplicate_vitals(vitals: DataFrame) -> DataFrame:
    """Find duplicate staged measurements, unpivoting only sets that share a report and timestamp.

    Values and versions are counted within each set's partition to avoid shuffling measurements.
    """
    duplicate_keys = vitals.groupBy(*VITAL_SET_KEY).count().filter("count > 1")
    projections = [("value_text", "NULL"), ("NULL", "last_modified")]
    vital_sets = repartition_vital_sets(vitals, rows_per_measurement=len(projections))
    duplicate_sets = vital_sets.join(
        prepare_for_skew_join(duplicate_keys), list(VITAL_SET_KEY), "left_semi"
    )
    measurements = unpivot_measurements(duplicate_sets)
    key_columns = ["pcr_number", "vital_type_code", "vital_taken_time"]
    distinct_columns = ["value_text", "last_modified"]
    stacked = stack(measurements, key_columns, distinct_columns, projections)
    measurement_stats = (
        stacked.groupBy(*key_columns, *distinct_columns)
        .agg(*exprs("count(*) AS copies"))
        .groupBy(*key_columns)
        .agg(
            *exprs(
                "sum(IF(value_text IS NULL, 0, copies)) AS entries",
                "count(value_text) AS distinct_values",
                "count(last_modified) AS distinct_versions",
            )
        )
    )
    return measurement_stats.filter("entries > 1")


def find_resent_files(export_lines: DataFrame) -> DataFrame:
    """Find export files with the same lines, in any order, as a file whose name sorts earlier.

    Header-only files are excluded so that two empty daily exports are not flagged as a resend.
    """
    fingerprint = f"{multiset_fingerprint('line_text')} AS content"
    files = export_lines.groupBy("file_name").agg(
        *exprs("count(*) - 1 AS records", fingerprint)
    )
    files = files.filter("records > 0")
    original_files = files.groupBy("content").agg(
        *exprs("min(file_name) AS first_sent_as")
    )
    return (
        files.join(prepare_for_skew_join(original_files), "content")
        .filter("file_name != first_sent_as")
        .select("file_name", "first_sent_as", "records")
    )


def reconcile(incidents: DataFrame, fact_incident: DataFrame) -> DataFrame:
    """Classify how a load would handle each staged report, including corrections it would skip."""
    common_columns = [
        column for column in REPORT_CONTENT if column in fact_incident.columns
    ]
    diff_count_expr = " + ".join(
        f"int(NOT (staged.{c} <=> stored.{c}))" for c in common_columns
    )
    stored = fact_incident.selectExpr("*", "true AS is_stored").alias("stored")
    comparison = (
        get_latest_versions(incidents)
        .alias("staged")
        .join(stored, "pcr_number", "left")
        .selectExpr(
            "pcr_number",
            "staged.last_modified AS staged_version",
            "stored.last_modified AS stored_version",
            f"IF(is_stored, {diff_count_expr}, NULL) AS differing_columns",
        )
    )
    status_expr = case_when(
        [
            ("differing_columns IS NULL", "'new'"),
            ("staged_version IS NULL OR stored_version IS NULL", "'blocked'"),
            ("staged_version > stored_version", "'newer'"),
            ("staged_version < stored_version", "'stale'"),
            ("differing_columns > 0", "'conflict'"),
        ],
        "'same'",
    )
    return comparison.selectExpr(
        "pcr_number",
        "staged_version",
        "stored_version",
        f"{status_expr} AS status",
        "differing_columns",
    )


def change_audit(incidents: DataFrame) -> DataFrame:
    """List fields filled, cleared or changed between consecutive timestamped report versions.

    Each version is joined to its predecessor on report and version. The join key is unique,
    so a report with many versions does not cause data skew.
    """
    version_key = ["pcr_number", "last_modified"]
    versions = first_per_key(
        incidents.filter("last_modified IS NOT NULL"), version_key, CONTENT_ORDERING
    )
    previous_times = get_previous_times(incidents, ["pcr_number"], "last_modified")
    previous_versions = versions.selectExpr(
        "pcr_number",
        "last_modified AS previous_time",
        *(f"{c} AS old_{c}" for c in REPORT_CONTENT),
    )
    version_pairs = versions.join(previous_times, version_key).join(
        previous_versions, ["pcr_number", "previous_time"]
    )

    def build_change_expr(column: str) -> str:
        branches = [
            (f"old_{column} IS NULL", "'filled'"),
            (f"{column} IS NULL", "'cleared'"),
        ]
        change_struct = (
            f"struct({literal(column)}, {case_when(branches, literal('changed'))})"
        )
        return f"IF(old_{column} <=> {column}, NULL, {change_struct})"

    changes_expr = (
        f"array_compact(array({', '.join(map(build_change_expr, REPORT_CONTENT))}))"
    )
    return version_pairs.selectExpr(
        *version_key,
        "previous_time AS previous_modified",
        f"inline({changes_expr}) AS (column_name, change_type)",
    )
