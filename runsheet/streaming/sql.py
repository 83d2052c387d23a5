"""Reference DuckDB SQL for each stream's final state, used by the tests to verify the queries."""

from runsheet.mart.sql import CONTENT_ORDER_BY, measurements
from runsheet.plans.sql import (
    VALUE_ORDER_BY,
    PASSTHROUGH_COLUMNS,
    CORRECTED_MEMBERS,
    STORED_REPORTS,
    merged_measurements,
)
from runsheet.quality.sql import chronology_violations_sql
from runsheet.reports.sql import RESPONSE_SECONDS
from runsheet.staging.sql import build_validation_results_sql

_CURRENT_VERSIONS_SQL = f"""
    SELECT * FROM incidents_stg QUALIFY row_number() OVER (PARTITION BY pcr_number
        ORDER BY last_modified DESC NULLS LAST, export_date, {CONTENT_ORDER_BY}) = 1"""

FILE_LEDGER_SQL = f"""
    SELECT *, if(status = 'loaded', records, 0) AS staged_rows FROM (
        SELECT *, if(feed IS NULL OR file_name IN (
                         SELECT file_name FROM ({build_validation_results_sql(by_name=False)})
                         WHERE reason IS NOT NULL),
                     'refused', 'loaded') AS status
        FROM (SELECT file_name,
                     nullif(regexp_extract(file_name, '^(incidents|vitals|procedures)_', 1), '')
                         AS feed, count(*) - 1 AS records FROM export_lines GROUP BY 1))"""

STREAMED_REPORT_FACT_SQL = f"""
    SELECT * EXCLUDE (side) FROM (
        SELECT *, 0 AS side FROM ({STORED_REPORTS})
        UNION ALL SELECT pcr_number, {CORRECTED_MEMBERS}, {PASSTHROUGH_COLUMNS}, 1 FROM ({_CURRENT_VERSIONS_SQL}))
    QUALIFY row_number() OVER (PARTITION BY pcr_number
                               ORDER BY last_modified DESC NULLS LAST, side) = 1"""

STREAMED_MEASUREMENT_FACT_SQL = merged_measurements(
    measurements(), f"export_date, {VALUE_ORDER_BY}"
)

CHRONOLOGY_FLAGS_SQL = f"""
    SELECT DISTINCT * EXCLUDE (milestone_time, previous_time)
    FROM ({chronology_violations_sql("incidents_stg")})"""

DAILY_VOLUME_SQL = f"""
    SELECT unit_dispatch_time::DATE AS dispatch_date, count(*) AS reports,
           count({RESPONSE_SECONDS}) AS timed_reports, avg({RESPONSE_SECONDS}) AS mean_response_seconds
    FROM ({_CURRENT_VERSIONS_SQL}) WHERE unit_dispatch_time IS NOT NULL GROUP BY 1"""

ORPHAN_VITALS_SQL = """
    SELECT *, if(first_report_date IS NULL, 'missing', 'late') AS status
    FROM (SELECT pcr_number, count(*) AS staged_sets, min(export_date) AS first_vitals_date
          FROM vitals_stg ANTI JOIN fact_incident USING (pcr_number)
          WHERE pcr_number IS NOT NULL GROUP BY 1)
    LEFT JOIN (SELECT pcr_number, min(export_date) AS first_report_date
               FROM incidents_stg GROUP BY 1) USING (pcr_number)
    WHERE coalesce(first_report_date > first_vitals_date, true)"""
