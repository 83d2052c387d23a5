"""Reference implementations of the loads in DuckDB SQL, used by tests to verify the queries.

New surrogate key values are not fixed, so these statements use natural keys instead.
"""

from runsheet.mart.sql import (
    CREW_MEMBERS,
    LATEST_PROCEDURES,
    trim_to_null,
    measurements,
    latest_reports,
)
from runsheet.model.mart import FACT_INCIDENT
from runsheet.model.seeds import DISPOSITIONS, VITAL_TYPES, Disposition, VitalType
from runsheet.staging.sql import INCIDENTS_BY_POSITION_SQL, VITALS_BY_POSITION_SQL

PASSTHROUGH_COLUMNS = ", ".join(FACT_INCIDENT.columns[5:])
VALUE_ORDER_BY = f"""value_numeric IS NULL, {trim_to_null("value_text")} DESC NULLS FIRST, value_text,
               scale_name NULLS LAST, qualifiers NULLS LAST"""


def _values_clause(rows: tuple[tuple, ...], columns: tuple[str, ...]) -> str:
    def to_sql_literal(value: object) -> str:
        return (
            f"$${value}$$"
            if isinstance(value, str)
            else "NULL" if value is None else str(value)
        )

    rows_sql = ", ".join(f"({', '.join(map(to_sql_literal, row))})" for row in rows)
    return f"(VALUES {rows_sql}) AS seeds({', '.join(columns)})"


UNITS_SQL = """
    SELECT unit_code,
           CASE WHEN is_staged IS NULL THEN coalesce(service_level, 'UNKNOWN')
                WHEN regexp_full_match(unit_code, '(?s)EMS10?|P.*') THEN 'ALS'
                WHEN starts_with(unit_code, 'A') THEN 'BLS' ELSE 'UNKNOWN' END AS service_level,
           notes
    FROM dim_unit FULL JOIN (SELECT '_UNK' AS unit_code) USING (unit_code)
    FULL JOIN (SELECT DISTINCT upper(trim(unit_code, ' ')) AS unit_code, true AS is_staged
               FROM incidents_stg WHERE unit_code IS NOT NULL) USING (unit_code)"""

DESTINATIONS_SQL = f"""
    SELECT destination_code,
           coalesce(staged_name, if(destination_key IS NULL, seed, destination_name))
               AS destination_name, notes
    FROM dim_destination
    FULL JOIN (SELECT '_UNK' AS destination_code, 'UNKNOWN' AS seed) USING (destination_code)
    FULL JOIN (SELECT upper(trim(destination_code, ' ')) AS destination_code,
                      max({trim_to_null("destination_name")}) AS staged_name
               FROM incidents_stg WHERE destination_code IS NOT NULL GROUP BY 1)
        USING (destination_code)"""

DISPOSITIONS_SQL = """
    SELECT * EXCLUDE (disposition_key) FROM dim_disposition
    UNION ALL
    SELECT source_type, label_raw,
           if(label_raw = '_UNK', 'unknown',
              lower(trim(regexp_replace(label_raw, '[^0-9A-Za-z]+', '_', 'g'), '_'))),
           'other', false, false, false, NULL
    FROM (SELECT 'transport' AS source_type, trim(transport_disposition, ' ') AS label_raw
          FROM incidents_stg
          UNION SELECT 'unit', trim(unit_disposition, ' ') FROM incidents_stg
          UNION SELECT unnest(['transport', 'unit']), '_UNK')
    ANTI JOIN dim_disposition USING (source_type, label_raw) WHERE label_raw != ''"""

VITAL_TYPES_SQL = f"""
    SELECT * EXCLUDE (vital_type_key)
    FROM dim_vital_type ANTI JOIN {_values_clause(VITAL_TYPES, VitalType._fields)} USING (vital_type_code)
    UNION ALL BY NAME SELECT * FROM {_values_clause(VITAL_TYPES, VitalType._fields)}"""

PROVIDERS_SQL = """
    SELECT trim(id, ' ') AS crew_member_id, min(export_date) AS first_seen
    FROM (SELECT unnest(string_split(crew_member_id_list, '|')) AS id, export_date
          FROM incidents_stg
          UNION ALL SELECT crew_member_id, export_date FROM procedures_stg
          UNION ALL SELECT '_UNK', NULL)
    WHERE trim(id, ' ') != '' GROUP BY 1"""

PROCEDURE_CODES_SQL = f"""
    SELECT code AS procedure_code,
           coalesce(max(name) FILTER (run = 2), max(name) FILTER (run = 1), max(name))
               AS procedure_description
    FROM (SELECT upper({trim_to_null("procedure_code")}) AS code, {trim_to_null("procedure_description")} AS name,
                 if(export_date < '2025-04-01', 1, 2) AS run FROM procedures_stg
          UNION ALL SELECT '_UNK', 'UNKNOWN', 0)
    WHERE code IS NOT NULL GROUP BY code"""

LOCATIONS_SQL = """
    SELECT trim(code, ' ') AS postal_code, bool_and(is_staged) AS is_new
    FROM (SELECT scene_postal_code AS code, true AS is_staged FROM incidents_stg
          UNION ALL SELECT scene_postal_code, false FROM fact_incident
          UNION ALL SELECT '_UNK', false)
    WHERE trim(code, ' ') != '' GROUP BY 1"""

SEEDED_MEMBERS_SQL = f"""
    SELECT * FROM (
        SELECT 'unit' AS dimension, unit_code AS member, service_level AS attribute, false AS is_new
        FROM dim_unit
        UNION ALL
        SELECT 'destination', destination_code, destination_name, false FROM dim_destination
        UNION ALL
        SELECT source_type || '_disposition', label_raw, category, false FROM dim_disposition
        UNION ALL SELECT unnest(['unit', 'destination']), '_UNK', 'UNKNOWN', true
        UNION ALL SELECT source_type || '_disposition', label_raw, category, true
        FROM {_values_clause(DISPOSITIONS, Disposition._fields)})
    QUALIFY row_number() OVER (PARTITION BY dimension, member ORDER BY is_new) = 1"""

STORED_REPORTS = f"""
    SELECT pcr_number,
           (SELECT u.unit_code FROM dim_unit u WHERE u.unit_key = f.unit_key) AS unit_member,
           (SELECT d.destination_code FROM dim_destination d
            WHERE d.destination_key = f.destination_key) AS destination_member,
           (SELECT label_raw FROM dim_disposition WHERE disposition_key = transport_disp_key)
               AS transport_member,
           (SELECT label_raw FROM dim_disposition WHERE disposition_key = unit_disp_key)
               AS unit_disp_member, {PASSTHROUGH_COLUMNS}
    FROM fact_incident f"""

CORRECTED_MEMBERS = f"""
    coalesce(upper({trim_to_null("unit_code")}), '_UNK') AS unit_member,
    coalesce(upper({trim_to_null("destination_code")}), '_UNK') AS destination_member,
    coalesce({trim_to_null("transport_disposition")}, '_UNK') AS transport_member,
    coalesce({trim_to_null("unit_disposition")}, '_UNK') AS unit_disp_member"""

_CLASSIC_MEMBERS = f"""
    coalesce(upper(trim(unit_code, ' ')), '_UNK') AS unit_member,
    if(destination_code IN (SELECT destination_code FROM ({DESTINATIONS_SQL})),
       destination_code, '_UNK') AS destination_member,
    if(transport_disposition IN (SELECT label_raw FROM ({DISPOSITIONS_SQL})
                                 WHERE source_type = 'transport'),
       transport_disposition, NULL) AS transport_member,
    if(unit_disposition IN (SELECT label_raw FROM ({DISPOSITIONS_SQL}) WHERE source_type = 'unit'),
       unit_disposition, NULL) AS unit_disp_member"""

_UPSERTED_REPORTS = f"""
    SELECT s.* REPLACE (if(f.pcr_number IS NULL, s.incident_number, f.incident_number)
                        AS incident_number), f.pcr_number IS NULL AS is_new
    FROM ({latest_reports()}) s LEFT JOIN fact_incident f ON s.pcr_number = f.pcr_number
    WHERE f.pcr_number IS NULL OR s.last_modified > f.last_modified"""


def _merged_reports(upserts_sql: str, member_columns: str) -> str:
    return f"""
        SELECT pcr_number, {member_columns}, {PASSTHROUGH_COLUMNS} FROM ({upserts_sql})
        UNION ALL SELECT * FROM ({STORED_REPORTS}) ANTI JOIN ({upserts_sql}) USING (pcr_number)"""


REPORT_FACT_SQL = _merged_reports(_UPSERTED_REPORTS, _CLASSIC_MEMBERS)

FIRST_REPORT_FACT_SQL = f"""
    SELECT pcr_number, coalesce(upper(trim(unit_code, ' ')), '_UNK') AS unit_member,
           if(destination_code = upper(trim(destination_code, ' ')), destination_code, '_UNK')
               AS destination_member,
           if(transport_disposition = {trim_to_null("transport_disposition")}, transport_disposition, NULL)
               AS transport_member,
           if(unit_disposition = {trim_to_null("unit_disposition")}, unit_disposition, NULL)
               AS unit_disp_member, {PASSTHROUGH_COLUMNS}
    FROM ({latest_reports()})"""

CORRECTED_REPORT_FACT_SQL = _merged_reports(
    f"""SELECT s.* FROM ({latest_reports(undated="LAST")}) s
        LEFT JOIN fact_incident f ON s.pcr_number = f.pcr_number
        WHERE f.pcr_number IS NULL OR s.last_modified > coalesce(f.last_modified, '-infinity')""",
    CORRECTED_MEMBERS,
)


def _replay_daily_loads(source_sql: str, target_table: str, key: str) -> str:
    """Build SQL that replays each key's rows in export date order and returns each load's action."""
    return f"""
        WITH RECURSIVE days AS (
            SELECT *, row_number() OVER (PARTITION BY {key} ORDER BY export_date) AS step
            FROM ({source_sql})
        ), replay AS (
            SELECT {key}, 0::BIGINT AS done, NULL::DATE AS loaded_on, held, is_held, '' AS action
            FROM (SELECT DISTINCT {key} FROM days)
            LEFT JOIN (SELECT {key}, last_modified AS held, true AS is_held FROM {target_table})
                USING ({key})
            UNION ALL
            SELECT {key}, step, export_date,
                   if(is_held IS NULL OR last_modified > held, last_modified, held), true,
                   CASE WHEN is_held IS NULL THEN 'inserted'
                        WHEN last_modified > held THEN 'updated' ELSE 'unchanged' END
            FROM replay JOIN days USING ({key}) WHERE step = done + 1)
        SELECT {key}, loaded_on AS export_date, action FROM replay WHERE done > 0"""


_DAILY_LATEST_REPORTS = latest_reports(per="pcr_number, export_date")
_REPORT_LOADS = _replay_daily_loads(
    _DAILY_LATEST_REPORTS, "fact_incident", "pcr_number"
)

BACKFILLED_REPORT_FACT_SQL = _merged_reports(
    f"""SELECT p.* REPLACE (
            if(f.pcr_number IS NULL, first(p.incident_number) OVER days, f.incident_number)
            AS incident_number)
        FROM (SELECT * FROM ({_DAILY_LATEST_REPORTS}) JOIN ({_REPORT_LOADS}) USING (pcr_number, export_date)
              WHERE action != 'unchanged') p
        LEFT JOIN fact_incident f ON p.pcr_number = f.pcr_number
        WINDOW days AS (PARTITION BY p.pcr_number ORDER BY export_date)
        QUALIFY lead(export_date) OVER days IS NULL""",
    _CLASSIC_MEMBERS,
)

REPAIRED_KEYS_SQL = f"""
    WITH members AS (
        SELECT 'unit_key' AS key_column, unit_code AS text, unit_key AS id FROM dim_unit
        UNION ALL SELECT 'destination_key', destination_code, destination_key FROM dim_destination
        UNION ALL SELECT source_type || '_disp_key', label_raw, disposition_key FROM dim_disposition
    ), carried AS (
        SELECT pcr_number,
               unnest(['unit_key', 'destination_key', 'transport_disp_key', 'unit_disp_key'])
                   AS key_column,
               unnest([unit_key, destination_key, transport_disp_key, unit_disp_key]) AS old_key,
               unnest([upper({trim_to_null("unit_code")}), upper({trim_to_null("destination_code")}),
                       {trim_to_null("transport_disposition")}, {trim_to_null("unit_disposition")}]) AS text
        FROM fact_incident)
    SELECT pcr_number, key_column, old_key, coalesce(id, unknown_id) AS new_key
    FROM carried LEFT JOIN members USING (key_column, text)
    LEFT JOIN (SELECT key_column, id AS unknown_id FROM members WHERE text = '_UNK')
        USING (key_column)
    WHERE old_key IS DISTINCT FROM new_key"""


def _latest_measurements(corrected: bool = False) -> str:
    return f"""
        SELECT * EXCLUDE (last_modified, export_date), NULL::VARCHAR AS recorded_by, last_modified
        FROM ({measurements(corrected)})
        QUALIFY row_number() OVER (PARTITION BY pcr_number, vital_type_code, vital_taken_time
                                   ORDER BY last_modified DESC, {VALUE_ORDER_BY}) = 1"""


def merged_measurements(staged_sql: str, tie_break: str = VALUE_ORDER_BY) -> str:
    """Build SQL that merges staged measurements into the fact, keeping stored rows on version ties."""
    return f"""
        SELECT pcr_number, vital_type_key, vital_taken_time, value_numeric, value_text, unit,
               scale_name, qualifiers, recorded_by, last_modified
        FROM (SELECT *, 0 AS side FROM fact_vital UNION ALL BY NAME
              SELECT *, 1 AS side FROM ({staged_sql}) JOIN dim_vital_type USING (vital_type_code))
        QUALIFY row_number() OVER (PARTITION BY pcr_number, vital_type_key, vital_taken_time
                                   ORDER BY last_modified DESC, side, {tie_break}) = 1"""


FIRST_MEASUREMENT_FACT_SQL = _latest_measurements()
MEASUREMENT_FACT_SQL = merged_measurements(measurements())
CORRECTED_MEASUREMENT_FACT_SQL = merged_measurements(measurements(corrected=True))
PROCEDURE_FACT_SQL = (
    f"SELECT * EXCLUDE (procedure_description) FROM ({LATEST_PROCEDURES})"
)
CREW_BRIDGE_SQL = CREW_MEMBERS

_UPSERTED_MEASUREMENTS = f"""
    SELECT pcr_number, s.last_modified, f.last_modified IS NULL AS is_new
    FROM ({_latest_measurements()}) s LEFT JOIN dim_vital_type USING (vital_type_code)
    LEFT JOIN fact_vital f USING (pcr_number, vital_type_key, vital_taken_time)
    WHERE f.last_modified IS NULL OR s.last_modified > f.last_modified"""

PROMOTED_REPORTS_SQL = f"""
    WITH labels AS ({DISPOSITIONS_SQL}), measured AS (
        SELECT pcr_number, count(*) FILTER (is_new) AS n, max(last_modified) AS vitals_last_modified
        FROM (({_UPSERTED_MEASUREMENTS})
              UNION ALL SELECT pcr_number, last_modified, true FROM fact_vital) GROUP BY 1)
    SELECT pcr_number, incident_number, last_modified, u.unit_code, service_level,
           d.destination_code, d.destination_name, t.slug AS transport_slug, x.slug AS unit_slug,
           coalesce(n, 0) AS measurements, vitals_last_modified
    FROM ({REPORT_FACT_SQL}) LEFT JOIN measured USING (pcr_number)
    LEFT JOIN ({UNITS_SQL}) u ON unit_member = u.unit_code
    LEFT JOIN ({DESTINATIONS_SQL}) d ON destination_member = d.destination_code
    LEFT JOIN labels t ON t.source_type = 'transport' AND transport_member = t.label_raw
    LEFT JOIN labels x ON x.source_type = 'unit' AND unit_disp_member = x.label_raw"""


def _dimension_counts(dimension: str, after_sql: str) -> str:
    before_sql = f"SELECT * EXCLUDE ({dimension}_key) FROM dim_{dimension}"
    return f"""
        SELECT 'dim_{dimension}', (SELECT count(*) FROM ({before_sql})), (SELECT count(*) FROM ({after_sql})),
               (SELECT count(*) FROM (({before_sql}) EXCEPT ({after_sql})))"""


def _fact_counts(table: str, upserts_sql: str) -> str:
    count_before_sql = f"(SELECT count(*) FROM {table})"
    return f"""
        SELECT '{table}', {count_before_sql}, {count_before_sql} + count(*) FILTER (is_new),
               count(*) FILTER (NOT is_new) FROM ({upserts_sql})"""


PROMOTION_COUNTS_SQL = f"""
    SELECT table_name, rows_before, rows_after - rows_before AS rows_inserted, rows_changed,
           rows_after
    FROM ({_dimension_counts("unit", UNITS_SQL)}
          UNION ALL {_dimension_counts("destination", DESTINATIONS_SQL)}
          UNION ALL {_dimension_counts("disposition", DISPOSITIONS_SQL)}
          UNION ALL {_dimension_counts("vital_type", VITAL_TYPES_SQL)}
          UNION ALL {_fact_counts("fact_incident", _UPSERTED_REPORTS)}
          UNION ALL {_fact_counts("fact_vital", _UPSERTED_MEASUREMENTS)}
    ) AS counts(table_name, rows_before, rows_after, rows_changed)"""

DAILY_COUNTS_SQL = f"""
    WITH incidents_stg AS MATERIALIZED ({INCIDENTS_BY_POSITION_SQL}),
         vitals_stg AS MATERIALIZED (SELECT *, NULL AS export_date FROM ({VITALS_BY_POSITION_SQL}))
    {PROMOTION_COUNTS_SQL}"""

_MEASUREMENT_KEY = "pcr_number, vital_type_key, vital_taken_time"
_MEASUREMENT_LOADS = _replay_daily_loads(
    f"""SELECT {_MEASUREMENT_KEY}, export_date, max(last_modified) AS last_modified
        FROM ({measurements()}) JOIN dim_vital_type USING (vital_type_code) GROUP BY ALL""",
    "fact_vital",
    _MEASUREMENT_KEY,
)

EXPORT_LOG_SQL = f"""
    WITH numbered AS MATERIALIZED (
        SELECT * REPLACE (pcr_number || '#' || row_number() OVER () AS pcr_number) FROM vitals_stg
    ), used AS (
        WITH vitals_stg AS (FROM numbered)
        SELECT pcr_number FROM ({measurements()}) JOIN dim_vital_type USING (vital_type_code)
    ), events AS (
        SELECT 'fact_incident' AS table_name, export_date, action FROM ({_REPORT_LOADS})
        UNION ALL SELECT 'fact_incident', export_date, 'read' FROM incidents_stg
        UNION ALL SELECT 'fact_vital', export_date, action FROM ({_MEASUREMENT_LOADS})
        UNION ALL SELECT 'fact_vital', export_date, 'read' FROM vitals_stg
        UNION ALL
        SELECT 'fact_vital', export_date, 'dropped' FROM numbered ANTI JOIN used USING (pcr_number))
    SELECT table_name, export_date, count(*) FILTER (action = 'read') AS rows_read,
           count(*) FILTER (action = 'dropped') AS rows_dropped,
           count(*) FILTER (action = 'inserted') AS inserted,
           count(*) FILTER (action = 'updated') AS updated,
           count(*) FILTER (action = 'unchanged') AS unchanged
    FROM events GROUP BY ALL"""
