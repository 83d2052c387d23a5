"""DuckDB SQL reference implementations of the mart logic, used to verify queries in tests."""

from runsheet.model.stage import PROCEDURES_STG, REPORT_CONTENT, VITALS_STG

CONTENT_ORDER_BY = ", ".join(f"{column} NULLS LAST" for column in REPORT_CONTENT)


def trim_to_null(expr: str) -> str:
    """Return SQL that trims spaces and converts blank strings to null."""
    return f"nullif(trim({expr}, ' '), '')"


def seconds(start: str, end: str) -> str:
    """Return SQL for the elapsed whole seconds, or null if ``end`` precedes ``start``."""
    return f"CASE WHEN {end} >= {start} THEN (epoch_us({end}) - epoch_us({start})) // 1000000 END"


def latest_reports(undated: str = "FIRST", per: str = "pcr_number") -> str:
    """Return a query for each report's latest staged version; ``undated`` sets null ordering."""
    return f"""
        SELECT * FROM incidents_stg QUALIFY row_number() OVER (
            PARTITION BY {per} ORDER BY last_modified DESC NULLS {undated}, {CONTENT_ORDER_BY}) = 1"""


def _parse_boolean(expr: str) -> str:
    normalized = f"lower(trim({expr}, ' '))"
    return f"""CASE WHEN {normalized} IN ('true', 't', '1', 'y', 'yes') THEN true
                    WHEN {normalized} IN ('false', 'f', '0', 'n', 'no') THEN false END"""


# Keyword patterns for each Glasgow Coma Scale (GCS) component, from the highest score down to 1.
_GCS_PATTERNS = {
    "gcs_eye": ("spontan", "speech|verbal", "pain", "none"),
    "gcs_verbal": ("oriented", "confused", "inappropriate", "incompreh", "none"),
    "gcs_motor": ("obeys", "localiz", "withdraw", "flex", "extend", "none"),
}


def gcs_score(column: str, corrected: bool) -> str:
    """Return SQL that scores a GCS text column using the classic or corrected rules."""
    patterns = _GCS_PATTERNS[column]
    if corrected:
        patterns = [
            rf"(^|[^\pL\p{{Nd}}_])({pattern.replace('extend', 'exten')})"
            for pattern in patterns
        ]
    match_exprs = ", ".join(
        f"regexp_matches(lower({column}), '{pattern}')" for pattern in patterns
    )
    raw_score = rf"""coalesce(
        try_cast(regexp_extract({column}, '([0-9]+)[[:space:]]*$', 1) AS INT),
        try_cast(regexp_extract({column}, '^[[:space:]]*([0-9]+)', 1) AS INT),
        {len(patterns) + 1} - list_position([{match_exprs}], true))"""
    if corrected:
        return (
            f"CASE WHEN {raw_score} BETWEEN 1 AND {len(patterns)} THEN {raw_score} END"
        )
    return f"CASE WHEN {column} IS NOT NULL THEN least(greatest({raw_score}, 1), {len(patterns)}) END"


def measurements(corrected: bool = False) -> str:
    """Return a query that unpivots staged vitals into measurements with their export dates."""
    structs = []
    for field in VITALS_STG.fields[3:-1]:
        name = field.name
        numeric_expr = "NULL"
        text_expr = f'"{field.name}"'
        if name in _GCS_PATTERNS:
            numeric_expr = gcs_score(name, corrected)
        elif field.type_name == "int":
            numeric_expr = text_expr
        elif name == "obtained_prior_care":
            text_expr = _parse_boolean(name)
        structs.append(
            f"{{code: '{name}', number: ({numeric_expr})::INT, text: ({text_expr})::VARCHAR}}"
        )
    return f"""
        SELECT pcr_number, cell.code AS vital_type_code, vital_taken_time,
               cell.number::DECIMAL(18, 4) AS value_numeric, cell.text AS value_text,
               CASE WHEN cell.code IN ('sbp', 'dbp', 'map', 'etco2') THEN 'mmHg'
                    WHEN cell.code = 'spo2' THEN '%' WHEN cell.code = 'heart_rate' THEN 'bpm'
                    WHEN cell.code = 'resp_rate' THEN 'rpm'
                    WHEN cell.code = 'temperature_f' THEN 'F'
                    WHEN cell.code = 'blood_glucose' THEN 'mg/dL' END AS unit,
               CASE WHEN starts_with(cell.code, 'pain_') THEN pain_scale_type END AS scale_name,
               CASE WHEN starts_with(cell.code, 'gcs_') THEN gcs_qualifier_list END AS qualifiers,
               coalesce(last_modified, vital_taken_time) AS last_modified, export_date
        FROM (SELECT *, unnest([{", ".join(structs)}]) AS cell FROM vitals_stg)
        WHERE pcr_number IS NOT NULL AND vital_taken_time IS NOT NULL
          AND cell.code != 'gcs_qualifier_list'
          AND (cell.number IS NOT NULL OR trim(cell.text, ' ') != '')"""


LATEST_PROCEDURES = f"""
    SELECT pcr_number, member AS procedure_code, procedure_time, edited AS last_modified,
           equipment_size, attempts, {_parse_boolean("successful")} AS successful, complication_list,
           patient_response, procedure_authorization, vascular_access_location,
           {_parse_boolean("prior_to_ems")} AS prior_to_ems, crew_member_id, performer_role,
           procedure_description
    FROM (SELECT *, coalesce(upper({trim_to_null("procedure_code")}), '_UNK') AS member,
                 coalesce(last_modified, procedure_time) AS edited
          FROM procedures_stg WHERE pcr_number IS NOT NULL AND procedure_time IS NOT NULL
          QUALIFY row_number() OVER (PARTITION BY pcr_number, member, procedure_time
              ORDER BY edited DESC, export_date, {", ".join(PROCEDURES_STG.columns)}) = 1)"""

CREW_MEMBERS = f"""
    SELECT pcr_number, crew_member_id,
           rank() OVER (PARTITION BY pcr_number ORDER BY min(place))::INT AS crew_position,
           last_modified
    FROM (SELECT pcr_number, last_modified, trim(unnest(ids), ' ') AS crew_member_id,
                 generate_subscripts(ids, 1) AS place
          FROM (SELECT *, string_split(crew_member_id_list, '|') AS ids FROM ({latest_reports()})))
    WHERE crew_member_id != '' GROUP BY pcr_number, crew_member_id, last_modified"""

GCS_SCORES_SQL = f"""
    SELECT pcr_number, vital_taken_time, gcs_eye, gcs_verbal, gcs_motor,
           {", ".join(f"{gcs_score(c, False)} AS {c[4:]}_score" for c in _GCS_PATTERNS)}
    FROM vitals_stg WHERE pcr_number IS NOT NULL AND vital_taken_time IS NOT NULL"""

MEASUREMENTS_SQL = f"SELECT * EXCLUDE (export_date) FROM ({measurements()})"

GCS_QUALIFIERS_SQL = """
    SELECT DISTINCT * FROM (
        SELECT pcr_number, vital_taken_time,
               trim(unnest(string_split(gcs_qualifier_list, '|')), ' ') AS qualifier
        FROM vitals_stg)
    WHERE pcr_number IS NOT NULL AND vital_taken_time IS NOT NULL AND qualifier != ''"""

COMPLICATIONS_SQL = f"""
    SELECT pcr_number, procedure_code, procedure_time,
           row_number() OVER (PARTITION BY pcr_number, procedure_code, procedure_time
                              ORDER BY place)::INT AS item_position, complication
    FROM (SELECT *, trim(unnest(items), ' ') AS complication, generate_subscripts(items, 1) AS place
          FROM (SELECT *, regexp_split_to_array(complication_list, '[|;,]') AS items
                FROM ({LATEST_PROCEDURES})))
    WHERE complication != ''"""

SECONDARY_IMPRESSIONS_SQL = f"""
    SELECT pcr_number, place::INT AS item_position, {trim_to_null("codes[place]")} AS impression_code,
           {trim_to_null("texts[place]")} AS impression_desc
    FROM (SELECT *, unnest(generate_series(1, greatest(len(codes), len(texts)))) AS place
          FROM (SELECT pcr_number, string_split(secondary_impression_code_list, '|') AS codes,
                       string_split(secondary_impression_desc_list, '|') AS texts
                FROM fact_incident))
    WHERE impression_code IS NOT NULL OR impression_desc IS NOT NULL"""

DEIDENTIFIED_PROCEDURES_SQL = f"""
    SELECT * EXCLUDE (crew_member_id, authorizing_physician),
           sha256('example-salt:' || {trim_to_null("crew_member_id")}) AS crew_member_hash,
           sha256('example-salt:' || {trim_to_null("authorizing_physician")}) AS physician_hash
    FROM procedures_stg"""
