"""The clinical measures stated in plain DuckDB SQL, which the tests compare the queries with."""

from runsheet.mart.sql import (
    CREW_MEMBERS,
    LATEST_PROCEDURES,
    trim_to_null,
    latest_reports,
    seconds,
)

READINGS = """
    SELECT pcr_number, vital_type_code, vital_taken_time, value_numeric
    FROM fact_vital JOIN dim_vital_type USING (vital_type_key) WHERE value_numeric IS NOT NULL"""

_PAIN_SCORES = (
    "fact_vital JOIN dim_vital_type USING (vital_type_key) WHERE is_pain_score"
)
_INJURED = f"""
    SELECT fact_incident.*, pcr_number IN (SELECT pcr_number FROM {_PAIN_SCORES}) AS is_assessed
    FROM fact_incident JOIN dim_disposition ON transport_disp_key = disposition_key
    WHERE category = 'transport'
      AND trim(primary_impression_code, ' ')[1] IN ('S', 's', 'T', 't')"""

MISSING_PAIN_SCORES_SQL = f"""
    SELECT pcr_number, unit_code, unit_dispatch_time, primary_impression_code
    FROM ({_INJURED}) WHERE NOT is_assessed"""

PAIN_ASSESSMENT_RATE_SQL = f"""
    SELECT coalesce(strftime(unit_dispatch_time, '%Y-%m'), 'unknown') AS dispatch_month,
           coalesce(service_level, 'UNKNOWN') AS service_level, count(*) AS denominator,
           count(*) FILTER (is_assessed) AS numerator, avg(is_assessed::INT) AS rate
    FROM ({_INJURED}) LEFT JOIN dim_unit USING (unit_key) GROUP BY 1, 2"""

PAIN_REASSESSMENT_SQL = f"""
    WITH courses AS (
        SELECT pcr_number, list(score ORDER BY vital_taken_time) AS scores
        FROM (SELECT pcr_number, vital_taken_time, max(value_numeric) AS score
              FROM {_PAIN_SCORES} AND value_numeric IS NOT NULL GROUP BY ALL) GROUP BY ALL)
    SELECT coalesce(dim_unit.unit_code, '_UNK') AS unit_code, count(*) AS eligible,
           count(scores[2]) AS reassessed, count(*) FILTER (scores[-1] < scores[1]) AS improved,
           avg(scores[-1] - scores[1]) FILTER (len(scores) > 1) AS mean_change
    FROM ({_INJURED}) JOIN courses USING (pcr_number) LEFT JOIN dim_unit USING (unit_key)
    WHERE scores[1] > 0 GROUP BY 1"""

HEART_AND_STROKE_RATES_SQL = rf"""
    WITH measured AS (FROM fact_vital JOIN dim_vital_type USING (vital_type_key)), tracings AS (
        SELECT pcr_number, list(taken) AS ecgs
        FROM (SELECT pcr_number, vital_taken_time AS taken, value_text AS text FROM measured
              WHERE vital_type_code = 'ecg_type'
              UNION ALL
              SELECT pcr_number, procedure_time, procedure_description FROM ({LATEST_PROCEDURES})
              WHERE coalesce(successful, true))
        WHERE regexp_matches(lower(text), '\b(1[258]|twelve|fifteen|eighteen)[ -]?lead') GROUP BY 1
    ), patients AS (
        SELECT *, upper(trim(primary_impression_code, ' '))[:3] AS icd,
               list_min([t FOR t IN ecgs IF t >= unit_pt_contact_time]) AS first_ecg,
               icd IN ('I20', 'I21', 'I22', 'I24', 'R07') AS cardiac,
               icd IN ('G45', 'G46') OR icd BETWEEN 'I60' AND 'I64' AS stroke,
               if(category = 'transport',
                  {seconds("unit_arrival_time", "unit_left_scene_time")} <= 900, NULL) AS prompt,
               pcr_number IN (SELECT pcr_number FROM measured WHERE vital_type_code
                              IN ('stroke_scale_result', 'stroke_scale_score')) AS screened,
               pcr_number IN (SELECT pcr_number FROM measured
                              WHERE vital_type_code = 'blood_glucose') AS sugar
        FROM fact_incident LEFT JOIN tracings USING (pcr_number)
        LEFT JOIN dim_disposition ON transport_disp_key = disposition_key
    ), results AS (
        SELECT coalesce(strftime(unit_dispatch_time, '%Y-%m'), 'unknown') AS dispatch_month,
               if(cardiac, ecgs IS NOT NULL, NULL) AS cardiac_12_lead_ecg,
               if(cardiac, coalesce(first_ecg, 'infinity')
                           < unit_pt_contact_time + INTERVAL 601 SECOND, NULL)
                   AS cardiac_12_lead_ecg_in_10_minutes,
               if(icd IN ('I21', 'I22'), prompt, NULL) AS heart_attack_scene_in_15_minutes,
               if(stroke, screened, NULL) AS stroke_screen,
               if(stroke, sugar, NULL) AS stroke_glucose_check,
               if(stroke, prompt, NULL) AS stroke_scene_in_15_minutes,
               if(stroke AND prompt IS NOT NULL, prompt AND screened AND sugar, NULL)
                   AS stroke_bundle
        FROM patients)
    SELECT measure, dispatch_month, count(*) AS denominator, count(*) FILTER (met) AS numerator,
           avg(met::INT) AS rate
    FROM (UNPIVOT results ON COLUMNS(* EXCLUDE (dispatch_month)) INTO NAME measure VALUE met)
    GROUP BY ALL"""


def _pivot(value: str, codes: str) -> str:
    return ", ".join(
        f"max({value}) FILTER (vital_type_code = '{c}') AS {c}" for c in codes.split()
    )


COMA_TOTAL_MISMATCHES_SQL = f"""
    SELECT * FROM (
        SELECT pcr_number, vital_taken_time,
               {_pivot("value_numeric", "gcs_eye gcs_verbal gcs_motor gcs_total")}
        FROM ({READINGS}) GROUP BY ALL
    ) AS sets(pcr_number, vital_taken_time, eye, verbal, motor, recorded_total)
    WHERE eye + verbal + motor != recorded_total"""

IMPLAUSIBLE_READINGS_SQL = f"""
    SELECT readings.*, if(value_numeric < low, 'low', 'high') AS problem
    FROM ({READINGS}) readings JOIN (
        VALUES ('sbp', 0, 300), ('dbp', 0, 300), ('map', 0, 300), ('heart_rate', 0, 300),
               ('spo2', 0, 100), ('resp_rate', 0, 100), ('gcs_eye', 1, 4), ('gcs_verbal', 1, 5),
               ('gcs_motor', 1, 6), ('gcs_total', 3, 15), ('pain_score', 0, 10),
               ('apgar_score', 0, 10)
    ) AS ranges(vital_type_code, low, high) USING (vital_type_code)
    WHERE value_numeric NOT BETWEEN low AND high"""

VITAL_TRENDS_SQL = f"""
    SELECT pcr_number, vital_type_code, count(*) AS readings, min(vital_taken_time) AS first_time,
           arg_min(value_numeric, vital_taken_time) AS first_value,
           max(vital_taken_time) AS last_time,
           arg_max(value_numeric, vital_taken_time) AS last_value,
           min(value_numeric) AS min_value, max(value_numeric) AS max_value,
           max({seconds("previous", "vital_taken_time")}) AS longest_gap_seconds
    FROM (SELECT *, lag(vital_taken_time) OVER (PARTITION BY pcr_number, vital_type_code
                                                ORDER BY vital_taken_time) AS previous
          FROM ({READINGS})) GROUP BY ALL"""

WIDE_SETS_SQL = f"""
    SELECT pcr_number, vital_taken_time,
           {_pivot("value_numeric", "sbp dbp heart_rate resp_rate spo2 etco2 blood_glucose")},
           {_pivot("value_numeric", "temperature_f pain_score gcs_total")},
           {_pivot("value_text", "avpu cardiac_rhythm")},
           count(*) AS measurements, max(last_modified) AS last_modified
    FROM fact_vital LEFT JOIN dim_vital_type USING (vital_type_key) GROUP BY ALL"""

SURROUNDING_READINGS_SQL = f"""
    SELECT pcr_number, procedure_code, procedure_time, vital_type_code,
           max(vital_taken_time) FILTER (is_before) AS before_time,
           arg_max(value_numeric, vital_taken_time) FILTER (is_before) AS before_value,
           min(vital_taken_time) FILTER (NOT is_before) AS after_time,
           arg_min(value_numeric, vital_taken_time) FILTER (NOT is_before) AS after_value
    FROM (SELECT *, vital_taken_time <= procedure_time AS is_before
          FROM ({LATEST_PROCEDURES}) JOIN ({READINGS}) USING (pcr_number))
    WHERE vital_type_code IN ('sbp', 'heart_rate', 'spo2', 'pain_score')
      AND abs(epoch_us(vital_taken_time) - epoch_us(procedure_time)) <= 1800e6
    GROUP BY ALL"""

SUCCESS_RATES_SQL = f"""
    SELECT procedure_code, coalesce({trim_to_null("performer_role")}, 'unknown') AS performer_role,
           count(*) AS procedures, count(successful) AS known_outcomes,
           count(*) FILTER (successful) AS successes,
           count(*) FILTER (successful AND attempts = 1) AS first_attempt_successes,
           avg(successful::INT) AS success_rate
    FROM ({LATEST_PROCEDURES}) WHERE prior_to_ems IS NOT TRUE GROUP BY 1, 2"""

PROVIDER_SCORECARD_SQL = f"""
    WITH crew AS ({CREW_MEMBERS}), worked AS (
        SELECT crew_member_id, count(*) AS reports, avg(incident_validity_score) AS score,
               count(*) FILTER (pcr_number IN (
                   SELECT pcr_number FROM vitals_stg WHERE vital_taken_time IS NOT NULL)) AS charted
        FROM crew JOIN ({latest_reports()}) USING (pcr_number) GROUP BY 1
    ), met AS (
        SELECT crew.crew_member_id, count(DISTINCT other.crew_member_id) - 1 AS partners
        FROM crew JOIN crew other USING (pcr_number) GROUP BY 1
    ), performed AS (
        SELECT trim(crew_member_id, ' ') AS crew_member_id, count(*) AS procedures,
               count(*) FILTER (successful) AS successes
        FROM ({LATEST_PROCEDURES}) WHERE trim(crew_member_id, ' ') != '' GROUP BY 1)
    SELECT crew_member_id, coalesce(reports, 0) AS reports, score AS mean_validity_score,
           coalesce(charted, 0) AS reports_with_vitals, coalesce(partners, 0) AS partners,
           coalesce(procedures, 0) AS procedures, coalesce(successes, 0) AS successful_procedures
    FROM worked JOIN met USING (crew_member_id) FULL JOIN performed USING (crew_member_id)"""
