"""Landing and stage table definitions: raw exports, including duplicates and nulls.

All timestamps are in local time and are never converted. Codes are strings to keep leading zeros.
Columns are listed in export order, each with its corresponding NEMSIS v3.5 element.
"""

from runsheet.model.table import (
    DATE,
    DECIMAL,
    INT,
    LONG,
    TEXT,
    TIME,
    Field,
    Table,
    not_null,
)

LOCAL_TIME_ZONE = "America/New_York"

PCR_NUMBER = Field(
    "pcr_number", TEXT, "Number of the patient care report", "eRecord.01"
)
LAST_MODIFIED = Field(
    "last_modified", TIME, "When the record was last edited: its version"
)
EXPORT_DATE = Field(
    "export_date", DATE, "Date of the daily export that brought the row"
)
FILE_NAME = Field("file_name", TEXT, "Export file that brought the row")
LINE_NO = Field(
    "line_no", LONG, "Place of the record in its file; the lowest is the header"
)

EXPORT_LINES = Table(
    "landing",
    "export_lines",
    (FILE_NAME, LINE_NO, Field("line_text", TEXT, "The record exactly as it was sent")),
)
# Medication exports arrive in a separate drop folder.
MEDICATION_LINES = Table("landing", "medication_lines", EXPORT_LINES.fields)

# Milestones of a completed call, in expected chronological order.
_CALL_SEQUENCE = (
    Field("psap_call_time", TIME, "Emergency call answered", "eTimes.01"),
    Field("dispatch_notified_time", TIME, "Call passed to the dispatcher", "eTimes.02"),
    Field("unit_dispatch_time", TIME, "Unit alerted", "eTimes.03"),
    Field("unit_enroute_time", TIME, "Unit set off", "eTimes.05"),
    Field("unit_arrival_time", TIME, "Unit reached the scene", "eTimes.06"),
    Field("unit_pt_contact_time", TIME, "Crew reached the patient", "eTimes.07"),
    Field("unit_left_scene_time", TIME, "Unit drove away from the scene", "eTimes.09"),
    Field("unit_arrive_dest_time", TIME, "Unit reached the facility", "eTimes.11"),
    Field("unit_toc_time", TIME, "Facility took over care", "eTimes.12"),
    Field("unit_in_service_time", TIME, "Unit free for the next call", "eTimes.13"),
)
CALL_SEQUENCE = tuple(field.name for field in _CALL_SEQUENCE)
MILESTONES = (*CALL_SEQUENCE, "unit_cancel_time")

# Named call intervals, as (start milestone, end milestone) pairs.
CALL_INTERVALS = {
    "turnout": ("unit_dispatch_time", "unit_enroute_time"),
    "response": ("unit_dispatch_time", "unit_arrival_time"),
    "scene": ("unit_arrival_time", "unit_left_scene_time"),
    "transport": ("unit_left_scene_time", "unit_arrive_dest_time"),
    "total": ("unit_dispatch_time", "unit_in_service_time"),
}

INCIDENTS_STG = Table(
    "stage",
    "incidents_stg",
    (
        PCR_NUMBER,
        Field(
            "incident_number",
            TEXT,
            "The call; shared by all its patients",
            "eResponse.03",
        ),
        Field("unit_code", TEXT, "Call sign of the vehicle", "eResponse.14"),
        Field("shift", TEXT, "Shift on duty"),
        Field("crew_member_id_list", TEXT, "Ids of the crew, joined by |", "eCrew.01"),
        *_CALL_SEQUENCE,
        Field("unit_cancel_time", TIME, "Unit stood down", "eTimes.14"),
        Field(
            "destination_name",
            TEXT,
            "Name of the receiving facility",
            "eDisposition.01",
        ),
        Field(
            "destination_code",
            TEXT,
            "Code of the receiving facility",
            "eDisposition.02",
        ),
        Field(
            "transport_disposition",
            TEXT,
            "Who, if anyone, transported",
            "eDisposition.30",
        ),
        Field(
            "unit_disposition",
            TEXT,
            "How the call ended for the unit",
            "eDisposition.27",
        ),
        Field(
            "emd_card_number",
            TEXT,
            "Protocol card that the dispatcher used",
            "eDispatch.03",
        ),
        Field(
            "dispatch_reason",
            TEXT,
            "Complaint as the dispatcher heard it",
            "eDispatch.01",
        ),
        Field(
            "dispatch_reason_with_code",
            TEXT,
            "That complaint and its code",
            "eDispatch.01",
        ),
        Field(
            "primary_impression_code",
            TEXT,
            "ICD-10 code of the main finding",
            "eSituation.11",
        ),
        Field(
            "primary_impression_desc",
            TEXT,
            "The main finding in words",
            "eSituation.11",
        ),
        Field(
            "secondary_impression_code_list",
            TEXT,
            "Codes of other findings",
            "eSituation.12",
        ),
        Field(
            "secondary_impression_desc_list",
            TEXT,
            "Other findings in words",
            "eSituation.12",
        ),
        Field(
            "level_of_care_provided",
            TEXT,
            "Highest level of care given",
            "eDisposition.32",
        ),
        Field(
            "response_mode_to_scene", TEXT, "Urgency of the drive out", "eResponse.23"
        ),
        Field(
            "transport_mode_from_scene",
            TEXT,
            "Urgency of the transport",
            "eDisposition.17",
        ),
        Field(
            "dest_odometer_reading", DECIMAL, "Mileage at the facility", "eResponse.21"
        ),
        Field("scene_postal_code", TEXT, "Postal code of the scene", "eScene.19"),
        Field("who_canceled", TEXT, "Who stood the unit down"),
        Field("incident_status", TEXT, "Workflow state of the report"),
        Field(
            "incident_validity_score",
            INT,
            "Completeness score given by the charting system",
        ),
        LAST_MODIFIED,
        EXPORT_DATE,
    ),
    rules=not_null("pcr_number"),
)

VITALS_STG = Table(
    "stage",
    "vitals_stg",
    (
        PCR_NUMBER,
        Field("vital_taken_time", TIME, "When the set was taken", "eVitals.01"),
        LAST_MODIFIED,
        Field(
            "obtained_prior_care",
            TEXT,
            "Yes if taken before this crew's care",
            "eVitals.02",
        ),
        Field("cardiac_rhythm", TEXT, "Rhythm read from the ECG", "eVitals.03"),
        Field("ecg_type", TEXT, "Leads used for the ECG", "eVitals.04"),
        Field("sbp", INT, "Systolic pressure", "eVitals.06"),
        Field("dbp", INT, "Diastolic pressure", "eVitals.07"),
        Field("bp_method", TEXT, "How the pressure was taken", "eVitals.08"),
        Field("map", INT, "Mean arterial pressure", "eVitals.09"),
        Field("heart_rate", INT, "Beats per minute", "eVitals.10"),
        Field("hr_method", TEXT, "How the heart rate was taken", "eVitals.11"),
        Field("spo2", INT, "Oxygen saturation", "eVitals.12"),
        Field("pulse_rhythm", TEXT, "Regularity of the pulse", "eVitals.13"),
        Field("resp_rate", INT, "Breaths per minute", "eVitals.14"),
        Field("resp_effort", TEXT, "Work of breathing", "eVitals.15"),
        Field("etco2", INT, "Exhaled carbon dioxide", "eVitals.16"),
        Field("blood_glucose", INT, "Blood sugar", "eVitals.18"),
        Field("gcs_eye", TEXT, "Coma scale: eye opening, as entered", "eVitals.19"),
        Field("gcs_verbal", TEXT, "Coma scale: speech, as entered", "eVitals.20"),
        Field("gcs_motor", TEXT, "Coma scale: movement, as entered", "eVitals.21"),
        Field(
            "gcs_qualifier_list",
            TEXT,
            "What hindered the coma assessment",
            "eVitals.22",
        ),
        Field("gcs_total", INT, "Coma scale total, as entered", "eVitals.23"),
        Field("avpu", TEXT, "Responsiveness", "eVitals.26"),
        Field(
            "temperature_f",
            INT,
            "Body temperature in whole degrees Fahrenheit",
            "eVitals.24",
        ),
        Field(
            "temperature_method", TEXT, "How the temperature was taken", "eVitals.25"
        ),
        Field("pain_score", INT, "Pain from 0 to 10", "eVitals.27"),
        Field("pain_scale_type", TEXT, "Scale on which pain was scored", "eVitals.28"),
        Field(
            "stroke_scale_result", TEXT, "Outcome of the stroke screen", "eVitals.29"
        ),
        Field("stroke_scale_type", TEXT, "Stroke screen used", "eVitals.30"),
        Field(
            "reperfusion_checklist",
            TEXT,
            "Outcome of the clot-drug checklist",
            "eVitals.31",
        ),
        Field("apgar_score", INT, "Condition of a newborn", "eVitals.32"),
        Field("revised_trauma_score", INT, "Severity of injury", "eVitals.33"),
        EXPORT_DATE,
    ),
)

# Only present in newer layouts of the vitals export.
STROKE_SCALE_SCORE = Field(
    "stroke_scale_score", INT, "Points on the stroke screen", "eVitals.34"
)

PROCEDURES_STG = Table(
    "stage",
    "procedures_stg",
    (
        PCR_NUMBER,
        Field("procedure_time", TIME, "When the procedure was done", "eProcedures.01"),
        LAST_MODIFIED,
        Field(
            "procedure_description", TEXT, "The procedure in words", "eProcedures.03"
        ),
        Field("procedure_code", TEXT, "Code of the procedure", "eProcedures.03"),
        Field(
            "equipment_size", TEXT, "Gauge or size of what was used", "eProcedures.04"
        ),
        Field("attempts", INT, "How many tries it took", "eProcedures.05"),
        Field("successful", TEXT, "Yes if it worked", "eProcedures.06"),
        Field(
            "complication_list",
            TEXT,
            "Complications, joined by | ; or ,",
            "eProcedures.07",
        ),
        Field(
            "patient_response",
            TEXT,
            "How the patient fared afterwards",
            "eProcedures.08",
        ),
        Field(
            "procedure_authorization",
            TEXT,
            "Kind of order that allowed it",
            "eProcedures.11",
        ),
        Field(
            "authorizing_physician",
            TEXT,
            "Name of who gave that order",
            "eProcedures.12",
        ),
        Field(
            "vascular_access_location",
            TEXT,
            "Where a line was placed",
            "eProcedures.13",
        ),
        Field(
            "prior_to_ems",
            TEXT,
            "Yes if done before this crew's care",
            "eProcedures.02",
        ),
        Field("crew_member_id", TEXT, "Id of the crew member", "eProcedures.09"),
        Field("performer_role", TEXT, "Qualification of who did it", "eProcedures.10"),
        EXPORT_DATE,
    ),
)

MEDICATIONS_STG = Table(
    "stage",
    "medications_stg",
    (
        PCR_NUMBER,
        Field("medication_time", TIME, "When the dose was given", "eMedications.01"),
        LAST_MODIFIED,
        Field(
            "medication_description", TEXT, "The medication in words", "eMedications.03"
        ),
        Field("medication_code", TEXT, "Code of the medication", "eMedications.03"),
        Field("dose", DECIMAL, "Amount given", "eMedications.05"),
        Field("dose_unit", TEXT, "Unit of that amount", "eMedications.06"),
        Field("route", TEXT, "How it was given", "eMedications.04"),
        Field(
            "complication_list",
            TEXT,
            "Complications, joined by | ; or ,",
            "eMedications.08",
        ),
        Field(
            "patient_response",
            TEXT,
            "How the patient fared afterwards",
            "eMedications.07",
        ),
        Field(
            "medication_authorization",
            TEXT,
            "Kind of order that allowed it",
            "eMedications.11",
        ),
        Field(
            "authorizing_physician",
            TEXT,
            "Name of who gave that order",
            "eMedications.12",
        ),
        Field(
            "prior_to_ems",
            TEXT,
            "Yes if given before this crew's care",
            "eMedications.02",
        ),
        Field("crew_member_id", TEXT, "Id of the crew member", "eMedications.09"),
        Field(
            "performer_role", TEXT, "Qualification of who gave it", "eMedications.10"
        ),
        EXPORT_DATE,
    ),
)

STAGE_TABLES = (INCIDENTS_STG, VITALS_STG, PROCEDURES_STG, MEDICATIONS_STG)


def exported_fields(stage: Table) -> tuple[Field, ...]:
    """Return the fields read from the export file, excluding ingestion metadata."""
    metadata_columns = (EXPORT_DATE.name, FILE_NAME.name, LINE_NO.name)
    return tuple(field for field in stage.fields if field.name not in metadata_columns)


# Columns that can differ between two versions of a report, in table order.
REPORT_CONTENT = tuple(
    field.name
    for field in exported_fields(INCIDENTS_STG)
    if field not in (PCR_NUMBER, LAST_MODIFIED)
)
