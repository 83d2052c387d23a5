"""Static seed data for the mart's dimensions."""

from typing import NamedTuple


class Disposition(NamedTuple):
    """A curated label for a call outcome."""

    source_type: str
    label_raw: str
    slug: str
    category: str
    is_transport_expected: bool
    is_patient_encounter: bool
    is_canceled: bool


class VitalType(NamedTuple):
    """A standard measurement type."""

    vital_type_code: str
    display_name: str
    nemsis_element: str
    is_numeric: bool
    scale_family: str
    notes: str | None = None
    is_pain_score: bool = False


# The unknown members and the NEMSIS disposition labels, with their curated slug, category and
# flags (transport expected, patient encounter, canceled).
_DISPOSITIONS = (
    ("transport", "_UNK", "unknown", "other", False, False, False),
    ("unit", "_UNK", "unknown", "other", False, False, False),
    (
        "transport",
        "Transport by This EMS Unit (This Crew Only)",
        "transport_this_unit",
        "transport",
        True,
        True,
        False,
    ),
    (
        "transport",
        "Transport by This EMS Unit, with a Member of Another Crew",
        "transport_this_unit_mixed_crew",
        "transport",
        True,
        True,
        False,
    ),
    (
        "transport",
        "Transport by Another EMS Unit/Agency",
        "transport_other_agency",
        "transfer",
        False,
        True,
        False,
    ),
    (
        "transport",
        "Transport by Another EMS Unit/Agency, with a Member of this Crew",
        "transport_other_agency_mixed_crew",
        "transfer",
        False,
        True,
        False,
    ),
    (
        "transport",
        "Patient Refused Transport",
        "refusal",
        "no_transport",
        False,
        True,
        False,
    ),
    (
        "transport",
        "No Transport",
        "no_transport_other",
        "no_transport",
        False,
        True,
        False,
    ),
    (
        "unit",
        "Patient Contact Made",
        "patient_contact_made",
        "other",
        False,
        True,
        False,
    ),
    ("unit", "No Patient Contact", "no_patient_contact", "other", False, False, False),
    ("unit", "No Patient Found", "no_patient_found", "standby", False, False, False),
    ("unit", "Cancelled on Scene", "canceled_on_scene", "canceled", False, True, True),
    (
        "unit",
        "Cancelled Prior to Arrival at Scene",
        "canceled_prior",
        "canceled",
        False,
        False,
        True,
    ),
)
DISPOSITIONS = tuple(Disposition(*row) for row in _DISPOSITIONS)

# The standard measurement types: code, display name, NEMSIS element, whether it is numeric,
# scale family, notes, and whether it is a pain score.
_VITAL_TYPES = (
    ("sbp", "Systolic BP", "eVitals.06", True, "numeric"),
    ("dbp", "Diastolic BP", "eVitals.07", True, "numeric"),
    ("map", "Mean Arterial Pressure", "eVitals.09", True, "numeric"),
    ("heart_rate", "Heart Rate", "eVitals.10", True, "numeric"),
    ("resp_rate", "Respiratory Rate", "eVitals.14", True, "numeric"),
    ("spo2", "Pulse Oximetry", "eVitals.12", True, "numeric"),
    ("etco2", "End Tidal CO₂", "eVitals.16", True, "numeric"),
    ("blood_glucose", "Blood Glucose", "eVitals.18", True, "numeric"),
    ("temperature_f", "Temperature (°F)", "eVitals.24", True, "numeric"),
    (
        "bp_method",
        "Blood Pressure Method",
        "eVitals.08",
        False,
        "text",
        "Manual vs automatic",
    ),
    ("hr_method", "Heart Rate Method", "eVitals.11", False, "text"),
    ("pulse_rhythm", "Pulse Rhythm", "eVitals.13", False, "text", "Regular/irregular"),
    ("resp_effort", "Respiratory Effort", "eVitals.15", False, "text"),
    ("temperature_method", "Temperature Method", "eVitals.25", False, "text"),
    ("cardiac_rhythm", "Cardiac Rhythm / ECG", "eVitals.03", False, "text"),
    ("ecg_type", "ECG Type", "eVitals.04", False, "text", "4-lead / 12-lead etc."),
    ("avpu", "Level of Responsiveness (AVPU)", "eVitals.26", False, "ordinal"),
    (
        "pain_score",
        "Pain Scale Score",
        "eVitals.27",
        True,
        "numeric",
        "0–10 numeric pain scale",
        True,
    ),
    (
        "pain_scale_type",
        "Pain Scale Type",
        "eVitals.28",
        False,
        "faces",
        "Faces/numeric scale name",
    ),
    ("gcs_eye", "GCS Eye", "eVitals.19", True, "ordinal", "1–4"),
    ("gcs_verbal", "GCS Verbal", "eVitals.20", True, "ordinal", "1–5"),
    ("gcs_motor", "GCS Motor", "eVitals.21", True, "ordinal", "1–6"),
    (
        "gcs_qualifier_list",
        "GCS Qualifiers",
        "eVitals.22",
        False,
        "text",
        "e.g., intubated, sedated",
    ),
    ("gcs_total", "GCS Total", "eVitals.23", True, "numeric"),
    ("stroke_scale_result", "Stroke Scale Result", "eVitals.29", False, "text"),
    ("stroke_scale_type", "Stroke Scale Type", "eVitals.30", False, "text"),
    ("stroke_scale_score", "Stroke Scale Score", "eVitals.34", True, "numeric"),
    ("reperfusion_checklist", "Reperfusion Checklist", "eVitals.31", False, "text"),
    ("apgar_score", "APGAR Score", "eVitals.32", True, "numeric"),
    ("revised_trauma_score", "Revised Trauma Score", "eVitals.33", True, "numeric"),
    (
        "obtained_prior_care",
        "Obtained Prior to This Unit's Care",
        "eVitals.02",
        False,
        "boolean",
        "Vital obtained prior to this unit",
    ),
)
VITAL_TYPES = tuple(VitalType(*row) for row in _VITAL_TYPES)
