"""Compare dimension seed data with literal values to catch unintended changes."""

from runsheet.model.seeds import DISPOSITIONS, VITAL_TYPES

# Columns: eVitals element number, code, display name, scale family and notes.
EXPECTED_TYPES = """
02|obtained_prior_care|Obtained Prior to This Unit's Care|boolean|Vital obtained prior to this unit
03|cardiac_rhythm|Cardiac Rhythm / ECG|text|
04|ecg_type|ECG Type|text|4-lead / 12-lead etc.
06|sbp|Systolic BP|numeric|
07|dbp|Diastolic BP|numeric|
08|bp_method|Blood Pressure Method|text|Manual vs automatic
09|map|Mean Arterial Pressure|numeric|
10|heart_rate|Heart Rate|numeric|
11|hr_method|Heart Rate Method|text|
12|spo2|Pulse Oximetry|numeric|
13|pulse_rhythm|Pulse Rhythm|text|Regular/irregular
14|resp_rate|Respiratory Rate|numeric|
15|resp_effort|Respiratory Effort|text|
16|etco2|End Tidal CO₂|numeric|
18|blood_glucose|Blood Glucose|numeric|
19|gcs_eye|GCS Eye|ordinal|1–4
20|gcs_verbal|GCS Verbal|ordinal|1–5
21|gcs_motor|GCS Motor|ordinal|1–6
22|gcs_qualifier_list|GCS Qualifiers|text|e.g., intubated, sedated
23|gcs_total|GCS Total|numeric|
24|temperature_f|Temperature (°F)|numeric|
25|temperature_method|Temperature Method|text|
26|avpu|Level of Responsiveness (AVPU)|ordinal|
27|pain_score|Pain Scale Score|numeric|0–10 numeric pain scale
28|pain_scale_type|Pain Scale Type|faces|Faces/numeric scale name
29|stroke_scale_result|Stroke Scale Result|text|
30|stroke_scale_type|Stroke Scale Type|text|
31|reperfusion_checklist|Reperfusion Checklist|text|
32|apgar_score|APGAR Score|numeric|
33|revised_trauma_score|Revised Trauma Score|numeric|
34|stroke_scale_score|Stroke Scale Score|numeric|
"""


def test_vital_type_seeds_match_expected_values():
    actual = [
        (
            t.nemsis_element,
            t.vital_type_code,
            t.display_name,
            t.scale_family,
            t.notes or "",
        )
        for t in VITAL_TYPES
    ]
    expected = [
        tuple(f"eVitals.{line}".split("|"))
        for line in EXPECTED_TYPES.strip().splitlines()
    ]
    assert sorted(actual) == expected
    for t in VITAL_TYPES:
        is_gcs_component = t.vital_type_code in ("gcs_eye", "gcs_verbal", "gcs_motor")
        assert t.is_numeric == (t.scale_family == "numeric" or is_gcs_component)
        assert t.is_pain_score == (t.vital_type_code == "pain_score")


def test_disposition_seeds_match_expected_values():
    # Source type, category, and flags for transport expected, patient contact and unit canceled.
    assert {
        d.slug: (d.source_type, *d[3:]) for d in DISPOSITIONS if d.label_raw != "_UNK"
    } == {
        "transport_this_unit": ("transport", "transport", 1, 1, 0),
        "transport_this_unit_mixed_crew": ("transport", "transport", 1, 1, 0),
        "transport_other_agency": ("transport", "transfer", 0, 1, 0),
        "transport_other_agency_mixed_crew": ("transport", "transfer", 0, 1, 0),
        "refusal": ("transport", "no_transport", 0, 1, 0),
        "no_transport_other": ("transport", "no_transport", 0, 1, 0),
        "patient_contact_made": ("unit", "other", 0, 1, 0),
        "no_patient_contact": ("unit", "other", 0, 0, 0),
        "no_patient_found": ("unit", "standby", 0, 0, 0),
        "canceled_on_scene": ("unit", "canceled", 0, 1, 1),
        "canceled_prior": ("unit", "canceled", 0, 0, 1),
    }
