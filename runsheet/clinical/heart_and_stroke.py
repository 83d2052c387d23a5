"""Process measures for suspected heart attack and stroke.

These approximate the published prehospital measures. The mart has no age, symptom onset or
hospital pre-alert fields, so the results are for internal review, not official submission.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame

from runsheet.functions.syntax import exprs, case_when, literal, is_in
from runsheet.functions.text import normalize_code
from runsheet.functions.times import seconds_between
from runsheet.mart.star import interval_seconds, with_disposition, with_type_code
from runsheet.mart.treatments import PROCEDURES, get_latest_treatments
from runsheet.operators.reshape import stack
from runsheet.reports.calls import DISPATCH_MONTH

# The ICD-10 categories of each condition.
CONDITIONS = {
    "chest_pain": ("I20", "I24", "R07"),
    "heart_attack": ("I21", "I22"),
    "stroke": ("G45", "G46", "I60", "I61", "I62", "I63", "I64"),
}
TWELVE_LEAD_PATTERN = r"(?i)\b(12|15|18|twelve|fifteen|eighteen)[ -]?lead"
ECG_TARGET_SECONDS = 10 * 60
SCENE_TARGET_SECONDS = 15 * 60


class Measure(NamedTuple):
    """SQL predicates for a measure's denominator (``applies``) and numerator (``is_met``)."""

    applies: str
    is_met: str


_REPORT_ATTRIBUTES = ("suspected", "category", "scene_seconds")
_IS_CARDIAC = "suspected IN ('chest_pain', 'heart_attack')"
_IS_TIMED_TRANSPORT = "category = 'transport' AND scene_seconds IS NOT NULL"
_MEETS_SCENE_TARGET = f"scene_seconds <= {SCENE_TARGET_SECONDS}"
MEASURES = {
    "cardiac_12_lead_ecg": Measure(_IS_CARDIAC, "has_ecg"),
    "cardiac_12_lead_ecg_in_10_minutes": Measure(
        f"{_IS_CARDIAC} AND unit_pt_contact_time IS NOT NULL",
        f"{seconds_between('unit_pt_contact_time', 'first_ecg')} <= {ECG_TARGET_SECONDS}",
    ),
    "heart_attack_scene_in_15_minutes": Measure(
        f"suspected = 'heart_attack' AND {_IS_TIMED_TRANSPORT}", _MEETS_SCENE_TARGET
    ),
    "stroke_screen": Measure("suspected = 'stroke'", "has_screen"),
    "stroke_glucose_check": Measure("suspected = 'stroke'", "has_glucose"),
    "stroke_scene_in_15_minutes": Measure(
        f"suspected = 'stroke' AND {_IS_TIMED_TRANSPORT}", _MEETS_SCENE_TARGET
    ),
    "stroke_bundle": Measure(
        f"suspected = 'stroke' AND {_IS_TIMED_TRANSPORT}",
        f"has_screen AND has_glucose AND {_MEETS_SCENE_TARGET}",
    ),
}


def evaluate_measures(
    reports: DataFrame,
    measurements: DataFrame,
    procedures: DataFrame,
    vital_types: DataFrame,
    dispositions: DataFrame,
) -> DataFrame:
    """Return one row per report and applicable measure, with an ``is_met`` flag.

    An ECG timestamped before patient contact came from another provider or has a clock error. It
    counts as an ECG performed, but not towards the time-to-ECG measure.
    """
    icd_category = f"left({normalize_code('primary_impression_code')}, 3)"
    suspected = case_when(
        (is_in(icd_category, v), literal(k)) for k, v in CONDITIONS.items()
    )
    patients = (
        with_disposition(reports, dispositions, "transport", "category")
        .selectExpr(
            "*",
            f"{suspected} AS suspected",
            f"{interval_seconds('scene')} AS scene_seconds",
        )
        .filter("suspected IS NOT NULL")
        .select(
            "pcr_number",
            "unit_dispatch_time",
            "unit_pt_contact_time",
            *_REPORT_ATTRIBUTES,
        )
    )
    is_post_contact_ecg = "care = 'ecg' AND time >= unit_pt_contact_time"
    patients = (
        patients.join(
            _get_care_evidence(measurements, procedures, vital_types),
            "pcr_number",
            "left",
        )
        .groupBy(*patients.columns)
        .agg(
            *exprs(
                f"min(IF({is_post_contact_ecg}, time, NULL)) AS first_ecg",
                *(
                    f"any(care = '{care_type}') AS has_{care_type}"
                    for care_type in ("ecg", "screen", "glucose")
                ),
            )
        )
    )
    results = stack(
        patients,
        ["pcr_number", DISPATCH_MONTH],
        ["measure", "applies", "is_met"],
        [
            (literal(name), m.applies, f"({m.is_met}) IS TRUE")
            for name, m in MEASURES.items()
        ],
    )
    return results.filter("applies").drop("applies")


def compute_measure_rates(results: DataFrame) -> DataFrame:
    """Compute each measure's monthly denominator, numerator and rate."""
    return (
        results.groupBy("measure", "dispatch_month")
        .agg(*exprs("count(*) AS denominator", "count_if(is_met) AS numerator"))
        .selectExpr("*", "numerator / denominator AS rate")
    )


def _get_care_evidence(
    measurements: DataFrame, procedures: DataFrame, vital_types: DataFrame
) -> DataFrame:
    """Return the distinct ECG, stroke screen and glucose check records for each report.

    An ECG may be charted in either the vitals or the procedures feed. Only ECGs keep a timestamp.
    """
    twelve_lead = literal(TWELVE_LEAD_PATTERN)
    care_type = case_when(
        [
            (
                f"vital_type_code = 'ecg_type' AND value_text RLIKE {twelve_lead}",
                "'ecg'",
            ),
            (
                "vital_type_code IN ('stroke_scale_result', 'stroke_scale_score')",
                "'screen'",
            ),
            ("vital_type_code = 'blood_glucose'", "'glucose'"),
        ]
    )
    vital_evidence = with_type_code(measurements, vital_types).selectExpr(
        "pcr_number", f"{care_type} AS care", "vital_taken_time AS time"
    )
    procedure_evidence = (
        get_latest_treatments(procedures, PROCEDURES)
        .filter(
            f"procedure_description RLIKE {twelve_lead} AND successful IS NOT FALSE"
        )
        .selectExpr("pcr_number", "'ecg' AS care", "procedure_time AS time")
    )
    evidence = vital_evidence.filter("care IS NOT NULL").union(procedure_evidence)
    return evidence.selectExpr(
        "pcr_number", "care", "IF(care = 'ecg', time, NULL) time"
    ).distinct()
