"""Measures of treatment and reassessment after an abnormal vital sign reading."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame

from runsheet.functions.syntax import exprs, case_when, literal, is_in
from runsheet.functions.times import seconds_between
from runsheet.mart.star import readings, with_service_level
from runsheet.mart.treatments import MEDICATIONS, get_latest_treatments
from runsheet.operators.joins import prepare_for_skew_join
from runsheet.operators.percentiles import cumulative_histogram, nearest_rank_percentile
from runsheet.operators.reshape import stack


class Indication(NamedTuple):
    """A vital sign, its treatment thresholds, and the codes of the indicated medications."""

    vital_type_code: str
    medication_codes: tuple[str, ...]
    below: float | None = None
    above: float | None = None


INDICATIONS = {
    "low_sugar": Indication("blood_glucose", ("MX0312", "008405"), below=60),
    "low_oxygen": Indication("spo2", ("MX0100",), below=90),
    "severe_pain": Indication("pain_score", ("MX0206", "008323"), above=6),
}

_CASE_KEY = ["pcr_number", "indication"]


def compute_treatment_follow_up(
    reports: DataFrame,
    measurements: DataFrame,
    medications: DataFrame,
    vital_types: DataFrame,
    units: DataFrame,
    indications: Mapping[str, Indication] = INDICATIONS,
) -> DataFrame:
    """Count eligible, treated and rechecked reports by indication and service level.

    A report is eligible from its first abnormal reading. Doses given before that reading, or prior
    to EMS care, are excluded. A recheck is any reading of the same vital sign after the first dose.
    """
    eligible = _find_onsets(measurements, vital_types, indications).join(
        reports.select("pcr_number", "unit_key"), "pcr_number"
    )
    cases = (
        prepare_for_skew_join(eligible)
        .join(_get_indicated_doses(medications, indications), _CASE_KEY, "left")
        .groupBy(*eligible.columns)
        .agg(
            *exprs(
                "min(IF(medication_time >= onset, medication_time, NULL)) AS first_dose"
            )
        )
    )
    group_cols = ["indication", "service_level"]
    delay_histogram = cumulative_histogram(
        with_service_level(cases, units),
        group_cols,
        seconds_between("onset", "first_dose"),
        "count_if(last_reading > first_dose) AS rechecked",
    )
    return delay_histogram.groupBy(*group_cols).agg(
        *exprs(
            "sum(frequency) AS eligible",
            "max(total) AS treated",
            "sum(rechecked) AS rechecked",
            f"{nearest_rank_percentile(50)} AS median_seconds_to_dose",
        )
    )


def _find_onsets(
    measurements: DataFrame,
    vital_types: DataFrame,
    indications: Mapping[str, Indication],
) -> DataFrame:
    vital_codes = {name: [spec.vital_type_code] for name, spec in indications.items()}
    vital_readings = readings(
        measurements, vital_types, [code for [code] in vital_codes.values()]
    )
    is_abnormal = case_when(
        (
            f"indication = {literal(name)}",
            f"value_numeric < {literal(spec.below)} OR value_numeric > {literal(spec.above)}",
        )
        for name, spec in indications.items()
    )
    readings_by_case = _explode_by_indication(
        vital_readings, "vital_type_code", vital_codes
    ).groupBy(*_CASE_KEY)
    return readings_by_case.agg(
        *exprs(
            f"min(IF({is_abnormal}, vital_taken_time, NULL)) AS onset",
            "max(vital_taken_time) AS last_reading",
        )
    ).filter("onset IS NOT NULL")


def _get_indicated_doses(
    medications: DataFrame, indications: Mapping[str, Indication]
) -> DataFrame:
    codes_by_indication = {
        name: spec.medication_codes for name, spec in indications.items()
    }
    is_indicated = is_in(
        MEDICATIONS.member_code,
        (code for codes in codes_by_indication.values() for code in codes),
    )
    administered = get_latest_treatments(medications.filter(is_indicated), MEDICATIONS)
    doses = _explode_by_indication(
        administered.filter("prior_to_ems IS NOT TRUE"),
        MEDICATIONS.code,
        codes_by_indication,
    )
    return doses.select(*_CASE_KEY, "medication_time")


def _explode_by_indication(
    df: DataFrame, code_col: str, codes_by_indication: Mapping
) -> DataFrame:
    """Return one row per input row and indication whose codes include the row's code."""
    indication_exprs = [
        (literal(name), is_in(code_col, codes))
        for name, codes in codes_by_indication.items()
    ]
    return stack(df, df.columns, ["indication", "applies"], indication_exprs).filter(
        "applies"
    )
