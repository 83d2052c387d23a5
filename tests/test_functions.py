"""Example-based tests for row-level SQL expressions."""

from datetime import datetime

import pytest

from runsheet.functions import text, times
from runsheet.functions.coma_scale import COMPONENTS, coma_score
from runsheet.functions.syntax import literal
from runsheet.mart.dimensions import service_level


@pytest.fixture
def check(spark):
    """Return a helper that asserts a SQL expression maps each input to its expected output."""

    def assert_outputs(build_expr, cases):
        inputs = ", ".join(f"({literal(value)})" for value in cases)
        results = spark.sql(
            f"SELECT given, {build_expr('given')} FROM VALUES {inputs} AS t(given)"
        )
        assert dict(results.collect()) == cases

    return assert_outputs


def test_literal_escapes_quotes_and_backslashes(check):
    check(
        str,
        {value: value for value in ("it's", "a\\b", "\\'", '"', "100%", "\\%", "é\n")},
    )


def test_trimming_strips_spaces_only(check):
    check(text.non_blank_code, {" a1 ": "A1", "é\t": "É\t", "  ": None, None: None})


def test_slugs_may_collide_or_be_empty(check):
    check(
        text.slug,
        {"Air / Rotor-Wing!": "air_rotor_wing", "A-B": "a_b", "a b": "a_b", "é?": ""},
    )


def test_yes_no_parses_booleans(check):
    check(
        text.yes_no,
        {" YES ": True, "0": False, "yes\t": None, "maybe": None, None: None},
    )


def test_service_level_is_derived_from_unit_code(check):
    levels = {
        "A103": "BLS",
        "P500": "ALS",
        "EMS1": "ALS",
        "EMS10": "ALS",
        "EMS2": "UNKNOWN",
    }
    check(service_level, levels)


@pytest.mark.parametrize(
    ("column", "scores"),
    {
        "gcs_eye": {
            "4 - Spontaneous": (4, 4),
            "To pain 2": (2, 2),
            "Opens to SPEECH": (3, 3),
            "3 of 4": (4, 4),
            "3 of 99999999999": (3, 3),
            "9": (4, None),
            "0": (1, None),
            "Not Recorded": (1, None),
            "  ": (1, None),
            None: (None, None),
        },
        "gcs_verbal": {
            "Confused": (4, 4),
            "Disoriented": (5, None),
            "not oriented 2\n": (2, 2),
        },
        "gcs_motor": {
            "Flexion withdrawal": (4, 4),
            "Extension": (1, 2),
            "Reflex": (3, None),
        },
    }.items(),
)
def test_gcs_scores_classic_and_corrected(check, column, scores):
    def build_scores_struct(expr):
        classic, corrected = (
            coma_score(expr, COMPONENTS[column], corrected=c) for c in (False, True)
        )
        return f"struct({classic}, {corrected})"

    check(build_scores_struct, scores)


def test_durations_use_wall_clock_time_across_dst_gap(check):
    end = literal(datetime(2024, 3, 10, 3, 5))
    cases = {
        datetime(2024, 3, 10, 1, 55): 4_200,
        datetime(2024, 3, 10, 2, 30, 0, 1): 2_099,
        datetime(2024, 3, 10, 3, 5, 0, 1): None,
    }
    check(lambda start: times.elapsed_seconds(start, end), cases)
