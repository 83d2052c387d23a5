"""Test UTC conversion against Python's time zone rules."""

from datetime import datetime
from zoneinfo import ZoneInfo

from runsheet.model.mart import FACT_INCIDENT
from runsheet.model.stage import LOCAL_TIME_ZONE, MILESTONES
from runsheet.reports.calls import convert_milestones_to_utc
from runsheet.reports.queries import milestones_to_utc
from tests.helpers import assert_rows, create_table_df, run_sql


def _compute_expected_conversion(local_time, zone):
    first, second = (
        local_time.replace(tzinfo=ZoneInfo(zone), fold=n).utcoffset() for n in (0, 1)
    )
    status = (
        "normal" if first == second else "ambiguous" if first > second else "skipped"
    )
    return local_time, local_time - first, status


def test_milestone_utc_conversion_matches_zoneinfo(spark, awkward):
    _, reports = run_sql(
        awkward, f"SELECT pcr_number, {', '.join(MILESTONES)} FROM fact_incident"
    )
    expected = [
        (pcr_number, milestone, *_compute_expected_conversion(time, LOCAL_TIME_ZONE))
        for pcr_number, *times in reports
        for milestone, time in zip(MILESTONES, times)
        if time
    ]
    assert {row[-1] for row in expected} == {"normal", "ambiguous", "skipped"}
    columns = "pcr_number milestone local_time utc_time clock_status"
    assert_rows(milestones_to_utc(spark, awkward), columns, expected)


def test_utc_conversion_handles_half_hour_dst_shift(spark):
    zone = "Australia/Lord_Howe"
    times = [
        datetime(2024, *day, hour, minute)
        for day in ((4, 7), (10, 6))
        for hour in (1, 2)
        for minute in (0, 29, 30, 59)
    ]
    reports_df = create_table_df(
        spark, FACT_INCIDENT, *({"psap_call_time": time} for time in times)
    )
    expected = [_compute_expected_conversion(time, zone) for time in times]
    assert_rows(
        convert_milestones_to_utc(reports_df, zone),
        "local_time utc_time clock_status",
        expected,
    )
