"""Tests for approximate queries against exact values and for models on held-out reports."""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import date, timedelta

import pytest

from runsheet.clinical.queries import vital_distributions_approx
from runsheet.clinical.sql import READINGS
from runsheet.functions.syntax import literal
from runsheet.learning import queries as learning
from runsheet.learning.response_time import benchmark_units, predict_response_times
from runsheet.learning.transport_category import suggest_categories
from runsheet.learning.volume import forecast_volume
from runsheet.model.mart import DIM_DISPOSITION, DIM_UNIT, FACT_INCIDENT
from runsheet.quality.queries import profile_vital_columns_approx
from runsheet.quality.sql import MONTHLY_VITAL_COLUMN_COUNTS_SQL
from runsheet.reports.queries import interval_percentiles_approx
from runsheet.reports.sql import CALL_DURATIONS, RESPONSE_SECONDS
from tests.helpers import T1, T2, T3, create_table_df, run_sql


@pytest.fixture(params=["sample", "awkward"])
def folder(request):
    return request.getfixturevalue(request.param)


def _assert_near_ranks(estimates, quantiles, values):
    values, n = sorted(values), len(values)
    assert list(estimates) == sorted(estimates)
    for estimate, quantile in zip(estimates, quantiles, strict=True):
        below = bisect_left(values, estimate)
        at_or_below = bisect_right(values, estimate)
        assert below < at_or_below
        assert (
            below <= (quantile + 0.01) * n + 1
            and at_or_below >= (quantile - 0.01) * n - 1
        )


def test_interval_percentiles(spark, folder):
    exact = defaultdict(list)
    for _, unit, interval, seconds in run_sql(folder, CALL_DURATIONS)[1]:
        exact[unit, interval].append(seconds)
    rows = interval_percentiles_approx(spark, folder).collect()
    assert {row[:2]: row.reports for row in rows} == {
        k: len(v) for k, v in exact.items()
    }
    for row in rows:
        _assert_near_ranks(row[3:], (0.5, 0.9, 0.99), exact[row[:2]])


def test_vital_distributions(spark, folder):
    exact = defaultdict(list)
    for report, code, taken_at, value in run_sql(folder, READINGS)[1]:
        for month in (f"{taken_at:%Y-%m}", "ALL"):
            exact[code, month].append((report, float(value)))
    rows = vital_distributions_approx(spark, folder).collect()
    assert {row[:2]: row.readings for row in rows} == {
        k: len(v) for k, v in exact.items()
    }
    for row in rows:
        reports, values = zip(*exact[row[:2]])
        assert row.approx_reports == pytest.approx(len(set(reports)), rel=0.05)
        _assert_near_ranks(row[4:], (0.05, 0.5, 0.95), values)


def test_monthly_vital_profile(spark, folder):
    exact = {
        row[:5]: row[5] for row in run_sql(folder, MONTHLY_VITAL_COLUMN_COUNTS_SQL)[1]
    }
    actual = {
        row[:5]: row[5] for row in profile_vital_columns_approx(spark, folder).collect()
    }
    assert actual == pytest.approx(exact, rel=0.05)


def test_category_model_halves_majority_class_baseline_errors(spark, sample):
    predictions = learning.infer_transport_category(spark, sample).collect()
    assert all(
        row.predicted_category and 0 <= row.confidence <= 1 for row in predictions
    )
    held_out = [row for row in predictions if row.known_category]
    error_count = sum(row.predicted_category != row.known_category for row in held_out)
    assert len(held_out) >= 300
    assert error_count <= sum(row.known_category != "transport" for row in held_out) / 2


@pytest.mark.parametrize(
    ("cutoff", "suggestion"), [(T1, (None, None)), (T2, ("transfer", 1.0))]
)
def test_category_model_handles_zero_or_one_training_rows(spark, cutoff, suggestion):
    training_row = {
        "pcr_number": "a",
        "transport_disp_key": 1,
        "unit_dispatch_time": T1,
    }
    reports = create_table_df(
        spark, FACT_INCIDENT, training_row, {"pcr_number": "blank"}
    )
    labels = create_table_df(
        spark, DIM_DISPOSITION, {"disposition_key": 1, "category": "transfer"}
    )
    assert ("blank", None, *suggestion) in suggest_categories(
        reports, labels, cutoff
    ).collect()


def test_response_time_model_beats_median_baseline(spark, sample):
    train_filter = f"{RESPONSE_SECONDS} <= 3600 AND unit_dispatch_time < '{learning.TRAINING_CUTOFF}'"
    _, [[median]] = run_sql(
        sample,
        f"SELECT median({RESPONSE_SECONDS}) FROM fact_incident WHERE {train_filter}",
    )
    predictions = learning.expected_response_time(spark, sample).collect()
    error = sum(abs(row.expected_seconds - row.actual_seconds) for row in predictions)
    assert len(predictions) >= 300
    assert error <= 0.8 * sum(abs(median - row.actual_seconds) for row in predictions)


@pytest.mark.parametrize(("cutoff", "expected"), [(T1, None), (T2, pytest.approx(300))])
def test_response_time_model_handles_no_history_and_unseen_values(
    spark, scratch, cutoff, expected
):
    calls = (
        {
            "pcr_number": pcr,
            "scene_postal_code": pcr,
            "unit_dispatch_time": time,
            "unit_arrival_time": time + timedelta(seconds=seconds),
        }
        for pcr, time, seconds in (
            ("old", T1, 300),
            ("new", T3, 900),
            ("slow", T3, 3_601),
        )
    )
    result = predict_response_times(
        create_table_df(spark, FACT_INCIDENT, *calls), cutoff, scratch
    )
    assert result.filter("pcr_number != 'old'").collect() == [("new", 900, expected)]


def test_unit_benchmark_controls_for_service_area(spark, scratch):
    calls = spark.range(1_200).selectExpr(
        "string(id) AS pcr_number",
        "IF(id = 1199, 4, id % 4) AS unit_key",
        "IF(unit_key = 0, 'remote', 'town') AS scene_postal_code",
        "'Lights on' AS response_mode_to_scene",
        f"IF(id < 600, {literal(T1)}, {literal(T3)}) AS unit_dispatch_time",
        "array(1200, 200, 300, 450, 300)[unit_key] * (0.8 + id % 5 / 10) AS seconds",
        "unit_dispatch_time + seconds * INTERVAL 1 SECOND AS unit_arrival_time",
    )
    units = create_table_df(
        spark, DIM_UNIT, *({"unit_key": n, "unit_code": f"A{n}"} for n in range(5))
    )
    benchmarks = benchmark_units(
        predict_response_times(calls, T2, scratch, "unit_key"), units
    )
    *busy, single_call = sorted(benchmarks.collect())
    assert [row.standing for row in busy] == [
        "as_expected",
        "faster",
        "as_expected",
        "slower",
    ]
    assert (single_call.calls, single_call.standing) == (1, "as_expected")
    assert single_call.ratio_to_expected == pytest.approx(1.2, rel=0.02)
    assert (
        single_call.ratio_low
        < busy[0].ratio_low
        < 1
        < busy[0].ratio_high
        < single_call.ratio_high
    )


def test_forecast_beats_seasonal_naive_baseline(spark, sample):
    counts_sql = """SELECT coalesce(service_level, 'UNKNOWN'), unit_dispatch_time::DATE, count(*)
                FROM fact_incident LEFT JOIN dim_unit USING (unit_key) GROUP BY ALL"""
    actual = defaultdict(
        int, {row[:2]: row[2] for row in run_sql(sample, counts_sql)[1]}
    )
    error = naive_error = 0
    for level, day, reports, forecast in learning.forecast_daily_volume(
        spark, sample
    ).collect():
        weeks_ahead = (day - learning.FORECAST_ORIGIN).days // 7 + 1
        assert reports == actual[level, day]
        error += abs(forecast - reports)
        naive_error += abs(actual[level, day - timedelta(weeks=weeks_ahead)] - reports)
    assert 0 < error < naive_error


@pytest.mark.parametrize(
    ("days_known", "reports", "expected"),
    [
        (70, "IF(weekday(day) = 5, 300, 100)", [100, 100, 100, 100, 100, 300, 100]),
        (300, "IF(id < -21, 100, 200)", [200] * 7),
        (3, "IF(id = -2, 0, 30)", [20] * 7),
        (10, "IF(weekday(day) = 5, 300, 100)", [100, 100, 100, 100, 100, 300, 100]),
    ],
    ids=["busy Saturdays", "a recent jump", "less than a week", "a week and a part"],
)
def test_forecast_fits_history_without_data_leakage(
    spark, days_known, reports, expected
):
    assert _run_forecast(spark, days_known, reports) == pytest.approx(
        expected, rel=0.01
    )


def test_forecast_uses_full_history(spark):
    alternating = "IF(floor(id / 7) % 2 = 0, 60, 140)"
    base, raised = (
        _run_forecast(spark, 280, f"{alternating} + IF(id < -189, {n}, 0)")
        for n in (0, 20)
    )
    assert sum(raised) > sum(base) + 7


def _run_forecast(spark, history_days, daily_count_expr):
    origin = date(2024, 12, 2)
    days = spark.range(-history_days, 7).selectExpr(
        f"date_add(DATE'{origin}', int(id)) AS day", "id"
    )
    calls = days.selectExpr(
        "to_timestamp_ntz(day) AS unit_dispatch_time",
        f"explode(array_repeat(1L, IF(id >= 0, 999, {daily_count_expr}))) AS unit_key",
    )
    rows = sorted(
        forecast_volume(
            calls, create_table_df(spark, DIM_UNIT), origin, days=7
        ).collect()
    )
    return [row.forecast_reports for row in rows]
