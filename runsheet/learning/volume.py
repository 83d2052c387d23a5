"""Forecast daily report volume."""

from datetime import date

from pyspark.sql import DataFrame

from runsheet.functions.syntax import exprs, let, literal
from runsheet.functions.times import date_of
from runsheet.mart.star import with_service_level

HORIZON_DAYS = 28
# Candidate smoothing factors for weekly volume. The best fit over the full history is used.
SMOOTHING_FACTORS = (0.05, 0.15, 0.3, 0.6, 1.0)
# Per-week decay applied to daily counts when estimating day-of-week seasonality.
SEASONALITY_DECAY = 0.98


def forecast_volume(
    reports: DataFrame, units: DataFrame, origin: date, days: int = HORIZON_DAYS
) -> DataFrame:
    """Forecast daily report counts per service level from ``origin``, alongside the actuals.

    The forecast is the smoothed weekly volume times the weekday's seasonal share. Both are
    estimated from the full history strictly before the origin. If the oldest week is partial, it
    is weighted by the seasonal share of its observed days.
    """
    start = literal(origin)
    daily_counts = (
        with_service_level(reports.filter("unit_dispatch_time IS NOT NULL"), units)
        .groupBy(*exprs("service_level", f"{date_of('unit_dispatch_time')} AS day"))
        .agg(*exprs("count(*) AS reports"))
    )
    lags = "sequence(7 * back - 6, least(7 * back, days_known))"
    coverage = _array_sum(
        f"transform({lags}, d -> rhythm[weekday(date_sub({start}, int(d)))])"
    )
    series = f"""transform(sequence(ceil(days_known / 7), 1, -1), back -> struct(
        coalesce(try_element_at(weeks, back), 0) AS total,
        {coverage} / {_array_sum("rhythm")} AS weight))"""
    weekday_share = f"rhythm[weekday({start} + ahead)] / {_array_sum('rhythm')}"
    return (
        _build_histories(daily_counts, start, days)
        .filter("days_known > 0")
        .selectExpr(
            "*",
            f"{let('series', series, _exponential_smoothing('series'))} AS weekly_volume",
        )
        .selectExpr("*", "posexplode(actuals) AS (ahead, actual_reports)")
        .selectExpr(
            "service_level",
            f"{start} + ahead AS forecast_date",
            "actual_reports",
            f"weekly_volume * {weekday_share} AS forecast_reports",
        )
    )


def _build_histories(daily_counts: DataFrame, start: str, days: int) -> DataFrame:
    """Aggregate daily counts by week, weekday and forecast day into one row per service level.

    ``weeks`` maps each lag in weeks to its total, ``rhythm`` holds a decay-weighted total per
    weekday, and ``actuals`` holds the daily counts from ``start`` onwards. Missing days count as 0.
    """
    history = daily_counts.selectExpr(
        "*",
        f"datediff({start}, day) AS days_back",
        f"datediff({start}, min(day) OVER (PARTITION BY service_level)) AS days_known",
    )
    week_total = "sum(reports) OVER (PARTITION BY service_level, ceil(days_back / 7))"
    history = history.selectExpr(
        "*", f"struct(ceil(days_back / 7), {week_total}) AS week"
    )
    in_complete_week = "days_back BETWEEN 1 AND days_known DIV 7 * 7"
    weekday_totals = (
        f"1 + sum(IF({in_complete_week} AND weekday(day) = {weekday}, "
        f"reports * pow({SEASONALITY_DECAY}, ceil(days_back / 7)), 0))"
        for weekday in range(7)
    )
    actuals = (
        f"sum(IF(days_back = {-days_ahead}, reports, 0))" for days_ahead in range(days)
    )
    return history.groupBy("service_level").agg(
        *exprs(
            "max(days_known) AS days_known",
            "map_from_entries(collect_set(week)) AS weeks",
            f"array({', '.join(weekday_totals)}) AS rhythm",
            f"array({', '.join(actuals)}) AS actuals",
        )
    )


def _array_sum(array_expr: str) -> str:
    return f"aggregate({array_expr}, 0D, (total, number) -> total + number)"


def _exponential_smoothing(series: str) -> str:
    """Return the final level for the smoothing factor that minimises one-step-ahead error."""
    mean = f"{_array_sum(f'{series}.total')} / {_array_sum(f'{series}.weight')}"
    initial = f"struct(0D AS error, {mean} AS level)"
    residual = "(seen.total - seen.weight * fit.level)"
    update = (
        f"(fit, seen) -> struct(fit.error + pow({residual}, 2) / seen.weight AS error, "
        f"fit.level + gain * {residual} AS level)"
    )
    alphas = f"array({', '.join(map(literal, SMOOTHING_FACTORS))})"
    return f"array_min(transform({alphas}, gain -> aggregate({series}, {initial}, {update}))).level"
