"""Unit utilization and service-wide concurrency, based on the intervals when reports are open."""

from pyspark.sql import DataFrame

from runsheet.functions.syntax import exprs, literal
from runsheet.functions.times import date_of
from runsheet.mart.star import with_unit_code
from runsheet.model.mart import UNKNOWN_CODE
from runsheet.operators.timeline import DAY, HOUR, count_open_intervals

# Longer intervals indicate a call that was never closed, so they do not count as busy time.
MAX_CALL_HOURS = 12


def unit_busy_time(reports: DataFrame, units: DataFrame) -> DataFrame:
    """Compute daily busy time for each known unit without double-counting overlapping reports."""
    known_unit_df = with_unit_code(reports, units).filter(
        f"unit_code != {literal(UNKNOWN_CODE)}"
    )
    timeline_df = count_open_intervals(
        _get_busy_intervals(known_unit_df, "unit_code"), ["unit_code"], DAY
    )
    daily_df = timeline_df.groupBy("unit_code", "period_start").agg(
        *exprs(
            "sum(entered) AS reports",
            "CAST(sum(IF(open > 0, lasts, NULL)) AS BIGINT) AS busy_seconds",
        )
    )
    return daily_df.selectExpr(
        "unit_code",
        f"{date_of('period_start')} AS busy_date",
        "reports",
        "busy_seconds",
        f"busy_seconds / {DAY.seconds} AS utilization",
    )


def compute_hourly_peaks(reports: DataFrame) -> DataFrame:
    """Compute peak concurrent open reports per clock hour and when each peak was first reached."""
    timeline_df = count_open_intervals(_get_busy_intervals(reports), [], HOUR)
    peaks_df = timeline_df.selectExpr(
        "*", "max(open) OVER (PARTITION BY period_start) AS peak"
    )
    return peaks_df.groupBy(*exprs("period_start AS hour_start")).agg(
        *exprs(
            "sum(started) AS started",
            "max(open) AS peak_open",
            "min(IF(open = peak, moment, NULL)) AS peak_time",
        )
    )


def _get_busy_intervals(reports: DataFrame, *extra_cols: str) -> DataFrame:
    intervals_df = reports.selectExpr(
        *extra_cols, "unit_dispatch_time AS opens", "unit_in_service_time AS closes"
    )
    return intervals_df.filter(
        f"closes > opens AND closes - opens <= INTERVAL {MAX_CALL_HOURS} HOURS"
    )
