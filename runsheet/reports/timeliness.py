"""Call timing reports: response, handover and other intervals."""

from pyspark.sql import DataFrame

from runsheet.functions.sketches import approximate_percentiles
from runsheet.functions.syntax import exprs, literal
from runsheet.functions.times import date_of, elapsed_seconds, month_of
from runsheet.mart.star import (
    interval_seconds,
    with_destination_code,
    with_disposition,
    with_service_level,
    with_unit_code,
)
from runsheet.model.stage import CALL_INTERVALS
from runsheet.operators import percentiles
from runsheet.operators.reshape import stack

RESPONSE_TARGET_SECONDS = 540
TREND_DAYS = 28
LONG_WAIT_SECONDS = 1_800
INTERVAL_PERCENTILES = (50, 90, 99)


def response_times(
    reports: DataFrame, units: DataFrame, dispositions: DataFrame
) -> DataFrame:
    """Compute report counts, mean and exact p90 response time by service level and outcome."""
    group_cols = ["service_level", "transport_category"]
    enriched_df = with_disposition(
        with_service_level(reports, units), dispositions, "transport", "category"
    ).selectExpr("*", "coalesce(category, 'other') AS transport_category")
    histogram = percentiles.cumulative_histogram(
        enriched_df, group_cols, interval_seconds("response")
    )
    return histogram.groupBy(*group_cols).agg(
        *exprs(
            "sum(frequency) AS reports",
            "max(total) AS timed_reports",
            f"{percentiles.mean()} AS mean_seconds",
            f"{percentiles.interpolated_percentile(90)} AS p90_seconds",
        )
    )


def compute_offload_times(
    reports: DataFrame,
    destinations: DataFrame,
    long_wait_seconds: int = LONG_WAIT_SECONDS,
) -> DataFrame:
    """Compute handover wait times per facility and rank facilities by p90 within each month."""
    group_cols = ["destination_code", "arrival_month"]
    waits_df = with_destination_code(reports, destinations).selectExpr(
        "destination_code",
        f"{month_of('unit_arrive_dest_time')} AS arrival_month",
        f"{elapsed_seconds('unit_arrive_dest_time', 'unit_toc_time')} AS wait",
    )
    histogram = percentiles.cumulative_histogram(
        waits_df.filter("wait IS NOT NULL"), group_cols, "wait"
    )
    facility_stats_df = histogram.groupBy(*group_cols).agg(
        *exprs(
            "sum(frequency) AS handovers",
            f"sum(IF(value > {long_wait_seconds}, frequency, 0)) AS long_waits",
            f"{percentiles.nearest_rank_percentile(50)} AS median_seconds",
            f"{percentiles.nearest_rank_percentile(90)} AS p90_seconds",
        )
    )
    return facility_stats_df.selectExpr(
        "*",
        "rank() OVER (PARTITION BY arrival_month ORDER BY p90_seconds DESC) AS slowest_rank",
    )


def compute_response_trend(
    reports: DataFrame,
    units: DataFrame,
    target_seconds: int = RESPONSE_TARGET_SECONDS,
    window_days: int = TREND_DAYS,
) -> DataFrame:
    """Compute each unit's rolling mean response time and on-time rate from daily totals."""
    responses_df = with_unit_code(reports, units).selectExpr(
        "unit_code",
        f"{date_of('unit_dispatch_time')} AS dispatch_date",
        f"{interval_seconds('response')} AS response",
    )
    daily_df = (
        responses_df.filter("response IS NOT NULL")
        .groupBy("unit_code", "dispatch_date")
        .agg(
            *exprs(
                "count(*) AS day_reports",
                "sum(response) AS seconds",
                f"count_if(response <= {target_seconds}) AS on_time",
            )
        )
    )
    window = (
        "OVER (PARTITION BY unit_code ORDER BY unix_date(dispatch_date) "
        f"RANGE BETWEEN {window_days - 1} PRECEDING AND CURRENT ROW)"
    )
    return daily_df.selectExpr(
        "unit_code",
        "dispatch_date",
        "day_reports",
        f"sum(day_reports) {window} AS window_reports",
        f"sum(seconds) {window} / sum(day_reports) {window} AS window_mean_seconds",
        f"sum(on_time) {window} / sum(day_reports) {window} AS window_on_time_share",
    )


def estimate_interval_percentiles(reports: DataFrame, units: DataFrame) -> DataFrame:
    """Compute approximate percentiles of each call interval per unit."""
    intervals_df = stack(
        with_unit_code(reports, units),
        ["unit_code"],
        ["interval_name", "seconds"],
        [(literal(name), interval_seconds(name)) for name in CALL_INTERVALS],
    )
    percentiles_expr = approximate_percentiles("seconds", INTERVAL_PERCENTILES)
    return (
        intervals_df.filter("seconds IS NOT NULL")
        .groupBy("unit_code", "interval_name")
        .agg(*exprs("count(*) AS reports", f"{percentiles_expr} AS marks"))
        .selectExpr(
            "* EXCEPT (marks)",
            *(
                f"marks[{i}] AS p{percent}_seconds"
                for i, percent in enumerate(INTERVAL_PERCENTILES)
            ),
        )
    )
