"""Quality checks and aggregations for stored vital sign measurements.

The data is skewed: monitors with no assigned patient all upload to the same report number, so
transformations here must never shuffle all of a report's measurements to a single task.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from runsheet.functions.coma_scale import COMPONENTS
from runsheet.functions.sketches import approximate_percentiles, distinct_sketch
from runsheet.functions.syntax import exprs, case_when, literal, map_lookup
from runsheet.functions.times import date_of, hour_start, month_of, seconds_between
from runsheet.mart.star import readings, with_type_code
from runsheet.operators.partitions import repartition_by_key

# Inclusive (min, max) bounds for each vital type that has limits.
PLAUSIBLE_RANGES = {
    "sbp": (0, 300),
    "dbp": (0, 300),
    "map": (0, 300),
    "heart_rate": (0, 300),
    "spo2": (0, 100),
    "resp_rate": (0, 100),
    **{code: (1, component.best) for code, component in COMPONENTS.items()},
    "gcs_total": (3, 15),
    "pain_score": (0, 10),
    "apgar_score": (0, 10),
}
CHARTED_NUMERIC_TYPES = (
    "sbp",
    "dbp",
    "heart_rate",
    "resp_rate",
    "spo2",
    "etco2",
    "blood_glucose",
    "temperature_f",
    "pain_score",
    "gcs_total",
)
CHARTED_TEXT_TYPES = ("avpu", "cardiac_rhythm")
DISTRIBUTION_PERCENTILES = (5, 50, 95)

_VITAL_SET_KEY = ("pcr_number", "vital_taken_time")


def find_coma_total_mismatches(
    measurements: DataFrame, vital_types: DataFrame
) -> DataFrame:
    """Return complete GCS assessments whose recorded total differs from the component sum."""
    component_cols = {code: component.name for code, component in COMPONENTS.items()}
    aliases = {**component_cols, "gcs_total": "recorded_total"}
    assessments = (
        readings(measurements, vital_types, aliases)
        .groupBy(*_VITAL_SET_KEY)
        .agg(
            *exprs(
                *(
                    _pivot_column(code, "value_numeric", name)
                    for code, name in aliases.items()
                )
            )
        )
    )
    return assessments.filter(
        f"{' + '.join(component_cols.values())} != recorded_total"
    )


def find_implausible_readings(
    measurements: DataFrame,
    vital_types: DataFrame,
    ranges: Mapping[str, tuple[float, float]] = PLAUSIBLE_RANGES,
) -> DataFrame:
    """Return readings outside the plausible range for their type. Boundary values are valid."""
    min_expr = map_lookup(
        "vital_type_code", {code: low for code, (low, _) in ranges.items()}
    )
    max_expr = map_lookup(
        "vital_type_code", {code: high for code, (_, high) in ranges.items()}
    )
    limits = vital_types.selectExpr(
        "*", f"{min_expr} AS lowest", f"{max_expr} AS highest"
    )
    range_checks = [
        ("value_numeric < lowest", "'low'"),
        ("value_numeric > highest", "'high'"),
    ]
    return (
        measurements.join(limits, "vital_type_key")
        .selectExpr(
            "pcr_number",
            "vital_type_code",
            "vital_taken_time",
            "value_numeric",
            f"{case_when(range_checks)} AS problem",
        )
        .filter("value_numeric IS NOT NULL AND problem IS NOT NULL")
    )


def compute_trends(measurements: DataFrame, vital_types: DataFrame) -> DataFrame:
    """Summarise each numeric vital sign per report, including the longest gap between readings.

    Aggregates in two stages to handle skew: first within each hour, then across the hourly
    summaries, which also provide the gaps that span hour boundaries.
    """
    series_key = ["pcr_number", "vital_type_key"]
    numeric_readings = measurements.filter("value_numeric IS NOT NULL").selectExpr(
        *series_key,
        f"{hour_start('vital_taken_time')} AS hour",
        "vital_taken_time AS time",
        "value_numeric AS value",
    )
    reading_summaries = numeric_readings.selectExpr(
        *series_key,
        "hour",
        "1L AS readings",
        *(f"time AS {stat}_time" for stat in ("first", "last")),
        *(f"value AS {stat}_value" for stat in ("first", "last", "min", "max")),
        f"{_gap_before('time', 'time', [*series_key, 'hour'])} AS gap",
    )
    hourly = _merge_interval_summaries(reading_summaries, [*series_key, "hour"])
    max_gap = f"greatest(longest_gap_seconds, {_gap_before('first_time', 'last_time', series_key)})"
    summary = _merge_interval_summaries(
        hourly.selectExpr("*", f"{max_gap} AS gap"), series_key
    )
    joined = summary.join(vital_types, "vital_type_key")
    return joined.select(
        "pcr_number", "vital_type_code", *summary.columns[len(series_key) :]
    )


def pivot_vital_sets(measurements: DataFrame, vital_types: DataFrame) -> DataFrame:
    """Pivot measurements to one row per report and timestamp, with a column per charted type.

    String aggregates force a sort-based aggregation, so repartition first to bound task size.
    """
    return (
        with_type_code(repartition_by_key(measurements, _VITAL_SET_KEY), vital_types)
        .groupBy(*_VITAL_SET_KEY)
        .agg(
            *exprs(
                *(
                    _pivot_column(code, "value_numeric", code)
                    for code in CHARTED_NUMERIC_TYPES
                ),
                *(
                    _pivot_column(code, "value_text", code)
                    for code in CHARTED_TEXT_TYPES
                ),
                "count(*) AS measurements",
                "max(last_modified) AS last_modified",
            )
        )
    )


def estimate_distributions(
    measurements: DataFrame, vital_types: DataFrame
) -> DataFrame:
    """Estimate percentiles and distinct report counts per numeric type, by month and overall."""
    month_expr = f"trunc({date_of('vital_taken_time')}, 'MONTH') AS month"
    grouping_sets = [["vital_type_code", "month"], ["vital_type_code"]]
    return (
        readings(measurements, vital_types)
        .selectExpr("*", month_expr)
        .groupingSets(grouping_sets, *grouping_sets[0])
        .agg(
            *exprs(
                "count(*) AS readings",
                f"hll_sketch_estimate({distinct_sketch('pcr_number')}) AS approx_reports",
                f"{approximate_percentiles('double(value_numeric)', DISTRIBUTION_PERCENTILES)} AS marks",
            )
        )
        .selectExpr(
            "vital_type_code",
            f"coalesce({month_of('month')}, 'ALL') AS taken_month",
            "readings",
            "approx_reports",
            *(
                f"marks[{i}] AS p{percent:02d}"
                for i, percent in enumerate(DISTRIBUTION_PERCENTILES)
            ),
        )
    )


def _pivot_column(type_code: str, value_col: str, alias: str) -> str:
    return (
        f"max(IF(vital_type_code = {literal(type_code)}, {value_col}, NULL)) AS {alias}"
    )


def _gap_before(start: str, end: str, key: list[str]) -> str:
    """Build a window expression for the seconds since the previous interval ended, per key."""
    previous_end = f"lag({end}) OVER (PARTITION BY {', '.join(key)} ORDER BY {start})"
    return seconds_between(previous_end, start)


def _merge_interval_summaries(summaries: DataFrame, key: list[str]) -> DataFrame:
    """Aggregate interval summaries into one row per key."""
    return summaries.groupBy(*key).agg(
        *exprs(
            "sum(readings) AS readings",
            "min(first_time) AS first_time",
            "min_by(first_value, first_time) AS first_value",
            "max(last_time) AS last_time",
            "max_by(last_value, last_time) AS last_value",
            "min(min_value) AS min_value",
            "max(max_value) AS max_value",
            "max(gap) AS longest_gap_seconds",
        )
    )
