"""Time series operators that scale to keys with any number of rows.

A window partitioned only by key sends all of a key's rows to one task. These operators split each
key's timeline into day or hour buckets, process the buckets in parallel, and exchange only the data
that crosses a bucket boundary.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from runsheet.functions.syntax import exprs
from runsheet.functions.times import day_start, hour_start, seconds_between
from runsheet.operators.reshape import stack


class Period(NamedTuple):
    """A fixed-length time bucket, defined by a truncation function and a duration."""

    start_of: Callable[[str], str]
    seconds: int


DAY = Period(day_start, 86_400)
HOUR = Period(hour_start, 3_600)

_EPOCH = "TIMESTAMP_NTZ'1970-01-01'"
# At this bucket size, a quarter of all observations are within the tolerance of a bucket boundary.
_TOLERANCES_PER_BUCKET = 8


def get_previous_times(df: DataFrame, key: Sequence[str], time: str) -> DataFrame:
    """Return each distinct ``time`` per key with its ``previous_time``, omitting the earliest."""
    keys = ", ".join(key)
    timestamps = df.filter(f"{time} IS NOT NULL").select(*key, time).distinct()
    hour_window = f"OVER (PARTITION BY {keys}, {hour_start(time)} ORDER BY {time})"
    within_hours = timestamps.selectExpr(
        "*", f"lag({time}) {hour_window} AS previous_time"
    )
    hour_bounds = timestamps.groupBy(*key, *exprs(hour_start(time))).agg(
        *exprs(f"min({time}) AS opening", f"max({time}) AS closing")
    )
    across_hours = hour_bounds.selectExpr(
        *key, "opening", f"lag(closing) OVER (PARTITION BY {keys} ORDER BY opening)"
    )
    return within_hours.union(across_hours).filter("previous_time IS NOT NULL")


def asof_join_nearest(
    events: DataFrame,
    observations: DataFrame,
    key: Sequence[str],
    tolerance_seconds: int,
) -> DataFrame:
    """Run a backward and forward as-of join with a single shuffle and no candidate pairs.

    Both inputs need the ``key`` and ``time`` columns; observations also need ``value``. Each event
    gets the structs ``before`` (the latest observation at or before it) and ``after`` (the
    earliest after it), which are null if outside the tolerance. Observations near a bucket
    boundary are replicated into the adjacent bucket.
    """
    tolerance = f"INTERVAL {tolerance_seconds} SECONDS"
    bucket_seconds = max(_TOLERANCES_PER_BUCKET * tolerance_seconds, HOUR.seconds)

    def to_bucket(time: str) -> str:
        return f"floor({seconds_between(_EPOCH, time)} / {bucket_seconds})"

    buckets = f"sequence({to_bucket(f'time - {tolerance}')}, {to_bucket(f'time + {tolerance}')})"
    bucketed_obs = observations.selectExpr(
        *key, "time", "struct(time, value) AS _seen", f"explode({buckets}) AS _piece"
    )
    bucketed_events = events.selectExpr("*", f"{to_bucket('time')} AS _piece")
    nearest = (
        f"last(_seen, true) OVER (PARTITION BY {', '.join(key)}, _piece "
        f"ORDER BY time {direction}, _seen IS NULL {direction} ROWS UNBOUNDED PRECEDING) AS {side}"
        for side, direction in (("before", "ASC"), ("after", "DESC"))
    )
    matched = bucketed_events.unionByName(
        bucketed_obs, allowMissingColumns=True
    ).selectExpr("*", *nearest)
    return matched.filter("_seen IS NULL").selectExpr(
        *events.columns,
        *(
            f"IF(abs({s}.time - time) <= {tolerance}, {s}, NULL) AS {s}"
            for s in ("before", "after")
        ),
    )


def count_open_intervals(
    intervals: DataFrame, key: Sequence[str], period: Period
) -> DataFrame:
    """Count concurrent ``[opens, closes)`` intervals using a sweep line within each period.

    Returns one row per key, ``period_start`` and ``moment`` at which an interval enters or leaves
    the period. ``open`` is the number of active intervals from that moment, and ``lasts`` is the
    time until the next moment. ``entered`` counts the intervals entering at that moment, and
    ``started`` counts those that began then rather than carrying over from the previous period.
    """
    length = f"INTERVAL {period.seconds} SECONDS"
    first_period = period.start_of("opens")
    last_step = f"CAST(closes - {first_period} AS BIGINT) DIV {period.seconds}"
    segments = (
        intervals.selectExpr("*", f"explode(sequence(0L, {last_step})) AS _step")
        .selectExpr(
            *key,
            "opens",
            "closes",
            f"{first_period} + _step * {length} AS period_start",
        )
        .filter("period_start < closes")
    )
    endpoints = stack(
        segments,
        [*key, "period_start"],
        ["moment", "change", "is_start"],
        [
            ("greatest(opens, period_start)", "1", "opens >= period_start"),
            (f"least(closes, period_start + {length})", "-1", "false"),
        ],
    )
    deltas = endpoints.groupBy(*key, "period_start", "moment").agg(
        *exprs(
            "sum(change) AS change",
            "count_if(change > 0) AS entered",
            "count_if(is_start) AS started",
        )
    )
    period_window = (
        f"OVER (PARTITION BY {', '.join([*key, 'period_start'])} ORDER BY moment)"
    )
    return deltas.selectExpr(
        "* EXCEPT (change)",
        f"sum(change) {period_window} AS open",
        f"lead(moment) {period_window} - moment AS lasts",
    )
