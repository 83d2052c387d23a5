"""Wall-clock arithmetic on ``timestamp_ntz`` columns.

``timestampdiff``, ``date_trunc`` and ``date_format`` first convert these values to the session
time zone, which shifts timestamps that fall in a DST gap. These expressions avoid that shift.
"""

from runsheet.functions.syntax import case_when, literal


def seconds_between(start: str, end: str) -> str:
    """Return the signed difference ``end - start``, truncated to whole seconds."""
    return f"CAST({end} - {start} AS BIGINT)"


def elapsed_seconds(start: str, end: str) -> str:
    """Return whole seconds from ``start`` to ``end``, or null if ``end`` is earlier."""
    return f"IF({end} >= {start}, {seconds_between(start, end)}, NULL)"


def date_of(time: str) -> str:
    """Cast a timestamp to a date."""
    return f"CAST({time} AS DATE)"


def month_of(time: str) -> str:
    """Format a timestamp as ``yyyy-MM``."""
    return f"date_format({date_of(time)}, 'yyyy-MM')"


def month_id(time: str) -> str:
    """Return an integer month key such as 202403, or 0 for a null timestamp."""
    return f"coalesce(year({time}) * 100 + month({time}), 0)"


def day_id(time: str) -> str:
    """Return an integer date key such as 20240305, or 0 for a null timestamp."""
    return f"coalesce(year({time}) * 10000L + month({time}) * 100 + day({time}), 0)"


def day_start(time: str) -> str:
    """Truncate a timestamp to the start of the day."""
    return f"CAST({date_of(time)} AS TIMESTAMP_NTZ)"


def hour_start(time: str) -> str:
    """Truncate a timestamp to the start of the hour."""
    return f"({day_start(time)} + hour({time}) * INTERVAL 1 HOUR)"


def to_utc(time: str, zone: str) -> str:
    """Convert a local timestamp to UTC, using the earlier offset at a DST transition."""
    return f"convert_timezone({literal(zone)}, 'UTC', {time})"


def clock_status(time: str, zone: str) -> str:
    """Classify a local timestamp as 'skipped' (DST gap), 'ambiguous' (DST overlap) or 'normal'."""

    def matches_local_time(utc: str) -> str:
        return f"convert_timezone('UTC', {literal(zone)}, {utc}) = {time}"

    utc_time = to_utc(time, zone)
    next_offset_utc = (
        f"({to_utc(f'{time} + INTERVAL 24 HOURS', zone)} - INTERVAL 24 HOURS)"
    )
    cases = [
        (f"{utc_time} = {next_offset_utc}", "'normal'"),
        (f"NOT {matches_local_time(utc_time)}", "'skipped'"),
        (matches_local_time(next_offset_utc), "'ambiguous'"),
    ]
    return case_when(cases, "'normal'")
