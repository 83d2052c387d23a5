"""Chronological event timeline of each report, for case review."""

from pyspark.sql import DataFrame

from runsheet.functions.syntax import exprs, literal
from runsheet.functions.times import date_of, seconds_between
from runsheet.mart.treatments import MEDICATIONS, PROCEDURES
from runsheet.model.stage import MILESTONES
from runsheet.operators.reshape import stack
from runsheet.sources.scratch import ScratchFolder

# Event type by step index. This order breaks ties between events with the same timestamp.
_STEPS = (*["milestone"] * len(MILESTONES), "vitals", "procedure", "medication")
_IS_MILESTONE = f"step < {len(MILESTONES)}"


def build_care_timeline(
    reports: DataFrame,
    measurements: DataFrame,
    procedures: DataFrame,
    medications: DataFrame,
    scratch: ScratchFolder,
) -> DataFrame:
    """Assign a sequence number and call ``phase`` to each event of every stored report.

    To limit skew, events are numbered per (report, day) partition and then offset by aggregates
    over the preceding days, so a very large report is distributed across tasks.
    """
    events = _build_events(reports, measurements, procedures, medications)
    events = scratch.keep(events.selectExpr("*", f"{date_of('event_time')} AS day"))
    daily_summary = events.groupBy("pcr_number", "day").agg(
        *exprs(
            "count(*) AS size",
            "max(event_time) AS last_time",
            f"max(IF({_IS_MILESTONE}, struct(event_time, step, item), NULL)).item AS last_phase",
        )
    )
    prior_days_window = (
        "OVER (PARTITION BY pcr_number ORDER BY day "
        "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    daily_offsets = daily_summary.join(reports, "pcr_number", "left_semi").selectExpr(
        "pcr_number",
        "day",
        f"coalesce(sum(size) {prior_days_window}, 0) AS events_before",
        f"max(last_time) {prior_days_window} AS time_before",
        f"last(last_phase, true) {prior_days_window} AS phase_before",
    )

    day_window = "OVER (PARTITION BY pcr_number, day ORDER BY event_time, step, item)"
    previous_time = f"coalesce(lag(event_time) {day_window}, time_before)"
    return events.join(daily_offsets, ["pcr_number", "day"]).selectExpr(
        "pcr_number",
        f"events_before + row_number() {day_window} AS event_no",
        "event_time",
        f"array({', '.join(map(literal, _STEPS))})[step] AS event_type",
        "item",
        f"coalesce(last(IF({_IS_MILESTONE}, item, NULL), true) {day_window}, phase_before) AS phase",
        f"{seconds_between(previous_time, 'event_time')} AS seconds_since_previous",
    )


def _build_events(
    reports: DataFrame,
    measurements: DataFrame,
    procedures: DataFrame,
    medications: DataFrame,
) -> DataFrame:
    """Union milestones, vital sets, procedures and medications into one event DataFrame.

    Only treatment key columns are selected, so ``distinct`` deduplicates without ranking versions.
    """
    milestone_exprs = [
        (name, str(step), literal(name)) for step, name in enumerate(MILESTONES)
    ]
    milestones = stack(
        reports, ["pcr_number"], ["event_time", "step", "item"], milestone_exprs
    )
    step_by_type = {name: str(step) for step, name in enumerate(_STEPS)}
    care_events = measurements.selectExpr(
        "pcr_number", "vital_taken_time", step_by_type["vitals"], "'set'"
    )
    for name, staged, spec in (
        ("procedure", procedures, PROCEDURES),
        ("medication", medications, MEDICATIONS),
    ):
        key_exprs = ("pcr_number", spec.time, step_by_type[name], spec.member_code)
        care_events = care_events.union(
            staged.filter(spec.is_keyed).selectExpr(*key_exprs)
        )
    return milestones.filter("event_time IS NOT NULL").union(care_events.distinct())
