"""Streaming jobs that incrementally update data quality flags and summaries."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DoubleType

from runsheet.functions.syntax import exprs, case_when
from runsheet.functions.times import date_of
from runsheet.mart.star import interval_seconds
from runsheet.model.mart import FACT_INCIDENT
from runsheet.model.stage import (
    EXPORT_DATE,
    INCIDENTS_STG,
    LAST_MODIFIED,
    PCR_NUMBER,
    REPORT_CONTENT,
)
from runsheet.model.table import DATE, LONG, TEXT, Field, Table
from runsheet.operators.merge import upsert, upsert_best
from runsheet.operators.ranking import SortOrder
from runsheet.operators.reshape import conform_to_schema, union_all
from runsheet.quality.findings import find_chronology_violations
from runsheet.sources.scratch import ScratchFolder
from runsheet.sources.table_folder import Load
from runsheet.sources.warehouse import Warehouse
from runsheet.streaming.batches import StreamConfig
from runsheet.streaming.loading import VERSION_AND_EXPORT_ORDER

CHRONOLOGY_FLAGS = Table(
    "live",
    "chronology_flags",
    (
        PCR_NUMBER,
        LAST_MODIFIED,
        Field("milestone", TEXT, "The milestone that is too early"),
        Field("previous_milestone", TEXT, "The milestone that it should follow"),
        Field("seconds_early", LONG, "By how much"),
    ),
    key=(
        "pcr_number",
        "last_modified",
        "milestone",
        "previous_milestone",
        "seconds_early",
    ),
    date_column="last_modified",
)

# Versions that tie through the arrival time yield the same aggregates, so omit later columns.
_TIEBREAK_COLUMNS = REPORT_CONTENT[: REPORT_CONTENT.index("unit_arrival_time") + 1]
CURRENT_VERSIONS = Table(
    "live",
    "current_versions",
    (PCR_NUMBER, LAST_MODIFIED, EXPORT_DATE, *INCIDENTS_STG.pick(*_TIEBREAK_COLUMNS)),
    key=("pcr_number",),
    date_column="unit_dispatch_time",
)
DAILY_VOLUME = Table(
    "live",
    "daily_volume",
    (
        Field("dispatch_date", DATE, "Day of dispatch"),
        Field("reports", LONG, "Reports whose current version falls on that day"),
        Field("timed_reports", LONG, "Those with a response time"),
        Field("response_seconds", LONG, "The sum of their response times"),
        Field(
            "mean_response_seconds", DoubleType(), "The mean of their response times"
        ),
    ),
)

FEED_ARRIVALS = Table(
    "live",
    "feed_arrivals",
    (
        PCR_NUMBER,
        Field("staged_sets", LONG, "Vital sets that have arrived"),
        Field("first_vitals_date", DATE, "Earliest export with a vital set"),
        Field("first_report_date", DATE, "Earliest export with the report"),
        Field("first_date", DATE, "The earlier of the two"),
    ),
    key=("pcr_number",),
    date_column="first_date",
)
ORPHAN_VITALS = Table(
    "live",
    "orphan_vitals",
    (
        *FEED_ARRIVALS.fields[:-1],
        Field("status", TEXT, "Whether the report is missing or late"),
    ),
    key=("pcr_number",),
    date_column="first_vitals_date",
)


def flag_chronology(
    warehouse: Warehouse, incidents: DataFrame, run: StreamConfig
) -> StreamingQuery:
    """Append deduplicated chronology flags for incoming report versions."""

    def process_batch(batch_df: DataFrame, _: Load) -> None:
        violations_df = find_chronology_violations(
            batch_df, keep=["pcr_number", "last_modified"]
        )
        flags_df = conform_to_schema(violations_df, CHRONOLOGY_FLAGS.fields)
        stored_df = warehouse.read_overlap(CHRONOLOGY_FLAGS, flags_df)
        warehouse.merge(CHRONOLOGY_FLAGS, flags_df.subtract(stored_df))

    return run.start(incidents, process_batch)


def track_daily_volume(
    warehouse: Warehouse, incidents: DataFrame, run: StreamConfig
) -> StreamingQuery:
    """Update daily counts by adding each latest version and retracting the one it supersedes.

    The summary is written before the versions, so a replayed batch computes the same deltas.
    """

    def process_batch(batch_df: DataFrame, load: Load) -> None:
        stored_df = warehouse.read_overlap(CURRENT_VERSIONS, batch_df)
        versions_df = conform_to_schema(batch_df, CURRENT_VERSIONS.fields)
        order = (*VERSION_AND_EXPORT_ORDER, *map(SortOrder, _TIEBREAK_COLUMNS))
        with ScratchFolder(warehouse.spark) as scratch:
            upserts_df = scratch.keep(
                upsert_best(stored_df, versions_df, CURRENT_VERSIONS.key, order)
            )
            superseded_df = stored_df.join(upserts_df, "pcr_number", "left_semi")
            summary_df = _apply_volume_deltas(
                warehouse.read(DAILY_VOLUME), upserts_df, superseded_df
            )
            warehouse.overwrite(DAILY_VOLUME, summary_df, load)
            warehouse.merge(CURRENT_VERSIONS, upserts_df, load)

    return run.start(incidents, process_batch)


def track_orphan_vitals(
    warehouse: Warehouse, vitals: DataFrame, incidents: DataFrame, run: StreamConfig
) -> StreamingQuery:
    """Track vital sets whose report is missing or was exported after them.

    Both feeds update one running total per report number, so arrival order does not matter. Only
    the keys in a batch are re-evaluated, and the orphan table is written before their totals.
    """
    vital_sets_df = vitals.selectExpr(
        "pcr_number", "export_date", "true AS is_vital_set"
    )
    reports_df = incidents.selectExpr(
        "pcr_number", "export_date", "false AS is_vital_set"
    )

    def process_batch(batch_df: DataFrame, load: Load) -> None:
        stored_df = warehouse.read_overlap(FEED_ARRIVALS, batch_df)
        with ScratchFolder(warehouse.spark) as scratch:
            changes_df = scratch.keep(_upsert_feed_arrivals(stored_df, batch_df))
            flagged_df = _filter_missing_or_late(changes_df)
            stored_reports_df = warehouse.read_overlap(FACT_INCIDENT, flagged_df)
            orphans_df = flagged_df.join(stored_reports_df, "pcr_number", "left_anti")
            warehouse.replace_groups(
                ORPHAN_VITALS, changes_df.select("pcr_number"), orphans_df, load
            )
            warehouse.merge(FEED_ARRIVALS, changes_df, load)

    return run.start(
        vital_sets_df.union(reports_df).filter("pcr_number IS NOT NULL"), process_batch
    )


def _apply_volume_deltas(
    summary_df: DataFrame, added_df: DataFrame, retracted_df: DataFrame
) -> DataFrame:
    response_expr = interval_seconds("response")
    delta_dfs = (
        versions_df.filter("unit_dispatch_time IS NOT NULL").selectExpr(
            f"{date_of('unit_dispatch_time')} AS dispatch_date",
            f"{sign} AS reports",
            f"IF({response_expr} IS NULL, 0, {sign}) AS timed_reports",
            f"{sign} * coalesce({response_expr}, 0) AS response_seconds",
        )
        for versions_df, sign in ((added_df, 1), (retracted_df, -1))
    )
    sum_columns = ("reports", "timed_reports", "response_seconds")
    return (
        union_all([summary_df.select("dispatch_date", *sum_columns), *delta_dfs])
        .groupBy("dispatch_date")
        .agg(*exprs(*(f"sum({column}) AS {column}" for column in sum_columns)))
        .filter("reports > 0")
        .selectExpr(
            "*", "try_divide(response_seconds, timed_reports) AS mean_response_seconds"
        )
    )


def _upsert_feed_arrivals(stored_df: DataFrame, batch_df: DataFrame) -> DataFrame:
    arrivals_df = batch_df.groupBy("pcr_number").agg(
        *exprs(
            "count_if(is_vital_set) AS staged_sets",
            "min(IF(is_vital_set, export_date, NULL)) AS first_vitals_date",
            "min(IF(is_vital_set, NULL, export_date)) AS first_report_date",
            "min(export_date) AS first_date",
        )
    )
    date_columns = ("first_vitals_date", "first_report_date", "first_date")
    update_exprs = {name: f"least(old.{name}, new.{name})" for name in date_columns}
    update_exprs["staged_sets"] = "old.staged_sets + new.staged_sets"
    return upsert(stored_df, arrivals_df, FEED_ARRIVALS.key, values=update_exprs)


def _filter_missing_or_late(changes_df: DataFrame) -> DataFrame:
    status_expr = case_when(
        [
            ("first_report_date IS NULL", "'missing'"),
            ("first_report_date > first_vitals_date", "'late'"),
        ]
    )
    return changes_df.selectExpr("*", f"{status_expr} AS status").filter(
        "status IS NOT NULL"
    )
