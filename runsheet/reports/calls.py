"""Report and incident analytics: outcomes, locations and call volumes."""

from pyspark.sql import DataFrame

from runsheet.functions.syntax import exprs, case_when, literal
from runsheet.functions.text import non_blank, non_blank_code
from runsheet.functions.times import clock_status, date_of, month_of, to_utc
from runsheet.mart.incidents import Dimensions
from runsheet.mart.star import interval_seconds, with_disposition, with_service_level
from runsheet.model.mart import UNKNOWN_CODE
from runsheet.model.stage import LOCAL_TIME_ZONE, MILESTONES
from runsheet.operators.graph import connected_components
from runsheet.operators.joins import lookup_dimension, prepare_for_skew_join
from runsheet.operators.ranking import SortOrder, top_per_key
from runsheet.operators.reshape import stack, union_all
from runsheet.sources.scratch import ScratchFolder

DISPATCH_MONTH = (
    f"coalesce({month_of('unit_dispatch_time')}, 'unknown') AS dispatch_month"
)


def with_dimensions(reports: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Look up each report's four dimension keys, replacing raw text with dimension attributes."""
    units, destinations, dispositions = dimensions
    destination_columns = ("destination_code", "destination_name")
    df = reports.drop("unit_code", *destination_columns)
    df = lookup_dimension(
        df, units, ("unit_key", "unit_key"), "unit_code", "service_level"
    )
    df = lookup_dimension(
        df, destinations, ("destination_key", "destination_key"), *destination_columns
    )
    df = with_disposition(
        df,
        dispositions,
        "transport",
        "slug AS transport_slug",
        "category AS transport_category",
    )
    return with_disposition(
        df, dispositions, "unit", "slug AS unit_slug", "is_canceled"
    )


def build_incident_star(reports: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Denormalize each report for dashboards, with dimension attributes and three main intervals."""
    return with_dimensions(reports, dimensions).selectExpr(
        "pcr_number",
        "incident_number",
        f"{date_of('unit_dispatch_time')} AS dispatch_date",
        "primary_impression_code",
        "unit_code",
        "service_level",
        "destination_code",
        "destination_name",
        "transport_slug",
        "transport_category",
        "unit_slug",
        "is_canceled",
        *(
            f"{interval_seconds(name)} AS {name}_seconds"
            for name in ("response", "scene", "transport")
        ),
    )


def classify_transport_outcomes(
    reports: DataFrame, dispositions: DataFrame
) -> DataFrame:
    """Classify reports as 'canceled' if the unit was, else by transport category, else 'other'."""
    df = with_disposition(reports, dispositions, "unit", "is_canceled")
    df = with_disposition(df, dispositions, "transport", "category")
    decided_by_branches = [
        ("is_canceled", "'unit'"),
        ("category IS NOT NULL", "'transport'"),
    ]
    return df.selectExpr(
        "pcr_number",
        "IF(is_canceled, 'canceled', coalesce(category, 'other')) AS outcome",
        f"{case_when(decided_by_branches, literal('default'))} AS decided_by",
    )


def build_volume_cube(
    reports: DataFrame, units: DataFrame, dispositions: DataFrame
) -> DataFrame:
    """Cube report, distinct incident and transport counts by month, service level and reason.

    Incidents confined to one cube cell are additive and use a plain count. Only the few that span
    cells go through the distinct count, which would otherwise shuffle every report eight times.
    """
    cube_columns = ["dispatch_month", "service_level", "dispatch_reason"]
    df = with_service_level(reports, units)
    df = with_disposition(df, dispositions, "transport", "category")
    # Salt null incident keys so that unrelated cells do not skew a single window partition.
    null_key_salt = f"IF(incident IS NULL, xxhash64({', '.join(cube_columns)}), 0)"
    cell_counts = (
        df.selectExpr(
            DISPATCH_MONTH,
            "service_level",
            f"{non_blank('dispatch_reason', 'unknown')} AS dispatch_reason",
            f"{non_blank('incident_number')} AS incident",
            "category",
        )
        .groupBy(*cube_columns, "incident")
        .agg(
            *exprs(
                "count(*) AS reports", "count_if(category = 'transport') AS transports"
            )
        )
        .selectExpr(
            "*",
            f"count(*) OVER (PARTITION BY incident, {null_key_salt}) > 1 AS spans_cells",
        )
    )
    totals = cell_counts.cube(*cube_columns).agg(
        *exprs(
            "int(grouping_id()) AS total_level",
            "sum(reports) AS reports",
            "count(IF(spans_cells, NULL, incident)) "
            "+ count(DISTINCT IF(spans_cells, incident, NULL)) AS incidents",
            "sum(transports) AS transports",
        )
    )
    label_exprs = (f"coalesce({column}, 'ALL') AS {column}" for column in cube_columns)
    return totals.selectExpr(
        "total_level", *label_exprs, "reports", "incidents", "transports"
    )


def incident_rollup(reports: DataFrame) -> DataFrame:
    """Aggregate patient reports to one row per incident, including the first unit on scene."""
    df = reports.selectExpr(
        "*",
        f"{non_blank('incident_number')} AS incident",
        f"{non_blank_code('unit_code')} AS unit",
    )
    arrival_struct = "IF(unit_arrival_time IS NULL, NULL, struct(unit_arrival_time, pcr_number, unit))"
    incidents = df.filter("incident IS NOT NULL").groupBy(
        *exprs("incident AS incident_number")
    )
    return incidents.agg(
        *exprs(
            "count(*) AS reports",
            "count(DISTINCT unit) AS units",
            "min(unit_dispatch_time) AS first_dispatch",
            "min(unit_arrival_time) AS first_arrival",
            "max(unit_in_service_time) AS last_in_service",
            f"min({arrival_struct}).unit AS first_unit",
        )
    )


def group_linked_reports(*sources: DataFrame, scratch: ScratchFolder) -> DataFrame:
    """Group reports that are transitively linked by any current or past incident number.

    Runs connected components with incident numbers as nodes and renumbered reports as edges.
    Reports that were never renumbered add no edges, even when many of them share a number.
    """
    report_incident_pairs = union_all(
        df.selectExpr("pcr_number", f"{non_blank('incident_number')} AS number")
        for df in sources
    )
    reports = scratch.keep(
        report_incident_pairs.groupBy("pcr_number").agg(
            *exprs("min(number) AS home", "min(number) != max(number) AS is_renumbered")
        )
    )
    edges = report_incident_pairs.join(reports.filter("is_renumbered"), "pcr_number")
    components = connected_components(
        edges.selectExpr("home AS a", "number AS b"), scratch
    )

    report_components = lookup_dimension(
        reports.filter("home IS NOT NULL"), components, ("home", "node"), "component"
    ).selectExpr("pcr_number", "coalesce(component, home) AS component")
    groups = report_components.groupBy("component").agg(
        *exprs("min(pcr_number) AS group_id", "count(*) AS group_reports")
    )
    component_sizes = components.groupBy("component").agg(
        *exprs("count(*) AS group_numbers")
    )
    groups = groups.join(component_sizes, "component", "left").fillna(
        1, "group_numbers"
    )
    linked_reports = report_components.join(
        prepare_for_skew_join(groups), "component"
    ).drop("component")
    unnumbered_reports = reports.filter("home IS NULL").selectExpr(
        "pcr_number", "pcr_number AS id", "1L", "0L"
    )
    return linked_reports.union(unnumbered_reports)


def get_top_impressions(reports: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the top N primary impressions per postal code, with their share of its total."""
    impression_counts = (
        reports.selectExpr(
            f"{non_blank('scene_postal_code', UNKNOWN_CODE)} AS postal_code",
            f"{non_blank_code('primary_impression_code')} AS impression_code",
        )
        .filter("impression_code IS NOT NULL")
        .groupBy("postal_code", "impression_code")
        .agg(*exprs("count(*) AS reports"))
    )
    ordering = [SortOrder("reports", descending=True), SortOrder("impression_code")]
    top_impressions = top_per_key(
        impression_counts, ["postal_code"], ordering, top_n, "impression_rank"
    )
    totals = impression_counts.groupBy("postal_code").agg(
        *exprs("sum(reports) AS total")
    )
    return top_impressions.join(totals, "postal_code").selectExpr(
        "postal_code",
        "impression_rank",
        "impression_code",
        "reports",
        "reports / total AS share",
    )


def convert_milestones_to_utc(
    reports: DataFrame, time_zone: str = LOCAL_TIME_ZONE
) -> DataFrame:
    """Convert recorded milestones to UTC, flagging times that DST makes ambiguous or skips."""
    projections = [(literal(milestone), milestone) for milestone in MILESTONES]
    milestone_times = stack(
        reports, ["pcr_number"], ["milestone", "local_time"], projections
    )
    return milestone_times.filter("local_time IS NOT NULL").selectExpr(
        "*",
        f"{to_utc('local_time', time_zone)} AS utc_time",
        f"{clock_status('local_time', time_zone)} AS clock_status",
    )
