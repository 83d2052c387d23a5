"""Explode the delimited list columns in exports into rows."""

from pyspark.sql import DataFrame

from runsheet.functions.text import list_items, non_blank, split_list
from runsheet.mart.incidents import get_latest_versions
from runsheet.mart.treatments import PROCEDURES, get_latest_treatments
from runsheet.mart.vitals import HAS_VITAL_SET_KEY
from runsheet.operators.reshape import explode_list

COMPLICATION_DELIMITERS = "|;,"


def get_report_crews(
    incidents: DataFrame, *extra_columns: str, corrected: bool = False
) -> DataFrame:
    """Return each report's latest version with ``crew``, its distinct ids in first-seen order."""
    crew_expr = f"array_distinct({list_items('crew_member_id_list')}) AS crew"
    latest_versions = get_latest_versions(incidents, corrected=corrected)
    return latest_versions.selectExpr(
        "pcr_number", crew_expr, "last_modified", *extra_columns
    )


def explode_crew_members(crews: DataFrame) -> DataFrame:
    """Return one row per report and crew member."""
    members = crews.selectExpr("*", "posexplode(crew) AS (place, crew_member_id)")
    return members.selectExpr(
        "pcr_number", "crew_member_id", "place + 1 AS crew_position", "last_modified"
    )


def explode_complications(procedures: DataFrame) -> DataFrame:
    """Return one row per complication listed in the latest version of each staged procedure."""
    return explode_list(
        get_latest_treatments(procedures, PROCEDURES),
        ["pcr_number", "procedure_code", "procedure_time"],
        "complication_list",
        "complication",
        COMPLICATION_DELIMITERS,
    )


def coma_qualifiers(vitals: DataFrame) -> DataFrame:
    """Return one row per report, measurement time and distinct coma-scale qualifier."""
    key_columns = ["pcr_number", "vital_taken_time"]
    qualifiers = explode_list(
        vitals.filter(HAS_VITAL_SET_KEY), key_columns, "gcs_qualifier_list", "qualifier"
    )
    return qualifiers.drop("item_position").distinct()


def pair_impressions(reports: DataFrame) -> DataFrame:
    """Pair secondary impression codes with their descriptions by list position."""
    codes, descriptions = (
        split_list(f"coalesce(secondary_impression_{field}_list, '')")
        for field in ("code", "desc")
    )
    lists = reports.selectExpr(
        "pcr_number", f"{codes} AS code", f"{descriptions} AS description"
    )
    pairs = lists.selectExpr(
        "pcr_number", "posexplode(arrays_zip(code, description)) AS (n, pair)"
    )
    return pairs.selectExpr(
        "pcr_number",
        "n + 1 AS item_position",
        f"{non_blank('pair.code')} AS impression_code",
        f"{non_blank('pair.description')} AS impression_desc",
    ).filter("impression_code IS NOT NULL OR impression_desc IS NOT NULL")
