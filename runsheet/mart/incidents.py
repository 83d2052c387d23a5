"""Deduplicate reports, resolve their dimension keys and merge them into the report fact table.

The legacy rules have quirks that existing marts depend on: an undated version takes precedence
over dated ones and is never replaced, the incident number is fixed at first insert, and
destinations and labels are looked up untrimmed. ``corrected=True`` removes these quirks.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runsheet.functions.syntax import literal
from runsheet.functions.text import non_blank, non_blank_code, normalize_code
from runsheet.model.mart import FACT_INCIDENT, UNKNOWN_CODE
from runsheet.model.stage import REPORT_CONTENT
from runsheet.operators.joins import lookup_dimension
from runsheet.operators.merge import IS_UPDATE, upsert_newer
from runsheet.operators.ranking import SortOrder, first_per_key
from runsheet.operators.reshape import stack

# Break ties between versions by content so that results do not depend on row order.
CONTENT_ORDERING = tuple(SortOrder(column) for column in REPORT_CONTENT)


class Dimensions(NamedTuple):
    """The three dimensions that a report references."""

    units: DataFrame
    destinations: DataFrame
    dispositions: DataFrame


class DimensionRole(NamedTuple):
    """The source column and dimension lookup for one of a report's four foreign keys."""

    key: str
    text: str
    shown_as: str
    dimension: str
    member_key: str
    member_text: str
    source_type: str | None = None


_UNITS = ("units", "unit_key", "unit_code")
_FACILITIES = ("destinations", "destination_key", "destination_code")
_LABELS = ("dispositions", "disposition_key", "label_raw")
UNIT = DimensionRole("unit_key", "unit_code", "unit_member", *_UNITS)
ROLES = (
    UNIT,
    DimensionRole(
        "destination_key", "destination_code", "destination_member", *_FACILITIES
    ),
    DimensionRole(
        "transport_disp_key",
        "transport_disposition",
        "transport_member",
        *_LABELS,
        "transport",
    ),
    DimensionRole(
        "unit_disp_key", "unit_disposition", "unit_disp_member", *_LABELS, "unit"
    ),
)


def get_latest_versions(
    incidents: DataFrame,
    *,
    corrected: bool = False,
    per: Sequence[str] = ("pcr_number",),
) -> DataFrame:
    """Return the latest staged version of each report."""
    latest_first = SortOrder(
        "last_modified", descending=True, nulls_first=not corrected
    )
    return first_per_key(incidents, per, [latest_first, *CONTENT_ORDERING])


def resolve_keys(
    reports: DataFrame, dimensions: Dimensions, *, corrected: bool = False
) -> DataFrame:
    """Add the four dimension keys. Unmatched values get the unknown member's key.

    Under the legacy rules, an unmatched label gets a null key instead.
    """
    for role in ROLES:
        members = getattr(dimensions, role.dimension)
        if role.source_type:
            members = members.filter(f"source_type = {literal(role.source_type)}")
        join_keys = (_lookup_key(role, corrected), role.member_text)
        reports = lookup_dimension(
            reports, members, join_keys, f"{role.member_key} AS {role.key}"
        )
        if corrected or not role.source_type:
            unknown_member = members.filter(
                f"{role.member_text} = {literal(UNKNOWN_CODE)}"
            )
            fallback_key = unknown_member.select(role.member_key).scalar()
            reports = reports.withColumn(role.key, F.coalesce(role.key, fallback_key))
    return reports


def incident_changes(
    incidents: DataFrame,
    target: DataFrame,
    dimensions: Dimensions,
    *,
    corrected: bool = False,
) -> DataFrame:
    """Return the reports that one batch inserts or updates, resolving keys only for those rows."""
    changes = upsert_newer(
        target,
        get_latest_versions(incidents, corrected=corrected),
        FACT_INCIDENT.key,
        insert_only=() if corrected else ("incident_number",),
        undated_is_oldest=corrected,
    )
    return resolve_keys(changes, dimensions, corrected=corrected)


def count_reports(incidents: DataFrame) -> DataFrame:
    """Return a batch's load log counts: total rows, dropped rows (always 0), distinct reports."""
    return incidents.selectExpr("count(*)", "0L", "count(DISTINCT pcr_number)")


def backlog_changes(
    incidents: DataFrame, target: DataFrame, dimensions: Dimensions
) -> DataFrame:
    """Compute in one pass the net changes of loading each export date in order under legacy rules.

    After deduplicating per day, each report keeps its latest dated version, from the earliest
    export that contains it. The exception is a new report whose first daily version is undated,
    since that is never replaced. Each report's window partition has at most one row per export
    date, however often the report was staged.
    """
    daily_versions = get_latest_versions(incidents, per=("pcr_number", "export_date"))
    existing_keys = target.selectExpr("pcr_number", "true AS is_stored")
    window = "OVER (PARTITION BY pcr_number ORDER BY export_date)"
    is_first_insert = f"is_stored IS NULL AND export_date = first(export_date) {window}"
    history = daily_versions.join(existing_keys, "pcr_number", "left").withColumns(
        {
            "incident_number": F.expr(f"first(incident_number) {window}"),
            "is_frozen": F.expr(f"{is_first_insert} AND last_modified IS NULL"),
        }
    )
    ordering = [
        SortOrder("is_frozen", descending=True),
        SortOrder("last_modified", descending=True),
        SortOrder("export_date"),
    ]
    final_versions = first_per_key(history, FACT_INCIDENT.key, ordering).drop(
        "is_stored", "is_frozen"
    )
    changes = upsert_newer(
        target, final_versions, FACT_INCIDENT.key, insert_only=("incident_number",)
    )
    return resolve_keys(changes, dimensions)


def rekey_reports(fact: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Return updates for reports that now resolve to different keys, with old keys in ``old_*``."""
    unresolved = fact.withColumnsRenamed(
        {role.key: f"old_{role.key}" for role in ROLES}
    )
    resolved = resolve_keys(unresolved, dimensions, corrected=True)
    any_key_changed = " OR ".join(
        f"NOT (old_{role.key} <=> {role.key})" for role in ROLES
    )
    return resolved.filter(any_key_changed).selectExpr("*", f"true AS {IS_UPDATE}")


def changed_keys(rekeyed: DataFrame) -> DataFrame:
    """Return one row per report and key changed by ``rekey_reports``."""
    role_exprs = [(literal(role.key), f"old_{role.key}", role.key) for role in ROLES]
    keys = stack(
        rekeyed, ["pcr_number"], ["key_column", "old_key", "new_key"], role_exprs
    )
    return keys.filter("NOT (old_key <=> new_key)")


def with_member_names(fact: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Replace surrogate keys with member codes or labels so facts can be compared across marts."""
    for role in ROLES:
        members = getattr(dimensions, role.dimension)
        name_expr = f"{role.member_text} AS {role.shown_as}"
        fact = lookup_dimension(fact, members, (role.key, role.member_key), name_expr)
    name_columns = {role.key: role.shown_as for role in ROLES}
    return fact.selectExpr(
        *(name_columns.get(column, column) for column in FACT_INCIDENT.columns)
    )


def _lookup_key(role: DimensionRole, corrected: bool) -> str:
    if corrected:
        return non_blank(role.text) if role.source_type else non_blank_code(role.text)
    return normalize_code(role.text) if role == UNIT else role.text
