"""Compute inserts and updates for each dimension from staged rows.

Dimensions are built from all staged rows, including superseded versions. Each function reduces
the staged data to one row per member before joining, and adds the unknown member if missing.
With ``corrected``, a blank code is ignored; otherwise it becomes the member ``''``.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runsheet.functions.syntax import exprs, case_when, literal, is_in
from runsheet.functions.text import (
    list_items,
    non_blank,
    non_blank_code,
    normalize_code,
    slug,
)
from runsheet.model import seeds
from runsheet.model.mart import (
    DIM_DISPOSITION,
    DIM_VITAL_TYPE,
    DISPOSITION_ROLES,
    UNKNOWN_CODE,
    UNKNOWN_NAME,
)
from runsheet.operators.merge import IS_UPDATE, insert_missing, upsert, upsert_coalesce
from runsheet.operators.reshape import stack
from runsheet.sources.literals import create_literal_df

UNKNOWN = literal(UNKNOWN_CODE)

# Service level is derived from the unit code: check the two listed units, then the first letter.
ALS_UNITS = ("EMS1", "EMS10")
LEVEL_BY_PREFIX = {"P": "ALS", "A": "BLS"}


def service_level(code: str) -> str:
    """Build a SQL expression that derives the service level from a normalized unit code."""
    prefix_cases = [
        (f"startswith({code}, {literal(prefix)})", literal(level))
        for prefix, level in LEVEL_BY_PREFIX.items()
    ]
    return case_when(
        [(is_in(code, ALS_UNITS), "'ALS'"), *prefix_cases], literal(UNKNOWN_NAME)
    )


def unit_changes(
    incidents: DataFrame, target: DataFrame, *, corrected: bool = False
) -> DataFrame:
    """Return new units, and staged units whose stored and derived service levels differ."""
    code = non_blank_code("unit_code") if corrected else normalize_code("unit_code")
    codes = incidents.selectExpr(f"{code} AS unit_code").distinct()
    staged = codes.selectExpr(
        "unit_code", f"{service_level('unit_code')} AS service_level"
    )
    return _named_member_changes(staged, target)


def destination_changes(
    incidents: DataFrame,
    target: DataFrame,
    *,
    corrected: bool = False,
    day_by_day: bool = False,
) -> DataFrame:
    """Return new and renamed facilities, using the maximum name per facility in the batch.

    ``day_by_day`` treats each export date as a batch, so the latest date with a name is used.
    """
    code = (
        non_blank_code("destination_code")
        if corrected
        else normalize_code("destination_code")
    )
    select_exprs = [
        f"{code} AS destination_code",
        f"{non_blank('destination_name')} AS destination_name",
    ]
    if not day_by_day:
        return _named_member_changes(
            incidents.selectExpr(*select_exprs).distinct(), target
        )
    daily_names = incidents.selectExpr(*select_exprs, "export_date").distinct()
    latest_expr = (
        "max(struct(destination_name IS NOT NULL, export_date, destination_name))"
    )
    staged = daily_names.groupBy("destination_code").agg(
        *exprs(f"{latest_expr}.destination_name AS destination_name")
    )
    return _named_member_changes(staged, target)


def disposition_changes(incidents: DataFrame, target: DataFrame) -> DataFrame:
    """Return inserts for labels that are new to their role, with defaults pending curation."""
    key = DIM_DISPOSITION.key
    role_exprs = [
        (literal(role), non_blank(f"{role}_disposition")) for role in DISPOSITION_ROLES
    ]
    labels = stack(incidents, [], key, role_exprs).filter("label_raw IS NOT NULL")
    unknown_rows = [(role, UNKNOWN_CODE) for role in DISPOSITION_ROLES]
    members = labels.union(
        create_literal_df(target.sparkSession, DIM_DISPOSITION.pick(*key), unknown_rows)
    )
    uncurated = members.distinct().selectExpr(
        *key,
        f"IF(label_raw = {UNKNOWN}, 'unknown', {slug('label_raw')}) AS slug",
        "'other' AS category",
    )
    return insert_missing(target, uncurated, key)


def curated_disposition_changes(target: DataFrame) -> DataFrame:
    """Return inserts for the seed labels missing from the dimension."""
    fields = DIM_DISPOSITION.pick(*seeds.Disposition._fields)
    curated = create_literal_df(target.sparkSession, fields, seeds.DISPOSITIONS)
    return insert_missing(target, curated, DIM_DISPOSITION.key)


def vital_type_changes(target: DataFrame, *, keep_edits: bool = False) -> DataFrame:
    """Return changes that insert missing standard measurement types and reset edited ones.

    ``keep_edits`` skips the reset. Locally defined types are always preserved.
    """
    fields = DIM_VITAL_TYPE.pick(*seeds.VitalType._fields)
    standard_types = create_literal_df(target.sparkSession, fields, seeds.VITAL_TYPES)
    return (insert_missing if keep_edits else upsert)(
        target, standard_types, DIM_VITAL_TYPE.key
    )


def coded_member_changes(
    staged: DataFrame, target: DataFrame, code: str, name: str
) -> DataFrame:
    """Return new and renamed members of a code list, such as procedures or medications."""
    members = staged.selectExpr(
        f"{non_blank_code(code)} AS {code}", f"{non_blank(name)} AS {name}"
    )
    return _named_member_changes(members.distinct(), target)


def location_changes(reports: DataFrame, target: DataFrame) -> DataFrame:
    """Return inserts for the scene postal codes missing from the dimension."""
    codes = reports.selectExpr(f"{non_blank('scene_postal_code')} AS postal_code")
    return insert_missing(
        target, _with_unknown_member(codes).distinct(), ["postal_code"]
    )


def provider_changes(
    incidents: DataFrame, procedures: DataFrame, target: DataFrame
) -> DataFrame:
    """Return upserts for new crew members and those found in an export before ``first_seen``."""
    incident_crew = incidents.selectExpr(
        f"explode({list_items('crew_member_id_list')}) AS crew_member_id", "export_date"
    )
    procedure_crew = procedures.selectExpr(non_blank("crew_member_id"), "export_date")
    members = (
        _with_unknown_member(incident_crew.union(procedure_crew))
        .groupBy("crew_member_id")
        .agg(*exprs("min(export_date) AS first_seen"))
    )
    update_exprs = {"first_seen": "least(old.first_seen, new.first_seen)"}
    return upsert(target, members, ["crew_member_id"], values=update_exprs)


def _with_unknown_member(members: DataFrame) -> DataFrame:
    """Drop rows with a null code (the first column) and append the unknown member."""
    code = members.columns[0]
    unknown_member = members.sparkSession.sql(f"SELECT {UNKNOWN} AS {code}")
    return members.filter(f"{code} IS NOT NULL").unionByName(
        unknown_member, allowMissingColumns=True
    )


def _named_member_changes(staged: DataFrame, target: DataFrame) -> DataFrame:
    """Upsert ``(code, name)`` rows using the maximum name per code. Nulls never overwrite names."""
    code, name = staged.columns
    members = (
        _with_unknown_member(staged).groupBy(code).agg(*exprs(f"max({name}) AS {name}"))
    )
    default_name = (
        f"IF({code} = {UNKNOWN} AND NOT {IS_UPDATE}, {literal(UNKNOWN_NAME)}, NULL)"
    )
    changes = upsert_coalesce(target, members, [code])
    return changes.withColumn(name, F.expr(f"coalesce({name}, {default_name})"))
