"""Procedure and medication facts, deduplicated to the latest version per report, code and time."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runsheet.functions.text import non_blank_code, salted_hash, yes_no
from runsheet.model.mart import (
    DIM_MEDICATION,
    DIM_PROCEDURE,
    FACT_MEDICATION,
    FACT_PROCEDURE,
    UNKNOWN_CODE,
)
from runsheet.model.stage import MEDICATIONS_STG, PROCEDURES_STG, exported_fields
from runsheet.model.table import BOOLEAN, Table
from runsheet.operators.joins import lookup_dimension
from runsheet.operators.merge import upsert_newer
from runsheet.operators.ranking import SortOrder, first_per_key


@dataclass(frozen=True)
class TreatmentSpec:
    """A treatment type's staging, dimension and fact tables and its code, name and time columns."""

    stage: Table
    dimension: Table
    fact: Table
    code: str
    name: str
    time: str

    @property
    def is_keyed(self) -> str:
        """SQL predicate that checks a staged row has a report number and a timestamp."""
        return f"pcr_number IS NOT NULL AND {self.time} IS NOT NULL"

    @property
    def member_code(self) -> str:
        """SQL expression for the normalized code that joins a staged row to the dimension."""
        return non_blank_code(self.code, UNKNOWN_CODE)


PROCEDURES = TreatmentSpec(
    PROCEDURES_STG,
    DIM_PROCEDURE,
    FACT_PROCEDURE,
    code="procedure_code",
    name="procedure_description",
    time="procedure_time",
)
MEDICATIONS = TreatmentSpec(
    MEDICATIONS_STG,
    DIM_MEDICATION,
    FACT_MEDICATION,
    code="medication_code",
    name="medication_description",
    time="medication_time",
)


def get_latest_treatments(staged_df: DataFrame, spec: TreatmentSpec) -> DataFrame:
    """Return the latest version of each treatment, with its code normalized and flags parsed.

    Ties go to the earliest export, matching the result of daily incremental loads.
    """
    valid_df = staged_df.filter(spec.is_keyed).selectExpr(
        "*",
        f"{spec.member_code} AS _code",
        f"coalesce(last_modified, {spec.time}) AS _version",
    )
    sort_order = [
        SortOrder("_version", descending=True),
        SortOrder("export_date"),
        *(SortOrder(field.name) for field in exported_fields(spec.stage)),
    ]
    flag_exprs = {f.name: yes_no(f.name) for f in spec.fact.fields if f.type == BOOLEAN}
    derived_exprs = {spec.code: "_code", "last_modified": "_version", **flag_exprs}
    latest_df = first_per_key(valid_df, ["pcr_number", "_code", spec.time], sort_order)
    return latest_df.selectExpr(
        *(f"{derived_exprs.get(c, c)} AS {c}" for c in staged_df.columns)
    )


def get_treatment_changes(
    staged_df: DataFrame,
    target_df: DataFrame,
    dimension_df: DataFrame,
    spec: TreatmentSpec,
) -> DataFrame:
    """Return the treatment rows to upsert for a batch."""
    latest_df = get_latest_treatments(staged_df, spec)
    keyed_df = lookup_dimension(
        latest_df, dimension_df, (spec.code, spec.code), spec.dimension.surrogate
    )
    return upsert_newer(target_df, keyed_df, spec.fact.key)


def count_treatments(
    staged_df: DataFrame, spec: TreatmentSpec, is_ready: str = "true"
) -> DataFrame:
    """Return one row of load log counts: rows read, rows dropped and distinct treatments."""
    is_loadable = f"({spec.is_keyed} AND {is_ready}) IS TRUE"
    key_count_expr = f"count(DISTINCT IF({is_loadable}, pcr_number, NULL), {spec.member_code}, {spec.time})"
    return staged_df.selectExpr(
        "count(*)", f"count_if(NOT {is_loadable})", key_count_expr
    )


def with_codes(
    fact_df: DataFrame, dimension_df: DataFrame, spec: TreatmentSpec
) -> DataFrame:
    """Replace the surrogate key in each fact row with the dimension's code."""
    surrogate_key = spec.dimension.surrogate
    joined_df = lookup_dimension(
        fact_df, dimension_df, (surrogate_key, surrogate_key), spec.code
    )
    return joined_df.selectExpr(
        *(spec.code if c == surrogate_key else c for c in spec.fact.columns)
    )


def deidentify(df: DataFrame, column_map: Mapping[str, str], salt: str) -> DataFrame:
    """Replace each column in ``column_map`` with its salted SHA-256 hash, under the mapped name.

    Values are trimmed first, so equal identifiers stay joinable. Blank values become null.
    """
    hash_columns = {
        target: F.expr(salted_hash(source, salt))
        for source, target in column_map.items()
    }
    return df.withColumns(hash_columns).drop(*(column_map.keys() - hash_columns.keys()))
