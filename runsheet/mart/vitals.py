"""Vitals fact: unpivot wide vital sets to one row per measurement, keeping the latest value."""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runsheet.functions.coma_scale import COMPONENTS, coma_score
from runsheet.functions.syntax import exprs, case_when, literal, map_lookup, is_in
from runsheet.functions.text import yes_no
from runsheet.model.stage import STROKE_SCALE_SCORE, VITALS_STG, exported_fields
from runsheet.model.table import INT, Field
from runsheet.operators.joins import lookup_dimension
from runsheet.operators.merge import upsert_newer
from runsheet.operators.partitions import repartition_by_key
from runsheet.operators.ranking import SortOrder, first_per_key
from runsheet.operators.reshape import stack

VITAL_SET_KEY = ("pcr_number", "vital_taken_time")
# The fact key, prefixed by the vital set key so that ranking and merging share one sort.
MEASUREMENT_KEY = (*VITAL_SET_KEY, "vital_type_key")
HAS_VITAL_SET_KEY = "pcr_number IS NOT NULL AND vital_taken_time IS NOT NULL"

# Every exported column except these is a separate measurement.
_NON_MEASUREMENT_COLUMNS = (
    "pcr_number",
    "vital_taken_time",
    "last_modified",
    "gcs_qualifier_list",
)
MEASUREMENT_FIELDS = tuple(
    field
    for field in exported_fields(VITALS_STG)
    if field.name not in _NON_MEASUREMENT_COLUMNS
)
# Included only when the staging schema has been extended with these columns.
OPTIONAL_MEASUREMENT_FIELDS = (STROKE_SCALE_SCORE,)

# Unit of measure by vital type, where applicable.
UNITS = {
    "sbp": "mmHg",
    "dbp": "mmHg",
    "map": "mmHg",
    "heart_rate": "bpm",
    "spo2": "%",
    "resp_rate": "rpm",
    "etco2": "mmHg",
    "blood_glucose": "mg/dL",
    "temperature_f": "F",
}
PAIN_TYPES = ("pain_score", "pain_scale_type")
GCS_TYPES = (*COMPONENTS, "gcs_total")

NEWEST_FIRST = SortOrder("last_modified", descending=True)
# Tie-breakers: prefer rows with a numeric value, then sort descending as text ('99' before '100').
VALUE_ORDER = (
    SortOrder("value_numeric IS NULL"),
    SortOrder("nullif(trim(value_text), '')", descending=True, nulls_first=True),
    SortOrder("value_text"),
    SortOrder("scale_name"),
    SortOrder("qualifiers"),
)


def score_gcs_texts(vitals: DataFrame, *, corrected: bool = False) -> DataFrame:
    """Return the three GCS text columns and their scores for each vital set with a non-null key."""
    score_exprs = (
        f"{coma_score(column, component, corrected=corrected)} AS {component.name}_score"
        for column, component in COMPONENTS.items()
    )
    valid_df = vitals.filter(HAS_VITAL_SET_KEY)
    return valid_df.selectExpr(
        "pcr_number", "vital_taken_time", *COMPONENTS, *score_exprs
    )


def unpivot_measurements(
    vitals: DataFrame, *, corrected: bool = False, keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot vital sets with non-null keys to one row per usable value, in a single scan.

    Duplicates are kept. Uses ``stack`` because ``unpivot`` would lose the input partitioning.
    """
    fields = _get_measurement_fields(vitals)
    id_columns = [
        "pcr_number",
        "vital_taken_time",
        "last_modified",
        "scale",
        "gcs_qualifier_list",
        *keep,
    ]
    wide_df = vitals.filter(HAS_VITAL_SET_KEY).selectExpr(
        "pcr_number",
        "vital_taken_time",
        "coalesce(last_modified, vital_taken_time) AS last_modified",
        "pain_scale_type AS scale",
        "gcs_qualifier_list",
        *keep,
        *(f"{_value_text_expr(field, corrected)} AS {field.name}" for field in fields),
    )
    code_column = "vital_type_code"
    numeric_cases = [
        (
            is_in(code_column, (f.name for f in fields if f.type == INT)),
            "CAST(value_text AS INT)",
        ),
        *(
            (
                f"{code_column} = {literal(name)}",
                coma_score("value_text", component, corrected=corrected),
            )
            for name, component in COMPONENTS.items()
        ),
    ]
    code_value_pairs = [(literal(field.name), field.name) for field in fields]
    return (
        stack(wide_df, id_columns, [code_column, "value_text"], code_value_pairs)
        .filter("value_text IS NOT NULL")
        .selectExpr(
            "pcr_number",
            code_column,
            "vital_taken_time",
            f"CAST({case_when(numeric_cases)} AS DECIMAL(18, 4)) AS value_numeric",
            "value_text",
            f"{map_lookup(code_column, UNITS)} AS unit",
            f"IF({is_in(code_column, PAIN_TYPES)}, scale, NULL) AS scale_name",
            f"IF({is_in(code_column, GCS_TYPES)}, gcs_qualifier_list, NULL) AS qualifiers",
            "last_modified",
            *keep,
        )
    )


def repartition_vital_sets(
    vitals: DataFrame, rows_per_measurement: int = 1
) -> DataFrame:
    """Drop null keys and repartition by ``VITAL_SET_KEY``, sizing partitions by output rows."""
    value_count_expr = " + ".join(
        f"count({field.name})" for field in _get_measurement_fields(vitals)
    )
    return repartition_by_key(
        vitals.filter(HAS_VITAL_SET_KEY),
        VITAL_SET_KEY,
        value_count_expr,
        fan_out=rows_per_measurement,
    )


def has_measurement(codes: Collection[str]) -> str:
    """Return a SQL predicate matching staged vital sets that yield any of the given vital types."""
    conditions = [
        f"{_value_text_expr(f, False)} IS NOT NULL"
        for f in MEASUREMENT_FIELDS
        if f.name in codes
    ]
    return f"({HAS_VITAL_SET_KEY} AND ({' OR '.join(conditions) or 'false'}))"


def get_keyed_measurements(
    vitals: DataFrame,
    vital_types: DataFrame,
    *,
    corrected: bool = False,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return measurements with ``vital_type_key``, dropping types missing from the dimension."""
    measurements = unpivot_measurements(
        repartition_vital_sets(vitals), corrected=corrected, keep=keep
    )
    join_keys = ("vital_type_code", "vital_type_code")
    keyed_df = lookup_dimension(
        measurements, vital_types, join_keys, "vital_type_key", required=True
    )
    return keyed_df.drop("vital_type_code")


def get_vital_changes(
    vitals: DataFrame,
    target_df: DataFrame,
    vital_types: DataFrame,
    *,
    corrected: bool = False,
) -> DataFrame:
    """Return the measurement rows to upsert for a batch.

    Deduplication is per measurement, so an empty value in a newer set keeps the older value.
    Vital sets are shuffled once, before the unpivot. Partitioning by both report and time avoids
    skew from reports with very many sets.
    """
    measurements = get_keyed_measurements(vitals, vital_types, corrected=corrected)
    latest_df = first_per_key(
        measurements, MEASUREMENT_KEY, [NEWEST_FIRST, *VALUE_ORDER]
    )
    return upsert_newer(
        target_df, latest_df, MEASUREMENT_KEY, partitioned_by=VITAL_SET_KEY
    )


def count_measurements(
    vitals: DataFrame, vital_types: DataFrame, *, corrected: bool = False
) -> DataFrame:
    """Return one row of load log counts: vital sets read, sets dropped and distinct measurements.

    Each set's usable values are tracked in a bitmask to avoid unpivoting just to count them.
    """
    fields = _get_measurement_fields(vitals)
    bit_by_type = {field.name: 1 << index for index, field in enumerate(fields)}
    bit_expr = f"bigint({map_lookup('vital_type_code', bit_by_type)})"
    known_types_mask = vital_types.selectExpr(
        f"coalesce(bit_or({bit_expr}), 0)"
    ).scalar()
    presence_bits = (
        f"IF({_value_text_expr(f, corrected)} IS NULL, 0, {bit_by_type[f.name]}L)"
        for f in fields
    )
    usable_mask = F.expr(
        f"IF({HAS_VITAL_SET_KEY}, {' | '.join(presence_bits)}, 0)"
    ).bitwiseAND(known_types_mask)
    count_exprs = (
        "count(*) AS sets",
        "count_if(cells = 0) AS empty",
        "bit_count(bit_or(cells)) AS n",
    )
    return (
        vitals.select("pcr_number", "vital_taken_time", usable_mask.alias("cells"))
        .groupBy("pcr_number", "vital_taken_time")
        .agg(*exprs(*count_exprs))
        .selectExpr(*(f"coalesce(sum({name}), 0)" for name in ("sets", "empty", "n")))
    )


def _get_measurement_fields(vitals: DataFrame) -> list[Field]:
    return [
        *MEASUREMENT_FIELDS,
        *(
            field
            for field in OPTIONAL_MEASUREMENT_FIELDS
            if field.name in vitals.columns
        ),
    ]


def _value_text_expr(field: Field, corrected: bool) -> str:
    """Return SQL for the field's value as a string, or null if it is not a usable measurement."""
    if field.type == INT:
        return f"CAST({field.name} AS STRING)"
    if field.name == "obtained_prior_care":
        return f"CAST({yes_no(field.name)} AS STRING)"
    if field.name in COMPONENTS and not corrected:
        return field.name
    return f"IF(trim({field.name}) != '', {field.name}, NULL)"
