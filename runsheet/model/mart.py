"""Mart table definitions: a star schema of reports, measurements, procedures and medications."""

from dataclasses import replace

from pyspark.sql.types import ArrayType

from runsheet.model.stage import (
    INCIDENTS_STG,
    LAST_MODIFIED,
    MEDICATIONS_STG,
    MILESTONES,
    PCR_NUMBER,
    PROCEDURES_STG,
    VITALS_STG,
)
from runsheet.model.table import (
    BOOLEAN,
    DATE,
    DECIMAL,
    INT,
    LONG,
    TEXT,
    Field,
    ForeignKey,
    Rule,
    Table,
    allowed_values,
    normalized_code,
    not_null,
)

# Code and name of a dimension's unknown member.
UNKNOWN_CODE = "_UNK"
UNKNOWN_NAME = "UNKNOWN"

# Allowed values for categorical dimension columns.
SERVICE_LEVELS = ("ALS", "BLS", "UNKNOWN")
DISPOSITION_ROLES = ("transport", "unit")
DISPOSITION_CATEGORIES = (
    "transport",
    "no_transport",
    "canceled",
    "standby",
    "transfer",
    "other",
)
SCALE_FAMILIES = ("numeric", "faces", "ordinal", "text", "boolean")


def _define_dimension(
    entity: str,
    key: tuple[Field, ...],
    *attributes: Field,
    rules: tuple[Rule, ...] = (),
) -> Table:
    surrogate_key = Field(
        f"{entity}_key", LONG, "Surrogate key; never changed and never reused"
    )
    key_columns = tuple(field.name for field in key)
    return Table(
        "mart",
        f"dim_{entity}",
        (surrogate_key, *key, *attributes),
        key=key_columns,
        surrogate=surrogate_key.name,
        rules=not_null(surrogate_key.name, *key_columns) + rules,
    )


def _with_parsed_flags(
    fields: tuple[Field, ...], *flag_columns: str
) -> tuple[Field, ...]:
    return tuple(
        replace(field, type=BOOLEAN) if field.name in flag_columns else field
        for field in fields
    )


DIM_UNIT = _define_dimension(
    "unit",
    INCIDENTS_STG.pick("unit_code"),
    Field(
        "service_level", TEXT, "Advanced or basic life support", default=UNKNOWN_NAME
    ),
    Field("notes", TEXT, "Remarks kept by hand"),
    rules=(
        *not_null("service_level"),
        normalized_code("unit_code"),
        allowed_values("service_level", SERVICE_LEVELS),
    ),
)

DIM_DESTINATION = _define_dimension(
    "destination",
    INCIDENTS_STG.pick("destination_code"),
    *INCIDENTS_STG.pick("destination_name"),
    Field("notes", TEXT, "Remarks kept by hand"),
)

DIM_DISPOSITION = _define_dimension(
    "disposition",
    (
        Field(
            "source_type", TEXT, "Whether the label describes the transport or the unit"
        ),
        Field("label_raw", TEXT, "The label as exported, trimmed"),
    ),
    Field("slug", TEXT, "Name for use in reports; not unique"),
    Field("category", TEXT, "Kind of outcome; 'other' until curated"),
    Field(
        "is_transport_expected",
        BOOLEAN,
        "A destination should be recorded",
        default=False,
    ),
    Field("is_patient_encounter", BOOLEAN, "The crew met a patient", default=False),
    Field("is_canceled", BOOLEAN, "The unit was stood down", default=False),
    Field("notes", TEXT, "Remarks kept by hand"),
    rules=(
        *not_null("slug", "category"),
        *not_null("is_transport_expected", "is_patient_encounter", "is_canceled"),
        allowed_values("source_type", DISPOSITION_ROLES),
        allowed_values("category", DISPOSITION_CATEGORIES),
    ),
)

DIM_VITAL_TYPE = _define_dimension(
    "vital_type",
    (Field("vital_type_code", TEXT, "Name of the stage column that holds this type"),),
    Field("display_name", TEXT, "Name for use in reports"),
    Field("nemsis_element", TEXT, "Element of the data standard"),
    Field("is_pain_score", BOOLEAN, "Counts as a pain assessment", default=False),
    Field("is_numeric", BOOLEAN, "Measurements of this type have a number"),
    Field("scale_family", TEXT, "How the values are to be read"),
    Field("notes", TEXT, "Remarks"),
    rules=(allowed_values("scale_family", SCALE_FAMILIES),),
)

DIM_PROVIDER = _define_dimension(
    "provider",
    PROCEDURES_STG.pick("crew_member_id"),
    Field("first_seen", DATE, "Earliest export that named the crew member"),
)

DIM_PROCEDURE = _define_dimension(
    "procedure",
    PROCEDURES_STG.pick("procedure_code"),
    *PROCEDURES_STG.pick("procedure_description"),
)

DIM_MEDICATION = _define_dimension(
    "medication",
    MEDICATIONS_STG.pick("medication_code"),
    *MEDICATIONS_STG.pick("medication_description"),
)

DIM_LOCATION = _define_dimension(
    "location",
    (Field("postal_code", TEXT, "Postal code of the scene, trimmed", "eScene.19"),),
)

FACT_INCIDENT = Table(
    "mart",
    "fact_incident",
    (
        PCR_NUMBER,
        Field("unit_key", LONG, "The vehicle"),
        Field("destination_key", LONG, "The receiving facility"),
        Field("transport_disp_key", LONG, "The transport disposition"),
        Field("unit_disp_key", LONG, "The unit disposition"),
        *INCIDENTS_STG.pick(
            *MILESTONES,
            "incident_number",
            "unit_code",
            "destination_code",
            "destination_name",
            "transport_disposition",
            "unit_disposition",
            "level_of_care_provided",
            "response_mode_to_scene",
            "transport_mode_from_scene",
            "dest_odometer_reading",
            "scene_postal_code",
            "who_canceled",
            "incident_status",
            "incident_validity_score",
            "primary_impression_code",
            "primary_impression_desc",
            "secondary_impression_code_list",
            "secondary_impression_desc_list",
            "dispatch_reason",
            "dispatch_reason_with_code",
            "emd_card_number",
        ),
        LAST_MODIFIED,
    ),
    key=("pcr_number",),
    rules=not_null("pcr_number"),
    foreign_keys=(
        ForeignKey("unit_key", DIM_UNIT),
        ForeignKey("destination_key", DIM_DESTINATION),
        ForeignKey("transport_disp_key", DIM_DISPOSITION),
        ForeignKey("unit_disp_key", DIM_DISPOSITION),
    ),
    date_column="unit_dispatch_time",
)

FACT_VITAL = Table(
    "mart",
    "fact_vital",
    (
        PCR_NUMBER,
        Field("vital_type_key", LONG, "What was measured"),
        *VITALS_STG.pick("vital_taken_time"),
        Field("value_numeric", DECIMAL, "The value as a number, if it is one"),
        Field("value_text", TEXT, "The value as text"),
        Field("unit", TEXT, "Unit of measure"),
        Field("scale_name", TEXT, "Scale of a pain measurement"),
        Field("qualifiers", TEXT, "What hindered a coma measurement"),
        Field("recorded_by", TEXT, "Who measured; no export carries it yet"),
        LAST_MODIFIED,
    ),
    key=("pcr_number", "vital_type_key", "vital_taken_time"),
    rules=not_null("pcr_number", "vital_type_key", "vital_taken_time", "last_modified"),
    foreign_keys=(ForeignKey("vital_type_key", DIM_VITAL_TYPE),),
    date_column="vital_taken_time",
)

FACT_PROCEDURE = Table(
    "mart",
    "fact_procedure",
    (
        PCR_NUMBER,
        Field("procedure_key", LONG, "What was done"),
        *_with_parsed_flags(
            PROCEDURES_STG.pick(
                "procedure_time",
                "last_modified",
                "equipment_size",
                "attempts",
                "successful",
                "complication_list",
                "patient_response",
                "procedure_authorization",
                "vascular_access_location",
                "prior_to_ems",
                "crew_member_id",
                "performer_role",
            ),
            "successful",
            "prior_to_ems",
        ),
    ),
    key=("pcr_number", "procedure_key", "procedure_time"),
    rules=not_null("pcr_number", "procedure_key", "procedure_time", "last_modified"),
    foreign_keys=(ForeignKey("procedure_key", DIM_PROCEDURE),),
    date_column="procedure_time",
)

FACT_MEDICATION = Table(
    "mart",
    "fact_medication",
    (
        PCR_NUMBER,
        Field("medication_key", LONG, "What was given"),
        *_with_parsed_flags(
            MEDICATIONS_STG.pick(
                "medication_time",
                "last_modified",
                "dose",
                "dose_unit",
                "route",
                "complication_list",
                "patient_response",
                "medication_authorization",
                "prior_to_ems",
                "crew_member_id",
                "performer_role",
            ),
            "prior_to_ems",
        ),
    ),
    key=("pcr_number", "medication_key", "medication_time"),
    rules=not_null("pcr_number", "medication_key", "medication_time", "last_modified"),
    foreign_keys=(ForeignKey("medication_key", DIM_MEDICATION),),
    date_column="medication_time",
)

REPORT_CREW = Table(
    "mart",
    "report_crew",
    (
        PCR_NUMBER,
        Field("crew", ArrayType(TEXT), "Distinct crew ids, as listed"),
        LAST_MODIFIED,
    ),
    key=("pcr_number",),
    rules=not_null("pcr_number"),
    date_column="last_modified",
)

CREW_BRIDGE = Table(
    "mart",
    "crew_bridge",
    (
        PCR_NUMBER,
        *PROCEDURES_STG.pick("crew_member_id"),
        Field("crew_position", INT, "Place in the report's crew list, from 1"),
        LAST_MODIFIED,
    ),
    key=("pcr_number", "crew_member_id"),
    rules=not_null("pcr_number", "crew_member_id", "crew_position"),
    date_column="last_modified",
)

CORE_DIMENSIONS = (DIM_UNIT, DIM_DESTINATION, DIM_DISPOSITION, DIM_VITAL_TYPE)
CORE_MART = (*CORE_DIMENSIONS, FACT_INCIDENT, FACT_VITAL)
MART = (
    *CORE_MART,
    DIM_PROVIDER,
    DIM_PROCEDURE,
    DIM_MEDICATION,
    DIM_LOCATION,
    FACT_PROCEDURE,
    FACT_MEDICATION,
    REPORT_CREW,
    CREW_BRIDGE,
)


def get_referencing_columns(dimension: Table) -> list[tuple[Table, str]]:
    """Return a (table, column) pair for each foreign key that references ``dimension``."""
    return [
        (table, foreign_key.column)
        for table in MART
        for foreign_key in table.foreign_keys
        if foreign_key.dimension.name == dimension.name
    ]
