"""Medication fact table loader that enforces referential integrity with the incident fact table."""

from dataclasses import replace

from pyspark.sql import DataFrame

from runsheet.mart.treatments import MEDICATIONS
from runsheet.model.mart import FACT_INCIDENT
from runsheet.model.stage import MEDICATIONS_STG
from runsheet.operators.joins import enrich_by_salted_key
from runsheet.operators.reshape import conform_to_schema
from runsheet.plans.loads import load_treatment_dimension, load_treatment_fact
from runsheet.sources.scratch import ScratchFolder
from runsheet.sources.table_folder import Load
from runsheet.sources.warehouse import Warehouse

PENDING_MEDICATIONS = replace(MEDICATIONS_STG, zone="etl", name="pending_medications")


def load_medications(
    warehouse: Warehouse, staged: DataFrame, load: Load | None = None
) -> None:
    """Load doses that match an existing report, and save the rest to retry on each later load.

    Doses missing a report number or timestamp can never be loaded and are dropped. The load log
    counts a pending dose as read on every attempt, and as dropped until it is loaded.
    """
    doses = conform_to_schema(staged, MEDICATIONS_STG.fields).union(
        warehouse.read(PENDING_MEDICATIONS)
    )
    report_lookup = warehouse.read(FACT_INCIDENT).selectExpr(
        "pcr_number", "true AS has_report"
    )
    missing_key_doses = doses.filter(f"NOT ({MEDICATIONS.is_keyed})")
    doses = enrich_by_salted_key(
        doses.filter(MEDICATIONS.is_keyed),
        ["pcr_number"],
        [MEDICATIONS.time],
        lambda report_keys: report_keys.join(report_lookup, "pcr_number", "left"),
    )
    load_treatment_dimension(warehouse, staged, MEDICATIONS, load)
    with ScratchFolder(warehouse.spark) as scratch:
        doses = scratch.keep(doses)
        # Reports may have arrived since a failed attempt, so merge again even if this load was
        # already committed, but do not log it a second time.
        fact_load = (
            None if warehouse.snapshot(MEDICATIONS.fact).has_taken(load) else load
        )
        batch = doses.unionByName(missing_key_doses, allowMissingColumns=True)
        load_treatment_fact(
            warehouse, batch, MEDICATIONS, fact_load, is_ready="has_report"
        )
        warehouse.overwrite(
            PENDING_MEDICATIONS, doses.filter("has_report IS NULL").distinct()
        )
