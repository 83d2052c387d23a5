"""Promotion of all staged data into the mart: dimensions first, then facts."""

from collections.abc import Callable, Collection, Sequence
from functools import partial

from runsheet.mart.treatments import PROCEDURES
from runsheet.model.mart import CORE_MART, FACT_INCIDENT, FACT_VITAL, MART
from runsheet.model.stage import (
    INCIDENTS_STG,
    MEDICATIONS_STG,
    PROCEDURES_STG,
    STAGE_TABLES,
    VITALS_STG,
)
from runsheet.model.table import Table
from runsheet.plans import loads
from runsheet.plans.logs import log_loads
from runsheet.plans.medications import load_medications
from runsheet.session import run_concurrently
from runsheet.sources.table_folder import Load
from runsheet.sources.warehouse import Warehouse

CORE_STAGE = (INCIDENTS_STG, VITALS_STG)


class Promotion:
    """A resumable load of the currently staged data into the mart.

    The load number is the total number of batches delivered to staging, and each mart table records
    its last load. A retry therefore skips tables that the failed attempt already committed, and
    needs no state outside the warehouse. ``extended`` adds crews, providers, locations, procedures
    and medications to the core star schema of incidents and vitals.
    """

    def __init__(
        self, warehouse: Warehouse, *, corrected: bool = False, extended: bool = False
    ):
        self._warehouse = warehouse
        self._corrected = corrected
        self._extended = extended
        self._snapshots = {table: warehouse.snapshot(table) for table in STAGE_TABLES}
        self.load = Load(
            "promotion",
            sum(snapshot.deliveries for snapshot in self._snapshots.values()),
        )

    def run(self, *, defer: Collection[Table] = ()) -> None:
        """Load and log the mart tables, leaving core fact tables in ``defer`` for a later run."""
        try:
            for tasks in self._waves(defer):
                run_concurrently(self._warehouse.spark, tasks)
        finally:
            log_loads(self._warehouse, self.load.source, MART)

    def clear_stage(self) -> None:
        """Delete promoted rows from staging, keeping rows staged after the promotion started."""
        for table in MART if self._extended else CORE_MART:
            if not self._warehouse.snapshot(table).has_taken(self.load):
                raise RuntimeError(
                    f"the stage is kept: {table.name} has not been loaded from it"
                )
        for table in STAGE_TABLES if self._extended else CORE_STAGE:
            self._warehouse.clear(table, self._snapshots[table])

    def _waves(self, defer: Collection[Table]) -> list[Sequence[Callable[[], None]]]:
        """Return task groups in dependency order. Tasks within a group can run concurrently."""
        warehouse = self._warehouse

        def make_task(loader: Callable[..., None], *inputs: object, **options: bool):
            return partial(loader, warehouse, *inputs, self.load, **options)

        incidents = warehouse.read(INCIDENTS_STG)
        vitals = warehouse.read(warehouse.as_stored(VITALS_STG))
        dim_tasks = [
            make_task(
                loads.load_incident_dimensions, incidents, corrected=self._corrected
            ),
            make_task(loads.load_vital_types),
        ]
        fact_tasks = {
            FACT_INCIDENT: make_task(
                loads.load_incidents, incidents, corrected=self._corrected
            ),
            FACT_VITAL: make_task(loads.load_vitals, vitals, corrected=self._corrected),
        }
        task_groups = [
            dim_tasks,
            [task for table, task in fact_tasks.items() if table not in defer],
        ]
        if self._extended:
            task_groups.append(
                [make_task(load_extended_tables, corrected=self._corrected)]
            )
        return task_groups


def load_extended_tables(
    warehouse: Warehouse, load: Load | None = None, *, corrected: bool = False
) -> None:
    """Load providers, locations, crews, procedures and medications from staging concurrently."""
    incidents = warehouse.read(INCIDENTS_STG)
    procedures = warehouse.read(PROCEDURES_STG)
    tasks = [
        partial(loads.load_providers, warehouse, incidents, procedures, load),
        partial(loads.load_locations, warehouse, incidents, load),
        partial(loads.load_crews, warehouse, incidents, load, corrected=corrected),
        partial(loads.load_treatments, warehouse, procedures, PROCEDURES, load),
        partial(load_medications, warehouse, warehouse.read(MEDICATIONS_STG), load),
    ]
    run_concurrently(warehouse.spark, tasks)


def promote(
    warehouse: Warehouse, *, corrected: bool = False, extended: bool = False
) -> Load:
    """Promote staged data, or resume an interrupted promotion, then clear the staging tables."""
    promotion = Promotion(warehouse, corrected=corrected, extended=extended)
    promotion.run()
    promotion.clear_stage()
    return promotion.load
