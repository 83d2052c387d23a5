"""Single-pass backfill of daily incident exports."""

from datetime import date

from runsheet.functions.syntax import literal
from runsheet.mart.incidents import backlog_changes
from runsheet.model.etl import LOADED_EXPORTS
from runsheet.model.mart import FACT_INCIDENT
from runsheet.model.stage import INCIDENTS_STG
from runsheet.plans.loads import read_incident_dimensions, load_incident_dimensions
from runsheet.sources.warehouse import Warehouse


def backfill(
    warehouse: Warehouse, first: date | None = None, last: date | None = None
) -> None:
    """Load staged exports dated ``first`` through ``last``, with the same result as daily loads.

    Dates are recorded after the fact table is published, and later calls resume after the latest
    recorded date. Reprocessing dates that were loaded but not yet recorded is idempotent. Load
    order affects the result, so a range that would load dates out of order raises ``ValueError``.
    """
    backlog = warehouse.read(INCIDENTS_STG)
    loaded = warehouse.read(LOADED_EXPORTS)
    watermark = loaded.selectExpr("max(export_date)").first()[0]
    after_watermark, start_filter, end_filter = (
        "true" if bound is None else f"export_date {comparison} {literal(bound)}"
        for comparison, bound in ((">", watermark), (">=", first), ("<=", last))
    )
    if watermark or first:
        pending = backlog.select("export_date").subtract(loaded.select("export_date"))
        out_of_order = pending.filter(
            f"({after_watermark}) != ({start_filter}) AND {end_filter}"
        )
        if day := out_of_order.selectExpr("min(export_date)").first()[0]:
            reason = (
                "would be skipped"
                if first and day < first
                else "is older than those loaded"
            )
            raise ValueError(f"nothing was loaded: the staged export of {day} {reason}")
    backlog = backlog.filter(f"{after_watermark} AND {start_filter} AND {end_filter}")

    load_incident_dimensions(warehouse, backlog, day_by_day=True)
    stored = warehouse.read_overlap(FACT_INCIDENT, backlog)
    warehouse.merge(
        FACT_INCIDENT,
        backlog_changes(backlog, stored, read_incident_dimensions(warehouse)),
    )
    dates = backlog.select("export_date").distinct()
    warehouse.append(
        LOADED_EXPORTS, dates.selectExpr("*", "current_timestamp() AS loaded_at")
    )
