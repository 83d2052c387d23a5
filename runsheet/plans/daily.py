"""Daily pipeline that loads CSV exports into the mart and runs data quality checks."""

import logging

from pyspark.sql import DataFrame, SparkSession

from runsheet.plans.logs import get_load_summary, log_gate_results
from runsheet.plans.promotion import Promotion
from runsheet.quality.extended import check_extended_tables
from runsheet.quality.gate import run_quality_gate
from runsheet.sources.drop_folder import DropFolder
from runsheet.sources.table_folder import Load
from runsheet.sources.warehouse import Warehouse
from runsheet.staging.feeds import ALL_FEEDS, CORE_FEEDS
from runsheet.staging.loader import quarantine_folder, refused_files, stage_folder

log = logging.getLogger(__name__)


def run_daily_load(
    spark: SparkSession,
    exports: DropFolder | str,
    warehouse_path: str,
    *,
    by_name: bool = False,
    corrected: bool = False,
    extended: bool = False,
    salt: str | None = None,
) -> DataFrame:
    """Stage new exports, promote them, run the quality gate, and return the load summary.

    If ``salt`` is given, all feeds are landed, de-identified and staged by column name, and invalid
    records are quarantined individually. Staging tables are cleared last, so repeating the call
    resumes a run that failed at any point.
    """
    warehouse = Warehouse(spark, warehouse_path)
    drop_folder = DropFolder(exports) if isinstance(exports, str) else exports
    if salt is None:
        stage_folder(
            warehouse,
            drop_folder,
            ALL_FEEDS if extended else CORE_FEEDS,
            by_name=by_name,
        )
    else:
        quarantine_folder(warehouse, drop_folder, ALL_FEEDS, salt=salt)
    if num_rejected := refused_files(warehouse).count():
        log.warning(
            "%d export files stand refused; the file ledger gives the reasons",
            num_rejected,
        )
    load = promote_and_check(warehouse, corrected=corrected, extended=extended)
    return get_load_summary(warehouse, load)


def promote_and_check(
    warehouse: Warehouse, *, corrected: bool = False, extended: bool = False
) -> Load:
    """Promote staged data, log the quality gate results, and clear the staging tables.

    Quality findings are written to the warehouse; rows that fail a check are not removed.
    """
    promotion = Promotion(warehouse, corrected=corrected, extended=extended)
    promotion.run()
    log_gate_results(warehouse, promotion.load, run_quality_gate(warehouse))
    if extended:
        check_extended_tables(warehouse)
    promotion.clear_stage()
    return promotion.load
