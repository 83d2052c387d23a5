"""Row-level transformations, each run on a folder of tables."""

import logging

from pyspark.sql import DataFrame, SparkSession

from runsheet.mart import lists
from runsheet.mart.treatments import deidentify
from runsheet.mart.vitals import score_gcs_texts, unpivot_measurements
from runsheet.model.mart import FACT_INCIDENT
from runsheet.model.stage import PROCEDURES_STG, VITALS_STG
from runsheet.sources.tables import read_table, create_sandbox

EXAMPLE_SALT = "example-salt:"
PROCEDURE_IDENTIFIERS = {
    "crew_member_id": "crew_member_hash",
    "authorizing_physician": "physician_hash",
}

log = logging.getLogger(__name__)


def score_gcs(spark: SparkSession, folder: str) -> DataFrame:
    """Score the GCS eye, verbal and motor responses of every staged vital set."""
    return score_gcs_texts(read_table(spark, folder, VITALS_STG))


def unpivot_vitals(spark: SparkSession, folder: str) -> DataFrame:
    """Unpivot staged vital sets into one row per measurement, before any deduplication."""
    return unpivot_measurements(read_table(spark, folder, VITALS_STG))


def coma_qualifiers(spark: SparkSession, folder: str) -> DataFrame:
    """List the qualifiers of each staged coma assessment, such as sedation, one per row."""
    return lists.coma_qualifiers(read_table(spark, folder, VITALS_STG))


def procedure_complications(spark: SparkSession, folder: str) -> DataFrame:
    """List each procedure's complications, regardless of which delimiter the export used."""
    return lists.explode_complications(read_table(spark, folder, PROCEDURES_STG))


def secondary_impressions(spark: SparkSession, folder: str) -> DataFrame:
    """List each report's secondary impressions as pairs of code and description."""
    return lists.pair_impressions(read_table(spark, folder, FACT_INCIDENT))


def deidentify_procedures(
    spark: SparkSession, folder: str, salt: str = EXAMPLE_SALT
) -> DataFrame:
    """Write the staged procedures for sharing, with names and ids replaced by salted hashes.

    Pass a secret ``salt`` for real data: ids are short enough to brute-force if the salt is known.
    """
    if salt == EXAMPLE_SALT:
        log.warning("hashing with the example salt, which is public")
    deidentified = deidentify(
        read_table(spark, folder, PROCEDURES_STG), PROCEDURE_IDENTIFIERS, salt
    )
    return create_sandbox(spark, folder).publish_result(
        "shared", "procedures", deidentified
    )
