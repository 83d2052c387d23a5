"""Test the physical plan properties that determine query scalability."""

import re

import pytest

from runsheet.catalog import discover_queries
from runsheet.mart.vitals import get_vital_changes
from runsheet.model.mart import DIM_VITAL_TYPE, FACT_VITAL
from runsheet.model.stage import VITALS_STG
from runsheet.operators.constraints import with_violations
from runsheet.operators.joins import prepare_for_skew_join
from runsheet.operators.reshape import conform_to_schema
from runsheet.quality.gate import build_mart_checks
from runsheet.sources.tables import table_reader
from tests.helpers import get_physical_plan

SHUFFLE_FREE_QUERIES = """
    score_gcs unpivot_vitals secondary_impressions chronology_violations extreme_durations
    missing_required_values disposition_conflicts transport_outcome milestones_to_utc
    implausible_vitals
""".split()
SHUFFLE_QUERIES = """
    duplicate_incidents duplicate_vitals orphan_records reconcile_stage_with_mart response_times
    call_volume_rollup hospital_offload_times rolling_response_trend unit_busy_time
    peak_concurrent_reports incident_rollup top_impressions_by_location pain_reassessment
    vital_trends vitals_around_procedures cardiac_stroke_measures forecast_daily_volume
""".split()


@pytest.mark.parametrize("name", SHUFFLE_FREE_QUERIES + SHUFFLE_QUERIES)
def test_plan_avoids_cross_joins_python_udfs_and_single_partitions(spark, sample, name):
    plan = get_physical_plan(discover_queries()[name](spark, sample))
    assert not re.search("Cartesian|NestedLoop|Python|SinglePartition", plan)
    assert ("Exchange hashpartitioning" in plan) == (name in SHUFFLE_QUERIES)


@pytest.mark.parametrize(
    "name", ["vital_trends", "vitals_around_procedures", "duplicate_vitals"]
)
def test_first_shuffle_is_not_keyed_by_report_alone(spark, sample, name):
    plan = get_physical_plan(discover_queries()[name](spark, sample))
    first_shuffle = re.findall(r"Exchange hashpartitioning\((.*)\), ", plan)[-1]
    assert re.search("hour|piece|time", first_shuffle)


def test_report_query_prunes_unused_columns(spark, sample):
    plan = get_physical_plan(discover_queries()["response_times"](spark, sample))
    [fact_scan] = re.findall(
        r"FileScan parquet \[([^]]*unit_arrival_time[^]]*)\]", plan
    )
    assert len(fact_scan.split(",")) == 4


def test_quality_gate_checks_share_fact_table_scans(spark, sample, scratch):
    checks = build_mart_checks(table_reader(spark, sample), scratch)
    files = [(name, file) for name, df in checks.items() for file in df.inputFiles()]
    fact_files = [
        (name, file.rpartition("/")[2]) for name, file in files if "/fact_" in file
    ]
    assert fact_files == [("orphan_records", "fact_incident.parquet")]


def test_dimension_joins_respect_broadcast_threshold(spark, sample, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "1"})
    assert "Broadcast" not in get_physical_plan(
        discover_queries()["pain_assessment_rate"](spark, sample)
    )


def test_measurement_ranking_merge_and_validation_share_one_shuffle(
    spark, sample, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "10k"})
    read = table_reader(spark, sample)
    changes_df = get_vital_changes(*map(read, (VITALS_STG, FACT_VITAL, DIM_VITAL_TYPE)))
    plan = get_physical_plan(
        with_violations(
            conform_to_schema(changes_df, FACT_VITAL.fields), FACT_VITAL, read
        )
    )
    assert re.findall("Expand|Generate", plan) == ["Generate"]
    assert re.search(
        "(?s)WindowGroupLimit .* Final.*Generate.*REPARTITION_BY_NUM", plan
    )
    assert (
        plan.count("Exchange hashpartitioning") == 2
    ), "one for each side of the merge"


def test_skewed_partition_is_split_when_joining_aggregates(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    skewed_df = spark.range(0, 50_000, 1, 8).selectExpr(
        "id", "IF(id % 5 = 0, id, 0) AS key"
    )
    joined_df = skewed_df.join(
        prepare_for_skew_join(skewed_df.groupBy("key").count()), "key"
    )
    assert len(joined_df.collect()) == 50_000
    assert "skew=true" in get_physical_plan(joined_df)
