"""Test that streams match batch results despite out-of-order input and mid-batch failures."""

import random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from runsheet.mart.incidents import with_member_names
from runsheet.model.etl import LOAD_LOG
from runsheet.model.mart import DIM_VITAL_TYPE, FACT_INCIDENT, FACT_VITAL
from runsheet.model.stage import INCIDENTS_STG, PROCEDURES_STG, VITALS_STG
from runsheet.plans.loads import INCIDENT_DIMENSIONS, read_incident_dimensions
from runsheet.sources.tables import create_sandbox, table_path
from runsheet.streaming import loading, monitors, sql
from runsheet.streaming.batches import StreamConfig, read_table_stream
from tests.helpers import assert_matches_sql, assert_rows, write_parquet


@pytest.fixture
def run(tmp_path):
    return StreamConfig(str(tmp_path / "progress"))


@pytest.fixture
def feed_roughly(spark, awkward, tmp_path, run, crash_before):
    """Stream randomly ordered rows in two batches, failing the second once before a table write."""

    def run_with_failure(start_stream, warehouse, tables, crash_at):
        def write_batch(batch_id):
            for table in tables:
                rows = pq.read_table(table_path(awkward, table))
                indices = random.Random(8).sample(range(len(rows)), len(rows))
                (tmp_path / table.name).mkdir(exist_ok=True)
                pq.write_table(
                    rows.take(indices[batch_id::2]),
                    tmp_path / table.name / f"{batch_id}.parquet",
                )

        def process_available():
            streams = (
                read_table_stream(spark, str(tmp_path / table.name), table)
                for table in tables
            )
            start_stream(warehouse, *streams, run).awaitTermination()

        write_batch(0)
        process_available()
        write_batch(1)
        crash_before(crash_at)
        with pytest.raises(StreamingQueryException, match="storage went away"):
            process_available()
        process_available()

    return run_with_failure


def test_missing_source_path_raises_error(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_table_stream(spark, str(tmp_path / "absent"), VITALS_STG)


def test_backlog_is_processed_in_size_limited_batches(spark, tmp_path, run):
    for name in "abc":
        write_parquet(
            tmp_path / "feed" / f"{name}.parquet", VITALS_STG, [{"pcr_number": name}]
        )
    batch_counts = []
    stream_df = read_table_stream(
        spark, str(tmp_path / "feed"), VITALS_STG, bytes_per_batch=1
    )
    query = run.start(
        stream_df, lambda df, load: batch_counts.append((load.number, df.count()))
    )
    query.awaitTermination()
    assert batch_counts == [(0, 1), (1, 1), (2, 1)]


def test_incident_promotion_recovers_from_failure(spark, awkward, feed_roughly):
    warehouse = create_sandbox(spark, awkward, *INCIDENT_DIMENSIONS, FACT_INCIDENT)
    feed_roughly(loading.promote_incident_stream, warehouse, [INCIDENTS_STG], LOAD_LOG)
    fact_df = with_member_names(
        warehouse.read(FACT_INCIDENT), read_incident_dimensions(warehouse)
    )
    assert_matches_sql(fact_df, awkward, sql.STREAMED_REPORT_FACT_SQL)
    assert_rows(warehouse.read(LOAD_LOG), "load_number", [(0,), (1,)] * 4)


def test_vital_promotion_recovers_from_failure(spark, awkward, feed_roughly):
    warehouse = create_sandbox(spark, awkward, DIM_VITAL_TYPE, FACT_VITAL)
    feed_roughly(loading.promote_vital_stream, warehouse, [VITALS_STG], FACT_VITAL)
    assert_matches_sql(
        warehouse.read(FACT_VITAL), awkward, sql.STREAMED_MEASUREMENT_FACT_SQL
    )
    assert_rows(warehouse.read(LOAD_LOG), "load_number", [(0,), (1,)])


def test_chronology_monitor_recovers_from_failure(awkward, warehouse, feed_roughly):
    flags_table = monitors.CHRONOLOGY_FLAGS
    feed_roughly(monitors.flag_chronology, warehouse, [INCIDENTS_STG], flags_table)
    assert_matches_sql(warehouse.read(flags_table), awkward, sql.CHRONOLOGY_FLAGS_SQL)


def test_daily_volume_is_idempotent_on_retry(awkward, warehouse, feed_roughly):
    feed_roughly(
        monitors.track_daily_volume,
        warehouse,
        [INCIDENTS_STG],
        monitors.CURRENT_VERSIONS,
    )
    assert_matches_sql(
        warehouse.read(monitors.DAILY_VOLUME), awkward, sql.DAILY_VOLUME_SQL
    )


@pytest.mark.parametrize(
    "crash_at",
    [monitors.ORPHAN_VITALS, monitors.FEED_ARRIVALS],
    ids=lambda table: table.name,
)
def test_orphan_vital_counts_are_idempotent_on_retry(
    spark, awkward, feed_roughly, crash_at
):
    warehouse = create_sandbox(spark, awkward, FACT_INCIDENT)
    feed_roughly(
        monitors.track_orphan_vitals, warehouse, [VITALS_STG, INCIDENTS_STG], crash_at
    )
    assert_matches_sql(
        warehouse.read(monitors.ORPHAN_VITALS), awkward, sql.ORPHAN_VITALS_SQL
    )
