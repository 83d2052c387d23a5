"""Scalability tests: shuffles stay minimal and partition sizes stay bounded as tables grow."""

import re
from collections import defaultdict
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from runsheet.catalog import discover_queries
from runsheet.clinical import sql as clinical_sql
from runsheet.mart.vitals import get_vital_changes
from runsheet.model import mart
from runsheet.model.stage import VITALS_STG
from runsheet.operators import joins, partitions
from runsheet.operators.constraints import ConstraintError
from runsheet.operators.merge import upsert
from runsheet.plans import sql as plans_sql
from runsheet.quality import sql as quality_sql
from runsheet.sources.table_folder import OPEN_FILES_PER_TASK, TableFolder
from runsheet.sources.tables import read_table
from runsheet.sources.warehouse import Warehouse
from runsheet.streaming import sql as streaming_sql
from tests.helpers import (
    T1,
    T2,
    T3,
    assert_matches_sql,
    assert_rows,
    get_physical_plan,
    create_table_df,
)


@pytest.fixture
def write_plans(monkeypatch):
    """Capture the physical plan of every table write, keyed by table name."""
    plans = defaultdict(list)
    original_write = TableFolder.write

    def spy_write(folder, table, rows, period):
        plans[table.name].append(get_physical_plan(rows))
        return original_write(folder, table, rows, period)

    monkeypatch.setattr(TableFolder, "write", spy_write)
    return plans


@pytest.fixture
def large_batches(monkeypatch):
    """Lower the broadcast threshold so that a few keys exceed it."""
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", 512)


@pytest.fixture
def small_tasks(monkeypatch):
    """Lower the target partition size to 200 rows per task."""
    monkeypatch.setattr(partitions, "ROWS_PER_TASK", 200)


@pytest.fixture
def bulk_plans(monkeypatch):
    """Lower the bulk load threshold and capture every Parquet write plan, keyed by table name."""
    plans = defaultdict(list)
    original_parquet = DataFrameWriter.parquet

    def spy_parquet(writer, path):
        plans[Path(path).parents[1].name].append(get_physical_plan(writer._df))
        original_parquet(writer, path)

    monkeypatch.setattr("runsheet.sources.warehouse.BULK_ROWS", 2)
    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
    return plans


def _trace_plan_paths(plan, pattern):
    """Return the downstream operators, in order, of each plan node that matches ``pattern``."""
    paths, ancestors = [], []
    for line in plan.splitlines():
        node = line.lstrip(" :+-")
        depth = len(line) - len(node)
        ancestors = [(level, name) for level, name in ancestors if level < depth]
        if re.match(pattern, node):
            paths.append("\n".join(name for _, name in reversed(ancestors)))
        ancestors.append((depth, node))
    return paths


def _get_shuffle_keys(plan, pattern):
    """Return the first key of every hash shuffle downstream of each node matching ``pattern``."""
    return [
        re.findall(r"Exchange hashpartitioning\((\w+)", path)
        for path in _trace_plan_paths(plan, pattern)
    ]


def _assert_only_possible_matches_are_joined(rewrite_plan):
    """Assert that existing rows are shuffled by period either directly or after the join."""
    full_row_scan = r"FileScan parquet \[([^],]*,){6}"
    assert _get_shuffle_keys(rewrite_plan, full_row_scan) == [
        ["_period"],
        ["pcr_number", "_period"],
    ]


def _assert_untouched_rows_skip_shuffle(rewrite_plan):
    """Assert that existing rows that cannot match are written without a shuffle or a sort."""
    full_row_scan = r"FileScan parquet \[([^],]*,){6}"
    assert _get_shuffle_keys(rewrite_plan, full_row_scan) == [[], ["pcr_number"]]
    assert "Sort" not in _trace_plan_paths(rewrite_plan, full_row_scan)[0]


def _assert_enough_shuffle_partitions(plan, row_count):
    """Assert that the plan's only explicitly sized shuffle has enough partitions for ``row_count``."""
    [num_partitions] = re.findall(r"(\d+)\), REPARTITION_BY_NUM", plan)
    assert (
        int(num_partitions) * partitions.ROWS_PER_TASK
        >= row_count
        > 10 * partitions.ROWS_PER_TASK
    )


def _assert_measurements_are_repartitioned_first(df, folder):
    """Assert that ``fact_vital`` is repartitioned before any sort or aggregation."""
    [path] = _trace_plan_paths(
        get_physical_plan(df), r"FileScan parquet \[pcr_number#\d+,vital_type_key"
    )
    assert re.search("Exchange|Sort|Aggregate", path).group() == "Exchange"
    _assert_enough_shuffle_partitions(
        path, read_table(df.sparkSession, folder, mart.FACT_VITAL).count()
    )


def test_skewed_vital_set_is_ranked_before_shuffle(spark, monkeypatch):
    monkeypatch.setattr(partitions, "ROWS_PER_TASK", 20)
    readings = [*(("hot", sbp) for sbp in range(10, 60)), ("cold", 7)]
    vital_sets = (
        {"pcr_number": pcr, "vital_taken_time": T1, "sbp": sbp} for pcr, sbp in readings
    )
    vitals = create_table_df(spark, VITALS_STG, *vital_sets).repartition(4)
    types = create_table_df(
        spark, mart.DIM_VITAL_TYPE, {"vital_type_key": 1, "vital_type_code": "sbp"}
    )
    changes = get_vital_changes(vitals, create_table_df(spark, mart.FACT_VITAL), types)
    assert re.search("WindowGroupLimit .* Partial", get_physical_plan(changes))
    assert_rows(changes, "pcr_number value_text", [("hot", "59"), ("cold", "7")])


def test_read_overlap_prunes_rows_for_batch_too_large_to_broadcast(
    spark, warehouse, large_batches
):
    time_expr = "TIMESTAMP_NTZ'2025-01-01' + id * INTERVAL 1 SECOND"
    existing = spark.range(2_000).selectExpr(
        "string(id % 7) AS pcr_number",
        f"{time_expr} AS vital_taken_time",
        "id AS vital_type_key",
    )
    existing.write.parquet(f"{warehouse.root}/given")
    warehouse.adopt(mart.FACT_VITAL, f"{warehouse.root}/given")
    overlap = warehouse.read_overlap(
        mart.FACT_VITAL, existing.filter("vital_type_key < 30")
    )
    overlap_keys = [row.vital_type_key for row in overlap.collect()]
    assert set(overlap_keys) >= set(range(30))
    assert len(set(overlap_keys)) == len(overlap_keys) < 150


def test_untouched_measurements_skip_join(
    spark, small_sample, large_batches, write_plans
):
    fact = discover_queries()["upsert_fact_vital_corrected"](spark, small_sample)
    assert_matches_sql(fact, small_sample, plans_sql.CORRECTED_MEASUREMENT_FACT_SQL)
    _assert_only_possible_matches_are_joined(write_plans["fact_vital"][1])


def test_large_promotion_joins_only_candidate_fact_rows(
    spark, small_sample, large_batches, write_plans
):
    reports = discover_queries()["promote_mart"](spark, small_sample)
    assert_matches_sql(reports, small_sample, plans_sql.PROMOTED_REPORTS_SQL)
    for fact in ("fact_incident", "fact_vital"):
        _assert_only_possible_matches_are_joined(write_plans[fact][1])


def test_streaming_merge_shuffles_only_by_period_after_unpivot(
    spark, small_sample, large_batches, write_plans
):
    fact = discover_queries()["stream_promote_vitals"](spark, small_sample)
    assert_matches_sql(fact, small_sample, streaming_sql.STREAMED_MEASUREMENT_FACT_SQL)
    assert _get_shuffle_keys(write_plans["fact_vital"][0], "Generate|Expand") == [
        ["_period"]
    ]


def test_large_merge_handles_edge_cases(spark, awkward, monkeypatch, write_plans):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", 64)
    fact = discover_queries()["upsert_fact_vital"](spark, awkward)
    assert_matches_sql(fact, awkward, plans_sql.MEASUREMENT_FACT_SQL)
    changes_plan, rewrite_plan = write_plans["fact_vital"]
    assert _get_shuffle_keys(changes_plan, "Generate|Expand") == [["_period"]]
    _assert_only_possible_matches_are_joined(rewrite_plan)


def test_resumed_promotion_rewrites_each_fact_once(
    spark, small_sample, large_batches, write_plans
):
    counts = discover_queries()["resume_promotion"](spark, small_sample)
    assert_matches_sql(counts, small_sample, plans_sql.PROMOTION_COUNTS_SQL)
    for fact in ("fact_incident", "fact_vital"):
        _, rewrite_plan = write_plans[fact]
        _assert_only_possible_matches_are_joined(rewrite_plan)


def test_duplicate_vitals_check_bounds_partition_size(spark, small_sample, small_tasks):
    duplicates = discover_queries()["duplicate_vitals"](spark, small_sample)
    plan = get_physical_plan(duplicates)
    _assert_enough_shuffle_partitions(
        plan, discover_queries()["unpivot_vitals"](spark, small_sample).count()
    )
    assert _get_shuffle_keys(plan, "Generate|Expand") == [[], []]
    assert_matches_sql(duplicates, small_sample, quality_sql.DUPLICATE_VITALS_SQL)


def test_qa_gate_duplicate_check_bounds_partition_size(
    spark, small_sample, small_tasks, write_plans
):
    summary = discover_queries()["qa_gate"](spark, small_sample)
    [plan] = write_plans["duplicate_vitals"]
    _assert_enough_shuffle_partitions(
        plan, discover_queries()["unpivot_vitals"](spark, small_sample).count()
    )
    assert_matches_sql(summary, small_sample, quality_sql.GATE_SUMMARY_SQL)


def test_unique_key_check_bounds_partition_size(spark, small_sample, small_tasks):
    summary = discover_queries()["check_unique_keys"](spark, small_sample)
    _assert_measurements_are_repartitioned_first(summary, small_sample)
    assert_matches_sql(summary, small_sample, quality_sql.KEY_SUMMARY_SQL)


def test_vital_set_pivot_bounds_partition_size(spark, small_sample, small_tasks):
    vital_sets = discover_queries()["vital_sets_wide"](spark, small_sample)
    _assert_measurements_are_repartitioned_first(vital_sets, small_sample)
    assert_matches_sql(vital_sets, small_sample, clinical_sql.WIDE_SETS_SQL)


def test_large_partitions_are_rewritten_without_sort(spark, warehouse, monkeypatch):
    def upsert_reports(**days):
        rows = (
            {"pcr_number": pcr, "unit_dispatch_time": day} for pcr, day in days.items()
        )
        reports = create_table_df(spark, fact, *rows)
        warehouse.merge(fact, upsert(warehouse.read(fact), reports, fact.key))

    def spy_write(folder, table, rows, period):
        if period:
            sorted_reports.update(
                row.pcr_number for row in rows.select("pcr_number").collect()
            )
        return original_write(folder, table, rows, period)

    fact = mart.FACT_INCIDENT
    original_write = TableFolder.write
    sorted_reports = set()
    monkeypatch.setattr("runsheet.sources.warehouse.LARGE_PERIOD_ROWS", 3)
    upsert_reports(a=T1, b=T1, c=T1, d=T1, x=T2, y=T2)
    monkeypatch.setattr(TableFolder, "write", spy_write)
    upsert_reports(a=T3, x=T3)
    upsert_reports(b=T3)
    assert sorted_reports == set("abxy")
    expected = {"a": T3, "b": T3, "c": T1, "d": T1, "x": T3, "y": T2}
    assert_rows(warehouse.read(fact), "pcr_number unit_dispatch_time", expected.items())
    assert {part.period for part in warehouse.snapshot(fact).parts} == {
        *range(20250101, 20250104)
    }


def test_bulk_promotion_does_not_shuffle_untouched_rows(
    spark, awkward, monkeypatch, bulk_plans
):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", 64)
    reports = discover_queries()["promote_mart"](spark, awkward)
    assert_matches_sql(reports, awkward, plans_sql.PROMOTED_REPORTS_SQL)
    for fact in ("fact_incident", "fact_vital"):
        _assert_untouched_rows_skip_shuffle(bulk_plans[fact][1])


def test_bulk_rewrite_partitions_by_day_and_preserves_row_order(
    spark, warehouse, bulk_plans
):
    fact = mart.FACT_INCIDENT
    source_path = f"{warehouse.root}/given"
    days = dict(zip("fedcba", [T1, T2, None] * 2))
    rows = ({"pcr_number": pcr, "unit_dispatch_time": day} for pcr, day in days.items())
    create_table_df(spark, fact, *rows).coalesce(1).write.parquet(source_path)
    warehouse.adopt(fact, source_path)
    updates = create_table_df(
        spark, fact, {"pcr_number": "b", "unit_dispatch_time": T3}
    )
    warehouse.merge(fact, upsert(warehouse.read(fact), updates, fact.key))
    reports_by_period = {
        part.period: "".join(
            row.pcr_number for row in spark.read.parquet(folder).collect()
        )
        for part, folder in zip(warehouse.snapshot(fact).parts, warehouse.folders(fact))
    }
    assert reports_by_period == {20250101: "fc", 20250102: "e", 0: "da", 20250103: "b"}
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"


def test_batch_spanning_too_many_partitions_is_not_bulk(spark, warehouse, bulk_plans):
    time_expr = "TIMESTAMP_NTZ'2025-01-01' + id * INTERVAL 1 DAY AS unit_dispatch_time"
    reports = spark.range(OPEN_FILES_PER_TASK).selectExpr("id", time_expr)
    assert warehouse.is_bulk(mart.FACT_INCIDENT, reports.filter("id > 0"))
    assert not warehouse.is_bulk(mart.FACT_INCIDENT, reports)


def test_bulk_vitals_load_skips_shuffle_after_unpivot(
    spark, awkward, large_batches, bulk_plans
):
    fact = discover_queries()["upsert_fact_vital"](spark, awkward)
    assert_matches_sql(fact, awkward, plans_sql.MEASUREMENT_FACT_SQL)
    changes_plan, rewrite_plan = bulk_plans["fact_vital"]
    assert _get_shuffle_keys(changes_plan, "Generate|Expand") == [[]]
    _assert_untouched_rows_skip_shuffle(rewrite_plan)


def test_bulk_merge_rejects_duplicate_keys(spark, warehouse):
    fact = mart.FACT_INCIDENT
    report = {"pcr_number": "a", "unit_dispatch_time": T1}
    with pytest.raises(ConstraintError, match="not unique"):
        warehouse.merge(fact, create_table_df(spark, fact, report, report), bulk=True)
    assert not warehouse.snapshot(fact).parts


def test_resumed_bulk_promotion_reads_each_batch_once_without_period_shuffle(
    spark, awkward, bulk_plans, monkeypatch
):
    def spy_read_overlap(warehouse, table, *args):
        tables_read.append(table.name)
        return original_read_overlap(warehouse, table, *args)

    tables_read = []
    original_read_overlap = Warehouse.read_overlap
    monkeypatch.setattr(Warehouse, "read_overlap", spy_read_overlap)
    counts = discover_queries()["resume_promotion"](spark, awkward)
    assert_matches_sql(counts, awkward, plans_sql.PROMOTION_COUNTS_SQL)
    assert tables_read == ["fact_incident", "fact_vital"]
    for fact in tables_read:
        changes_plan, rewrite_plan = bulk_plans[fact]
        assert "hashpartitioning(_period" not in changes_plan + rewrite_plan


def test_qa_gate_avoids_broadcasting_reports_and_bounds_partition_size(
    spark, awkward, monkeypatch, write_plans
):
    measurement_count = discover_queries()["unpivot_vitals"](spark, awkward).count()
    monkeypatch.setattr(partitions, "ROWS_PER_TASK", measurement_count // 12)
    summary = discover_queries()["qa_gate"](spark, awkward)
    assert_matches_sql(summary, awkward, quality_sql.GATE_SUMMARY_SQL)
    [orphans_plan], [duplicates_plan] = (
        write_plans["orphan_records"],
        write_plans["duplicate_vitals"],
    )
    assert "Broadcast" not in orphans_plan
    assert orphans_plan.count("SortMergeJoin") == 2
    _assert_enough_shuffle_partitions(duplicates_plan, 2 * measurement_count)
