"""Test that warehouse writes are validated, atomic and idempotent, and rewrite minimal data."""

import os
from dataclasses import astuple, replace
from datetime import datetime, timedelta
from unittest.mock import Mock

import pytest

from runsheet.functions.syntax import literal
from runsheet.model.mart import DIM_UNIT, FACT_INCIDENT
from runsheet.model.table import INT, TEXT, TIME, Field, Table
from runsheet.operators import joins
from runsheet.operators.constraints import ConstraintError
from runsheet.operators.merge import insert_missing, upsert
from runsheet.plans.loads import repair_keys
from runsheet.sources.files import HadoopFileSystem
from runsheet.sources.scratch import new_work_folder
from runsheet.sources.table_folder import Load
from runsheet.sources.tables import read_table, create_sandbox
from tests.helpers import assert_rows, get_physical_plan, create_table_df, write_parquet

JANUARY, FEBRUARY, MARCH = (datetime(2024, month, 5) for month in (1, 2, 3))
CALLS = Table(
    "mart",
    "calls",
    (Field("pcr_number", TEXT, "The report"), Field("called", TIME)),
    key=("pcr_number",),
    date_column="called",
)


def _create_calls_df(spark, **calls):
    return create_table_df(
        spark, CALLS, *({"pcr_number": k, "called": v} for k, v in calls.items())
    )


def _upsert_calls(warehouse, load=None, **calls):
    changes_df = upsert(
        warehouse.read(CALLS), _create_calls_df(warehouse.spark, **calls), CALLS.key
    )
    warehouse.merge(CALLS, changes_df, load)


def _add_unit(warehouse, code):
    unit_df = create_table_df(warehouse.spark, DIM_UNIT, {"unit_code": code})
    warehouse.merge(
        DIM_UNIT, insert_missing(warehouse.read(DIM_UNIT), unit_df, DIM_UNIT.key)
    )
    return warehouse.read(DIM_UNIT).filter(f"unit_code = '{code}'").first().unit_key


@pytest.mark.parametrize("broadcast_limit", [0, 100, joins.BROADCAST_LIMIT_BYTES])
def test_merge_rewrites_only_partitions_with_replaced_rows(
    warehouse, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", broadcast_limit)
    next_day = JANUARY + timedelta(1)
    _upsert_calls(warehouse, moves=JANUARY, stays=next_day, dated=None, undated=None)
    before = warehouse.snapshot(CALLS)
    before_df = warehouse.read(CALLS)
    _upsert_calls(warehouse, moves=next_day, dated=MARCH)

    after = warehouse.snapshot(CALLS)
    assert [part.period for part in after.parts if part in before.parts] == [20240106]
    assert not after.parts_in([20240105])
    expected = {"moves": next_day, "stays": next_day, "dated": MARCH, "undated": None}
    assert_rows(warehouse.read(CALLS), "pcr_number called", expected.items())
    assert dict(before_df.collect())["moves"] == JANUARY
    assert sorted(os.listdir(f"{warehouse.root}/mart/calls")) == [
        "current.json",
        "data",
    ]


def test_shuffle_join_rewrite_produces_one_file_per_day(
    spark, warehouse, monkeypatch, configure
):
    called_expr = f"{literal(JANUARY)} + id % 3 * INTERVAL 1 DAY AS called"
    calls_df = spark.range(600).selectExpr("string(id) AS pcr_number", called_expr)
    warehouse.overwrite(CALLS, calls_df)
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", 0)
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    _upsert_calls(warehouse, **dict.fromkeys("012", MARCH))
    assert len(warehouse.read(CALLS).inputFiles()) == 4
    assert warehouse.read(CALLS).count() == 600


def test_partition_is_compacted_at_folder_limit(warehouse, monkeypatch):
    monkeypatch.setattr("runsheet.sources.warehouse.FOLDERS_PER_PERIOD", 2)
    for name in "abc":
        _upsert_calls(warehouse, **{name: JANUARY})
    assert len(warehouse.folders(CALLS)) == 1
    assert_rows(warehouse.read(CALLS), "pcr_number", "abc")


def test_read_overlap_prunes_partitions_and_broadcasts_only_small_batches(
    spark, warehouse, monkeypatch
):
    table = replace(CALLS, key=("pcr_number", "called"))
    warehouse.overwrite(table, _create_calls_df(spark, a=JANUARY, b=JANUARY, c=MARCH))
    batch_df = _create_calls_df(spark, a=JANUARY, c=JANUARY)
    assert_rows(warehouse.read_overlap(table, batch_df), "pcr_number", [("a",)])

    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", 10)
    overlap_df = warehouse.read_overlap(table, batch_df)
    assert "Broadcast" not in get_physical_plan(overlap_df)
    assert_rows(overlap_df, "pcr_number", [("a",), ("b",)])


@pytest.mark.parametrize(
    ("rows", "problem"),
    [
        ([(1, " a1", "BLS")], "unit_code breaks normalized"),
        ([(1, "A1", "CCT")], "service_level breaks allowed_values"),
        ([(1, "A1", None)], "service_level breaks not_null"),
        ([(1, "A1", "BLS"), (2, "A1", "BLS")], r"\(unit_code\) is not unique"),
        ([(1, "A1", "BLS"), (1, "A2", "BLS")], r"\(unit_key\) is not unique"),
    ],
)
def test_constraint_violation_prevents_commit(spark, warehouse, rows, problem):
    units_df = create_table_df(
        spark, DIM_UNIT, *(dict(zip(DIM_UNIT.columns, row)) for row in rows)
    )
    with pytest.raises(ConstraintError, match=problem):
        warehouse.overwrite(DIM_UNIT, units_df)
    assert warehouse.snapshot(DIM_UNIT).schema is None


def test_merge_rejects_foreign_key_violation(spark, warehouse):
    report_df = create_table_df(
        spark, FACT_INCIDENT, {"pcr_number": "a", "unit_key": 7}
    )
    with pytest.raises(ConstraintError, match="unit_key names no member of dim_unit"):
        warehouse.merge(FACT_INCIDENT, report_df)


def test_writes_are_atomic_and_loads_are_idempotent(warehouse, crash_before):
    _upsert_calls(warehouse, Load("feed", 0), a=JANUARY)
    crash_before(CALLS)
    with pytest.raises(OSError):
        _upsert_calls(warehouse, Load("feed", 1), a=FEBRUARY)
    assert warehouse.read(CALLS).collect() == [("a", JANUARY)]

    _upsert_calls(warehouse, Load("feed", 1), a=FEBRUARY)
    _upsert_calls(warehouse, Load("feed", 1), a=MARCH)
    assert warehouse.read(CALLS).collect() == [("a", FEBRUARY)]


def test_load_row_counts_are_correct_after_unlogged_write(warehouse):
    def upsert_and_get_counts(load_number, **calls):
        _upsert_calls(warehouse, Load("feed", load_number), **calls)
        return astuple(warehouse.snapshot(CALLS).receipts["feed"])[1:5]

    assert upsert_and_get_counts(0, a=JANUARY, b=MARCH) == (0, 2, 0, 2)
    assert upsert_and_get_counts(1, a=FEBRUARY, c=MARCH) == (2, 1, 1, 3)
    _upsert_calls(warehouse, d=MARCH)
    assert upsert_and_get_counts(2, a=JANUARY) == (4, 0, 1, 4)


def test_deleted_surrogate_keys_are_never_reused(warehouse, tmp_path):
    write_parquet(
        tmp_path / "old.parquet",
        FACT_INCIDENT,
        [{"pcr_number": "a", "unit_key": 5_000}],
    )
    warehouse.adopt(FACT_INCIDENT, str(tmp_path / "old.parquet"))
    first_key = _add_unit(warehouse, "A1")
    warehouse.overwrite(DIM_UNIT, warehouse.read(DIM_UNIT).limit(0))
    assert 5_000 < first_key < _add_unit(warehouse, "A1")


def test_create_adds_missing_columns_idempotently_and_preserves_extra_columns(
    warehouse, tmp_path
):
    station = Field("station", INT)
    legacy_table = replace(
        DIM_UNIT, fields=(*DIM_UNIT.pick("unit_key", "unit_code"), station)
    )
    write_parquet(
        tmp_path / "old.parquet",
        legacy_table,
        [{"unit_key": 1, "unit_code": "X", "station": 4}],
    )
    warehouse.adopt(DIM_UNIT, str(tmp_path / "old.parquet"))
    warehouse.create(DIM_UNIT)
    initial_snapshot = warehouse.snapshot(DIM_UNIT)
    warehouse.create(DIM_UNIT)
    assert warehouse.snapshot(DIM_UNIT) == initial_snapshot
    assert warehouse.read(DIM_UNIT.widened(station)).collect() == [
        (1, "X", "UNKNOWN", None, 4)
    ]
    with pytest.raises(FileExistsError):
        warehouse.adopt(DIM_UNIT, str(tmp_path / "old.parquet"))


def test_merge_and_key_repair_preserve_extra_column_values(spark, warehouse, tmp_path):
    unit_table, report_table = (
        table.widened(Field("station", INT)) for table in (DIM_UNIT, FACT_INCIDENT)
    )
    rows = [
        {
            "pcr_number": code,
            "unit_code": code,
            "unit_key": n,
            "service_level": "BLS",
            "station": n,
        }
        for n, code in enumerate(["A1", "A2"], start=8)
    ]
    write_parquet(tmp_path / unit_table.name, unit_table, rows)
    write_parquet(
        tmp_path / report_table.name,
        report_table,
        [row | {"unit_key": 8} for row in rows],
    )
    for table in (DIM_UNIT, FACT_INCIDENT):
        warehouse.adopt(table, str(tmp_path / table.name))
        warehouse.create(table)

    update_df = spark.sql("SELECT 'A2' AS unit_code, 'ALS' AS service_level")
    warehouse.merge(DIM_UNIT, upsert(warehouse.read(DIM_UNIT), update_df, DIM_UNIT.key))
    repair_keys(warehouse)
    assert_rows(
        warehouse.read(unit_table), "service_level station", [("BLS", 8), ("ALS", 9)]
    )
    assert_rows(warehouse.read(report_table), "unit_key station", [(8, 8), (9, 9)])


def test_rename_over_overwrites_existing_pointer_file(spark, tmp_path):
    fs = HadoopFileSystem(spark, str(tmp_path))
    names = ("draft", "pointer")
    for name in names:
        (tmp_path / name).write_text(name)
    fs._rename_over(*(fs._path(str(tmp_path / name)) for name in names))
    assert (tmp_path / "pointer").read_text() == "draft"


def test_adopt_supports_custom_partitioning(spark, warehouse, tmp_path):
    _create_calls_df(spark, a=JANUARY).write.partitionBy("pcr_number").parquet(
        str(tmp_path / "old")
    )
    warehouse.adopt(CALLS, str(tmp_path / "old"))
    _upsert_calls(warehouse, b=MARCH)
    assert dict(warehouse.read(CALLS).collect()) == {"a": JANUARY, "b": MARCH}


def test_clear_preserves_later_rows_and_files_retain_column_comments(spark, warehouse):
    log_table = replace(CALLS, key=(), date_column=None)
    warehouse.append(log_table, _create_calls_df(spark, a=JANUARY))
    promoted_snapshot = warehouse.snapshot(log_table)
    for call_time in (FEBRUARY, MARCH):
        warehouse.append(
            log_table, _create_calls_df(spark, b=call_time), once_per=["pcr_number"]
        )
    warehouse.clear(log_table, promoted_snapshot)
    parquet_df = spark.read.parquet(*warehouse.folders(log_table))
    assert parquet_df.collect() == [("b", FEBRUARY)]
    assert parquet_df.schema["pcr_number"].metadata["comment"] == "The report"


def test_sandbox_writes_do_not_modify_source(spark, warehouse):
    _upsert_calls(warehouse, a=JANUARY, b=MARCH)
    sandbox = create_sandbox(spark, warehouse.root, CALLS)
    _upsert_calls(sandbox, a=FEBRUARY)
    assert dict(sandbox.read(CALLS).collect()) == {"a": FEBRUARY, "b": MARCH}
    assert dict(read_table(spark, warehouse.root, CALLS).collect()) == {
        "a": JANUARY,
        "b": MARCH,
    }


def test_work_folder_uses_checkpoint_dir_and_requires_it_on_cluster(spark):
    assert new_work_folder(spark).startswith(spark.conf.get("spark.checkpoint.dir"))
    cluster_spark = Mock(**{"conf.get.return_value": None})
    cluster_spark.sparkContext = Mock(
        master="yarn", **{"getCheckpointDir.return_value": None}
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_work_folder(cluster_spark)
