"""Test the generic operators against known examples and brute-force implementations."""

import random
from collections import defaultdict
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql.types import ArrayType

from runsheet.functions.syntax import exprs
from runsheet.model.table import INT, LONG, TEXT, TIME, Field, Table
from runsheet.operators import merge, percentiles, timeline
from runsheet.operators.graph import connected_components, count_distinct_neighbors
from runsheet.operators.keys import assign_surrogate_keys
from runsheet.operators.ranking import SortOrder
from runsheet.operators.reshape import conform_to_schema
from tests.helpers import assert_rows, to_row_multiset, write_parquet

MIDNIGHT = datetime(2024, 3, 10)
CHANGE_COLUMNS = f"k v {merge.IS_UPDATE}"


@pytest.fixture
def frame(spark, tmp_path_factory):
    """Return a factory that builds a DataFrame from tuples, with columns given as ``name=type``."""

    def create_df(rows, **types):
        table = Table("test", "rows", tuple(Field(*column) for column in types.items()))
        path = tmp_path_factory.mktemp("rows") / "rows.parquet"
        write_parquet(path, table, [dict(zip(types, row)) for row in rows])
        return spark.read.schema(table.schema).parquet(str(path))

    return create_df


@pytest.mark.parametrize(
    ("operator", "updates"),
    [
        (merge.insert_missing, []),
        (merge.upsert, [("changed", 2, True), ("nulled", None, True)]),
        (merge.upsert_coalesce, [("changed", 2, True)]),
    ],
)
def test_merges_return_only_inserted_and_updated_rows(frame, operator, updates):
    target_df = frame(
        [("same", 1), ("changed", 1), ("nulled", 1), ("absent", 1)], k=TEXT, v=INT
    )
    source_df = frame(
        [("same", 1), ("changed", 2), ("nulled", None), ("new", None)], k=TEXT, v=INT
    )
    assert_rows(
        operator(target_df, source_df, ["k"]),
        CHANGE_COLUMNS,
        [("new", None, False), *updates],
    )


def test_upsert_by_order_selects_top_ranked_row_and_keeps_target_on_tie(frame):
    target_df = frame(
        [("a", 2, "x"), ("b", 2, "y"), ("c", None, None)], k=TEXT, v=INT, t=TEXT
    )
    source_rows = [
        ("a", 2, "x"),
        ("a", None, "a"),
        ("b", 2, "x"),
        ("b", 2, None),
        ("c", 0, None),
    ]
    source_df = frame(source_rows, k=TEXT, v=INT, t=TEXT)
    changes_df = merge.upsert_best(
        target_df, source_df, ["k"], [SortOrder("v", descending=True), SortOrder("t")]
    )
    assert_rows(changes_df, "k v t", [("b", 2, "x"), ("c", 0, None)])


def test_surrogate_keys_are_unique_and_independent_of_partitioning(spark):
    members_df = spark.range(3_000).selectExpr(
        "string(id) AS code", "IF(id < 50, id, NULL) AS key"
    )
    first, second = (
        dict(
            assign_surrogate_keys(
                members_df.repartition(n), ["code"], "key", 99
            ).collect()
        )
        for n in (1, 7)
    )
    assert first == second
    assert len(set(first.values())) == 3_000
    assert all(
        key == int(code) if int(code) < 50 else key > 99 for code, key in first.items()
    )


def test_defaults_fill_missing_columns_but_not_nulls(frame):
    fields = [
        Field("absent", TEXT, default="x"),
        Field("n", LONG, default=5),
        Field("bare", INT),
    ]
    assert conform_to_schema(
        frame([(None, "extra")], n=INT, e=TEXT), fields
    ).collect() == [("x", None, None)]


def test_percentiles_match_numpy(frame):
    rng = random.Random(1)
    groups = {
        size: [rng.randrange(40) for _ in range(size)] for size in (1, 2, 10, 11, 500)
    }
    rows = [
        (size, value) for size, values in groups.items() for value in (*values, None)
    ]
    histogram_df = percentiles.cumulative_histogram(
        frame(rows, g=INT, x=LONG), ["g"], "x"
    )
    actual_df = histogram_df.groupBy("g").agg(
        *exprs(
            percentiles.interpolated_percentile(90),
            percentiles.nearest_rank_percentile(90),
            percentiles.mean(),
        )
    )
    assert to_row_multiset(actual_df.collect()) == to_row_multiset(
        (
            size,
            np.percentile(x, 90),
            np.percentile(x, 90, method="inverted_cdf"),
            np.mean(x),
        )
        for size, x in groups.items()
    )


def _generate_keyed_timestamps(seed, count):
    rng = random.Random(seed)
    return [
        (rng.choice("aab"), MIDNIGHT + timedelta(minutes=10 * rng.randrange(-150, 150)))
        for _ in range(count)
    ]


def test_previous_times_are_found_across_empty_hour_buckets(frame):
    events = _generate_keyed_timestamps(2, 200)
    ordered = sorted(set(events))
    expected = [
        (*curr, prev[1])
        for prev, curr in zip(ordered, ordered[1:])
        if prev[0] == curr[0]
    ]
    actual_df = timeline.get_previous_times(
        frame([*events, ("a", None)], k=TEXT, t=TIME), ["k"], "t"
    )
    assert_rows(actual_df, "k t previous_time", expected)


def test_asof_join_matches_brute_force(frame):
    events = _generate_keyed_timestamps(3, 200)
    tolerance = timedelta(minutes=30)
    observations = [
        (*row, value)
        for value, row in enumerate(sorted(set(_generate_keyed_timestamps(4, 200))))
    ]
    expected = []
    for key, time in events:
        matches = [
            (t, value)
            for k, t, value in observations
            if k == key and abs(t - time) <= tolerance
        ]
        before = max((match for match in matches if match[0] <= time), default=None)
        after = min((match for match in matches if match[0] > time), default=None)
        expected.append((key, time, before, after))
    input_dfs = frame(events, k=TEXT, time=TIME), frame(
        observations, k=TEXT, time=TIME, value=INT
    )
    assert_rows(
        timeline.asof_join_nearest(*input_dfs, ["k"], 1_800),
        "k time before after",
        expected,
    )


def test_interval_ending_on_the_hour_is_excluded_from_next_hour(frame):
    half_hour, one_am, two_am = (
        MIDNIGHT + timedelta(hours=hours) for hours in (0.5, 1, 2)
    )
    intervals_df = frame(
        [(half_hour, two_am), (MIDNIGHT, half_hour)], opens=TIME, closes=TIME
    )
    assert_rows(
        timeline.count_open_intervals(intervals_df, [], timeline.HOUR),
        "period_start moment open started",
        [
            (MIDNIGHT, MIDNIGHT, 1, 1),
            (MIDNIGHT, half_hour, 1, 1),
            (MIDNIGHT, one_am, 0, 0),
            (one_am, one_am, 1, 0),
            (one_am, two_am, 0, 0),
        ],
    )


def test_connected_components_merges_chain_and_hub_across_chunks(
    frame, scratch, configure
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "200"})
    edges = [(f"chain{n}", f"chain{n + 1}") for n in range(1_000)]
    edges += [("hub", f"hub{n}") for n in range(500)] + [
        ("pa\0ir", "pa\0rt"),
        ("self", "self"),
    ]
    random.Random(5).shuffle(edges)
    components_df = connected_components(
        frame(edges, a=TEXT, b=TEXT), scratch, edges_per_chunk=200
    )
    nodes_by_component = defaultdict(set)
    for node, component in components_df.collect():
        nodes_by_component[component].add(node)
    actual = sorted(
        (len(nodes), {node[0] for node in nodes})
        for nodes in nodes_by_component.values()
    )
    assert actual == [(2, {"p"}), (501, {"h"}), (1_001, {"c"})]


def test_distinct_neighbor_counts_match_brute_force(frame):
    rng = random.Random(6)
    groups = [
        rng.sample(range(150), rng.choice([0, 1, 2, 3, 8, 9, 20])) for _ in range(60)
    ]
    expected = {
        member: len(set().union(*(group for group in groups if member in group))) - 1
        for member in set().union(*groups)
    }
    rows = [(members,) for members in (*groups, *groups[:20], None)]
    assert (
        dict(count_distinct_neighbors(frame(rows, members=ArrayType(INT))).collect())
        == expected
    )


def test_large_overlapping_groups_avoid_pairwise_expansion(frame):
    rows = [(list(range(start, start + 60_000)),) for start in (0, 20_000)]
    counts_df = (
        count_distinct_neighbors(frame(rows, members=ArrayType(INT)))
        .groupBy("companions")
        .count()
    )
    assert dict(counts_df.collect()) == {59_999: 40_000, 79_999: 40_000}
