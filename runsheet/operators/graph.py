"""Graph algorithms that must scale to long chains and large groups."""

from collections.abc import Callable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from runsheet.functions.sketches import multiset_fingerprint
from runsheet.functions.syntax import exprs
from runsheet.operators.joins import lookup_dimension, prepare_for_skew_join
from runsheet.operators.reshape import stack
from runsheet.sources.scratch import ScratchFolder

EDGES_PER_CHUNK = 1_000_000
# Groups up to this size are expanded into all member pairs, at a bounded cost per member.
SMALL_GROUP_THRESHOLD = 8
_BUCKETS_PER_GROUP = 16

Batches = Iterator[pa.RecordBatch]


def connected_components(
    edges: DataFrame, scratch: ScratchFolder, edges_per_chunk: int = EDGES_PER_CHUNK
) -> DataFrame:
    """Label each ``node`` in the edges ``(a, b)`` with a representative node of its ``component``.

    Each iteration contracts nodes into the lowest-ranked node they are connected to within a
    bounded chunk of edges. Ranks are rehashed every iteration, so the graph shrinks by a constant
    factor each time and a chain of length n takes O(log n) iterations. Nodes that have only
    self-loops are excluded.
    """
    mappings = []
    find_roots = _make_chunk_root_finder(edges_per_chunk)
    node_type = edges.schema["a"].dataType.simpleString()
    edges = scratch.keep(edges.filter("a != b").distinct())
    for seed in count():
        symmetric = stack(edges, [], ["a", "b"], [("a", "b"), ("b", "a")]).hint(
            "rebalance", "a"
        )
        ranked = symmetric.selectExpr(
            "*", *(f"xxhash64({n}, {seed}) AS {n}_rank" for n in "ab")
        )
        roots = ranked.mapInArrow(
            find_roots, f"node {node_type}, root {node_type}, rank LONG"
        )
        min_roots = roots.groupBy("node").agg(
            *exprs("min(struct(rank, root)).root AS component")
        )
        mapping = scratch.keep(min_roots)
        mappings.append(mapping)
        edges = lookup_dimension(edges, mapping, ("a", "node"), "component AS new_a")
        edges = lookup_dimension(edges, mapping, ("b", "node"), "component AS new_b")
        contracted = edges.selectExpr(
            "least(new_a, new_b) AS a", "greatest(new_a, new_b) AS b"
        )
        edges = scratch.keep(contracted.filter("a != b").distinct())
        if edges.isEmpty():
            break

    components = mappings.pop()
    for previous in reversed(mappings):
        joined = lookup_dimension(
            previous, components, ("component", "node"), "component AS final"
        )
        resolved = joined.selectExpr("node", "coalesce(final, component) AS component")
        components = scratch.keep(resolved)
    return components


def count_distinct_neighbors(groups: DataFrame) -> DataFrame:
    """For each ``member`` in the ``members`` arrays, count the other members in any of its groups.

    The distinct count is exact, but only small groups are expanded into pairs. Members of exactly
    the same large groups share a fingerprint (``circle``), and their large-group neighbors are
    computed once per fingerprint.
    """
    is_small = f"array_size(members) <= {SMALL_GROUP_THRESHOLD}"
    memberships = (
        groups.filter(f"NOT {is_small}")
        .selectExpr("members", "sha2(to_json(members), 256) AS team")
        .selectExpr("team", "explode(members) AS member")
    )
    fingerprints = memberships.groupBy("member").agg(
        *exprs(f"{multiset_fingerprint('team')} AS circle")
    )
    representatives = fingerprints.groupBy("circle").agg(
        *exprs("min(member) AS member")
    )
    # Spark only detects skew in a join's input, so salt the join to spread a large group's output.
    salt = f"pmod(xxhash64(member), {_BUCKETS_PER_GROUP}) AS lane"
    neighbors = (
        memberships.join(representatives, "member")
        .selectExpr(
            "team", "circle", f"explode(sequence(0L, {_BUCKETS_PER_GROUP - 1})) AS lane"
        )
        .join(
            memberships.selectExpr("team", salt, "member AS companion"),
            ["team", "lane"],
        )
        .select("circle", "companion")
        .distinct()
    )
    large_group_counts = fingerprints.join(
        prepare_for_skew_join(neighbors.groupBy("circle").count()), "circle"
    )
    small_group_only_pairs = (
        groups.filter(is_small)
        .selectExpr("members", "explode(members) AS member")
        .selectExpr("member", "explode(members) AS companion")
        .distinct()
        .join(prepare_for_skew_join(fingerprints), "member", "left")
        .join(prepare_for_skew_join(neighbors), ["circle", "companion"], "left_anti")
    )
    return (
        large_group_counts.select("member", "count")
        .union(small_group_only_pairs.selectExpr("member", "1"))
        .groupBy("member")
        .agg(*exprs("sum(count) - 1 AS companions"))
    )


def _make_chunk_root_finder(edges_per_chunk: int) -> Callable[[Batches], Batches]:
    """Build a function that maps each node to its lowest-ranked connected node per edge chunk.

    The functions are nested so they are pickled by value and executors need not import them.
    """

    def find_chunk_roots(chunk: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        edges = pa.Table.from_batches(chunk)
        endpoints = pa.concat_arrays(
            edges["a"].chunks + edges["b"].chunks
        ).dictionary_encode()
        codes = endpoints.indices.to_numpy()
        ranks = np.empty(len(endpoints.dictionary), np.int64)
        ranks[codes] = np.concatenate([edges["a_rank"], edges["b_rank"]])
        # Union-find over nodes numbered by rank: link each edge's higher root to its lower root,
        # then compress paths, until both endpoints of every edge have the same root.
        by_rank = np.argsort(ranks)
        a, b = np.argsort(by_rank)[codes].reshape(2, -1)
        root = np.arange(len(ranks))
        while (root[a] != root[b]).any():
            np.minimum.at(
                root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b])
            )
            while (root != root[root]).any():
                root = root[root]
        nodes = endpoints.dictionary.take(by_rank)
        ranks = ranks[by_rank]
        return pa.table(
            {"node": nodes, "root": nodes.take(root), "rank": ranks[root]}
        ).to_batches()

    def process_partition(batches: Batches) -> Batches:
        chunk = []
        for batch in batches:
            chunk.append(batch)
            if sum(map(len, chunk)) >= edges_per_chunk:
                yield from find_chunk_roots(chunk)
                chunk = []
        if chunk:
            yield from find_chunk_roots(chunk)

    return process_partition
