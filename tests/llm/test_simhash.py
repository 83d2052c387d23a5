import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from runsheet.llm import queries, simhash
from runsheet.llm.bit_slices import find_close_pairs
from runsheet.llm.simhash import (
    drop_near_duplicates,
    link_fingerprints,
    near_duplicate_groups,
    with_fingerprints,
)
from tests.helpers import assert_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_column_by_doc_id,
    create_documents_df,
    prose,
    table,
)

UINT64_MASK = (1 << 64) - 1


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )


def find_connected_components(nodes, edges):
    labels = {node: node for node in nodes}
    while any(labels[a] != labels[b] for a, b in edges):
        for a, b in edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def generate_clustered_fingerprints(seed, n_clusters, cluster_size):
    rng = random.Random(seed)
    return [
        centre ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 6)))
        for centre in [rng.getrandbits(64) for _ in range(n_clusters)]
        for _ in range(cluster_size)
    ]


def test_fingerprints_match_reference_simhash(spark):
    fingerprints = collect_column_by_doc_id(
        with_fingerprints(create_documents_df(spark, EDGE_CASE_TEXTS)), "fingerprint"
    )
    assert [value & UINT64_MASK for value in fingerprints] == list(
        map(plain_fingerprint, EDGE_CASE_TEXTS)
    )


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4, 7, 8])
def test_bit_slices_find_pairs_within_hamming_radius_per_bucket(radius):
    fingerprints = generate_clustered_fingerprints(radius, 3, 110)
    bucket_sizes = [1, 63, 64, 2, 130, 70]
    bucket_ends = np.repeat(np.cumsum(bucket_sizes), bucket_sizes)
    expected = [
        (i, j)
        for i, j in combinations(range(len(fingerprints)), 2)
        if j < bucket_ends[i]
        and (fingerprints[i] ^ fingerprints[j]).bit_count() <= radius
    ]
    assert (
        sorted(
            zip(
                *find_close_pairs(
                    np.array(fingerprints, np.uint64), bucket_ends, radius
                )
            )
        )
        == expected
    )


def test_splitting_oversized_buckets_preserves_connected_components(spark, scratch):
    fingerprints = np.array(
        sorted(set(generate_clustered_fingerprints(1, 2, 200))), np.uint64
    ).view(np.int64)
    fingerprints = fingerprints.tolist()
    close_pairs = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) & UINT64_MASK).bit_count() <= 3
    ]
    fingerprints_df = table(spark, "fingerprint LONG", zip(fingerprints))
    edges = link_fingerprints(fingerprints_df, scratch, bucket_size=32).collect()
    assert find_connected_components(fingerprints, edges) == find_connected_components(
        fingerprints, close_pairs
    )


def test_groups_match_brute_force(spark, sample, tmp_path):
    texts = collect_column_by_doc_id(
        queries.read_corpus_table(spark, sample, "documents"), "text"
    )
    near_duplicates = [prose(7, n_words) for n_words in range(1000, 1400, 5)]
    create_documents_df(spark, texts + near_duplicates).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    fingerprints = dict(enumerate(map(plain_fingerprint, texts + near_duplicates)))
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 3
    ]
    assert any(fingerprints[a] != fingerprints[b] for a, b in edges)
    expected = [
        (i, f"{fingerprints[i]:016x}", component_id)
        for i, component_id in find_connected_components(fingerprints, edges).items()
    ]
    groups_df = queries.simhash_groups(spark, str(tmp_path))
    assert_rows(groups_df, "doc_id fingerprint component_id", expected)


def test_blank_texts_form_one_group_and_null_ids_sort_last(spark, scratch):
    rows = [(5, None), (3, ""), (None, " "), (None, "alone here")]
    groups_df = near_duplicate_groups(
        table(spark, "doc_id LONG, text STRING", rows), scratch
    )
    expected = [(5, 3, False), (3, 3, True), (None, 3, False), (None, None, True)]
    assert_rows(groups_df, "doc_id component_id is_first", expected)


def test_hot_key_rows_are_spread_across_partitions(
    spark, scratch, configure, monkeypatch
):
    configure(
        {
            "spark.sql.adaptive.enabled": False,
            "spark.sql.autoBroadcastJoinThreshold": -1,
        }
    )
    monkeypatch.setattr(simhash, "HOT_FINGERPRINTS", 1)
    text_expr = "IF(id % 2 = 0, 'hot', sha1(string(id DIV 4))) AS text"
    docs_df = spark.range(0, 800, numPartitions=8).selectExpr("id AS doc_id", text_expr)
    groups_df = near_duplicate_groups(docs_df, scratch).selectExpr(
        "*", "spark_partition_id() AS task"
    )
    rows = sorted(groups_df.collect())
    assert [row.component_id for row in rows] == [
        n % 2 * (n // 4 * 4 + 1) for n in range(800)
    ]
    assert len({row.task for row in rows if row.component_id == 0}) > 1


def test_deduplication_keeps_one_row_per_group_with_duplicate_ids(spark, scratch):
    a, b, c, d = (prose(seed, 50) for seed in range(4))
    rows = [
        (0, a, "x"),
        (1, a, "x"),
        (1, b, "x"),
        (2, c, "y"),
        (2, c, "x"),
        (2, c, "x"),
    ]
    rows += [(None, a, "x"), (None, d, "x"), (7, c.encode().upper().decode(), "x")]
    deduplicated_df = drop_near_duplicates(
        table(spark, "doc_id LONG, text STRING, row STRING", rows), scratch
    )
    assert_rows(
        deduplicated_df,
        "doc_id text row",
        [(0, a, "x"), (1, b, "x"), (2, c, "x"), (None, d, "x")],
    )
