"""Test the corpus pipeline and every query on edge-case and empty tables. All texts are synthetic."""

import re

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from runsheet.llm import queries
from runsheet.llm.chat import format_windows
from runsheet.llm.pretokens import tokenizer_path
from runsheet.session import run_concurrently
from tests.helpers import get_physical_plan
from tests.llm.corpus import EDGE_CASE_TEXTS, junk, prose, table

BENCHMARK_ITEM = prose(500, 15)
IP_ADDRESS = "203.0.113.7"
CONFLICTING_COLUMN_NAMES = [
    "row",
    "id",
    "ids",
    "n_words",
    "fingerprint",
    "kept",
    "score",
    "spans",
    "pii",
    "a.b",
]
EXPECTED_SCHEMAS = {
    queries.simhash_groups: "fingerprint:string,component_id:bigint",
    queries.bpe_round_trip: "n_tokens:bigint,ids_sha256:string,decoded_sha256:string",
    queries.token_records: "start:bigint,n_tokens:bigint,ids_crc32:bigint",
    queries.benchmark_overlap: (
        "n_words:bigint,n_hit:bigint,n_items:bigint,items_sha256:string,contaminated:boolean"
    ),
    queries.quality_verdicts: (
        "n_words:bigint,word_chars:bigint,n_symbols:bigint,n_dup_lines:bigint,"
        "n_repeat_words:bigint,base_failed:boolean,kept:boolean"
    ),
    queries.quality_scores: "held_out:boolean,score:double,predicted:int",
    queries.token_counts: "n_bytes:bigint,n_tokens:bigint,over_limit:boolean",
    queries.pseudonymized_documents: "text:string,n_replaced:bigint",
    queries.document_licenses: "licenses:array<string>,terms:string",
}

CLEAN_DOCS = [(seed, prose(seed, 80)) for seed in range(30)]
JUNK_DOCS = [(100 + seed, junk(seed, 80)) for seed in range(30)]
ROWS = [
    *CLEAN_DOCS,
    *JUNK_DOCS,
    (200, CLEAN_DOCS[0][1]),
    CLEAN_DOCS[1],
    (201, prose(201, 60) + BENCHMARK_ITEM),
    (202, f"{prose(202, 60)}{IP_ADDRESS}"),
    (None, prose(203, 60)),
    *enumerate(EDGE_CASE_TEXTS, 300),
]


def write_tables(spark, folder, doc_rows, labels, items):
    docs_df = table(spark, "doc_id LONG, text STRING", doc_rows).selectExpr(
        "*",
        "CAST(NULL AS STRING) AS lang",
        "CAST(length(text) AS LONG) AS n_chars",
        *(f"'extra' AS `{name}`" for name in CONFLICTING_COLUMN_NAMES),
    )
    labels = table(spark, "doc_id LONG, quality INT", labels).selectExpr(
        "*", "1 AS text"
    )
    items = table(spark, "item_id LONG, text STRING", items).selectExpr(
        "*", "1 AS doc_id"
    )
    for name, df in {
        "documents": docs_df,
        "labels": labels,
        "benchmark": items,
    }.items():
        df.coalesce(2).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def odd(spark, tmp_path_factory):
    labels = [(doc_id, int(doc_id < 100)) for doc_id, _ in CLEAN_DOCS + JUNK_DOCS] + [
        (None, 1),
        (201, None),
    ]
    return write_tables(
        spark,
        tmp_path_factory.mktemp("odd"),
        ROWS,
        labels,
        [(1, BENCHMARK_ITEM), (2, None)],
    )


@pytest.fixture(scope="module")
def empty(spark, tmp_path_factory):
    return write_tables(spark, tmp_path_factory.mktemp("empty"), [], [], [])


def test_each_stage_transforms_rows_and_preserves_columns(spark, odd, scratch):
    stage_dfs = [queries.read_corpus_table(spark, odd, "documents")]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(scratch.keep(stage(spark, stage_dfs[-1], odd)))
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])

    _, filtered, deduplicated, decontaminated, pseudonymized, encoded = (
        df.orderBy("doc_id").collect() for df in stage_dfs
    )
    long_doc_id = 300 + len(EDGE_CASE_TEXTS) - 1
    assert [row.doc_id for row in filtered] == [
        None,
        0,
        1,
        *range(1, 30),
        200,
        201,
        202,
        long_doc_id,
    ]
    assert [row.doc_id for row in deduplicated] == [
        None,
        *range(30),
        201,
        202,
        long_doc_id,
    ]
    assert decontaminated == [row for row in deduplicated if row.doc_id != 201]
    assert [
        new.doc_id
        for old, new in zip(decontaminated, pseudonymized, strict=True)
        if old != new
    ] == [202]
    assert all(
        IP_ADDRESS not in row.text and row.n_chars == len(row.text)
        for row in pseudonymized
    )
    assert {
        row[name] for row in pseudonymized for name in CONFLICTING_COLUMN_NAMES
    } == {"extra"}
    tokenizer = Tokenizer.from_file(tokenizer_path(queries.ENCODING_TOKENIZER))
    assert [row.ids for row in encoded] == [
        tokenizer.encode(row.text).ids for row in pseudonymized
    ]


def test_downstream_stages_accept_unfiltered_edge_case_rows(spark, odd):
    docs_df = queries.read_corpus_table(spark, odd, "documents")
    downstream_stages = corpus_pipeline.STAGES[1:]
    jobs = [
        lambda stage=stage: stage(spark, docs_df, odd).collect()
        for _, stage in downstream_stages
    ]
    assert [len(ROWS) - len(rows) for rows in run_concurrently(spark, jobs)] == [
        4,
        1,
        0,
        0,
    ]


def test_pipeline_accepts_empty_tables(spark, empty):
    assert corpus_pipeline.run(spark, empty).collect() == []


@pytest.mark.parametrize("query", EXPECTED_SCHEMAS, ids=lambda query: query.__name__)
def test_queries_return_expected_schema_on_edge_case_and_empty_tables(
    spark, odd, empty, query
):
    edge_case_df, empty_df = run_concurrently(
        spark, [lambda path=path: query(spark, path) for path in (odd, empty)]
    )
    for df in (edge_case_df, empty_df):
        assert df.schema.simpleString().startswith(
            f"struct<doc_id:bigint,{EXPECTED_SCHEMAS[query]}"
        )
    assert len(edge_case_df.collect()) == len(ROWS) - (
        query is queries.document_licenses
    )
    assert empty_df.collect() == []


def test_native_operators_use_no_python_udfs(spark, sample):
    for df in (
        format_windows(queries.read_corpus_table(spark, sample, "conversations")),
        queries.pseudonymized_documents(spark, sample),
        queries.document_licenses(spark, sample),
    ):
        assert not re.search(
            "Python|Arrow|Pandas|ExistingRDD|Cartesian", get_physical_plan(df)
        )
