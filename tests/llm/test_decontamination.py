import re

import numpy as np
import pyarrow as pa
import pytest

from runsheet.llm import decontamination, queries
from runsheet.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    remove_spans,
)
from runsheet.llm.sql import BENCHMARK_OVERLAP_SQL
from tests.helpers import assert_matches_sql, get_physical_plan
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_column_by_doc_id,
    create_documents_df,
    prose,
    table,
)

# Synthetic benchmark items.
QUESTION = "Which of the twelve moons of Zorb is made of blue cheese today?"
BENCHMARK_ITEMS = [
    (10, QUESTION),
    (9, "of the twelve moons of Zorb is made of blue cheese today, and which is not"),
    (10, QUESTION),
    (2, "Two words"),
    (None, "one"),
    (3, None),
    (4, "?!"),
    (5, "echo " * 12),
]
TEXTS = [
    *EDGE_CASE_TEXTS,
    f"Café first. {QUESTION.upper()} And which is not! Then more.",
    "the twelve moons of Zorb is made of blue",
    "which-of-the\ntwelve_moons, of zorb is made of",
    "two",
    "words",
    f"{prose(1, 500)} {QUESTION} {prose(2, 500)} two WORDS one",
]


def tokenize_words(text):
    return re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower())


def plain_overlap(text):
    words = tokenize_words(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item in BENCHMARK_ITEMS:
        size = min(len(item := tokenize_words(item)), 10)
        ngrams = (
            [item[i : i + size] for i in range(len(item) - size + 1)] if size else []
        )
        for i in range(len(words)):
            if words[i : i + size] in ngrams:
                matched_positions.update(range(i, i + size))
                matched_ids.add(item_id)
    return len(words), len(matched_positions), sorted(map(str, matched_ids - {None}))


@pytest.fixture(scope="module")
def items(spark):
    return table(spark, "item_id LONG, text STRING", BENCHMARK_ITEMS)


def test_contamination_matches_brute_force_without_shuffle(spark, items):
    result_df = find_contamination(create_documents_df(spark, TEXTS), items)
    rows = sorted(result_df.select("doc_id", "n_words", "n_hit", "item_ids").collect())
    assert [tuple(row)[1:] for row in rows] == list(map(plain_overlap, TEXTS))
    assert "Exchange" not in get_physical_plan(result_df)


def test_benchmark_over_broadcast_limit_gives_same_result(spark, items):
    docs_df = create_documents_df(spark, TEXTS + TEXTS[-6:])
    single_pass_rows, multi_pass_rows = (
        find_contamination(docs_df, items, bytes_per_pass=limit)
        .orderBy("doc_id")
        .collect()
        for limit in (1 << 20, 150)
    )
    assert multi_pass_rows == single_pass_rows


def test_hash_collisions_cause_no_false_positives(monkeypatch):
    monkeypatch.setattr("runsheet.llm.words.scramble", np.zeros_like)
    index = decontamination._build_index(
        pa.table({"item_id": ["1", "2"], "text": ["a b", "c d"]}), 10
    )
    _, spans, item_ids = decontamination._Scanner(*index)(
        pa.array(["a d c b", "x c d"])
    )
    assert (spans, item_ids) == ([[], [(1, 3, 2, 5)]], [[], ["2"]])


def test_removes_contaminated_spans_or_documents(spark, items):
    docs_df = create_documents_df(
        spark, [f"Café: {QUESTION} Thé, two words.", "Clean.", None, "one"]
    )
    assert collect_column_by_doc_id(remove_spans(docs_df, items), "text") == [
        "Café: ? Thé, .",
        "Clean.",
        None,
        "",
    ]
    assert collect_column_by_doc_id(drop_contaminated(docs_df, items), "text") == [
        "Clean.",
        None,
    ]
    assert drop_contaminated(docs_df, items.limit(0)).count() == 4


def test_benchmark_overlap_matches_sql(spark, sample):
    assert_matches_sql(
        queries.benchmark_overlap(spark, sample), sample, BENCHMARK_OVERLAP_SQL
    )
