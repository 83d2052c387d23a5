import numpy as np
import pyarrow as pa
import pytest

from runsheet.llm import attention, queries
from runsheet.llm.quality_rules import (
    apply_quality_rules,
    fit_platt_scaling,
    train_ngram_model,
)
from runsheet.llm.sql import TEXT_MEASURES_SQL
from runsheet.llm.training import collect_labelled_sample, sigmoid
from tests.helpers import assert_matches_sql, assert_rows, get_physical_plan
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_column_by_doc_id,
    create_documents_df,
    junk,
    prose,
    table,
)


def create_labels_df(spark, rows):
    return table(spark, "doc_id LONG, quality INT", rows)


@pytest.fixture(scope="module")
def corpus(spark, sample):
    return [
        queries.read_corpus_table(spark, sample, name)
        for name in ("documents", "labels")
    ]


def test_sample_is_bounded_deterministic_and_excludes_invalid_labels(spark):
    docs_df = create_documents_df(spark, [f"text {doc_id:03}" for doc_id in range(50)])
    edge_case_labels = [
        (0, None),
        (1, 2),
        (2, 0),
        (2, 1),
        (None, 1),
        (999, 1),
        (3, 1),
        (3, 1),
    ]
    texts, targets = collect_labelled_sample(
        docs_df, create_labels_df(spark, edge_case_labels)
    )
    assert (texts.to_pylist(), targets.tolist()) == (["text 003"], [1])

    labels_df = create_labels_df(spark, [(doc_id, doc_id % 2) for doc_id in range(50)])
    sampled_texts = collect_labelled_sample(docs_df, labels_df, max_rows=10)[
        0
    ].to_pylist()
    assert len(sampled_texts) == 10
    assert (
        collect_labelled_sample(docs_df.repartition(7), labels_df, max_bytes=35)[
            0
        ].to_pylist()
        == sampled_texts[:4]
    )


def test_text_measures_match_sql(spark, sample):
    assert_matches_sql(
        queries.quality_verdicts(spark, sample), sample, TEXT_MEASURES_SQL
    )


def test_text_measures_and_threshold_boundaries(spark):
    repeated_phrase = "a b c d e f g h i " * 2
    fillers = [" ".join(map(str, range(size))) for size in (19, 20, 41, 42)]
    texts = [
        None,
        "é # <b>\n \n \né # <b>",
        *fillers[:2],
        repeated_phrase + fillers[2],
        repeated_phrase + fillers[3],
    ]
    docs_df = create_documents_df(spark, texts)
    verdicts_df = apply_quality_rules(
        docs_df, train_ngram_model(docs_df, create_labels_df(spark, []))
    )
    assert_rows(
        verdicts_df,
        "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words kept probability",
        [
            (0, 0, 0, 0, 0, 0, False, 0.5),
            (1, 4, 12, 6, 1, 0, False, 0.5),
            (2, 19, 28, 0, 0, 0, False, 0.5),
            (3, 20, 30, 0, 0, 0, True, 0.5),
            (4, 59, 90, 0, 0, 18, False, 0.5),
            (5, 60, 92, 0, 0, 18, True, 0.5),
        ],
    )
    assert "Exchange" not in get_physical_plan(verdicts_df)


def test_ngram_model_is_accurate_and_calibrated_on_held_out_documents(corpus):
    docs_df, labels_df = corpus
    verdicts_df = apply_quality_rules(
        docs_df, train_ngram_model(docs_df, labels_df.filter("doc_id % 3 > 0"))
    )
    held_out_df = verdicts_df.join(labels_df.filter("doc_id % 3 = 0"), "doc_id")
    probability, quality = np.array(
        held_out_df.select("probability", "quality").collect()
    ).T
    assert np.mean((probability >= 0.5) == quality) >= 0.96
    assert np.mean((probability - quality) ** 2) <= 0.03
    assert abs(probability.mean() - quality.mean()) <= 0.04


def test_platt_scaling_recovers_true_slope_and_intercept():
    rng = np.random.default_rng(0)
    margins = rng.normal(0, 10, 20_000)
    labels = rng.random(len(margins)) < sigmoid(0.3 * margins - 1)
    assert fit_platt_scaling(margins, labels) == pytest.approx((0.3, -1), abs=0.06)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    targets = np.array([1.0, 0.0, 1.0])
    features = attention.passage_features(pa.array([prose(1, 200), junk(2, 130), ""]))
    model = attention.initialize_model(rng, 0.2)
    model.output[:] = rng.normal(size=len(model.output))

    def compute_loss():
        return -np.log(
            np.abs(1 - targets - attention.forward(model, *features).scores)
        ).mean()

    for weights, gradient in zip(
        model, attention.compute_gradients(model, *features, targets)
    ):
        step = 1e-7 * rng.normal(size=weights.shape)
        base_loss = compute_loss()
        weights += step
        assert compute_loss() - base_loss == pytest.approx(
            np.sum(gradient * step), rel=1e-3
        )
        weights -= step


def test_attention_locates_junk_passage_from_document_labels(spark):
    def generate_document(seed, junk_position):
        generators = [
            junk if position == junk_position else prose for position in range(8)
        ]
        return " ".join(
            generate(8 * seed + i, 64) for i, generate in enumerate(generators)
        )

    junk_positions = [seed // 2 % 8 if seed % 2 else None for seed in range(240)]
    docs_df = create_documents_df(
        spark, [generate_document(*pair) for pair in enumerate(junk_positions)]
    )
    labels_df = create_labels_df(spark, [(seed, 1 - seed % 2) for seed in range(200)])
    scored_df = attention.score_documents(
        docs_df, attention.train_attention_model(docs_df, labels_df)
    )
    for row in scored_df.filter("doc_id >= 200").collect():
        assert row.n_passages == 8
        assert (None if row.score > 0.5 else row.top_passage) == junk_positions[
            row.doc_id
        ]


def test_classifier_is_accurate_on_held_out_documents(spark, sample, corpus):
    held_out_df = (
        queries.quality_scores(spark, sample)
        .filter("held_out")
        .join(corpus[1], "doc_id")
    )
    predicted, quality = np.array(
        held_out_df.select("predicted", "quality").collect()
    ).T
    assert all(np.mean(predicted[quality == label] == label) >= 0.9 for label in (0, 1))


def test_held_out_labels_do_not_leak_into_training(spark, sample, corpus, tmp_path):
    docs_df, labels_df = corpus
    flip_labels_expr = (
        "IF(crc32(CAST(doc_id AS STRING)) % 5 = 0, 1 - quality, quality) AS quality"
    )
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    labels_df.selectExpr("doc_id", flip_labels_expr).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    scores = [
        collect_column_by_doc_id(queries.quality_scores(spark, path), "score")
        for path in (sample, str(tmp_path))
    ]
    assert scores[0] == scores[1]


def test_single_class_training_predicts_smoothed_prior(spark):
    docs_df = create_documents_df(spark, EDGE_CASE_TEXTS)
    labels_df = create_labels_df(spark, [(0, 1), (4, 1)])
    scored_df = attention.score_documents(
        docs_df, attention.train_attention_model(docs_df, labels_df)
    )
    verdicts_df = apply_quality_rules(docs_df, train_ngram_model(docs_df, labels_df))
    assert collect_column_by_doc_id(scored_df, "score") + collect_column_by_doc_id(
        verdicts_df, "probability"
    ) == pytest.approx([0.75] * 22)
