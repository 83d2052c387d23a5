"""Bounded sampling of labelled documents for training the quality models."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runsheet.functions.syntax import exprs
from runsheet.llm.batches import sanitized_text
from runsheet.sources.scratch import ScratchFolder

SAMPLE_ROWS = 6000
SAMPLE_BYTES = 16 << 20


def collect_labelled_sample(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = SAMPLE_ROWS,
    max_bytes: int = SAMPLE_BYTES,
) -> tuple[pa.Array, np.ndarray]:
    """Collect full texts and ``quality`` labels, up to ``max_rows`` rows and ``max_bytes`` of text.

    Documents are sampled in order of their hashed id, so the sample does not depend on
    partitioning. Labels other than 0 or 1, and conflicting labels for a document, are ignored.
    """
    valid_labels = (
        labels.filter("quality IN (0, 1)")
        .groupBy("doc_id")
        .agg(*exprs("avg(quality) AS label"))
        .filter("label IN (0, 1)")
    )
    matched_labels = valid_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    sampled_labels = (
        matched_labels.withColumn("rank", F.xxhash64("doc_id"))
        .orderBy("rank")
        .limit(max_rows)
    )
    texts = docs.select("doc_id", "text").join(F.broadcast(sampled_labels), "doc_id")
    with ScratchFolder(docs.sparkSession) as scratch:
        texts = scratch.keep(
            texts.select("rank", sanitized_text().alias("text"), "label")
        )
        sizes = texts.groupBy("rank").agg(
            *exprs("count(*) AS n", "sum(octet_length(text)) AS size")
        )
        window = "OVER (ORDER BY rank)"
        within_limits = f"sum(n) {window} <= {max_rows} AND sum(size) {window} <= {max_bytes} AS fits"
        candidates = sizes.filter(
            f"n <= {max_rows} AND size <= {max_bytes}"
        ).selectExpr("rank", within_limits)
        sample = texts.join(
            F.broadcast(candidates.filter("fits")), "rank", "left_semi"
        ).toArrow()
    sample = sample.sort_by([("rank", "ascending"), ("text", "ascending")])
    return sample["text"].combine_chunks(), sample["label"].to_numpy()


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def prior_logit(labels: np.ndarray) -> float:
    """Return the log odds of label 1, smoothed to stay finite for single-class or empty input."""
    return float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
