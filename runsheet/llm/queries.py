"""Queries that run the corpus operators with production settings on a folder of Parquet tables."""

import logging

from pyspark.sql import DataFrame, SparkSession

from runsheet.llm import attention, bpe, quality_rules, records
from runsheet.llm.decontamination import find_contamination
from runsheet.llm.licenses import scan_licenses
from runsheet.llm.pretokens import tokenizer_path
from runsheet.llm.pseudonyms import pseudonymize
from runsheet.llm.simhash import near_duplicate_groups
from runsheet.llm.token_counts import count_tokens
from runsheet.sources.scratch import ScratchFolder, new_work_folder

ENCODING_TOKENIZER = "word_bpe_49k.json"
COUNTING_TOKENIZER = "byte_bpe_50k.json"
END_OF_DOCUMENT_ID = 2
CONTEXT_TOKENS = 1024
QUALITY_SCORE_THRESHOLD = 0.3

KEY_SETTING = "spark.runsheet.pseudonym.secret"
DEMONSTRATION_KEY = "runsheet demonstration key"

TOKEN_DIGESTS = (
    "CAST(size(ids) AS LONG) AS n_tokens",
    "sha2(array_join(CAST(ids AS ARRAY<STRING>), ' '), 256) AS ids_sha256",
    "sha2(decoded, 256) AS decoded_sha256",
)
_HELD_OUT = "crc32(CAST(doc_id AS STRING)) % 5 = 0"

log = logging.getLogger(__name__)


def read_corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``benchmark`` or ``conversations`` table."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def get_pseudonym_key(spark: SparkSession) -> str:
    """Return ``KEY_SETTING`` from the session config, falling back to the public demo key."""
    key = spark.conf.get(KEY_SETTING, DEMONSTRATION_KEY)
    if key == DEMONSTRATION_KEY:
        log.warning(
            "anyone can undo these pseudonyms: set %s for real data", KEY_SETTING
        )
    return key


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hex SimHash and the smallest id in its near-duplicate group."""
    groups = near_duplicate_groups(
        read_corpus_table(spark, folder, "documents"), ScratchFolder(spark)
    )
    hex_fingerprint = "format_string('%016x', fingerprint) AS fingerprint"
    return groups.selectExpr("doc_id", hex_fingerprint, "component_id")


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    docs = read_corpus_table(spark, folder, "documents")
    encoded_df = bpe.encode_and_decode(docs, tokenizer_path(ENCODING_TOKENIZER))
    return encoded_df.selectExpr("doc_id", *TOKEN_DIGESTS)


def token_records(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as binary records, then read them back and return their checksums."""
    docs = read_corpus_table(spark, folder, "documents")
    out_dir = new_work_folder(spark)
    records.write_records(
        docs, out_dir, tokenizer_path(ENCODING_TOKENIZER), END_OF_DOCUMENT_ID
    )
    return records.checksum_records(records.read_index(spark, out_dir))


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's benchmark contamination metrics and a digest of matched item ids."""
    docs, items = (
        read_corpus_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, items).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "CAST(size(item_ids) AS LONG) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the rules and n-gram model."""
    docs, labels = (
        read_corpus_table(spark, folder, name) for name in ("documents", "labels")
    )
    model = quality_rules.train_ngram_model(docs, labels)
    return quality_rules.apply_quality_rules(docs, model).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *("base_failed", "kept", "probability"),
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document with an attention model trained with 20% of the labels held out."""
    docs, labels = (
        read_corpus_table(spark, folder, name) for name in ("documents", "labels")
    )
    model = attention.train_attention_model(docs, labels.filter(f"NOT ({_HELD_OUT})"))
    return attention.score_documents(docs, model).selectExpr(
        "doc_id",
        f"{_HELD_OUT} AS held_out",
        "score",
        f"CAST(score >= {QUALITY_SCORE_THRESHOLD}D AS INT) AS predicted",
        *("n_passages", "top_passage", "top_attention"),
    )


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context window."""
    docs = read_corpus_table(spark, folder, "documents")
    return count_tokens(docs, tokenizer_path(COUNTING_TOKENIZER)).selectExpr(
        "doc_id",
        "CAST(coalesce(octet_length(text), 0) AS LONG) AS n_bytes",
        "n_tokens",
        f"n_tokens > {CONTEXT_TOKENS} AS over_limit",
    )


def pseudonymized_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's pseudonymized text and the list of PII replacements."""
    result_df = pseudonymize(
        read_corpus_table(spark, folder, "documents"), get_pseudonym_key(spark)
    )
    return result_df.selectExpr(
        "doc_id", "text", "CAST(size(pii) AS LONG) AS n_replaced", "pii"
    )


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Return the licenses referenced or quoted in each document."""
    return scan_licenses(read_corpus_table(spark, folder, "documents"))
