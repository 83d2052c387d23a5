"""Corpus preprocessing pipeline: filter, deduplicate, decontaminate, pseudonymise and tokenize.

Each stage takes the Spark session, the previous stage's output, and the input table directory.
All stages accept an empty DataFrame, and all but the last preserve the input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runsheet.llm.bpe import encode_and_decode
from runsheet.llm.decontamination import drop_contaminated
from runsheet.llm.pretokens import tokenizer_path
from runsheet.llm.pseudonyms import pseudonymize
from runsheet.llm.quality_rules import filter_by_quality, train_ngram_model
from runsheet.llm.queries import (
    ENCODING_TOKENIZER,
    TOKEN_DIGESTS,
    get_pseudonym_key,
    read_corpus_table,
)
from runsheet.llm.simhash import drop_near_duplicates
from runsheet.sources.scratch import ScratchFolder


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including those with null or empty text."""
    return filter_by_quality(
        docs, train_ngram_model(docs, read_corpus_table(spark, sf_dir, "labels"))
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate cluster. Texts without words form a single cluster."""
    return drop_near_duplicates(docs, ScratchFolder(spark))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share an n-gram with a benchmark item. Null and empty texts are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Pseudonymise PII and recompute ``n_chars`` for the affected rows. No rows are dropped."""
    pseudonymized = pseudonymize(
        docs.select("text", F.struct("*").alias("row")), get_pseudonym_key(spark)
    )
    row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        row = row.withField(
            "n_chars", F.expr("IF(size(pii) > 0, length(text), row.n_chars)")
        )
    return pseudonymized.select(row.alias("row")).select("row.*")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return token ``ids`` (none for null text), with digests of the ids and the decoded text."""
    encoded = encode_and_decode(docs, tokenizer_path(ENCODING_TOKENIZER))
    return encoded.selectExpr("doc_id", *TOKEN_DIGESTS, "ids")


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("pii_pseudonyms", replace_personal_data),
    ("bpe_encode_decode", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materialising each stage's output to shared storage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    scratch = ScratchFolder(spark)
    for _, stage in STAGES:
        docs = scratch.keep(stage(spark, docs, sf_dir))
    return docs
