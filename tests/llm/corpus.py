"""Small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_SYLLABLES = "an en er in on re th ti ou st ré ñe ßu".split()


def prose(seed: int, words: int) -> str:
    """Generate sentences of random pseudo-words."""
    rng = random.Random(seed)
    separators = [" "] * 12 + [", ", ". ", ".\n"]
    return "".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) + rng.choice(separators)
        for _ in range(words)
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r",
    "one",
    "Two Words",
    "  ÉCOLE  İstanbul. naïve é, 東京。😀\x00\x1f end\n\n",
    "same line\nsame line\n \n \nsame line \nsame line",
    "it's <|endoftext|> they'LL  <|startoftext|>x <|endoftext 12,5",
    "echo " * 40,
    "x" * 5000,
    prose(99, 30_000),
]


def table(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from rows and a DDL schema string."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def create_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential ``doc_id`` values starting at 0."""
    return table(spark, "doc_id LONG, text STRING", enumerate(texts))


def collect_column_by_doc_id(df: DataFrame, column: str) -> list:
    """Collect a column's values, ordered by ``doc_id``."""
    return [row[column] for row in sorted(df.select("doc_id", column).collect())]


def junk(seed: int, words: int) -> str:
    """Generate low-quality text by adding one of three noise patterns to synthetic prose."""
    add_noise = (lambda w: f"|{w}|", lambda w: f"{w.upper()}!!", lambda w: f"{w}###")[
        seed % 3
    ]
    return " ".join(map(add_noise, prose(seed, words).split()))
