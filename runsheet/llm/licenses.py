"""License detection by MinHash bands over overlapping windows, in built-in functions only.

Texts are read once and never shuffled. Only windows that share a band with a window of some
template leave the scan. Their shingles are then compared with the template's word for word, and
lined up into passages, so that each notice of a document is judged on its own.
"""

import random
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runsheet.functions.syntax import exprs, literal
from runsheet.llm.license_templates import TERMS, standard_templates
from runsheet.operators.joins import broadcast_if_small

MIN_CONTAINMENT = 0.8

_WORDS = r"regexp_extract_all(lower(text), '[\\p{L}\\p{N}]+', 0)"
_WINDOWS_PER_SECTION = 128


@dataclass(frozen=True)
class LshConfig:
    """Windows of ``window`` shingles, every ``stride`` words, with ``bands`` of one MinHash each.

    Windows and shingles are short because a notice can be three words in a long text. With the
    defaults, a window that lies inside a verbatim notice always retrieves it. One that holds just
    a single shingle at the notice's edge has similarity 1/4 and retrieves it 9,999 times in 10,000.
    """

    shingle_words: int = 3
    window: int = 4
    stride: int = 3
    bands: int = 32

    def __post_init__(self) -> None:
        if (
            not 0 < self.stride <= self.window
            or min(self.shingle_words, self.bands) < 1
        ):
            raise ValueError(
                "sizes must be positive, and the stride must not skip any shingle"
            )

    def collision_probability(self, similarity: float) -> float:
        """The chance that two windows with this Jaccard similarity share a band."""
        return 1 - (1 - similarity) ** self.bands


def scan_licenses(
    docs: DataFrame,
    templates: DataFrame | None = None,
    min_containment: float = MIN_CONTAINMENT,
    banding: LshConfig = LshConfig(),
) -> DataFrame:
    """One row per ``doc_id``: its ``licenses``, the strictest of their ``terms``, and ``matches``.

    Where matches of one family overlap, as those of two versions of a license do, only the best
    contained stays, and of those the longest. A document without a match, as with a null or empty
    text, has empty lists and null terms. For the rest, see ``match_templates``.
    """
    found = match_templates(docs, templates, min_containment, banding)
    match = F.struct("first_word", "last_word", "license", "terms", "containment")
    best = (
        _resolve_overlaps(found)
        .groupBy(F.col("doc_id").alias("matched_id"))
        .agg(F.sort_array(F.collect_set(match)).alias("best"))
    )
    in_order = f"array({', '.join(map(literal, TERMS))})"
    by_strictness = f"""concat(
        array_intersect({in_order}, best.terms),
        array_sort(array_except(best.terms, {in_order})))"""
    ids = docs.select("doc_id").distinct()
    return ids.join(best, F.expr("doc_id <=> matched_id"), "left").selectExpr(
        "doc_id",
        "coalesce(array_sort(array_distinct(best.license)), array()) AS licenses",
        f"try_element_at(array_compact({by_strictness}), -1) AS terms",
        "coalesce(best, array()) AS matches",
    )


def match_templates(
    docs: DataFrame,
    templates: DataFrame | None = None,
    min_containment: float = MIN_CONTAINMENT,
    banding: LshConfig = LshConfig(),
) -> DataFrame:
    """One row for each passage and template whose ``containment`` reaches the minimum.

    Containment is the share of the template's distinct shingles that stand, word for word, in one
    passage; ``first_word`` and ``last_word`` enclose them. A passage survives insertions and cuts
    of up to half the template's length each, so phrases scattered over a text do not add up.
    Words are lower-cased runs of letters and digits. ``templates`` is shaped like
    ``standard_templates``, the default; one of fewer words than a shingle never matches.

    Rows that share a ``doc_id``, or have none, count as versions of one document, so repeated rows
    change nothing. Other columns are ignored.
    """
    templates = (
        standard_templates(docs.sparkSession) if templates is None else templates
    )
    templates = templates.select("license", "family", "terms", "text").distinct()
    templates = templates.selectExpr("*", "xxhash64(text) AS template")
    wordings = templates.selectExpr("template", f"{_WORDS} AS words").distinct()
    # A template is indexed at every offset, including windows that hang over its two ends.
    offsets = f"sequence({1 - banding.window}, size(words))"
    indexed = wordings.selectExpr("*", f"explode({offsets}) AS at")
    index = (
        _compute_minhash_bands(indexed, banding).select("band", "template").distinct()
    )
    shingles = (
        indexed.selectExpr("*", f"{_shingle(0, banding)} AS shingle")
        .filter("shingle IS NOT NULL")
        .groupBy("template", "shingle")
        .agg(*exprs("min(at) AS offset", "max(size(words)) DIV 2 AS slack"))
    )
    sizes = shingles.groupBy("template").agg(*exprs("count(*) AS shingles"))
    described = templates.drop("text").join(sizes, "template")

    texts = ", ".join(_shingle(place, banding) for place in range(banding.window))
    retrieved = (
        _compute_minhash_bands(_document_windows(docs, banding), banding)
        .join(broadcast_if_small(index), "band")
        .selectExpr(
            "doc_id", "template", "origin + at AS word", f"array({texts}) AS texts"
        )
        .distinct()
    )
    verified = (
        retrieved.selectExpr(
            "doc_id", "template", "word", "posexplode(texts) AS (place, shingle)"
        )
        .join(broadcast_if_small(shingles), ["template", "shingle"])
        .selectExpr("doc_id", "template", "slack", "offset", "word + place AS word")
    )
    return (
        _group_into_passages(verified, banding)
        .join(broadcast_if_small(described), "template")
        .withColumn("containment", F.expr("shared / shingles"))
        .filter(F.col("containment") >= min_containment)
        .drop("template", "passage", "shared")
    )


def _group_into_passages(verified: DataFrame, banding: LshConfig) -> DataFrame:
    """Group verified shingles by the word at which each implies that its template starts.

    A verbatim copy implies one start, an edited copy a few within ``slack`` of each other. Starts
    are summed up first, so an id has no more of them than its longest text has words.
    """
    starts = verified.groupBy(
        *exprs("doc_id", "template", "slack", "word - offset AS start")
    ).agg(
        *exprs(
            "collect_set(offset) AS offsets",
            "min(word) AS earliest",
            "max(word) AS latest",
        )
    )
    in_order = "OVER (PARTITION BY doc_id, template ORDER BY start)"
    return (
        starts.repartition("doc_id")
        .selectExpr("*", f"start - lag(start) {in_order} > slack AS opens")
        .selectExpr("*", f"count_if(opens) {in_order} AS passage")
        .groupBy("doc_id", "template", "passage")
        .agg(
            *exprs(
                "size(array_distinct(flatten(collect_list(offsets)))) AS shared",
                "min(earliest) AS first_word",
                f"max(latest) + {banding.shingle_words - 1} AS last_word",
            )
        )
    )


def _resolve_overlaps(matches: DataFrame) -> DataFrame:
    """The best contained, and then the longest, of each run of overlapping matches of a family."""
    in_order = "PARTITION BY doc_id, family ORDER BY first_word"
    reach = f"max(last_word) OVER ({in_order} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    by_merit = (
        "PARTITION BY doc_id, family, notice ORDER BY containment DESC, shingles DESC"
    )
    return (
        matches.selectExpr("*", f"first_word > {reach} AS opens")
        .selectExpr("*", f"count_if(opens) OVER ({in_order}) AS notice")
        .selectExpr("*", f"rank() OVER ({by_merit}) AS merit")
        .filter("merit = 1")
    )


def _document_windows(docs: DataFrame, banding: LshConfig) -> DataFrame:
    """A row per window: the ``words`` of its section, their ``origin``, and its offset ``at``.

    Cutting a text into sections first keeps these rows small however long the text is.
    """
    step = banding.stride * _WINDOWS_PER_SECTION
    length = step + banding.window + banding.shingle_words
    return (
        docs.selectExpr("doc_id", f"explode(array({_WORDS})) AS words")
        .filter(f"size(words) >= {banding.shingle_words}")
        .selectExpr("*", f"explode(sequence(0, size(words) - 1, {step})) AS origin")
        .selectExpr(
            "doc_id",
            "origin",
            f"explode(array(slice(words, origin + 1, {length}))) words",
        )
        .selectExpr(
            "*",
            f"explode(sequence(0, least(size(words), {step}) - 1, {banding.stride})) AS at",
        )
    )


def _compute_minhash_bands(windows: DataFrame, banding: LshConfig) -> DataFrame:
    """A row per window and ``band``: the band's multiplier beside the least hash under it."""
    words = range(banding.window + banding.shingle_words - 1)
    word = (
        "IF(get(words, at + {0}) IS NULL, NULL, xxhash64(get(words, at + {0}))) AS w{0}"
    )
    hashed = windows.selectExpr("*", *map(word.format, words))

    def shingle_hash(place: int) -> str:
        own = [f"w{k}" for k in words[place : place + banding.shingle_words]]
        value = f"shiftrightunsigned(xxhash64({', '.join(own)}), 32)"
        return f"IF({own[0]} IS NULL OR {own[-1]} IS NULL, NULL, {value}) AS h{place}"

    # Odd 31-bit multipliers permute the 32-bit hashes, and their products cannot overflow.
    multipliers = random.Random(0).sample(range(1, 1 << 31, 2), banding.bands)
    permuted = ", ".join(
        f"h{k} * multiplier & {2**32 - 1}" for k in range(banding.window)
    )
    hashes = (
        f"inline(array(struct({', '.join(map(shingle_hash, range(banding.window)))})))"
    )
    return (
        hashed.selectExpr(*windows.columns, hashes)
        .selectExpr(
            "*",
            f"explode(array({', '.join(f'{m}L' for m in multipliers)})) AS multiplier",
        )
        .selectExpr(
            *windows.columns,
            f"shiftleft(multiplier, 32) | least({permuted}, NULL) AS band",
        )
    )


def _shingle(place: int, banding: LshConfig) -> str:
    """The shingle that starts ``place`` words after ``at``, or null beyond the text."""
    words = (f"get(words, at + {place + k})" for k in range(banding.shingle_words))
    return " || ' ' || ".join(words)
