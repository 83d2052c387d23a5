"""Parse Glasgow Coma Scale (GCS) component scores from free text entered by crews."""

from collections.abc import Mapping
from dataclasses import dataclass

from runsheet.functions.syntax import case_when, literal


@dataclass(frozen=True)
class Component:
    """A GCS component with its maximum score and its keywords in order of precedence."""

    name: str
    best: int
    keywords: Mapping[str, int]


# Components and their keyword-to-score mappings, keyed by source column.
COMPONENTS = {
    "gcs_eye": Component(
        "eye", 4, {"spontan": 4, "speech": 3, "verbal": 3, "pain": 2, "none": 1}
    ),
    "gcs_verbal": Component(
        "verbal",
        5,
        {"oriented": 5, "confused": 4, "inappropriate": 3, "incompreh": 2, "none": 1},
    ),
    "gcs_motor": Component(
        "motor",
        6,
        {"obeys": 6, "localiz": 5, "withdraw": 4, "flex": 3, "extend": 2, "none": 1},
    ),
}
# Shorter stems used by corrected scoring, so that "extension" is recognised.
CORRECTED_STEMS = {"extend": "exten"}

_TRAILING_DIGITS = r"(?<![0-9])([0-9]++)\s*+\z"
_LEADING_DIGITS = r"\A\s*+([0-9]++)"
_WORD_START = r"(?<![\p{L}\p{Nd}_])"


def coma_score(text: str, component: Component, *, corrected: bool = False) -> str:
    """Parse a score from ``text``, trying a trailing number, a leading number, then a keyword.

    Classic scoring returns a score for any non-null text: numbers are clamped to the scale,
    keywords match as substrings and unparseable text defaults to 1. Corrected scoring returns
    null for out-of-range or unparseable values.
    """
    parsed_score = (
        f"coalesce({_extract_number(text, _TRAILING_DIGITS)}, {_extract_number(text, _LEADING_DIGITS)}, "
        f"{_keyword_score(text, component, corrected)})"
    )
    if corrected:
        score_lookup = ", ".join(["NULL", *map(str, range(1, component.best + 1))])
        return f"get(array({score_lookup}), {parsed_score})"
    return f"IF({text} IS NULL, NULL, least(greatest({parsed_score}, 1), {component.best}))"


def _extract_number(text: str, pattern: str) -> str:
    # Pass null to try_cast when nothing matches: casting '' costs an internal exception per row.
    return f"try_cast(get(regexp_extract_all({text}, {literal(pattern)}, 1), 0) AS INT)"


def _keyword_score(text: str, component: Component, corrected: bool) -> str:
    def matches_keyword(keyword: str) -> str:
        if corrected:
            pattern = _WORD_START + CORRECTED_STEMS.get(keyword, keyword)
            return f"lower({text}) RLIKE {literal(pattern)}"
        return f"contains(lower({text}), {literal(keyword)})"

    return case_when(
        (matches_keyword(kw), str(score)) for kw, score in component.keywords.items()
    )
