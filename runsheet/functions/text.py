"""Clean exported codes, labels, flags and lists. Trimming removes spaces but not tabs."""

import re

from runsheet.functions.syntax import case_when, literal, is_in

# Boolean representations used in exports, in lower case.
TRUE_VALUES = ("true", "t", "1", "y", "yes")
FALSE_VALUES = ("false", "f", "0", "n", "no")


def normalize_code(text: str) -> str:
    """Trim and upper-case a code. A blank code becomes an empty string."""
    return f"upper(trim({text}))"


def non_blank(text: str, otherwise: str | None = None) -> str:
    """Trim the text, falling back to the literal ``otherwise`` (default null) if blank."""
    return f"IF(trim({text}) != '', trim({text}), {literal(otherwise)})"


def non_blank_code(text: str, otherwise: str | None = None) -> str:
    """Normalise the code, falling back to the literal ``otherwise`` (default null) if blank."""
    return f"IF(trim({text}) != '', {normalize_code(text)}, {literal(otherwise)})"


def is_blank(text: str) -> str:
    """Check whether the text is null, empty or only spaces."""
    return f"coalesce(trim({text}) = '', true)"


def salted_hash(text: str, salt: str) -> str:
    """Return the SHA-256 of the salt followed by the trimmed text, or null if the text is blank."""
    return f"sha2(concat({literal(salt)}, {non_blank(text)}), 256)"


def slug(label: str) -> str:
    """Slugify a label by lower-casing its ASCII alphanumeric runs and joining them with ``_``."""
    return f"lower(array_join(regexp_extract_all({label}, '[A-Za-z0-9]+', 0), '_'))"


def yes_no(text: str) -> str:
    """Parse a yes/no string as a boolean, returning null for unrecognised values."""
    token = f"lower(trim({text}))"
    return case_when(
        [(is_in(token, TRUE_VALUES), "true"), (is_in(token, FALSE_VALUES), "false")]
    )


def split_list(text: str, delimiters: str = "|") -> str:
    """Split the text on any of the ``delimiters``, preserving whitespace and empty items."""
    return f"split({text}, {literal('|'.join(map(re.escape, delimiters)))}, -1)"


def list_items(text: str, delimiters: str = "|") -> str:
    """Split a delimited list into trimmed, non-empty items, preserving order."""
    return f"array_remove(transform({split_list(text, delimiters)}, item -> trim(item)), '')"
