"""Format-preserving pseudonyms for personal data, in built-in functions only.

A value is validated, written as a list of symbols that each have their own radix, and permuted by
a keyed Feistel network. The pseudonym is a valid value of the same format. Equal values get equal
pseudonyms in every document and run, unequal ones never do, and no mapping is stored or shuffled.
"""

from collections.abc import Callable, Iterable
from functools import partial
from hashlib import sha256
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runsheet.functions.syntax import case_when, let, literal, quote_identifier
from runsheet.llm.batches import with_struct_fields

FEISTEL_ROUNDS = 10

# Letters and digits are exchanged within these ranges; any other character stays.
_ALPHABETS = ("09", "az", "AZ", "àö", "ÀÖ", "øþ", "ØÞ", "αω", "ая", "АЯ", "一龥")
# The 73,049 days of the years 1900 to 2099, as two symbols.
_FIRST_DAY = "DATE'1900-01-01'"
_DAY_RADICES = (17, 4297)
_MONTHS = (
    *("January", "February", "March", "April", "May", "June"),
    *("July", "August", "September", "October", "November", "December"),
)
_MONTH = f"(?=[A-S])(?:{'|'.join(f'{name[:3]}(?:{name[3:]})?' for name in _MONTHS)})"
_YEAR = r"(?:19|20)\d\d"
_DAY = r"\d\d?(?:st|nd|rd|th)?"
# The ways to write a date, by the order of its year, month and day.
_DATE_LAYOUTS = {
    "ymd": rf"{_YEAR}(?:-\d\d-|/\d\d/)\d\d",
    "mdy": rf"(?:\d\d?/\d\d?/|{_MONTH}\.? {_DAY},? ){_YEAR}",
    "dmy": rf"(?:\d\d?\.\d\d?\.|\d\d?-{_MONTH}-|{_DAY} {_MONTH}[.,]? ){_YEAR}",
}
# The length of an international bank account number in each European country.
_IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK|FI|NL",
    19: "SI",
    20: "AT|EE|LT|LU",
    21: "CH|HR|LI|LV",
    22: "BG|DE|GB|IE",
    24: "AD|CZ|ES|RO|SE|SK",
    25: "PT",
    26: "IS",
    27: "FR|GR|IT|MC|SM",
    28: "CY|HU|PL",
    31: "MT",
}
_IBAN = "|".join(
    rf"(?:{countries})\d\d(?: ?[A-Z\d]){{{length - 4}}}"
    for length, countries in _IBAN_COUNTRIES.items()
)
_SECRET_LABEL = r"(?i:password|passwd|secret|token|api[_-]?key|access[_-]?key)[\"']? {0,3}[=:] {0,3}[\"']?"
_SECRET_PREFIX = r"AKIA|ASIA|gh[pousr]_"
# A value touches no letter or digit, except for the T that joins a time to a date.
_VALUE_START = "(?<![A-Za-z0-9])"
_VALUE_END = r"(?!(?!T\d\d:)[A-Za-z0-9])"

Permute = Callable[[str, str], str]


def pseudonymize(
    docs: DataFrame, key: str, kinds: Iterable[str] | None = None
) -> DataFrame:
    """Replace the personal data in ``text``, and list each ``kind`` and ``pseudonym`` in ``pii``.

    ``kinds`` are names out of ``KINDS``, by default all. What only looks like such a value stays:
    a card number with a wrong check digit, an octet over 255, a day that does not exist. A null
    text stays null and lists nothing. Rows are independent, and other columns pass through, except
    that one named ``pii`` is replaced.

    Whoever has the ``key`` can ``restore`` the values. Its digest, which is as good, shows in query
    plans, so guard plans and event logs like the key.
    """
    return _rewrite(docs, key, kinds, direction=1)


def restore(docs: DataFrame, key: str, kinds: Iterable[str] | None = None) -> DataFrame:
    """Undo ``pseudonymize``, given the same key and kinds.

    A date comes back as the same day, though perhaps with other padding or its month spelled out.
    """
    return _rewrite(docs, key, kinds, direction=-1).drop("pii")


def _rewrite(
    docs: DataFrame, key: str, kinds: Iterable[str] | None, direction: int
) -> DataFrame:
    wanted = set(KINDS if kinds is None else kinds)
    if not key or not wanted or not wanted <= KINDS.keys():
        raise ValueError(f"give a key, and kinds out of {', '.join(KINDS)}")
    chosen = {name: kind for name, kind in KINDS.items() if name in wanted}
    any_value = "|".join(kind.pattern for kind in chosen.values())
    pattern = literal(f"{_VALUE_START}(?:{any_value}){_VALUE_END}")

    def branch(name: str, kind: Kind) -> tuple[str, str]:
        subkey = sha256(f"{name}:{key}".encode()).hexdigest()
        pseudonym = kind.replace(partial(_feistel, key=subkey, direction=direction))
        matches = f"value RLIKE {literal(f'^(?:{kind.pattern})$')}"
        return matches, f"named_struct('kind', '{name}', 'pseudonym', {pseudonym})"

    found = f"transform(values, value -> {case_when(branch(*item) for item in chosen.items())})"
    woven = f"""array_join(transform(split(text, {pattern}), (between, at) ->
        concat(between, coalesce(get(found, at).pseudonym, get(values, at), ''))), '')"""
    result = f"""named_struct(
        'text', IF(size(found) = 0, text, {woven}),
        'pii', filter(found, one -> one.pseudonym IS NOT NULL))"""
    values = f"regexp_extract_all(coalesce(text, ''), {pattern}, 0)"
    rewritten = F.expr(let("values", values, let("found", found, result)))
    columns = [quote_identifier(name) for name in docs.columns if name.lower() != "pii"]
    return with_struct_fields(docs, rewritten, ["text", "pii"]).select(*columns, "pii")


def _feistel(symbols: str, radices: str, key: str, direction: int) -> str:
    """Permute an array of ``symbols``, each below its radix; a direction of -1 undoes it.

    The halves are the even and the odd places. Each step adds a keyed digest of one half to the
    other, symbol by symbol, so the result is always in range and can be subtracted again.
    """
    steps = ", ".join(map(str, range(FEISTEL_ROUNDS)[::direction]))
    other_half = "CAST(filter(state, (s, i) -> i % 2 != step % 2) AS ARRAY<STRING>)"
    digest = f"sha2(concat_ws(',', '{key}', step, size(state), {other_half}), 256)"
    moved = f"pmod(s + {direction} * pmod(xxhash64(digest, i), radix[i]), radix[i])"
    stepped = (
        f"transform(state, (s, i) -> IF(i % 2 = step % 2, CAST({moved} AS INT), s))"
    )
    network = f"""aggregate(array({steps}), CAST({symbols} AS ARRAY<INT>),
        (state, step) -> {let("digest", digest, stepped)})"""
    return let("radix", radices, network)


def _permute_characters(part: str, permute: Permute) -> str:
    """``part`` with its letters and digits permuted together. Separators take no part."""

    def alphabet(measure: Callable[[str, str], int]) -> str:
        return case_when(
            (f"c BETWEEN '{a}' AND '{z}'", measure(a, z)) for a, z in _ALPHABETS
        )

    moving = literal(f"[{''.join(f'{a}-{z}' for a, z in _ALPHABETS)}]")
    base = alphabet(lambda a, z: ord(a))
    radix = alphabet(lambda a, z: ord(z) - ord(a) + 1)
    moved = permute(
        f"transform(old, c -> ascii(c) - {base})", f"transform(old, c -> {radix})"
    )
    character = f"decode(unhex(lpad(hex({base} + moved[k]), 4, '0')), 'UTF-16BE')"
    new = let("moved", moved, f"transform(old, (c, k) -> {character})")
    new = let("old", f"regexp_extract_all({part}, {moving}, 0)", new)
    woven = (
        f"zip_with(split({part}, {moving}), {new}, (kept, c) -> concat_ws('', kept, c))"
    )
    return f"array_join({woven}, '')"


def _permute_inner(kept_start: str, kept_end: str, permute: Permute) -> str:
    """``value`` permuted, except for what the two patterns match at its start and end."""
    shape = literal(f"^({kept_start})(.*?)({kept_end})$")
    start, inner, end = (
        f"regexp_extract(value, {shape}, {group})" for group in (1, 2, 3)
    )
    return f"concat({start}, {_permute_characters(inner, permute)}, {end})"


def _extract_numbers(text: str, pattern: str = "[0-9]+") -> str:
    return f"CAST(regexp_extract_all({text}, '{pattern}', 0) AS ARRAY<INT>)"


def _luhn_remainder(text: str) -> str:
    digits = f"reverse({_extract_numbers(text, '[0-9]')})"
    terms = f"transform({digits}, (d, k) -> IF(k % 2 = 0, d, 2 * d % 10 + CAST(d > 4 AS INT)))"
    return f"aggregate({terms}, 0, (sum, term) -> sum + term) % 10"


def _permute_card_number(permute: Permute) -> str:
    """The first digit, which names the industry, stays, and the check digit is made anew."""
    body = f"left({_permute_inner('.', '.', permute)}, length(value) - 1)"
    check_digit = f"(10 - {_luhn_remainder('concat(body, 0)')}) % 10"
    pseudonym = let("body", body, f"concat(body, {check_digit})")
    return f"IF({_luhn_remainder('value')} = 0, {pseudonym}, NULL)"


def _iban_check_digits(iban: str) -> str:
    """The two digits that ISO 13616 derives from the account and country. A counts as 10."""
    symbols = f"regexp_extract_all(concat(substr({iban}, 5), left({iban}, 2), '00'), '[^ ]', 0)"
    step = "IF(c < 'A', rest * 10 + ascii(c) - 48, rest * 100 + ascii(c) - 55) % 97"
    return f"format_string('%02d', 98 - aggregate({symbols}, 0, (rest, c) -> {step}))"


def _permute_iban(permute: Permute) -> str:
    """The country stays, and the check digits are made anew."""
    checked = f"overlay(account PLACING {_iban_check_digits('account')} FROM 3)"
    pseudonym = let("account", _permute_inner(".{4}", "", permute), checked)
    return f"IF(substr(value, 3, 2) = {_iban_check_digits('value')}, {pseudonym}, NULL)"


def _permute_phone(permute: Permute) -> str:
    """The last ten digits move, so a number links with and without its country code."""
    before_last_ten = r".*?(?=(?:\D*\d){0,10}$)"
    return _permute_inner(before_last_ten, "", permute)


def _permute_ssn(permute: Permute) -> str:
    """Areas run from 1 to 899 without 666; groups and serials start at 1."""
    valid = "n[0] BETWEEN 1 AND 899 AND n[0] != 666 AND n[1] > 0 AND n[2] > 0"
    symbols = "array(n[0] - IF(n[0] > 666, 2, 1), n[1] - 1, n[2] - 1)"
    spelled = "format_string('%03d-%02d-%04d', m[0] + IF(m[0] > 664, 2, 1), m[1] + 1, m[2] + 1)"
    pseudonym = let("m", permute(symbols, "array(898, 99, 9999)"), spelled)
    return let("n", _extract_numbers("value"), f"IF({valid}, {pseudonym}, NULL)")


def _permute_ip_address(permute: Permute) -> str:
    pseudonym = f"array_join(CAST({permute('n', 'array_repeat(256, 4)')} AS ARRAY<STRING>), '.')"
    return let(
        "n", _extract_numbers("value"), f"IF(array_max(n) < 256, {pseudonym}, NULL)"
    )


def _permute_date(permute: Permute) -> str:
    """A day has one pseudonym in all layouts, so it links however each document writes it."""
    layout = case_when(
        (f"value RLIKE {literal(f'^{pattern}$')}", literal(order))
        for order, pattern in _DATE_LAYOUTS.items()
    )
    fields = "map_from_arrays(split(layout, ''), regexp_extract_all(value, '[A-Za-z0-9]+', 0))"
    short_names = f"array({', '.join(literal(name[:3]) for name in _MONTHS)})"
    month = f"coalesce(try_cast(old['m'] AS INT), array_position({short_names}, left(old['m'], 3)))"
    iso = f"concat_ws('-', old['y'], {month}, regexp_extract(old['d'], '[0-9]+', 0))"
    major, minor = _DAY_RADICES
    moved = permute(
        f"array(days DIV {minor}, days % {minor})", f"array({major}, {minor})"
    )
    new_date = let("m", moved, f"date_add({_FIRST_DAY}, m[0] * {minor} + m[1])")
    pseudonym = (
        f"IF(days IS NULL, NULL, {let('new', new_date, _format_date_like_original())})"
    )
    days = f"datediff(try_cast({iso} AS DATE), {_FIRST_DAY})"
    return let("old", let("layout", layout, fields), let("days", days, pseudonym))


def _format_date_like_original() -> str:
    """The date ``new``, written like ``value``, whose fields are in the map ``old``.

    Numbers get two digits, except for a day that a space sets off from its month's name.
    """
    name = f"elt(month(new), {', '.join(map(literal, _MONTHS))})"
    is_short = "length(old['m']) = 3 AND (old['m'] != 'May' OR value RLIKE '[-.]')"
    month = case_when(
        [
            ("old['m'] < 'A'", "format_string('%02d', month(new))"),
            (is_short, f"left({name}, 3)"),
        ],
        otherwise=name,
    )
    ending = (
        "IF(day(new) DIV 10 = 1, NULL, get(array('st', 'nd', 'rd'), day(new) % 10 - 1))"
    )
    day = case_when(
        [
            ("length(old['d']) > 2", f"concat(day(new), coalesce({ending}, 'th'))"),
            ("contains(value, ' ')", "string(day(new))"),
        ],
        otherwise="format_string('%02d', day(new))",
    )
    fields = f"map('y', string(year(new)), 'm', {month}, 'd', {day})"
    woven = f"""zip_with(split(value, '[A-Za-z0-9]+'), map_keys(old),
        (kept, field) -> concat_ws('', kept, {fields}[field]))"""
    return f"array_join({woven}, '')"


class Kind(NamedTuple):
    """How to find a kind of value, and the SQL for the pseudonym of ``value``, null if invalid."""

    pattern: str
    replace: Callable[[Permute], str]


KINDS = {
    "email": Kind(
        r"[\p{L}\d][\p{L}\d._%+-]{0,63}+@(?:[\p{L}\d-]{1,63}+\.){1,8}[A-Za-z]{2,24}",
        partial(_permute_inner, "", r"\.[A-Za-z]+"),
    ),
    "secret": Kind(
        rf"{_SECRET_LABEL}(?=[\w+/-]{{0,255}}\d)[\w+/-]{{8,}}+"
        r"|(?:AKIA|ASIA)[A-Z\d]{16}|gh[pousr]_[A-Za-z\d]{36}",
        partial(_permute_inner, f"{_SECRET_LABEL}|{_SECRET_PREFIX}", ""),
    ),
    "bank_account": Kind(rf"(?=[A-Z][A-Z]\d)(?:{_IBAN})", _permute_iban),
    "card": Kind(
        r"\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{4,5}",
        _permute_card_number,
    ),
    "phone": Kind(
        r"(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[ .-]\d{4}|\+\d(?:[ ()-]{0,2}\d){7,14}",
        _permute_phone,
    ),
    "social_security": Kind(r"\d{3}-\d{2}-\d{4}", _permute_ssn),
    "ip_address": Kind(
        r"(?<!\d\.)\d{1,3}(?:\.\d{1,3}){3}(?!\.\d)", _permute_ip_address
    ),
    "date": Kind("|".join(_DATE_LAYOUTS.values()), _permute_date),
}
