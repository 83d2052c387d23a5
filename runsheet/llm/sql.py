"""Reference DuckDB SQL that computes the exact expected results of the corpus queries for tests."""

_LOWERED = "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_PLAIN_WORDS = (
    rf"regexp_extract_all(coalesce({_LOWERED}, ''), '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)

BENCHMARK_OVERLAP_SQL = f"""
WITH docs AS (SELECT doc_id, {_PLAIN_WORDS} AS words FROM documents),
items AS (SELECT item_id, {_PLAIN_WORDS} AS words, least(len(words), 10) AS n FROM benchmark),
item_windows AS (
    SELECT item_id, n,
        unnest([array_to_string(words[i:i + n - 1], ' ') FOR i IN range(1, len(words) - n + 2)]) w
    FROM items WHERE n > 0
),
doc_windows AS (
    SELECT doc_id, n, unnest(range(1, len(words) - n + 2)) AS first_word,
        unnest([array_to_string(words[i:i + n - 1], ' ') FOR i IN range(1, len(words) - n + 2)]) w
    FROM (SELECT *, unnest((SELECT list(DISTINCT n) FROM item_windows)) AS n FROM docs)
),
hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, list_sort(list_distinct(list(item))) AS items
    FROM (
        SELECT doc_id, item_id::VARCHAR AS item, unnest(range(first_word, first_word + n)) AS word
        FROM doc_windows JOIN item_windows USING (n, w)
    )
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
    coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
    hits.n_hit IS NOT NULL AS contaminated
FROM docs LEFT JOIN hits USING (doc_id)
"""

TEXT_MEASURES_SQL = r"""
WITH docs AS (
    SELECT doc_id, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        [l FOR l IN string_split(body, chr(10)) IF regexp_matches(l, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
),
windows AS (
    SELECT doc_id, unnest(range(1, len(words) - 6)) AS first_word,
        unnest([array_to_string(words[i:i + 7], ' ') FOR i IN range(1, len(words) - 6)]) AS w
    FROM docs
),
repeats AS (
    SELECT doc_id, count(DISTINCT word) AS repeated
    FROM (
        SELECT doc_id, unnest(range(first_word, first_word + 8)) AS word
        FROM (SELECT * FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, w) > 1)
    )
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words,
    length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(repeated, 0) AS n_repeat_words,
    n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
FROM docs LEFT JOIN repeats USING (doc_id)
"""
