"""Reference implementations of the corpus queries in plain DuckDB SQL, not tuned for performance."""

_WHITESPACE_SPLIT_TEMPLATE = (
    r"regexp_extract_all(coalesce({text}, ''), '[^\x20\x09-\x0D]+')"
)
_LOWER_TEMPLATE = (
    "translate({text}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)
_LOWER_TEXT_EXPR = _LOWER_TEMPLATE.format(text="text")
_ALPHANUMERIC_WORDS_EXPR = rf"regexp_extract_all(coalesce({_LOWER_TEXT_EXPR}, ''), '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"


def _word_positions_sql(table: str, key: str, ngram_size: int) -> str:
    """Build SQL that unnests ``w`` into words, each with its position and the n-gram it starts."""
    return f"""
    SELECT *, string_agg(word, ' ') OVER (
        PARTITION BY {key} ORDER BY place ROWS BETWEEN CURRENT ROW AND {ngram_size - 1} FOLLOWING
    ) AS phrase
    FROM (SELECT {key}, len(w) AS n, unnest(w) AS word, unnest(range(len(w))) AS place FROM {table})
    """


WORD_DEDUP_SQL = f"""
WITH docs AS (SELECT doc_id, {_WHITESPACE_SPLIT_TEMPLATE.format(text="text")} AS w FROM documents),
opened AS (
    SELECT *, place + 13 <= n AND doc_id > min(doc_id) OVER (PARTITION BY phrase) AS repeats
    FROM ({_word_positions_sql("docs", "doc_id", 13)})),
judged AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 12 PRECEDING) AS gone
    FROM opened)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (gone) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT gone), '')) AS kept_sha256
FROM documents LEFT JOIN judged USING (doc_id) GROUP BY doc_id
"""

TEXT_COUNTS_SQL = rf"""
WITH docs AS (
    SELECT doc_id, {_WHITESPACE_SPLIT_TEMPLATE.format(text="text")} AS w,
        len(regexp_extract_all(coalesce(text, ''), '[#*$%&|<>]')) AS n_symbols,
        [line FOR line IN string_split(coalesce(text, ''), chr(10))
            IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents),
opened AS (
    SELECT *, place + 3 <= n AND count(*) OVER (PARTITION BY doc_id, phrase) > 1 AS repeats
    FROM ({_word_positions_sql("docs", "doc_id", 3)})),
repeated AS (
    SELECT doc_id, count(*) FILTER (covered) AS n FROM (
        SELECT doc_id,
            bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 2 PRECEDING) AS covered
        FROM opened)
    GROUP BY doc_id)
SELECT doc_id, len(w) AS n_words, coalesce(length(array_to_string(w, '')), 0) AS word_chars,
    n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(n, 0) AS n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM docs LEFT JOIN repeated USING (doc_id)
"""

# Assumes pages have no canonical links or refresh redirects, so aliases are only URL variants.
URL_FILTER_SQL = f"""
WITH rules(verdict, domain, prefix) AS (VALUES
    ('block', 'net', '/'), ('allow', 'example.net', '/en/'),
    ('block', 'example.com', '/de/'), ('allow', 'org', '/fr/')),
parts AS (
    SELECT page_id, url,
        {_LOWER_TEMPLATE.format(text="coalesce(regexp_extract(url, '://([^/?#]*)', 1), '')")} AS host,
        coalesce(regexp_extract(url, '://[^/?#]*([^?#]*)', 1), '') AS path,
        regexp_extract(url, '://[^?#]*([^#]*)', 1) AS query
    FROM pages),
ruled AS (
    SELECT parts.*, domain || prefix AS rule, verdict AS ruling
    FROM parts LEFT JOIN rules
        ON ends_with('.' || host, '.' || domain) AND starts_with(path, prefix)
    QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1),
aliased AS (
    SELECT *, CASE WHEN rule IS NULL THEN min(url) FILTER (ruling = 'block')
        OVER (PARTITION BY host, coalesce(nullif(path, ''), '/'), query) END AS alias_of
    FROM ruled)
SELECT page_id, host, path, rule,
    coalesce(ruling, CASE WHEN alias_of IS NULL THEN 'allow' ELSE 'block' END) AS verdict, alias_of
FROM aliased
"""

NEAR_DUPLICATE_GROUPS_SQL = f"""
WITH RECURSIVE
docs AS (SELECT doc_id, {_WHITESPACE_SPLIT_TEMPLATE.format(text=_LOWER_TEXT_EXPR)} AS w FROM documents),
shingles AS (
    SELECT doc_id, phrase, count(*) OVER (PARTITION BY doc_id) AS size
    FROM ({_word_positions_sql("docs", "doc_id", 5)}) WHERE place + 5 <= n OR place = 0
    GROUP BY doc_id, phrase),
links AS MATERIALIZED (
    SELECT a.doc_id AS one, b.doc_id AS other
    FROM shingles a JOIN shingles b USING (phrase)
    GROUP BY one, other, a.size, b.size
    HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT doc_id, links.other FROM reached JOIN links ON reached.other = links.one)
SELECT doc_id, coalesce(max(size), 0) AS n_shingles, min(other) AS component_id
FROM reached LEFT JOIN (SELECT DISTINCT doc_id, size FROM shingles) USING (doc_id) GROUP BY doc_id
"""

BENCHMARK_OVERLAP_SQL = f"""
WITH docs AS (SELECT doc_id, {_ALPHANUMERIC_WORDS_EXPR} AS w FROM documents),
items AS (SELECT item_id, {_ALPHANUMERIC_WORDS_EXPR} AS w FROM benchmark),
windows AS (
    SELECT * FROM ({_word_positions_sql("items", "item_id", 13)}) WHERE place + 13 <= n OR place = 0),
words AS MATERIALIZED ({_word_positions_sql("docs", "doc_id", 13)}),
occurrences AS (
    SELECT doc_id, item_id, words.place, 13 AS size
    FROM words JOIN windows USING (phrase) WHERE windows.n >= 13
    UNION ALL
    SELECT doc_id, item_id, words.place, windows.n FROM words JOIN windows USING (word)
    WHERE windows.n < 13 AND starts_with(words.phrase || ' ', windows.phrase || ' ')),
hits AS (
    SELECT doc_id, count(DISTINCT hit) AS n, list_sort(list(DISTINCT item_id::VARCHAR)) AS ids
    FROM (SELECT doc_id, item_id, unnest(range(place, place + size)) AS hit FROM occurrences)
    GROUP BY doc_id)
SELECT doc_id, len(w) AS n_words, coalesce(n, 0) AS n_hit, coalesce(len(ids), 0) AS n_items,
    sha256(coalesce(array_to_string(ids, ','), '')) AS items_sha256,
    n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM docs LEFT JOIN hits USING (doc_id)
"""

BYTE_DEDUP_SQL = """
WITH places AS (
    SELECT doc_id, encode(text) AS bytes, unnest(range(1, strlen(text) + 1)) AS place
    FROM documents),
windows AS (
    SELECT doc_id, place, hex(bytes[place:place]) AS byte, bytes[place:place + 99] AS ahead
    FROM places),
opened AS (
    SELECT doc_id, place, byte, octet_length(ahead) = 100
        AND row_number() OVER (PARTITION BY ahead ORDER BY doc_id, place) > 1 AS repeats
    FROM windows),
judged AS (
    SELECT *, bool_or(repeats) OVER (in_text ROWS 99 PRECEDING) AS gone,
        bool_or(repeats) OVER (in_text ROWS BETWEEN 100 PRECEDING AND 1 PRECEDING) AS gone_before
    FROM opened WINDOW in_text AS (PARTITION BY doc_id ORDER BY place))
SELECT doc_id, count(byte) AS n_bytes, count(*) FILTER (gone) AS n_removed,
    count(*) FILTER (gone AND gone_before IS NOT TRUE) AS n_spans,
    sha256(unhex(coalesce(string_agg(byte, '' ORDER BY place) FILTER (NOT gone), '')))
        AS kept_sha256
FROM documents LEFT JOIN judged USING (doc_id) GROUP BY doc_id
"""

SOURCE_DIVERGENCES_SQL = rf"""
WITH docs AS (
    SELECT doc_id, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
        regexp_extract_all({_LOWER_TEXT_EXPR}, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+') AS terms
    FROM documents),
uses AS (SELECT doc_id, lang, source, unnest(terms) AS term FROM docs),
kept AS (SELECT lang, term FROM uses GROUP BY ALL HAVING count(DISTINCT doc_id) >= 10),
sources AS (SELECT DISTINCT lang, source FROM docs),
own AS (
    SELECT lang, source, term, count(doc_id) AS n,
        1 + 1000000000 * (n + 2) // sum(n + 2) OVER (PARTITION BY lang, source) AS p
    FROM sources JOIN kept USING (lang) LEFT JOIN uses USING (lang, source, term)
    GROUP BY lang, source, term),
usual AS (
    SELECT lang, term,
        1 + 1000000000 * (sum(n) + 2) // sum(sum(n) + 2) OVER (PARTITION BY lang) AS q
    FROM own GROUP BY lang, term),
sums AS (
    SELECT lang, source, item, sum((p - q) * (p - q) // (p + q)) AS value
    FROM own JOIN (SELECT lang, source AS item, term, p AS q FROM own) USING (lang, term)
    GROUP BY ALL),
items AS (
    SELECT lang, source, 'pair' AS part, item, coalesce(value, 0) AS value
    FROM sources JOIN (SELECT lang, source AS item FROM sources) USING (lang)
    LEFT JOIN sums USING (lang, source, item) WHERE source <> item
    UNION ALL
    SELECT lang, source, 'term', term, (p - q) * (p - q) // (p + q)
    FROM own JOIN usual USING (lang, term) WHERE n > 0 AND p > q)
SELECT lang, source, part, item, value::BIGINT AS value,
    row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item)::INT AS rank
FROM items QUALIFY part = 'pair' OR rank <= 10
"""
