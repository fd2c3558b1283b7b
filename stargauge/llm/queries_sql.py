"""DuckDB statements of what the corpus queries return, as far as SQL can say it. The tests compare the two."""

# Every pair of documents that share a shingle is compared, and every path is followed.
NEAR_DUPLICATE_GROUPS = r"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id,
        unnest([array_to_string(words[i:i + 4], ' ') FOR i IN range(1, greatest(len(words) - 3, 2))]) AS shingle
    FROM split WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), shared AS (
    SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS n
    FROM shingles x JOIN shingles y ON x.shingle = y.shingle AND x.doc_id <> y.doc_id GROUP BY a, b
), links AS MATERIALIZED (
    SELECT a, b FROM shared JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * shared.n >= 75 * (x.n + y.n - shared.n)
), reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents UNION SELECT doc_id, b FROM reached JOIN links ON other = a
)
SELECT doc_id, n AS n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM reached JOIN sizes USING (doc_id) GROUP BY doc_id, n
"""

PAGES_WITHOUT_BOILERPLATE = r"""
WITH shown AS (
    SELECT page_id,
        nullif(translate(regexp_extract(url, '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '') AS host,
        regexp_replace(regexp_replace(regexp_replace(html,
            '(?is)<!--.*?(-->|$)|<script\b.*?(</script\s*>|$)|<style\b.*?(</style\s*>|$)'
            || '|<title\b.*?(</title\s*>|$)|<template\b.*?(</template\s*>|$)', '', 'g'),
            '(?i)</?(article|aside|blockquote|br|dd|div|dt|footer|h[1-6]|header|hr|li|main|nav|ol|p|pre|section'
            || '|table|td|th|tr|ul)\b[^<>]*>', chr(10), 'g'),
            '<[!/a-zA-Z][^<>]*>', '', 'g') AS text
    FROM pages
), lines AS (
    SELECT page_id, host, place, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS bare, line FROM (
        SELECT page_id, host, place,
            raw.replace('&lt;', '<').replace('&gt;', '>').replace('&quot;', '"').replace('&#39;', '''')
                .replace('&nbsp;', ' ').replace('&copy;', '©').replace('&middot;', '·').replace('&amp;', '&') AS line
        FROM shown, unnest(string_split(text, chr(10))) WITH ORDINALITY AS parts(raw, place) WHERE raw <> '')
), texts AS (
    SELECT page_id, string_agg(line, chr(10) ORDER BY place) AS whole FROM lines GROUP BY page_id
), originals AS (
    SELECT host, min(page_id) AS page_id FROM shown LEFT JOIN texts USING (page_id) GROUP BY host, whole
), boilerplate AS (
    SELECT host, bare, true AS goes
    FROM lines JOIN originals USING (host, page_id)
        JOIN (SELECT host, count(*) AS total FROM originals GROUP BY host) USING (host) WHERE bare <> ''
    GROUP BY host, bare, total HAVING count(DISTINCT page_id) >= 3 AND count(DISTINCT page_id) / total > 0.01
), stripped AS (
    SELECT page_id, string_agg(line, chr(10) ORDER BY place) FILTER (goes IS NULL) AS rest,
        count(*) AS n_lines, count(goes) AS n_dropped
    FROM lines LEFT JOIN boilerplate USING (host, bare) GROUP BY page_id
)
SELECT page_id, host, CASE WHEN text IS NOT NULL THEN coalesce(rest, '') END AS text,
    coalesce(n_lines, (text IS NOT NULL)::BIGINT) AS n_lines, coalesce(n_dropped, 0) AS n_dropped_lines
FROM shown LEFT JOIN stripped USING (page_id)
"""

# The verdict is null where no listed rule fits.
LISTED_URL_VERDICTS = r"""
WITH rules(domain, prefix, verdict) AS (
    VALUES ('net', '/', 'block'), ('example.net', '/en/', 'allow'), ('example.com', '/de/', 'block'),
        ('org', '/fr/', 'allow')
), parts AS (
    SELECT page_id,
        translate(coalesce(regexp_extract(url, '://([^/?#]*)', 1), ''),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
        coalesce(regexp_extract(url, '://[^/?#]*([^?#]*)', 1), '') AS path
    FROM pages
)
SELECT page_id, host, path, domain || prefix AS rule, verdict
FROM parts LEFT JOIN rules ON ends_with('.' || host, '.' || domain) AND starts_with(path, prefix)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(domain || prefix) DESC) = 1
"""

BASE_QUALITY_STATISTICS = r"""
WITH split AS (
    SELECT doc_id, coalesce(text, '') AS whole, regexp_extract_all(whole, '[^\x20\x09-\x0D]+') AS words,
        [line FOR line IN string_split(whole, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), windows AS (
    SELECT doc_id, unnest(range(1, len(words) - 3)) AS start,
        unnest([array_to_string(words[i:i + 4], ' ') FOR i IN range(1, len(words) - 3)]) AS five
    FROM split
), covered AS (
    SELECT doc_id, count(DISTINCT start + step) AS n
    FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, five) > 1), range(5) AS steps(step) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(whole, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(n, 0) AS n_repeat_words, n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM split LEFT JOIN covered USING (doc_id)
"""
