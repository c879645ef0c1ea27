"""DuckDB reference implementations of the corpus queries that can be fully expressed in SQL."""

LINE_FREQUENCY_SQL = r"""
WITH docs AS (
    SELECT doc_id, source, coalesce(text, '') AS text, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS w
    FROM documents
), windows AS (
    SELECT doc_id, unnest(range(1, len(w) - 6)) AS start, unnest([w[i:i + 7] FOR i IN range(1, len(w) - 6)]) AS words
    FROM docs
), repeated AS (
    SELECT doc_id, count(DISTINCT start + step) AS n_repeat_words
    FROM (SELECT * FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, words) > 1), range(8) AS steps(step)
    GROUP BY doc_id
), lines AS (
    SELECT *, len(regexp_extract_all(line, '[^\x20\x09-\x0D]+')) AS n_words,
        regexp_replace(regexp_replace(lower(line), '[^\p{L}\p{M}\p{N}]+', '', 'g'), '[1-9]', '0', 'g') AS normal
    FROM (SELECT doc_id, source, md5(text) AS content, unnest(string_split(text, chr(10))) AS line FROM docs)
), marked AS (
    SELECT *, normal <> '' AND count(DISTINCT content) OVER (PARTITION BY source, normal)
        > greatest(5, 0.005 * count(DISTINCT content) OVER (PARTITION BY source)) AS frequent
    FROM lines
), by_document AS (
    SELECT doc_id, count(line) FILTER (n_words > 0) - count(DISTINCT line) FILTER (n_words > 0) AS n_dup_lines,
        count(*) FILTER (frequent) AS n_lines_removed,
        coalesce(sum(n_words) FILTER (NOT frequent), 0)::BIGINT AS n_words_left
    FROM marked GROUP BY doc_id
)
SELECT doc_id, len(w) AS n_words, length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols, n_dup_lines,
    coalesce(repeated.n_repeat_words, 0) AS n_repeat_words,
    len(w) < 20 OR 100 * coalesce(repeated.n_repeat_words, 0) > 30 * len(w) AS base_failed,
    NOT base_failed AND n_words_left >= 20 AND n_words_left >= 0.3::DOUBLE * len(w) AS kept,
    n_lines_removed, n_words_left
FROM docs JOIN by_document USING (doc_id) LEFT JOIN repeated USING (doc_id)
"""

NEAR_COPY_COMPONENTS_SQL = r"""
WITH RECURSIVE docs AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS w
    FROM documents
), sets AS (
    SELECT doc_id,
        list_distinct([array_to_string(w[i:i + 2], ' ') FOR i IN range(1, greatest(len(w) - 2, sign(len(w))) + 1)]) AS s
    FROM docs
), members AS (
    SELECT doc_id, len(s) AS size, unnest(s) AS shingle FROM sets
), links AS (
    SELECT one.doc_id, other.doc_id AS other_id
    FROM members AS one JOIN members AS other USING (shingle)
    GROUP BY one.doc_id, other.doc_id, one.size, other.size
    HAVING 100 * count(*) >= 90 * (one.size + other.size - count(*))
), reached(doc_id, other_id) AS (
    SELECT doc_id, doc_id FROM sets
    UNION
    SELECT reached.doc_id, links.other_id FROM reached JOIN links ON links.doc_id = reached.other_id
)
SELECT doc_id, len(s) AS n_shingles, component_id
FROM sets JOIN (SELECT doc_id, min(other_id) AS component_id FROM reached GROUP BY doc_id) USING (doc_id)
"""
