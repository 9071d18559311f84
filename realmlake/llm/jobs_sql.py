"""DuckDB SQL reference implementations of the jobs in ``jobs.py``, used by the tests to verify their output."""

CONTAMINATION_AUDIT = r"""
WITH texts AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT true AS is_item, item_id AS id, text FROM benchmark
          UNION ALL SELECT false, doc_id, text FROM documents)
), lengths AS (
    SELECT DISTINCT least(len(words), 10) AS n FROM texts WHERE is_item AND len(words) > 0
), windows AS (
    SELECT is_item, id, n, unnest(range(1, len(words) - n + 2)) AS place,
           unnest([array_to_string(words[i : i + n - 1], ' ') FOR i IN range(1, len(words) - n + 2)]) AS phrase
    FROM texts, lengths WHERE NOT is_item OR n = least(len(words), 10)
), hits AS (
    SELECT d.id AS doc_id, b.id AS item_id, unnest(range(d.place, d.place + d.n)) AS word
    FROM windows d JOIN windows b ON d.phrase = b.phrase WHERE b.is_item AND NOT d.is_item
), totals AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
           array_to_string(list_sort(list_distinct(list(item_id::VARCHAR))), ',') AS items
    FROM hits GROUP BY doc_id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(items, '')) AS items_sha256, totals.doc_id IS NOT NULL AS contaminated
FROM texts LEFT JOIN totals ON id = totals.doc_id WHERE NOT is_item
"""

REPEATED_PASSAGE_AUDIT = r"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
), words AS (
    SELECT doc_id, unnest(range(len(words))) AS place, unnest(words) AS word, len(words) AS n FROM texts
), windows AS (
    SELECT doc_id, place,
           md5(string_agg(word, ' ') OVER (PARTITION BY doc_id ORDER BY place
                                           ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)) AS phrase
    FROM words QUALIFY place + 35 <= n
), removed AS (
    SELECT DISTINCT doc_id, unnest(range(place, place + 35)) AS place, true AS gone
    FROM windows WHERE phrase IN (SELECT phrase FROM windows GROUP BY phrase HAVING count(*) > 1)
)
SELECT doc_id, count(word) AS n_words, count(gone) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (gone IS NULL), '')) AS kept_sha256
FROM documents LEFT JOIN words USING (doc_id) LEFT JOIN removed USING (doc_id, place) GROUP BY doc_id
"""
