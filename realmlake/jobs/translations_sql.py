"""DuckDB reference queries for the jobs in ``translations``."""

CONFIG_SEARCH = """
WITH entries AS (
    SELECT install_id, caption_id, split_part(caption, '||', 1) AS title,
        owner_type || '/' || title || '/' || prop AS entry_path, lower(title || ' ' || entry_path) AS haystack
    FROM captions WHERE NOT shipped AND title != ''
    QUALIFY row_number() OVER (PARTITION BY install_id, owner_key, prop ORDER BY caption_id) = 1
),
queries(query_no, asked) AS (VALUES (1, 'ember'), (2, 'iron ward'), (3, 'er')),
hits AS (
    SELECT *, (100
        - CASE WHEN starts_with(lower(title), asked) THEN 60 WHEN contains(lower(title), asked) THEN 45 ELSE 0 END
        - if(starts_with(haystack, asked), 20, 0) + length(entry_path) // 64)::INT AS score
    FROM entries JOIN queries ON list_bool_and([contains(haystack, word) FOR word IN string_split(asked, ' ')])
)
SELECT install_id, query_no,
    row_number() OVER (PARTITION BY install_id, query_no ORDER BY score, entry_path, caption_id)::INT AS place,
    caption_id, entry_path, score
FROM hits QUALIFY place <= 15
"""
