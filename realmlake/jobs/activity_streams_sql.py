"""DuckDB reference queries for the results of the ``activity_streams`` jobs once all input has been processed."""

HEARTBEAT_GAPS = """
SELECT event_id, connection_id, ts AS last_seen_at,
    (epoch_us(coalesce(lead(ts) OVER turn, TIMESTAMPTZ '2026-04-12 00:00:00+00')) - epoch_us(ts)) / 1e6 AS silent_s,
    coalesce(lead(kind) OVER turn, 'nothing') AS ended_by
FROM (SELECT DISTINCT event_id, ts, connection_id, kind FROM activity_log WHERE kind IN ('heartbeat', 'logoff'))
WINDOW turn AS (PARTITION BY connection_id ORDER BY ts, event_id) QUALIFY kind = 'heartbeat' AND silent_s > 120
"""

_ATTACKER_TARGET_WINDOW = (
    "WINDOW pair AS (PARTITION BY character_id, target_id ORDER BY ts, event_id)"
)

FACTION_KILL_SCORING = f"""
WITH kills AS (
    SELECT DISTINCT event_id, ts, character_id, target_id, char_level - pvp.victim_level AS levels,
        pvp.killer_rank, pvp.killer_rank - pvp.victim_rank AS ranks, pvp.victim_points
    FROM activity_log WHERE kind = 'pvp_kill' AND pvp.arena = 'faction' AND target_id != character_id
        AND levels IS NOT NULL AND ranks IS NOT NULL AND pvp.victim_points IS NOT NULL
),
paused AS (SELECT *, epoch_us(ts) - epoch_us(lag(ts) OVER pair) > 3600000000 AS restarts FROM kills {_ATTACKER_TARGET_WINDOW}),
streaks AS (SELECT *, count(*) FILTER (restarts) OVER pair AS streak FROM paused {_ATTACKER_TARGET_WINDOW}),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY character_id, target_id, streak ORDER BY ts, event_id)::INT AS kill_no,
        CASE WHEN levels < -50 THEN [7, 3] WHEN levels < -10 THEN [6, 3] WHEN levels < 11 THEN [5, 3]
            WHEN levels < 31 THEN [3, 3] WHEN levels < 51 THEN [2, 1] ELSE [1, 1] END AS points,
        if(ranks < 1, 0, if(killer_rank >= 9, [1, 2, 3], [3, 4, 5])[least(ranks, 3)]) AS bonus
    FROM streaks
)
SELECT event_id, character_id, target_id, kill_no,
    CASE WHEN kill_no >= 6 THEN 'blocked' WHEN kill_no >= 3 THEN 'warned' ELSE 'ok' END AS verdict,
    if(kill_no >= 6 OR victim_points < 1, 0, points[1] + bonus) AS gain,
    if(kill_no >= 6 OR victim_points < 1, 0, least(points[2], victim_points)) AS loss
FROM numbered
"""

SELF_DEFENSE_PERIODS = f"""
WITH hits AS (
    SELECT DISTINCT event_id, ts, character_id, target_id, amount FROM activity_log
    WHERE kind = 'hit' AND amount > 0 AND target_id != character_id
        AND hit.reflected IS NOT TRUE AND hit.exempt IS NOT TRUE
),
paused AS (SELECT *, epoch_us(ts) - epoch_us(lag(ts) OVER pair) > 60000000 AS opens FROM hits {_ATTACKER_TARGET_WINDOW})
SELECT character_id AS attacker_id, target_id AS defender_id, min(ts) AS started_at,
    max(ts) + INTERVAL 60 SECOND AS ended_at, count(*) AS hits, sum(amount)::BIGINT AS damage
FROM (SELECT *, count(*) FILTER (opens) OVER pair AS period FROM paused {_ATTACKER_TARGET_WINDOW})
GROUP BY character_id, target_id, period
"""

GAME_EVENT_PUBLISH = """
WITH events AS (
    FROM activity_log LEFT JOIN (SELECT character_id, char_name FROM player_characters) USING (character_id)
)
SELECT event_id, 'MonsterItemDroppedEvent' AS event_type, server_id, ts, char_name,
    coalesce(i.caption, '') AS item_name, coalesce(m.caption, '') AS monster_name, coalesce(w.caption, '') AS map_name,
    loot.item_level, NULL AS message
FROM events e
LEFT JOIN game_config i ON i.config_key = e.config_key AND i.item_def IS NOT NULL
LEFT JOIN game_config m ON m.config_key = loot.monster_key AND m.monster_def IS NOT NULL
LEFT JOIN game_config w ON w.config_key = map_key AND w.map_def IS NOT NULL
WHERE e.kind = 'loot' AND (loot.excellent OR loot.ancient)
UNION
SELECT event_id, 'GlobalNoticeEvent', server_id, ts, char_name, NULL, NULL, NULL, NULL, ltrim(detail, '!')
FROM events WHERE kind = 'chat' AND to_name IS NULL AND detail LIKE '!%'
"""
