"""DuckDB SQL equivalents of the ``contests`` jobs."""

MATCH_SETTLEMENT = """
WITH results AS (
    SELECT group_id, character_id, config_key AS match_key, amount, finish FROM activity_log
    WHERE kind = 'finish' AND group_id IS NOT NULL AND amount IS NOT NULL AND finish IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY group_id, character_id ORDER BY ts DESC, event_id DESC) = 1
),
outcomes AS (
    SELECT group_id, min(character_id) FILTER (finish.winner) AS winner_id, flatten(list(finish.slain)) AS slain,
        first(finish.party_no ORDER BY character_id) FILTER (finish.winner) AS winning_party
    FROM results GROUP BY group_id
),
players AS (
    SELECT *, row_number() OVER (PARTITION BY group_id ORDER BY amount DESC, character_id)::INT AS place, [
        if(finish.alive, 'alive', 'dead'), if(character_id = winner_id, 'winner', ''),
        if(finish.party_no = winning_party, 'winning_party', ''),
        if(character_id = winner_id OR finish.party_no = winning_party, 'winner_or_party', 'loser'),
        if(winner_id IS NULL, 'no_winner', 'has_winner')] AS facts
    FROM results JOIN outcomes USING (group_id)
),
rewards AS (SELECT config_key, unnest(match_def.rewards) AS r FROM game_config)
SELECT group_id, character_id, match_key, place,
    coalesce(sum(r.amount) FILTER (r.reward = 'score'), 0)::BIGINT AS bonus_score,
    coalesce(sum(r.amount) FILTER (r.reward = 'money'), 0)::BIGINT AS money, amount + bonus_score AS final_score
FROM players LEFT JOIN rewards ON config_key = match_key AND coalesce(r.place, place) = place
    AND (r.monster_key IS NULL OR list_contains(slain, r.monster_key)) AND list_has_all(facts, coalesce(r.needs, []))
GROUP BY group_id, character_id, match_key, place, amount
"""

MATCH_LEADERBOARD = f"""
SELECT match_key,
    row_number() OVER (PARTITION BY match_key ORDER BY best_score DESC, first_places DESC, character_id)::INT AS place,
    character_id, char_name, best_score, matches, first_places, records.money
FROM (
    SELECT match_key, character_id, max(final_score) AS best_score, count(*) AS matches,
        count(*) FILTER (place = 1) AS first_places, sum(money)::BIGINT AS money
    FROM ({MATCH_SETTLEMENT}) WHERE match_key IS NOT NULL GROUP BY ALL
) records LEFT JOIN player_characters USING (character_id) QUALIFY place <= 10
"""

MATCH_BRACKETS = """
SELECT character_id, match_type, best.match_key, best.bracket, coalesce(best.fits, false) AS fits FROM (
    SELECT character_id, match_type,
        first({'match_key': match_key, 'bracket': bracket, 'fits': fits} ORDER BY fits DESC, bracket DESC, match_key)
            FILTER (bracket = 1 OR fits AND bracket IS NOT NULL) AS best
    FROM (
        SELECT character_id, match_key, m.match_type, m.bracket, coalesce(
            if(class_def.special, char_level BETWEEN m.special_min AND m.special_max,
                char_level BETWEEN m.min_level AND m.max_level)
            AND (m.needs_master IS NOT TRUE OR class_def.master), false) AS fits
        FROM player_characters LEFT JOIN game_config ON config_key = class_key
        JOIN (SELECT config_key AS match_key, match_def AS m FROM game_config) ON m.match_type IS NOT NULL
    ) GROUP BY character_id, match_type
)
"""

SIEGE_PARTICIPATION_REWARDS = """
SELECT group_id, character_id, count(*) AS updates, sum(tracked) / 1e6 AS seconds, sum(tracked) >= 60000000 AS rewarded
FROM (
    SELECT *, if(lag(active) OVER turn, epoch_us(ts) - epoch_us(lag(ts) OVER turn), 0) AS tracked
    FROM (SELECT DISTINCT event_id, ts, group_id, character_id, active FROM activity_log WHERE kind = 'siege')
    WINDOW turn AS (PARTITION BY group_id, character_id ORDER BY ts, event_id)
) WHERE group_id IS NOT NULL GROUP BY group_id, character_id
"""

_EVENTS_AND_MINUTES_CTES = """
events AS (SELECT DISTINCT event_id, ts, server_id, character_id, kind FROM activity_log),
every_minute AS (
    SELECT to_timestamp(60 * unnest(
        range(epoch_us(min(ts)) // 60000000 - 10080, epoch_us(max(ts)) // 60000000 + 10080))) AS instant
    FROM events
)"""

SIEGE_PHASE_ACTIVITY = f"""
WITH {_EVENTS_AND_MINUTES_CTES},
phases(phase, begins) AS (VALUES
    ('idle2', 'Tue 00:00'), ('register_mark', 'Wed 00:00'), ('idle3', 'Thu 00:00'), ('notify', 'Fri 00:00'),
    ('ready', 'Sat 18:00'), ('start', 'Sat 20:00'), ('end', 'Sat 22:00'), ('register_guild', 'Sat 22:05')
),
periods AS (
    SELECT instant AS period_start, lead(instant) OVER (ORDER BY instant) AS period_end, phase
    FROM every_minute JOIN phases ON begins = strftime(timezone('UTC', instant), '%a %H:%M')
)
SELECT period_start, period_end, phase, count(*) AS events, count(DISTINCT character_id) AS active_characters,
    count(*) FILTER (kind = 'pvp_kill') AS pvp_kills
FROM events ASOF JOIN periods ON ts >= period_start GROUP BY ALL
"""

TIMETABLE_ACTIVITY = f"""
WITH {_EVENTS_AND_MINUTES_CTES},
runs AS (
    SELECT instant AS run_start, strftime(timezone('Europe/Berlin', instant), '%Y-%m-%d %H:%M') AS local_start
    FROM every_minute WHERE local_start[12:] IN ('02:30', '09:00', '18:00', '20:00', '23:58')
)
SELECT server_id, run_start, local_start, count(*) AS events,
    count(*) FILTER (ts < run_start + INTERVAL 5 MINUTE) AS during_task,
    count(DISTINCT character_id) AS active_characters
FROM events ASOF JOIN runs ON ts >= run_start GROUP BY server_id, run_start, local_start
"""
