"""DuckDB reference queries for the jobs in ``progress``."""

PARTY_EXPERIENCE_SHARES = """
WITH kills AS (
    SELECT group_id, amount, coalesce(map_def.exp_rate, 1) AS map_rate
    FROM activity_log a LEFT JOIN game_config g ON g.config_key = map_key WHERE a.kind = 'kill' AND amount IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY group_id ORDER BY ts, event_id) = 1
),
shares AS (
    SELECT group_id, character_id, char_level, char_level + greatest(party.master_level, 0) AS total_level,
        coalesce(party.exp_rate, 1) AS rate
    FROM activity_log WHERE kind = 'share' AND party IS NOT NULL AND char_level >= 1
    QUALIFY row_number() OVER (PARTITION BY group_id, character_id ORDER BY ts, event_id) = 1
)
SELECT group_id, character_id, n::INT AS members,
    try_cast(trunc(round(amount * n * pow(1.05, n - 1) * map_rate, 6)) AS BIGINT) AS pool,
    try_cast(trunc(round(pool / levels * if(char_level = 400, total_level, char_level) * rate, 6)) AS BIGINT)
        AS experience
FROM (
    SELECT *, count(*) OVER party AS n, sum(total_level) OVER party AS levels
    FROM shares WINDOW party AS (PARTITION BY group_id)
) JOIN kills USING (group_id)
"""

RESET_PROGRESS = """
SELECT character_id, next_reset, earned[-1] AS points, least(list_sum(earned), 2147483647)::BIGINT AS total_points,
    (1 << least(next_reset, 6))::INT AS item_cost, next_reset AS money_cost,
    coalesce(char_level >= 400 AND money >= next_reset, false) AS qualifies
FROM (
    SELECT *, greatest(resets, 0)::BIGINT + 1 AS next_reset,
        [800 - 200 * least(i // 10, 3)::INT FOR i IN range(least(next_reset, 11000000))] AS earned
    FROM player_characters
)
"""


def _level_threshold_sql(level: str) -> str:
    return f"""if(master, 505 * {level} * {level} * {level} + 228045 * {level} * {level} + 35278500 * {level},
        10 * ({level} + 8) * ({level} - 1) * ({level} - 1)
        + if({level} >= 256, 1000 * ({level} - 247) * ({level} - 256) * ({level} - 256), 0))"""


DEATH_PENALTIES = f"""
WITH deaths AS (
    SELECT DISTINCT event_id, character_id, death, death.master_level IS NOT NULL AS master,
        coalesce(death.master_level, char_level)::BIGINT AS l, coalesce(death.outlaw, 0) AS outlaw,
        CASE WHEN master THEN 4 WHEN l >= 220 THEN 3 WHEN l >= 150 THEN 2 WHEN l >= 10 THEN 1 ELSE 0 END AS tier
    FROM activity_log WHERE kind = 'death' AND death.by_monster AND death.in_match IS NOT TRUE
        AND char_level IS NOT NULL AND death.experience IS NOT NULL
)
SELECT event_id, character_id,
    if(l >= if(master, 200, 400) OR tier = 0 OR outlaw NOT BETWEEN 0 AND 3, 0, greatest(0, least(
        death.experience - {_level_threshold_sql('l')},
        ({_level_threshold_sql('(l + 1)')} - {_level_threshold_sql('l')})
            * [[10, 50, 60, 70], [10, 40, 50, 60], [10, 30, 40, 50], [7, 20, 30, 40]][tier][outlaw + 1] // 1000
    ))) AS experience_lost,
    coalesce(death.money, 0) * tier // 100 AS money_lost, coalesce(death.vault_money, 0) * tier // 100 AS vault_lost
FROM deaths
"""

QUEST_COMPLETION_CHECK = """
WITH questing AS (
    SELECT character_id, quest_key, quest_kills, quest_def
    FROM player_characters JOIN game_config ON config_key = quest_key AND quest_def IS NOT NULL
),
entries AS (
    SELECT character_id,
        coalesce(list_sum([k.kills FOR k IN quest_kills IF k.monster_key = need.monster_key]), 0) >= need.needed AS met
    FROM (SELECT *, unnest(quest_def.kills) AS need FROM questing) WHERE need.monster_key IS NOT NULL
    UNION ALL
    SELECT character_id, need.needed <= (
        SELECT count(*) FROM stored_items i WHERE i.character_id = q.character_id AND item_key = need.item_key
            AND item_level = coalesce(need.item_level, item_level))
    FROM (SELECT *, unnest(quest_def.finds) AS need FROM questing) q WHERE need.item_key IS NOT NULL
)
SELECT character_id, quest_key, count(met)::INT AS requirements, count(*) FILTER (NOT met)::INT AS unmet,
    unmet = 0 AS completable
FROM questing LEFT JOIN entries USING (character_id) GROUP BY character_id, quest_key
"""

MASTER_SKILL_PREREQUISITES = """
WITH skills AS (SELECT config_key AS skill_key, skill_def AS def FROM game_config WHERE skill_def.tier IS NOT NULL),
learned AS (
    SELECT character_id, list({'name': skill_key, 'reached': reached, 'tree': def.tree, 'tier': def.tier}) AS learned
    FROM (
        SELECT character_id, skill_key, max(coalesce(skill_level, 0)) AS reached
        FROM (SELECT character_id, unnest(c.skills, recursive := true) FROM player_characters c) GROUP BY ALL
    ) LEFT JOIN skills USING (skill_key) GROUP BY character_id
),
masters AS (
    SELECT character_id, coalesce(learned.learned, []) AS has
    FROM player_characters JOIN game_config ON config_key = class_key AND class_def.master
    LEFT JOIN learned USING (character_id)
)
SELECT *, requires_met AND tier_met AS learnable FROM (
    SELECT character_id, skill_key, [s.reached FOR s IN has IF s.name = skill_key][1] AS learned_level,
        list_has_all([s.name FOR s IN has IF s.tier IS NULL OR s.reached >= 10], coalesce(def.requires, []))
            AS requires_met,
        def.tier <= 1 OR len([s FOR s IN has IF s.tree = def.tree AND s.tier = def.tier - 1 AND s.reached >= 10]) > 0
            AS tier_met
    FROM masters, skills
)
"""
