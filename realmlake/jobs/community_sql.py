"""DuckDB SQL equivalents of the ``community`` jobs."""

from realmlake.jobs.items_sql import INVENTORY_VALUATION

FACTION_RANKING = """
WITH placed AS (
    SELECT character_id, faction, coalesce(contribution, 0) AS points,
        row_number() OVER (
            PARTITION BY faction ORDER BY coalesce(contribution, 0) DESC, joined_at NULLS FIRST, character_id) AS place
    FROM player_characters WHERE faction != 0
),
tiers(tier, needed, worst_place) AS (VALUES
    (1, 10000, 1), (2, 10000, 5), (3, 10000, 10), (4, 10000, 30), (5, 10000, 50), (6, 10000, 100), (7, 10000, 200),
    (8, 10000, 300), (9, 10000, NULL), (10, 6000, NULL), (11, 3000, NULL), (12, 1500, NULL), (13, 500, NULL)
),
ranked AS (
    SELECT placed.*, coalesce(min(tier), 14) AS faction_rank
    FROM placed LEFT JOIN tiers ON points >= needed AND place <= coalesce(worst_place, place) GROUP BY ALL
)
SELECT character_id, faction, points AS contribution, place, faction_rank,
    if(faction_rank <= 9, 0, needed::BIGINT - points) AS points_to_next
FROM ranked LEFT JOIN tiers ON tier = faction_rank - 1
"""

GUILD_ROSTERS = """
SELECT character_id, guild_id, guild_name,
    row_number() OVER (PARTITION BY guild_id ORDER BY
        list_position(['master', 'assistant', 'battle_master', 'member'], guild_role) NULLS LAST,
        upper(char_name), character_id)::INT AS roster_no,
    guild_role, char_name, login_name, if(caption IS NULL, NULL, split_part(caption, '||', 1)) AS class_name,
    coalesce(char_level, 0) AS char_level, coalesce(master_level, 0) AS master_level
FROM player_characters JOIN guilds USING (guild_id) LEFT JOIN player_accounts USING (account_id)
LEFT JOIN game_config ON config_key = class_key AND class_def IS NOT NULL
"""

ALLIANCE_SUMMARY = """
WITH placed AS (
    SELECT guild_id, guild_name, (SELECT count(*) FROM player_characters c WHERE c.guild_id = g.guild_id) AS members,
        coalesce(alliance_id, (SELECT max(alliance_id) FROM guilds o WHERE o.alliance_id = g.guild_id)) AS master_id
    FROM guilds g
)
SELECT p.*, m.guild_name AS master_name,
    if(master_id IS NULL, NULL, count(*) OVER alliance) AS alliance_guilds,
    if(master_id IS NULL, NULL, sum(members) OVER alliance)::BIGINT AS alliance_members
FROM placed p LEFT JOIN guilds m ON m.guild_id = master_id WINDOW alliance AS (PARTITION BY master_id)
"""

RIVAL_GUILD_PAIRS = """
WITH sides AS (SELECT guild_id, hostile_id, coalesce(alliance_id, guild_id) AS side FROM guilds),
wars AS (
    SELECT a.side AS one, b.side AS other FROM sides a JOIN sides b ON a.hostile_id = b.guild_id AND a.side != b.side
)
SELECT DISTINCT least(a.guild_id, b.guild_id) AS guild_a, greatest(a.guild_id, b.guild_id) AS guild_b,
    coalesce(a.hostile_id = b.guild_id OR b.hostile_id = a.guild_id, false) AS declared
FROM wars JOIN sides a ON a.side = one JOIN sides b ON b.side = other
"""

ALLIANCE_WEALTH = f"""
WITH members AS (
    SELECT guild_id, character_id, coalesce(money, 0) AS purse, coalesce(sell_value, 0) AS goods
    FROM player_characters LEFT JOIN ({INVENTORY_VALUATION}) ON storage = 'inventory' AND owner_id = character_id
),
alliances AS (
    SELECT coalesce(g.alliance_id, guild_id) AS alliance_id, count(DISTINCT guild_id) AS guild_count,
        count(character_id) AS members, coalesce(sum(purse), 0)::BIGINT AS money,
        coalesce(sum(goods), 0)::BIGINT AS item_value,
        first(character_id ORDER BY purse + goods DESC NULLS LAST, character_id) AS richest_id
    FROM guilds g LEFT JOIN members USING (guild_id) GROUP BY 1
)
SELECT alliance_id, row_number() OVER (ORDER BY money + item_value DESC, alliance_id) AS place,
    * EXCLUDE (alliance_id), (money + item_value) / nullif(sum(money + item_value) OVER (), 0) AS wealth_share
FROM alliances
"""

FRIEND_LISTS = """
WITH named AS (
    SELECT l.*, a.char_name AS own_name, b.char_name AS friend_name, b.server_key, b.invisible
    FROM friend_links l JOIN player_characters a USING (character_id)
    JOIN player_characters b ON b.character_id = friend_id
)
SELECT character_id AS owner_id, 'friend' AS entry, friend_id AS other_id, own_name AS owner_name,
    friend_name AS other_name, accepted, if(accepted AND invisible IS NOT TRUE, server_key, NULL) AS other_server
FROM named
UNION ALL SELECT friend_id, 'request', character_id, friend_name, own_name, accepted, NULL FROM named WHERE request_open
"""

ONLINE_LIST = """
SELECT character_id,
    row_number() OVER (ORDER BY party_leader NULLS LAST, upper(login_name), upper(char_name), character_id) AS list_no,
    (list_no + 19) // 20 AS page_no, party_leader, login_name, char_name
FROM player_characters JOIN player_accounts USING (account_id) WHERE server_key IS NOT NULL
"""

ONLINE_PAGE = f"""
SELECT character_id, party_leader, login_name, char_name, list_no FROM ({ONLINE_LIST}) WHERE page_no = 1
"""

SERVER_LOAD = """
WITH servers AS (
    SELECT false AS is_total, config_key AS server_key,
        (SELECT count(*) FROM player_characters c WHERE c.server_key = config_key) AS players,
        coalesce(server_def.max_players, 0)::BIGINT AS max_players
    FROM game_config WHERE server_def IS NOT NULL
)
SELECT *, if(max_players > 0, 100 * players // nullif(max_players, 0), NULL) AS load_percent FROM (
    FROM servers UNION ALL
    SELECT true, 'all', coalesce(sum(players), 0)::BIGINT, coalesce(sum(max_players), 0)::BIGINT FROM servers
)
"""

NAME_SEARCH = """
WITH terms AS (SELECT unnest(['ka', 'ÖR', '_']) AS term),
hits AS (
    SELECT term, 'account' AS entity, account_id AS entity_id, login_name AS entity_name,
        contains(lower(login_name), lower(term)) AS own_name
    FROM player_accounts a, terms
    WHERE own_name OR EXISTS (
        FROM player_characters c WHERE c.account_id = a.account_id AND contains(lower(char_name), lower(term)))
    UNION ALL
    SELECT term, 'guild', guild_id, guild_name, true FROM guilds JOIN terms ON contains(lower(guild_name), lower(term))
)
SELECT *, row_number() OVER (PARTITION BY term, entity ORDER BY entity_name, entity_id) AS hit_no FROM hits
"""

RECEIVER_LOOKUP = """
SELECT to_name, whispers, c.character_id, a.account_id, login_name,
    (SELECT count(*) FROM coin_grants g WHERE g.account_id = a.account_id AND applied_at IS NULL) AS pending_grants,
    (SELECT count(*) FROM stored_items i WHERE i.character_id = c.character_id) AS carried_items
FROM (
    SELECT to_name, count(DISTINCT event_id) AS whispers
    FROM activity_log WHERE kind = 'chat' AND to_name IS NOT NULL GROUP BY to_name
)
LEFT JOIN player_characters c ON char_name = to_name LEFT JOIN player_accounts a ON a.account_id = c.account_id
"""

GUILD_MASTER_ACCOUNTS = """
SELECT DISTINCT account_id, login_name, account_state FROM player_accounts JOIN player_characters USING (account_id)
WHERE guild_id IS NOT NULL AND guild_role = 'master'
"""

CHAT_CLASSIFICATION = """
SELECT DISTINCT event_id, account_id, ts,
    CASE WHEN to_name IS NOT NULL THEN 'whisper' WHEN detail LIKE '~%' THEN 'party'
        WHEN detail LIKE '@@%' THEN 'alliance' WHEN detail LIKE '@%' THEN 'guild' WHEN detail LIKE '$%' THEN 'faction'
        WHEN detail LIKE '!%' THEN 'notice' WHEN detail LIKE '/%' THEN 'command' ELSE 'normal' END AS channel,
    coalesce(chat_ban_until > ts AND channel NOT IN ('notice', 'command'), false) AS blocked
FROM activity_log LEFT JOIN player_accounts USING (account_id) WHERE kind = 'chat' AND detail IS NOT NULL
"""

SERVER_LOG_SEARCH = r"""
WITH files AS (
    SELECT file_path, regexp_split_to_array(body, '\r?\n') AS lines FROM server_files WHERE file_path LIKE 'logs/%'
)
SELECT file_path, line_no::INT AS line_no,
    CASE WHEN line ILIKE '%[error]%' OR line ILIKE '%[critical]%' THEN 'error'
        WHEN line ILIKE '%[warning]%' THEN 'warning' WHEN line ILIKE '%[debug]%' THEN 'debug'
        WHEN line ILIKE '%[information]%' THEN 'information' ELSE 'other' END AS severity,
    line
FROM (SELECT file_path, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no FROM files)
WHERE line ILIKE '%timeout%'
"""
