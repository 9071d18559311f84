"""DuckDB reference queries for the jobs in ``economy``."""

COIN_ACCOUNT_SUMMARY = """
SELECT account_id,
    count(grant_id) OVER (PARTITION BY account_id ORDER BY created_at DESC, grant_id DESC)::INT AS recency,
    login_name, coins_0, coins_1, coins_2, grant_id, coin_type, amount, created_at,
    if(grant_id IS NULL, NULL, applied_at IS NULL) AS pending
FROM player_accounts LEFT JOIN coin_grants USING (account_id) QUALIFY recency <= 50
"""

PLAY_TIME_POINTS = """
WITH events AS (
    SELECT DISTINCT event_id, ts, connection_id, account_id,
        kind = 'state' AND config_key = 'state-world' AND NOT server_run AS eligible
    FROM activity_log WHERE kind = 'logoff' OR kind = 'state' AND config_key IS NOT NULL
),
cut AS (
    SELECT *, count(*) FILTER (NOT eligible) OVER (PARTITION BY connection_id, account_id ORDER BY ts, event_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS stretch
    FROM events
),
stretches AS (
    SELECT account_id, (epoch_us(max(ts)) - epoch_us(min(ts))) // 3600000000 AS whole
    FROM cut GROUP BY connection_id, account_id, stretch HAVING bool_or(eligible)
)
SELECT account_id, count(*) AS stretches, sum(whole)::BIGINT AS full_hours, 10 * full_hours AS points,
    least(coins_2 + points, 2147483647) AS new_balance
FROM stretches JOIN player_accounts USING (account_id) GROUP BY account_id, coins_2
"""

SHOP_CATALOG_AUDIT = """
WITH packages AS (
    SELECT config_key AS package_key, package_def.products, package_def.for_sale IS TRUE AS for_sale,
        package_def.bundle IS TRUE AS bundle, coalesce(package_def.price, 0) AS bundle_price,
        count(config_no) OVER (PARTITION BY config_no) > 1 AS number_taken
    FROM game_config WHERE package_def IS NOT NULL
),
products AS (
    SELECT package_key, coalesce(p.price_no, 0) AS price_no, coalesce(p.price, 0) AS price,
        coalesce(p.quantity, 0) AS quantity, item_def IS NULL AS no_item,
        item_def IS NOT NULL AND coalesce(p.duration_s, 0) > 0 AS limited,
        count(*) OVER (PARTITION BY package_key, coalesce(p.price_no, 0)) > 1 AS repeated
    FROM (SELECT package_key, unnest(products) AS p FROM packages) LEFT JOIN game_config ON config_key = p.item_key
    WHERE p IS NOT NULL
)
SELECT package_key,
    for_sale AND count(price_no) > 0 AND if(bundle, bundle_price >= 0 AND NOT bool_or(no_item OR limited),
        bool_or(NOT no_item AND NOT limited AND price >= 0)) AS sellable,
    list_sort(list_distinct(flatten(list([
        if(price_no IS NULL, 'no_products', NULL), if(number_taken, 'duplicate_package_number', NULL),
        if(bundle AND bundle_price < 0, 'negative_bundle_price', NULL),
        if(repeated, 'duplicate_price_number:' || price_no, NULL),
        if(NOT bundle AND price < 0, 'negative_price:' || price_no, NULL),
        if(quantity < 1, 'invalid_quantity:' || price_no, NULL), if(no_item, 'missing_item:' || price_no, NULL),
        if(limited, 'time_limited:' || price_no, NULL)])))) AS issues
FROM packages LEFT JOIN products USING (package_key) GROUP BY package_key, for_sale, bundle, bundle_price
"""

_DROP_TABLE_CTES = """
monsters AS (
    SELECT config_key AS monster_key, coalesce(monster_def.monster_level, 0) AS level,
        coalesce(monster_def.max_drops, 0) AS slots, monster_def.destructible IS TRUE AS destructible,
        coalesce(monster_def.drop_groups, []) AS own_groups
    FROM game_config WHERE monster_def IS NOT NULL
),
maps AS (
    SELECT config_key AS map_key, map_def.monsters AS listed, map_def.drop_groups AS map_groups
    FROM game_config WHERE map_def IS NOT NULL
),
drops AS (
    SELECT config_key AS drop_key, drop_def.chance, drop_def.item_type, drop_def.min_level, drop_def.max_level,
        drop_def.monster_key AS only_for, drop_def.item_keys
    FROM game_config WHERE drop_def IS NOT NULL
),
admissions AS (
    SELECT *, list_contains(own_groups, drop_key) AS own, NOT destructible
        AND level BETWEEN coalesce(min_level, level) AND coalesce(max_level, level)
        AND monster_key = coalesce(only_for, monster_key) AS admitted
    FROM monsters, drops
),
offered AS (FROM maps JOIN admissions ON own OR admitted AND list_contains(map_groups, drop_key)),
kills AS (
    SELECT DISTINCT event_id, character_id, config_key AS monster_key, map_key FROM activity_log WHERE kind = 'kill'
)"""

DROP_RATE_REPORT = f"""
WITH {_DROP_TABLE_CTES}
SELECT map_key, monster_key, count(chance)::INT AS group_count, count(*) FILTER (chance >= 1)::INT AS guaranteed,
    coalesce(sum(chance) FILTER (chance < 1), 0) AS total_chance, greatest(0, 1 - total_chance) AS no_drop,
    least(guaranteed, m.slots) + greatest(m.slots - guaranteed, 0) * least(1, total_chance) AS expected_drops
FROM maps JOIN monsters m ON list_contains(maps.listed, m.monster_key) LEFT JOIN offered USING (map_key, monster_key)
GROUP BY map_key, monster_key, m.slots
"""

DROP_CANDIDATES = f"""
WITH {_DROP_TABLE_CTES},
items AS (
    SELECT monster_key, config_key AS item_key, item_def AS item, level - item_def.drop_level AS above,
        above >= 0 AND coalesce(item_def.max_drop_level, level) >= level AS fits
    FROM monsters JOIN game_config ON item_def IS NOT NULL
)
SELECT monster_key, 'random' AS drop_key, item_key, 'random' AS origin, least(above // 3, item.max_level) AS item_level
FROM items WHERE item.from_monsters AND item.max_level IS NOT NULL AND fits AND above < 12
UNION
SELECT monster_key, drop_key, item_key, 'own', NULL
FROM admissions JOIN items USING (monster_key) WHERE own AND list_contains(item_keys, item_key)
UNION
SELECT monster_key, drop_key, item_key, 'map', NULL FROM offered JOIN items USING (monster_key)
WHERE NOT own AND list_contains(listed, monster_key) AND list_contains(item_keys, item_key)
    AND fits AND (above < 12 OR item.drop_level = 0 OR item_type = 'jewel')
"""

KILL_DROP_EXPECTATION = f"""
WITH {_DROP_TABLE_CTES},
lists AS (
    SELECT event_id, monster_key, unnest(['monster', 'character', 'map', 'quest']) AS origin,
        unnest([1, 2, 3, 4]) AS origin_no,
        unnest([own_groups, c.drop_groups, map_groups, quest_def.drop_groups]) AS drop_keys
    FROM kills JOIN monsters USING (monster_key) LEFT JOIN maps USING (map_key)
    LEFT JOIN player_characters c USING (character_id) LEFT JOIN game_config ON config_key = quest_key
),
offers AS (
    SELECT drop_key, origin, CASE
        WHEN chance >= 1
            THEN (count(*) FILTER (chance >= 1) OVER (kill ORDER BY origin_no, entry_no) <= slots)::INT
        ELSE greatest(slots - count(*) FILTER (chance >= 1) OVER kill, 0) * chance
            / greatest(1, sum(chance) FILTER (chance < 1) OVER kill) END AS expected
    FROM (SELECT *, unnest(drop_keys) AS drop_key, generate_subscripts(drop_keys, 1) AS entry_no FROM lists)
    JOIN admissions USING (monster_key, drop_key)
    WHERE chance IS NOT NULL AND (origin = 'monster' OR admitted) WINDOW kill AS (PARTITION BY event_id)
)
SELECT drop_key, origin, count(*) AS offers, sum(expected) AS expected_drops FROM offers GROUP BY ALL
"""

WEIGHTED_DROP_ASSIGNMENT = f"""
WITH {_DROP_TABLE_CTES},
choices AS (
    SELECT map_key, monster_key, drop_key, sum(chance) OVER (spawn ORDER BY drop_key) AS reach,
        sum(chance) OVER spawn AS total
    FROM offered WHERE chance < 1 WINDOW spawn AS (PARTITION BY map_key, monster_key)
)
SELECT event_id, coalesce(max(total), 0) AS total_chance, u,
    min(drop_key) FILTER (reach >= u * greatest(1, total)) AS drop_key
FROM (SELECT *, ('0x' || sha256('42:' || event_id)[:8])::BIGINT / 4294967296 AS u FROM kills)
JOIN monsters USING (monster_key) JOIN maps USING (map_key) LEFT JOIN choices USING (map_key, monster_key)
GROUP BY event_id, u
"""
