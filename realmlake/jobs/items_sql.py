"""DuckDB reference queries for the jobs in ``items``."""

_ENRICHED_ITEMS = """
SELECT i.*, item_def AS def, coalesce(excellent, 0) AS excellent, lucky, guarded, coalesce(plain, 0) AS plain,
    CASE WHEN item_def.wearable IS NOT TRUE THEN 1 WHEN item_def.durability IS NOT NULL THEN least(255,
        item_def.durability + [0,1,2,3,4,6,8,10,12,14,17,21,26,32,39,47][least(greatest(item_level, 0), 15) + 1]
        + CASE WHEN set_key IS NOT NULL THEN 20 WHEN o.excellent > 0 THEN 15 ELSE 0 END) END AS max_durability
FROM stored_items i JOIN game_config ON config_key = item_key AND item_def IS NOT NULL
LEFT JOIN (
    SELECT item_id, count(*) FILTER (option_def.option_type = 'excellent') AS excellent,
        bool_or(option_def.option_type = 'luck') AS lucky, bool_or(option_def.option_type = 'guardian') AS guarded,
        first(entry.option_level ORDER BY entry_no) FILTER (option_def.option_type = 'plain') AS plain
    FROM (
        SELECT item_id, unnest(item_options) AS entry, generate_subscripts(item_options, 1) AS entry_no
        FROM stored_items
    ) JOIN game_config ON config_key = entry.option_key GROUP BY item_id
) o USING (item_id)
"""

_EQUIPPED_ITEMS = f"FROM ({_ENRICHED_ITEMS}) WHERE character_id IS NOT NULL AND slot BETWEEN 0 AND 11 AND durability > 0"


def _round_price(price: str) -> str:
    return f"""(CASE WHEN {price} >= 1000 THEN {price} // 100 * 100 WHEN {price} >= 100 THEN {price} // 10 * 10
        ELSE {price} END)::BIGINT"""


def _stat_requirement_sql(stat: str, percent: int, extra: str = "0") -> str:
    base = f"coalesce([n.base FOR n IN def.needs IF n.stat_key = 'stat-{stat}' AND n.base IS NOT NULL][1], 0)::BIGINT"
    scaled = f"{percent} * effective_level * {base} // 100 + 20 + {extra}"
    return f"if({percent} > 0 AND def.wearable AND {base} != 0, {scaled}, {base}) AS need_{stat}"


ITEM_REQUIREMENTS = f"""
SELECT item_id, effective_level, max_durability, {_stat_requirement_sql('level', 0)}, {_stat_requirement_sql('strength', 3, '4 * plain')},
    {_stat_requirement_sql('agility', 3)}, {_stat_requirement_sql('vitality', 3)}, {_stat_requirement_sql('energy', 4)}
FROM (
    SELECT *, def.drop_level + 3 * item_level
        + CASE WHEN set_key IS NOT NULL THEN 30 WHEN excellent > 0 THEN 25 ELSE 0 END AS effective_level
    FROM ({_ENRICHED_ITEMS})
) WHERE effective_level IS NOT NULL AND max_durability IS NOT NULL
"""

_PRICED_ITEMS = f"""
SELECT * FROM (
    SELECT *,
        (def.drop_level + 3 * item_level + if(excellent > 0, 25, 0)
            + if(item_level BETWEEN 5 AND 15, [4,10,25,45,65,95,135,185,245,305,365][item_level - 4], 0))::HUGEINT AS d,
        ((d + 40) * d * d // 8 + 100)
            * if(def.item_group = 6 OR def.item_group < 6 AND def.width = 1, 8, 10) // 10
            * if(has_skill, 25, 10) // 10 * if(lucky, 125, 100) // 100
            * CASE WHEN plain = 1 THEN 16 WHEN plain > 1 THEN 10 + 7 * (1 << (plain - 1)) ELSE 10 END // 10
            * (1 << excellent) * if(guarded, 116, 100) // 100 AS computed,
        least(coalesce(def.fixed_price, computed), 3000000000)::BIGINT AS raw_price
    FROM ({_ENRICHED_ITEMS})
) WHERE coalesce(def.fixed_price, computed) IS NOT NULL
"""

ITEM_BUY_PRICES = f"SELECT item_id, raw_price, {_round_price('raw_price')} AS buy_price FROM ({_PRICED_ITEMS})"

INVENTORY_VALUATION = f"""
WITH worn AS (
    SELECT *, {_round_price('raw_price')} AS buy, least(buy // 3, 400000000) AS base, raw_price // 3 AS third,
        if(max_durability > 1 AND durability < max_durability, max_durability - floor(durability)::BIGINT, 0) AS lost
    FROM ({_PRICED_ITEMS}) WHERE max_durability IS NOT NULL
),
priced AS (
    SELECT *, third - 3 * third * lost // (5 * greatest(max_durability, 1)) AS sell,
        if(lost = 0, 0, floor(round(if(durability <= 0, 1.4, 1)
            * (3 * pow({_round_price('base')}, 0.75) * lost / greatest(max_durability, 1) + 1), 6)))::BIGINT AS repair
    FROM worn
)
SELECT if(character_id IS NULL, 'vault', 'inventory') AS storage, coalesce(character_id, account_id) AS owner_id,
    count(*) AS item_count, sum(buy)::BIGINT AS buy_value, sum({_round_price('sell')})::BIGINT AS sell_value,
    sum({_round_price('repair')})::BIGINT AS repair_cost
FROM priced WHERE owner_id IS NOT NULL GROUP BY ALL
"""

EQUIPMENT_MODIFIERS = f"""
WITH worn AS ({_EQUIPPED_ITEMS})
FROM (
    SELECT item_id, 'boost' AS origin, entry_no::INT AS entry_no, character_id, boost.stat_key, boost.stacking,
        (boost.amount + coalesce(if(item_level >= 0, boost.per_level[item_level + 1], NULL), 0))
        * CASE WHEN boost.wears IS NOT TRUE THEN 1 WHEN durability * 10 < 2 * max_durability THEN 0.5
            WHEN durability * 10 < 3 * max_durability THEN 0.7 WHEN durability * 10 < 5 * max_durability THEN 0.8
            ELSE 1 END AS amount
    FROM (SELECT *, unnest(def.boosts) AS boost, generate_subscripts(def.boosts, 1) AS entry_no FROM worn)
    UNION ALL
    SELECT item_id, 'option', entry_no::INT, character_id, option_def.stat_key, option_def.stacking,
        option_def.per_level[entry.option_level + 1]
    FROM (SELECT *, unnest(item_options) AS entry, generate_subscripts(item_options, 1) AS entry_no FROM worn)
    JOIN game_config ON config_key = entry.option_key AND entry.option_level >= 0
) WHERE stat_key IS NOT NULL AND stacking IS NOT NULL AND amount IS NOT NULL
"""

SET_BONUSES = f"""
WITH counted AS (
    SELECT character_id, config_key, set_def, coalesce(len(set_def.item_keys), 0) AS n, min(item_level) AS lowest,
        if(set_def.distinct_only, count(DISTINCT item_key), count(*))::INT AS pieces
    FROM ({_EQUIPPED_ITEMS}) JOIN game_config ON item_level >= set_def.set_level
        AND (config_key = set_key OR set_def.by_item AND list_contains(set_def.item_keys, item_key))
    GROUP BY character_id, config_key, set_def
)
SELECT character_id, config_key AS set_key, bonus_no::INT AS bonus_no, pieces,
    bonus.stat_key, bonus.stacking, bonus.amount
FROM (SELECT *, unnest(set_def.bonuses) AS bonus, generate_subscripts(set_def.bonuses, 1) AS bonus_no FROM counted)
WHERE bonus IS NOT NULL AND set_def.min_pieces IS NOT NULL
    AND NOT (set_def.set_level > 0 AND set_def.min_pieces = n AND lowest > set_def.set_level)
    AND (pieces = n OR pieces >= set_def.min_pieces AND bonus_no < pieces)
"""

OPTION_COMBINATION_BONUSES = f"""
WITH held AS (
    SELECT character_id, list(option_def) AS options
    FROM (SELECT character_id, unnest(item_options) AS entry {_EQUIPPED_ITEMS})
    JOIN game_config ON config_key = entry.option_key GROUP BY character_id
),
needs AS (
    SELECT config_key AS bonus_key, bonus_def, need.option_type, need.sub_type, sum(need.pieces) AS needed
    FROM (SELECT *, unnest(bonus_def.needs) AS need FROM game_config)
    WHERE need.pieces >= 1 AND need.option_type IS NOT NULL AND need.sub_type IS NOT NULL GROUP BY ALL
)
SELECT character_id, bonus_key, if(bonus_def.repeats, sets, 1)::INT AS times,
    bonus_def.stat_key, bonus_def.stacking, bonus_def.amount
FROM (
    SELECT character_id, bonus_key, bonus_def,
        min(len([o FOR o IN options IF o.option_type = option_type AND o.sub_type = sub_type]) // needed) AS sets
    FROM held, needs GROUP BY ALL
) WHERE sets >= 1
"""

ATTRIBUTE_COMPOSITION = """
SELECT character_id, stat_key, count(*)::INT AS element_count,
    least(any_value(stat_def.cap),
        if(bool_and(stacking = 'multiplier'), 1,
            coalesce(sum(amount) FILTER (stacking = 'raw'), 0) + coalesce(max(amount) FILTER (stacking = 'maximum'), 0))
        * coalesce(product(amount) FILTER (stacking = 'multiplier'), 1)
        + coalesce(sum(amount) FILTER (stacking = 'final'), 0)) AS stat_value
FROM (SELECT character_id, unnest(elements, recursive := true) FROM player_characters)
LEFT JOIN game_config ON config_key = stat_key
WHERE stat_key IS NOT NULL AND amount IS NOT NULL AND stacking IN ('raw', 'multiplier', 'final', 'maximum')
GROUP BY character_id, stat_key
"""
